"""A small synthetic dataset covering every edge case that the table schemas allow."""

import math
import random

_LARGE_ID = 2**53 + 1
_IDS = [-7, 0, *range(1, 31), 2**33, _LARGE_ID, _LARGE_ID + 1, 2**63 - 1, -(2**63)]
_NAMES = [
    None,
    "",
    "N/A",
    " ann ",
    "\tann",
    "ann\xa0",
    "Ann",
    "zoë",
    "～",
    "🦊",
    'say "hi"',
    "a,b",
    "x" * 300,
]
_HOBBIES = [
    None,
    "",
    " ",
    "Swimming",
    "Swimming",
    "SWIMMING",
    "\tswimming ",
    "Swimming\xa0",
    "Swimming laps",
    "Écoute",
]
_ACTION_TYPES = [
    None,
    "viewed it",
    "viewed it",
    "viewed",
    " viewed it",
    "Viewed it",
    "poked",
    "",
]
# Timestamps at and around the boundaries of days, windows, sessions, inactivity gaps, forecasts and the cutoff.
_TIMES = [
    None,
    -86_401,
    -1,
    0,
    900,
    1800,
    3600,
    3601,
    5761,
    7922,
    86_399,
    604_800,
    799_999,
    997_835,
    997_840,
    1_000_000,
]
_NUMBERS = [
    "",
    " 7 ",
    "+12",
    "0012",
    "-3",
    "12.0",
    "12x",
    "n/a",
    "1e3",
    "١٢",
    "3000000000",
    "9223372036854775808",
    "\x7f5",
]
_DECIMALS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1.",
    ".5",
    "-2.5E+2",
    "+4",
    " 3\t",
    "1d",
    "0x10",
    ".",
    "1e",
]


def _lines(
    rng: random.Random,
    file_prefix: str,
    header: str,
    make_fields,
    corrupt_values: list[str],
) -> list[tuple]:
    rows = []
    for batch in (1, 2, 4):
        lines = [header, "", " ", ",,,,", "\r"]
        for _ in range(40):
            fields = [str(field) for field in make_fields()]
            if rng.random() < 0.4:
                fields[rng.randrange(len(fields))] = rng.choice(corrupt_values)
            if rng.random() < 0.1:
                fields = fields[: rng.randrange(len(fields))]
            lines.append(
                ",".join(fields)
                + rng.choice(["", "", "", "\r", ",", ",,\r", ",extra", ", ", "\r\r"])
            )
        rows += [
            (batch * 1000 + n, batch, f"{file_prefix}_{batch}_{n % 2}.csv", line)
            for n, line in enumerate(lines)
        ]
    return rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_user_id():
        return 3 if rng.random() < 0.2 else choice([None, *_IDS])

    def random_timestamp():
        base = choice(_TIMES)
        return base if base is None else base + choice([0, 0, 0, 1, 5, 6])

    def random_point():
        return tuple(float(rng.randint(-3, 3) * scale) for scale in (1, 100, 0, 10))

    # Four ids have no profile, and one profile is never referenced.
    profile_ids = [*reversed(_IDS[4:]), 77]
    profiles = [
        (
            n,
            choice(_NAMES),
            choice(_NAMES),
            choice([None, -1, 1, 1, 1, 2, 99]),
            choice(_HOBBIES),
        )
        for n in profile_ids
    ]
    actions = [
        (
            n,
            random_user_id(),
            random_user_id(),
            choice(_ACTION_TYPES),
            random_timestamp(),
        )
        for n in range(500)
    ]
    actions += [(500 + n, 3, 3, choice(_ACTION_TYPES), 100 + n // 2) for n in range(20)]
    points = (
        [random_point() for _ in range(120)]
        + [(1.0, 100.0, 0.0, 10.0)] * 40
        + [(90.0, 9000.0, 0.0, 0.0)]
    )
    points += [
        (None, 1.0, 1.0, 1.0),
        (1.0, math.nan, 1.0, 1.0),
        (1.0, 1.0, math.inf, 1.0),
        (1.0, 1.0, 1.0, -math.inf),
    ]
    centres = []
    for name, size in {"main": 12, "k3": 3, "k6": 6, "k24": 24, "k400": 60}.items():
        positions = [random_point() for _ in range(size)]
        if size > 3:
            positions[1:4] = [
                positions[-1],
                (1e7, 1e7, 1e7, 1e7),
                (math.nan, 0.0, math.inf, 0.0),
            ]
        centres += [
            (-len(centres) - n, name, f"c{n}", *position)
            for n, position in enumerate(positions)
        ]
    centre_files = {
        "start.csv": [
            "c2,0,0,0,0",
            "",
            "c9,1,2",
            " c10\t2, 200 ,0,20,spare\r",
            "c2,-3,-300,0,0",
            "c3,0,0,0,0,",
        ],
        "mixed.txt": [
            "\ta,1,2,3,4",
            "b\t1,2,3,4\t5",
            "c,d\t.5,1.,-2E1,+3",
            "e\t1,2,3",
            ",1,2,3,4",
            "f,1,2,3,",
        ],
        "headed.csv": ["cid,w,x,y,z", "c0,1,2,3,4"],
        "holed.csv": ["c0,1,2,3,4", "c1,1,,3,4"],
        "notes.txt": ["no centres here"],
    }
    centre_lines = [
        (name, line) for name, lines in centre_files.items() for line in lines
    ]
    non_null_names = [name for name in _NAMES if name is not None]
    return {
        "user_profiles": profiles,
        "follow_edges": [
            (n, random_user_id(), random_user_id(), random_timestamp(), choice(_NAMES))
            for n in range(600)
        ],
        "activity_log": actions + actions[::7] + [actions[510]] * 50,
        "data_points": points,
        "start_centres": centres,
        "profile_lines": _lines(
            rng,
            "p",
            "ID,Nick,Job,Region,Hobby",
            lambda: [
                choice([*_IDS, 500]),
                choice(non_null_names),
                "cook",
                1,
                choice(non_null_names),
            ],
            _NUMBERS,
        ),
        "follow_lines": _lines(
            rng,
            "f",
            "ColRel,ID1,ID2,Date,Desc",
            lambda: [
                rng.randint(590, 650),
                choice(_IDS),
                choice([*_IDS, 500]),
                5,
                choice(non_null_names),
            ],
            _NUMBERS,
        ),
        "activity_lines": _lines(
            rng,
            "a",
            "ActionId,ByWho,WhatPage,Type,Time",
            lambda: [
                rng.randint(510, 560),
                choice(_IDS),
                choice(_IDS),
                choice(non_null_names),
                choice(_TIMES[1:]),
            ],
            [*_NUMBERS, " WhatPage"],
        ),
        "point_lines": _lines(rng, "x", "w,x,y,z", random_point, _DECIMALS),
        "centre_lines": [(n, 1, *line) for n, line in enumerate(centre_lines)],
    }
