"""Counting two-step paths inside a task, on Arrow batches in which rows carry lists."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this module's code with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_COLUMNS = [
    "origin",
    "left_size",
    "left_hubs",
    "target",
    "right_size",
    "right_hubs",
]

# Added to the links of a pair that is ruled out, so that the sum over any other counts stays negative.
RULED_OUT = -(2**48)

# Rows unpacked at a time. With their bounded lists, that is about a million paths at most.
_ROWS = 1024
_SEARCHES_AT_ONCE = 128
_HUBS_AT_ONCE = 1024


@dataclass(frozen=True)
class Ranking:
    """The `k` strongest targets with `min_links` or more, ties to the smaller id. An origin is never its own target.

    Strength is the number of links, or with `jaccard` their share of the vias of both ends.
    `only_indirect` rules out an origin's own vias as its targets.
    """

    k: int
    min_links: int = 1
    jaccard: bool = False
    only_indirect: bool = False

    def strength(self, links, left_size, right_size):
        """Works alike on columns and on arrays."""
        return links / (left_size + right_size - links) if self.jaccard else links


def listed_columns(ranking: Ranking, n_hubs: int) -> list[str]:
    """What a list has to say of each target. The other columns cannot change the result, and read as zero."""
    return [
        "target",
        *(["right_size"] if ranking.jaccard else []),
        *(["right_hubs"] if n_hubs else []),
    ]


def pack_lists(lists: pa.Array) -> pa.Array:
    """Lists of integer records as bytes. Lists that are sorted by the first field come out shortest.

    The first field is stored as the step from the record before. Every number takes one byte per seven bits
    that it needs, lowest first, with the eighth bit set on all bytes but its last.
    """
    parts = [
        _to_binary_array(lists[start : start + _ROWS])
        for start in range(0, len(lists), _ROWS)
    ]
    return pa.concat_arrays([pa.array([], pa.binary()), *parts])


def _to_binary_array(lists: pa.Array) -> pa.Array:
    records = np.column_stack(
        [field.to_numpy() for field in lists.flatten().flatten()]
    ).astype(np.uint64)
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    before = np.insert(records[:, 0], 0, 0)
    before[bounds] = 0
    records[:, 0] -= before[:-1]
    numbers = records.ravel()
    widths = 1 + np.searchsorted(
        np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64), numbers, "right"
    )
    starts = np.append(0, np.cumsum(widths))
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(numbers):
        goes_on = numbers > 127
        data[positions] = numbers.astype(np.uint8) | goes_on.view(np.uint8) << 7
        numbers = numbers[goes_on] >> 7
        positions = positions[goes_on] + 1
    offsets = starts[bounds * records.shape[1]].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_lists(packed: pa.Array, n_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo `pack_lists`: the row of each record, and one array per field. A null list is empty."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, packed.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    lasts = np.flatnonzero(data < 128)
    numbers = data[lasts].astype(np.int64)
    widths = np.diff(lasts, prepend=-1)
    for back in range(1, widths.max(initial=0)):
        longer = np.flatnonzero(widths > back)
        numbers[longer] = numbers[longer] << 7 | data[lasts[longer] - back] & 127
    fields = numbers.reshape(-1, n_fields).T.copy()
    bounds = np.searchsorted(lasts, offsets - offsets[0]) // n_fields
    rows = np.repeat(np.arange(len(packed)), np.diff(bounds))
    sums = np.append(0, np.cumsum(fields[0]))
    fields[0] = sums[1:] - sums[bounds][rows]
    return rows, fields


def _rebatch_by_origin(
    batches: Iterable[pa.RecordBatch], most_vias: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `origin`, so that they are small and only a split origin spans two."""
    held = []
    for piece in (
        batch.slice(start, _ROWS)
        for batch in batches
        for start in range(0, len(batch), _ROWS)
    ):
        rows = pa.concat_batches([*held, piece])
        origins = rows["origin"].to_numpy()
        cut = (
            len(rows)
            if rows["left_size"][-1].as_py() > most_vias
            else np.searchsorted(origins, origins[-1])
        )
        held = [rows[cut:]]
        yield rows[:cut]
    yield from held


def _factorize(ids: np.ndarray) -> tuple[np.ndarray, int]:
    """Each id's rank among the distinct ids, and their count. Hashing first leaves only those to be sorted."""
    encoded = pa.array(ids).dictionary_encode()
    ranks = encoded.dictionary.to_numpy().argsort().argsort()
    return ranks[encoded.indices.to_numpy()], len(ranks)


def _representative_positions(numbers: np.ndarray, count: int) -> np.ndarray:
    positions = np.zeros(count, np.int64)
    positions[numbers] = np.arange(len(numbers))
    return positions


def _count_pair_links(
    rows: pa.RecordBatch, listed: list[str], only_indirect: bool
) -> dict[str, np.ndarray]:
    """The `PAIR_COLUMNS` and the links of all pairs that the listed paths join, ordered by origin and target."""
    left = {name: rows[name].to_numpy() for name in PAIR_COLUMNS[:3]}
    row_of_path, fields = unpack_lists(rows["packed"], len(listed))
    right = dict.fromkeys(PAIR_COLUMNS[3:], np.zeros_like(row_of_path)) | dict(
        zip(listed, fields)
    )
    origin_no, n_origins = _factorize(left["origin"])
    vias = rows["via"].to_numpy() if only_indirect else np.empty(0, np.int64)
    id_no, n_ids = _factorize(np.concatenate([vias, right["target"]]))
    via_no, target_no = np.split(id_no, [len(vias)])

    # With one integer per pair, a plain sort counts the paths.
    pairs, links = np.unique(
        origin_no[row_of_path] * n_ids + target_no, return_counts=True
    )
    if only_indirect:
        direct = origin_no * n_ids + via_no
        start, end = np.searchsorted(pairs, [direct, direct + 1])
        links[start[start < end]] = RULED_OUT
    row = _representative_positions(origin_no, n_origins)[pairs // n_ids]
    path = _representative_positions(target_no, n_ids)[pairs % n_ids]
    ends = {name: values[row] for name, values in left.items()} | {
        name: values[path] for name, values in right.items()
    }
    return ends | {"links": links}


def contenders(
    batches: Iterable[pa.RecordBatch],
    ranking: Ranking,
    n_hubs: int,
    most_vias: int,
    mirrored: bool = False,
) -> Iterator[pa.RecordBatch]:
    """The pairs that can be among their origin's best, whatever hubs they share, with their other links.

    An origin with more than `most_vias` is split over tasks, so all its pairs go on as partial counts.
    With `mirrored`, a whole origin also reports its pairs with such large ends on their behalf.
    """
    for rows in _rebatch_by_origin(batches, most_vias):
        found = _count_pair_links(
            rows, listed_columns(ranking, n_hubs), ranking.only_indirect
        )
        most = found["links"] + np.minimum(found["left_hubs"], found["right_hubs"])
        needed = np.where(found["left_size"] > most_vias, 1, ranking.min_links)
        possible = (most >= needed) & (found["origin"] != found["target"])
        found = {name: values[possible] for name, values in found.items()}
        yield _prune_candidates(found, ranking, n_hubs, most_vias)
        if mirrored:
            yield _prune_candidates(
                _mirror_large_target_pairs(found, most_vias), ranking, n_hubs, np.inf
            )


def _mirror_large_target_pairs(
    found: dict[str, np.ndarray], most_vias: int
) -> dict[str, np.ndarray]:
    """The pairs of a whole origin and a large target with their ends swapped, ordered by origin and target."""
    chosen = np.flatnonzero(
        (found["left_size"] <= most_vias) & (found["right_size"] > most_vias)
    )
    chosen = chosen[np.argsort(found["target"][chosen], kind="stable")]
    twins = [*PAIR_COLUMNS[3:], *PAIR_COLUMNS[:3], "links"]
    return {name: found[twin][chosen] for name, twin in zip(found, twins)}


def _prune_candidates(
    found: dict[str, np.ndarray], ranking: Ranking, n_hubs: int, split_above: float
) -> pa.RecordBatch:
    """Drop the ordered pairs that `k` others of their origin are sure to beat. Partial counts decide nothing."""
    origins = found["origin"]
    targets = found["target"]
    sizes = (found["left_size"], found["right_size"])
    most = found["links"] + np.minimum(found["left_hubs"], found["right_hubs"])
    least = found["links"] + np.maximum(
        found["left_hubs"] + found["right_hubs"] - n_hubs, 0
    )
    assured = np.where(least >= ranking.min_links, ranking.strength(least, *sizes), 0)
    _, firsts, counts = np.unique(origins, return_index=True, return_counts=True)
    kth = np.repeat(
        np.lexsort((-assured, origins))[firsts + np.minimum(counts, ranking.k) - 1],
        counts,
    )
    reach = ranking.strength(most, *sizes)
    contending = (reach > assured[kth]) | (reach == assured[kth]) & (
        targets <= targets[kth]
    )
    return pa.record_batch(found).filter(contending | (sizes[0] > split_above))


def _explode_hub_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The hubs in some rows' lists, and the row of each."""
    return lists.flatten().to_numpy(), np.repeat(
        np.arange(len(lists)), lists.value_lengths()
    )


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, span: range
) -> np.ndarray:
    matrix = np.zeros((height, len(span)), np.float32)
    inside = (columns >= span.start) & (columns < span.stop)
    matrix[rows[inside], columns[inside] - span.start] = 1
    return matrix


def _count_shared_hubs(
    searches: pa.ListArray, offered: np.ndarray, offered_by: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a block that share a hub with any search, and a matrix of how many each search shares with each."""
    asked, asked_by = _explode_hub_lists(searches)
    hubs, asked = np.unique(asked, return_inverse=True)
    columns = np.minimum(np.searchsorted(hubs, offered), len(hubs) - 1)
    is_asked = hubs[columns] == offered
    touched, rows = np.unique(offered_by[is_asked], return_inverse=True)
    links = np.zeros((len(searches), len(touched)))
    for first in range(0, len(hubs), _HUBS_AT_ONCE):
        span = range(len(hubs))[first : first + _HUBS_AT_ONCE]
        offers = _build_incidence_matrix(rows, columns[is_asked], len(touched), span)
        links += (
            _build_incidence_matrix(asked_by, asked, len(searches), span) @ offers.T
        )
    return touched, links


def search_block(searches: pa.Table, block: pa.Table, ranking: Ranking) -> pa.Table:
    """For each search, its `depth` strongest targets in a block when only hubs count. A pair is compared once."""
    searches = searches.sort_by("depth")
    block = block.sort_by("target")
    depths = searches["depth"].to_numpy()
    left_sizes = searches["left_size"]
    right_sizes = block["right_size"]
    offered = _explode_hub_lists(block["hubs"].combine_chunks())
    lists = searches["hubs"].combine_chunks()
    found = [np.empty((3, 0), np.int64)]
    for first in range(0, len(searches), _SEARCHES_AT_ONCE):
        part = slice(first, first + _SEARCHES_AT_ONCE)
        touched, links = _count_shared_hubs(lists[part], *offered)
        strength = ranking.strength(
            links, left_sizes[part].to_numpy()[:, None], right_sizes.to_numpy()[touched]
        )
        strength = np.where(links >= ranking.min_links, strength, 0)
        depth = min(depths[part].max(), len(touched))
        last = np.partition(strength, -depth, axis=1)[:, [-depth]]
        better = strength > last
        tied = (strength == last) & (last > 0)
        room = depth - better.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            better | tied & (tied.cumsum(axis=1, dtype=np.int32) <= room)
        )
        found.append(
            np.stack(
                [rows + first, touched[columns], links[rows, columns].astype(np.int64)]
            )
        )
    rows, columns, links = np.hstack(found)
    offers = block.select(["target", "right_size"]).take(columns)
    return offers.append_column("search", searches["search"].take(rows)).append_column(
        "links", [links]
    )
