"""End-to-end tests for the standard reports with text input and output. All test data is synthetic."""

from pathlib import Path

import pytest

from kithscope.cli import main
from kithscope.jobs import reports, suite
from tests.support import read_output_lines, write_lines

PROFILES = [
    "1,ann,cook,7,Swimming",
    "2, bob ,pilot,7, swimming ",
    "3,abe,cook,8,Swimming",
    "4,dee,baker,7,Dancing",
]
FOLLOWS = ["1,1,2,5,x", "2,1,2,6,x", "3,4,2,7,x", "4,2,4,8,x", "5,3,9,9,x", "6,1,3,9,x"]
ACTIVITY = [
    "1,1,9,viewed,5",
    "2,1,9,viewed,999000",
    "3,2,9,poked,997839",
    "4,8,3,viewed,20",
    "5,1,3,viewed,7",
    "6,2,1,viewed,8",
]

# Command -> (input table keys, output subdirectory, expected lines).
EXPECTED = {
    "hobby-frequency": ("p", "", [" swimming \t1", "Dancing\t1", "Swimming\t2"]),
    "top-pages-all": (
        "ap",
        "output",
        [
            "9\tN/A\tN/A",
            "3\tabe\tcook",
            "1\tann\tcook",
            "2\t bob \tpilot",
            "4\tdee\tbaker",
        ],
    ),
    "users-with-hobby": ("p", "", ["abe\tcook", "ann\tcook", "bob\tpilot"]),
    "users-with-hobby-sorted": ("p", "", ["abe\tcook", "ann\tcook", "bob\tpilot"]),
    "follower-count-all": (
        "fp",
        "",
        [" bob \t3", "N/A\t1", "abe\t1", "ann\t0", "dee\t1"],
    ),
    "user-access-stats": ("a", "", ["1\t3\t2", "2\t2\t2", "8\t1\t1"]),
    "popular-among-followed": ("f", "output", ["2\t"]),
    "outdated-fixed-cutoff": ("ap", "", ["2\t bob ", "3\tabe", "4\tdee", "8\tN/A"]),
    "hobby-frequency-extract": ("p", "", [" swimming ,1", "Dancing,1", "Swimming,2"]),
    "top-pages-known": ("ap", "", ["1,ann,cook", "3,abe,cook"]),
    "users-with-hobby-exact": ("p", "", ["abe,cook", "ann,cook"]),
    "follower-count-known": ("fp", "", [" bob ,3", "abe,1", "ann,0", "dee,1"]),
    "following-count": ("fp", "", [" bob ,1", "abe,1", "ann,3", "dee,1"]),
    "page-access-stats": ("a", "", ["1,1,1", "3,2,2", "9,3,2"]),
    "popular-among-profiles": ("fp", "", [" bob ,3"]),
    "outdated-relative": ("ap", "window_ticks=2160", ["3,abe", "4,dee"]),
    "one-way-same-region": ("fp", "", ["1,ann,2, bob ", "1,ann,2, bob "]),
}
ORDERED_REPORTS = {"top-pages-all", "users-with-hobby-sorted"}


@pytest.fixture
def text(tmp_path) -> dict[str, str]:
    tables = {"p": PROFILES, "f": FOLLOWS, "a": ACTIVITY}
    return {
        key: write_lines(tmp_path / f"{key}.csv", *lines, end="\r\n")
        for key, lines in tables.items()
    }


@pytest.mark.parametrize("command", EXPECTED)
def test_command_writes_expected_lines_and_overwrites_or_fails_on_rerun(
    spark, text, tmp_path, command
):
    sources, subdir, expected = EXPECTED[command]
    args = [command, *[text[source] for source in sources], str(tmp_path / "out")]
    assert main(args) == 0
    assert main(args) == (0 if "\t" in expected[0] else 1)
    lines = read_output_lines(tmp_path / "out" / subdir)
    assert (lines if command in ORDERED_REPORTS else sorted(lines)) == expected


def test_cli_options_are_passed_to_job(spark, text, tmp_path):
    assert (
        main(
            [
                "outdated-relative",
                text["a"],
                text["p"],
                str(tmp_path / "out"),
                "--windows",
                "1160",
                "1161",
            ]
        )
        == 0
    )
    assert sorted(read_output_lines(tmp_path / "out" / "window_ticks=1160")) == [
        "2, bob ",
        "3,abe",
        "4,dee",
    ]
    assert sorted(read_output_lines(tmp_path / "out" / "window_ticks=1161")) == [
        "3,abe",
        "4,dee",
    ]


def test_intermediate_outputs_contain_all_counts(spark, text, tmp_path):
    reports.popular_among_followed(spark, text["f"], str(tmp_path / "popular"))
    reports.top_pages_all(spark, text["a"], text["p"], str(tmp_path / "top"), k=1)
    assert sorted(read_output_lines(tmp_path / "popular" / "tmp")) == [
        "2\t3",
        "3\t1",
        "4\t1",
        "9\t1",
    ]
    assert sorted(read_output_lines(tmp_path / "top" / "tmp"))[-2:] == [
        "4\tdee\tbaker\t0",
        "9\tN/A\tN/A\t3",
    ]


@pytest.mark.parametrize(
    "job", [reports.top_pages_labelled, reports.top_pages_from_text]
)
def test_labelled_top_pages_fail_if_either_output_dir_exists(
    spark, text, tmp_path, job
):
    counts_dir, output_dir, unused_dir = (
        str(tmp_path / name) for name in ("counts", "out", "unused")
    )
    job(spark, text["a"], text["p"], counts_dir, output_dir)
    assert sorted(read_output_lines(counts_dir)) == ["1\t1", "3\t2", "9\t3"]
    assert read_output_lines(output_dir) == [
        "9\tN/A\tN/A\t3",
        "3\tabe\tcook\t2",
        "1\tann\tcook\t1",
    ]
    for target_dirs in ((counts_dir, unused_dir), (unused_dir, output_dir)):
        with pytest.raises(FileExistsError):
            job(spark, text["a"], text["p"], *target_dirs)
    assert not Path(unused_dir).exists()


def test_top_pages_from_text_uses_last_profile_line_and_skips_headers(spark, tmp_path):
    write_lines(tmp_path / "profiles" / "a.csv", "ID,Nick,Job", *["7,old,cook"] * 50)
    write_lines(
        tmp_path / "profiles" / "b.csv", "7,older,cook", " 7 , new ,pilot", "7,short"
    )
    log_path = write_lines(
        tmp_path / "log.csv",
        "Id,Who,WhatPage,Type,Time",
        "1,1,7,x,5",
        "2,1,007,x,5",
        "3,1,7,x,5,extra",
    )
    reports.top_pages_from_text(
        spark,
        log_path,
        *[str(tmp_path / name) for name in ("profiles", "counts", "out")],
    )
    assert read_output_lines(tmp_path / "out") == [
        "007\tN/A\tN/A\t1",
        "7\tnew\tpilot\t1",
    ]


@pytest.mark.parametrize("n_paths", [3, 5])
def test_wrong_number_of_paths_is_usage_error(n_paths, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["top-pages-from-text", *["path"] * n_paths])
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "sources", "damaged", "line"),
    [
        (reports.hobby_frequency, "p", "p", "5,eve,cook,7,"),
        (reports.top_pages_all, "ap", "a", "7,1"),
        (reports.top_pages_all, "ap", "p", "5,eve"),
        (reports.follower_count_all, "fp", "f", ""),
        (reports.follower_count_all, "fp", "p", "5"),
        (reports.user_access_stats, "a", "a", "7"),
        (reports.popular_among_followed, "f", "f", "7,1"),
        (reports.outdated_fixed_cutoff, "ap", "a", "7,,2,viewed,noon"),
    ],
)
def test_strict_job_fails_on_malformed_line_and_preserves_existing_output(
    spark, text, tmp_path, job, sources, damaged, line
):
    Path(text[damaged]).write_text(f"{Path(text[damaged]).read_text()}{line}\n")
    write_lines(tmp_path / "out" / "part-0", "earlier")
    with pytest.raises(Exception, match="malformed line"):
        job(spark, *[text[source] for source in sources], str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["earlier"]


def test_overwritten_output_is_archived(spark, text, tmp_path):
    write_lines(tmp_path / "out" / "part-0", "earlier")
    reports.hobby_frequency(spark, text["p"], str(tmp_path / "out"))
    [archived_dir] = (tmp_path / "_superseded").iterdir()
    assert read_output_lines(archived_dir) == ["earlier"]


def test_suite_validates_report_names_and_inputs_before_writing(
    spark, text, tmp_path, small_dir
):
    base_dir = str(tmp_path / "suite")
    with pytest.raises(ValueError, match="unknown reports"):
        suite.report_suite(
            spark, *text.values(), base_dir, reports=["hobby_frequency", "nonsense"]
        )
    with pytest.raises(FileNotFoundError):
        suite.report_suite(
            spark, text["p"], str(tmp_path / "missing"), text["a"], base_dir
        )
    with pytest.raises(ValueError, match="lacks the columns"):
        suite.report_suite(
            spark, text["p"], f"{small_dir}/user_profiles.parquet", text["a"], base_dir
        )
    assert not Path(base_dir).exists()


def test_restarted_suite_reruns_only_unfinished_reports(spark, text, tmp_path):
    base_dir = tmp_path / "suite"
    write_lines(Path(text["f"]), *FOLLOWS, "cut off")
    assert main(["report-suite", *text.values(), str(base_dir)]) == 1
    finished_files = set((base_dir / "hobby_frequency").iterdir())
    write_lines(base_dir / "follower_count_all" / "part-0", "half written")
    write_lines(Path(text["f"]), *FOLLOWS)

    counts = dict(suite.report_suite(spark, *text.values(), str(base_dir)).collect())

    assert set((base_dir / "hobby_frequency").iterdir()) == finished_files
    assert list(counts) == list(suite.STANDARD_REPORTS)
    for name, count in counts.items():
        _, subdir, expected = EXPECTED[name.replace("_", "-")]
        assert (count, sorted(read_output_lines(base_dir / name / subdir))) == (
            len(expected),
            sorted(expected),
        )
