"""Tests for inputs and outputs that could silently produce incorrect results. All data is synthetic."""

import re

import pytest

from kithscope import schemas
from kithscope.jobs import clustering, merging, reports
from kithscope.operators import reciprocity
from kithscope.plans import sizing
from kithscope.queries.dataset import paths, read
from kithscope.session import spark_settings
from kithscope.sources.inputs import read_activity
from kithscope.sources.sinks import ESCAPE_CONFIG_KEY
from tests.support import (
    assert_rows_equal,
    read_output_lines,
    without_broadcasts,
    write_lines,
    write_parquet,
)

ACTIONS = [(1, 7, 8, "viewed", 5), (2, 9, 8, "viewed", 6)]


def test_parquet_is_detected_without_extension_and_with_partition_columns(
    spark, tmp_path
):
    write_parquet(tmp_path / "hive" / "000000_0", ACTIONS, schemas.ACTIVITY)
    write_lines(tmp_path / "hive" / "_logs" / "a.txt", "not data")
    assert_rows_equal(
        reports.page_access_stats(spark, f"{tmp_path}/hive", f"{tmp_path}/out"),
        [(8, 2, 2)],
    )
    read_activity(spark, f"{tmp_path}/hive").write.partitionBy("by_who").parquet(
        f"{tmp_path}/split"
    )
    assert_rows_equal(
        read_activity(spark, f"{tmp_path}/split").select(schemas.ACTIVITY.names),
        ACTIONS,
    )


def test_inputs_with_wrong_schema_are_rejected(spark, odd_dir, tmp_path):
    profiles_path, follows_path = paths(odd_dir, "user_profiles", "follow_edges")
    with pytest.raises(ValueError, match="lacks the columns col_rel"):
        reports.one_way_same_region(
            spark, profiles_path, follows_path, f"{tmp_path}/out"
        )
    with pytest.raises(ValueError, match="lacks the columns hobby"):
        reports.hobby_frequency(spark, follows_path, f"{tmp_path}/out")


def test_initial_centres_treat_tab_as_delimiter_only_after_id(spark, tmp_path):
    lines = (
        "c1,1,\t2,3,4",
        "c2,\t1,2,3,4",
        "c3,1,2,3,4,a\tb",
        "c4\t1,2,3,4",
        "c5\t ,1,2,3,4",
        "\tc6\t\t1,2,3,4\t",
    )
    initial_centres = clustering.read_initial_centres(
        spark, write_lines(tmp_path / "start.csv", *lines)
    )
    assert_rows_equal(
        initial_centres.rows(), [(f"c{n}", 1.0, 2.0, 3.0, 4.0) for n in range(1, 7)]
    )


@pytest.mark.parametrize(
    ("job", "line"),
    [
        (reports.hobby_frequency, "a\\tb,c\\r\\n\\\\\t1"),
        (reports.hobby_frequency_extract, "a\tb\\,c\\r\\n\\\\,1"),
    ],
)
def test_delimiters_and_line_breaks_in_values_can_be_escaped(
    spark, tmp_path, job, line
):
    profiles_path = write_parquet(
        tmp_path / "in.parquet",
        [(1, None, None, None, "a\tb,c\r\n\\")],
        schemas.PROFILES,
    )
    with spark_settings(spark, {ESCAPE_CONFIG_KEY: "true"}):
        job(spark, profiles_path, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == [line]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merging.upsert_profiles, "user_profiles"),
        (merging.append_activity, "activity_log"),
        (merging.refresh_follower_counts, "follow_edges"),
    ],
)
def test_merge_rejects_and_reports_file_added_to_applied_batch(
    spark, empty_dir, tmp_path, job, table
):
    def run_merge(batch_path: str, batch_no: int) -> list:
        return job(
            spark,
            *paths(empty_dir, table),
            batch_path,
            f"{tmp_path}/target",
            batch_no=batch_no,
        ).collect()

    write_lines(tmp_path / "in" / "morning.csv", "1,2,3,4,5")
    assert_rows_equal(run_merge(f"{tmp_path}/in", 1), run_merge(f"{tmp_path}/in", 1))
    late_file = write_lines(tmp_path / "in" / "evening.csv", "6,7,8,9,10")
    with pytest.raises(ValueError, match="evening.csv is new or changed in delivery 1"):
        run_merge(f"{tmp_path}/in", 1)
    assert len(run_merge(late_file, 2)) == 2


def test_nickname_column_is_not_shuffled_with_full_edge_table(
    spark, odd_dir, monkeypatch
):
    original_materialize = reciprocity.materialize
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(reciprocity, "materialize", materialize_spy)
    with without_broadcasts(spark):
        result = reciprocity.one_way_same_region(
            *read(spark, odd_dir, "follow_edges", "user_profiles")
        )
    [all_edges_plan] = plans
    assert (
        re.search(r"Exchange hashpartitioning\(id", all_edges_plan)
        and "nick_name" not in all_edges_plan
    )
    assert not any("follow_edges" in file for file in result.inputFiles())


def test_broadcast_is_skipped_when_plan_statistics_are_unavailable(spark, monkeypatch):
    df = spark.range(3)
    assert sizing.fits_broadcast(df)
    monkeypatch.setattr(sizing, "_plan_bytes", lambda plan: plan.noSuchMethod())
    assert not sizing.fits_broadcast(df) and sizing.estimate_num_partitions(
        df
    ) == sizing.get_shuffle_partitions(spark)
