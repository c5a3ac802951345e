"""Tests for streaming jobs with out-of-order input, multiple micro-batches, crashes and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from kithscope import schemas
from kithscope.cli import main
from kithscope.queries import sql_parts, streams
from kithscope.queries.dataset import TABLE_SCHEMAS, paths, start
from kithscope.sources.tables import AppendTable, KeyedTable
from kithscope.streaming import activity, follows, points
from kithscope.streaming.runner import Pace
from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    write_dataset,
    write_lines,
    write_parquet,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1, state_partitions=2)

# Test ID -> (job, streaming source table, static tables, reference SQL).
JOBS = {
    "ingest": (
        activity.ingest_activity,
        "activity_lines",
        [],
        streams.STREAM_ACTIVITY_INGEST_SQL,
    ),
    "top pages": (
        activity.top_pages,
        "activity_log",
        ["user_profiles"],
        streams.STREAM_TOP_PAGES_SQL,
    ),
    "user stats": (
        activity.user_access_stats,
        "activity_log",
        [],
        streams.STREAM_USER_ACCESS_STATS_SQL,
    ),
    "traffic": (
        activity.region_traffic,
        "activity_log",
        ["user_profiles"],
        streams.STREAM_REGION_TRAFFIC_SQL,
    ),
    "alerts": (
        activity.inactivity_alerts,
        "activity_log",
        [],
        streams.STREAM_INACTIVITY_ALERTS_SQL,
    ),
    "follow-ups": (
        activity.view_follow_ups,
        "activity_log",
        [],
        streams.STREAM_VIEW_FOLLOW_UPS_SQL,
    ),
    "followers": (
        follows.follower_counts,
        "follow_edges",
        [],
        streams.STREAM_FOLLOWER_COUNTS_SQL,
    ),
    "one way": (
        follows.one_way_same_region,
        "follow_edges",
        ["user_profiles"],
        streams.STREAM_ONE_WAY_SAME_REGION_SQL,
    ),
    "clusters": (
        partial(points.cluster_totals, start_name="k24"),
        "data_points",
        ["start_centres"],
        streams.STREAM_CLUSTER_TOTALS_SQL,
    ),
}


def crash_after_first_write(run_job) -> None:
    """Run a job and make it fail after its first write, before Spark commits the micro-batch."""
    original_write = AppendTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write", write_then_fail)
        run_job()


@pytest.mark.parametrize(
    ("job", "table", "static", "statement"), JOBS.values(), ids=JOBS
)
def test_output_matches_sql_across_restarts_with_out_of_order_input(
    spark, odd_dir, tmp_path, monkeypatch, job, table, static, statement
):
    monkeypatch.setattr(KeyedTable, "SNAPSHOT_EVERY", 2)
    tables = make_edge_case_tables()
    rows = tables[table]
    random.Random(0).shuffle(rows)
    chunk_size = len(rows) // 3

    def run_job():
        return job(
            spark,
            str(tmp_path / "arrivals"),
            *paths(odd_dir, *static),
            str(tmp_path / "target"),
            pace=ONE_FILE_PER_BATCH,
        )

    write_parquet(
        tmp_path / "arrivals" / "0.parquet", rows[:chunk_size], TABLE_SCHEMAS[table]
    )
    assert_matches_sql(
        run_job(),
        statement,
        write_dataset(tmp_path / "so_far", **{**tables, table: rows[:chunk_size]}),
    )
    write_parquet(
        tmp_path / "arrivals" / "1.parquet",
        rows[chunk_size:-chunk_size],
        TABLE_SCHEMAS[table],
    )
    crash_after_first_write(run_job)
    write_parquet(
        tmp_path / "arrivals" / "2.parquet", rows[-chunk_size:], TABLE_SCHEMAS[table]
    )
    assert_matches_sql(run_job(), statement, odd_dir)


def test_inactivity_alert_is_raised_closed_updated_and_retracted(spark, tmp_path):
    steps = [
        ((1, 0), []),
        ((2, 100), []),
        ((2, 101), [(1, 0, None)]),
        ((1, 150), [(1, 0, 150)]),
        ((1, 10), [(1, 10, 150)]),
        ((1, 50), []),
    ]
    for n, ((user, action_time), expected) in enumerate(steps):
        write_parquet(
            tmp_path / "in" / f"{n}.parquet",
            [(n, 2**60 + user, None, None, action_time)],
            schemas.ACTIVITY,
        )
        alerts = activity.inactivity_alerts(
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            silence=100,
            pace=ONE_FILE_PER_BATCH,
        )
        assert_rows_equal(alerts, [(2**60 + user, *times) for user, *times in expected])


@pytest.mark.parametrize("job", [activity.inactivity_alerts, activity.ingest_activity])
def test_micro_batch_reads_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(KeyedTable, "SNAPSHOT_EVERY", 2)
    original_read_batches = AppendTable.read_batches
    row_counts = []

    def read_batches_spy(table, batches):
        df = original_read_batches(table, batches)
        if spark.streams.active:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(AppendTable, "read_batches", read_batches_spy)
    for n in range(8):
        actions = [(100 * n + user, user, 1, "viewed", 5000 * n) for user in range(20)]
        lines = [(row[0], 1, "log.csv", ",".join(map(str, row))) for row in actions]
        rows_and_schema = (
            (lines, schemas.LINES)
            if job is activity.ingest_activity
            else (actions, schemas.ACTIVITY)
        )
        write_parquet(tmp_path / "in" / f"{n}.parquet", *rows_and_schema)
    result = job(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
    )
    assert result.count() >= 7 * 20 and max(row_counts, default=0) <= 20


def test_cli_ingests_numbered_text_batches(spark, tmp_path):
    # Synthetic batches; the second contains a duplicate action ID and a truncated line.
    batches = {1: ["1,7,8,viewed,5"], 2: ["1,7,8,viewed,6", "2,7,9,viewed,7", "3,7"]}
    for batch, lines in batches.items():
        text_path = write_lines(tmp_path / f"day{batch}.csv", *lines)
        assert (
            main(["number-lines", text_path, str(batch), f"{tmp_path}/lines/{batch}"])
            == 0
        )
        assert (
            main(
                [
                    "stream-ingest-activity",
                    f"{tmp_path}/lines/*",
                    f"{tmp_path}/out",
                    "--files-per-batch",
                    "1",
                ]
            )
            == 0
        )
    actions, quarantine = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("actions", "quarantine")
    )
    assert_rows_equal(actions.select("action_id", "action_time"), [(1, 5), (2, 7)])
    assert_rows_equal(
        quarantine.select("file_name", "line_id", "raw_line"),
        [("day2.csv", 2 * 10**13 + 3, "3,7")],
    )


def test_job_without_input_returns_empty_table_and_preserves_spark_conf(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    original_conf = spark.conf.getAll
    counts = follows.follower_counts(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
    )
    assert counts.collect() == []
    assert spark.conf.getAll == original_conf


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    def add_input_file(n: int) -> None:
        write_parquet(tmp_path / "in" / "_draft", [(n, n, 7, n, None)], schemas.FOLLOWS)
        (tmp_path / "in" / "_draft").rename(tmp_path / "in" / f"{n}.parquet")

    add_input_file(0)
    with ThreadPoolExecutor(1) as pool:
        options = Pace(interval="100 milliseconds", state_partitions=2)
        future = pool.submit(
            follows.follower_counts,
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            pace=options,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            add_input_file(1)
            query.processAllAvailable()
        finally:
            query.stop()
        assert_rows_equal(future.result(), [(7, 2, False)])


def _reference_online_centres(spark, data_dir: str) -> list[tuple]:
    centres = start(spark, data_dir, "main")
    _, point_rows = run_sql(
        f"SELECT batch_no, w, x, y, z FROM ({sql_parts.PARSED_POINTS})", data_dir
    )
    positions, clusters = centres.positions, [[] for _ in centres.ids]
    for batch_no in sorted({row[0] for row in point_rows}):
        for point in (row[1:] for row in point_rows if row[0] == batch_no):
            clusters[np.nanargmin(np.square(positions - point).sum(axis=1))].append(
                point
            )
        positions = np.array(
            [
                np.mean(members, axis=0) if members else position
                for members, position in zip(clusters, positions)
            ]
        )
    return [
        (cid, *position, len(members))
        for cid, position, members in zip(centres.ids, positions.tolist(), clusters)
    ]


def test_online_kmeans_matches_reference_implementation(spark, small_dir):
    assert_rows_equal(
        streams.stream_kmeans_online(spark, small_dir),
        _reference_online_centres(spark, small_dir),
    )


def test_online_kmeans_is_invariant_to_batch_splits_and_rejects_late_batch(
    spark, small_dir, tmp_path
):
    _, lines = run_sql(
        "SELECT line_id, batch_no, file_name, raw_line FROM point_lines ORDER BY 2, 1",
        small_dir,
    )
    chunk_size = sum(line[1] == 1 for line in lines) // 3

    def run_job(n: int, new_lines: list[tuple]):
        write_parquet(tmp_path / "in" / f"{n}.parquet", new_lines, schemas.LINES)
        centres_paths = paths(small_dir, "start_centres")
        return points.kmeans_online(
            spark,
            str(tmp_path / "in"),
            *centres_paths,
            str(tmp_path / "out"),
            start_name="main",
        )

    run_job(0, lines[:chunk_size])
    run_job(1, lines[chunk_size : 2 * chunk_size])
    assert_rows_equal(
        run_job(2, lines[2 * chunk_size :]), _reference_online_centres(spark, small_dir)
    )
    with pytest.raises(
        StreamingQueryException, match="delivery 1 arrived after delivery 4"
    ):
        run_job(3, lines[:chunk_size])


def test_online_kmeans_applies_each_batch_exactly_once_after_crash(
    spark, odd_dir, tmp_path
):
    lines = make_edge_case_tables()["point_lines"]

    def run_job():
        return points.kmeans_online(
            spark,
            str(tmp_path / "in"),
            *paths(odd_dir, "start_centres"),
            str(tmp_path / "out"),
            start_name="main",
        )

    write_parquet(
        tmp_path / "in" / "0.parquet",
        [line for line in lines if line[1] == 1],
        schemas.LINES,
    )
    run_job()
    write_parquet(
        tmp_path / "in" / "1.parquet",
        [line for line in reversed(lines) if line[1] > 1],
        schemas.LINES,
    )
    crash_after_first_write(run_job)
    assert_rows_equal(run_job(), _reference_online_centres(spark, odd_dir))


def test_follow_up_pairs_for_hot_key_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(activity, "_IDS_PER_PACK", 16)
    views, follow_ups = range(200), range(200, 350)
    burst = [(n, 7, 9, "viewed", 601) for n in views] + [
        (n, 7, 9, "liked", 602 + n % 2) for n in follow_ups
    ]
    random.Random(0).shuffle(burst)
    write_parquet(tmp_path / "in" / "0.parquet", burst + burst[:50], schemas.ACTIVITY)
    pairs = activity.view_follow_ups(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        pace=Pace(state_partitions=4),
    )
    assert_rows_equal(
        pairs,
        [
            (view, follow_up, 7, 9, 1 + follow_up % 2)
            for view in views
            for follow_up in follow_ups
        ],
    )
    rows_per_task = [
        row["count"] for row in pairs.groupBy(input_file_name()).count().collect()
    ]
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)
