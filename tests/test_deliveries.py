"""Tests for loading and merging batches: quarantine, strict validation, idempotency and failure recovery."""

import pytest

from kithscope.jobs import loading, merging, upkeep
from kithscope.queries import deliveries
from kithscope.queries.dataset import paths, read
from kithscope.sources.tables import AppendTable
from tests.support import assert_matches_sql, assert_rows_equal, write_lines


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.load_profiles, "profile_lines"),
        (loading.load_activity, "activity_lines"),
    ],
)
def test_each_line_is_stored_or_quarantined_exactly_once_after_reload(
    spark, odd_dir, tmp_path, job, table
):
    output_paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for _ in range(2):
        job(spark, *paths(odd_dir, table), *output_paths)
    [lines], stored, quarantined = read(spark, odd_dir, table), *map(
        spark.read.parquet, output_paths
    )
    assert_rows_equal(
        stored.select("line_id").union(quarantined.select("line_id")),
        lines.select("line_id").collect(),
    )
    assert (
        quarantined.count() > 0
        and quarantined.select(lines.columns).subtract(lines).isEmpty()
    )


def test_load_centres_reports_status_per_file(spark, odd_dir, tmp_path):
    loading.load_centres(
        spark, *paths(odd_dir, "centre_lines"), str(tmp_path / "report")
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "report"))
        .select("file_name", "status")
        .collect()
    ) == {
        "start.csv": "ok",
        "mixed.txt": "ok",
        "headed.csv": "bad_number",
        "holed.csv": "bad_number",
        "notes.txt": "no_centres",
    }


def test_strict_validation_reports_first_malformed_file_and_line(spark, tmp_path):
    # Synthetic input; the second file is intentionally malformed.
    valid_path = write_lines(tmp_path / "good.csv", "1,2,3,3000000000,5,extra")
    malformed_path = write_lines(tmp_path / "bad.csv", "1,2,3,4,5", "1,2,x,4,5", "1")
    report_path = str(tmp_path / "report")
    assert (
        loading.check_delivery(
            spark, valid_path, valid_path, valid_path, report_path, strict=True
        )
        .filter("passed")
        .count()
        == 3
    )
    with pytest.raises(
        loading.MalformedBatchError,
        match=r"follow_lines: file bad.csv fails at line 10+2\b",
    ):
        loading.check_delivery(
            spark, valid_path, malformed_path, valid_path, report_path, strict=True
        )
    assert_rows_equal(
        spark.read.parquet(report_path)
        .filter("NOT passed")
        .select("short_lines", "unreadable_lines"),
        [(1, 1)],
    )


@pytest.mark.parametrize(
    ("job", "tables", "last_write", "statement"),
    [
        (
            merging.upsert_profiles,
            ("user_profiles", "profile_lines"),
            "changes",
            deliveries.PROFILE_UPSERT_SQL,
        ),
        (
            merging.append_activity,
            ("activity_log", "activity_lines"),
            "activity",
            deliveries.ACTIVITY_APPEND_SQL,
        ),
        (
            merging.refresh_follower_counts,
            ("follow_edges", "follow_lines"),
            "changes",
            deliveries.FOLLOWER_COUNT_REFRESH_SQL,
        ),
    ],
    ids=["profiles", "activity", "follower counts"],
)
def test_merge_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, job, tables, last_write, statement
):
    original_write = AppendTable.write

    def fail_on_second_batch(table, batch, df):
        if batch == 2 and table.path.endswith(last_write):
            # Simulate a partial file left by an interrupted write.
            write_lines(
                tmp_path / table.path / "batch=2" / "part-0.parquet", "half written"
            )
            raise InterruptedError
        original_write(table, batch, df)

    def run_merge():
        return job(spark, *paths(odd_dir, *tables), str(tmp_path))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_second_batch)
        run_merge()
    assert_matches_sql(run_merge(), statement, odd_dir)
    written_paths = set(tmp_path.rglob("*"))
    assert_matches_sql(run_merge(), statement, odd_dir)
    assert set(tmp_path.rglob("*")) == written_paths
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_name", "line_id"
    )
    assert quarantined.count() == quarantined.distinct().count() > 0


def test_text_files_are_merged_as_numbered_batches(spark, tmp_path):
    snapshot_path = write_lines(
        tmp_path / "stored.csv", "1,ann,cook,7,Dancing", "2,bob,cook,7,Dancing"
    )

    def upsert_batch(batch_no: int | None, *lines: str):
        batch_path = write_lines(tmp_path / f"delivery{batch_no}.csv", *lines)
        return merging.upsert_profiles(
            spark,
            snapshot_path,
            batch_path,
            str(tmp_path / "target"),
            batch_no=batch_no,
        )

    upsert_batch(1, "1,ann,pilot,7,Dancing", "2,bob,pilot,7,Dancing")
    merged = upsert_batch(
        3, "3,cy,cook,7,Dancing", "2,bob,cook,7,Dancing", "3,cy,baker,7,Dancing"
    )
    assert_rows_equal(
        merged.select("id", "job_title", "outcome"),
        [(1, "pilot", "updated"), (2, "cook", "unchanged"), (3, "baker", "inserted")],
    )
    with pytest.raises(ValueError, match="too late"):
        upsert_batch(2, "1,ann,baker,7,Dancing")
    with pytest.raises(ValueError, match="need a batch_no"):
        upsert_batch(None, "1,ann,baker,7,Dancing")


def test_purge_does_not_lose_or_duplicate_rows_on_rerun(spark, odd_dir, tmp_path):
    for _ in range(2):
        upkeep.purge_outdated(
            spark,
            *paths(odd_dir, "user_profiles", "follow_edges", "activity_log"),
            str(tmp_path),
        )
    for table, original in zip(
        ("profiles", "follows"), read(spark, odd_dir, "user_profiles", "follow_edges")
    ):
        live, archived = (
            spark.read.parquet(str(tmp_path / f"{state}_{table}"))
            for state in ("live", "archived")
        )
        assert not live.isEmpty() and not archived.isEmpty()
        assert_rows_equal(live.union(archived), original.collect())
