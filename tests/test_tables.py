"""Tests for tables written in batches. Dummy partial files simulate an interrupted write."""

import random

import pytest
from pyspark.sql.functions import col, lit, raise_error

from kithscope.plans.shapes import create_local_df
from kithscope.sources.sinks import write_split_by_flag
from kithscope.sources.tables import AppendTable, KeyedTable
from tests.support import assert_rows_equal, write_lines

SCHEMA = "key bigint, value string"


def test_append_table_ignores_incomplete_batches_and_overwrites_on_retry(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    assert table.read().collect() == []
    table.write(-1, create_local_df(spark, [], SCHEMA))
    table.write(0, create_local_df(spark, [(1, "first try")], SCHEMA))
    table.write(
        0, create_local_df(spark, [(1, "a"), (None, "b"), (-(2**40), "c")], SCHEMA)
    )
    write_lines(tmp_path / "batch=1" / "key=1" / "part-0.parquet", "half written")
    assert table.batches() == [-1, 0]
    assert_rows_equal(table.read(), [(1, "a"), (None, "b"), (-(2**40), "c")])
    assert table.read(before=0).collect() == []


def test_keyed_table_matches_dict_across_upserts_deletes_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "SNAPSHOT_EVERY", 3)
    rng, expected = random.Random(0), {}
    for batch in range(8):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        previous_state = dict(expected)
        keys = rng.sample([None, 1, 2, 3, 4], 3)
        changes = [
            (key, rng.choice([None, f"v{batch}"]), rng.random() < 0.3) for key in keys
        ]
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        table.upsert(
            batch, create_local_df(spark, changes, f"{SCHEMA}, is_deleted boolean")
        )
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=batch), previous_state.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=2",
        "batch=5",
    ]


def test_split_by_flag_writes_each_row_once_and_preserves_output_on_failure(
    spark, tmp_path
):
    def write_split(flag):
        return write_split_by_flag(
            df.withColumn("chosen", flag), "chosen", str(tmp_path), "in", "out"
        )

    values = [(1, "a"), (1, "a"), (2, None), (None, "c")]
    df = create_local_df(spark, values, SCHEMA)
    matched_df, unmatched_df = write_split(col("key") == 1)
    assert_rows_equal(matched_df, values[:2])
    assert_rows_equal(unmatched_df, values[2:])

    write_split(lit(True))
    with pytest.raises(Exception, match="unreadable input"):
        write_split(raise_error("unreadable input").cast("boolean"))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "in")), values)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_superseded",
        "in",
        "out",
    ]
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 2
