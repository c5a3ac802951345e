"""Tests for parsing delimited text and formatting values for output."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, LongType, StringType

from kithscope import schemas
from kithscope.functions.text import TRIM_CHARS, split_fields, parse_field
from kithscope.functions.ticks import day_index
from kithscope.operators.network import require_unique_ids
from kithscope.plans.shapes import create_local_df
from kithscope.session import spark_settings
from kithscope.sources import inputs
from kithscope.sources.lines import LINES_PER_BATCH, read_lines, read_raw_lines
from kithscope.sources.sinks import as_text
from tests.support import assert_rows_equal, write_lines, write_parquet


def _reference_parse_line(line: str) -> tuple:
    fields = line.removesuffix("\r").rstrip(",").split(",")
    first = fields[0].strip(TRIM_CHARS)
    integer = (
        int(first)
        if re.fullmatch("[+-]?[0-9]+", first) and -(2**63) <= int(first) < 2**63
        else None
    )
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", first
    )
    return (
        line,
        fields,
        first or None,
        integer,
        float(first) if is_decimal and math.isfinite(float(first)) else None,
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text('019+-.eE, \t\r\x00\x7f\x85 é"x', max_size=7) | st.integers().map(str),
        min_size=60,
        max_size=120,
    )
)
def test_field_parsing_matches_python_reference(spark, lines):
    fields = split_fields("line")
    parsed_cols = [
        parse_field(fields, 0, data_type)
        for data_type in (StringType(), LongType(), DoubleType())
    ]
    df = create_local_df(spark, [(line,) for line in lines], "line string")
    assert_rows_equal(
        df.select("line", fields, *parsed_cols), map(_reference_parse_line, lines)
    )


def test_day_index_uses_exact_floor_division(spark):
    times = [
        0,
        86_399,
        86_400,
        -1,
        -86_400,
        -86_401,
        86_400 * 2**40 - 1,
        2**63 - 1,
        -(2**63),
    ]
    df = create_local_df(spark, [(time,) for time in times], "time bigint")
    assert_rows_equal(
        df.select("time", day_index("time")), [(time, time // 86_400) for time in times]
    )


def test_double_formatting_matches_spark_string_cast(spark):
    values = [
        0.0,
        -0.0,
        0.001,
        0.00099,
        5000.0,
        9999999.5,
        1e7,
        -1.2e7,
        1 / 3,
        1e-300,
        math.inf,
        -math.inf,
        math.nan,
    ]
    cast_df = create_local_df(spark, [(value,) for value in values], "v double").select(
        col("v").cast("string")
    )
    assert [row["v"] for row in cast_df.collect()] == list(map(as_text, values))


def test_lenient_read_preserves_strings_and_nulls_missing_or_invalid_fields(
    spark, tmp_path
):
    # Synthetic records, some intentionally malformed.
    lines = ["1, ann ,cook,3,Swimming,extra", "2,,cook,north,", "3,cy", '4,"d,e",5,x']
    assert_rows_equal(
        inputs.read_profiles(
            spark, write_lines(tmp_path / "p.csv", *lines, end="\r\n")
        ),
        [
            (1, " ann ", "cook", 3, "Swimming"),
            (2, None, "cook", None, None),
            (3, "cy", None, None, None),
            (4, '"d', 'e"', 5, "x"),
        ],
    )


def test_missing_required_field_raises_even_if_row_is_filtered_out(spark, tmp_path):
    path = write_lines(tmp_path / "p.csv", "1,ann,cook,3,Swimming", "2,bob,cook,4,")
    with pytest.raises(PySparkException, match="2,bob,cook,4,"):
        inputs.read_profiles(spark, path, inputs.fail_if_missing("hobby")).filter(
            "id = 1"
        ).count()
    assert (
        inputs.read_profiles(spark, path, inputs.fail_if_missing("region_code")).count()
        == 2
    )
    assert (
        inputs.read_profiles(spark, path, inputs.skip_if_missing("hobby")).count() == 1
    )


def test_reads_parquet_directories_and_catalog_tables(spark, tmp_path):
    row = (1, "ann", "cook", 3, "Swimming")
    write_parquet(tmp_path / "stored" / "part-0.parquet", [row], schemas.PROFILES)
    profiles_df = inputs.read_profiles(spark, str(tmp_path / "stored"))
    assert_rows_equal(profiles_df, [row])
    profiles_df.select(*reversed(profiles_df.columns), lit(0)).createOrReplaceTempView(
        "people"
    )
    assert_rows_equal(inputs.read_profiles(spark, "table:people"), [row])


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    a_lines = [f"a{n}\rb" for n in range(300)]
    b_lines = ["", "last"]
    write_lines(tmp_path / "a.csv", *a_lines)
    write_lines(tmp_path / "b.csv", *b_lines)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = read_lines(spark, str(tmp_path), batch_no=2)
        raw_rows = read_raw_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row["raw_line"] for row in raw_rows] == a_lines + b_lines
    file_line_pairs = [("a.csv", line) for line in a_lines] + [
        ("b.csv", line) for line in b_lines
    ]
    assert_rows_equal(
        lines_df,
        [
            (2 * LINES_PER_BATCH + n, 2, *pair)
            for n, pair in enumerate(file_line_pairs, 1)
        ],
    )


def test_require_unique_ids_rejects_duplicates(spark):
    require_unique_ids(spark.range(3))
    with pytest.raises(ValueError, match="id 0 occurs in 2 rows"):
        require_unique_ids(spark.range(3).union(spark.range(1)))
