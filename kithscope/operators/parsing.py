"""Parsing and validation of raw input lines.

The ``parse_*`` functions take a DataFrame of lines and preserve its columns, so that a rejected line can be
traced to its source file. Parsers that can reject lines add a `status` column: 'ok' or the rejection reason.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    regexp_count,
    size,
    split,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kithscope import schemas
from kithscope.functions.text import split_fields, trim_padding, parse_field
from kithscope.plans.ranking import with_running_totals
from kithscope.plans.shapes import union_all, with_columns_computed_once
from kithscope.plans.skew import lookup_join

OK = "ok"
FIELD_COUNT = "field_count"
HEADER = "header"
BAD_NUMBER = "bad_number"
NO_CENTRES = "no_centres"


def _cast_fields(split_lines: DataFrame, schema: StructType) -> DataFrame:
    typed_columns = {
        field.name: parse_field("fields", i, field.dataType)
        for i, field in enumerate(schema)
    }
    return with_columns_computed_once(split_lines, **typed_columns)


def _parse_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    return _cast_fields(
        with_columns_computed_once(lines, fields=split_fields("raw_line")), schema
    )


def _all_not_null(*columns: str) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))


def _numeric_fields_valid(schema: StructType) -> Column:
    return _all_not_null(
        *[field.name for field in schema if not isinstance(field.dataType, StringType)]
    )


def _with_status(df: DataFrame, error_code: Column) -> DataFrame:
    return df.withColumn("status", error_code.otherwise(OK)).drop("fields")


def get_batch_numbers(lines: DataFrame) -> list[int]:
    return sorted(
        row["batch_no"] for row in lines.select("batch_no").distinct().collect()
    )


def clear_accepted_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set `raw_line` to null for accepted rows, which halves their size."""
    return parsed.withColumn("raw_line", when(col("status") != OK, col("raw_line")))


def get_accepted_rows(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Return valid rows with their `line_id`, parsed values and any line metadata columns in `keep_cols`."""
    return parsed.filter(col("status") == OK).drop(
        *{"batch_no", "file_name", "raw_line", "status"} - set(keep_cols)
    )


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return rejected raw lines with their file name, line id, batch number and rejection reason."""
    return parsed.filter(col("status") != OK).select(
        "file_name", "line_id", "batch_no", "status", "raw_line"
    )


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Parse profile lines, requiring at least five fields and an integer id. An invalid region becomes null."""
    error_code = when(size("fields") < len(schemas.PROFILES), FIELD_COUNT).when(
        ~_all_not_null("id"), BAD_NUMBER
    )
    return _with_status(_parse_fields(lines, schemas.PROFILES), error_code)


def parse_follows(lines: DataFrame) -> DataFrame:
    """Parse follow lines, casting every parseable field. A valid line requires a record id and a followed id."""
    return _with_status(
        _parse_fields(lines, schemas.FOLLOWS),
        when(~_all_not_null("col_rel", "id2"), BAD_NUMBER),
    )


def parse_activity(lines: DataFrame) -> DataFrame:
    """Parse activity lines, requiring exactly five fields, four of them integers. Rejected lines get null values."""
    error_code = (
        when(size("fields") != len(schemas.ACTIVITY), FIELD_COUNT)
        .when(trim_padding(get("fields", 2)) == schemas.ACTIVITY_HEADER, HEADER)
        .when(~_numeric_fields_valid(schemas.ACTIVITY), BAD_NUMBER)
    )
    parsed = _with_status(_parse_fields(lines, schemas.ACTIVITY), error_code)
    return parsed.withColumns(
        {name: when(col("status") == OK, col(name)) for name in schemas.ACTIVITY.names}
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse point lines, requiring four finite decimal numbers."""
    return _with_status(
        _parse_fields(lines, schemas.POINTS),
        when(~_all_not_null(*schemas.AXES), BAD_NUMBER),
    )


def parse_centres(lines: DataFrame) -> DataFrame:
    """Parse centre lines formatted as ``cid,w,x,y,z`` or as iteration output, ``cid<TAB>w,x,y,z``."""
    trimmed_line = trim_padding("raw_line")
    tab_count = regexp_count(trimmed_line, lit("\t"))
    parts = split(trimmed_line, when(tab_count == 0, ",").otherwise("\t"), 2)
    return _parse_centre_fields(
        lines, get(parts, 0), when(tab_count <= 1, get(parts, 1))
    )


def parse_start_centres(lines: DataFrame) -> DataFrame:
    """Parse hand-written centre files like `parse_centres`, but treat tabs after the first comma as padding.

    A tab before the first comma acts as a delimiter if it has non-blank content on both sides.
    """
    parts = split(trim_padding("raw_line"), r",|\t(?![\x00-\x20]*+,)", 2)
    return _parse_centre_fields(lines, get(parts, 0), get(parts, 1))


def _parse_centre_fields(
    lines: DataFrame, cid: Column, coordinates: Column
) -> DataFrame:
    split_lines = with_columns_computed_once(
        lines, cid=trim_padding(cid), fields=split_fields(coordinates)
    )
    too_few_fields = coalesce(array_size("fields"), lit(0)) < len(schemas.AXES)
    error_code = when(too_few_fields, FIELD_COUNT).when(
        ~_all_not_null(*schemas.AXES), BAD_NUMBER
    )
    return _with_status(_cast_fields(split_lines, schemas.POINTS), error_code)


def validate_centre_files(parsed: DataFrame) -> DataFrame:
    """Return the centre count and status per file from `parse_centres`. One invalid coordinate rejects a file."""
    status = col("status")
    file_stats = parsed.groupBy("file_name").agg(
        count_if(status == OK).alias("n_centres"),
        F.min(when(status == BAD_NUMBER, col("line_id"))).alias("first_bad_line_id"),
    )
    error_code = when(_all_not_null("first_bad_line_id"), BAD_NUMBER).when(
        col("n_centres") == 0, NO_CENTRES
    )
    return _with_status(file_stats, error_code)


def get_centres_from_valid_files(
    parsed: DataFrame, file_statuses: DataFrame
) -> DataFrame:
    """Return (file_name, place, cid, w, x, y, z) for the centres in valid files.

    Centres are numbered within each file without moving the whole file to a single partition.
    """
    valid_files = file_statuses.filter(col("status") == OK).select("file_name")
    centres = parsed.filter(col("status") == OK).select(
        "file_name", "line_id", "cid", *schemas.AXES
    )
    numbered = with_running_totals(
        lookup_join(centres, valid_files, "file_name"),
        [col("file_name"), col("line_id")],
        position=lit(1),
    )
    offsets = numbered.groupBy("file_name").agg(F.min("position").alias("start"))
    rank = (col("position") - col("start") + 1).cast("int")
    return lookup_join(numbered, offsets, "file_name").select(
        "file_name", rank.alias("place"), "cid", *schemas.AXES
    )


def validate_input_files(
    sources: Mapping[str, tuple[DataFrame, StructType]],
) -> DataFrame:
    """Count lines with missing fields or invalid numbers per source and file, and report the first invalid line.

    `sources` maps each source name to its lines and expected schema.
    Integer fields accept any 64-bit value.
    """

    def validate_source(source: str, lines: DataFrame, schema: StructType) -> DataFrame:
        widened_schema = StructType(
            [
                StructField(f.name, LongType()) if f.dataType == IntegerType() else f
                for f in schema
            ]
        )
        error_code = when(size("fields") < len(schema), FIELD_COUNT).when(
            ~_numeric_fields_valid(schema), BAD_NUMBER
        )
        return _with_status(_parse_fields(lines, widened_schema), error_code).select(
            lit(source).alias("source_table"), "file_name", "line_id", "status"
        )

    status = col("status")
    return (
        union_all(
            validate_source(source, *lines_and_schema)
            for source, lines_and_schema in sources.items()
        )
        .groupBy("source_table", "file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(status == FIELD_COUNT).alias("short_lines"),
            count_if(status == BAD_NUMBER).alias("unreadable_lines"),
            F.min(when(status != OK, col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("passed", col("first_bad_line_id").isNull())
    )
