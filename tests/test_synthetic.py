"""Tests for the synthetic data generators."""

import pytest

from kithscope import schemas
from kithscope.cli import main
from kithscope.sources.inputs import read_rows
from tests.support import assert_rows_equal, read_output_lines


@pytest.mark.parametrize("table", ["profiles", "follows", "activity", "points"])
def test_text_and_parquet_outputs_contain_same_rows(spark, tmp_path, table):
    schema = getattr(schemas, table.upper())
    text_path = str(tmp_path / "text")
    parquet_path = str(tmp_path / "stored")
    assert (
        main(["generate", table, "50", text_path, "--text"])
        == main(["generate", table, "50", parquet_path])
        == 0
    )
    assert len(read_output_lines(text_path)) == 50
    assert_rows_equal(
        read_rows(spark, text_path, schema),
        read_rows(spark, parquet_path, schema).collect(),
    )
