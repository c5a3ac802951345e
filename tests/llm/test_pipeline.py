from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from kithscope.plans.shapes import create_local_df
from kithscope.plans.workspace import materialize
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "All rights reserved by a made-up publisher"


def write_labels(spark, data_dir, rows: list[tuple]) -> None:
    create_local_df(spark, rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library_encoding):
    clean_texts = {n: generate_text(n, 120) for n in range(90)}
    rows = [
        (n, f"{text}\n{FOOTER}", "en", "abc"[n % 3]) for n, text in clean_texts.items()
    ]
    # Synthetic low-quality documents, and near-duplicates that share no line with their originals.
    rows += [
        (n, generate_text(n, 120).replace(" ", "### "), "en", "c")
        for n in range(100, 120)
    ]
    rows += [(200 + n, clean_texts[n].replace("\n", " "), "en", "c") for n in range(5)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [(n, int(n < 100)) for n in range(0, 120, 2)])

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    for row in result:
        assert library_encoding.decode(row.token_ids) == clean_texts[
            row.doc_id
        ] + f"\n{FOOTER}" * (row.doc_id == 89)
    assert Counter(row.source for row in result) == {"a": 15, "b": 30, "c": 45}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, name, rows
):
    write_labels(spark, tmp_path, [(1, 1), (7, 0), (None, None)])
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)))
    assert result.isEmpty() == (not rows)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
        assert result.filter("n_chars <> length(text)").isEmpty()
