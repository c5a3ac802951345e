from collections import defaultdict

import numpy as np
import pytest

from kithscope.llm import queries
from kithscope.llm.line_dedup import LineDedup
from kithscope.llm.perfect_hash import PerfectHash
from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

DEDUP_STRATEGIES = {
    "in place": LineDedup(shard_lines=40),
    "at the shards": LineDedup(shard_lines=40, broadcast_bytes=-1),
}


def brute_force(rows: list[tuple]) -> list[tuple]:
    split_docs = [(row[0], (row[1] or "").encode().split(b"\n")) for row in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in split_docs:
        for line in lines:
            doc_ids_by_line[line.strip().lower()].add(doc_id)
    canonical_doc_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= 3 and len(key.decode()) >= 20
    }
    expected_rows = []
    for doc_id, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(line.strip().lower(), doc_id) == doc_id
        ]
        expected_rows.append(
            (
                doc_id,
                b"\n".join(retained_lines).decode(),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected_rows


@pytest.mark.parametrize("count", [0, 1, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        0, 2**64, (2 * count + 5, 2), np.uint64
    )
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert perfect_hash.slots(keys[count:]).max() < count
    assert 8 * perfect_hash.bitmap.nbytes <= 3.2 * count + 256


@pytest.mark.parametrize("route", DEDUP_STRATEGIES)
def test_matches_brute_force_on_edge_cases(spark, route):
    footer = "Subscribe to our made-up newsletter"
    boundary_lines = ["é" * 19, "é" * 20, "É" * 20, "only in two documents here"]
    rows = make_edge_case_rows() + [
        (n, f"{generate_text(n % 90, 36)}\n{footer}\n\t{footer.upper()} \r")
        for n in range(100, 400)
    ]
    rows += [
        (20, "\n".join(boundary_lines)),
        (21, "\n".join(boundary_lines)),
        (21, "\n".join(boundary_lines)),
        (22, "\n".join(boundary_lines[:2])),
    ]
    actual_rows = (
        DEDUP_STRATEGIES[route]
        .apply(with_conflicting_columns(documents(spark, rows)))
        .collect()
    )
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual_rows],
        brute_force(rows),
    )
    samples.assert_conflicting_columns_preserved(actual_rows)


@pytest.mark.parametrize("route", DEDUP_STRATEGIES)
@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 30))]])
def test_handles_input_without_duplicate_lines(spark, route, rows):
    actual_df = DEDUP_STRATEGIES[route].apply(documents(spark, rows))
    assert_rows_equal(
        actual_df.select("doc_id", "text", "n_lines", "n_dropped"), brute_force(rows)
    )


def test_query_matches_reference_sql_without_shuffling_documents(spark, medium_dir):
    actual_df = queries.shared_lines(spark, medium_dir)
    assert "Exchange" not in actual_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        actual_df, fetch_sql_rows(queries.SHARED_LINES_SQL, medium_dir, "documents")
    )
