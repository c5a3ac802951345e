"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithscope.llm import bloom, queries
from kithscope.llm.identifiers import find_identifiers
from kithscope.llm.sanitising import Sanitiser
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, without_broadcasts


def extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def is_card(found: str) -> bool:
    digits = extract_digits(found)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+- (aé1",
    "x.y",
    "255",
    "256",
    "0000",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (202) 555-0142",
    "b@c.d",
]


def reference_identifiers(text: str) -> list[tuple]:
    rules = REFERENCE_RULES.items()
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == reference_identifiers(text)


def test_search_is_not_quadratic_on_long_runs():
    text = " ".join(run * 300_000 for run in ("a", "7", "@", "+1", "-."))
    assert find_identifiers(f"{text} me@example.org") == [
        ("email", len(text) + 1, len(text) + 15)
    ]


def make_pii_documents() -> list[tuple]:
    filler_rows = [
        (n, f"write to the baker or the marshal on day {n}") for n in range(100, 160)
    ]
    return [
        (1, "write to Quillon at q.b@example.org or the baker"),
        (2, "é Marwick or Quillon, the baker: Q.B@example.org"),
        (3, "the baker marwick q.b@example.org"),
        (4, "write to Zebedee on 203.0.113.7"),
        (5, "meet at noon"),
        *filler_rows,
    ]


@pytest.mark.parametrize("filter_words", [1, bloom.MOST_WORDS])
def test_generalises_or_redacts_only_identifying_terms(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MOST_WORDS", filter_words)
    expected = dict(make_pii_documents()) | {
        1: "write to [REDACTED] at [EMAIL] or the baker",
        2: "é mar* or [REDACTED], the baker: [EMAIL]",
        3: "the baker mar* [EMAIL]",
        4: "write to [REDACTED] on [IP]",
    }
    assert_rows_equal(
        Sanitiser()
        .apply(documents(spark, make_pii_documents()))
        .select("doc_id", "text"),
        expected.items(),
    )


def test_masks_term_disclosing_protected_topic_even_when_topic_is_absent(spark):
    rows = [
        (1, "Gout needs colchicine"),
        (2, "colchicine for gout"),
        (3, "I take colchicine"),
        (4, "a drug store"),
    ]
    rows += [(n, "the drug needs water") for n in range(10, 40)]
    sanitiser = Sanitiser(
        ("gout",),
        max_disclosure=0.7,
        generalise=lambda term: "drug" if term == "colchicine" else "",
    )
    with without_broadcasts(spark):
        texts = dict(
            sanitiser.apply(documents(spark, rows)).select("doc_id", "text").collect()
        )
    assert texts == dict(rows) | {
        1: "[PROTECTED] needs drug",
        2: "drug for [PROTECTED]",
        3: "I take drug",
    }


def test_masks_name_regardless_of_distance_from_email_address(spark):
    body = "thank you for the letter that came here last week"
    messages = [f"Quillon {body} {n} q@example.org" for n in range(2)]
    messages += [f"{body} {n} Marwick m@example.org" for n in range(4)] + [
        f"Marwick {body} m@example.org"
    ]
    messages += [
        f"{greeting} {body} {n} ysolde@example.org"
        for n, greeting in enumerate(["Ysolde", "Ysolde", "", ""])
    ]
    rows = list(enumerate(messages + [f"{body} {n % 4}" for n in range(60)]))
    expected = [
        (doc_id, re.sub("Quillon|Marwick|Ysolde", "[REDACTED]", text))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, re.sub(r"\S+@\S+", "[EMAIL]", text)) for doc_id, text in expected
    ]
    assert_rows_equal(
        Sanitiser().apply(documents(spark, rows)).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize(
    ("max_disclosure", "chance_word"), [(0.98, "marmalade"), (0.4, "mar*")]
)
def test_single_document_entities_use_smoothed_disclosure_estimate(
    spark, max_disclosure, chance_word
):
    rows = [(1, "Zebedee sells marmalade: z@example.org, 203.0.113.7")]
    rows += [(n, "the market sells bread") for n in range(10, 70)]
    sanitised_df = (
        Sanitiser(max_disclosure=max_disclosure)
        .apply(documents(spark, rows))
        .select("doc_id", "text")
    )
    assert_rows_equal(
        sanitised_df,
        (dict(rows) | {1: f"[REDACTED] sells {chance_word}: [EMAIL], [IP]"}).items(),
    )


def test_edge_case_rows_and_overlapping_spans(spark):
    pii_rows = [
        (None, "🙂 +1 203.0.113.77 x"),
        (2, "a@example.org Wyn"),
        (2, "a@example.org Wyn"),
    ]
    rows = (
        Sanitiser()
        .apply(
            with_conflicting_columns(documents(spark, make_edge_case_rows() + pii_rows))
        )
        .collect()
    )
    expected = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()] + [
        (None, "🙂 [PHONE] x"),
        *[(2, "[EMAIL] Wyn")] * 2,
    ]
    assert_rows_equal([(row.doc_id, row.text) for row in rows], expected)
    assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert Sanitiser().apply(documents(spark, [])).collect() == []


def test_personal_data_query_lists_direct_identifiers_first(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        spans, row = reference_identifiers(text), rows_by_id.pop(doc_id)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.spans.startswith(formatted_spans) and bool(row.spans) == bool(spans)
    assert not rows_by_id
