"""Information-theoretic sanitisation of personal data (based on Sanchez and Batet, "C-sanitized", 2016).

Redacting an address is not enough if another term, such as a rare name, can still re-identify its owner. An
entity c has information content -log p(c), of which a term t discloses log(p(c | t) / p(c)), their pointwise
mutual information. All probabilities are relative document frequencies. A term that exceeds the disclosure
threshold for any entity is generalised to a broader term, or redacted if that also exceeds the threshold.

The text column is scanned three times and never shuffled: to extract entities and co-occurring terms, to
compute the document frequencies of those terms, and to locate the risky ones.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from kithscope.llm import identifiers
from kithscope.llm.arrays import (
    flatten,
    lengths_to_offsets,
    positions_to_rows,
    find_run_starts,
    split_batches,
    unflatten,
)
from kithscope.llm.bloom import BloomFilter
from kithscope.llm.characters import (
    LETTER,
    classify_bytes,
    mark_class_boundaries,
    is_continuation,
)
from kithscope.llm.corpus import (
    doc_id_as_long,
    prepare_workers,
    text_key,
    valid_text_bytes,
    join_document_result,
)
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import (
    materialize,
    materialize_counted,
    materialized,
    release,
)

REDACTION_MARKER = "[REDACTED]"

_COUNTS_PER_TASK = 200_000
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)


def by_prefix(term: str) -> str:
    """Generalise a term to its first three characters, as for postcodes and names. Return "" for short terms."""
    return f"{term[:3]}*" if len(term) > 3 else ""


class _Terms:
    """A batch of texts tokenised into terms (lower-cased alphanumeric runs), in order of occurrence."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = flatten(texts)
        in_term = classify_bytes(self._data) >= LETTER
        boundaries = np.flatnonzero(mark_class_boundaries(in_term, self._offsets))
        self._bounds = np.stack([boundaries[:-1], boundaries[1:]])[
            :, in_term[boundaries[:-1]]
        ]
        encoded = unflatten(
            self._data[in_term], lengths_to_offsets(self._bounds[1] - self._bounds[0])
        ).dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
        self.names: list[str] = lowercased.to_numpy(zero_copy_only=False).tolist()
        self.codes, self.rows = encoded.indices.to_numpy(), positions_to_rows(
            self._offsets, self._bounds[0]
        )

    @cached_property
    def spans(self) -> np.ndarray:
        """Start and end offsets of every term, in code points relative to the start of its text."""
        char_offsets = lengths_to_offsets(~is_continuation(self._data))
        return char_offsets[self._bounds] - char_offsets[self._offsets[self.rows]]

    def of(self, row: int) -> np.ndarray:
        """Return the indices of the terms in the given row."""
        return np.arange(*np.searchsorted(self.rows, [row, row + 1]))

    def outside(self, row: int, entities: list[tuple[str, int, int]]) -> np.ndarray:
        """Return the indices of the row's terms that are not fully contained in an entity span."""
        term_indices = self.of(row)
        (starts, ends), is_outside = self.spans[:, term_indices], np.ones(
            len(term_indices), bool
        )
        for _, start, end in entities:
            is_outside[
                np.searchsorted(starts, start) : np.searchsorted(ends, end, "right")
            ] = False
        return term_indices[is_outside]


@dataclass(frozen=True)
class Sanitiser:
    """Detects protected entities and risky terms, which disclose over `max_disclosure` of an entity's information.

    Entities are the direct `identifiers` plus the `protected` words or phrases, matched case-insensitively. A term
    co-occurs with an entity if it appears anywhere in the same document. `generalise` returns a term's broader
    term, or the empty string if there is none. Every occurrence of a risky term is masked.

    Rare terms get inflated disclosure scores from chance co-occurrence, so the estimate is smoothed for pairs
    seen in fewer than `min_support` distinct texts: each missing text contributes the broader term's disclosure,
    clamped between zero and the term's own disclosure.

    A null or empty text has no spans. Duplicate rows each count towards document frequency but only once towards
    support, and all get the same spans. A null doc_id is treated as a regular id.
    """

    protected: tuple[str, ...] = ()
    max_disclosure: float = 0.98
    min_support: int = 2
    generalise: Callable[[str], str] = by_prefix

    def find(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, text_key and spans per row. Each span is (kind, start, end, replacement), in code points.

        Spans are sorted by kind (email, ip, card, phone, protected, term) and then by start. Spans of
        different kinds may overlap.
        """
        prepare_workers(docs.sparkSession)
        texts = docs.select(
            doc_id_as_long(), text_key(), valid_text_bytes().alias("text")
        )
        schema = f"doc_id long, text_key long, spans {_SPANS_SCHEMA}, entities array<binary>, concepts array<string>"
        scanned, num_docs = materialize_counted(texts.mapInArrow(self._scan, schema))
        risky = self._revealing_concepts(texts, scanned, num_docs)
        doc_key = struct("doc_id", "text_key").alias("document")
        span = struct(lit("term").alias("kind"), "start", "end", "replacement")
        term_spans = (
            self._masked_terms(texts, risky)
            .groupBy(doc_key)
            .agg(collect_set(span).alias("added"))
        )
        spans = coalesce(concat("spans", sort_array("added")), "spans").alias("spans")
        return (
            scanned.select("*", doc_key)
            .join(term_spans, "document", "left")
            .select("doc_id", "text_key", spans)
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return every row with its `text` sanitised, along with the replaced `spans` (null if none)."""
        doc_spans = (
            self.find(docs)
            .filter(size("spans") > 0)
            .dropDuplicates(["doc_id", "text_key"])
        )
        sanitised_text = arrow_udf(_replace_spans, "string")(
            valid_text_bytes(), "spans"
        )
        return join_document_result(docs, doc_spans, "spans").withColumn(
            "text", sanitised_text
        )

    def _entities(self, text: str) -> list[tuple[str, int, int]]:
        spans = identifiers.find_identifiers(text)
        if self.protected:
            pattern = "|".join(
                map(re.escape, sorted(self.protected, key=len, reverse=True))
            )
            spans += [
                ("protected", *match.span())
                for match in re.finditer(rf"(?i)(?<!\w)(?:{pattern})(?!\w)", text)
            ]
        return spans

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            mask = pc.match_substring_regex(
                batch["text"], "" if self.protected else identifiers.PREFILTER_PATTERN
            )
            texts = batch["text"].filter(mask)
            terms = _Terms(texts)
            spans, hashes, concepts = ([[]] * len(batch) for _ in range(3))
            for text_index, row in enumerate(pc.indices_nonzero(mask).to_pylist()):
                text = texts[text_index].as_py().decode()
                if entities := self._entities(text):
                    spans[row] = [
                        (kind, start, end, f"[{kind.upper()}]")
                        for kind, start, end in entities
                    ]
                    canonical = {
                        identifiers.canonicalise(kind, text[start:end])
                        for kind, start, end in entities
                    }
                    hashes[row] = sorted(
                        xxhash.xxh3_128_digest(entity.encode()) for entity in canonical
                    )
                    concepts[row] = self._concepts(terms, text_index)
            yield (
                batch.drop_columns("text")
                .append_column("spans", pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)))
                .append_column("entities", pa.array(hashes, pa.list_(pa.binary())))
                .append_column("concepts", pa.array(concepts, pa.list_(pa.string())))
            )

    def _concepts(self, terms: _Terms, row: int) -> list[str]:
        """Return a row's terms and their broader terms. Includes terms inside entities, as document frequencies do."""
        names = [
            terms.names[code] for code in np.unique(terms.codes[terms.of(row)]).tolist()
        ]
        return sorted({*names, *map(self.generalise, names)} - {""})

    def _revealing_concepts(
        self, texts: DataFrame, scanned: DataFrame, num_docs: int
    ) -> DataFrame:
        pairs = self._close_pairs(texts, scanned, num_docs)
        fallbacks = pairs.selectExpr(
            "entity", "concept AS broader", "disclosure AS fallback"
        )
        score = col("disclosure")
        fallback_weight = greatest(1 - col("support") / self.min_support, lit(0.0))
        smoothed = score - fallback_weight * (
            score - least(score, coalesce("fallback", lit(0.0)))
        )
        risky_pairs = pairs.join(fallbacks, ["entity", "broader"], "left").filter(
            smoothed > self.max_disclosure
        )
        risky = materialize(risky_pairs.select("concept").distinct())
        release(pairs)
        return risky

    def _close_pairs(
        self, texts: DataFrame, scanned: DataFrame, num_docs: int
    ) -> DataFrame:
        """Materialize (entity, concept, broader, support, disclosure) for all pairs that can affect the result."""
        # A broader term with disclosure at or below this cannot keep a smoothed estimate above `max_disclosure`.
        min_disclosure = max(0.0, 1 - self.min_support * (1 - self.max_disclosure))

        def disclosure(joint_count_col: str, entity_count_col: str) -> Column:
            """Return the fraction of an entity's information a concept discloses; null if the entity is in all docs."""
            return 1 + try_divide(
                log(col(joint_count_col) / col("n_concept")),
                log(num_docs / col(entity_count_col)),
            )

        def generalise_batch(concepts: pa.Array) -> pa.Array:
            return pa.array(map(self.generalise, concepts.to_pylist()), pa.string())

        entity_docs = materialize(
            scanned.filter(size("entities") > 0)
            .groupBy("text_key")
            .agg(
                count("*").alias("copies"),
                *(first(name).alias(name) for name in ("entities", "concepts")),
            )
        )
        occurrences = entity_docs.select(
            "text_key", "copies", explode("concepts").alias("concept")
        )
        cooccurrence_counts = materialize(
            occurrences.groupBy("concept").agg(F.sum("copies").alias("n_with_any"))
        )
        # A concept's disclosure is highest for an entity found in exactly the documents where the concept co-occurs
        # with any entity. Use that upper bound to prune frequent concepts before joining them to entities.
        frequencies = cooccurrence_counts.join(
            self._document_frequencies(texts, cooccurrence_counts), "concept"
        )
        candidates = materialize(
            frequencies.filter(disclosure("n_with_any", "n_with_any") > min_disclosure)
            .select("concept", "n_concept")
            .withColumn("broader", arrow_udf(generalise_batch, "string")("concept"))
        )
        mentions = _distinct_mentions(entity_docs)
        pairs = materialize(
            lookup_join(occurrences, candidates, "concept")
            .join(mentions, "text_key")
            .filter(disclosure("n_entity", "n_entity") > min_disclosure)
            .groupBy("entity", "concept", "broader", "n_entity", "n_concept")
            .agg(F.sum("copies").alias("n_both"), count("*").alias("support"))
            .select(
                "entity",
                "concept",
                "broader",
                "support",
                disclosure("n_both", "n_entity").alias("disclosure"),
            )
            .filter(col("disclosure") > min_disclosure)
        )
        release(entity_docs, cooccurrence_counts, candidates, mentions)
        return pairs

    def _document_frequencies(self, texts: DataFrame, wanted: DataFrame) -> DataFrame:
        """Return corpus-wide (concept, n_concept) for the `wanted` concepts, plus any Bloom filter false positives."""
        bloom = texts.sparkSession.sparkContext.broadcast(
            BloomFilter.of(wanted, "concept")
        )

        def count_batch(batch: pa.RecordBatch) -> dict[str, int]:
            terms = _Terms(batch["text"])
            concepts = pa.array(
                terms.names + list(map(self.generalise, terms.names)), pa.string()
            ).dictionary_encode()
            names = concepts.dictionary.to_numpy(zero_copy_only=False)
            codes = concepts.indices.to_numpy().reshape(2, -1).take(terms.codes, axis=1)
            occurrences = np.sort(
                (codes.astype(np.int64) << 32 | terms.rows)[
                    bloom.value.may_hold(names)[codes]
                ]
            )
            unique_codes, counts = np.unique(
                occurrences[find_run_starts(occurrences)] >> 32, return_counts=True
            )
            return dict(zip(names[unique_codes], counts.tolist()))

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_counts = map(count_batch, split_batches(batches))
            for initial_counts in batch_counts:
                totals = Counter(initial_counts)
                while (
                    len(totals) < _COUNTS_PER_TASK
                    and (counts := next(batch_counts, None)) is not None
                ):
                    totals.update(counts)
                columns = [
                    pa.array(list(totals), pa.string()),
                    pa.array(list(totals.values()), pa.int64()),
                ]
                yield pa.record_batch(columns, ["concept", "n"])

        partial_counts = texts.select("text").mapInArrow(
            count_partition, "concept string, n long"
        )
        return partial_counts.groupBy("concept").agg(F.sum("n").alias("n_concept"))

    def _masked_terms(self, texts: DataFrame, risky: DataFrame) -> DataFrame:
        """Return the span and replacement for each occurrence of a risky term."""
        bloom = texts.sparkSession.sparkContext.broadcast(
            BloomFilter.of(risky, "concept")
        )

        def locate_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                terms = _Terms(batch["text"])
                is_candidate = bloom.value.may_hold(terms.names)[terms.codes]
                rows = np.unique(terms.rows[is_candidate]).tolist()
                non_entity = [
                    terms.outside(
                        row, self._entities(batch["text"][row].as_py().decode())
                    )
                    for row in rows
                ]
                hits = np.concatenate(
                    [
                        np.empty(0, np.int64),
                        *(idx[is_candidate[idx]] for idx in non_entity),
                    ]
                )
                names = [terms.names[code] for code in terms.codes[hits]]
                term_cols = [
                    pa.array(values, pa.string())
                    for values in (names, map(self.generalise, names))
                ]
                span_cols = [
                    *batch.drop_columns("text").take(terms.rows[hits]),
                    *terms.spans[:, hits].astype("i4"),
                ]
                yield pa.record_batch(
                    span_cols + term_cols,
                    ["doc_id", "text_key", "start", "end", "concept", "broader"],
                )

        schema = "doc_id long, text_key long, start int, end int, concept string, broader string"
        matches = materialize(texts.mapInArrow(locate_terms, schema))
        unsafe = risky.select(
            col("concept").alias("broader"), lit(True).alias("unsafe")
        )
        masked = lookup_join(
            lookup_join(matches, risky, "concept", "left_semi"),
            unsafe,
            "broader",
            "left",
            skew_of=matches,
        )
        has_safe_broader = isnull("unsafe") & (col("broader") != "")
        return masked.withColumn(
            "replacement",
            when(has_safe_broader, col("broader")).otherwise(REDACTION_MARKER),
        )


def _distinct_mentions(entity_docs: DataFrame) -> DataFrame:
    """Materialize (text_key, entity, n_entity), deduplicating entities that occur in exactly the same texts.

    Such entities have identical disclosure scores, so a long list of addresses is joined to its terms only once.
    """
    mentions = entity_docs.select(
        "text_key", "copies", explode("entities").alias("entity")
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), bit_xor("text_key").alias("texts")
    )
    with materialized(
        entities.groupBy("n_entity", "texts").agg(F.min("entity").alias("entity"))
    ) as representatives:
        return materialize(
            lookup_join(mentions, representatives, "entity").select(
                "text_key", "entity", "n_entity"
            )
        )


def _replace_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Substitute each span with its replacement. Overlapping spans are merged and use the first one's replacement."""

    def iter_fragments(text: str, spans: list[dict]) -> Iterator[str]:
        cursor = 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                yield text[cursor : span["start"]] + span["replacement"]
            cursor = max(cursor, span["end"])
        yield text[cursor:]

    pairs = zip(texts, span_lists.to_pylist())
    return pa.array(
        [
            "".join(iter_fragments(text.as_py().decode(), spans or []))
            for text, spans in pairs
        ],
        pa.string(),
    )
