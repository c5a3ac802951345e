"""Predefined queries that run each operator with production settings on the tables in a dataset directory.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding). Long outputs are reported as SHA-256 digests, so that two runs are cheap to compare.
Where a query can be expressed in SQL, the constant next to it holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from kithscope.llm import (
    identifiers,
    pivot_search,
    quality_rules,
    simhash,
    tokenizing,
    training_shards,
)
from kithscope.llm.line_dedup import LineDedup
from kithscope.llm.mixing import SourceMix, cyclic_weights
from kithscope.llm.passage_dedup import PassageDedup
from kithscope.llm.resampling import Resampler
from kithscope.llm.sanitising import Sanitiser
from kithscope.plans.workspace import new_scratch_path

STANDARD_MIX = SourceMix(cyclic_weights([1, 2, 3]), scale=1.0, max_copies=3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every twentieth embedding, with components scaled by 64 and floored."""

    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * 64
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    return pivot_search.top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's direct identifiers and list all its PII spans, including indirect identifiers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        Sanitiser()
        .find(read(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *(
                size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in identifiers.FINDERS
            ),
            sha2(format_spans(filter_spans(*identifiers.FINDERS)), 256).alias(
                "base_sha256"
            ),
            format_spans(col("spans")).alias("spans"),
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = tokenizing.Vocabulary.load()
    encoded_df = tokenizing.encode(
        read(spark, data_dir, "documents"), vocabulary, id_bytes=4
    )
    return tokenizing.decode(encoded_df, vocabulary, id_bytes=4).select(
        "doc_id",
        expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    evaluated_df = quality_rules.judge(read(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    plan_df = STANDARD_MIX.plan(read(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking at Hamming distance 2 or less."""
    groups_df = simhash.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled sequences of 2048 ids, under ``spark.checkpoint.dir``, and list them."""
    docs = read(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "shards")
    return training_shards.write_shards(
        docs,
        tokenizing.Vocabulary.load(),
        output_dir,
        key="epoch-1",
        sequence_length=2048,
    )


def resampled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether resampling keeps it."""
    return Resampler().judge(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of 50 bytes or more that appear in an earlier document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return (
        PassageDedup(min_bytes=50)
        .apply(read(spark, data_dir, "documents"))
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            (n_bytes - octet_length("kept")).alias("n_removed"),
            size("removed").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines shared by three or more documents from all but the last."""
    deduplicated_df = LineDedup(min_chars=20, min_documents=3).apply(
        read(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = r"""
WITH split AS (SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
               FROM documents),
lines AS (SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
           GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc, doc_id
"""
