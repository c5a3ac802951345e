"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing, tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the dataset directory, and all but the last preserve
the input columns. Each stage's output is written to Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from kithscope.llm import simhash, tokenizing
from kithscope.llm.corpus import staged
from kithscope.llm.line_dedup import LineDedup
from kithscope.llm.queries import STANDARD_MIX, read
from kithscope.llm.resampling import Resampler
from kithscope.plans.workspace import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling. Documents with null or blank text are also dropped."""
    return Resampler().keep(docs, read(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars`. Documents with no lines left are kept with empty text."""
    cleaned = LineDedup(min_chars=20, min_documents=3).apply(docs, with_counts=False)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Exact duplicates form a group, as do all documents with empty text."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to weights that cycle through 1, 2, 3. Upsampled rows keep their doc_id."""
    return STANDARD_MIX.apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into (doc_id, lang, source, token_ids, n_tokens). Null or empty text yields no tokens."""
    encoded = tokenizing.encode(docs, tokenizing.Vocabulary.load())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``, keeping their results under ``spark.checkpoint.dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = staged(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
