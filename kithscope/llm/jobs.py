"""Jobs that read a Parquet table, apply an operator and write the result. Each fails if its output exists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from kithscope.llm import (
    pivot_search,
    quality_rules,
    simhash,
    tokenizing,
    training_shards,
)
from kithscope.llm.line_dedup import LineDedup
from kithscope.llm.mixing import SourceMix, cyclic_weights, named_weights
from kithscope.llm.passage_dedup import PassageDedup
from kithscope.llm.resampling import Resampler
from kithscope.llm.sanitising import Sanitiser
from kithscope.sources.sinks import write_table


def _write(df: DataFrame, output: str) -> DataFrame:
    return write_table(df, output, replace=False)


def filter_by_rules(
    spark: SparkSession, documents: str, output: str, *, reach: float = 4.0
) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source."""
    return _write(
        quality_rules.filter_by_quality(spark.read.parquet(documents), reach=reach),
        output,
    )


def resample(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    *,
    k: int | None = None
) -> DataFrame:
    """Keep the documents that are similar to those labelled as high quality."""
    return _write(
        Resampler(k).keep(spark.read.parquet(documents), spark.read.parquet(labels)),
        output,
    )


def sanitise(
    spark: SparkSession, documents: str, output: str, *, protected: Sequence[str] = ()
) -> DataFrame:
    """Mask personal data, protected words and the terms that reveal either."""
    return _write(
        Sanitiser(tuple(protected)).apply(spark.read.parquet(documents)), output
    )


def dedup_lines(
    spark: SparkSession, documents: str, output: str, *, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each line in only one document."""
    return _write(
        LineDedup(min_documents=min_documents).apply(spark.read.parquet(documents)),
        output,
    )


def dedup_passages(
    spark: SparkSession, documents: str, output: str, *, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that occur in an earlier document. Partially removed characters become U+FFFD."""
    deduped = PassageDedup(min_bytes).apply(spark.read.parquet(documents))
    return _write(
        deduped.withColumn("text", make_valid_utf8(col("kept").cast("string"))).drop(
            "kept"
        ),
        output,
    )


def dedup_documents(
    spark: SparkSession, documents: str, output: str, *, max_distance: int = 2
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return _write(
        simhash.drop_near_duplicates(
            spark.read.parquet(documents), max_distance=max_distance
        ),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    weights: Sequence[str] = (),
    scale: float = 1.0
) -> DataFrame:
    """Downsample and upsample documents to match the weights, each given as SOURCE=WEIGHT (equal by default)."""
    source_weights = {
        source: float(weight)
        for source, weight in (pair.rsplit("=", 1) for pair in weights)
    }
    source_mix = SourceMix(
        named_weights(source_weights) if source_weights else cyclic_weights([1]), scale
    )
    return _write(source_mix.apply(spark.read.parquet(documents)), output)


def tokenize(
    spark: SparkSession, documents: str, output: str, *, rank_file: str | None = None
) -> DataFrame:
    """Add each document's token ids."""
    return _write(
        tokenizing.encode(
            spark.read.parquet(documents), tokenizing.Vocabulary.load(rank_file)
        ),
        output,
    )


def write_shards(
    spark: SparkSession,
    documents: str,
    output: str,
    key: str,
    *,
    length: int = 2048,
    rank_file: str | None = None
) -> DataFrame:
    """Write the documents as binary shards of token sequences, in a training order determined by the key."""
    docs = spark.read.parquet(documents)
    vocabulary = tokenizing.Vocabulary.load(rank_file)
    return training_shards.write_shards(
        docs, vocabulary, output, key=key, sequence_length=length
    )


def search(
    spark: SparkSession, queries: str, candidates: str, output: str, *, k: int = 20
) -> DataFrame:
    """Find the top-k inner products between two (vec_id, vector) tables of integer vectors."""
    return _write(
        pivot_search.top_inner_products(
            *map(spark.read.parquet, (queries, candidates)), k
        ),
        output,
    )


_CLEANING_JOBS = (
    filter_by_rules,
    resample,
    sanitise,
    dedup_lines,
    dedup_passages,
    dedup_documents,
)
COMMANDS = {
    job.__name__.replace("_", "-"): job
    for job in (*_CLEANING_JOBS, mix, tokenize, write_shards, search)
}
