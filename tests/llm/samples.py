"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithscope.plans.shapes import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = """anchor band bucket carried cleaned cleaned_ cut document draw dropped end fingerprint good group ids
    key label n order origin priority row shard size slot start starts text_key value words""".split()

_SYLLABLES = "ba do fi gu ka le mi no pu ra se ti vo wa zu é ñor stra".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, num_words, words_per_line)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows, a duplicate ID and extreme IDs."""
    shared_text = generate_text(1, 70)
    return [
        (1, shared_text, "en", "web"),
        (1, shared_text, "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, "web"),
        (4, " \t\r\n\x0b\x0c\n", "en", None),
        (None, f"{shared_text}\n{generate_text(2, 30)}", None, None),
        (None, None, None, None),
        (5, f"{generate_text(3, 60)}\n{shared_text}", "de", "books"),
        (5, generate_text(4, 80), "de", "books"),
        (6, generate_text(5, 40_000), "en", "books"),
        (7, "a" * 70_000, "en", "web"),
        (8, "one", "en", "Web"),
        (9, "日本語のテキスト 🙂 no-break\x00nul\x1c İstanbul ẞ", "ja", "网"),
        (-(2**62), f"  {shared_text.upper()}\r", "en", "web"),
        (2**63 - 1, f"{shared_text}\n\n{shared_text}", "en", "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    return create_local_df(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in INTERNAL_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def fetch_sql_rows(query: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return conn.sql(query).fetchall()
