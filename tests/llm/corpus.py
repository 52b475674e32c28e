"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "anchor bucket cell component count digest doc_tokens draw ids kept n_shingles n_tokens n_words notices "
    "original position probability queue rank row sampled Score secrets shard tokens topic vector a.b"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, padding missing trailing fields with nulls."""
    return create_local_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def random_text(rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)
