"""Surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of the unknown member, referenced by facts with no matching dimension row.
UNKNOWN_KEY = "-1"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the columns cast to strings and joined by `-`. Nulls become empty strings."""
    parts = ", ".join(f"coalesce(cast(`{column}` AS string), '')" for column in columns)
    return F.expr(f"md5(concat_ws('-', {parts}))")


def key_or_unknown(key: Column | str) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def text_identity(column: str) -> Column:
    """Return a fingerprint of at most 32 bytes for comparing strings without shuffling the full text.

    Strings shorter than 32 bytes are cast to binary; all others are hashed with SHA-256.
    """
    quoted_col = f"`{column}`"
    return F.expr(
        f"if(octet_length({quoted_col}) < 32, cast({quoted_col} AS binary), unhex(sha2({quoted_col}, 256)))"
    )
