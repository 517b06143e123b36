"""Release delivered posts without account names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagharvest.functions.mentions import MENTION_PATTERN

MASK = "@user"
_BLOCK = 64


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value, as hexadecimal digits; null stays null.

    Equal values get equal pseudonyms for one secret, and nobody can compute them without it.
    """
    if not secret:
        raise ValueError("a release needs a secret that is not empty")
    key = secret.encode()
    if len(key) > _BLOCK:
        raise ValueError(f"the secret has more than {_BLOCK} bytes")
    key = key.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def shared_posts(delivered: DataFrame, secret: str) -> DataFrame:
    """``author, text, created_date, hashtag`` of every delivered row, with pseudonyms for authors
    and every mentioned account masked."""
    return delivered.select(
        pseudonym(F.col("user_id"), secret).alias("author"),
        F.regexp_replace("text", MENTION_PATTERN, MASK).alias("text"),
        "created_date",
        "hashtag",
    )


def share_delivery(delivered: DataFrame, release: str, secret: str) -> None:
    """Write the release as a new dataset of its own."""
    shared_posts(delivered, secret).write.mode("errorifexists").parquet(release)
