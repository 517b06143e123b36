"""Remove the rows of named authors, whatever handle they used at the time."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lower(text: str | Column) -> Column:
    """ASCII letters lower-cased; handles have no others."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_handle(handle: str, handles: Iterable[str]) -> Column:
    """Whether column ``handle`` is one of ``handles``; false for null."""
    return F.coalesce(_lower(handle).isin([_lower(F.lit(h)) for h in handles]), F.lit(False))


def author_ids(rows: DataFrame, author: str, handle: str, handles: Iterable[str]) -> DataFrame:
    """Column ``erased_author``: the ids in column ``author`` that stand beside one of ``handles``."""
    found = rows.where(has_handle(handle, handles)).select(F.col(author).alias("erased_author"))
    return found.where("erased_author is not null").distinct()


def without_authors(rows: DataFrame, author: str, handle: str, handles: Iterable[str], authors: DataFrame) -> DataFrame:
    """``rows`` without those of ``authors(erased_author)`` and without those under ``handles``.

    Rows without an author stay, and so do texts that only mention a handle.
    """
    others = rows.where(~has_handle(handle, handles))
    return others.join(authors, F.col(author) == F.col("erased_author"), "left_anti")
