"""Account mentions: '@' after a non-word ASCII character, then 1 to 15 ASCII word characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '@' first, then a look-behind for the character before it, so other positions fail at once.
MENTION_PATTERN = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"
MAX_HANDLE = 15


def mentions(text: Column) -> Column:
    """Distinct lower-cased handles mentioned in ``text`` (a retweet prefix 'RT @x:' counts)."""
    runs = F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1)
    short = F.filter(runs, lambda r: F.length(r) <= MAX_HANDLE)
    return F.array_distinct(F.transform(short, lambda r: F.lower(r)))
