"""Schemas of the raw archive, the landing dataset and the delivery dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUTHOR = StructType(
    [
        StructField("id", LongType()),
        StructField("screen_name", StringType()),
        StructField("description", StringType()),
        StructField("location", StringType()),
        StructField("friends_count", IntegerType()),
        StructField("followers_count", IntegerType()),
        StructField("statuses_count", IntegerType()),
    ]
)

# One archived search result: the post with a snapshot of its author.
RAW_POST = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("lang", StringType()),
        StructField("full_text", StringType()),
        StructField("user", AUTHOR),
    ]
)

# The nine flat columns every collected post is reduced to.
FLAT_POST = StructType(
    [
        StructField("user_id", LongType()),
        StructField("text", StringType()),
        StructField("created_date", DateType()),
        StructField("screen_name", StringType()),
        StructField("user_description", StringType()),
        StructField("user_location", StringType()),
        StructField("following_count", IntegerType()),
        StructField("followers_count", IntegerType()),
        StructField("user_post_count", IntegerType()),
    ]
)

# Landing: the flat columns plus the searched keyword.
LANDING = StructType(FLAT_POST.fields + [StructField("hashtag", StringType())])

DATE_PARTS = [
    StructField("post_year", IntegerType()),
    StructField("post_month", IntegerType()),
    StructField("post_day", IntegerType()),
]

# Delivery, in the order it is read back: the partition column `hashtag` comes last.
DELIVERY = StructType(FLAT_POST.fields + DATE_PARTS + [StructField("hashtag", StringType())])

# Raw posts with the archive coordinates of the JSON line they came from.
PAYLOAD_POST = StructType(
    [StructField("archive_file", StringType()), StructField("line_no", IntegerType())]
    + RAW_POST.fields[:2]
    + RAW_POST.fields[3:]
)

SEARCH_RUN = StructType(
    [
        StructField("run_id", LongType()),
        StructField("keyword", StringType()),
        StructField("lang", StringType()),
        StructField("run_date", DateType()),
        StructField("since_id", LongType()),
        StructField("max_posts", IntegerType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampType()),
    ]
)

LANDING_COLUMNS = [f.name for f in LANDING.fields]
DELIVERY_COLUMNS = [f.name for f in DELIVERY.fields]
FLAT_COLUMNS = [f.name for f in FLAT_POST.fields]


class SchemaMismatch(ValueError):
    """Rows cannot be bound to a declared schema."""


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to ``schema``: columns by name, in the schema's order, with its types.

    A declared column that is missing is an error, and so is a value that does not fit its
    type (an overflowing count, for instance) whatever the session's ANSI setting: Spark's
    ``DataFrame.to`` only widens safely and fails at run time on overflow.  Extra columns are an
    error too, so a partition or tag column can never be dropped silently.
    """
    have = {c.lower(): c for c in df.columns}
    want = [f.name for f in schema.fields]
    missing = [c for c in want if c.lower() not in have]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")
    extra = [c for c in df.columns if c.lower() not in {w.lower() for w in want}]
    if extra:
        raise SchemaMismatch(f"undeclared columns: {extra}")
    selected = df.select([F.col(have[c.lower()]).alias(c) for c in want])
    for field, actual in zip(schema.fields, selected.schema.fields):
        if _narrowing(actual.dataType, field.dataType):
            selected = selected.withColumn(field.name, _checked_narrow(field.name, field.dataType))
    return selected.to(schema)


def _narrowing(src, dst) -> bool:
    order = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}
    s, d = src.simpleString(), dst.simpleString()
    return s in order and d in order and order[s] > order[d]


def _checked_narrow(name: str, dtype) -> F.Column:
    """Narrow an integral column, raising on a value outside the target range."""
    bits = {"tinyint": 8, "smallint": 16, "int": 32}[dtype.simpleString()]
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    c = F.col(name)
    return (
        F.when(c.isNull() | c.between(lo, hi), c)
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"value out of range for {name} ({dtype.simpleString()}): "), c.cast("string"))
            )
        )
        .cast(dtype)
    )
