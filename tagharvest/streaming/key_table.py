"""Keys that a stream has seen, kept in few files however many batches there are.

Every micro-batch writes one segment, partitioned by month.  After every ``FAN_IN`` segments of a
level, one segment of the next level takes their rows together, and readers use the largest
segments that cover the batches so far.  A repeated batch writes the same segments again, and
nothing is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_IN = 16


def cover(begin: int, end: int) -> list[tuple[int, int]]:
    """The fewest (level, number) segments that hold the batches from ``begin`` to before ``end``."""
    found = []
    while begin < end:
        level = 0
        while begin % FAN_IN ** (level + 1) == 0 and begin + FAN_IN ** (level + 1) <= end:
            level += 1
        found.append((level, begin // FAN_IN**level))
        begin += FAN_IN**level
    return found


def _read(spark: SparkSession, path: str, schema: str, segments: list[tuple[int, int]]) -> DataFrame:
    reader = spark.read.schema(f"{schema}, month date")
    return reduce(DataFrame.union, [reader.parquet(f"{path}/level-{level}-{number}") for level, number in segments])


def add_keys(keys: DataFrame, path: str, schema: str, batch_id: int, day: str = "day") -> None:
    """Store a batch's keys, and merge segments when a level is full.  Batches count from 0."""
    dated = keys.distinct().withColumn("month", F.trunc(day, "month"))
    dated.hint("rebalance", "month").write.partitionBy("month").mode("overwrite").parquet(f"{path}/level-0-{batch_id}")
    level, done = 1, batch_id + 1
    while done % FAN_IN**level == 0:
        number = done // FAN_IN**level - 1
        parts = [(level - 1, number * FAN_IN + i) for i in range(FAN_IN)]
        merged = _read(keys.sparkSession, path, schema, parts).distinct()
        merged.hint("rebalance", "month").write.partitionBy("month").mode("overwrite").parquet(f"{path}/level-{level}-{number}")
        level += 1


def read_keys(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """All keys of the batches up to ``batch_id``, with their ``month``; a key may repeat."""
    return _read(spark, path, schema, cover(0, batch_id + 1))


def batch_months(spark: SparkSession, path: str, schema: str, batch_id: int) -> list:
    """Months that one batch touched."""
    months = _read(spark, path, schema, [(0, batch_id)]).select("month").distinct()
    return [row.month for row in months.collect() if row.month is not None]
