"""Privacy requests: archive, landing and delivery without the rows of named accounts.

The cleaned datasets are written to new folders, in which no file holds an erased row.  The old
datasets stay as they are until readers have switched; deleting them, which the request
demands, is up to their owner.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tagharvest import config, schemas
from tagharvest.operators.erasure import author_ids, without_authors
from tagharvest.session import get_session
from tagharvest.sources import storage


def erase_authors(
    spark: SparkSession, archive: DataFrame, landing: DataFrame, delivery: DataFrame, handles: Iterable[str], target: str
) -> dict[str, int]:
    """Write ``archive``, ``landing`` and ``delivery`` under ``target`` without the authors
    who ever used one of ``handles`` in any of the three.

    Handles match in any ASCII case.  Returns the number of erased rows per dataset.
    """
    handles = list(handles)
    datasets = {
        "archive": (archive, "user.id", "user.screen_name"),
        "landing": (landing, "user_id", "screen_name"),
        "delivery": (delivery, "user_id", "screen_name"),
    }
    found = reduce(DataFrame.union, [author_ids(*columns, handles) for columns in datasets.values()])
    staged = config.scratch_path(spark, "erased-authors")
    found.distinct().write.parquet(staged)
    authors = spark.read.schema("erased_author bigint").parquet(staged)

    kept = {name: without_authors(*columns, handles, authors) for name, columns in datasets.items()}
    kept["archive"].write.parquet(f"{target}/archive")
    storage.write_landing(kept["landing"], f"{target}/landing")
    storage.write_delivery(kept["delivery"].select(*schemas.DELIVERY_COLUMNS), f"{target}/delivery")
    return {name: rows.count() - spark.read.parquet(f"{target}/{name}").count() for name, (rows, *_) in datasets.items()}


def main(argv: list[str] | None = None) -> int:
    """``python -m tagharvest.plans.erase HANDLE ... --archive PATH --landing PATH --delivery PATH --target PATH``."""
    parser = argparse.ArgumentParser(description="Write the datasets anew without the rows of the named accounts.")
    parser.add_argument("handles", nargs="+")
    parser.add_argument("--archive", required=True)
    parser.add_argument("--landing", required=True)
    parser.add_argument("--delivery", required=True)
    parser.add_argument("--target", required=True, help="new folder for the cleaned datasets")
    args = parser.parse_args(argv)
    spark = get_session("erase-authors")
    erased = erase_authors(
        spark,
        storage.read_posts(spark, args.archive),
        storage.read_landing(spark, args.landing),
        storage.read_delivery(spark, args.delivery),
        args.handles,
        args.target,
    )
    for name, rows in erased.items():
        print(f"{name}: {rows} rows erased")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
