"""Delivery, catalog and monthly jobs.

Each job starts from the existing datasets of a data folder: ``landing_posts`` is the landing
dataset and ``delivered_posts`` the delivery dataset as earlier runs left them.  Writable
copies are published under the session's checkpoint folder, and the result is read back
through Spark's catalog, as SQL users see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagharvest import config, schemas
from tagharvest.jobs import tables
from tagharvest.jobs.sql_snippets import KEYWORDS
from tagharvest.plans import collect as collect_plan
from tagharvest.plans import deliver as plan
from tagharvest.plans import monthly
from tagharvest.sources import catalog, storage

DATABASE = "tagharvest"


def _publish_existing_delivery(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    delivery = config.scratch_path(spark, "delivery")
    table = config.unique_name("delivery")
    name = plan.publish_delivery(spark, tables.delivered_posts(spark, data_dir), delivery, DATABASE, table)
    return delivery, name


def deliver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-mode delivery of all of landing over the existing delivery, then catalog it."""
    delivery, name = _publish_existing_delivery(spark, data_dir)
    plan.deliver_posts(spark, tables.table_path(data_dir, "landing_posts"), delivery, "replace", table=name.split(".")[1], database=DATABASE)
    return catalog.read_table(spark, name)


def deliver_posts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode delivery (all of landing appended again) over the existing delivery."""
    delivery, name = _publish_existing_delivery(spark, data_dir)
    plan.deliver_posts(spark, tables.table_path(data_dir, "landing_posts"), delivery, "append", table=name.split(".")[1], database=DATABASE)
    return catalog.read_table(spark, name)


def register_delivery_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivery dataset, register it as a partitioned table and select it."""
    _, name = _publish_existing_delivery(spark, data_dir)
    return catalog.read_table(spark, name)


def sync_new_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the delivery table, deliver landing into its directory, then sync partitions."""
    delivery, name = _publish_existing_delivery(spark, data_dir)
    rows = plan.delivery_rows(tables.landing_posts(spark, data_dir))
    storage.write_delivery(rows, delivery, mode="append")
    catalog.sync_partitions(spark, name)
    return catalog.read_table(spark, name)


def query_delivery_hashtag(spark: SparkSession, data_dir: str, hashtag: str = "GRIPE") -> DataFrame:
    """SQL over the cataloged delivery for one hashtag; only its partition is read."""
    _, name = _publish_existing_delivery(spark, data_dir)
    return catalog.query_hashtag(spark, name, hashtag)


def monthly_run(spark: SparkSession, data_dir: str, run_date: str = "2024-03-01") -> DataFrame:
    """One scheduled month end to end: collect five keywords since the run date into landing,
    deliver all of landing by hashtag (replace mode) and refresh the SQL table."""
    landing = config.scratch_path(spark, "landing")
    storage.write_landing(tables.landing_posts(spark, data_dir), landing)
    delivery, name = _publish_existing_delivery(spark, data_dir)
    collect_plan.collect_posts(tables.raw_posts(spark, data_dir), since=run_date, landing=landing)
    plan.deliver_posts(spark, landing, delivery, "replace", table=name.split(".")[1], database=DATABASE)
    return catalog.read_table(spark, name)


def monthly_run_on_paths(spark: SparkSession, data_dir: str, run_dates: tuple[str, ...] = ("2024-05-01", "2024-06-01")) -> DataFrame:
    """Scheduled months in order on new landing, delivery and table; the table after the last one."""
    landing, delivery = config.scratch_path(spark, "landing"), config.scratch_path(spark, "delivery")
    table = f"{DATABASE}.{config.unique_name('monthly')}"
    for run_date in run_dates:
        monthly.run_month(spark, tables.table_path(data_dir, "raw_posts"), landing, delivery, table, run_date)
    return catalog.read_table(spark, table)


def delivery_file_sizes(spark: SparkSession, data_dir: str, files: int = 5) -> DataFrame:
    """Files, rows and bytes per hashtag of a delivery written by ``files`` tasks."""
    delivery = config.scratch_path(spark, "delivery")
    storage.write_delivery(tables.delivered_posts(spark, data_dir), delivery, files=files)
    return storage.delivery_files(spark, delivery)


def write_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the five keywords (no date bound), add date parts and write them by hashtag
    into a new delivery folder; read the 13 delivery columns back."""
    delivery = config.scratch_path(spark, "delivery")
    rows = plan.delivery_rows(collect_plan.collect_posts(tables.raw_posts(spark, data_dir)))
    storage.write_delivery(rows, delivery, mode="replace")
    return storage.read_delivery(spark, delivery)


def compact_landing(spark: SparkSession, data_dir: str, files: int = 5) -> DataFrame:
    """Rewrite the landing table into at most ``files`` files and switch the table to them.

    Landing is published as a table, rewritten into a new folder, and the table is pointed at
    that folder only after Spark has committed every new file; the old files stay untouched.
    """
    landing = config.scratch_path(spark, "landing")
    storage.write_landing(tables.landing_posts(spark, data_dir), landing)
    table = f"{DATABASE}.{config.unique_name('landing')}"
    catalog.create_database(spark, DATABASE)
    spark.sql(f"CREATE TABLE {table} ({catalog.ddl(schemas.LANDING)}) USING parquet LOCATION '{landing}'")
    target = config.scratch_path(spark, "landing-compact")
    storage.compact(spark, landing, target, schemas.LANDING, files)
    catalog.point_table_at(spark, table, target)
    return spark.table(table)


_DELIVERY_SELECT = """
SELECT user_id, text, created_date, screen_name, user_description, user_location, following_count,
       followers_count, user_post_count, CAST(year(created_date) AS INT) AS post_year,
       CAST(month(created_date) AS INT) AS post_month, CAST(day(created_date) AS INT) AS post_day, hashtag
"""

# Reference SQL (DuckDB) for the delivery and catalog jobs.
DELIVER_POSTS_SQL = f"""
SELECT * FROM delivered_posts WHERE hashtag NOT IN (SELECT hashtag FROM landing_posts)
UNION ALL {_DELIVERY_SELECT} FROM landing_posts
"""
DELIVER_POSTS_APPEND_SQL = f"SELECT * FROM delivered_posts UNION ALL {_DELIVERY_SELECT} FROM landing_posts"
REGISTER_DELIVERY_TABLE_SQL = "SELECT * FROM delivered_posts"
SYNC_NEW_PARTITIONS_SQL = DELIVER_POSTS_APPEND_SQL
QUERY_DELIVERY_HASHTAG_SQL = "SELECT * FROM delivered_posts WHERE hashtag = 'GRIPE'"
COMPACT_LANDING_SQL = "SELECT * FROM landing_posts"


def _monthly_run_sql() -> str:
    from tagharvest.jobs.collect import _collect_sql

    collected = _collect_sql(KEYWORDS, "2024-03-01")
    new_landing = f"SELECT * FROM landing_posts UNION ALL ({collected})"
    return f"""
WITH nl AS ({new_landing})
SELECT * FROM delivered_posts WHERE hashtag NOT IN (SELECT hashtag FROM nl)
UNION ALL {_DELIVERY_SELECT} FROM nl
"""


MONTHLY_RUN_SQL = _monthly_run_sql()


def _monthly_run_on_paths_sql() -> str:
    from tagharvest.jobs.collect import _collect_sql

    runs = " UNION ALL ".join(f"({_collect_sql(KEYWORDS, day)})" for day in ("2024-05-01", "2024-06-01"))
    return f"{_DELIVERY_SELECT} FROM ({runs})"


MONTHLY_RUN_ON_PATHS_SQL = _monthly_run_on_paths_sql()


def _write_delivery_sql() -> str:
    from tagharvest.jobs.collect import COLLECT_ALL_SQL

    return f"{_DELIVERY_SELECT} FROM ({COLLECT_ALL_SQL})"


WRITE_DELIVERY_SQL = _write_delivery_sql()
