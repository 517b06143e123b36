"""Take over landing and delivery datasets that use the former, Portuguese column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tagharvest import schemas
from tagharvest.plans.deliver import delivery_rows
from tagharvest.sources import catalog, storage

# Former column names and today's.
FORMER_NAMES = {
    "ID_USUARIO": "user_id",
    "TWEET": "text",
    "DATA_CRIACAO": "created_date",
    "USUARIO": "screen_name",
    "DESCRICAO_DO_USUARIO": "user_description",
    "LOCALIZACAO_DO_USUARIO": "user_location",
    "SEGUINDO": "following_count",
    "SEGUIDORES": "followers_count",
    "NUMERO_TOTAL_DE_TWEETS": "user_post_count",
    "ANO_DO_TWEET": "post_year",
    "MES_DO_TWEET": "post_month",
    "DIA_DO_TWEET": "post_day",
    "HASHTAG_PESQUISADA": "hashtag",
}


def read_former(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A dataset with former column names, in any case, as ``schema``.

    Hashtags are read as text, so '007' stays as written.  A missing column is an error.
    """
    former = {new: old for old, new in FORMER_NAMES.items()}
    declared = StructType([StructField(former[f.name], f.dataType) for f in schema.fields])
    present = {name.upper() for name in spark.read.parquet(path).columns}
    missing = [name for name in declared.fieldNames() if name not in present]
    if missing:
        raise schemas.SchemaMismatch(f"{path} lacks the columns {missing}")
    rows = spark.read.schema(declared).parquet(path).select(*declared.fieldNames()).toDF(*schema.fieldNames())
    return storage.with_empty_hashtags(rows)


def migrate(
    spark: SparkSession, former_landing: str, former_delivery: str, landing: str, delivery: str, database: str, table: str
) -> str:
    """Write new landing and delivery datasets and register the delivery as ``database.table``.

    Landing keeps every row.  The delivery holds the landing rows of each hashtag that landing
    has, so rows that former deliveries repeated are there once, and the former delivery's
    rows of all other hashtags.  The former datasets stay untouched.  Returns the table's name.
    """
    storage.write_landing(read_former(spark, former_landing, schemas.LANDING), landing)
    landed = storage.read_landing(spark, landing)
    only_delivered = read_former(spark, former_delivery, schemas.DELIVERY).join(
        landed.select("hashtag").distinct(), "hashtag", "left_anti"
    )
    rows = delivery_rows(landed).unionByName(only_delivered)
    storage.write_delivery(rows, delivery)
    return catalog.register_table(spark, delivery, database, table)
