"""tagharvest: turn archives of public health-hashtag posts into analysis-ready tables on Spark.

The library reads archived search results (typed Parquet or raw JSON lines), selects posts
by hashtag, language and date, caps them per keyword, flattens post and author fields into a
typed landing dataset, adds calendar columns and publishes a hashtag-partitioned delivery table
that Spark SQL can query.  Every step is a DataFrame transformation; I/O happens only at the
edges (``sources``), and multi-step jobs live in ``plans`` and ``streaming``.
"""

__all__ = ["config", "schemas"]
