"""Influence of accounts: a mention by an influential account counts for more.

Influence is the share of attention of a reader who follows a random mention of the current
account with probability ``DAMPING``, and otherwise, or where there is none to follow, moves to
any account.  Such a ranking is proportional to the sum of ``(DAMPING * mentions) ** k`` applied
to equal weights, so each step only passes on what the last one added, until that is negligible.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.functions.mentions import mentions
from tagharvest.operators.matching import latest_matches
from tagharvest.sources.storage import staged

DAMPING = 0.85
# What later steps could still add, as a share of all influence.
TOLERANCE = 1e-10
# Steps that one job computes before its result is stored.
STEPS = 4


def _lower(handle: Column) -> Column:
    return F.translate(handle, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def influence(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """``handle, influence`` of all ``accounts(handle)`` from ``links(source, target, weight)``.

    Links lead from one account to another, each pair once; influence sums to 1.  The steps join
    by shuffles only: a broadcast would take the accounts of every step through the driver.
    """
    total = F.sum("weight").over(Window.partitionBy("source"))
    shares = staged(links.select("source", "target", (DAMPING * F.col("weight") / total).alias("share")), "influence-shares")
    added = staged(accounts.select("handle", F.lit(1.0).alias("amount")), "influence")
    everything, count = [added], added.count()
    left = count
    while left > TOLERANCE * count * (1 - DAMPING):
        steps, last = [], added
        for step in range(STEPS):
            passed = last.hint("shuffle_hash").join(shares, last.handle == shares.source).groupBy(F.col("target").alias("handle"))
            last = passed.agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
            steps.append(last.withColumn("step", F.lit(step)))
        stored = staged(reduce(DataFrame.union, steps), "influence")
        added = stored.where(F.col("step") == STEPS - 1).drop("step")
        everything.append(stored.drop("step"))
        left = added.agg(F.coalesce(F.sum("amount"), F.lit(0.0))).first()[0]
    summed = staged(reduce(DataFrame.union, everything).groupBy("handle").agg(F.sum("amount").alias("amount")), "influence")
    whole = summed.agg(F.sum("amount")).first()[0]
    return summed.select("handle", (F.col("amount") / F.lit(whole)).alias("influence"))


def account_influence(raw: DataFrame, keywords: Iterable[str] = config.HEALTH_KEYWORDS, lang: str = config.DEFAULT_LANG) -> DataFrame:
    """``handle, influence, mentioned_by`` of the authors of matching posts and whom they mention."""
    payload = {"author": _lower(F.col("user.screen_name")), "mentioned": mentions(F.col("full_text"))}
    posts = latest_matches(raw, payload, keywords, lang, explode=False).where("author <> ''")
    posts = staged(posts.select("author", F.coalesce("mentioned", F.array().cast("array<string>")).alias("mentioned")), "mentions")
    named = posts.select("author", F.explode("mentioned").alias("target"))
    links = named.where("author <> target").groupBy(F.col("author").alias("source"), "target").agg(F.count("*").alias("weight"))
    links = staged(links, "mention-links")
    accounts = posts.select("author").union(links.select("target")).distinct().toDF("handle")
    mentioned = links.groupBy(F.col("target").alias("handle")).agg(F.count("*").alias("mentioned_by"))
    found = influence(links, accounts).join(mentioned.hint("shuffle_hash"), "handle", "left")
    return found.select("handle", "influence", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"))
