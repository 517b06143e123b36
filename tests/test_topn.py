"""Brute-force checks of the salted per-group top-n and the open-ended backfill.

Rows are random and made up for the tests; one group is made hot on purpose.
"""

from __future__ import annotations

import datetime as _dt
import random

import pytest

from tagharvest import schemas
from tagharvest.operators.search import top_n_per_group

UTC = _dt.timezone.utc


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_n_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 10**9), 3000)
    rows = [(i, "HOT" if rnd.random() < 0.6 else rnd.choice("ABCDE")) for i in ids]
    for n in (1, 7, 150):
        got = {(r.id, r.g) for r in top_n_per_group(spark.createDataFrame(rows, "id bigint, g string"), ["g"], n, salt_buckets=8).collect()}
        want = set()
        for g in {g for _, g in rows}:
            want |= {(i, g) for i in sorted((i for i, gg in rows if gg == g), reverse=True)[:n]}
        assert got == want


def test_per_row_limits(spark):
    rows = [(i, i % 3, 1 + i % 3) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "id bigint, g int, cap int")
    got = sorted((r.g, r.id) for r in top_n_per_group(df, ["g"], "cap", max_n=3).collect())
    want = sorted((g, i) for g in range(3) for i in sorted((i for i, gg, _ in rows if gg == g), reverse=True)[: 1 + g])
    assert got == want


def _random_posts(spark, seed, n=600):
    rnd = random.Random(seed)
    start = _dt.datetime(2023, 6, 1, tzinfo=UTC)
    data = []
    for i in rnd.sample(range(1, 10**6), n):
        created = start + _dt.timedelta(seconds=rnd.randrange(0, 420 * 86400))
        tag = rnd.choice(["#gripe", "#asma", "#gripe #asma", "nada"])
        user = (rnd.randrange(1, 50), "u", None, "", 1, 2, 3)
        data.append((i, created, created + _dt.timedelta(hours=1), "pt", tag, user))
    return spark.createDataFrame(data, schemas.RAW_POST), data


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_rank_quantiles_match_brute_force(spark, seed):
    import math

    from tagharvest.operators.analytics import nearest_rank_quantiles

    rnd = random.Random(seed)
    rows = []
    for g, spread in (("WIDE", 10**6), ("NARROW", 3), ("ONE", 0), ("NEG", 50)):
        for _ in range(rnd.randrange(1, 400)):
            v = rnd.randrange(0, spread + 1) if g != "NEG" else rnd.randrange(-spread, spread)
            rows.append((g, v))
    rows.append(("WIDE", None))
    df = spark.createDataFrame(rows, "g string, v int")
    probs = (0.5, 0.9, 0.99)
    got = {r.g: (r.posts, r.p50, r.p90, r.p99) for r in nearest_rank_quantiles(df, "g", "v", probs).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        want = tuple(vals[math.ceil(round(p * n, 9)) - 1] for p in probs)
        assert got[g] == (n, *want), g
