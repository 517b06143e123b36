"""Author profiles, bursts and influence, and the clustered and shared delivery."""

from __future__ import annotations

import datetime as _dt
import hashlib
import hmac
from collections import defaultdict

import numpy as np
import pytest

from tagharvest import schemas
from tagharvest.operators import bursts, influence
from tagharvest.plans import  share


def dense_influence(handles, weights):
    """The ranking from its defining equation, solved as a whole."""
    place = {handle: i for i, handle in enumerate(handles)}
    follow = np.full((len(handles), len(handles)), 1 / len(handles))
    totals = defaultdict(int)
    for (source, _), weight in weights.items():
        totals[source] += weight
    for source in totals:
        follow[:, place[source]] = 0
    for (source, target), weight in weights.items():
        follow[place[target], place[source]] = weight / totals[source]
    found = np.linalg.solve(np.eye(len(handles)) - 0.85 * follow, np.full(len(handles), 0.15 / len(handles)))
    return dict(zip(handles, found, strict=True))


def test_influence_in_a_circle(spark):
    # a circle never runs dry; x mentions nobody
    weights = {("a", "b"): 1, ("b", "c"): 3, ("b", "x"): 1, ("c", "a"): 2}
    links = spark.createDataFrame([(*pair, weight) for pair, weight in weights.items()], "source string, target string, weight long")
    handles = spark.createDataFrame([(h,) for h in "abcx"], "handle string")
    got = {r.handle: r.influence for r in influence.influence(links, handles).collect()}
    assert got == pytest.approx(dense_influence("abcx", weights), rel=1e-8)
    assert influence.influence(links.limit(0), handles.limit(0)).count() == 0


def test_bursts_at_the_gap_and_across_hours(spark):
    start = _dt.datetime(2024, 1, 1, 22, 50, tzinfo=_dt.timezone.utc)
    # minutes after the start, made up: one chain over three hours and midnight, then a second too late
    minutes = [0, 30, 60, 60, 90, 120, 150, 150 + 30 + 1 / 60, 700, 800]
    rows = [(i, start + _dt.timedelta(minutes=m), start, "pt", "x" if i % 2 else None, {"id": 1}) for i, m in enumerate(minutes)]
    rows += [(100, None, start, "pt", "x", {"id": 1}), (101, start, start, "pt", "x", None), (102, start, start, "pt", "x", {"id": 2})]
    for gap, counts in ((1800, [7]), (1801, [8]), (7200, [8, 2]), (60, [2])):
        found = bursts.posting_bursts(spark.createDataFrame(rows, schemas.RAW_POST), gap).orderBy("burst_start").collect()
        assert [r.posts for r in found] == counts and all(r.texts == 1 for r in found)


def covered(files, column):
    """Mean share of the rows that lie in files whose range covers a value of the column."""
    values = {r[column] for rows in files.values() for r in rows if r[column] is not None}
    ranges = [([r[column] for r in rows if r[column] is not None], len(rows)) for rows in files.values()]
    ranges = [(min(found), max(found), size) for found, size in ranges if found]
    total = sum(len(rows) for rows in files.values())
    return sum(sum(size for low, high, size in ranges if low <= value <= high) for value in values) / total / len(values)
