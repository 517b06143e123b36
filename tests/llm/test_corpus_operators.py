"""Operators over whole tables against brute force on small rows made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tagharvest.llm import components, embedding_links, near_duplicates, sequence_packing, source_mixing
from tagharvest.llm.queries import ranks_file


def roots(nodes, links):
    """Smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (60, 50), (50, 60)]
    got = components.connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in got.collect()} == roots(nodes, links)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of a few rows, so that a small group is split like a large one."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 7)


def test_near_duplicates(spark, small_blocks):
    random = np.random.default_rng(2)
    words = [f"w{n}" for n in range(500)]
    texts = [None, "", " \n", "short one", "Short  ONE", "solo"]
    for _ in range(12):
        base = list(random.choice(words, 60))
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            copy = list(base)
            for place in random.choice(60, edits, replace=False):
                copy[place] = random.choice(words)
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == roots(range(len(texts)), links)
    assert all(got[i].n_shingles == len(s) and got[i].kept == (got[i].component_id == i) for i, s in enumerate(sets))


def test_a_large_group_gives_fewer_links_than_rows():
    # 300 sets that all resemble each other, none linked yet, and 20 that resemble nothing
    random = np.random.default_rng(3)
    shared = random.integers(-(2**62), 2**62, 400)
    sets = [np.append(shared, random.integers(-(2**62), 2**62, 20)) for _ in range(300)]
    sets += [random.integers(-(2**62), 2**62, 420) for _ in range(20)]
    sets = [np.sort(s.view(np.uint64)) for s in sets]
    ids = np.arange(len(sets))
    rows = pd.DataFrame({"bucket": 1, "low": 0, "high": 0, "block": 0, "band": 0, "component": ids, "doc_id": ids})
    rows["buckets"] = [np.ones(near_duplicates.BANDS, np.int64)] * len(sets)
    rows["bins"] = [near_duplicates.bin_minima(s).tobytes() for s in sets]
    similar = pd.concat(near_duplicates._similar_members([rows]))
    assert similar["doc_id"].tolist() == list(range(300))
    similar["shingles"] = [sets[i].view(np.int64) for i in similar["doc_id"]]
    links = pd.concat(near_duplicates._joining_links([similar]))
    assert len(links) == 299
    assert set(roots(range(300), links.itertuples(index=False)).values()) == {0}


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, True), (0, True), (1, True), (1, True), (2, False)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links(spark, small_blocks):
    random = np.random.default_rng(4)
    vectors = []
    for size in (1, 1, 2, 5, 40):
        centre = random.normal(size=16)
        vectors += [(centre + random.normal(size=16) * s).tolist() for s in np.linspace(0, 0.4, size)]
    good = len(vectors)
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1e300] * 8]
    unit = np.array(vectors[:good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= embedding_links.MIN_COSINE
    np.fill_diagonal(linked, False)
    expected = roots(range(len(vectors)), zip(*np.nonzero(linked), strict=True))
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_links.embedding_groups(table).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert [got[i].n_links for i in range(len(vectors))] == [*linked.sum(axis=1), *[0] * (len(vectors) - good)]


def test_equal_vectors_are_linked_without_comparing_them(spark):
    # Twenty thousand equal vectors, one neighbour, one stranger and an id with two vectors.
    rows = [(n, [1.0, 2.0, 3.0]) for n in range(10, 20_010)] + [(5, [1.1, 2.0, 3.0]), (6, [-3.0, 1.0, 0.0]), (7, [0.0, 0.0, 1.0]), (7, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_links.embedding_groups(table).collect()}
    assert all((got[n].n_links, got[n].component_id) == (20_000, 5) for n in [5, *range(10, 20_010)])
    assert all((got[n].n_links, got[n].component_id) == (0, n) for n in (6, 7))


def test_window_collisions_find_pairs_at_the_least_cosine():
    random = np.random.default_rng(9)
    for size in (16, 128):
        a = random.normal(size=(2000, size))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        across = random.normal(size=a.shape)
        across -= (across * a).sum(axis=1, keepdims=True) * a
        across /= np.linalg.norm(across, axis=1, keepdims=True)
        b = embedding_links.MIN_COSINE * a + np.sqrt(1 - embedding_links.MIN_COSINE**2) * across
        lines = embedding_links.directions(size, embedding_links.PROJECTIONS, 1)
        counts = embedding_links.window_collisions(a @ lines, b @ lines)
        brute = sum(np.abs((a @ lines)[:, None, k] - (b @ lines)[None, :, k]) <= embedding_links.WINDOW for k in range(lines.shape[1]))
        assert (counts == brute).all()
        enough = counts >= embedding_links.least_collisions()
        assert enough.diagonal().mean() >= 0.995 and enough.mean() < 0.1


def test_apportionment_deals_by_highest_quotients(spark):
    random = np.random.default_rng(6)
    votes = [*random.integers(1, 1000, 9).tolist(), 0, 50_000]
    table = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(votes)], "name string, votes double")
    for seats in (0, 1, 7, 500):
        from pyspark.sql import functions as F

        got = {int(r["name"]): r.quota for r in source_mixing.apportion(table, "votes", F.lit(seats), [], ["name"]).collect()}
        expected = [0] * len(votes)
        for _ in range(seats):
            expected[max(range(len(votes)), key=lambda i: (votes[i] / (2 * expected[i] + 1), str(-i)))] += 1
        assert [got[i] for i in range(len(votes))] == expected


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHARD_DOCUMENTS", 40)
    random = np.random.default_rng(8)
    sources = [None, "", "a", "b", "c", "tiny"]
    rows = [(i, sources[i % 5], f"d{i} " + "w " * int(random.integers(0, 400)), "x") for i in range(600)]
    rows += [(1000, "tiny", "just three words", "x"), (1001, "a", None, "x"), (None, "a", "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    sized = docs.select("doc_id", "source", source_mixing.word_count(docs.text).alias("size"))
    got = source_mixing.mix(sized).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert len(got) == len(rows)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["tiny"] == 9
    for s in target:
        assert abs(taken[s] - target[s]) <= source_mixing.BLOCK_WORDS
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert {s: n for s, n in taken.items() if n} == {s: n for s, n in words.items() if n}
    assert source_mixing.mix(sized.limit(0)).count() == 0


def test_best_fit_takes_the_fullest_fitting_bin():
    bins = sequence_packing.BestFit(capacity=10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n)[0] for n in (9, 8, 7, 1, 2)] == [2, 3, 4, 3, 4]


def test_packed_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [
        None, "", " ", "a  b\n\n c\t", "it's 12 o'clock…  ", "x<|endoftext|> y  <|endoftext|>", " wide  \x1c gap\x85", "日本語 ñandú", "word " * 5000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = sequence_packing.pack(docs, ranks_file()).collect()
    by_doc, used = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        used[p.sequence_id].append((p.offset, p.length))
    for i, encoded in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = np.array([*encoded.ids, 0], "<u4")
        own = sorted(by_doc[i], key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own))) and sum(p.length for p in own) == len(ids)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= sequence_packing.SEQUENCE_TOKENS
