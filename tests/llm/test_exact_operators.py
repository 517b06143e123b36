"""Piece ids, Merkle manifests and vector codes against plain restatements of their definitions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagharvest.llm import merkle_manifest, piece_tokens, queries, vector_codes

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Invented texts: runs of spaces, words without spaces, several scripts, control characters.
def odd_texts() -> list[str]:
    draw = random.Random(3)
    parts = ["the", "ing", " ", "  ", "a", "=", "==", "\n", "日", "本", "ação", "'", "0", "é", "▁", "\t", "x", ".", "\0", "😀"]
    texts = ["", " ", "<s> </s> <0x41>", "日本語の文章です。" * 50, "ab" * 5000, "=" * 1001, " " * 200_000 + "x"]
    texts += [" " * n + "a" + " " * n for n in range(40)] + [" " * n + "𝒳" for n in range(20)]
    return texts + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(3000)]


def test_pieces_equal_the_library(spark):
    texts = odd_texts()
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").withColumn("ids", F.lit(1))
    encoded = piece_tokens.encode(docs, MODEL)
    got = {r.doc_id: r for r in piece_tokens.decode(encoded.withColumn("given", F.col("ids")), MODEL).collect()}
    assert got[None].given == [] and got[None].text == ""
    for number, ids in enumerate(library.encode(texts)):
        assert got[number].given == ids, texts[number][:50]
        assert got[number].text == library.decode(ids)
    assert piece_tokens.encode(docs.limit(0), MODEL).count() == 0


def test_any_ids_decode_like_the_library():
    library = SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        decoder = piece_tokens.PieceDecoder(file.read())
    draw = random.Random(4)
    for _ in range(5000):
        ids = [draw.choice([draw.randint(3, 258), draw.randint(3, 31999)]) for _ in range(draw.randint(1, 9))]
        assert decoder.decode(ids) == library.decode(ids)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each leaf from the lowest level up."""
    siblings = [[] for _ in digests]
    members = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 16)
        for a in runs:
            for at in range(a, min(a + 16, len(digests))):
                for leaf in members[at]:
                    siblings[leaf] += digests[a:at] + digests[at + 1 : a + 16]
        members = [sum(members[a : a + 16], []) for a in runs]
        digests = [sha("".join(digests[a : a + 16])) for a in runs]
    return digests[0], siblings


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest(spark, levels):
    sizes = {None: 3, "": 1, "é": 17, "a": 300, "b": 16, "Z": 257, **{f"s{n}": 1 for n in range(20)}}
    rows = [(1000 * g + i, name, sha(f"{name}{i}")) for g, (name, size) in enumerate(sizes.items()) for i in range(size)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "doc_id long, tree string, digest string").repartition(7)
    found = merkle_manifest.manifest(leaves, "tree", ["doc_id"], "digest", levels)
    folded = merkle_manifest.folded_root(F.col("leaf.digest"), F.col("before"), F.col("after"))
    proof = merkle_manifest.proof_digest(F.col("before"), F.col("after"))
    got = {r.doc_id: r for r in found.select("leaf.doc_id", "subroot", "root", folded.alias("folded"), proof.alias("proof")).collect()}
    trees = defaultdict(list)
    for doc_id, name, digest in sorted(rows, key=lambda r: r[0]):
        trees[name].append((doc_id, digest))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: plain_tree([digest for _, digest in trees[n]]) for n in names}
    root, above = plain_tree([built[n][0] for n in names])
    assert len(got) == len(rows)
    for n, upper in zip(names, above, strict=True):
        for (doc_id, _), lower in zip(trees[n], built[n][1], strict=True):
            assert (got[doc_id].subroot, got[doc_id].root, got[doc_id].folded) == (built[n][0], root, root)
            assert got[doc_id].proof == sha("".join(lower + upper))


def test_manifest_of_odd_rows(spark):
    rows = [(None, None, "x"), (None, None, "y"), (1, None, "x"), (1, None, "x")]
    leaves = spark.createDataFrame(rows, "doc_id long, root string, before string")
    roots = {
        r.root for order in (leaves, leaves.orderBy(F.desc("before")))
        for r in merkle_manifest.manifest(order, "root", ["doc_id"], "before").collect()
    }
    assert roots == {sha("xyxx")}
    assert merkle_manifest.manifest(leaves.limit(0), "root", ["doc_id"], "before").count() == 0


def test_record_digest(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a long, b string, c string")
    assert row.select(merkle_manifest.record_digest([F.col(c) for c in "abc"])).first()[0] == sha("1:7-3:é:")


def plain_codes(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[str, int]], list[list[list[int]]]]:
    """Codes, errors and codebooks worked out with whole numbers one vector at a time."""
    whole = {i: [int(np.floor(4096 * x)) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // 8
    parts = {i: [v[p * width : (p + 1) * width] for p in range(8)] for i, v in whole.items()}
    books = [[list(parts[i][p]) for i in list(parts)[:16]] for p in range(8)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            chosen = defaultdict(list)
            for i in parts:
                chosen[nearest(parts[i][p], books[p])[1]].append(parts[i][p])
            for k, members in chosen.items():
                books[p][k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = {i: [nearest(parts[i][p], books[p]) for p in range(8)] for i in parts}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("count", [5, 400])
def test_vector_codes(spark, count):
    draw = np.random.default_rng(5)
    vectors = {i: draw.normal(size=16).round(2).tolist() for i in range(count)}
    vectors |= {count + i: vectors[i] for i in range(3)}
    odd = [(-1, None), (-2, []), (-3, [None] * 16), (-4, [float("nan")] * 16), (-5, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*odd, *vectors.items()]], "vec_id long, embedding array<double>, code string")
    found, codebook = vector_codes.compress(table.repartition(5))
    codes, books = plain_codes(vectors)
    assert {r.row.vec_id: (r.code, r.error) for r in found.collect()} == codes
    assert vector_codes.codebook_digest(codebook) == sha(",".join(str(x) for book in books for entry in book for x in entry))
    assert vector_codes.compress(table.limit(0))[0].count() == 0


def test_manifest_finds_changed_documents(spark, small_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    checked = queries.build_manifest(spark, small_dir).collect()
    assert len(checked) == len(docs) and len({r.root for r in checked}) == 1
    for r in checked:
        text = docs[r.doc_id].text or ""
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed)

