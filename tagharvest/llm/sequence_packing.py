"""Pack tokenized documents into training sequences with bounded-space online best-fit.

Documents longer than a sequence are cut into full sequences and one shorter first piece.
Each task then places its pieces, in hashed order and a few at a time longest first, into a
fixed number of open bins: a piece goes to the fullest bin that still takes it.  Free spaces are bits of one integer, so that bin
is the lowest set bit at or above the piece's length.  When no bin fits and all are open, the
fullest one closes first.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
OPEN_BINS = 4096
# Pieces that are placed longest first before the next ones are looked at.
LOOKAHEAD = 2000
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 0

# How the byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s means there; Python's \s differs.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class ChunkEncoder(dict):
    """Token ids, as little-endian 32-bit bytes, of white-space separated chunks seen so far.

    No token crosses such a chunk, and most chunks of a corpus repeat, so a lookup replaces
    most of the merging.  The store empties itself when it is full.
    """

    MOST = 400_000

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
        )

    def _encode(self, chunk: str) -> bytes:
        # a run of white space is merged as a whole; the encoder's own splitting fails on long ones
        ids = self.encoding._encode_single_piece(chunk) if chunk.isspace() else self.encoding.encode_ordinary(chunk)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self._encode(chunk)
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        end = np.uint32(self.encoding.eot_token).tobytes()
        return end.join(b"".join(map(self.__getitem__, _CHUNK.findall(part))) for part in text.split(END_OF_TEXT))


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> ChunkEncoder:
    return ChunkEncoder(ranks)


def cut_points(length: int, most: int = SEQUENCE_TOKENS) -> range | list[int]:
    """Where the pieces of a document start: only the first one may be shorter than ``most``."""
    first = length % most
    return [0, *range(first, length, most)] if first else range(0, length, most)


class BestFit:
    """Online best-fit over a bounded number of open bins."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_BINS):
        self.capacity, self.most_open = capacity, most_open
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.free_bits = 0
        self.opened = self.open = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            self.free_bits &= ~(1 << free)
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset for a piece of ``length``."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            number, free = self.opened, self.capacity
            self.opened += 1
            self.open += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.free_bits |= 1 << left
        else:
            self.open -= 1
        if self.open > self.most_open:
            self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.open -= 1
        return number, self.capacity - free


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    bins = BestFit()
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        for begin in range(0, len(batch), LOOKAHEAD):
            rows = batch.iloc[begin : begin + LOOKAHEAD].sort_values("length", ascending=False, kind="stable")
            placed = [bins.place(length) for length in rows["length"].tolist()]
            yield rows.assign(sequence_id=[first + n for n, _ in placed], offset=[o for _, o in placed])


def tokenized_pieces(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Every document of ``docs(doc_id, text)`` as pieces of at most one sequence.

    Ids are those of the byte-level BPE in ``ranks_file`` plus a closing separator, so an empty
    or null text is one piece of one token.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks)
        end = np.uint32(SEPARATOR_ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.ids(text or "") + end
                starts = [*cut_points(len(ids) // 4), len(ids) // 4]
                for piece, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Place every document of ``docs(doc_id, text)`` into sequences of ``SEQUENCE_TOKENS``.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` per piece.  Null
    ids, repeated rows and other columns are allowed; each row is packed on its own.  Hashed
    order mixes long and short pieces in every task and makes a repeated task give the same
    bins.
    """
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    pieces = tokenized_pieces(docs, ranks_file)
    return (
        pieces.repartition(order).sortWithinPartitions(order, "doc_id", "piece", "length")
        .mapInPandas(_pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
