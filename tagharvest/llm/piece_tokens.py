"""SentencePiece BPE: texts to piece ids and back, with the vocabulary of a given model.

Texts are cut into words, and every word not met before is merged together with the other new
ones: all their symbols lie in one flat array, and each round finds the best-ranked pair of
every word, merges its occurrences from the left at once and drops the absorbed symbols, until
no pair is left.  The model must be a BPE one that leaves its text unnormalized but for the
leading space.
"""

from __future__ import annotations

import codecs
import re
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CODE_POINTS = 0x110000
NO_PAIR = np.iinfo(np.int64).max
# Words whose ids are remembered; the store empties itself when it is full.
MOST_WORDS = 200_000
# Texts are handled in groups of about this many bytes, or ids.
GROUP_LENGTH = 1_000_000


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _replace_byte)


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


class PieceDecoder:
    """Ids to text."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.pieces = [processor.id_to_piece(i) for i in range(self.size)]
        self.unknown = processor.unk_id()
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(self.size) if processor.is_byte(i)}
        self.surfaces = [b"" if processor.is_control(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(self.pieces)]
        for value, i in self.byte_ids.items():
            self.surfaces[i] = bytes([value])
        self.surfaces[self.unknown] = " ⁇ ".encode()
        self.spaced = {i for i, piece in enumerate(self.pieces) if piece.startswith(SPACE)}

    def decode(self, ids: Sequence[int]) -> str:
        """Text of the ids, without the space that encoding puts in front.

        Bytes that are no valid UTF-8 become U+FFFD each.
        """
        found = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.surfaces[i]), None)
        return found[first in self.spaced :].decode("utf-8", "replace_each_byte")


class PieceEncoder(PieceDecoder):
    """Texts to ids, with the model's merges and the words encoded so far.

    A symbol is a piece id, or ``size + code point`` for a character that is no piece.
    """

    def __init__(self, model: bytes):
        super().__init__(model)
        special = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte)
        self.normal = {piece: i for i, piece in enumerate(self.pieces) if not any(kind(i) for kind in special)}
        self._read_merges([self.processor.get_score(i) for i in range(self.size)])
        blank = max((len(piece) for piece in self.normal if not piece.strip(SPACE)), default=1)
        # Equally ranked white-space pieces merge from the left, so a long run of spaces falls
        # into pieces of the greatest length; a rest stays with the word that follows.
        marks = self._marks()
        self.word = re.compile(f"{SPACE}{{{blank}}}(?={SPACE})|{SPACE}*(?:[{marks}]+|[^{marks}{SPACE}]+)|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def _read_merges(self, scores: list[float]) -> None:
        self.symbols = np.arange(CODE_POINTS, dtype=np.int64) + self.size
        for piece, i in self.normal.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.span = self.size + CODE_POINTS
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        merges, neighbours = {}, set()
        for piece, i in self.normal.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[left * self.span + right] = i
                neighbours.add(self._symbol(piece[cut - 1]) * self.span + self._symbol(piece[cut]))
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], dtype=np.int64)
        self.ranks = ranks[self.merged].astype(np.int64)
        self.neighbours = np.array(sorted(neighbours), dtype=np.int64)

    def _marks(self) -> str:
        """Punctuation and all characters that pieces join to it, directly or through others."""
        joined = {pair for piece in self.normal for pair in zip(piece, piece[1:], strict=False) if SPACE not in pair}
        marks, before = set(string.punctuation), 0
        while len(marks) > before:
            before = len(marks)
            marks |= {mark for pair in joined if not marks.isdisjoint(pair) for mark in pair}
        return re.escape("".join(sorted(marks)))

    def _symbol(self, text: str) -> int | None:
        found = self.normal.get(text)
        return int(self.symbols[ord(text)]) if found is None and len(text) == 1 else found

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each two symbols (NO_PAIR if they don't merge), and the piece made."""
        found = _find(self.pairs, left * self.span + right)
        return np.where(found < 0, NO_PAIR, self.ranks[found]), self.merged[found]

    def merge(self, words: Sequence[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit bytes."""
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        # Two characters that stand side by side in no piece never merge: words are cut there.
        apart = _find(self.neighbours, symbols[:-1] * self.span + symbols[1:]) < 0
        part = np.cumsum(np.concatenate([[False], apart | (owner[1:] != owner[:-1])]))
        result = np.full(len(symbols), -1)
        place = np.arange(len(symbols))
        rank, piece = self._ranked(symbols, np.append(symbols[1:], 0))
        rank[np.flatnonzero(np.append(part[1:] != part[:-1], True))] = NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(part)))
            live = least < NO_PAIR
            result[place[~live]] = symbols[~live]
            taken = self._leftmost(symbols, part, rank, piece, np.flatnonzero(live & (rank == least)))
            symbols[taken] = piece[taken]
            live[taken + 1] = False
            moved = np.cumsum(live) - 1
            symbols, part, place, rank, piece = (a[live] for a in (symbols, part, place, rank, piece))
            fresh = np.zeros(len(symbols) + 1, dtype=bool)
            fresh[moved[taken]] = fresh[moved[taken] - 1] = True
            changed = np.flatnonzero(fresh[:-1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            rank[changed], piece[changed] = self._ranked(symbols[changed], symbols[after])
            rank[changed[(after == changed) | (part[after] != part[changed])]] = NO_PAIR
        kept = result >= 0
        return self._by_word(result[kept], owner[kept], len(words))

    def _leftmost(self, symbols: np.ndarray, part: np.ndarray, rank: np.ndarray, piece: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Those best pairs of each part that may merge at once.

        Of pairs that overlap, every second one merges.  Where a merge makes a new pair that
        ranks no worse, that one may come first, so only the part's leftmost pair merges.
        """
        if not len(hits):
            return hits
        run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        offset = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
        taken = hits[offset % 2 == 0]
        first = np.diff(part[taken], prepend=-1) != 0
        if first.all():
            return taken
        made = piece[taken]
        previous = np.where(np.diff(taken, prepend=-9) == 2, np.roll(made, 1), symbols[taken - 1])
        before = (taken > 0) & (part[taken - 1] == part[taken])
        following = np.minimum(taken + 2, len(symbols) - 1)
        after = (taken + 2 < len(symbols)) & (part[following] == part[taken])
        early = before & (self._ranked(previous, made)[0] <= rank[taken])
        early |= after & (self._ranked(made, symbols[following])[0] <= rank[taken])
        return taken[first | ~np.isin(part[taken], part[taken[early]])]

    def _by_word(self, symbols: np.ndarray, owner: np.ndarray, words: int) -> list[bytes]:
        """Characters that are no piece become their UTF-8 bytes' pieces, or the unknown piece."""
        ends = np.searchsorted(owner, np.arange(words + 1)).tolist()
        data = symbols.astype("<u4").tobytes()
        found = [data[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)]
        for word in np.unique(owner[symbols >= self.size]).tolist():
            ids = []
            for symbol in symbols[ends[word] : ends[word + 1]].tolist():
                if symbol < self.size:
                    ids.append(symbol)
                elif self.byte_ids:
                    ids.extend(self.byte_ids[value] for value in chr(symbol - self.size).encode())
                else:
                    ids.append(self.unknown)
            found[word] = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = list({word for words in split for word in words if word not in self.known})
        if new:
            self.known.update(zip(new, self.merge(new), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4").astype("i4") for words in split]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def _groups(batch: pa.RecordBatch, lengths: pa.Array) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about GROUP_LENGTH each, so that long texts don't pile up."""
    group = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False).astype("i8")) // GROUP_LENGTH
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(begin, end - begin)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs(doc_id, text)``, without begin or end ids.

    A null or empty text has no ids.  Null and repeated doc_ids stay as they are; other columns
    are ignored.
    """
    model = _model(model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _groups(batch, pc.binary_length(batch["text"])):
                found = _encoder(model).encode([text or "" for text in rows["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, found)]).astype("i4")
                ids = pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, "i4")]))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encoded, StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The given rows with the ``text`` of their ``ids`` in place of these; null for null."""
    model = _model(model_file)
    others = [field for field in encoded.schema if field.name not in ("ids", "text")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _groups(batch, pc.list_value_length(batch["ids"])):
                texts = [None if ids is None else _decoder(model).decode(ids) for ids in rows["ids"].to_pylist()]
                columns = [*[rows[field.name] for field in others], pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*[field.name for field in others], "text"])

    return encoded.mapInArrow(decoded, StructType([*others, StructField("text", StringType())]))
