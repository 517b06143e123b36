"""Language spans of mixed-language text: script ranges, per-word scores and Viterbi.

Every word gets a score for each language whose training texts use the word's script, from
counts of hashed letter trigrams.  The best path through these scores, with a penalty for
every change of language, labels the words; runs of one label are the spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
SMOOTHING = 0.5
# Log-likelihood that another language must gain over a span to be worth a switch.
SWITCH_PENALTY = 25.0
# A language is a candidate for a script that at least this share of its letters is in.
SCRIPT_SHARE = 0.01
BLOCK_CHARS = 1 << 20

# First code point of each block of letters and the script written there.
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1780, "khmer"),
    (0x1800, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB10, "other"),
    (0x20000, "han"), (0x30000, "other"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """1 + script number of every code point that belongs to a word, 0 elsewhere."""
    starts = np.array([s for s, _ in SCRIPT_STARTS])
    numbers = np.array([SCRIPTS.index(name) + 1 for _, name in SCRIPT_STARTS], np.uint8)
    script = numbers[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]
    in_word = np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), bool, 0x110000)
    return np.where(in_word, script, 0).astype(np.uint8)


def _blocks(text: str) -> Iterator[str]:
    """The text in parts that end between words, so memory stays bounded."""
    begin = 0
    while begin < len(text):
        end = begin + BLOCK_CHARS
        while end < len(text) and text[end - 1].isalpha():
            end += 1
        yield text[begin:end]
        begin = end


def _words(block: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of each letter, and start, length and script of each word."""
    codes = np.frombuffer(block.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _letters()[codes]
    letter = script > 0
    codes = np.where(letter, codes, 0)
    padded = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    grams = (mixed >> np.uint32(16))[letter]
    lengths = ends - starts
    return grams, np.cumsum(lengths) - lengths, lengths, script[starts]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram and script counts per language of one partition."""
    grams: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts = grams.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
            for block in _blocks(text):
                found, _, lengths, script = _words(block)
                counts[:BUCKETS] += np.bincount(found, minlength=BUCKETS)
                counts[BUCKETS:] += np.bincount(script, lengths, len(SCRIPTS) + 1).astype(np.int64)
    for lang, counts in grams.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})


class LanguageModel:
    """Log-probabilities of trigrams per language and the languages of each script."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(self.langs)))
        table[counts["bucket"], [self.langs.index(x) for x in counts["lang"]]] = counts["n"]
        grams, scripts = table[:BUCKETS], table[BUCKETS:]
        used = max(1, int((grams.sum(axis=1) > 0).sum()))
        self.log_p = np.log((grams + SMOOTHING) / (grams.sum(axis=0) + SMOOTHING * used)).astype(np.float32)
        self.candidates = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Scores (words x languages) and lengths of the words that have a candidate language."""
        scores, sizes = [], []
        for block in _blocks(text):
            grams, starts, lengths, script = _words(block)
            if len(starts):
                allowed = self.candidates[script]
                known = allowed.any(axis=1)
                found = np.add.reduceat(self.log_p[grams], starts, axis=0)
                # a language that does not use the script loses as much as three switches
                found = np.where(allowed, found, found.max(axis=1, keepdims=True) - 3 * SWITCH_PENALTY)
                scores.append(found[known])
                sizes.append(lengths[known])
        if not scores:
            return np.empty((0, len(self.langs)), np.float32), np.empty(0, int)
        return np.concatenate(scores), np.concatenate(sizes)

    def label(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Language number and length of each scored word."""
        scores, sizes = self.word_scores(text)
        return best_path(scores), sizes

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language with the most letters and its share of all labelled letters.

        If no language uses the text's scripts, the one whose trigrams fit best, with score 0.
        """
        if not text or not self.langs:
            return UNKNOWN, 0.0
        labels, sizes = self.label(text)
        if not len(labels):
            return self._closest(text), 0.0
        letters = np.bincount(labels, sizes, len(self.langs))
        best = int(letters.argmax())
        return self.langs[best], float(letters[best] / letters.sum())

    def _closest(self, text: str) -> str:
        """Best language over all letters, whatever their script; unknown without letters."""
        found = [grams for grams, *_ in map(_words, _blocks(text)) if len(grams)]
        if not found:
            return UNKNOWN
        return self.langs[int(sum(self.log_p[grams].sum(axis=0, dtype=np.float64) for grams in found).argmax())]


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels of the words under a constant penalty for every change of label.

    When no run of words favours another label by more than half a penalty, one label for the
    whole text is the best path, and the step-by-step search is not needed.
    """
    if not len(scores):
        return np.empty(0, int)
    scores = scores.astype(np.float64)
    best = int(scores.sum(axis=0).argmax())
    gain = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, best : best + 1], axis=0)])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    return viterbi(scores, penalty)


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    count = scores.shape[1]
    labels = range(count)
    value = [0.0] * count
    came_from = []
    for row in scores.tolist():
        top = max(value)
        source, switched = value.index(top), top - penalty
        came_from.append([i if value[i] >= switched else source for i in labels])
        value = [max(v, switched) + s for v, s in zip(value, row, strict=True)]
        low = min(value)
        value = [v - low for v in value]
    label = value.index(max(value))
    path = np.empty(len(scores), int)
    for k in range(len(scores) - 1, -1, -1):
        path[k] = label
        label = came_from[k][label]
    return path


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs(text, lang)``; rows without text or language are skipped.

    Only the summed counts, at most ``BUCKETS`` numbers for each language, reach the driver.
    """
    counts = docs.select("text", "lang").where("text is not null and lang is not null")
    totals = counts.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return LanguageModel(totals.toPandas())


def spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, position, lang, words, letters`` of every run of words in one language."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                labels, sizes = model.label(text or "") if model.langs else ([], [])
                if len(labels):
                    cuts = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, k, model.langs[labels[a]], int(b - a), int(sizes[a:b].sum())))
            yield pd.DataFrame(rows, columns=["doc_id", "position", "lang", "words", "letters"])

    return docs.select("doc_id", "text").mapInPandas(label, "doc_id long, position int, lang string, words long, letters long")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, in place of columns of those names.

    The prediction is ``und`` with score 0 for a null text, a text without letters or a model
    learned from no rows.  A text only in scripts that no learned language uses gets the
    closest language, also with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in text], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # marked so that a later filter on the prediction doesn't run the model a second time
    once = predicted.asNondeterministic()
    return docs.select(*kept, once("text").alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
