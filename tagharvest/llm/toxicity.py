"""Toxicity by a gap-tolerant subsequence kernel, a Nyström map and a support vector machine.

The kernel compares two words by the letter triples that they share in order, with up to two
other letters inside each gap at a discount, so ``idiot``, ``id-iot`` and ``idxiot`` stay
close.  Landmark words span a Nyström feature map for a support vector machine.  It learns from
labelled sentences: a toxic sentence needs a word on the insulting side, its witness, while a
clean sentence may have none.  A text's score comes from how many of its words are on the
insulting side, how far, and how much text surrounds them.

The expansion over landmarks is folded into one weight per letter triple, so that scoring a
word costs a few table lookups however many landmarks there are.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagharvest.llm.staging import stage

LETTERS = 32
MAX_STEP = 3
GAP_DISCOUNT = 0.5
LANDMARKS = 512
# Bounds on the labelled rows that the model is fitted on: texts, and sentences of these texts.
SAMPLE_TOXIC = 2000
SAMPLE_CLEAN = 6000
SAMPLE_SENTENCES = 100_000  # of each label
# Longer sentences are learned from in pieces, and words too long to be insults are left out.
SENTENCE_WORDS = 50
WORD_CHARS = 64
# Clean words per round of training: drawn at random, most frequent, closest to insults.
RANDOM_WORDS, FREQUENT_WORDS, HARD_WORDS = 6000, 3000, 2000
ROUNDS = 2
# Digits and signs written in place of letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_STEPS = [(a, b) for a in range(1, MAX_STEP + 1) for b in range(1, MAX_STEP + 1)]
_EDGE, _DROPPED = LETTERS - 1, 255
# Single letters with spaces between them, read as one word.
_SPACED = re.compile(r"(?<!\S)(?:\w\s){3,}\w(?!\S)")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
# Odd multipliers that turn one hash of a word run into independent ones.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Letter class of every code point: a-z without accents, a few classes for other letters."""
    table = np.full(0x110000, _DROPPED, np.uint8)
    for code in range(0x30000):
        char = chr(code)
        base = LOOKALIKES.get(char) or unicodedata.normalize("NFD", char)[0]
        if "a" <= base <= "z":
            table[code] = ord(base) - 96
        elif unicodedata.category(char)[0] in "LN":
            table[code] = 27 + code % 4
    # white space never occurs inside a word, so it marks word ends and the gaps between words
    table[ord("\t")] = table[ord("\r")] = _EDGE
    table[ord("\n")] = 0
    return table


def _positions(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of all words one after another, and start and length of each word."""
    joined = "\t" + "\r\n\n\n\t".join(words) + "\r" + "\n" * (2 * MAX_STEP)
    codes = _folding()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[codes != _DROPPED].astype(np.int32)
    starts = np.flatnonzero((codes == _EDGE) & (np.concatenate([[0], codes[:-1]]) == 0))
    ends = np.flatnonzero((codes == 0) & (np.concatenate([[0], codes[:-1]]) != 0))
    return codes, starts, ends - starts


def _triples(codes: np.ndarray, a: int, b: int) -> np.ndarray:
    n = len(codes) - 2 * MAX_STEP
    return (codes[:n] * LETTERS + codes[a : a + n]) * LETTERS + codes[a + b : a + b + n]


def _sizes(lengths: np.ndarray) -> np.ndarray:
    """Normalizer of the kernel: the norm of a word's triples if all were different."""
    squares = sum(GAP_DISCOUNT ** (2 * (a + b - 2)) * np.maximum(lengths - a - b, 0) for a, b in _STEPS)
    return np.sqrt(np.maximum(squares, 1e-9))


def project(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Normalized kernel products of words with the columns of ``weights`` (triples x columns)."""
    parts = []
    for begin in range(0, len(words), 20_000 if weights.shape[1] == 1 else 200):
        codes, starts, lengths = _positions(words[begin : begin + (20_000 if weights.shape[1] == 1 else 200)])
        total = 0
        for a, b in _STEPS:
            total = total + np.float32(GAP_DISCOUNT ** (a + b - 2)) * weights[_triples(codes, a, b)]
        parts.append(np.add.reduceat(total, starts, axis=0) / _sizes(lengths)[:, None])
    return np.concatenate(parts) if parts else np.zeros((0, weights.shape[1]))


def triple_table(words: list[str]) -> np.ndarray:
    """Normalized triples of each word as a column; triples that touch a gap weigh nothing."""
    table = np.zeros((LETTERS**3, len(words)), np.float32)
    codes, starts, lengths = _positions(words)
    owner = np.searchsorted(starts, np.arange(len(codes) - 2 * MAX_STEP), side="right") - 1
    for a, b in _STEPS:
        np.add.at(table, (_triples(codes, a, b), owner), GAP_DISCOUNT ** (a + b - 2))
    cube = table.reshape(LETTERS, LETTERS, LETTERS, -1)
    cube[0] = cube[:, 0] = cube[:, :, 0] = 0
    return table / _sizes(lengths).astype(np.float32)


def words_of(text: str) -> list[str]:
    text = text.lower()
    return text.split() + [re.sub(r"\s", "", m) for m in _SPACED.findall(text)]


def sentences_of(text: str) -> Iterator[str]:
    for sentence in _SENTENCE_END.split(text):
        words = [w for w in sentence.split() if len(w) <= WORD_CHARS]
        for begin in range(0, len(words), SENTENCE_WORDS):
            yield " ".join(words[begin : begin + SENTENCE_WORDS])


def _bare_words(sentence: str) -> set[str]:
    return {w.strip(".,;:!?|\"'()[]#&%$*") for w in words_of(sentence)} - {""}


def _copy_keys(text: str) -> list[int]:
    """Minima over the text's word runs; near copies agree in most of them."""
    words = pd.Series(text.lower().split() or [""])
    hashes = pd.util.hash_array(words.to_numpy(object), categorize=True)
    runs = sum(np.roll(hashes, -k) * np.uint64(2 * k + 1) for k in range(5))[: max(1, len(words) - 4)]
    mixed = runs ^ (runs >> np.uint64(31))
    return [int((mixed * m >> np.uint64(1)).min()) for m in _MULTIPLIERS]


def _insulting(counts: list[Counter], share: float) -> set[str]:
    """Words far commoner in sentences of toxic texts than their ``share`` of all sentences.

    The evidence asked for (a G statistic) grows with the number of words tried, so that chance
    alone lets hardly any word through.
    """
    least = 2 * np.log(len(counts[0].keys() | counts[1].keys()) + 1) + 4
    found = set()
    for word, k in counts[1].items():
        other = counts[0][word]
        rate = k / (k + other)
        if len(word) > 2 and k > 2 and rate > max(0.6, 1.5 * share):
            evidence = 2 * (k * np.log(rate / share) + (other * np.log((1 - rate) / (1 - share)) if other else 0))
            if evidence >= least:
                found.add(word)
    return found


def _separate(features: np.ndarray, signs: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = signs * (x @ w) < 1
        xa, c = x[active], weights[active]
        new = np.linalg.solve((xa * c[:, None]).T @ xa + ridge * np.eye(len(w)), xa.T @ (c * signs[active]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


class ToxicityModel:
    """Fitted on sentences and on whether they come from toxic texts (1) or not (0)."""

    def __init__(self, sentences: list[str], toxic: np.ndarray):
        self.weights = np.zeros((LETTERS**3, 1), np.float32)
        self.bias, self.pooling, self.base_rate = -1.0, None, 0.0
        counts = [Counter(), Counter()]
        for sentence, label in zip(sentences, toxic, strict=True):
            counts[label].update(_bare_words(sentence))
        insults = _insulting(counts, float(np.mean(toxic))) if counts[0] and counts[1] else set()
        if insults:
            marked = (_bare_words(s) for s, label in zip(sentences, toxic, strict=True) if label)
            self._fit_sentences([sorted(words) for words in marked if words & insults], insults, counts[0])

    def _fit_sentences(self, toxic: list[list[str]], insults: set[str], clean: Counter) -> None:
        """Separate the witnesses in toxic sentences from the words of clean sentences.

        Each round adds the clean words that the round before found closest to insults.
        """
        random = np.random.default_rng(0)
        pick = lambda words, n: [words[i] for i in random.choice(len(words), min(len(words), n), replace=False)]
        words = sorted(clean.keys() - insults)
        frequent = sorted(words, key=lambda w: -clean[w])[:FREQUENT_WORDS]
        negatives = sorted({*pick(words, RANDOM_WORDS), *frequent})
        witnesses = Counter(w for sentence in toxic for w in sentence if w in insults)
        for _ in range(ROUNDS):
            self._fit_words(witnesses, negatives, pick)
            margins = self.margins(words)
            hardest = np.argsort(-margins, kind="stable")[:HARD_WORDS]
            negatives = sorted({*negatives, *(words[i] for i in hardest if margins[i] > -1)})

    def _fit_words(self, witnesses: Counter, negatives: list[str], pick: Callable[[list[str], int], list[str]]) -> None:
        positives = sorted(witnesses)
        landmarks = pick(positives, LANDMARKS // 2)
        landmarks += pick(negatives, LANDMARKS - len(landmarks))
        table = triple_table(landmarks)
        value, vector = np.linalg.eigh(project(landmarks, table).astype(np.float64))
        large = value > 1e-4 * value.max()
        nystrom = vector[:, large] / np.sqrt(value[large])
        features = project(positives + negatives, table) @ nystrom
        signs = np.concatenate([np.ones(len(positives)), -np.ones(len(negatives))])
        # a word counts by the root of its sentences, and all witnesses a third of the clean words
        counts = np.sqrt([witnesses[w] for w in positives])
        w = _separate(features, signs, np.concatenate([counts * len(negatives) / 3 / counts.sum(), np.ones(len(negatives))]), ridge=1.0)
        self.weights = (table @ (nystrom @ w[:-1])).astype(np.float32)[:, None]
        self.bias = float(w[-1])

    def calibrate(self, pooled: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the step from a text's pooled margins to its score."""
        self.base_rate = float(toxic.mean()) if len(toxic) else 0.0
        self.pooling = _logistic(pooled, toxic) if 0 < self.base_rate < 1 else None

    def margins(self, words: list[str]) -> np.ndarray:
        return project(words, self.weights)[:, 0] + self.bias

    @staticmethod
    def _pool(margins: np.ndarray) -> list[float]:
        """How many words are on the insulting side, how densely, and how far the first three."""
        if not len(margins):
            return [0.0, 0.0, -1.0, -1.0, 0.0]
        hits = float((margins > 0).sum())
        top = np.sort(margins)[-3:]
        return [np.log1p(hits), min(200 * hits / (len(margins) + 20), 4.0), float(top[-1]), float(top.mean()), np.log1p(len(margins)) / 5]

    def pooled(self, texts: list[str]) -> np.ndarray:
        found = []
        for begin in range(0, len(texts), 200):
            words = [words_of(t) for t in texts[begin : begin + 200]]
            distinct = list(set().union(*words))
            margin = dict(zip(distinct, self.margins(distinct).tolist(), strict=True))
            found.extend(self._pool(np.fromiter(map(margin.__getitem__, w), float, len(w))) for w in words)
        return np.array(found).reshape(len(texts), -1)

    def scores(self, texts: list[str]) -> list[float]:
        if self.pooling is None or not texts:
            return [self.base_rate] * len(texts)
        logits = self.pooled(texts) @ self.pooling[:-1] + self.pooling[-1]
        return (1 / (1 + np.exp(-np.clip(logits, -30, 30)))).tolist()


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = np.array([_copy_keys(t) for t in batch["text"]], np.int64).reshape(-1, len(_MULTIPLIERS))
        yield batch.assign(**{f"key{k}": keys[:, k] for k in range(len(_MULTIPLIERS))})


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            yield pd.DataFrame({"sentence": sorted(set(sentences_of(text)))}, dtype=object).assign(toxic=toxic)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks.

    At most ``SAMPLE_TOXIC`` labels of 1 and ``SAMPLE_CLEAN`` of 0 are used, chosen by a hash of
    the doc_id, and at most ``SAMPLE_SENTENCES`` sentences of each.  Null labels and texts are
    skipped.  Copies and near copies of a text count once, and so does a sentence repeated within
    a text.  With labels of one kind only, every text scores the share of that kind.
    """
    order = F.xxhash64("doc_id")
    chosen = [
        labels.where(F.col("toxic") == label).select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(order, "doc_id").limit(most)
        for label, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))
    ]
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    keys = [f"key{k}" for k in range(len(_MULTIPLIERS))]
    texts = sample.mapInPandas(_keyed, "doc_id long, text string, toxic int, " + ", ".join(f"{k} long" for k in keys))
    for key in keys:
        texts = texts.groupBy(key).agg(F.min(F.struct("doc_id", "toxic", "text", *[k for k in keys if k != key])).alias("first")).select(key, "first.*")
    texts = stage(texts.select("doc_id", "toxic", "text"), "labelled_texts")
    sentences = texts.mapInPandas(_split, "sentence string, toxic int")
    parts = [sentences.where(F.col("toxic") == label).orderBy(F.xxhash64("sentence"), "sentence").limit(SAMPLE_SENTENCES) for label in (0, 1)]
    rows = parts[0].union(parts[1]).toPandas()
    model = ToxicityModel(rows["sentence"].tolist(), rows["toxic"].to_numpy(np.int64))

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "pooled": list(model.pooled(batch["text"].tolist()))})

    found = texts.mapInPandas(pooled, "doc_id long, toxic int, pooled array<double>").toPandas().sort_values(["doc_id", "toxic"])
    model.calibrate(np.array(found["pooled"].tolist()), found["toxic"].to_numpy(np.int64))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(batch["text"].fillna("").tolist())})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")
