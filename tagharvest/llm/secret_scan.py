"""Find credentials in text and remove false positives with a random forest.

Long unbroken strings with digits are candidates.  The forest sees a candidate's length,
character transitions, how much of it dictionary words cover, the path that the text came from
and the neighbouring words, and is trained from labelled findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagharvest.llm.staging import stage

REPLACEMENT = "[SECRET]"
# Bound on the labelled findings that the forest is fitted on, per label.
MAX_LABELLED = 10_000
TREES, DEPTH = 40, 6
# A dictionary word is in at least this many texts, and in this share of them, so that the rare
# letter runs of a very large corpus don't count as words.
DICTIONARY_MIN, DICTIONARY_SHARE = 3, 1e-5

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/.@:-])[A-Za-z0-9_+/.@:-]{16,}={0,2}")
_WORD = re.compile(r"[^\W\d_]{3,}")
_ASSIGNED = re.compile(r"^[A-Za-z_]+[=:]+(?=.{12})")
CREDENTIAL_WORDS = ("token", "secret", "key", "apikey", "api_key", "password", "passwd", "pwd", "auth", "bearer", "credential", "private")
# A credential's name, alone or as part of a longer one, with "=" directly before the value.
_DIRECT = rf"(?:^|[^A-Za-z]|[a-z](?=[A-Z]))(?i:{'|'.join(CREDENTIAL_WORDS)})(?:_\w*)?=$"
HARMLESS_WORDS = ("example", "sample", "dummy", "test", "placeholder", "commit", "sha", "sha1", "sha256", "md5", "checksum", "digest", "uuid", "version")
TEST_PATHS = re.compile(r"test|example|sample|fixture|mock|doc", re.I)
FEATURES = (
    "length", "digit_share", "upper_share", "transitions", "entropy", "dictionary_cover", "separators",
    "test_path", "credential_near", "harmless_near", "assigned", "quoted",
)
# A password in an address, between the user's name and the host.
_ADDRESS_PASSWORD = r"(://[^\s/:@]*:)[^\s/@]+(?=@)"
_FOUND = "doc_id long, text_key long, start long, candidate string, before string, after string, features array<double>, word string, texts long"
_COLUMNS = [column.split()[0] for column in _FOUND.split(", ")]


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def features(candidate: str, before: str, after: str, path: str) -> list[float]:
    """Numbers in the order of ``FEATURES``, without the dictionary's."""
    n = len(candidate)
    kinds = [_kind(c) for c in candidate]
    counts = [candidate.count(c) for c in set(candidate)]
    near = re.findall(r"[a-z_0-9]+", before.lower())[-4:] + re.findall(r"[a-z_0-9]+", after.lower())[:2]
    lead = before.rstrip()
    return [
        float(n),
        kinds.count(0) / n,
        kinds.count(2) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        -sum(c / n * log2(c / n) for c in counts),
        sum(c in "/.@:" for c in candidate) / n,
        float(bool(TEST_PATHS.search(path))),
        float(any(w in CREDENTIAL_WORDS for name in near for w in (name, *name.split("_")))),
        float(any(w in HARMLESS_WORDS for w in near)),
        float(lead.rstrip("\"'").rstrip().endswith(("=", ":"))),
        float(lead.endswith(('"', "'"))),
    ]


def _candidates(text: str) -> tuple[list[re.Match], str]:
    """Matches that hold letters and digits, and the text outside of them."""
    matches, rest, at = [], [], 0
    for match in _CANDIDATE.finditer(text):
        if any(c.isdigit() for c in match[0]) and any(c.isalpha() for c in match[0]):
            matches.append(match)
            rest.append(text[at : match.start()])
            at = match.end()
    return matches, " ".join([*rest, text[at:]])


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of findings, and rows that tell how many texts of a batch use a word."""
    for batch in batches:
        rows, used = [], Counter()
        for doc_id, key, text, path in zip(batch["doc_id"], batch["text_key"], batch["text"].fillna(""), batch["path"].fillna(""), strict=True):
            matches, rest = _candidates(text)
            used.update(set(_WORD.findall(rest.lower())))
            for match in matches:
                found, start = match[0], match.start()
                name = _ASSIGNED.match(found)
                if name:
                    found, start = found[name.end() :], start + name.end()
                if any(c.isdigit() for c in found) and any(c.isalpha() for c in found):
                    before, after = text[max(0, start - 60) : start], text[match.end() : match.end() + 40]
                    rows.append((doc_id, key, start, found, before, after, features(found, before, after, path), None, None))
        yield pd.DataFrame(rows, columns=_COLUMNS)
        yield pd.DataFrame([(None,) * 7 + (w, n) for w, n in used.items() if w.isascii()], columns=_COLUMNS)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs(doc_id, text, source)`` with its surroundings and features.

    The dictionary holds the a-z words that enough of all texts use outside of candidates.
    """
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", F.col("source").cast("string").alias("path")).mapInPandas(_find, _FOUND)
    found = stage(read.withColumn("key", F.monotonically_increasing_id()), "secret_candidates")
    least = max(DICTIONARY_MIN, DICTIONARY_SHARE * docs.count())
    words = found.where("word is not null").groupBy("word").agg(F.sum("texts").alias("n")).where(F.col("n") >= least).select("word")
    findings = found.where("candidate is not null").drop("word", "texts")
    parts = findings.select("key", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), 0)).alias("word"))
    covered = parts.join(words, "word").groupBy("key").agg(F.sum(F.length("word")).alias("covered"))
    cover = F.coalesce("covered", F.lit(0)) / F.length("candidate")
    whole = F.array_insert("features", FEATURES.index("dictionary_cover") + 1, cover)
    return findings.join(covered, "key", "left").withColumn("features", whole).drop("key", "covered")


def label_by_rules(findings: DataFrame) -> DataFrame:
    """Label the findings whose surroundings leave no doubt; the others get a null label.

    A value assigned to a credential's name is a secret if it is quoted or directly follows the
    "=".  Addresses, paths and strings that follow a word for harmless hashes are not.
    """
    f = {name: F.col("features")[k] for k, name in enumerate(FEATURES)}
    quoted = (f["credential_near"] == 1) & (f["assigned"] == 1) & (f["quoted"] == 1)
    secret = (quoted | F.col("before").rlike(_DIRECT)) & (f["separators"] == 0)
    harmless = F.col("candidate").rlike(r"@|://|^www\.|\.\w{2,4}$") | (f["harmless_near"] == 1) | (f["dictionary_cover"] > 0.6)
    return findings.withColumn("label", F.when(secret & ~harmless, 1.0).when(harmless, 0.0))


def train(labelled: DataFrame):
    """Forest fitted on ``labelled(candidate, features, label)``, or None with fewer than two kinds of label."""
    sample = [
        labelled.where(F.col("label") == kind).select("features", "label").orderBy(F.xxhash64("candidate", "features")).limit(MAX_LABELLED)
        for kind in (0.0, 1.0)
    ]
    rows = stage(sample[0].union(sample[1]), "labelled_findings")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1)
    return forest.fit(rows.select(array_to_vector("features").alias("x"), "label"))


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Judge every candidate in ``docs(doc_id, text, source)``.

    Returns ``doc_id, text_key, start, candidate, before, after, score, is_secret``; ``text_key`` is
    a hash of the text.  The forest learns
    from ``labelled(candidate, features, label)`` or else from the findings that rules can
    label.  Where there are not two kinds of label, only findings labelled 1 by rule are
    secrets.  Null texts have no findings; other columns are ignored.
    """
    findings = stage(find_candidates(docs), "secret_findings")
    ruled = label_by_rules(findings)
    forest = train(labelled if labelled is not None else ruled)
    if forest is None:
        judged = ruled.withColumn("score", F.coalesce("label", F.lit(0.0)))
    else:
        judged = forest.transform(findings.withColumn("x", array_to_vector("features"))).withColumn("score", vector_to_array("probability")[1])
    return judged.select("doc_id", "text_key", "start", "candidate", "before", "after", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every secret of a text replaced wherever it stands in it, and passwords in
    addresses (``scheme://user:password@host``) replaced too.

    Findings meet documents by their text, so doc_ids may be null or repeat.
    """
    secrets = (
        findings.where("is_secret").groupBy(F.col("text_key").alias("_id"))
        .agg(F.sort_array(F.collect_set(F.struct(F.length("candidate").alias("n"), F.col("candidate").alias("s"))), asc=False).alias("_secrets"))
    )
    clean = F.aggregate("_secrets", F.col("row.text"), lambda text, secret: F.replace(text, secret["s"], F.lit(REPLACEMENT)))
    text = F.when(F.col("_secrets").isNull(), F.col("row.text")).otherwise(clean)
    text = F.regexp_replace(text, _ADDRESS_PASSWORD, rf"$1{REPLACEMENT}")
    rows = docs.select(F.xxhash64("text").alias("_key"), F.struct("*").alias("row"))
    return rows.join(secrets, F.col("_key") == F.col("_id"), "left").select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )
