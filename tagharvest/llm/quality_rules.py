"""Heuristic quality rules as one table of thresholds, evaluated by built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3

# Frequent function words of English, German, French, Spanish and Portuguese.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que",
    "el", "los", "y", "por", "con", "para", "se", "del", "do", "da", "não",
)

# name, ratio over the counted columns, lowest and highest value that a kept text may have
THRESHOLDS = (
    ("length", "n_words", 50, None),
    ("repeated_words", "n_repeat_words / n_words", None, 0.5),
    ("mean_word_length", "word_chars / n_words", 2, 15),
    ("symbols", "n_symbols / n_words", None, 0.1),
    ("stop_words", "n_stop_words", 2, None),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.3),
)
BASE_RULES = ("length", "repeated_words")


def _measures(text: Column) -> list[dict[str, Column]]:
    """Columns of the counts, in steps that each use the columns of the step before."""
    blank = r" \t\n\x0B\f\r"
    stop_words = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return [
        {"_text": F.coalesce(text, F.lit(""))},
        {"_trimmed": F.btrim("_text", F.lit(" \t\n\x0b\f\r")), "_lines": F.split("_text", "\n")},
        {
            "_words": F.when(F.col("_trimmed") != "", F.split("_trimmed", f"[{blank}]+")).otherwise(F.array().cast("array<string>")),
            "_lines": F.filter("_lines", lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != ""),
        },
        {"n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long")},
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": F.col("n_lines") - F.size(F.array_distinct("_lines")),
            "n_stop_words": F.expr(f"size(array_intersect(_words, array({stop_words})))"),
            # every window as hash * n_words + position, so that equal windows sort together
            "_windows": F.expr(
                f"""sort_array(transform(slice(_words, 1, cast(greatest(n_words - {WINDOW - 1}, 0) as int)), (w, i) ->
                    pmod(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), 9223372036854775807 div n_words) * n_words + i))"""
            ),
        },
        {
            "_repeated": F.expr(
                """sort_array(transform(filter(_windows, (x, i) ->
                    x div n_words <=> get(_windows, i - 1) div n_words or x div n_words <=> get(_windows, i + 1) div n_words),
                    x -> x % n_words))"""
            )
        },
        {
            "n_repeat_words": F.expr(
                f"""aggregate(_repeated, named_struct('last', -{WINDOW}L, 'words', 0L),
                    (s, p) -> named_struct('last', p, 'words', s.words + least({WINDOW}L, p - s.last)), s -> s.words)"""
            )
        },
    ]


def _passes(ratio: str, low: float | None, high: float | None) -> str:
    tests = [f"{ratio} >= {low}"] * (low is not None) + [f"{ratio} <= {high}"] * (high is not None)
    return " and ".join(tests)


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    Words stand between ASCII white space.  ``n_repeat_words`` counts the words that lie in a
    three-word window occurring at least twice.  ``failed_rules`` names the thresholds missed;
    ``base_failed`` tells whether one of them is a base rule and ``kept`` whether there is
    none.  A null or blank text has counts of 0 and fails on length alone.  Other columns are
    ignored.
    """
    found = docs.select("doc_id", F.col("text").alias("_input"))
    for step in _measures(F.col("_input")):
        found = found.withColumns(step)
    failed = ", ".join(
        f"case when {'n_words = 0 or ' * (name not in BASE_RULES[:1])}{_passes(ratio, low, high)} then null else '{name}' end"
        for name, ratio, low, high in ((n, r.replace("/ n_words", "/ nullif(n_words, 0)").replace("/ n_lines", "/ nullif(n_lines, 0)"), a, b) for n, r, a, b in THRESHOLDS)
    )
    base = ", ".join(f"'{name}'" for name in BASE_RULES)
    return (
        found.withColumn("failed_rules", F.expr(f"array_compact(array({failed}))"))
        .withColumn("base_failed", F.expr(f"arrays_overlap(failed_rules, array({base}))"))
        .withColumn("kept", F.size("failed_rules") == 0)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words",
                "failed_rules", "base_failed", "kept")
    )
