"""Keep documents that read more like a trusted sample than like the raw corpus.

Two multinomials over hashed word n-grams are counted: one over trusted
documents, one over the whole corpus. A document's score is the mean of the log
ratio of the two over its n-grams, so its length doesn't matter. Before that,
plain rules reject texts that are too short or repeat themselves.

Counts cover every document. Only the table of log ratios, whose length is the
number of hash buckets, is given to the tasks.

Defined results for odd input: null and empty texts have no words and fail the
plain rules; repeated rows are judged alike; without trusted documents every
ratio is 0 and only the plain rules decide; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: Runs of letters and digits, and runs of anything else but white space.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
LEAST_SCORE = -0.25


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pairs(hashes: Column, apart: int) -> Column:
    """Hashes of twice as long runs: each with the one that starts ``apart`` words later."""
    joined = F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + apart)))
    return F.slice(joined, F.lit(1), F.greatest(F.size(hashes) - apart, F.lit(0)))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight that occur at least twice in the text.

    Most texts repeat no run of four words and are done after those.
    """

    def covered(ordered: Column) -> Column:
        equal = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        repeated = F.filter(ordered, lambda x, k: equal(x, k - 1) | equal(x, k + 1))
        step = lambda s: F.transform(s, lambda p, k: F.least(F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        total = lambda s: F.aggregate(step(s), F.lit(0).cast("long"), lambda n, x: n + x)
        return _once(F.sort_array(F.transform(repeated, lambda x: x["i"])), total)

    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    no_words = F.lit(0).cast("long")
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), no_words).otherwise(
        _once(_once(_pairs(h, 4), placed), covered)
    )
    fours = _once(_once(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _pairs(h, 1)), lambda h: _pairs(h, 2))
    return _once(fours, repeats)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol and repetition counts of every whole text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    base_failed (too few words, or too many of them repeated).
    """
    names = ("words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))
    split = docs.drop(*names).withColumn("words", F.regexp_extract_all(content, F.lit(WORD), F.lit(0)))
    counted = split.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("words")),
    }).drop("words")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def hashed_ngrams(text: Column | str, buckets: int = BUCKETS) -> Column:
    """Buckets of the single tokens and neighbouring pairs of a text."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    bucket = lambda *x: F.pmod(F.xxhash64(*x), F.lit(buckets)).cast("int")
    pairs = lambda t: F.transform(t, lambda x, i: bucket(x, F.get(t, i + 1)))
    return _once(tokens, lambda t: F.concat(F.transform(t, lambda x: bucket(x)), pairs(t)))


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """Log of trusted over raw n-gram share for every bucket, from all rows of both tables."""

    def counts(table: DataFrame) -> dict[int, int]:
        grams = table.select(F.explode(hashed_ngrams(text, buckets)).alias("bucket"))
        return {r["bucket"]: r["count"] for r in grams.groupBy("bucket").count().collect()}

    raw, target = counts(docs), counts(trusted)
    if not target:
        return [0.0] * buckets
    n_raw, n_target = sum(raw.values()), sum(target.values())
    share = lambda found, n, b: (found.get(b, 0) + n / n_raw) / (n * (1 + buckets / n_raw))
    return [math.log(share(target, n_target, b) / share(raw, n_raw, b)) for b in range(buckets)]


def judge_documents(
    docs: DataFrame, ratios: list[float], text: str = "text", least_score: float = LEAST_SCORE
) -> DataFrame:
    """``docs`` with the text measures, ``score`` (mean log ratio) and ``kept``."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    total = lambda grams: F.aggregate(grams, F.lit(0.0), lambda s, b: s + F.get(table, b)) / F.greatest(F.size(grams), F.lit(1))
    scored = text_measures(docs, text).withColumn("score", _once(hashed_ngrams(text, len(ratios)), total))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
