"""Compare the sources of every language by their words, on run-length columns.

Every source of a language is a column of counts over the language's vocabulary.
Most counts are small, so the columns hold few different values. The steps:

1. Word counts are summed per language and source. Words in too few documents go.
2. Words with the same counts in all sources are folded into one entry with a length.
   The entries are dealt into blocks, a task each.
3. In a block the entries are put in the order of their counts, which brings equal
   counts together, and every column becomes runs of equal shares.
4. For a pair of sources, the runs' boundaries are merged. Between two boundaries
   both shares are constant, so the divergence is computed once and multiplied by
   the number of words there. The blocks' sums are added up.

The share of a word in a source is smoothed and scaled to whole numbers, and all
arithmetic is exact: results don't depend on how the work is split.

Defined results for odd input: null texts, languages and sources count as ''; a
source without words is compared with the shares that smoothing gives it; a
language without a kept word has the value 0 for every pair; an empty table gives
an empty result; other columns are not looked at.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchmart.session import saved

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Counts in a block: entries times sources.
CELLS = 1 << 18

#: Bytes of letters, A-Z as a-z; all other ASCII bytes become a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every word, summed per batch, language and source."""
    for batch in batches:
        counts, docs = defaultdict(Counter), defaultdict(Counter)
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2), strict=True):
            words = text.as_buffer().to_pybytes().translate(LETTERS).split()
            counts[lang, source].update(words)
            docs[lang, source].update(set(words))
        for (lang, source), found in counts.items():
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64()), pa.array([docs[lang, source][w] for w in found], pa.int64())],
                names=["lang", "source", "term", "count", "docs"],
            )


def share(count: Column, total: Column) -> Column:
    """The smoothed share of a word with ``count`` among ``total``, in units of one ``SCALE``-th."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", scaled, total.cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Like :func:`share`, for an array; one exact division per different count."""
    different, at = np.unique(counts, return_inverse=True)
    return np.array([SCALE * (int(c) + 2) // total + 1 for c in different], dtype=np.int64)[at]


def runs(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin."""
    return np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])


def pair_values(columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Summed divergence of every two columns of shares; entry i stands for ``lengths[i]`` words."""
    places = np.concatenate([[0], np.cumsum(lengths)])
    begins = [runs(column) for column in columns]
    values = np.zeros((len(columns), len(columns)), dtype=np.int64)
    for i in range(len(columns)):
        for j in range(i):
            cuts = np.union1d(begins[i], begins[j])
            words = np.diff(places[np.append(cuts, len(lengths))])
            p, q = columns[i][cuts], columns[j][cuts]
            values[i, j] = values[j, i] = ((p - q) ** 2 // (p + q) * words).sum()
    return values


def _block_pairs(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of all pairs of a language's sources over one block of its vocabulary."""
    names, totals = sources.column("source").to_pylist(), sources.column("total").to_pylist()
    row = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), entries.num_rows), dtype=np.int64)
    for at, found in enumerate(entries.column("counts").to_pylist()):
        for one in found:
            counts[row[one["source"]], at] = one["count"]
    values = np.zeros((len(names), len(names)), dtype=np.int64)
    if entries.num_rows:
        order = np.lexsort(counts)
        columns = np.stack([shares(c, total) for c, total in zip(counts[:, order], totals, strict=True)])
        values = pair_values(columns, entries.column("length").to_numpy()[order])
    one, two = np.nonzero(~np.eye(len(names), dtype=bool))
    langs = pa.array(sources.column("lang").to_pylist()[:1] * len(one), pa.string())
    names = pa.array(names, pa.string())
    return pa.table({"lang": langs, "source": names.take(pa.array(one)), "item": names.take(pa.array(two)), "value": values[one, two]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, cells: int = CELLS) -> DataFrame:
    """Per language and source: lang, source, part, item, value and rank.

    Part ``pair`` has every other source of the language with their divergence. Part
    ``term`` has the ``top_terms`` words that the source uses more than the language
    as a whole, by their contribution.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = named.mapInArrow(_word_counts, "lang string, source string, term string, count bigint, docs bigint")
    summed = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    by_source = F.array_sort(F.collect_list(F.struct("source", "count"))).alias("counts")
    terms = summed.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"), by_source)
    kept = saved(terms.where(F.col("docs") >= least_documents).drop("docs"), "vocabulary")
    entries = saved(kept.groupBy("lang", "counts").agg(F.count("*").alias("length")), "vocabulary-entries")

    words = kept.select("lang", "term", "lang_count", F.inline("counts"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_count").alias("lang_words"))
    used = words.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    sources = named.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
    smoothed = lambda n: (F.coalesce(n, F.lit(0)) + 2 * F.coalesce("v", F.lit(0)))
    totals = saved(
        sources.select("lang", "source", smoothed("words").alias("total"), smoothed("lang_words").alias("lang_total")), "source-totals"
    )
    pairs = _pairs(entries, totals, cells)

    p, q = share(F.col("count"), F.col("total")), share(F.col("lang_count"), F.col("lang_total"))
    told = words.join(totals, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    above = told.where("p > q").select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked("pair", pairs).unionByName(ranked("term", above).where(F.col("rank") <= top_terms))


def _pairs(entries: DataFrame, totals: DataFrame, cells: int) -> DataFrame:
    """The divergence of every two sources of a language, summed over blocks of the vocabulary."""
    widths = totals.groupBy("lang").agg(F.count("*").alias("width"))
    blocks = F.ceil(F.coalesce("entries", F.lit(0)) * F.col("width") / cells)
    counted = widths.join(entries.groupBy("lang").agg(F.count("*").alias("entries")), "lang", "left")
    # Stored, so that Spark knows how small it is and doesn't shuffle the entries by language.
    dealt = saved(counted.select("lang", F.greatest(blocks, F.lit(1)).cast("int").alias("blocks")), "vocabulary-blocks")
    block = F.pmod(F.xxhash64("counts"), F.col("blocks")).cast("int").alias("block")
    blocked = entries.join(dealt, "lang").select("lang", block, "counts", "length")
    everywhere = totals.join(dealt, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total")
    keys = ["lang", "block"]
    summed = blocked.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInArrow(_block_pairs, "lang string, source string, item string, value bigint")
    return summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
