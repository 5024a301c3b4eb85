"""Exact copies, source divergence and token alignment against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from branchmart.llm import divergence, exact_dedup, token_alignment

DOCS = "doc_id bigint, text string, lang string, source string, digest string, part string, total string, pairs string"
ODD = [None, "", " ", " \n\t", "one", "one", "a  b", "a\tb", "a b", " a", "x" * 200_000]


def frame(spark, rows):
    """Documents of (id, text, lang, source), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], DOCS)


def words(n, seed, known=300):
    rng = random.Random(seed)
    return [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(known // 26))}" for _ in range(n)]


def brute_copies(rows):
    """(id, keep_id, group_size, sha256) of every row, and how many rows stay per text."""
    norm = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[norm(text)].append(key)
    digest = lambda text: sha256(norm(text).encode()).hexdigest()
    first = lambda keys: min((k for k in keys if k is not None), default=None)
    return Counter((key, first(groups[norm(text)]), len(groups[norm(text)]), digest(text)) for key, text, *_ in rows), len(groups)


@pytest.mark.parametrize("copies", [0, 3000])
def test_exact_copies_equal_brute_force(spark, copies):
    texts = [" ".join(words(1 + i % 7, i % 400)) for i in range(1500)] + ODD + ["the  same\ntext", "the same text"] * copies
    rows = [(len(texts) - i, text, "en", "a") for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "one", "en", "a"), (None, "alone", "en", "a"), (None, "alone", "en", "a")]
    found = exact_dedup.exact_copies(frame(spark, rows).repartition(5)).collect()
    expected, groups = brute_copies(rows)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    stay = Counter(r["text_sha256"] for r in found if r["kept"])
    assert len(stay) == groups and set(stay.values()) == {1}
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_a_text_with_very_many_copies_is_dealt_into_parts(spark):
    rows = spark.range(9000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("digest"))
    assert [tuple(r) for r in exact_dedup.frequent_texts(rows).collect()] == [(7, 342)]
    assert exact_dedup.exact_copies(frame(spark, [])).count() == 0


def brute_divergence(rows, least, top):
    letters = lambda text: ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        counts[lang or "", source or ""].update(letters(text))
        docs[lang or ""].update(set(letters(text)))
    out = []
    for lang in docs.keys() | {l for l, _ in counts}:
        kept = [w for w, n in docs[lang].items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(own.values(), Counter())

        def share(column, word):
            return 1 + 10**9 * (column[word] + 2) // (sum(column[w] for w in kept) + 2 * len(kept))

        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source, column in own.items():
            pairs = [(o, sum(f(share(column, w), share(c, w)) for w in kept)) for o, c in own.items() if o != source]
            above = [(w, f(share(column, w), share(whole, w))) for w in kept if column[w] and share(column, w) > share(whole, w)]
            for part, found, most in (("pair", pairs, None), ("term", above, top)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return out


@pytest.mark.parametrize("cells", [divergence.CELLS, 40])
def test_divergence_equals_brute_force(spark, cells):
    texts = [" ".join(words(30, i)) + (" Äther-ÄTHER_x y ABC" if i % 2 else " abc,Abc") for i in range(300)]
    rows = [(i, t, ["en", "de"][i % 5 == 0], [f"s{i % 4}", None][i % 7 == 0]) for i, t in enumerate(texts)]
    rows += [(400 + i, t, "en", "odd") for i, t in enumerate(ODD)] + [(500, "rare words only", None, "a"), (501, None, None, "b"), (502, "", "en", "none")]
    found = [tuple(r) for r in divergence.source_divergence(frame(spark, rows), cells=cells).collect()]
    assert sorted(found) == sorted(brute_divergence(rows, 10, 10))
    assert divergence.source_divergence(frame(spark, [])).count() == 0


def test_shares_are_exact_for_very_large_counts(spark):
    count, total = 3_141_592_653_589, 27_182_818_284_590
    row = spark.createDataFrame([(count, total)], "c bigint, t bigint").select(divergence.share(F.col("c"), F.col("t"))).first()
    assert row[0] == 1 + 10**9 * (count + 2) // total == divergence.shares(np.array([count]), total)[0]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def brute_alignment(tokenizers, text):
    """Ids of both sides, groups and links of a whole text, by comparing all byte ranges."""
    a, b = tokenizers
    alphabet = token_alignment.byte_alphabet()
    whole = " " + (text or "")
    encoded = a.encode(whole, add_special_tokens=False)
    one = [(i, bytes(alphabet[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    two = [(i, piece(b.id_to_piece(i))) for i in b.encode(text or "")]
    if not text or any(b"".join(t for _, t in side) != whole.encode() for side in (one, two)):
        return [], [], [], []
    ranges = []
    for side in (one, two):
        ends = [sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))]
        ranges.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
    links = [(i, j) for i, low, high in ranges[0] for j, start, stop in ranges[1] if low < stop and start < high]
    cuts = [0, *sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]})]
    inside = lambda side, low, high: ",".join(str(i) for i, start, stop in side if low <= start and stop <= high)
    groups = ["|".join(inside(side, low, high) for side in ranges) for low, high in zip(cuts, cuts[1:])]
    return one, two, groups, links


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 5])
def test_alignment_equals_brute_force(spark, tokenizers, frequent):
    texts = [
        "Hello, wonderful world! It's 2024-01-01.", "naïve façade 世界 🎉🎉 𓀀𓀁 end", "  two  spaces \n\n and\ttabs  ", "<|endoftext|> <s> </s> <unk> <0x41>",
        "a▁b", "\x00 nul", "ﬁ ligature é  nbsp 　wide ", "don't 'tis we'll", " ".join(words(60, 1)), "x" * 300, *ODD[:-1],
    ]
    rows = [(i % 12, text, "en", "a") for i, text in enumerate(texts)]
    brute = [brute_alignment(tokenizers, text) for text in texts]
    count = Counter(link for *_, links in brute for link in links)
    best = {b: max(n for (_, j), n in count.items() if j == b) for _, b in count}
    expected = Counter(
        (i % 12, len(one), len(two), len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
         sha256(";".join(groups).encode()).hexdigest() if one else "")
        for i, (one, two, groups, links) in enumerate(brute)
    )
    found = token_alignment.align_tokens(frame(spark, rows), frequent=frequent).collect()
    assert Counter(map(tuple, found)) == expected
    assert token_alignment.align_tokens(frame(spark, [])).count() == 0


def test_units_give_the_tokens_of_whole_texts(spark, data_root, tokenizers):
    a, b = tokenizers
    texts = [r[0] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect() if r[0]]
    units, bounds = token_alignment.cut_units(pa.array(texts))
    for text, start, stop in zip(texts, bounds, bounds[1:]):
        own = units[start:stop].to_pylist()
        assert "".join(own) == " " + text
        assert [i for unit in own for i in a.encode(unit, add_special_tokens=False).ids] == a.encode(" " + text, add_special_tokens=False).ids
        assert [i for unit in own for i in b.encode(unit[1:])] == b.encode(text)
