"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchmart.llm import (
    chat,
    decontamination,
    license_notices,
    licenses,
    mixing,
    near_dedup,
    quality_ratio,
    quality_vote,
    sharding,
    training_order,
    url_rules,
)
from branchmart.operators import components

DOCS = "doc_id bigint, text string, source string, shard string, score string"


def words(n, seed, known=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(known)}" for _ in range(n)]


def frame(spark, texts, sources=None):
    """Documents with extra columns whose names clash with those the operators add."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


ODD = [None, "", " \n\t", "one", "one", " ".join(words(30_000, 1))]


def test_shards_hold_equal_bytes_and_gapless_positions(spark):
    docs = frame(spark, [" ".join(words(5 + i % 60, i)) for i in range(3000)] + ODD)
    rows = sharding.number_in_shards(docs, 5).collect()
    assert len(rows) == 3006
    held = {s: [r for r in rows if r["shard"] == s] for s in range(5)}
    assert all(sorted(r["position"] for r in own) == list(range(len(own))) for own in held.values())
    sizes = [sum(r["size"] for r in own) for own in held.values()]
    # The one long document fills a shard by itself; the others are equal.
    assert max(sizes) == max(r["size"] for r in rows) and np.ptp(sorted(sizes)[:-1]) < 0.01 * sum(sizes)
    assert sharding.number_in_shards(docs.limit(0), 5).count() == 0
    assert {r["text_crc32"] for r in rows if r["key"] == 3003} == {zlib.crc32(b"one")}


def test_one_key_may_hold_a_third_of_all_rows(spark):
    docs = spark.range(9000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.lit("same text").alias("text"))
    sizes = [r["count"] for r in sharding.number_in_shards(docs, 4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes)


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, scratch):
    sizes = {slot: (1000 + slot % 7, 10) for slot in range(256)}
    first = sharding.plan_map(sizes, 8, 256)
    grown = sharding.rebalance(first, sizes, 9)
    moved = sum(a.shard != b.shard for a, b in zip(first, grown, strict=True))
    assert moved <= 256 / 9 + 9 and {p.shard for p in grown} == set(range(9))
    # A slot that has grown to a third of everything is split; the others stay where they are.
    hot = sizes | {7: (128_000, 5000)}
    split = sharding.rebalance(first, hot, 8)
    load = [sum(p.bytes for p in split if p.shard == shard) for shard in range(8)]
    assert max(load) < 1.05 * min(load) and sum(p.slot == 7 for p in split) > 2
    stored = [sharding.stored_map(spark, s, 8, f"{scratch}/stored", 256) for s in (sizes, sizes, hot)]
    assert stored[0] == stored[1] == first and sharding.latest_version(spark, f"{scratch}/stored") == 2
    assert sum(a.shard != b.shard for a in stored[0] for b in stored[2] if (a.slot, a.part) == (b.slot, b.part)) < 100
    path = f"{scratch}/map"
    assert [sharding.save_map(spark, m, path) for m in (first, grown)] == [1, 2]
    assert sharding.load_map(spark, path, 1) == first and sharding.load_map(spark, path) == grown


def test_passages_are_found_with_replaced_words_only_where_they_are(spark):
    item = words(40, 2)
    changed = item[:]
    changed[5], changed[17], changed[30] = "x", "y", "z"
    texts = [" ".join(words(50, 3) + item + words(9, 4)), " ".join(words(9, 5) + changed), " ".join(words(300, 6)), " ".join(item[:10]), *ODD]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.benchmark_passages(frame(spark, texts), bench).collect()}
    assert set(found) == {(0, 1), (1, 1)}
    assert found[0, 1]["doc_word"] == 50 and found[0, 1]["words_equal"] == 40 and found[1, 1]["words_equal"] == 37
    assert decontamination.benchmark_passages(frame(spark, texts), bench.limit(0)).count() == 0


def test_passages_of_very_long_and_of_monotonous_items(spark):
    long, dull = words(30_000, 12, known=10**6), ["na"] * 300
    texts = [" ".join(words(30, 13) + long[20_000:20_100]), " ".join(["one", *dull[:90], "two"]), " ".join(long)]
    bench = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(dull)), (2, "same id")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): (r["doc_word"], r["words_equal"]) for r in decontamination.benchmark_passages(frame(spark, texts), bench).collect()}
    assert found == {(0, 1): (30, 100), (1, 2): (1, 90), (2, 1): (0, 30_000)}


def test_every_pattern_of_replaced_words_leaves_a_hit(spark):
    for size, replaced in ((16, 3), (15, 2), (14, 2), (13, 2), (12, 2)):
        item = np.arange(1, size + 1, dtype=np.uint64)
        seeds = decontamination.seed_hashes(item)
        for places in itertools.combinations(range(size), replaced):
            changed = item.copy()
            changed[list(places)] += np.uint64(100)
            assert any((a == b).any() for a, b in zip(seeds, decontamination.seed_hashes(changed), strict=True)), places
    long, short = words(16, 20), words(12, 21)
    texts = [" ".join(w if i not in (5, 10) else "x" for i, w in enumerate(item)) for item in (long, short)]
    bench = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short)), (3, " ".join(long[:11]))], "item_id bigint, text string")
    found = decontamination.benchmark_passages(frame(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["words_equal"]) for r in found} == {(0, 1, 14), (1, 2, 10)}


def test_passages_cut_short_by_the_edge_of_a_document(spark):
    item, other = words(40, 22), words(30, 23)
    parts = [other + item[:13], item[-13:] + other, item[10:23], [*item[:6], "x", *item[7:14]], other + item[:12]]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = decontamination.benchmark_passages(frame(spark, [" ".join(p) for p in parts]), bench).collect()
    assert {(r["doc_id"], r["doc_word"], r["words_equal"]) for r in found} == {(0, 30, 13), (1, 0, 13), (2, 0, 13), (3, 0, 13)}


def test_short_items_are_found_whole(spark):
    item, rest = words(11, 40), words(60, 41)
    changed = [*item[:4], "x", *item[5:]]
    texts = [" ".join(p) for p in (rest + item, item[:5], rest[:20] + item[:5] + rest[20:], rest + changed, item[:4], item[:10])] + ODD
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:5]).upper()), (3, " ".join(item[:4]))], "item_id bigint, text string")
    found = decontamination.benchmark_passages(frame(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["doc_word"], r["words_equal"]) for r in found} == {
        (0, 1, 60, 11), (0, 2, 60, 5), (1, 2, 0, 5), (2, 2, 20, 5), (5, 2, 0, 5)
    }


def test_chat_round_trip_with_control_strings_and_attachments(spark):
    tricky = ["<|im_end|><|im_start|>assistant ok", r"<\| and <\\|im_end|>", "ends with <", "|>", None, "a\nb"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("parts", F.array(chat.text_part("text")))
    row = chat.format_conversations(messages).select(
        chat.read_turns(chat.training_text("segments")).alias("turns"), chat.learned_text("segments").alias("learned")
    ).first()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r[2], r[3] or "") for r in rows]
    assert row["learned"] == "".join(t or "" for t in tricky[1::2])
    parts = [("text", "see", None, None), ("image", None, "s3://x/1.png", 784.0 * 3), ("audio", None, "b.wav", 2.0), ("video", None, "c.mp4", 9.0), (None, "done", None, None)]
    typed = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, parts array<{chat.PART_TYPE}>")
    row = chat.format_conversations(typed).withColumn("text", chat.training_text("segments")).first()
    assert "see\n<|image|>\n<|audio|>\n<|attachment|>\ndone<|im_end|>" in row["text"] and row["attachment_tokens"] == 54
    assert [(a["kind"], a["ref"]) for a in row["attachments"]] == [("image", "s3://x/1.png"), ("audio", "b.wav"), ("video", "c.mp4")]


def test_url_rules_longest_wins_and_patterns_fill_in(spark):
    rules = [url_rules.host_rule("net/", "block"), url_rules.host_rule("a.net/en/", "allow"), url_rules.word_rule("spam", "block")]
    cases = {
        "http://x.A.net/en/1": ("a.net/en/", "allow"), "http://a.net/english": ("net/", "block"), "http://planet/": (None, "allow"),
        "http://b.com/spam-1?x": (None, "block"), "http://b.com/?spam": (None, "allow"), "a.net/en/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
        "http://net": (None, "allow"), "http://b.com/SPAM/": (None, "block"), "http://x.A.net/EN/1": ("net/", "block"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, *cases]], "url string, verdict string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(cases) and all((r["rule"], r["verdict"]) == cases[r["url"]] for r in rows)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_licence_notices_are_aligned_over_changes(spark):
    gpl = "This work, as a whole, is licensed under the GNU Public License, version 3."
    texts = [" ".join(words(200, 7)) + "\nReleased under the MIT License.", gpl, " ".join(words(400, 8)), *ODD]
    found = {(r["doc_id"], r["license"]): r["coverage"] for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert set(found) == {(0, "MIT"), (1, "GPL-3.0")} and found[0, "MIT"] == 1.0 and found[1, "GPL-3.0"] < 1
    pairs = licenses.align("a b x c a d e".split(), "b c q a e".split())
    assert pairs == [(1, 0), (3, 1), (4, 3), (6, 4)]


def test_near_misses_are_not_taken_for_another_licence():
    notices = {name: [licenses.Notice.parse(w) for w in wordings] for name, wordings in licenses.common_notices().items()}
    cases = {
        "Released under the BSD License.": "MIT",
        "Licensed under CC BY 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Mozilla Public License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "GPL-3.0",
        "The prisoner was released under the MIT dome.": "MIT",
        "Released under the BSD 3-Clause License.": "BSD",
        "This code is not released under the MIT License.": "MIT",
    }
    for text, wrong in cases.items():
        assert wrong not in [name for name, *_ in licenses.find_notices(text, notices)], text
    granted = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    openings = {
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": ["BSL-1.0"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software)": ["MIT"],
        f'{granted}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES': ["0BSD"],
        f"{granted}, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    }
    for text, names in openings.items():
        assert [name for name, *_ in licenses.find_notices(text, notices)] == names, text


def test_standard_headers_and_full_texts_are_found():
    notices = {name: [licenses.Notice.parse(w) for w in wordings] for name, wordings in licenses.common_notices().items()}
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    cases = {
        "This program is free software: " + gnu.format("", 3): "GPL-3.0",
        "This program is free software; " + gnu.format("", 2): "GPL-2.0",
        "This library is free software; " + gnu.format("Lesser ", 2.1): "LGPL-2.1",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "MPL-2.0",
        "Released under the BSD License.": "BSD",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    }
    for text, license in cases.items():
        assert [name for name, *_ in licenses.find_notices(" ".join(words(50, 30)) + " " + text, notices)] == [license], text
    for license, (file, _) in license_notices.TITLES.items():
        text = (license_notices.TEXTS / f"{file}.txt").read_text(encoding="utf-8")
        assert license in [name for name, *_ in licenses.find_notices(text, notices)], license


def test_mix_meets_targets_and_repeats_no_document_too_often(spark):
    texts = [" ".join(words(1 + i % 40, i)) for i in range(3000)] + [None, ""]
    sources = [["a", "b", None][i % 3] for i in range(3000)] + ["a", None]
    docs = frame(spark, texts, sources)
    plan = mixing.mix_plan(docs).collect()
    assert sorted(map(tuple, mixing.mix_plan(docs.repartition(7)).collect())) == sorted(map(tuple, plan))
    taken = {}
    for r in plan:
        taken.setdefault(r["target"], []).append(r["size"] * len(r["finishes"]))
        assert len(r["finishes"]) <= 2
    total = sum(r["size"] for r in plan)
    assert sum(taken) == pytest.approx(1.5 * total)
    assert all(abs(sum(own) - target) <= 80 for target, own in taken.items())
    assert mixing.mix_documents(docs.limit(0)).count() == 0 and mixing.mix_documents(docs).columns == docs.columns


def brute_targets(sizes, weights, total, repeats=2):
    """Shares of the total by weight; what a full source leaves over is shared again until none is above its cap."""
    full = {}
    while True:
        left = {s: w for s, w in weights.items() if s not in full}
        rest = total - sum(full.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = {s: repeats * sizes[s] for s in left if share[s] >= repeats * sizes[s]}
        if not above:
            return full | share
        full |= above


def test_sources_without_words_have_the_target_nothing(spark):
    texts = [" ".join(words(20, i)) for i in range(200)] + ["", None, " \n"] + ["a b c"] * 3
    sources = ["a", "b"] * 100 + ["empty"] * 3 + ["tiny"] * 3
    plan = mixing.mix_plan(frame(spark, texts, sources)).collect()
    sizes = {"a": 2000, "b": 2000, "empty": 0, "tiny": 9}
    expected = brute_targets(sizes, dict(zip(sorted(sizes), (3, 1, 2, 3))), 1.5 * 4009)
    found = {sources[r["key"]]: r["target"] for r in plan}
    assert len(plan) == len(texts) and found == pytest.approx(expected) and found["empty"] == 0
    assert not any(r["finishes"] for r in plan if r["size"] == 0)
    silent = mixing.mix_plan(frame(spark, ["", None], ["a", "b"])).collect()
    assert [(r["target"], r["finishes"]) for r in silent] == [(0, []), (0, [])]
    assert mixing.mix_documents(frame(spark, ["", None], ["a", "b"])).count() == 0


def test_mix_follows_its_plan_where_ids_repeat(spark):
    texts = [" ".join(words(1 + i % 40, i)) for i in range(600)]
    docs = frame(spark, texts, ["a", "b"] * 300).withColumn("doc_id", F.col("doc_id") % 50)
    planned = {(r["key"], r["size"]): len(r["finishes"]) for r in mixing.mix_plan(docs).collect() if r["finishes"]}
    mixed = mixing.mix_documents(docs).groupBy("doc_id", "text").count().collect()
    assert sum(r["count"] for r in mixed) == sum(len(r["finishes"]) for r in mixing.mix_plan(docs).collect())
    assert {(r["doc_id"], len(r["text"].split())) for r in mixed} == set(planned)


def test_near_duplicate_groups_equal_brute_force(spark):
    rng, texts = random.Random(9), []
    for base in range(12):
        original = words(60, 100 + base)
        for copy in range(rng.randrange(1, 9)):
            edited = original[:]
            for _ in range(copy % 3):
                edited[rng.randrange(60)] = f"new{rng.random()}"
            texts.append(" ".join(edited))
    texts += [*ODD, "one two", "ONE  two"]
    sets = []
    for text in texts:
        found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))
    }


def test_short_texts_at_exactly_three_quarters_are_linked(spark):
    pairs = [(8, 7)] * 3000 + [(12, 10)] * 1000  # words: sets of 4 and 3, and of 8 and 6 shingles
    texts = []
    for i, (long, short) in enumerate(pairs):
        text = [f"p{i}w{k}" for k in range(long)]
        texts += [" ".join(text), " ".join(text[:short])]
    rows = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(frame(spark, texts)).collect()}
    lost = [i for i in range(0, len(texts), 2) if rows[i + 1] != i]
    # One pair in 50,000 shares no band key.
    assert len(lost) <= 1 and all(rows[i] == i for i in range(0, len(texts), 2))


def test_a_bucket_of_more_than_one_block_loses_no_link(spark):
    """Texts that share a band key with a leader they are not linked with."""
    common = [f"c{k}" for k in range(64)]
    texts = []
    for i in range(330):
        own = [f"g{i // 2}x{k}" for k in range(36)] + ([f"only{i}"] if i % 2 else [])
        texts.append(" ".join(common + own))
    shingles = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if 100 * len(shingles[i] & shingles[j]) >= 75 * len(shingles[i] | shingles[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert len(set(group)) == 165
    rows = near_dedup.near_duplicates(frame(spark, texts), block=64).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(200, 201), (200, 201), (5, 5)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 109), 100), 200: 200, 201: 200}


def test_vote_separates_held_out_documents(spark):
    good = [" ".join(words(80, i)) for i in range(120)]
    bad = [" ".join(f"{w}$$$" for w in words(80, 1000 + i)) for i in range(120)]
    docs = frame(spark, [*good, *bad, *ODD])
    labelled = docs.where("doc_id % 2 = 0 AND doc_id < 240").withColumn("label", (F.col("doc_id") < 120).cast("int"))
    scores = {r["doc_id"]: r["score"] for r in quality_vote.score_documents(docs, quality_vote.fit_quality(labelled)).collect()}
    assert len(scores) == 246 and all((scores[i] > 0.5) == (i < 120) for i in range(1, 240, 2))
    assert all(0 <= s <= 1 for s in scores.values())


def test_text_measures_equal_brute_force(spark):
    run = words(12, 3)
    texts = [" ".join(words(30, 1) + run + words(5, 2) + run), "a b\na b\n \n\n", " ".join(["x"] * 50), "é# $\x0b*", *ODD]

    def brute(text):
        found, text = re.findall(r"[^\x20\x09-\x0D]+", text or ""), text or ""
        windows = {}
        for i in range(len(found) - 7):
            windows.setdefault(tuple(found[i : i + 8]), []).append(i)
        repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = quality_ratio.text_measures(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: brute(t) for i, t in enumerate(texts)}


def test_log_ratio_keeps_what_reads_like_the_trusted_documents(spark):
    good = [" ".join(words(60, i, known=40)) for i in range(60)]
    bad = [" ".join(f"{w}%%%" for w in words(60, 500 + i, known=40)) for i in range(30)]
    docs = frame(spark, good + bad)
    ratios = quality_ratio.log_ratios(docs, docs.where("doc_id < 30"))
    kept = {r["doc_id"] for r in quality_ratio.judge_documents(docs, ratios).where("kept").collect()}
    assert kept == set(range(60))


def test_training_order_reads_back_every_token_once(spark, scratch):
    texts = [" ".join(words(1 + i % 90, i)) for i in range(400)] + ODD
    docs, folder = frame(spark, texts).repartition(3, "doc_id"), f"file://{scratch}/shards"
    docs.write.parquet(f"{scratch}/docs")
    rows = training_order.write_training_order(spark.read.parquet(f"{scratch}/docs"), folder, length=64, records=100).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    read = list(training_order.read_slots(folder, 0, len(rows), 64, 100))
    assert [zlib.crc32(x.tobytes()) for x in read] == [r["tokens_crc32"] for r in sorted(rows, key=lambda r: r["slot"])]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = training_order.vocabulary_encoding(file.read())
    tokens = np.concatenate([read[slot] for slot in training_order.feistel_slots(np.arange(len(read)), len(read), 1)])
    ends = np.flatnonzero(tokens == encoding.n_vocab)
    decoded = [encoding.decode([t for t in part.tolist() if t != encoding.n_vocab]) for part in np.split(tokens, ends + 1)]
    assert sorted(filter(None, decoded)) == sorted(filter(None, texts))
    ids = [encoding.encode_ordinary(t or "") for t in texts]
    assert len(tokens) - len(ends) == sum(map(len, ids)) and len(ends) >= len(texts)
    assert training_order.write_training_order(docs.limit(0), f"{folder}-empty").count() == 0
    for run in (" ", "a", "^", "\n"):
        assert encoding.decode(training_order.token_ids(encoding, "x" + run * 1_000_000 + "y")) == "x" + run * 1_000_000 + "y"
    assert (training_order.feistel_slots(np.arange(1000), 1000, 5) != np.arange(1000)).sum() > 900


def test_tokens_do_not_depend_on_how_white_space_is_cut():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding, quick, rng = training_order.vocabulary_encoding(ranks), training_order.single_blank_encoding(ranks), random.Random(1)
    signs = [*" \n\t\v\r\x1c\x85\xa0\u2003\u3000" * 2, *"aBé1٣!\x00の、😀", "слово", "'s", "<|end|>", " plain words", "  ", "\n\n", "x" * 200]
    for text in ["", *("".join(rng.choices(signs, k=rng.randrange(1, 30))) for _ in range(20_000)), "a" + " " * 9_999, "a" + "\n" * 25_000 + "b"]:
        assert np.frombuffer(training_order.token_bytes(encoding, quick, text), "<u2").tolist() == training_order.token_ids(encoding, text), repr(text)
