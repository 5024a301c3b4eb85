"""Find licence notices in documents by patience alignment.

A notice is laid over a text the way patience diff does it: words that occur once
in both are anchors, their longest increasing subsequence fixes the alignment,
and the gaps between anchors are aligned the same way. The share of the notice's
words that find a partner is its coverage, so notices with inserted, changed or
missing words are still found. The words that tell a licence from its neighbours,
its name and version, must all be there: they stand in braces in the notice.

Long texts are first narrowed to the places where words of the notice gather; a
stretch with fewer of its words than the coverage asks for cannot reach it.

Defined results for odd input: null and empty texts hold no notice; a licence
named repeatedly in one text is reported once, at its best place; repeated rows are
reported each.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.llm.license_notices import common_notices

#: Words that make another licence of a name when they stand inside it.
RIVALS = {"lesser", "library", "affero"}
#: Words right before a notice that deny it.
DENIALS = {"not", "never", "longer"}
COVERAGE = 0.8
#: Words from which on a notice counts as long.
LONG = 200
TOKEN = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def tokens(text: str) -> list[str]:
    """Words in lower case without punctuation around them."""
    return TOKEN.findall(text.lower())


class Notice(NamedTuple):
    """A notice's words and, for each phrase in braces, its first and end place."""

    words: list[str]
    phrases: list[tuple[int, int]]

    @classmethod
    def parse(cls, wording: str) -> Notice:
        words, phrases = [], []
        for k, part in enumerate(re.split(r"[{}]", wording)):
            first = len(words)
            words += tokens(part)
            if k % 2:
                phrases.append((first, len(words)))
        return cls(words, phrases)

    def told_by(self, text: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether every phrase is aligned in one piece, with no rival's word between them."""
        place = {j: i for i, j in pairs}
        for first, end in self.phrases:
            if any(place.get(j, -1) != place.get(first, -2) + j - first for j in range(first, end)):
                return False
        if not self.phrases:
            return True
        inside = text[place[self.phrases[0][0]] : place[self.phrases[-1][1] - 1]]
        return not RIVALS.intersection(inside).difference(self.words)


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in text, in notice) that hold the same word, both increasing."""
    if not text or not notice:
        return []
    head = 0
    while head < min(len(text), len(notice)) and text[head] == notice[head]:
        head += 1
    if head:
        rest = align(text[head:], notice[head:])
        return [(i, i) for i in range(head)] + [(i + head, j + head) for i, j in rest]
    tail = 0
    while tail < min(len(text), len(notice)) and text[-1 - tail] == notice[-1 - tail]:
        tail += 1
    if tail:
        ends = [(len(text) - k, len(notice) - k) for k in range(tail, 0, -1)]
        return align(text[:-tail], notice[:-tail]) + ends
    in_text, in_notice = Counter(text), Counter(notice)
    place = {word: i for i, word in enumerate(text) if in_text[word] == 1}
    unique = [(place[word], j) for j, word in enumerate(notice) if in_notice[word] == 1 and word in place]
    pairs, last_text, last_notice = [], 0, 0
    for i, j in [*_increasing(unique), (len(text), len(notice))] if unique else []:
        pairs += [(a + last_text, b + last_notice) for a, b in align(text[last_text:i], notice[last_notice:j])]
        if i < len(text):
            pairs.append((i, j))
        last_text, last_notice = i + 1, j + 1
    return pairs


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose first members increase, too (patience sorting)."""
    tops: list[int] = []
    ends: list[int] = []
    back = [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        back[k] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1] = [i]
        ends[pile : pile + 1] = [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def dense_stretches(text: list[str], notice: list[str], coverage: float = COVERAGE) -> Iterator[tuple[int, int]]:
    """Stretches of the text, up to twice the notice long, with enough of its words.

    For a long notice they are half a notice longer, so that one stands for all
    that begin in its first half notice.
    """
    known, need = set(notice), coverage * len(notice)
    step = len(notice) // 2 if len(notice) >= LONG else 0
    reach = 2 * len(notice) + step
    places = [i for i, word in enumerate(text) if word in known]
    first, stretches = 0, []
    for last, place in enumerate(places):
        while place - places[first] >= reach:
            first += 1
        ends = last + 1 == len(places) or places[last + 1] - places[first] >= reach
        if ends and last + 1 - first >= need:
            stretches.append((places[first], place + 1))
    done = -step
    for k, (start, end) in enumerate(stretches):
        if k == 0 or k + 1 == len(stretches) or stretches[k + 1][0] >= done + step:
            done = start
            yield start, end


def find_notices(text: str | None, notices: dict[str, list[Notice]], coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """Name, coverage, first and end word of every licence that the text names."""
    words = tokens(text or "")
    present, found = set(words), []
    for name, wordings in notices.items():
        best = (0.0, 0, 0)
        for notice in wordings:
            size = len(notice.words)
            if len(words) < coverage * size or any(notice.words[j] not in present for phrase in notice.phrases for j in range(*phrase)):
                continue
            if sum(word in present for word in notice.words) < coverage * size:
                continue
            for start, end in dense_stretches(words, notice.words, coverage):
                pairs = align(words[start:end], notice.words)
                first = start + pairs[0][0] if pairs else 0
                denied = first > 0 and words[first - 1] in DENIALS
                if pairs and not denied and len(pairs) / size > best[0] and notice.told_by(words[start:end], pairs):
                    best = (len(pairs) / size, start + pairs[0][0], start + pairs[-1][0] + 1)
        if best[0] >= coverage:
            found.append((name, *best))
    return found


def scan_licenses(
    docs: DataFrame, notices: dict[str, list[str]] | None = None, key: str = "doc_id", text: str = "text", coverage: float = COVERAGE
) -> DataFrame:
    """One row per document and licence it names: license, coverage, first_word, end_word.

    ``notices`` holds the wordings of each licence, by default those of the common ones.
    """
    split = {name: [Notice.parse(w) for w in wordings] for name, wordings in (notices or common_notices()).items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (i, *found) for i, value in enumerate(batch.column(1)) for found in find_notices(value.as_py(), split, coverage)
            ]
            at, names, shares, firsts, ends = zip(*rows, strict=True) if rows else ((),) * 5
            columns = [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(firsts, pa.int64()), pa.array(ends, pa.int64())]
            keys = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *columns], names=[key, "license", "coverage", "first_word", "end_word"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, license string, coverage double, first_word bigint, end_word bigint"
    return docs.select(key, F.col(text).alias("text")).mapInArrow(scan, schema)
