"""Shared lines, near duplicates, benchmark passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from logtally.llm.decontamination import find_benchmark_passages
from logtally.llm.fingerprints import (
    PrefixHashes, estimated_likeness, fingerprint, fingerprint_documents, likeness, with_next_start,
)
from logtally.llm.line_dedup import drop_shared_lines
from logtally.llm.near_duplicates import _signatures, near_duplicates
from logtally.llm.texts import seeds
from tests.llm.corpus import odd_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_shared_lines(documents, nothing):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    rows = odd_rows()
    shared = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared[key(x)] < 10]
        expected[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert Counter(map(tuple, drop_shared_lines(documents).collect())) == expected
    assert max(x[2] for x in expected) > 0
    assert drop_shared_lines(nothing).count() == 0


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1) if width)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(documents, width):
    rows = odd_rows()
    label = {r[0]: r[0] for r in rows if r[0] is not None}
    sets = [(r[0], shingles(r[1], width)) for r in rows]
    links = [(a, b) for (a, x), (b, y) in combinations([s for s in sets if s[0] is not None and s[1]], 2)
             if 100 * len(x & y) >= 80 * len(x | y)]
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    expected = Counter((i, len(s), label.get(i), label.get(i) == i) for i, s in sets)
    assert Counter(map(tuple, near_duplicates(documents, width=width).collect())) == expected


def test_packed_bits_of_different_shingles_agree_by_chance():
    values = seeds(200, 99)
    _, packed = _signatures(values, np.arange(200))
    bits = np.unpackbits(packed.view(np.uint8), axis=1).reshape(200, 2, 128)
    equal = (bits[1:] == bits[:-1]).all(axis=1).sum(axis=1)
    assert 8 < equal.min() and equal.max() < 60  # 32 of 128 are expected


def test_near_duplicates_of_nothing(nothing):
    assert near_duplicates(nothing).count() == 0


def test_drifting_copies_stay_one_group(spark):
    """Each text differs a little from the one before, so the ends are linked only through the middle."""
    words = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(40):
        words[i * 2] = f"changed{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.component_id for r in found} == {0}
    assert [r.doc_id for r in found if r.kept] == [0]


def test_variants_around_the_threshold(spark):
    """Made-up variants of one text share bands with each other, but only some pairs are similar enough."""
    draw = random.Random(7)
    texts = []
    for i in range(90):
        words = [f"w{k}" for k in range(80)]
        for k in draw.sample(range(80), 2 + i % 9):
            words[k] = f"x{draw.randrange(6)}"
        texts.append(" ".join(words))
    sets = [shingles(t, 2) for t in texts]
    label = list(range(len(sets)))
    links = [(a, b) for a, b in combinations(label, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert 5 < len(set(label)) < 80
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(label))


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_benchmark_passages(spark, documents, part_bytes):
    rows = odd_rows()
    pick = [rows[20][1].split("\n")[0], rows[7][1][200:900], "one, TWO", "", None, "zebra " * 20, "x"]
    items = [(i if i != 1 else None, t) for i, t in enumerate(pick)] + [(9, pick[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    expected = Counter()
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, other in items:
            other = words(other)
            n = min(13, len(other))
            patterns = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(own) - n + 1 if n else 0):
                if tuple(own[i : i + n]) in patterns:
                    hit.update(range(i, i + n))
                    found |= {str(item)} if item is not None else set()
        spans = tuple(zip([i for i in sorted(hit) if i - 1 not in hit], [i + 1 for i in sorted(hit) if i + 1 not in hit]))
        contaminated = bool(hit) and 20 * len(hit) >= len(own)
        expected[doc_id, len(own), len(hit), spans, tuple(sorted(found)), contaminated] += 2
    result = find_benchmark_passages(documents.union(documents), benchmark, part_bytes=part_bytes).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(map(tuple, r.spans)), tuple(r["items"]), r.contaminated)
                   for r in result) == expected
    assert any(x[5] for x in expected)
    if part_bytes > 1000:
        assert find_benchmark_passages(documents.limit(0), benchmark).count() == 0
        assert not find_benchmark_passages(documents, benchmark.limit(0)).where("contaminated").count()


def test_span_equality_and_common_extension():
    a, b = "xx the same words yy é𝄞", "the same wordz"
    left, right = PrefixHashes(a), PrefixHashes(b)
    for i in range(len(a) + 1):
        for j in range(i, len(a) + 1):
            assert (left.span(i, j) == right.span(0, min(j - i, len(b)))) == (a[i:j] == b[: min(j - i, len(b))])
    assert left.common_extension(3, right, 0) == len("the same word")
    assert left.common_extension(0, right, 0) == 0
    assert left.common_extension_back(16, right, 13) == len("the same word")
    assert left.common_extension_back(len(a), right, len(b)) == 0


def test_fingerprints(documents, nothing):
    rows = odd_rows()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), (r[1] or "").encode()))
    expected = Counter()
    for (doc_id, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        edited = with_next_start(text, following)
        own, other, after = PrefixHashes(text), PrefixHashes(edited), PrefixHashes(following)
        prints = fingerprint(own), fingerprint(other), fingerprint(after)
        near = estimated_likeness(prints[0], prints[1]), estimated_likeness(prints[0], prints[2])
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected[doc_id, len(text), digest, *prints[:2], *near, likeness(own, other), likeness(own, after)] += 1
    found = fingerprint_documents(documents).collect()
    assert Counter(map(tuple, found)) == expected
    assert fingerprint_documents(nothing).count() == 0


def test_likeness_follows_the_edit():
    text = "".join(chr(97 + i * i % 26) for i in range(5000))
    whole = PrefixHashes(text)
    assert likeness(whole, PrefixHashes(text)) == 1
    assert 0.4 < likeness(whole, PrefixHashes(text[:2600] + "#" * 2400)) <= 0.52
    assert 0.4 < likeness(whole, PrefixHashes(text[:2500])) <= 0.5
    assert likeness(whole, PrefixHashes("")) == 0


def test_likeness_does_not_depend_on_the_place(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(600)]
    text = " ".join(words)
    moved = " ".join(words[:2] + ["inserted"] + words[2:])
    changed = " ".join("other" if i % 20 == 7 else w for i, w in enumerate(words))
    stranger = " ".join("".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(600))
    own = PrefixHashes(text)
    assert likeness(own, PrefixHashes(moved)) == len(text) / len(moved)
    assert likeness(own, PrefixHashes(" ".join(words[300:] + words[:300]))) > 0.99
    assert 0.9 < likeness(own, PrefixHashes(changed)) < 0.97
    assert likeness(own, PrefixHashes(stranger)) < 0.02
    assert likeness(own, PrefixHashes(text * 2)) == pytest.approx(0.5, abs=0.01)
    assert estimated_likeness(fingerprint(own), fingerprint(PrefixHashes(moved))) > 0.9
    assert estimated_likeness(fingerprint(own), fingerprint(PrefixHashes(changed))) > 0.5
    assert estimated_likeness(fingerprint(own), fingerprint(PrefixHashes(stranger))) < 0.1
    rows = spark.createDataFrame([(1, text), (2, moved)], "doc_id long, text string")
    assert all(r.near_next > 0.9 and r.same_next > 0.99 for r in fingerprint_documents(rows).collect())
