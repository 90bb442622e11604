"""The corpus queries on small made-up tables, column by column against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtally.llm import queries
from logtally.llm.personal_data import KINDS
from logtally.llm.tokens import tokenizer_path
from tests.llm.corpus import odd_rows, sentence, table
from tests.llm.test_judgements import spans_by_plain_patterns


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def benchmark_items() -> list[tuple]:
    """Items that lie inside documents, one of three words, one twice under two ids, and some that match nothing."""
    draw = random.Random(19)
    inside = " ".join((odd_rows()[12][1] or "").split()[10:40])
    return [("b", inside), ("a10", inside.upper()), ("a9", "Été,  école"), ("c", "one two"), ("d", sentence(draw, 40)),
            ("e", None), ("f", " - ")]


def corpus() -> list[tuple]:
    """Odd documents, and some with made-up personal data."""
    return [*odd_rows(), (900, "Mail jane.roe@mail.example.com or call +1 (212) 555-0100.", "en", "s1"),
            (901, "É 10.20.30.40 and 4111 1111 1111 1111", "en", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    table(spark, corpus()).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(benchmark_items(), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text, *_ in corpus():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), n, n > 512] += 1
    rows = queries.token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert Counter(map(tuple, rows)) == expected


def test_token_files(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text, *_ in corpus():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    rows = sorted(queries.token_files(spark, folder).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == expected
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)


def test_shared_lines(spark, folder):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text, *_ in corpus():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    expected = Counter()
    for doc_id, text, *_ in corpus():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < 10]
        expected[doc_id, len(lines), len(lines) - len(kept), digest("\n".join(kept))] += 1
    assert max(n_dropped for _, _, n_dropped, _ in expected) == 1
    assert Counter(map(tuple, queries.shared_lines(spark, folder).collect())) == expected


def test_benchmark_passages(spark, folder):
    def words(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item_id, text in benchmark_items():
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i:i + 13])].add(item_id)
    expected = Counter()
    for doc_id, text, *_ in corpus():
        own, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        expected[doc_id, len(own), len(hit), len(items), digest(",".join(sorted(items))),
                 bool(hit) and 20 * len(hit) >= len(own)] += 1
    assert sum(row[-1] for row in expected) >= 3
    assert Counter(map(tuple, queries.benchmark_passages(spark, folder).collect())) == expected


def test_source_mix(spark, folder):
    """The documents whose middle comes first in virtual time, up to the budget."""
    rows = queries.source_mix(spark, folder).withColumn("place", F.xxhash64(F.lit(0), "doc_id")).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == Counter(
        (doc_id, source, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for doc_id, text, _, source in corpus())
    plays, so_far = [], Counter()
    for r in sorted(rows, key=lambda r: (r.place, r.doc_id is not None, r.doc_id or 0, r.size)):
        so_far[r.source] += r.size
        plays += [((so_far[r.source] - r.size / 2 + r.source_size * epoch) / r.target, r.doc_id, r.source, r.size)
                  for epoch in (0, 1) if r.target]
    left, taken = sum({r.source: r.target for r in rows}.values()), Counter()
    for _, together in groupby(sorted(plays, key=lambda p: p[0]), key=lambda p: p[0]):
        together = list(together)
        left -= sum(size for *_, size in together)
        if left < 0:
            break
        for _, doc_id, source, size in together:
            taken[doc_id, source, size] += size
    result = Counter()
    for r in rows:
        result[r.doc_id, r.source, r.size] += r.taken
    assert +result == +taken
    longest = {r.source: max(o.size for o in rows if o.source == r.source) for r in rows}
    for source, target in {r.source: r.target for r in rows}.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= longest[source]


def test_document_fingerprints(spark, folder):
    ordered = sorted(corpus(), key=lambda r: (-r[0] if r[0] is not None else math.inf, r[1] or ""))
    expected = Counter()
    for row, following in zip(ordered, [*ordered[1:], ordered[0]]):
        text = row[1] or ""
        third = len(text) // 3
        expected[row[0], len(text), digest(text[:len(text) - third] + (following[1] or "")[:third])] += 1
    rows = queries.document_fingerprints(spark, folder).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == expected
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[7] == prints[8] != prints[9]  # 7 and 8 are copies
    assert all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))


def test_personal_data(spark, folder):
    expected = Counter()
    for doc_id, text, *_ in corpus():
        spans = spans_by_plain_patterns(text or "")
        listed = ",".join(f"{KINDS[kind]}:{start}:{stop}" for start, kind, stop in spans)
        expected[doc_id, *(sum(s[1] == k for s in spans) for k in range(4)), digest(listed)] += 1
    rows = queries.personal_data(spark, folder).collect()
    assert Counter((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows) == expected
    assert {r.doc_id: r.spans for r in rows}[901] == "ip:2:13,card:18:37"


def test_document_quality_never_learns_from_held_out_labels(spark, tmp_path):
    draw = random.Random(23)
    rows = [(i, sentence(draw, 40) if i % 2 else " ".join("buy now cheap click win".split()[draw.randrange(5)]
                                                          for _ in range(40)), "en", "s") for i in range(300)]

    def scores(name: str, flipped: bool) -> dict:
        path = f"{tmp_path}/{name}"
        table(spark, rows).write.parquet(f"{path}/documents.parquet")
        labels = [(i, i % 2 ^ (flipped and zlib.crc32(str(i).encode()) % 4 == 2)) for i in range(300)]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
        return {r.doc_id: r for r in queries.document_quality(spark, path).collect()}

    right, flipped = scores("right", False), scores("flipped", True)
    for i in range(300):
        assert right[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert right[i].predicted == (right[i].score >= 0.7) == i % 2
        assert math.isclose(right[i].score, flipped[i].score, abs_tol=1e-6)


def test_page_languages_reads_only_what_a_page_shows(spark, tmp_path):
    draw = random.Random(29)
    german = "der die und nicht ich werden schon über zwischen Straße möchte heute".split()
    english = "the and not with would through street today between should which there".split()

    def text(words: list[str], n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    pages = []
    for i in range(60):
        tag, words = ("de", german) if i % 2 else ("en", english)
        pages.append((i, f"https://www.site{i}.example/{i}", f'<html lang="{tag}"><p>{text(words, 50)}</p></html>'))
    hidden = f"<script>{text(english, 300)}</script><!-- {text(english, 300)} --><style>{text(english, 99)}</style>"
    pages += [(100, None, f"<html>{hidden}<p>{text(german, 30)}</p></html>"), (101, None, f"<html>{hidden}</html>"),
              (102, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in queries.page_languages(spark, str(tmp_path)).collect()}
    assert {i: found[i].language for i in range(60)} == {i: "de" if i % 2 else "en" for i in range(60)}
    assert found[100].language == "de" and found[100].accepted
    assert found[101].language is found[102].language is None and not found[101].accepted
