"""Language, quality, personal data and mixing: brute force, held-out accuracy and planted cases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from logtally.llm.language import identify_languages
from logtally.llm.mixing import mix_sources
from logtally.llm.personal_data import KINDS, exact_spans, find_personal_data, reliabilities
from logtally.llm.quality import score_quality
from tests.llm.corpus import odd_rows, sentence, table


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def spans_by_plain_patterns(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end())
             for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_exact_spans_equal_plain_patterns():
    draw = random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choice("a1@.-+ (%5b_9") for _ in range(draw.randrange(60)))
        assert exact_spans(text) == spans_by_plain_patterns(text), text


def test_exact_spans_take_linear_time_on_long_runs():
    for unit in ("a", "1", "1.", "+1 ", "a@", "@"):
        exact_spans(unit * 100_000)


def test_personal_data(spark, documents, nothing):
    draw = random.Random(3)
    # Addresses, numbers and keys are made up for the test.
    planted = {"email": "jane.roe@mail.example.com", "ip": "10.20.30.40", "card": "4111 1111 1111 1111",
               "phone": "+1 (212) 555-0100", "secret": 'token = "' + "0f3a9c7e51" * 4 + '"'}
    rows = [(i, sentence(draw, 20) + f" {planted[kind]} " + sentence(draw, 9), None, None)
            for i, kind in enumerate(planted)]
    rows += [(100 + i, sentence(draw, 40) + " version 2.0.", None, None) for i in range(20)]
    found = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in find_personal_data(table(spark, rows)).collect()}
    assert found == {i: [kind] for i, kind in enumerate(planted)} | {100 + i: [] for i in range(20)}

    result = Counter((r.doc_id, tuple((s.start, s.kind, s.stop) for s in r.spans if s.kind < 4))
                     for r in find_personal_data(documents).collect())
    assert result == Counter((r[0], tuple(spans_by_plain_patterns(r[1] or ""))) for r in odd_rows())
    assert find_personal_data(nothing).count() == 0


def test_labelers_reliability_is_recovered():
    """Simulated votes: three useful labelers and one that guesses."""
    draw = np.random.default_rng(0)
    truth = draw.random(20_000) < 0.4
    rates = np.array([0.95, 0.85, 0.75, 0.5])
    right = draw.random((len(truth), 4)) < rates
    votes = np.where(right == truth[:, None], 2, 0)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    private, tables = reliabilities(patterns, np.zeros(len(patterns), bool), counts.astype(float))
    assert np.allclose(tables[1, :, 2], rates, atol=0.05)
    assert ((private[which.ravel()] > 0.5) == truth).mean() > 0.93


def test_quality_on_held_out_documents(spark, documents, nothing):
    draw = random.Random(5)
    rows = []
    for i in range(400):
        text = sentence(draw, 40)
        rows.append((i, text if i % 4 else "!! ".join(text.upper().split()), None, None))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, None), (None, 1), (999, 0)],
                                   "doc_id long, quality int")
    scores = score_quality(table(spark, rows), labels, learn_from=F.col("doc_id") < 300).collect()
    held = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scores if r.doc_id >= 300]
    assert len(held) == 100 and sum(held) >= 97

    odd = score_quality(documents, labels, learn_from=F.lit(True)).collect()
    assert Counter(r.doc_id for r in odd) == Counter(r[0] for r in odd_rows())
    assert all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in score_quality(documents, labels.limit(0), learn_from=F.lit(True)).collect()} == {0.5}
    assert score_quality(nothing, labels, learn_from=F.lit(True)).count() == 0


def test_languages(spark, documents):
    draw = random.Random(9)
    words = {"en": "the of and with house water under light".split(), "de": "der und mit haus wasser unter licht nicht".split(),
             "fr": "le de et avec maison eau sous lumière".split()}
    rows = []
    for i in range(300):
        lang = ("en", "de", "fr")[i % 3]
        text = " ".join(draw.choice(words[lang]) for _ in range(30))
        declared = "en" if i % 10 == 0 else lang + "-XX"  # some pages declare the wrong language
        rows.append((i, text, declared, {"en": "com"}.get(lang, lang), f"www.{lang}{i % 4}.example"))
    rows += [(1000, "12 34 !!", "en", "com", "www.en1.example"), (1001, None, None, None, None),
             (1002, "Жёлтый дом стоит у реки " * 9, "ru", "com", "www.en1.example"),
             (1003, "et", None, None, "www.fr1.example"), (None, "the house", None, None, None)]
    texts = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string")
    found = {r.id: r for r in identify_languages(texts).collect()}
    assert all(found[i].language == ("en", "de", "fr")[i % 3] and found[i].accepted for i in range(300))
    assert [found[i].language for i in (1000, 1001, 1002, 1003)] == [None, None, "other", "fr"]
    assert not any(found[i].accepted for i in (1000, 1001, 1002))
    assert len(found) == len(rows) and identify_languages(texts.limit(0)).count() == 0


def test_mix(documents, nothing):
    rows = odd_rows()
    sizes = Counter((r[0], r[3], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows)
    mixed = mix_sources(documents).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in mixed) == sizes

    total, largest = defaultdict(int), defaultdict(int)
    for _, source, size in sizes.elements():
        total[source] += size
        largest[source] = max(largest[source], size)
    order = sorted(total, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, still = {}, set(order)
    while True:  # hand out what is left by weight until no source overflows
        level = (1.5 * sum(total.values()) - sum(target.values())) / sum(weight[s] for s in still)
        full = {s for s in still if level * weight[s] > 2 * total[s]}
        if not full:
            break
        target |= {s: 2 * total[s] for s in full}
        still -= full
    target |= {s: level * weight[s] for s in still}
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
        assert r.source_size == total[r.source] and abs(r.target - target[r.source]) < 1e-6
        assert r.taken == r.size * r.copies and r.copies in (0, 1, 2)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + max(largest.values()) for s in order)
    assert sum(taken.values()) <= 1.5 * sum(total.values()) + 1e-6
    assert Counter(map(tuple, mix_sources(documents.repartition(5)).collect())) == Counter(map(tuple, mixed))
    assert mix_sources(nothing).count() == 0
