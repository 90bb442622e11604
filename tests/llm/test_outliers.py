"""Text counts against plain Python, and outliers planted among made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from logtally.llm.outliers import judge_quality, with_statistics
from tests.llm.corpus import sentence, table


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts(spark, documents):
    texts = ["a b c d e a b c d e", "a a a a a a", "a a a a a", "#a $b\n#a $b\n \n \n#a $b ", "\x1c x y \x85 z",
             "a b c d e f b c d e f g", "word " * 3000]
    more = table(spark, [(1000 + i, text, None, None) for i, text in enumerate(texts)])
    for row in with_statistics(documents.unionByName(more)).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts(row.text)


def planted(copies: int) -> list[tuple]:
    """Two sources: one of prose, where symbols are rare, and one where they are usual.

    The first documents of each are out of place. ``copies`` equal texts follow.
    """
    draw = random.Random(5)
    prose = [sentence(draw, draw.randint(40, 200)) for _ in range(400)]
    prices = [re.sub(" ", lambda m: draw.choice([" $", " ", " %"]), text) for text in prose]
    odd = [" ".join("$#*" + w for w in prose[0].split()), " ".join(w * 9 for w in prose[1].split())]
    rows = [(i, text, "en", "prose") for i, text in enumerate(odd + prose + [prose[7]] * copies)]
    return rows + [(10_000 + i, text, "en", "prices") for i, text in enumerate(odd[1:] + prices)]


def test_planted_outliers(spark):
    """Half of a source may be copies of one text: the others still belong."""
    for copies in (0, 500):
        judged = judge_quality(table(spark, planted(copies))).collect()
        assert {r.doc_id for r in judged if not r.kept and not r.base_failed} == {0, 1, 10_000}


def test_every_row_is_judged(documents):
    judged = judge_quality(documents, min_group=5).collect()
    assert Counter(r.doc_id for r in judged) == Counter(r.doc_id for r in documents.collect())
    for r in judged:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept) and r.kept is not None


def test_few_texts_are_kept(spark, nothing):
    few = table(spark, [(i, sentence(random.Random(i), 30) + "$" * i, "en", None) for i in range(5)])
    assert judge_quality(few).where(F.col("kept")).count() == 5
    assert judge_quality(nothing).collect() == []
