"""The Merkle manifest against a tree built in plain Python, on made-up documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from logtally.llm.manifest import dataset_manifest, fold, leaf_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each hash, the hashes left and right of its own on every level."""
    steps, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 8, len(hashes))) for i in range(0, len(hashes), 8)]
        for run in runs:
            for node in run:
                step = ("".join(hashes[run[0]:node]), "".join(hashes[node + 1:run[-1] + 1]))
                for i in below[node]:
                    steps[i].append(step)
        hashes = [digest(*[hashes[i] for i in run]) for run in runs]
        below = [[i for node in run for i in below[node]] for run in runs]
    return hashes[0], steps


def expected(rows) -> Counter:
    languages = defaultdict(list)
    for row in rows:
        languages[row.lang].append(row)
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    found = {}
    for lang in order:
        languages[lang].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        found[lang] = tree([leaf(r) for r in languages[lang]])
    root, above = tree([found[lang][0] for lang in order])
    return Counter(
        (row.doc_id, leaf(row), found[lang][0], root, tuple(own + up))
        for lang, up in zip(order, above) for row, own in zip(languages[lang], found[lang][1])
    )


def check(documents) -> None:
    got = dataset_manifest(documents).withColumn("folded", fold(F.col("leaf"), F.col("steps"))).collect()
    assert all(row.folded == row.root for row in got)
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in got) == expected(
        documents.collect()
    )


def test_equals_plain_tree(documents):
    check(documents.withColumn("n_chars", F.length("text")))


def test_heights_and_single_documents(spark):
    """Languages of 1, 8, 9, 65 and 600 documents: trees of every height up to four."""
    rows = [(100 * k + i, f"text {i}", lang, "s", 5) for k, (lang, n) in enumerate(
        [("é", 1), (None, 8), ("", 9), ("Z", 65), ("a", 600)]) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    check(table.repartition(7))
    check(table.where("lang = 'é'"))


def test_a_change_is_found(documents):
    table = documents.withColumn("n_chars", F.length("text")).withColumn("changed", leaf_digest(text=F.upper("text")))
    for row in dataset_manifest(table, keep=("changed",)).select(
        "leaf", "changed", "root", fold(F.col("changed"), F.col("steps")).alias("folded")
    ).collect():
        assert (row.folded == row.root) == (row.leaf == row.changed)


def test_nothing(nothing):
    assert dataset_manifest(nothing.withColumn("n_chars", F.length("text"))).collect() == []
