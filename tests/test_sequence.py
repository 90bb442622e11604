"""Chunked running aggregates and previous-row lookups against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logtally.operators.sequence import chunked_prefix, previous_row


def test_chunked_prefix_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, i, rng.choice([None, rng.randint(0, 9)])) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    for how in ("sum", "max"):
        for inclusive in (True, False):
            out = chunked_prefix(
                df, value="v", out="p", order=["i"], chunk=[F.floor(F.col("i") / 7)],
                partition=["g"], how=how, inclusive=inclusive,
            )
            got = {(r.g, r.i): r.p for r in out.collect()}
            for g in range(3):
                seen = []
                for i in range(200):
                    v = next(x for gg, ii, x in rows if gg == g and ii == i)
                    if inclusive:
                        seen.append(v)
                    vals = [x for x in seen if x is not None]
                    want = sum(vals) if how == "sum" else (max(vals) if vals else None)
                    assert got[(g, i)] == want, (how, inclusive, g, i)
                    if not inclusive:
                        seen.append(v)


def test_previous_row_across_block_edges(spark):
    rows = [(f, n, f"v{n % 3}") for f in (1, 2) for n in range(1, 50)]
    df = spark.createDataFrame(rows, "f long, n int, value string")
    out = previous_row(df, ["f"], "n", ["value"], block=4)
    got = {(r.f, r.n): r.prev_value for r in out.collect()}
    for f, n, _ in rows:
        assert got[(f, n)] == (None if n == 1 else f"v{(n - 1) % 3}")
    assert out.count() == len(rows)
