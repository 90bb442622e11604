"""Small made-up documents with everything that is odd about real ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, "
          # Names that operators use themselves: they must not get in the way.
          "n_tokens string, size string, component string, copies string, _copy string")


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice("the of and to in river stone light Paper 7 garden window north".split())
                    + draw.choice(["", "", "s", "er", ","]) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Documents with nulls, empty, very short and long texts, copies, near copies and shared lines."""
    draw = random.Random(7)
    long = sentence(draw, 3000)
    texts = [None, "", " ", "\n\n", "x", "ÉCOLE été", "one two", long, long, long + " end", "word" * 9000]
    for i in range(40):
        base = sentence(draw, 60)
        texts += [base + "\nAll rights reserved.", base.replace("river", "lake", 1) + "\n  ALL rights reserved.\t"]
    rows = [(i, text, "en", f"s{i % 5}" if i % 7 else None) for i, text in enumerate(texts)]
    rows += [rows[12], rows[12], (12, "the light of the north river", None, "s1"), (None, texts[13], None, None),
             (None, None, None, None)]
    return rows


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``(doc_id, text, lang, source)`` rows as a table with further, clashing columns."""
    return spark.createDataFrame([(*row, "a", "b", None, "d", "e") for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark):
    return table(spark, odd_rows()).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return table(spark, [])
