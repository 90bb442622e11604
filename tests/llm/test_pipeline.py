"""The pipeline's stages on odd documents, and the pipeline from end to end."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import odd_rows, sentence, table


def test_stages(spark, documents, nothing, scratch):
    draw = random.Random(11)
    item = sentence(draw, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    dirty = table(spark, [(500, item + " " + sentence(draw, 50), "en", "s1")])
    docs, kept = documents.union(dirty), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, scratch)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == documents.columns and result.dtypes == documents.dtypes
        assert stage(spark, nothing, scratch).count() == 0
        path = os.path.join(scratch, f"stage{i}")
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = [(r.doc_id, getattr(r, "text", None)) for r in docs.collect()]

    with_letters = [r[:2] for r in odd_rows() if r[1] and r[1].strip()]
    with_letters += [r[:2] for r in dirty.collect()]
    assert Counter(kept["known languages"]) == Counter(with_letters)
    ids = [i for i, _ in kept["near duplicates"]]
    assert 7 in ids and not {8, 9} & set(ids)  # copies of one long text
    assert sum(text == "the light of the north river" for _, text in kept["near duplicates"]) == 1
    assert set(kept["near duplicates"]) - set(kept["decontamination"]) == {(500, dirty.first().text)}
    assert set(kept["source mix"]) <= set(kept["decontamination"])
    assert len(kept["token files"]) == len(kept["source mix"])


def test_run(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.count() > 0
