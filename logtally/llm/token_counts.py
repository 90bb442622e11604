"""Token counts of whole documents, for length filters and budgets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.texts import slices
from logtally.llm.tokens import ENCODED_BYTES, encoder


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``documents``.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    open. Only lengths leave the Arrow function. It works on runs of rows of
    about equal bytes and cuts long texts at boundaries no token crosses.

    A null text counts as empty: 0 bytes, 0 tokens. Rows with a null or
    repeated ``doc_id`` each keep a row of their own. Further columns are
    not looked at, whatever their names. An empty table gives an empty result.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=ENCODED_BYTES):
                texts = part.column("text")
                n_bytes = pc.binary_length(texts).cast(pa.int64())
                n_tokens = pa.array(encoder(tokenizer).count(texts), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), n_bytes, n_tokens, pc.greater(n_tokens, limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
