"""Token ids of a corpus in bit-packed blocks that numpy unpacks at any position.

Format: a Parquet dataset, one row per block of whole documents in ascending
``doc_id`` order.

=========== ==================================================================
shard       number of the sorted run; runs are in document order
first_id    ids of the run before this block
n_ids       ids in this block
bits        bits per id, the fewest that hold the vocabulary
doc_ids     documents of the block
doc_starts  offset of each document's first id in the block
packed      the ids, id i in bits ``i * bits`` on, lowest bit first
=========== ==================================================================

The width is fixed, so ids a to b of a block are bytes ``a * bits // 8`` on,
and no other byte has to be read. Parquet's own statistics on ``doc_ids`` and
``first_id`` and Spark's commit protocol come with the container: lost tasks
leave no partial files, on any store Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.texts import slices
from logtally.llm.tokens import ENCODED_BYTES, encoder
from logtally.session import materialize


def _columns(bits: int) -> Iterator[tuple[int, int, int]]:
    """Where each of eight ids that follow each other lies in their ``bits`` bytes: first byte, shift, bytes."""
    for k in range(8):
        at, shift = divmod(k * bits, 8)
        yield at, shift, -(-(shift + bits) // 8)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each; the last byte is filled up with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.ravel()[: len(ids)] = ids
    out = np.zeros((len(eights), bits), np.uint8)
    for k, (at, shift, n) in enumerate(_columns(bits)):
        shifted = eights[:, k] << np.uint64(shift)
        out[:, at : at + n] |= shifted.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n]
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only their bytes."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4", copy=False)
    first, last = start // 8, -(-stop // 8)
    some = np.zeros(max(0, last - first) * bits, np.uint8)
    found = np.frombuffer(packed, np.uint8)[first * bits : last * bits]
    some[: len(found)] = found
    eights = np.zeros((len(some) // bits, 8), "<u8")
    for k, (at, shift, n) in enumerate(_columns(bits)):
        word = np.zeros((len(eights), 8), np.uint8)
        word[:, :n] = some.reshape(-1, bits)[:, at : at + n]
        eights[:, k] = word.view("<u8").ravel() >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return eights.ravel()[start - first * 8 : stop - first * 8].astype("<u4")


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document, close it with ``end_id`` and write the blocks to ``path``.

    A null text is an empty one and gives just ``end_id``. Rows that share a
    ``doc_id`` follow each other in the order of their texts; rows without one
    come first. Other columns are ignored. An empty table gives a dataset
    without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written = TaskContext.get().partitionId(), 0
        known = encoder(tokenizer)
        bits = max(end_id, known.tokenizer.get_vocab_size() - 1).bit_length()
        for batch in batches:
            for part in slices(batch, limit=ENCODED_BYTES):
                ids, first = known.encode(part.column("text"))
                ids = np.insert(ids, first[1:], end_id)
                starts = first[:-1] + np.arange(part.num_rows)
                yield pa.RecordBatch.from_pydict({
                    "shard": [shard], "first_id": [written], "n_ids": [len(ids)], "bits": [bits],
                    "doc_ids": [part.column("doc_id")], "doc_starts": [starts], "packed": [pack(ids, bits)],
                }, schema=pa.schema([
                    ("shard", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                    ("doc_ids", pa.list_(part.column("doc_id").type)), ("doc_starts", pa.list_(pa.int64())),
                    ("packed", pa.binary()),
                ]))
                written += len(ids)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    blocks = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, f"shard int, first_id long, n_ids long, bits int, doc_ids array<{id_type}>, "
                            "doc_starts array<long>, packed binary")
    )
    blocks.write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it. ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers, which
    ``numpy.frombuffer(ids, '<u4')`` views as an array.
    """
    blocks = spark.read.parquet(path)
    # One row for each shard: how many ids the shards before it hold.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = materialize(
        shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")), "token-shards"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                n, bits = row["n_ids"].as_py(), row["bits"].as_py()
                ids = unpack(row["packed"].as_buffer(), bits, 0, n)
                starts = row["doc_starts"].values.to_numpy()
                each = np.diff(np.append(starts, n))
                ends = pa.py_buffer(np.append(starts, n) * 4)
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array(starts + row["first_id"].as_py() + row["shard_start"].as_py()),
                        pa.array(each),
                        pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(ids)])
                        .cast(pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(shards, "shard").mapInArrow(
        decode, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )
