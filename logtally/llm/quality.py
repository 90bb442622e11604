"""Document quality from word vectors by random indexing and a small neural network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum
of the random vectors of its neighbours over the whole corpus, gathered by one
grouped aggregation. Words are hashed into a fixed number of rows, so the table
of vectors has the same size for any corpus. A document is the pool of its
words' vectors; a network with one hidden layer turns the pool into a
probability, whose temperature is fitted on labels that it did not train on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.texts import BETWEEN_SPACES, seeds, slices, word_hashes
from logtally.session import materialize

#: Rows of the word table and numbers in a vector: 8192 x 32 sums, 2 MB.
ROWS_BITS, SIZE = 13, 32
#: Non-zero entries of a word's random vector.
ENTRIES = 4
#: Words of average text that every document is pooled with: a few words alone say little.
AVERAGE_WORDS = 10
#: Labelled documents that the network is fitted on at most; a random choice beyond it.
LABELLED = 20_000


def random_vectors() -> np.ndarray:
    """The fixed random vector of each row: a few entries of 1 or -1."""
    out = np.zeros((1 << ROWS_BITS, SIZE), np.float32)
    rows = np.arange(1 << ROWS_BITS)
    for k in range(ENTRIES):
        draw = seeds(1 << ROWS_BITS, 10 + k)
        out[rows, (draw >> np.uint64(8)) % np.uint64(SIZE)] += np.where(draw & np.uint64(1), 1, -1)
    return out


def _rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table row of each word, upper and lower case apart, and each text's first word."""
    hashes, first = word_hashes(texts, BETWEEN_SPACES, lower=False)
    return (hashes >> np.uint64(64 - ROWS_BITS)).astype(np.int64), first


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' random vectors for each row, once per task."""
    vectors, sums = random_vectors(), np.zeros((1 << ROWS_BITS, SIZE))
    for batch in batches:
        for part in slices(batch):
            rows, first = _rows(part.column("text"))
            inner = np.ones(max(0, len(rows) - 1), bool)
            borders = first[1:-1]
            inner[borders[(borders > 0) & (borders < len(rows))] - 1] = False
            left, right = rows[:-1][inner], rows[1:][inner]
            for k in range(SIZE):
                own = vectors[:, k]
                sums[:, k] += np.bincount(left, own[right], 1 << ROWS_BITS)
                sums[:, k] += np.bincount(right, own[left], 1 << ROWS_BITS)
    some = np.flatnonzero(np.abs(sums).sum(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), *(pa.array(sums[some, k].astype(np.int64)) for k in range(SIZE))],
        ["row", *(f"v{k}" for k in range(SIZE))],
    )


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The meaning vector of each row of the word table, of length 1 or 0."""
    sums = (
        texts.select("text")
        .mapInArrow(_neighbours, "row int, " + ", ".join(f"v{k} long" for k in range(SIZE)))
        .groupBy("row").agg(*(F.sum(f"v{k}").alias(f"v{k}") for k in range(SIZE)))
    ).toArrow()
    out = np.zeros((1 << ROWS_BITS, SIZE))
    at = sums.column("row").to_numpy()
    for k in range(SIZE):
        out[at, k] = sums.column(f"v{k}").to_numpy()
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return (out / np.where(norms > 0, norms, 1)).astype(np.float32)


def _pool(vectors: np.ndarray):
    """Per document: mean meaning and random vector, mean distance between neighbours, number of words."""
    both = np.concatenate([vectors, random_vectors()], axis=1)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, first = _rows(part.column("text"))
                n = np.diff(first)
                some = np.flatnonzero(n)
                out = np.zeros((part.num_rows, 3 * SIZE + 1), np.float32)
                out[:, -1] = n
                if len(some):
                    words = both[rows]
                    steps = np.zeros((len(rows), SIZE), np.float32)
                    steps[1:] = np.abs(words[1:, :SIZE] - words[:-1, :SIZE])
                    steps[first[:-1][some]] = 0
                    at = first[:-1][some]
                    out[some, : 2 * SIZE] = np.add.reduceat(words, at) / n[some, None]
                    out[some, 2 * SIZE : -1] = np.add.reduceat(steps, at) / np.maximum(1, n[some, None] - 1)
                values = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), 3 * SIZE + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), values.cast(pa.list_(pa.float32()))], ["doc_id", "pool"]
                )

    return pool


class Network:
    """Two layers, trained by Adam on shuffled batches; ``temperature`` calibrates its output."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 16, epochs: int = 40, seed: int = 0):
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(inputs))
        held, used = order[: len(order) // 5], order[len(order) // 5 :]
        self.mean, self.scale = inputs[used, :-1].mean(axis=0), inputs[used, :-1].std(axis=0) + 1e-3
        x, y = self._inputs(inputs), labels.astype(float)
        self.layers = [
            draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
            draw.normal(0, hidden**-0.5, hidden), np.zeros(1),
        ]
        first, second, step = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers], 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(used), max(1, len(used) // 128)):
                step += 1
                for k, gradient in enumerate(self._gradients(x[rows], y[rows])):
                    first[k] += 0.1 * (gradient - first[k])
                    second[k] += 0.001 * (gradient**2 - second[k])
                    rate = 0.005 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                    self.layers[k] = self.layers[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
        self.temperature = 1.0
        if len(held):
            raw, truth = self._raw(x[held]), y[held]
            choices = np.geomspace(0.25, 8, 61)
            losses = [np.logaddexp(0, np.where(truth > 0, -raw, raw) / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def _inputs(self, pools: np.ndarray) -> np.ndarray:
        """Pools as distances from the average document, short ones drawn towards it."""
        n = pools[:, -1:]
        return (pools[:, :-1] - self.mean) / self.scale * (n / (n + AVERAGE_WORDS))

    def _raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.layers
        inner = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y) / len(y)
        back = np.outer(error, w2) * (1 - inner**2)
        decay = 1e-3
        return [x.T @ back + decay * w1, back.sum(axis=0), inner.T @ error + decay * w2, error.sum(keepdims=True)]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        raw = self._raw(self._inputs(inputs)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def score_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, labelled: int = LABELLED) -> DataFrame:
    """``doc_id, score`` of every row: the probability that its text has quality 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Only labels of rows for
    which ``learn_from``, a condition on ``doc_id``, holds are read, at most
    ``labelled`` of them, chosen by hash. Nothing but the text enters a score.

    Null and empty texts count as average ones. Rows with a null or repeated ``doc_id`` keep a row each.
    Labels that are null or without a document are ignored; without labels of
    both kinds every score is the share of 1 among them, or 0.5. Other columns
    are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    vectors = word_vectors(texts)
    pools = materialize(texts.mapInArrow(_pool(vectors), f"doc_id {id_type}, pool array<float>"), "document-pools")

    known = labels.where(learn_from & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # Rows are taken in order of a hash. Most that come too late are left out before any sorting.
    share = 1.5 * labelled / max(1, known.count())
    if share < 1:
        known = known.where(F.xxhash64("doc_id") < int(share * 2**64) - 2**63)
    sample = (
        pools.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled)
        .select("pool", "quality").toArrow()
    )
    quality = sample.column("quality").to_numpy()
    if len(set(quality.tolist())) < 2:
        return pools.select("doc_id", F.lit(float(quality.mean()) if len(quality) else 0.5).alias("score"))
    network = Network(_matrix(sample.column("pool").combine_chunks()), quality)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.score(_matrix(batch.column("pool"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return pools.mapInArrow(score, f"doc_id {id_type}, score double")


def _matrix(pools: pa.Array) -> np.ndarray:
    return pools.flatten().to_numpy(zero_copy_only=False).reshape(-1, 3 * SIZE + 1).astype(float)
