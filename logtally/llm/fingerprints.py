"""Likeness of texts and fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for one text, the polynomial hash of every prefix under
two moduli. Any two spans are compared in constant time from them, and the
longest common extension of two positions is found by binary search.

Two texts are aligned by short pieces whose borders depend only on the
characters before them, so an insertion moves the pieces behind it but does not
change them. Common extensions then carry equal pieces on to the very character
at which the texts part. A fingerprint keeps a fixed choice of up to 32 short
windows of the text, so near copies are also recognised without the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.texts import mix
from logtally.session import materialize

#: Primes below 2**31, so that products fit 64 bits, and a base for each.
MODULI = (2147483647, 2147483629)
BASES = (911382323, 972663749)
#: Windows in a fingerprint, characters in a window, and characters in a piece on average.
KEPT, WINDOW, PIECE = 32, 12, 32


class _Powers:
    """Powers of the bases, or of their inverses, as far as any text has needed."""

    def __init__(self, bases: tuple[int, ...]):
        self.tables = [np.array([1, base], np.uint64) for base in bases]

    def upto(self, n: int) -> list[np.ndarray]:
        for k, p in enumerate(MODULI):
            table = self.tables[k]
            while len(table) < n:
                step = int(table[-1]) * int(table[1]) % p
                table = np.concatenate([table, table * np.uint64(step) % np.uint64(p)])
            self.tables[k] = table
        return self.tables


_POWERS = _Powers(BASES)
_INVERSES = _Powers(tuple(pow(b, -1, p) for b, p in zip(BASES, MODULI)))


class PrefixHashes:
    """Hashes of all prefixes of ``text``; positions are code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.n = len(points)
        self.sums = []
        for power, p in zip(_POWERS.upto(self.n), MODULI):
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(points * power[: self.n] % np.uint64(p), out=sums[1:])
            self.sums.append(sums % np.uint64(p))

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """One number for each span; equal for equal spans of any two texts."""
        out = np.zeros(len(starts), np.uint64)
        for sums, inverse, p in zip(self.sums, _INVERSES.upto(self.n + 1), MODULI):
            p = np.uint64(p)
            out = out << np.uint64(31) | (sums[stops] + p - sums[starts]) % p * inverse[starts] % p
        return out

    def span(self, start: int, stop: int) -> int:
        out = 0
        for sums, inverse, p in zip(self.sums, _INVERSES.upto(self.n + 1), MODULI):
            out = out << 31 | (int(sums[stop]) - int(sums[start])) * int(inverse[start]) % p
        return out

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``at`` on."""
        return _longest(min(self.n - start, other.n - at),
                        lambda n: self.span(start, start + n) == other.span(at, at + n))

    def common_extension_back(self, stop: int, other: PrefixHashes, at: int) -> int:
        """How many characters before ``stop`` equal those of ``other`` before ``at``."""
        return _longest(min(stop, at), lambda n: self.span(stop - n, stop) == other.span(at - n, at))

    @cached_property
    def windows(self) -> np.ndarray:
        """A 32-bit number for each run of ``WINDOW`` characters; a shorter text is one run."""
        width, p = min(WINDOW, self.n), np.uint64(MODULI[0])
        sums, inverse = self.sums[0], _INVERSES.upto(self.n + 1)[0]
        count = self.n - width + 1
        return mix((sums[width:] + p - sums[:count]) % p * inverse[:count] % p) >> np.uint64(32)

    @cached_property
    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Borders of the pieces that cover the text, and a key for each piece.

        A piece ends behind a window with a small number. The keys of equal
        pieces of one text differ by how often the piece came before.
        """
        cuts = np.flatnonzero(self.windows < (1 << 32) // PIECE) + WINDOW
        borders = np.concatenate([[0], cuts[cuts < self.n], [self.n]])
        keys = mix(self.spans(borders[:-1], borders[1:]))
        order = np.argsort(keys, kind="stable")
        ordered, place = keys[order], np.arange(len(keys))
        keys[order] += (place - np.searchsorted(ordered, ordered)).astype(np.uint64)
        return borders, keys


def _longest(most: int, equal: Callable[[int], bool]) -> int:
    """The largest length up to ``most`` for which ``equal`` holds; it holds for all shorter ones."""
    reach = 1
    while reach <= most and equal(reach):
        reach *= 2
    low, high = reach // 2, min(reach - 1, most)
    while low < high:
        middle = (low + high + 1) // 2
        if equal(middle):
            low = middle
        else:
            high = middle - 1
    return low


def likeness(a: PrefixHashes, b: PrefixHashes) -> float:
    """Share of the longer text that the other one has too, at whatever place: 1 for equal texts, 0 to 1."""
    if not a.n or not b.n:
        return float(a.n == b.n)
    (borders_a, keys_a), (borders_b, keys_b) = a.pieces, b.pieces
    _, i, j = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    # Equal pieces that follow each other in both texts are one passage.
    new = np.ones(len(i) + 1, bool)
    new[1:-1] = (np.diff(i) != 1) | (np.diff(j) != 1)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    starts_a, starts_b = borders_a[i[first]].tolist(), borders_b[j[first]].tolist()
    passages = zip(starts_a, starts_b, (borders_a[i[last] + 1] - borders_a[i[first]]).tolist())
    in_a, in_b = [], []
    for at_a, at_b, n in [(0, 0, 0), *passages, (a.n, b.n, 0)]:
        back = a.common_extension_back(at_a, b, at_b)
        n += a.common_extension(at_a + n, b, at_b + n)
        in_a.append((at_a - back, at_a + n))
        in_b.append((at_b - back, at_b + n))
    return min(_covered(in_a), _covered(in_b)) / max(a.n, b.n)


def _covered(passages: list[tuple[int, int]]) -> int:
    """Characters in at least one passage."""
    total = until = 0
    for start, stop in sorted(passages):
        total += max(0, stop - max(start, until))
        until = max(until, stop)
    return total


def fingerprint(hashes: PrefixHashes) -> str:
    """Length, hash of the whole text and its smallest distinct window numbers, in hexadecimal."""
    windows = hashes.windows
    low = windows[windows < (1 << 32) // PIECE]
    kept = np.unique(low)
    if len(kept) < KEPT:
        kept = np.unique(windows)
    return f"{hashes.n:x}.{hashes.span(0, hashes.n):x}." + "".join(f"{x:08x}" for x in kept[:KEPT].tolist())


def estimated_likeness(a: str, b: str) -> float:
    """:func:`likeness` of two texts, estimated from their fingerprints alone.

    The smallest windows of both texts are a random choice of all. The share of
    these that both texts have, and the lengths of the texts, tell how much they have in common.
    """
    if a == b:
        return 1.0
    (n_a, _, kept_a), (n_b, _, kept_b) = (x.split(".") for x in (a, b))
    kept = [{x[i : i + 8] for i in range(0, len(x), 8)} for x in (kept_a, kept_b)]
    smallest = sorted(kept[0] | kept[1])[:KEPT]
    both = sum(x in kept[0] and x in kept[1] for x in smallest) / len(smallest)
    sizes = int(n_a, 16), int(n_b, 16)
    return min(1.0, both / (1 + both) * sum(sizes) / max(*sizes, 1))


def with_next_start(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


_RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, same_edited double, same_next double")


def _compared(text: str, own: PrefixHashes, following: str, next_own: PrefixHashes) -> tuple:
    edited = with_next_start(text, following)
    changed = PrefixHashes(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    prints = fingerprint(own), fingerprint(changed), fingerprint(next_own)
    near = estimated_likeness(prints[0], prints[1]), estimated_likeness(prints[0], prints[2])
    return len(text), digest, *prints[:2], *near, likeness(own, changed), likeness(own, next_own)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and measure how edits and strangers change it.

    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, same_edited, same_next`` of every row. The edited text
    ends with the start of the next document in descending order of ``doc_id``; the
    last document is followed by the first. ``near_edited`` and ``near_next`` compare
    the document's fingerprint with those of the edited text and the next document;
    ``same_edited`` and ``same_next`` are the exact ``likeness`` of the texts.

    Texts are shuffled once into ordered ranges, in which each task sees a
    document and its successor. Only the two texts at each border between
    ranges are matched separately.

    A null text is an empty one. Documents that share a ``doc_id`` follow each
    other by text, and those without one come last. A single document is its
    own successor. Other columns are ignored.
    """
    field = documents.schema["doc_id"].dataType.simpleString()
    newest = F.col("doc_id").desc_nulls_last()
    ordered = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(newest)
        .sortWithinPartitions(newest, "text")
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, head = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = PrefixHashes(text)
                if last:
                    rows.append((last[0], *_compared(last[1], last[2], text, own), part, None, None))
                else:
                    head = text
                last = key, text, own
            yield _batch(rows, schema)
        if last:
            yield _batch([(last[0], *[None] * 8, part, head, last[1])], schema)

    columns = f"doc_id {field}, {_RESULT}, part int, first_text string, last_text string"
    schema = _arrow_schema(columns)
    found = materialize(ordered.mapInArrow(follow, columns), "fingerprints")

    borders = found.where(F.col("last_text").isNotNull()).select("doc_id", "part", "first_text", "last_text")
    turn = Window.orderBy("part")
    after = borders.select("part").select(
        "part", F.coalesce(F.lead("part").over(turn), F.min("part").over(Window.partitionBy())).alias("next_part")
    )
    heads = borders.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    pairs = borders.join(after, "part").join(heads, "next_part").select("doc_id", "last_text", "following")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                own = PrefixHashes(row["last_text"])
                rows.append((row["doc_id"], *_compared(
                    row["last_text"], own, row["following"], PrefixHashes(row["following"]))))
            yield _batch(rows, closed)

    closed = pa.schema(list(schema)[:9])
    inside = found.where(F.col("last_text").isNull()).drop("part", "first_text", "last_text")
    return inside.union(pairs.mapInArrow(close, f"doc_id {field}, {_RESULT}"))


def _arrow_schema(columns: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
