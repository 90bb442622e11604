"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

The alphabet is words, not letters: every word is a 64-bit hash. Patterns are
all windows of consecutive item words. For patterns of ``m`` words, a table
says for each hashed block of two words how far the search may skip when it
sees that block at its current position. Only where the skip is 0 do the
patterns that end in this block get compared, word by word. Long texts and
whole batches are searched in lanes that advance side by side in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.texts import LETTERS_AND_DIGITS, mix, slices, word_hashes
from logtally.session import materialize

#: Bytes of benchmark text that are searched for, and sent to executors, at once.
PART_BYTES = 4 << 20
_TABLE_BITS = 18
_LANE = 256
_PAIRS = 1 << 18


class Patterns:
    """Search tables for distinct patterns of one length."""

    def __init__(self, patterns: np.ndarray, owners: list[np.ndarray]):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        ends = self._blocks(patterns, np.full(len(patterns), self.length - 1), np.arange(len(patterns)))
        order = np.argsort(ends, kind="stable")
        self.patterns, self.owners = patterns[order], [owners[i] for i in order]
        self.bucket = np.searchsorted(ends[order], np.arange((1 << _TABLE_BITS) + 1))
        self.skip = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int32)
        for at in range(self.block - 1, self.length):
            seen = self._blocks(patterns, np.full(len(patterns), at), np.arange(len(patterns)))
            np.minimum.at(self.skip, seen, self.length - 1 - at)

    def _blocks(self, words: np.ndarray, at: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
        last, before = (words[at], words[at - 1]) if row is None else (words[row, at], words[row, at - 1])
        key = last if self.block == 1 else last + mix(before)
        return (mix(key) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and pattern number of every occurrence inside one text."""
        at = np.arange(0, len(words), _LANE)
        until = np.minimum(at + _LANE, len(words))
        at = np.maximum(at, self.length - 1)
        stops = []
        while True:
            alive = at < until
            at, until = at[alive], until[alive]
            if not len(at):
                break
            skip = self.skip[self._blocks(words, at)]
            stops.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
        stops = np.concatenate([*stops, np.zeros(0, np.int64)])
        stops = stops[text_of[stops] == text_of[stops - self.length + 1]]
        blocks = self._blocks(words, stops)
        low, many = self.bucket[blocks], self.bucket[blocks + 1] - self.bucket[blocks]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        upto = np.cumsum(many)
        first = 0
        while first < len(stops):
            done = upto[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(upto, done + _PAIRS, side="right")))
            n = many[first:last]
            end = np.repeat(stops[first:last], n)
            number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[first:last], n)
            for back in range(self.length):
                same = words[end - self.length + 1 + back] == self.patterns[number, back]
                end, number = end[same], number[same]
            found.append((end, number))
            first = last
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def build_patterns(items: pa.Table, width: int) -> list[Patterns]:
    """Tables for all windows of the items (columns item_id, text), one for each pattern length."""
    ids = items.column("item_id").combine_chunks().cast(pa.string()).to_pylist()
    words, first = word_hashes(items.column("text").combine_chunks(), LETTERS_AND_DIGITS)
    windows: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list] = {}
    for i, item in enumerate(ids):
        own = words[first[i] : first[i + 1]]
        if len(own):
            own = np.lib.stride_tricks.sliding_window_view(own, min(width, len(own)))
            windows.setdefault(own.shape[1], []).append(own)
            owners.setdefault(own.shape[1], []).extend([item] * len(own))
    tables = []
    for length, lists in windows.items():
        distinct, which = np.unique(np.concatenate(lists), axis=0, return_inverse=True)
        of = np.array(owners[length], dtype=object)
        order = np.argsort(which.ravel(), kind="stable")
        cuts = np.searchsorted(which.ravel()[order], np.arange(1, len(distinct)))
        tables.append(Patterns(distinct, [np.array(sorted({x for x in g if x is not None}), dtype=object)
                                          for g in np.split(of[order], cuts)]))
    return tables


def _search(tables: list[Patterns]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, first = word_hashes(part.column("text"), LETTERS_AND_DIGITS)
                text_of = np.repeat(np.arange(part.num_rows), np.diff(first))
                edges = np.zeros(len(words) + 1, np.int64)
                items: list[set] = [set() for _ in range(part.num_rows)]
                for table in tables:
                    ends, numbers = table.find(words, text_of)
                    np.add.at(edges, ends - table.length + 1, 1)
                    np.add.at(edges, ends + 1, -1)
                    for text, number in np.unique(np.stack([text_of[ends], numbers]), axis=1).T:
                        items[text].update(table.owners[number])
                hit = np.cumsum(edges[:-1]) > 0
                new = np.append(True, text_of[1:] != text_of[:-1])[: len(hit)]
                starts = np.flatnonzero(hit & (new | ~np.append(False, hit[:-1])[: len(hit)]))
                last = np.append(new[1:], True)[: len(hit)]
                stops = np.flatnonzero(hit & (last | ~np.append(hit[1:], False)[: len(hit)])) + 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts - first[text_of[starts]]), pa.array(stops - first[text_of[starts]])],
                    ["start", "stop"],
                )
                offsets = np.searchsorted(starts, first)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(first), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    ["doc_id", "text_hash", "n_words", "spans", "items"],
                )

    return search


def _covered(spans: Column) -> Column:
    """Words inside at least one span."""
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], seen["until"]))
        return F.struct(F.greatest(seen["until"], span["stop"]).alias("until"), (seen["n"] + more).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"])


def _merged(spans: Column) -> Column:
    """The longest ranges of words that the spans cover together, in order."""

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        return F.when(span["start"] <= last["stop"], joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, width: int = 13, share: int = 20, part_bytes: int = PART_BYTES
) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items, contaminated`` of every row of ``documents``.

    Words are runs of ASCII letters and digits and all characters beyond
    ASCII, with A-Z lower-cased. An item of fewer than ``width`` words is one
    pattern. ``spans`` are the word ranges that lie in an occurrence of a
    pattern, ``n_hit`` the words in them, and ``items`` the sorted ids, as
    strings, of the items found. A document is contaminated when at least one
    word in ``share`` is hit.

    The benchmark is a fixed set of queries. At most ``part_bytes`` of its text
    are sent to the executors at once; a larger benchmark is searched part by
    part and the findings are put together, with the same result.

    Null texts have no words. Items without words find nothing; what an item
    without an id finds is hit but not listed. Rows with a null or repeated
    ``doc_id`` stay rows of their own. Other columns are ignored.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, text_hash long, n_words long, "
              "spans array<struct<start: long, stop: long>>, items array<string>")

    def scan(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        return texts.mapInArrow(_search(build_patterns(own.toArrow(), width)), schema)

    if parts == 1:
        found = scan(0)
    else:
        # One part's search tables are gone from the driver before the next one's are built.
        found = reduce(DataFrame.union, [materialize(scan(part), "benchmark-part") for part in range(parts)])
        # Every part returns each row once; equal rows have equal findings.
        found = found.groupBy("doc_id", "text_hash", "n_words").agg(
            _merged(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            (F.count("*") / parts).cast("int").alias("rows"),
        ).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    found = found.withColumn("n_hit", _covered(F.col("spans")))
    contaminated = (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", "spans", "items", contaminated.alias("contaminated"))
