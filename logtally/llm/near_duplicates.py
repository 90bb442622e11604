"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full sets.

1. Each text becomes a set of word shingles and 128 minima over that set. The
   minima form 32 bands of four; two mixed bits of each are packed into four
   64-bit words. Two documents of similarity 0.8 share a band with a
   probability of 1 - 5e-8.
2. Texts with equal sets are one node from here on, however many there are.
3. Nodes that share a band are candidates. Comparing all pairs of a band would
   grow with its square, so each band compares its members with one of them,
   its centre, and joins what is linked into components. That is repeated for
   bands that still span several components, with a random centre for each
   band, so a node meets many centres at once. Nodes whose bands are then
   still apart are compared when they share one of their rarest shingles,
   which all similar sets do.
4. The packed bits estimate the similarity of a pair by counting equal
   positions and correcting for chance hits. The estimate only rules out pairs
   six standard deviations below the threshold; the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.links import components
from logtally.llm.texts import BETWEEN_SPACES, mix, seeds, slices, windows, word_hashes
from logtally.session import materialize

MINIMA, BANDS, BITS = 128, 32, 2
#: Rounds in which every open band compares its nodes with a random one.
RANDOM_CENTRES = 2
_FACTORS = (seeds(MINIMA, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (seeds(MINIMA, 3) >> np.uint64(32)).astype(np.uint32)
_BAND_SALTS = seeds(BANDS, 4)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, and where each text's set starts and ends.

    A text with fewer than ``width`` words, but at least one, has one shingle
    of all its words. A text without words has none.
    """
    words, first = word_hashes(texts, BETWEEN_SPACES)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    runs = windows(words, width)
    whole = owner[: len(runs)] == owner[width - 1 :] if len(runs) else np.zeros(0, bool)
    values, owners = [runs[whole]], [owner[: len(runs)][whole]]
    for short in np.flatnonzero((sizes > 0) & (sizes < width)):
        own = words[first[short] : first[short + 1]]
        values.append(windows(own, len(own)))
        owners.append(np.array([short]))
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[new], owners[new]
    return values, np.searchsorted(owners, np.arange(len(sizes) + 1))


def _signatures(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (rows x 32) and packed low bits (rows x 4) of non-empty sets."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((len(starts), MINIMA), np.uint32)
    for k in range(MINIMA):
        minima[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], starts)
    rows = minima.reshape(len(starts), BANDS, MINIMA // BANDS).astype(np.uint64)
    keys = np.broadcast_to(_BAND_SALTS, rows.shape[:2]).copy()
    for r in range(rows.shape[2]):
        keys = mix(keys ^ rows[:, :, r])
    # The low bits of a minimum depend only on those of its shingle, so they are mixed first.
    mixed = mix(minima)
    planes = [np.packbits((mixed >> np.uint64(b)) & np.uint64(1) == 1, axis=1).view(np.uint64) for b in range(BITS)]
    return keys, np.concatenate(planes, axis=1)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel().view(np.int64)))


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, starts = shingle_sets(part.column("text"), width)
                sizes = np.diff(starts)
                some = np.flatnonzero(sizes)
                keys, packed = np.zeros((0, BANDS), np.uint64), np.zeros((0, 2 * BITS), np.uint64)
                sums = np.zeros((len(sizes), 2), np.uint64)
                if len(some):
                    keys, packed = _signatures(values, starts[:-1][some])
                    for k in range(2):
                        sums[some, k] = np.add.reduceat(mix(values + np.uint64(k)), starts[:-1][some])
                count = np.cumsum(np.append(0, sizes > 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(sizes, pa.int64()),
                        pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                        _lists(keys, count * BANDS), _lists(packed, count * 2 * BITS),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "packed"],
                )

    return describe


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, starts = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([part.column("id"), _lists(values, starts)], ["id", "shingles"])

    return sets


def _may_reach(similarity: float, a: Column, b: Column) -> Column:
    """Whether packed bits leave a pair any chance to reach ``similarity``.

    Unequal minima agree in their packed bits once in 2**BITS, so of 128 positions
    a share of s + (1 - s) / 2**BITS is expected to agree.
    """
    chance = 1 / 2**BITS
    expected = similarity + (1 - similarity) * chance
    least = MINIMA * expected - 6 * (MINIMA * expected * (1 - expected)) ** 0.5
    words = MINIMA // 64
    unequal = F.lit(0)
    for w in range(words):
        planes = [F.get(a, F.lit(p * words + w)).bitwiseXOR(F.get(b, F.lit(p * words + w))) for p in range(BITS)]
        joined = planes[0]
        for plane in planes[1:]:
            joined = joined.bitwiseOR(plane)
        unequal = unequal + F.bit_count(joined)
    return MINIMA - unequal >= least


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``documents``.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a shingle is ``width`` words in a row. Two documents are
    linked when their distinct shingles overlap by at least ``percent`` % of
    their union. ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the document that has it.

    Texts without words, also null ones, have no shingles and no links. Rows
    that share a ``doc_id`` are one document with several texts. A row
    without a ``doc_id`` is linked with nothing and kept. Other columns are
    ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    described = materialize(
        texts.mapInArrow(
            _describe(width),
            f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>, packed array<long>",
        ),
        "signatures",
    )
    usable = described.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))

    # One node for each distinct set: its smallest document.
    equal_sets = ("n_shingles", "set_a", "set_b")
    nodes = materialize(usable.groupBy(*equal_sets).agg(F.min("doc_id").alias("id")), "distinct-sets")
    copies = usable.join(nodes, list(equal_sets)).where(F.col("doc_id") != F.col("id"))
    own = usable.join(nodes, list(equal_sets)).where(F.col("doc_id") == F.col("id"))
    links = _links(texts, own.select("id", "n_shingles", "bands", "packed"), width, percent)

    all_links = copies.select(F.col("id").alias("a"), F.col("doc_id").alias("b")).union(links)
    found = components(all_links)
    component = F.coalesce("component", "doc_id")
    return (
        described.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )


def _links(texts: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links ``a, b`` that connect all nodes whose sets are similar enough."""
    banded = nodes.select("id", "n_shingles", "packed", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("band")
    members = materialize(banded.join(materialize(shared, "shared-bands"), "band", "left_semi"), "band-members")

    candidates = members.select("id").distinct()
    sets = materialize(
        texts.withColumnRenamed("doc_id", "id").join(candidates, "id", "left_semi").select("id", "text")
        .mapInArrow(_sets(width), f"id {texts.schema['doc_id'].dataType.simpleString()}, shingles array<long>"),
        "shingle-sets",
    )

    def similar(a: str, b: str) -> Column:
        """Whether sizes and packed bits leave the pair of aliases ``a``, ``b`` a chance."""
        sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
        sizes_allow = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
        return sizes_allow & _may_reach(percent / 100, F.col(f"{a}.packed"), F.col(f"{b}.packed"))

    def pairs(joined: DataFrame) -> DataFrame:
        return joined.select(F.least("m.id", "o.id").alias("a"), F.greatest("m.id", "o.id").alias("b")).distinct()

    confirmed, placed = None, members.withColumn("component", F.col("id"))
    for centre in (F.col("id"), *(F.xxhash64(F.lit(i), "band", "id") for i in range(RANDOM_CENTRES))):
        open_bands = materialize(
            placed.groupBy("band").agg(
                F.min("component").alias("low"), F.max("component").alias("high"),
                F.min(F.struct(centre.alias("turn"), "id", "component", "n_shingles", "packed")).alias("centre"),
            ).where(F.col("low") != F.col("high")).select("band", "centre.*"),
            "band-centres",
        )
        met = placed.alias("m").join(open_bands.alias("o"), "band").where(
            (F.col("m.component") != F.col("o.component")) & similar("m", "o")
        )
        found = materialize(_confirm(pairs(met), sets, percent), "confirmed-links")
        confirmed = found if confirmed is None else confirmed.union(found)
        placed = members.join(components(confirmed), "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )

    spans = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    still_open = spans.where(F.col("low") != F.col("high")).select("band")
    apart = materialize(
        placed.join(still_open, "band", "left_semi").select("id", "component", "n_shingles", "packed").distinct(),
        "nodes-apart",
    )
    rare = materialize(_rare_shingles(apart, sets, percent), "rare-shingles")
    # Two sets hold nothing in common before their first common shingle, so the places
    # that it has in both bound their overlap.
    most = F.least(F.col("m.n_shingles") - F.col("m.place"), F.col("o.n_shingles") - F.col("o.place"))
    met = rare.alias("m").join(rare.alias("o"), "shingle").where(
        (F.col("m.component") < F.col("o.component"))
        & (100 * most >= percent * (F.col("m.n_shingles") + F.col("o.n_shingles") - most))
        & similar("m", "o")
    )
    return confirmed.union(_confirm(pairs(met), sets, percent))


def _rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of ``nodes`` in which a similar set must share one, and their places.

    The shingles of every node are ordered from the rarest to the most common
    one among ``nodes``. Similar sets share ``percent`` % of either, so their
    first common shingle comes before that share of the order is left.
    """
    held = nodes.join(sets, "id").select(*nodes.columns, F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    order = Window.partitionBy("id").orderBy(F.col("n").asc_nulls_first(), "shingle")
    return (
        held.join(counts, "shingle", "left").withColumn("place", F.row_number().over(order) - 1)
        .where(F.col("n").isNotNull() & (100 * (F.col("n_shingles") - F.col("place")) >= percent * F.col("n_shingles")))
        .drop("n")
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")
