"""The prefix tree of a set of conversations: what they share, turn by turn.

Serving many conversations that begin alike, or training on them, need not
process the common turns more than once. Every distinct beginning of a
conversation is a node of the tree, with the number of conversations that share
it and what sharing saves.

A turn becomes an id of fixed width: the length of its text and a hash of role
and text, both big-endian. A conversation is the string of its ids. Sorted over
all tasks, conversations with a common beginning stand side by side, copies too, so
a beginning shared by a third of them spreads over many tasks. Blocks of the
sorted strings go into adaptive radix trees (:mod:`logtally.llm.radix`), where only
depths that end a turn give nodes.

A block knows its neighbours' next keys. So it knows which of its outermost nodes
they have too, and counts in such a way that the sums over blocks are right. Only these few
nodes are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.radix import Node, insert
from logtally.session import materialize

#: Bytes of a turn's id: 4 for the length of its text, 16 of a hash.
ID_BYTES = 20
#: A block is closed when it has this many bytes of ids.
BLOCK_BYTES = 1 << 23
#: Tasks that share the children of one merged node.
SALTS = 16

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
_PART = f"{_NODE}, node binary, parent binary, shard int, block int, ends string"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn, as hexadecimal text; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    both = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0")
    return F.concat(size, F.substring(F.sha2(both, 256), 1, 2 * (ID_BYTES - 4)))


def turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id, ids``: each conversation's turn ids in order of ``turn``.

    Turns without a number come first. Turns with the same number are ordered by their ids.
    """
    one = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one))["id"].alias("ids"))


def conversation_trie(conversations: DataFrame, block_rows: int = 1 << 13) -> DataFrame:
    """One row for every distinct beginning of the conversations ``conv_id, ids`` (see :func:`turn_ids`).

    ============== =============================================================
    conv_id        smallest conversation that begins so
    depth          turns of the beginning; 0 is the root, which all share
    parent_conv_id ``conv_id`` of the beginning with one turn less; null for the root
    n_convs        conversations that begin so
    n_children     beginnings with one turn more
    n_leaves       beginnings below it (or itself) that no conversation goes on from
    saved_tokens   bytes of text that need not be processed again, below it and in it
    ends_sha256    SHA-256 of the ids of the conversations that end here, ascending, with commas
    ============== =============================================================

    ``conv_id`` must be unique. A conversation without turns ends at the root. An empty
    table gives no rows. The ids of one conversation must fit into a task's memory.
    ``block_rows`` bounds the conversations in one radix tree, not the result.
    """
    keys = conversations.select("conv_id", F.unhex(F.array_join("ids", "")).alias("key"))
    blocks = materialize(
        keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
        .mapInArrow(partial(_blocks, block_rows), "shard int, block int, before binary, after binary, keys array<binary>, convs array<long>"),
        "trie-blocks",
    )
    in_order = Window.orderBy("shard")
    edges = blocks.groupBy("shard").agg(
        F.min(F.get("keys", F.lit(0))).alias("first"), F.max(F.element_at("keys", -1)).alias("last")
    ).select("shard", F.lag("last").over(in_order).alias("left"), F.lead("first").over(in_order).alias("right"))
    parts = materialize(
        blocks.join(edges, "shard").select(
            "shard", "block", F.coalesce("before", "left").alias("before"), F.coalesce("after", "right").alias("after"),
            "keys", "convs",
        ).mapInArrow(_nodes, _PART),
        "trie-parts",
    )
    merged = materialize(
        parts.where(F.col("node").isNotNull()).repartition("node").sortWithinPartitions("node", "shard", "block")
        .mapInArrow(_merge, _PART),
        "trie-merged",
    )
    nodes = parts.where(F.col("node").isNull()).unionByName(merged)
    columns = [name.split()[0] for name in _NODE.split(", ")]
    # The root may have a third of all nodes as children: spread them, and repeat the few merged nodes.
    parents = merged.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("found"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    under_merged = nodes.where(F.col("parent").isNotNull()).withColumn("salt", F.pmod(F.hash("conv_id"), F.lit(SALTS)))
    return nodes.where(F.col("parent").isNull()).select(columns).union(
        under_merged.join(parents, ["parent", "salt"]).withColumn("parent_conv_id", F.col("found")).select(columns)
    )


def _blocks(block_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted conversations into blocks that know the keys beside them."""
    shard, number, before = TaskContext.get().partitionId(), 0, None
    keys: list[bytes] = []
    convs: list[int] = []
    size = 0

    def block(after: bytes | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "shard": [shard], "block": [number], "before": [before], "after": [after], "keys": [keys], "convs": [convs],
        }, schema=pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.binary()), ("after", pa.binary()),
            ("keys", pa.list_(pa.binary())), ("convs", pa.list_(pa.int64())),
        ]))

    for batch in batches:
        for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if len(keys) == block_rows or size > BLOCK_BYTES:
                yield block(key)
                before, number, keys, convs, size = keys[-1], number + 1, [], [], 0
            keys.append(key)
            convs.append(conv)
            size += len(key)
    if keys:
        yield block(None)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema()
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            yield pa.RecordBatch.from_pylist(block_nodes(**block), schema=schema)


def _arrow_schema() -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in _PART.split(", "))])


def _common_turns(a: bytes | None, b: bytes) -> int:
    """Turns that both keys begin with; -1 when there is no first key."""
    if a is None:
        return -1
    n = 0
    while n < len(b) and a[n : n + ID_BYTES] == b[n : n + ID_BYTES]:
        n += ID_BYTES
    return n // ID_BYTES


def _chain(key: bytes, turns: int) -> list[bytes]:
    """Hashes of the first 0, 1, ... ``turns`` turns of a key."""
    out = [b"\0" * 16]
    for at in range(0, turns * ID_BYTES, ID_BYTES):
        out.append(sha256(out[-1] + key[at : at + ID_BYTES]).digest()[:16])
    return out


def block_nodes(
    keys: list[bytes], convs: list[int], before: bytes | None = None, after: bytes | None = None,
    shard: int = 0, block: int = 0,
) -> list[dict]:
    """The nodes of one block of sorted keys.

    A node that the block before or after has as well carries its hash in ``node`` and
    the ids of its own conversations as text in ``ends``. Its counts are the block's share.
    ``parent`` is set for the nodes below such a node.
    """
    root, n, start = None, len(keys), 0
    for stop in range(1, n + 1):
        if stop == n or keys[stop] != keys[start]:
            root, start = insert(root, keys[start], (start, stop)), stop
    known, goes_on = _common_turns(before, keys[0]), _common_turns(after, keys[-1])
    first, last = _chain(keys[0], max(known, 0)), _chain(keys[-1], max(goes_on, 0))

    # Each entry: node, its parent's entry, where its bytes begin, and what its subtree adds up to.
    entries = [[root, None, 0, n, 0, None, 0, 0, 0, []]]
    for entry in entries:
        end = entry[2] + len(entry[0].path)
        entries.extend([child, entry, end + 1, n, 0, None, 0, 0, 0, []] for child in entry[0].below())
    out: list[dict] = []
    for node, parent, begin, low, high, smallest, count, leaves, saved, tops in reversed(entries):
        end = begin + len(node.path)
        if node.value:
            start, stop = node.value
            low, high, count = min(low, start), max(high, stop), count + stop - start
            smallest = convs[start] if smallest is None else min(smallest, convs[start])
        lowest = -(-begin // ID_BYTES)
        for depth in range(end // ID_BYTES, lowest - 1, -1):
            at = depth * ID_BYTES
            new = low > 0 or depth > known
            open_ = high == n and depth <= goes_on
            if depth:
                saved += (count - new) * int.from_bytes(keys[low][at - ID_BYTES : at - ID_BYTES + 4])
            if not tops:
                leaves = int(not open_)
            ends = ",".join(map(str, convs[slice(*node.value)])) if node.value and at == end else ""
            mine = None if new and not open_ else (last if open_ else first)[depth]
            for child in tops:
                child["parent"], child["parent_conv_id"] = mine, None if mine else smallest
            found = {
                "conv_id": smallest, "depth": depth, "parent_conv_id": None, "n_convs": count,
                "n_children": sum(child["new"] for child in tops), "n_leaves": leaves, "saved_tokens": saved,
                "ends_sha256": None if mine else sha256(ends.encode()).hexdigest(),
                "node": mine, "parent": None, "shard": shard, "block": block, "ends": ends if mine else None, "new": new,
            }
            out.append(found)
            tops = [found]
        if parent is not None:
            parent[3], parent[4] = min(parent[3], low), max(parent[4], high)
            parent[5] = smallest if parent[5] is None else min(parent[5], smallest)
            parent[6] += count
            parent[7] += leaves
            parent[8] += saved
            parent[9] += tops
    return out


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks' shares of each node; its rows follow each other, in order of the blocks.

    The conversations that end at a node are hashed as they come, however many there are.
    """
    schema, total, digest, any_ends = _arrow_schema(), None, sha256(), False
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if total is None or part["node"] != total["node"]:
                if total is not None:
                    done.append(total | {"ends_sha256": digest.hexdigest()})
                total, digest, any_ends = part | {"ends": None}, sha256(), False
            else:
                total["conv_id"] = min(total["conv_id"], part["conv_id"])
                for name in _SUMS:
                    total[name] += part[name]
            if part["ends"]:
                digest.update(("," if any_ends else "").encode() + part["ends"].encode())
                any_ends = True
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if total is not None:
        yield pa.RecordBatch.from_pylist([total | {"ends_sha256": digest.hexdigest()}], schema=schema)
