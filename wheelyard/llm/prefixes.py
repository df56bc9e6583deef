"""Conversations that start alike as a tree of shared prefixes, and what caching those prefixes saves.

Conversations are dealt into blocks of neighbouring ids.  In a block every pair
of a position and a turn has a bitmap of the conversations that hold it there.
Going down the tree, the bitmap of a prefix meets the bitmap of a next turn, and
what both hold are the conversations of the longer prefix: bits are counted,
never compared turn by turn.  A block gives one row per prefix, however many of
its conversations share it, and rows of equal prefixes are added up over all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.session import cut_lineage

_CONVERSATIONS = 4096  # conversations, and so bits, of a block
_TURNS = 1 << 16  # turns of a block; a longer conversation has a block of its own
_PARTITION_TURNS = 1 << 19

_NODES = ("block long, node binary, conv_id long, depth long, n_convs long, n_ends long, ends string, "
          "size long, at long, up long, last long")


def _members(bits: int) -> np.ndarray:
    """Places of the bits that are set."""
    data = np.frombuffer(bits.to_bytes(-(-bits.bit_length() // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def _tree(ids: np.ndarray, first: np.ndarray, turns: list[bytes], sizes: list[int]) -> pa.RecordBatch:
    """Prefixes of the conversations of a block, each followed by all longer ones.

    Conversation i has the turns ``first[i]`` to ``first[i + 1]``.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i in range(len(ids)):
        a, b = int(first[i]), int(first[i + 1])
        ending[b - a] = ending.get(b - a, 0) | 1 << i
        for depth, turn in enumerate(turns[a:b]):
            postings[depth, turn] = postings.get((depth, turn), 0) | 1 << i
    rows = []
    open_nodes = [((1 << len(ids)) - 1, 0, b"", 0, 0)]
    while open_nodes:
        members, depth, node, size, up = open_nodes.pop()
        ends = members & ending.get(depth, 0)
        lowest = (members & -members).bit_length() - 1
        listed = ",".join(map(str, ids[_members(ends)])) if ends else None
        at = len(rows)
        rows.append((node, int(ids[lowest]), depth, members.bit_count(), ends.bit_count(), listed, size, at, up))
        left = members ^ ends
        while left:
            turn = int(first[(left & -left).bit_length() - 1]) + depth
            child = left & postings[depth, turns[turn]]
            left ^= child
            name = hashlib.blake2b(node + turns[turn], digest_size=16).digest()
            open_nodes.append((child, depth + 1, name, sizes[turn], at))
    last = list(range(len(rows)))
    for at in range(len(rows) - 1, 0, -1):
        up = rows[at][-1]
        last[up] = max(last[up], last[at])
    columns = [[int(ids[0])] * len(rows), *zip(*rows), last]
    types = [pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.string(), *[pa.int64()] * 4]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _NODES.split(", ")])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of blocks of conversations; rows come ordered by (conv_id, position), position 0 names a conversation."""
    held = []

    def blocks(final: bool) -> Iterator[pa.RecordBatch]:
        """Trees of the whole conversations held, all but the last one until the end of the rows."""
        table = pa.Table.from_batches(held)
        held.clear()
        conv, position = table["conv_id"].to_numpy(), table["position"].to_numpy()
        start = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        ends = np.append(start[1:], len(conv))
        whole, a = len(start) if final else len(start) - 1, 0
        while a < whole:
            b = min(a + _CONVERSATIONS, whole, max(a + 1, int(np.searchsorted(ends, start[a] + _TURNS, "right"))))
            rows = table.slice(start[a], ends[b - 1] - start[a]).filter(pa.array(position[start[a]:ends[b - 1]] > 0))
            first = np.searchsorted(rows["conv_id"].to_numpy(), conv[start[a:b]])
            yield _tree(conv[start[a:b]], np.append(first, rows.num_rows), rows["turn"].to_pylist(), rows["size"].to_pylist())
            a = b
        if not final:
            held.extend(table.slice(start[whole]).to_batches())

    n, enough = 0, _TURNS
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= enough:
            yield from blocks(False)
            n = sum(b.num_rows for b in held)
            enough = _TURNS + 2 * n  # a very long conversation is not looked through again for every batch
    if n:
        yield from blocks(True)


def _subtrees(table: pa.Table) -> pa.Table:
    """Sums over the part of every subtree that lies in one block.

    A prefix that several blocks hold is counted in the first of them.
    """
    table = table.sort_by("at")
    col = {c: table[c].to_numpy() for c in ("up", "last", "size", "n_convs", "first_conv", "first", "childless")}
    counted = col["first"].astype(np.int64)
    children = np.zeros(len(counted), np.int64)
    np.add.at(children, col["up"][1:], counted[1:])

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[col["last"] + 1] - total[:-1]

    parent = pa.array(col["first_conv"][col["up"]], mask=np.arange(len(counted)) == 0)
    return pa.table([table["node"], parent, pa.array(children), pa.array(below(counted * col["childless"])),
                     pa.array(below((col["n_convs"] - counted) * col["size"]))],
                    ["node", "parent_conv_id", "n_children", "n_leaves", "saved"])


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the end lists of every node, one list after the other; rows come ordered by (node, block)."""
    node, sha = None, None
    for batch in batches:
        done = []
        for at, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if at == node:
                sha.update(b"," + ends.encode())
                continue
            if sha:
                done.append((node, sha.hexdigest()))
            node, sha = at, hashlib.sha256(ends.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                              ["node", "ends_sha256"])
    if sha:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], ["node", "ends_sha256"])


def shared_prefixes(turns: DataFrame) -> DataFrame:
    """The tree of all prefixes of conversations, one row per prefix, from the empty one (depth 0) on.

    ``turns`` has (conv_id, position, role, text).  Positions 1, 2, ... are the turns;
    a row at position 0 names a conversation, which may have no turns.  A
    missing role or text is empty, and rows without a conv_id are left out.
    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256):
    a prefix is named by its smallest conversation, n_leaves are the prefixes under it that none continues,
    saved_tokens the bytes of text under it that need not be read again because an
    earlier conversation had them at the same place, and ends_sha256 the
    digest of the comma-joined ids of the conversations that end there.
    The turns of one conversation meet in one task, as 32 bytes each.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))
    rows = cut_lineage(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("position").cast("long").alias("position"),
        turn.alias("turn"), F.octet_length(text).cast("long").alias("size")))
    partitions = -(-rows.count() // _PARTITION_TURNS) or 1
    partitions = max(partitions, rows.sparkSession.sparkContext.defaultParallelism)
    nodes = cut_lineage(rows.repartitionByRange(partitions, "conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        _trees, _NODES))
    merged = nodes.groupBy("node").agg(F.min("conv_id").alias("first_conv"), F.min("block").alias("first_block"), F.first("depth").alias("depth"),
                                       F.sum("n_convs").alias("all_convs"), F.sum("n_ends").alias("all_ends"))
    merged = cut_lineage(merged)
    placed = nodes.drop("depth", "conv_id", "ends", "n_ends").join(merged, "node").select(
        "block", "node", "at", "up", "last", "size", "n_convs", "first_conv", (F.col("block") == F.col("first_block")).cast("int").alias("first"),
        (F.col("all_convs") == F.col("all_ends")).cast("int").alias("childless"))
    sums = placed.groupBy("block").applyInArrow(
        _subtrees, "node binary, parent_conv_id long, n_children long, n_leaves long, saved long").groupBy("node").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")))
    ends = nodes.where("ends is not null").select("node", "block", "ends").repartition("node").sortWithinPartitions(
        "node", "block").mapInArrow(_end_hashes, "node binary, ends_sha256 string")
    return merged.join(sums, "node").join(ends, "node", "left").select(
        F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", F.col("all_convs").alias("n_convs"), "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
