"""The trie of all prefixes that conversations share, built by halves.

As in a van Emde Boas layout, every sequence is cut at half its depth. Its first
half gets a name; the first halves then form an upper trie, and what follows each
name a forest below it. All of these smaller tries are handled by the same joins
at once, so a trie of depth D takes about log2(D) passes, and a conversation of
any length is spread over the cluster. On the way back, the totals of the
forests below a cut are grafted onto the nodes between that cut and the one above.

A node is known by its depth and the smallest id among its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.llm.storage import stored


class Trie(NamedTuple):
    """``nodes`` of a prefix trie, and the node at which each conversation ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def _digest(*parts) -> F.Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, at, role, text``: the turns of each conversation numbered from 0 in order.

    The order is that of ``turn``, null first; turns of one number follow each other
    by role, then by the first 100 characters of their text, then by a digest of it.
    A null role or text becomes empty, and rows without a conv_id are left out. Rows
    are dealt out by ranges of this order, so a long conversation takes several tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"),
        F.substring(text, 1, 100).alias("_begin"), F.xxhash64(text).alias("_digest"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "_begin", "_digest"]
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("place"))
        .withColumn("part", F.shiftright("place", 33)),
        "turns",
    )
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("place").alias("n"))
    offsets = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("offset"))
    return placed.join(offsets, ["conv_id", "part"]).select(
        "conv_id", (F.col("place") + F.col("offset")).alias("at"), "role", "text"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _named_prefixes(turns: DataFrame, levels: int) -> DataFrame:
    """``conv_id, depth, name, chars``: equal prefixes of conversations have equal names.

    ``turns`` has ``conv_id, at, block, chars``, with ``levels`` halvings down to a single turn.
    """
    # Whole blocks of 1, 2, 4, ... turns; a block is known by its content.
    blocks = [turns]
    side = lambda column, odd: F.max(F.when(F.col("at") % 2 == odd, F.col(column)))
    for _ in range(levels - 1):
        pairs = blocks[-1].groupBy("conv_id", F.expr("at div 2").alias("half")).agg(
            side("block", 0).alias("left"), side("block", 1).alias("right"), side("chars", 1).alias("chars")
        )
        blocks.append(stored(
            pairs.where("right is not null")
            .select("conv_id", F.col("half").alias("at"), _digest("left", "right").alias("block"), "chars"),
            "blocks",
        ))
    # From the greatest depth of a cut down: a named prefix and the block after it name the next one.
    names: list[DataFrame] = []
    for level in range(levels - 1, -1, -1):
        after = blocks[level].where("at % 2 = 0").withColumn("depth", F.col("at") * 2**level)
        if names:
            after = after.join(_union(names).select("conv_id", "depth", "name"), ["conv_id", "depth"], "left")
        else:
            after = after.withColumn("name", F.lit(None).cast("binary"))
        names.append(stored(
            after.select(
                "conv_id", (F.col("depth") + 2**level).alias("depth"),
                _digest(F.coalesce("name", F.lit(b"")), "block").alias("name"), "chars",
            ),
            "names",
        ))
    return _union(names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over the turns (role and text) of conversations, ordered as by ``numbered``.

    ``conversations`` (``conv_id``) adds conversations that may have no turns.
    ``nodes`` has a row for each distinct sequence of first turns, from the empty
    one of depth 0: ``conv_id`` (smallest of its conversations), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children at or below it) and ``saved_tokens``: characters of
    last turns, at or below it, that need not be stored again for a second
    conversation. ``ends`` has ``conv_id`` and the ``depth`` and ``node`` of its
    last turn. No conversations give no nodes. Repeated rows are turns of their own.
    """
    symbol = _digest(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    base = stored(
        numbered(turns).select("conv_id", "at", symbol.alias("block"), F.char_length("text").cast("long").alias("chars")),
        "symbols",
    )
    known = base.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    lengths = stored(
        known.distinct().join(base.groupBy("conv_id").agg(F.count("at").alias("depth")), "conv_id", "left")
        .select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth")),
        "lengths",
    )
    root, total, longest = lengths.agg(F.min("conv_id"), F.count("conv_id"), F.max("depth")).first()
    levels = max(1, (longest or 0).bit_length())

    named = _named_prefixes(base, levels)
    smallest = stored(named.groupBy("depth", "name").agg(F.min("conv_id").alias("node")), "smallest")
    own = stored(named.join(smallest, ["depth", "name"]).select("conv_id", "depth", "node", "chars"), "path")
    above = own.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    path = stored(
        own.join(above, ["conv_id", "depth"], "left").withColumn("parent", F.coalesce("parent", F.lit(root))), "paths"
    )
    nodes = path.groupBy("depth", "node", "parent").agg(F.count("conv_id").alias("n_convs"), F.max("chars").alias("chars"))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count("node").alias("n_children")
    )
    nodes = stored(
        nodes.join(children, ["depth", "node"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes"
    )

    totals = [nodes.select(
        "depth", "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )]
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    for half in (2**level for level in range(levels)):
        # Forests right below the middle of each block of 2 * half depths, by the node they hang from.
        forests = (
            _union(totals).where((F.col("depth") - 1) % (2 * half) == half)
            .groupBy(F.col("parent").alias("conv_id"), F.expr(f"(depth - 2) div {half}").alias("stretch")).agg(*sums)
        )
        totals.append(stored(
            path.withColumn("stretch", F.expr(f"(depth - 1) div {half}")).join(forests, ["conv_id", "stretch"])
            .groupBy("depth", "node", "parent").agg(*sums),
            "grafts",
        ))
    below = _union(totals).groupBy("depth", "node").agg(*sums)
    inner = nodes.join(below, ["depth", "node"]).select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
    )
    top = _union(totals).where("depth = 1").agg(*sums).select(
        F.lit(root).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(total).alias("n_convs"),
        F.lit(nodes.where("depth = 1").count()).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
    ).where(F.lit(total > 0))
    ends = lengths.join(path.select("conv_id", "depth", "node"), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("node", F.lit(root)).alias("node")
    )
    return Trie(inner.unionByName(top), ends)


def ends_digests(ends: DataFrame) -> DataFrame:
    """``depth, node, ends_sha256``: SHA-256 of the ids that end at each node, ascending, comma-joined.

    Such a digest needs its bytes in order, so each node's sorted ids stream through
    one task; the task holds one batch of them at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            depth, node, ids = (batch.column(name).to_numpy() for name in ("depth", "node", "conv_id"))
            cuts = np.flatnonzero((depth[1:] != depth[:-1]) | (node[1:] != node[:-1])) + 1
            done = []
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                key = (int(depth[start]), int(node[start]))
                text = ",".join(map(str, ids[start:end].tolist())).encode()
                if key == last:
                    state.update(b"," + text)
                    continue
                if state is not None:
                    done.append((*last, state.hexdigest()))
                last, state = key, hashlib.sha256(text)
            yield _digest_batch(done)
        if state is not None:
            yield _digest_batch([(*last, state.hexdigest())])

    rows = ends.repartition("depth", "node").sortWithinPartitions("depth", "node", "conv_id")
    return rows.select("depth", "node", "conv_id").mapInArrow(run, "depth long, node long, ends_sha256 string")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    depth, node, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(depth, pa.int64()), pa.array(node, pa.int64()), pa.array(digest, pa.string())],
        names=["depth", "node", "ends_sha256"],
    )


def trie_report(trie: Trie) -> DataFrame:
    """The nodes of a trie with the digest of the conversations that end there (of nothing: without any)."""
    found = ends_digests(trie.ends).withColumnRenamed("node", "conv_id")
    return trie.nodes.join(found, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    )
