"""Near-duplicate documents: an exact Jaccard join of word shingle sets.

The join runs in five steps, each on less data than the one before:

1. Documents with equal sets are one. A set with more shingles that no other
   set holds than a link allows is alone; one aggregation over a fixed share of
   the shingles settles this for nearly every document.
2. Of the rest, those with the same size and the same prefix (the smallest
   hashes, one more than a linked pair may differ in) form a group.
3. Groups that share a prefix shingle are linked through one leader per
   shingle, so a family of thousands of copies needs thousands of checks, not
   millions. The members are verified on their whole sets.
4. Groups that are still apart meet further leaders, drawn at random for each
   shingle, which joins most of a family whose first leader was too far away.
5. Pairs of groups that are apart even then are filtered and expanded, first to
   the members of one group that can link with the other group at all, then to
   pairs of members, and verified as well. No link is lost.

The filter knows a lower bound of the shingles in which two sets differ: those
of their own, plus the bits in which the parity bitmaps of the others differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm.graph import components
from regimekit.llm.storage import give_back_memory, stored
from regimekit.llm.words import hashed_words, mixed


BITMAP = 8  # longs in the bitmap of a set
TURNS = 2  # times that each shingle draws a leader among what is still apart
ROWS = 500  # texts whose sets a worker holds at once


def _set_of(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words (of all words, if fewer)."""
    if not len(words):
        return words.view(np.int64)
    width = min(width, len(words))
    h = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i])
    return np.unique(h.view(np.int64))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """The bitmap of a set: bit i tells whether an odd number of hashes ends in i."""
    counts = np.bincount(shingles & (64 * BITMAP - 1), minlength=64 * BITMAP)
    return np.packbits(counts & 1, bitorder="little").view("<i8")


def shingle_sets(documents: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """``doc_id, n_shingles, signature, bits, shingles`` of every whole text.

    ``signature`` is equal for equal sets. ``shingles`` holds the hashes in the
    lowest ``share`` of the hash range, ascending; ``bits`` is the bitmap of
    all. A null or blank text has an empty set.
    """
    below = int(share * 2**64) - 2**63

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            sizes, signatures, bits, kept = [], [], [], []
            for words in hashed_words(batch.column("text").to_pylist()):
                found = _set_of(words, width)
                sizes.append(len(found))
                signatures.append(int(mixed(found.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)))
                bits.append(_parities(found))
                kept.append(found if share >= 1 else found[: np.searchsorted(found, below)])
            offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            values = np.concatenate(kept) if kept else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()),
                    pa.array(bits, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                ],
                names=["doc_id", "n_shingles", "signature", "bits", "shingles"],
            )
            del batch, kept, values
        give_back_memory()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, signature long, bits array<long>, shingles array<long>"
    )


def _own(sets: DataFrame) -> DataFrame:
    """``signature, own, own_bits``: how many of a set's shingles no other set has, and their bitmap."""
    bits = [
        F.bit_xor(F.expr(f"if((shiftright(shingle, 6) & {BITMAP - 1}) = {i}, 1L << cast(shingle & 63 as int), 0L)"))
        for i in range(BITMAP)
    ]
    return (
        sets.select("signature", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("signature").alias("signature"), F.max("signature").alias("other"))
        .filter("signature = other")
        .groupBy("signature").agg(F.count("*").alias("own"), F.array(*bits).alias("own_bits"))
    )


def _may_link(percent: int, a: str, b: str) -> Column:
    """Whether two sets can link, given sizes, numbers of own shingles and bitmaps of the others.

    A group has the bits set in ``every`` of its sets and those set in ``some``;
    a bit counts if all sets of one group have it and none of the other's.
    """
    sizes = F.expr(f"abs({a}.n_shingles - {a}.own - {b}.n_shingles + {b}.own)")
    bits = F.expr(" + ".join(
        f"bit_count(({a}.every[{i}] & ~{b}.some[{i}]) | ({b}.every[{i}] & ~{a}.some[{i}]))" for i in range(BITMAP)
    ))
    differ = F.expr(f"{a}.own + {b}.own") + F.greatest(sizes, bits)
    return (100 - percent) * F.expr(f"{a}.n_shingles + {b}.n_shingles") >= (100 + percent) * differ


def _bounds() -> list[Column]:
    """What ``_may_link`` knows of several sets together."""
    return [
        F.min("own").alias("own"),
        F.array(*[F.bit_and(F.col("bits")[i]) for i in range(BITMAP)]).alias("every"),
        F.array(*[F.bit_or(F.col("bits")[i]) for i in range(BITMAP)]).alias("some"),
    ]


def _apart(keyed: DataFrame, parts: DataFrame) -> DataFrame:
    """``key, part, main``: the rows of ``keyed`` whose key occurs in several components; ``main`` is one of them.

    It is that of a part drawn by hash, so most likely the largest.
    """
    rows = keyed.join(parts.select("part", "component"), "part")
    several = rows.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min_by("component", F.xxhash64("key", "part")).alias("main"),
    ).filter("low <> high")
    return rows.join(several, "key").select("key", "part", "main")


def _tries(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """``a, b, from, to``: documents that may link two components, at most one pair for each row.

    Each key draws another leader each turn, so a part meets as many leaders as it has keys.
    """
    leaders = rows.groupBy("key").agg(
        F.min_by(
            F.struct("doc_id", "component", "n_shingles", "own", "every", "some"), F.xxhash64(F.lit(turn), "key", "part")
        ).alias("lead")
    ).select("key", "lead.*")
    return (
        rows.alias("x").join(leaders.alias("y"), "key")
        .filter(F.expr("x.component <> y.component") & _may_link(percent, "x", "y"))
        .select(
            F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
            F.col("x.component").alias("from"), F.col("y.component").alias("to"),
        )
        .distinct()
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    Only sets that are in a pair cross the network.
    """
    pairs = stored(pairs.distinct(), "pairs")
    first, second = (
        sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(name))
        .join(pairs.select(side).distinct(), side, "left_semi")
        for side, name in (("a", "first"), ("b", "second"))
    )
    shared = F.size(F.array_intersect("first", "second"))
    return (
        pairs.join(second, "b").join(first, "a")
        .filter(100 * shared >= percent * (F.size("first") + F.size("second") - shared))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents link when their sets of ``width``-word shingles share at
    least ``percent`` in 100 of their union; ``component_id`` is the smallest
    doc_id reachable over links. Empty sets link with nothing. Rows that share
    a doc_id are one document whose texts may each link it. Other columns play
    no part; an empty table gives no rows.
    """
    apart = 100 - percent
    profile = stored(shingle_sets(documents, width, 0).drop("bits", "shingles"), "profile")
    # A share of the hash range wide enough that a text of its own shows more
    # shingles of its own within it than a link allows in all.
    own = _own(shingle_sets(documents, width, min(1.0, 0.1 + apart / 100)))
    same = profile.filter("n_shingles > 0").groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")
    )
    crowded = stored(
        same.join(own, "signature", "left")
        .filter(f"100 * coalesce(own, 0) <= {apart} * n_shingles").select("doc_id"),
        "crowded",
    )
    sets = stored(
        shingle_sets(documents.join(crowded, "doc_id", "left_semi"), width).filter("n_shingles > 0"), "sets"
    )
    prefix = F.expr(f"slice(shingles, 1, cast(n_shingles * {apart} div 100 as int) + 1)")
    others = F.array(*[F.expr(f"bits[{i}] ^ coalesce(own_bits[{i}], 0L)") for i in range(BITMAP)])
    members = stored(
        sets.join(_own(sets), "signature", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("own", F.lit(0)).alias("own"), others.alias("bits"),
            prefix.alias("prefix"),
        )
        .filter(f"100 * own <= {apart} * n_shingles"),
        "members",
    )
    groups = stored(
        members.groupBy("n_shingles", "prefix").agg(
            F.min("doc_id").alias("group"), *_bounds()
        ),
        "groups",
    )
    grouped = stored(
        members.join(groups.drop("own", "every", "some"), ["n_shingles", "prefix"]).drop("prefix"), "grouped"
    )

    keys = groups.select("group", "n_shingles", "own", "every", "some", F.explode("prefix").alias("key"))
    leaders = keys.groupBy("key").agg(
        F.min_by(F.struct("group", "n_shingles", "own", "every", "some"), F.struct("own", "group")).alias("lead"),
        F.count("*").alias("n"),
    ).filter("n > 1").select("key", "lead.*")
    stars = (
        keys.alias("x").join(leaders.alias("y"), "key")
        .filter(F.expr("x.group <> y.group") & _may_link(percent, "x", "y"))
        .select(F.col("y.group").alias("a"), F.col("x.group").alias("b"))
    )
    inside = grouped.filter("doc_id <> group").select(F.col("group").alias("a"), F.col("doc_id").alias("b"))
    near = stored(_linked(stars.union(inside), sets, percent), "links")
    labels = components(near)

    placed = stored(
        grouped.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("origin", F.coalesce("component", "doc_id")).drop("component"),
        "placed",
    )
    # A part holds the members of a group that one component has.
    parts = stored(
        placed.groupBy("group", "n_shingles", "origin").agg(F.min("doc_id").alias("doc_id"), *_bounds())
        .withColumns({"part": F.monotonically_increasing_id(), "component": F.col("origin")}),
        "parts",
    )
    apart = stored(_apart(
        parts.join(groups.select("group", "n_shingles", "prefix"), ["group", "n_shingles"])
        .select("part", F.explode("prefix").alias("key")), parts
    ), "apart")
    links = near
    for turn in range(TURNS):
        tries = stored(_tries(apart.join(parts, "part"), turn, percent), "tries")
        found = stored(_linked(tries.select("a", "b"), sets, percent), "links")
        links = links.union(found)
        merged = components(found.join(tries, ["a", "b"]).select(F.col("from").alias("a"), F.col("to").alias("b")))
        parts = stored(
            parts.join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
            .withColumn("component", F.coalesce("whole", "component")).drop("whole"),
            "parts",
        )
        apart = stored(_apart(apart.select("part", "key"), parts), "apart")

    # Every pair of parts that is still apart. One of the two is outside the main component of their key.
    rows = apart.join(parts, "part")
    pairs = stored(
        rows.filter("component <> main").alias("x").join(rows.alias("y"), "key")
        .filter(
            F.expr("x.component <> y.component and (y.component = y.main or x.part < y.part)")
            & _may_link(percent, "x", "y")
        )
        .select(F.col("x.part").alias("one"), F.col("y.part").alias("two")).distinct(),
        "pairs",
    )
    bitmap = F.col("bits")
    member = placed.join(parts.select("group", "n_shingles", "origin", "part"), ["group", "n_shingles", "origin"]).select(
        F.struct("doc_id", "n_shingles", "own", bitmap.alias("every"), bitmap.alias("some")).alias("m"), "part"
    )
    bounds = parts.select(F.col("part").alias("two"), F.struct("n_shingles", "own", "every", "some").alias("g"))
    expanded = (
        pairs.join(bounds, "two")
        .join(member.select(F.col("part").alias("one"), F.col("m").alias("x")), "one")
        .filter(_may_link(percent, "x", "g"))
        .join(member.select(F.col("part").alias("two"), F.col("m").alias("y")), "two")
        .filter(_may_link(percent, "x", "y"))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    )
    links = links.union(stored(_linked(expanded, sets, percent), "links"))
    copies = profile.filter("n_shingles > 0").join(
        same.select("signature", F.col("doc_id").alias("a")), "signature"
    ).filter("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    found = components(links.union(copies)).withColumnRenamed("node", "doc_id")
    return profile.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
