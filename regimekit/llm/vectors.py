"""Classes of near-duplicate vectors by descent in a graph of near neighbours.

Every vector keeps a short list of its nearest others. It first meets those that
lie on the same side of some random planes, then, round by round, the neighbours
of its neighbours, and keeps the better ones, until a round brings hardly any new
link. A list full of links may have left some out, so it is then enlarged to all
members of its class. Last, a sample is compared with all vectors; if too many of
its links are missing, the search goes on from other planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regimekit.llm.graph import components
from regimekit.llm.storage import stored

LIST = 10  # neighbours that a vector keeps
MEETING = 64  # vectors compared with each other at one place, on average at most
PLACES = 6  # sets of random planes that a search starts from
BLOCK = 512  # vectors of a class compared with as many others at once
SAMPLE = 1024  # vectors compared with all others to measure the recall
ROUNDING = 0.002  # by which a cosine of half-precision vectors may be wrong


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector at length 1, in double precision and in half precision."""
    for batch in batches:
        column = batch.column("vector")
        flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy() - column.offsets[0].as_py()
        data, code = [], []
        for start, end in zip(ends[:-1], ends[1:]):
            unit = flat[start:end] / np.abs(flat[start:end]).max()  # so that no square overflows
            unit /= np.sqrt(unit @ unit)
            data.append(unit.tobytes())
            code.append(unit.astype(np.float16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(data, pa.binary()), pa.array(code, pa.binary())], names=["vec_id", "data", "code"]
        )


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each combination of whole-number keys, from batches sorted by them."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        values = np.stack([batch.column(key).to_numpy() for key in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        rest = batch.slice(cuts[-1])
    if rest is not None:
        yield rest


def _in_batches(parts: Iterator[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrays for the columns ``names``, joined to batches of some size."""
    waiting, size = [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names=names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names=names)


def _sides(vectors: DataFrame, first: int) -> DataFrame:
    """``place, node``: vectors on the same sides of all planes of a set share a place."""
    planes = max(1, int(np.ceil(np.log2(max(1, vectors.count()) / (MEETING // 2)))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = batch.column("node").to_numpy(), batch.column("size").to_numpy()
            for size in np.unique(sizes):
                which = np.flatnonzero(sizes == size)
                x = _matrix(batch.column("code").take(pa.array(which)), np.float16).astype(np.float32)
                for number in range(first, first + PLACES):
                    normals = np.random.default_rng([number, size]).normal(size=(x.shape[1], planes)).astype(np.float32)
                    side = (x @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes[which]), pa.array(side), pa.array(np.full(len(which), number)), pa.array(sizes[which])],
                        names=["node", "side", "number", "size"],
                    )

    found = vectors.select("node", "code", "size").mapInArrow(place, "node long, side long, number long, size long")
    return found.select(F.xxhash64("side", "number", "size").alias("place"), "node", "size")


def _around(near: DataFrame, vectors: DataFrame) -> DataFrame:
    """``place, node``: at the place of each vector meet its neighbours and those whose neighbour it is."""
    both = near.select(F.col("node").alias("place"), F.col("other").alias("node")).union(
        near.select(F.col("other").alias("place"), "node")
    )
    return both.distinct().withColumn("size", F.lit(0).cast("long"))


def _refined(near: DataFrame | None, places: DataFrame, vectors: DataFrame) -> DataFrame:
    """``node, other, score``: the lists after all vectors that share a place have met.

    A crowded place is dealt into parts at random, which meet apart.
    """
    spark = vectors.sparkSession
    if near is None:
        near = spark.createDataFrame([], "node long, other long, score float")
    full = near.groupBy("node").agg(F.when(F.count("other") >= LIST, F.min("score")).alias("least"))
    crowds = places.groupBy("place", "size").agg(F.ceil(F.count("node") / MEETING).alias("parts"))
    meetings = (
        places.join(stored(crowds, "crowds"), ["place", "size"])
        .withColumn("part", F.pmod(F.xxhash64("node", "place"), "parts"))
        .join(vectors.select("node", "code").join(full, "node", "left"), "node")
        .select("place", "size", "part", "node", "code", F.coalesce("least", F.lit(-2.0)).cast("float").alias("least"))
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def better() -> Iterator[list[np.ndarray]]:
            for group in _groups(batches, ["place", "size", "part"]):
                if group.num_rows < 2:
                    continue
                node = group.column("node").to_numpy()
                x = _matrix(group.column("code"), np.float16).astype(np.float32)
                score = x @ x.T
                np.fill_diagonal(score, -3)
                least = group.column("least").to_numpy()
                if len(node) > LIST + 1:  # no more than the best can enter a list
                    least = np.maximum(least, np.nextafter(np.partition(score, -LIST, 1)[:, -LIST], np.float32(-4)))
                a, b = np.nonzero(score > least[:, None])
                yield [node[a], node[b], score[a, b]]

        return _in_batches(better(), ["node", "other", "score"])

    keys = ["place", "size", "part"]
    found = meetings.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(meet, "node long, other long, score float")
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return stored(
        near.union(found).groupBy("node", "other").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= LIST).drop("rank"),
        "near",
    )


def _links(near: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """``a, b``: the neighbours of which ``cosine`` is reached in double precision."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [np.frombuffer(a, float) @ np.frombuffer(b, float) >= cosine for a, b in zip(
                batch.column("data").to_pylist(), batch.column("data_b").to_pylist()
            )]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    pairs = near.where(F.col("score") >= cosine - ROUNDING).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    ).distinct()
    data = vectors.select("node", "data")
    return stored(
        pairs.join(data.withColumnRenamed("node", "a"), "a")
        .join(data.select(F.col("node").alias("b"), F.col("data").alias("data_b")), "b")
        .select("a", "b", "data", "data_b").mapInArrow(exact, "a long, b long"),
        "links",
    )


def _class_links(members: DataFrame, cosine: float) -> DataFrame:
    """``node, linked``: vectors within ``cosine`` of each one in its class, itself included.

    Classes are compared in pairs of blocks, of which only counts come out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[list[np.ndarray]]:
            for group in _groups(batches, ["component", "low", "high"]):
                node, copies, part = (group.column(name).to_numpy() for name in ("node", "copies", "part"))
                x = _matrix(group.column("data"), np.float64)
                a = np.flatnonzero(part == group.column("low")[0].as_py())
                b = np.flatnonzero(part == group.column("high")[0].as_py())
                linked = x[a] @ x[b].T >= cosine
                yield [node[a], linked @ copies[b]]
                if part[a[:1]] != part[b[:1]]:
                    yield [node[b], copies[a] @ linked]

        return _in_batches(counts(), ["node", "linked"])

    parts = members.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).alias("parts"))
    keys = ["component", "low", "high"]
    dealt = (
        members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("component", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "node", "copies", "data")
    )
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(count, "node long, linked long")
    return found.groupBy("node").agg(F.sum("linked").alias("linked"))


def _classes(near: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """``node, component, linked``: for every vector its class and the vectors it links with, itself included."""
    links = _links(near, vectors, cosine)
    labels = components(links)
    full = near.where(F.col("score") >= cosine - ROUNDING).groupBy("node").count().where(F.col("count") >= LIST)
    crowded = stored(labels.join(full, "node", "left_semi").select("component").distinct(), "crowded")
    members = labels.join(crowded, "component", "left_semi").join(vectors.select("node", "copies", "data"), "node")
    enlarged = _class_links(members, cosine)
    both = links.union(links.select("b", "a"))
    listed = both.join(vectors.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(
        F.sum("copies").alias("others")
    )
    return stored(
        vectors.select("node", "copies", "smallest").join(labels, "node", "left").join(listed, "node", "left")
        .join(enlarged, "node", "left")
        .select(
            "node", "smallest", F.coalesce("component", "node").alias("component"),
            F.coalesce("linked", F.col("copies") + F.coalesce("others", F.lit(0))).alias("linked"),
        ),
        "classes",
    )


def measured_recall(classes: DataFrame, vectors: DataFrame, cosine: float) -> float:
    """Mean share of their true links that vectors of a sample have; 1 without any."""
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("node", "copies", "data").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row.data), []).append(row)
    known = vectors.sparkSession.sparkContext.broadcast(
        {size: ([r.node for r in rows], np.stack([np.frombuffer(r.data) for r in rows])) for size, rows in by_size.items()}
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, copies = batch.column("size").to_numpy(), batch.column("copies").to_numpy()
            for size, (nodes, wanted) in known.value.items():
                which = np.flatnonzero(sizes == size // 8)
                if len(which):
                    x = _matrix(batch.column("data").take(pa.array(which)), np.float64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes, pa.int64()), pa.array(copies[which] @ (x @ wanted.T >= cosine))], names=["node", "truly"]
                    )

    truth = vectors.select("size", "copies", "data").mapInArrow(compare, "node long, truly long")
    found = truth.groupBy("node").agg(F.sum("truly").alias("truly")).join(classes, "node").where("truly > 1")
    return found.agg(F.avg((F.col("linked") - 1) / (F.col("truly") - 1))).first()[0] or 1.0


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.9, recall: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding``).

    Vectors link where their cosine is at least ``cosine``, in double precision;
    no other pair ever links. ``n_links`` counts the other vectors found linked
    directly, ``component_id`` is the smallest vec_id that links lead to, and
    ``kept`` marks that vector. The search goes on until a sample has ``recall``
    of its true links or nothing new turns up. Equal vectors are searched once and
    count one each. Vectors that are null, empty, zero or hold null or non-finite
    components, and rows without a vec_id, link with nothing and are kept; vectors
    of different lengths don't link. Rows that repeat a vec_id are vectors of their
    own. Other columns play no part.
    """
    value = F.col("vector")
    usable = F.col("vec_id").isNotNull() & (F.size(value) > 0) & F.exists(value, lambda v: v != 0) & ~F.exists(
        value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    )
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    good = F.coalesce(usable, F.lit(False))
    packed = stored(
        rows.where(good).mapInArrow(_packed, "vec_id long, data binary, code binary").withColumn("key", F.unhex(F.sha2("data", 256))),
        "packed",
    )
    distinct = packed.groupBy("key").agg(
        F.min("vec_id").alias("smallest"), F.count("vec_id").alias("copies"),
        F.min("data").alias("data"), F.min("code").alias("code"),
    )
    vectors = stored(
        distinct.withColumn("node", F.monotonically_increasing_id())
        .withColumn("size", F.expr("cast(octet_length(data) div 8 as long)")),
        "vectors",
    )
    near, first, known = None, 0, -1
    close = F.sum((F.col("score") >= cosine).cast("long"))
    while True:
        near = _refined(near, _sides(vectors, first), vectors)
        links = near.agg(close).first()[0] or 0
        while True:
            near = _refined(near, _around(near, vectors), vectors)
            before, links = links, near.agg(close).first()[0] or 0
            if links <= before * 1.01:
                break
        classes = _classes(near, vectors, cosine)
        if links == known or measured_recall(classes, vectors, cosine) >= recall:
            break
        first, known = first + PLACES, links
    smallest = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = classes.join(smallest, "component").join(vectors.select("node", "key"), "node")
    linked = packed.select("vec_id", "key").join(found, "key").select(
        "vec_id", (F.col("linked") - 1).alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )
    alone = rows.where(~good).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    return linked.unionByName(alone)
