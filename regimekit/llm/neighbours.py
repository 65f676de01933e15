"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts space into cells by rounding a few random projections. A query
visits the cells around it in the order of their estimated chance to hold a
near vector, until the chances add up to the wanted success; the candidates of
all tables are merged and ranked by their exact inner products. Cells are
joined as blocks of vectors, so a crowded cell is spread over many tasks and a
pair of blocks costs one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.llm.storage import stored

TABLES = 2
SUCCESS = 0.75  # estimated chance per table to visit the cell of a near vector
SAMPLE = 4000  # vectors that the cell size is fitted on
CELL = 4096  # vectors that a cell holds on average, seen from a vector in it
PROBES = 512  # cells that a query visits in a table on average, at most
BLOCK = 1024  # vectors compared at once

_phi = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)), otypes=[float])
_GRID = np.linspace(-6, 6, 4001)
_NORMAL = _phi(_GRID)


class CellTables:
    """The random projections of all tables, with cells fitted to a sample of unit-ball vectors.

    Cells shrink to the wanted size only while a query still reaches ``success``
    in about ``PROBES`` of them. Beyond that they grow with the number of vectors.
    """

    def __init__(
        self, sample: np.ndarray, total: int, near: int, tables: int = TABLES, success: float = SUCCESS, seed: int = 8
    ):
        scale = np.linalg.norm(sample, axis=1).max(initial=1e-300)
        self.scale = scale
        points = self._lifted(sample)
        some = self._asked(sample[:: max(1, len(points) // 200)])
        apart = np.sqrt(np.maximum(((some[:, None] - points[None]) ** 2).sum(-1), 0)) if len(points) else np.ones((1, 1))
        apart.sort(axis=1)
        # The sample's neighbour of the same relative rank; further away than
        # the true one when the sample is too small to tell, which errs on the safe side.
        rank = min(apart.shape[1] - 1, max(1, round(near * len(points) / max(total, 1))))
        self.radius = float(np.median(apart[:, rank])) or 1e-6
        self.width = 2 * self.radius
        rng = np.random.default_rng(seed)
        most = 16
        self.directions = rng.normal(size=(tables, most, points.shape[1]))
        self.shifts = rng.uniform(0, self.width, size=(tables, most))
        # As many projections as leave cells of the wanted size, or as queries can follow.
        self.success, self.depth = success, 1
        pairs = max(len(points) * (len(points) - 1), 1)
        while self.depth < most:
            cells = np.floor(self._projected(points, 0, self.depth)).astype(int)
            sizes = np.unique(cells, axis=0, return_counts=True)[1]
            if (sizes * (sizes - 1)).sum() / pairs * total <= CELL:
                break
            at = self._projected(some, 0, self.depth + 1)
            if np.mean([min(len(moves), 4 * PROBES) for moves in self._moves(at, 4 * PROBES)]) > PROBES:
                break
            self.depth += 1

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that makes them equally long: nearest is then largest product."""
        unit = vectors / self.scale
        return np.hstack([unit, np.sqrt(np.maximum(1 - (unit**2).sum(1, keepdims=True), 0))])

    @staticmethod
    def _asked(queries: np.ndarray) -> np.ndarray:
        """Queries at unit length, on the sphere that the lifted vectors lie on."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return np.hstack([unit, np.zeros((len(unit), 1))])

    def _projected(self, points: np.ndarray, table: int, depth: int) -> np.ndarray:
        return (points @ self.directions[table, :depth].T + self.shifts[table, :depth]) / self.width

    @staticmethod
    def _keys(cells: np.ndarray) -> np.ndarray:
        """One 64-bit key for each row of cell coordinates."""
        key = np.zeros(cells.shape[:-1], np.int64)
        for i in range(cells.shape[-1]):
            key = key * 1_000_003 + cells[..., i]
        return key

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell key of each vector in each table: (vectors, tables)."""
        points = self._lifted(vectors)
        return np.stack(
            [self._keys(np.floor(self._projected(points, t, self.depth)).astype(np.int64)) for t in range(len(self.shifts))], 1
        )

    def _moves(self, at: np.ndarray, most: int | None = None) -> Iterator[np.ndarray]:
        """For each projected query the steps to the likeliest cells, as many as reach the wanted success.

        With ``most``, a query that needs more cells than that gets only so many.
        """
        steps = np.arange(-2, 3)
        # Chance that a vector at the fitted radius lies so many cells below or above.
        edges = (np.arange(-2, 4) - (at - np.floor(at))[..., None]) * self.width / self.radius
        chances = np.diff(np.interp(edges, _GRID, _NORMAL), axis=-1)

        def likeliest(chance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
            best, moves = np.ones((len(chance), 1)), np.zeros((len(chance), 1, 0), np.int64)
            for i in range(chance.shape[1]):  # the best combinations extend the best shorter ones
                grown = (best[:, :, None] * chance[:, None, i]).reshape(len(chance), -1)
                order = np.argsort(-grown, axis=1, kind="stable")[:, :count]
                best = np.take_along_axis(grown, order, 1)
                moves = np.concatenate(
                    [np.take_along_axis(moves, order[..., None] // len(steps), 1), steps[order % len(steps)][..., None]], -1
                )
            return np.cumsum(best, axis=1), moves

        count = most or PROBES
        reached, moves = likeliest(chances, count)
        for q in range(len(at)):
            sums, found, more = reached[q], moves[q], count
            while most is None and sums[-1] < self.success and len(found) == more:
                more *= 4
                sums, found = (x[0] for x in likeliest(chances[q : q + 1], more))
            yield found[: np.searchsorted(sums, self.success) + 1]

    def probes(self, queries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(query, table, cell keys) in the order of estimated success."""
        points = self._asked(queries)
        for t in range(len(self.shifts)):
            at = self._projected(points, t, self.depth)
            home = np.floor(at).astype(np.int64)
            for q, moves in enumerate(self._moves(at)):
                yield q, t, self._keys(home[q] + moves)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows (part, cell, id, vector) gathered into blocks of about ``BLOCK`` at most."""
    sizes = rows.groupBy("part", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("slots"))
    return (
        rows.join(sizes, ["part", "cell"]).withColumn("slot", F.expr("pmod(xxhash64(id), slots)"))
        .groupBy("part", "cell", "slot")
        .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
        .select("part", "cell", F.col("rows.id").alias(f"{name}_ids"), F.col("rows.vector").alias(f"{name}_vectors"))
    )


def nearest_neighbours(
    vectors: DataFrame, is_query, near: int = 20, tables: int = TABLES, success: float = SUCCESS
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the vectors with the largest inner products found.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which the condition
    ``is_query`` holds are searched for among all others. Equal scores are ranked
    by vec_id. Vectors that are null, zero, of another length than most, or
    hold a null or non-finite component take no part. Repeated rows count once.
    Cells are fitted on at most about ``SAMPLE`` vectors; every vector is indexed.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(
        F.col("vec_id").cast("long"), "embedding", is_query.alias("asked")
    ).filter(finite & F.exists("embedding", lambda x: x != 0))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], out)
    usable = usable.filter(F.size("embedding") == lengths["n"]).dropDuplicates(["vec_id"])

    # Equal vectors are one item, with as many of their smallest ids as any
    # query can need: its own and ``near`` others.
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    items = stored(
        usable.withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= near + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("id"), "ids", F.col("embedding").alias("vector")),
        "items",
    )
    asked = stored(
        usable.filter("asked").join(items.select("id", F.col("vector").alias("embedding")), "embedding")
        .select("vec_id", "id"),
        "asked",
    )
    total = items.count()
    order = F.shiftrightunsigned(F.xxhash64(F.lit(2), "id"), 11) / F.lit(float(2**53))
    sample = items.filter(order < min(1.0, SAMPLE / total)).select("vector").toPandas()
    fitted = CellTables(_matrix(sample["vector"]) if len(sample) else np.ones((1, lengths["n"])), total, near, tables, success)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cells = fitted.cells(_matrix(frame["vector"]))
            for part in range(cells.shape[1]):
                yield frame.assign(part=part, cell=cells[:, part])[["part", "cell", "id", "vector"]]

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                some = frame.iloc[at : at + 256]
                for q, part, cells in fitted.probes(_matrix(some["vector"])):
                    row = some.iloc[q]
                    yield pd.DataFrame({"part": part, "cell": cells, "id": row["id"], "vector": [row["vector"]] * len(cells)})

    def best_of(hits: list[pd.DataFrame]) -> pd.DataFrame:
        """The ``near + 1`` best hits of each query, each hit once."""
        hits = pd.concat(hits).drop_duplicates(["query", "id"])
        hits = hits.sort_values(["query", "score", "id"], ascending=[True, False, True])
        return hits[hits.groupby("query").cumcount() <= near]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for row in frame.itertuples():
                ids, queries = np.array(row.item_ids), np.array(row.query_ids)
                x, q = _matrix(pd.Series(list(row.item_vectors))), _matrix(pd.Series(list(row.query_vectors)))
                products = q @ x.T
                most = min(near + 1, len(ids))
                top = np.argpartition(-products, most - 1, axis=1)[:, :most]
                held.append(pd.DataFrame({
                    "query": np.repeat(queries, most), "id": ids[top].ravel(),
                    # Summed by row, so that a pair scores the same in any block.
                    "score": (x[top] * q[:, None]).sum(-1).ravel(),
                }))
                size += len(held[-1])
                if size > 500_000:  # fewer rows leave the task when its cells are merged first
                    held = [best_of(held)]
                    size = len(held[0])
                    if size > 250_000:
                        yield held.pop()
                        size = 0
        if held:
            yield best_of(held)

    row = "part int, cell long, id long, vector array<float>"
    shaped = items.select("id", F.col("vector").cast("array<float>").alias("vector"))
    searched = shaped.join(asked.select("id").distinct(), "id", "left_semi")
    pairs = _blocks(shaped.mapInPandas(place, row), "item").join(
        _blocks(searched.mapInPandas(probe, row), "query"), ["part", "cell"]
    )
    found = pairs.drop("part", "cell").mapInPandas(compare, "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = (
        found.groupBy("query", "id").agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= near + 1)
        .join(items.select("id", "ids"), "id")
        .select("query", F.explode("ids").alias("vec_id"), "score")
        .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
        .filter(F.col("place") <= near + 1)
    )
    lists = ranked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("list"))
    return (
        asked.join(lists, F.col("id") == F.col("query"))
        .select(F.col("vec_id").alias("query_id"), F.expr(f"slice(filter(list, x -> x.vec_id <> vec_id), 1, {near})").alias("list"))
        .select("query_id", F.posexplode("list").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
    )
