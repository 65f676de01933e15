"""Periodic runs of words: stretches that repeat themselves four times or more.

Texts are compressed into a run-length grammar by recompression: equal
neighbours become one symbol, then pairs whose first symbol is of one random
class and whose second is of the other become one symbol, again and again. Equal
passages get equal symbols but for a few at their ends, so the grammar tells how
far two places agree in a number of steps that grows with the logarithm of the
length. A stretch of period p covers at least four places of the grid 0, p, 2p, ...:
where four of them hold the same word, two such answers, one in each direction,
give the exact stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4  # periods that a run holds at least
SHORTEST = 6  # words that a run holds at least
GROUP_BYTES = 2 << 20  # text compressed together; a longer text alone

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """The levels of recompression of a sequence of numbers whose last one is unique."""

    def __init__(self, symbols: np.ndarray):
        rng = np.random.default_rng(13)
        starts = np.arange(len(symbols) + 1)
        self.levels = []
        while True:
            edges = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            counts = np.diff(np.append(edges, len(symbols)))
            # Symbols of this level, where each starts, and the index after its block of equals.
            self.levels.append((symbols, starts, np.repeat(edges + counts, counts)))
            if len(symbols) == 1:
                return
            if len(edges) < len(symbols):
                symbols, starts = _named(symbols[edges], counts), starts[np.append(edges, len(symbols))]
                continue
            first = rng.random(int(symbols.max()) + 1) < 0.5
            second = np.append(False, first[symbols[:-1]] & ~first[symbols[1:]])
            kept = np.flatnonzero(~second)
            if len(kept) < len(symbols):
                partner = np.append(symbols[1:] + 1, 0) * np.append(second[1:], False)
                symbols, starts = _named(symbols[kept], partner[kept]), starts[np.append(kept, len(symbols))]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each place ``a`` on equal those from ``b`` on; a and b differ."""
        at, other = a.copy(), b.copy()
        top = np.full(len(a), -1)  # the level on which two places first differ
        for level in range(len(self.levels)):
            climbing = np.flatnonzero(top < 0)
            while len(climbing):
                if level + 1 < len(self.levels):
                    higher = self.levels[level + 1][1]
                    edge = _starts_at(higher, at[climbing]) & _starts_at(higher, other[climbing])
                    climbing = climbing[~edge]
                same = self._step(level, at, other, climbing)
                top[climbing[~same]] = level
                climbing = climbing[same]
        for level in range(len(self.levels) - 1, -1, -1):
            going = np.flatnonzero(top >= level)
            while len(going):
                going = going[self._step(level, at, other, going)]
        return at - a

    def _step(self, level: int, at: np.ndarray, other: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Move the chosen places over equal symbols of a level; tells which moved."""
        symbols, starts, ends = self.levels[level]
        i, j = np.searchsorted(starts, at[which]), np.searchsorted(starts, other[which])
        same = symbols[i] == symbols[j]
        i, j, moved = i[same], j[same], which[same]
        count = np.minimum(ends[i] - i, ends[j] - j)
        at[moved], other[moved] = starts[i + count], starts[j + count]
        return same


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers from 0 on that are equal where both parts are."""
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]


def _starts_at(starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    return starts[np.searchsorted(starts, places)] == places


def _grid_blocks(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Period, first and last grid number of neighbouring places from where four in a row are equal.

    ``symbols`` holds sequences of falling ``lengths``, each with one more symbol after it.
    """
    ends = np.cumsum(lengths + 1)
    found = [(np.empty(0, int),) * 3]
    for period in range(1, int(lengths[0]) // REPEATS + 1):
        long_enough = np.searchsorted(-lengths, -REPEATS * period, "right")
        grid = symbols[: ends[long_enough - 1] : period]
        same = grid[1:] == grid[:-1]
        if len(same) < REPEATS - 1:
            continue
        hit = np.zeros(len(same) - REPEATS + 4, np.int8)
        hit[1:-1] = same[:-2] & same[1:-1] & same[2:]
        edges = np.flatnonzero(np.diff(hit))
        if len(edges):
            found.append((np.full(len(edges) // 2, period), edges[::2], edges[1::2] - 1))
    return tuple(np.concatenate(part) for part in zip(*found))


def runs(sequences: list[np.ndarray]) -> list[np.ndarray]:
    """For each sequence of numbers from 0 on: start, length and smallest period of its runs.

    Rows ascend by start, then period.
    """
    order = sorted(range(len(sequences)), key=lambda k: -len(sequences[k]))
    lengths = np.array([len(sequences[k]) for k in order])
    found = [np.empty((0, 3), np.int64)] * len(sequences)
    if not len(order) or lengths[0] < SHORTEST:
        return found
    # A symbol that occurs nowhere else ends each sequence, so nothing reaches over it.
    free = max(int(sequences[k].max()) for k in order if len(sequences[k])) + 1
    parts = [part for n, k in enumerate(order) for part in (sequences[k], [free + n])]
    symbols = np.concatenate(parts).astype(np.int64)
    period, at, last = _grid_blocks(symbols, lengths)
    if not len(period):
        return found
    # Only sequences with such places are compressed; neighbouring places may lie in several.
    ends = np.cumsum(lengths + 1)
    touched = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(touched, np.searchsorted(ends, at * period, "right"), 1)
    np.add.at(touched, np.searchsorted(ends, last * period, "right") + 1, -1)
    sizes = np.where(np.cumsum(touched)[:-1] > 0, lengths + 1, 0)
    inside = symbols[np.repeat(sizes > 0, lengths + 1)]
    left_out = ends - np.cumsum(sizes)  # symbols left out up to the end of each sequence
    forward = Grammar(np.append(inside, free + len(order)))
    backward = Grammar(np.append(inside[::-1], free + len(order)))
    rows = []
    while len(period):
        owner = np.searchsorted(ends, at * period, "right")
        astray = (at + REPEATS - 1) * period >= ends[owner]  # four equal words, but not of one sequence
        if astray.any():
            at = at + astray
            period, at, last = period[at <= last], at[at <= last], last[at <= last]
            continue
        here = at * period - left_out[owner]
        right = forward.common(here, here + period)
        left = backward.common(len(inside) - here, len(inside) - here - period)
        start, end = here - left, here + period + right
        good = end - start >= np.maximum(SHORTEST, REPEATS * period)
        rows.append(np.stack([owner, start, end - start, period], 1)[good])
        # Places from where all four lie inside this stretch tell nothing new. What is left of
        # a row of places is halved, so that rows without stretches end after few passes.
        at = np.maximum(at + 1, (end - 1 + left_out[owner]) // period - REPEATS + 2)
        period, at, last = period[at <= last], at[at <= last], last[at <= last]
        middle = (at + last) // 2
        halved = middle < last
        period = np.append(period, period[halved])
        at, last = np.append(at, middle[halved] + 1), np.append(middle, last[halved])
    rows = np.concatenate(rows)
    rows = rows[np.lexsort(rows.T[::-1])]  # by owner, start, length, period
    first = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(1))[: len(rows)]
    rows = rows[first]  # a stretch has the multiples of its period too
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    starts = np.cumsum(sizes) - sizes
    for n in np.unique(rows[:, 0]):
        own = rows[np.searchsorted(rows[:, 0], n) : np.searchsorted(rows[:, 0], n, "right")]
        found[order[n]] = own[:, 1:] - [starts[n], 0, 0]
    return found


def collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The words joined by one space, of each run only its first period."""
    if not len(found):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(change) == 0))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and texts, a bounded amount of text at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            if texts and size + len(data) > GROUP_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id.as_py())
            texts.append(data)
            size += len(data)
    if texts:
        yield ids, texts


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``documents``.

    Words are separated by spaces and the characters 0x09 to 0x0D, and numbered
    from 0. A run is a stretch of words with smallest period q (words q apart are
    equal) that holds at least ``max(6, 4 * q)`` words and can't be extended
    without breaking the period. ``runs`` lists ``start, length, period``,
    ascending by start, then period. ``collapsed`` is the text with one space
    between words and without the words that any run repeats after its first
    period. Null and empty texts have no runs and an empty ``collapsed``. Rows are
    independent: repeated or null ids give a row each, and other columns play no
    part.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _groups(batches):
            words = [text.split() for text in texts]  # bytes split at exactly these characters
            codes, _ = pd.factorize(np.array([w for own in words for w in own], object))
            found = runs(np.split(codes, np.cumsum([len(own) for own in words])[:-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), run)) for run in own.tolist()] for own in found], pa.list_(_RUN)),
                    pa.array([collapsed(w, f).decode("utf-8", "replace") for w, f in zip(words, found)], pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_summaries(found: DataFrame) -> DataFrame:
    """One row per result of ``periodic_runs``: its longest run and digests of all.

    ``start, length, period, exponent_milli`` are those of the longest run (then
    the first, then that of the smallest period), null without one.
    ``runs_sha256`` is of a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` of the collapsed text, both in UTF-8.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("-1000 * best.shorter div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
