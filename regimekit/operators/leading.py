"""Series whose movements announce those of others.

Every series is reduced to the ranks of its monthly changes, a few hundred numbers
however many observations it has. Blocks of series are then compared, one task for
two blocks, and only the strongest lead of each series leaves a task. So results grow
with the number of series, not with their pairs.

One matrix product gives an upper bound of each correlation, whatever months the two
series miss. Only pairs whose bound reaches the strongest lead found so far are
correlated, so no lead is lost. Series known in the same months stand together, where
the bound is nearly the correlation itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimekit.functions.numeric import percent_change
from regimekit.operators.signals import MONTHLY_MEAN_SQL

LAGS = 12
LEAST_MONTHS = 60
BLOCK = 16_000  # series that a task compares with as many others
TILE = 500  # series whose bounds with as many others are computed at once

# DuckDB SQL stating the expected result (raw tables as views under their names).
LEADING_SERIES_SQL = f"""
WITH monthly AS ({MONTHLY_MEAN_SQL}), changes AS (
  SELECT b.indicator_id, year(b.month) * 12 + month(b.month) AS number,
         round((b.current_value - a.current_value) / a.current_value * 100, 9) AS change
  FROM monthly AS a JOIN monthly AS b
    ON a.indicator_id IS NOT DISTINCT FROM b.indicator_id AND b.month = a.month + INTERVAL 1 MONTH
  WHERE a.current_value <> 0
), ranks AS (
  SELECT indicator_id, number, 2 * rank() OVER (PARTITION BY indicator_id ORDER BY change)
         + count(*) OVER (PARTITION BY indicator_id, change) - 1 AS place
  FROM changes
), pairs AS (
  SELECT a.indicator_id AS leader_id, b.indicator_id, lag.k::INTEGER AS lag_months,
         CASE WHEN min(a.place) < max(a.place) AND min(b.place) < max(b.place)
              THEN round(corr(a.place, b.place), 12) ELSE 0 END AS correlation
  FROM range({LAGS + 1}) AS lag(k), ranks AS a JOIN ranks AS b ON a.indicator_id IS DISTINCT FROM b.indicator_id
  WHERE b.number = a.number + lag.k
  GROUP BY ALL HAVING count(*) >= {LEAST_MONTHS}
)
SELECT p.indicator_id, p.leader_id, p.lag_months, p.correlation
FROM pairs AS p LEFT JOIN pairs AS now
  ON now.lag_months = 0 AND now.leader_id IS NOT DISTINCT FROM p.leader_id
  AND now.indicator_id IS NOT DISTINCT FROM p.indicator_id
WHERE p.lag_months > 0 AND abs(p.correlation) > coalesce(abs(now.correlation), 0)
QUALIFY row_number() OVER (
  PARTITION BY p.indicator_id ORDER BY abs(p.correlation) DESC, p.lag_months, p.leader_id NULLS FIRST
) = 1
"""


def movement_ranks(monthly: DataFrame) -> DataFrame:
    """``indicator_id, months, places``: the calendar months in which a series changed, and the changes' ranks.

    Months are numbered through all years. A place is twice the mean rank of equal
    changes, which is a whole number; changes are equal to nine decimals, so that the
    last bits of a division decide nothing. Series with fewer than ``LEAST_MONTHS`` changes
    can neither lead nor follow and are left out.
    """
    number = F.year("month") * 12 + F.month("month")
    series = Window.partitionBy("indicator_id")
    previous = F.first("current_value").over(series.orderBy(number).rangeBetween(-1, -1))
    changes = monthly.where("month IS NOT NULL").select(
        "indicator_id", number.alias("number"),
        F.round(percent_change(F.col("current_value"), previous, "null"), 9).alias("change"),
    ).where("change IS NOT NULL")
    ordered = series.orderBy("change")
    equal = F.count("change").over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    return (
        changes.withColumn("place", (2 * F.rank().over(ordered) + equal - 1).cast("int"))
        .groupBy("indicator_id").agg(F.sort_array(F.collect_list(F.struct("number", "place"))).alias("ranks"))
        .where(F.size("ranks") >= LEAST_MONTHS)
        .select("indicator_id", F.col("ranks.number").alias("months"), F.col("ranks.place").alias("places"))
    )


class _Block:
    """The places of some series less their mean, a whole number, in the order of their ids."""

    def __init__(self, series: pd.DataFrame):
        self.ids = series["indicator_id"].to_numpy()
        sizes = series["months"].map(len).to_numpy()
        self.row = np.repeat(np.arange(len(series)), sizes)
        self.months = np.concatenate(series["months"].to_list())
        self.places = np.concatenate(series["places"].to_list()) - np.repeat(sizes + 1, sizes)
        # Sums of squares of so few whole numbers are exact in 32 bits.
        self.kind = np.float32 if sizes.max() <= 250 else np.float64

    def aligned(self, calendar: np.ndarray, later: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of each series by month of ``calendar``, moved ``later`` months, and 1 where there is one."""
        places, known = np.zeros((2, len(self.ids), len(calendar)), self.kind)
        months = self.months + later
        at = np.minimum(np.searchsorted(calendar, months), len(calendar) - 1)
        fits = calendar[at] == months
        places[self.row[fits], at[fits]] = self.places[fits]
        known[self.row[fits], at[fits]] = 1
        return places, known


def _correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], form: str) -> np.ndarray:
    """Correlation over the months that both have, or 0: of all pairs (``it,jt->ij``) or row by row (``pt,pt->p``).

    Places are whole numbers, so all sums are exact and a series that does not vary
    over these months has a spread of exactly 0.
    """
    (x, in_x), (y, in_y) = ([part.astype(float) for part in side] for side in (a, b))
    total = lambda left, right: left @ right.T if form == "it,jt->ij" else np.einsum(form, left, right)
    n, sum_x, sum_y = total(in_x, in_y), total(x, in_y), total(in_x, y)
    spread = (n * total(x**2, in_y) - sum_x**2) * (n * total(in_x, y**2) - sum_y**2)
    valid = (n >= LEAST_MONTHS) & (spread > 0)
    return np.where(valid, (n * total(x, y) - sum_x * sum_y) / np.sqrt(np.where(valid, spread, 1)), 0).round(12)


def _scales(side: tuple[np.ndarray, np.ndarray], masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each series, the most that its spread and its mean add to a correlation over the months of any mask.

    With ``scale`` and ``shift`` of both series, a correlation is at most the sum of their
    products, times both scales, plus the product of both shifts.
    """
    x, known = side
    n, sums, squares = (part.astype(float) for part in (known @ masks.T, x @ masks.T, x**2 @ masks.T))
    spread = n * squares - sums**2
    valid = (n >= LEAST_MONTHS) & (spread > 0)
    spread = np.where(valid, spread, np.inf)
    return np.sqrt(n / spread).max(axis=1), (np.abs(sums) / np.sqrt(spread)).max(axis=1)


def _candidates(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], masks: tuple, least: np.ndarray) -> np.ndarray:
    """Whether the correlation of each series of ``a`` with each of ``b`` may be as strong as ``least``."""
    (scale_x, shift_x), (scale_y, shift_y) = _scales(a, masks[1]), _scales(b, masks[0])
    x, y = ((side[0] * scale[:, None]).astype(side[0].dtype) for side, scale in ((a, scale_x), (b, scale_y)))
    rounding = 1e-4 * np.linalg.norm(x, axis=1).max() * np.linalg.norm(y, axis=1)
    limit = least - shift_x.max() * shift_y - rounding
    products = x @ y.T
    return np.abs(products, out=products) >= limit.astype(x.dtype)


def _strongest(key: tuple, followers: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
    """The strongest lead that one block of series has over each series of another."""
    if followers.empty or leaders.empty:
        return pd.DataFrame(columns=["indicator_id", "leader_id", "lag_months", "correlation"], dtype=object)
    # In this order, a block compared with itself has every series opposite itself.
    after, before = (_Block(x.sort_values("indicator_id", na_position="first")) for x in (followers, leaders))
    calendar = np.unique(after.months)
    later, now = after.aligned(calendar, 0), before.aligned(calendar, 0)

    def tiles(known: np.ndarray) -> list[np.ndarray]:
        order = np.lexsort(known.T)
        return [order[i : i + TILE] for i in range(0, len(order), TILE)]

    part = lambda side, rows: (side[0][rows], side[1][rows])
    columns = [(js, part(later, js), np.unique(later[1][js], axis=0)) for js in tiles(later[1])]
    best, sign = np.zeros((2, len(after.ids)))
    leader, lag = np.zeros((2, len(after.ids)), int)
    for months in range(1, LAGS + 1):
        moved = before.aligned(calendar, months)
        for rows in tiles(now[1]):
            x = part(moved, rows)
            masks = np.unique(x[1], axis=0)
            for js, y, own_masks in columns:
                near = _candidates(x, y, (masks, own_masks), best[js])
                if np.count_nonzero(near) > near.size // 50:
                    r, r_now = (_correlations(side, y, "it,jt->ij") for side in (x, part(now, rows)))
                    i, j = np.nonzero((np.abs(r) > np.abs(r_now)) & (np.abs(r) >= best[js]))
                    r = r[i, j]
                    i, j = rows[i], js[j]
                else:
                    i, j = np.nonzero(near)
                    i, j = rows[i], js[j]
                    r, r_now = (_correlations(part(side, i), part(later, j), "pt,pt->p") for side in (moved, now))
                    leads = np.abs(r) > np.abs(r_now)
                    i, j, r = i[leads], j[leads], r[leads]
                if key[0] == key[1]:
                    i, j, r = i[i != j], j[i != j], r[i != j]
                order = np.lexsort((i, -np.abs(r), j))
                i, j, r = i[order], j[order], r[order]
                first = np.flatnonzero(np.diff(j, prepend=-1))
                i, j, r = i[first], j[first], r[first]
                equal = (np.abs(r) == best[j]) & (lag[j] == months) & (i < leader[j])
                better = (np.abs(r) > best[j]) | equal
                best[j[better]], leader[j[better]], lag[j[better]] = np.abs(r[better]), i[better], months
                sign[j[better]] = np.sign(r[better])
    return pd.DataFrame({
        "indicator_id": after.ids, "leader_id": before.ids[leader], "lag_months": lag, "correlation": best * sign,
    }, dtype=object)[lag > 0]


def leading_series(ranks: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each series that another one leads: its strongest leader, by how many months, and their correlation.

    ``ranks`` is a stored result of ``movement_ranks``. One series leads another by 1
    to ``LAGS`` months if its earlier changes correlate with the other's more strongly
    than those of the same months. Of equally strong leads the shortest counts, then
    the smallest id; a NULL id is a series and the smallest. All leads are compared.
    """
    series = ranks.count()
    busy = math.ceil(math.sqrt(4 * ranks.sparkSession.sparkContext.defaultParallelism))
    blocks = max(math.ceil(series / block), min(busy, math.ceil(series / TILE)), 1)
    own = F.pmod(F.xxhash64("indicator_id"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    followers = ranks.withColumn("follower_block", own).withColumn("leader_block", others)
    leaders = ranks.withColumn("leader_block", own).withColumn("follower_block", others)
    both = ("follower_block", "leader_block")
    # A pair of blocks is much work on little data, so tasks are not to be joined by size.
    followers, leaders = (side.repartition(4 * blocks**2, *both) for side in (followers, leaders))
    found = followers.groupBy(*both).cogroup(leaders.groupBy(*both)).applyInPandas(
        _strongest, "indicator_id string, leader_id string, lag_months int, correlation double"
    )
    order = F.struct((-F.abs("correlation")).alias("strength"), "lag_months", "leader_id", "correlation")
    return found.groupBy("indicator_id").agg(F.min(order).alias("lead")).select(
        "indicator_id", "lead.leader_id", "lead.lag_months", "lead.correlation"
    )
