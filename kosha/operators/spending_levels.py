"""Lasting changes in a series of weekly totals, found by an optimal split into levels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.functions.parsing import money

#: Costs closer than this share of a series' variation count as equal.
TOLERANCE = 1e-9


def split_levels(series: np.ndarray, shortest: int = 4, penalty: float = 0.25) -> list[list[int]]:
    """Where each row of ``series`` moves to a new level, as positions of the levels' first values.

    A split costs the squared differences from each level's mean, plus ``penalty`` times the whole series' variation
    per change. Dynamic programming from the end gives the least cost of what is left for each start and number of
    changes, for all rows at once. Of splits that cost the same, the fewest and then the earliest changes win.
    """
    rows, n = series.shape
    centred = series - series.mean(axis=1, keepdims=True)
    variation = np.sqrt((centred ** 2).sum(axis=1, keepdims=True))
    x = np.divide(centred, variation, out=np.zeros_like(centred), where=variation > 0)
    total, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (x, x * x))
    # cost[:, i, j] is that of one level from i up to j; infinite where it would be too short.
    length = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    cost = squares[:, None, :] - squares[:, :, None] - (total[:, None, :] - total[:, :, None]) ** 2 / np.maximum(length, 1)
    cost[:, length < shortest] = np.inf
    left = [cost[:, :, n]]
    for _ in range(n // shortest - 1):
        left.append((cost + left[-1][:, None, :]).min(axis=2))
    totals = np.stack([best[:, 0] + penalty * changes for changes, best in enumerate(left)], axis=1)
    limit = totals.min(axis=1) + TOLERANCE
    changes = np.where(variation[:, 0] > 0, (totals < limit[:, None]).argmax(axis=1), 0)
    found = [[] for _ in range(rows)]
    at, spent = np.zeros(rows, dtype=int), penalty * changes
    for step in range(changes.max(initial=0)):
        r = np.flatnonzero(changes > step)
        after = np.stack(left)[changes[r] - step - 1, r]
        at[r] = (spent[r, None] + cost[r, at[r]] + after < limit[r, None]).argmax(axis=1)
        start = np.array([found[i][-1] if found[i] else 0 for i in r])
        spent[r] += cost[r, start, at[r]]
        for i in r:
            found[i].append(int(at[i]))
    return found


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("CustomerID").to_pylist()
        series = np.array(batch.column("totals").to_pylist(), dtype=float).reshape(len(ids), -1)
        out = []
        if ids:
            for customer, values, starts in zip(ids, series, split_levels(series), strict=True):
                means = [part.mean() for part in np.split(values, starts)]
                out += [(customer, *change) for change in zip(starts, means, means[1:], strict=False)]
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64(), pa.float64()), strict=True)],
                              names=["CustomerID", "week", "average_before", "average_after"])


def spending_level_changes(spending: DataFrame, first_monday: str, weeks: int) -> DataFrame:
    """Each lasting change of a customer's weekly spending, with the mean before and after it.

    ``spending`` has ``customer_id``, ``txn_timestamp`` and ``amount``; null amounts count as 0, rows without customer or
    outside the ``weeks`` are left out. A customer reaches Python as one row of weekly totals.
    """
    start = F.lit(first_monday).cast("date")
    week = F.floor(F.datediff(F.to_date("txn_timestamp"), start) / 7).cast("int")
    weekly = spending.filter("customer_id is not null").groupBy(F.col("customer_id").alias("CustomerID"), week.alias("week")).agg(
        F.sum(money(F.col("amount"))).cast("double").alias("total")).filter(F.col("week").between(0, weeks - 1) & (F.col("total") != 0))
    by_week = weekly.groupBy("CustomerID").agg(F.map_from_entries(F.collect_list(F.struct("week", "total"))).alias("known"))
    series = by_week.select("CustomerID", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(
        F.try_element_at("known", w), F.lit(0.0))).alias("totals"))
    return series.mapInArrow(_changes, "CustomerID string, week int, average_before double, average_after double").select(
        "CustomerID", F.date_add(start, F.col("week") * 7).alias("changed_on"), "average_before", "average_after")
