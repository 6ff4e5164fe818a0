"""Keyed upsert: keep one row per key, the greatest by a version order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_upsert(rows: DataFrame, keys: Sequence[str], order: Column | str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    ``rows`` is the current table stacked with the updates. This is an
    aggregate (``max_by`` over a struct of the row), not a window, so Spark
    combines map-side and a key that repeats many times never lands whole in
    one task. The order must be total per key for a repeatable result.
    ``columns`` names those to return; others may serve the order. An ``order``
    given as a list of columns travels once with its row, not once more beside
    it; all columns must then be of types that can be compared.
    """
    if not isinstance(order, (Column, str)):
        columns = list(columns or rows.columns)
        row = dict.fromkeys([*order, *columns])
        newest = rows.groupBy(*keys).agg(F.max(F.struct(*[c for c in row if c not in keys])).alias("_row"))
        return newest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in columns])
    order_col = F.col(order) if isinstance(order, str) else order
    columns = list(columns or rows.columns)
    payload = [c for c in columns if c not in keys]
    agg = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), order_col).alias("_row")
    )
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*columns)
