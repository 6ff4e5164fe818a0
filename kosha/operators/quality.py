"""Constraint checks the warehouse database would enforce, as queries returning violations.

Parquet enforces no keys, lengths or ranges, so each rule is a query: one
aggregate for key checks, one anti-join per foreign key, and one pass with an
exploded array of broken rules for column checks.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """NULL keys and keys carried by more than one row."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(F.col("key_value").isNull(), F.lit("NULL")).when(F.col("rows") > 1, F.lit("REPEATED"))
    return counts.select(F.lit(table_name).alias("table_name"), "key_value", problem.alias("problem"), "rows") \
        .filter(F.col("problem").isNotNull())


def primary_key_violations(checks: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_violations(df, name, key) for name, df, key in checks])


def orphan_references(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, fk_name: str) -> DataFrame:
    """Non-null child references with no parent row, counted per value."""
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    # Counted first, so that a key with very many rows meets the join as one.
    refs = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("orphan_rows")).filter(F.col("_k").isNotNull())
    return refs.join(parents, "_k", "left_anti").select(
        F.lit(fk_name).alias("fk_name"), F.col("_k").cast("string").alias("key_value"), "orphan_rows"
    )


def foreign_key_violations(checks: Iterable[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [orphan_references(c, ck, p, pk, name) for name, c, ck, p, pk in checks])


# Declared transaction fact rules: (column, maximum characters).
FACT_LENGTHS = (
    ("TransactionID", 50), ("CustomerID", 50), ("AccountNumber", 50), ("TxnType", 50), ("ATMID", 50),
    ("Channel", 10), ("Status", 20), ("PayerUPI", 200), ("PayeeUPI", 200), ("Location", 200), ("DeviceID", 100),
)
FACT_NOT_NULL = ("TransactionID", "DateKey")


def column_violations(wide: DataFrame, raw_amount: str = "_amount") -> DataFrame:
    """One row per (fact row, broken rule): not-null, length (in characters) and decimal range."""
    checks = []
    for c in FACT_NOT_NULL:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("NOT_NULL").alias(
            "violation"), F.lit(None).cast("string").alias("value"))))
    for c, n in FACT_LENGTHS:
        checks.append(F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.lit(
            "LENGTH").alias("violation"), F.col(c).cast("string").alias("value"))))
    out_of_range = F.col(raw_amount).isNotNull() & F.col(raw_amount).try_cast("decimal(18,2)").isNull()
    checks.append(F.when(out_of_range, F.struct(F.lit("Amount").alias("column_name"), F.lit("RANGE").alias(
        "violation"), F.col(raw_amount).cast("string").alias("value"))))
    broken = wide.select("TransactionID", "Channel", F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return broken.select("TransactionID", "Channel", "v.column_name", "v.violation", "v.value")
