"""Fraud rules as ordered lists of ``(label, condition)`` pairs.

A rule list is the one extension point shared by the batch and real-time
scorers: the fired labels come out as an array in list order, computed by a
single JVM-side expression per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kosha import config

Rule = tuple[str, Column]


def fired(rules: Sequence[Rule]) -> Column:
    """Labels of the rules whose condition is true, in rule order; ``[]`` when none fire."""
    none = F.array().cast("array<string>")
    # Joined arrays compile to Java code; a filter over one array would be interpreted for each row.
    return F.concat(none, *[F.when(cond, F.array(F.lit(label))).otherwise(none) for label, cond in rules])


def batch_rules(channel: Column, amount: Column, p: config.BatchRules = config.BatchRules()) -> list[Rule]:
    """Rules applied to each landed line; thresholds are strict."""
    return [
        (config.HIGH_VALUE_LABEL, amount > p.high_value),
        (config.LARGE_ATM_LABEL, (channel == "ATM") & (amount > p.large_atm)),
        (config.UNUSUAL_UPI_LABEL, (channel == "UPI") & (amount > p.unusual_upi)),
    ]


def batch_flags(channel: Column, amount: Column, p: config.BatchRules = config.BatchRules()) -> Column:
    return fired(batch_rules(channel, amount, p))


def realtime_rules(txn_time: Column, amount: Column, location: Column,
                   p: config.RealtimeRules = config.RealtimeRules()) -> list[Rule]:
    """Rules applied to each real-time event.

    Odd hours are before ``day_start_hour`` or after ``day_end_hour`` (so
    23:00-05:59 by default); a missing location counts as unusual.
    """
    hour = F.hour(txn_time)
    return [
        (config.ODD_HOUR_LABEL, (hour < p.day_start_hour) | (hour > p.day_end_hour)),
        (config.VERY_HIGH_LABEL, amount >= p.very_high_amount),
        (config.UNUSUAL_LOCATION_LABEL, ~F.coalesce(location.isin(*p.home_cities), F.lit(False))),
    ]


def realtime_flags(txn_time: Column, amount: Column, location: Column,
                   p: config.RealtimeRules = config.RealtimeRules()) -> Column:
    return fired(realtime_rules(txn_time, amount, location, p))
