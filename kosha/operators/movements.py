"""Money movements of accounts and customers: reactivated accounts, split payments, balances and forecasts.

Movements are rows of the gold transaction fact. Each function first brings them down to one row per key and day where
that is all it needs, so a payment hub's millions of rows meet a join or a window as a few hundred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.parsing import category, money, trim_spaces
from kosha.functions.sequence import running_totals
from kosha.sources.sinks import materialize

SIGNS = {"DEPOSIT": 1, "SALARY": 1, "REFUND": 1, "WITHDRAWAL": -1, "UPI": -1, "CARD_SPEND": -1}
_SUM = "decimal(28,2)"


def succeeded() -> Column:
    return category(F.col("status")) == "SUCCESS"


def reactivated_accounts(balances: DataFrame, fact: DataFrame, days: int = 7, limit: float = 50000) -> DataFrame:
    """Accounts that turn from dormant to active and move more than ``limit`` within ``days`` of it.

    ``balances`` has an account's state per snapshot date; blank states are left out, and of several on one date the
    alphabetically lowest counts.
    """
    state = F.upper(trim_spaces(F.col("Status")))
    states = balances.filter(state != "").groupBy("AccountNumber", "snapshot_date").agg(F.min(state).alias("state"))
    by_date = Window.partitionBy("AccountNumber").orderBy("snapshot_date")
    turned = states.select("AccountNumber", F.col("snapshot_date").alias("reactivated_on"), "state",
                           F.lag("snapshot_date").over(by_date).alias("dormant_on"), F.lag("state").over(by_date).alias("before")
                           ).filter("state = 'ACTIVE' and before = 'DORMANT'").drop("state", "before")
    daily = fact.filter(succeeded() & (F.col("amount") > 0)).groupBy(
        F.col("account_number").alias("AccountNumber"), F.to_date("txn_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money(F.col("amount"))).alias("moved"))
    near = turned.join(daily, "AccountNumber").filter(
        (F.col("day") >= F.col("reactivated_on")) & (F.col("day") < F.date_add("reactivated_on", days)))
    return near.groupBy("AccountNumber", "reactivated_on", "dormant_on").agg(
        F.sum("n").alias("movements"), F.sum("moved").cast(_SUM).alias("moved_amount")).filter(F.col("moved_amount") > limit)


def split_payments(fact: DataFrame, limit: float = 50000) -> DataFrame:
    """Customers and days on which payments of up to ``limit`` each add up to more within 24 hours.

    What was paid in the 24 hours up to a payment is the running total there less the one at a marker 24 hours earlier. So each
    payment costs the same however many a customer makes, and the history of a very active one is split like any other.
    """
    cents, at = (money(F.col("amount")) * 100).cast("long"), F.unix_micros("txn_timestamp")
    moments = fact.filter(F.col("customer_id").isNotNull() & F.col("txn_timestamp").isNotNull() & succeeded()
                          & (F.col("amount") > 0) & (F.col("amount") <= limit)).groupBy(
        F.col("customer_id").alias("CustomerID"), at.alias("moment")).agg(F.sum(cents).alias("paid"))
    # A marker stands before the payments of its moment, which still count.
    mark = F.struct((F.col("moment") - 86_399_999_999).alias("at"), F.lit(0).cast("long").alias("paid"), F.lit(False).alias("pays"))
    payment = F.struct(F.col("moment").alias("at"), "paid", F.lit(True).alias("pays"))
    placed = moments.select("CustomerID", "moment", F.explode(F.array(mark, payment)).alias("m")).select("CustomerID", "moment", "m.*")
    so_far = running_totals(placed, ["CustomerID"], ["at", "pays"], sums={"so_far": F.col("paid")})
    within = so_far.groupBy("CustomerID", "moment").agg(
        F.sum(F.when(F.col("pays"), F.col("so_far")).otherwise(-F.col("so_far"))).alias("cents"))
    return within.select("CustomerID", F.timestamp_micros("moment").alias("at"), (F.col("cents").cast("decimal(20,0)") / 100).cast(_SUM).alias("total")).filter(
        F.col("total") > limit).groupBy("CustomerID", F.to_date("at").alias("alert_date")).agg(
        F.max("total").alias("peak_amount"), F.min("at").alias("first_at"))


def reconciled_balances(balances: DataFrame, fact: DataFrame) -> DataFrame:
    """Each account's balance against its last one and the movements stored in between.

    Balances that are not plain decimal numbers are left out; of several on one date the lowest counts.
    """
    text = trim_spaces(F.col("Balance"))
    balance = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text.try_cast("decimal(18,2)"))
    known = balances.select("AccountNumber", "snapshot_date", balance.alias("balance")).filter("balance is not null").groupBy(
        "AccountNumber", "snapshot_date").agg(F.min("balance").alias("closing_balance"))
    by_date = Window.partitionBy("AccountNumber").orderBy("snapshot_date")
    pairs = known.select("AccountNumber", "snapshot_date", F.lag("snapshot_date").over(by_date).alias("previous_date"),
                         F.lag("closing_balance").over(by_date).alias("opening_balance"), "closing_balance").filter(
        "previous_date is not null")
    sign = F.lit(0)
    for kind, value in SIGNS.items():
        sign = F.when(category(F.col("txn_type")) == kind, F.lit(value)).otherwise(sign)
    daily = fact.filter(succeeded()).groupBy(F.col("account_number").alias("account"), F.to_date("txn_timestamp").alias("day")).agg(
        F.sum(money(F.col("amount")) * sign).alias("net"))
    met = pairs.join(daily, (F.col("AccountNumber") == F.col("account")) & (F.col("day") >= F.col("previous_date"))
                     & (F.col("day") < F.col("snapshot_date")), "left")
    out = met.groupBy(*pairs.columns).agg(F.coalesce(F.sum("net"), F.lit(0)).cast(_SUM).alias("net_movement"))
    return out.withColumn("difference", (F.col("closing_balance") - F.col("opening_balance") - F.col("net_movement")).cast(_SUM))


def holding_times(fact: DataFrame, within_hours: int = 24) -> DataFrame:
    """How long money stays in each account when the oldest money leaves first.

    Line up all money that came into an account, in order of time. What leaves takes the next stretch of that line, so
    running totals tell where each movement stands: money out up to some time has used up the line to the total that
    came in, less what is still there. What is still there follows from the lowest balance so far, as an outflow beyond
    it spends money older than the data. The time between in and out, summed over all money spent, is the difference of
    two plain sums, and a marker ``within_hours`` before each outflow reads how much had come in by then. No movement is matched
    with another, and a payment hub's history is split like any other.
    """
    kind, cents = category(F.col("txn_type")), (money(F.col("amount")) * 100).cast("long")
    came_in, went_out = (kind.isin(*[k for k, sign in SIGNS.items() if sign == s]) for s in (1, -1))
    wait = within_hours * 3_600_000_000
    flows = fact.filter(succeeded() & (cents > 0) & (came_in | went_out)).select(
        F.col("account_number").alias("AccountNumber"), F.unix_micros("txn_timestamp").alias("at"),
        F.when(came_in, cents).otherwise(0).alias("in"), F.when(went_out, cents).otherwise(0).alias("out")).dropna()
    moments = flows.groupBy("AccountNumber", "at").agg(F.sum("in").alias("in"), F.sum("out").alias("out"))
    # Markers stand before the movements of their moment, so money that came in just then still counts as recent.
    mark = lambda turn, at: F.struct(F.lit(turn).alias("turn"), at.alias("at"), F.lit(0).alias("in"), F.lit(0).alias("out"))
    moment = F.struct(F.lit(2).alias("turn"), "at", "in", "out")
    rows = F.when(F.col("out") > 0, F.array(mark(0, F.col("at") - wait), mark(1, F.col("at")), moment)).otherwise(F.array(moment))
    placed = moments.select("AccountNumber", F.col("at").alias("moment"), F.explode(rows).alias("m")).select(
        "AccountNumber", "moment", "m.*", (F.col("m.turn") == 2).alias("moves"))
    totals = running_totals(placed, ["AccountNumber"], ["at", "moves"], lows=["net"],
                            sums={"came": F.col("in"), "net": F.col("in") - F.col("out")})
    used = F.col("came") - F.col("net") + F.least("net_low", F.lit(0))
    at_turn = lambda turn, value: F.max(F.when(F.col("turn") == turn, value))
    line = materialize(totals.groupBy("AccountNumber", "moment").agg(
        F.sum("in").alias("in"), at_turn(0, F.col("came")).alias("old"), at_turn(1, used).alias("used_before"),
        at_turn(2, used).alias("used"), at_turn(2, F.col("came")).alias("came")), "money-line")
    taken = F.coalesce(F.col("used") - F.col("used_before"), F.lit(0))
    recent = F.greatest(F.col("used") - F.greatest("used_before", "old"), F.lit(0))
    left_again = F.greatest(F.least("in", F.col("spent") - F.col("came") + F.col("in")), F.lit(0))
    whole = lambda c: c.cast("decimal(18,0)")
    sums = line.join(line.groupBy("AccountNumber").agg(F.max("used").alias("spent")), "AccountNumber").groupBy("AccountNumber", "spent").agg(
        F.sum("in").alias("received"), F.sum(F.when(F.col("used_before").isNotNull(), recent)).alias("recent"),
        F.sum(whole(taken - left_again) * whole(F.col("moment"))).alias("waited")).filter("received > 0")
    amount = lambda c: (F.coalesce(c, F.lit(0)).cast("decimal(20,0)") / 100).cast(_SUM)
    return sums.select("AccountNumber", amount(F.col("received")).alias("received"), amount(F.col("spent")).alias("spent"),
                       amount(F.col("recent")).alias("spent_within_day"),
                       F.when(F.col("spent") > 0, F.col("waited").cast("double") / F.col("spent") / 3_600_000_000).alias("average_hours"))


def branch_forecast(withdrawals: DataFrame, branches: DataFrame, first: str, last_known: str, until: str) -> DataFrame:
    """Daily cash withdrawals per branch from ``first`` to ``until``, days up to ``last_known`` being a backtest.

    A branch is expected to pay out its mean daily amount. Withdrawals are so uneven that weekdays or trends, learned from
    half a year, made the backtest worse. The backtest learns from the days before it, the forecast from all days.
    """
    first_day, last_day = (F.lit(d).cast("date") for d in (first, last_known))
    daily = withdrawals.filter(F.col("txn_date") <= last_day).groupBy(
        F.substring_index("atm_id", "-", 1).alias("BranchCode"), F.col("txn_date").alias("forecast_date")).agg(
        F.sum("total_amount").alias("amount"))
    # History counted twice: what the backtest may use, and all of it.
    use = F.when(F.col("forecast_date") < first_day, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    history = daily.select("*", F.explode(use).alias("backtest"))
    span = history.groupBy("backtest").agg((F.datediff(F.max("forecast_date"), F.min("forecast_date")) + 1).alias("days"))
    usual = history.groupBy("backtest", "BranchCode").agg(F.sum("amount").cast("double").alias("own")).join(
        span, "backtest").select("backtest", "BranchCode", (F.col("own") / F.col("days")).alias("mean"))
    days = F.sequence(first_day, F.lit(until).cast("date"))
    grid = branches.select("BranchCode", "BranchName", F.explode(days).alias("forecast_date")).withColumn(
        "backtest", F.col("forecast_date") <= last_day)
    return grid.join(usual, ["backtest", "BranchCode"], "left").join(daily, ["BranchCode", "forecast_date"], "left").select(
        "BranchCode", "BranchName", "forecast_date", F.greatest(F.coalesce("mean", F.lit(0.0)), F.lit(0.0)).alias("forecast_amount"),
        F.when(F.col("backtest"), F.coalesce("amount", F.lit(0))).cast("decimal(38,2)").alias("actual_amount"))


_HABITS = ("log_events", "log_recent", "log_away", "log_known")


def attrition_scores(events: DataFrame, dates: tuple[str, ...], known_until: str, days: int = 30) -> DataFrame:
    """How likely each customer is to have no event in the ``days`` after each date, from those up to it.

    For each date, a logistic regression learns from how customers stood ``days`` earlier and who has been silent since: by number of
    events, overall and lately, by time since the last one and since the first. Where nobody or everybody fell silent, events
    are taken to come at random at the customer's rate so far. ``events`` has ``CustomerID`` and ``day``. ``went_silent`` tells what
    happened where the days after the date are known.
    """
    daily = materialize(events.groupBy("CustomerID", "day").agg(F.count(F.lit(1)).alias("n")), "customer-days")
    as_of = F.col("as_of")
    moments = F.flatten(F.array(*[F.array(F.lit(d).cast("date"), F.date_sub(F.lit(d).cast("date"), days)) for d in dates]))
    past = F.col("day") <= as_of
    n = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    seen = daily.select("*", F.explode(F.array_distinct(moments)).alias("as_of")).groupBy("CustomerID", "as_of").agg(
        n(past).alias("events"), n(past & (F.col("day") > F.date_sub(as_of, days))).alias("recent"),
        F.min("day").alias("first_day"), F.max(F.when(past, F.col("day"))).alias("last_event_date"),
        (F.count_if(~past & (F.col("day") <= F.date_add(as_of, days))) == 0).alias("silent")).filter("events > 0")
    known = F.datediff(as_of, "first_day") + 1
    habits = materialize(seen.withColumns({
        "log_events": F.log1p("events"), "log_recent": F.log1p("recent"), "log_away": F.log1p(F.datediff(as_of, "last_event_date")),
        "log_known": F.log(known), "label": F.col("silent").cast("double"), "rate": (F.col("events") + 0.5) / (known + 1)}), "customer-habits")
    vector = VectorAssembler(inputCols=list(_HABITS), outputCol="habits")
    scored = []
    for date in dates:
        day = F.lit(date).cast("date")
        now, before = habits.filter(as_of == day), habits.filter(as_of == F.date_sub(day, days))
        score = F.exp(-days * F.col("rate"))
        if before.select("label").distinct().count() == 2:
            model = LogisticRegression(featuresCol="habits", regParam=1e-4).fit(vector.transform(before))
            now, score = model.transform(vector.transform(now)), vector_to_array("probability")[1]
        scored.append(now.select("CustomerID", "as_of", "events", "last_event_date", F.when(
            F.date_add(as_of, days) <= F.lit(known_until).cast("date"), F.col("silent")).alias("went_silent"), score.alias("attrition_score")))
    return reduce(DataFrame.unionByName, scored)


def fraud_cases(signals: DataFrame, gap_hours: int = 168) -> DataFrame:
    """One case for each series of a customer's signals with at most ``gap_hours``, a day or more, from each to the next.

    ``signals`` has ``CustomerID``, ``at``, ``kind`` and ``amount``; rows without customer or time are left out. A day's signals always
    share a case, so cases are cut between days, and a customer's history is as long as the calendar, however many signals it has.
    """
    daily = signals.filter("CustomerID is not null and at is not null").groupBy("CustomerID", F.to_date("at").alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("kind").alias("kinds"),
        F.sum(F.coalesce(money(F.col("amount")), F.lit(0))).alias("amount"))
    by_day = Window.partitionBy("CustomerID").orderBy("day")
    away = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_day))
    numbered = daily.withColumn("opens", F.coalesce((away > gap_hours * 3_600_000_000).cast("int"), F.lit(1))).withColumn(
        "case_no", F.sum("opens").over(by_day))
    return numbered.groupBy("CustomerID", "case_no").agg(
        F.min("first").alias("opened_at"), F.max("last").alias("last_signal_at"), F.sum("n").alias("signals"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))), ",").alias("kinds"),
        F.sum("amount").cast(_SUM).alias("amount")).drop("case_no")
