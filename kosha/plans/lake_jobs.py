"""Silver, gold and warehouse jobs over a lakehouse folder.

Each layer is a function of the layer below and reads the feeds once (see
:class:`Lake`). Loads replace their table in the run's folder and return what was
stored; :mod:`kosha.plans.refresh` runs all of them in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import config
from kosha.operators import gold, ingest, silver, warehouse
from kosha.plans.ingest_jobs import resolved_lines
from kosha.sources.sinks import load_table, materialize, widen_schema
from kosha.sources.tables import ensure_utc, read_table


class Lake:
    """The lake's layers over one resolved scan of the feeds.

    ``transactions`` names the columns that a job needs; only those and the version order travel through the upsert, for
    both channels at once. A job that reads several layers builds a ``shared`` lake: the resolved lines are then
    written once, in silver's narrow columns, to the shared checkpoint folder and every layer starts from there.
    A job that reads transactions several times, but few of their columns, names these as ``columns``: the upsert then runs
    once, its rows are written with those columns and the facts have no others. Alerts come from the feeds by themselves,
    or in a ``shared`` lake from the written lines, which then hold those columns alone.
    """

    def __init__(self, resolved: DataFrame, shared: bool = False, columns: Sequence[str] = ()):
        self.resolved = resolved
        self.shared = shared
        self.columns = columns

    @cached_property
    def lines(self) -> DataFrame:
        """Accepted lines with what alerts and versions need, and silver's columns as ``txn``."""
        fields = silver.transaction_fields()
        if self.columns:
            fields = {name: fields[name] for name in dict.fromkeys((*self.columns, "channel"))}
        rows = ingest.accepted(self.resolved).select(
            "id", "txn_type", "Amount", "fraud_flags", "processedAt", "source_file", "file_time", "rejected",
            F.unhex("line_digest").alias("line_digest"),  # sorts as the text does, in half the room
            F.struct(*[c.alias(name) for name, c in fields.items()]).alias("txn"))
        return materialize(rows, "lake-lines") if self.shared else rows

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._upserted(dict.fromkeys((*self.columns, "channel"))), "lake-transactions")

    def transactions(self, *columns: str, channel: str | None = None) -> DataFrame:
        """Silver rows of both stored channels, or of one, with the named columns."""
        if not self.columns:
            return self._upserted(columns, channel)
        rows = self._stored.filter(F.col("channel") == channel) if channel else self._stored
        return rows.select(*columns)

    def _upserted(self, columns: Iterable[str], channel: str | None = None) -> DataFrame:
        rows = self.lines.filter(F.col("txn_type").isin(*([channel] if channel else config.STORED_CHANNELS)))
        rows = rows.select("txn_type", "id", "file_time", "source_file", "line_digest",
                           F.struct(*[F.col("txn")[c].alias(c) for c in columns]).alias("txn"))
        return rows.groupBy("txn_type", "id").agg(F.max_by("txn", ingest.bronze_order()).alias("txn")).select("txn.*")

    @property
    def silver_atm(self) -> DataFrame:
        return self.transactions(*silver.ATM_COLUMNS, channel="ATM")

    @property
    def silver_upi(self) -> DataFrame:
        return self.transactions(*silver.UPI_COLUMNS, channel="UPI")

    @property
    def silver_alerts(self) -> DataFrame:
        return silver.silver_alerts(ingest.batch_alerts(self.lines))

    @property
    def fact(self) -> DataFrame:
        columns = (*gold.FACT_COLUMNS, "channel", "payer_upi")
        return gold.fact_transactions(self.transactions(*[c for c in columns if not self.columns or c in self.columns]))

    @property
    def fraud(self) -> DataFrame:
        return gold.fraud_detection(self.silver_alerts)

    @property
    def wh_fact(self) -> DataFrame:
        return warehouse.wh_fact_transactions(self.fact)

    @property
    def wh_fraud(self) -> DataFrame:
        return warehouse.wh_fact_fraud(self.fraud)

    @property
    def wh_dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.transactions("txn_timestamp"))


def build_lake(spark: SparkSession, folder: str, now: str = config.DEFAULT_RUN_TIME, shared: bool = False,
               columns: Sequence[str] = ()) -> Lake:
    return Lake(resolved_lines(spark, folder, now), shared, columns)


def silver_atm_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver ATM table with the conformed bronze ATM rows."""
    return load_table(build_lake(spark, folder).silver_atm, "silver/ATMTransactions")


def silver_upi_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver UPI table with the conformed bronze UPI rows."""
    return load_table(build_lake(spark, folder).silver_upi, "silver/UPIEvents")


def silver_alerts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver alert table with the conformed batch alerts."""
    return load_table(build_lake(spark, folder).silver_alerts, "silver/FraudAlerts")


def gold_fact_transactions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the gold transaction fact: silver ATM and UPI rows stacked."""
    return load_table(build_lake(spark, folder).fact, "gold/FactTransactions")


def gold_fact_fraud_alerts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the gold fraud alert fact: the silver alerts unchanged."""
    return load_table(gold.fact_fraud_alerts(build_lake(spark, folder).silver_alerts), "gold/FactFraudAlerts")


def gold_fraud_detection_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the gold fraud summary: alerts per transaction and alert date with a count-based severity band."""
    return load_table(build_lake(spark, folder).fraud, "gold/FactFraudDetection")


def gold_dim_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the gold customer dimension: customer ids seen in transactions."""
    return load_table(gold.dim_customer(build_lake(spark, folder).transactions("customer_id")), "gold/DimCustomer")


def load_account_dimension(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the gold account dimension twice: accounts alone, then account-owner pairs that widen its schema.

    Returns the rows of the first and of the final write.
    """
    pairs = gold.dim_account_owner(transactions)
    first = load_table(gold.dim_account(pairs), "gold/DimAccount")
    return first, load_table(widen_schema(pairs, first.schema), "gold/DimAccount")


def gold_dim_account_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the gold account dimension with account-owner pairs, keeping the first write's columns."""
    pairs = materialize(build_lake(spark, folder).transactions("account_number", "customer_id").distinct(), "account-owners")
    return load_account_dimension(pairs)[1]


def gold_dim_timestamp_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the gold date dimension: one row per distinct transaction timestamp."""
    return load_table(gold.dim_timestamp(build_lake(spark, folder).transactions("txn_timestamp")), "gold/DimDate")


def surrogate_key_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Integer keys for customer ids: warehouse customers first, new ones after."""
    new_ids = gold.dim_customer(build_lake(spark, folder).transactions("customer_id"))
    return gold.surrogate_keys(new_ids, read_table(spark, folder, "customer_dim").select(
        F.col("CustomerID").alias("customer_id")))


def wh_dim_date_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse date dimension: dates that have a transaction."""
    return load_table(build_lake(spark, folder).wh_dim_date, "warehouse/DimDate")


def wh_dim_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse customer dimension with the gold one's rows."""
    dim = gold.dim_customer(build_lake(spark, folder).transactions("customer_id"))
    return load_table(warehouse.wh_dim_customer(dim), "warehouse/DimCustomer")


def wh_dim_account_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse account dimension with the rows of the gold one's first write."""
    dim = gold.dim_account(build_lake(spark, folder).transactions("account_number"))
    return load_table(warehouse.wh_dim_account(dim), "warehouse/DimAccount")


def wh_fact_transactions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse transaction fact, with a date key in place of the timestamp."""
    return load_table(build_lake(spark, folder).wh_fact, "warehouse/FactTransactions")


def wh_fact_fraud_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the warehouse fraud fact with the gold fraud summary."""
    return load_table(build_lake(spark, folder).wh_fraud, "warehouse/FactFraudDetection")


def wh_stg_account_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the account staging snapshot with the gold account-owner pairs."""
    pairs = gold.dim_account_owner(build_lake(spark, folder).transactions("account_number", "customer_id"))
    return load_table(warehouse.stg_account(pairs), "warehouse/StgAccount")


def wh_stg_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the customer staging snapshot with the gold customer dimension."""
    dim = gold.dim_customer(build_lake(spark, folder).transactions("customer_id"))
    return load_table(warehouse.stg_customer(dim), "warehouse/StgCustomer")


def calendar_dates(transactions: DataFrame, activity: DataFrame) -> DataFrame:
    return transactions.select(F.to_date("txn_timestamp").alias("d")).unionByName(
        activity.select(F.to_date("ActivityAtUtc").alias("d"))
    )


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day spanned by transactions and customer activity."""
    lake = build_lake(spark, folder)
    return warehouse.dim_calendar(calendar_dates(lake.transactions("txn_timestamp"), read_table(spark, folder, "customer_activity")))


def wh_fact_transactions_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The declared transaction fact with channel, UPI handles and device."""
    return warehouse.wh_fact_transactions_wide(build_lake(spark, folder).transactions(*warehouse.WIDE_SOURCE))


def wh_fact_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The declared fraud fact, one row per batch alert."""
    return warehouse.wh_fact_alerts(gold.fact_fraud_alerts(build_lake(spark, folder).silver_alerts))


def conform_branch_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Branches in the declared branch dimension with surrogate keys."""
    ensure_utc(spark)
    return warehouse.conform_branches(read_table(spark, folder, "branches"))


def conform_activity_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the declared activity fact with the customer activity."""
    ensure_utc(spark)
    return load_table(warehouse.conform_activity(read_table(spark, folder, "customer_activity")),
                      "warehouse/FactCustomerActivity")
