"""Jobs that learn about customers from their spending, activity and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha import config
from kosha.functions.parsing import category
from kosha.operators.activity_patterns import patterns_before
from kosha.operators.city_matches import match_cities, plain_place
from kosha.operators.duplicate_customers import duplicate_customers
from kosha.operators.spending_levels import spending_level_changes as level_changes
from kosha.plans.fraud_jobs import decoded_events
from kosha.plans.lake_jobs import build_lake
from kosha.plans.reference_sql import SILVER_CTE, TXN_EVENT_DECODE_SQL, with_ctes
from kosha.sources.tables import read_table


def spending_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """When a customer's weekly spending moved to a lasting new level, for retention and credit work."""
    fact = build_lake(spark, folder).transactions("customer_id", "amount", "txn_type", "txn_timestamp")
    return level_changes(fact.filter(category(F.col("txn_type")).isin(*config.SPEND_TYPES)), "2025-01-06", 25)


def activity_before_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of activity that precede customers' first flagged transactions, next to how common they are in an ordinary week."""
    # Activity is known from January on, so five weeks of it lie before each moment.
    flagged = build_lake(spark, folder).transactions("customer_id", "txn_timestamp", "fraud_flags").filter(
        (F.size("fraud_flags") > 0) & (F.col("txn_timestamp") >= "2025-02-05") & F.col("customer_id").isNotNull())
    return patterns_before(flagged.groupBy(F.col("customer_id").alias("CustomerID")).agg(F.min("txn_timestamp").alias("moment")),
                           read_table(spark, folder, "customer_activity").select("CustomerID", "ActivityType", "ActivityAtUtc", "ActivityKey"))


def location_city_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds' free-text locations matched to the bank's cities, so that location rules stop firing on typing errors."""
    written = build_lake(spark, folder).transactions("location").unionByName(decoded_events(spark, folder).select("location")).unionByName(
        read_table(spark, folder, "customer_activity").select(F.col("LocationCity").alias("location")))
    return match_cities(written, read_table(spark, folder, "branches").select("City"))


def duplicate_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with the person they are, so that Customer 360 can show people with several ids once."""
    read = lambda table, *columns: read_table(spark, folder, table).select(*columns)
    customer = F.col("CustomerID")
    # The latest name counts: snapshots are later than the dimension's versions.
    names = read("customer_snapshots", customer, "FullName", F.col("snapshot_date").cast("timestamp").alias("since")).unionByName(
        read("customer_dim", customer, "FullName", F.col("StartDate").alias("since"))).withColumn("name", F.nullif(plain_place(F.col("FullName")), F.lit("")))
    places = read("customer_activity", customer, plain_place(F.col("LocationCity")).alias("city")).filter("city <> ''").groupBy(
        "CustomerID", "city").count().groupBy("CustomerID").agg(F.max_by("city", F.struct("count", "city")).alias("city"))
    people = names.filter("trim(CustomerID) <> ''").groupBy("CustomerID").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.struct("since", "name"))).alias("name")).join(places, "CustomerID", "left")
    thing = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.nullif(F.trim(column), F.lit("")).alias("value"))
    used = read("upi_rows", customer, F.explode(F.array(thing("device", "DeviceID"), thing("handle", "PayerUPI"))).alias("t"))
    held = read("account_dim", customer, thing("account", "AccountNumber").alias("t")).unionByName(
        read("account_snapshots", customer, thing("account", "AccountNumber").alias("t")))
    return duplicate_customers(people, used.unionByName(held).select("CustomerID", "t.*"))


def _plain(c: str) -> str:
    return f"upper(regexp_replace(trim({c}, ' '), ' +', ' ', 'g'))"


LOCATION_CITY_MATCHES_SQL = with_ctes(SILVER_CTE, f""",
written AS (SELECT location FROM silver_atm UNION ALL SELECT location FROM silver_upi UNION ALL SELECT location FROM ({TXN_EVENT_DECODE_SQL})
            UNION ALL SELECT LocationCity FROM customer_activity),
places AS (SELECT location, count(*) AS lines, {_plain('location')} AS place FROM written WHERE location IS NOT NULL GROUP BY location),
cities AS (SELECT DISTINCT {_plain('City')} AS city FROM branches WHERE trim(City, ' ') <> ''),
near AS (SELECT location, city, levenshtein(place, city) AS edits FROM places, cities
         WHERE abs(length(place) - length(city)) <= length(city) // 4 AND levenshtein(place, city) <= length(city) // 4),
best AS (SELECT location, min(struct_pack(edits := edits, city := city)) AS best FROM near GROUP BY location)
SELECT location, lines, best.city, CAST(best.edits AS INTEGER) FROM places LEFT JOIN best USING (location)""")
