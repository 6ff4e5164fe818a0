"""Web archive revisits resolved to the full responses that they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Its content is that of the latest earlier full response for the same canonical
URL, if the validators agree. The as-of join never gathers a URL's whole history
in one task: records are sorted by URL and time into slices, each slice finds the
latest response within itself, and what earlier slices hold is carried over from
one small row per URL and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.sources.sinks import materialize

#: Fields of a 304 response that describe the stored body or the one connection, not the resource. They keep their old values.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """A URL as a lookup key: no scheme, user, default port or fragment, a lower-case host without ``www.``, sorted parameters.

    A text that is no http or https URL stays as it is, but for its fragment.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    parts = r"^(?i:https?)://(?:[^/?@]*@)?([^/?:]*)(?::(\d*))?([^?]*)(?:\?(.*))?$"
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, parts, 1)), r"^www\.|\.$", "")
    port = F.regexp_extract(bare, parts, 2)
    path = F.regexp_extract(bare, parts, 3)
    query = F.regexp_extract(bare, parts, 4)
    return F.when(bare.rlike(parts), F.concat(
        host, F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))),
    )).otherwise(bare)


def _latest_responses(records: DataFrame) -> DataFrame:
    """``(record_id, response_id)`` of each revisit among ``(record_id, key, at, full)`` rows."""
    spark = records.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A response comes before a revisit of the same instant. Range bounds are sampled, so the slices are written down once.
    slices = materialize(records.repartitionByRange(n, "key", "at", F.desc("full"), "record_id")
                         .withColumn("slice", F.spark_partition_id()), "revisit-slices")
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    so_far = Window.partitionBy("slice", "key").orderBy("at", F.desc("full"), "record_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = slices.withColumn("near", F.last(response, ignorenulls=True).over(so_far)).filter("not full")
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.groupBy("key", "slice").agg(F.max(response).alias("last")).select(
        "key", "slice", F.last("last", ignorenulls=True).over(before).alias("earlier")).filter("earlier is not null")
    return local.join(carried, ["key", "slice"], "left").select(
        "record_id", F.coalesce("near", "earlier")["record_id"].alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit in ``records``, with the response that it stands for.

    ``records`` has ``record_id`` (which only copies of a record share), ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``), ``status``, ``headers``
    (map of lower-case names), ``digest`` (of the body) and ``body``; other columns are ignored. Full responses are those of
    status 200 with a body. Returns ``record_id``, ``url``, ``captured_at``, ``outcome``, ``response_id``, ``headers`` and ``body``.

    ``outcome`` is ``resolved``; ``no response`` if there is no earlier one; or ``changed`` if a validator that both records
    have, the digest, ETag or Last-Modified, differs. Weak ETags equal strong ones. Only resolved rows have headers and a
    body: the response's headers, renewed by those of the revisit that may change without the body. Records without an
    id, URL or time, and other kinds, are left out.
    """
    known = records.filter("record_id is not null and url is not null and captured_at is not null")
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("body").isNotNull()
    rows = known.select("record_id", canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"),
                        F.coalesce(full, F.lit(False)).alias("full"), F.col("kind")).filter("full or kind = 'revisit'")
    # Copies of a record name the same response once, so that each row of the input gives one.
    found = materialize(_latest_responses(rows.drop("kind")).dropDuplicates(["record_id"]), "revisit-matches")

    again = known.filter("kind = 'revisit'").select("record_id", "url", "captured_at", "digest",
                                                    F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("new"))
    first = known.filter(full).select(F.col("record_id").alias("response_id"), F.col("digest").alias("old_digest"), "body",
                                      F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("old")).dropDuplicates(["response_id"])
    tag = lambda headers: F.regexp_replace(F.element_at(headers, "etag"), "^W/", "")
    differs = lambda a, b: F.coalesce(a != b, F.lit(False))
    joined = again.join(found, "record_id").join(first, "response_id", "left")
    changed = differs(F.col("digest"), F.col("old_digest")) | differs(tag(F.col("new")), tag(F.col("old"))) | differs(
        F.element_at("new", "last-modified"), F.element_at("old", "last-modified"))
    renewed = F.map_filter("new", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    outcome = F.when(F.col("response_id").isNull(), "no response").when(changed, "changed").otherwise("resolved")
    ok = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(ok, merged).alias("headers"), F.when(ok, F.col("body")).alias("body"))
