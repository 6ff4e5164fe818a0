"""Free-text locations matched to known cities despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.parsing import trim_spaces


def plain_place(c: Column) -> Column:
    """Upper case, without outer spaces, inner runs of spaces as one."""
    return F.upper(F.regexp_replace(trim_spaces(c), " +", " "))


def match_cities(locations: DataFrame, cities: DataFrame) -> DataFrame:
    """Each distinct ``location`` with its number of rows and the nearest of ``cities`` (column ``City``), if one is near enough.

    A city may differ by a quarter of its length in single-character edits. Cut into one piece more than it may have edits, at
    least one piece must stand unchanged in the location, moved by no more than the edits. Locations therefore meet only cities with
    which they share such a piece, and the edit distance is computed for those alone.
    """
    lines = locations.filter("location is not null").groupBy("location").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "place", plain_place(F.col("location")))
    known = cities.select(plain_place(F.col("City")).alias("city")).filter("city <> ''").distinct().withColumn(
        "allowed", F.floor(F.length("city") / 4).cast("int"))
    start = lambda i: F.floor(i * F.length("city") / (F.col("allowed") + 1)).cast("int")
    piece = lambda i: F.struct(start(i).alias("city_at"), F.substring(F.col("city"), start(i) + 1, start(i + 1) - start(i)).alias("piece"))
    pieces = known.select("city", "allowed", F.explode(F.transform(F.sequence(F.lit(0), F.col("allowed")), piece)).alias("p")).select(
        "city", "allowed", "p.*")
    longest, piece_length = pieces.agg(F.max(F.length("city") + F.col("allowed")), F.max(F.length("piece"))).first()
    places = lines.select("place").distinct().filter(F.length("place").between(1, longest or 0))
    part = lambda at, n: F.struct(at.alias("place_at"), F.substring(F.col("place"), at + 1, n).alias("piece"))
    starts = F.sequence(F.lit(0), F.length("place") - 1)
    parts = places.select("place", F.explode(F.flatten(F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(1), F.lit(piece_length or 1)), lambda n: part(at, n))))).alias("p")).select("place", "p.*")
    near = parts.join(pieces, "piece").filter(F.abs(F.col("place_at") - F.col("city_at")) <= F.col("allowed")).select(
        "place", "city", "allowed").distinct().withColumn("edits", F.levenshtein("place", "city"))
    best = near.filter("edits <= allowed").groupBy("place").agg(F.min(F.struct("edits", "city")).alias("best"))
    return lines.join(best, "place", "left").select("location", "lines", F.col("best.city").alias("city"), F.col("best.edits").alias("edits"))
