"""Column expressions that turn the feeds' text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation. ANSI mode is assumed: raw text only ever goes through
``try_cast`` or is guarded by a pattern before a strict cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Feed times accepted by the lake: date, space or 'T', time with seconds,
# optional fraction, optional 'Z' or numeric offset.
FEED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# Real-time event times after the zone suffix is removed.
EVENT_TIME_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"
EVENT_TIME_COMPACT = r"^[0-9]{8}T[0-9]{6}$"
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    return F.trim(c)


def category(c: Column) -> Column:
    """Normalise a category label for comparison: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(c))


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def to_double(text: Column) -> Column:
    """Text to double, NULL where it is not a number."""
    return text.try_cast("double")


def feed_timestamp(text: Column) -> Column:
    """Parse a feed time as a UTC instant.

    Accepts ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` with an optional
    fraction and an optional ``Z`` or ``+hh:mm`` offset, which is converted.
    Zone-less text is read in the session zone, which the jobs pin to UTC.
    Anything else gives NULL.
    """
    return F.when(text.rlike(FEED_TIME), text.try_cast("timestamp"))


def event_wall_time(text: Column, now: Column) -> Column:
    """Parse a real-time event time as written, keeping the wall-clock hour.

    A trailing ``Z`` or offset is dropped, not applied. Accepted forms are
    ``yyyy-MM-ddTHH:mm`` with optional seconds and fraction, and the compact
    ``yyyyMMddTHHmmss``. Missing or other text gives ``now``.
    """
    def parsed(bare: Column) -> Column:
        iso = F.when(bare.rlike(EVENT_TIME_ISO), bare.try_cast("timestamp_ntz"))
        compact = F.when(
            bare.rlike(EVENT_TIME_COMPACT),
            F.try_to_timestamp(bare, F.lit("yyyyMMdd'T'HHmmss")).cast("timestamp_ntz"),
        )
        return F.coalesce(iso, compact)

    # The lambda removes the zone once for all uses.
    found = F.transform(F.array(F.regexp_replace(text, ZONE_SUFFIX, "")), parsed)[0]
    return F.coalesce(found, now.cast("timestamp_ntz"))


def date_key(c: Column) -> Column:
    """``yyyymmdd`` integer key of a date or timestamp; NULL stays NULL."""
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def money(c: Column) -> Column:
    """Amount as ``decimal(18,2)``, rounded half up; out-of-range values give NULL."""
    return c.try_cast("decimal(18,2)")


def json_object(text: Column) -> Column:
    """The members of a text that is exactly one JSON object, as a map of texts; NULL for any other text.

    In brackets, anything before or behind the object shows as an error or a second element. The lambda parses once.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.transform(F.array(found), lambda objects: F.when(F.size(objects) == 1, objects[0]))[0]


def json_string(text: Column, path: str) -> Column:
    """A JSON member that is a non-empty string; NULL for numbers, objects and anything else."""
    value = F.try_variant_get(F.try_parse_json(text), path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.nullif(F.try_variant_get(value, "$", "string"), F.lit("")))


def finite_number(text: Column) -> Column:
    """A plainly written number, exponents allowed, as a double; NULL for other text and for what overflows."""
    number = F.when(text.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), F.trim(text).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
