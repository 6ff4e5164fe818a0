"""Personal data by fixed patterns, and by contexts learned from what those find.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
checked. They then serve as seeds: the three words before an identifier are its
context, and contexts and identifiers form a graph. Over a few rounds a context
is as reliable as the share of known identifiers among all that follow it, and an
unknown identifier as reliable as the best trusted context before it. Numbers and
codes after a trusted context are reported as well, though no fixed pattern
fits them, such as a membership number after "call me on".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.llm.spans import pattern_spans
from kosha.sources.sinks import materialize

ROUNDS = 3
LEAST_TRUST = 0.8
LEAST_KNOWN = 5


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str
    keep: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# A local part can only begin where no such character precedes, or where the last match ended. Saying so, with possessive
# repeats, keeps long runs of letters from being searched again from each of their characters.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

KINDS = (
    Kind("email", _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
         lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}",
         lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
)
CODE = r"(?<![A-Za-z0-9])[A-Z]{0,4}-?[0-9][0-9A-Z-]{5,}"
LEARNED = "context"
_PLACE = "struct<kind_no:int,start:int,stop:int,kind:string>"
_CLUE = "struct<context:string,value:string,known:boolean,start:int,stop:int>"


def _found(text: Column, pattern: str, hint: str) -> Column:
    spans = pattern_spans(text, pattern, context=80)
    return F.when(text.rlike(hint), spans).otherwise(
        F.array().cast("array<struct<start:int,stop:int,value:string,before:string>>"))


def _kept(kind: Kind) -> Column:
    return F.filter(kind.name, lambda s: kind.keep(s["value"])).alias(kind.name)


def _places(kind_no: int, name: str) -> Column:
    return F.transform(name, lambda s: F.struct(
        F.lit(kind_no).alias("kind_no"), s["start"].alias("start"), s["stop"].alias("stop"), F.lit(name).alias("kind")
    ).cast(_PLACE))


def _clues(spans: Column, known: bool) -> Column:
    """Spans with the three words before them; those with fewer before them have a null context."""
    words = lambda s: F.regexp_extract(s["before"], r"(?:^|\s)(\S+\s+\S+\s+\S+)\s*$", 1)
    return F.transform(spans, lambda s: F.struct(
        F.nullif(F.lower(F.regexp_replace(words(s), r"\s+", " ")), F.lit("")).alias("context"),
        F.lower(F.regexp_replace(s["value"], "[^0-9A-Za-z@.]", "")).alias("value"),
        F.lit(known).alias("known"), s["start"].alias("start"), s["stop"].alias("stop")).cast(_CLUE))


def trusted_contexts(clues: DataFrame) -> DataFrame:
    """``context`` of each trusted context among ``(context, value, known)`` rows.

    A context is trusted if, of the distinct values after it, at least ``LEAST_KNOWN`` are known and the mean
    reliability is at least ``LEAST_TRUST``.
    """
    edges = clues.filter("context is not null").groupBy("context", "value").agg(F.max("known").alias("known"))
    wide = edges.groupBy("context").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_KNOWN).select("context")
    edges = materialize(edges.join(wide, "context"), "context-edges")
    score = F.when(F.col("known"), F.lit(1.0))
    rated = edges.withColumn("trust", F.coalesce(score, F.lit(0.0)))
    for round_no in range(ROUNDS):
        contexts = materialize(
            rated.groupBy("context").agg(F.avg("trust").alias("trust"), F.count_if(F.col("trust") >= LEAST_TRUST).alias("n"))
            .filter((F.col("trust") >= LEAST_TRUST) & (F.col("n") >= LEAST_KNOWN)), "trusted-contexts")
        if round_no < ROUNDS - 1:
            best = edges.join(contexts.select("context", "trust"), "context").groupBy("value").agg(F.max("trust").alias("best"))
            rated = edges.join(best, "value", "left").select("context", "value", F.coalesce(
                score, F.col("best"), F.lit(0.0)).alias("trust"))
    return contexts.select("context")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, spans)`` for each row of ``docs``; other columns are ignored.

    ``base`` holds the spans found by fixed patterns and ``spans`` those and the learned ones, of kind ``context``, as
    arrays of (kind_no, start, stop, kind) ordered by kind and start. Offsets are code points and ``stop`` is exclusive.
    A null text counts as empty; null and repeated ids are kept, one result row each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    found = named.select("id", *[_found(F.col("text"), k.pattern, k.hint).alias(k.name) for k in KINDS],
                         _found(F.col("text"), CODE, "[0-9][0-9A-Z-]{5}").alias("codes"))
    kept = found.select("id", "codes", *[_kept(k) for k in KINDS])
    places = [_places(i, k.name) for i, k in enumerate(KINDS)]
    clues = [_clues(F.col(k.name), True) for k in KINDS] + [_clues(F.col("codes"), False)]
    rows = materialize(kept.select(F.monotonically_increasing_id().alias("row_no"), "id",
                                   F.concat(*places).alias("base"), F.concat(*clues).alias("clues")), "personal-data")

    clue = rows.filter("size(clues) > 0").select("row_no", F.explode("clues").alias("c")).select("row_no", "c.*")
    codes = clue.filter("not known").join(trusted_contexts(clue.select("context", "value", "known")), "context")
    more = codes.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct(
        F.lit(len(KINDS)).alias("kind_no"), "start", "stop", F.lit(LEARNED).alias("kind")).cast(_PLACE))).alias("more"))
    inside = lambda m: F.exists("base", lambda b: (b["start"] < m["stop"]) & (m["start"] < b["stop"]))
    new = F.filter(F.coalesce("more", F.array().cast(f"array<{_PLACE}>")), lambda m: ~inside(m))
    return rows.select("row_no", "id", "base").join(more, "row_no", "left").select(
        F.col("id").alias(id_col), "base", F.concat("base", new).alias("spans"))
