"""Where patterns match in a text, as Spark expressions.

Spark returns matched strings but not their places. The pieces between matches
come from splitting the text by the same pattern; adding up the lengths of pieces
and matches gives each match's offsets, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,stop:int,value:string,before:string>"
_RUN = f"struct<at:int,found:array<{SPAN}>>"
_BLOCK = 256


def pattern_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of (start, stop, value, before).

    ``stop`` is exclusive; ``before`` holds up to ``context`` characters between the previous match and this one.
    The pattern must not match the empty string. The running offsets are kept in blocks, so the work
    stays in proportion to the number of matches.
    """
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                  F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")),
                     lambda x: x["hit"].isNotNull())
    sized = F.transform(parts, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), x["hit"].alias("hit"),
        (F.right(x["gap"], F.lit(context)) if context else F.lit("")).alias("before")))
    none = F.array().cast(f"array<{SPAN}>")

    def step(run: Column, x: Column) -> Column:
        start = run["at"] + x["gap"]
        stop = start + F.length(x["hit"])
        return F.struct(stop.alias("at"), F.array_append(run["found"], F.struct(
            start.alias("start"), stop.alias("stop"), x["hit"].alias("value"), x["before"].alias("before")
        ).cast(SPAN)).alias("found")).cast(_RUN)

    def block(runs: Column, items: Column) -> Column:
        begin = F.struct(F.element_at(runs, -1)["at"].alias("at"), none.alias("found")).cast(_RUN)
        return F.array_append(runs, F.aggregate(items, begin, step))

    # Inside the outer transform the matches are a variable, so they are found once, not once per block.
    blocks = F.transform(F.array(sized), lambda all_: F.transform(
        F.sequence(F.lit(0), F.size(all_), F.lit(_BLOCK)), lambda i: F.slice(all_, i + 1, _BLOCK)))[0]
    first = F.array(F.struct(F.lit(0).alias("at"), none.alias("found")).cast(_RUN))
    return F.flatten(F.transform(F.aggregate(blocks, first, block), lambda r: r["found"]))


def joined_spans(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined in the order given."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))))
