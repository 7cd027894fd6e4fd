"""Spans of regular expressions in texts, as built-in column expressions.

A span is a struct ``(start, rank, kind, end, value)``: code points from ``start`` up to ``end``,
which is excluded, found by the pattern called ``kind``. ``rank`` orders kinds at one start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def matches(text: Column, pattern: str, kind: str, rank: int = 0) -> Column:
    """All leftmost non-overlapping matches; a null text has none.

    The matches and the gaps between them add up to the text, which gives their positions. Texts
    without a match, nearly all as a rule, are read once.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = lambda state, step: state["at"] + step["gap"]
    located = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), no_spans().alias("spans")),
        lambda state, step: F.struct(
            (start(state, step) + F.length(step["value"])).alias("at"),
            F.concat(state["spans"], F.array(F.struct(
                start(state, step).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (start(state, step) + F.length(step["value"])).alias("end"),
                step["value"].alias("value"))).cast(SPANS)).alias("spans")),
        lambda state: state["spans"])
    return F.when(text.rlike(pattern), located).otherwise(no_spans())


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(
        others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def outside(text: Column, spans: Column, others: Column, shortest: int = 1) -> Column:
    """The parts of the spans that lie in none of the others, from ``shortest`` code points."""
    def parts(s: Column) -> Column:
        begins = F.array_distinct(F.concat(F.array(s["start"]), F.transform(
            F.filter(others, lambda o: (s["start"] < o["end"]) & (o["end"] < s["end"])), lambda o: o["end"])))
        return F.transform(begins, lambda at: s.withField("start", at).withField("end", F.array_min(F.concat(
            F.array(s["end"]), F.transform(F.filter(others, lambda o: (o["start"] >= at) & (o["start"] < s["end"])),
                                           lambda o: o["start"])))))
    cut = apart_from(F.flatten(F.transform(spans, parts)), others)
    return F.transform(F.filter(cut, lambda s: s["end"] - s["start"] >= shortest),
                       lambda s: s.withField("value", text.substr(s["start"] + 1, s["end"] - s["start"])))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlaps count as one."""
    cut = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["text"]).otherwise(F.concat(
                state["text"], text.substr(state["at"] + 1, s["start"] - state["at"]),
                F.lit("<"), s["kind"], F.lit(">"))).alias("text")),
        lambda state: F.concat(state["text"], text.substr(state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
