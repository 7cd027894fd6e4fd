"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules give spans that always count. Looser generators propose further spans, such as a card
number with a wrong digit or ``name (at) host``; boosted trees judge each proposal by its format
and context, having learnt over the whole table which proposals hold a span of the strict rules.
Those rules can't match a disguised address, so its form is learnt from plain ones rewritten that way.
Held-out texts tell from which score on proposals are added. All of it is built-in column functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.boosting import boosted_scores, calibrated
from sluice.llm.spans import apart_from, digits, masked, matches

NAME = "[A-Za-z0-9._%+-]"
LABEL = "[A-Za-z0-9-]"
# Possessive repeats and look-behinds keep these linear in the text and free of deep recursion.
EMAIL = rf"(?:\G|(?<!{NAME})){NAME}++@{LABEL}++(?:\.{LABEL}++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"
KINDS = ("email", "ip", "card", "phone")

# The host ends in a name, as those of plain addresses do: "we meet (at) noon" is none.
LOOSE_ADDRESS = (rf"(?:\G|(?<!{NAME})){NAME}++ ?(?:@|\(at\)|\[at\]) ?{LABEL}++"
                 rf"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?){LABEL}++)++(?<=[A-Za-z]{{2}})")
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9][0-9 ().-]{5,}[0-9](?![0-9A-Za-z])"

# Words before a number or an address that tell what it is, by kind of data.
CONTEXT = r"(?i)\b(?:(mail|contact|write)|(phone|tel|call|mobile|fax)|(card|visa|account|pay)|(ip|host|server))\b"
CONTEXT_CHARS = 30
FEATURE_SIZES = (2, 8, 5, 2, 5, 2)


def strict_spans(text: Column) -> Column:
    """Spans of the strict rules, by start and then in the order of ``KINDS``."""
    size = lambda s: F.length(digits(s["value"]))
    return F.array_sort(F.concat(
        matches(text, EMAIL, "email", 0),
        F.filter(matches(text, IP, "ip", 1), lambda s: s["value"].rlike(IP_PARTS)),
        F.filter(matches(text, CARD, "card", 2),
                 lambda s: size(s).between(12, 19) & F.call_function("luhn_check", digits(s["value"]))),
        F.filter(matches(text, PHONE, "phone", 3), lambda s: size(s).between(9, 15))))


def proposals(text: Column) -> Column:
    return F.concat(matches(text, LOOSE_ADDRESS, "address", 4), matches(text, LOOSE_NUMBER, "number", 5))


def cell_of(text: Column, span: Column) -> Column:
    """The cell of ``FEATURE_SIZES`` that a proposal's format and context fall into."""
    value = span["value"]
    count = F.length(digits(value))
    before = text.substr(F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                         F.least(span["start"], F.lit(CONTEXT_CHARS)))
    word = lambda group: F.regexp_extract(before, CONTEXT, group) != ""
    features = (
        (span["kind"] == "address").cast("int"),
        F.when(count < 7, 0).when(count < 9, 1).when(count < 12, 2).when(count < 13, 3)
         .when(count < 16, 4).when(count < 17, 5).when(count < 20, 6).otherwise(7),
        F.when(value.rlike(r"^\+?[0-9]+$"), 0).when(value.rlike(r"^\+?[0-9]+(?: [0-9]+)+$"), 1)
         .when(value.rlike(r"^\+?[0-9]+(?:-[0-9]+)+$"), 2)
         .when(value.rlike(r"^\+?[0-9]+(?:\.[0-9]+)+$"), 3).otherwise(4),
        value.rlike(r"^\+|@").cast("int"),
        F.when(word(1), 1).when(word(2), 2).when(word(3), 3).when(word(4), 4).otherwise(0),
        before.rlike(r"(?:^|\s)$").cast("int"))
    cell = F.lit(0)
    for feature, size in zip(features, FEATURE_SIZES):
        cell = cell * size + feature
    return cell.cast("int")


def lessons(text: Column, proposed: Column) -> Column:
    """Cell and label of each proposal, and of each plain address as if it were disguised.

    The label is whether a strict span lies in it, and null for what is disguised in the text.
    """
    address = lambda p: p["span"]["kind"] == "address"
    disguised = lambda p: address(p) & p["span"]["value"].rlike(r"[ (\[]")
    rewritten = lambda s: s.withField("value", F.replace(F.replace(s["value"], F.lit("@"), F.lit(" (at) ")),
                                                         F.lit("."), F.lit(" (dot) ")))
    return F.concat(
        F.transform(proposed, lambda p: F.struct(p["cell"], F.when(~disguised(p), p["strict"]).alias("strict"))),
        F.transform(F.filter(proposed, lambda p: address(p) & ~disguised(p)),
                    lambda p: F.struct(cell_of(text, rewritten(p["span"])).alias("cell"), p["strict"])))


def learn_cells(found: DataFrame, precision: float = 0.95) -> list[int]:
    """The cells whose proposals are personal data, from counts over all texts.

    Trees score each cell, and held-out texts tell from which score on ``precision`` is reached.
    ``found`` has ``lessons`` (array of cell and label) and ``fold``; fold 0 is held out from the trees.
    """
    counts = (found.select("fold", F.explode("lessons").alias("p"))
              .groupBy((F.col("fold") == 0).alias("held"), F.col("p.cell").alias("cell"))
              .agg(F.count("p.strict").alias("rows"), F.count_if("p.strict").alias("strict")))
    shape = int(np.prod(FEATURE_SIZES))
    rows, strict, met = np.zeros((2, shape)), np.zeros((2, shape)), np.zeros(shape, bool)
    for r in counts.collect():                       # at most two rows for each cell
        rows[int(r.held), r.cell], strict[int(r.held), r.cell] = r.rows, r.strict
        met[r.cell] = True
    seen = np.flatnonzero(met)
    if not len(seen):
        return []
    cells = np.stack(np.unravel_index(seen, FEATURE_SIZES), 1)
    score = boosted_scores(cells, rows[0, seen], strict[0, seen])
    return seen[calibrated(score, rows[1, seen], strict[1, seen]) >= precision].tolist()


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``strict_pii`` and ``pii``, arrays of spans, to every row.

    ``pii`` holds the strict spans and the selected proposals by start. A null text has no spans.
    Repeated rows each get their own result. Columns of those two names are replaced.
    """
    text = F.col(text_col)
    some = text.rlike("[0-9@]|[(\\[]at[)\\]]")

    def proposed(strict: Column) -> Column:
        return F.transform(proposals(text), lambda s: F.struct(
            s.alias("span"), cell_of(text, s).alias("cell"),
            F.exists(strict, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])).alias("strict")))

    fold = F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(5))
    sample = (docs.where(some).select(text_col, fold.alias("fold"), strict_spans(text).alias("strict"))
              .select("fold", lessons(text, proposed(F.col("strict"))).alias("lessons")))
    accepted = learn_cells(sample)
    wanted = F.array(*[F.lit(c) for c in accepted]).cast("array<int>")
    empty = strict_spans(F.lit(None).cast("string"))
    added = F.transform(F.filter(proposed(F.col("strict_pii")), lambda p: F.array_contains(wanted, p["cell"])),
                        lambda p: p["span"])
    strict = docs.withColumn("strict_pii", F.when(some, strict_spans(text)).otherwise(empty))
    return strict.withColumn("pii", F.when(some & F.lit(bool(accepted)), F.array_sort(F.concat(
        F.col("strict_pii"), apart_from(added, F.col("strict_pii"))))).otherwise(F.col("strict_pii")))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same columns, with each span of personal data in the text replaced by its kind."""
    kept = docs.columns
    found = find_pii(docs.withColumnsRenamed({c: f"own_{c}" for c in ("strict_pii", "pii") if c in kept}),
                     id_col, text_col)
    out = found.withColumn(text_col, masked(F.col(text_col), F.col("pii"))).drop("strict_pii", "pii")
    return out.withColumnsRenamed({f"own_{c}": c for c in ("strict_pii", "pii") if c in kept}).select(kept)

