"""Personal data: patterns, and terms that reveal them.

Emails, IP addresses, payment cards and phone numbers are found by pattern. What
stands next to them can identify a person too: a nickname beside an email
address reveals it wherever it occurs. The corpus tells which terms do: the share
of a term's occurrences that stand beside one and the same protected value
estimates the chance of guessing the value from the term. Terms above the
threshold are generalised in all texts, like the value itself.

Everything here is DataFrame expressions. Patterns use possessive repetition and
start only where a run of characters starts, so their time grows with the text's
length, not its square.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.tables import settled, stored

CONTEXT = 40
LEAST_TOGETHER = 3
DISCLOSURE = 0.5
# Shorter words are mostly function words such as "to", which in a small corpus may stand beside one value only.
SHORTEST_TERM = 4
# A whole word of letters, digits and underscores with at least one letter.
TERM = rf"(?<![\p{{L}}\p{{N}}_])(?=[\p{{N}}_]*+\p{{L}})[\p{{L}}\p{{N}}_]{{{SHORTEST_TERM},}}+"
# Spans sort by their fields in this order.
SPANS = "array<struct<start:bigint,rank:int,stop:bigint,kind:string,value:string>>"
GATHERED = 512
BLOCK = 4096


def bound(value: Column, use) -> Column:
    """``use`` applied to a value that is computed only once, however often and wherever it is used."""
    return F.transform(F.array(value), use)[0]


def in_turn(items: Column, at: Column, kind: str, step) -> Column:
    """What ``step`` makes of all items one after the other (``out``), and the place where it ends (``at``).

    ``step`` takes a place and an item and returns the next place and an array of
    ``kind``. Appending copies an array, so results are gathered in groups, which
    keeps the time for long texts in proportion.
    """

    def one(seen: Column, item: Column) -> Column:
        place, made = step(seen.at, item)
        return F.struct(place.cast("long").alias("at"), seen.groups.alias("groups"), F.concat(seen.group, made).alias("group"))

    def all_groups(held: Column) -> Column:
        def gather(seen: Column, k: Column) -> Column:
            first = F.struct(seen.at.alias("at"), seen.groups.alias("groups"), F.array().cast(kind).alias("group"))
            group = F.slice(held, k * GATHERED + 1, F.lit(GATHERED))
            return F.aggregate(group, first, one, lambda now: F.struct(now.at.alias("at"), F.concat(now.groups, F.array(now.group)).alias("groups")))

        start = F.struct(at.cast("long").alias("at"), F.array().cast(f"array<{kind}>").alias("groups"))
        steps = F.sequence(F.lit(0), F.floor(F.size(held) / GATHERED).cast("int"))
        return F.aggregate(steps, start, gather, lambda seen: F.struct(seen.at.alias("at"), F.flatten(seen.groups).alias("out")))

    return bound(items, all_groups)


def blocks(text: Column) -> Column:
    """The text in pieces of equal length, from which parts are cut without counting from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def part(pieces: Column, start: Column, stop: Column) -> Column:
    """The characters from ``start`` to ``stop`` (exclusive) of a text in blocks."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.slice(pieces, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), (start - first * BLOCK + 1).cast("int"), (stop - start).cast("int"))


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(x: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(_digits(x)), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: object


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda x: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda x: x.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    # A group of digits counts only as a whole: it neither starts nor ends inside a longer one.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", _luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(9, 15)),
)


def spans(text: Column, pattern: str, rank: int, kind: str, valid=lambda x: F.lit(True), shift: Column | int = 0) -> Column:
    """Valid matches of a pattern with their places in code points, leftmost first.

    The text between matches and the matches themselves, in turn, add up to
    each match's place.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, found: F.struct(F.length(gap).cast("long").alias("gap"), found.alias("found")))
    nothing = F.array().cast(SPANS)

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + piece.gap
        stop = start + F.coalesce(F.length(piece.found), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"), piece.found.alias("value"))).cast(SPANS)
        return stop, F.when(piece.found.isNotNull() & valid(piece.found), span).otherwise(nothing)

    return F.when(text.rlike(pattern), in_turn(pieces, F.lit(0) + shift, SPANS, step).out).otherwise(nothing)


def terms_beside(text: Column, found: Column) -> Column:
    """Terms in the characters before and after every span of a text in blocks, with their places and the value they stand by."""

    def beside(span: Column) -> Column:
        start = F.greatest(span.start - CONTEXT, F.lit(0))
        before, after = part(text, start, span.start), part(text, span.stop, span.stop + CONTEXT)
        near = F.concat(spans(before, TERM, len(KINDS), "term", shift=start), spans(after, TERM, len(KINDS), "term", shift=span.stop))
        return F.transform(near, lambda t: F.struct(span.value.alias("protected"), F.lower(t.value).alias("term"), t.start.alias("start"), t.stop.alias("stop")))

    return F.flatten(F.transform(found, beside))


def each_text_once(texts: DataFrame) -> DataFrame:
    """One row per ``text_key``. Only texts that have copies are moved to find them, unless there are very many."""
    # Stored, because Spark then knows how few they are.
    often = stored(texts.groupBy("text_key").count().filter("count > 1").select("text_key"), "repeated_texts")
    return texts.join(often, "text_key", "left_anti").union(texts.join(often, "text_key", "left_semi").dropDuplicates(["text_key"]))


def revealing_terms(beside: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms (``term``) that mostly stand beside one and the same protected value.

    Counted over all texts (``text_key``, ``text``); exact copies bear witness once.
    """
    together = beside.groupBy("protected", "term").agg(F.count("*").alias("together")).filter(F.col("together") >= LEAST_TOGETHER)
    words = each_text_once(texts).select(F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    everywhere = words.groupBy(F.lower("term").alias("term")).agg(F.count("*").alias("everywhere"))
    return together.join(everywhere, "term").filter(F.col("together") >= DISCLOSURE * F.col("everywhere")).select("term").distinct()


def places_of(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Where the terms stand in the texts: ``text_key``, ``start``, ``stop`` and ``term``."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower))
    held = texts.select("text_key", F.explode(words).alias("term")).join(terms, "term").groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    found = spans(F.col("text"), TERM, len(KINDS), "term", lambda x: F.array_contains("terms", F.lower(x)))
    return texts.join(stored(held, "texts_with_terms"), "text_key").select("text_key", F.explode(found).alias("t")).select("text_key", "t.start", "t.stop", F.lower("t.value").alias("term"))


def places_of_revealing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Per text (``text_key``), the spans of all terms that reveal a protected value (``terms``)."""
    once = found.filter(F.size("beside") > 0).groupBy("text_key").agg(F.first("beside").alias("beside"))
    beside = stored(once.select("text_key", F.explode("beside").alias("b")).select("text_key", "b.*"), "terms_beside")
    revealing = stored(revealing_terms(beside, texts), "revealing_terms")
    # Beside a value, a term can also be the part of a longer word that the value cuts off.
    places = beside.join(revealing, "term").select("text_key", "start", "stop", "term").union(places_of(revealing, texts))
    return places.groupBy("text_key").agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("rank"), "stop", F.lit("term").alias("kind"), F.col("term").alias("value"))).cast(SPANS).alias("terms"))


def find_personal_data(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Spans of personal data and of terms that reveal it, in every whole text.

    Returns ``row`` (the kept columns), ``base`` (spans found by pattern) and
    ``spans`` (those and the terms), each ordered by start, then kind. Null and
    empty texts have none. Repeated rows are judged one by one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    per_kind = documents.select(F.struct(*keep).alias("row"), content.alias("text"), *(spans(content, k.pattern, i, k.name, k.valid).alias(k.name) for i, k in enumerate(KINDS)))
    base = per_kind.select("row", "text", F.array_sort(F.concat(*(k.name for k in KINDS))).alias("base"))
    found = stored(base.select("row", "base", F.xxhash64("text").alias("text_key"), F.when(F.size("base") > 0, bound(blocks(F.col("text")), lambda text: terms_beside(text, F.col("base")))).alias("beside")), "personal_data")
    texts = documents.select(F.xxhash64(content).alias("text_key"), content.alias("text"))
    terms = settled(lambda: places_of_revealing_terms(found, texts), "places_of_terms")
    # A term inside a protected value goes with it.
    outside = F.filter("terms", lambda t: ~F.exists("base", lambda b: (b.start <= t.start) & (t.stop <= b.stop)))
    return found.join(terms, "text_key", "left").select(
        "row", "base", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", outside))).alias("spans")
    )


def listed(found: Column) -> Column:
    """Spans as kind:start:stop, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")


def privacy_report(documents: DataFrame) -> DataFrame:
    """One row per document: how much personal data of each kind it holds, and where."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(documents, ["doc_id"]).select("row.doc_id", *(count(k.name) for k in KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def generalised(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""

    def without(pieces: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            between = F.array(part(pieces, at, span.start), F.concat(F.lit("["), span.kind, F.lit("]")))
            return F.greatest(at, span.stop), F.when(span.start < at, F.array().cast("array<string>")).otherwise(between)

        return bound(in_turn(found, F.lit(0), "array<string>", step), lambda seen: F.concat(F.array_join(seen.out, ""), part(pieces, seen.at, F.length(text).cast("long"))))

    return F.when(F.size(found) > 0, bound(blocks(text), without)).otherwise(text)


def sanitised(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data and revealing terms generalised, all other columns unchanged."""
    found = find_personal_data(documents, documents.columns, text)
    return found.select(*(generalised(F.col("row")[c], F.col("spans")).alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns))
