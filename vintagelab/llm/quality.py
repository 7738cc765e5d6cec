"""Quality rules whose limits follow each language and source.

A fixed limit that suits one source drops good texts of another. Here every language
and source keeps a quantile sketch of each measure, and a text goes if it lies far
outside the middle half of its own kind. Sketches can be merged, so a source with
few texts is judged by its language, and a rare language by the whole corpus,
without reading the texts again.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEATED = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of a text's words

# The measures that have adaptive limits, and the smallest spread that is assumed for each.
MEASURES = {"word_length": 0.25, "symbols": 0.05, "repeated_lines": 0.05, "repeated_words": 0.05}
# How many times the spread a text may lie from the median.
FENCE = 6
# Fewer texts than this don't set limits of their own.
LEAST_TEXTS = 100
SKETCH_SIZE = 400


def neighbours_equal(ordered: Column, i: Column, value: Column) -> Column:
    """Whether a sorted array holds ``value``, its element at ``i``, once more beside it."""
    return F.coalesce(F.get(ordered, i - 1)["hash"] == value, F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["hash"] == value, F.lit(False))


def counted(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns) and what the whole text holds.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines
    with a word, and those equal to an earlier one), and ``n_repeat_words`` (words within
    runs of five that the text has twice). A null text holds nothing. Each step is a
    column of its own, because an array used inside a lambda would otherwise be
    built anew for every element.
    """
    counts = ["row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]"))
    split = documents.select(F.struct(*keep).alias("row"), content.alias("text")).select("row", "text", F.array_remove(F.split("text", f"{SPACE}+"), "").alias("words"), lines.alias("lines"))
    hashed = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    run = F.transform("hashes", lambda _, i: F.xxhash64(*(F.get("hashes", i + k) for k in range(REPEATED))))
    runs = hashed.select(*counts, F.slice(run, F.lit(1), F.greatest(F.col("n_words") - REPEATED + 1, F.lit(0)).cast("int")).alias("runs"))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = runs.select(*counts, F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("ordered"))
    starts = F.transform(F.filter("ordered", lambda run, i: neighbours_equal(F.col("ordered"), i, run["hash"])), lambda run: run["at"])
    placed = ordered.select(*counts, F.sort_array(starts).alias("starts"))
    # A run covers five words, or those up to the next run.
    covered = F.transform("starts", lambda at, i: F.least(F.lit(REPEATED), F.get("starts", i + 1) - at))
    return placed.select(*counts, F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"))


def with_measures(texts: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (too few words, or too many repeated ones) and the measures, relative to the text's size."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = {"word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words, "repeated_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words}
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return texts.withColumns({"base_failed": failed, **measures})


def limits(sketch: str, spread: float) -> Column:
    """Lowest and highest value that a text may have."""
    low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
    reach = FENCE * F.greatest(high - low, F.lit(spread))
    return F.struct((middle - reach).alias("low"), (middle + reach).alias("high"))


def adaptive_limits(texts: DataFrame) -> DataFrame:
    """Limits of every measure for each ``lang`` and ``source``, learned from texts that pass the base rules."""
    sketches = texts.filter("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("texts"), *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES))
    sketches = stored(sketches, "quality_sketches")

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def own(sketched: DataFrame, name: str) -> DataFrame:
        keys = [c for c in ("lang", "source") if c in sketched.columns]
        return sketched.filter(F.col("texts") >= LEAST_TEXTS).select(*(F.col(k).alias(f"{name}_{k}") for k in keys), F.struct(*(limits(m, s).alias(m) for m, s in MEASURES.items())).alias(name))

    whole = merged().filter("texts > 0").select(*(limits(m, s).alias(m) for m, s in MEASURES.items())).first()
    unlimited = {m: whole[m] if whole else (float("-inf"), float("inf")) for m in MEASURES}
    general = F.struct(*(F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")).alias(m) for m, (low, high) in unlimited.items()))
    by_source, by_lang = own(sketches, "own"), own(merged("lang"), "wider")
    groups = texts.select("lang", "source").distinct()
    found = groups.join(by_source, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left").join(by_lang, F.col("lang").eqNullSafe(F.col("wider_lang")), "left")
    return found.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"), F.coalesce("own", "wider", general).alias("limits"))


def judged(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns), the text's counts, ``base_failed`` and ``kept``.

    A text stays if it passes the base rules and all its measures lie within the
    limits of its language and source. Null languages and sources form groups of
    their own; repeated rows are judged alike. Null and empty texts fail.
    """
    row = [F.struct(*keep).alias("row"), "lang", "source", text]
    texts = with_measures(counted(documents.select(*row), ["row", "lang", "source"], text).select("row.*", *(f"n_{c}" for c in ("words", "symbols", "lines", "dup_lines", "repeat_words")), "word_chars"))
    texts = stored(texts, "text_quality")
    # Stored, so that every text is held against the same limits.
    found = stored(adaptive_limits(texts), "quality_limits")
    within = [F.col(m).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high")) for m in MEASURES]
    kept = ~F.col("base_failed")
    for measure in within:
        kept = kept & measure
    same = F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source"))
    return texts.join(found, same, "left").withColumn("kept", kept).drop("for_lang", "for_source", "limits", "lang", "source", *MEASURES)


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, and whether the base rules and the adaptive limits let it pass."""
    return judged(documents, ["doc_id"]).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
