"""Spelling variants of words, found by sorting their rotations.

A word marked with a terminator is written down in all its rotations. Two words that
differ in one character have rotations that are equal but for the last one, where
the differing character is skipped; of a word with one character more, the
shortened rotation equals a whole rotation of the other. So after sorting, all
words that differ at the same place stand next to each other. Such a run holds no
more words than the alphabet has characters, however large the vocabulary is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelab.llm.counts import term_counts
from vintagelab.llm.tables import stored

LEAST_LENGTH = 7
LEAST_USES = 2
MORE_FREQUENT = 10
END = "$"

_LONG_RUN = re.compile(rf"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")


def long_words(text: bytes | None) -> list[bytes]:
    """Runs of Latin letters with at least seven characters, A-Z lower-cased; a null text has none."""
    return [w.encode() for w in _LONG_RUN.findall(text.lower().decode())] if text else []


def rotations(word: Column) -> Column:
    """What every rotation starts with: ``start``, whether it ``skips`` a character, and whether that is the ``first`` of its kind in a row.

    Skipping any character of a run like ``ss`` leaves the same word, so only the
    first one counts as a way to get there.
    """

    def around(after: Column, before: Column) -> Column:
        return F.concat(F.substr(word, after + 1), F.lit(END), F.substr(word, F.lit(1), before))

    def skipping(i: Column) -> Column:
        new = (i == 1) | (F.substr(word, i, F.lit(1)) != F.substr(word, i - 1, F.lit(1)))
        return F.struct(around(i, i - 1).alias("start"), F.lit(True).alias("skips"), new.alias("first"))

    def whole(i: Column) -> Column:
        return F.struct(around(i, i).alias("start"), F.lit(False).alias("skips"), F.lit(False).alias("first"))

    length = F.length(word)
    return F.concat(F.transform(F.sequence(F.lit(1), length), skipping), F.transform(F.sequence(F.lit(0), length), whole))


def nearest_words(words: DataFrame) -> DataFrame:
    """Number of words within one edit (``n_near``), and the most frequent of them (``near``: its ``n`` and ``word``)."""
    rotated = words.select("word", "n", F.explode(rotations(F.col("word"))).alias("r")).select("word", "n", "r.*")
    run = Window.partitionBy("start")
    ordered = run.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct("n", "word")
    scanned = rotated.select(
        "word",
        "skips",
        "first",
        F.count("*").over(ordered).alias("members"),
        F.count_if("skips").over(ordered).alias("skipping"),
        F.count_if("first").over(ordered).alias("shortened"),
        F.first(this).over(ordered).alias("top"),
        F.nth_value(this, 2).over(ordered).alias("second"),
    ).filter("members > 1")
    whole_beside = F.when(F.col("first") & (F.col("members") > F.col("skipping")), 1).otherwise(0)
    n_near = F.when(F.col("skips"), F.col("skipping") - 1 + whole_beside).otherwise(F.col("shortened"))
    near = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    return scanned.select("word", n_near.alias("n_near"), near.alias("near")).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near.n")).alias("less"), F.col("near.word").alias("word"))).alias("near")
    )


def follow(forms: DataFrame) -> DataFrame:
    """The last word (``root``) that is reached from every ``word`` by following ``form``.

    A form is always the more frequent word, so there are no circles. Each round
    doubles the number of steps taken.
    """
    heads = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_roots")
    while not heads.filter("moved").isEmpty():
        further = heads.select(F.col("word").alias("root"), F.col("root").alias("further"))
        heads = stored(heads.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_roots")
    return heads.select("word", "root")


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the corpus with the usual form that it seems to misspell.

    Words have at least seven letters and occur twice. A word's ``form`` is the
    most frequent word within one inserted, deleted or replaced letter, if it is ten
    times as frequent (equal ones: the smallest); ``root`` is where following the
    forms ends. Returns ``word``, ``form``, ``root``, the word's occurrences ``n``,
    ``n_near`` and ``form_n``. Null texts have no words; repeated rows count as often
    as they occur.
    """
    words = stored(term_counts(documents, [], long_words, text).filter(F.col("n") >= LEAST_USES).select(F.col("term").alias("word"), "n"), "long_words")
    usual = -F.col("near.less") >= MORE_FREQUENT * F.col("n")
    found = words.join(nearest_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.less")).alias("form_n")
    )
    found = stored(found, "spelling_forms")
    return found.join(follow(found.filter("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
