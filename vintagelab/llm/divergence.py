"""How the sources of a language differ in their choice of words.

Every source of a language has a smoothed share of each term. The divergence of
one source from another adds up how far its shares lie from the other's. With
many sources and terms neither fits into one task, so the work is cut into a
cube: a task owns one cell of (block of sources, block of sources, block of terms).
It receives the two slices of the table of shares that meet there, and adds up
its part of the divergence for every pair of sources. The parts are then summed
along the axis of terms. All arithmetic is on integers, so neither the size of the
blocks nor the order of the sums changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelab.llm.counts import term_counts
from vintagelab.llm.tables import stored

LEAST_TEXTS = 3
UNIT = 1_000_000_000
MOST_LISTED = 200
SOURCES_IN_BLOCK = 64
TERMS_IN_BLOCK = 8192

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_runs(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased) and any non-ASCII characters; a null text has none."""
    return text.translate(_LETTERS).split() if text else []


def share(count: Column, total: Column) -> Column:
    """A term's smoothed share in units of a billionth, rounded down, plus one."""
    scaled = (F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")).cast("decimal(38,0)")
    return F.call_function("div", scaled, F.greatest(total, F.lit(1)).cast("decimal(20,0)")) + 1


def compare_slices(cell: pa.Table, within: bool) -> pa.Table:
    """One cell's part of the divergence between its two blocks of sources, in both directions, or ``within`` a single one.

    Rows without a term carry a source's share of terms that it lacks (``share``)
    and the number of terms in the block (``terms``).
    """
    source = cell.column("source").combine_chunks().dictionary_encode()
    term = cell.column("term").combine_chunks().dictionary_encode()
    names, row = source.dictionary, source.indices.to_numpy()
    at, shares = term.indices.to_numpy(zero_copy_only=False), cell.column("share").to_numpy()
    general = np.isnan(at) if at.dtype.kind == "f" else np.zeros(len(at), bool)
    lacking, side = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    lacking[row[general]], side[row[general]] = shares[general], cell.column("side").to_numpy()[general]
    unseen = cell.column("terms").to_numpy()[general][0] - len(term.dictionary)

    grid = np.repeat(lacking[:, None], len(term.dictionary), axis=1)
    grid[row[~general], at[~general].astype(np.int64)] = shares[~general]
    one, other, value = [], [], []
    for k in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != k if within else side != side[k])
        apart, apart_unseen = grid[k] - grid[others], lacking[k] - lacking[others]
        sums = (apart * apart // grid[others]).sum(1) + unseen * (apart_unseen * apart_unseen // lacking[others])
        one.append(np.full(len(others), k))
        other.append(others)
        value.append(sums)
    return pa.table({"source": names.take(pa.array(np.concatenate(one))), "item": names.take(pa.array(np.concatenate(other))), "value": np.concatenate(value)})


def blocks(count: Column, size: int) -> Column:
    return F.greatest(F.ceil(count / size), F.lit(1)).cast("int")


def source_divergence(documents: DataFrame, text: str = "text") -> DataFrame:
    """What sets the sources of each language apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks a source's divergence from every other source (``item``) of
    its language. Part ``term`` lists up to 200 terms that it uses more than the
    language as a whole does. Only terms in at least three of the language's
    texts count. Null columns count as empty text, and repeated rows count as
    often as they occur. A source without terms is compared like any other.
    """
    named = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), F.col(text).alias("text"))
    counts = stored(term_counts(named, ["lang", "source"], letter_runs).select("group.lang", "group.source", "term", "n", "texts"), "terms_by_source")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("texts").alias("texts")).filter(F.col("texts") >= LEAST_TEXTS).select("lang", "term", "n_lang")
    kept = stored(counts.drop("texts").join(terms, ["lang", "term"]), "kept_terms_by_source")

    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = named.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0, "total")
    vocabulary = stored(kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms")), "vocabularies")
    langs = sources.groupBy("lang").agg(F.sum("total").alias("total_lang"), F.count("*").alias("sources"))
    langs = langs.join(vocabulary, "lang", "left").fillna(0, "terms").withColumns({"term_blocks": blocks(F.col("terms"), TERMS_IN_BLOCK), "source_blocks": blocks(F.col("sources"), SOURCES_IN_BLOCK)})
    sources = stored(sources.join(langs, "lang").withColumn("side", F.pmod(F.xxhash64("source"), "source_blocks").cast("int")), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total") + F.col("terms")))
    return listed_terms(shares).unionByName(ranked_pairs(shares, sources))


def listed_terms(shares: DataFrame) -> DataFrame:
    """The terms that set a source apart from its language most."""
    general = shares.withColumn("general", share(F.col("n_lang"), F.col("total_lang") + F.col("terms"))).filter("share > general")
    value = F.expr("(share - general) * (share - general) div general")
    return ranked(general.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))).filter(F.col("rank") <= MOST_LISTED)


def ranked_pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence of every source from every other one of its language."""
    block = F.pmod(F.xxhash64("term"), "term_blocks").cast("int")
    sizes = shares.select("lang", "term", block.alias("block")).distinct().groupBy("lang", "block").agg(F.count("*").alias("terms"))
    several = sources.filter("sources > 1")
    lacked = several.withColumn("share", share(F.lit(0), F.col("total") + F.col("terms"))).drop("terms")
    lacked = lacked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))).join(sizes, ["lang", "block"], "left").fillna(0, "terms")
    columns = ["lang", "block", "source", "side", "source_blocks", "share"]
    held = shares.filter("sources > 1").withColumn("block", block).select(*columns, "term", F.lit(0).cast("long").alias("terms"))
    slices = held.union(lacked.select(*columns, F.lit(None).cast("string"), "terms")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    cells = slices.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("source_blocks", "other")

    def compare(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        lang, low, high, _ = (k.as_py() for k in key)
        parts = compare_slices(cell, low == high)
        return parts.add_column(0, "lang", pa.array([lang] * len(parts), pa.string()))

    parts = cells.groupBy("lang", "low", "high", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return ranked(parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def ranked(items: DataFrame) -> DataFrame:
    return items.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
