"""Language-model scores from a log-frequency Bloom filter.

The corpus is counted once: words and word pairs, by 64-bit hash. A word's exact
count gives the base score. The model's score also uses pairs. Their counts live
in a Bloom filter that stores only their logarithm: a count of level q is entered
under q keys, and is read back by probing level after level until one is missing.
The filter grows with the counts and holds all of them. It is sent to the tasks in
blocks of bounded size, of which a task reads one at a time.

Rare words are too many to send to every task. Each document's rare words are
joined with the counts instead.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.tables import stored
from vintagelab.llm.text import MIX, per_text, space_words, word_hashes

FREQUENT_WORDS = 200_000
SLICE_BYTES = 1 << 19
BLOCK_SLICES = 64
BITS_PER_ENTRY = 8
PROBES = 3
PAIR_WEIGHT = 0.6
TEXTS_AT_ONCE = 2000
SCORED_AT_ONCE = 4000  # the more texts, the less often the filter is read
END = b"\n"  # no word holds white space, so this can't be one
ONE = np.uint64(1)


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of the lower-cased words and of the text's end; the lowest bit is 0."""
    return word_hashes([*space_words(text), END]) & ~ONE


def pairs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring tokens; the lowest bit is 1."""
    mixed = (hashes[:-1] * MIX + hashes[1:]) * MIX
    return (mixed ^ (mixed >> np.uint64(31))) | ONE


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each word and each pair (``key``) occurs in the column ``text``."""

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                words = [tokens(t.as_py()) for t in whole.slice(start, TEXTS_AT_ONCE).column(0)]
                keys, counts = np.unique(np.concatenate(words + [pairs(w) for w in words]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return texts.select(F.col("text").cast("binary")).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def level(count):
    """Quantised count: 1 for one occurrence, one more for each doubling."""
    return F.floor(F.log2(count)).cast("int") + 1


def bits_of(keys: np.ndarray, at_level: int) -> np.ndarray:
    """Places of some keys at one level, each in the slice of its key."""
    seed = (keys ^ np.uint64(at_level * 0x51ED270B)) * MIX
    seed ^= seed >> np.uint64(32)
    step = (seed * MIX) | ONE
    return np.stack([((seed + np.uint64(k) * step) >> np.uint64(20)) % np.uint64(SLICE_BYTES * 8) for k in range(PROBES)])


def fill_slice(entries: pa.Table) -> pa.Table:
    keys = entries.column("key").to_numpy().view(np.uint64)
    levels = entries.column("level").to_numpy()
    bits = np.zeros(SLICE_BYTES * 8, bool)
    for q in range(1, int(levels.max()) + 1):
        bits[bits_of(keys[levels >= q], q).astype(np.int64)] = True
    return pa.table({"slice": entries.column("slice")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


class Filter(NamedTuple):
    """The number of slices, and the broadcast blocks that hold them in turn."""

    slices: int
    blocks: list[Broadcast]


def build_filter(counts: DataFrame) -> Filter:
    """The filter over all counts, with as many slices as their entries need."""
    entries = counts.select("key", level(F.col("n")).alias("level"))
    slices = max(1, math.ceil((entries.agg(F.sum("level")).first()[0] or 0) * BITS_PER_ENTRY / (SLICE_BYTES * 8)))
    # The slice of a key follows from its upper half, read as an unsigned number.
    part = F.pmod(F.shiftrightunsigned("key", 32), F.lit(slices)).cast("int")
    filled = stored(entries.withColumn("slice", part).groupBy("slice").applyInArrow(fill_slice, "slice int, bits binary"), "filter_slices")
    blocks = []
    for start in range(0, slices, BLOCK_SLICES):
        block = np.zeros((min(BLOCK_SLICES, slices - start), SLICE_BYTES), np.uint8)
        for row in filled.filter(F.col("slice").between(start, start + len(block) - 1)).collect():  # as large as the block
            block[row.slice - start] = np.frombuffer(row.bits, np.uint8)
        blocks.append(counts.sparkSession.sparkContext.broadcast(block.ravel()))
    return Filter(slices, blocks)


def levels_in(block: np.ndarray, slices: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The last level found of every key, whose slices are numbered within the block."""
    found, left, q = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
    while len(left):
        places = slices[left] * np.uint64(SLICE_BYTES * 8) + bits_of(keys[left], q)
        for k in range(PROBES):
            there = (block[places[k] >> np.uint64(3)] >> (places[k] & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left, places = left[there], places[:, there]
        found[left] = q
        q += 1
    return found


def estimate(held: Filter, keys: np.ndarray) -> np.ndarray:
    """Approximate counts: the middle of the last level found, 0 if even the first is missing."""
    distinct, where = np.unique(keys, return_inverse=True)
    slices, found = (distinct >> np.uint64(32)) % np.uint64(held.slices), np.zeros(len(distinct), np.int64)
    for k, block in enumerate(held.blocks):
        here = np.flatnonzero(slices // np.uint64(BLOCK_SLICES) == k)
        # Unlike ``value``, this doesn't keep the block in memory.
        found[here] = levels_in(block.load_from_path(block._path), slices[here] % np.uint64(BLOCK_SLICES), distinct[here])
    return np.where(found > 0, 1.5 * 2.0 ** (found - 1) - 0.5 * (found == 1), 0.0)[where]


def scorer(held: Filter, common: np.ndarray, common_counts: np.ndarray, total: int, distinct: int):
    """A function from texts to their scores and to their words that aren't among the common ones."""
    room = total + 0.5 * (distinct + 1)
    common_scores = np.log10((common_counts + 0.5) / room)

    def score(texts: list[bytes | None]):
        by_text = [tokens(t) for t in texts]
        words, sizes = np.concatenate(by_text), np.array([len(w) for w in by_text])
        first = np.cumsum(sizes) - sizes
        known, base = np.zeros(len(words), bool), np.zeros(len(words))
        if len(common):
            at = np.minimum(np.searchsorted(common, words), len(common) - 1)
            known = common[at] == words
            base[known] = common_scores[at[known]]
        single, both = np.split(estimate(held, np.concatenate((words, pairs(words)))), [len(words)])
        alone = (single + 0.5) / room
        after = np.concatenate(([0.0], both / np.maximum(single[:-1], 1)))
        chance = (1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * np.minimum(after, 1)
        chance[first] = alone[first]
        n_common = np.add.reduceat(known.astype(np.int64), first)
        rare = np.split(words[~known].view(np.int64), np.cumsum(sizes - n_common)[:-1])
        return sizes, n_common, np.add.reduceat(base, first), np.add.reduceat(np.log10(chance), first), rare

    return score


def score_texts(documents: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """log10 probabilities of every whole text under counts of the training texts.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (from exact word counts) and ``score`` (the
    model's). Null and empty texts consist of their end only. Rows repeated in id
    and text give one row. Without training texts every word is unknown.
    """
    counts = stored(count_tokens(training.select(F.col(text).alias("text"))), "token_counts")
    words = stored(counts.filter(F.col("key").bitwiseAND(1) == 0), "word_counts")  # far fewer than pairs
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toPandas()
    keys = common["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    held = build_filter(counts)
    shared = documents.sparkSession.sparkContext.broadcast((keys[order], common["n"].to_numpy(np.int64)[order], total, distinct))

    texts = documents.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    fields = "n_tokens long, n_common long, common_score double, score double, rare array<long>"
    found = stored(per_text(texts, ["doc_id", "text_key"], lambda: scorer(held, *shared.value), fields, together=True, at_once=SCORED_AT_ONCE).select("row.*", "result.*"), "scored_texts")
    room = F.lit(float(total + 0.5 * (distinct + 1)))
    rare = found.select("doc_id", "text_key", F.explode("rare").alias("key")).join(words, "key", "left")
    n = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("doc_id", "text_key").agg(F.sum((n > 0).cast("long")).alias("n_rare"), F.sum(F.log10((n + 0.5) / room)).alias("rare_score"), F.count("*").alias("n_joined"))
    heads = found.select("doc_id", "text_key", "n_tokens", "n_common", "common_score", "score", F.size("rare").alias("size")).dropDuplicates(["doc_id", "text_key"])
    same = (heads.doc_id.eqNullSafe(rare.doc_id)) & (heads.text_key == rare.text_key)
    # Repeated rows are counted as often in the join.
    copies = F.greatest(F.col("n_joined") / F.col("size"), F.lit(1.0))
    return heads.join(rare, same, "left").select(
        heads.doc_id,
        "n_tokens",
        (F.col("n_common") + F.coalesce(F.col("n_rare") / copies, F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce(F.col("rare_score") / copies, F.lit(0.0))).alias("base_score"),
        "score",
    )


def perplexity_report(documents: DataFrame) -> DataFrame:
    """One row per document: its scores, learned from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(documents, documents.filter(F.coalesce(~held_out, F.lit(True)))).withColumn("held_out", held_out)
