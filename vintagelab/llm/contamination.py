"""Benchmark decontamination by winnowing.

A text's fingerprint keeps the smallest hash of every ``WINDOW - GRAM + 1``
consecutive word 5-grams. Two texts that share 13 consecutive words share all
hashes of that stretch, hence also its smallest one: every shared stretch of 13
words meets in a fingerprint. Hits are then extended: each 13-word window around
a hit is looked up among the benchmark's windows, so only real overlaps count.
Items of fewer than 13 words are one window of their own length.

The benchmark is read in blocks of bounded size that are broadcast one after
another; documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.text import among, per_text, plain_words, smallest_of_windows, window_hashes, word_hashes

WINDOW = 13
GRAM = 5
BLOCK_BYTES = 8_000_000


class ItemWindows:
    """Windows of one length with the items that hold them, ordered by hash."""

    def __init__(self, pairs: list[tuple[np.ndarray, int]]):
        hashes = np.concatenate([h for h, _ in pairs])
        items = np.concatenate([np.full(len(h), i) for h, i in pairs])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]

    def items_of(self, found: np.ndarray) -> set[int]:
        found = np.unique(found)
        left, right = np.searchsorted(self.hashes, found), np.searchsorted(self.hashes, found, "right")
        return {int(i) for a, b in zip(left, right) for i in self.items[a:b]}


class Block:
    """Fingerprints and windows of some benchmark items."""

    def __init__(self, rows: list[tuple[str | None, bytes | None]]):
        self.ids = [item for item, _ in rows]
        prints, windows = [np.zeros(0, np.uint64)], defaultdict(list)
        for k, (_, text) in enumerate(rows):
            hashes = word_hashes(plain_words(text))
            length = min(len(hashes), WINDOW)
            if length:
                windows[length].append((np.unique(window_hashes(hashes, length)), k))
            if length == WINDOW:
                grams = window_hashes(hashes, GRAM)
                prints.append(grams[smallest_of_windows(grams, WINDOW - GRAM + 1)])
        self.prints = np.unique(np.concatenate(prints))
        self.windows = {length: ItemWindows(pairs) for length, pairs in windows.items()}

    def match(self, text: bytes | None) -> tuple[int, list[int], list[str]]:
        """Word count, positions of words inside a shared window, and the items with such windows."""
        hashes = word_hashes(plain_words(text))
        covered, items = np.zeros(len(hashes), bool), set()
        for length, known in self.windows.items():
            if length > len(hashes):
                continue
            if length == WINDOW:
                grams = window_hashes(hashes, GRAM)
                picked = smallest_of_windows(grams, WINDOW - GRAM + 1)
                picked = picked[among(grams[picked], self.prints)]
                if not len(picked):
                    continue
                starts = np.unique(picked[:, None] - np.arange(WINDOW - GRAM + 1))
                starts = starts[(starts >= 0) & (starts <= len(hashes) - WINDOW)]
            else:
                starts = np.arange(len(hashes) - length + 1)
            at = window_hashes(hashes, length)[starts]
            shared = among(at, known.hashes)
            if shared.any():
                items |= known.items_of(at[shared])
                covered[np.unique(starts[shared][:, None] + np.arange(length))] = True
        return len(hashes), np.flatnonzero(covered).tolist(), [self.ids[i] for i in items if self.ids[i] is not None]


def find_contamination(documents: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Words of every whole text that stand inside a window of a benchmark item.

    Returns ``row`` (the kept columns), ``n_words``, ``covered`` (word
    positions) and ``items`` (ids as strings). Null or empty texts and items
    have no words and match nothing. An item without an id covers words but is
    not listed; items repeated under one id are listed once. Repeated documents
    are judged one by one.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    state = documents.select(
        F.struct(*keep).alias("row"),
        F.col(text).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("covered"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        block = documents.sparkSession.sparkContext.broadcast(Block([(r.item, r.text and bytes(r.text)) for r in rows]))
        last = k == blocks - 1
        found = per_text(state, ["row", "covered", "items", *([] if last else ["text"])], lambda block=block: block.value.match, "n_words long, covered array<int>, items array<string>")
        state = found.select(
            "row.row",
            *([] if last else ["row.text"]),
            "result.n_words",
            F.array_union("row.covered", "result.covered").alias("covered"),
            F.array_union("row.items", "result.items").alias("items"),
        )
    return state


def is_contaminated(n_hit, n_words):
    """At least one word in twenty, and at least one, stands in a benchmark window."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many words the benchmark covers, by which items, and the verdict."""
    hits = F.size("covered").cast("long")
    return find_contamination(documents, benchmark, ["doc_id"]).select(
        "row.doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(hits, F.col("n_words")).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that the benchmark does not contaminate, with all their columns."""
    found = find_contamination(documents, benchmark, documents.columns)
    return found.filter(~is_contaminated(F.size("covered"), F.col("n_words"))).select("row.*")
