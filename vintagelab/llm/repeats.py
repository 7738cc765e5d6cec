"""Removal of passages that repeat across documents, by level-wise doubling.

Short windows of half the wanted length are looked up first; only where they
repeat are windows of twice that length built and looked up in turn. The short
level needs no look at every position: each document shows the smallest hash of
every few neighbouring windows, and two documents that share a passage of the
wanted length show the same ones within it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.tables import stored
from vintagelab.llm.text import among, per_text, space_words, window_hashes, word_hashes

WINDOW = 13
HALF = (WINDOW + 1) // 2


def smallest_around(hashes: np.ndarray) -> np.ndarray:
    """For every full window, the smallest hash of the short windows inside it."""
    short = window_hashes(hashes, HALF)
    span = WINDOW - HALF + 1
    if len(short) < span:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(short, span).min(axis=1)


def show(text: bytes | None):
    return (np.unique(smallest_around(word_hashes(space_words(text, lower=False)))).view(np.int64),)


def extend(text: bytes | None, repeated: list[int]):
    """Start and hash of the full windows whose smallest short window repeats."""
    hashes = word_hashes(space_words(text, lower=False))
    starts = np.flatnonzero(among(smallest_around(hashes), np.sort(np.array(repeated, np.int64).view(np.uint64))))
    return starts, window_hashes(hashes, WINDOW)[starts].view(np.int64)


def repeated_from(windows: DataFrame, name: str) -> DataFrame:
    """Windows (``doc_id``, ``window``) that occur in several documents, with the smallest id."""
    seen = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return stored(seen.filter("first < last").select("window", "first"), name)


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Words left after removing passages that a document with a smaller id has too.

    A word goes if one of the windows of 13 words around it also stands in a
    document with a smaller id. Returns ``doc_id``, ``n_words``, ``n_removed``
    and ``kept`` (the kept words joined by blanks, UTF-8). Null and short texts
    lose nothing; rows without an id neither lose words nor cause others to.
    Rows repeated under one id count as one document and are judged alike.
    """
    texts = documents.select("doc_id", F.col(text).cast("binary").alias("text"))
    # Read twice rather than stored: the windows would take half as much room as the texts.
    shown = per_text(texts.filter("doc_id IS NOT NULL"), ["doc_id"], lambda: show, "windows array<long>")
    short = shown.select("row.doc_id", F.explode("result.windows").alias("window"))
    repeated = short.join(repeated_from(short, "repeated_short_windows"), "window").groupBy("doc_id").agg(F.collect_set("window").alias("repeated"))

    candidates = per_text(texts.join(repeated, "doc_id"), ["doc_id"], lambda: extend, "starts array<int>, hashes array<long>", also=("repeated",))
    candidates = stored(candidates.select("row.doc_id", F.arrays_zip("result.starts", "result.hashes").alias("windows")), "candidate_windows")
    full = candidates.select("doc_id", F.explode("windows").alias("w")).select("doc_id", F.col("w.starts").alias("start"), F.col("w.hashes").alias("window"))
    taken = full.join(repeated_from(full, "repeated_windows"), "window").filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("start").alias("taken"))
    left = per_text(texts.join(stored(taken, "taken_windows"), "doc_id", "left"), ["doc_id"], lambda: cut, "n_words long, n_removed long, kept binary", also=("taken",))
    return left.select("row.doc_id", "result.*")


def repeats_report(documents: DataFrame) -> DataFrame:
    """One row per document: its words, how many went, and a hash of the text that is left."""
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def cut(text: bytes | None, starts: list[int] | None):
    """Word count, number of words inside the windows, and the other words joined by blanks."""
    words = space_words(text, lower=False)
    gone = np.zeros(len(words), bool)
    if starts:
        gone[np.unique(np.array(starts)[:, None] + np.arange(WINDOW))] = True
    return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
