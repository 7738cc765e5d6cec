"""Whole texts inside Spark tasks: words, their hashes, and a per-text mapper.

Texts travel as UTF-8 bytes. Word rules that name only ASCII characters can be
applied to bytes directly, because every byte of a longer character is above
0x7F. Hashes are 64 bits, the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ROWS_AT_ONCE = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)

_ALNUM = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


# Empties caches that workers keep from task to task.
forget: list[Callable[[], None]] = []


def forget_all() -> None:
    """Free what other operators left in this worker."""
    for clear in forget:
        clear()


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters; a null text has none."""
    return text.translate(_ALNUM).split() if text else []


def space_words(text: bytes | None, lower: bool = True) -> list[bytes]:
    """Runs between ASCII white space, A-Z lower-cased on request; a null text has none."""
    return (text.lower() if lower else text).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False) if words else np.zeros(0, np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, by its start; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    rolled = hashes[:n].copy()
    for k in range(1, length):
        rolled *= MIX
        rolled += hashes[k : k + n]
    rolled ^= rolled >> np.uint64(31)
    rolled *= MIX
    rolled ^= rolled >> np.uint64(29)
    return rolled


def smallest_of_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash of every ``width`` neighbours, ascending (all of them, if there are fewer)."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    width = min(width, len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    best, at = windows[:, 0].copy(), np.zeros(len(windows), np.int64)
    for k in range(1, width):
        less = windows[:, k] < best
        best[less] = windows[less, k]
        at[less] = k
    at += np.arange(len(windows))
    chosen = np.zeros(len(hashes), bool)
    chosen[at] = True
    return np.flatnonzero(chosen)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ascending array."""
    if not len(ordered) or not len(values):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def per_text(documents: DataFrame, keep: list[str | Column], make: Callable[[], Callable], fields: str, text: str = "text", also: tuple[str, ...] = (), together: bool = False, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Apply a function to every whole text.

    ``make`` runs once per task and returns the function from a text (UTF-8
    bytes or None), followed by the values of the columns ``also``, to a tuple
    with the values of ``fields`` (DDL). With ``together`` it takes and returns
    lists instead, for up to ``at_once`` texts. The result
    has two struct columns, so no names can clash: ``row`` with the kept
    columns and ``result`` with the new ones.
    """
    source = documents.select(F.struct(*keep).alias("row"), F.col(text).cast("binary").alias("text"), *(F.col(c).alias(f"also_{k}") for k, c in enumerate(also)))
    result = T.StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in result]

    def run(batches):
        forget_all()
        judge = make()
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                values = [c.to_pylist() for c in batch.columns[1:]]
                made = judge(*values) if together else zip(*[judge(*v) for v in zip(*values)])
                made = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(made, types)], result.names)
                yield pa.RecordBatch.from_arrays([batch.column(0), made], ["row", "result"])
        # Workers wait for further tasks while the JVM works on; their free memory is better returned.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, T.StructType([source.schema["row"], T.StructField("result", result)]))
