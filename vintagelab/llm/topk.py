"""Exact top-k inner-product search by columnar branch and bound.

Vectors are held dimension by dimension. For a block of queries, partial scores
grow one block of dimensions at a time; what the rest of a vector can still add
is at most the product of the remaining lengths of query and vector
(Cauchy-Schwarz). Once no query can get a vector into its best k any more, the
vector is dropped and the surviving columns are compacted.

Queries are a stated set. They reach the tasks in blocks of bounded size, every
task returns its best k per query, and those are merged by query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 4096
QUERIES_PER_BOUND = 64
DIMENSIONS_AT_ONCE = 16
SCALE = 1024


def columns_of(vectors: list[list[int]], width: int | None = None) -> np.ndarray:
    """Vectors as columns of one matrix; shorter ones end in zeros.

    Doubles hold every intermediate sum exactly below 2^53; larger components
    switch the matrix to Python integers.
    """
    width = max([1, *map(len, vectors)]) if width is None else width
    largest = max((abs(x) for v in vectors for x in (min(v, default=0), max(v, default=0))), default=0)
    out = np.zeros((width, len(vectors)), np.float64 if largest < 2**20 else object)
    for i, v in enumerate(vectors):
        out[: min(len(v), width), i] = v[:width]
    return out


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int):
    """For each query the k best (vector id, score) among the columns of ``vectors``, its own id left out."""
    width = max(len(queries), len(vectors))
    queries, vectors = (np.concatenate((m, np.zeros((width - len(m), m.shape[1]), m.dtype))) if len(m) < width else m for m in (queries, vectors))
    exact = queries.dtype == object or vectors.dtype == object
    alive = np.arange(vectors.shape[1])
    scores = np.zeros((queries.shape[1], len(alive)), object if exact else np.float64)
    own = query_ids[:, None] == vector_ids[None, :]
    for start in range(0, width, DIMENSIONS_AT_ONCE):
        block = slice(start, start + DIMENSIONS_AT_ONCE)
        scores = scores + queries[block].T @ vectors[block][:, alive]
        rest = slice(start + DIMENSIONS_AT_ONCE, None)
        if exact or start + DIMENSIONS_AT_ONCE >= width or len(alive) <= k + 1:
            continue
        reach = np.sqrt((queries[rest] ** 2).sum(0))[:, None] * np.sqrt((vectors[rest][:, alive] ** 2).sum(0)) * (1 + 1e-9) + 1e-6
        # A query's k-th best lower bound, its own vector aside, is what others must still be able to reach.
        least = np.where(own[:, alive], -np.inf, scores - reach)
        needed = np.partition(least, -k, axis=1)[:, -k]
        useful = ((scores + reach >= needed[:, None]) & ~own[:, alive]).any(0)
        alive, scores = alive[useful], scores[:, useful]
    ids = vector_ids[alive]
    for i in range(len(query_ids)):
        others = np.flatnonzero(ids != query_ids[i])
        row = scores[i, others]
        if len(others) > k and not exact:
            near = row >= np.partition(row, -k)[-k]
            others, row = others[near], row[near]
        best = sorted(zip((-int(s) for s in row), ids[others].tolist()))[:k]
        yield int(query_ids[i]), [(v, -s) for s, v in best]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids with integer components; rows that are null or hold null or non-finite components are left out."""
    x = F.col(vector_column)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    return vectors.filter(x.isNotNull() & F.col(id_column).isNotNull() & ~bad).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("x"),
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of every query (``id``, ``x``) with the other vectors.

    Ties go to the smaller id. A vector shorter than the query counts as ending
    in zeros. Rows repeated under one id give one result each. No queries, or
    no other vectors, give no rows.
    """
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    parts = []
    for b in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).dropDuplicates(["id"]).collect()
        held = vectors.sparkSession.sparkContext.broadcast((np.array([r.id for r in rows], np.int64), columns_of([r.x for r in rows])))

        def run(batches, held=held):
            query_ids, matrix = held.value
            best: dict[int, list[tuple[int, int]]] = {}
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                columns = columns_of(batch.column(1).to_pylist())
                for s in range(0, len(query_ids), QUERIES_PER_BOUND):
                    some = slice(s, s + QUERIES_PER_BOUND)
                    for q, found in best_of(matrix[:, some], query_ids[some], columns, ids, k):
                        best[q] = sorted(best.get(q, []) + found, key=lambda f: (-f[1], f[0]))[:k]
            flat = [(q, v, s) for q, found in best.items() for v, s in found]
            if flat:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*flat)], ["query_id", "vec_id", "score"])

        parts.append(vectors.mapInArrow(run, "query_id long, vec_id long, score long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(embeddings: DataFrame) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = usable(embeddings, "vec_id", "embedding")
    return top_k(vectors.filter(F.col("id") % 100 == 0), vectors)
