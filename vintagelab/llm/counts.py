"""How often terms occur in a corpus, counted in the tasks before anything is shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

MOST_TERMS = 200_000


def term_counts(documents: DataFrame, groups: list[str], terms: Callable[[bytes | None], list[bytes]], text: str = "text") -> DataFrame:
    """Every term's occurrences (``n``) and the number of texts that hold it (``texts``), per ``group``.

    ``terms`` finds the terms (UTF-8) of one whole text. ``group`` is a struct of
    the columns ``groups``. A task hands its counts on whenever it holds about
    ``MOST_TERMS`` of them, so its memory does not grow with its input.
    """
    source = documents.select(F.struct(F.lit(True).alias("any"), *groups).alias("group"), F.col(text).cast("binary").alias("text"))
    schema = T.StructType([source.schema["group"], *T.StructType.fromDDL("term binary, n long, texts long")])
    fields = to_arrow_schema(schema)

    def table(seen: dict, held: dict) -> pa.RecordBatch:
        rows = [(group, term, n, held[group][term]) for group, counts in seen.items() for term, n in counts.items()]
        group, *rest = zip(*rows)
        names = fields.field("group").type
        group = pa.StructArray.from_arrays([pa.array(c, names.field(i).type) for i, c in enumerate(zip(*group))], fields=list(names))
        return pa.RecordBatch.from_arrays([group, *(pa.array(c, fields.field(i + 1).type) for i, c in enumerate(rest))], schema=fields)

    def run(batches):
        seen, held, size = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for group, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not (found := terms(words.as_py())):
                    continue
                key, once = tuple(group.values()), set(found)
                seen[key].update(found)
                held[key].update(once)
                size += len(once)
                if size > MOST_TERMS and (size := sum(map(len, seen.values()))) > MOST_TERMS // 2:
                    yield table(seen, held)
                    seen, held, size = defaultdict(Counter), defaultdict(Counter), 0
        if seen:
            yield table(seen, held)

    counts = source.mapInArrow(run, schema).groupBy("group", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    return counts.select("group", F.col("term").cast("string").alias("term"), "n", "texts")
