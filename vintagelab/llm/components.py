"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``label``) reachable from every ``node`` of the links (``a``, ``b``).

    Every round finds the smallest label among a node's neighbours, passes it to
    the node and to the node that gave it its label, and then takes the label of
    the label. So whole groups join at once, and the number of rounds grows with
    the logarithm of a group's size. It ends when nothing changes. Only nodes with
    a link are returned.
    """
    both = links.filter("a <> b").select("a", "b")
    both = stored(both.union(both.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label"), F.lit(True).alias("changed")), "labels")
    while labels.filter("changed").limit(1).count():
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        told = labels.join(near, "node").filter("near < label").select(F.explode(F.array("node", "label")).alias("node"), "near")
        moved = labels.join(told.groupBy("node").agg(F.min("near").alias("near")), "node", "left").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        lowest = F.least("label", "further")
        labels = stored(moved.join(further, "label").select("node", lowest.alias("label"), (lowest < F.col("old")).alias("changed")), "labels")
    return labels.select("node", "label")
