"""Connected components of a graph, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .shared import stored


def _ends(labels: DataFrame, path: str) -> DataFrame:
    """node and label, where each label of ``labels`` is followed to the node that is its own label.

    Each step doubles how far every node has come.  Each step is a stored table.
    """
    number = 0
    while True:
        labels = stored(labels, f"{path}-{number}")
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        if "moved" in labels.columns and labels.where("moved").isEmpty():
            return labels.select("node", "label")
        labels = labels.join(further, "label").select(
            "node", F.col("further").alias("label"), (F.col("further") < F.col("label")).alias("moved"))
        number += 1


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and label, the smallest node its links (columns a and b) lead to.

    Each round merges every node into its smallest neighbour and keeps only the
    links between merged nodes that are left.  Two rounds at least halve the
    nodes that still have links, so all rounds together read little more than
    the first.
    """
    folder = new_work_dir(links.sparkSession, "components")
    links = stored(links.select("a", "b").distinct(), f"{folder}/links")
    rounds: list[DataFrame] = []
    while not rounds or not links.isEmpty():
        at = f"{folder}/{len(rounds)}"
        both = links.union(links.select("b", "a"))
        labels = _ends(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("label")), f"{at}-labels")
        links = stored(links.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b")
                       .where("from != to").select(F.col("from").alias("a"), F.col("to").alias("b")).distinct(),
                       f"{at}-links")
        rounds.append(labels)
    labels = rounds.pop()
    while rounds:
        later = labels.toDF("label", "last")
        labels = rounds.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return stored(labels, f"{folder}/labels")
