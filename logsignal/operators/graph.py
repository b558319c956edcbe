"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every round each node takes the
smallest label among itself and its neighbours, then jumps to the label of its
label. Rounds are joins and aggregations over the edges, repeated until no
label changes; each round's labels are checkpointed to the shared folder, so
the plan stays short and a lost executor does not replay the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, comp)`` where comp is the smallest node id of the component.

    ``nodes`` has a long column ``id``; ``edges`` has ``src`` and ``dst``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.filter(F.col("src") != F.col("dst")).distinct())
    nearest = both.groupBy("src").agg(F.min("dst").alias("nmin")).withColumnRenamed("src", "id")
    labels = cut_lineage(nodes.select("id").distinct().join(nearest, "id", "left").select(
        "id", F.least("id", F.coalesce("nmin", "id")).alias("comp")))
    while True:
        nbr = both.join(labels.withColumnRenamed("id", "dst"), "dst").groupBy("src").agg(F.min("comp").alias("nmin"))
        step = labels.join(nbr.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.col("comp").alias("old"), F.least("comp", F.coalesce("nmin", "comp")).alias("comp"))
        parents = labels.select(F.col("id").alias("comp"), F.col("comp").alias("parent"))
        jumped = cut_lineage(step.join(parents, "comp", "left").select(
            "id", F.least("comp", F.coalesce("parent", "comp")).alias("comp"),
            (F.col("old") != F.least("comp", F.coalesce("parent", "comp"))).alias("changed")))
        labels = jumped.select("id", "comp")
        if jumped.filter("changed").isEmpty():
            return labels
