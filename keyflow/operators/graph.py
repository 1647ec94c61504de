"""Connected components of records linked through shared attribute values.

Records are linked when they share a value (an email, a phone number, a
name signature). Instead of pairing the records of a value, which grows as
the square of a popular value's size, each record is joined to its values
and labels flow through the values: every round a value takes the least
label of its records, every record the least label of its values, and then
jumps to its label's label. Each step is a grouped minimum, combined
map-side before the shuffle, so a value held by a third of all records
costs one partial row per task; the lookups of a value's or a label's
single row by many records are many-to-one joins whose skewed partitions
adaptive execution splits. Rounds end when no label changes; each
round's labels are checkpointed to the session's shared folder so the plan
does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has a ``node`` column (distinct, non-NULL); ``links`` has
    ``node`` and ``value`` (a node may have many values; NULL values never
    link). Returns ``node`` and ``component`` (the least ``node`` reachable
    through shared values, ``node`` itself when unlinked).
    """
    edges = links.filter(F.col("value").isNotNull()).select("node", "value").distinct()
    edges = edges.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    # Labels only decrease, so the rounds end.
    while True:
        per_value = (edges.join(labels, "node").groupBy("value")
                     .agg(F.min("label").alias("vlabel")))
        per_node = (edges.join(per_value, "value").groupBy("node")
                    .agg(F.min("vlabel").alias("nlabel")))
        stepped = labels.join(per_node, "node", "left").select(
            "node", F.least("label", F.coalesce("nlabel", "label")).alias("label"))
        # Jump to the label's own label: shortens long chains each round.
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("plabel"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("plabel", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def with_component_size(labelled: DataFrame, component: str = "component") -> DataFrame:
    """Add ``<component>_size``: the number of nodes sharing the component."""
    sizes = labelled.groupBy(F.col(component).alias("_c")).agg(
        F.count(F.lit(1)).alias(f"{component}_size"))
    return labelled.join(sizes, labelled[component] == sizes["_c"]).drop("_c")


__all__ = ["components", "with_component_size"]
