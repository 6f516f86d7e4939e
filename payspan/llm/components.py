"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payspan.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (columns ``a``, ``b``) the smallest node it is connected to, as ``class_id``.

    Every round takes the smallest label among a node's neighbours and then
    follows that label's own label, so the distance still to cover about halves
    each time.  Labels and links stay in tables; the loop only asks whether any
    label has changed.  An empty graph gives an empty result.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "components")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "components")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        hop = labels.select(F.col("a").alias("near"), F.col("label").alias("beyond"))
        new = (
            labels.join(near, "a")
            .join(hop, "near", "left")
            .select("a", F.least("label", "near", "beyond").alias("label"), F.col("label").alias("old"))
        )
        new = stored(new, "components")
        labels = new.select("a", "label")
        if new.where("label <> old").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("class_id"))
