"""Connected components of a bipartite graph (entities linked through shared attributes).

Min-label propagation with pointer jumping, on DataFrames. Every entity starts labelled by its own
key. Each round:

1. every link (e.g. an e-mail address) takes the smallest label among its entities, and every
   entity the smallest label among its links (labels only decrease);
2. every entity then jumps to the label of its label (``label <- min(label, label[label])``), so
   chains of accounts collapse in a logarithmic rather than linear number of rounds.

The loop stops when a round changes nothing; every entity then carries the smallest key of its
component. Labels are always keys of the same component, so jumping never merges components.

Each step is a grouped ``min`` (combined map-side) or an equi-join, so a link shared by a huge
number of entities costs one partial row per map task; a label shared by a huge component is a hot
join key that adaptive execution splits. Labels are checkpointed to the session's checkpoint folder
every round, keeping lineage -- and recomputation after an executor loss -- to one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import settings


def connected_components(edges: DataFrame, node: str, link: str, label: str = "component") -> DataFrame:
    """``(node, label)`` for every node of ``edges``; ``label`` is the least node of its component.

    ``edges`` holds (node, link) pairs; nulls in either column are ignored. The loop runs to the
    fixed point; there is no round cap.
    """
    spark = edges.sparkSession
    settings.checkpoint_root(spark)
    pairs = edges.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull()).distinct()
    pairs = pairs.checkpoint()
    labels = pairs.groupBy(node).agg(F.min(node).alias(label)).checkpoint()
    while True:
        link_label = pairs.join(labels, node).groupBy(link).agg(F.min(label).alias("_link_label"))
        hooked = pairs.join(link_label, link).groupBy(node).agg(F.min("_link_label").alias(label))
        parent = hooked.select(F.col(node).alias("_parent"), F.col(label).alias("_grand"))
        jumped = (hooked.join(parent, hooked[label] == parent["_parent"], "left")
                  .select(node, F.least(F.col(label), F.coalesce("_grand", F.col(label))).alias(label))
                  .checkpoint())
        changed = (jumped.alias("n").join(labels.alias("o"), node)
                   .where(F.col(f"n.{label}") != F.col(f"o.{label}")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
