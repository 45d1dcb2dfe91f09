"""Leader selection for near-duplicate clusters, based on links between groups of exact duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from helixrisk.operators.components import connected_components
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader`` to each (``node``, ``first``) row: the minimum ``first`` in the node's connected component."""
    members = staged(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    component_leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = skew_safe_join(members, component_leaders, ["component"]).select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
