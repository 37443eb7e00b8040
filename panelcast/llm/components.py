"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from panelcast.llm.corpus import lookup
from panelcast.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, label each ``node`` with its ``component``, the smallest reachable node id.

    The smallest node of a component has no output row. In each iteration a node takes its smallest neighbour as its
    parent, rewires its other smaller neighbours to that parent, and then points to its grandparent (pointer jumping).
    This halves path lengths until every component is a star. A node's adjacency list is never collected in one place.
    """
    edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = checkpoint(edges.filter("node > other"))
    while True:
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        rewired = lookup(edges, parents, "node").filter("other > parent")
        rewired = rewired.selectExpr(
            "other AS node", "parent AS other", "true AS changed"
        ).distinct()
        shortcuts = lookup(
            parents, parents.toDF("parent", "grandparent"), "parent", "left"
        )
        shortcuts = shortcuts.selectExpr(
            "node",
            "coalesce(grandparent, parent) AS other",
            "grandparent IS NOT NULL AS changed",
        )
        edges = checkpoint(shortcuts.unionByName(rewired))
        if not edges.filter("changed").count():
            return edges.selectExpr("node", "other AS component")
