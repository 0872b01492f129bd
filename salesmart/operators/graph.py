"""Connected components of an edge list, and product groups: codes joined by shared descriptions.

Each step hooks every node onto its smallest neighbour, follows those pointers
to their roots by pointer jumping, and contracts the edges to the roots.  Every
component loses at least half of its remaining nodes per step, and jumping
halves the distance to the root, so a long chain takes a few logarithmic
steps.  There is no limit on them.  Each step is an aggregation and joins on
the edge list: a node with many edges costs its edges, never all their pairs.
Intermediate tables lie in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved


def _roots(parents: DataFrame) -> DataFrame:
    """Replace each node's ``root`` by its root's root until none changes."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = saved(
            parents.join(above, "root").select(
                "node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")
            ),
            "roots",
        )
        parents = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for each node with an edge to another.

    ``edges`` has two columns of one type.  Edges may repeat and point either way; those with a null end and those
    from a node to itself are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = saved(edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "edges")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        near = edges.union(edges.select("b", "a")).toDF("node", "near")
        hooked = near.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("root"))
        roots = _roots(saved(hooked, "hooks"))
        if first:
            labels = roots.toDF("node", "component")
        else:
            moved = roots.toDF("component", "root")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("root", "component").alias("component")
            )
        first = False
        contracted = edges.join(roots.toDF("a", "ra"), "a").join(roots.toDF("b", "rb"), "b").where("ra != rb")
        edges = saved(contracted.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "edges")
    return labels


def code_description_edges(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (stock_code, description) pairs from the catalog and the raw lines, both non-null."""
    pairs = catalog.select("stock_code", "description").unionByName(lines.select("stock_code", "description"))
    return pairs.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull()).distinct()


def product_groups(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per stock code: group_code (smallest code of its group) and group_size."""
    pairs = saved(code_description_edges(lines, catalog), "code-descriptions")
    # Codes that share a description are linked to its smallest code, not to one another.
    smallest = pairs.groupBy("description").agg(F.min("stock_code").alias("smallest"))
    groups = connected_components(pairs.join(smallest, "description").select("smallest", "stock_code"))
    codes = catalog.select("stock_code").unionByName(lines.select("stock_code")).dropna().distinct()
    labels = saved(
        codes.join(groups, codes.stock_code == groups.node, "left").select(
            "stock_code", F.coalesce("component", "stock_code").alias("group_code")
        ),
        "product-groups",
    )
    sizes = labels.groupBy("group_code").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_code").select("stock_code", "group_code", "group_size")
