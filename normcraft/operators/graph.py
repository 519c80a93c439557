"""Connected components of large graphs, and of activities linked through shared BOQ items.

Alternating star contraction: every node hands its neighbours to the least node it knows,
first the larger ones, then the smaller ones, until nothing changes. Long chains shrink
in a few rounds. Each round is a few joins and aggregations over the edge table, which is
stored between rounds, so neither the plan nor its size estimates grow with their number;
no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normcraft.sources.storage import materialize


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node of its component, for every node but the least ones.

    ``edges`` has the columns ``a`` and ``b``, never null; edges to oneself are ignored.
    """
    current, seen = materialize(edges.filter("a <> b").select("a", "b").distinct(), "edges"), None
    while True:
        count, mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", F.lit(0), "b"))).first()
        if (count, mark) == seen or count == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = (count, mark)
        current = materialize(_smaller_to_least(_larger_to_least(current)), "edges")


def activity_components(edges: DataFrame, activities: DataFrame) -> DataFrame:
    """Component of every activity.

    Within one export, two activities are linked when both have a row with the same item.

    ``edges``: distinct (source_file, task, item) with task and item not null.
    ``activities``: distinct (source_file, task) with task not null.
    Returns source_file, task, group_id (least task id of the component in binary
    order) and group_size.
    """
    nodes = materialize(activities.select("source_file", "task", F.monotonically_increasing_id().alias("node")), "activities")
    of_item = materialize(edges.join(nodes.hint("merge"), ["source_file", "task"]).select("source_file", "item", "node"), "activity-items")
    first = of_item.groupBy("source_file", "item").agg(F.min("node").alias("b"))  # linked to all others of the item
    links = of_item.join(first.hint("merge"), ["source_file", "item"]).select(F.col("node").alias("a"), "b")
    found = nodes.join(components(links).hint("merge"), "node", "left").select(
        "source_file", "task", F.coalesce("component", "node").alias("component"))
    groups = found.groupBy("component").agg(F.min("task").alias("group_id"), F.count("*").alias("group_size"))
    return found.join(groups.hint("merge"), "component").select("source_file", "task", "group_id", "group_size")
