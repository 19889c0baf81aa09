"""Connected groups from links, and links from shared buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import discard, written

#: Different pivots that buckets with the same members use at once.
PIVOTS = 16
#: Pivoting goes on while it finds at least one link for so many open buckets ...
BUCKETS_PER_LINK = 20
#: ... and comparing the rest pair by pair would take more comparisons per member than this.
COMPARISONS_PER_MEMBER = 50


def connected_components(links: DataFrame, most_links: int | None = None) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Each round hangs every node below its smallest neighbour, follows these
    parents up to the roots, and goes on with the links between roots.  All
    steps are joins and aggregations whose tables lie in the shared folder.
    ``most_links``, if known, is a bound on the number of links.
    """
    ordered = lambda x: x.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").where("high > low").distinct()
    nodes = links.selectExpr("explode(array(a, b)) AS node").distinct()
    labels = None
    open_links = written(ordered(links), "links", most_links)
    # No later table has more rows than the links have ends.
    ends = 2 * open_links.count()
    while not open_links.isEmpty():
        parents = written(open_links.groupBy("high").agg(F.min("low").alias("parent")).withColumnRenamed("high", "node"), "parents", ends)
        table = parents
        while True:
            above = parents.selectExpr("node AS parent", "parent AS root")
            moved = written(parents.join(above, "parent", "left").selectExpr("node", "coalesce(root, parent) AS parent", "root IS NOT NULL AS moved"), "parents", ends)
            discard(table)
            parents, table = moved.drop("moved"), moved
            if moved.where("moved").isEmpty():
                break
        if labels is None:
            labels = written(parents.withColumnRenamed("parent", "component"), "labels", ends)
        else:
            roots = parents.selectExpr("node AS component", "parent AS root")
            moved = labels.join(roots, "component", "left").selectExpr("node", "coalesce(root, component) AS component")
            new = parents.join(labels, "node", "left_anti").withColumnRenamed("parent", "component")
            former, labels = labels, written(moved.unionByName(new), "labels", ends)
            discard(former)
        high, low = (parents.selectExpr(f"node AS {c}", f"parent AS {c}_root") for c in ("high", "low"))
        former, open_links = open_links, written(ordered(open_links.join(high, "high", "left").join(low, "low", "left")
                                                         .selectExpr("coalesce(high_root, high) AS a", "coalesce(low_root, low) AS b")), "links", ends)
        discard(former, table)
    discard(open_links)
    if labels is None:
        return nodes.selectExpr("node", "node AS component")
    components = written(nodes.join(labels, "node", "left").selectExpr("node", "coalesce(component, node) AS component"), "components", ends)
    discard(labels)
    return components


def group_by_buckets(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], sketches: DataFrame, near: str) -> DataFrame:
    """Connected groups of nodes, where nodes that share a bucket may be linked.

    ``members`` has bucket and node; ``confirm`` takes distinct pairs (a, b)
    with a < b and returns those that are linked.  ``sketches`` has node and
    sketch, and ``near`` is a SQL condition on sketch and other_sketch that
    holds for all linked nodes and for few others.

    The groups are those that confirming every pair of every bucket would
    give, but a bucket of many linked nodes costs about one pair per node: its
    members are compared with one pivot after another, and what is already
    connected needs no further comparison.  The first pivot is the member that
    meets most others, which for changed copies is their original: they differ
    less from it than from each other.  Members that are still in
    different groups after the last pivot are compared by their sketches
    while they are joined, so that only pairs that are near come out.
    """
    sizes = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size")).where("low < high")
    sizes = written(sizes.select("bucket", "size"), "shared-buckets")
    shared = written(members.join(sizes, "bucket"), "bucket-members")
    held = shared.count()
    # How often a node meets others: the original of many changed copies meets more of them than any copy does.
    meetings = written(shared.groupBy("node").agg(F.sum("size").alias("meetings")), "meetings", held)
    members = written(shared.drop("size").join(meetings, "node"), "bucket-members", held)
    discard(sizes, shared, meetings)
    links, labels = None, None
    turn, new, known = 0, 0, 0
    rest = None
    while True:
        grouped = members.withColumn("component", F.col("node")) if labels is None else (
            members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
        grouped = written(grouped, "grouped-members", held)
        draw = (F.xxhash64("node", F.pmod("bucket", F.lit(PIVOTS)), F.lit(turn)) if turn else -F.col("meetings")).alias("draw")
        buckets = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                                                 F.min(F.struct(draw, "node", "component")).alias("pivot"))
                   .where("low < high").selectExpr("bucket", "size", "pivot.node AS pivot", "pivot.component AS pivot_component"))
        buckets = written(buckets, "open-buckets", held)
        still_open, open_members, comparisons = buckets.selectExpr("count(*)", "sum(size)", "sum(CAST(size AS DOUBLE) * size)").first()
        if not still_open:
            discard(grouped, buckets)
            break
        pivoting = turn == 0 or (new * BUCKETS_PER_LINK >= still_open and comparisons > COMPARISONS_PER_MEMBER * open_members)
        if pivoting:
            pairs = grouped.join(buckets, "bucket").where("component != pivot_component").select("node", F.col("pivot").alias("other"))
        else:
            rest = grouped.join(buckets.select("bucket"), "bucket", "left_semi").join(sketches, "node")
            rest = written(rest.select("bucket", "node", "component", "sketch"), "open-members", held)
            others = rest.toDF(*(f"other_{c}" for c in rest.columns))
            pairs = (rest.join(others, F.expr(f"bucket = other_bucket AND component < other_component AND {near}"))
                     .select("node", F.col("other_node").alias("other")))
        found = written(confirm(pairs.selectExpr("least(node, other) AS a", "greatest(node, other) AS b").distinct()).select("a", "b"), "confirmed-links")
        discard(grouped, buckets, rest)
        new = found.count()
        known += new
        if new or links is None:
            links = found if links is None else links.unionByName(found)
            former, labels = labels, connected_components(links, known)
            discard(former)
        if not pivoting:
            break
        turn += 1
    discard(members)
    if labels is None:
        return members.sparkSession.createDataFrame([], members.select("node", F.col("node").alias("component")).schema)
    return labels
