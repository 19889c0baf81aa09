"""A Merkle manifest of a table of documents, and checks of documents against it.

Every document is a leaf of its source's tree, in order of doc_id; the sources'
roots are the leaves of one more tree, whose root stands for the whole table.
A node is the hash of up to three nodes below it.  Anyone who holds the root
can check a single document with the hashes beside its path.

A leaf's place in its tree is the number of smaller ids in its source.  It is
read off bitmaps of the ids: one bitmap for each range of 32,768 ids, cut to the
bytes in use, and a directory of how many ids lie before each.  So leaves are
never sorted.  The trees are then reduced five levels at a time: each group of
243 neighbouring nodes is an array with a slot for each, which becomes the nodes
above it in one step.  A group is the unit of memory, whatever the table's size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import written

#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes below a node.
WIDTH = 3
#: Levels that one shuffle reduces, and the slots of a group.
STEP = 5
SLOTS = WIDTH**STEP
#: A bitmap covers 2^15 ids, the size that Spark's bitmap functions use.
ID_BITS = 15


class Manifest(NamedTuple):
    """``leaves`` has one row per source and doc_id, ``groups`` the nodes of 243 neighbouring leaves with their way to the root."""

    leaves: DataFrame
    groups: DataFrame


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """Hash of a document: each field as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [F.col(f"`{f}`").cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _tree() -> Column:
    """A source's key, never null, in the order of sources with null first."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")


def _places(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree and the tree's height, from bitmaps of the ids."""
    # Leaves without an id share one place before all others.
    leaves = leaves.withColumns({
        "part": F.expr(f"coalesce(shiftright(doc_id, {ID_BITS}), {-2**50})"),
        "bit": F.expr(f"CAST(coalesce(doc_id & {2**ID_BITS - 1}, 0) AS INT)"),
    })
    maps = written(leaves.groupBy("tree", "part").agg(
        F.bitmap_construct_agg("bit").alias("bits"), F.expr("min(bit) div 8").alias("skipped"),
        F.expr("max(bit) div 8").alias("last"), F.count("*").alias("held"),
    ).selectExpr("tree", "part", f"shiftright(part, {ID_BITS}) AS region", "held", "skipped",
                 "substring(bits, CAST(skipped + 1 AS INT), CAST(last - skipped + 1 AS INT)) AS bits"), "id-bitmaps")
    # Two levels of running counts, so that a large source isn't counted up in one task.
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    powers = ", ".join(f"{WIDTH**i}L" for i in range(40))
    regions = maps.groupBy("tree", "region").agg(F.sum("held").alias("held")).select(
        "tree", "region", F.coalesce(F.sum("held").over(before("tree", "region")), F.lit(0)).alias("region_start"),
        F.sum("held").over(Window.partitionBy("tree")).alias("size"),
    ).selectExpr("tree", "region", "region_start", f"size(filter(array({powers}), p -> p < size)) AS height")
    starts = maps.select("tree", "region", "part", F.coalesce(F.sum("held").over(before("tree", "region", "part")), F.lit(0)).alias("start"))
    directory = starts.join(regions, ["tree", "region"]).selectExpr("tree", "part", "region_start + start AS start", "height")
    maps = maps.select("tree", "part", "skipped", "bits").join(directory, ["tree", "part"])
    lower = "bitmap_count(substring(bits, 1, CAST(bit div 8 - skipped AS INT)))"
    same_byte = "CAST(conv(hex(substring(bits, CAST(bit div 8 - skipped + 1 AS INT), 1)), 16, 10) AS INT)"
    return leaves.join(maps, ["tree", "part"]).selectExpr(
        "tree", "doc_id", "leaf", "height", f"start + {lower} + bit_count({same_byte} & (shiftleft(1, bit % 8) - 1)) AS place")


#: The nodes above a level: the hash of every three neighbours, fewer at the end.
PARENTS = f"transform(sequence(0, (size(nodes) - 1) div {WIDTH}), i -> sha2(array_join(slice(nodes, {WIDTH} * i + 1, {WIDTH}), ''), 256))"


def _reduced(nodes: DataFrame, label: str) -> list[DataFrame]:
    """Groups of neighbouring nodes of each step, bottom up, with all levels inside them.

    ``nodes`` has tree, place, node and height, the levels above it in its tree.
    """
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    steps = []
    for _ in range(max(1, -(-tallest // STEP))):
        groups = nodes.groupBy("tree", F.expr(f"place div {SLOTS}").alias("group")).agg(
            F.first("height").alias("height"), F.sort_array(F.collect_list(F.struct("place", "node"))).alias("slots"))
        groups = groups.selectExpr("tree", "group", "height", f"""aggregate(
            slice(sequence(1, {STEP}), 1, CAST(least(height, {STEP}) AS INT)), array(slots.node),
            (levels, _) -> concat(levels, transform(slice(levels, -1, 1), nodes -> {PARENTS}))) AS levels""")
        steps.append(written(groups, label))
        nodes = steps[-1].selectExpr("tree", "group AS place", "levels[size(levels) - 1][0] AS node", f"greatest(height - {STEP}, 0) AS height")
    return steps


def _siblings(slot: str) -> str:
    """SQL for the hashes left and right of a slot's path through its group, level by level."""
    powers = ", ".join(str(WIDTH**i) for i in range(STEP))
    at = f"CAST({slot} div array({powers})[j] AS INT)"
    return f"""transform(slice(sequence(0, {STEP - 1}), 1, size(levels) - 1), j -> struct(
        array_join(slice(levels[j], {at} - {at} % {WIDTH} + 1, {at} % {WIDTH}), '') AS left,
        array_join(slice(levels[j], {at} + 2, {WIDTH - 1} - {at} % {WIDTH}), '') AS right))"""


def _with_paths(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """Lowest groups with ``path``, the hashes beside the way from the group's top to the root.

    ``above`` has the path of each whole tree, and columns that all its groups get.
    """
    others = [c for c in above.columns if c not in ("tree", "path")]
    paths = above.withColumn("group", F.lit(0).cast("long"))
    for step in reversed(steps[1:]):
        paths = step.join(paths, ["tree", "group"]).select("tree", "group", "levels", "path", *others, F.posexplode(F.col("levels")[0]).alias("slot", "node")).selectExpr(
            "tree", f"group * {SLOTS} + slot AS group", f"concat({_siblings('slot')}, path) AS path", *others)
        paths = written(paths, "paths")
    return steps[0].join(paths, ["tree", "group"])


def _numbered(frame: DataFrame, key: str) -> DataFrame:
    """Add ``place``, the row's number from 0 in order of a unique key, and ``size``, the number of rows."""
    ranged = frame.repartitionByRange(key).sortWithinPartitions(key)
    ranged = written(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "numbered")
    # One row per partition is left here.
    parts = ranged.groupBy("part").agg(F.count("*").alias("held"), F.min("row").alias("first"))
    order = Window.orderBy("part")
    parts = parts.select("part", (F.sum("held").over(order) - F.col("held") - F.col("first")).alias("shift"), F.sum("held").over(Window.partitionBy()).alias("size"))
    return ranged.join(parts, "part").withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The manifest of a table of documents with doc_id, source and the other ``fields``.

    Nulls, empty and very long texts are values like any other, and further
    columns don't matter.  An id can stand for one document of a source only:
    of several rows with equal source and doc_id (null ids included) the one
    with the smallest hash enters, so equal copies pass a check and others fail
    it.  An empty table has an empty manifest.
    """
    leaves = docs.select(_tree(), "doc_id", leaf_hash(fields).alias("leaf")).groupBy("tree", "doc_id").agg(F.min("leaf").alias("leaf"))
    leaves = written(_places(written(leaves, "leaves")), "placed-leaves")
    steps = _reduced(leaves.withColumnRenamed("leaf", "node"), "groups")
    subroots = _numbered(steps[-1].selectExpr("tree AS source_tree", "levels[size(levels) - 1][0] AS node"), "source_tree")
    powers = ", ".join(f"{WIDTH**i}L" for i in range(40))
    subroots = written(subroots.selectExpr("'' AS tree", "source_tree", "place", "node", f"size(filter(array({powers}), p -> p < size)) AS height"), "subroots")
    top = _reduced(subroots, "top-groups")
    ends = _with_paths(top, top[-1].selectExpr("tree", "CAST(array() AS array<struct<left: string, right: string>>) AS path", "levels[size(levels) - 1][0] AS root"))
    above = subroots.select("tree", "source_tree", "node", "place", F.expr(f"place div {SLOTS}").alias("group")).join(ends, ["tree", "group"]).selectExpr(
        "source_tree AS tree", f"concat({_siblings(f'(place % {SLOTS})')}, path) AS path", "node AS subroot", "root")
    groups = written(_with_paths(steps, written(above, "subroot-paths")).select("tree", "group", "levels", "path", "subroot", "root"), "manifest-groups")
    return Manifest(leaves.select("tree", "doc_id", "leaf", "place"), groups)


def check_documents(docs: DataFrame, manifest: Manifest, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check documents, as they are now, against a manifest made earlier.

    Returns for each row doc_id and source, the recorded leaf, subroot and root,
    ``siblings`` (the hashes left and right of its path, from leaf to root),
    folded_root (the root that follows from the row and its siblings) and
    verified.  A document that the manifest doesn't hold isn't verified and has
    null in the other columns.
    """
    now = docs.select(_tree(), "source", "doc_id", leaf_hash(fields).alias("now"))
    leaves = manifest.leaves.withColumnsRenamed({"tree": "its_tree", "doc_id": "its_id"})
    found = now.join(leaves, F.col("tree").eqNullSafe(F.col("its_tree")) & F.col("doc_id").eqNullSafe(F.col("its_id")), "left")
    found = found.withColumn("group", F.expr(f"place div {SLOTS}")).join(manifest.groups, ["tree", "group"], "left")
    found = found.select("doc_id", "source", "leaf", "subroot", "root", "now", F.expr(f"concat({_siblings(f'(place % {SLOTS})')}, path)").alias("siblings"))
    folded = F.expr("aggregate(siblings, now, (node, s) -> sha2(concat(s.left, node, s.right), 256))")
    return found.withColumn("folded_root", folded).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
