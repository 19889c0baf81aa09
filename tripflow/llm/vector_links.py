"""Vectors linked by high cosine, found tile by tile with leading components first.

Vectors are turned onto the principal axes of the whole table, which leaves
their products unchanged and puts most of their length into the first
components.  Two tiles are compared on a few leading components; what the rest
can add is at most the product of the lengths of the remaining parts.  Only
rows and columns with a pair that can still reach the threshold go on to more
components, and the survivors are decided in double precision.

Tiles hold neighbouring vectors, with the angle to a common centre known, so
tiles whose centres are too far apart are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.storage import written
from tripflow.llm.vectors import distinct_vectors, matrix, usable

COSINE = 0.9
#: Distinct vectors in a tile, on average, and rows and columns compared at once.
TILE_VECTORS, BLOCK = 8192, 2048
#: Tile centres at most; larger tiles are split.
CENTRES = 1024
#: Leading components after which pairs are dropped.
STAGES = (16, 32)
#: Covers the rounding of single precision in the first comparisons.
SLACK = 1e-4


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of the unit vectors' second moments, by falling weight, as columns."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column("embedding"), width)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.reshape(-1))], names=["place", "value"])

    rows = vectors.select("embedding").mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.zeros(width * width)
    for place, value in rows:
        total[place] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _leading(rows: np.ndarray, count: int) -> np.ndarray:
    """The first components and the length of the rest, in single precision."""
    return np.concatenate([rows[:, :count], np.linalg.norm(rows[:, count:], axis=1, keepdims=True)], axis=1).astype(np.float32)


def linked_block(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that have links, and the links between them as a boolean matrix."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    for count in STAGES:
        if count >= a.shape[1]:
            break
        reach = _leading(a[rows], count) @ _leading(b[columns], count).T >= cosine - SLACK
        rows, columns = rows[reach.any(axis=1)], columns[reach.any(axis=0)]
        if not len(rows):
            break
    links = a[rows] @ b[columns].T >= cosine
    some, other = links.any(axis=1), links.any(axis=0)
    return rows[some], columns[other], links[some][:, other]


def spanning_links(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per id that connects the same ids as all links of the matrix do."""
    if links.sum() <= len(a) + len(b):
        row, column = np.nonzero(links)
        return a[row], b[column]
    most = np.iinfo(np.int64).max
    of_a, of_b = a.copy(), b.copy()
    while True:
        to_a = np.minimum(of_a, np.where(links, of_b, most).min(axis=1))
        to_b = np.minimum(of_b, np.where(links, to_a[:, None], most).min(axis=0))
        if (to_a == of_a).all() and (to_b == of_b).all():
            return np.concatenate([a, b]), np.concatenate([to_a, to_b])
        of_a, of_b = to_a, to_b


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector, its number of links and its connected group: (vec_id, n_links, component_id, kept).

    Two vectors are linked if their cosine is at least ``cosine``; the group is
    the smallest vec_id reachable, and that vector is kept.  Null, zero and
    non-finite vectors link with nothing.  Equal vectors are compared once and
    counted as often as they occur.  Rows without vec_id are left out, and
    repeated rows count as one vector.
    """
    vectors = vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding").dropDuplicates(["vec_id"])
    distinct, width = distinct_vectors(vectors)
    total = distinct.count()
    axes = principal_axes(distinct, width)
    centres = matrix(distinct.select("embedding", "node").orderBy(F.xxhash64("node"), "node").limit(min(CENTRES, -(-total // TILE_VECTORS))).toArrow().column("embedding"), width)
    centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)

    def nearest_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column("embedding"), width)
                near = rows @ centres.T / np.linalg.norm(rows, axis=1, keepdims=True)
                yield batch.append_column("cell", pa.array(near.argmax(axis=1), pa.int32())).append_column("angle", pa.array(np.arccos(np.clip(near.max(axis=1), -1, 1))))

    kind = distinct.schema["embedding"].dataType.simpleString()
    tiled = written(distinct.mapInArrow(nearest_centre, f"embedding {kind}, node long, copies long, cell int, angle double"), "vector-cells")
    cells = {r["cell"]: (-(-r["count(1)"] // TILE_VECTORS), r["max(angle)"]) for r in tiled.groupBy("cell").agg(F.count("*").alias("count(1)"), F.max("angle")).collect()}
    between = np.arccos(np.clip(centres @ centres.T, -1, 1))
    limit = np.arccos(cosine) + 1e-6
    meets = [(i, j, cells[j][0]) for i in cells for j in cells if between[i, j] - cells[i][1] - cells[j][1] <= limit]
    partners = vectors.sparkSession.createDataFrame(meets, "cell int, other int, other_tiles int")
    tiles = vectors.sparkSession.createDataFrame([(i, n) for i, (n, _) in cells.items()], "cell int, tiles int")
    placed = (tiled.drop("angle").join(tiles, "cell").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
              .join(partners, "cell").withColumn("other_tile", F.explode(F.expr("sequence(0, other_tiles - 1)"))))
    own, other = F.struct("cell", "tile"), F.struct(F.col("other").alias("cell"), F.col("other_tile").alias("tile"))
    placed = placed.select("embedding", "node", "copies", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own > other).alias("second"))

    def compare(pair: pa.Table) -> pa.Table:
        rows = matrix(pair.column("embedding"), width)
        rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ axes
        node, copies, second = (pair.column(c).to_numpy() for c in ("node", "copies", "second"))
        same = pair.column("low")[0] == pair.column("high")[0]
        left = np.arange(len(rows)) if same else np.flatnonzero(~second)
        right = left if same else np.flatnonzero(second)
        counts, sources, targets = np.zeros(len(rows), np.int64), [], []
        for i in range(0, len(left), BLOCK):
            for j in range(i if same else 0, len(right), BLOCK):
                a, b = left[i:i + BLOCK], right[j:j + BLOCK]
                on_a, on_b, links = linked_block(rows[a], rows[b], cosine)
                if not len(on_a):
                    continue
                a, b = a[on_a], b[on_b]
                links &= node[a][:, None] != node[b]
                counts[a] += links @ copies[b]
                if not same or i != j:
                    counts[b] += copies[a] @ links
                source, target = spanning_links(links, node[a], node[b])
                sources.append(source[source != target])
                targets.append(target[source != target])
        some = np.flatnonzero(counts)
        source, target = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (sources, targets))
        return pa.table({"node": np.concatenate([node[some], source]), "links": np.concatenate([counts[some], np.zeros(len(source), np.int64)]),
                         "other": pa.array(np.concatenate([np.zeros(len(some), np.int64), target]), mask=np.arange(len(some) + len(source)) < len(some))})

    found = written(placed.groupBy("low", "high").applyInArrow(compare, "node long, links long, other long"), "tile-links")
    groups = connected_components(found.where("other IS NOT NULL").selectExpr("node AS a", "other AS b"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = written(distinct.join(counts, "node", "left").join(groups, "node", "left")
                    .selectExpr("embedding", "coalesce(links, 0) + copies - 1 AS n_links", "coalesce(component, node) AS component_id"), "vector-groups")
    return (vectors.withColumn("embedding", F.when(usable(), F.col("embedding"))).join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
