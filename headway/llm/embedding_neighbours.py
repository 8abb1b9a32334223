"""Near-duplicate embeddings by tiled comparison in principal coordinates.

Vectors are rotated so that the directions of most variance come first.  Two
unit vectors with a high cosine lie close together, so their leading coordinates
fall into the same or neighbouring grid cells, and only tiles of such cells are
compared.  Within a pair of tiles, products over the leading coordinates are
completed only for pairs that can still reach the threshold: what the remaining
coordinates add is at most the product of their norms.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from headway.llm.tables import components, cut, prepare

#: Vectors in a tile, coordinates that span the grid, and coordinates multiplied at a time.
TILE = 512
GRID = 2
STRIDE = 16


def _units(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of equal length as rows, plain and scaled to length 1."""
    plain = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return plain, plain / np.linalg.norm(plain, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the unit vectors of one length by falling variance."""
    def moments(batches):
        total = np.zeros((size, size))
        for batch in batches:
            _, unit = _units(batch.column(0), size)
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], ["at", "value"])

    cells = vectors.select("vector").mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    matrix = np.zeros(size * size)
    for r in cells.collect():
        matrix[r["at"]] = r["value"]
    _, axes = np.linalg.eigh(matrix.reshape(size, size))
    return np.ascontiguousarray(axes[:, ::-1])


def linked_pairs(one: np.ndarray, two: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``(i, j)`` of two tiles whose cosine is at least ``least``."""
    length_one, length_two = np.linalg.norm(one, axis=1), np.linalg.norm(two, axis=1)
    a, b = one / length_one[:, None] @ axes, two / length_two[:, None] @ axes
    rest_a = np.sqrt(np.maximum(np.cumsum((a ** 2)[:, ::-1], axis=1)[:, ::-1], 0))
    rest_b = np.sqrt(np.maximum(np.cumsum((b ** 2)[:, ::-1], axis=1)[:, ::-1], 0))
    size, slack = a.shape[1], 1e-9
    at = min(STRIDE, size)
    dot = a[:, :at] @ b[:, :at].T
    bound = dot + np.outer(rest_a[:, at], rest_b[:, at]) if at < size else dot
    i, j = np.nonzero(bound >= least - slack)
    dot = dot[i, j]
    while at < size and len(i):
        to = min(at + STRIDE, size)
        dot = dot + np.einsum("ij,ij->i", a[i, at:to], b[j, at:to])
        at = to
        if at < size:
            fit = dot + rest_a[i, at] * rest_b[j, at] >= least - slack
            i, j, dot = i[fit], j[fit], dot[fit]
    exact = np.concatenate([np.einsum("ij,ij->i", one[i[k:k + 65536]], two[j[k:k + 65536]])
                            for k in range(0, max(1, len(i)), 65536)]) / (length_one[i] * length_two[j])
    return i[exact >= least], j[exact >= least]


def _local_roots(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links."""
    root = ids.copy()
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, new[i])
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked to
    it), ``component_id`` (the smallest id it reaches over links) and ``kept``
    (whether that is itself).  A row without label or id, a null, empty or zero
    vector, and one with a null or non-finite value have no links.  Vectors of
    different length are not compared.  Equal vectors, repeated rows included,
    count as links of each other and are compared with others once.
    """
    prepare(vectors)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    keys = {"key1": F.xxhash64("label", "vector"), "key2": F.xxhash64(F.lit(1), "vector", "label")}
    distinct = cut(rows.where("usable").withColumns(keys).groupBy("key1", "key2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector")))

    found = None
    for size in [r["size"] for r in distinct.select("size").distinct().collect()]:
        links = _tile_links(distinct.where(F.col("size") == size), size, least)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = cut(found.groupBy("node", "root").agg(F.sum("links").alias("links")))
    groups = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (distinct.select("key1", "key2", "node", "copies").join(degrees, "node", "left").join(groups, "node", "left")
              .select("key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("label", "node").alias("component_id")))
    named = rows.select("vec_id", *[F.when(F.col("usable"), c).alias(n) for n, c in keys.items()])
    return (named.join(result, ["key1", "key2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _tile_links(distinct: DataFrame, size: int, least: float) -> DataFrame:
    """``(node, root, links)``: rows linked to each vector in one pair of tiles, and the smallest id among them."""
    axes = _principal_axes(distinct, size)
    grid = min(GRID, size)
    # Unit vectors with this cosine are at most so far apart, in every coordinate.
    reach = max(float(np.sqrt(2 - 2 * least)), 1e-3) + 1e-9

    def locate(batches):
        for batch in batches:
            _, unit = _units(batch.column(3), size)
            cell = np.floor(unit @ axes[:, :grid] / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(pa.array(cell.reshape(-1)), grid).cast(pa.list_(pa.int32()))],
                [*batch.schema.names, "cell"])

    located = distinct.select("node", "copies", "label", "vector")
    located = cut(located.mapInArrow(locate, StructType([*located.schema, StructField("cell", ArrayType(IntegerType()))])))
    counts = cut(located.groupBy("label", "cell").agg(F.ceil(F.count("*") / TILE).alias("tiles")))
    dealt = located.join(counts, ["label", "cell"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))

    def gather(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        head = table.slice(0, 1).select(["label", "cell", "tile"])
        vectors, _ = _units(table["vector"].combine_chunks(), size)
        for name, values in (("nodes", table["node"].to_numpy()), ("copies", table["copies"].to_numpy()),
                             ("vectors", vectors.astype(np.float64))):
            head = head.append_column(name, pa.array([values.tobytes()], pa.binary()))
        return head

    packed = StructType.fromDDL("tile long, nodes binary, copies binary, vectors binary")
    tiles = cut(dealt.groupBy("label", "cell", "tile").applyInArrow(
        gather, StructType([located.schema["label"], located.schema["cell"], *packed])))
    # Each pair of neighbouring cells is met once: from the one that comes first.
    ahead = [d for d in product((-1, 0, 1), repeat=grid) if d >= (0,) * grid]
    steps = F.explode(F.array(*[F.array(*map(F.lit, d)) for d in ahead])).alias("step")
    here = tiles.select("*", steps).withColumns({
        "cell": F.zip_with("cell", "step", lambda a, b: a + b), "inside": F.forall("step", lambda x: x == 0)})
    other = tiles.select("label", "cell", *[F.col(c).alias(f"{c}2") for c in ("tile", "nodes", "copies", "vectors")])
    pairs = (here.join(other, ["label", "cell"]).where("not inside or tile <= tile2")
             .select(F.expr("inside and tile = tile2").alias("same"),
                     "nodes", "copies", "vectors", "nodes2", "copies2", "vectors2"))

    def compare(batches):
        for batch in batches:
            for same, *row in zip(*batch.columns, strict=True):
                nodes, copies, _, nodes2, copies2, _ = (np.frombuffer(x.as_buffer(), np.int64) for x in row)
                one, two = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, size) for x in (row[2], row[5]))
                i, j = linked_pairs(one, two, axes, least)
                if same.as_py():
                    i, j = i[i < j], j[i < j]
                else:
                    nodes, copies, j = np.append(nodes, nodes2), np.append(copies, copies2), j + len(nodes)
                links = (np.bincount(i, weights=copies[j], minlength=len(nodes))
                         + np.bincount(j, weights=copies[i], minlength=len(nodes))).astype(np.int64)
                root, hit = _local_roots(nodes, i, j), links > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[hit]) for x in (nodes, root, links)],
                                                 ["node", "root", "links"])
    return pairs.mapInArrow(compare, "node long, root long, links long")


def near_duplicate_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicates among ``embeddings`` of one label, at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
