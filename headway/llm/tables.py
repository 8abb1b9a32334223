"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.network import connected_components
from headway.session import scratch_root, ship_headway

#: Most keys that are sent to every executor for a filter (16 bytes each there).
BROADCAST_KEYS = 4_000_000


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def prepare(df: DataFrame) -> None:
    """Make this package importable by the session's Python workers."""
    ship_headway(df.sparkSession)


def only_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the materialised one-column table ``keys``.

    Few keys are sent to all executors, so that ``df`` need not move; more are joined by a shuffle.
    """
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, column, "left_semi")


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the undirected links ``(a, b)``; the label is the smallest node reached."""
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a"))
    both = cut(both.dropDuplicates())
    return connected_components(both.select(F.col("src").alias("node")).dropDuplicates(), both)
