"""Map layers as GeoJSON: one feature per line of text, written and read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_features(df: DataFrame, path: str, line: str = "path") -> str:
    """Write each row as a feature under ``path``; returns the path.

    ``line`` holds an array of ``[longitude, latitude]`` and becomes the geometry,
    null if the row has none.  A line needs two points, so a single one is written
    as a ``MultiPoint``.  All other columns are the feature's properties.
    """
    points = F.col(line)
    geometry = F.when(points.isNotNull(), F.struct(
        F.when(F.size(points) > 1, "LineString").otherwise("MultiPoint").alias("type"), points.alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                       F.struct(*[c for c in df.columns if c != line]).alias("properties"))
    df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)
    return path


def read_features(spark: SparkSession, path: str, schema: StructType, line: str = "path") -> DataFrame:
    """Rows of ``schema`` from features written by :func:`write_features`."""
    properties = StructType([f for f in schema if f.name != line]).simpleString()
    coordinates = schema[line].dataType.simpleString()
    raw = spark.read.schema(f"geometry struct<coordinates:{coordinates}>, properties {properties}").json(path)
    return raw.select(*[F.col("geometry.coordinates" if f.name == line else f"properties.{f.name}").alias(f.name)
                        for f in schema])
