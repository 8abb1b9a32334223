"""The published timetable: the current feed of every operator.

Merging a batch of received archives replaces an operator's feed only when the
batch brings a newer feed version than the one published (or a later delivery
of the same version); an older archive arriving late is ignored.

Each feed has a folder of its own, and the manifest (one row per operator) says
which ones are current.  A merge writes the new feeds first and then appends a
new version of the manifest.  If it stops in between, readers still see the
feeds that were current before, and repeating the merge completes it.  Folders
of replaced feeds are no longer read and can be removed by a storage rule.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from headway.functions.keys import normalised_agency
from headway.session import cut_lineage

PUBLISHED_SCHEMA = ("agency_code string, feed_id string, trip_id string, arrival_time string, departure_time string, "
                    "stop_id string, stop_sequence int")
PUBLISHED_COLUMNS = ["feed_id", "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"]
MANIFEST_SCHEMA = "agency_code string, feed_id string, feed_version string, received_at timestamp"


def _manifest_dir(published_dir: str) -> str:
    return f"{published_dir.rstrip('/')}/_manifest"


def _rows_dir(published_dir: str) -> str:
    return f"{published_dir.rstrip('/')}/rows"


def read_manifest(spark: SparkSession, published_dir: str) -> DataFrame:
    """The current manifest: the latest version appended to the manifest
    table (one row per operator), or an empty table before the first merge."""
    try:
        log = spark.read.parquet(_manifest_dir(published_dir))
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    latest = log.agg(F.max("version").alias("version"))
    return log.join(latest, "version").select("agency_code", "feed_id", "feed_version", "received_at")


def merge_archives(spark: SparkSession, published_dir: str, archives: DataFrame,
                   stop_times: DataFrame) -> DataFrame:
    """Merge a batch of archives into the published timetable; returns the
    operators whose feed was replaced."""
    incoming = archives.select(normalised_agency("agency_code").alias("agency_code"), "feed_id",
                               "feed_version", "received_at")
    published = read_manifest(spark, published_dir)
    candidates = incoming.unionByName(published)
    w = Window.partitionBy("agency_code").orderBy(F.col("feed_version").desc(), F.col("received_at").desc())
    best = candidates.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    changed = best.join(published, ["agency_code", "feed_id", "feed_version", "received_at"], "left_anti")
    changed = changed.transform(cut_lineage)
    if changed.isEmpty():
        return changed
    rows = (stop_times.join(changed.select("feed_id", "agency_code"), "feed_id", "inner")
            .dropDuplicates().select("agency_code", *PUBLISHED_COLUMNS))
    (rows.hint("rebalance", "agency_code").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("agency_code", "feed_id")
     .parquet(_rows_dir(published_dir)))
    manifest = best.select("agency_code", "feed_id", "feed_version", "received_at",
                           F.lit(time.time_ns()).alias("version"))
    manifest.coalesce(1).write.mode("append").parquet(_manifest_dir(published_dir))
    return changed


def read_published(spark: SparkSession, published_dir: str) -> DataFrame:
    """Visits of the feeds in the manifest; other feeds' folders are not read."""
    current = read_manifest(spark, published_dir).select("agency_code", "feed_id")
    return (spark.read.schema(PUBLISHED_SCHEMA).parquet(_rows_dir(published_dir))
            .join(current, ["agency_code", "feed_id"], "left_semi").select("agency_code", *PUBLISHED_COLUMNS))
