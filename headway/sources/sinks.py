"""CSV outputs: plain result exports and numbered cost reports.

Results are written by Spark's CSV writer in parallel (one part file per
task) under the given folder name, reports as one file, with a header, nulls written as ``NA``
and fields holding commas, quotes or line breaks quoted with doubled quotes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.operators.rows import number_rows
from headway.session import new_scratch_dir

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV under ``path``; returns the path."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with ``NA`` as null.

    Columns are read as text and cast by name, so the file's own column
    order is what binds values to names.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    raw = (spark.read.options(**CSV_WRITE_OPTIONS).option("multiLine", "true")
           .option("enforceSchema", "false").csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def report_name(period: str, stamp: datetime.date | str | None = None) -> str:
    """``Daily_Costing-<yyyy-mm-dd>.csv`` style name of a cost report."""
    if stamp is None:
        stamp = datetime.date.today()
    if isinstance(stamp, (datetime.date, datetime.datetime)):
        stamp = stamp.strftime("%Y-%m-%d")
    return f"{period.capitalize()}_Costing-{stamp}.csv"


def write_one_csv(df: DataFrame, path: str, order_by: list[str]) -> str:
    """Write ``df`` in order as the single CSV file ``path``, for reports that people open; returns the path.

    One task writes the rows as they come, to a folder of its own beside other
    scratch files, from where the file is moved into place.
    """
    spark = df.sparkSession
    folder = write_csv(df.coalesce(1).sortWithinPartitions(*order_by), new_scratch_dir(spark, "report"))
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = hadoop.Path(folder), hadoop.Path(path)
    files = source.getFileSystem(conf)
    part = next(f.getPath() for f in files.listStatus(source) if f.getPath().getName().startswith("part-"))
    hadoop.FileUtil.copy(files, part, target.getFileSystem(conf), target, True, True, conf)
    return path


def write_cost_report(df: DataFrame, directory: str, period: str, order_by: list[str],
                      stamp: datetime.date | str | None = None) -> str:
    """Write a cost table as the file ``<Period>_Costing-<date>.csv`` with a leading
    ``row`` number in ``order_by`` order; returns the report's path."""
    numbered = number_rows(df, [F.col(c).asc_nulls_first() for c in order_by], "row")
    path = f"{directory.rstrip('/')}/{report_name(period, stamp)}"
    return write_one_csv(numbered.select("row", *df.columns), path, ["row"])
