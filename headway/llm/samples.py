"""Training rows for the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by checksum."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def labelled_texts(documents: DataFrame, labels: DataFrame, label_column: str, limit: int,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``label`` and ``text`` of at most ``limit`` labelled documents that are not held out.

    Those whose id has the smallest hash are taken; rows without a label are not.
    """
    chosen = (labels.where(~held_out(id_column) & F.col(label_column).isNotNull())
              .select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")).dropDuplicates(["_id"])
              .join(documents.select(F.col(id_column).alias("_id")), "_id", "left_semi")
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("label", "text")
