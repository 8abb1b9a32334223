"""A corpus from raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table with the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import near_duplicates, packing, quality_classifier, repeated_passages, toxicity
from headway.llm.samples import labelled_texts
from headway.llm.tables import cut
from headway.session import new_scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without a labelled text to learn from, keep all."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    known = labelled_texts(docs, labels, "quality", quality_classifier.TRAINING_DOCUMENTS)
    if known.where(F.col("text").rlike(r"[^ \t-\r]")).isEmpty():
        return docs
    scored = quality_classifier.score_quality(docs, labels)
    return scored.where(F.col("quality_score") >= quality_classifier.THRESHOLD).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    scored = toxicity.score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.where(F.col("toxicity_score") < toxicity.THRESHOLD).select(docs.columns)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, which tells rows of one ``doc_id`` apart and has the order of ``doc_id``; null where that is."""
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    order = ["doc_id", F.xxhash64("text")]
    return cut(docs.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("row_id", F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = with_row_ids(docs)
    groups = near_duplicates.near_duplicates(rows, "row_id")
    copies = groups.where("not kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(copies, "row_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; documents without a word left go."""
    shortened = repeated_passages.remove_repeated_passages(with_row_ids(docs), "row_id")
    rest = [F.col(f"document.{c}") for c in docs.columns if c not in ("text", "n_chars")]
    return (shortened.where("n_words > n_removed")
            .select(*rest, "text", F.char_length("text").cast("long").alias("n_chars")).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the session's shared folder and read again."""
    folder = new_scratch_dir(spark, "corpus")

    def apply(docs, numbered):
        number, (_, stage) = numbered
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        return spark.read.parquet(f"{folder}/{number}")

    return reduce(apply, enumerate(STAGES), spark.read.parquet(f"{data_dir}/documents.parquet"))
