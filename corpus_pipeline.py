"""Prepares a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet
in between, and returns them with the same columns.  The last one adds the
probability with which a document was sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import decontaminate, jobs, mixing, personal, similar, toxicity
from gavel.sources import read_table
from gavel.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    toxic = toxicity.mark_toxicity(docs, model)
    return toxic.where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = similar.join_similar(docs)
    kept = groups.where(F.col("class_id") == F.col("doc_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that hold a test item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal.mask_personal(docs, personal.fit_field())


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics are spread more evenly."""
    return mixing.mix(docs, jobs.document_topics(spark, tables_dir))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is kept in the checkpoint folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
