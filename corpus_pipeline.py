"""Turn a table of documents into token files for training, in five stages.

Each stage gets the session, the documents that the stage before it kept and the
dataset folder with the tables it learns from. Its result is written as Parquet
below the shared checkpoint folder and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetflow import session
from meetflow.llm import decontamination, mixing, near_duplicates, queries, token_files, toxicity
from meetflow.llm.shared import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of the documents that meets the target mix."""
    return mixing.sample(docs, mixing.text_form(F.col("text")), queries.MIX).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents; returns the index read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    return token_files.read(spark, token_files.write(docs, path, session.job_folder(spark, "token_files")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = session.job_folder(spark, f"corpus_pipeline/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
