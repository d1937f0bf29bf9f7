"""From raw documents to training samples, in five stages.

Every stage reads what the one before it kept, as Parquet.  All but the last
return the columns of the documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, near_duplicates, personal_data, piece_sampling, quality_rules
from mercato.session import new_work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring the character count in line with changed texts."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; cutoffs come from the labelled ones among them."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them."""
    return _recounted(decontamination.remove_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(personal_data.redact(docs))


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as sampled piece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.VOCABULARY)
    return piece_sampling.sample_segmentations(docs, model)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", redact_personal_data),
    ("piece sampling", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder."""
    path = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
