"""Turn raw documents into packed training sequences, one stage after another.

Each stage is a function of (spark, docs, data_dir) that gets all its predecessor
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, line_dedup, packing, quality, simhash, toxicity
from cohortlens.llm.jobs import training_labels
from cohortlens.session import new_run_dir


def good_enough(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents more likely than not to be rated above the lowest grade."""
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    return docs.where(F.coalesce(quality.quality(docs, model)["tail"] >= 0.5, F.lit(True)))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    return docs.where(toxicity.toxicity(docs, model) < 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text."""
    return line_dedup.drop_repeated_lines(docs, least_chars=10).withColumn("n_chars", F.length("text").cast("bigint"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: four-word shingles, at most four differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, each from one document."""
    return packing.pack_documents(docs, byte_bpe.read_ranks(), end_id=1, longest=2048)


STAGES = [
    ("quality", good_enough),
    ("toxicity", not_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
