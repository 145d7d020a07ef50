"""Jobs that apply the operators of this package to the tables of a data folder."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import byte_bpe, embedding_dedup, exact_dedup, language_id, line_dedup, main_text, packing, quality, simhash, source_divergence, spelling_variants, token_counts, toxicity
from cohortlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents: four-word shingles, at most four differing bits."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines known from an earlier document are gone."""
    stripped = line_dedup.count_repeated_lines(_table(spark, data_dir, "documents"), least_chars=10)
    return stripped.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    coded = byte_bpe.encode_and_decode(_table(spark, data_dir, "documents"), byte_bpe.read_ranks())
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into sequences of a power of two of at most 2048 tokens, with checksums of the packed ids."""
    @F.pandas_udf("bigint")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(lambda piece: zlib.crc32(piece.astype("<u4")))

    docs = _table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, byte_bpe.read_ranks(), end_id=1, longest=2048)
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids").withColumn("offset", F.lit(0).cast("bigint"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, whatever the case of A-Z."""
    return exact_dedup.exact_duplicate_groups(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the same label with a cosine of at least 0.98, linked into groups."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.98)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document in bytes and in tokens, and whether it has more than 1024."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.read_vocabulary(), limit=1024)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which terms from their language."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"), min_docs=3, top=200)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of seven letters or more with the more frequent spelling that each one is a variant of."""
    return spelling_variants.spelling_variants(_table(spark, data_dir, "documents"), least_letters=7, least_count=2)


def _remainder(divisor: int) -> Column:
    """Which of ``divisor`` folds a document is in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that has not seen fold 1 of 3."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(_remainder(3) != 1))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that models may learn from: those outside fold 0 of 5."""
    return _table(spark, data_dir, "labels").where(_remainder(5) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough, from ratings outside fold 0 of 5."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    graded = docs.select("doc_id", quality.quality(docs, model).alias("graded"))
    return graded.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "graded.expected_grade", F.col("graded.tail").alias("score"),
        F.coalesce(F.col("graded.tail") >= 0.5, F.lit(True)).alias("kept"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels outside fold 0 of 5."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    scored = docs.select("doc_id", toxicity.toxicity(docs, model).alias("score"))
    return scored.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
