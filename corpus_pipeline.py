"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last return
the columns of ``documents``.  Null and empty texts fail the quality rules, so they
go in the first stage; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnscope.llm import contamination, language_fit, mixing, near_duplicates, token_files
from txnscope.llm.queries import tokenizer_path
from txnscope.session import fresh_dir, table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and language rules."""
    return language_fit.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return contamination.remove_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as the mix takes them: repeated, cut or left out to meet the targets of their sources."""
    mixed = mixing.mix_sources(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else mixed


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Position, length and checksum of each text in the token files that this stage writes."""
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, tokenizer_path())
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
