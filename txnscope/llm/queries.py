"""One job per operator over the tables ``documents``, ``benchmark`` and ``labels``.

Each job takes ``(spark, data_dir)``, applies its operator to every row with
production settings, and returns one row per document.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnscope.llm import contamination, conversation_repair, digest_index, hard_negatives, language_fit, mixing, near_duplicates, pseudonyms, quality_model, repeated_bytes, repeated_passages, token_files, toxicity
from txnscope.llm.stored import checkpoint
from txnscope.session import fresh_dir, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Session setting with the secret behind pseudonyms; a process without it draws its own.
PSEUDONYM_KEY = "spark.txnscope.pseudonymKey"
_OWN_KEY = secrets.token_hex(32)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(key: str = "doc_id") -> Column:
    """Documents whose checksum leaves remainder 0 are held out from training."""
    return F.crc32(F.col(key).cast("string")) % 5


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a 10-word window of a benchmark item, and which items those are."""
    found = contamination.report_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), "matches", keep=["doc_id"])
    items = F.array_join(F.array_sort("matches.items"), ",")
    return found.select(
        "doc_id", "matches.n_words", "matches.n_hit", F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("matches.n_hit") > 0).alias("contaminated"),
        "matches.longest_match", "matches.longest_start",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words, weighted 5, 2 and 1 by source, takes of each document."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return plan.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending byte spans of each document, learned from the labels of four folds in five."""
    docs = _table(spark, data_dir, "documents")
    field = toxicity.train(docs, _table(spark, data_dir, "labels").where(_fold() != 0))
    scored = toxicity.find_toxic_spans(docs, field, "toxicity", keep=["doc_id"])
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.spans")


def language_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, repetition and symbol counts of each document, its distance from its language, and the verdict."""
    measured = language_fit.measure(_table(spark, data_dir, "documents").select("doc_id", "lang", "text"))
    measured = checkpoint(measured.select("doc_id", "lang", *language_fit.MEASURES))
    judged = language_fit.judge(measured, language_fit.references(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that belong to a 100-byte string seen earlier, and a digest of the others."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files, then read position, length and checksum of each back from them."""
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_path())
    return token_files.read_token_files(spark, folder)


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that belong to a 35-word passage found anywhere else, and a digest of the others."""
    found = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by format-preserving pseudonyms.

    The same secret gives the same pseudonyms in every run.
    """
    return pseudonyms.replace_identifiers(_table(spark, data_dir, "documents"), spark.conf.get(PSEUDONYM_KEY, None) or _OWN_KEY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four folds in five."""
    docs = _table(spark, data_dir, "documents")
    weights = quality_model.train(docs, _table(spark, data_dir, "labels").where(_fold() != 0))
    scored = quality_model.score(docs, weights, keep=["doc_id"])
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 80% or more; one document of each group is kept."""
    groups = near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair and a digest of the result.

    ``conversations`` lists every ``conv_id`` to report on, also those without any of ``turns``.
    """
    repairs = conversation_repair.find_repairs(turns)
    digests = conversation_repair.conversation_digests(conversation_repair.repaired_turns(turns, repairs))
    found = conversations.select(F.col("conv_id").alias("key")).distinct().join(conversation_repair.report(repairs), "key", "left").join(digests, "key", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        F.col("key").alias("conv_id"), *counts, F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of all with the same text, looked up in an index of all distinct texts."""
    found = digest_index.find_repeats(_table(spark, data_dir, "documents"), fresh_dir(spark, "digests"))
    return found.select(
        "doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("winner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of five positives of every hundredth vector."""
    found = hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
