"""Queries that run each operator on a data directory's documents, labels and benchmark tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.decontamination import find_contamination
from tablesync.llm.language_model import score_texts, train_language_model
from tablesync.llm.mixing import mix_sources, cyclic_weights
from tablesync.llm.near_duplicates import find_near_duplicate_groups
from tablesync.llm.personal_data import find_personal_data
from tablesync.llm.quality import evaluate_quality
from tablesync.llm.sharding import assign_shards
from tablesync.llm.shingles import SimilarityConfig
from tablesync.llm.toxicity import CalibrationConfig, detect_toxicity
from tablesync.sources.tables import read_table

SHARDS = 16
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for model evaluation.

    ``predicted`` uses the default threshold, and ``flagged`` uses the per-language threshold.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _assign_fold(3) == 1
    return detect_toxicity(docs, labels.where(~is_held_out)).select(
        *["doc_id", is_held_out.alias("held_out"), "score"],
        (F.col("score") >= CalibrationConfig().default).cast("int").alias("predicted"),
        *["lang", "threshold", "flagged"],
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted on a 90% training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(10) == 0
    model = train_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        *["doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"],
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        *["base_score", "score"],
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for readers to verify.

    Shards are balanced by row count. Adding a shard would reassign all rows, so ``grown_shard`` is
    always null.
    """
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(digests, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII as ``kind:start:end``, and count and hash the ``certain`` spans."""

    def format_spans(column_name: str) -> Column:
        formatted = F.transform(
            column_name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_certain_spans(kind: str) -> Column:
        matching_spans = F.filter("certain", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    detections = find_personal_data(read_table(spark, data_dir, "documents")).documents
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        *["doc_id", *map(count_certain_spans, ["email", "ip", "card", "phone"])],
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, allowing edits to at most 20% of an item's words."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules certified for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, labels).verdicts.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *[
            "base_failed",
            "kept",
            F.array_join("failed_rules", ",").alias("failed_rules"),
        ],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    usage = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def _assign_fold(fold_count: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold_count
