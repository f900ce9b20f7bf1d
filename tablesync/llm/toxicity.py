"""Toxicity scoring with a convolutional network and per-language decision thresholds."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import Columns, map_chunks_with_setup
from tablesync.llm.documents import select_document_texts
from tablesync.llm.shingles import SimilarityConfig
from tablesync.llm.text_cnn import Classifier, NetworkConfig, Weights, train
from tablesync.operators.joins import look_up
from tablesync.sources.scratch import materialize

# At least one in this many labeled documents is held out from training for threshold calibration.
_CALIBRATION_FOLDS = 8
_THRESHOLD_STEPS = 100
_COPY_HASHES = 4


@dataclass(frozen=True)
class SamplingConfig:
    """Per-class limits on the training sample: ``texts`` documents and ``size`` total bytes."""

    texts: int = 4000
    size: int = 12 << 20


@dataclass(frozen=True)
class CalibrationConfig:
    """Languages with fewer than ``min_texts`` of either class use the ``default`` threshold."""

    default: float = 0.7
    min_texts: int = 10


def detect_toxicity(
    docs_df: DataFrame,
    labels: DataFrame,
    network: NetworkConfig = NetworkConfig(),
    sample: SamplingConfig = SamplingConfig(),
    calibration: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for each input row.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Scores range from 0 to 1 and use the full text
    as the only input. Per-language thresholds are calibrated on all labels not used for training,
    and one eighth of the documents is held out for that purpose.

    Null or empty text is scored as having no words, and a null language forms its own group. Null
    ids are preserved, and duplicate rows are each scored. Null labels are ignored, and a document
    with multiple labels is toxic if any of them is 1. If either class is missing, every score is 0.
    Other columns are ignored, and empty input produces empty output.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    labels = materialize(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    is_holdout = F.pmod(F.xxhash64("doc_id"), _CALIBRATION_FOLDS) == 0

    texts = select_document_texts(docs_df, F.col("lang").cast("string").alias("lang"))
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    train_ids, *train_data = _sample_training_data(
        texts, labels.where(~is_holdout), sample
    )
    weights = train(*train_data, network)
    train_ids_df = docs_df.sparkSession.createDataFrame(
        [(i,) for i in train_ids], "doc_id long"
    )
    scored_df = materialize(score_toxicity(texts, network, weights))
    scored_df = scored_df.withColumn("language", F.struct("lang"))
    calibration_df = look_up(
        scored_df, labels.join(F.broadcast(train_ids_df), "doc_id", "anti"), ["doc_id"]
    )
    return (
        look_up(
            scored_df, _thresholds(calibration_df, calibration), ["language"], "left"
        )
        .fillna({"threshold": calibration.default})
        .selectExpr(
            "doc_id", "lang", "score", "threshold", "score >= threshold AS flagged"
        )
    )


def score_toxicity(
    texts: DataFrame, network: NetworkConfig, weights: Weights
) -> DataFrame:
    """Replace the ``text`` column with its toxicity ``score``.

    The size of the broadcast weights is bounded by the network size and the training sample.
    """
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def create_scorer() -> Callable[[pa.RecordBatch], Columns]:
        classifier = Classifier(network, broadcast_weights.value)
        return lambda batch: (
            *batch.drop_columns("text").columns,
            classifier.scores(batch["text"]),
        )

    schema = (
        texts.drop("text")
        .withColumn("score", F.lit(None).cast("double"))
        .schema.toDDL()
    )
    return map_chunks_with_setup(texts, create_scorer, schema)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, sample: SamplingConfig
) -> tuple[list[int], list[str], list[int]]:
    """Sample by id hash, drop near-duplicates, and return the ids, full texts and labels."""
    sampled_df = texts.join(F.broadcast(_sample_labels(labels, sample.texts)), "doc_id")
    sampled_df = materialize(
        sampled_df.where(F.octet_length("text") <= sample.size)
        .groupBy("doc_id", "lot", "toxic")
        .agg(F.max("text").alias("text"))
    )
    total_bytes, hash_cutoffs = [0, 0], [0, 0]
    for sample_hash, label, size in sorted(
        sampled_df.select("lot", "toxic", F.octet_length("text")).collect()
    ):
        total_bytes[label] += size
        if total_bytes[label] <= sample.size:
            hash_cutoffs[label] = sample_hash
    within_budget = F.col("lot") <= F.lit(hash_cutoffs)[F.col("toxic")]
    sample_table = sampled_df.where(within_budget).toArrow().sort_by("lot")

    train_ids = []
    train_texts = []
    train_labels = []
    seen_shingles = set()
    for doc_id, text, label in zip(
        *(sample_table[c].to_pylist() for c in ("doc_id", "text", "toxic"))
    ):
        min_hashes = SimilarityConfig().sets(pa.array([text]))[0][:_COPY_HASHES]
        signature = {(label, shingle) for shingle in min_hashes.tolist()}
        if len(signature & seen_shingles) * 2 < len(signature):
            train_ids.append(doc_id)
            train_texts.append(text)
            train_labels.append(label)
            seen_shingles |= signature
    return train_ids, train_texts, train_labels


def _sample_labels(labels: DataFrame, most: int) -> DataFrame:
    """Return up to ``most`` rows per class, taking those with the lowest sampling hash, ``lot``."""
    class_counts = dict(labels.groupBy("toxic").count().collect())
    hashed_df = labels.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit("lot"), "doc_id"), 1)
    )

    def sample_class(label: int) -> DataFrame:
        # Prefilter by hash so that only about twice the requested number of rows is sorted.
        is_candidate = F.col("lot") / 2.0**63 * class_counts.get(label, 0) < 2 * most
        return (
            hashed_df.where((F.col("toxic") == label) & is_candidate)
            .orderBy("lot")
            .limit(most)
        )

    return sample_class(0).union(sample_class(1))


def _thresholds(scored_df: DataFrame, calibration: CalibrationConfig) -> DataFrame:
    """Select each language's lowest-error threshold, breaking ties by distance to the default."""
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram_df = scored_df.groupBy("language", "toxic", score_bin).count()
    candidates = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    threshold = (F.col("candidate") / _THRESHOLD_STEPS).alias("threshold")
    best_candidate = F.min(
        F.struct("errors", F.abs(threshold - calibration.default), threshold)
    )
    return (
        histogram_df.withColumn("candidate", candidates)
        .groupBy("language", "candidate")
        .agg(
            F.expr("sum(if(int(step >= candidate) = toxic, 0, count)) AS errors"),
            F.expr(
                "least(sum(toxic * count), sum((1 - toxic) * count)) AS rarer_label"
            ),
        )
        .where(F.col("rarer_label") >= calibration.min_texts)
        .groupBy("language")
        .agg(best_candidate["threshold"].alias("threshold"))
    )
