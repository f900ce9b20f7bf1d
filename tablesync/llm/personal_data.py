"""Detect personal data (PII) with weak supervision.

Regex patterns generate candidate spans, and three families of labelers vote on them. Each labeler's
accuracy is estimated from corpus-wide agreement, the weighted votes become soft labels, and a
classifier trained on those labels makes the final prediction. The texts are scanned once, using
built-in Spark functions, and are never shuffled.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.values import is_true
from tablesync.llm.documents import select_document_texts
from tablesync.llm.expressions import let
from tablesync.llm.label_model import estimate_accuracies, fit_classifier, posteriors
from tablesync.llm.span_labelers import ENTITY_TYPES, LABELERS, EntityType, Labeler
from tablesync.sources.scratch import materialize

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class PersonalDataResult:
    """Detected spans for each document, and the estimated accuracy of each labeler."""

    documents: DataFrame
    accuracies: dict[str, float]


def find_personal_data(
    docs: DataFrame,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    labelers: Sequence[Labeler] = LABELERS,
) -> PersonalDataResult:
    """Return each row's ``doc_id`` and PII ``spans``, in ``entity_types`` order, then by position.

    A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive), the classifier's
    ``probability``, and ``certain``: whether its format alone is conclusive. A span is reported if
    it is certain or its probability exceeds 0.5. Spans of the same entity type never overlap.

    Null or empty texts have no spans, and there is no length limit on texts or matches. Null ids
    are passed through, duplicate rows are scanned independently, other columns are ignored, and
    empty input produces no rows.
    """
    matches = F.flatten(
        F.array_compact(F.array(*map(_matches, entity_types, range(len(entity_types)))))
    )
    doc_matches = select_document_texts(docs).select("doc_id", matches.alias("matches"))
    doc_matches = materialize(
        doc_matches.withColumn("row", F.monotonically_increasing_id())
    )
    candidates = materialize(_find_candidate_spans(doc_matches, entity_types, labelers))

    features = _build_features(len(entity_types), len(labelers))
    accuracies, weights = _fit_models(candidates, features, len(labelers))
    logit = functools.reduce(
        operator.add, map(operator.mul, features, weights.tolist())
    )
    kind_name = F.lit([kind.name for kind in entity_types])[F.col("kind")].alias("kind")
    span = F.struct(kind_name, "start", "end", "probability", "certain").alias("span")
    spans = (
        candidates.withColumn("probability", 1 / (1 + F.exp(-logit)))
        .where("certain OR probability > 0.5")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("kind", span)))["span"].alias("spans")
        )
    )
    documents = doc_matches.join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
    labeler_names = [labeler.name for labeler in labelers]
    return PersonalDataResult(documents, dict(zip(labeler_names, accuracies.tolist())))


def _matches(kind: EntityType, number: int) -> Column:
    """Extract an entity type's matches, each with the length and suffix of the preceding gap."""

    def build_match(value: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"),
            value.alias("value"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.slice(F.split("text", kind.pattern), 1, F.size(values))
        return F.when(F.size(values) > 0, F.zip_with(values, gaps, build_match))

    matches = let(F.regexp_extract_all("text", F.lit(kind.pattern), 0), with_gaps)
    return F.when(F.col("text").contains(kind.hint), matches)


def _find_candidate_spans(
    doc_matches: DataFrame,
    entity_types: Sequence[EntityType],
    labelers: Sequence[Labeler],
) -> DataFrame:
    """Return one row per plausible match, with its offsets, labeler votes and shape features."""
    value = F.col("value")
    left_context = F.col("before")

    def dispatch_by_kind(build_expr: Callable[[EntityType], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("kind") == i, build_expr(kind))
                for i, kind in enumerate(entity_types)
            ]
        )

    def encode_vote(labeler: Labeler) -> Column:
        vote = dispatch_by_kind(lambda kind: labeler.vote(kind, value, left_context))
        return F.coalesce(2 * vote.cast("int") - 1, F.lit(0))

    match_window = Window.partitionBy("row", "kind").orderBy("pos")
    cumulative_window = match_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        doc_matches.select("row", F.posexplode("matches"))
        .select("row", "pos", "col.*")
        .withColumn(
            "end", F.sum(F.col("gap") + F.length(value)).over(cumulative_window)
        )
        .where(dispatch_by_kind(lambda kind: kind.plausible(value)))
        .select(
            *["row", "kind", (F.col("end") - F.length(value)).alias("start"), "end"],
            is_true(dispatch_by_kind(lambda kind: kind.certain(value))).alias(
                "certain"
            ),
            F.array(*map(encode_vote, labelers)).alias("votes"),
            (F.length(value) > 2 * _CONTEXT_CHARS).alias("is_long"),
            left_context.rlike(r"[\p{L}\p{N}]\z").alias("is_inside_word"),
            left_context.rlike(r"[:=]\s*\z").alias("is_field_value"),
        )
    )


def _build_features(entity_type_count: int, labeler_count: int) -> list[Column]:
    """Build the classifier's features: labeler votes first, then entity type and shape flags."""
    votes = [F.col("votes")[i] for i in range(labeler_count)]
    flags = [F.col("kind") == i for i in range(entity_type_count)]
    flags += [F.array_contains("votes", 1), F.lit(True)]
    flags += map(F.col, ["is_long", "is_inside_word", "is_field_value"])
    return votes + [flag.cast("int") for flag in flags]


def _fit_models(
    candidates: DataFrame, features: list[Column], labeler_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the labeler accuracies and fit the classifier weights.

    Collects one count per distinct feature vector: a few thousand at most, for any corpus size.
    """
    vector_counts = sorted(candidates.groupBy(F.array(*features)).count().collect())
    feature_matrix = np.array([vector for vector, _ in vector_counts], float).reshape(
        -1, len(features)
    )
    counts = np.array([count for _, count in vector_counts], float)
    votes = feature_matrix[:, :labeler_count]
    accuracies = estimate_accuracies(votes, counts)
    # The regexes are permissive, so treat a match with no positive vote as a false positive.
    soft_labels = posteriors(votes, accuracies) * (votes > 0).any(axis=1)
    return accuracies, fit_classifier(feature_matrix, soft_labels, counts)
