"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

Selection follows "Learn then Test" (Angelopoulos et al., 2021): each candidate setting is a
hypothesis, and only settings certified by an exact binomial test may be used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.documents import (
    WORD_PATTERN,
    select_document_texts,
    packed,
    row_key,
    unpacked,
)
from tablesync.llm.expressions import binomial_cdf, let
from tablesync.operators.joins import look_up
from tablesync.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
LEVELS = 20


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose ``measure``, a SQL expression over its metrics, crosses a cutoff.

    The cutoff is linearly interpolated from ``lenient`` at level 0 to ``strict`` at ``LEVELS``.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the rejection threshold at the given level."""
        return self.lenient + level * ((self.strict - self.lenient) / LEVELS)

    def first_level(self) -> Column:
        """Return the most lenient level at which the rule rejects the text."""
        scaled_metric = (F.expr(self.measure) - self.lenient) / (
            self.strict - self.lenient
        )
        return F.when(
            scaled_metric <= 1, F.greatest(F.ceil(scaled_metric * LEVELS), F.lit(0))
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols / n_words", lenient=1.0, strict=0.1),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", lenient=0.9, strict=0.4),
    QualityRule("long_words", "word_chars / n_words", lenient=30.0, strict=10.0),
    QualityRule("short_words", "word_chars / n_words", lenient=1.0, strict=2.5),
    # Vocabulary size in prose grows roughly with the square root of the text length.
    QualityRule(
        "small_vocabulary", "n_distinct_words / sqrt(n_words)", lenient=0.5, strict=2.0
    ),
)


@dataclass(frozen=True)
class RiskTolerance:
    """The maximum ``false_rejection`` rate of good texts per stratum, at a given ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


@dataclass(frozen=True)
class QualityResult:
    """Per-document verdicts, and the cutoffs for each stratum that has a certified setting."""

    verdicts: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    risk: RiskTolerance = RiskTolerance(),
) -> QualityResult:
    """Compute text metrics, calibrate cutoffs on the labelled texts, and apply them to all texts.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. The verdicts contain the
    ``compute_text_metrics`` columns, ``failed_rules``, ``kept`` and the ``key`` from
    ``row_key(*strata)``. Texts that fail the base rule are always rejected; ``risk`` bounds the
    false rejection rate among the rest. A stratum with too few labels to certify any cutoff uses
    only the base rule.

    Every row gets a verdict, including duplicates and rows with a null ``doc_id``. Null or empty
    texts fail the base rule, and null is treated as a regular stratum. Null labels are ignored;
    duplicates of a labelled text count once, as good if any is labelled good. Other columns are
    ignored, and empty input produces no rows.
    """
    # Hash the values so that a null stratum, which a join would not match, also gets a join key.
    stratum_id = F.xxhash64(F.lit(0), *[F.xxhash64(name) for name in strata]).alias(
        "stratum_id"
    )
    stratum_name = F.to_json(F.struct(*strata)).alias("stratum")
    texts = select_document_texts(
        docs, row_key(*strata).alias("key"), stratum_id, stratum_name
    )
    metrics = materialize(compute_text_metrics(texts))
    levels = F.array(
        *[F.when(~F.col("base_failed"), rule.first_level()) for rule in rules]
    )
    metrics = metrics.withColumn("levels", levels)
    settings = materialize(
        _select_certified_settings(_build_holdout(metrics, labels), len(rules), risk)
    )

    def is_rule_enabled(index: int) -> Column:
        return F.col("left_out") != index

    failed_rules = [
        F.when(is_rule_enabled(i) & (F.col("levels")[i] <= F.col("level")), rule.name)
        for i, rule in enumerate(rules)
    ]
    stratum_settings = settings.select("stratum_id", "left_out", "level")
    verdicts = (
        look_up(metrics, stratum_settings, ["stratum_id"], "left")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum_id", "levels", "left_out", "level")
    )
    cutoffs = {
        rule.name: F.when(is_rule_enabled(i), rule.cutoff(F.col("level")))
        for i, rule in enumerate(rules)
    }
    return QualityResult(
        verdicts, settings.withColumns(cutoffs).drop("stratum_id", "left_out")
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    verdicts = evaluate_quality(docs, labels, strata, rules, risk).verdicts
    rejected_keys = verdicts.where("NOT kept").select("key").distinct()
    return unpacked(
        look_up(packed(docs, key=row_key(*strata)), rejected_keys, ["key"], "left_anti")
    )


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its metrics and a ``base_failed`` flag (too short or too repetitive).

    ``word_chars`` counts the code points in words. Lines without a word are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by any five-word window that occurs more than once in the text. Requires no shuffle.
    """
    tokenized = texts.withColumns(
        {
            "words": F.array_remove(F.split("text", r"[\x20\x09-\x0D]"), ""),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    metrics = tokenized.withColumns(
        {name: expr.cast("long") for name, expr in metric_exprs.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return metrics.withColumn("base_failed", base_failed).drop("text", "words", "lines")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, sorting the windows only if two share a hash."""
    window_count = F.size(words) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(1), window_count)
    shifted = [
        F.slice(words, offset + 1, window_count) for offset in range(WINDOW_WORDS)
    ]
    hashes = F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))

    def build_window(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return F.struct(window.alias("words"), start.alias("start"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window["words"] == prev_window["words"]) | (
                window["words"] == next_window["words"]
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        new_words = F.least(start - acc["start"], F.lit(WINDOW_WORDS))
        return F.struct((acc["words"] + new_words).alias("words"), start.alias("start"))

    initial_state = F.struct(
        F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("start")
    )
    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window)), find_repeated_starts
    )
    return (
        F.when(window_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == window_count, 0)
        .otherwise(
            F.aggregate(repeated_starts, initial_state, accumulate_coverage)["words"]
        )
    )


def _build_holdout(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled texts that pass the base rule, deduplicated within each stratum."""
    labels = labels.select("doc_id", F.col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good")
    )
    return (
        look_up(metrics.where("NOT base_failed"), labels, ["doc_id"])
        .groupBy("stratum_id", "stratum", "levels", F.col("key").dropFields("doc_id"))
        .agg(F.bool_or("good").alias("good"))
    )


def _select_certified_settings(
    holdout: DataFrame, rule_count: int, risk: RiskTolerance
) -> DataFrame:
    """Select the certified setting that misclassifies the fewest labelled texts in each stratum.

    A setting applies one level to all rules, or to all but one, as a rule may not suit a stratum.
    The significance level is split evenly across strata and rule sets (Bonferroni correction).
    Levels within a rule set need no further correction: their rejections are nested, so testing
    them in order and stopping at the first failure is a fixed-sequence test.
    """
    first_levels = [
        F.array_min(
            F.array(
                *[F.col("levels")[i] for i in range(rule_count) if i != excluded_rule]
            )
        )
        for excluded_rule in range(rule_count + 1)
    ]
    rule_set_keys = ["stratum_id", "stratum", "left_out"]
    histogram = materialize(
        holdout.select(
            "*", F.posexplode(F.array(*first_levels)).alias("left_out", "first_level")
        )
        .groupBy(*rule_set_keys, "first_level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    test_count = max(histogram.select(*rule_set_keys).distinct().count(), 1)
    false_rejections = F.col("good_rejected")
    good_count = F.col("n_good")
    p_value = binomial_cdf(false_rejections, good_count, risk.false_rejection)
    rank_window = Window.partitionBy("stratum_id").orderBy(
        false_rejections - F.col("bad_rejected"), F.desc("left_out"), F.desc("level")
    )
    return (
        histogram.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
        .groupBy(*rule_set_keys, "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.expr("sum(if(first_level <= level, good, 0)) AS good_rejected"),
            F.expr("sum(if(first_level <= level, bad, 0)) AS bad_rejected"),
        )
        .withColumn(
            "p_value",
            F.when(false_rejections < good_count * risk.false_rejection, p_value),
        )
        .where(F.col("p_value") <= (1 - risk.confidence) / test_count)
        .withColumn("rank", F.row_number().over(rank_window))
        .where("rank = 1")
        .drop("rank")
    )
