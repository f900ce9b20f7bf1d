"""Predict a column's data type from its name in order to flag unusual type choices.

The model is a table of rules at three levels, where the most specific match applies: the full
name, the name's suffix (the part after its last underscore), and a default for any name.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import timestamp
from tablesync.operators.keys import first_per_key
from tablesync.plans.catalog.raw import COLUMN, RawCatalog
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore

logger = logging.getLogger(__name__)

RULES = "type_rules"
SUGGESTIONS = "type_suggestions"
ACCURACY = "held-out accuracy"

# A full-name rule needs this many columns of the same type to override the suffix rule.
_MIN_SUPPORT_FOR_NAME = 5
# Version suffixes such as _2 or _v2 do not predict the type, so the preceding word is used.
_VERSION_SUFFIX = r"_v?[0-9]+\z"


def typed_columns(catalog: RawCatalog) -> DataFrame:
    """Return each column's first scan time and its type in that scan, excluding null types."""
    by_column_and_type = catalog.valid(catalog.columns).groupBy(*COLUMN, "data_type")
    first_seen = by_column_and_type.agg(F.min("scanned_at").alias("scanned_at"))
    return first_per_key(first_seen, COLUMN, ["scanned_at"]).where(
        "data_type IS NOT NULL"
    )


def fit_rules(columns: DataFrame) -> DataFrame:
    """Return the most frequent type per ``level`` and ``clue``, breaking ties alphabetically."""
    stack_args = [
        arg
        for level, feature in _name_features().items()
        for arg in (F.lit(level), feature)
    ]
    type_counts = (
        columns.select(
            "data_type",
            F.stack(F.lit(len(stack_args) // 2), *stack_args).alias("level", "clue"),
        )
        .groupBy("level", "clue", "data_type")
        .agg(F.count("*").alias("support"), (-F.count("*")).alias("rank"))
    )
    rules = first_per_key(type_counts, ["level", "clue"], ["rank", "data_type"]).drop(
        "rank"
    )
    return rules.where(f"level != 'name' OR support >= {_MIN_SUPPORT_FOR_NAME}")


def suggest_types(columns: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggested_type`` from the most specific rule that matches each column's name."""
    joined, features = columns, _name_features()
    for level in ("name", "ending"):
        lookup = rules.where(F.col("level") == level).selectExpr(
            "clue", f"data_type AS by_{level}"
        )
        joined = joined.withColumn("clue", features[level]).join(lookup, "clue", "left")
    default_type = rules.where("level = 'any'").select("data_type").scalar()
    suggestion = F.coalesce("by_name", "by_ending", default_type)
    return joined.select(*columns.columns, suggestion.alias("suggested_type"))


def train_and_suggest(
    store: TableStore, catalog: RawCatalog, cutoff: datetime
) -> DataFrame:
    """Fit and save rules on columns first seen before ``cutoff``, then evaluate on the rest.

    The held-out accuracy is logged and recorded in the store's progress metadata.
    """
    columns = materialize(typed_columns(catalog))
    is_training = F.col("scanned_at") < timestamp(cutoff)
    with store.atomically():
        rules = store.save(RULES, fit_rules(columns.where(is_training)))
        suggestions = suggest_types(
            columns.where(~is_training).drop("scanned_at"), rules
        )
        suggestions, metrics = store.save_measured(
            SUGGESTIONS,
            suggestions,
            accuracy=F.expr("avg(int(suggested_type <=> data_type))"),
        )
        store.progress[ACCURACY] = metrics["accuracy"]
    logger.info("Type suggestions: %s %s", ACCURACY, metrics["accuracy"])
    return suggestions


def _name_features() -> dict[str, Column]:
    name = F.lower("column_name")
    stem = F.regexp_replace(name, _VERSION_SUFFIX, "")
    return {"name": name, "ending": F.substring_index(stem, "_", -1), "any": F.lit("")}
