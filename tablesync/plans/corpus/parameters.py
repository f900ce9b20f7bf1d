"""Extract parameters from code and audit their defaults for conflicts and leaked secrets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions import placeholders
from tablesync.functions.values import stack_rows
from tablesync.operators.joins import look_up
from tablesync.operators.keys import latest_times
from tablesync.plans.corpus.cells import CELL
from tablesync.plans.corpus.files import FILE, REPO, code_files

SEARCHED_FIELDS = ("source", "arguments_expr", "working_directory")


def extract_parameters(
    cells: DataFrame, keys: Sequence[str] = tuple(CELL)
) -> DataFrame:
    """Return one row per placeholder in cell source and process settings, with secrets masked."""
    fields = stack_rows(
        *[{"field": f"'{field}'", "text": field} for field in SEARCHED_FIELDS]
    )
    matches = F.posexplode(placeholders.find_placeholders("text")).alias(
        "place", "placeholder"
    )
    placeholder = F.col("placeholder")
    name = F.col("name")
    default = placeholders.placeholder_default(placeholder)
    masked_default = F.when(
        default.isNotNull() & placeholders.is_secret(name), placeholders.MASK
    )
    return (
        cells.select(*keys, fields)
        .select(*keys, "field", matches)
        .withColumn("name", placeholders.name_of(placeholder))
        .select(
            *keys,
            "field",
            (F.col("place") + 1).alias("position"),
            name,
            placeholders.placeholder_form(placeholder).alias("form"),
            F.coalesce(masked_default, default).alias("default_value"),
            placeholders.is_system(name).alias("is_system"),
        )
    )


def find_default_conflicts(parameters: DataFrame) -> DataFrame:
    """Find parameters with conflicting defaults within a repository.

    An import merges them into one shared object, so only the ``usual_default`` would be kept.
    """
    keys = [*REPO, "name"]
    usage_counts = (
        parameters.where("form != 'bare'")
        .groupBy(*keys, "path", "default_value")
        .count()
    )
    # Grouping sets count by file and by default in one aggregation, so files are parsed only once.
    by_file_or_default = usage_counts.groupingSets(
        [[*keys, "path"], [*keys, "default_value"]], *keys, "path", "default_value"
    ).agg(F.sum("count").alias("count"))
    count = F.when(F.isnotnull("default_value"), F.col("count"))
    most_frequent = F.min(F.when(count.isNotNull(), F.struct(-count, "default_value")))
    return (
        by_file_or_default.groupBy(*keys)
        .agg(
            F.sum(count).alias("uses"),
            F.count("path").alias("files"),
            F.count("default_value").alias("distinct_defaults"),
            most_frequent["default_value"].alias("usual_default"),
            (F.sum(count) - F.max(count)).alias("deviating_uses"),
        )
        .where("distinct_defaults > 1")
    )


def find_secret_defaults(listings: DataFrame) -> DataFrame:
    """Report where and when secrets were hardcoded as defaults, without returning their values.

    Searches the raw contents of every scan, because a secret remains compromised after removal
    and can also leak from a file that fails to parse.
    """
    placeholder = F.col("placeholder")
    has_value = placeholders.placeholder_default(placeholder).rlike("[^ ']")
    findings = (
        code_files(listings)
        .withColumn(
            "placeholder", F.explode(placeholders.find_placeholders("contents"))
        )
        .withColumn("name", placeholders.name_of(placeholder))
        .where(placeholders.is_secret(F.col("name")) & has_value)
        .groupBy(*FILE, "name")
        .agg(
            F.min("scanned_at").alias("first_seen"),
            F.max("scanned_at").alias("last_seen"),
        )
    )
    return (
        look_up(findings, latest_times(listings, REPO, "scanned_at"), REPO)
        .withColumn("still_present", F.col("last_seen") == F.col("scanned_at"))
        .drop("scanned_at")
    )
