"""Scheduling rules that define wait dependencies or mutual exclusion between projects.

This module builds and validates the rule table. Enforcement is left to the scheduler.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.values import ordered_string_agg, parse_unsigned_int
from tablesync.operators.graph import shortest_paths
from tablesync.operators.joins import fan_out
from tablesync.operators.merge import filter_scope, replace_where


class RuleKind(NamedTuple):
    """A rule kind, identified by its name and qualifier in the configuration table."""

    rule: str
    qualifier: str


class RuleRebuild(NamedTuple):
    """The rebuilt rule table, with ``is_new`` set on inserted rows, and the deleted rows."""

    rules: DataFrame
    deleted: DataFrame


EXCLUSION = RuleKind("Cannot Run While Any", "Is Running")
WAIT = RuleKind("Must Wait Until All", "Has Succeeded")
# Catalog refresh projects share staging tables, so they must not run concurrently. A blocked
# project retries after the interval below.
REFRESH_PROJECTS = "Metadata Refresh%"
RETRY_QUANTITY, RETRY_UNIT = 1, "Minutes"

_MAX_ID_DIGITS = 18


def rule_ids(config: DataFrame, kind: RuleKind) -> DataFrame:
    """Return the ``rule_id`` of each configuration row that defines the given rule kind."""
    matches_kind = (F.col("setting_name") == kind.rule) & (
        F.col("qualifier") == kind.qualifier
    )
    return (
        config.where("section = 'rule'")
        .where(matches_kind)
        .selectExpr("config_id AS rule_id")
    )


def name_matches(pattern: str) -> Column:
    """Return a predicate matching project names against a case-insensitive SQL LIKE pattern."""
    return F.col("project_name").ilike(pattern)


def rebuild_exclusions(
    rules: DataFrame,
    projects: DataFrame,
    config: DataFrame,
    name_pattern: str = REFRESH_PROJECTS,
    kind: RuleKind = EXCLUSION,
) -> RuleRebuild:
    """Create one rule per matching project, listing all matching projects in its site.

    Their existing rules of that kind are deleted; all other rules are preserved. Raises
    ``ValueError`` if the kind is configured more than once. If it is not configured, the new rules
    have a null ``rule_id``.
    """
    config_rows = rule_ids(config, kind).take(2)
    if len(config_rows) > 1:
        raise ValueError(f"The configuration defines {kind} more than once")
    rule_id = F.lit(config_rows[0].rule_id if config_rows else None).cast("bigint")
    matched_projects = projects.where(name_matches(name_pattern)).withColumn(
        "rule_id", rule_id
    )
    ids_by_site = matched_projects.groupBy("site_id").agg(
        ordered_string_agg(F.col("project_id"), ["project_id"]).alias(
            "referenced_projects"
        )
    )
    rule_values = {
        "id": F.uuid(),
        "wait_time_quantity": F.lit(RETRY_QUANTITY),
        "wait_time_unit": F.lit(RETRY_UNIT),
        "rule_quantity": F.lit(None),
        "rule_date_part": F.lit(None),
        "is_new": F.lit(True),
    }
    stored = rules.withColumn("is_new", F.lit(False))
    new_rules = (
        fan_out(matched_projects, ids_by_site, ["site_id"])
        .withColumns(rule_values)
        .select(*stored.columns)
    )
    replace_keys = matched_projects.select("project_id", "rule_id")
    return RuleRebuild(
        replace_where(stored, new_rules, replace_keys),
        filter_scope(rules, replace_keys),
    )


def explode_rule_lists(rules: DataFrame) -> DataFrame:
    """Explode each rule's project list into rows, parsing numeric items as ``listed_id``."""
    items = F.posexplode(F.split("referenced_projects", ",")).alias("place", "text")
    return rules.select("id", "project_id", items).select(
        "id",
        (F.col("place") + 1).alias("position"),
        "project_id",
        F.trim("text").alias("item"),
        parse_unsigned_int("text", _MAX_ID_DIGITS).alias("listed_id"),
    )


def listed_projects(rules: DataFrame, config: DataFrame, kind: RuleKind) -> DataFrame:
    """Return the distinct (``project_id``, ``listed_id``) pairs for rules of the given kind."""
    items = explode_rule_lists(filter_scope(rules, rule_ids(config, kind)))
    return (
        items.where("listed_id IS NOT NULL")
        .select("project_id", "listed_id")
        .distinct()
    )


def find_invalid_list_items(rules: DataFrame, projects: DataFrame) -> DataFrame:
    """Return non-numeric, unknown or duplicate project references in rules."""
    first_position = F.min("position").over(Window.partitionBy("id", "listed_id"))
    known_projects = projects.selectExpr("project_id AS listed_id", "true AS known")
    problem = (
        F.when(F.isnull("listed_id"), "not_a_number")
        .when(F.isnull("known"), "unknown_project")
        .when(F.col("position") > F.col("first_position"), "repeated")
    )
    return (
        explode_rule_lists(rules)
        .withColumn("first_position", first_position)
        .join(known_projects, "listed_id", "left")
        .select("id", "position", "project_id", "item", problem.alias("problem"))
        .where("problem IS NOT NULL")
    )


def wait_closure(rules: DataFrame, config: DataFrame) -> DataFrame:
    """Return the transitive closure of wait dependencies, flagging cycles as ``circular``."""
    paths = shortest_paths(
        listed_projects(rules, config, WAIT).toDF("source", "target")
    )
    reverse_paths = paths.selectExpr(
        "target AS source", "source AS target", "hops AS hops_back"
    )
    return paths.join(reverse_paths, ["source", "target"], "left").selectExpr(
        "source AS project_id",
        "target AS waits_for",
        "hops",
        "hops_back IS NOT NULL AS circular",
    )
