"""Analyze the impact of package imports on shared objects and the projects that use them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import placeholders
from tablesync.operators.graph import count_distinct_members
from tablesync.operators.joins import fan_out, look_up
from tablesync.operators.merge import filter_scope
from tablesync.plans.projects.importing import IMPORTED
from tablesync.plans.projects.objects import (
    CONNECTION,
    OBJECT,
    PACKAGE,
    PARAMETER,
    PROJECT,
    USAGE_KEY,
    latest_definitions,
)
from tablesync.sources.scratch import materialize

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def package_objects(
    packages: DataFrame, project_key: Sequence[str] = tuple(PROJECT)
) -> DataFrame:
    """Explode each package into rows for itself (with ``source``), its connection and parameters."""

    def build_object(
        object_type: str, name: Column, source: Column | None = None
    ) -> Column:
        fields = {"object_type": object_type, "object_name": name, "source": source}
        return F.struct(
            *[F.lit(value).cast("string").alias(key) for key, value in fields.items()]
        )

    parameters = F.filter(
        placeholders.names_in("source"), lambda n: ~placeholders.is_system(n)
    )
    objects = F.concat(
        F.array(build_object(PACKAGE, F.col("package_name"), F.col("source"))),
        F.array(build_object(CONNECTION, F.nullif("connection", F.lit("")))),
        F.transform(parameters, lambda name: build_object(PARAMETER, name)),
    )
    return packages.select(*project_key, F.inline(objects)).where(
        "object_name IS NOT NULL"
    )


def incoming_objects(
    packages: DataFrame, saves: DataFrame, project_key: Sequence[str] = tuple(PROJECT)
) -> DataFrame:
    """Classify each object in a project's packages as new, changed or unchanged.

    Only incoming packages carry a definition, so only packages can be marked as changed. Sources
    are compared by hash.
    """
    usage_key = [*project_key, "object_type", "object_name"]
    source_hash = F.sha2("source", 256)
    registered = latest_definitions(
        saves.withColumn("definition", F.sha2("definition", 256))
    )
    matches_registry = F.expr(
        "least_source <=> definition AND greatest_source <=> definition"
    )
    status = (
        F.when(F.isnull("registered"), NEW)
        .when((F.col("object_type") == PACKAGE) & ~matches_registry, CHANGED)
        .otherwise(UNCHANGED)
    )
    return (
        package_objects(packages, project_key)
        .withColumn("source", source_hash)
        .groupBy(*usage_key)
        .agg(
            F.min("source").alias("least_source"),
            F.max("source").alias("greatest_source"),
        )
        .transform(
            look_up, registered.withColumn("registered", F.lit(True)), OBJECT, "left"
        )
        .select(*usage_key, status.alias("status"))
    )


def with_other_projects(objects: DataFrame, saves: DataFrame) -> DataFrame:
    """Add ``other_projects``, the sorted names of the other projects that use each object.

    Each list is collected once per object, and only for objects in the report. If a site is too
    large to collect these lists, use ``impact_counts`` to get counts instead.
    """
    dependents = (
        filter_scope(_object_usages(saves), objects.select(*OBJECT))
        .groupBy(*OBJECT)
        .agg(F.sort_array(F.collect_list("project_name")).alias("users"))
    )
    other_projects = (
        "coalesce(array_remove(users, project_name), array()) AS other_projects"
    )
    return fan_out(objects, materialize(dependents), OBJECT, "left").selectExpr(
        *objects.columns, other_projects
    )


def preview_notebooks(packages: DataFrame, saves: DataFrame) -> DataFrame:
    """Report the impact of resolved notebook projects, or the reason a project has no packages."""
    project_key = ["project_id", *PROJECT]
    is_imported = F.col("status") == IMPORTED
    incoming = incoming_objects(packages.where(is_imported), saves, project_key)
    failed = packages.where(~is_imported).select(*project_key, "status")
    report = materialize(incoming.unionByName(failed, allowMissingColumns=True))
    return with_other_projects(report, saves)


def impact_counts(objects: DataFrame, saves: DataFrame) -> DataFrame:
    """Count each project's new and changed objects, and the other projects using a changed one."""
    status = F.col("status")
    usages = _object_usages(saves)
    changed = objects.where(status == CHANGED).drop("status")
    members = usages.withColumnRenamed("project_name", "member")
    dependent_counts = count_distinct_members(
        changed, members, PROJECT, OBJECT, "reached"
    )
    counts = (
        objects.join(usages.withColumn("in_use", F.lit(True)), USAGE_KEY, "left")
        .groupBy(*PROJECT)
        .agg(
            F.count_if(status == NEW).alias("new_objects"),
            F.count_if(status == CHANGED).alias("changed_objects"),
            F.bool_or((status == CHANGED) & F.isnotnull("in_use")).alias(
                "reaches_itself"
            ),
        )
    )
    affected_count = "coalesce(reached, 0) - int(reaches_itself) AS affected_projects"
    return counts.join(dependent_counts, PROJECT, "left").selectExpr(
        *PROJECT, "new_objects", "changed_objects", affected_count
    )


def _object_usages(saves: DataFrame) -> DataFrame:
    return saves.select(*USAGE_KEY).distinct()
