"""Publish imported objects to the shared object registry.

The registry is a table of saves, so it also records which projects use each object. A store's
registry combines the input saves with those published by its own imports.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import timestamp
from tablesync.operators.dimension import assign_surrogate_keys, max_surrogate_key
from tablesync.operators.joins import look_up
from tablesync.operators.keys import last_per_key
from tablesync.operators.merge import replace_where
from tablesync.plans.projects import objects
from tablesync.plans.projects.impact import package_objects
from tablesync.plans.projects.objects import (
    OBJECT,
    PACKAGE,
    SAVE_ORDER,
    SITE,
    USAGE_KEY,
    site_partitions,
)
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore

REGISTRY = "shared_objects"


def current_registry(store: TableStore, saves: DataFrame) -> DataFrame:
    """Return the stored registry merged with ``saves``, for previews and rendering."""
    return _upsert_saves(
        store.read(REGISTRY, _mark_unpublished(saves).schema), saves
    ).drop("is_published")


def publish(store: TableStore, packages: DataFrame, saves: DataFrame) -> None:
    """Upsert the objects from imported packages into the registry, in project name order.

    A package is defined by its cell's source; if a project has several packages with the same
    name, the maximum source is used. Existing parameters and connections keep their definitions,
    and new ones are inserted with a null definition. Each save replaces the project's previously
    published save of that object, so a rerun adds no rows.
    """
    partitions = site_partitions(
        store, packages.select(*SITE).union(saves.select(*SITE))
    )
    registry = _upsert_saves(
        partitions.read(REGISTRY, _mark_unpublished(saves).schema), saves
    )
    latest_saves = last_per_key(
        registry.select(*OBJECT, *SAVE_ORDER, "definition"), OBJECT, SAVE_ORDER
    )
    imported = (
        package_objects(packages)
        .groupBy(*USAGE_KEY)
        .agg(F.max("source").alias("source"))
    )
    now = timestamp(datetime.now(UTC).replace(tzinfo=None))
    new_saves = look_up(imported, latest_saves, OBJECT, "left").select(
        *USAGE_KEY,
        F.coalesce("source", "definition").alias("definition"),
        F.greatest("saved_at", now).alias("saved_at"),
        F.lit(True).alias("is_published"),
    )
    max_save_id = max_surrogate_key(current_registry(store, saves), "save_id")
    new_saves = assign_surrogate_keys(
        materialize(new_saves), "save_id", USAGE_KEY, max_save_id
    )
    partitions.write(
        {
            REGISTRY: replace_where(
                registry, new_saves, new_saves.select(*USAGE_KEY, "is_published")
            )
        }
    )


def published_changes(store: TableStore, saves: DataFrame) -> DataFrame:
    """Return each stored object with its change relative to ``saves`` and rendered package text.

    ``action`` is inserted, updated, unchanged, or kept if no import has published the object.
    """
    stored = store.read(REGISTRY)
    current = stored.groupBy(*OBJECT).agg(
        F.max_by("definition", F.struct(*SAVE_ORDER)).alias("definition"),
        F.bool_or("is_published").alias("is_brought"),
        F.count_distinct("project_name").alias("projects"),
    )
    previous = objects.latest_definitions(saves).select(
        *OBJECT, F.struct("definition").alias("old")
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(~F.col("is_brought"), "kept")
        .when(F.expr("old.definition <=> definition"), "unchanged")
        .otherwise("updated")
    )
    rendered = objects.render_packages(stored).withColumn("object_type", F.lit(PACKAGE))
    return (
        current.join(previous, OBJECT, "left")
        .join(rendered.withColumnRenamed("package_name", "object_name"), OBJECT, "left")
        .select(*OBJECT, action.alias("action"), "definition", "projects", "rendered")
    )


def _mark_unpublished(saves: DataFrame) -> DataFrame:
    return saves.withColumn("is_published", F.lit(False))


def _upsert_saves(stored: DataFrame, saves: DataFrame) -> DataFrame:
    incoming = _mark_unpublished(saves)
    return replace_where(stored, incoming, incoming.select("save_id", "is_published"))
