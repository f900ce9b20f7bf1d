"""Load any table in a store. Existing rows remain readable until the load succeeds."""

from datetime import date

from pyspark.sql import Column, DataFrame

from tablesync.operators.dimension import DimensionSpec, DimensionLoad, merge_dimension
from tablesync.operators.merge import Merge, MergeSpec, Scope, merge_snapshot
from tablesync.sources.store import TableStore


def merge_into(
    store: TableStore,
    table: str,
    source: DataFrame,
    spec: MergeSpec,
    scope: Scope | None = None,
) -> Merge:
    """Merge a snapshot into a stored table, creating it with the source schema if it is missing."""
    result = merge_snapshot(store.read(table, source.schema), source, spec, scope)
    store.write({table: result.state})
    return result


def merge_into_dimension(
    store: TableStore,
    table: str,
    source: DataFrame,
    spec: DimensionSpec,
    as_of: date | Column,
) -> DimensionLoad:
    """Merge ``source`` into a stored dimension, as of a single load date or a load date column."""
    result = merge_dimension(
        store.read(table, spec.empty(source).schema), source, spec, as_of
    )
    store.write({table: result.state})
    return result
