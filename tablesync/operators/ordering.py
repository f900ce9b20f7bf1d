"""Ordered computations that stay parallel under heavy key skew.

A window function sends all rows of a key to one task. These operators split the sort order into
blocks, process the blocks in parallel, and propagate only a small summary between blocks.
"""

import itertools
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.joins import look_up
from tablesync.operators.keys import non_key_columns
from tablesync.operators.shares import Shares
from tablesync.sources.scratch import (
    SMALL_FILE_OPTIONS,
    materialize,
    materialize_with_metrics,
)

# monotonically_increasing_id() stores the position within a partition in this many low bits.
_POSITION_BITS = 33
_BLOCK_ROWS = 4096


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    shares: Shares | None = None,
) -> DataFrame:
    """Assign global row numbers from 1 in the given order, without a single-partition sort.

    The sorted range partitions are materialized eagerly, so executor loss cannot change the
    numbering. Only one count per partition is collected. For ``shares``, see ``Shares.in_ranges``.
    """
    ranges_df = (
        shares.in_ranges(df, order_by) if shares else df.repartitionByRange(*order_by)
    )
    indexed_df = materialize(
        _with_positions(ranges_df.sortWithinPartitions(*order_by), output_col)
    )
    sizes = dict(indexed_df.groupBy("_partition").count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets_json = json.dumps(list(itertools.accumulate(preceding_sizes, initial=1)))
    offset = F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), "_partition")
    return indexed_df.withColumn(output_col, F.col(output_col) + offset).drop(
        "_partition"
    )


def materialize_numbered(df: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` with unique positive row IDs and return it with an upper bound on them.

    Unlike ``number_rows``, this needs no shuffle. IDs are interleaved across partitions, so they
    are unordered and have gaps when partition sizes differ.
    """
    indexed_df, stats = materialize_with_metrics(
        _with_positions(df, id_col),
        SMALL_FILE_OPTIONS,
        partitions=F.expr("coalesce(max(_partition) + 1, 0)"),
        turns=F.expr(f"coalesce(max({id_col}) + 1, 0)"),
    )
    row_id = F.col(id_col) * stats["partitions"] + F.col("_partition") + 1
    return (
        indexed_df.withColumn(id_col, row_id).drop("_partition"),
        stats["turns"] * stats["partitions"],
    )


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Assign row numbers from 1 within each key, in the given order. Keys must not be null."""
    numbered_df = number_rows(df, [*keys, *order_by], output_col)
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    row_number = F.col(output_col) - F.col("_start") + 1
    return (
        look_up(numbered_df, offsets_df, keys)
        .withColumn(output_col, row_number)
        .drop("_start")
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each key's non-null values by rank, without buffering them.

    Any remaining columns act as tiebreakers that spread a run of equal values across tasks.
    """
    sort_cols = [*keys, value_col, *non_key_columns(df, [*keys, value_col])]
    ranked_df = number_rows(df.where(F.isnotnull(value_col)), sort_cols, "_rank")
    midpoints_df = (
        ranked_df.groupBy(*keys)
        .agg((F.min("_rank") + F.max("_rank")).alias("_ends"))
        .selectExpr("explode(array(_ends DIV 2, (_ends + 1) DIV 2)) AS _rank")
    )
    return (
        ranked_df.join(midpoints_df, "_rank", "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
    output_col: str,
    block_size: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add an array of up to ``lookback`` values that immediately precede each row within its key.

    The last ``lookback`` rows of each block are replicated into the next block as window overlap.
    """
    block_size = max(block_size, lookback)
    primary_block = f"_rank DIV {block_size}"
    target_blocks = (
        f"explode(sequence({primary_block}, (_rank + {lookback}) DIV {block_size}))"
    )
    window = (
        Window.partitionBy("_block", *keys).orderBy("_rank").rowsBetween(-lookback, -1)
    )
    return (
        number_rows(df, [*keys, *order_by], "_rank")
        .withColumn("_block", F.expr(target_blocks))
        .withColumn(output_col, F.collect_list(value_col).over(window))
        .where(f"_block = {primary_block}")
        .drop("_block", "_rank")
    )


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    totals: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
    grand_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding rows of each key; null for the first row.

    ``totals`` maps an output column to ``F.sum``, ``F.min`` or ``F.max`` and its input value.
    ``grand_totals`` maps an output column to a ``totals`` entry to compute over the whole key.
    ``block`` must be non-decreasing along ``order_by``, such as the date of a timestamp. One
    summary row per block supplies the aggregates of the other blocks.
    """
    aggs = {name: agg_func(name) for name, (agg_func, _) in totals.items()}
    values = {name: value for name, (_, value) in totals.items()}
    df = df.withColumns({"_block": block, "_is_row": F.lit(True), **values})
    block_window = Window.partitionBy(*keys).orderBy("_block")
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("_is_row"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_exprs = {name: total.over(preceding_blocks) for name, total in aggs.items()}
    row_exprs = {name: total.over(preceding_rows) for name, total in aggs.items()}
    for name, total in (grand_totals or {}).items():
        block_exprs[name] = aggs[total].over(all_blocks)
        row_exprs[name] = F.first(name).over(preceding_rows)

    summary_df = df.groupBy(*keys, "_block").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return (
        df.unionByName(summary_df.withColumns(block_exprs), allowMissingColumns=True)
        .withColumns(row_exprs)
        .where("_is_row")
        .drop("_block", "_is_row")
    )


def _with_positions(df: DataFrame, output_col: str) -> DataFrame:
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    return df.withColumns({"_partition": F.spark_partition_id(), output_col: position})
