"""Single-pass change data capture over a series of full snapshots.

Merging snapshots sequentially costs one join with the target table per snapshot.
``compute_snapshot_changes`` finds every insert, update and delete that those merges would make,
with a number of shuffles that is independent of the number of snapshots or scopes:

1. Number the snapshots of each scope; the target table is snapshot 0.
2. Deduplicate identical rows into one with a bitmask of the snapshots that contain it. Partial
   aggregation collapses duplicate and unchanged rows before the shuffle, and keys that never change
   are filtered out after it.
3. Compare each remaining run of set bits, a *span*, with the adjacent spans.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.values import (
    any_of,
    raise_validation_error,
    stack_rows,
    struct_of,
)
from tablesync.operators.changes import (
    PACKED_KEY_COLUMNS,
    packed_key,
    drop_null_only_updates,
    drop_updates,
)
from tablesync.operators.joins import look_up, prefilter_by_keys
from tablesync.operators.keys import (
    CONFLICTING_ROWS_ERROR,
    NULL_KEY_ERROR,
    non_key_columns,
)
from tablesync.operators.merge import DELETE, INSERT, UPDATE, MergeSpec
from tablesync.operators.ordering import with_preceding_totals
from tablesync.operators.shares import SHARE, Shares
from tablesync.sources.scratch import materialize

NUMBER = "snapshot_number"
COUNT = "snapshot_count"
BLOCK, MASK = "snapshot_block", "snapshot_mask"
PRESENCE_COLUMNS = (COUNT, BLOCK, MASK)
# Target and deduplicated rows go through several sorts, whereas most raw rows collapse immediately.
FOLDED_WEIGHT = 4


@dataclass(frozen=True)
class Snapshots:
    """Full snapshots of some scopes of a table, such as database scans.

    Attributes:
        scope: Key columns that identify which part of the table a snapshot covers.
        calendar: One row per snapshot, including empty ones, with its ``snapshot_number`` within
            its scope and that scope's ``snapshot_count``.
        rows: Rows of all snapshots, with ``PRESENCE_COLUMNS``: bit i of the mask is set if
            snapshot 64 * block + i contains the row. Duplicates count once.
        is_folded: True if identical rows are known to have been deduplicated.
        shares: Partitioning scheme that co-locates related rows. An existing ``SHARE`` is kept.
    """

    scope: Sequence[str]
    calendar: DataFrame
    rows: DataFrame
    is_folded: bool = False
    shares: Shares | None = None

    def folded(self, columns: Sequence[str]) -> "Snapshots":
        """Project to ``columns`` and deduplicate rows within each block, OR-ing their bitmasks."""
        shard_cols = [SHARE] if SHARE in self.rows.columns else []
        df = self.rows.groupBy(*shard_cols, *columns, COUNT, BLOCK).agg(
            F.bit_or(MASK).alias(MASK)
        )
        return replace(self, rows=df, is_folded=True)

    def fitted_to(self, target_df: DataFrame) -> "Snapshots":
        """Return the snapshots with ``shares`` also fitted to ``target_df``. Triggers a count."""
        if not self.shares or self.shares.cuts is None:
            return self
        shares = self.shares.fitted_to(target_df, FOLDED_WEIGHT)
        df = self.rows if shares.cuts == self.shares.cuts else self.rows.drop(SHARE)
        return replace(self, rows=df, shares=shares)

    def shares_like(self, shares: Shares | None) -> Shares | None:
        """Return ``self.shares`` if it co-locates the same rows as ``shares``, else ``shares``."""
        return self.shares if self.shares == shares else shares

    def unfolded(self) -> DataFrame:
        """Explode each row into one row per snapshot in its bitmask, with the calendar columns."""
        numbers = F.expr(
            f"explode(sequence({BLOCK} * 64, least({BLOCK} * 64 + 63, {COUNT})))"
        )
        is_present = f"bit_get({MASK}, int({NUMBER} % 64)) = 1"
        df = (
            self.rows.withColumn(NUMBER, numbers)
            .where(is_present)
            .drop(*PRESENCE_COLUMNS)
        )
        return _join_snapshot(df, self.calendar, self.scope, [NUMBER], self.shares)


def build_snapshot_calendar(
    snapshots_df: DataFrame, scope: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the snapshots in ``snapshots_df``, which has one row per snapshot.

    The ``order_by`` columns identify and order a scope's snapshots, starting with a timestamp.
    The calendar is materialized, so Spark knows its size and broadcasts it when small enough.
    """
    calendar_df = with_preceding_totals(
        snapshots_df,
        scope,
        block=F.to_date(order_by[0]),
        order_by=order_by,
        totals={NUMBER: (F.sum, F.lit(1))},
        grand_totals={COUNT: NUMBER},
    )
    return materialize(calendar_df.withColumn(NUMBER, F.coalesce(NUMBER, F.lit(0)) + 1))


def last_two_snapshots(calendar_df: DataFrame) -> DataFrame:
    """Keep each scope's latest snapshot as number 1 and the previous one as 0, the target table."""
    renumbered_cols = {
        NUMBER: F.col(NUMBER) - F.col(COUNT) + 1,
        COUNT: F.lit(1).cast("long"),
    }
    return calendar_df.withColumns(renumbered_cols).where(F.col(NUMBER) >= 0)


def assign_rows_to_snapshots(
    calendar_df: DataFrame,
    df: DataFrame,
    scope: Sequence[str],
    order_by: Sequence[str],
    shares: Shares | None = None,
) -> Snapshots:
    """Tag each row with its snapshot, dropping rows whose snapshot is not in the calendar."""
    if shares and SHARE not in df.columns:
        df = prefilter_by_keys(df, calendar_df, [*scope, *order_by])
    lookup_df = calendar_df.select(*scope, *order_by, COUNT, NUMBER)
    mask_exprs = [
        f"{NUMBER} DIV 64 AS {BLOCK}",
        f"shiftleft(1L, int({NUMBER} % 64)) AS {MASK}",
    ]
    tagged_df = _join_snapshot(df, lookup_df, scope, order_by, shares).selectExpr(
        "*", *mask_exprs
    )
    return Snapshots(scope, calendar_df, tagged_df.drop(NUMBER), shares=shares)


def number_snapshots(
    snapshots_df: DataFrame,
    df: DataFrame,
    scope: Sequence[str],
    order_by: Sequence[str],
) -> Snapshots:
    """Build a calendar from ``snapshots_df`` and assign the rows of ``df`` to its snapshots."""
    return assign_rows_to_snapshots(
        build_snapshot_calendar(snapshots_df, scope, order_by), df, scope, order_by
    )


def compute_snapshot_changes(
    snapshots: Snapshots, spec: MergeSpec, target_df: DataFrame | None = None
) -> DataFrame:
    """Return the change feed from merging the snapshots, oldest first, into ``target_df``.

    The target defaults to an empty table. Each change includes the calendar columns of the snapshot
    that caused it; a key changes at most once per snapshot. A null key, or conflicting rows for one
    key in one snapshot, fails the job no later than when the changes are applied.
    """
    shares = snapshots.shares if snapshots.shares == spec.shares else None
    packed_df = _pack_rows(snapshots, spec, target_df, shares)
    masks_df = (
        replace(snapshots, rows=packed_df).folded([*PACKED_KEY_COLUMNS, "_values"]).rows
    )

    changes_df = _span_boundary_changes(_masks_to_spans(masks_df, spec))
    if not spec.update:
        changes_df = drop_updates(changes_df, NUMBER)
    elif not spec.null_safe:
        changes_df = drop_null_only_updates(changes_df, spec.compare, NUMBER)
    scope = snapshots.scope
    scoped_df = changes_df.withColumns(
        {column: F.col("key")[column] for column in scope}
    )
    sharded_df = scoped_df.withColumnRenamed("key_hash", SHARE)
    feed_df = _join_snapshot(sharded_df, snapshots.calendar, scope, [NUMBER], shares)
    if shares and shares.cuts != spec.shares.cuts:
        # Consumers applying the changes locate target rows by the shard key of ``spec.shares``.
        feed_df = feed_df.withColumns(
            {column: F.col("key")[column] for column in shares.group}
        )
        feed_df = feed_df.withColumn(SHARE, spec.shares.of_row()).drop(*shares.group)
    return feed_df.withColumnRenamed(SHARE, "key_hash").drop(*scope)


def _pack_rows(
    snapshots: Snapshots,
    spec: MergeSpec,
    target_df: DataFrame | None,
    shares: Shares | None,
) -> DataFrame:
    """Pack snapshot rows and in-scope target rows into key, value and presence columns."""
    scope = snapshots.scope
    columns = [*([SHARE] if shares else []), *spec.keys, *spec.compare]
    scopes_df = snapshots.calendar.where(f"{NUMBER} = 1").select(*scope, COUNT)
    values = F.struct(*spec.compare).alias("_values")
    if target_df is not None:
        target_df = shares.for_union(target_df) if shares else target_df
        target_df = target_df.select(
            *columns, F.expr(f"0L AS {BLOCK}"), F.expr(f"1L AS {MASK}")
        )

    if shares:
        df = shares.for_union(snapshots.rows).select(*columns, *PRESENCE_COLUMNS)
        if target_df is not None:
            df = shares.look_up(df.drop(COUNT).unionByName(target_df), scopes_df)
        key_cols = F.col(SHARE).alias("key_hash"), struct_of(spec.keys).alias("key")
        return shares.gather(df).select(*key_cols, values, *PRESENCE_COLUMNS)

    df = snapshots.rows.select(*columns, *PRESENCE_COLUMNS)
    if target_df is not None:
        df = df.unionByName(look_up(target_df, scopes_df, scope))
    packed_df = df.select(
        *packed_key(spec.keys, spec.shares), values, *PRESENCE_COLUMNS
    )
    # Partial aggregation barely shrinks deduplicated rows, so shuffle once by key for all steps.
    return packed_df.repartition("key_hash") if snapshots.is_folded else packed_df


def _join_snapshot(
    df: DataFrame,
    calendar_df: DataFrame,
    scope: Sequence[str],
    snapshot_keys: Sequence[str],
    shares: Shares | None,
) -> DataFrame:
    """Join each row to its calendar entry on ``scope`` and ``snapshot_keys``.

    A scope's calendar is replicated to each shard, so it is packed into arrays of 64 snapshots.
    """
    if not shares:
        return look_up(df, calendar_df, [*scope, *snapshot_keys])
    join_key = (
        F.col(snapshot_keys[0]) if len(snapshot_keys) == 1 else struct_of(snapshot_keys)
    )
    value_cols = non_key_columns(calendar_df, [*scope, *snapshot_keys])
    entries = F.sort_array(
        F.collect_list(F.struct(join_key.alias("_name"), *value_cols))
    )
    aggs = {f"_all_{column}": entries[column] for column in value_cols}
    aggs |= {
        "_names": entries["_name"],
        "_least": F.min(join_key),
        "_most": F.max(join_key),
    }
    blocks = calendar_df.groupBy(*scope, F.expr(f"{NUMBER} DIV 64"))
    blocks = blocks.agg(*[agg.alias(column) for column, agg in aggs.items()])

    position = F.array_position("_names", join_key).cast("int")
    in_block = join_key.between(F.col("_least"), F.col("_most"))
    joined_df = shares.look_up(df, blocks.select(*scope, *aggs), in_block, position > 0)
    unpacked_cols = {
        column: F.get(f"_all_{column}", position - 1) for column in value_cols
    }
    return joined_df.withColumns(unpacked_cols).drop(*aggs)


def _masks_to_spans(masks_df: DataFrame, spec: MergeSpec) -> DataFrame:
    """Explode each bitmask into spans of consecutive snapshots from ``first`` to ``last``.

    Splitting a span at a mask boundary is harmless: adjacent spans of equal values emit no change.
    """
    # ``bin`` omits the zeros above the highest set bit; ``trim`` removes those below the lowest.
    highest = f"{BLOCK} * 64 + length(bin({MASK})) - 1"
    lowest = f"{highest} - length(trim(TRAILING '0' FROM bin({MASK}))) + 1"
    df = masks_df.selectExpr(
        "*", f"{MASK} AS _mask", f"{lowest} AS _least", f"{highest} AS _most"
    )
    is_unchanged = F.bit_count("_mask") == F.col(COUNT) + 1
    has_null_key = any_of(F.col("key")[name].isNull() for name in spec.keys)
    null_key_check = F.when(has_null_key, raise_validation_error(NULL_KEY_ERROR, "key"))
    changed_df = df.where(null_key_check.otherwise(~is_unchanged))
    return changed_df.select(
        *PACKED_KEY_COLUMNS, "_values", COUNT, F.inline(_runs_of_set_bits())
    )


def _runs_of_set_bits() -> Column:
    """Return the first and last snapshot number of each run of set bits in ``_mask``.

    A run starts at a set bit whose lower neighbour is clear and ends where the upper one is clear.
    """

    def decode_mask(mask: str) -> str:
        return f"filter(sequence(_least, _most), n -> bit_get({mask}, int(n % 64)) = 1)"

    run_starts = decode_mask("_mask & ~shiftleft(_mask, 1)")
    run_ends = decode_mask("_mask & ~shiftrightunsigned(_mask, 1)")
    runs = (
        f"zip_with({run_starts}, {run_ends}, (a, b) -> struct(a AS first, b AS last))"
    )
    single_run = "array(struct(_least AS first, _most AS last))"
    return F.expr(f"if(bit_count(_mask) = _most - _least + 1, {single_run}, {runs})")


def _span_boundary_changes(spans_df: DataFrame) -> DataFrame:
    """Emit an insert or update at a span's start, and a delete at its end if no span adjoins it."""
    window = Window.partitionBy(*PACKED_KEY_COLUMNS).orderBy("first")
    adjacent_cols = {
        "previous_last": F.lag("last").over(window),
        "previous_values": F.lag("_values").over(window),
        "next_first": F.lead("first").over(window),
    }
    overlap_check = F.when(
        F.expr("previous_last >= first"),
        raise_validation_error(CONFLICTING_ROWS_ERROR, "key"),
    )
    preimage = overlap_check.otherwise(
        F.expr("if(previous_last = first - 1, previous_values, NULL)")
    )
    start_change = {
        "happens": "first > 0 AND NOT _held <=> _values",
        NUMBER: "first",
        "action": f"if(_held IS NULL, '{INSERT}', '{UPDATE}')",
        "before": "_held",
        "after": "_values",
    }
    end_change = {
        "happens": f"last < {COUNT} AND NOT next_first <=> last + 1",
        NUMBER: "last + 1",
        "action": f"'{DELETE}'",
        "before": "_values",
        "after": "NULL",
    }
    return (
        spans_df.withColumns(adjacent_cols)
        .withColumn("_held", preimage)
        .select(*PACKED_KEY_COLUMNS, stack_rows(start_change, end_change))
        .where("happens")
        .drop("happens")
    )
