"""Co-locate related rows in one partition so that many steps can reuse a single shuffle.

Shuffling by the full key scatters rows with repeated names and values, which hurts compression,
and every step with a different key shuffles them again. Here rows are shuffled only by a shard key,
``SHARE``. Any aggregation or window that includes it in its keys then needs no further shuffle.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.packing import PackingSpec
from tablesync.functions.values import is_true, quoted

SHARE = "_share_hash"

_SHARES_PER_SCOPE = 16
_ROWS_PER_TASK = 500_000
_SHARES_PER_TASK = 8
# Minimum row count that justifies a separate task or file.
_FEW_ROWS = 2_000


@dataclass(frozen=True)
class Shares:
    """A partitioning scheme that splits each scope, such as a database, into a few shards.

    Attributes:
        scope: Columns that identify a scope. They must have the same types in all tables.
        group: Columns that identify rows to keep in one shard of a scope, such as a table's rows.
        tasks: Number of partitions; if ``None``, adaptive query execution (AQE) chooses it.
        cuts: Shard count of each large scope, keyed by scope hash; other scopes are not split.
            If ``None``, sizes are unknown and all scopes get the same shard count.
        size: Row count of the largest table that the scheme was fitted to.
        packing: Columns to pack into one string during a shuffle, when all of them are present.
    """

    scope: Sequence[str]
    group: Sequence[str]
    tasks: int | None = field(default=None, compare=False)
    cuts: Mapping[int, int] | None = field(default=None, compare=False)
    size: int = field(default=0, compare=False)
    packing: PackingSpec | None = field(default=None, compare=False)

    def of_row(self) -> Column:
        """Return the shard key. Hashes can collide, so use it for partitioning, not identity."""
        return self._hash(F.pmod(F.xxhash64(*self.group), self._in_scope()))

    def sized_for(self, rows: DataFrame) -> "Shares":
        """Return a copy with enough partitions to sort ``rows`` in memory. Triggers a count.

        AQE sizes partitions by compressed bytes and would give one task millions of such rows.
        """
        spark = rows.sparkSession
        tasks = rows.count() // _ROWS_PER_TASK
        if tasks <= spark.sparkContext.defaultParallelism:
            return replace(self, tasks=None)
        # A join raises a lower partition count to the session's, costing the next step a shuffle.
        return replace(
            self, tasks=max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )

    def fitted_to(self, rows: DataFrame, weight: int = 1) -> "Shares":
        """Return a copy that also fits ``rows``, splitting only large scopes, each by its size.

        Counts the rows and collects the large scopes, of which there are at most a few per task.
        ``weight`` is a row count multiplier for rows that are memory-intensive to process.
        """
        shard_size = _ROWS_PER_TASK // _SHARES_PER_TASK // weight
        counts_df = rows.groupBy(F.xxhash64(*self.scope).alias("scope")).count()
        large_agg = F.collect_list(
            F.when(F.col("count") > shard_size, F.struct("scope", "count"))
        )
        size, large_scopes = counts_df.agg(
            F.expr("coalesce(sum(count), 0)"), large_agg
        ).first()
        shard_counts = dict(self.cuts or {})
        for scope, count in large_scopes:
            shard_counts[scope] = max(
                shard_counts.get(scope, 1), 1 << (count // shard_size).bit_length()
            )
        tasks = self.tasks
        min_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if size >= min_tasks * _FEW_ROWS:
            tasks = max(tasks or 0, min_tasks, size * weight // _ROWS_PER_TASK)
        return replace(self, tasks=tasks, cuts=shard_counts, size=max(self.size, size))

    def fill(self, files: int) -> bool:
        """Return whether each task is known to have enough rows to write ``files`` files."""
        return bool(self.tasks) and self.size >= self.tasks * files * _FEW_ROWS

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add the ``SHARE`` column if it is missing."""
        return (
            rows
            if SHARE in rows.columns
            else rows.select(self.of_row().alias(SHARE), "*")
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by ``SHARE``, adding it if missing; no shuffle if already so partitioned."""
        if SHARE not in rows.columns and self._packs(rows):
            return self._moved_packed(self.marked(rows), self.gather)
        rows = self.marked(rows)
        return (
            rows.repartition(self.tasks, SHARE)
            if self.tasks
            else rows.repartition(SHARE)
        )

    def regathered(self, rows: DataFrame) -> DataFrame:
        """Reshard rows partitioned by a different ``group``, shuffling only the split scopes."""
        if not self.tasks or self.cuts is None:
            return rows.drop(SHARE)
        is_split = self._in_scope() > 1
        return rows.where(~is_split).unionByName(
            self.gather(rows.where(is_split).drop(SHARE))
        )

    def in_ranges(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Range-partition by ``order_by``, which must start with the scope and group columns."""
        if not self._packs(rows):
            return rows.repartitionByRange(*order_by)
        prefix = list(
            itertools.takewhile(lambda name: name not in self.packing.columns, order_by)
        )
        return self._moved_packed(
            rows, lambda df: df.repartitionByRange(self.tasks, *prefix)
        )

    def for_union(self, rows: DataFrame) -> DataFrame:
        """Prepare one input of a union passed to ``gather``, so that no input is shuffled twice."""
        return self.gather(rows) if self.tasks else self.marked(rows)

    def look_up(
        self, rows: DataFrame, lookup_df: DataFrame, *conditions: Column
    ) -> DataFrame:
        """Repartition ``rows`` by shard and join to ``lookup_df`` on scope and ``conditions``.

        ``lookup_df`` must have few rows per scope, since they are replicated to each of its shards.
        """
        indexes = F.explode(F.sequence(F.lit(0), self._in_scope() - 1))
        right_df = lookup_df.withColumn(SHARE, indexes).withColumn(
            SHARE, self._hash(F.col(SHARE))
        )
        aliases = {name: f"_their_{name}" for name in [SHARE, *self.scope]}
        right_df = right_df.withColumnsRenamed(aliases).hint("shuffle_hash")
        # Spark would partition by every equi-join key, so compare scopes with range predicates.
        in_scope = [
            F.col(c).between(F.col(aliases[c]), F.col(aliases[c])) for c in self.scope
        ]
        # Spark infers no null filter from ``is_true``, so other consumers can reuse the shuffle.
        predicates = [
            F.col(SHARE) == F.col(aliases[SHARE]),
            *conditions,
            *map(is_true, in_scope),
        ]
        return self.gather(rows).join(right_df, predicates).drop(*aliases.values())

    def flag(
        self, rows: DataFrame, other_df: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        """Repartition by shard and add boolean column ``name``: whether the key is in ``other_df``.

        ``keys`` must include the scope and group columns. As in a join, null keys never match.
        An existing ``SHARE`` column is preserved.
        """
        shard_cols = (
            [SHARE] if SHARE in rows.columns and SHARE in other_df.columns else []
        )
        markers_df = (
            other_df.select(*shard_cols, *keys)
            .dropna()
            .withColumn("_mark", F.lit(True))
        )
        if SHARE in rows.columns:
            rows = self.for_union(rows)
            markers_df = self.for_union(markers_df)
        union_df = self.gather(rows.unionByName(markers_df, allowMissingColumns=True))
        has_match = F.count("_mark").over(Window.partitionBy(SHARE, *keys)) > 0
        return union_df.withColumn(name, has_match).where("_mark IS NULL").drop("_mark")

    def _packs(self, rows: DataFrame) -> bool:
        return bool(self.tasks and self.packing) and set(self.packing.columns) <= set(
            rows.columns
        )

    def _moved_packed(
        self, rows: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        packed_df = rows.withColumn("_packed", self.packing.packed()).drop(
            *self.packing.columns
        )
        unpacked_cols = self.packing.unpacked(F.col("_packed"), rows.schema)
        return (
            shuffle(packed_df)
            .withColumns(unpacked_cols)
            .select(*map(quoted, rows.columns))
        )

    def _in_scope(self) -> Column:
        """Return the number of shards in a row's scope."""
        if self.cuts is None:
            return F.lit(_SHARES_PER_SCOPE)
        scope_hash = f"xxhash64({', '.join(map(quoted, self.scope))})"
        num_shards = F.lit(1)
        for count in sorted(set(self.cuts.values())):
            hashes = ", ".join(
                f"{key}L" for key, n in sorted(self.cuts.items()) if n == count
            )
            num_shards = F.when(F.expr(f"{scope_hash} IN ({hashes})"), count).otherwise(
                num_shards
            )
        return num_shards

    def _hash(self, shard_index: Column) -> Column:
        return F.xxhash64(*self.scope, shard_index.cast("int"))
