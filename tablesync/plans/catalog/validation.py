"""Validation of raw catalog rows, so merges never mistake bad input for a real change."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import any_null, stack_rows
from tablesync.operators.joins import look_up
from tablesync.operators.shares import SHARE
from tablesync.plans.catalog.raw import DATABASE, SCAN, TABLE, RawCatalog, has_null_name
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore

QUARANTINE = "quarantine"


def invalid_rows(catalog: RawCatalog) -> DataFrame:
    """Return the invalid rows of all four raw tables, with ``source_table`` and ``verdict``.

    Rows are joined against the unlisted scans. Those scans are materialized first, which avoids
    shuffling the rows as long as there are few unlisted scans.
    """
    scan_keys = [df.select(*SCAN) for df in catalog.row_tables.values()]
    scan_keys = functools.reduce(DataFrame.union, scan_keys)
    scan_keys = scan_keys.groupBy(*SCAN).agg(F.lit(True).alias("unlisted"))
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every row.
    joined = scan_keys.join(
        catalog.scans.selectExpr(*SCAN, "true AS listed"), SCAN, "left"
    )
    unlisted_scans = materialize(joined.where("listed IS NULL").drop("listed"))

    def select_invalid_rows(table_name: str, df: DataFrame) -> DataFrame:
        is_unlisted = F.isnotnull("unlisted") | any_null(SCAN)
        reject_reason = F.when(is_unlisted, "unlisted_scan").when(
            has_null_name(df), "null_name"
        )
        return (
            look_up(df, unlisted_scans, SCAN, "left")
            .withColumns({"source_table": F.lit(table_name), "verdict": reject_reason})
            .where("verdict IS NOT NULL")
            .drop("unlisted")
        )

    invalid_dfs = [
        select_invalid_rows(name, df) for name, df in catalog.row_tables.items()
    ]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), invalid_dfs
    )


def with_quarantined_rows(catalog: RawCatalog, store: TableStore) -> RawCatalog:
    """Return the catalog with quarantined rows added back to their tables for revalidation."""
    if QUARANTINE not in store:
        return catalog
    quarantined = store.read(QUARANTINE)
    tables = [
        df.unionByName(
            quarantined.where(F.col("source_table") == name).select(*df.columns)
        )
        for name, df in catalog.row_tables.items()
    ]
    return RawCatalog(catalog.scans, *tables)


def validate_catalog(store: TableStore, catalog: RawCatalog) -> DataFrame:
    """Store deduplicated valid rows, quarantine invalid ones and count the results per database.

    Besides the quarantine reasons, ``verdict`` can be ``repeat`` for each duplicate of a row,
    ``no_table`` for a valid row whose table is missing from the scan, or ``ok``.
    """

    def deduplicate_valid_rows(df: DataFrame) -> DataFrame:
        flagged = catalog.shares.flag(
            df, catalog.tables, [*TABLE, "scanned_at"], "known"
        )
        grouped = catalog.gathered(flagged).groupBy(SHARE, *df.columns, "known")
        deduped = grouped.agg((F.count("*") - 1).alias("repeats"))
        return deduped.selectExpr(
            *df.columns, "repeats", "if(known, 'ok', 'no_table') AS verdict"
        )

    tables = {
        name: deduplicate_valid_rows(df) for name, df in catalog.row_tables.items()
    }
    store.write({**tables, QUARANTINE: invalid_rows(catalog)})

    results = store.read(QUARANTINE).selectExpr(
        "source_table", *DATABASE, "verdict", "1L AS rows"
    )
    stacked_counts = stack_rows(
        {"verdict": "verdict", "rows": "1L"},
        {"verdict": "'repeat'", "rows": "repeats"},
    )
    for name in tables:
        table_results = store.read(name).select(
            F.lit(name).alias("source_table"), *DATABASE, stacked_counts
        )
        results = results.unionByName(table_results.where("rows > 0"))
    return results.groupBy("source_table", *DATABASE, "verdict").agg(
        F.sum("rows").alias("row_count")
    )
