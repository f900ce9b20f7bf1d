"""Table store maintenance to run between jobs."""

from pyspark.sql import functions as F

from tablesync.sources.store import TableStore, TableWrite


def compact_table(store: TableStore, table: str, most_folders: int = 20) -> None:
    """Compact each partition that appends have spread over more than ``most_folders`` directories."""
    with store.atomically(store.is_complete):
        for partition in store.pieces(table):
            partition_df = store.read(table, pieces=[partition])
            if (
                len({file.rpartition("/")[0] for file in partition_df.inputFiles()})
                > most_folders
            ):
                partition_expr = F.lit(partition) if partition else None
                store.write(
                    {
                        table: TableWrite(
                            partition_df,
                            partition_expr,
                            replaces=[partition],
                            rebalance=False,
                        )
                    }
                )
