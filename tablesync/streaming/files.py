"""Streaming ingestion of notebooks and SQL files."""

from pyspark.sql import DataFrame

from tablesync.operators.keys import last_per_key, filter_newer_rows
from tablesync.operators.merge import replace_where
from tablesync.plans.corpus import ingest
from tablesync.plans.corpus.files import FILE, code_files
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore, append

FILE_TEXTS = "file_texts"


def upsert_files(store: TableStore, listings_df: DataFrame) -> None:
    """Upsert the latest version of each file, and reparse it if its contents have changed.

    A batch is not a full listing, so nothing is deleted. The registry stores only content hashes,
    and new contents are appended to ``FILE_TEXTS``, so existing contents are never rewritten.
    """
    latest_df = last_per_key(code_files(listings_df), FILE, ["scanned_at"])
    latest_df = ingest.with_hashes(latest_df).withColumnRenamed(
        "scanned_at", "last_seen"
    )
    scope = ingest.repo_partitions(store, listings_df)
    version_key = [*FILE, "contents_sha256"]
    registry_df = scope.read(ingest.FILES, latest_df.drop("contents").schema)
    staged_df = store.save(
        ingest.STAGED_FILES,
        filter_newer_rows(latest_df, registry_df, FILE, "last_seen"),
    )
    changed_df = materialize(staged_df.join(registry_df, version_key, "left_anti"))
    scope.write(
        {
            ingest.FILES: replace_where(
                registry_df, staged_df.drop("contents"), staged_df.select(*FILE)
            ),
            FILE_TEXTS: append(changed_df.select(*version_key, "contents")),
        }
    )
    changed_scope = ingest.repo_partitions(store, changed_df)
    changed_scope.write(
        ingest.replace_file_cells(changed_scope, changed_df, changed_df.select(*FILE))
    )
