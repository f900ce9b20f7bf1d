"""Compare every query that can be expressed in SQL with its reference SQL."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablesync.cli import discover_queries
from tablesync.plans.backup import queries as backup
from tablesync.plans.backup import sql as backup_sql
from tablesync.plans.business import queries as business
from tablesync.plans.business import sql as business_sql
from tablesync.plans.catalog import queries as catalog
from tablesync.plans.catalog import sql as catalog_sql
from tablesync.plans.corpus import queries as corpus
from tablesync.plans.corpus import sql as corpus_sql
from tablesync.plans.logs import queries as logs
from tablesync.plans.logs import sql as logs_sql
from tablesync.plans.projects import queries as projects
from tablesync.plans.projects import sql as projects_sql
from tests.support import assert_matches_sql, plan_of

PACKAGES = [
    (catalog, catalog_sql),
    (corpus, corpus_sql),
    (projects, projects_sql),
    (logs, logs_sql),
    (backup, backup_sql),
    (business, business_sql),
]
SQL_REFERENCE_CASES = [
    pytest.param(query, getattr(sql, name.upper()), id=name)
    for module, sql in PACKAGES
    for name, query in discover_queries([module]).items()
    if hasattr(sql, name.upper())
]
# Plan nodes that indicate a Cartesian join or rows being serialized through Python.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)


def assert_no_forbidden_plan_nodes(df):
    plan = plan_of(df)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.fixture(scope="module")
def query_results(request, spark, data_dir):
    """Yield a mapping from each selected query to a future holding its result.

    Queries run concurrently because small jobs spend most of their time waiting.
    The plan of every intermediate table write is also checked for forbidden nodes.
    """
    selected_tests = [
        item for item in request.session.items if "query_results" in item.fixturenames
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected_tests)

    def run_query(query):
        result = query(spark, data_dir)
        return result, result.toArrow()

    def check_plan_and_write(writer, path, write=DataFrameWriter.parquet):
        assert_no_forbidden_plan_nodes(writer._df)
        write(writer, path)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES)
def test_query_matches_reference_sql(query_results, data_dir, query, sql):
    result, arrow_table = query_results[query].result()
    assert_matches_sql(arrow_table, data_dir, sql)
    assert_no_forbidden_plan_nodes(result)


@pytest.mark.parametrize(
    ("query", "key", "sql"),
    [
        (catalog.table_history, "table_sk", catalog_sql.TABLE_VERSIONS),
        (catalog.column_history, "column_sk", catalog_sql.COLUMN_VERSIONS),
        (business.any_table_history, "customer_sk", business_sql.PRIORITY_VERSIONS),
    ],
    ids=["tables", "columns", "customers"],
)
def test_history_has_expected_versions_and_unique_surrogate_keys(
    query_results, data_dir, query, key, sql
):
    history, _ = query_results[query].result()
    assert_matches_sql(history.drop(key), data_dir, sql)
    distinct_key_count, row_count = history.agg(
        F.count_distinct(key), F.count("*")
    ).first()
    assert distinct_key_count == row_count


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (backup.database_backup, backup_sql.DATABASE_SIZES),
        (backup.table_backup, backup_sql.TABLE_SIZES),
    ],
    ids=["databases", "tables"],
)
def test_backup_manifest_matches_source_sizes(query_results, data_dir, query, sql):
    manifest, _ = query_results[query].result()
    assert_matches_sql(
        manifest.where("checksum IS NOT NULL").drop("checksum"), data_dir, sql
    )


def test_rebuilt_rules_match_reference_sql_and_get_new_ids(spark, data_dir):
    rules_df = projects.exclusion_rules(spark, data_dir)
    masked_rules_df = rules_df.withColumn("id", F.expr("if(is_new, NULL, id)"))
    assert_matches_sql(masked_rules_df, data_dir, projects_sql.RULES_AFTER_REBUILD)
    new_ids = [uuid.UUID(row.id) for row in rules_df.where("is_new").collect()]
    assert len(set(new_ids)) == len(new_ids) > 0
