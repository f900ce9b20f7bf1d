"""Project setup and reporting queries, each run against a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.keys import get_latest_rows, previous_times
from tablesync.operators.merge import filter_scope
from tablesync.plans.catalog.raw import RawCatalog
from tablesync.plans.corpus.cells import current_code_cells
from tablesync.plans.corpus.files import REPO, REPOS_FOLDER, SETTINGS_KEY, Conventions
from tablesync.plans.corpus.ingest import set_conventions, ingest_files
from tablesync.plans.projects import (
    deployment,
    impact,
    objects,
    processes,
    publishing,
    rules,
)
from tablesync.plans.projects.objects import CONNECTION_KEY, PROJECT
from tablesync.session import run_concurrently
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table


def notebook_project_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each project defined by a single notebook, creating one package per code cell."""
    store = _create_store_with_current_files(spark, data_dir)
    projects = read_table(spark, data_dir, "projects")
    deployment.import_notebooks(
        store, deployment.resolve_notebook_projects(store, projects)
    )
    return deployment.imported_notebooks(store).select(
        "project_id",
        "sequence_number",
        "status",
        "package_name",
        "pattern",
        "connection",
        "source",
    )


def manifest_project_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up all projects that have a manifest and summarize each import."""
    store = _create_store_with_current_files(spark, data_dir)
    read = partial(read_table, spark, data_dir)
    return deployment.set_up_manifest_projects(
        store, read("project_cells"), read("projects"), read("shared_objects")
    )


def refresh_project_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the catalog refresh projects and their mutual exclusion rules."""
    store = _create_store_with_current_files(spark, data_dir)
    read = partial(read_table, spark, data_dir)
    return deployment.set_up_exclusive_projects(
        store,
        projects=read("projects"),
        definitions=read("project_cells"),
        saves=read("shared_objects"),
        rule_table=read("rule_constraints"),
        config=read("app_config"),
    )


def repo_redeploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy each repository's previous scan, then its latest, and return the changed steps."""
    store = TableStore.temporary(spark)
    listings = read_table(spark, data_dir, "repo_files")
    ingest_files(
        store, filter_scope(listings, previous_times(listings, REPO, "scanned_at"))
    )
    manifests = deployment.replace_manifests(
        store, read_table(spark, data_dir, "project_cells")
    )
    deployment.import_manifests(store, deployment.resolve_manifests(store, manifests))
    return deployment.redeploy(store, listings)


def connection_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each connection from its earliest request and count the ignored later requests."""
    store = TableStore.temporary(spark)
    saves = read_table(spark, data_dir, "shared_objects")
    objects.register_connections(store, saves)
    grouped_requests = objects.connection_requests(saves).groupBy(*CONNECTION_KEY)
    ignored_counts = grouped_requests.agg((F.count("*") - 1).alias("ignored_requests"))
    return store.read(objects.CONNECTIONS).join(ignored_counts, CONNECTION_KEY)


def connection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each connection's server and database exist, and report the last scan time."""
    scans = read_table(spark, data_dir, "catalog_scans")
    return objects.check_connections(_read_connections(spark, data_dir), scans)


def manifest_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all manifest definitions and return the stored result: the latest for each project."""
    store = TableStore.temporary(spark)
    deployment.replace_manifests(store, read_table(spark, data_dir, "project_cells"))
    return store.read(deployment.MANIFESTS)


def render_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each registered package with its site's parameter values."""
    return objects.render_packages(read_table(spark, data_dir, "shared_objects"))


def project_impact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects that share packages and should therefore be imported together."""
    return objects.group_projects_by_shared_packages(
        read_table(spark, data_dir, "shared_objects")
    )


def exclusion_rules(
    spark: SparkSession,
    data_dir: str,
    name_pattern: str = rules.REFRESH_PROJECTS,
    kind: rules.RuleKind = rules.EXCLUSION,
) -> DataFrame:
    """Rebuild mutual exclusion rules for each site's refresh projects and return the rule table."""
    read = partial(read_table, spark, data_dir)
    result = rules.rebuild_exclusions(
        read("rule_constraints"),
        read("projects"),
        read("app_config"),
        name_pattern,
        kind,
    )
    return TableStore.temporary(spark).save(deployment.RULES, result.rules)


def rule_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed, unknown or duplicate project references in rules."""
    read = partial(read_table, spark, data_dir)
    return rules.find_invalid_list_items(read("rule_constraints"), read("projects"))


def project_wait_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's direct and transitive wait dependencies, flagging circular ones."""
    read = partial(read_table, spark, data_dir)
    return rules.wait_closure(read("rule_constraints"), read("app_config"))


def _create_store_with_current_files(
    spark: SparkSession, data_dir: str, conventions: Conventions = Conventions()
) -> TableStore:
    store = TableStore.temporary(spark)
    listings = read_table(spark, data_dir, "repo_files")
    set_conventions(store, conventions)
    ingest_files(store, get_latest_rows(listings, REPO, "scanned_at"))
    return store


def _read_code_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_code_cells(read_table(spark, data_dir, "repo_files"))


def _read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return objects.registered_connections(read_table(spark, data_dir, "shared_objects"))
