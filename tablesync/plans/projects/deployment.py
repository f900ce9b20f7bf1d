"""Deploy projects to a store that already contains their ingested files.

Each step replaces only the rows of the given projects, so a deployment is safe to rerun.
Each deployment is committed atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.dimension import assign_surrogate_keys, max_surrogate_key
from tablesync.operators.keys import latest_times, filter_newer_rows
from tablesync.operators.merge import delete_where, filter_scope, replace_where
from tablesync.plans.corpus import ingest
from tablesync.plans.projects import impact, importing, objects, publishing, rules
from tablesync.plans.projects.importing import IMPORTED, RESOLVED, Selection
from tablesync.plans.projects.objects import PROJECT, SITE, site_partitions
from tablesync.session import run_concurrently
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore
from tablesync.sources.tables import SCHEMAS, empty_table

PROJECTS = "projects"
MANIFESTS = "manifests"
IMPACT_REPORT = "impact_report"
MANIFEST_PACKAGES = "manifest_packages"
UNRESOLVED_STEPS = "unresolved_steps"
NOTEBOOK_PACKAGES = "notebook_packages"
UNIMPORTED_NOTEBOOKS = "unimported_notebooks"
RULES = "rule_constraints"
DELETED_RULES = "deleted_rules"

_PACKAGE = [*PROJECT, "package_name", "connection", "source"]


def replace_manifests(store: TableStore, definitions: DataFrame) -> DataFrame:
    """Upsert each project's latest manifest if newer, and return those projects' stored rows."""
    partitions = site_partitions(store, definitions)
    stored = partitions.read(MANIFESTS, definitions.schema)
    updates = filter_newer_rows(
        importing.current_manifests(definitions), stored, PROJECT, "defined_at"
    )
    partitions.write(
        {MANIFESTS: replace_where(stored, updates, updates.select(*PROJECT))}
    )
    return filter_scope(partitions.read(MANIFESTS), definitions.select(*PROJECT))


def resolve_manifests(store: TableStore, manifests: DataFrame) -> DataFrame:
    """Number, resolve and materialize manifest steps for reuse by the preview and the import."""
    return _resolve_steps(store, importing.numbered_steps(manifests))


def resolve_notebook_projects(store: TableStore, projects: DataFrame) -> DataFrame:
    """Resolve single-notebook projects against the ingested files and materialize the result."""
    cells = ingest.stored_code_cells(store)
    root = ingest.get_conventions(store).repos_folder
    return materialize(
        importing.resolve_notebooks(projects, store.read(ingest.FILES), cells, root)
    )


def preview(
    store: TableStore,
    projects: DataFrame,
    definitions: DataFrame,
    saves: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Dry-run ``deploy``: report its impact on shared objects and the other projects using them."""
    manifests = importing.current_manifests(selection.definitions(definitions))
    steps = _resolve_steps(store, manifests).where(F.col("status") == RESOLVED)
    packages = resolve_notebook_projects(store, selection.projects(projects))
    registry = publishing.current_registry(store, saves)
    incoming = materialize(impact.incoming_objects(steps, registry))
    return impact.preview_notebooks(packages, registry).unionByName(
        impact.with_other_projects(incoming, registry), allowMissingColumns=True
    )


def deploy(
    store: TableStore,
    projects: DataFrame,
    definitions: DataFrame,
    saves: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Report the impact of the selected projects, import them, and publish their objects.

    Returns the manifest steps and the notebook projects that could not be imported.
    """
    projects, definitions = selection.projects(projects), selection.definitions(
        definitions
    )
    with store.atomically():
        steps, packages = run_concurrently(
            store.spark,
            lambda: resolve_manifests(store, replace_manifests(store, definitions)),
            lambda: resolve_notebook_projects(store, projects),
        )
        incoming_packages = steps.select(*_PACKAGE).union(packages.select(*_PACKAGE))
        _report_impact(store, incoming_packages, saves)
        run_concurrently(
            store.spark,
            lambda: import_manifests(store, steps),
            lambda: import_notebooks(store, packages),
            lambda: _publish(store, incoming_packages, saves),
        )
    failed = steps.where(F.col("status") != RESOLVED).unionByName(
        packages.where(F.col("status") != IMPORTED), allowMissingColumns=True
    )
    return failed.select(
        *PROJECT, "project_id", "step_number", "full_name", "cell_name", "status"
    )


def import_manifests(store: TableStore, steps: DataFrame) -> None:
    """Replace the stored packages and unresolved steps for the projects in ``steps``."""
    is_resolved = F.col("status") == RESOLVED
    tables = {
        MANIFEST_PACKAGES: steps.where(is_resolved),
        UNRESOLVED_STEPS: steps.where(~is_resolved),
    }
    _replace_projects(store, tables, steps.select(*PROJECT))


def import_notebooks(store: TableStore, packages: DataFrame) -> None:
    """Replace the stored packages and import failure reasons for the given notebook projects."""
    is_imported = F.col("status") == IMPORTED
    tables = {
        NOTEBOOK_PACKAGES: packages.where(is_imported),
        UNIMPORTED_NOTEBOOKS: packages.where(~is_imported),
    }
    _replace_projects(store, tables, packages.select(*SITE, "project_id"))


def imported_steps(store: TableStore) -> DataFrame:
    """Return the resolved and unresolved steps of all imported manifests."""
    return store.read(MANIFEST_PACKAGES).unionByName(store.read(UNRESOLVED_STEPS))


def imported_notebooks(store: TableStore) -> DataFrame:
    """Return the stored notebook packages, plus one row per notebook project with no packages."""
    return store.read(NOTEBOOK_PACKAGES).unionByName(store.read(UNIMPORTED_NOTEBOOKS))


def register_projects(
    store: TableStore, registry: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Register and return the defined projects that are in neither ``registry`` nor the store.

    New projects get IDs above the current maximum and are saved along with the registry's projects.
    """
    stored = store.read(PROJECTS, registry.schema)
    known = replace_where(stored, registry, registry.select("project_id"))
    new_projects = delete_where(
        latest_times(definitions, PROJECT, "defined_at"), known.select(*PROJECT)
    )
    new_projects = assign_surrogate_keys(
        new_projects, "project_id", PROJECT, max_surrogate_key(known, "project_id")
    )
    new_projects = new_projects.withColumnRenamed("defined_at", "created_at")
    store.write({PROJECTS: known.unionByName(new_projects, allowMissingColumns=True)})
    return new_projects


def set_up_manifest_projects(
    store: TableStore, definitions: DataFrame, registry: DataFrame, saves: DataFrame
) -> DataFrame:
    """Register connections and projects, replace manifests, store the impact report, and import.

    The imported objects are published. Returns one row per defined project with its import counts
    and the number of other projects affected.
    """
    previous_registry = publishing.current_registry(store, saves)

    def preview_and_import() -> None:
        steps = resolve_manifests(store, replace_manifests(store, definitions))
        _report_impact(store, steps, saves)
        run_concurrently(
            store.spark,
            lambda: import_manifests(store, steps),
            lambda: _publish(store, steps, saves),
        )

    with store.atomically():
        *_, new_projects = run_concurrently(
            store.spark,
            preview_and_import,
            lambda: objects.register_connections(store, saves),
            lambda: register_projects(store, registry, definitions),
        )

    counts = (
        filter_scope(imported_steps(store), definitions.select(*PROJECT))
        .groupBy(*PROJECT)
        .agg(
            F.count("*").alias("manifest_rows"),
            F.count_if(F.col("status") == RESOLVED).alias("packages"),
            F.count_if(F.col("status") != RESOLVED).alias("unresolved"),
        )
    )
    return (
        new_projects.selectExpr(*PROJECT, "true AS is_new")
        .join(counts, PROJECT, "right")
        .join(
            impact.impact_counts(store.read(IMPACT_REPORT), previous_registry),
            PROJECT,
            "left",
        )
        .fillna({"is_new": False})
        .fillna(0)
    )


def set_up_exclusive_projects(
    store: TableStore,
    projects: DataFrame,
    definitions: DataFrame,
    saves: DataFrame,
    rule_table: DataFrame,
    config: DataFrame,
    name_pattern: str = rules.REFRESH_PROJECTS,
) -> DataFrame:
    """Import the projects matching ``name_pattern`` and rebuild their mutual exclusion rules.

    A project's notebook takes precedence over a manifest. Returns one row per project with its
    definition type, package count, replaced rule count, and the projects its new rule references.
    """
    rebuild = rules.rebuild_exclusions(rule_table, projects, config, name_pattern)
    members = projects.where(rules.name_matches(name_pattern))
    definitions = filter_scope(
        definitions, members.where("notebook_path IS NULL").select(*PROJECT)
    )
    with store.atomically():
        run_concurrently(
            store.spark,
            lambda: deploy(store, members, definitions, saves),
            lambda: objects.register_connections(store, saves),
            lambda: store.write({RULES: rebuild.rules, DELETED_RULES: rebuild.deleted}),
        )
    return _describe_exclusive(store, members)


def redeploy(store: TableStore, listings: DataFrame) -> DataFrame:
    """Ingest newer scans, reimport the affected manifests, and return the changed steps."""
    before = imported_steps(store)
    with store.atomically():
        ingest.ingest_files(store, listings)
        steps = before.select(*store.read(MANIFESTS).columns, "step_number")
        after = _resolve_steps(store, steps)
        # A step with unchanged source may still need a new package, e.g. if its connection changed.
        affected_projects = after.subtract(before.select(*after.columns)).select(
            *PROJECT
        )
        steps_to_import = materialize(filter_scope(after, affected_projects))
        import_manifests(store, steps_to_import)
        if publishing.REGISTRY in store:
            _publish(
                store,
                steps_to_import,
                empty_table(store.spark, SCHEMAS["shared_objects"]),
            )
    return importing.changed_steps(before, after)


def _resolve_steps(store: TableStore, steps: DataFrame) -> DataFrame:
    cells = ingest.stored_code_cells(store)
    root = ingest.get_conventions(store).repos_folder
    return materialize(importing.resolve_steps(steps, cells, root))


def _report_impact(store: TableStore, packages: DataFrame, saves: DataFrame) -> None:
    resolved = packages.where("source IS NOT NULL")
    report = impact.incoming_objects(
        resolved, publishing.current_registry(store, saves)
    )
    _replace_projects(store, {IMPACT_REPORT: report}, packages.select(*PROJECT))


def _publish(store: TableStore, packages: DataFrame, saves: DataFrame) -> None:
    publishing.publish(store, packages.where("source IS NOT NULL"), saves)


def _replace_projects(
    store: TableStore, tables: dict[str, DataFrame], projects: DataFrame
) -> None:
    partitions = site_partitions(store, projects)
    partitions.write(
        {
            table: replace_where(partitions.read(table, df.schema), df, projects)
            for table, df in tables.items()
        }
    )


def _describe_exclusive(store: TableStore, members: DataFrame) -> DataFrame:
    def count_by_project(table: str, alias: str) -> DataFrame:
        return store.read(table).groupBy("project_id").agg(F.count("*").alias(alias))

    resolved_count = F.count_if(F.col("status") == RESOLVED).alias("from_manifest")
    new_rules = (
        store.read(RULES).where("is_new").select("project_id", "referenced_projects")
    )
    has_notebook = F.isnotnull("notebook_path")
    defined_by = F.when(has_notebook, "notebook").when(
        F.isnotnull("from_manifest"), "manifest"
    )
    package_count = F.when(has_notebook, F.col("from_notebook")).otherwise(
        F.col("from_manifest")
    )
    return (
        members.join(
            imported_steps(store).groupBy(*PROJECT).agg(resolved_count), PROJECT, "left"
        )
        .join(
            count_by_project(NOTEBOOK_PACKAGES, "from_notebook"), "project_id", "left"
        )
        .join(count_by_project(DELETED_RULES, "rules_replaced"), "project_id", "left")
        .join(new_rules, "project_id")
        .select(
            "project_id",
            "site_id",
            defined_by.otherwise("none").alias("defined_by"),
            package_count.alias("packages"),
            "rules_replaced",
            "referenced_projects",
        )
        .fillna(0)
    )
