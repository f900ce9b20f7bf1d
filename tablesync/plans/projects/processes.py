"""Render command lines for process steps without executing them."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions import placeholders
from tablesync.plans.projects.objects import (
    PROJECT,
    SITE,
    parameter_values,
    with_bindings,
)
from tablesync.sources.scratch import materialize

PROCESS_PATTERN = "Execute Process"
PROCESS_TEXTS = ("executable", "working_directory", "arguments_expr", "source")
# System parameters known before a run, mapped to their source columns.
SYSTEM_VALUES = {
    "sys:ProjectName": "project_name",
    "sys:JobName": "project_name",
    "sys:PackageName": "package_name",
}


def render_processes(
    steps: DataFrame, packages: DataFrame, saves: DataFrame
) -> DataFrame:
    """Render the settings and code of process steps in manifest and notebook projects.

    System values take precedence over site parameters. Secrets are masked, and ``unresolved``
    lists the bare placeholders that have no value.
    """
    manifest_steps = steps.withColumnRenamed("step_number", "step")
    notebook_steps = packages.withColumnRenamed("sequence_number", "step")
    key_cols = [*PROJECT, "project_id", "step", "package_name"]
    processes = materialize(
        manifest_steps.unionByName(notebook_steps, allowMissingColumns=True).where(
            F.col("pattern") == PROCESS_PATTERN
        )
        # A struct key makes the join null-safe, since manifest steps may have no project ID.
        .select(*key_cols, *PROCESS_TEXTS, F.struct(*key_cols).alias("key"))
    )
    bound_steps = with_bindings(
        processes, [*SITE, "key"], PROCESS_TEXTS, parameter_values(saves)
    )
    system_bindings = F.map_from_arrays(
        F.lit(list(SYSTEM_VALUES)), F.array(*SYSTEM_VALUES.values())
    )
    bindings = F.col("bindings")
    unresolved = [
        placeholders.unresolved_names(column, bindings) for column in PROCESS_TEXTS
    ]
    return bound_steps.withColumn(
        "bindings", placeholders.apply_overrides(bindings, system_bindings)
    ).select(
        *key_cols,
        *[
            placeholders.render(column, bindings, mask=True).alias(column)
            for column in PROCESS_TEXTS
        ],
        F.sort_array(functools.reduce(F.array_union, unresolved)).alias("unresolved"),
    )
