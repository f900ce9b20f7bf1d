"""Parse notebooks and SQL files into one row per cell.

Job settings are stored under a single key in a notebook cell's metadata, or in a JSON header
comment at the start of a SQL file. A file that cannot be read or parsed yields one ``malformed``
row with a ``parse_error`` instead of failing the job.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.json_values import (
    is_json,
    string_or_null,
    parse_json_fields,
    deduplicate_map_keys,
)
from tablesync.functions.paths import base_name
from tablesync.functions.values import quoted
from tablesync.plans.corpus.files import FILE, SETTINGS_KEY, current_files, is_notebook

CELL = [*FILE, "cell_index"]
# Settings extracted to top-level columns. The ``settings`` map still contains every setting.
TEXT_SETTINGS = (
    "pattern",
    "connection",
    "executable",
    "arguments_expr",
    "working_directory",
)
# Supported execution patterns, each mapped to its required setting, if any.
REQUIRED_SETTING_BY_PATTERN = {
    "Execute SQL": "connection",
    "Dataflow": "connection",
    "PowerShell": None,
    "Execute Process": "executable",
}

_HEADING = r"(?md)^#{1,6} (.*)$"
_HEADER_START = r"\A/\*\s*\{"
_OUTER_SPACE = r"(?U)\A\s+|(?<!\s)\s+\z"
_LINE_SPACE = " \t\r\n"
_BYTE_ORDER_MARK = "\ufeff"


def parse_cells(files: DataFrame, settings_key: str = SETTINGS_KEY) -> DataFrame:
    """Parse files in a single pass into one row per notebook cell and one code cell per SQL file.

    A code cell's name comes from its settings, falling back to the nearest preceding Markdown
    heading and then to the file's base name.
    """

    def metadata_ddl(settings_type: str) -> str:
        return f"metadata struct<{quoted(settings_key)}: {settings_type}>"

    # Parse each cell with two schemas, because reading a field as a string loses its JSON type.
    variant_ddl = ", ".join(
        f"{setting}: variant" for setting in ("cell_name", *TEXT_SETTINGS)
    )
    schemas = {
        "texts": f"cell_type string, source string, {metadata_ddl('map<string, string>')}",
        "typed": f"source array<string>, {metadata_ddl(f'struct<{variant_ddl}>')}",
    }
    fields = {
        "cell_type": F.when(F.isnull("body"), F.col("texts.cell_type")).otherwise(
            "code"
        ),
        "source": F.coalesce(
            "body", F.array_join("typed.source", ""), "texts.source", F.lit("")
        ),
        "settings": deduplicate_map_keys(F.col("texts.metadata")[settings_key]),
        **{
            setting: string_or_null(F.col("typed.metadata")[settings_key][setting])
            for setting in ("cell_name", *TEXT_SETTINGS)
        },
    }
    exploded_cells = F.posexplode_outer("cells").alias("cell_index", "cell")
    cells = (
        _parse_file_contents(files)
        .select(*FILE, "parse_error", "body", exploded_cells)
        .dropna(how="all", subset=["cell_index", "parse_error"])
        .withColumns(
            {
                name: parse_json_fields("cell", schema)
                for name, schema in schemas.items()
            }
        )
        .withColumns(fields)
    )
    output_cols = {
        "cell_index": F.col("cell_index"),
        "cell_type": F.col("cell_type"),
        "cell_name": F.when(is_code(), _cell_name()),
        **{name: F.col(name) for name in (*TEXT_SETTINGS, "settings", "source")},
    }
    is_valid = F.isnull("parse_error")
    return cells.select(
        *FILE,
        *[F.when(is_valid, value).alias(name) for name, value in output_cols.items()],
        (~is_valid).alias("malformed"),
        "parse_error",
    )


def is_code() -> Column:
    """Return a predicate that matches code cells."""
    return F.col("cell_type") == "code"


def current_code_cells(
    listings: DataFrame, settings_key: str = SETTINGS_KEY
) -> DataFrame:
    """Parse the code cells in each repository's latest scan without persisting them."""
    return parse_cells(current_files(listings), settings_key).where(is_code())


def setting_problems(cells: DataFrame) -> DataFrame:
    """Validate code cells and return one row per ``problem`` that blocks import or execution."""

    def is_missing(setting: str) -> Column:
        return F.coalesce(setting, F.lit("")) == ""

    pattern = F.col("pattern")
    problems = [
        F.when(is_missing("pattern"), "no_pattern"),
        F.when(~pattern.isin("", *REQUIRED_SETTING_BY_PATTERN), "unknown_pattern"),
        F.when(F.col("namesakes") > 1, "repeated_name"),
        *[
            F.when(
                (pattern == name) & is_missing(required_setting),
                f"no_{required_setting}",
            )
            for name, required_setting in REQUIRED_SETTING_BY_PATTERN.items()
            if required_setting
        ],
    ]
    name_count = F.count("*").over(Window.partitionBy(*FILE, F.lower("cell_name")))
    return cells.withColumn("namesakes", name_count).select(
        *CELL,
        F.explode(F.array_compact(F.array(*problems))).alias("problem"),
        "cell_name",
    )


def _parse_file_contents(files: DataFrame) -> DataFrame:
    """Add ``cells`` (an array of JSON strings), ``body`` (SQL files only) and ``parse_error``.

    A comment is treated as a header only if it starts the file and opens with a brace. Any other
    comment may be a placeholder, so it stays in the body.
    """
    contents = F.col("contents")
    text = F.col("text")
    header_end = F.col("header_end")
    without_bom = F.when(
        contents.startswith(_BYTE_ORDER_MARK), F.substr(contents, F.lit(2))
    )
    has_header = ~is_notebook() & text.rlike(_HEADER_START)
    json_text = F.when(is_notebook(), text).otherwise(
        F.substring(text, 3, header_end - 3)
    )
    body = F.btrim(F.coalesce(F.substr(text, header_end + 2), text), F.lit(_LINE_SPACE))
    sql_cell_json = F.concat(F.lit('{"metadata":'), json_text, F.lit("}"))
    notebook_cells = parse_json_fields(text, "cells array<string>")["cells"]
    cells = F.when(is_notebook(), notebook_cells).otherwise(F.array(sql_cell_json))
    syntax_error = (
        F.when(text.isNull(), "unreadable file")
        .when(header_end == 0, "unclosed header")
        .when(json_text.isNotNull() & ~is_json(json_text), "invalid JSON")
    )
    parse_error = F.coalesce(
        "syntax_error", F.when(F.isnull("cells"), "no array of cells")
    )
    return (
        files.withColumn("text", without_bom.otherwise(contents))
        .withColumn("header_end", F.when(has_header, F.instr(text, "*/")))
        .withColumn("syntax_error", syntax_error)
        .withColumn("cells", F.when(F.isnull("syntax_error"), cells))
        .withColumns({"body": F.when(~is_notebook(), body), "parse_error": parse_error})
    )


def _cell_name() -> Column:
    cell_heading = F.try_element_at(
        F.regexp_extract_all("source", F.lit(_HEADING), 1), F.lit(-1)
    )
    heading = F.last(
        F.when(F.col("cell_type") == "markdown", cell_heading), ignorenulls=True
    )
    heading = heading.over(Window.partitionBy(*FILE).orderBy("cell_index"))
    explicit_name = F.nullif("cell_name", F.lit(""))
    return F.coalesce(
        explicit_name, F.regexp_replace(heading, _OUTER_SPACE, ""), base_name("path")
    )
