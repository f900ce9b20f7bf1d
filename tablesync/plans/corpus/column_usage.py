"""Extract column dependencies from SQL code using regular expressions.

Comments and string literals are stripped, but the SQL is not parsed. Matching is therefore
conservative: an unqualified column is attributed to every table in its statement.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WILDCARD = "*"

_KEYWORDS = "from|join|using|into|update|merge|insert|delete"
# Other keywords that can appear in the position of a table name or alias.
_CLAUSE_WORDS = (
    "select|where|set|on|with|values|left|right|inner|full|cross|outer|group|order|union|except"
    "|intersect|when|output|option|having|top|as|default"
)
_QUOTED = r'\[(?:[^\]]++|\]\])++\]|"(?:[^"]++|"")++"'
_NAME = rf"(?:{_QUOTED}|(?<![\p{{L}}\p{{N}}_@#$])[\p{{L}}_][\p{{L}}\p{{N}}_]*+)"
_NOT_RESERVED = rf"(?!(?:{_KEYWORDS}|{_CLAUSE_WORDS})\b)"
_TOP = r"(?:\s+top\s*\(?\d+\)?)?"
# Group 1 preserves quoted identifiers, which may contain quotes and dashes.
_COMMENT_OR_STRING = rf"(?s)({_QUOTED})|--[^\n]*|/\*.*?\*/|(?:\bn)?'[^']*'"
_STATEMENT = rf'(?:{_QUOTED}|[^;\["]++|[\["])++'
# A table reference follows a keyword, or a comma after the previous table reference.
# Groups: database, schema, table, alias.
_TABLE = (
    rf"(?:\b(?:insert\s+into|{_KEYWORDS})\b{_TOP}|\G\s*,)\s*{_NOT_RESERVED}"
    rf"(?:(?:({_NAME})\.)?({_NAME})?\.)?({_NAME})"
    rf"(?:\s+(?:as\s+)?{_NOT_RESERVED}({_NAME}))?(?:\s+with\s*\([^()]*\))?(?:\s*\()?"
)
# An INSERT without a column list writes every column by position.
_INSERT_WITHOUT_COLUMNS = r"(?s)\Ainsert\b.*[^(]\z"
_CTE_NAME = rf"(?:\bwith\b|\)\s*,)\s*({_NAME})\s*(?:\([^()]*\)\s*)?as\s*\("
_LABEL = rf"({_QUOTED})|\bas\s+{_NAME}"
# Groups: qualifier, column. An identifier followed by an opening parenthesis is a function call.
_COLUMN = rf"(?:({_NAME})\.){{0,3}}({_NAME}(?!\()|(?<=\.)\*)"
_BARE_WILDCARD = rf"(?:\bselect(?:\s+distinct)?{_TOP}|,)\s*\*"
_TABLE_PARTS = ("named_database", "table_schema", "table_name", "alias")


def extract_column_references(df: DataFrame, sql_col: str) -> DataFrame:
    """Explode the SQL in ``sql_col`` into one row per table and column it may reference.

    Replaces ``sql_col`` with these lowercased columns: ``named_database`` and ``table_schema``
    (null unless the table is qualified with them), ``table_name``, ``column_name`` (``*`` for all
    columns), and ``via`` (``alias``, ``name`` or ``wildcard``).
    """
    cleaned_sql = F.regexp_replace(F.lower(sql_col), _COMMENT_OR_STRING, "$1")
    statements = F.explode(F.regexp_extract_all(cleaned_sql, F.lit(_STATEMENT), 0))
    expressions = F.regexp_replace(
        F.regexp_replace("statement", _TABLE, " "), _LABEL, "$1"
    )
    column_refs = F.regexp_extract_all(expressions, F.lit(_COLUMN), 0)
    wildcard_refs = F.when(
        F.col("statement").rlike(_BARE_WILDCARD), F.array(F.lit(WILDCARD))
    )
    references = {
        "tables": F.array_distinct(F.regexp_extract_all("statement", F.lit(_TABLE), 0)),
        "aliases": F.transform(
            F.regexp_extract_all("statement", F.lit(_TABLE), 4), _unquote_identifier
        ),
        "own": F.transform(
            F.regexp_extract_all("statement", F.lit(_CTE_NAME), 1), _unquote_identifier
        ),
        "columns": F.array_union(column_refs, wildcard_refs.otherwise(F.array())),
    }
    table_parts = {
        part: _extract_identifier("table", _TABLE, n)
        for n, part in enumerate(_TABLE_PARTS, start=1)
    }
    is_cte_or_alias = """table_schema IS NULL AND (array_contains(own, table_name)
        OR alias IS NULL AND array_contains(aliases, table_name))"""
    insert_refs = F.when(
        F.col("table").rlike(_INSERT_WITHOUT_COLUMNS),
        F.array_append("columns", WILDCARD),
    )
    column_parts = {
        "qualifier": _extract_identifier("column", _COLUMN, 1),
        "column_name": F.coalesce(
            _extract_identifier("column", _COLUMN, 2), F.lit(WILDCARD)
        ),
    }
    via = F.when(F.col("column_name") == WILDCARD, "wildcard").when(
        F.isnull("qualifier"), "name"
    )
    other_cols = [name for name in df.columns if name != sql_col]
    return (
        df.withColumn("statement", statements)
        .withColumns(references)
        .withColumn("table", F.explode("tables"))
        .withColumns(table_parts)
        .where(~F.expr(is_cte_or_alias))
        .withColumn("column", F.explode(F.coalesce(insert_refs, "columns")))
        .withColumns(column_parts)
        .where("qualifier IS NULL OR qualifier = coalesce(alias, table_name)")
        .select(
            *other_cols,
            *_TABLE_PARTS[:3],
            "column_name",
            via.otherwise("alias").alias("via"),
        )
    )


def _extract_identifier(column: str, pattern: str, group_index: int) -> Column:
    """Return the unquoted identifier from a capture group, or null if the group is empty."""
    return F.nullif(
        _unquote_identifier(F.regexp_extract(column, pattern, group_index)), F.lit("")
    )


def _unquote_identifier(name: Column) -> Column:
    inner = F.substr(name, F.lit(2), F.length(name) - 2)
    return (
        F.when(name.startswith("["), F.replace(inner, F.lit("]]"), F.lit("]")))
        .when(name.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(name)
    )
