"""Parse and render parameter placeholders in code.

Two forms wrap a default in comments so the code also runs unrendered: ``/*${name}*/default/**/``
in SQL and ``<#${name}#>default<##>`` in PowerShell. The third is a bare ``${name}``.

Spark substitutes ``${...}`` in SQL text, so these patterns must only be passed as literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BARE_PATTERN = r"\$\{[A-Za-z0-9_:-]+\}"
_SQL_PATTERN = rf"/\*{_BARE_PATTERN}\*/[^\r\n]*?/\*\*/"
_SHELL_PATTERN = rf"<#{_BARE_PATTERN}#>[^\r\n]*?<##>"
_PLACEHOLDER_PATTERN = f"{_SQL_PATTERN}|{_SHELL_PATTERN}|{_BARE_PATTERN}"

# Prefix for parameters supplied by the job runtime.
SYSTEM_PREFIX = "sys:"
# A parameter is treated as a secret if its name contains one of these words.
SECRET_WORDS = ("password", "pwd", "secret", "token")
MASK = "***"


def find_placeholders(text: Column | str) -> Column:
    """Extract placeholders verbatim, from left to right. An unclosed wrapper is treated as bare."""
    return F.regexp_extract_all(text, F.lit(_PLACEHOLDER_PATTERN), 0)


def names_in(text: Column | str) -> Column:
    """Return the distinct parameter names referenced in ``text``."""
    return F.array_distinct(F.transform(find_placeholders(text), name_of))


def name_of(placeholder: Column) -> Column:
    """Extract the parameter name from a placeholder."""
    return F.regexp_extract(placeholder, r"\{([^}]+)\}", 1)


def placeholder_form(placeholder: Column) -> Column:
    """Classify a placeholder as ``sql``, ``shell`` or ``bare``."""
    return (
        F.when(placeholder.startswith("/*"), "sql")
        .when(placeholder.startswith("<#"), "shell")
        .otherwise("bare")
    )


def placeholder_default(placeholder: Column) -> Column:
    """Extract a placeholder's default verbatim, including quotes; null for the bare form."""
    default = F.regexp_extract(placeholder, r"(?s)\}(?:\*/|#>)(.*)(?:/\*\*/|<##>)\z", 1)
    return F.when(~_is_bare(placeholder), default)


def is_system(name: Column) -> Column:
    """Return true if the parameter is supplied by the job runtime."""
    return name.startswith(SYSTEM_PREFIX)


def is_secret(name: Column) -> Column:
    """Return true if the parameter's value must be masked."""
    return F.lower(name).rlike("|".join(SECRET_WORDS))


def render(text: Column | str, values: Column, mask: bool = False) -> Column:
    """Substitute placeholders in ``text`` from the ``values`` map, falling back to their defaults.

    A value that replaces a quoted default is also quoted. Unresolved bare placeholders are left
    unchanged. Substitution is single-pass, so placeholders inside values are never expanded.
    If ``mask`` is set, the values and defaults of secrets are masked.
    """

    def resolve_placeholder(placeholder: Column) -> Column:
        value = F.try_element_at(values, name_of(placeholder))
        default = placeholder_default(placeholder)
        quoted_value = F.concat(
            F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'")
        )
        bound_value = F.when(default.startswith("'"), quoted_value).otherwise(value)
        replacement = F.coalesce(bound_value, default)
        if mask:
            should_mask = replacement.isNotNull() & is_secret(name_of(placeholder))
            replacement = F.when(should_mask, MASK).otherwise(replacement)
        return F.coalesce(replacement, placeholder)

    parts = F.zip_with(
        F.split(text, _PLACEHOLDER_PATTERN),
        F.transform(find_placeholders(text), resolve_placeholder),
        lambda literal, value: F.concat_ws("", literal, value),
    )
    return F.array_join(parts, "")


def unresolved_names(text: Column | str, values: Column) -> Column:
    """Return the sorted, distinct names of bare placeholders that ``render`` cannot resolve."""
    bare_names = F.transform(
        F.filter(find_placeholders(F.coalesce(text, F.lit(""))), _is_bare), name_of
    )
    unresolved = F.filter(
        bare_names, lambda name: F.try_element_at(values, name).isNull()
    )
    return F.sort_array(F.array_distinct(unresolved))


def apply_overrides(values: Column, overrides: Column) -> Column:
    """Merge two maps, with ``overrides`` taking precedence. ``values`` may be null."""
    base_values = F.map_filter(
        values, lambda name, _: ~F.map_contains_key(overrides, name)
    )
    return F.coalesce(F.map_concat(overrides, base_values), overrides)


def _is_bare(placeholder: Column) -> Column:
    return placeholder.startswith("$")
