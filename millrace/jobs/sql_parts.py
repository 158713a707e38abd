"""DuckDB SQL fragments shared by the jobs' reference queries."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite(expr: str) -> str:
    """Build SQL that casts a value to a double, yielding null if it is not finite."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a decimal string, yielding null if it is malformed or not finite."""
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *') THEN {finite(cast_expr)} END"


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    """Build SQL that parses an integer string, yielding null if it is malformed or overflows."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast(trim({expr}) AS {data_type}) END"
    )


def unpivot_sql(
    table: str, columns: list[str], value_template: str, id_columns: str = ""
) -> str:
    """Build SQL that unpivots ``columns``, substituting each name for {} in ``value_template``."""
    select_prefix = f"{id_columns}, " if id_columns else ""
    return " UNION ALL ".join(
        f"SELECT {select_prefix}'{name}' AS column_name, {value_template.replace('{}', name)} AS x FROM {table}"
        for name in columns
    )


def column_names_sql(columns: list[str]) -> str:
    """Build SQL with one ``column_name`` row per column, so each is reported even on empty input."""
    return f"(SELECT unnest({columns}) AS column_name)"
