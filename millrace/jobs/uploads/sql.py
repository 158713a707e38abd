"""DuckDB reference queries for the upload jobs."""

from millrace.jobs.inputs import WINE_MEASURES
from millrace.jobs.sql_parts import parse_decimal_sql, finite, parse_integer_sql

_SNAKE_CASE = "replace(lower(name), ' ', '_')"
_SEMICOLON_FILE_FILTER = (
    "(starts_with(file_path, 'uploads/wine/') OR starts_with(file_path, 'geo/'))"
)


def _parsed(predicate: str, delimiter: str, rename_expr: str = "name") -> str:
    """Build CTEs for the ``headers``, non-empty data ``lines`` and well-formed ``records``."""
    field_pattern = f"""("(?:[^"]|"")*"|[^"{delimiter}]*)"""
    return f"""
    WITH split AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
               CASE WHEN regexp_full_match(line_text, '{field_pattern}({delimiter}{field_pattern})*') THEN
                   [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                    FOR f IN regexp_extract_all(line_text || '{delimiter}', '{field_pattern}{delimiter}', 1)]
               END AS fields
        FROM upload_lines WHERE {predicate}
    ), headers AS (
        SELECT file_path, [{rename_expr} FOR name IN fields] AS names FROM split WHERE is_header
    ), lines AS (
        SELECT * FROM split JOIN headers USING (file_path) WHERE NOT is_header AND line_text <> ''
    ), records AS (SELECT * FROM lines WHERE len(fields) = len(names))
    """


def _cell(name: str) -> str:
    return f"nullif(fields[list_position(names, {name})], '')"


def _query_all_csv_files(query: str) -> str:
    return " UNION ALL ".join(
        f"({_parsed(f'''ends_with(file_path, '.csv') AND {predicate}''', delimiter)} {query})"
        for predicate, delimiter in (
            (_SEMICOLON_FILE_FILTER, ";"),
            (f"NOT {_SEMICOLON_FILE_FILTER}", ","),
        )
    )


def _cast_to_doubles(*names: str) -> str:
    return ", ".join(
        f"{parse_decimal_sql(_cell(repr(name)))} AS {name}" for name in names
    )


_DIAMONDS = _parsed("starts_with(file_path, 'datasets/diamonds/')", ",")
_COLUMN_NAME = "coalesce(nullif(names[i + 1], ''), '_c' || i)"

DIAMONDS_CSV_TO_TABLE = f"""{_DIAMONDS}
SELECT file_path, line_no, {parse_integer_sql(_cell("''"))} AS row_no, {_cast_to_doubles("carat")},
       {_cell("'cut'")} AS cut, {_cell("'color'")} AS color, {_cell("'clarity'")} AS clarity,
       {_cast_to_doubles("depth")}, {parse_decimal_sql(_cell("'table'"))} AS table_pct,
       {parse_integer_sql(_cell("'price'"))} AS price, {_cast_to_doubles("x", "y", "z")}
FROM records
"""

DIAMONDS_PRICE_BY_COLOR = f"""{_DIAMONDS}
SELECT {_cell("'color'")} AS color, avg({parse_integer_sql(_cell("'price'"))}) AS price
FROM records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PLAYERS_CSV_IMPORT = f"""{_parsed("starts_with(file_path, 'uploads/players/')", ",")}
SELECT file_path, line_no, i::INTEGER AS column_no, {_COLUMN_NAME} AS column_name,
       nullif(fields[i + 1], '') AS cell
FROM (SELECT *, unnest(range(len(names))) AS i FROM records)
"""

WINE_CSV_UNION = f"""
{_parsed("regexp_matches(file_path, 'winequality_(red|white)[.]csv$')", ";", _SNAKE_CASE)}
SELECT file_path, line_no, {_cast_to_doubles(*WINE_MEASURES)}, {parse_integer_sql(_cell("'quality'"))} AS quality,
       ends_with(file_path, 'winequality_red.csv')::INTEGER AS is_red
FROM records
"""

WINE_SIGNATURE_CHECK = f"""
{_parsed("starts_with(file_path, 'uploads/wine/')", ";", _SNAKE_CASE)}, found AS (
    SELECT file_path, input_name, any_value(list_contains(names, input_name)) AS is_named,
           count(*) FILTER ({_cell("input_name")} IS NOT NULL
                            AND {parse_decimal_sql(_cell("input_name"))} IS NULL) AS bad_values
    FROM (SELECT *, unnest({WINE_MEASURES}) AS input_name FROM headers)
    LEFT JOIN (SELECT file_path, fields FROM records) USING (file_path)
    GROUP BY file_path, input_name
), verdicts AS (
    SELECT file_path, input_name, bad_values,
           CASE WHEN is_named IS NOT TRUE THEN 'missing'
                WHEN bad_values > 0 THEN 'wrong_type' ELSE 'ok' END AS verdict
    FROM found
)
SELECT *, bool_and(verdict = 'ok') OVER (PARTITION BY file_path) AS file_accepted FROM verdicts
"""

CSV_COLUMN_TYPES = _query_all_csv_files(f"""
    SELECT file_path, i::INTEGER AS column_no, any_value({_COLUMN_NAME}) AS column_name,
           count(cell) AS value_count,
           CASE count(cell) WHEN 0 THEN 'string'
                WHEN count({parse_integer_sql("cell")}) THEN 'int'
                WHEN count({parse_integer_sql("cell", "BIGINT")}) THEN 'bigint'
                WHEN count({parse_decimal_sql("cell")}) THEN 'double' ELSE 'string' END AS inferred_type
    FROM (SELECT *, nullif(fields[i + 1], '') AS cell
          FROM (SELECT *, unnest(range(len(names))) AS i FROM headers)
          LEFT JOIN (SELECT file_path, fields FROM records) USING (file_path))
    GROUP BY file_path, i
    """)

CSV_DAMAGED_LINES = _query_all_csv_files("""
    SELECT file_path, line_no,
           CASE WHEN names IS NULL THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quotes'
                ELSE 'field_count' END AS damage,
           line_text
    FROM lines WHERE (len(fields) = len(names)) IS NOT TRUE
    """)

UPLOAD_FILE_LISTING = """
SELECT file_path, regexp_replace(file_path, '[^/]*$', '') AS folder,
       regexp_extract(file_path, '[^/]*$') AS file_name, count(*) AS line_count,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes, max(modified_at) AS modified_at
FROM upload_lines GROUP BY file_path
"""

UPLOAD_FILE_HEADS = """
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no)::INTEGER AS head_no,
       line_no, line_text
FROM upload_lines QUALIFY head_no <= 5
"""

PEOPLE_SALARY_DESCRIBE = f"""
SELECT count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT {finite("c_acctbal")} AS x FROM customer)
"""
