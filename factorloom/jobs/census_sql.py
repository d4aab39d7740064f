"""DuckDB reference queries for the census ingestion and encoding jobs."""

from factorloom.jobs.census import FIELDS, NUMERIC_FIRST_FIELDS
from factorloom.jobs.lines_sql import INTEGER
from factorloom.operators.fields import FieldSpec


def unpivot_fields_sql(table: str, key: str, fields: FieldSpec) -> str:
    """Build SQL that unpivots each row into one (key, field_no, field, is_numeric, number, token) row per field."""
    return " UNION ALL ".join(
        f"SELECT {key}, {field_no} AS field_no, '{name}' AS field, {name in fields.numeric} AS is_numeric, "
        + (
            f"{name}::BIGINT AS number, NULL::TEXT"
            if name in fields.numeric
            else f"NULL::BIGINT AS number, {name}"
        )
        + f" AS token FROM {table}"
        for field_no, name in enumerate(fields.names)
    )


def encode_fields_sql(
    fields: FieldSpec, table: str = "census", key: str = "person_id"
) -> str:
    """Build the `encoded` CTE, which encodes `table` using the features and ranges fitted on the census table."""
    return f"""
fitted AS ({unpivot_fields_sql("census", "person_id", fields)}),
features AS (
    SELECT field_no, token, min(number) AS low, max(number) AS high,
           row_number() OVER (ORDER BY field_no, token) - 1 AS feature_no
    FROM fitted WHERE is_numeric OR token IS NOT NULL GROUP BY field_no, token
),
encoded AS (
    SELECT c.*, feature_no, concat_ws('-', field, c.token) AS feature_name,
           feature_no IS NOT NULL AND (number IS NOT NULL OR c.token IS NOT NULL) AS active,
           CASE WHEN is_numeric THEN coalesce((number - low) / nullif(high - low, 0), 0) ELSE 1 END AS value
    FROM ({unpivot_fields_sql(table, key, fields)}) c
    LEFT JOIN features f ON c.field_no = f.field_no AND c.token IS NOT DISTINCT FROM f.token
)"""


_CELL_PATTERNS = [
    f"( *{INTEGER} *)?" if name in FIELDS.numeric else "[^,]*"
    for name in [*FIELDS.names, "income"]
]
_TYPED_CELLS = [
    (
        f"trim(nullif(cells[{i}], ''))::INT AS {name}"
        if name in FIELDS.numeric
        else f"nullif(cells[{i}], '') AS {name}"
    )
    for i, name in enumerate(FIELDS.names, 1)
]
_ARRAYS = """
list(CASE WHEN active THEN feature_no ELSE -1 END ORDER BY field_no) AS feature_nos,
list(CASE WHEN active THEN value ELSE 0 END ORDER BY field_no) AS feature_values"""

CENSUS_CSV_INGEST = f"""
WITH lines AS MATERIALIZED (
    SELECT line_id, string_split(line_text, ',') AS cells FROM file_lines
    WHERE file_kind = 'census' AND regexp_full_match(line_text, '{",".join(_CELL_PATTERNS)}')
)
SELECT line_id, {", ".join(_TYPED_CELLS)}, CASE cells[15] WHEN ' <=50K' THEN 0 WHEN ' >50K' THEN 1 END AS label
FROM lines"""

CENSUS_ENCODE_FIELDS = f"""
WITH {encode_fields_sql(FIELDS)}
SELECT person_id, field_no, feature_no, feature_name, value FROM encoded WHERE active"""

CENSUS_ENCODE_BINNED = f"""
WITH cells AS (
    SELECT *, min(number) OVER (PARTITION BY field_no) AS low, max(number) OVER (PARTITION BY field_no) AS high
    FROM ({unpivot_fields_sql("census", "person_id", FIELDS)}) WHERE number IS NOT NULL OR token IS NOT NULL
),
tokens AS (
    SELECT person_id, field_no, field,
           CASE WHEN NOT is_numeric THEN token WHEN low = high THEN '4'
                ELSE len(list_filter(range(1, 10), lambda i: 10 * (number - low) > i * (high - low)))::TEXT END AS token
    FROM cells
)
SELECT person_id, field_no, dense_rank() OVER (ORDER BY field_no, token) - 1 AS feature_no,
       field || '-' || token AS feature_name
FROM tokens"""

CENSUS_ENCODE_CONTINUOUS_FIRST = f"""
WITH {encode_fields_sql(NUMERIC_FIRST_FIELDS)}
SELECT person_id, {_ARRAYS}, (SELECT count(*) FROM features) AS n_features FROM encoded GROUP BY person_id"""

CENSUS_ENCODE_NEW_ROWS = f"""
WITH delivered AS ({CENSUS_CSV_INGEST}), {encode_fields_sql(NUMERIC_FIRST_FIELDS, "delivered", "line_id")}
SELECT line_id, {_ARRAYS}, (count(token) FILTER (NOT active))::INT AS n_unseen FROM encoded GROUP BY line_id"""
