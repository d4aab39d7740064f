"""DuckDB reference query for the patient CSV ingestion job."""

from factorloom.jobs.heart import COLUMNS, NUMERIC_FEATURES
from factorloom.jobs.lines_sql import NUMBER

_CELL = {name: f"cells[list_position(header, '{name}')]" for name in COLUMNS}

HEART_CSV_INGEST = f"""
WITH lines AS (
    SELECT line_id, file_name, string_split(line_text, ',') AS cells,
           first_value(string_split(line_text, ',')) OVER file AS header
    FROM file_lines WHERE file_kind = 'heart'
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY row_number() OVER file > 1
),
sound AS MATERIALIZED (
    FROM lines
    WHERE list_sort(header) = {sorted(COLUMNS)} AND len(cells) = 9 AND trim({_CELL["target"]}, ' ') IN ('0', '1')
      AND {" AND ".join(f"regexp_full_match({_CELL[name]}, ' *{NUMBER} *')" for name in NUMERIC_FEATURES)}
)
SELECT line_id, file_name, {", ".join(f"trim({_CELL[name]})::DOUBLE AS {name}" for name in NUMERIC_FEATURES)},
       nullif({_CELL["thal"]}, '') AS thal, trim({_CELL["target"]})::INT AS label
FROM sound"""
