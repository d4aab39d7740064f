"""DuckDB reference query for the car data ingestion job."""

from factorloom.jobs.fuel import COLUMNS
from factorloom.jobs.lines_sql import NUMBER, words

_VALUES = ", ".join(
    f"nullif(words[{i}], '?')::DOUBLE AS {name}" for i, name in enumerate(COLUMNS, 1)
)

FUEL_TEXT_INGEST = f"""
WITH lines AS MATERIALIZED (
    SELECT line_id, {words("split_part(line_text, chr(9), 1)")} AS words FROM file_lines
    WHERE file_kind = 'fuel' AND len(words) = 8
      AND len(list_filter(words, lambda cell: cell = '?' OR regexp_full_match(cell, '{NUMBER}'))) = 8
)
SELECT line_id, {_VALUES}, NOT list_contains(words, '?') AS complete FROM lines"""
