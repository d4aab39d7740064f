"""DuckDB reference queries for the banknote jobs."""

from factorloom.jobs.lines_sql import NUMBER

BANKNOTES = f"""
SELECT line_id, list_transform(string_split(line_text, ',')[:4], lambda cell: trim(cell)::DOUBLE) AS measures,
       trim(string_split(line_text, ',')[5])::INT AS label
FROM file_lines WHERE file_kind = 'banknote' AND regexp_full_match(line_text, '( *{NUMBER} *,){{4}} *[01] *')"""

BANKNOTE_FM_SCORE = f"""
WITH notes AS MATERIALIZED ({BANKNOTES}),
cells AS (SELECT line_id, unnest(range(4)) AS row_no, unnest(measures) AS raw FROM notes),
saved AS (FROM saved_weights WHERE model_name = 'fm'),
scaled AS (
    SELECT line_id, row_no, w.vals[1] AS w, v.vals AS v,
           coalesce((raw - min(raw) OVER feature) / nullif(max(raw) OVER feature - min(raw) OVER feature, 0), 0) AS x
    FROM cells JOIN saved w USING (row_no) JOIN saved v USING (row_no) WHERE w.tensor = 'w' AND v.tensor = 'v'
    WINDOW feature AS (PARTITION BY row_no)
),
terms AS (
    SELECT line_id, sum(a.w * a.x) FILTER (a.row_no = b.row_no) AS linear_term,
           sum(list_dot_product(a.v, b.v) * a.x * b.x) FILTER (a.row_no < b.row_no) AS pair_term
    FROM scaled a JOIN scaled b USING (line_id) GROUP BY line_id
)
SELECT *, 1 / (1 + exp(-((SELECT vals[1] FROM saved WHERE tensor = 'w0') + linear_term + pair_term))) AS probability
FROM terms"""
