"""DuckDB reference queries for the FFM parsing and scoring jobs."""

from factorloom.jobs.lines_sql import INTEGER, NUMBER, words

FFM_TEXT_READ = f"""
WITH lines AS MATERIALIZED (
    SELECT line_id, file_kind, {words("line_text")} AS words FROM file_lines
    WHERE file_kind IN ('ffm_train', 'ffm_test')
      AND regexp_full_match(line_text, ' *[01]( +{INTEGER}:{INTEGER}:{NUMBER})+ *')
),
tokens AS (
    SELECT line_id, unnest(range(len(words) - 1))::INT AS token_no, file_kind, words[1]::INT AS label,
           string_split(unnest(words[2:]), ':') AS parts
    FROM lines
)
SELECT * EXCLUDE (parts), parts[1]::INT AS field_no, parts[2]::BIGINT AS feature_no, parts[3]::DOUBLE AS value
FROM tokens"""

FFM_SCORE = f"""
WITH scaled AS (
    SELECT *, coalesce(value / nullif(sqrt(sum(value * value) OVER (PARTITION BY line_id)), 0), 0) AS x
    FROM ({FFM_TEXT_READ}) WHERE file_kind = 'ffm_test'
),
saved AS (FROM saved_weights WHERE model_name = 'ffm'),
known AS (
    SELECT line_id, token_no, field_no, x, w.vals[1] AS w, v.vals AS v
    FROM scaled JOIN saved w ON w.tensor = 'w' AND w.row_no = feature_no
    JOIN saved v ON v.tensor = 'v' AND v.row_no = feature_no WHERE field_no <= 5
),
terms AS (
    SELECT line_id, w * x AS term FROM known
    UNION ALL
    SELECT line_id, a.x * b.x * list_dot_product(a.v[3 * b.field_no + 1 : 3 * b.field_no + 3],
                                                 b.v[3 * a.field_no + 1 : 3 * a.field_no + 3])
    FROM known a JOIN known b USING (line_id) WHERE a.token_no < b.token_no
)
SELECT line_id, label,
       1 / (1 + exp(-((SELECT vals[1] FROM saved WHERE tensor = 'w0') + coalesce(sum(term), 0)))) AS probability
FROM (SELECT DISTINCT line_id, label FROM scaled) LEFT JOIN terms USING (line_id) GROUP BY line_id, label"""
