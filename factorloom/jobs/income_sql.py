"""DuckDB reference queries for the saved AFM model's field embeddings and the saved DeepMachine model's FM terms."""

from factorloom.jobs.census import FIELDS, NUMERIC_FIRST_FIELDS
from factorloom.jobs.census_sql import encode_fields_sql

AFM_FIELD_VECTORS = f"""
WITH {encode_fields_sql(NUMERIC_FIRST_FIELDS)}
SELECT person_id, field_no, feature_name, list_transform(vals, lambda factor: value * factor) AS vector
FROM encoded JOIN saved_weights ON model_name = 'afm' AND tensor = 'v' AND row_name = feature_name WHERE active"""

DEEPFM_TERMS = f"""
WITH {encode_fields_sql(FIELDS)},
saved AS (FROM saved_weights WHERE model_name = 'deepfm'),
scaled AS (
    SELECT person_id, field_no, v.vals AS v, coalesce(w.vals[1], 0) AS weight,
           CASE WHEN active AND w.vals IS NOT NULL THEN value ELSE 0 END AS x
    FROM encoded JOIN saved v ON v.tensor = 'v' AND v.row_name = field
    LEFT JOIN saved w ON w.tensor = 'w' AND w.row_name = feature_name
)
SELECT person_id, sum(a.weight * a.x) FILTER (a.field_no = b.field_no) AS linear_term,
       (sum(a.x * b.x * list_sum(a.v) * list_sum(b.v))
        - sum(a.x * b.x * list_dot_product(a.v, b.v)) FILTER (a.field_no = b.field_no)) / 2 AS pooled_term,
       sum(a.x * b.x * list_dot_product(a.v, b.v)) FILTER (a.field_no < b.field_no) AS per_factor_term
FROM scaled a JOIN scaled b USING (person_id) GROUP BY person_id"""
