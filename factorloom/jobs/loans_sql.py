"""DuckDB reference query for the extended loan category dictionary."""

LOANS_DICTIONARY_EXTEND = """
WITH firsts AS (
    FROM (SELECT delivery_no, loan_id, unnest([1, 2]) AS field_no, unnest([education, employer]) AS token FROM loans)
    QUALIFY row_number() OVER (PARTITION BY field_no, token ORDER BY delivery_no, loan_id) = 1
)
SELECT 1 + row_number() OVER (ORDER BY delivery_no, loan_id, field_no) AS code, field_no, token,
       delivery_no AS first_delivery_no, loan_id AS first_loan_id
FROM firsts"""
