"""DuckDB reference queries for the ratings and catalogue preparation jobs."""

from factorloom.jobs.lines_sql import INTEGER, NUMBER, words

CATALOGUE = "catalogue AS (FROM books QUALIFY entry_id = min(entry_id) OVER (PARTITION BY book_id))"
VALID_RATINGS = (
    "kept AS (FROM ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL)"
)

RATINGS_HEAD_TAIL = """
WITH ends AS (
    (SELECT 'head' AS side, * FROM ratings ORDER BY rating_id LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM ratings ORDER BY rating_id DESC LIMIT 5)
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY rating_id))::INT AS position,
       rating_id, user_id, book_id, rating
FROM ends"""

RATINGS_SHAPE = f"""
WITH {CATALOGUE}, {VALID_RATINGS}
SELECT count(*) AS n_ratings, (SELECT count(*) FROM ratings) - count(*) AS n_dropped,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
       count(DISTINCT (user_id, book_id)) AS n_pairs, count(DISTINCT book_id) FILTER (entry_id IS NULL) AS n_unlisted,
       count(DISTINCT authors) AS n_authors,
       count(DISTINCT average_rating) FILTER (isfinite(average_rating)) AS n_rating_tokens,
       n_books + n_authors + n_rating_tokens AS n_features
FROM kept LEFT JOIN catalogue USING (book_id)"""

RATINGS_MATRIX_EXPORT = f"""
WITH {VALID_RATINGS},
users AS (SELECT user_id, row_number() OVER (ORDER BY min(rating_id)) - 1 AS user_index FROM kept GROUP BY user_id),
rated AS (SELECT book_id, row_number() OVER (ORDER BY min(rating_id)) - 1 AS book_index FROM kept GROUP BY book_id)
SELECT user_id, book_id, user_index, book_index, count(*) AS weight
FROM kept JOIN users USING (user_id) JOIN rated USING (book_id) GROUP BY ALL"""

BOOK_ITEM_FEATURES = f"""
WITH {CATALOGUE},
owned AS (
    SELECT book_id, 'identity' AS kind, entry_id AS first FROM catalogue
    UNION ALL
    SELECT book_id, 'authors', min(entry_id) OVER (PARTITION BY authors) FROM catalogue WHERE authors IS NOT NULL
    UNION ALL
    SELECT book_id, 'average_rating', min(entry_id) OVER (PARTITION BY average_rating)
    FROM catalogue WHERE isfinite(average_rating)
)
SELECT book_id, kind, dense_rank() OVER (ORDER BY kind <> 'identity', first, kind) - 1 AS feature_no,
       1 / count(*) OVER (PARTITION BY book_id) AS weight
FROM owned"""

BOOKS_CSV_ROUND_TRIP = """
SELECT book_id, entry_id, authors, average_rating, original_title, count(*) OVER book AS entries
FROM books WINDOW book AS (PARTITION BY book_id) QUALIFY entry_id = min(entry_id) OVER book"""

MATRIX_FILE_READ = f"""
WITH lines AS (
    SELECT line_id, file_name, line_text, first_value(line_text) OVER file AS size_line
    FROM file_lines WHERE file_kind = 'matrix' AND NOT starts_with(line_text, '%') AND trim(line_text, ' ') <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY row_number() OVER file > 1
),
sound AS MATERIALIZED (
    SELECT line_id, file_name, {words("line_text")} AS entry, {words("size_line")} AS size FROM lines
    WHERE regexp_full_match(size_line, ' *{INTEGER} +{INTEGER} +{INTEGER} *')
      AND regexp_full_match(line_text, ' *{INTEGER} +{INTEGER} +{NUMBER} *')
)
SELECT line_id, file_name, try_cast(entry[1] AS BIGINT) - 1 AS row_index, try_cast(entry[2] AS BIGINT) - 1 AS col_index,
       entry[3]::DOUBLE AS value, try_cast(size[1] AS BIGINT) AS n_rows, try_cast(size[2] AS BIGINT) AS n_cols
FROM sound WHERE row_index BETWEEN 0 AND n_rows - 1 AND col_index BETWEEN 0 AND n_cols - 1"""
