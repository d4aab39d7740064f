"""Brute-force DuckDB reference queries for the recommendation jobs. Suitable for small tables only."""

from factorloom.jobs.ratings_sql import CATALOGUE

_MEAN_FACTORS = "[" + ", ".join(f"avg(factors[{i}])" for i in range(1, 11)) + "]"
_VECTORS = f"""{CATALOGUE},
matched AS (
    SELECT c.book_id, factor_id FROM catalogue c JOIN saved_factors USING (book_id)
    UNION SELECT c.book_id, factor_id FROM catalogue c JOIN saved_factors USING (authors)
    UNION SELECT c.book_id, factor_id FROM catalogue c JOIN saved_factors USING (average_rating)
          WHERE NOT isnan(average_rating)
),
items AS (
    SELECT m.book_id, count(*) AS n_features, avg(bias) AS bias, {_MEAN_FACTORS} AS factors
    FROM matched m JOIN saved_factors USING (factor_id) GROUP BY m.book_id
),
users AS (
    SELECT user_id, avg(bias) AS bias, {_MEAN_FACTORS} AS factors
    FROM saved_factors WHERE user_id IS NOT NULL GROUP BY user_id
)"""
_SCORE = "list_dot_product(users.factors, items.factors) + users.bias + items.bias"
_SCORES = f"""{_VECTORS},
rated AS (SELECT DISTINCT user_id, book_id FROM ratings),
scores AS (
    SELECT s.*, rated.user_id IS NOT NULL AS is_rated
    FROM (SELECT user_id, book_id, {_SCORE} AS score FROM users, items) s
    LEFT JOIN rated ON s.user_id = rated.user_id AND s.book_id = rated.book_id
)"""
_RANK = "(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, book_id))::INT"


def _cosine_sql(left: str, right: str) -> str:
    norms = (
        f"coalesce(nullif(sqrt(list_dot_product({vector}, {vector})), 0), 1e-10)"
        for vector in (left, right)
    )
    return " / ".join([f"list_dot_product({left}, {right})", *norms])


BOOK_REPRESENTATIONS = f"WITH {_VECTORS} FROM items"

RATING_PAIR_SCORES = f"""
WITH {_VECTORS}
SELECT rating_id, user_id, book_id, {_SCORE} AS score
FROM ratings LEFT JOIN users USING (user_id) LEFT JOIN items USING (book_id)"""

RECOMMEND_TOP_BOOKS = f"WITH {_SCORES} SELECT user_id, {_RANK} AS rank, book_id, score FROM scores QUALIFY rank <= 5"

RECOMMEND_UNSEEN_BOOKS = f"""
WITH {_SCORES} SELECT user_id, {_RANK} AS rank, book_id, score FROM scores WHERE NOT is_rated QUALIFY rank <= 5"""

PRECISION_AT_5 = f"""
WITH {_SCORES},
top AS (FROM scores QUALIFY {_RANK} <= 5),
judged AS (
    SELECT user_id, (count(*) FILTER (is_rated))::INT AS hits FROM users LEFT JOIN top USING (user_id)
    WHERE user_id IN (SELECT user_id FROM rated WHERE book_id IS NOT NULL) GROUP BY user_id
)
SELECT *, hits / 5 AS precision, avg(hits / 5) OVER () AS mean_precision FROM judged"""

RANKING_AUC = f"""
WITH {_SCORES},
ranked AS (
    SELECT *, (rank() OVER own + count(*) OVER own) / 2 AS midrank
    FROM scores WINDOW own AS (PARTITION BY user_id ORDER BY round(score, 9))
),
areas AS (
    SELECT user_id, count(*) FILTER (is_rated) AS n_positive,
           (avg(midrank) FILTER (is_rated) - (n_positive + 1) / 2) / (count(*) - n_positive) AS auc
    FROM ranked GROUP BY user_id HAVING n_positive BETWEEN 1 AND count(*) - 1
)
SELECT *, avg(auc) OVER () AS mean_auc FROM areas"""

SIMILAR_BOOKS = f"""
WITH {_VECTORS},
cosines AS (
    SELECT a.book_id, b.book_id AS similar_book_id, {_cosine_sql("a.factors", "b.factors")} AS score FROM items a, items b
),
top AS (
    SELECT *, (row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, similar_book_id))::INT AS rank
    FROM cosines QUALIFY rank <= 10
)
SELECT top.book_id, rank, similar_book_id, original_title AS title, authors, score
FROM top JOIN catalogue ON similar_book_id = catalogue.book_id"""

SIMILAR_ITEMS_LOOKUP = f"""
WITH items AS MATERIALIZED (
    SELECT vec_id AS item_id, embedding::DOUBLE[] AS vector, p_name, p_brand
    FROM embeddings JOIN part ON vec_id = p_partkey
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
cosines AS (
    SELECT a.item_id AS query_id, b.*, {_cosine_sql("a.vector", "b.vector")} AS score
    FROM items a, items b WHERE a.item_id IN (2, 9)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, item_id))::INT AS rank,
       item_id, p_name, p_brand, score
FROM cosines QUALIFY rank <= 10"""
