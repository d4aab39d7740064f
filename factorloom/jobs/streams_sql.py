"""DuckDB reference queries for the final output of the streaming jobs, after all input is processed."""

from factorloom.jobs import agents_sql, ratings_sql, satisfaction_sql, trials_sql

STREAM_METRICS = trials_sql.METRICS_PER_PHASE
STREAM_REPLAY_BUFFER = agents_sql.REPLAY_BUFFER
STREAM_EPISODE_RETURNS = agents_sql.EPISODE_SUMMARY
STREAM_TREE_DECISIONS = satisfaction_sql.DECISIONS_FOR_ALL
STREAM_INTERACTION_COUNTS = f"""
WITH {ratings_sql.VALID_RATINGS}
SELECT user_id, book_id, count(*) AS weight, min(rating_id) AS first_rating_id, max(rating_id) AS last_rating_id
FROM kept GROUP BY ALL"""
