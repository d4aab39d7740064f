"""DuckDB reference queries for the customer satisfaction profiling and tree model jobs."""

from factorloom.sources.tables import SATISFACTION_FEATURES

_CUSTOMERS = f"""
customers AS (
    SELECT id, target_class, [{", ".join(f"{name}::DOUBLE" for name in SATISFACTION_FEATURES)}] AS features
    FROM (SELECT * REPLACE (CASE WHEN var3 = -999999 THEN 2 ELSE var3 END AS var3) FROM satisfaction)
),
cells AS (SELECT id, unnest(range(1, 370)) AS feature_no, unnest(features) AS raw FROM customers)"""

_LEAVES = f"""
WITH RECURSIVE {_CUSTOMERS},
used AS MATERIALIZED (FROM cells WHERE feature_no IN (SELECT feature_no FROM saved_trees)),
walk AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM saved_trees)) AS tree_no, 0 AS node_no FROM satisfaction
    UNION ALL
    SELECT id, tree_no,
           if(CASE WHEN raw IS NULL OR isnan(raw) THEN missing_left ELSE raw <= threshold END, left_no, right_no)
    FROM walk JOIN saved_trees USING (tree_no, node_no) JOIN used USING (id, feature_no)
),
leaves AS (
    SELECT id, target_class, tree_no, leaf_value
    FROM walk JOIN saved_trees USING (tree_no, node_no) JOIN satisfaction USING (id) WHERE left_no = -1
)"""

_DECISIONS = f"""{_LEAVES}
SELECT id, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS probability, (probability > 0.3)::INT AS decision
FROM leaves"""

DECISIONS_FOR_ALL = f"{_DECISIONS} GROUP BY id"
TREE_DECISIONS = f"{_DECISIONS} WHERE target_class IS NULL GROUP BY id"

SATISFACTION_PROFILE = f"""
WITH {_CUSTOMERS}
SELECT 'var' || feature_no AS feature, count(x) AS n, count(id) - count(x) AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM range(1, 370) AS numbers(feature_no)
LEFT JOIN (SELECT id, feature_no, CASE WHEN isfinite(raw) THEN raw END AS x FROM cells) USING (feature_no)
GROUP BY feature_no"""

TREE_IMPORTANCE = """
WITH totals AS (
    SELECT feature_no, count(*) AS n_splits, sum(gain) AS total_gain FROM saved_trees WHERE left_no <> -1 GROUP BY ALL
),
measured AS (
    SELECT *, unnest(['gain', 'split']) AS importance_type, unnest([round(total_gain, 6), n_splits]) AS measure
    FROM totals
)
SELECT importance_type,
       (row_number() OVER (PARTITION BY importance_type ORDER BY measure DESC, feature_no))::INT AS rank,
       'var' || feature_no AS feature, n_splits, total_gain
FROM measured QUALIFY rank <= 20"""

TREE_ROUND_HISTORY = f"""{_LEAVES},
staged AS (
    SELECT target_class AS y, (row_number() OVER trees)::INT AS round_no, sum(leaf_value) OVER trees AS margin
    FROM leaves WHERE target_class IN (0, 1) WINDOW trees AS (PARTITION BY id ORDER BY tree_no)
),
ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS midrank
    FROM staged WINDOW scores AS (PARTITION BY round_no ORDER BY round(margin, 9))
),
measured AS (
    SELECT round_no, avg(ln(1 + exp((1 - 2 * y) * margin))) AS log_loss,
           (avg(midrank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS auc
    FROM ranked GROUP BY round_no
),
bests AS (SELECT *, arg_min(round_no, (log_loss, round_no)) OVER (ORDER BY round_no) AS best FROM measured),
walked AS (FROM bests QUALIFY round_no <= coalesce(min(round_no) FILTER (round_no = best + 50) OVER (), round_no))
SELECT round_no, log_loss, auc, round_no = max(best) OVER () AS is_best FROM walked"""
