"""DuckDB reference queries for the agent jobs."""

_STEPS = (
    "steps AS (FROM agent_steps QUALIFY row_number() OVER (PARTITION BY step_id) = 1)"
)
_TAXI = f"""{_STEPS},
taxi AS (
    FROM steps
    WHERE game = 'taxi' AND state_no BETWEEN 0 AND 499 AND next_state_no BETWEEN 0 AND 499
      AND action_no BETWEEN 0 AND 5 AND isfinite(reward)
)"""


def _is_valid_vector_sql(column: str) -> str:
    return f"coalesce(len({column}) = 4 AND len(list_filter({column}, lambda x: isfinite(x))) = 4, false)"


def _q_sweeps_sql(n_sweeps: int, rate: float) -> str:
    return f"""
WITH RECURSIVE {_TAXI},
tables AS (
    SELECT 0 AS sweep, state_no, action_no, count(*) AS visits, 0::DOUBLE AS q FROM taxi GROUP BY state_no, action_no
    UNION ALL
    SELECT sweep + 1, state_no, action_no, visits, (1 - {rate}) * q + {rate} * avg(reward + 0.6 * coalesce(best, 0))
    FROM tables JOIN taxi USING (state_no, action_no) LEFT JOIN (
        SELECT state_no AS next_state_no, CASE WHEN count(*) = 6 THEN max(q) ELSE greatest(max(q), 0) END AS best
        FROM tables GROUP BY state_no
    ) USING (next_state_no)
    WHERE sweep < {n_sweeps} GROUP BY sweep, state_no, action_no, visits, q
),
final AS (SELECT * EXCLUDE (sweep) FROM tables WHERE sweep = {n_sweeps})"""


EPISODE_SUMMARY = f"""
WITH {_STEPS}
SELECT run_id, episode_no, count(*) AS n_steps, coalesce(sum(reward) FILTER (isfinite(reward)), 0) AS total_reward,
       count(*) FILTER (reward = -10) AS n_penalties, bool_or(done) AS finished
FROM steps GROUP BY ALL"""

TRAILING_REWARD = f"""
WITH {_STEPS},
episodes AS (
    SELECT run_id, episode_no, coalesce(sum(reward) FILTER (isfinite(reward)), 0) AS total_reward
    FROM steps WHERE game = 'pole' GROUP BY ALL
)
SELECT *, avg(total_reward) OVER (PARTITION BY run_id ORDER BY episode_no ROWS 100 PRECEDING) AS trailing_mean,
       greatest(0.1, 0.99 * pow(0.9999, episode_no + 1)) AS epsilon
FROM episodes"""

POLE_TRANSITIONS = f"""
WITH {_STEPS},
observed AS (FROM steps WHERE game = 'pole' AND {_is_valid_vector_sql("obs")}),
successors AS (
    SELECT run_id, episode_no, step_no - 1 AS step_no, arg_min(obs, step_id) AS restored FROM observed GROUP BY ALL
),
mended AS (
    SELECT *, CASE WHEN {_is_valid_vector_sql("next_obs")} THEN next_obs ELSE restored END AS following
    FROM observed LEFT JOIN successors USING (run_id, episode_no, step_no)
)
SELECT step_id, run_id, obs, action_no, CASE WHEN done THEN -200 ELSE reward END AS reward, following AS next_obs, done
FROM mended WHERE action_no IN (0, 1) AND isfinite(mended.reward) AND (done OR following IS NOT NULL)"""

REPLAY_BUFFER = f"""
WITH {_STEPS},
newest AS (
    FROM steps WHERE game = 'pole' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step_id DESC) <= 10000
)
SELECT step_id, run_id, (row_number() OVER (PARTITION BY run_id ORDER BY step_id) - 1)::INT AS slot,
       obs, action_no, CASE WHEN done THEN -200 ELSE reward END AS reward, next_obs, done
FROM newest"""

TAXI_Q_SWEEPS = f"{_q_sweeps_sql(20, 0.1)} FROM final"

TAXI_GREEDY_POLICY = f"""{_q_sweeps_sql(70, 1.0)},
states AS (SELECT state_no, map(list(action_no), list(q)) AS logged FROM final GROUP BY state_no)
SELECT state_no, list_transform(range(6), lambda a: coalesce(logged[a::INT], 0)) AS q_values,
       list_filter(range(6), lambda a: coalesce(logged[a::INT], 0) >= list_max(q_values) - 1e-6)[1]::INT AS best_action,
       list_filter(range(6), lambda a: logged[a::INT] >= list_max(map_values(logged)) - 1e-6)[1]::INT
           AS best_logged_action
FROM states"""
