"""DuckDB reference queries for the prediction log jobs."""

_VALID_PREDICTIONS = """
kept AS (
    SELECT *, ((y_pred > 0.5) = (y_true = 1))::INT AS correct,
           least(greatest(y_pred, 1e-7), 1 - 1e-7) AS clipped,
           -ln(CASE WHEN y_true = 1 THEN clipped ELSE 1 - clipped END) AS loss
    FROM prediction_log
    WHERE y_true IN (0, 1) AND isfinite(y_pred) AND y_pred BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY prediction_id) = 1
)"""


def _auc_trapezoids_sql(group_cols: str) -> str:
    return f"""
WITH {_VALID_PREDICTIONS},
cuts AS (
    SELECT *, unnest(list_transform(range(200), lambda i:
        CASE i WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE i / 199 END)) AS cut
    FROM kept
),
points AS (
    SELECT {group_cols}, cut, count(*) AS n, avg(correct) AS accuracy,
           avg((y_pred > cut)::INT) FILTER (y_true = 1) AS tpr, avg((y_pred > cut)::INT) FILTER (y_true = 0) AS fpr
    FROM cuts GROUP BY ALL
),
strips AS (
    SELECT *, (fpr - lead(fpr) OVER curve) * (tpr + lead(tpr) OVER curve) / 2 AS area
    FROM points WINDOW curve AS (PARTITION BY {group_cols} ORDER BY cut)
)"""


BINARY_METRICS = f"""
WITH {_VALID_PREDICTIONS}
SELECT trial_id, phase, epoch_no, count(*) AS n, avg(correct) AS accuracy, avg(loss) AS log_loss,
       avg((y_pred > 0.3)::INT) AS positive_rate
FROM kept GROUP BY ALL"""

AUC_EXACT = f"""
WITH {_VALID_PREDICTIONS},
ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS midrank
    FROM kept WINDOW scores AS (PARTITION BY trial_id, phase ORDER BY y_pred)
)
SELECT trial_id, phase, count(*) FILTER (y_true = 1) AS n_positive, count(*) FILTER (y_true = 0) AS n_negative,
       (sum(midrank * y_true) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY trial_id, phase"""

AUC_THRESHOLDED = f"""{_auc_trapezoids_sql("trial_id, phase, epoch_no")}
SELECT trial_id, phase, epoch_no, max(n) AS n, sum(area) AS auc FROM strips GROUP BY ALL"""

METRICS_PER_PHASE = f"""{_auc_trapezoids_sql("trial_id, phase")}
SELECT trial_id, phase, max(n) AS n, max(accuracy) AS accuracy, sum(area) AS auc FROM strips GROUP BY ALL"""

EPOCH_HISTORY = f"""
WITH {_VALID_PREDICTIONS},
batches AS (
    SELECT trial_id, epoch_no, phase, batch_no, avg(loss) AS loss
    FROM kept WHERE phase IN ('train', 'valid') GROUP BY ALL
)
SELECT trial_id, epoch_no,
       count(*) FILTER (phase = 'train') AS train_batches, count(*) FILTER (phase = 'valid') AS valid_batches,
       avg(loss) FILTER (phase = 'train') AS train_loss, avg(loss) FILTER (phase = 'valid') AS valid_loss
FROM batches GROUP BY ALL"""

RUNNING_ACCURACY = f"""
WITH {_VALID_PREDICTIONS},
batches AS (
    SELECT trial_id, epoch_no, batch_no, count(*) AS n, sum(correct) AS correct
    FROM kept WHERE phase = 'train' GROUP BY ALL
)
SELECT trial_id, epoch_no, batch_no, row_number() OVER trial - 1 AS step_no,
       sum(correct) OVER trial / sum(n) OVER trial AS total_accuracy,
       sum(correct) OVER epoch / sum(n) OVER epoch AS epoch_accuracy
FROM batches
WINDOW trial AS (PARTITION BY trial_id ORDER BY epoch_no, batch_no),
       epoch AS (PARTITION BY trial_id, epoch_no ORDER BY batch_no)"""

EARLY_STOPPING = f"""
WITH {_VALID_PREDICTIONS},
epochs AS (SELECT trial_id, epoch_no, avg(loss) AS loss FROM kept WHERE phase = 'valid' GROUP BY ALL),
judged AS (
    SELECT *, coalesce(round(loss, 9) < min(round(loss, 9)) OVER earlier, true) AS improves
    FROM epochs
    WINDOW earlier AS (PARTITION BY trial_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stalls AS (
    SELECT *, NOT bool_or(improves) OVER (PARTITION BY trial_id ORDER BY epoch_no ROWS 9 PRECEDING) AS stalled
    FROM judged
),
walked AS (
    FROM stalls QUALIFY epoch_no <= coalesce(min(epoch_no) FILTER (stalled) OVER (PARTITION BY trial_id), epoch_no)
)
SELECT trial_id, bool_or(stalled) AS stopped, max(epoch_no) AS stop_epoch,
       max(epoch_no) FILTER (improves) AS best_epoch, arg_max(loss, epoch_no) FILTER (improves) AS best_loss
FROM walked GROUP BY ALL"""

BEST_TRIAL = f"""
WITH {_VALID_PREDICTIONS},
finals AS (
    SELECT model_name, trial_id, epoch_no, avg(loss) AS objective
    FROM kept WHERE phase = 'valid' GROUP BY model_name, trial_id, epoch_no
    QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY model_name, trial_id)
)
SELECT model_name, count(*) OVER (PARTITION BY model_name) AS n_trials, trial_id, epoch_no, objective
FROM finals QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(objective, 9), trial_id) = 1"""
