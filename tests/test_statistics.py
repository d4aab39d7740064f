import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from factorloom.functions.draws import normal
from factorloom.jobs import fuel
from factorloom.jobs.fuel_sql import FUEL_TEXT_INGEST
from factorloom.jobs.linear_fits import fit_gradient_descent
from factorloom.models.linear import LinearModel
from factorloom.operators import metrics
from factorloom.operators.history import apply_early_stopping
from factorloom.operators.statistics import approximate_quartiles, describe, histogram
from factorloom.sources.tables import create_small_table
from tests.compare import JobOutput, close, connect, pairwise_auc


def test_exact_auc_counts_ties_as_half_across_score_ranges(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=600)
    scores = (rng.integers(40, size=600) + 9 * labels) / 50
    df = create_small_table(
        spark, zip(labels.tolist(), scores.tolist()), "label int, score double"
    )
    assert close(
        metrics.exact_auc(df, "label", "score").first().auc,
        pairwise_auc(labels, scores),
    )


def test_roc_bucket_uses_strict_threshold_comparison(spark):
    thresholds = np.arange(200) / 199
    scores = np.clip(
        np.concatenate(
            [thresholds, np.nextafter(thresholds, 2), np.nextafter(thresholds, -1)]
        ),
        0,
        1,
    )
    df = create_small_table(spark, zip(scores.tolist()), "p double")
    for score, bucket in df.select("p", metrics.roc_bucket(col("p"))).collect():
        assert bucket == (thresholds[1:-1] < score).sum()


def test_early_stopping_ignores_improvement_after_stop_epoch(spark):
    history_df = create_small_table(
        spark, enumerate([5.0, 3.0, 4.0, 3.0, 1.0]), "epoch int, loss double"
    )
    epochs = sorted(
        apply_early_stopping(history_df, [], "epoch", col("loss"), patience=2).collect()
    )
    assert [row.is_best for row in epochs] == [False, True, False, False]
    assert [row.is_stop for row in epochs] == [False, False, False, True]


def test_describe_returns_profile_for_empty_table(spark):
    [row] = describe(create_small_table(spark, [], "x double"), ["x"]).collect()
    assert tuple(row) == ("x", 0, 0, *[None] * 7)


def test_histogram_widens_range_for_constant_column(spark):
    bins = sorted(
        map(tuple, histogram(spark.range(4).selectExpr("2D AS x"), "x", 2).collect())
    )
    assert bins == [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 4)]


def test_approximate_quartiles_stay_within_rank_error_with_many_zeros(spark):
    value_expr = (
        "CASE WHEN id < 25001 THEN id - 30000 WHEN id < 74999 THEN 0 ELSE id END AS x"
    )
    row = approximate_quartiles(
        spark.range(100_000).selectExpr(value_expr), ["x"], rank_error=0.02
    ).first()
    assert -7000 <= row.q1 <= 0 and row.median == 0 and 0 <= row.q3 <= 77_000


@pytest.mark.parametrize("tables", ["odd_dir", "tiny_dir"])
def test_least_squares_with_constant_and_collinear_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cars = (
        connect(data_dir)
        .sql(f"FROM ({FUEL_TEXT_INGEST}) WHERE complete ORDER BY line_id")
        .df()
    )
    origin_indicators = (cars.origin == code for code in (1, 2, 3))
    design_matrix = np.column_stack(
        [np.ones(len(cars)), cars[list(fuel.NUMERIC_FEATURES)], *origin_indicators]
    )
    errors = design_matrix @ np.linalg.lstsq(design_matrix, cars.mpg)[0] - cars.mpg

    fitted = fuel.fuel_least_squares(spark, data_dir).orderBy("line_id").toPandas()
    assert close(fitted.prediction - fitted.mpg, errors)
    assert close(fitted.mse[0], (errors**2).mean()) and close(
        fitted.mae[0], errors.abs().mean()
    )
    counts, edges = np.histogram(errors, 25)
    expected = np.column_stack([range(25), edges[:-1], edges[1:], counts])
    assert close(
        sorted(fuel.fuel_residual_histogram(spark, data_dir).collect()), expected
    )


def test_gradient_descent_from_moments_matches_full_batch_reference(spark, tmp_path):
    points_df = (
        spark.range(500)
        .withColumn("x", 1 + normal("x", "id"))
        .withColumn("y", 3 * col("x") + normal("y", "id"))
    )
    model, loss = fit_gradient_descent(
        points_df, "y", LinearModel({"x": 5.0}, 10.0), 0.01, 40, 20, str(tmp_path)
    )
    (_, x, y), slope, intercept = np.array(points_df.collect()).T, 5.0, 10.0
    for _ in range(40):
        error = slope * x + intercept - y
        slope = slope - 0.02 * (error * x).mean()
        intercept = intercept - 0.02 * error.mean()
    assert close([model.coefficients["x"], model.intercept], [slope, intercept])
    assert math.isclose(loss, ((slope * x + intercept - y) ** 2).mean())
    assert [
        entry["step"] for entry in JobOutput(spark, tmp_path).report("training")
    ] == [0, 20, 40]
