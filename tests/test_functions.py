import math

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from factorloom.functions import arrays, draws, numeric, text
from factorloom.operators.columns import (
    assemble_features,
    bucketize,
    embed,
    hash_bucket,
)
from factorloom.operators.fields import equal_width_bin
from tests.compare import close


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(values, data_type, expr_fn):
        df = spark.range(1).select(
            explode(arrays.constant(values, f"array<{data_type}>")).alias("x")
        )
        return [row[0] for row in df.select(expr_fn(col("x"))).collect()]

    return evaluate_expression


def test_activations_are_numerically_stable(evaluate):
    values = [-1000.0, 0.0, 1000.0]
    assert evaluate(values, "double", numeric.sigmoid) == [0, 0.5, 1]
    assert evaluate(values, "double", numeric.relu) == [0, 0, 1000]
    assert close(evaluate(values, "double", numeric.softplus), [0, math.log(2), 1000])
    assert close(
        evaluate([[1000.0, 1000.0, -1000.0]], "array<double>", arrays.softmax),
        [[0.5, 0.5, 0]],
    )
    assert close(
        evaluate([[1000.0, 1000.0]], "array<double>", arrays.log_sum_exp),
        [1000 + math.log(2)],
    )


def test_finiteness_checks_never_return_null(evaluate):
    assert evaluate([None, math.nan, -math.inf, 0.0], "double", numeric.is_finite) == [
        False,
        False,
        False,
        True,
    ]
    vectors = [
        [1.0, 2.0],
        None,
        [1.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, None],
    ]
    assert (
        evaluate(vectors, "array<float>", lambda x: arrays.is_valid_vector(x, 2))
        == [True] + [False] * 6
    )


def test_log_loss_is_clipped(evaluate):
    losses = evaluate([0.0, 0.5], "double", lambda p: numeric.log_loss(lit(1), p))
    assert close(losses, [-math.log(1e-7), math.log(2)])


def test_vector_reductions(evaluate):
    vectors = [[3.0, 4.0], [0.0, 0.0]]
    assert evaluate(vectors, "array<double>", arrays.norm) == [5, 0]
    assert evaluate(vectors, "array<double>", arrays.unit_length) == [
        [0.6, 0.8],
        [0, 0],
    ]
    assert evaluate(vectors, "array<double>", arrays.argmax) == [1, 0]
    assert evaluate(vectors, "array<double>", lambda x: arrays.dot(x, x, 2)) == [25, 0]


def test_reshape(evaluate):
    assert evaluate(
        [[1, 2, 3, 4, 5, 6]], "array<int>", lambda x: arrays.reshape(x, 2, 3)
    ) == [[[1, 2, 3], [4, 5, 6]]]


def test_number_pattern_requires_full_match(evaluate):
    valid = ["2950.", "-1.5E-3", "+7"]
    invalid = [".5", "1e100", "NaN", "\u0663", "1\n", "", "1d"]
    assert (
        evaluate(valid + invalid, "string", lambda x: text.matches(x, text.NUMBER))
        == [True] * 3 + [False] * 7
    )


def test_buckets_are_left_closed_and_bins_are_right_closed(evaluate):
    assert evaluate(
        [17, 18, 57, 65, None], "int", lambda x: bucketize(x, [18, 55, 65])
    ) == [0, 1, 2, 3, None]
    assert evaluate(
        [0, 10, 25, 50, 100], "int", lambda x: equal_width_bin(x, 0, 100, 10)
    ) == [0, 0, 2, 4, 9]
    assert evaluate([3, None], "int", lambda x: equal_width_bin(x, 3, 3, 10)) == [
        4,
        None,
    ]


def test_feature_cross_hash_respects_value_boundaries(evaluate):
    pairs = [["ab", "c"], ["a", "bc"], ["c", "ab"], ["a", ""], [None, "a"]]
    buckets = evaluate(pairs, "array<string>", lambda x: hash_bucket(10**9, x[0], x[1]))
    assert len(set(buckets[:3])) == 3 and buckets[3:] == [None, None]


def test_features_are_assembled_in_name_order(evaluate):
    def build_features(x):
        return assemble_features(
            {"z": lit(9), "a": lit(1)}, {"m": embed(x, {"known": [2.0, 3.0]}, 2)}
        )

    assert evaluate(["known", "other", None], "string", build_features) == [
        [1, 2, 3, 9],
        [1, 0, 0, 9],
        [1, 0, 0, 9],
    ]


def test_random_samples_match_distribution_and_are_independent_of_partitioning(spark):
    mean = [0.0, 3.0]
    covariance = [[1.0, 0.5], [0.5, 2.0]]
    columns = [
        *draws.correlated_normals(mean, covariance, "test", "id"),
        draws.uniform("other", "id"),
    ]
    samples, repartitioned = (
        np.array(spark.range(0, 20_000, 1, n).select(*columns).collect())
        for n in (1, 7)
    )
    assert np.array_equal(samples, repartitioned)
    assert np.allclose(samples.mean(axis=0), [*mean, 0.5], atol=0.04)
    assert np.allclose(
        np.cov(samples.T), [[1, 0.5, 0], [0.5, 2, 0], [0, 0, 1 / 12]], atol=0.06
    )
