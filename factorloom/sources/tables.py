"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SATISFACTION_FEATURES = tuple(f"var{number}" for number in range(1, 370))
_INTEGER_FEATURES = 200

SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, book_id bigint, rating int, rated_at timestamp_ntz",
    "books": "entry_id bigint, book_id bigint, authors string, average_rating double, original_title string",
    "saved_factors": (
        "factor_id bigint, user_id bigint, book_id bigint, authors string, average_rating double, "
        "bias double, factors array<double>"
    ),
    "census": (
        "person_id bigint, age int, workclass string, fnlwgt int, education string, education_num int, "
        "marital_status string, occupation string, relationship string, race string, sex string, "
        "capital_gain int, capital_loss int, hours_per_week int, country string, income string"
    ),
    "loans": (
        "loan_id bigint, delivery_no int, education string, applicant_income double, credit_history double, "
        "employer string, loan_status string"
    ),
    "satisfaction": ", ".join(
        [
            "id bigint",
            *(f"{name} int" for name in SATISFACTION_FEATURES[:_INTEGER_FEATURES]),
            *(f"{name} double" for name in SATISFACTION_FEATURES[_INTEGER_FEATURES:]),
            "target_class int",
        ]
    ),
    "digits": "image_id bigint, is_test boolean, pixels array<smallint>, digit int",
    "agent_steps": (
        "step_id bigint, run_id bigint, game string, episode_no int, step_no int, obs array<float>, state_no int, "
        "action_no int, reward double, next_obs array<float>, next_state_no int, done boolean, logged_at timestamp_ntz"
    ),
    "prediction_log": (
        "prediction_id bigint, trial_id bigint, model_name string, phase string, epoch_no int, batch_no int, "
        "y_true int, y_pred double, logged_at timestamp_ntz"
    ),
    "file_lines": "line_id bigint, file_kind string, file_name string, line_text string",
    "saved_weights": (
        "weight_id bigint, model_name string, tensor string, row_no int, row_name string, vals array<double>"
    ),
    "saved_trees": (
        "node_id bigint, tree_no int, node_no int, feature_no int, threshold double, missing_left boolean, "
        "left_no int, right_no int, leaf_value double, cover bigint, gain double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or with its stored Parquet schema if `declared` is False."""
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    return reader.parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
