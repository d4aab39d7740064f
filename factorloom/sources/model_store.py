"""Model persistence: parameters in named Parquet tables, with settings in a JSON manifest.

Dense parameters use the tensor layout (tensor, row_no, row_name, vals), one row per matrix row.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when
from pyspark.sql.types import StructType

from factorloom.plans.batches import Arrays, matrix, to_table
from factorloom.plans.sizing import collect_bounded
from factorloom.sources.folders import (
    require_latest_version,
    list_names,
    new_version,
    read_text,
    write_text,
)
from factorloom.sources.tables import read_table

TENSOR_COLUMNS = ("tensor", "row_no", "row_name", "vals")
MAX_DENSE_ROWS = 50_000
_MANIFEST = "model.json"


class StoredModel(NamedTuple):
    """A model's storage representation: JSON-serializable settings and named tables."""

    settings: dict
    tables: Mapping[str, DataFrame]

    def along_with(self, other: StoredModel) -> StoredModel:
        """Merge two components of a model, such as its encoder and its weights."""
        return StoredModel(
            self.settings | other.settings, {**self.tables, **other.tables}
        )


def save_model(spark: SparkSession, model: StoredModel, folder: str) -> None:
    """Save a model, atomically replacing the previous one. Safe even if the model was loaded from `folder`."""
    with new_version(spark, folder) as version_dir:
        for name, table in model.tables.items():
            table.write.parquet(f"{version_dir}/{name}")
        schemas = {
            name: table.schema.jsonValue() for name, table in model.tables.items()
        }
        write_text(
            spark,
            f"{version_dir}/{_MANIFEST}",
            json.dumps({"settings": model.settings, "tables": schemas}),
        )


def load_model(spark: SparkSession, folder: str) -> StoredModel:
    """Load the latest model saved in a folder. Its tables are read lazily."""
    version_dir = require_latest_version(spark, folder)
    manifest = json.loads(read_text(spark, f"{version_dir}/{_MANIFEST}"))
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{version_dir}/{name}"
        )
        for name, schema in manifest["tables"].items()
    }
    return StoredModel(manifest["settings"], tables)


def load_published_model(
    spark: SparkSession, model_dir: str, prefix: str | tuple[str, ...] = "model"
) -> StoredModel:
    """Load a model directly from its own folder, or by name `prefix` from an earlier job's output folder."""
    version_dir = require_latest_version(spark, model_dir)
    entries = list_names(spark, version_dir)
    if _MANIFEST in entries:
        return load_model(spark, model_dir)
    for entry in entries:
        if entry.startswith(prefix):
            return load_model(spark, f"{version_dir}/{entry}")
    raise FileNotFoundError(f"{version_dir} holds no {prefix}.")


def read_saved_tensors(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    """Read one model's tensor rows from the `saved_weights` table."""
    return (
        read_table(spark, data_dir, "saved_weights")
        .filter(col("model_name") == model_name)
        .select(*TENSOR_COLUMNS)
    )


def to_feature_rows(
    tensors_df: DataFrame, tensor_names: Sequence[str], by: str
) -> DataFrame:
    """Concatenate per-feature tensors column-wise, matching rows on `by` (row_no or row_name), without collecting.

    Returns (feature_no, feature_name, vals), with feature numbers taken from the first tensor.
    """

    def get_tensor_value(name: str, column: str) -> Column:
        return F.max(when(col("tensor") == name, col(column)))

    return (
        tensors_df.filter(col("tensor").isin(*tensor_names))
        .groupBy(col(by).alias("_match"))
        .agg(
            get_tensor_value(tensor_names[0], "row_no")
            .cast("bigint")
            .alias("feature_no"),
            get_tensor_value(tensor_names[0], "row_name").alias("feature_name"),
            concat(*(get_tensor_value(name, "vals") for name in tensor_names)).alias(
                "vals"
            ),
        )
        .dropna()
        .drop("_match")
    )


def to_weights(tensors_df: DataFrame) -> Arrays:
    """Collect the tensors of a fixed architecture as matrices, keyed by name."""
    rows = collect_bounded(
        tensors_df.select("tensor", "row_no", "vals"),
        MAX_DENSE_ROWS,
        "dense tensor rows",
    )
    tensor_names = rows["tensor"].unique().to_pylist()
    return {
        name: matrix(rows.filter(pc.field("tensor") == name).sort_by("row_no"), "vals")
        for name in tensor_names
    }


def to_tensors(spark: SparkSession, weights: Arrays) -> DataFrame:
    """Convert weight matrices to a DataFrame in the tensor layout. The inverse of `to_weights`."""
    tables = [
        to_table(
            {
                "tensor": pa.repeat(name, len(values)),
                "row_no": np.arange(len(values), dtype=np.int32),
                "row_name": pa.repeat("", len(values)),
                "vals": values.astype(np.float64),
            }
        )
        for name, values in weights.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))
