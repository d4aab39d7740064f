"""Export models from the `saved_weights` table to a model store with one directory per model."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, size, transform

from factorloom.functions.arrays import array_sum
from factorloom.plans.concurrency import run_concurrently
from factorloom.plans.sizing import collect_bounded
from factorloom.sources.folders import list_names
from factorloom.sources.model_store import (
    TENSOR_COLUMNS,
    StoredModel,
    load_model,
    save_model,
)
from factorloom.sources.outputs import deliver
from factorloom.sources.tables import read_table, create_small_table

__all__ = ["model_save_load"]

MAX_TENSORS = 100_000


def save_models(weights: DataFrame, store_dir: str) -> None:
    """Save each `model_name` in `weights` to its own directory, along with its tensor shapes."""
    shapes_df = weights.groupBy("model_name", "tensor").agg(
        array(count("*"), F.max(size("vals"))).alias("shape")
    )
    shapes = defaultdict(dict)
    for row in collect_bounded(shapes_df, MAX_TENSORS, "tensors").to_pylist():
        shapes[row["model_name"]][row["tensor"]] = row["shape"]

    def save(name: str) -> None:
        tensors = weights.filter(col("model_name") == name).select(*TENSOR_COLUMNS)
        model = StoredModel(
            {"name": name, "shapes": shapes[name]}, {"tensors": tensors}
        )
        save_model(
            weights.sparkSession, model, f"{store_dir}/model-{quote(name, safe='')}"
        )

    run_concurrently(weights.sparkSession, save, shapes)


def load_models(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the tensor rows of every model in the store, tagged with `model_name`."""
    models = run_concurrently(
        spark,
        lambda name: load_model(spark, f"{store_dir}/{name}"),
        list_names(spark, store_dir),
    )
    empty_df = create_small_table(
        spark,
        [],
        "tensor string, row_no int, row_name string, vals array<double>, model_name string",
    )
    tensor_dfs = (
        model.tables["tensors"].withColumn("model_name", lit(model.settings["name"]))
        for model in models
    )
    return reduce(DataFrame.unionByName, tensor_dfs, empty_df)


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip every saved model through the model store and return each reloaded tensor's shape and checksums."""
    with deliver(spark, "model_save_load", output_dir) as writer:
        save_models(read_table(spark, data_dir, "saved_weights"), writer.path("models"))
    row_checksum = array_sum(
        transform("vals", lambda value, position: F.abs(value) * (position + 1))
    )
    return (
        load_models(spark, writer.path("models"))
        .groupBy("model_name", "tensor")
        .agg(
            count("*").alias("n_rows"),
            F.max(size("vals")).alias("width"),
            count_if(col("row_name") != "").alias("named_rows"),
            F.sum(array_sum(transform("vals", lambda value: F.abs(value)))).alias(
                "abs_sum"
            ),
            F.sum(row_checksum * (col("row_no") + 1)).alias("checksum"),
        )
    )
