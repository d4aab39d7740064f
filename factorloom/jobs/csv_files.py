"""Ingestion of standard quoted CSV files with schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from factorloom.functions.numeric import finite_or_null
from factorloom.sources.delimited import read_plain_csv
from factorloom.sources.outputs import deliver
from factorloom.sources.tables import create_small_table

__all__ = ["csv_ingest"]

_TYPE_NAMES = {"bigint": "integer", "double": "number", "string": "text"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, and total string length or sum of absolute values."""
    columns = [
        (name, position, _TYPE_NAMES[dtype])
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    amount_exprs = (
        f"double(length(c{i}))" if dtype == "text" else f"abs(double(c{i}))"
        for _, i, dtype in columns
    )
    renamed_df = df.toDF(*(f"c{position}" for _, position, _ in columns))
    unpivoted_df = renamed_df.selectExpr(
        f"posexplode(array({', '.join(amount_exprs)})) AS (position, amount)"
    )
    stats_df = unpivoted_df.groupBy("position").agg(
        count("*").alias("n_rows"),
        count("amount").alias("filled"),
        F.sum(finite_or_null(col("amount"))).alias("sum"),
    )
    schema_df = create_small_table(
        df.sparkSession, columns, "column_name string, position int, kind string"
    )
    return (
        schema_df.join(stats_df, "position", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "position",
            "if(filled > 0, kind, NULL) AS inferred_type",
            "n_rows",
            "n_rows - filled AS n_missing",
            "if(filled > 0 AND kind = 'text', bigint(sum), NULL) AS n_chars",
            "if(filled > 0 AND kind != 'text', sum, NULL) AS abs_sum",
        )
    )


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "table",
) -> DataFrame:
    """Load the CSV file or directory `data_dir` with an inferred schema, write it to `name`.parquet and profile it."""
    with deliver(spark, "csv_ingest", output_dir) as writer:
        return profile_columns(
            writer.stored_table(f"{name}.parquet", read_plain_csv(spark, data_dir))
        )
