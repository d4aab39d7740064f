"""Field-aware text format: one example per line, as `label field:feature:value ...`.

In a DataFrame the tokens are an array of (field_no, feature_no, value) structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from factorloom.functions.text import INTEGER, LABEL, NUMBER, matches, words
from factorloom.operators.cleaning import ValidationResult, validate_rows


def token(
    field_no: Column | int, feature_no: Column | int, value: Column | float
) -> Column:
    return struct(
        lit(field_no).try_cast("int").alias("field_no"),
        lit(feature_no).try_cast("bigint").alias("feature_no"),
        lit(value).try_cast("double").alias("value"),
    )


def parse_field_aware(lines_df: DataFrame) -> ValidationResult:
    """Replace `line_text` with the parsed `label` and `tokens`. A line with any malformed token is rejected."""
    line = col("line_text")
    valid_df, rejected_df = validate_rows(
        lines_df,
        {
            "bad label": line.rlike(rf"\A *+{LABEL}(?: |\z)"),
            "bad or missing token": matches(
                line, f" *+{LABEL}(?: ++{INTEGER}:{INTEGER}:{NUMBER})++ *+"
            ),
        },
    )
    token_parts = transform(
        F.slice("words", 2, size("words")), lambda raw_token: split(raw_token, ":")
    )
    examples_df = valid_df.withColumn("words", words(line)).withColumns(
        {
            "label": get("words", 0).try_cast("int"),
            "tokens": transform(
                token_parts, lambda parts: token(*(get(parts, i) for i in range(3)))
            ),
        }
    )
    return ValidationResult(examples_df.drop("line_text", "words"), rejected_df)


def format_field_aware(
    label: Column, tokens: Column, num_numeric_fields: int
) -> Column:
    """Format an example as a line of text. Numeric values round-trip exactly; categorical features have value 1."""

    def format_token(entry: Column) -> Column:
        value = when(
            entry["field_no"] < num_numeric_fields, entry["value"].cast("string")
        ).otherwise("1")
        return concat_ws(":", entry["field_no"], entry["feature_no"], value)

    return concat_ws(" ", label.cast("string"), transform(tokens, format_token))
