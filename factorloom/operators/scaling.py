"""Feature scalers fitted in a single aggregation and applied as column expressions. Serialize them with `asdict`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev

from factorloom.functions.numeric import finite_or_null, min_max_scale


@dataclass(frozen=True)
class MinMaxScaler:
    """Scale to (value - min) / (max - min) without clipping, fitted on finite values. Constant columns map to 0."""

    ranges: dict[str, Sequence[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        values = [finite_or_null(col(name)) for name in columns]
        ranges = (
            df.agg(*(array(F.min(value), F.max(value)) for value in values)).first()
            if columns
            else []
        )
        return cls(dict(zip(columns, ranges)))

    def scaled(self, name: str) -> Column:
        """Return the scaled column, with null for null or non-finite values."""
        return min_max_scale(finite_or_null(col(name)), *self.ranges[name])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.ranges})


@dataclass(frozen=True)
class Standardizer:
    """Scale to (value - mean) / sample standard deviation, or to 0 if the standard deviation is 0 or undefined."""

    moments: dict[str, Sequence[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        values = [finite_or_null(col(name)) for name in columns]
        return cls(
            dict(
                zip(
                    columns,
                    df.agg(
                        *(array(avg(value), stddev(value)) for value in values)
                    ).first(),
                )
            )
        )

    def scaled(self, name: str) -> Column:
        mean, std = self.moments[name]
        return (col(name) - mean) / std if std else lit(0.0)

    def vector(self, names: Sequence[str]) -> Column:
        return array(*(self.scaled(name) for name in names))
