"""Helpers for passing input columns through an operator and identifying texts by content hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, md5, unhex


class AliasedFrame:
    """Aliases a DataFrame's columns by position to avoid name collisions with an operator's intermediate columns."""

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.aliases = [f"_carried_{i}" for i in range(len(self.names))]
        self.rows = df.toDF(*self.aliases)

    def alias(self, name: str) -> str:
        if name not in self.names:
            raise ValueError(f"There is no column {name!r} among {self.names}.")
        return self.aliases[self.names.index(name)]

    def __getitem__(self, name: str) -> Column:
        return col(self.alias(name))

    def select(self, **column_mapping: str) -> DataFrame:
        """Select and rename columns, given as `new_name="original_name"`."""
        return self.rows.select(
            *(self[name].alias(new_name) for new_name, name in column_mapping.items())
        )

    def release(self, df: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
        """Restore the original column names and append the result columns, replacing any with the same name."""
        results = {name: col(name) for name in kept} | computed
        remaining = {name.lower(): (name, value) for name, value in results.items()}
        restored = [
            (
                remaining.pop(name.lower(), None)
                if name.lower() in map(str.lower, results)
                else (name, col(alias))
            )
            for name, alias in zip(self.names, self.aliases)
        ]
        names, values = zip(*filter(None, restored), *remaining.values())
        return df.select(
            *(value.alias(f"_released_{i}") for i, value in enumerate(values))
        ).toDF(*names)


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def text_id(text: Column) -> Column:
    """Return a 128-bit content hash of the text, treating null as empty.

    This is the key for joining results back to documents, so null or duplicate document ids cannot cause mismatches.
    """
    return unhex(md5(null_to_empty(text)))
