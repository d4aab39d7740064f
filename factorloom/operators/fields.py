"""Field-aware encoding of numeric and categorical columns as indexed sparse features.

A numeric field maps to one min-max scaled feature named after its column. A categorical field maps to one
indicator per distinct value, named `column-value`. The dense one-hot matrix is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    octet_length,
    posexplode,
    substr,
    when,
)

from factorloom.functions.arrays import constant, lookup
from factorloom.functions.numeric import clip, finite_or_null
from factorloom.operators.scaling import MinMaxScaler
from factorloom.plans.joins import join_lookup, join_lookups
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import number_rows
from factorloom.sources.model_store import StoredModel

_MAX_INLINE_VALUES = 128
_MAX_INLINE_BYTES = 2**17


@dataclass(frozen=True)
class FieldSpec:
    """The declared feature columns in encoding order, and which of them are numeric."""

    names: Sequence[str]
    numeric: Sequence[str]

    def numeric_first(self) -> FieldSpec:
        return replace(
            self, names=sorted(self.names, key=lambda name: name not in self.numeric)
        )

    def check(self, df: DataFrame, others: Sequence[str]) -> None:
        """Raise ValueError unless the columns of `df`, excluding `others`, match the declared fields."""
        undeclared = [
            name for name in df.columns if name not in self.names and name not in others
        ]
        missing = [name for name in self.names if name not in df.columns]
        if undeclared or missing:
            raise ValueError(
                f"Columns do not match the declared fields: undeclared {undeclared}, missing {missing}."
            )


def equal_width_bin(
    value: Column, low: float | None, high: float | None, bins: int
) -> Column:
    """Return the zero-based index among equal-width, right-closed bins. A constant column maps to the middle bin."""
    if low is None or low == high:
        return when(value.isNotNull(), (bins - 1) // 2)
    # Multiply before dividing to avoid rounding errors for integers that fall exactly on a bin edge.
    position = bins * (value.cast("double") - low) / (high - low)
    return when(value.isNotNull(), ceil(clip(position, 1, bins)) - 1)


def _with_field_tokens(
    df: DataFrame,
    keep_cols: Sequence[str],
    fields: FieldSpec,
    scaler: MinMaxScaler,
    bins: int | None,
) -> DataFrame:
    """Select `_token<i>` and `_value<i>` per field. The token is empty for scaled numbers and null for null fields."""

    def tokenize(name: str) -> tuple[Column, Column]:
        if name not in fields.numeric:
            return F.expr(f"string(`{name}`)"), lit(1.0)
        value = finite_or_null(col(name))
        if bins:
            return equal_width_bin(value, *scaler.ranges[name], bins).cast(
                "string"
            ), lit(1.0)
        return when(value.isNotNull(), ""), scaler.scaled(name)

    aliases = [
        f"_{prefix}{i}"
        for i in range(len(fields.names))
        for prefix in ("token", "value")
    ]
    return df.select(
        *keep_cols, *(expr for name in fields.names for expr in tokenize(name))
    ).toDF(*keep_cols, *aliases)


def _unpivot_fields(
    tokens_df: DataFrame, keep_cols: Sequence[str], field_nos: Sequence[int]
) -> DataFrame:
    stack_args = ", ".join(f"{i}, _token{i}, _value{i}" for i in field_nos)
    long_df = tokens_df.selectExpr(
        *keep_cols, f"stack({len(field_nos)}, {stack_args}) AS (field_no, token, value)"
    )
    return long_df.dropna(subset="token")


@dataclass(frozen=True)
class FieldEncoder:
    """A fitted encoder. `features` maps (field_no, field, token) to (feature_no, feature_name)."""

    fields: FieldSpec
    scaler: MinMaxScaler
    features: DataFrame
    n_features: int
    bins: int | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        fields: FieldSpec,
        others: Sequence[str] = (),
        bins: int | None = None,
    ) -> FieldEncoder:
        """Assign zero-based feature indices, ordered by field and then by code point.

        If `bins` is set, numeric fields are one-hot encoded over their non-empty equal-width bins. Raises
        ValueError for columns that are neither declared fields nor listed in `others`.
        """
        fields.check(df, others)
        scaler = MinMaxScaler.fit(df, fields.numeric)
        numeric_nos = [
            field_no
            for field_no, name in enumerate(fields.names)
            if name in fields.numeric
        ]
        is_numeric = col("field_no").isin(numeric_nos)
        # A scaled field always maps to one feature, so only the remaining fields are scanned for tokens.
        scaled_nos = [] if bins else numeric_nos
        scaled_field_no = explode(constant(scaled_nos, "array<int>")).alias("field_no")
        tokens_df = df.sparkSession.range(0, 1, 1, 1).select(
            scaled_field_no, lit("").alias("token")
        )
        if one_hot_nos := [
            field_no
            for field_no in range(len(fields.names))
            if field_no not in scaled_nos
        ]:
            tokens_df = tokens_df.union(
                _unpivot_fields(
                    _with_field_tokens(df, [], fields, scaler, bins), [], one_hot_nos
                ).drop("value")
            )
        order_by = ["field_no", when(is_numeric, col("token").try_cast("int")), "token"]
        indexed_df, n_features = number_rows(
            tokens_df.distinct(), order_by, "feature_no"
        )
        field = constant(list(fields.names), "array<string>")[col("field_no")]
        name = when(is_numeric & lit(not bins), field).otherwise(
            concat_ws("-", field, "token")
        )
        return cls(
            fields,
            scaler,
            indexed_df.withColumns({"field": field, "feature_name": name}),
            n_features,
            bins,
        )

    @classmethod
    def from_names(
        cls, names_df: DataFrame, fields: FieldSpec, scaler: MinMaxScaler
    ) -> FieldEncoder:
        """Rebuild an existing model's encoder from its (feature_no, feature_name) rows."""
        name = col("feature_name")
        field = col("field")
        exploded_fields = posexplode(
            constant(list(fields.names), "array<string>")
        ).alias("field_no", "field")
        prefix = concat(field, lit("-"))
        matches_field = when(field.isin(*fields.numeric), name == field).otherwise(
            name.startswith(prefix)
        )
        token = substr(name, length(prefix) + 1)
        features_df = pin(
            names_df.select("*", exploded_fields)
            .filter(matches_field)
            .withColumn("token", token)
        )
        return cls(fields, scaler, features_df, features_df.count())

    def to_long(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return (field_no, feature_no, feature_name, value) for each input row and field with a known feature."""
        tokens_df = _with_field_tokens(
            df, keep_cols, self.fields, self.scaler, self.bins
        )
        long_df = _unpivot_fields(tokens_df, keep_cols, range(len(self.fields.names)))
        encoded_df = join_lookup(
            long_df, self.features.drop("field"), ["field_no", "token"], "inner"
        )
        return encoded_df.select(
            *keep_cols, "field_no", "feature_no", "feature_name", "value"
        )

    def _with_feature_nos(self, tokens_df: DataFrame) -> DataFrame:
        """Map each field's `_token<i>` column to its feature index, `_feature<i>`.

        Small vocabularies are inlined in the query plan and the rest are joined, so only a vocabulary
        too large to broadcast causes a shuffle.
        """
        can_inline = (count("*") <= _MAX_INLINE_VALUES) & (
            F.sum(octet_length("token")) <= _MAX_INLINE_BYTES
        )
        join_field_nos = [
            i
            for i, inline in self.features.groupBy("field_no").agg(can_inline).collect()
            if not inline
        ]
        vocab_df = self.features.select("field_no", "token", "feature_no")
        vocabularies = {
            i: {} for i in range(len(self.fields.names)) if i not in join_field_nos
        }
        for field_no, token, feature_no in vocab_df.filter(
            ~col("field_no").isin(join_field_nos)
        ).collect():
            vocabularies[field_no][token] = feature_no
        inlined = {
            f"_feature{i}": lookup(col(f"_token{i}"), vocab, "bigint")
            for i, vocab in vocabularies.items()
        }
        lookup_tables = [
            (
                vocab_df.filter(f"field_no = {i}")
                .drop("field_no")
                .toDF(f"_token{i}", f"_feature{i}"),
                [f"_token{i}"],
            )
            for i in join_field_nos
        ]
        return join_lookups(tokens_df.withColumns(inlined), lookup_tables)

    def to_rows(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode each row as `feature_nos` and `feature_values` arrays in field order, plus `n_unseen`.

        Null fields and unseen values get feature index -1 and value 0. `n_unseen` counts only unseen values.
        """
        tokens_df = _with_field_tokens(
            df, keep_cols, self.fields, self.scaler, self.bins
        )

        def format_per_field(template: str, separator: str = ", ") -> str:
            return separator.join(
                template.format(i=i) for i in range(len(self.fields.names))
            )

        return self._with_feature_nos(tokens_df).selectExpr(
            *keep_cols,
            f"array({format_per_field('coalesce(_feature{i}, -1)')}) AS feature_nos",
            f"array({format_per_field('nvl2(_feature{i}, _value{i}, 0D)')}) AS feature_values",
            f"{format_per_field('int(_token{i} IS NOT NULL AND _feature{i} IS NULL)', ' + ')} AS n_unseen",
        )

    def stored(self) -> StoredModel:
        settings = {
            "fields": asdict(self.fields),
            "n_features": self.n_features,
            "bins": self.bins,
        }
        return StoredModel(
            {"encoder": settings | asdict(self.scaler)}, {"features": self.features}
        )

    @classmethod
    def from_stored(cls, model: StoredModel) -> FieldEncoder:
        settings = model.settings["encoder"]
        fields = FieldSpec(**settings["fields"])
        scaler = MinMaxScaler(settings["ranges"])
        return cls(
            fields,
            scaler,
            model.tables["features"],
            settings["n_features"],
            settings["bins"],
        )
