"""Census income classification with standard (FM), deep (DeepMachine) and attentional (AFM) factorization machines."""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    mean,
    nullifzero,
    posexplode,
)

from factorloom.functions.arrays import constant
from factorloom.jobs.census import (
    INCOME_LABELS,
    NON_FEATURE_COLUMNS,
    NUMERIC_FIRST_FIELDS,
    label_and_split,
    read_census,
    read_census_csv,
)
from factorloom.models.descent import Schedule
from factorloom.models.embeddings import ComputeFn, TableLearner, TableModel
from factorloom.models.exchange import fit_on_shards, fit_embeddings
from factorloom.models.field_machines import AttentionMachine, DeepMachine, PlainMachine
from factorloom.operators.cleaning import map_labels, with_label
from factorloom.operators.fields import FieldEncoder
from factorloom.operators.metrics import exact_auc, split_report
from factorloom.operators.ranking import explode_ranked
from factorloom.operators.scaling import MinMaxScaler
from factorloom.operators.splits import TEST, TRAIN, filter_splits
from factorloom.plans.concurrency import run_concurrently
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin
from factorloom.plans.shards import Shards, sharded
from factorloom.plans.sizing import spread
from factorloom.sources.model_store import (
    StoredModel,
    load_published_model,
    read_saved_tensors,
    to_feature_rows,
    to_weights,
)
from factorloom.sources.outputs import Delivery, deliver, get_output_folder
from factorloom.sources.tables import read_table, create_small_table

__all__ = [
    "afm_attention",
    "afm_field_vectors",
    "afm_score",
    "afm_strongest_pairs",
    "census_afm_train",
    "census_deepfm_train",
    "census_model_comparison",
    "census_score_new_people",
    "census_train_models",
    "census_train_then_score",
    "deepfm_score",
    "deepfm_score_new_rows",
    "deepfm_terms",
]

N_FIELDS = len(NUMERIC_FIRST_FIELDS.names)
EPOCHS = {"fm": 20, "deepfm": 100, "afm": 50}
TOLERANCE = 0.03
BATCH_SIZE = 64
LEARNING_RATES = {"fm": 0.08, "deepfm": 0.012, "afm": 0.05}
MODEL_FACTORIES = {
    "fm": PlainMachine,
    "deepfm": partial(DeepMachine, fields=N_FIELDS),
    "afm": AttentionMachine,
}
# Each model's tensor in `saved_weights` that has one row per feature, in addition to the linear weights.
_PER_FEATURE_TENSORS = {"deepfm": "l1", "afm": "v"}
_PASSTHROUGH_COLUMNS = ("person_id", "label", "split")


class _Machine(NamedTuple):
    """A fitted model with its learner and feature encoder."""

    learner: TableLearner
    model: TableModel
    encoder: FieldEncoder

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, kind: str, model_dir: str | None
    ) -> _Machine:
        """Load a model of type `kind` from `model_dir` if set, otherwise from the `saved_weights` table.

        With `saved_weights`, rows are keyed by feature name and numeric inputs are min-max scaled on the census table.
        """
        if model_dir:
            stored_model = load_published_model(spark, model_dir, (kind, "weights"))
            if stored_model.settings.get("kind") != kind:
                raise ValueError(f"{model_dir} holds no model of kind {kind}.")
            learner = MODEL_FACTORIES[kind](**stored_model.settings["options"])
            return cls(
                learner,
                TableModel.from_stored(stored_model),
                FieldEncoder.from_stored(stored_model),
            )
        learner = MODEL_FACTORIES[kind]()
        tensors_df = read_saved_tensors(spark, data_dir, kind)
        feature_tensor_names = ["w", _PER_FEATURE_TENSORS[kind]]
        embeddings_df = pin(
            to_feature_rows(tensors_df, feature_tensor_names, by="row_name")
        )
        scaler = MinMaxScaler.fit(
            read_table(spark, data_dir, "census"), NUMERIC_FIRST_FIELDS.numeric
        )
        # Dense tensors with one row per field are keyed by column name; reindex them to match the encoder's field order.
        field_no = (
            nullifzero(
                array_position(
                    constant(NUMERIC_FIRST_FIELDS.names, "array<string>"),
                    col("row_name"),
                )
            )
            - 1
        )
        dense_df = tensors_df.filter(
            ~col("tensor").isin(feature_tensor_names)
        ).withColumn("row_no", coalesce(field_no, "row_no"))
        model = TableModel(
            embeddings_df.drop("feature_name"), learner.width, to_weights(dense_df)
        )
        return cls(
            learner,
            model,
            FieldEncoder.from_names(
                embeddings_df.drop("vals"), NUMERIC_FIRST_FIELDS, scaler
            ),
        )

    def stored(self, kind: str, schedule: Schedule, **options: object) -> StoredModel:
        stored_model = self.model.stored(
            kind=kind, options=options, schedule=schedule._asdict()
        )
        return stored_model.along_with(self.encoder.stored())

    def apply(
        self,
        df: DataFrame,
        compute_fn: ComputeFn,
        output_schema: str,
        key_col: str = "person_id",
    ) -> DataFrame:
        return self.model.apply(
            self.encoder.to_rows(spread(df), [key_col]).drop("n_unseen"),
            compute_fn,
            [key_col],
            output_schema,
        )


def _build_schedule(kind: str, epochs: int, tolerance: float) -> Schedule:
    return Schedule(
        epochs or EPOCHS[kind], BATCH_SIZE, LEARNING_RATES[kind], tolerance=tolerance
    )


def _prepare_examples(
    census: DataFrame, out: Delivery
) -> tuple[DataFrame, FieldEncoder]:
    """Label, split and encode the census records, fitting the encoder on the training split only."""
    labelled_df = out.quarantine(label_and_split(census))
    encoder = FieldEncoder.fit(
        filter_splits(labelled_df, TRAIN), NUMERIC_FIRST_FIELDS, NON_FEATURE_COLUMNS
    )
    out.report("encoding", {"features": encoder.n_features, "fields": N_FIELDS})
    return (
        pin(
            encoder.to_rows(spread(labelled_df), _PASSTHROUGH_COLUMNS).drop("n_unseen")
        ),
        encoder,
    )


def _score_examples(
    examples_df: DataFrame, learner: TableLearner, model: TableModel
) -> DataFrame:
    return pin(
        model.apply(
            examples_df,
            learner.probabilities,
            _PASSTHROUGH_COLUMNS,
            "probability double",
        )
    )


def _train(
    census: DataFrame, out: Delivery, kind: str, schedule: Schedule, **options: object
) -> DataFrame:
    """Train a model of type `kind` and save it with its encoder under a name built from its hyperparameters."""
    examples_df, encoder = _prepare_examples(census, out)
    learner = MODEL_FACTORIES[kind](**options)
    model = fit_embeddings(
        filter_splits(examples_df, TRAIN).drop("split"),
        ["person_id"],
        learner,
        schedule,
    )
    hyperparams = {"epochs": schedule.epochs, "batch": schedule.batch_size}
    hyperparams |= {
        param: options[param] for param in ("factors", "units") if param in options
    }
    model_name = "-".join(
        ["weights", *(f"{param}_{value}" for param, value in hyperparams.items())]
    )
    out.model(
        model_name, _Machine(learner, model, encoder).stored(kind, schedule, **options)
    )
    out.report("training", model.history)
    scored_df = _score_examples(examples_df, learner, model)
    out.report("evaluation", split_report(scored_df))
    return scored_df


def census_deepfm_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS["deepfm"],
    batch_size: int = BATCH_SIZE,
    rate: float = LEARNING_RATES["deepfm"],
    tolerance: float = TOLERANCE,
    factors: int = 15,
    pooled: bool = True,
    by_feature: bool = False,
    dropout: float = 0.0,
) -> DataFrame:
    """Train, evaluate and save a DeepMachine model, returning the predicted probability for each labelled record."""
    options = {
        "fields": N_FIELDS,
        "factors": factors,
        "pooled": pooled,
        "by_feature": by_feature,
        "dropout": dropout,
    }
    schedule = Schedule(epochs, batch_size, rate, tolerance=tolerance)
    with deliver(spark, "census_deepfm_train", output_dir) as out:
        return _train(read_census(spark, data_dir), out, "deepfm", schedule, **options)


def census_afm_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS["afm"],
    batch_size: int = BATCH_SIZE,
    rate: float = LEARNING_RATES["afm"],
    tolerance: float = TOLERANCE,
    factors: int = 10,
    attention_units: int = 64,
    attend: bool = True,
) -> DataFrame:
    """Train, evaluate and save an AFM model, returning the predicted probability for each labelled record."""
    options = {"factors": factors, "units": attention_units, "attend": attend}
    schedule = Schedule(epochs, batch_size, rate, tolerance=tolerance)
    with deliver(spark, "census_afm_train", output_dir) as out:
        return _train(read_census(spark, data_dir), out, "afm", schedule, **options)


def census_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Train FM, DeepMachine and AFM on the same encoding and split, returning each model's scores and test ROC AUC.

    If `epochs` is 0, each model uses its default epoch limit.
    """
    learners = {kind: factory() for kind, factory in MODEL_FACTORIES.items()}
    with deliver(spark, "census_model_comparison", output_dir) as out:
        examples_df, _ = _prepare_examples(read_census(spark, data_dir), out)
        train_df = filter_splits(examples_df, TRAIN).drop("split")

        def train_and_evaluate(shards: Shards, kind: str) -> DataFrame:
            model = fit_on_shards(
                shards, learners[kind], _build_schedule(kind, epochs, tolerance)
            )
            scored_df = _score_examples(examples_df, learners[kind], model)
            auc = (
                exact_auc(filter_splits(scored_df, TEST), "label", "probability")
                .first()
                .auc
            )
            out.report(kind, {**split_report(scored_df), "exact_test_auc": auc})
            return scored_df.select(
                lit(kind).alias("model_name"),
                "*",
                lit(auc).cast("double").alias("test_auc"),
            )

        with sharded(
            train_df,
            ["person_id"],
            _build_schedule("fm", epochs, tolerance).shards(train_df.count()),
        ) as shards:
            return reduce(
                DataFrame.unionByName,
                run_concurrently(spark, partial(train_and_evaluate, shards), learners),
            )


def census_train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Train DeepMachine and AFM on all labelled records and save each model with the shared encoder.

    Return the training loss per epoch. If `epochs` is 0, each model uses its default epoch limit.
    """
    with deliver(spark, "census_train_models", output_dir) as out:
        labelled_df = out.quarantine(
            with_label(read_census(spark, data_dir), "income", INCOME_LABELS)
        )
        encoder = FieldEncoder.fit(
            labelled_df, NUMERIC_FIRST_FIELDS, NON_FEATURE_COLUMNS
        )
        examples_df = encoder.to_rows(spread(labelled_df), ["person_id", "label"]).drop(
            "n_unseen"
        )

        def train_and_save(shards: Shards, kind: str) -> list[tuple]:
            learner = MODEL_FACTORIES[kind]()
            schedule = _build_schedule(kind, epochs, tolerance)
            model = fit_on_shards(shards, learner, schedule)
            out.model(kind, _Machine(learner, model, encoder).stored(kind, schedule))
            return [(kind, epoch["epoch"], epoch["loss"]) for epoch in model.history]

        with sharded(
            examples_df,
            ["person_id"],
            _build_schedule("afm", epochs, tolerance).shards(labelled_df.count()),
        ) as shards:
            loss_histories = run_concurrently(
                spark, partial(train_and_save, shards), _PER_FEATURE_TENSORS
            )
    return create_small_table(
        spark, chain(*loss_histories), "model_name string, epoch_no int, loss double"
    )


def census_score_new_people(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Score new census files using only the DeepMachine and AFM artifacts saved by `census_train_models`."""
    with deliver(spark, "census_score_new_people", output_dir) as out:
        census_df = out.quarantine(read_census_csv(spark, data_dir, text_dir))
        census_df = spread(
            census_df.withColumn("label", map_labels(col("income"), INCOME_LABELS))
        )
        models = {
            kind: _Machine.read(spark, data_dir, kind, model_dir)
            for kind in _PER_FEATURE_TENSORS
        }
        encoded_df = pin(models["afm"].encoder.to_rows(census_df, ["line_id", "label"]))

        def score_with_model(kind: str) -> DataFrame:
            learner, model, _ = models[kind]
            scored_df = model.apply(
                encoded_df,
                learner.probabilities,
                ["line_id", "label", "n_unseen"],
                "probability double",
            )
            return scored_df.select(lit(kind).alias("model_name"), "*")

        return out.stored_table(
            "scores", reduce(DataFrame.unionByName, map(score_with_model, models))
        )


def census_train_then_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    epochs: int = 0,
) -> DataFrame:
    """Run `census_train_models`, then `census_score_new_people`, writing to `training/` and `scoring/` respectively."""
    base_dir = get_output_folder(spark, "census_train_then_score", output_dir)
    census_train_models(spark, data_dir, f"{base_dir}/training", epochs)
    return census_score_new_people(
        spark, data_dir, f"{base_dir}/training", f"{base_dir}/scoring", text_dir
    )


def _field_pair_columns() -> list[Column]:
    pair = constant(
        list(combinations(NUMERIC_FIRST_FIELDS.names, 2)), "array<array<string>>"
    )[col("pair_no")]
    return [pair[0].alias("field_a"), pair[1].alias("field_b")]


def _load_model_and_census(
    spark: SparkSession, data_dir: str, kind: str, model_dir: str | None
) -> tuple[_Machine, DataFrame]:
    return _Machine.read(spark, data_dir, kind, model_dir), read_table(
        spark, data_dir, "census"
    )


def deepfm_terms(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved DeepMachine model's linear term and its pooled and per-factor interaction terms for each record."""
    model, census_df = _load_model_and_census(spark, data_dir, "deepfm", model_dir)
    return model.apply(
        census_df,
        model.learner.terms,
        "linear_term double, pooled_term double, per_factor_term double",
    )


def deepfm_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every census record with the saved DeepMachine model."""
    model, census_df = _load_model_and_census(spark, data_dir, "deepfm", model_dir)
    return model.apply(census_df, model.learner.probabilities, "probability double")


def deepfm_score_new_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score new census files with the saved DeepMachine model, reusing the original census feature encoding."""
    with deliver(spark, "deepfm_score_new_rows", output_dir) as out:
        census_df = out.quarantine(read_census_csv(spark, data_dir, text_dir))
        model = _Machine.read(spark, data_dir, "deepfm", model_dir)
        return model.apply(
            census_df, model.learner.probabilities, "probability double", "line_id"
        )


def afm_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every census record with the saved AFM model, using both learned and all-ones attention weights."""
    model, census_df = _load_model_and_census(spark, data_dir, "afm", model_dir)
    return model.apply(
        census_df,
        model.learner.with_and_without_attention,
        "probability double, unit_probability double",
    )


def afm_field_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved AFM model's embedding for each record and field, scaled by the feature value.

    Null fields and out-of-vocabulary values are omitted.
    """
    (_, model, encoder), census_df = _load_model_and_census(
        spark, data_dir, "afm", model_dir
    )
    joined_df = join_lookup(
        encoder.to_long(spread(census_df), ["person_id"]),
        model.table,
        ["feature_no"],
        "inner",
    )
    vector = array(*(expr(f"value * vals[{i}]") for i in range(1, model.width)))
    return joined_df.select(
        "person_id", "field_no", "feature_name", vector.alias("vector")
    )


def afm_attention(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved AFM model's mean, minimum and maximum attention weight for each field pair."""
    model, census_df = _load_model_and_census(spark, data_dir, "afm", model_dir)
    attention_df = model.apply(
        census_df, model.learner.attention, "attention array<double>"
    )
    weights_df = attention_df.select(posexplode("attention").alias("pair_no", "weight"))
    agg_exprs = [
        agg_fn("weight").alias(f"{agg_fn.__name__}_weight")
        for agg_fn in (mean, F.min, F.max)
    ]
    return (
        weights_df.groupBy("pair_no")
        .agg(*_field_pair_columns(), *agg_exprs)
        .drop("pair_no")
    )


def afm_strongest_pairs(
    spark: SparkSession, data_dir: str, k: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Return the top `k` field pairs for each record, ranked by absolute contribution to the AFM log-odds."""
    model, census_df = _load_model_and_census(spark, data_dir, "afm", model_dir)
    output_schema = (
        "pair_no array<int>, attention array<double>, contribution array<double>"
    )
    ranked_df = explode_ranked(
        model.apply(
            census_df, partial(model.learner.strongest_pairs, k=k), output_schema
        ),
        ["person_id"],
    )
    return ranked_df.select(
        "person_id", "rank", *_field_pair_columns(), "attention", "contribution"
    )
