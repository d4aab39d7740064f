"""Linear regression by gradient descent on any DataFrame, with training loss reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorloom.models.linear import LinearModel, Moments
from factorloom.sources.outputs import deliver


def fit_gradient_descent(
    df: DataFrame,
    target_col: str,
    initial_model: LinearModel,
    rate: float,
    steps: int,
    report_every: int = 1,
    output_dir: str | None = None,
) -> tuple[LinearModel, float]:
    """Run full-batch gradient descent and return the fitted model and its mean squared error.

    Training starts from `initial_model`, whose coefficient names define the feature columns.
    Each step is one epoch and uses the exact gradient over all rows.
    """
    with deliver(df.sparkSession, f"fit_{target_col}_by_descent", output_dir) as out:
        history = list(
            Moments.of(df, list(initial_model.coefficients), target_col).descend(
                initial_model, rate, steps
            )
        )
        out.report(
            "training",
            [{"step": step, "loss": loss} for step, (_, loss) in enumerate(history)][
                ::report_every
            ],
        )
        out.report("model", history[-1][0]._asdict())
    return history[-1]
