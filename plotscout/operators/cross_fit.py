"""Out-of-fold predictions for every row of a table, with any MLlib estimator."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit

from plotscout.operators.frames import stack
from plotscout.runtime import run_concurrently, materialize_with

NUM_FOLDS = 5


def cross_fit(
    df: DataFrame, estimator: Estimator, output: Column, group_key: str, default: float
) -> DataFrame:
    """Add an out-of-fold `estimate`, from a model trained without the row's own `label`.

    Rows are hashed into folds, and each fold is scored by a model trained on the labelled rows of
    the other folds. Estimates are clamped to the range of the training labels.

    Args:
        df: Rows with a `features` vector and a nullable `label`.
        output: Expression that computes the estimate from the fitted model's output columns.
        group_key: SQL expression; rows with the same value are assigned to the same fold.
        default: The estimate to use when there are no training labels.
    """
    range_aggs = {
        f"{agg}_{fold}": f"{agg}(if(fold != {fold}, label, NULL))"
        for fold in range(NUM_FOLDS)
        for agg in ("min", "max")
    }
    df, stats = materialize_with(
        df.selectExpr("*", f"pmod(xxhash64({group_key}), {NUM_FOLDS}) AS fold"),
        **range_aggs,
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out = df.where(f"fold = {fold}")
        low = stats[f"min_{fold}"]
        high = stats[f"max_{fold}"]
        if low == high:
            return held_out.withColumn(
                "estimate", lit(float(default if low is None else low))
            )
        model = estimator.copy().fit(df.where(f"fold != {fold} AND label IS NOT NULL"))
        estimate = least(greatest(output, lit(float(low))), lit(float(high)))
        return model.transform(held_out).select(*df.columns, estimate.alias("estimate"))

    jobs = (partial(predict_fold, fold) for fold in range(NUM_FOLDS))
    return stack(run_concurrently(df.sparkSession, *jobs))
