"""Out-of-fold probabilities from logistic regressions fitted per run and fold.

MLlib fits one model at a time, and `applyInPandas` would load a whole run into a single task. Instead, all
models are fitted together with Newton's method: in each iteration, every task computes partial sums of the
gradient and Hessian over its rows, and only those sums are shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import sigmoid, unit_hash
from ionloom.functions.linear import Scaler
from ionloom.functions.newton import newton_steps, newton_sums
from ionloom.settings import Refit
from ionloom.staging import stage_lookup_table

log = logging.getLogger(__name__)

# Newton's method converges quadratically, so a step of this size leaves an error of about 1e-6.
CONVERGENCE_TOLERANCE = 1e-3


def with_out_of_fold_probability(
    df: DataFrame, by: Sequence[str], scaler: Scaler, refit: Refit = Refit()
) -> DataFrame:
    """Add each fragment's `fold` and its target `probability`, predicted by a model trained on the other folds.

    Separate models are fitted for each `by` group. If a model has not converged by the last iteration,
    `converged` is false and a warning is logged. `probability` and `converged` are null if the training folds
    lack a class. `df` must have a `target` label and non-null inputs, and is scanned once per iteration.
    """
    n_folds, seed = refit.n_folds, refit.seed
    design_cols = [f"_x{i}" for i in range(len(scaler.inputs) + 1)]
    design_exprs = dict(zip(design_cols, [F.lit(1.0), *scaler.standardized()]))
    fold = (unit_hash(seed, "feature_id", "transition_id") * n_folds).cast("int")
    design_df = df.withColumns({"fold": fold, **design_exprs})

    other_folds = F.explode(
        F.array(*((F.col("fold") + offset) % n_folds for offset in range(1, n_folds)))
    )
    models = _fit_groups(
        design_df.withColumn("fold", other_folds),
        [*by, "fold"],
        design_cols,
        refit.max_iterations,
    )
    joined = design_df.join(models, [*by, "fold"], "left")
    return joined.select(
        *df.columns,
        "fold",
        _predict_probability(design_cols).alias("probability"),
        "converged",
    )


def _predict_probability(design_cols: list[str]) -> Column:
    return sigmoid(
        F.expr(
            " + ".join(f"_weights[{i}] * {name}" for i, name in enumerate(design_cols))
        )
    )


def _fit_groups(
    df: DataFrame, by: list[str], design_cols: list[str], max_iterations: int
) -> DataFrame:
    """Fit `_weights` for each group that has both classes. Converged groups are skipped in later iterations."""
    initial_weights = F.expr(
        f"array(ln(_share / (1 - _share)){', 0D' * (len(design_cols) - 1)})"
    ).alias("_weights")
    class_priors = (
        df.groupBy(*by)
        .agg(F.avg("target").alias("_share"))
        .where("_share > 0 AND _share < 1")
    )
    model_id = F.monotonically_increasing_id().alias("model")
    models = stage_lookup_table(
        class_priors.select(
            *by, model_id, initial_weights, F.lit(True).alias("_is_moving")
        )
    )

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
        "sums"
    )
    step = F.arrow_udf(newton_steps, "array<double>")("_weights", "sums")
    for _ in range(max_iterations):
        active_models = models.where("_is_moving")
        if active_models.isEmpty():
            break
        examples = df.join(active_models, by).select(
            "model",
            "target",
            _predict_probability(design_cols).alias("probability"),
            *design_cols,
        )
        sums = (
            examples.mapInArrow(newton_sums, "model bigint, sums array<double>")
            .groupBy("model")
            .agg(vector_sum)
        )
        steps_df = sums.join(active_models, "model").withColumn("_step", step)
        # Round to nine decimals to remove floating-point noise from the nondeterministic summation order.
        updated_models = steps_df.selectExpr(
            *by,
            "model",
            "zip_with(_weights, _step, (weight, step) -> bround(weight + step, 9)) AS _weights",
            f"exists(_step, step -> abs(step) > {CONVERGENCE_TOLERANCE}) AS _is_moving",
        )
        models = stage_lookup_table(
            updated_models.unionByName(models.where("NOT _is_moving"))
        )
    else:
        if n_unconverged := models.where("_is_moving").count():
            log.warning(
                "%d out-of-fold fits did not converge within %d iterations",
                n_unconverged,
                max_iterations,
            )
    return models.select(*by, "_weights", (~F.col("_is_moving")).alias("converged"))
