"""Out-of-sample evaluation of the wait model on gas-price tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    when,
)

from blockwait.functions.instants import HOUR, add_seconds
from blockwait.functions.nested import named_struct
from blockwait.functions.regression import fit_line, mean_squared_error, merge_moments
from blockwait.models.wait_model import (
    WaitModel,
    entry_moments,
    error_sum,
    fit_each_table,
)
from blockwait.operators.gas_tables import (
    FETCH_ORDER,
    explode_entries,
    training_entries,
    usable_tables,
)
from blockwait.operators.ordered import as_of_join, with_training_flag
from blockwait.session import materialize, create_empty_df

_HOLDOUT_SCHEMA = (
    "split_name string, snapshots bigint, entries bigint, slope double, intercept double, "
    "mae double, rmse double, baseline_rmse double"
)


def holdout_errors(snapshots: DataFrame, training_percent: int = 80) -> DataFrame:
    """Return train and test errors for a chronological split, with the training mean as the baseline predictor."""
    tables = with_training_flag(
        materialize(usable_tables(snapshots)), FETCH_ORDER, training_percent
    )
    train_moments = explode_entries(tables.where("is_training")).agg(entry_moments())
    coefficients, mean_time = train_moments.select(
        fit_line("moments"), "moments.mean_y"
    ).first()
    if mean_time is None:
        return create_empty_df(snapshots.sparkSession, _HOLDOUT_SCHEMA)
    error = col("entry.expected_time") - WaitModel(**coefficients.asDict()).predict(
        col("entry.gasprice")
    )
    split_name = when(col("is_training"), "train").otherwise("test").alias("split_name")
    entries = tables.select(
        split_name, posexplode("entries").alias("position", "entry")
    )
    return entries.groupBy("split_name").agg(
        count_if(col("position") == 0).alias("snapshots"),
        count("*").alias("entries"),
        lit(coefficients.slope).alias("slope"),
        lit(coefficients.intercept).alias("intercept"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        sqrt(avg(F.pow(col("entry.expected_time") - mean_time, 2))).alias(
            "baseline_rmse"
        ),
    )


def _fold_moments(snapshots: DataFrame, num_folds: int) -> DataFrame:
    """Return the ``held_out`` and ``training`` moments for each fold. One extra fold trains on all the data."""
    partial_moments = (
        training_entries(snapshots)
        .groupBy(pmod("snapshot_id", lit(num_folds)).alias("home"))
        .agg(entry_moments())
    )
    replicated = partial_moments.withColumn(
        "fold", explode(lit(list(range(num_folds + 1))))
    )
    by_split = replicated.groupBy(
        "fold", (col("home") == col("fold")).alias("is_inside")
    )
    split_moments = by_split.agg(
        merge_moments("sort_array(collect_list(moments))").alias("moments")
    )
    return split_moments.groupBy("fold").agg(
        F.max(when(col("is_inside"), col("moments"))).alias("held_out"),
        F.max(when(~col("is_inside"), col("moments"))).alias("training"),
    )


def cross_validate(
    snapshots: DataFrame,
    reg_params: Sequence[float],
    elastic_net_params: Sequence[float],
    num_folds: int = 5,
) -> tuple[DataFrame, WaitModel | None]:
    """Return the ``cv_rmse`` of each hyperparameter pair, and the ``chosen`` pair's model refitted on all entries.

    A table is never split across folds. All fits and errors are derived from moments computed in one pass, so a larger
    grid adds little cost. With fewer than two non-empty folds, returns an empty DataFrame and ``None``.
    """
    moments = materialize(_fold_moments(snapshots, num_folds))
    param_grid = array(
        *(
            named_struct(strength=lit(reg), mixing=lit(l1_ratio))
            for reg, l1_ratio in product(reg_params, elastic_net_params)
        )
    )
    trials = moments.dropna().select("*", inline(param_grid))
    trials = trials.withColumn("line", fit_line("training", "strength", "mixing"))
    fold_rmse = sqrt(mean_squared_error(col("line"), col("held_out")))
    scores = trials.groupBy("strength", "mixing").agg(avg(fold_rmse).alias("cv_rmse"))
    best = scores.orderBy("cv_rmse", "strength", "mixing").first()
    if best is None:
        return scores.withColumn("chosen", lit(False)), None
    is_best = (col("strength") == best.strength) & (col("mixing") == best.mixing)
    (coefficients,) = (
        moments.where(col("fold") == num_folds)
        .select(fit_line("training", best.strength, best.mixing))
        .first()
    )
    return scores.withColumn("chosen", is_best), WaitModel(**coefficients.asDict())


def errors_by_age(snapshots: DataFrame, ages_hours: Sequence[int]) -> DataFrame:
    """Return errors by model age, scoring each table with the model of the latest table as of that many hours earlier."""
    fitted = materialize(fit_each_table(usable_tables(snapshots)).drop("moments"))
    targets = fitted.select(
        col("snapshot_id").alias("target_id"), "fetched_at", "entries"
    )
    cutoffs = targets.withColumn("age_hours", explode(lit(list(ages_hours)))).select(
        "target_id",
        "age_hours",
        add_seconds("fetched_at", -col("age_hours") * HOUR).alias("trained_at"),
    )
    matched_models = as_of_join(
        cutoffs, fitted.drop("entries"), "trained_at", FETCH_ORDER
    )
    # Force a sort-merge join: Spark estimates every array as one element, so it could wrongly broadcast either side.
    joined = (
        matched_models.select("target_id", "age_hours", "line")
        .dropna()
        .join(targets.hint("merge"), "target_id")
    )
    entry_count = F.sum(size("entries"))
    return joined.groupBy("age_hours").agg(
        count("*").alias("snapshots"),
        entry_count.alias("entries"),
        (F.sum(error_sum(power=1)) / entry_count).alias("mae"),
        sqrt(F.sum(error_sum(power=2)) / entry_count).alias("rmse"),
    )
