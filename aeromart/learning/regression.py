"""Linear regression models for flight delays."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    sqrt,
    var_pop,
    when,
)

from aeromart.functions.times import minutes_between
from aeromart.operators.linear import conjugate_gradients
from aeromart.sources.scratch import materialize

# Two predictors whose squared correlation is this close to 1 are collinear up to rounding error.
COLLINEARITY_THRESHOLD = 1e-12

EFFECT_PENALTY = 10
EFFECT_TOLERANCE = 1e-11


def fit_arrival_delay(flights: DataFrame, test_from: date) -> DataFrame:
    """Regress arrival delay on departure delay and duration; return one row of weights and RMSE.

    The RMSE is measured on flights from `test_from` onwards. Least squares with two predictors has
    a closed form in their covariances, so fitting takes one aggregation. The weights and the RMSE
    are null if the solution is not unique.
    """
    samples = flights.select(
        (col("flight_date") < test_from).alias("trains"),
        col("departure_delay_minutes").cast("double").alias("left_late"),
        minutes_between("departure_scheduled", "arrival_scheduled").alias("duration"),
        col("arrival_delay_minutes").cast("double").alias("delay"),
    )
    samples = materialize(samples.dropna().filter("duration > 0"))

    dep_delay_var = var_pop("left_late")
    duration_var = var_pop("duration")
    predictor_cov = covar_pop("left_late", "duration")
    dep_delay_target_cov = covar_pop("left_late", "delay")
    duration_target_cov = covar_pop("duration", "delay")
    determinant = dep_delay_var * duration_var - predictor_cov * predictor_cov
    divisor = when(
        determinant > COLLINEARITY_THRESHOLD * dep_delay_var * duration_var, determinant
    )
    dep_delay_weight = (
        duration_var * dep_delay_target_cov - predictor_cov * duration_target_cov
    ) / divisor
    duration_weight = (
        dep_delay_var * duration_target_cov - predictor_cov * dep_delay_target_cov
    ) / divisor
    mean_contribution = dep_delay_weight * avg("left_late") + duration_weight * avg(
        "duration"
    )
    train_count, *coefficients = (
        samples.filter("trains")
        .agg(
            count("*"),
            avg("delay") - mean_contribution,
            dep_delay_weight,
            duration_weight,
        )
        .first()
    )

    intercept, dep_delay_weight, duration_weight = (
        lit(value).cast("double") for value in coefficients
    )
    predicted = (
        intercept
        + dep_delay_weight * col("left_late")
        + duration_weight * col("duration")
    )
    return samples.filter("NOT trains").agg(
        lit(train_count).cast("long").alias("train_flights"),
        count("*").alias("test_flights"),
        intercept.alias("intercept"),
        dep_delay_weight.alias("departure_delay_weight"),
        duration_weight.alias("duration_weight"),
        sqrt(avg((col("delay") - predicted) ** 2)).alias("test_rmse"),
    )


def compute_adjusted_delays(
    flights: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Compute each carrier's departure delay, adjusted for origin airport effects.

    A ridge regression models the deviation from the overall mean delay as a carrier effect plus an
    origin effect. Its normal equations need only the flight count and mean delay per carrier and
    origin.
    """
    factors = ["operating_carrier", "origin"]
    valid_flights = flights.dropna(
        subset=["operating_carrier", "departure_delay_minutes"]
    )
    group_stats = materialize(
        valid_flights.groupBy(*factors).agg(
            count("*").alias("flights"), avg("departure_delay_minutes").alias("delay")
        )
    )
    mean_delay = F.sum(col("flights") * col("delay")) / F.sum("flights")
    carriers = group_stats.groupBy("operating_carrier").agg(
        F.sum("flights").alias("flights"), mean_delay.alias("mean_delay")
    )
    overall_mean = group_stats.agg(mean_delay).first()[0]
    if overall_mean is None:
        return carriers.withColumn("adjusted_delay", col("mean_delay"))

    carrier = "concat('carrier ', operating_carrier)"
    origin = "concat('origin ', origin)"
    symmetric_pairs = (
        f"stack(2, {carrier}, {origin}, {origin}, {carrier}) AS (node, other)"
    )
    entries = group_stats.selectExpr(symmetric_pairs, "flights AS weight", "delay")
    equations = entries.groupBy("node").agg(
        (F.sum("weight") + penalty).alias("diagonal"),
        F.sum(col("weight") * (col("delay") - overall_mean)).alias("total"),
    )
    effects = conjugate_gradients(entries.drop("delay"), equations, EFFECT_TOLERANCE)
    fitted = carriers.withColumn("node", expr(carrier)).join(effects, "node")
    return fitted.select(
        *carriers.columns, (col("value") + overall_mean).alias("adjusted_delay")
    )
