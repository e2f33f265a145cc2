"""Predict the probability that a flight arrives late, using only its schedule."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, unix_date, unix_micros

from aeromart.functions.flights import is_late
from aeromart.functions.times import DAY, HOUR, floor_div, micros_between
from aeromart.sources.scratch import materialize

FEATURE_COLUMNS = ("operating_carrier", "origin", "time_of_day", "weekday", "length")

NUM_HASHED_FEATURES = 2**15

# Convergence tolerance and iteration limit. Training raises an error if it reaches the limit.
TOLERANCE = 1e-8
MAX_PASSES = 5_000

# L2 regularization strength, relative to the summed loss. A feature value needs about 30 flights
# before its own data carries as much weight as the overall average.
PENALTY = 6.0


@dataclass(frozen=True)
class LateArrivalModel:
    """A logistic regression on the `FEATURE_COLUMNS` of a scheduled flight."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, flights: DataFrame) -> "LateArrivalModel":
        """Train on the flights with a known arrival delay.

        Flights with the same features and label are aggregated into one weighted row, so the cost
        per iteration does not grow with the history. One late and one on-time example with null
        features are added, which keeps the fit well defined when either class is missing.
        """
        labelled = _with_features(flights).withColumn(
            "label", is_late("arrival").cast("long")
        )
        counts = (
            labelled.filter("label IS NOT NULL")
            .groupBy(*FEATURE_COLUMNS, "label")
            .count()
        )
        prior = flights.sparkSession.sql(
            "VALUES (0L, 1L), (1L, 1L) AS prior (label, count)"
        )
        # Sort so that floating-point sums do not depend on input order or partitioning.
        train_df = counts.unionByName(prior, allowMissingColumns=True).orderBy(
            *FEATURE_COLUMNS, "label"
        )
        train_df = materialize(train_df)
        estimator = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=PENALTY / train_df.agg(F.sum("count")).first()[0],
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_PASSES,
        )
        model = estimator.fit(_hash_features(train_df))
        if model.summary.totalIterations >= MAX_PASSES:
            raise ArithmeticError(
                f"the fit has not converged after {MAX_PASSES} passes"
            )
        return cls(model)

    def score(self, flights: DataFrame) -> DataFrame:
        """Add `late_probability`. Null or unseen feature values are treated as average."""
        scored = self.regression.transform(_hash_features(_with_features(flights)))
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*flights.columns, probability.alias("late_probability"))


def _with_features(flights: DataFrame) -> DataFrame:
    since_midnight = unix_micros("departure_scheduled") - unix_date("flight_date") * DAY
    duration = micros_between("departure_scheduled", "arrival_scheduled")
    return flights.withColumns(
        {
            "time_of_day": floor_div(since_midnight, 3 * HOUR).cast("string"),
            "weekday": dayname("flight_date"),
            "length": floor_div(duration, 2 * HOUR).cast("string"),
        }
    )


def _hash_features(rows: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(rows)
