"""A classifier that distinguishes quarry blasts and explosions from natural events.

Blasts are shallow, have modest magnitudes, and occur during working hours. The model uses only
fields available in the raw table, so it can also score rows whose event type was dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, exp, lit, pmod, rint, when

from tremorline.functions.numbers import bucketize, constant_array, floor_divide
from tremorline.functions.times import HOUR_MS, midnight_millis
from tremorline.operators.latest import latest_per_key
from tremorline.plans.catalog import VERSION_COLUMNS
from tremorline.session import materialize, materialize_with_count
from tremorline.sources.geojson import is_deleted, position_columns
from tremorline.sources.inputs import read_table

BLAST_TYPES = ("quarry blast", "explosion")

# Bin edges for depth (km) and magnitude.
DEPTH_EDGES = (-3.0, -0.5, 0.25, 1.0, 2.0, 4.0, 8.0, 20.0)
MAGNITUDE_EDGES = (0.5, 0.9, 1.2, 1.5, 1.9, 2.3, 3.0)

# Number of bins per feature. One extra bin is used for missing values.
_BIN_COUNTS = {
    "time_of_day": 12,
    "weekday": 7,
    "depth_band": len(DEPTH_EDGES) + 1,
    "magnitude_band": len(MAGNITUDE_EDGES) + 1,
}


def with_binned_features(reports: DataFrame) -> DataFrame:
    """Add binned features derived from `time`, `longitude`, `depth` and `magnitude`."""
    has_longitude = col("longitude").between(-360.0, 360.0)
    offset_hours = when(has_longitude, rint(col("longitude") / 15).cast("long"))
    solar_hours = floor_divide("time", HOUR_MS) + coalesce(offset_hours, lit(0))
    return reports.withColumns(
        {
            "time_of_day": when(has_longitude, pmod(floor_divide(solar_hours, 2), 12)),
            "weekday": pmod(floor_divide(solar_hours, 24), 7),
            "depth_band": bucketize("depth", DEPTH_EDGES),
            "magnitude_band": bucketize("magnitude", MAGNITUDE_EDGES),
        }
    )


@dataclass(frozen=True)
class BlastModel:
    """Models the log-odds of a blast as an intercept plus the weight of each feature's bin."""

    intercept: float
    weights: dict[str, list[float]]

    def score(self, reports: DataFrame) -> DataFrame:
        """Add each report's predicted blast probability as `score`."""
        log_odds = lit(self.intercept)
        for feature, weights in self.weights.items():
            log_odds += constant_array(weights)[
                coalesce(feature, lit(_BIN_COUNTS[feature]))
            ]
        probability = 1 / (1 + exp(-log_odds))
        return with_binned_features(reports).select(
            *reports.columns, probability.alias("score")
        )


def train_blast_model(labelled: DataFrame) -> BlastModel:
    """Fit a logistic regression of `is_blast` on the binned features.

    Reports with identical features are first aggregated into at most 18,720 weighted rows,
    which are sorted so that training is deterministic.
    """
    grouped = with_binned_features(labelled).groupBy(
        *_BIN_COUNTS, col("is_blast").cast("int").alias("label")
    )
    training_df, row_count = materialize_with_count(
        grouped.count().repartition(1).sortWithinPartitions(*_BIN_COUNTS, "label")
    )
    if not row_count:
        return BlastModel(0.0, {})
    feature_bins = [
        (feature, value)
        for feature, num_bins in _BIN_COUNTS.items()
        for value in (*range(num_bins), None)
    ]
    one_hot = array(
        *(
            col(feature).eqNullSafe(value).cast("double")
            for feature, value in feature_bins
        )
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=0.003, family="binomial", tol=1e-5
    )
    model = estimator.fit(training_df.withColumn("features", array_to_vector(one_hot)))
    weights = {feature: [] for feature in _BIN_COUNTS}
    for (feature, _), weight in zip(
        feature_bins, model.coefficients.toArray(), strict=True
    ):
        weights[feature].append(weight)
    return BlastModel(model.intercept, weights)


def blast_classifier(
    spark: SparkSession, data_dir: str, learning_ends: date = date(2024, 2, 15)
) -> DataFrame:
    """Train on labelled events before `learning_ends`, and score all events from that date on.

    Uses the latest version of each event. `score` is the predicted blast probability, and
    `is_blast` is the feed's label, included for evaluation.
    """
    versions = read_table(spark, data_dir, "feed_features").select(
        "event_id",
        "delivery_id",
        "properties.updated",
        "properties.time",
        col("properties.mag").alias("magnitude"),
        *position_columns(col("geometry"), absent=None),
        is_deleted(col("properties.status")).alias("is_deleted"),
        col("properties.type").isin(*BLAST_TYPES).alias("is_blast"),
    )
    latest_versions = latest_per_key(versions, ["event_id"], VERSION_COLUMNS)
    events = materialize(latest_versions.filter(~col("is_deleted")))
    in_training_period = col("time") < midnight_millis(learning_ends)
    model = train_blast_model(
        events.filter(in_training_period & col("is_blast").isNotNull())
    )
    return model.score(events.filter(~in_training_period)).select(
        "event_id", "is_blast", "score"
    )
