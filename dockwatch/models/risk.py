"""Logistic regression that predicts whether a station will run out of bikes in the next hour."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from dockwatch.functions.clock import DAY, HOUR, floor_to, from_micros, to_micros
from dockwatch.operators.readings import valid_readings
from dockwatch.storage.versions import VersionedFolder

# Cap on bike counts: more bikes do not lower the risk, and bad values like 255 must not dominate.
_AMPLE_STOCK = 30
_PRIOR_RATE = 0.2
_PRIOR_HOURS = 5


def build_examples(readings: DataFrame) -> DataFrame:
    """Build one example per station and ``hour_start`` that follows an hour with valid readings.

    To avoid leakage, ``features`` only use data observed before ``hour_start``. The ``ran_out``
    label is null for hours without readings, including the upcoming hour.
    """
    at_us = to_micros("observed_at")
    bikes = F.least("bikes", F.lit(_AMPLE_STOCK))
    # Pack time and then bike count into one numeric sort key so Spark can use a hash aggregate.
    sort_key = F.pmod(at_us, F.lit(HOUR)) * (_AMPLE_STOCK + 1) + bikes
    hourly_stats = (
        valid_readings(readings)
        .groupBy("station", floor_to(at_us, HOUR).alias("hour_us"))
        .agg(
            F.min_by(bikes, sort_key).alias("first"),
            F.max_by(bikes, sort_key).alias("last"),
            F.min(bikes).alias("lowest"),
            F.avg((bikes == 0).cast("int")).alias("empty_share"),
        )
    )
    station_window = Window.partitionBy("station").orderBy("hour_us")
    hour_of_day_window = Window.partitionBy(
        "station", F.pmod("hour_us", F.lit(DAY))
    ).orderBy("hour_us")
    has_next_hour = F.lead("hour_us").over(station_window) == F.col("hour_us") + HOUR
    return (
        hourly_stats.withColumn(
            "ran_out", F.when(has_next_hour, F.lead("lowest").over(station_window) == 0)
        )
        .withColumn(
            "station_rate",
            _smoothed_historical_rate(station_window, F.lit(_PRIOR_RATE)),
        )
        .withColumn(
            "hour_rate",
            _smoothed_historical_rate(hour_of_day_window, F.col("station_rate")),
        )
        .select(
            "station",
            from_micros(F.col("hour_us") + HOUR).alias("hour_start"),
            "ran_out",
            F.array(*[feature.cast("double") for feature in _features()]).alias(
                "features"
            ),
        )
    )


def _features() -> list[Column]:
    return [
        F.col("last") == 0,
        F.log1p("last"),
        F.log1p("lowest"),
        F.col("empty_share"),
        F.log1p("last") - F.log1p("first"),
        F.col("hour_rate"),
    ]


def _smoothed_historical_rate(window: WindowSpec, prior: Column) -> Column:
    """Return the run-out rate of earlier hours, smoothed towards ``prior`` for small samples."""
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    runout_count = F.count_if("ran_out").over(history_window)
    labeled_count = F.count("ran_out").over(history_window)
    return (runout_count + prior * _PRIOR_HOURS) / (labeled_count + _PRIOR_HOURS)


def train(examples: DataFrame, model_folder: str) -> None:
    """Fit the model on the labeled examples and save it as the current version."""
    spark = examples.sparkSession
    labeled_df = examples.select(
        F.col("ran_out").cast("double").alias("label"), "features"
    ).dropna()
    # One all-zero example per class keeps the fit finite when the history lacks either class.
    smoothing_df = spark.range(2, numPartitions=1).select(
        "id", F.lit([0.0] * len(_features()))
    )
    training_df = labeled_df.union(smoothing_df)
    estimator = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4)
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.col("features")))
    )
    with VersionedFolder(spark, model_folder).new_version() as path:
        model.save(f"{path}/model")


def predict(examples: DataFrame, model_folder: str) -> DataFrame:
    """Score examples with the stored model: ``risk`` is the probability of a run-out."""
    path = VersionedFolder(examples.sparkSession, model_folder).current()
    predictions = LogisticRegressionModel.load(f"{path}/model").transform(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    risk = vector_to_array(F.col("probability"))[1]
    return predictions.select("station", "hour_start", "ran_out", risk.alias("risk"))
