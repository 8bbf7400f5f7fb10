"""Forecast each app's rating moving average a few weeks ahead.

Features are built per app and calendar week from the app's latest rating
load and its changelog:

* `rating`: mean moving average of the week,
* `delta`: change against the week `horizon` weeks earlier (0 when unknown),
* `versions`: version entries of the app in the last `horizon` weeks,
* `installs`: install milestones in the same span.

The label is the app's mean rating `horizon` weeks later. A regularised
linear model (Spark ML) learns the change from the current rating to the
label from the other features, over every app at once, so that without signal
it falls back to "no change"; it is trained on weeks before a cut-off and
scored on the weeks after it, and the forecast applies it to each app's
latest week. All joins are between per-(app, week)
aggregates, and the windows only span an app's weeks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.operators.loads import dedupe_rating_loads
from apptrail.session import materialised

FEATURES = ["delta", "versions", "installs"]


def weekly_features(loads: DataFrame, kept_changelog: DataFrame, horizon: int = 4) -> DataFrame:
    r = (dedupe_rating_loads(loads)
         .where(F.col("rating_moving_avg").isNotNull() & F.col("rating_history_date").isNotNull())
         .groupBy("app_name", F.date_trunc("week", "rating_history_date").alias("week"))
         .agg(F.avg("rating_moving_avg").alias("rating")))
    ev = (kept_changelog.where(F.col("date_ts").isNotNull())
          .groupBy("app_name", F.date_trunc("week", "date_ts").alias("week"))
          .agg(F.count_if(F.col("update").isNotNull()).alias("v"),
               F.count_if(F.col("installs").isNotNull()).alias("i")))
    r = r.withColumn("wk", F.floor(F.unix_micros(F.col("week").cast("timestamp")) / (7 * 86400 * 1_000_000)))
    ev = ev.withColumn("wk", F.floor(F.unix_micros(F.col("week").cast("timestamp")) / (7 * 86400 * 1_000_000)))
    # Written once: the ratings of a week are read for itself, as a past and as a future one.
    r = materialised(r, "weekly-ratings")
    # one row per app and week with either a rating or events; the event
    # counts of the last `horizon` weeks come from a range window over it
    grid = r.join(ev.select("app_name", "wk", "v", "i"), ["app_name", "wk"], "full")
    w = Window.partitionBy("app_name").orderBy("wk").rangeBetween(-(horizon - 1), 0)
    grid = grid.select("app_name", "wk", "week", "rating",
                       F.sum(F.coalesce("v", F.lit(0))).over(w).alias("versions"),
                       F.sum(F.coalesce("i", F.lit(0))).over(w).alias("installs")).where(F.col("rating").isNotNull())
    past = r.select("app_name", (F.col("wk") + horizon).alias("wk"), F.col("rating").alias("past_rating"))
    future = r.select("app_name", (F.col("wk") - horizon).alias("wk"), F.col("rating").alias("label"))
    return (grid.join(past, ["app_name", "wk"], "left").join(future, ["app_name", "wk"], "left")
            .select("app_name", "week", "wk", "rating",
                    F.coalesce(F.col("rating") - F.col("past_rating"), F.lit(0.0)).alias("delta"),
                    F.col("versions").cast("double").alias("versions"),
                    F.col("installs").cast("double").alias("installs"),
                    "label"))


def fit(train: DataFrame, reg: float = 0.1):
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="change", regParam=reg)])
    return pipe.fit(train.where(F.col("label").isNotNull()).withColumn("change", F.col("label") - F.col("rating")))


def predict(model, feats: DataFrame) -> DataFrame:
    """Features with `forecast`: the current rating plus the predicted change."""
    return model.transform(feats).withColumn("forecast", F.col("rating") + F.col("prediction"))


def split_by_time(feats: DataFrame, train_share: float = 0.8, horizon: int = 4):
    """Earlier and later weeks, so far apart that no training label lies in a later week."""
    cut = feats.where(F.col("label").isNotNull()).agg(
        F.percentile_approx("wk", train_share, 1000).alias("c")).first()["c"]
    return feats.where(F.col("wk") <= cut - horizon), feats.where(F.col("wk") > cut)


def holdout_errors(feats: DataFrame, train_share: float = 0.8) -> dict:
    """RMSE of the model and of the no-change forecast on the later weeks."""
    train, test = split_by_time(feats, train_share)
    model = fit(train)
    scored = predict(model, test.where(F.col("label").isNotNull()))
    e = scored.agg(F.sqrt(F.avg((F.col("forecast") - F.col("label")) ** 2)).alias("model"),
                   F.sqrt(F.avg((F.col("rating") - F.col("label")) ** 2)).alias("persistence"),
                   F.count(F.lit(1)).alias("n")).first()
    return {"model": e["model"], "persistence": e["persistence"], "n": e["n"]}


def forecast_rating_trend(loads: DataFrame, kept_changelog: DataFrame, horizon: int = 4) -> DataFrame:
    """Per app: its latest rated week and the rating forecast `horizon` weeks later."""
    # Written once, as training reads the features several times.
    feats = materialised(weekly_features(loads, kept_changelog, horizon), "weekly-features")
    model = fit(feats)
    latest = feats.groupBy("app_name").agg(F.max("wk").alias("wk")).join(feats, ["app_name", "wk"])
    return (predict(model, latest)
            .select("app_name", F.col("week").cast("timestamp_ntz").alias("last_week"),
                    F.col("rating").alias("last_rating"),
                    (F.col("week") + F.expr(f"INTERVAL {7 * horizon} DAYS")).cast("timestamp_ntz").alias("forecast_week"),
                    F.col("forecast").alias("forecast_rating")))
