"""When will an app report its next install milestone?

Each app is taken to report milestones at a rate of its own. The rate follows from
its milestones so far, older ones counting less, and the time watched, the time since
the last one included: an app that has been silent for long is slow, even though its
open-ended wait has no length yet. Apps with little history borrow from all others: a
number of milestones is added at the usual rate.

How fast history fades and how much is borrowed are learned: every choice forecasts
the last `horizon` days before the cutoff from what came earlier, and the one with the
least mean error is used. The forecast is the median wait of apps that do report a
milestone within the horizon. Nothing dated at or after the cutoff is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.operators.changelog import K, ts_literal
from apptrail.session import materialised

#: Days after which a milestone counts by a factor of e less, and milestones borrowed from all apps.
FADES = (180, 365, 730)
BORROWED = (0.5, 1.0, 2.0)


def _days(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b) / 86400.0


def pace(milestones: DataFrame, cutoff: Column) -> DataFrame:
    """Per app with a milestone before the cutoff: last and next one, faded count and time watched for each fade."""
    past = F.col("date") < cutoff
    age = _days(F.col("date"), cutoff)
    sums = [F.sum(F.when(past, F.exp(-age / fade))).alias(f"n{fade}") for fade in FADES]
    found = milestones.groupBy(*K).agg(
        F.max(F.when(past, F.col("date"))).alias("last_date"), F.min(F.when(~past, F.col("date"))).alias("next_date"), F.max(F.when(past, age)).alias("life"), *sums)
    watched = [(fade * (1 - F.exp(-F.col("life") / fade))).alias(f"t{fade}") for fade in FADES]
    return found.where(F.col("last_date").isNotNull()).select("*", *watched)


def median_wait(fade: int, borrowed: float, usual: Column, horizon: int) -> Column:
    rate = (F.col(f"n{fade}") + borrowed) / (F.col(f"t{fade}") + borrowed / usual)
    return -F.log(1 - (1 - F.exp(-rate * horizon)) / 2) / rate


def usual_rates(paces: DataFrame) -> dict[int, float]:
    """Milestones a day over all apps, for each fade; one row is read."""
    row = paces.agg(*[(F.sum(f"n{fade}") / F.sum(F.col(f"t{fade}") + 1)).alias(f"r{fade}") for fade in FADES]).first()
    return {fade: row[f"r{fade}"] or 1 / fade for fade in FADES}


def forecast_next_milestone(history: DataFrame, cutoff: str, horizon: int = 365) -> DataFrame:
    """Per app with a milestone before the cutoff: the last one, the forecast and, if there is one, the actual next."""
    end = ts_literal(cutoff)
    milestones = materialised(history.select(*K, "date"), "milestones")
    start = end - F.expr(f"INTERVAL {horizon} DAYS")
    trial = pace(milestones.where(F.col("date") < end), start)
    rates = usual_rates(trial)
    choices = [(fade, borrowed) for fade in FADES for borrowed in BORROWED]
    waited = _days(start, F.col("next_date"))
    errors = trial.where(F.col("next_date").isNotNull()).agg(
        *[F.avg(F.abs(median_wait(fade, b, F.lit(rates[fade]), horizon) - waited)) for fade, b in choices]).first()
    _, (fade, borrowed) = min((e if e is not None else 0.0, c) for e, c in zip(errors, choices))
    paces = pace(milestones, end)
    wait = median_wait(fade, borrowed, F.lit(usual_rates(paces)[fade]), horizon)
    later = F.timestamp_add("SECOND", F.round(wait * 86400).cast("bigint"), end)
    return paces.select(*K, "last_date", later.alias("predicted_date"), F.col("next_date").alias("actual_date"))
