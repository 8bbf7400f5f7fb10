"""Reports that steer the crawl: which pages to fetch again, and whether the site's markup has changed."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from apptrail.functions import page_marks
from apptrail.operators.changelog import ts_literal
from apptrail.operators.ranking import balanced_row_number

cloudpickle.register_pickle_by_value(page_marks)

#: Halvings of the range that holds a page's rate of change.
STEPS = 60


def not_warned() -> Column:
    """Whether a snapshot shows the page itself, not the age warning in its place."""
    return ~F.coalesce(F.col("final_url").contains("mature-warning"), F.lit(False))


def _most_likely_rate(changed: Column, n_changed: Column, unchanged_days: Column) -> Column:
    """The rate at which the intervals with and without a change are most likely.

    There the slope of the log likelihood, which falls throughout, is zero. The
    range to halve follows from a change counting between nothing and 1 / rate.
    """
    def halve(range_, _):
        rate = (range_["low"] + range_["high"]) / 2
        pull = F.aggregate(changed, F.lit(0.0), lambda sum_, c: sum_ + c["n"] * c["days"] / F.expm1(rate * c["days"]))
        rising = 1 / rate + pull > unchanged_days
        return F.struct(F.when(rising, rate).otherwise(range_["low"]).alias("low"), F.when(rising, range_["high"]).otherwise(rate).alias("high"))

    whole = F.struct((1 / unchanged_days).alias("low"), ((1 + n_changed) / unchanged_days).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), whole, halve)
    return (found["low"] + found["high"]) / 2


def refetch_plan(snapshots: DataFrame, run_ts: str, mean_days: float = 14.0) -> DataFrame:
    """Every stored page, numbered by how likely it has changed since its last fetch.

    Two fetches tell only whether a page changed between them, not how often, and
    fetches are irregular; so each page's rate of change is the one that makes what
    was seen most likely, starting from a change every `mean_days` days.
    """
    fetches = snapshots.where(F.col("html").isNotNull() & not_warned()).select(
        "requested_url", "snapshot_id", "fetched_at", F.concat(F.sha2("html", 256), F.length("html").cast("string")).alias("digest"))
    fetches = balanced_row_number(fetches, ["requested_url"], [F.col("fetched_at"), F.col("snapshot_id")], "n")
    after = fetches.select("requested_url", (F.col("n") - 1).alias("n"), F.col("fetched_at").alias("next_at"), F.col("digest").alias("next_digest"))
    days = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("next_at")) / 86_400_000_000.0
    intervals = (fetches.join(after, ["requested_url", "n"])
                 .select("requested_url", days.alias("days"), (F.col("digest") != F.col("next_digest")).alias("changed")).where("days > 0")
                 .groupBy("requested_url", "days", "changed").agg(F.count("*").alias("n"))
                 .groupBy("requested_url").agg(
                     F.sum(F.when(F.col("changed"), F.col("n"))).alias("changes"),
                     F.sum(F.when(~F.col("changed"), F.col("n") * F.col("days"))).alias("quiet"),
                     # Equal intervals come as one, so fetches on a schedule stay few.
                     F.collect_list(F.when(F.col("changed"), F.struct("days", "n"))).alias("changed")))
    pages = fetches.groupBy("requested_url").agg(F.count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at"))
    known = pages.join(intervals, "requested_url", "left").withColumn("changes", F.coalesce("changes", F.lit(0)).cast("bigint"))
    quiet = F.coalesce("quiet", F.lit(0.0)) + mean_days
    rate = F.when(F.col("changes") == 0, 1 / quiet).otherwise(_most_likely_rate(F.col("changed"), F.col("changes"), quiet))
    age = F.greatest(F.timestamp_diff("MICROSECOND", F.col("last_fetched_at"), ts_literal(run_ts)) / 86_400_000_000.0, F.lit(0.0))
    rated = known.withColumn("change_rate", rate).select(
        "requested_url", "fetches", "changes", "last_fetched_at", "change_rate", (-F.expm1(-F.col("change_rate") * age)).alias("change_probability"), F.lit(0).alias("all"))
    return balanced_row_number(rated, ["all"], [F.col("change_probability").desc(), F.col("requested_url")], "priority").drop("all")


MARKS = StructType([StructField("page_kind", StringType()), StructField("week", DateType()), StructField(
    "marks", ArrayType(StructType([StructField("tag", StringType()), StructField("css_class", StringType())])))])


def markup_drift(snapshots: DataFrame) -> DataFrame:
    """Weekly share of listing and app pages that carry each element and class, and its change from the week before."""
    kind = F.when(F.col("requested_url").contains("/dev/"), "listing").when(F.col("requested_url").contains("/app/"), "app")
    pages = snapshots.where((F.col("status_code") == 200) & F.col("html").isNotNull() & not_warned() & kind.isNotNull()).select(
        kind.alias("page_kind"), F.trunc("fetched_at", "week").alias("week"), "html")
    schema, read = to_arrow_schema(MARKS), page_marks.mark_batches
    marked = pages.mapInArrow(lambda batches: read(batches, schema), MARKS)
    # A kind has one entry for each week, so its weeks fit in one row.
    weeks = (pages.groupBy("page_kind", "week").agg(F.count("*").alias("pages"))
             .groupBy("page_kind").agg(F.sort_array(F.collect_list(F.struct("week", "pages"))).alias("weeks")))
    counts = (marked.select("page_kind", "week", F.explode("marks").alias("m")).groupBy("page_kind", "m.tag", "m.css_class", "week").agg(F.count("*").alias("n"))
              .groupBy("page_kind", "tag", "css_class").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("seen")))
    shares = counts.join(F.broadcast(weeks), "page_kind").select("page_kind", "tag", "css_class", F.explode("weeks").alias("w"), "seen").select(
        "page_kind", "tag", "css_class", "w.week", "w.pages", F.coalesce(F.try_element_at("seen", F.col("w.week")), F.lit(0)).cast("bigint").alias("with_mark"))
    shares = shares.withColumn("share", F.col("with_mark") / F.col("pages"))
    w = Window.partitionBy("page_kind", "tag", "css_class").orderBy("week")
    return shares.withColumn("change", F.col("share") - F.lag("share").over(w))
