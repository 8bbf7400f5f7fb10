"""Rating-series jobs: decode the embedded JavaScript literal and turn it into
rating-history rows.

A payload looks like `[{key:'Rating',values:[['2020-01-01',4.31],
['2020-01-02',4.25,{annotationText:'Update'}], ...]}]`. It is decoded on the
JVM with `from_json` into `array<variant>` (single quotes and unquoted keys
are accepted by the JSON reader; trailing commas are removed first by a
string-aware pattern), so every item keeps its JSON type.

Rows are produced item by item from a running state (date, rating, status):
a string sets the date and clears rating and status, a number sets the rating
(0 and false give NULL) and clears the status, an object sets the status from
its `annotationText` ('' gives NULL), anything else clears all three. The state
crosses point boundaries. It is carried within the array of a payload's items,
before these become rows, so no row has to be sorted or sent anywhere for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions import columns as C
from apptrail.operators.changelog import ts_literal

# Quoted strings are kept as they are; a comma followed only by white space
# and a closing bracket or brace is dropped.
_TRAILING_COMMA = r"""('(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")|,(\s*[\]}])"""
_JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"}

_NUMERIC_TYPES = ("BOOLEAN", "TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def decode_literal(payload) -> Column:
    """`array<variant>` of a lenient JavaScript array literal; NULL if unreadable."""
    fixed = F.regexp_replace(C._c(payload), _TRAILING_COMMA, "$1$2")
    # As a field with another one after it, so that text after the literal makes it unreadable.
    framed = F.from_json(F.concat(F.lit('{"series":'), fixed, F.lit(',"end":1}')), "series array<variant>, end int", _JSON_OPTIONS)
    return F.get(F.filter(F.array(framed), lambda r: r["end"] == 1), 0)["series"]


def item_kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (F.when(t == "STRING", "str")
            .when(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), "num")
            .when(t.startswith("OBJECT"), "obj")
            .otherwise("other"))


def with_decoded(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add `series` (decoded top list), `points` (first element's values) and `ok`."""
    arr = decode_literal(payload)
    first = F.get(F.col("series"), 0)
    return (df.withColumn("series", arr)
            .withColumn("points", F.try_variant_get(first, "$.values", "array<array<variant>>"))
            .withColumn("ok", F.coalesce(
                F.col("points").isNotNull()
                & F.schema_of_variant(first).startswith("OBJECT")
                & ~F.exists("points", lambda p: p.isNull()), F.lit(False))))


def decode_rating_series(df: DataFrame, keys: list[str]) -> DataFrame:
    d = with_decoded(df)
    ok = F.col("ok")
    return d.select(
        *keys, "ok",
        F.when(ok, F.size("series")).alias("n_series"),
        F.when(ok, F.size("points")).alias("n_points"),
        F.when(ok, F.aggregate("points", F.lit(0), lambda acc, p: acc + F.size(p))).alias("n_items"),
    )


def _flat_items(points: Column) -> Column:
    """Items of all points in order, each with its point index."""
    return F.flatten(F.transform(points, lambda p, i: F.transform(
        p, lambda x, j: F.struct(i.alias("point_seq"), x.alias("v")))))


def _typed(item: Column) -> Column:
    v = item["v"]
    k = item_kind(v)
    return F.struct(
        item["point_seq"].alias("point_seq"),
        k.alias("kind"),
        F.when(k == "str", F.try_variant_get(v, "$", "string")).alias("text_value"),
        F.when(k == "num", F.try_variant_get(v, "$", "double")).alias("num_value"),
        F.when(k == "obj", F.try_variant_get(v, "$.annotationText", "string")).alias("annotation"),
        (F.when(k == "obj", F.try_variant_get(v, "$.annotationText", "variant").isNull())
         .otherwise(F.lit(False))).alias("no_annotation_key"),
    )


def with_items(df: DataFrame) -> DataFrame:
    """Decoded rows with `items`: typed items of the first series, in order."""
    d = with_decoded(df)
    return d.withColumn("items", F.when(F.col("ok"), F.transform(_flat_items(F.col("points")), _typed)))


def explode_series_items(df: DataFrame, keys: list[str]) -> DataFrame:
    d = with_items(df)
    return (d.select(*keys, F.posexplode(F.when(F.col("ok"), F.col("items"))).alias("item_seq", "it"))
            .select(*keys, "it.point_seq", "item_seq", "it.kind", "it.text_value", "it.num_value", "it.annotation"))


def rejection_reason(items: Column, parse_dates: bool) -> Column:
    """Why a decoded series cannot be loaded, NULL when it can."""
    reason = (F.when(F.get(items, F.lit(0))["kind"].isin("num", "obj"), "a number or object comes first, before any date")
              .when(F.exists(items, lambda x: x["no_annotation_key"]), "an object has no annotationText"))
    if parse_dates:
        reason = reason.when(F.exists(items, lambda x: (x["kind"] == "str") & C.is_bad_date(x["text_value"])),
                             "a date text is not a date")
    return reason


def with_rejection(df: DataFrame, parse_dates: bool = True) -> DataFrame:
    """Rows with typed `items` and `reason` (NULL for loadable payloads)."""
    d = with_items(df)
    return d.withColumn("reason", F.when(F.col("payload").isNull(), "payload is missing")
                        .when(F.col("series").isNull(), "payload is not a readable literal")
                        .when(~F.col("ok"), "first series has no list of points")
                        .otherwise(rejection_reason(F.col("items"), parse_dates)))


def _carried(items: Column, sets, value) -> Column:
    """For each item, the value of the last one up to it that sets one; the first item has to."""
    at = F.filter(F.transform(items, lambda x, i: F.when(sets(x), F.struct(i.alias("i"), value(x).alias("v")))), lambda x: x.isNotNull())
    following = F.concat(F.transform(F.slice(at, F.lit(2), F.size(at)), lambda x: x["i"]), F.array(F.size(items)))
    return F.flatten(F.zip_with(at, following, lambda x, end: F.array_repeat(x["v"], end - x["i"])))


def carry_forward(items: Column) -> Column:
    """Running (point_seq, date, rating, status) of the items of a loadable series."""
    dates = _carried(items, lambda x: x["kind"].isin("str", "other"), lambda x: F.when(x["kind"] == "str", x["text_value"]))
    ratings = _carried(items, lambda x: x["kind"] != "obj", lambda x: F.when(x["kind"] == "num", F.nullif(x["num_value"], F.lit(0.0))))
    own = F.transform(items, lambda x: F.struct(
        x["point_seq"].alias("point_seq"), F.when(x["kind"] == "obj", F.nullif(x["annotation"], F.lit(""))).alias("status")))
    return F.arrays_zip(own.alias("own"), dates.alias("date"), ratings.alias("rating"))


def checked_series(df: DataFrame, keys: list[str], parse_dates: bool = True) -> DataFrame:
    """Every payload decoded: its `items`, and the `reason` if they can't be loaded.

    Jobs that need both the rows and the rejected payloads write this table once.
    """
    return with_rejection(df, parse_dates).select(*keys, "reason", "items")


def carried_rows(checked: DataFrame, keys: list[str]) -> DataFrame:
    """Carried-forward rows of every loadable payload (raw date text kept)."""
    # Rejected payloads explode to nothing. From a filter, or a plain column here,
    # Spark would derive a filter with copies of the whole decode in it.
    rows = F.when(F.col("reason").isNull(), carry_forward(F.col("items")))
    return (checked.select(*keys, F.posexplode(rows).alias("item_seq", "r"))
            .select(*keys, "r.own.point_seq", "item_seq", "r.date", "r.rating", "r.own.status"))


def carry_forward_series(df: DataFrame, keys: list[str]) -> DataFrame:
    r = carried_rows(checked_series(df, keys, parse_dates=False), keys)
    return r.select(*keys, "item_seq", "date", "rating", "status")


def history_rows(checked: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Typed, stamped rating-history rows of checked series, one per item."""
    return carried_rows(checked, keys).select(
        *keys, "item_seq",
        C.parse_date("date").alias("rating_history_date"),
        F.col("rating").alias("rating_moving_avg"),
        F.col("status").alias("rating_status"),
        ts_literal(run_ts).alias("inserted_at"),
        "point_seq")


def rating_history(df: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Typed, stamped rating-history rows, one per series item."""
    return history_rows(checked_series(df, keys), keys, run_ts)


def rejected_rows(checked: DataFrame, keys: list[str]) -> DataFrame:
    """The payloads of checked series that cannot be loaded, with the reason."""
    return checked.select(*keys, F.explode(F.array_compact(F.array("reason"))).alias("reason"))


def rating_points_last_row(df: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Only the last, fully filled row of each series point."""
    r = rating_history(df, keys, run_ts)
    last = r.groupBy(*keys, "point_seq").agg(F.max_by(F.struct(
        "rating_history_date", "rating_moving_avg", "rating_status", "inserted_at"), "item_seq").alias("r"))
    return last.select(*keys, "point_seq", "r.*")
