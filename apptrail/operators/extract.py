"""Extraction jobs over stored page snapshots.

Each page is parsed exactly once in a `mapInArrow` pass that emits one nested
row per page (changelog items, info tiles, rating blocks, series payload);
the per-section jobs explode their part with built-in generators, so the
positional order of items is fixed before any shuffle. The pass is narrow: no
shuffle, the raw HTML is dropped right after parsing, and only the columns the
parser needs are read from Parquet.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from apptrail.functions import columns as C
from apptrail.functions import html_pages as H

_S = T.StringType()

LINK_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("requested_url", _S),
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField("href", _S), T.StructField("app_url", _S)]))),
])

DETAIL_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("requested_url", _S),
    T.StructField("final_url", _S),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html_ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("has_main_content", T.BooleanType()),
    T.StructField("changelog", T.ArrayType(T.StructType([
        T.StructField("date", _S), T.StructField("status", _S),
        T.StructField("description", _S), T.StructField("change_type", _S)]))),
    T.StructField("changelog_ok", T.BooleanType()),
    T.StructField("tiles", T.ArrayType(T.StructType([
        T.StructField("tooltip", _S), T.StructField("text", _S)]))),
    T.StructField("blocks", T.ArrayType(T.StructType([
        T.StructField("votes", T.ArrayType(_S)),
        T.StructField("star_imgs", T.ArrayType(T.ArrayType(_S)))]))),
    T.StructField("payload", _S),
])


# The parser module is shipped to the Python workers by value, so the jobs run
# without installing this package on every executor.
cloudpickle.register_pickle_by_value(H)


def _links_fn():
    schema = to_arrow_schema(LINK_SCHEMA)
    listing_batches = H.listing_batches
    return lambda batches: listing_batches(batches, schema)


def _detail_fn():
    schema = to_arrow_schema(DETAIL_SCHEMA)
    detail_batches = H.detail_batches
    return lambda batches: detail_batches(batches, schema)


def is_listing_page() -> F.Column:
    return F.col("requested_url").contains("/dev/")


def is_detail_page() -> F.Column:
    return F.col("requested_url").contains("/app/")


def parse_listings(snapshots: DataFrame) -> DataFrame:
    """One row per given snapshot with its app links (href and resolved URL)."""
    return (snapshots.select("snapshot_id", "requested_url", "html")
            .mapInArrow(_links_fn(), LINK_SCHEMA))


def parse_details(snapshots: DataFrame) -> DataFrame:
    """One nested row per given snapshot with every app-page section."""
    return (snapshots.select("snapshot_id", "requested_url", "final_url", "fetched_at", "html")
            .mapInArrow(_detail_fn(), DETAIL_SCHEMA))


def detail_pages(snapshots: DataFrame) -> DataFrame:
    """Parsed app pages (requested URL contains '/app/')."""
    return parse_details(snapshots.where(is_detail_page()))


# --- sections ------------------------------------------------------------------

def extract_app_links(snapshots: DataFrame) -> DataFrame:
    pages = parse_listings(snapshots.where(is_listing_page() & F.col("html").isNotNull()))
    return pages.select("snapshot_id", F.posexplode("links").alias("link_seq", "l")).select(
        "snapshot_id", "link_seq", "l.href", "l.app_url")


def changelog_items(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Changelog items of pages whose items all carry both spans."""
    return (parsed.where(F.col("html_ok") & F.col("changelog_ok"))
            .select(*keys, F.posexplode("changelog").alias("entry_seq", "c"))
            .select(*keys, "entry_seq", "c.date", "c.status", "c.description", "c.change_type"))


def extract_changelog(parsed: DataFrame) -> DataFrame:
    return changelog_items(parsed, ["snapshot_id"]).drop("change_type")


def extract_change_type(parsed: DataFrame) -> DataFrame:
    return changelog_items(parsed, ["snapshot_id"]).select("snapshot_id", "entry_seq", "change_type")


def tile_rows(parsed: DataFrame, keys: list[str]) -> DataFrame:
    return (parsed.where(F.col("html_ok"))
            .select(*keys, F.posexplode("tiles").alias("tile_seq", "t"))
            .select(*keys, "tile_seq", "t.tooltip", "t.text"))


def extract_info_tiles(parsed: DataFrame) -> DataFrame:
    return tile_rows(parsed, ["snapshot_id"]).withColumns({
        "tile_key": C.tile_key("tooltip", prefix_fixed=False),
        "tile_value": C.tile_value("text"),
    })


def block_rows(parsed: DataFrame, keys: list[str]) -> DataFrame:
    return (parsed.where(F.col("html_ok"))
            .select(*keys, F.posexplode("blocks").alias("block_seq", "b"))
            .select(*keys, "block_seq", "b.votes", "b.star_imgs"))


def paired_cells(votes: F.Column, star_imgs: F.Column) -> F.Column:
    """Vote and stars cells paired by position, cut to the shorter list."""
    n = F.least(F.coalesce(F.size(votes), F.lit(0)), F.coalesce(F.size(star_imgs), F.lit(0)))
    return F.when(n > 0, F.slice(F.arrays_zip(votes.alias("vote"), star_imgs.alias("imgs")), 1, n)).otherwise(
        F.array().cast("array<struct<vote:string,imgs:array<string>>>"))


def has_missing_src(pairs: F.Column) -> F.Column:
    """True when a paired stars cell holds an image without a source."""
    return F.exists(pairs, lambda p: F.exists(p["imgs"], lambda x: x.isNull()))


def explode_pairs(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """One row per vote/stars pair: lit-star count and stripped vote text."""
    return (blocks.select(*keys, "block_seq", F.posexplode(paired_cells(F.col("votes"), F.col("star_imgs"))).alias("pair_seq", "p"))
            .select(*keys, "block_seq", "pair_seq",
                    F.size(F.filter("p.imgs", lambda x: x.contains("yellow"))).alias("stars"),
                    C.strip("p.vote").alias("vote")))


def extract_star_votes(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(~F.exists("blocks", lambda b: has_missing_src(
        paired_cells(b["votes"], b["star_imgs"]))))
    return explode_pairs(block_rows(ok, ["snapshot_id"]), ["snapshot_id"])


def extract_script_payload(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("payload").isNotNull()).select("snapshot_id", "payload")


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: app name from the final URL, age-warning flag, tile container flag."""
    parsed = parse_details(snapshots)
    return parsed.select(
        "snapshot_id",
        C.app_name_from_url("final_url").alias("app_name"),
        F.coalesce(F.col("final_url").contains("mature-warning"), F.lit(False)).alias("is_interstitial"),
        F.col("has_main_content"),
    )
