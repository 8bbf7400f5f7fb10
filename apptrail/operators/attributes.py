"""Page attributes: info tiles and star votes.

A page is (batch_id, app_name, link_seq). Tiles and stars become one value per
page and key ('avg_rating', 'star_4', ...); the download-history table widens
them into one column per key. Everything here groups by page, a small
unit, and uses partially aggregated `max_by`, so no page is sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions import columns as C
from apptrail.operators.extract import explode_pairs, has_missing_src, paired_cells

PAGE = ["batch_id", "app_name", "link_seq"]


def pivot_info_tiles(tiles: DataFrame) -> DataFrame:
    """One cleaned value per page and tile key; the tile with the greatest
    tile_seq wins."""
    t = tiles.where(F.col("tooltip").isNotNull()).select(
        *PAGE, "tile_seq", C.tile_key("tooltip").alias("tile_key"), C.tile_value("text").alias("tile_value"))
    return (t.groupBy(*PAGE, "tile_key")
            .agg(F.max_by("tile_value", "tile_seq").alias("tile_value")))


def tile_key_catalog(tiles: DataFrame) -> DataFrame:
    t = tiles.where(F.col("tooltip").isNotNull()).select(*PAGE, C.tile_key("tooltip").alias("tile_key"))
    return t.groupBy("tile_key").agg(
        F.count_distinct(F.struct(*PAGE)).alias("pages"),
        F.count_distinct("app_name").alias("apps"),
        F.count(F.lit(1)).alias("tiles"),
    )


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def app_tile_profile(tiles: DataFrame) -> DataFrame:
    """Typed profile per page from its latest tile values."""
    p = pivot_info_tiles(tiles)

    def val(key: str) -> F.Column:
        return F.max(F.when(F.col("tile_key") == key, F.col("tile_value")))

    wide = p.groupBy(*PAGE).agg(
        val("avg_rating").alias("avg_rating_text"), val("tile_installs").alias("installs"),
        val("app_size").alias("app_size"), val("category").alias("category"), val("price").alias("price"))
    size_num = C.first_group("app_size", r"^([0-9]+(?:\.[0-9]+)?)")
    return wide.select(
        *PAGE,
        F.when(F.col("avg_rating_text").rlike(_NUMBER), F.col("avg_rating_text").try_cast("double")).alias("avg_rating"),
        "installs",
        F.when(F.col("app_size").endswith("MB"), size_num.try_cast("double")).alias("size_mb"),
        "category", "price",
    )


def bad_star_pages(star_rows: DataFrame) -> DataFrame:
    """Pages where a paired stars cell holds an image without a source."""
    return (star_rows.where(has_missing_src(paired_cells(F.col("votes"), F.col("star_imgs"))))
            .select(*PAGE).distinct())


def star_pairs(star_rows: DataFrame) -> DataFrame:
    """Vote/stars pairs with lit-star counts, bad pages left out whole."""
    ok = star_rows.join(bad_star_pages(star_rows), PAGE, "left_anti")
    return explode_pairs(ok, PAGE)


def pivot_star_votes(star_rows: DataFrame) -> DataFrame:
    """One vote text per page and 'star_N' key; the last pair wins."""
    p = star_pairs(star_rows).withColumn("star_key", F.concat(F.lit("star_"), F.col("stars").cast("string")))
    return p.groupBy(*PAGE, "star_key").agg(
        F.max_by("vote", F.struct("block_seq", "pair_seq")).alias("vote"))


def star_vote_summary(star_rows: DataFrame) -> DataFrame:
    """Total votes and vote-weighted mean star level per page (levels 1-5)."""
    p = pivot_star_votes(star_rows)
    digits = F.regexp_replace("vote", r"(?U)[,\s]", "")
    level = F.substring_index("star_key", "_", -1).cast("int")
    v = (p.select(*PAGE, level.alias("stars"),
                  F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint")).alias("votes_n"))
         .where(F.col("votes_n").isNotNull() & F.col("stars").between(1, 5)))
    agg = v.groupBy(*PAGE).agg(F.sum("votes_n").alias("total_votes"),
                               F.sum(F.col("stars") * F.col("votes_n")).alias("weighted"))
    return agg.select(*PAGE, "total_votes",
                      F.when(F.col("total_votes") != 0, F.col("weighted") / F.col("total_votes")).alias("avg_stars"))


def page_attributes(tiles_long: DataFrame, stars_long: DataFrame) -> DataFrame:
    """One row per page with a map of every tile and star_N value."""
    entries = (tiles_long.select(*PAGE, F.col("tile_key").alias("k"), F.col("tile_value").alias("v"), F.lit(False).alias("from_stars"))
               .unionByName(stars_long.select(*PAGE, F.col("star_key").alias("k"), F.col("vote").alias("v"), F.lit(True).alias("from_stars"))))
    # A tile key can equal a star key; the star value is kept, as the star
    # columns are written after the tiles.
    e = entries.groupBy(*PAGE, "k").agg(F.max_by("v", "from_stars").alias("v"))
    return e.groupBy(*PAGE).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("attrs"))


def widen(rows: DataFrame, attrs: DataFrame, keys: list[str]) -> DataFrame:
    """Attach one string column per attribute key to page rows.

    A key that is a column of `rows` already gets the prefix `tile_`.
    """
    j = rows.join(attrs, PAGE, "left")
    return j.select(*[c for c in rows.columns], *[F.col("attrs")[k].alias(f"tile_{k}" if k in rows.columns else k) for k in keys])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the `info_tiles` and `star_rows` views.
# ---------------------------------------------------------------------------

_WS_RE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
_TILE_KEY_SQL = (f"lower(replace(replace(regexp_replace(tooltip, '^{_WS_RE}+|{_WS_RE}+$', '', 'g'), '.', ''), ' ', '_'))")
_FIXED = ("'app_name','date','status','description','installs','update','release_date','release_description',"
          "'latest_date','latest_installs','previous_date','previous_installs','inserted_at','app_category','release_year'")

_TILES_CTE = f"""
WITH t0 AS (
  SELECT batch_id, app_name, link_seq, tile_seq, {_TILE_KEY_SQL} AS k0,
         replace(regexp_replace(text, '^{_WS_RE}+|{_WS_RE}+$', '', 'g'), chr(10) || chr(10) || chr(10), ' ') AS tile_value
  FROM info_tiles WHERE tooltip IS NOT NULL
), t AS (
  SELECT *, CASE WHEN k0 IN ({_FIXED}) THEN 'tile_' || k0 ELSE k0 END AS tile_key FROM t0
)"""

PIVOT_INFO_TILES_SQL = _TILES_CTE + """
SELECT batch_id, app_name, link_seq, tile_key, arg_max(tile_value, tile_seq) AS tile_value
FROM t GROUP BY ALL"""

TILE_KEY_CATALOG_SQL = _TILES_CTE + """
SELECT tile_key, count(DISTINCT (batch_id, app_name, link_seq)) AS pages, count(DISTINCT app_name) AS apps,
       count(*) AS tiles
FROM t GROUP BY tile_key"""

_PAIRS_CTE = f"""
WITH cells AS (
  SELECT r.batch_id, r.app_name, r.link_seq, r.block_seq, i - 1 AS pair_seq,
         r.votes[i] AS vote_raw, r.star_imgs[i] AS imgs
  FROM star_rows r, range(1, least(len(r.votes), len(r.star_imgs)) + 1) AS g(i)
), bad AS (
  SELECT DISTINCT batch_id, app_name, link_seq FROM cells WHERE list_contains(list_transform(imgs, lambda x: x IS NULL), true)
), pairs AS (
  SELECT c.batch_id, c.app_name, c.link_seq, c.block_seq, CAST(c.pair_seq AS INTEGER) AS pair_seq,
         CAST(len(list_filter(c.imgs, lambda x: contains(x, 'yellow'))) AS INTEGER) AS stars,
         regexp_replace(c.vote_raw, '^{_WS_RE}+|{_WS_RE}+$', '', 'g') AS vote
  FROM cells c ANTI JOIN bad b ON c.batch_id = b.batch_id AND c.app_name = b.app_name AND c.link_seq = b.link_seq
)"""

STAR_PAIRS_SQL = _PAIRS_CTE + """
SELECT * FROM pairs"""

PIVOT_STAR_VOTES_SQL = _PAIRS_CTE + """
SELECT batch_id, app_name, link_seq, 'star_' || CAST(stars AS VARCHAR) AS star_key,
       arg_max(vote, block_seq * 1000000 + pair_seq) AS vote
FROM pairs GROUP BY ALL"""

STAR_VOTE_SUMMARY_SQL = _PAIRS_CTE + """,
piv AS (
  SELECT batch_id, app_name, link_seq, stars, arg_max(vote, block_seq * 1000000 + pair_seq) AS vote
  FROM pairs GROUP BY ALL
), v AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(vote, '[,\\s\\pZ]', '', 'g'), '^[0-9]+$')
                 THEN CAST(regexp_replace(vote, '[,\\s\\pZ]', '', 'g') AS BIGINT) END AS votes_n
  FROM piv
)
SELECT batch_id, app_name, link_seq, CAST(sum(votes_n) AS BIGINT) AS total_votes,
       CASE WHEN sum(votes_n) <> 0 THEN sum(stars * votes_n) / sum(votes_n) END AS avg_stars
FROM v WHERE votes_n IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL"""

APP_TILE_PROFILE_SQL = _TILES_CTE + """,
piv AS (
  SELECT batch_id, app_name, link_seq, tile_key, arg_max(tile_value, tile_seq) AS tile_value FROM t GROUP BY ALL
), wide AS (
  SELECT batch_id, app_name, link_seq,
         max(CASE WHEN tile_key = 'avg_rating' THEN tile_value END) AS avg_rating_text,
         max(CASE WHEN tile_key = 'tile_installs' THEN tile_value END) AS installs,
         max(CASE WHEN tile_key = 'app_size' THEN tile_value END) AS app_size,
         max(CASE WHEN tile_key = 'category' THEN tile_value END) AS category,
         max(CASE WHEN tile_key = 'price' THEN tile_value END) AS price
  FROM piv GROUP BY ALL
)
SELECT batch_id, app_name, link_seq,
  CASE WHEN regexp_matches(avg_rating_text, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(avg_rating_text AS DOUBLE) END AS avg_rating,
  installs,
  CASE WHEN suffix(app_size, 'MB') AND regexp_matches(app_size, '^[0-9]+(\\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(app_size, '^([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) END AS size_mb,
  category, price
FROM wide"""
