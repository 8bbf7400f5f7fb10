"""Readers of the input tables and the exported developer sheet."""

import tempfile

from apptrail import jobs
from apptrail.operators.discovery import filter_enabled_seeds
from apptrail.sources.tables import scan_seed_list


def test_exported_sheet_with_quotes_and_long_notes(spark):
    # a made-up sheet export: quoted note with a comma and a line break
    text = ('batch_id,url,scrape,note\n'
            '1,https://play.example.org/store/apps/developer?id=Acme+Apps ,enable,"priority, check\nlater"\n'
            '2,https://play.example.org/store/apps/developer?id=Other,Enable,\n'
            '3,,enable,\n')
    d = tempfile.mkdtemp(prefix="apptrail-sheet-")
    with open(f"{d}/sheet.csv", "w") as f:
        f.write(text)
    seeds = scan_seed_list(spark, f"{d}/sheet.csv")
    assert seeds.count() == 3
    assert sorted(r.batch_id for r in filter_enabled_seeds(seeds).collect()) == [1, 3]
    assert seeds.where("batch_id = 1").first().note == "priority, check\nlater"


def test_wide_history_columns_hold_the_pivoted_values(spark, sf001):
    wide = jobs.download_history_wide(spark, sf001)
    tiles = jobs.pivot_info_tiles(spark, sf001)
    keys = {r.tile_key for r in tiles.select("tile_key").distinct().collect()}
    assert keys <= set(wide.columns) and "star_5" in wide.columns
    assert wide.count() == jobs.download_history_build(spark, sf001).count()
    k = "avg_rating"
    joined = (wide.select("batch_id", "app_name", "link_seq", k).distinct()
              .join(tiles.where(f"tile_key = '{k}'"), ["batch_id", "app_name", "link_seq"]))
    assert joined.where(f"{k} <> tile_value").count() == 0 and joined.count() > 0
