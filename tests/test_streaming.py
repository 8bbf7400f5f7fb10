"""Streaming jobs end with the batch results and survive restarts."""

import os
import shutil
import tempfile

import pytest

from apptrail import jobs
from apptrail.sources import part_tables
from apptrail.streaming import jobs as S


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stream_root(data_dir, scale):
    """A folder whose tables are folders of several files, so the streams
    read them in several micro-batches and in an order unrelated to time."""
    import pyarrow.parquet as pq
    src = os.path.join(data_dir, scale)
    root = tempfile.mkdtemp(prefix="apptrail-stream-")
    for name in ("page_snapshots", "rating_loads", "changelog_entries"):
        t = pq.read_table(os.path.join(src, f"{name}.parquet"))
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        n = t.num_rows
        step = max(1, n // 4)
        for i, start in enumerate(range(n - step if n > step else 0, -1, -step)):
            pq.write_table(t.slice(start, step), os.path.join(root, f"{name}.parquet", f"part-{i:03d}.parquet"))
        if n > step and n % step:
            pq.write_table(t.slice(0, n % step), os.path.join(root, f"{name}.parquet", "part-999.parquet"))
    for name in ("developer_list", "series_payloads", "info_tiles", "star_rows"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def test_latest_rating_stream_equals_batch(spark, data_dir):
    root = stream_root(data_dir, "sf0.01")
    out = tempfile.mkdtemp()
    got = S.stream_latest_rating(spark, root, out, files_per_trigger=1)
    assert rows(got) == rows(jobs.latest_rating_per_app(spark, os.path.join(data_dir, "sf0.01")))
    # a restart with the same checkpoint processes nothing new and keeps the table
    assert rows(S.stream_latest_rating(spark, root, out, files_per_trigger=1)) == rows(got)


@pytest.mark.parametrize("most", [1, 32])
def test_install_milestone_stream_equals_batch(spark, data_dir, monkeypatch, most):
    merge = part_tables.merge_epochs
    monkeypatch.setattr(part_tables, "merge_epochs", lambda *args: merge(*args, most=most))
    root = stream_root(data_dir, "sf0.01")
    got = S.stream_install_milestones(spark, root, files_per_trigger=1)
    assert rows(got) == rows(jobs.install_milestones(spark, os.path.join(data_dir, "sf0.01")))


def test_rating_history_stream_restart_adds_no_rows(spark, data_dir):
    root = stream_root(data_dir, "sf0.001")
    out = tempfile.mkdtemp()
    first = S.stream_rating_history(spark, root, out)
    n = first.count()
    assert n > 0
    again = S.stream_rating_history(spark, root, out)
    assert again.count() == n
    assert again.select("snapshot_id", "item_seq").distinct().count() == n


def test_merged_parts_keep_rows_and_stay_few(spark, tmp_path):
    path, combine = str(tmp_path), lambda parts: parts.groupBy("k").agg({"v": "max"}).toDF("k", "v")
    for epoch in range(7):
        for _ in range(2):  # each batch is run twice, as after a restart
            part_tables.write_epoch(spark.createDataFrame([(epoch % 2, epoch)], "k int, v int"), path, epoch)
            part_tables.merge_epochs(spark, path, combine, most=3)
        assert len(part_tables.listed(spark, path)) <= 4
    assert rows(combine(part_tables.read_epochs(spark, path))) == [(0, 6), (1, 5)]
