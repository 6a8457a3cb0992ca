"""Streams stopped part-way and restarted from their checkpoint end with the
batch result: nothing lost, nothing counted twice, late rows handled."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from regionlens.operators.hashtags import flatten_posts, post_regions, tag_counts
from regionlens.operators.prepare import region_dimension
from regionlens.plans import jobs
from regionlens.sources.readers import read_region_dict
from regionlens.streaming.live_hashtags import read_hashtag_counts, start_live_hashtag_counts
from regionlens.streaming.live_totals import read_region_totals, start_live_region_totals
from tests.compare import same_rows


def _split(table: pa.Table, folder: str, parts: int, start: int = 0) -> None:
    size = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * size, size), os.path.join(folder, f"part-{start + k:03d}.parquet"))
        time.sleep(0.05)  # distinct modification times keep file order


def test_live_region_totals_restart_and_late_rows(spark, sf001):
    cases = pq.read_table(os.path.join(sf001, "daily_cases.parquet"))
    dimension = region_dimension(read_region_dict(spark, os.path.join(sf001, "region_dict.parquet")))
    work = tempfile.mkdtemp(prefix="live-totals-")
    source, out, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    half = cases.num_rows // 2
    _split(cases.slice(0, half), source, 2)
    start_live_region_totals(spark, source, dimension, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _split(cases.slice(half), source, 2, start=2)
    # A late report for an old date with a huge total must change nothing
    # (made-up row for the test).
    country = cases.column("country")[0].as_py()
    late = pa.table({name: [None] for name in cases.column_names}, schema=cases.schema)
    late = late.set_column(late.schema.get_field_index("country"), "country", pa.array([country]))
    late = late.set_column(late.schema.get_field_index("date"), "date", pa.array(["2020-01-23"]))
    late = late.set_column(late.schema.get_field_index("total_cases"), "total_cases", pa.array(["999999999"]))
    pq.write_table(late, os.path.join(source, "part-999.parquet"))
    start_live_region_totals(spark, source, dimension, out, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = jobs.live_region_totals(spark, sf001).collect()
    assert same_rows(read_region_totals(spark, out).collect(), expected) is None


def test_live_hashtag_counts_restart_matches_batch(spark, sf001):
    posts = pq.read_table(os.path.join(sf001, "posts.parquet"))
    dimension = region_dimension(read_region_dict(spark, os.path.join(sf001, "region_dict.parquet")))
    work = tempfile.mkdtemp(prefix="live-tags-")
    source, out, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    third = posts.num_rows // 3
    _split(posts.slice(0, third), source, 2)
    start_live_hashtag_counts(spark, source, dimension, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = read_hashtag_counts(spark, out).count()
    assert first > 0
    _split(posts.slice(third), source, 3, start=2)
    start_live_hashtag_counts(spark, source, dimension, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A third run with nothing new must leave the counts unchanged.
    start_live_hashtag_counts(spark, source, dimension, out, ckpt).awaitTermination()
    batch = tag_counts(post_regions(flatten_posts(spark.read.parquet(os.path.join(sf001, "posts.parquet"))),
                                    dimension), ["region"])
    assert same_rows(read_hashtag_counts(spark, out).collect(), batch.collect()) is None


def test_stream_jobs_read_tables_stored_as_folders(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("daily_cases", "region_dict", "posts"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert same_rows(jobs.live_region_totals(spark, folder).collect(),
                     jobs.live_region_totals(spark, sf0001).collect()) is None
    assert same_rows(jobs.live_hashtag_counts(spark, folder).collect(),
                     jobs.live_hashtag_counts(spark, sf0001).collect()) is None
