"""The post archive and live trends after late copies, replays and restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from regionlens.operators.hashtags import flatten_posts
from regionlens.plans import jobs
from regionlens.schemas import POSTS
from regionlens.sources.readers import TableSet
from regionlens.streaming.live_trends import read_country_trends, start_live_country_trends
from regionlens.streaming.post_archive import add_new_posts, read_post_archive, start_live_post_archive
from tests.compare import same_rows


def made_up_post(i):
    return (i, dt.datetime(2020, 1, 1 + i % 9, i % 24), (None,) if i % 3 else None, ([("Tag%d" % (i % 4),)],))


def deliver(spark, folder, ids):
    spark.createDataFrame([made_up_post(i) for i in ids], POSTS).coalesce(1).write.mode("append").parquet(folder)


def archived(spark, out):
    return sorted(r.id for r in read_post_archive(spark, out).collect())


def test_archive_keeps_each_post_once_over_restarts(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    deliver(spark, source, [])
    deliver(spark, source, [1, 2, 2, 3])
    for ids in ([3, 4, 1], [5], [1, 5, 20], []):
        start_live_post_archive(spark, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        deliver(spark, source, ids)
    start_live_post_archive(spark, source, out, checkpoint).awaitTermination()
    assert archived(spark, out) == [1, 2, 3, 4, 5, 20]
    row = read_post_archive(spark, out).where("id = 20").first()
    assert (row.day, row.country, row.tags, row.located) == (dt.date(2020, 1, 3), None, ["tag0"], True)
    assert {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()} == {f"day=2020-01-0{d}" for d in (2, 3, 4, 5, 6)}


def test_archive_replays_a_batch_without_change(spark, tmp_path):
    out = str(tmp_path / "out")
    for epoch, ids in enumerate([[1, 2], [2, 3, 3], [4]]):
        batch = flatten_posts(spark.createDataFrame([made_up_post(i) for i in ids], POSTS))
        for _ in range(2):  # the second time as after a failure
            add_new_posts(batch, out, epoch)
    assert archived(spark, out) == [1, 2, 3, 4]


@pytest.mark.parametrize("seed", [1, 2])
def test_trends_do_not_depend_on_order_files_or_restarts(spark, sf0001, tmp_path, seed):
    inputs = jobs.Inputs(spark, sf0001)
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    rows = inputs.tables.raw_cases().collect()
    random.Random(seed).shuffle(rows)
    third = len(rows) // 3 + 1
    for start in range(0, len(rows), third):
        spark.createDataFrame(rows[start:start + third], inputs.tables.raw_cases().schema).coalesce(2) \
            .write.mode("append").parquet(source)
        start_live_country_trends(spark, source, inputs.dimension, out, checkpoint,
                                  max_files_per_trigger=1).awaitTermination()
    assert same_rows(read_country_trends(spark, out).collect(), jobs.live_country_trends(spark, sf0001).collect()) is None


def test_archive_of_given_posts_has_every_id_once(spark, sf0001):
    archive = jobs.live_post_archive(spark, sf0001)
    ids = TableSet(spark, sf0001).posts().select("id").distinct().count()
    assert archive.count() == ids == archive.select(F.countDistinct("id")).first()[0]
