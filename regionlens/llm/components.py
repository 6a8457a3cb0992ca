"""Connected components of a graph held as a table of links.

Links contract to stars around each component's smallest member by alternating
two steps: every vertex hands its larger neighbours to its smallest one, then
its smaller neighbours.  Each step is a pre-aggregated minimum and a join, so a
vertex with very many links is never gathered in one task, and nothing but
counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.settings import new_work_dir

SALTS = 32


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back: later steps
    survive lost executors without computing it again."""
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def first_with_same(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(doc_id, first)`` for each row of ``rows`` whose keys also stand with a
    smaller ``doc_id``, the smallest being ``first``.  Large groups are dealt
    out over ``SALTS`` tasks."""
    firsts = rows.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.where("first < last").drop("last").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(firsts, [*keys, "salt"]).where("doc_id > first").select("doc_id", "first").distinct()


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links ``(a, b)`` with ``a > b``."""
    if larger:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    met = links.join(least, "a")
    if larger:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of longs, the vertices that are not the smallest of
    their component: ``(vertex, component)``, where ``component`` is the
    smallest vertex reachable.  Direction, repeats and loops don't matter."""
    links = saved(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while before[0]:
        links = saved(spark, _hand_over(_hand_over(links, True), False), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
