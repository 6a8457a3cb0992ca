"""Rate gaps between neighbouring countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regionlens.operators.topk import top_n
from regionlens.settings import new_work_dir
from regionlens.sources.sinks import saved


def latest_rate(cases_r: DataFrame, metric: str = "total_cases_per_million") -> DataFrame:
    """Per country, ``metric`` on its newest date with a non-null value; the
    largest value when that date has several -> (country, rate)."""
    return (cases_r.where(F.col(metric).isNotNull())
            # A plain maximum first: it hashes the raw rows, a struct would have them sorted.
            .groupBy("country", "date").agg(F.max(metric).alias(metric))
            .groupBy("country")
            .agg(F.max(F.struct("date", metric)).alias("_latest"))
            .select("country", F.col(f"_latest.{metric}").alias("rate")))


def border_pairs(borders: DataFrame) -> DataFrame:
    """Unordered pairs of distinct bordering countries, each once
    -> (country_a, country_b) with country_a < country_b."""
    return (borders.where(F.col("country") != F.col("neighbor"))
            .select(F.least("country", "neighbor").alias("country_a"),
                    F.greatest("country", "neighbor").alias("country_b"))
            .distinct())


def border_rate_gaps(cases_r: DataFrame, borders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` bordering pairs with the largest absolute gap in latest rate
    -> (country_a, country_b, gap)."""
    rates = latest_rate(cases_r)
    a = rates.select(F.col("country").alias("country_a"), F.col("rate").alias("rate_a"))
    b = rates.select(F.col("country").alias("country_b"), F.col("rate").alias("rate_b"))
    gaps = (border_pairs(borders).join(a, "country_a").join(b, "country_b")
            .select("country_a", "country_b",
                    F.abs(F.col("rate_a") - F.col("rate_b")).alias("gap")))
    return top_n(gaps, (F.col("gap").desc(), F.col("country_a"), F.col("country_b")), n)


def landlocked_rate_gaps(cases_r: DataFrame, borders: DataFrame, landlocked: DataFrame,
                         n: int = 5) -> DataFrame:
    """The ``n`` landlocked countries with the largest gap in latest rate to
    any neighbour -> (country, max_gap).  Borders count in both directions."""
    pairs = border_pairs(borders)
    edges = (pairs.select(F.col("country_a").alias("country"), F.col("country_b").alias("neighbor"))
             .unionByName(pairs.select(F.col("country_b").alias("country"),
                                       F.col("country_a").alias("neighbor"))))
    rates = latest_rate(cases_r)
    own = rates.select("country", F.col("rate").alias("own_rate"))
    other = rates.select(F.col("country").alias("neighbor"), F.col("rate").alias("neighbor_rate"))
    gaps = (edges.join(landlocked.select("country").distinct(), "country", "left_semi")
            .join(own, "country").join(other, "neighbor")
            .groupBy("country")
            .agg(F.max(F.abs(F.col("own_rate") - F.col("neighbor_rate"))).alias("max_gap")))
    return top_n(gaps, (F.col("max_gap").desc(), F.col("country")), n)


def border_steps(spark: SparkSession, cases_r: DataFrame, borders: DataFrame) -> DataFrame:
    """How many borders lie between each country and the ones with the earliest
    first case -> (country, first_case, steps); ``steps`` is null where no chain
    of borders leads.

    One join a step finds the neighbours not reached before.  Each step is
    written under the work folder, so the plan doesn't grow with their number."""
    first = (cases_r.where(F.col("new_cases") > 0).groupBy("country").agg(F.min("date").alias("first_case")))
    pairs = border_pairs(borders)
    links = saved(spark, pairs.unionByName(pairs.select(F.col("country_b").alias("country_a"),
                                                        F.col("country_a").alias("country_b"))), "border-links")
    first = saved(spark, first, "first-cases")
    folder, step = new_work_dir(spark, "border-steps"), 0
    earliest = first.agg(F.min("first_case").alias("first_case"))
    next_ones = first.join(F.broadcast(earliest), "first_case", "left_semi").select("country")
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("step", T.IntegerType())])
    while True:
        next_ones.write.parquet(f"{folder}/step={step}")
        steps = spark.read.schema(schema).parquet(folder)
        newest = steps.where(F.col("step") == step)
        if newest.isEmpty():
            break
        next_ones = (newest.join(links, newest["country"] == links["country_a"])
                     .select(F.col("country_b").alias("country")).distinct()
                     .join(steps.select("country"), "country", "left_anti"))
        step += 1
    named = borders.select("country").unionByName(borders.select(F.col("neighbor").alias("country")))
    every = first.select("country").unionByName(named).where(F.col("country").isNotNull()).distinct()
    return (every.join(first, "country", "left").join(steps, "country", "left")
            .select("country", "first_case", F.col("step").alias("steps")))
