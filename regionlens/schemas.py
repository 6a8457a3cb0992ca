"""Declared schemas of the raw inputs and of the prepared tables.

Raw case and economy reports arrive as text; every column is read as a string
by its header name and typed once, at ingest.  Nested feeds are read with a
schema that declares only the fields the jobs use, which spares an inference
pass and lets the reader prune the rest.
"""

from pyspark.sql import types as T

# Region given to a located post whose country no dictionary lists.
NOT_FOUND = "Country Not Found"

CASE_METRICS = ("total_cases", "total_cases_per_million", "new_cases", "new_cases_per_million")

RAW_CASES = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("country", "date", *CASE_METRICS)])

# All columns of the case feed, in its order.
CASE_FEED = T.StructType([T.StructField(name, T.StringType()) for name in (
    "country", "iso_code", "date", "total_cases", "new_cases", "total_cases_per_million",
    "new_cases_per_million", "total_deaths", "new_deaths")])

RAW_ECONOMY = T.StructType(
    [T.StructField(name, T.StringType())
     for name in ("name", "year", "gdp_currentprices", "gdp_percap_currentprices")])

REGION_DICT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("countries", T.ArrayType(T.StringType())),
])

HASHTAG = T.StructType([T.StructField("text", T.StringType())])

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))])),
])

BORDERS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("neighbor", T.StringType()),
])

LANDLOCKED = T.StructType([T.StructField("country", T.StringType())])

AGE_CASES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("new_cases", T.DoubleType()),
])

CASES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, T.DoubleType()) for m in CASE_METRICS],
])

ECONOMY = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("current_prices_gdp", T.DoubleType()),
    T.StructField("gdp_per_capita", T.DoubleType()),
])

PANEL_COLUMNS = ("year", "region", "country", "current_prices_gdp", "gdp_per_capita",
                 "total_cases", "new_cases", "new_cases_per_million",
                 "total_cases_per_million", "date")
