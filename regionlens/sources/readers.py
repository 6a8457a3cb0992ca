"""Readers of the raw inputs.

Raw reports are read as text by header name: Parquet with a declared string
schema, or delimited text with a header and no inference.  An explicit schema
on a CSV reader binds by position, so delimited files are read as strings and
their columns picked by name.  A value in quotes may hold anything, line breaks
included, and a quote in it is doubled; a delimited file is therefore read by one
task, and a large feed should come in many files.  JSON feeds are read with a declared schema that
names only the fields the jobs use.  Every reader takes any Hadoop-compatible
path or glob.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regionlens import schemas

_DELIMITERS = {"csv": ",", "tsv": "\t"}


def delimited_options(fmt: str) -> dict:
    """Options for reading and writing text of the format without loss, except
    that null and empty values are one."""
    return {"header": True, "sep": _DELIMITERS[fmt], "quote": '"', "escape": '"', "multiLine": True,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_text_table(spark: SparkSession, path: str, schema: T.StructType,
                    fmt: str = "parquet") -> DataFrame:
    """Read the columns of ``schema`` by name from a Parquet, CSV, TSV or JSON source."""
    names = schema.fieldNames()
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt in _DELIMITERS:
        raw = spark.read.csv(path, inferSchema=False, **delimited_options(fmt))
        return raw.select(*names)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported format: {fmt}")


def read_case_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw daily case reports: country, date and the four metrics, as text."""
    return read_text_table(spark, path, schemas.RAW_CASES, fmt)


def read_case_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw daily case reports with all columns of the feed, as text."""
    return read_text_table(spark, path, schemas.CASE_FEED, fmt)


def read_gdp_years(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw yearly economy rows: name, year and two GDP figures, as text."""
    return read_text_table(spark, path, schemas.RAW_ECONOMY, fmt)


def read_region_dict(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Region dictionary records: name and an array of member countries."""
    return read_text_table(spark, path, schemas.REGION_DICT, fmt)


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Nested social posts, declaring only id, created_at, place.country and
    entities.hashtags[].text, so nested-column pruning skips the rest."""
    return read_text_table(spark, path, schemas.POSTS, fmt)


def read_borders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_text_table(spark, path, schemas.BORDERS, fmt)


def read_landlocked(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_text_table(spark, path, schemas.LANDLOCKED, fmt)


def read_age_cases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_text_table(spark, path, schemas.AGE_CASES, fmt)


class TableSet:
    """The input tables of one data set, stored as ``<folder>/<name>.<format>``.

    Table names: daily_cases, gdp_years, region_dict, posts, country_borders,
    landlocked and age_cases.  ``formats`` gives the format (parquet, csv, tsv
    or json) of tables that aren't stored as ``fmt``.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 formats: Mapping[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.formats = dict(formats or {})

    def format_of(self, name: str) -> str:
        return self.formats.get(name, self.fmt)

    def file_name(self, name: str) -> str:
        return f"{name}.{self.format_of(name)}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.file_name(name)}"

    def stream_source(self, name: str) -> tuple[str, str | None]:
        """(path, file-name filter) for streaming a table.  The path is a glob
        that only this table matches, so a single file and a folder of part
        files are read the same way."""
        if self.format_of(name) != "parquet":
            raise ValueError(f"streams read Parquet, and {name} is stored as {self.format_of(name)}")
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]", None

    def _read(self, reader, name: str) -> DataFrame:
        return reader(self.spark, self.path(name), self.format_of(name))

    def raw_cases(self) -> DataFrame:
        return self._read(read_case_reports, "daily_cases")

    def case_feed(self) -> DataFrame:
        return self._read(read_case_feed, "daily_cases")

    def raw_economy(self) -> DataFrame:
        return self._read(read_gdp_years, "gdp_years")

    def region_dict(self) -> DataFrame:
        return self._read(read_region_dict, "region_dict")

    def posts(self) -> DataFrame:
        return self._read(read_posts, "posts")

    def borders(self) -> DataFrame:
        return self._read(read_borders, "country_borders")

    def landlocked(self) -> DataFrame:
        return self._read(read_landlocked, "landlocked")

    def age_cases(self) -> DataFrame:
        return self._read(read_age_cases, "age_cases")
