"""regionlens: regional analytics over case reports, economy figures and social posts.

The library is a set of DataFrame -> DataFrame operators built from Spark's
built-in functions.  It cleans and types raw case and GDP reports, attaches
countries to regions through a dictionary, ranks and rolls up regions by
absolute and per-capita measures, finds peaks in each country's daily series,
correlates them with economic indicators, and counts hashtags by region and
around a topic.  ``regionlens.plans.jobs`` holds one ready-made job per report;
each takes a SparkSession and the folder that holds the input tables.
"""

__version__ = "0.1.0"
