"""tidewater: Spark jobs for marketplace, activity-tracker and study data.

The library turns raw business, activity and study tables into checked,
modelled and summarised results.  Every job is a function that takes a
SparkSession plus input DataFrames (or a folder of Parquet tables) and
returns a lazy DataFrame; heavy work stays in Spark plans and only small
matrices of summed products are solved in Python.

Subpackages
-----------
sources    typed table loading, landing-page alignment, quarantine
functions  column expressions and small numeric helpers (distributions)
operators  reusable building blocks: dedup, ingest, rolling means,
           reshaping, regression sums, p-value adjustment, mixed models
plans      the jobs of each domain (marketplace, activity, study)
streaming  Structured Streaming forms of the ingest and KPI jobs
"""

__version__ = "0.1.0"

