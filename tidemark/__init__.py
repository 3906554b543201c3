"""tidemark: marketing and product analytics on Spark.

Raw app-log exports and advertising, search, web, install and social extracts
are typed into landed tables, loaded into a user star schema and daily marts,
unified into one daily channel fact, and answered through a named-metric layer,
cohort, funnel, change-detection, data-quality, scoring and Spark ML jobs.

Every job is a function from DataFrames to a DataFrame built from Spark's own
expressions, joins, aggregations and windows, so Catalyst plans it and it runs
unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
