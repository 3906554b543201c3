"""Declared schemas of the raw tables.

Exports arrive with every field as text; extracts arrive typed by the API.
Reading with a declared schema (never inference) keeps jobs stable when a file
is empty, a column is all null, or a later file carries extra columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACTION_LIST = T.ArrayType(_schema(("action_type", S), ("value", S)))
REFERENCED_LIST = T.ArrayType(_schema(("type", S), ("id", S)))

SCHEMAS: dict[str, T.StructType] = {
    "app_users": _schema(("user_id", S), ("created_date", S), ("registration_ip", S),
                         ("source_file", S), ("source_row", L)),
    "app_activity": _schema(("user_id", S), ("created_date", S), ("type", S), ("title", S),
                            ("source_file", S), ("source_row", L)),
    "app_payments": _schema(("user_id", S), ("created_date", S), ("purpose", S), ("amount", S),
                            ("points", S), ("source_file", S), ("source_row", L)),
    "point_moves": _schema(("user_id", S), ("created_date", S), ("type", S), ("point_amount", S),
                           ("source_file", S), ("source_row", L)),
    "bonus_redeems": _schema(("user_id", S), ("file_kind", S), ("created_date", S),
                             ("activated_date", S), ("promo_type", S), ("point", S),
                             ("source_file", S), ("source_row", L)),
    "ip_lookups": _schema(("ip", S), ("country_code", S), ("country_name", S), ("status", S),
                          ("looked_up_at", TS)),
    "ads_keyword_daily": _schema(("date", S), ("campaign_id", L), ("campaign_name", S),
                                 ("campaign_status", S), ("campaign_type", S), ("ad_group_id", L),
                                 ("ad_group_name", S), ("keyword_id", L), ("keyword_text", S),
                                 ("keyword_match_type", S), ("device", S), ("impressions", L),
                                 ("clicks", L), ("cost_micros", L), ("conversions", D),
                                 ("conversions_value", D), ("extracted_at", TS)),
    "social_ad_insights": _schema(("date", DT), ("ad_account_id", S), ("campaign_id", S),
                                  ("campaign_name", S), ("adset_id", S), ("adset_name", S),
                                  ("ad_id", S), ("ad_name", S), ("impressions", L), ("reach", L),
                                  ("clicks", L), ("spend", D), ("actions", ACTION_LIST),
                                  ("action_values", ACTION_LIST), ("extracted_at", TS)),
    "search_performance": _schema(("dataset", S), ("date", S), ("query", S), ("page", S),
                                  ("country", S), ("device", S), ("clicks", L),
                                  ("impressions", L), ("ctr", D), ("position", D),
                                  ("extracted_at", TS)),
    "web_traffic": _schema(("date", S), ("session_source", S), ("session_medium", S),
                           ("session_campaign_name", S), ("landing_page", S),
                           ("device_category", S), ("country", S), ("sessions", S),
                           ("total_users", S), ("new_users", S), ("bounce_rate", S),
                           ("screen_page_views", S), ("average_session_duration", S),
                           ("event_count", S), ("extracted_at", TS)),
    "install_reports": _schema(("date", DT), ("country", S), ("platform", S), ("app_id", S),
                               ("agency", S), ("media_source", S), ("campaign", S),
                               ("impressions", D), ("clicks", D), ("installs", D),
                               ("sessions", D), ("loyal_users", D), ("total_revenue", D),
                               ("total_cost", D), ("user_sign_up_unique_users", D),
                               ("af_purchase_event_counter", D), ("extracted_at", TS)),
    "posts": _schema(("tweet_id", S), ("author_id", S), ("username", S), ("text", S),
                     ("created_at", S), ("in_reply_to_user_id", S),
                     ("referenced_tweets", REFERENCED_LIST), ("impressions", I), ("likes", I),
                     ("retweets", I), ("replies", I), ("quotes", I), ("bookmarks", I),
                     ("lang", S), ("fetched_at", TS)),
}

APP_EXPORTS = ("app_users", "app_activity", "app_payments", "point_moves", "bonus_redeems")
EXTRACTS = ("ads_keyword_daily", "social_ad_insights", "search_performance", "web_traffic",
            "install_reports", "posts")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Extracts whose later deliveries may carry new metric columns (added, not rejected).
WIDENING = {"install_reports"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema.

    For tables that may widen, columns outside the declared schema are kept
    (merged across files, cast to double) after the declared ones. An app-log
    export keeps only the columns that any of its files has, so that a load can
    refuse it instead of filling a missing column with NULL.
    """
    path = table_path(root, name)
    if name in APP_EXPORTS:
        there = set(spark.read.option("mergeSchema", "true").parquet(path).columns)
        return spark.read.schema(T.StructType([f for f in SCHEMAS[name] if f.name in there])).parquet(path)
    if name not in WIDENING:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    declared = SCHEMAS[name]
    known = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in merged.columns
             else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields]
    extra = [F.col(c).cast("double").alias(c) for c in merged.columns if c not in declared.names]
    return merged.select(*known, *extra)


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A landed extract in Parquet, JSON lines or CSV at any path, read with its declared schema.

    CSV suits the all-text extracts only (exports, web analytics); nested
    extracts (social insights, posts) land as Parquet or JSON.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)


class RawTables(Mapping):
    """The raw tables of a folder by name, each opened when it is asked for.

    A missing or unreadable table so fails where it is used, not before.
    """

    def __init__(self, spark: SparkSession, root: str, names=None, change=None):
        self.spark, self.root = spark, root
        self.names, self.change = tuple(names or SCHEMAS), change or (lambda name, df: df)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        return self.change(name, read_table(self.spark, self.root, name))

    def __iter__(self):
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or SCHEMAS)}


# Points packages sold: code, cash in SGD, points credited (144 points per SGD).
POINTS_PACKAGES = [("SGD50", 50, 7200), ("SGD100", 100, 14400), ("SGD200", 200, 28800),
                   ("SGD500", 500, 72000)]


def points_packages(spark: SparkSession) -> DataFrame:
    """The reference table of points packages."""
    rows = [(code, cash, pts) for code, cash, pts in POINTS_PACKAGES]
    df = spark.createDataFrame(rows, "package_code string, cash_amount_sgd int, points_amount bigint")
    return df.select("package_code", F.col("cash_amount_sgd").cast("decimal(12,2)").alias("cash_amount_sgd"),
                     "points_amount", F.lit(144).cast("decimal(12,2)").alias("points_per_sgd"))


def tables_with_data(spark: SparkSession, root: str, names=None) -> DataFrame:
    """For each table: does it exist under ``root`` and hold at least one row."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for name in names or SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        exists = bool(path.getFileSystem(conf).exists(path))
        has_rows = exists and bool(read_table(spark, root, name).limit(1).count())
        rows.append((name, exists, has_rows))
    return spark.createDataFrame(rows, "table_name string, table_exists boolean, has_data boolean")
