"""Binding of a folder of raw tables to the landed, loaded and mart frames.

Frames are built lazily and once per context, so a report that needs the user
dimension, the ledger and the account state shares their plans; Spark reuses
identical exchanges inside one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import applogs, landing, marts
from tidemark.sources.tables import read_table


class Warehouse:
    """All derived tables of one raw folder, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @staticmethod
    def open(spark: SparkSession, root: str) -> "Warehouse":
        """A published warehouse if ``root`` holds one, else the raw tables under ``root``.

        Business time is UTC: the session time zone is pinned so that dates of
        timestamps do not depend on where the driver runs.
        """
        from tidemark.sources import store
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        run = store.current_version_path(spark, root)
        return PublishedWarehouse(spark, root, run) if run else Warehouse(spark, root)

    @property
    def raw_root(self) -> str:
        """The folder holding the raw tables this warehouse is built from."""
        return self.root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.raw_root, name)

    # landed extracts
    @cached_property
    def ads(self) -> DataFrame:
        return landing.land_ads_keyword_daily(self.raw("ads_keyword_daily"))

    @cached_property
    def social(self) -> DataFrame:
        return landing.land_social_ad_insights(self.raw("social_ad_insights"))

    @cached_property
    def search(self) -> DataFrame:
        return landing.land_search_performance(self.raw("search_performance"))

    @cached_property
    def web(self) -> DataFrame:
        return landing.land_web_traffic(self.raw("web_traffic"))

    @cached_property
    def installs(self) -> DataFrame:
        return landing.land_install_reports(self.raw("install_reports"))

    @cached_property
    def posts(self) -> DataFrame:
        return landing.land_posts(self.raw("posts"))

    # app-log star schema
    @cached_property
    def dim_user(self) -> DataFrame:
        return applogs.load_dim_user(self.raw("app_users"), self.raw("bonus_redeems"),
                                     self.raw("ip_lookups"))

    @cached_property
    def activity(self) -> DataFrame:
        return applogs.load_user_activity(self.raw("app_activity"))

    @cached_property
    def topups(self) -> DataFrame:
        return applogs.load_payment_topups(self.raw("app_payments"))

    @cached_property
    def ledger(self) -> DataFrame:
        return applogs.load_points_ledger(self.raw("app_payments"), self.raw("point_moves"),
                                          self.raw("bonus_redeems"))

    @cached_property
    def account_state(self) -> DataFrame:
        return applogs.refresh_user_account_state(self.dim_user, self.activity, self.ledger)

    # marts
    @cached_property
    def user_daily_activity(self) -> DataFrame:
        return marts.build_user_daily_activity(self.activity)

    @cached_property
    def user_daily_points(self) -> DataFrame:
        return marts.build_user_daily_points(self.ledger, self.topups)

    @cached_property
    def platform_daily(self) -> DataFrame:
        return marts.build_platform_daily_overview(self.dim_user, self.user_daily_activity,
                                                   self.user_daily_points)

    @cached_property
    def platform_weekly(self) -> DataFrame:
        return marts.build_platform_weekly_overview(self.platform_daily)

    # unified channel fact
    @cached_property
    def exec_daily(self) -> DataFrame:
        from tidemark.plans.exec_fact import exec_daily_fact
        return exec_daily_fact(self.ads, self.social, self.search, self.installs,
                               self.platform_daily)


class PublishedWarehouse(Warehouse):
    """Tables of a published warehouse run, read from their month-partitioned files.

    Raw tables are still read, from the folder the run was built from, when a
    job needs them (checks and intent rules over the raw extracts); every
    derived table comes from the published run.
    """

    def __init__(self, spark: SparkSession, root: str, run_path: str):
        super().__init__(spark, root)
        self.run_path = run_path

    def _t(self, name: str, keep_month: bool = False) -> DataFrame:
        from tidemark.plans.publish import read_table as read_published
        return read_published(self.spark, self.run_path, name, keep_month)

    @property
    def raw_root(self) -> str:
        from tidemark.plans.publish import SOURCE
        from tidemark.sources import store
        return store.read_text(self.spark, f"{self.run_path}/{SOURCE}")

    ads = cached_property(lambda self: self._t("ads_keyword_daily"))
    social = cached_property(lambda self: self._t("social_ad_insights"))
    search = cached_property(lambda self: self._t("search_performance"))
    web = cached_property(lambda self: self._t("web_traffic"))
    installs = cached_property(lambda self: self._t("install_reports"))
    posts = cached_property(lambda self: self._t("posts"))
    dim_user = cached_property(lambda self: self._t("dim_user"))
    activity = cached_property(lambda self: self._t("fact_user_activity"))
    topups = cached_property(lambda self: self._t("fact_payment_topup"))
    ledger = cached_property(lambda self: self._t("fact_points_ledger"))
    account_state = cached_property(lambda self: self._t("user_account_state").drop("as_of_ts"))
    user_daily_activity = cached_property(lambda self: self._t("user_daily_activity"))
    user_daily_points = cached_property(lambda self: self._t("user_daily_points"))
    platform_daily = cached_property(lambda self: self._t("platform_daily_overview"))
    platform_weekly = cached_property(lambda self: self._t("platform_weekly_overview"))
    exec_daily = cached_property(lambda self: self._t("exec_daily_fact", keep_month=True))
