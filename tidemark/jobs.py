"""Entry points: one function per job, taking a SparkSession and a folder.

The folder holds either the raw tables (one ``<table>.parquet`` each) or a
warehouse published by ``tidemark.plans.publish``; ``Warehouse.open`` tells
them apart.

Each returns the job's result as a lazy DataFrame with the documented columns.
Parameters (date ranges as ISO text pairs, dimensions, metric names, breakdowns)
are keyword arguments with the defaults of the standard reports; the functions
in ``tidemark.plans`` take DataFrames for other compositions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.countries import country_codes
from tidemark.plans import (acquisition, app_reports, applogs, audience, changes, cohorts, executive, forecast, intent,
                            landing, marketing, metrics, web)
from tidemark.plans.context import Warehouse

YEAR = ("2024-01-01", "2024-12-31")
DEC = ("2024-12-01", "2024-12-31")
NOV = ("2024-11-01", "2024-11-30")
LAST_30 = ("2024-12-02", "2024-12-31")
PRIOR_30 = ("2024-11-02", "2024-12-01")
Q4 = ("2024-10-01", "2024-12-31")


def _work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for what a job writes, under spark.checkpoint.dir; a local one in local mode only."""
    import tempfile
    import uuid

    from tidemark.session import checkpoint_dir
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="tidemark-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An extract that only one report reads."""
    from tidemark.sources.tables import table_path
    return spark.read.parquet(table_path(_w(spark, root).raw_root, name))


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.open(spark, root)


# ---------------------------------------------------------------- landing
def land_ads_keyword_daily(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).ads


def land_social_ad_insights(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).social


def land_search_performance(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).search


def land_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).web


def land_install_reports(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).installs


def land_posts(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).posts


# ---------------------------------------------------------------- app-log loads
def validate_app_exports(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return applogs.validate_app_exports(w.raw("app_users"), w.raw("app_activity"),
                                        w.raw("app_payments"), w.raw("point_moves"),
                                        w.raw("bonus_redeems"))


def load_dim_user(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).dim_user


def enrich_user_country(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return applogs.enrich_user_country(w.dim_user, w.raw("ip_lookups"))


def load_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).activity


def load_payment_topups(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).topups


def load_points_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).ledger


def ledger_quarantine(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return applogs.ledger_quarantine(w.raw("app_payments"), w.raw("point_moves"),
                                     w.raw("bonus_redeems"))


def refresh_user_account_state(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).account_state


# ---------------------------------------------------------------- marts
def build_user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).user_daily_activity


def build_user_daily_points(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).user_daily_points


def build_platform_daily_overview(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).platform_daily


def build_platform_weekly_overview(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).platform_weekly


def platform_weekly_change(spark: SparkSession, root: str) -> DataFrame:
    return app_reports.platform_weekly_change(_w(spark, root).platform_weekly)


# ---------------------------------------------------------------- app reports
def country_performance(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.country_performance(w.dim_user, w.topups, date_range)


def repeat_payers(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return app_reports.repeat_payers(_w(spark, root).topups, date_range)


def engagement_analysis(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.engagement_analysis(w.dim_user, w.user_daily_activity, w.activity,
                                           w.account_state, date_range)


def platform_kpis(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.platform_kpis(w.dim_user, w.activity, w.topups, w.ledger, date_range)


def daily_revenue_trend(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.daily_revenue_trend(w.dim_user, w.topups, w.ledger, date_range)


def user_demographics_split(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.user_demographics_split(w.dim_user, w.account_state, date_range)


def user_location_distribution(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return app_reports.user_location_distribution(_w(spark, root).dim_user, date_range)


def top_users(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return app_reports.top_users(w.account_state, w.dim_user)


def payer_segments(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return app_reports.payer_segments(w.dim_user, w.topups)


def package_mix(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return app_reports.package_mix(_w(spark, root).topups, date_range)


def ltv_distribution(spark: SparkSession, root: str) -> DataFrame:
    return app_reports.ltv_distribution(_w(spark, root).topups)


def approx_ltv_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return app_reports.approx_ltv_quantiles(_w(spark, root).topups)


def monetization_kpis(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.monetization_kpis(w.dim_user, w.topups, w.account_state, date_range)


def activation_bottleneck(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.activation_bottleneck(w.dim_user, w.account_state, w.topups, date_range)


def signup_funnel(spark: SparkSession, root: str, current=LAST_30, previous=PRIOR_30) -> DataFrame:
    w = _w(spark, root)
    return app_reports.signup_funnel(w.dim_user, w.account_state, w.topups, current, previous)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return app_reports.approx_daily_active_users(_w(spark, root).activity)


# ---------------------------------------------------------------- cohorts
def _base(w: Warehouse) -> DataFrame:
    return cohorts.user_cohort_base(w.dim_user, w.activity, w.topups)


def _users(w: Warehouse) -> DataFrame:
    return cohorts.cohort_users(w.dim_user, w.activity, w.topups)


def user_cohort_base(spark: SparkSession, root: str) -> DataFrame:
    return _base(_w(spark, root))


def cohort_summary(spark: SparkSession, root: str, granularity="week",
                   min_cohort_size=1) -> DataFrame:
    return cohorts.cohort_summary(_base(_w(spark, root)), granularity, min_cohort_size)


def cohort_conversion_curves(spark: SparkSession, root: str, granularity="week", max_days=90,
                             bucket_days=7, min_cohort_size=1) -> DataFrame:
    return cohorts.cohort_conversion_curves(_base(_w(spark, root)), granularity, max_days,
                                            bucket_days, min_cohort_size)


def time_to_convert(spark: SparkSession, root: str, stage="paid", max_days=90) -> DataFrame:
    return cohorts.time_to_convert(_base(_w(spark, root)), stage, max_days)


def cohort_retention_matrix(spark: SparkSession, root: str, granularity="week", metric="active",
                            max_periods=12, min_cohort_size=1) -> DataFrame:
    w = _w(spark, root)
    return cohorts.cohort_retention_matrix(_base(w), w.user_daily_activity, w.topups,
                                           granularity, metric, max_periods, min_cohort_size)


def country_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.country_cohort_summary(_users(_w(spark, root)), 1)


def country_conversion_curves(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.country_conversion_curves(_users(_w(spark, root)))


def country_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return cohorts.country_retention_by_month(_users(w), w.user_daily_activity)


def activation_curve_all_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.activation_curve_all_cohorts(_base(_w(spark, root)))


# ---------------------------------------------------------------- channel fact and metrics
def exec_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).exec_daily.drop("month")


def metric_query(spark: SparkSession, root: str,
                 metric_names=("spend", "clicks", "conversions", "revenue", "cpa", "roas", "ctr"),
                 dims=("channel",), date_range=Q4, filters=None) -> DataFrame:
    return metrics.metric_query(_w(spark, root).exec_daily, list(metric_names), list(dims),
                                date_range, filters)


def metric_period_comparison(spark: SparkSession, root: str,
                             metric_names=("spend", "conversions", "revenue", "cpa"),
                             current=DEC, previous=NOV, dims=("channel",),
                             comparison=None) -> DataFrame:
    """``comparison`` ('previous', 'wow', 'mom' or 'yoy') derives the previous range."""
    if comparison:
        previous = metrics.comparison_period(current, comparison)
    return metrics.metric_period_comparison(_w(spark, root).exec_daily, list(metric_names),
                                            current, previous, list(dims))


def metric_daily_trend(spark: SparkSession, root: str, metric_names=("spend", "revenue", "roas"),
                       date_range=YEAR, dims=("channel",)) -> DataFrame:
    return metrics.metric_daily_trend(_w(spark, root).exec_daily, list(metric_names), date_range,
                                      list(dims))


def channel_efficiency(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return executive.channel_efficiency(_w(spark, root).exec_daily, date_range)


def channel_mix_over_time(spark: SparkSession, root: str) -> DataFrame:
    return executive.channel_mix_over_time(_w(spark, root).exec_daily)


def executive_kpi_tiles(spark: SparkSession, root: str, current=LAST_30) -> DataFrame:
    w = _w(spark, root)
    return executive.executive_kpi_tiles(w.exec_daily, w.web, current)


def target_tracking(spark: SparkSession, root: str, date_range=DEC, targets=None) -> DataFrame:
    return executive.target_tracking(_w(spark, root).exec_daily, date_range,
                                     targets or executive.DEFAULT_TARGETS)


def acquisition_funnel(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return executive.acquisition_funnel(_w(spark, root).exec_daily, date_range)


def combined_channel_trend(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return executive.combined_channel_trend(w.exec_daily, w.web)


def period_insights(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return executive.period_insights(w.exec_daily, w.web, LAST_30)


def risk_signals(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return executive.risk_signals(w.exec_daily, w.web, LAST_30)


def change_detection(spark: SparkSession, root: str, current=DEC, previous=NOV) -> DataFrame:
    return changes.change_detection(_w(spark, root).exec_daily, current, previous)


def change_drivers(spark: SparkSession, root: str, current=DEC, previous=NOV) -> DataFrame:
    return changes.change_drivers(_w(spark, root).exec_daily, current, previous)


def insight_sentences(spark: SparkSession, root: str) -> DataFrame:
    return changes.insight_sentences(_w(spark, root).exec_daily, DEC, NOV)


# ---------------------------------------------------------------- marketing
def ads_kpis_daily(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.ads_kpis_daily(_w(spark, root).ads, date_range)


def ads_breakdown(spark: SparkSession, root: str, date_range=YEAR, breakdown="keyword_text",
                  top_k=20) -> DataFrame:
    return marketing.ads_breakdown(_w(spark, root).ads, date_range, breakdown, top_k)


def campaign_efficiency_score(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.campaign_efficiency_score(_w(spark, root).ads, date_range)


def campaigns_needing_attention(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.campaigns_needing_attention(_w(spark, root).ads, date_range)


def social_ads_breakdown(spark: SparkSession, root: str, date_range=YEAR,
                         breakdown="campaign_id") -> DataFrame:
    return marketing.social_ads_breakdown(_w(spark, root).social, date_range, breakdown)


def campaign_day_pivot(spark: SparkSession, root: str) -> DataFrame:
    return marketing.campaign_day_pivot(_w(spark, root).social)


def install_breakdown(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.install_breakdown(_w(spark, root).installs, date_range)


def mobile_install_funnel(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.mobile_install_funnel(_w(spark, root).installs, date_range)


def search_kpis_top_queries(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.search_kpis_top_queries(_w(spark, root).search, date_range)


def posts_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return marketing.posts_daily_metrics(_w(spark, root).posts)


def posts_top_by_metric(spark: SparkSession, root: str, metric="likes") -> DataFrame:
    return marketing.posts_top_by_metric(_w(spark, root).posts, metric)


# ---------------------------------------------------------------- web
def web_executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return web.web_executive_kpis(_w(spark, root).web, DEC, NOV)


def traffic_quality_score(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return web.traffic_quality_score(_w(spark, root).web, date_range)


def landing_page_opportunity(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return web.landing_page_opportunity(_w(spark, root).web, date_range)


def web_segments(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return web.web_segments(_w(spark, root).web, date_range)


def web_trend_diagnosis(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return web.web_trend_diagnosis(_w(spark, root).web, date_range)


def web_what_changed(spark: SparkSession, root: str) -> DataFrame:
    return web.web_what_changed(_w(spark, root).web, DEC, NOV)


def web_funnel(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return web.web_funnel(_w(spark, root).web, date_range)


def session_duration_buckets(spark: SparkSession, root: str) -> DataFrame:
    return web.session_duration_buckets(_w(spark, root).web)


def engagement_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    return web.engagement_rolling_means(_w(spark, root).web)


# ---------------------------------------------------------------- intent
def query_intent_classification(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return intent.query_intent_classification(w.raw("search_performance"),
                                              w.raw("ads_keyword_daily"))


def organic_intent_summary(spark: SparkSession, root: str) -> DataFrame:
    return intent.organic_intent_summary(_w(spark, root).search)


def keyword_intent_summary(spark: SparkSession, root: str) -> DataFrame:
    return intent.keyword_intent_summary(_w(spark, root).ads)


def report_recommendations(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.report_recommendations(w.dim_user, w.activity, w.topups, w.ledger,
                                              w.account_state, date_range)


# ---------------------------------------------------------------- quality
def _raw(w: Warehouse) -> dict[str, DataFrame]:
    from tidemark.plans.quality import TABLES
    return {t: w.raw(t) for t in TABLES}


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import quality
    return quality.table_inventory(_raw(_w(spark, root)))


def freshness_check(spark: SparkSession, root: str, as_of: str = "2025-01-02") -> DataFrame:
    from tidemark.plans import quality
    return quality.freshness_check(_raw(_w(spark, root)), as_of)


def key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import quality
    return quality.key_uniqueness_check(_raw(_w(spark, root)))


def null_rate_check(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    from tidemark.plans import quality
    return quality.null_rate_check(_raw(_w(spark, root)), threshold)


def dedupe_extract_report(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import quality
    return quality.dedupe_extract_report(_w(spark, root).raw("ads_keyword_daily"))


# ---------------------------------------------------------------- loads
def run_app_log_etl(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the app-log warehouse build: every table's row count, nothing written."""
    from tidemark.plans import etl
    from tidemark.sources.tables import RawTables
    return etl.run_app_log_etl(spark, RawTables(spark, Warehouse.open(spark, root).raw_root),
                               dry_run=True)


# ---------------------------------------------------------------- machine learning
def keyword_performance_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.keyword_performance_clusters(_w(spark, root).ads)


def traffic_behavior_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.traffic_behavior_clusters(_w(spark, root).web)


def geo_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.geo_clusters(_w(spark, root).web)


def engagement_decline_features(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.engagement_decline_features(_w(spark, root).web)


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.churn_risk_model(_w(spark, root).web)


# ---------------------------------------------------------------- streaming
def activity_stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the activity exports under ``root``; state lives under spark.checkpoint.dir."""
    from tidemark.streaming.activity_stream import activity_stream_daily_counts as run
    from tidemark.sources.tables import table_path
    source = table_path(Warehouse.open(spark, root).raw_root, "app_activity")
    return run(spark, source, _work_dir(spark, "activity-stream"))


# ---------------------------------------------------------------- further reports
def search_country_device_breakdown(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.search_country_device_breakdown(_w(spark, root).search, date_range)


def web_metric_query(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return metrics.metric_query(_w(spark, root).web, ["sessions", "users", "bounce_rate"],
                                ["session_source"], date_range)


def organic_metric_trend(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return metrics.metric_query(metrics.search_totals_view(_w(spark, root).search),
                                ["organic_clicks", "avg_position"], ["date_day"], date_range)


def cohort_retention_monthly_paid(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return cohorts.cohort_retention_matrix(_base(w), w.user_daily_activity, w.topups,
                                           "month", "paid", 12, 1)


def ads_device_breakdown(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.ads_breakdown(_w(spark, root).ads, date_range, "device", 20)



def ad_campaign_dimension(spark: SparkSession, root: str) -> DataFrame:
    return landing.dim_ad_campaigns(_w(spark, root).ads)


def install_daily_events(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.install_daily_events(_w(spark, root).installs, date_range)


def new_vs_returning(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return web.new_vs_returning(_w(spark, root).web, date_range)


def peak_days(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return app_reports.peak_days(w.dim_user, w.topups, w.web, date_range)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import quality
    return quality.quality_gate(_raw(_w(spark, root)), "2025-01-02", 0.01)


def source_age_levels(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import quality
    return quality.source_age_levels(_raw(_w(spark, root)), "2025-01-02")


def table_has_data(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.sources.tables import tables_with_data
    return tables_with_data(spark, Warehouse.open(spark, root).raw_root)



def traffic_persona_profiles(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.traffic_persona_profiles(_w(spark, root).web)


def install_country_day_pivot(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return marketing.install_country_day_pivot(_w(spark, root).installs, date_range)



def warehouse_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Grain of every landed, loaded and mart table (built lazily or read when published)."""
    from tidemark.plans import quality
    w = _w(spark, root)
    frames = {"ads_keyword_daily": w.ads, "social_ad_insights": w.social,
              "search_performance": w.search, "web_traffic": w.web, "install_reports": w.installs,
              "posts": w.posts, "dim_user": w.dim_user, "fact_user_activity": w.activity,
              "fact_payment_topup": w.topups, "fact_points_ledger": w.ledger,
              "user_account_state": w.account_state, "user_daily_activity": w.user_daily_activity,
              "user_daily_points": w.user_daily_points, "platform_daily_overview": w.platform_daily,
              "platform_weekly_overview": w.platform_weekly, "exec_daily_fact": w.exec_daily}
    return quality.warehouse_grain_check(frames)


# ---------------------------------------------------------------- ads by hour, place and audience
def ads_hourly_breakdown(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return audience.ads_hourly_breakdown(_extract(spark, root, "ads_segments"), date_range)


def ads_geo_breakdown(spark: SparkSession, root: str, date_range=YEAR,
                      country_names=audience.COUNTRY_NAMES) -> DataFrame:
    return audience.ads_geo_breakdown(_extract(spark, root, "ads_segments"), date_range, country_names)


def social_audience_breakdown(spark: SparkSession, root: str, date_range=YEAR, ad_account_id=None) -> DataFrame:
    return audience.social_audience_breakdown(_extract(spark, root, "social_ad_breakdowns"), date_range, ad_account_id)


def campaign_intent_match(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return audience.campaign_intent_match(_w(spark, root).web, date_range)


def ad_entity_dimensions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write one dimension table for each level under ``output`` and return them all."""
    w = _w(spark, root)
    tables = audience.ad_entity_dimensions(w.raw("ads_keyword_daily"), w.raw("social_ad_insights"))
    return audience.write_entity_dimensions(tables, output or _work_dir(spark, "ad-dimensions"))


def social_account_kpis(spark: SparkSession, root: str, current=LAST_30, previous=PRIOR_30, ad_account_id=None) -> DataFrame:
    return marketing.social_account_kpis(_w(spark, root).social, current, previous, ad_account_id)


# ---------------------------------------------------------------- more models
def churn_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.churn_feature_importance(_w(spark, root).web)


def technology_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.technology_clusters(_extract(spark, root, "web_technology"))


def traffic_cluster_map(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.traffic_cluster_map(_w(spark, root).web)


# ---------------------------------------------------------------- written reports and tables
def land_install_report_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load the delivered reports into the typed table under ``output`` and return its numbers."""
    from tidemark.plans import install_files
    table = install_files.load_install_report_files(_extract(spark, root, "install_report_files"),
                                                    output or _work_dir(spark, "install-reports"))
    return install_files.measures_as_rows(table)


def publish_reporting_layer(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the reporting tables under ``output`` and return their control totals."""
    from tidemark.plans import reporting
    w = _w(spark, root)
    landed = {"ads": lambda: w.ads, "social": lambda: w.social, "search": lambda: w.search, "web": lambda: w.web}
    return reporting.publish_reporting_layer(spark, landed, output or _work_dir(spark, "reporting"))


def write_performance_report(spark: SparkSession, root: str, month: str = "2024-12", date_range=None,
                             output: str | None = None) -> DataFrame:
    """Write one month's report, or that of a (first day, last day) pair, and return its numbers."""
    from tidemark.operators.lineage import reuse
    from tidemark.plans import reporting
    w, days = _w(spark, root), date_range or reporting.month_range(month)
    users, activity, topups, ledger, state = map(reuse, (w.dim_user, w.activity, w.topups, w.ledger, w.account_state))
    numbers = reporting.performance_report(users, activity, w.user_daily_activity, topups, ledger, state, days)
    advice = app_reports.report_recommendations(users, activity, topups, ledger, state, days)
    return reporting.write_performance_report(numbers, advice, f"App performance, {days[0]} to {days[1]}",
                                              output or _work_dir(spark, "performance-report") + ".md")


def event_engagement(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    return web.event_engagement(_extract(spark, root, "events"), date_range)


def search_term_overlap(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return acquisition.search_term_overlap(w.ads, w.search, date_range)


def country_acquisition_return(spark: SparkSession, root: str, date_range=YEAR) -> DataFrame:
    w = _w(spark, root)
    return acquisition.country_acquisition_return(
        _extract(spark, root, "ads_segments"), _extract(spark, root, "social_ad_breakdowns"), w.installs, w.dim_user, w.topups,
        country_codes(spark), date_range)


def social_ads_recommendations(spark: SparkSession, root: str, date_range=LAST_30, ad_account_id=None) -> DataFrame:
    return marketing.social_ads_recommendations(_w(spark, root).social, date_range, ad_account_id)


def newest_raw_rows(spark: SparkSession, root: str, table: str = "search_performance", limit: int = 100) -> DataFrame:
    from tidemark.plans import quality
    return quality.newest_raw_rows(_w(spark, root).raw(table), table, limit)


def app_source_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.plans import ml
    return ml.app_source_clusters(_w(spark, root).raw("install_reports"))


def channel_session_forecast(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    return forecast.channel_session_forecast(_w(spark, root).web, as_of)
