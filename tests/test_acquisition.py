"""Search terms, countries, social findings, forecasts and install sources on rows made up for the tests."""

import datetime as dt

import numpy as np

from tidemark import jobs
from tidemark.functions.countries import country_codes
from tidemark.plans import acquisition, forecast, marketing, quality

DAY = dt.date(2024, 3, 1)


def test_terms_match_whatever_their_case_and_spacing(spark):
    ads = spark.createDataFrame([(DAY, " Cheap  VPS ", 2.0, 3, 1.0), (DAY, "cheap vps", 1.0, 1, None), (DAY, "  ", 9.0, 9, 9.0),
                                 (DAY, None, 9.0, 9, 9.0), (DAY, "ads only", 1.0, 0, 0.0), (dt.date(2023, 1, 1), "old", 1.0, 1, 1.0)],
                                "date_day date, keyword_text string, spend double, clicks long, conversions double")
    search = spark.createDataFrame([("date_query", DAY, "CHEAP VPS", 1, 10, 2.0), ("date_query", DAY, "cheap\tvps", 3, 20, 4.0),
                                    ("date_page", DAY, "cheap vps", 50, 50, 1.0), ("date_query", DAY, "free", 0, 5, None)],
                                   "dataset string, date_day date, query string, clicks long, impressions long, position double")
    found = {r.term: tuple(r)[1:] for r in acquisition.search_term_overlap(ads, search).collect()}
    assert found == {"cheap vps": ("both", 3.0, 4, 1.0, 4, 30, 3.0, 50.0), "ads only": ("paid_only", 1.0, 0, 0.0, 0, 0, None, 0.0),
                     "free": ("organic_only", 0.0, 0, 0.0, 0, 5, None, 0.0)}


def test_countries_add_up_to_their_sources(spark, odd):
    rows = jobs.country_acquisition_return(spark, odd).collect()
    assert len({r.country_code for r in rows}) == len(rows) and "unknown" in {r.country_code for r in rows}
    in_2024 = "date between '2024-01-01' and '2024-12-31'"
    assert abs(sum(r.installs for r in rows) - jobs.land_install_reports(spark, odd).filter(in_2024).selectExpr("sum(installs)").first()[0]) < 1e-6
    users = jobs.load_dim_user(spark, odd).filter("to_date(registration_ts) between '2024-01-01' and '2024-12-31'")
    assert sum(r.new_users for r in rows) == users.count()
    assert {country_codes(spark)[n] for n in (702, 840, 36)} == {"SG", "US", "AU"}


def test_findings_of_campaigns_accounts_and_all(spark):
    social = spark.createDataFrame([(DAY, "a", "1", 1000, 100, 4, 12.0, 2), (DAY, "a", "2", 100, 100, 1, 1.0, 0), (DAY, "b", "3", 10, 10, 0, 0.0, 0)],
                                   "date date, ad_account_id string, campaign_id string, impressions long, reach long, clicks long, spend double, "
                                   "app_installs long")
    found = lambda rows: {(r.ad_account_id, r.campaign_id, r.finding, r.value and round(r.value, 3)) for r in rows.collect()}
    one = {("a", "1", "low_ctr", 0.4), ("a", "1", "high_frequency", 10.0), ("a", "1", "high_cpi", 6.0), ("a", "1", "low_click_yield", 0.333),
           ("a", "2", "normal", None), ("a", None, "low_ctr", 0.455), ("a", None, "high_frequency", 5.5), ("a", None, "high_cpi", 6.5),
           ("a", None, "low_click_yield", 0.385)}
    together = {("all", None, "low_ctr", 0.45), ("all", None, "high_frequency", 5.286), ("all", None, "high_cpi", 6.5),
                ("all", None, "low_click_yield", 0.385)}
    days = ("2024-01-01", "2024-12-31")
    assert found(marketing.social_ads_recommendations(social, days)) == one | together
    assert found(marketing.social_ads_recommendations(social, days, "a")) == one
    assert marketing.social_ads_recommendations(social.limit(0), days).count() == 0


def test_newest_rows_come_first_and_unreadable_dates_last(spark):
    row = lambda date, query, at: ("date_query", date, query, None, None, None, 1, 1, 0.1, 1.0, dt.datetime(2024, 1, at))
    raw = spark.createDataFrame([row("2024-01-02", "b", 1), row("2024-01-02", "b", 2), row("n/a", "a", 1), row("2024-01-02", None, 1),
                                 row("2024-01-03", "z", 1), row("2024-01-02", "B", 1)],
                                "dataset string, date string, query string, page string, country string, device string, clicks long, "
                                "impressions long, ctr double, position double, extracted_at timestamp")
    found = [(r.date, r.query, r.extracted_at.day) for r in quality.newest_raw_rows(raw, "search_performance").collect()]
    assert found == [("2024-01-03", "z", 1), ("2024-01-02", "B", 1), ("2024-01-02", "b", 2), ("2024-01-02", "b", 1), ("2024-01-02", None, 1), ("n/a", "a", 1)]
    assert quality.newest_raw_rows(raw, "search_performance", 2).count() == 2


def test_forecasts_rest_on_earlier_days_and_beat_last_week(spark, sf001):
    now = {tuple(r)[:3]: r for r in jobs.channel_session_forecast(spark, sf001).collect()}
    before = {tuple(r)[:3]: r for r in jobs.channel_session_forecast(spark, sf001, as_of="2024-12-24").collect()}
    shared = now.keys() & before.keys()
    assert len(shared) * 9 >= len(now) * 8 and all(abs(now[k].forecast - before[k].forecast) < 1e-9 for k in shared)
    tested = [r for r in now.values() if r.actual is not None]
    actual = {k: r.actual for k, r in (before | now).items() if r.actual is not None}
    last = [abs(actual[key] - r.actual) for r in tested
            if (key := (r.session_source, r.session_medium, r.week_start - dt.timedelta(7))) in actual]
    assert len(last) == len(tested) and sum(abs(r.forecast - r.actual) for r in tested) <= sum(last)


def test_a_channel_starts_with_its_first_row(spark):
    web = spark.createDataFrame([("a", "x", dt.date(2024, 12, 20), 70), ("a", "x", dt.date(2024, 12, 28), None), (None, "x", dt.date(2025, 1, 1), 5)],
                                "session_source string, session_medium string, date_day date, sessions long")
    rows = sorted(forecast.channel_session_forecast(web, "2024-12-31").collect(), key=lambda r: r.week_start)
    assert [r.actual for r in rows] == [0] * 6 + [70, 0, None] and [r.forecast for r in rows[:8]] == [0.0] * 7 + [70.0]
    assert rows[-1].week_start == dt.date(2025, 1, 1) and {r.session_source for r in rows} == {"a"}
