"""Ad breakdowns and descriptions on a few made-up rows with results worked out by hand."""

import datetime as dt

from tidemark import jobs
from tidemark.plans import audience

SEGMENTS = ("segment string, date string, campaign_id long, hour int, country_criterion_id string, location_type string, "
            "impressions long, clicks long, cost_micros long, conversions double, extracted_at timestamp")
T1, T2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 3)


def test_hours_take_the_newest_extraction_and_the_earliest_best_hour(spark):
    row = lambda hour, n, clicks, at=T1, date="2024-01-05", kind="hour": (kind, date, 1, hour, None, None, n, clicks, 2_000_000, None, at)
    rows = spark.createDataFrame([row(0, 10, 5), row(0, 20, 5, T2), row(0, 20, 5, T2), row(7, 10, 5), row(9, 0, 0), row(None, 99, 99),
                                  row(9, 9, 9, date="2023-01-05"), row(7, 9, 9, kind="country")], SEGMENTS)
    found = {r.hour: tuple(r)[1:] for r in audience.ads_hourly_breakdown(rows).collect()}
    assert found == {0: (20, 5, 2.0, 0.0, 0.25, True, False), 7: (10, 5, 2.0, 0.0, 0.5, False, True), 9: (0, 0, 2.0, 0.0, 0.0, False, False)}


def test_countries_sum_both_location_types(spark):
    row = lambda country, kind, clicks: ("country", "2024-01-05", 1, None, country, kind, 10, clicks, 1_000_000, 1.0, T1)
    rows = spark.createDataFrame([row("2702", "LOCATION_OF_PRESENCE", 2), row("2702", "AREA_OF_INTEREST", 1), row("9", "AREA_OF_INTEREST", 1),
                                  row(None, "AREA_OF_INTEREST", 50)], SEGMENTS)
    found = sorted(map(tuple, audience.ads_geo_breakdown(rows).collect()))
    assert found == [("2702", "Singapore", 20, 3, 2.0, 2.0, 75.0), ("9", "Unknown (9)", 10, 1, 1.0, 1.0, 25.0)]


def test_campaigns_are_judged_by_their_mean_bounce_rate(spark):
    day = dt.date(2024, 3, 1)
    web = spark.createDataFrame([(day, "spring", "cpc", 10, 30, 0.9), (day, "spring", "cpc", None, None, 0.7), (day, "(not set)", "cpc", 5, 5, 0.1),
                                 (day, None, "email", 0, 4, None), (day, "fall", None, 4, 4, 0.25)],
                                "date_day date, session_campaign_name string, session_medium string, sessions long, screen_page_views long, bounce_rate double")
    found = {r.session_campaign_name: (r.sessions, r.page_views, r.pages_per_session, r.intent_match) for r in audience.campaign_intent_match(web).collect()}
    assert found == {"spring": (10, 30, 3.0, "Poor Match"), None: (0, 4, 0.0, "Fair"), "fall": (4, 4, 1.0, "Good Match")}


def test_audiences_share_the_spend_of_their_breakdown(spark, sf0001):
    rows = jobs.social_audience_breakdown(spark, sf0001).collect()
    shares = {}
    for r in rows:
        shares[r.breakdown] = shares.get(r.breakdown, 0) + r.spend_share_pct
    assert shares and all(abs(s - 100) < 1e-6 for s in shares.values())
    one = jobs.social_audience_breakdown(spark, sf0001, ad_account_id="none").count()
    assert one == 0


def test_entities_have_the_name_of_their_latest_row(spark, workdir):
    ads = spark.createDataFrame([("2024-01-01", 1, 10, "old", 5, "shoes", "EXACT", T2), ("2024-01-02", 1, 10, "new", 5, "shoes", "BROAD", T1),
                                 ("2024-01-02", 1, 10, "mew", 5, "shoes", "BROAD", T1), ("2024-01-02", 2, 10, "x", 5, "hats", None, T1)],
                                "date string, campaign_id long, ad_group_id long, ad_group_name string, keyword_id long, keyword_text string, "
                                "keyword_match_type string, extracted_at timestamp")
    social = spark.createDataFrame([(dt.date(2024, 1, 1), "c", "s", "set", "a", "ad", T1)],
                                   "date date, campaign_id string, adset_id string, adset_name string, ad_id string, ad_name string, extracted_at timestamp")
    tables = audience.ad_entity_dimensions(ads, social)
    found = {tuple(r)[:5] for r in audience.write_entity_dimensions(tables, workdir).collect()}
    assert found == {("ad_group", "1", "10", "mew", None), ("ad_group", "2", "10", "x", None), ("keyword", "10", "5", "hats", None),
                     ("adset", "c", "s", "set", None), ("ad", "s", "a", "ad", None)}
