"""Delivered install reports, the reporting layer and the monthly report."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import install_files, marketing, reporting
from tidemark.plans.context import Warehouse

DELIVERIES = "app_id string, platform string, pulled_at timestamp, body string"


def at(day):
    return dt.datetime(2024, 1, day)


def test_reports_are_read_by_their_own_header_and_replaced_by_key(spark, workdir):
    """Made-up reports: quoted line breaks, a moved and a new column, a revised line, and no date column."""
    old = 'Date,Country,Campaign (c),Installs,Average eCPI\r\n2024-01-01,SG,"a, ""b""\r\nc",5,1.5\r\n2024-01-01,,N/A,7,N/A\r\nTotal,SG,x,9,9\r\n'
    new = 'Installs,Date,Campaign (c),Country,Loyal Users/Installs,deposit / retry (Event counter)\n8,2024-01-01,,,0.5,2\n'
    first = spark.createDataFrame([("id1", "ios", at(3), old), ("id1", "ios", at(2), old.replace(",5,", ",4,")), ("id1", "ios", at(4), "a,b\n1,2"),
                                   ("id1", "ios", at(4), None), ("id1", "ios", at(4), "")], DELIVERIES)
    second = spark.createDataFrame([("id1", "ios", at(5), new)], DELIVERIES)

    def numbers(table):
        return sorted((r.country, r.campaign, r.measure, r.value) for r in install_files.measures_as_rows(table).collect())

    quoted = [("SG", 'a, "b"\r\nc', "avg_ecpi", 1.5), ("SG", 'a, "b"\r\nc', "installs", 5.0)]
    assert numbers(install_files.load_install_report_files(first, workdir + "/t")) == [
        ("(unknown)", "(none)", "installs", 7.0), *quoted]
    revised = [("(unknown)", "(none)", m, v) for m, v in (("deposit_per_retry_event_counter", 2.0), ("installs", 8.0), ("loyal_users_per_install", 0.5))]
    for _ in range(2):  # loading it again changes nothing
        assert numbers(install_files.load_install_report_files(second, workdir + "/t")) == sorted(revised + quoted)
    assert install_files.measures_as_rows(install_files.load_install_report_files(first.limit(0), workdir + "/none")).count() == 0


def test_reporting_layer_agrees_with_the_extracts_and_survives_a_missing_one(spark, sf0001, workdir):
    w = Warehouse.open(spark, sf0001)

    def missing():
        raise FileNotFoundError("web")

    landed = {"ads": lambda: w.ads, "social": lambda: w.social, "search": lambda: w.search, "web": missing}
    first, again = ({r.table_name: r for r in reporting.publish_reporting_layer(spark, landed, workdir).collect()} for _ in range(2))
    assert first == again
    assert {n for n, r in first.items() if r.row_count is None} == {"fact_web_daily", "fact_web_traffic"}
    clicks = sum(df.agg(F.sum("clicks")).first()[0] for df in (w.ads, w.social))
    assert first["fact_paid_daily"].clicks == first["fact_paid_adgroup_daily"].clicks == clicks
    assert first["dim_gads_campaign"].row_count == w.ads.select("campaign_id").distinct().count()


def test_monthly_report_repeats_what_its_jobs_say(spark, sf0001, workdir):
    path = os.path.join(workdir, "report.md")
    found = {(r.section, r.item, r.measure): r.value for r in jobs.write_performance_report(spark, sf0001, "2024-02", output=path).collect()}
    dates = ("2024-02-01", "2024-02-29")
    for name, value in jobs.platform_kpis(spark, sf0001, dates).first().asDict().items():
        assert found["summary", "total", name] == float(value)
    assert {i for s, i, _ in found if s == "funnel"} == {"signup", "verified", "first_server", "paid"}
    text = open(path).read()
    assert text.startswith("# App performance, 2024-02-01 to 2024-02-29") and "## recommendations" in text


def test_account_kpis_by_hand(spark):
    rows = [("2024-02-01", "a", 100, 50, 10, 5.0, 2, 1, 20.0), ("2024-01-01", "a", 50, 50, 0, 0.0, 0, 0, 0.0), ("2024-02-02", "b", 100, 50, 30, 5.0, 0, 0, 0.0),
            ("2023-01-01", "c", 1, 1, 1, 1.0, 1, 1, 1.0)]
    social = spark.createDataFrame(rows, "date string, ad_account_id string, impressions long, reach long, clicks long, spend double, "
                                         "app_installs long, purchases long, purchase_value double").withColumn("date", F.to_date("date"))
    periods = ("2024-02-01", "2024-02-29"), ("2024-01-01", "2024-01-31")
    found = {(r.ad_account_id, r.kpi): (r.current, r.previous, r.delta_pct) for r in marketing.social_account_kpis(social, *periods).collect()}
    assert {a for a, _ in found} == {"a", "b", "all"}
    assert found["a", "impressions"] == (100.0, 50.0, 100.0) and found["all", "ctr"] == (20.0, 0.0, None)
    assert found["a", "roas"] == (4.0, 0.0, None) and found["b", "cpi"] == (0.0, 0.0, None) and found["all", "cpm"][0] == 50.0
    assert {r.ad_account_id for r in marketing.social_account_kpis(social, *periods, "b").collect()} == {"b"}
