"""Jobs without reference SQL, checked against plain-Python versions on the collected rows."""

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.intent import INTENT_RULES
from tidemark.plans.context import Warehouse

COMPILED = [(name, [re.compile(p) for p in pats]) for name, pats in INTENT_RULES]


def classify(text: str) -> str:
    q = text.lower().strip()
    for name, patterns in COMPILED:
        if any(p.search(q) for p in patterns):
            return name
    return "Navigational" if len(q.split()) == 1 else "Informational"


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_intent_classification_matches_python_rules(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.text: r.intent for r in jobs.query_intent_classification(spark, root).collect()}
    w = Warehouse(spark, root)
    texts = {r[0] for r in w.raw("search_performance").select("query").collect()} | \
            {r[0] for r in w.raw("ads_keyword_daily").select("keyword_text").collect()}
    texts = {t for t in texts if t}
    assert set(got) == texts
    wrong = {t: (got[t], classify(t)) for t in texts if got[t] != classify(t)}
    assert not wrong


def test_keyword_intent_summary_matches_python(spark, sf001):
    ads = Warehouse(spark, sf001).ads.collect()
    per_kw = defaultdict(lambda: [0.0, 0, 0, 0.0])
    for r in ads:
        acc = per_kw[r.keyword_text]
        acc[0] += r.spend
        acc[1] += r.clicks
        acc[2] += r.impressions
        acc[3] += r.conversions
    per_intent = defaultdict(lambda: [0, 0.0, 0, 0, 0.0])
    for kw, (spend, clicks, impr, conv) in per_kw.items():
        acc = per_intent[classify(kw)]
        acc[0] += 1
        acc[1] += spend
        acc[2] += clicks
        acc[3] += impr
        acc[4] += conv
    got = {r.intent: r for r in jobs.keyword_intent_summary(spark, sf001).collect()}
    assert set(got) == set(per_intent)
    for intent, (n, spend, clicks, impr, conv) in per_intent.items():
        r = got[intent]
        assert r.keywords == n and r.clicks == clicks
        assert math.isclose(r.spend, spend, rel_tol=1e-9)
        assert math.isclose(r.cpa, spend / conv if conv else 0.0, rel_tol=1e-9)
        assert math.isclose(r.ctr, 100.0 * clicks / impr if impr else 0.0, rel_tol=1e-9)


def test_organic_intent_summary_matches_python(spark, sf001):
    rows = Warehouse(spark, sf001).search.filter(F.col("dataset") == "date_query").collect()
    per_q = defaultdict(lambda: [0, 0, []])
    for r in rows:
        if r.query:
            acc = per_q[r.query]
            acc[0] += r.clicks
            acc[1] += r.impressions
            if r.position is not None:
                acc[2].append(r.position)
    per_intent = defaultdict(lambda: [0, 0, 0, []])
    for q, (clicks, impr, pos) in per_q.items():
        if impr >= 3:
            acc = per_intent[classify(q)]
            acc[0] += 1
            acc[1] += clicks
            acc[2] += impr
            acc[3].extend(pos)
    got = {r.intent: r for r in jobs.organic_intent_summary(spark, sf001).collect()}
    assert set(got) == set(per_intent)
    for intent, (n, clicks, impr, pos) in per_intent.items():
        r = got[intent]
        assert (r.queries, r.clicks, r.impressions) == (n, clicks, impr)
        assert math.isclose(r.avg_position, sum(pos) / len(pos), rel_tol=1e-9)


def test_campaign_day_pivot_matches_python(spark, sf001):
    social = Warehouse(spark, sf001).social.collect()
    spend = defaultdict(float)
    names, days = set(), set()
    for r in social:
        spend[(r.date, r.campaign_name)] += r.spend
        names.add(r.campaign_name)
        days.add(r.date)
    out = jobs.campaign_day_pivot(spark, sf001).collect()
    assert len(out) == (max(days) - min(days)).days + 1
    for row in out:
        for name in names:
            assert math.isclose(row[name], spend.get((row.date, name), 0.0), abs_tol=1e-9)


def test_insight_sentences_one_per_change(spark, sf001):
    changes = jobs.change_detection(spark, sf001).collect()
    sentences = jobs.insight_sentences(spark, sf001).collect()
    assert sorted(r.metric for r in sentences) == sorted(r.metric for r in changes)
    for r in sentences:
        assert r.sentence and ("rose" in r.sentence or "fell" in r.sentence)


def test_recommendations_fire_only_past_their_thresholds(spark, sf001):
    for r in jobs.report_recommendations(spark, sf001).collect():
        assert r.value is not None
        assert (r.value < r.threshold) or (r.value > r.threshold)
        assert r.recommendation


def test_geo_clusters_cover_countries(spark, sf001):
    out = jobs.geo_clusters(spark, sf001).collect()
    countries = {r[0] for r in Warehouse(spark, sf001).web.select("country").distinct().collect() if r[0]}
    assert {r.country for r in out} == countries
    for r in out:
        assert 1 <= len(r.top_countries.split(", ")) <= 3


def test_install_country_day_pivot_matches_python(spark, sf001):
    rows = [r for r in Warehouse(spark, sf001).installs.collect() if r.date.year == 2024]
    totals = defaultdict(float)
    daily = defaultdict(float)
    for r in rows:
        totals[r.country] += r.installs or 0.0
        daily[(r.date, r.country)] += r.installs or 0.0
    top = [c for c, _ in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:15]]
    out = jobs.install_country_day_pivot(spark, sf001)
    assert out.columns == ["date", *top]
    for row in out.collect():
        for c in top:
            assert math.isclose(row[c], daily.get((row.date, c), 0.0), abs_tol=1e-9)


def test_persona_profiles_scaled_between_zero_and_one(spark, sf001):
    out = jobs.traffic_persona_profiles(spark, sf001).collect()
    assert out and sum(r.sources for r in out) == jobs.traffic_behavior_clusters(spark, sf001).count()
    for r in out:
        for c in ("sessions_scaled", "bounce_rate_scaled", "new_user_ratio_scaled"):
            assert 0.0 <= r[c] <= 1.0


def test_social_campaign_metadata(spark):
    from tidemark.plans.landing import land_social_campaign_metadata
    # Campaign settings made up for the test.
    df = spark.createDataFrame(
        [("c1", "Launch", "ACTIVE", "APP_INSTALLS", "2500", None, ((["SG", "MY"],),))],
        "campaign_id string, campaign_name string, status string, objective string, "
        "daily_budget string, lifetime_budget string, "
        "targeting struct<geo_locations:struct<countries:array<string>>>")
    r = land_social_campaign_metadata(df).first()
    assert (r.daily_budget, r.lifetime_budget, r.target_countries) == (25.0, None, "SG,MY")


def _median(values):
    v = sorted(values)
    if not v:
        return None
    mid = (len(v) - 1) / 2
    lo, hi = v[int(math.floor(mid))], v[int(math.ceil(mid))]
    return lo + (hi - lo) * (mid - math.floor(mid))


def test_monthly_cohort_summary_matches_python(spark, sf001):
    base = jobs.user_cohort_base(spark, sf001).collect()
    groups = defaultdict(list)
    for r in base:
        groups[r.cohort_month].append(r)
    got = {r.cohort_start: r for r in jobs.cohort_summary(spark, sf001, granularity="month").collect()}
    assert set(got) == set(groups)
    for month, users in groups.items():
        r = got[month]
        n = len(users)
        paid = [u.days_to_paid for u in users if u.days_to_paid is not None]
        assert (r.cohort_size, r.paid) == (n, len(paid))
        assert r.paid_rate == float(Decimal(100 * len(paid) / n).quantize(Decimal("0.1"), ROUND_HALF_UP))
        assert r.median_days_to_paid == _median(paid)


def test_monthly_active_retention_matches_python(spark, sf001):
    base = {r.user_id: r.cohort_month for r in jobs.user_cohort_base(spark, sf001).collect()}
    sizes = defaultdict(int)
    for m in base.values():
        sizes[m] += 1
    active = defaultdict(set)
    for r in Warehouse(spark, sf001).user_daily_activity.select("user_id", "activity_date").collect():
        if r.user_id in base:
            m = base[r.user_id]
            period = (r.activity_date.year * 12 + r.activity_date.month) - (m.year * 12 + m.month)
            if 0 <= period <= 12:
                active[(m, period)].add(r.user_id)
    got = {(r.cohort_start, r.period): r.retained for r in
           jobs.cohort_retention_matrix(spark, sf001, granularity="month").collect()}
    assert got == {k: len(v) for k, v in active.items()}
