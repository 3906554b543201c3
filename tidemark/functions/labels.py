"""Display labels for channel identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.parse import col

# Canonical channel identifiers and their display names.
CHANNEL_LABELS = {
    "google_ads": "Google Ads",
    "meta_ads": "Meta Ads",
    "twitter_ads": "Twitter/X",
    "organic_search": "Organic Search",
    "direct": "Direct",
    "referral": "Referral",
    "appsflyer_organic": "App Organic",
    "appsflyer_paid": "App Paid",
    "app_revenue": "App Revenue",
}


def channel_label(c) -> Column:
    """Known channel -> display name; else title case with '_' as space; empty -> Unknown."""
    raw = col(c)
    key = F.regexp_replace(F.lower(F.trim(raw)), " ", "_")
    mapping = F.create_map(*[F.lit(x) for kv in CHANNEL_LABELS.items() for x in kv])
    fallback = F.initcap(F.regexp_replace(raw, "_", " "))
    return (F.when(raw.isNull() | (raw == ""), F.lit("Unknown"))
            .otherwise(F.coalesce(F.try_element_at(mapping, key), fallback)))
