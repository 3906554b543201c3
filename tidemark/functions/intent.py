"""Rule-based search intent: ordered word rules, first matching class wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.parse import col

# Intent classes in priority order, each with its whole-word patterns.
INTENT_RULES = [
    ("Transactional", [
        r"\b(buy|purchase|order|shop|cart|checkout|add to cart)\b",
        r"\b(price|pricing|cost|cheap|affordable|discount|coupon|deal|promo)\b",
        r"\b(free trial|subscribe|sign up|register|download|install)\b",
        r"\b(hire|book|reserve|appointment|schedule)\b",
        r"\b(for sale|in stock|delivery|shipping)\b",
    ]),
    ("Commercial Investigation", [
        r"\b(best|top|review|reviews|rating|ratings|comparison)\b",
        r"\b(vs|versus|compare|compared|alternative|alternatives)\b",
        r"\b(worth it|pros and cons|recommendation|should i)\b",
        r"\b(which|better|premium|professional|enterprise)\b",
    ]),
    ("Informational", [
        r"\b(how to|how do|how does|how can|how is)\b",
        r"\b(what is|what are|what does|what do)\b",
        r"\b(why|when|where|who)\b",
        r"\b(guide|tutorial|tips|learn|explain|meaning|definition)\b",
        r"\b(example|examples|template|sample|use case)\b",
    ]),
    ("Navigational", [
        r"\b(login|log in|sign in|signin|dashboard|account|portal)\b",
        r"\b(official|website|site|homepage|app|application)\b",
        r"\b(contact|support|help desk|customer service)\b",
    ]),
    ("Local", [
        r"\b(near me|nearby|closest|nearest)\b",
        r"\b(directions|location|address|hours|open now|map)\b",
        r"\b(in \w+ city|in \w+ town|local)\b",
    ]),
]

INTENTS = [name for name, _ in INTENT_RULES]
# Unicode-aware word characters and boundaries, as Python's re module uses.
_UNICODE = "(?U)"


def intent_of(text) -> Column:
    """Intent class of a query or keyword as a native CASE expression."""
    q = F.lower(F.trim(col(text)))
    expr = None
    for name, patterns in INTENT_RULES:
        cond = q.rlike(_UNICODE + "|".join(patterns))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    words = F.size(F.filter(F.split(q, _UNICODE + r"\s+"), lambda w: w != ""))
    return expr.when(words == 1, F.lit("Navigational")).otherwise(F.lit("Informational"))
