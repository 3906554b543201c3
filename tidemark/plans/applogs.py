"""App-log warehouse: user dimension and activity, top-up and points-ledger facts.

The five exports (customers, activity, payments, point moves, bonus
redemptions) arrive as text, one row per file line, with repeated lines and
late rows in later files. Every load is a projection of its export: rows a load
cannot use are dropped by declared rules (and counted by the validation job),
everything else is kept, repeats included.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import (POINTS_PER_SGD, blank_to_null, package_code,
                                      parse_amount_sgd, parse_int, parse_ts)
from tidemark.operators.keys import latest_per_key

# Required columns of each export: a load stops if any is missing.
REQUIRED_COLUMNS = {
    "app_users": ["user_id", "created_date", "registration_ip", "source_file", "source_row"],
    "app_activity": ["user_id", "created_date", "type", "title", "source_file", "source_row"],
    "app_payments": ["user_id", "created_date", "purpose", "amount", "points", "source_file",
                     "source_row"],
    "point_moves": ["user_id", "created_date", "type", "point_amount", "source_file",
                    "source_row"],
    "bonus_redeems": ["user_id", "file_kind", "created_date", "activated_date", "promo_type",
                      "point", "source_file", "source_row"],
}

ID_EPOCH_SHIFT = 1 << 50


class MissingColumnsError(ValueError):
    """An export lacks required columns; nothing may be loaded from it."""


def surrogate_id(epoch: int = 0) -> Column:
    """Unique bigint per row of one load run.

    ``monotonically_increasing_id`` is unique across partitions and, taken
    right after the scan, is recomputed identically if a task is retried. The
    load epoch in the high bits keeps ids of a later reload of one file apart
    from ids already stored.
    """
    return F.lit(epoch * ID_EPOCH_SHIFT).cast("bigint") + F.monotonically_increasing_id()


def missing_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    missing = []
    for name, required in REQUIRED_COLUMNS.items():
        if name not in tables:
            missing.extend((name, c) for c in required)
            continue
        have = set(tables[name].columns)
        missing.extend((name, c) for c in required if c not in have)
    return missing


def missing_in_files(table: DataFrame, required: list[str]) -> list[tuple[str, str]]:
    """(file, column) for every required column that a delivered Parquet file lacks.

    Reading fills such a column with NULL, so only files in which a column has no value at all can
    lack it. One aggregation finds them, and their own schemas tell.
    """
    files = table.inputFiles()
    if len(files) < 2 or not all(file.endswith(".parquet") for file in files):  # the schema is that of the only file
        return []
    counts = table.groupBy(F.input_file_name().alias("file")).agg(*[F.count(c).alias(c) for c in required])
    suspects = counts.filter(F.least(*required) == 0).select("file").collect()
    found = []
    for (file,) in suspects:
        there = table.sparkSession.read.parquet(unquote(file)).columns
        found += [(file, c) for c in required if c not in there]
    return found


def require_columns(tables: dict[str, DataFrame]) -> None:
    """Stop if an export, or a single one of its files, lacks a required column."""
    missing = missing_columns(tables)
    if not missing:
        missing = [(f"{name} ({file})", c) for name, required in REQUIRED_COLUMNS.items()
                   for file, c in missing_in_files(tables[name], required)]
    if missing:
        listing = ", ".join(f"{t}.{c}" for t, c in missing)
        raise MissingColumnsError(f"exports lack required columns: {listing}")


# ---------------------------------------------------------------- user dimension

def latest_ip_countries(ip_lookups: DataFrame) -> DataFrame:
    """Newest successful answer per IP (ties by the larger country code)."""
    ok = ip_lookups.filter(F.col("status") == "success")
    return latest_per_key(ok, ["ip"], ["looked_up_at", "country_code"],
                          keep=["country_code", "country_name"])


def mobile_verifications(bonus: DataFrame) -> DataFrame:
    """Earliest mobile-verification bonus per user."""
    rows = bonus.filter(F.col("file_kind") == "mobile_verification").select(
        blank_to_null("user_id").alias("user_id"),
        parse_ts("created_date").alias("ts"))
    return (rows.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id").agg(F.min("ts").alias("mobile_verified_at")))


def load_dim_user(users: DataFrame, bonus: DataFrame, ip_lookups: DataFrame) -> DataFrame:
    """One row per user: earliest registration, IP, country and mobile verification."""
    parsed = users.select(
        blank_to_null("user_id").alias("user_id"),
        parse_ts("created_date").alias("registration_ts"),
        F.trim("registration_ip").alias("registration_ip"),
        "source_row")
    parsed = parsed.filter(F.col("user_id").isNotNull() & F.col("registration_ts").isNotNull())
    # Earliest registration wins, ties by the lower line number: min over a struct.
    first = (parsed.groupBy("user_id")
             .agg(F.min(F.struct("registration_ts", "source_row", "registration_ip")).alias("f"))
             .select("user_id", "f.registration_ts", "f.registration_ip"))
    countries = latest_ip_countries(ip_lookups).withColumnRenamed("ip", "lookup_ip")
    verified = mobile_verifications(bonus)
    return (first
            .join(countries, first["registration_ip"] == countries["lookup_ip"], "left")
            .join(verified, "user_id", "left")
            .select("user_id", "registration_ts", "registration_ip",
                    F.col("country_code").alias("registration_country_code"),
                    F.col("country_name").alias("registration_country_name"),
                    F.col("mobile_verified_at").isNotNull().alias("mobile_verified"),
                    "mobile_verified_at"))


def enrich_user_country(dim_user: DataFrame, ip_lookups: DataFrame) -> DataFrame:
    """Fill a blank registration country from the IP lookups; known countries stay."""
    countries = latest_ip_countries(ip_lookups).withColumnRenamed("ip", "lookup_ip")
    code = F.col("registration_country_code")
    blank = code.isNull() | (F.trim(code) == "")
    need = dim_user.withColumn("__blank", blank)
    joined = need.join(countries, (F.col("__blank")) &
                       (F.trim(need["registration_ip"]) == countries["lookup_ip"]), "left")
    fill = F.col("__blank") & F.col("lookup_ip").isNotNull()
    return joined.select(
        "user_id", "registration_ip",
        F.when(fill, F.col("country_code")).otherwise(code).alias("registration_country_code"),
        F.when(fill, F.col("country_name")).otherwise(F.col("registration_country_name"))
        .alias("registration_country_name"))


# ---------------------------------------------------------------- activity

def load_user_activity(activity: DataFrame, epoch: int = 0) -> DataFrame:
    """Activity fact: every usable export row, repeats kept, type and title verbatim."""
    rows = activity.select(
        surrogate_id(epoch).alias("activity_event_id"),
        blank_to_null("user_id").alias("user_id"),
        parse_ts("created_date").alias("event_ts"),
        F.col("type").alias("activity_type"),
        F.col("title").alias("activity_title"),
        F.col("source_file").alias("source_file_name"),
        F.col("source_row").alias("source_row_number"))
    return rows.filter(F.col("user_id").isNotNull() & F.col("activity_type").isNotNull()
                       & F.col("event_ts").isNotNull())


# ---------------------------------------------------------------- payments

def _payment_fields(payments: DataFrame) -> DataFrame:
    return payments.select(
        blank_to_null("user_id").alias("user_id"),
        parse_ts("created_date").alias("payment_ts"),
        "purpose",
        parse_amount_sgd("amount").alias("cash_amount_sgd"),
        parse_int("points").alias("points_credited"),
        F.col("source_file").alias("source_file_name"),
        F.col("source_row").alias("source_row_number"))


def load_payment_topups(payments: DataFrame, epoch: int = 0) -> DataFrame:
    """Top-up fact with the points package of each amount."""
    p = _payment_fields(payments)
    kept = p.filter(F.col("user_id").isNotNull() & F.col("purpose").isNotNull()
                    & F.col("payment_ts").isNotNull() & F.col("cash_amount_sgd").isNotNull()
                    & F.col("points_credited").isNotNull())
    return kept.select(
        surrogate_id(epoch).alias("payment_id"), "user_id", "payment_ts", "purpose",
        "cash_amount_sgd", "points_credited",
        F.lit(POINTS_PER_SGD).cast("decimal(12,2)").alias("points_per_sgd"),
        package_code("cash_amount_sgd").alias("package_code"),
        "source_file_name", "source_row_number")


# ---------------------------------------------------------------- points ledger

LEDGER_COLUMNS = ["user_id", "ledger_ts", "entry_type", "points_delta", "points_source",
                  "related_cash_amount_sgd", "related_cash_currency", "promo_type",
                  "source_file_name", "source_row_number"]


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def is_dev_testing(promo_type) -> Column:
    """Internal test promo codes: 'dev_testing' prefix, trimmed, any case."""
    return F.coalesce(F.lower(F.trim(promo_type)).startswith("dev_testing"), F.lit(False))


def ledger_candidates(payments: DataFrame, point_moves: DataFrame,
                      bonus: DataFrame) -> DataFrame:
    """Every row that may become a ledger entry, with the first rule it breaks.

    Candidates are payment rows with a purpose and a readable amount, point
    moves with a type, verification bonuses, and promo-code and reload bonuses
    that carry a promo type other than internal test codes. ``reason`` is the
    first failing rule of blank_user, bad_timestamp, bad_points, zero_delta,
    or NULL for a valid entry.
    """
    pay = _payment_fields(payments).filter(
        F.col("purpose").isNotNull() & F.col("cash_amount_sgd").isNotNull()).select(
        "user_id", F.col("payment_ts").alias("ledger_ts"),
        F.lit("PURCHASE_TOP_UP").alias("entry_type"),
        F.col("points_credited").alias("points_delta"),
        F.lit("paid").alias("points_source"),
        F.col("cash_amount_sgd").alias("related_cash_amount_sgd"),
        F.lit("SGD").alias("related_cash_currency"), _null("string").alias("promo_type"),
        "source_file_name", "source_row_number")

    amount = parse_int("point_amount")
    top_up = F.upper(F.trim("type")) == "TOP_UP"
    moves = point_moves.filter(F.col("type").isNotNull()).select(
        blank_to_null("user_id").alias("user_id"),
        parse_ts("created_date").alias("ledger_ts"),
        F.when(top_up, "BALANCE_CREDIT").otherwise("USAGE_REDEEM").alias("entry_type"),
        F.when(top_up, amount).otherwise(-amount).alias("points_delta"),
        F.when(top_up, "balance_credit").otherwise("consumption").alias("points_source"),
        _null("decimal(12,2)").alias("related_cash_amount_sgd"), _null("string").alias("related_cash_currency"),
        _null("string").alias("promo_type"),
        F.col("source_file").alias("source_file_name"),
        F.col("source_row").alias("source_row_number"))

    kind = F.col("file_kind")
    is_promo = kind.isin("promocode", "reload")
    usable = ((kind == "mobile_verification")
              | (is_promo & F.col("promo_type").isNotNull() & ~is_dev_testing("promo_type")))
    bonuses = bonus.filter(usable).select(
        blank_to_null("user_id").alias("user_id"),
        parse_ts(F.when(kind == "promocode", F.col("activated_date"))
                 .otherwise(F.col("created_date"))).alias("ledger_ts"),
        F.when(kind == "mobile_verification", "MOBILE_VERIFICATION_BONUS")
        .when(kind == "promocode", "PROMO_CODE_BONUS")
        .otherwise("PROMO_RELOAD_BONUS").alias("entry_type"),
        parse_int("point").alias("points_delta"),
        F.lit("free_claim").alias("points_source"),
        _null("decimal(12,2)").alias("related_cash_amount_sgd"), _null("string").alias("related_cash_currency"),
        F.when(is_promo, F.trim("promo_type")).alias("promo_type"),
        F.col("source_file").alias("source_file_name"),
        F.col("source_row").alias("source_row_number"))

    rows = pay.unionByName(moves).unionByName(bonuses)
    reason = (F.when(F.col("user_id").isNull(), "blank_user")
              .when(F.col("ledger_ts").isNull(), "bad_timestamp")
              .when(F.col("points_delta").isNull(), "bad_points")
              .when(F.col("points_delta") == 0, "zero_delta"))
    return rows.withColumn("reason", reason)


def load_points_ledger(payments: DataFrame, point_moves: DataFrame, bonus: DataFrame,
                       epoch: int = 0) -> DataFrame:
    """Points ledger: one entry per valid candidate row, repeats included."""
    cands = ledger_candidates(payments, point_moves, bonus)
    return (cands.filter(F.col("reason").isNull())
            .select(surrogate_id(epoch).alias("ledger_entry_id"), *LEDGER_COLUMNS))


def ledger_quarantine(payments: DataFrame, point_moves: DataFrame,
                      bonus: DataFrame) -> DataFrame:
    """Candidate rows the ledger refuses, with the first rule each breaks."""
    cands = ledger_candidates(payments, point_moves, bonus)
    return (cands.filter(F.col("reason").isNotNull())
            .select("source_file_name", "source_row_number", "reason")
            .withColumnRenamed("source_file_name", "source_file")
            .withColumnRenamed("source_row_number", "source_row"))


# ---------------------------------------------------------------- validation

def _reasons(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks], F.lit("__all"))
    return df.select("source_file", F.explode(F.array_compact(tags)).alias("reason"))


def validate_app_exports(users: DataFrame, activity: DataFrame, payments: DataFrame,
                         point_moves: DataFrame, bonus: DataFrame) -> DataFrame:
    """Rows each load would reject, per source file and reason (every reason counted).

    Raises :class:`MissingColumnsError` first if an export lacks a required column.
    """
    require_columns({"app_users": users, "app_activity": activity, "app_payments": payments,
                     "point_moves": point_moves, "bonus_redeems": bonus})
    blank = ("blank_user", blank_to_null("user_id").isNull())
    bad_ts = ("bad_timestamp", parse_ts("created_date").isNull())
    kind = F.col("file_kind")
    parts = [
        _reasons(users, [blank, bad_ts]),
        _reasons(activity, [blank, bad_ts, ("missing_type", F.col("type").isNull())]),
        _reasons(payments, [blank, bad_ts,
                            ("missing_purpose", F.col("purpose").isNull()),
                            ("bad_amount", parse_amount_sgd("amount").isNull()),
                            ("bad_points", parse_int("points").isNull())]),
        _reasons(point_moves, [blank, bad_ts, ("missing_type", F.col("type").isNull()),
                               ("bad_points", parse_int("point_amount").isNull())]),
        _reasons(bonus, [blank,
                         ("bad_timestamp", parse_ts(F.when(kind == "promocode", F.col("activated_date"))
                                                    .otherwise(F.col("created_date"))).isNull()),
                         ("bad_points", parse_int("point").isNull()),
                         ("missing_promo", kind.isin("promocode", "reload")
                          & F.col("promo_type").isNull())]),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counts = tagged.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.filter(F.col("reason") == "__all").select(
        "source_file", F.col("n").alias("rows_total"))
    failed = counts.filter(F.col("reason") != "__all")
    return failed.join(totals, "source_file").select(
        "source_file", "reason", F.col("n").alias("rows_failed"), "rows_total")


# ---------------------------------------------------------------- account state

def refresh_user_account_state(dim_user: DataFrame, activity: DataFrame,
                               ledger: DataFrame) -> DataFrame:
    """Per-user balance, earnings, spending, server counts and last timestamps."""
    d = F.col("points_delta")
    led = ledger.groupBy("user_id").agg(
        F.sum(d).alias("current_points_balance"),
        F.sum(F.when((d > 0) & (F.col("points_source") == "paid"), d)).alias("total_points_earned_paid"),
        F.sum(F.when((d > 0) & (F.col("points_source") == "free_claim"), d)).alias("total_points_earned_free"),
        F.sum(F.when(d < 0, -d)).alias("total_points_spent"),
        F.max("ledger_ts").alias("last_ledger_ts"))
    act = activity.groupBy("user_id").agg(
        F.count_if(F.col("activity_type") == "LAUNCH_SERVER").alias("total_launch_count"),
        F.count_if(F.col("activity_type") == "TERMINATE_SERVER").alias("total_terminate_count"),
        F.max("event_ts").alias("last_activity_ts"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    out = dim_user.select("user_id").join(led, "user_id", "left").join(act, "user_id", "left")
    return out.select(
        "user_id", z("current_points_balance"), z("total_points_earned_paid"),
        z("total_points_earned_free"), z("total_points_spent"), z("total_launch_count"),
        z("total_terminate_count"),
        (F.coalesce(F.col("total_launch_count"), F.lit(0))
         - F.coalesce(F.col("total_terminate_count"), F.lit(0))).cast("bigint").alias("current_vps_live"),
        "last_activity_ts", "last_ledger_ts")
