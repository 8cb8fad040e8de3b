"""Loyalty jobs: staff points awards and loyalty data quality.

The daily award report takes baskets of the last eight days that contain an
award code, sums the basket points per wallet and purchase time, and matches
the wallets to employees through their staff card numbers (the last 13
characters of a loyalty card number are the staff card number).

Plan shape: both fact tables are filtered to the window and the award codes
before any join (the filters reach the Parquet scans); the frequent product
codes never leave the scan.  Points are summed before the employee match, and
staff-card pairs are de-duplicated before they meet the identities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.columns import concat_datetime
from crewlens.operators.dedupe import duplicate_keys
from crewlens.operators.ranking import row_ids
from crewlens.session import job_dir
from crewlens.sources import writers
from crewlens.sources.tables import Tables

# Scan codes of the staff points-award items.
AWARD_CODES = ("19277", "8727")
AWARD_WINDOW_DAYS = 7  # as_of minus seven days through as_of: eight dates
CARD_SUFFIX_LENGTH = 13

AWARD_COLUMNS = [
    "row_id", "workday_id", "empty_col_1", "trans_date_time", "plu_number",
    "one_time_payment_plan", "empty_col_2", "empty_col_3", "empty_col_4", "empty_col_5",
    "points_award", "wallet_id", "hse_hld_wallt_id", "full_pco_num",
]


def _date_lit(d) -> Column:
    return F.lit(d).cast("date")


def latest_transaction_date(txns: DataFrame):
    """The latest transaction date (one scalar), the default report day."""
    return txns.agg(F.max("trans_dt")).first()[0]


def card_suffix(c: Column | str, n: int = CARD_SUFFIX_LENGTH) -> Column:
    """The last ``n`` characters of a card number (the whole text when shorter)."""
    return F.right(F.col(c) if isinstance(c, str) else c, F.lit(n))


def staff_card_pairs(cards: DataFrame) -> DataFrame:
    """Distinct (employee, card number) pairs over all snapshot dates."""
    return cards.select("emple_id", "pco_card_num").distinct()


def staff_card_matches(cards: DataFrame, identities: DataFrame) -> DataFrame:
    """Staff cards matched to loyalty identities by exact 13-character suffix."""
    ids = identities.where(F.col("identity_num").isNotNull()).select(
        "identity_id", "cons_wallt_id", "hse_hld_wallt_id", card_suffix("identity_num").alias("_suffix")
    )
    pairs = staff_card_pairs(cards)
    return (
        pairs.join(ids, pairs.pco_card_num == ids._suffix, "inner")
        .select("emple_id", "pco_card_num", "identity_id", "cons_wallt_id", "hse_hld_wallt_id")
        .distinct()
    )


def unmatched_staff_cards(cards: DataFrame, identities: DataFrame) -> DataFrame:
    """Staff cards matching no identity, with the likely reason and the last snapshot date."""
    pairs = cards.groupBy("emple_id", "pco_card_num").agg(F.max("snpsht_dt").alias("last_snapshot"))
    suffixes = identities.where(F.col("identity_num").isNotNull()).select(
        card_suffix("identity_num").alias("_suffix")
    ).distinct()
    lonely = pairs.join(suffixes, pairs.pco_card_num == suffixes._suffix, "left_anti")
    card = F.col("pco_card_num")
    reason = (
        F.when(F.length(card) != CARD_SUFFIX_LENGTH, F.lit("length"))
        .when(card.rlike("[ \t]"), F.lit("whitespace"))
        .when(card.rlike("[^0-9]"), F.lit("not_digits"))
        .otherwise(F.lit("no_identity"))
    )
    return lonely.select("emple_id", "pco_card_num", reason.alias("reason"), "last_snapshot")


def award_baskets(txns: DataFrame, scans: DataFrame, start: Column | None, end: Column | None) -> DataFrame:
    """Transactions joined to their award-code scan rows (each matching scan row once)."""
    s = scans.where(F.col("scan_cd").isin(*AWARD_CODES))
    t = txns
    if start is not None:
        s = s.where(F.col("trans_dt").between(start, end))
        t = t.where(F.col("trans_dt").between(start, end))
    s = s.select("pos_trans_id", "scan_cd")
    return t.join(s, "pos_trans_id", "inner")


def loyalty_awards(
    txns: DataFrame,
    scans: DataFrame,
    identities: DataFrame,
    cards: DataFrame,
    as_of,
) -> DataFrame:
    """The daily staff points-award report for the eight days ending ``as_of``.

    Points are summed per wallet, household, card number, award code and
    purchase time over the joined rows, so a basket counts once per matching
    scan row.  Awards keep a NULL employee when no staff card matches.
    """
    end = _date_lit(as_of)
    start = F.date_sub(end, AWARD_WINDOW_DAYS)
    baskets = award_baskets(txns, scans, start, end).join(
        identities.select("identity_id", "cons_wallt_id", "hse_hld_wallt_id", "identity_num"),
        "identity_id",
        "inner",
    )
    awards = baskets.groupBy(
        "cons_wallt_id",
        "hse_hld_wallt_id",
        "identity_num",
        "scan_cd",
        concat_datetime("trans_dt", "drvd_trans_tm").alias("trans_date_time"),
    ).agg(F.sum("bskt_earn_pnt_qty").alias("points_award"))

    ids = identities.where(F.col("identity_num").isNotNull()).select(
        "cons_wallt_id", card_suffix("identity_num").alias("_suffix")
    ).distinct()
    pairs = staff_card_pairs(cards)
    matches = pairs.join(ids, pairs.pco_card_num == ids._suffix, "inner").select(
        F.col("cons_wallt_id").alias("_wallet"), "emple_id", "pco_card_num"
    )
    matched = awards.join(matches, awards.cons_wallt_id == matches._wallet, "left").drop("_wallet").distinct()
    report = matched.select(
        F.col("emple_id").alias("workday_id"),
        F.lit(None).cast("string").alias("empty_col_1"),
        "trans_date_time",
        F.col("scan_cd").alias("plu_number"),
        F.col("scan_cd").alias("one_time_payment_plan"),
        *[F.lit(None).cast("string").alias(f"empty_col_{i}") for i in range(2, 6)],
        F.col("points_award").cast("long").alias("points_award"),
        F.col("cons_wallt_id").alias("wallet_id"),
        "hse_hld_wallt_id",
        F.col("identity_num").alias("full_pco_num"),
    )
    return row_ids(report).select(*AWARD_COLUMNS)


def award_points_by_day(txns: DataFrame, scans: DataFrame) -> DataFrame:
    """Award-code activity per transaction date and code over the whole history (batch form)."""
    joined = award_baskets(txns, scans, None, None)
    return joined.groupBy("trans_dt", "scan_cd").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.count_distinct("pos_trans_id").alias("n_baskets"),
        F.sum("bskt_earn_pnt_qty").alias("points"),
    )


def duplicate_card_numbers(identities: DataFrame) -> DataFrame:
    """Card numbers held by two or more identity rows."""
    rows = identities.where(F.col("identity_num").isNotNull())
    out = rows.groupBy("identity_num").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("identity_id").alias("n_identities"),
        F.count_distinct("cons_wallt_id").alias("n_wallets"),
    )
    return out.where(F.col("_rows") >= 2).select(
        "identity_num", card_suffix("identity_num").alias("card_suffix"), "n_identities", "n_wallets"
    )


def duplicate_transactions(txns: DataFrame) -> DataFrame:
    """Transaction ids loaded more than once, and whether the copies agree."""
    return duplicate_keys(
        txns,
        ["pos_trans_id"],
        [F.min("rec_load_tms").alias("first_loaded"), F.max("rec_load_tms").alias("last_loaded")],
    ).select("pos_trans_id", "n_rows", "n_distinct", "first_loaded", "last_loaded")


def late_loyalty_rows(txns: DataFrame, lag_days: int = 1) -> DataFrame:
    """Per transaction date: rows, rows loaded more than ``lag_days`` late, their points and delay."""
    delay = F.datediff(F.to_date("rec_load_tms"), F.col("trans_dt"))
    late = delay > F.lit(lag_days)
    return txns.groupBy("trans_dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.sum(F.when(late, F.col("bskt_earn_pnt_qty"))).alias("late_points"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
    )


def scan_code_counts(scans: DataFrame) -> DataFrame:
    """Rows per scan code (exact text), its share of all scans, and award-code flags."""
    counts = scans.groupBy("scan_cd").agg(F.count(F.lit(1)).alias("n"))
    # the row count is one scalar (Parquet answers it without reading columns),
    # so the many distinct codes never meet in one task
    total = scans.count()
    share = F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select(
        "scan_cd",
        "n",
        share.alias("share"),
        F.col("scan_cd").isin(*AWARD_CODES).alias("is_award_code"),
        F.trim("scan_cd").isin(*AWARD_CODES).alias("trimmed_award"),
    )


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_loyalty_awards(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The award report for ``as_of`` (default: the latest transaction date)."""
    t = Tables(spark, base_dir)
    day = as_of if as_of is not None else latest_transaction_date(t.loyalty_txns)
    return loyalty_awards(t.loyalty_txns, t.loyalty_scans, t.loyalty_identities, t.staff_cards, day)


def refresh_loyalty_awards(spark: SparkSession, base_dir: str, target_dir: str, as_of=None) -> DataFrame:
    """Replace the award table with the report for ``as_of`` and return its content.

    The report is written as a new version and becomes visible only when its
    write has committed; readers of the award table never see a partial
    result, and the job never reads the award table itself.
    """
    report = run_loyalty_awards(spark, base_dir, as_of)
    writers.publish_version(report, target_dir)
    return writers.read_current(spark, target_dir)


def run_loyalty_awards_refresh(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return refresh_loyalty_awards(spark, base_dir, f"{job_dir(spark, 'loyalty_awards')}/table", as_of)


def run_staff_card_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return staff_card_matches(t.staff_cards, t.loyalty_identities)


def run_unmatched_staff_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unmatched_staff_cards(t.staff_cards, t.loyalty_identities)


def run_duplicate_card_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_card_numbers(Tables(spark, base_dir).loyalty_identities)


def run_duplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_transactions(Tables(spark, base_dir).loyalty_txns)


def run_late_loyalty_rows(spark: SparkSession, base_dir: str, lag_days: int = 1) -> DataFrame:
    return late_loyalty_rows(Tables(spark, base_dir).loyalty_txns, lag_days)


def run_scan_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_code_counts(Tables(spark, base_dir).loyalty_scans)


def run_award_points_by_day_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return award_points_by_day(t.loyalty_txns, t.loyalty_scans)


def run_award_points_by_day(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Award activity per day and code, computed by the checkpointed scan stream."""
    from crewlens.streaming.awards import award_points_table, run_award_stream

    work = work_dir or job_dir(spark, "award_points_by_day", fresh=True)
    t = Tables(spark, base_dir)
    run_award_stream(spark, f"{base_dir.rstrip('/')}/loyalty_scans.parquet", t.loyalty_txns, f"{work}/partials", f"{work}/checkpoint")
    return award_points_table(spark, f"{work}/partials")
