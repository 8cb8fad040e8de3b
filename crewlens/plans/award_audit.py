"""Checks around staff points awards: who may collect them, whose cards are wrong, and who shares a household.

The daily report (``plans.loyalty``) lists awards of eight days.  These jobs
look at the whole history.  Award scans are a small part of all scans; their
basket ids are reduced to distinct ones at the scan, before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.operators.groups import groups_by_shared_values
from crewlens.plans.loyalty import (
    AWARD_CODES,
    CARD_SUFFIX_LENGTH,
    card_suffix,
    staff_card_matches,
    unmatched_staff_cards,
)
from crewlens.plans.people import dedupe_people
from crewlens.sources.tables import Tables


def award_basket_ids(scans: DataFrame) -> DataFrame:
    """Distinct ids of the baskets in which an award code was scanned."""
    return scans.where(F.col("scan_cd").isin(*AWARD_CODES)).select("pos_trans_id").distinct()


def award_wallet_baskets(txns: DataFrame, scans: DataFrame, identities: DataFrame) -> DataFrame:
    """One row per award basket: wallet, date and points.  Reloaded copies and repeated scans count once."""
    wallets = identities.select("identity_id", F.col("cons_wallt_id").alias("wallet_id"))
    baskets = txns.join(award_basket_ids(scans), "pos_trans_id", "left_semi").groupBy("pos_trans_id").agg(
        F.min(F.struct("identity_id", "trans_dt", F.col("bskt_earn_pnt_qty").alias("points"))).alias("_b"))
    return baskets.select("pos_trans_id", "_b.*").join(wallets, "identity_id")


def wallet_holders(cards: DataFrame, identities: DataFrame) -> DataFrame:
    """Distinct wallets and the employees whose staff cards belong to them."""
    matches = staff_card_matches(cards, identities)
    return matches.select(F.col("cons_wallt_id").alias("wallet_id"), F.col("emple_id").alias("employee_id")).distinct()


def award_eligibility(
    txns: DataFrame, scans: DataFrame, identities: DataFrame, cards: DataFrame, people: DataFrame
) -> DataFrame:
    """Award baskets of wallets without a staff card, or whose card holders had all left before the purchase.

    A wallet's holders shrink to one date before they meet the baskets: the
    last exit, if every holder has one.  Someone unknown to the HR master, or
    without an exit date, still counts as staff.
    """
    exits = dedupe_people(people).select(
        F.col("id_win").alias("employee_id"),
        F.when(F.col("terminated") == "Yes", F.col("termination_date")).alias("exit_date"))
    holders = wallet_holders(cards, identities).join(exits, "employee_id", "left").groupBy("wallet_id").agg(
        F.when(F.count("exit_date") == F.count(F.lit(1)), F.max("exit_date")).alias("last_exit"),
        F.lit(True).alias("has_card"))
    reason = F.when(F.col("has_card").isNull(), F.lit("no_staff_card")).when(F.col("last_exit") < F.col("trans_dt"), F.lit("left"))
    return (
        award_wallet_baskets(txns, scans, identities).join(holders, "wallet_id", "left")
        .withColumn("reason", reason).where(F.col("reason").isNotNull())
        .groupBy("wallet_id", "reason").agg(
            F.count(F.lit(1)).alias("n_baskets"),
            F.sum("points").cast("long").alias("points"),
            F.min("trans_dt").alias("first_date"),
            F.max("trans_dt").alias("last_date"))
    )


def _without(number, position: int):
    """The number with one character left out, marked with the place it stood at."""
    rest = F.concat(F.substring(number, 1, position), F.substring(number, position + 2, CARD_SUFFIX_LENGTH))
    return F.struct(F.lit(position).alias("at"), rest.alias("rest"))


def _swapped(number, position: int):
    """The number with two neighbours in exchanged order, NULL when they are equal."""
    a, b = F.substring(number, position + 1, 1), F.substring(number, position + 2, 1)
    other = F.concat(F.substring(number, 1, position), b, a, F.substring(number, position + 3, CARD_SUFFIX_LENGTH))
    return F.when(a != b, other)


def card_corrections(cards: DataFrame, identities: DataFrame) -> DataFrame:
    """Likely right numbers for staff cards that match no loyalty identity.

    A card number without blanks, filled to full length, may already be a
    known number.  Otherwise known numbers count that differ in one character
    or by two exchanged neighbours.  Numbers with one difference are equal
    once that place is left out, so they meet in an equality join instead of
    being compared pair by pair.
    """
    numbers = identities.where(F.length("identity_num") >= CARD_SUFFIX_LENGTH).groupBy(
        card_suffix("identity_num").alias("proposed_num")).agg(F.count(F.lit(1)).alias("n_identities"))
    bare = F.regexp_replace("pco_card_num", "[ \t]", "")
    lonely = unmatched_staff_cards(cards, identities).select("emple_id", "pco_card_num", bare.alias("_bare")).where(
        F.length("_bare").between(1, CARD_SUFFIX_LENGTH)
    ).select("emple_id", "pco_card_num", F.lpad("_bare", CARD_SUFFIX_LENGTH, "0").alias("cleaned"))

    as_is = lonely.join(numbers, lonely.cleaned == numbers.proposed_num, "left")
    found = as_is.where(F.col("proposed_num").isNotNull()).withColumn("change", F.lit("format"))
    unsolved = as_is.where(F.col("proposed_num").isNull()).select(*lonely.columns)

    places = range(CARD_SUFFIX_LENGTH)
    gaps = lambda c: F.explode(F.array(*[_without(F.col(c), i) for i in places])).alias("_gap")
    one_off = (
        unsolved.select("*", gaps("cleaned")).join(numbers.select("*", gaps("proposed_num")), "_gap")
        .where("cleaned <> proposed_num").withColumn("change", F.lit("one_character"))
    )
    swaps = F.array_compact(F.array(*[_swapped(F.col("cleaned"), i) for i in places[:-1]]))
    exchanged = unsolved.withColumn("proposed_num", F.explode(swaps)).join(numbers, "proposed_num").withColumn("change", F.lit("swapped"))

    columns = ["emple_id", "pco_card_num", "proposed_num", "change", "n_identities"]
    proposals = found.select(*columns).unionByName(one_off.select(*columns)).unionByName(exchanged.select(*columns))
    owners = cards.groupBy(F.col("pco_card_num").alias("proposed_num")).agg(
        F.min("emple_id").alias("_one"), F.max("emple_id").alias("_other"))
    used = F.coalesce((F.col("_one") != F.col("emple_id")) | (F.col("_other") != F.col("emple_id")), F.lit(False))
    return proposals.join(owners, "proposed_num", "left").select(*columns, used.alias("in_use"))


def loyalty_groups(identities: DataFrame, cards: DataFrame) -> DataFrame:
    """Loyalty identities that share a wallet, household, card number or employee, directly or through others."""
    matches = staff_card_matches(cards, identities).select("identity_id", "emple_id").distinct()
    held = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"))
    shared = identities.select(F.col("identity_id").alias("id"), F.inline(F.array(
        held("wallet", "cons_wallt_id"), held("household", "hse_hld_wallt_id"), held("card", "identity_num"))))
    staff = matches.select(F.col("identity_id").alias("id"), F.lit("employee").alias("kind"), F.col("emple_id").cast("string").alias("value"))
    members = shared.where("value <> ''").unionByName(staff)
    groups = groups_by_shared_values(members).withColumnRenamed("id", "identity_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_identities"))
    # All identities of an employee are in one group, so each employee adds 1 to one group.
    staffed = groups.join(matches, "identity_id").groupBy("emple_id").agg(F.min("group_id").alias("group_id")).groupBy(
        "group_id").agg(F.count(F.lit(1)).alias("n_employees"))
    return groups.join(sizes.join(staffed, "group_id", "left"), "group_id").select(
        "identity_id", "group_id", "n_identities", F.coalesce("n_employees", F.lit(0)).alias("n_employees"))


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_award_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return award_eligibility(t.loyalty_txns, t.loyalty_scans, t.loyalty_identities, t.staff_cards, t.people)


def run_card_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return card_corrections(t.staff_cards, t.loyalty_identities)


def run_loyalty_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return loyalty_groups(t.loyalty_identities, t.staff_cards)
