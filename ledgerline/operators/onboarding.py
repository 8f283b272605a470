"""Onboarding customers and opening savings accounts and fixed deposits."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, next_period
from ledgerline.functions.text import canon, char_length
from ledgerline.operators.lookups import fd_types, flag_membership, known_keys, savings_plans
from ledgerline.operators.reports import customer_ages
from ledgerline.rules.checks import age_misfit
from ledgerline.schema import MARITAL_STATUSES, MAX_LENGTH, PARTY_TYPES, PHONE_LENGTH, SQLSTATE_REJECTED


@dataclass
class OnboardingResult:
    outcomes: DataFrame
    customers: DataFrame
    individuals: DataFrame
    organizations: DataFrame
    quarantine: DataFrame
    accepted_rows: DataFrame


def onboarding_reason(as_of: dt.date | str):
    """First failing onboarding check of a parties row: C01, C05, C06 (C02 needs order)."""
    c = F.col
    person = c("party_type") == "individual"
    org = c("party_type") == "organization"
    person_missing = person & (
        c("first_name").isNull() | c("last_name").isNull() | c("birth_date").isNull()
        | c("marital_status").isNull() | c("national_id").isNull()
    )
    marital_known = canon(c("marital_status")).isin(*[m.lower() for m in MARITAL_STATUSES])
    limits = MAX_LENGTH["parties"]
    c01 = (
        c("address").isNull()
        | ~c("party_type").isin(*PARTY_TYPES)
        | c("party_type").isNull()
        | person_missing
        | (org & c("org_name").isNull())
        | ~marital_known
        | (char_length(c("phone")) > limits["phone"])
        | (char_length(c("national_id")) > limits["national_id"])
    )
    c05 = c("phone").isNotNull() & (char_length(c("phone")) != PHONE_LENGTH)
    c06 = c("birth_date") > as_date(as_of)
    return F.when(c01, "C01").when(c05, "C05").when(c06, "C06")


def canonical_marital_status(col):
    """Married or Unmarried in canonical case; other values unchanged."""
    out = F.col(col) if isinstance(col, str) else col
    for value in MARITAL_STATUSES:
        out = F.when(canon(F.col(col)) == value.lower(), F.lit(value)).otherwise(out)
    return out


def onboard_customers(parties: DataFrame, as_of: dt.date | str) -> OnboardingResult:
    """Validate onboarding records in received order and split accepted ones into the book's tables.

    Exact repeats count once.  A customer's first valid record is accepted;
    later valid records of the same customer are rejected with C02.
    """
    rows = parties.distinct().withColumn("_stateless", onboarding_reason(as_of))
    others = [c for c in parties.columns if c not in ("customer_id", "received_ts")]
    order_key = F.struct(F.col("received_ts"), *[F.col(c) for c in others])
    # The winner per customer is a min over valid rows: a map-side combinable aggregate.
    winners = (
        rows.filter(F.col("_stateless").isNull())
        .groupBy("customer_id")
        .agg(F.min(order_key).alias("_first"))
    )
    decided = rows.join(winners, "customer_id", "left").withColumn(
        "reason",
        F.coalesce(F.col("_stateless"), F.when(~order_key.eqNullSafe(F.col("_first")), F.lit("C02"))),
    ).withColumn("accepted", F.col("reason").isNull())
    decided = decided.withColumn("sqlstate", F.when(F.col("reason").isNotNull(), F.lit(SQLSTATE_REJECTED))).cache()
    outcomes = decided.select("customer_id", "received_ts", "accepted", "reason", "sqlstate")
    ok = decided.filter("accepted")
    customers = ok.select("customer_id", "address", "phone", "email")
    individuals = ok.filter(F.col("party_type") == "individual").select(
        "customer_id", "first_name", "last_name", "birth_date",
        canonical_marital_status("marital_status").alias("marital_status"), "national_id",
    )
    organizations = ok.filter(F.col("party_type") == "organization").select(
        "customer_id", F.col("org_name").alias("name")
    )
    quarantine = decided.filter(~F.col("accepted")).drop("_first", "_stateless", "accepted")
    return OnboardingResult(outcomes, customers, individuals, organizations, quarantine,
                            ok.select(*parties.columns))


@dataclass
class OpeningResult:
    outcomes: DataFrame
    accounts: DataFrame
    savings_accounts: DataFrame


def open_savings_accounts(accounts: DataFrame, parties: DataFrame, branches: DataFrame, nominees: DataFrame,
                          rate_cards: DataFrame, as_of: dt.date | str) -> OpeningResult:
    """Open savings accounts: known plan and minimum opening balance, known keys, fitting age.

    Checks, first failing wins: 'type' (no such plan, or balance under its
    minimum); C03 (unknown customer, branch or nominee); C10 (age misfit).
    """
    req = accounts.filter(F.col("account_type").isNotNull()).withColumn("plan_key", canon(F.col("account_type")))
    req = req.join(savings_plans(rate_cards), "plan_key", "left").drop("plan_key")
    req = flag_membership(req, "customer_id", known_keys(parties, "customer_id"), "_cust")
    # The branch directory keeps a fixed size whatever the book's scale.
    req = flag_membership(req, "branch_code", F.broadcast(known_keys(branches, "branch_code")), "_branch")
    req = flag_membership(req, "nominee_id", known_keys(nominees, "nominee_id"), "_nominee")
    req = req.join(customer_ages(parties, as_of), "customer_id", "left")
    reason = (
        F.when(F.col("plan_code").isNull() | (F.col("balance") < F.col("plan_minimum")), F.lit("type"))
        .when(~(F.col("_cust") & F.col("_branch") & F.col("_nominee")), F.lit("C03"))
        .when(age_misfit(F.col("account_type"), F.col("age")), F.lit("C10"))
    )
    decided = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).cache()
    ok = F.col("accepted")
    outcomes = decided.select(
        "account_id", "accepted", "reason",
        F.when(ok, F.col("plan_code")).alias("account_type"),
        F.when(ok, F.lit(0)).cast("int").alias("withdrawal_count"),
    )
    opened = decided.filter(ok)
    new_accounts = opened.select("account_id", "customer_id", "branch_code", "balance", "nominee_id")
    new_savings = opened.select(
        "account_id", F.lit(0).cast("int").alias("withdrawal_count"), F.col("plan_code").alias("account_type")
    )
    return OpeningResult(outcomes, new_accounts, new_savings)


@dataclass
class DepositOpeningResult:
    outcomes: DataFrame
    fixed_deposits: DataFrame


def open_fixed_deposits(fixed_deposits: DataFrame, accounts: DataFrame, rate_cards: DataFrame,
                        as_of: dt.date | str) -> DepositOpeningResult:
    """Open fixed deposits on savings accounts: positive amount, known type; first interest in 30 days.

    The account is not debited.
    """
    savings = known_keys(accounts.filter(F.col("account_type").isNotNull()), "account_id")
    req = flag_membership(fixed_deposits, "account_id", savings, "_savings")
    req = flag_membership(req, "type_id", known_keys(fd_types(rate_cards), "type_id"), "_type")
    reason = F.when(F.col("amount") <= 0, F.lit("amount")).when(~(F.col("_savings") & F.col("_type")), F.lit("C03"))
    decided = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = decided.withColumn("next_interest_date", F.when(F.col("accepted"), next_period(as_date(as_of))))
    outcomes = decided.select("fd_id", "accepted", "reason", "next_interest_date")
    stored = decided.filter("accepted").select(*fixed_deposits.columns)
    return DepositOpeningResult(outcomes, stored)
