"""Lookups and small reports over the book: joins, counts, top rows and ranks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import age_in_years, as_date, installment_count, next_period, term_days
from ledgerline.functions.money import grow_by_rate, priced_principal, split_evenly
from ledgerline.functions.text import canon, char_length, legacy_digest
from ledgerline.operators.keyed import descending_rank
from ledgerline.operators.lookups import (
    fd_types,
    first_parties,
    flag_membership,
    known_keys,
    savings_plans,
    with_loan_plan,
    with_savings_plan,
)


def account_holders(accounts: DataFrame, parties: DataFrame) -> DataFrame:
    """Accounts of individual customers with the holder's birth date."""
    people = first_parties(parties).filter(F.col("party_type") == "individual").select("customer_id", "birth_date")
    return accounts.select("account_id", "customer_id").join(people, "customer_id", "inner").select(
        "account_id", "customer_id", "birth_date"
    )


def account_minimums(accounts: DataFrame, rate_cards: DataFrame) -> DataFrame:
    return with_savings_plan(accounts.select("account_id", "account_type"), rate_cards).select(
        "account_id", "account_type", F.col("plan_minimum").alias("minimum_balance")
    )


def customer_exists(loan_applications: DataFrame, parties: DataFrame) -> DataFrame:
    """Is each applicant a known customer (exact match)?"""
    applicants = known_keys(loan_applications, "customer_id")
    return flag_membership(applicants, "customer_id", known_keys(parties, "customer_id"), "found")


def stored_guarantors(loan_applications: DataFrame, loan_book: DataFrame) -> DataFrame:
    """Guarantors of applications that became loans."""
    granted = loan_applications.join(loan_book.select("application_id").distinct(), "application_id", "left_semi")
    return known_keys(granted, "guarantor_id")


def guarantor_exists(loan_applications: DataFrame, loan_book: DataFrame) -> DataFrame:
    named = known_keys(loan_applications, "guarantor_id")
    return flag_membership(named, "guarantor_id", stored_guarantors(loan_applications, loan_book), "found")


def count_matches(accounts: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """One row: all accounts, savings accounts, and accounts under their plan minimum."""
    a = with_savings_plan(accounts.select("account_type", "balance"), rate_cards)
    return a.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("account_type").alias("savings"),
        F.count(F.when(F.col("balance") < F.col("plan_minimum"), F.lit(1))).alias("below_minimum"),
    )


def newest_first(channel_requests: DataFrame) -> DataFrame:
    """Distinct transfer requests ranked by descending request_id, in that order."""
    ids = channel_requests.filter(F.col("kind") == "transfer").select("request_id").distinct()
    return descending_rank(ids, "request_id", "newest_rank").orderBy("newest_rank")


def latest_row(loan_applications: DataFrame, loan_book: DataFrame) -> DataFrame:
    """The newest application and the newest loan (top-1 by id, no full sort)."""
    app = loan_applications.agg(F.max_by(F.struct("application_id", "customer_id"), "application_id").alias("r"))
    loan = loan_book.agg(F.max_by(F.struct("loan_id", "customer_id"), "loan_id").alias("r"))
    return (
        app.select(F.lit("loan_applications").alias("source"), F.col("r.application_id").alias("id"),
                   F.col("r.customer_id").alias("customer_id"))
        .unionByName(loan.select(F.lit("loan_book").alias("source"), F.col("r.loan_id").alias("id"),
                                 F.col("r.customer_id").alias("customer_id")))
        .filter(F.col("id").isNotNull())
    )


def first_match(accounts: DataFrame) -> DataFrame:
    """Each customer's lowest account id (binary order) and its balance."""
    return accounts.groupBy("customer_id").agg(
        F.min("account_id").alias("account_id"), F.min_by("balance", "account_id").alias("balance")
    )


def field_lengths(nominees: DataFrame) -> DataFrame:
    return nominees.select(
        "nominee_id",
        char_length(F.col("name")).alias("name_length"),
        char_length(F.col("address")).alias("address_length"),
        char_length(F.col("phone")).alias("phone_length"),
    )


def login_attempts(channel_requests: DataFrame) -> DataFrame:
    return channel_requests.filter(F.col("kind") == "login").dropDuplicates(["request_id"])


def digest_column(channel_requests: DataFrame) -> DataFrame:
    return login_attempts(channel_requests).select("request_id", legacy_digest(F.col("secret")).alias("digest"))


def match_logins(channel_requests: DataFrame, user_logins: DataFrame) -> DataFrame:
    """Does each login attempt match a stored user name, digest and role?"""
    attempts = login_attempts(channel_requests).select(
        "request_id", "username", legacy_digest(F.col("secret")).alias("_digest"), canon(F.col("role")).alias("_role")
    )
    creds = (
        user_logins.select("username", F.col("digest").alias("_digest"), canon(F.col("role")).alias("_role"))
        .dropna()
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    return attempts.join(creds, ["username", "_digest", "_role"], "left").select(
        "request_id", "username", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )


def customer_ages(parties: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Age in whole years of each individual on ``as_of``, as the eligibility rules count it."""
    people = first_parties(parties).filter(F.col("party_type") == "individual")
    return people.select("customer_id", age_in_years(F.col("birth_date"), as_of).alias("age"))


def interest_bearing_accounts(accounts: DataFrame, fixed_deposits: DataFrame, as_of: dt.date | str) -> DataFrame:
    due = fixed_deposits.filter(F.col("next_interest_date") == as_date(as_of)).select("account_id").distinct()
    flagged = flag_membership(accounts.select("account_id", "account_type"), "account_id", due, "has_fd_due")
    return flagged.select(
        "account_id", F.col("account_type").isNotNull().alias("is_savings"), "has_fd_due"
    ).filter(F.col("is_savings") | F.col("has_fd_due"))


def product_rates(accounts: DataFrame, fixed_deposits: DataFrame, rate_cards: DataFrame) -> DataFrame:
    savings = with_savings_plan(accounts.filter(F.col("account_type").isNotNull()), rate_cards).select(
        F.lit("savings_account").alias("product"), F.col("account_id").alias("product_id"),
        F.col("account_type").alias("plan_code"), F.col("plan_rate").alias("rate"),
    )
    fds = fixed_deposits.join(fd_types(rate_cards), "type_id", "left").select(
        F.lit("fixed_deposit").alias("product"), F.col("fd_id").alias("product_id"),
        F.col("type_id").alias("plan_code"), F.col("fd_rate").alias("rate"),
    )
    return savings.unionByName(fds)


def accounts_at_risk(accounts: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Savings accounts with a plan that are under its minimum or at the withdrawal limit."""
    a = accounts.withColumn("plan_key", canon(F.col("account_type"))).join(savings_plans(rate_cards), "plan_key")
    return a.filter((F.col("balance") < F.col("plan_minimum")) | (F.col("withdrawal_count") >= 5)).select(
        "account_id", "balance", F.col("plan_minimum").alias("minimum_balance"), "withdrawal_count"
    )


def fd_values(fixed_deposits: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Each deposit's value after one period at its type's rate."""
    fds = fixed_deposits.join(fd_types(rate_cards), "type_id", "left")
    return fds.select(
        "fd_id", "type_id", F.col("fd_rate").alias("rate"), grow_by_rate(F.col("amount"), F.col("fd_rate")).alias("value")
    )


def next_due_dates(loan_book: DataFrame) -> DataFrame:
    return loan_book.select("loan_id", "next_due_date", next_period(F.col("next_due_date")).alias("following_due_date"))


def distinct_applications(loan_applications: DataFrame) -> DataFrame:
    """One row per application_id; repeated rows are copies of one submission."""
    return loan_applications.dropDuplicates(["application_id"])


def installment_terms(loan_applications: DataFrame, rate_cards: DataFrame) -> DataFrame:
    apps = with_loan_plan(distinct_applications(loan_applications), rate_cards)
    n = installment_count(F.col("start_date"), F.col("end_date"))
    amount = priced_principal(F.col("principal"), F.col("loan_rate"))
    return apps.select(
        "application_id",
        term_days(F.col("start_date"), F.col("end_date")).alias("days"),
        n.alias("installment_count"),
        (n >= 1).alias("valid"),
        split_evenly(amount, n).alias("installment"),
    )


def rate_card_tables(rate_cards: DataFrame) -> DataFrame:
    """The rate card split into savings plans, fixed-deposit types and loan plans."""
    kind = F.col("plan_kind")
    table = F.when(kind == "savings", "savings_plan").when(kind == "fixed_deposit", "fd_type").when(kind == "loan", "loan_plan")
    return rate_cards.select(
        table.alias("product_table"),
        F.col("plan_code").alias("code"),
        "rate",
        F.when(kind == "savings", F.col("minimum_balance")).alias("minimum_balance"),
        F.when(kind.isin("fixed_deposit", "loan"), F.col("term")).alias("term"),
    )


def guarantor_exposure(loan_applications: DataFrame, loan_book: DataFrame) -> DataFrame:
    """Per guarantor: applications naming it, how many became loans, and what those loans still owe.

    ``at_cap`` marks guarantors already backing the maximum number of granted
    loans, whose next branch application the guarantee cap will refuse.
    """
    apps = distinct_applications(loan_applications.filter(F.col("guarantor_id").isNotNull())).select(
        "application_id", "guarantor_id"
    )
    owed = loan_book.groupBy("application_id").agg(F.sum("amount").alias("_owed"))
    joined = apps.join(owed, "application_id", "left")
    out = joined.groupBy("guarantor_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count("_owed").alias("granted"),
        F.coalesce(F.sum("_owed"), F.lit(0)).cast("decimal(13,2)").alias("open_amount"),
    )
    return out.withColumn("at_cap", F.col("granted") >= 3)


def account_activity(accounts: DataFrame, channel_requests: DataFrame) -> DataFrame:
    """Per account: how often the request feed names it, by role, and when it was first and last named.

    Counts distinct requests (a repeated delivery counts once): transfers
    sent and received, ATM withdrawals and deposits.  ``dormant`` marks
    accounts the feed never names.  Counts are partial aggregates, so a very
    busy account is summed map-side like any other.
    """
    reqs = channel_requests.filter(F.col("kind").isin("transfer", "withdrawal", "deposit")).dropDuplicates(
        ["request_id"]
    )
    named = reqs.select("account_id", "kind", "ts", F.lit("from").alias("side")).unionByName(
        reqs.filter(F.col("kind") == "transfer").select(
            F.col("to_account_id").alias("account_id"), "kind", "ts", F.lit("to").alias("side"))
    ).filter(F.col("account_id").isNotNull())
    per = named.groupBy("account_id").agg(
        F.count(F.when((F.col("kind") == "transfer") & (F.col("side") == "from"), F.lit(1))).alias("transfers_sent"),
        F.count(F.when((F.col("kind") == "transfer") & (F.col("side") == "to"), F.lit(1))).alias("transfers_received"),
        F.count(F.when(F.col("kind") == "withdrawal", F.lit(1))).alias("withdrawals"),
        F.count(F.when(F.col("kind") == "deposit", F.lit(1))).alias("deposits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    out = accounts.select("account_id").join(per, "account_id", "left")
    counts = ["transfers_sent", "transfers_received", "withdrawals", "deposits"]
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.withColumn("dormant", F.col("first_ts").isNull()).select(
        "account_id", *counts, "first_ts", "last_ts", "dormant"
    )


def branch_summary(branches: DataFrame, accounts: DataFrame, atms: DataFrame, channel_requests: DataFrame) -> DataFrame:
    """Per branch: its accounts and their balances, its ATMs and their cash, and transfers routed through it.

    Each side is a partial aggregate by branch code joined to the (fixed-size)
    branch directory, so no branch's rows meet in one task.
    """
    acc = accounts.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("account_type").alias("savings_accounts"),
        F.sum("balance").cast("decimal(18,2)").alias("total_balance"),
    )
    machines = atms.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("atms"), F.sum("cash").cast("decimal(18,2)").alias("atm_cash")
    )
    routed = (
        channel_requests.filter(F.col("kind") == "transfer").select("request_id", "branch_code").distinct()
        .groupBy("branch_code").agg(F.count(F.lit(1)).alias("transfer_requests"))
    )
    out = branches.select("branch_code", "name")
    for part in (acc, machines, routed):
        out = out.join(part, "branch_code", "left")
    for c in ("accounts", "savings_accounts", "atms", "transfer_requests"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.withColumn("total_balance", F.coalesce(F.col("total_balance"), F.lit(0).cast("decimal(18,2)"))).select(
        "branch_code", "name", "accounts", "savings_accounts", "total_balance", "atms", "atm_cash", "transfer_requests"
    )


def loan_portfolio(loan_book: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per loan type: loans, what they still owe, and how many are overdue on ``as_of`` and for how much.

    A loan is overdue when ``as_of`` is after its next installment date,
    whatever it still owes (the arrears rule).
    """
    late = as_date(as_of) > F.col("next_due_date")
    return loan_book.groupBy(F.trim(F.col("loan_type")).alias("loan_type")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").cast("decimal(18,2)").alias("owed"),
        F.count(F.when(late, F.lit(1))).alias("overdue_loans"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("overdue_owed"),
    )
