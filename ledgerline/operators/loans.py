"""Loan applications, guarantees, approvals and online loans.

Applications are processed in ascending application_id.  Guarantee caps are
the only order-dependent rule: a guarantor's first eligible applications up to
the cap are accepted, found with a per-guarantor running count that never
gathers one guarantor's rows into one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, installment_count, next_period, utc_midnight
from ledgerline.functions.money import priced_principal, split_evenly
from ledgerline.operators.keyed import DEFAULT_BUCKET_WIDTH, continue_ids, running_totals
from ledgerline.operators.lookups import flag_membership, known_keys, with_loan_plan
from ledgerline.operators.reports import distinct_applications
from ledgerline.rules.checks import online_limit_breached
from ledgerline.schema import MAX_GUARANTEES, SQLSTATE_REJECTED


def _sqlstate(df: DataFrame) -> DataFrame:
    return df.withColumn("sqlstate", F.when(F.col("reason").isNotNull(), F.lit(SQLSTATE_REJECTED)))


def branch_applications(loan_applications: DataFrame) -> DataFrame:
    """Distinct applications naming a guarantor (made at a branch)."""
    return distinct_applications(loan_applications.filter(F.col("guarantor_id").isNotNull()))


def online_applications(loan_applications: DataFrame) -> DataFrame:
    """Distinct applications secured by a fixed deposit (made online)."""
    return distinct_applications(loan_applications.filter(F.col("fd_id").isNotNull()))


def loan_terms(df: DataFrame) -> DataFrame:
    """Priced amount, installment count and installment of each application row with a plan."""
    n = installment_count(F.col("start_date"), F.col("end_date"))
    return (
        df.withColumn("_amount", priced_principal(F.col("principal"), F.col("loan_rate")))
        .withColumn("_n", n)
        .withColumn("_installment", split_evenly(F.col("_amount"), F.col("_n")))
    )


@dataclass
class ApplicationResult:
    outcomes: DataFrame
    applications: DataFrame
    guarantors: DataFrame


def apply_for_loans(loan_applications: DataFrame, parties: DataFrame, rate_cards: DataFrame,
                    guarantors: DataFrame | None = None, width: int = DEFAULT_BUCKET_WIDTH) -> ApplicationResult:
    """Price and store branch applications, counting guarantees up to the cap.

    Checks, first failing wins: unknown applicant, unknown guarantor, no loan
    plan (C03), guarantor already at the cap (C12).  ``guarantors`` is the
    stored guarantor table (guarantor_id, loan_count); empty when omitted.
    """
    customers = known_keys(parties, "customer_id")
    req = branch_applications(loan_applications)
    req = flag_membership(req, "customer_id", customers, "_cust_known")
    req = flag_membership(req, "guarantor_id", customers, "_guar_known")
    req = loan_terms(with_loan_plan(req, rate_cards))
    pre = (
        F.when(~F.col("_cust_known"), F.lit("unknown_customer"))
        .when(~F.col("_guar_known"), F.lit("unknown_guarantor"))
        .when(F.col("loan_rate").isNull(), F.lit("C03"))
    )
    req = req.withColumn("_pre", pre).withColumn("_eligible", F.col("_pre").isNull())
    if guarantors is not None:
        stored = guarantors.select("guarantor_id", F.col("loan_count").alias("_base"))
        req = req.join(stored, "guarantor_id", "left")
    else:
        req = req.withColumn("_base", F.lit(None).cast("int"))
    req = req.withColumn("_base", F.coalesce(F.col("_base"), F.lit(0)))
    counted = running_totals(
        req, ["guarantor_id"], "application_id",
        {"_e": F.when(F.col("_eligible"), F.lit(1)).otherwise(F.lit(0)).cast("long")}, width,
    )
    room = F.greatest(F.lit(MAX_GUARANTEES) - F.col("_base"), F.lit(0))
    accepted = F.col("_eligible") & (F.col("_e") <= room)
    decided = counted.withColumn("accepted", accepted).withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(~accepted, F.lit("C12")))
    )
    decided = decided.withColumn(
        "guarantor_count",
        F.when(F.col("_guar_known"), (F.col("_base") + F.least(F.col("_e"), room)).cast("int")),
    ).withColumn("amount", F.when(F.col("accepted"), F.col("_amount")))
    decided = _sqlstate(decided).cache()
    outcomes = decided.select("application_id", "accepted", "reason", "sqlstate", "amount", "guarantor_count")
    stored_apps = decided.filter("accepted").select(
        "application_id", "guarantor_id", "purpose", "funds_source", "collateral_type", "collateral_notes",
        F.lit(False).alias("approved"), "customer_id", "loan_type", "amount", "start_date", "end_date",
    )
    added = decided.filter("accepted").groupBy("guarantor_id").agg(F.count(F.lit(1)).cast("int").alias("added"))
    return ApplicationResult(outcomes, stored_apps, upsert_guarantors(guarantors, added))


def upsert_guarantors(stored: DataFrame | None, added: DataFrame) -> DataFrame:
    """Insert new guarantors with their count; add to the count of existing ones."""
    if stored is None:
        return added.select("guarantor_id", F.col("added").alias("loan_count"))
    merged = stored.join(added, "guarantor_id", "full_outer")
    return merged.select(
        "guarantor_id",
        (F.coalesce(F.col("loan_count"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))).cast("int").alias("loan_count"),
    )


@dataclass
class ApprovalResult:
    outcomes: DataFrame
    applications: DataFrame
    new_loans: DataFrame


def approve_loans(loan_applications: DataFrame, loan_book: DataFrame, parties: DataFrame, rate_cards: DataFrame,
                  as_of: dt.date | str, width: int = DEFAULT_BUCKET_WIDTH) -> ApprovalResult:
    """Turn applications approved by ``as_of`` into loans, once per application.

    Returns the outcomes, the stored application table with this run's
    approvals marked, and the new loan-book rows.

    Checks, first failing wins: the application was not accepted when applied
    for ('not_applied'); it already has a loan ('already_approved'); its term
    gives no installment ('term'); the amount or installment is negative (C14).
    """
    applied = apply_for_loans(loan_applications, parties, rate_cards, width=width)
    cutoff = utc_midnight(F.date_add(as_date(as_of), 1))
    req = branch_applications(loan_applications).filter(F.col("approved_ts") < cutoff)
    req = req.join(applied.outcomes.select("application_id", F.col("accepted").alias("_applied")), "application_id",
                   "left")
    granted = loan_book.select("application_id").distinct()
    req = flag_membership(req, "application_id", granted, "_granted")
    req = loan_terms(with_loan_plan(req, rate_cards))
    reason = (
        F.when(~F.coalesce(F.col("_applied"), F.lit(False)), F.lit("not_applied"))
        .when(F.col("_granted"), F.lit("already_approved"))
        .when(F.col("_n") < 1, F.lit("term"))
        .when((F.col("_amount") < 0) | (F.col("_installment") < 0), F.lit("C14"))
    )
    decided = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).cache()
    ok = F.col("accepted")
    outcomes = decided.select(
        "application_id", "accepted", "reason",
        F.when(ok, F.col("customer_id")).alias("customer_id"),
        F.when(ok, F.col("_amount")).alias("loan_amount"),
        F.when(ok, F.col("_installment")).alias("installment"),
        F.when(ok, F.col("_n")).alias("installment_count"),
        F.when(ok, next_period(F.col("start_date"))).alias("next_due_date"),
    )
    approved = decided.filter(ok)
    new_loans = new_loan_rows(approved, loan_book, width)
    marked = approved.select("application_id", F.lit(True).alias("_now"))
    stored = applied.applications.join(marked, "application_id", "left").withColumn(
        "approved", F.coalesce(F.col("_now"), F.col("approved"))
    ).drop("_now")
    return ApprovalResult(outcomes, stored, new_loans)


def max_loan_id(loan_book: DataFrame) -> int:
    """The highest stored loan id (0 for an empty book): a single scalar aggregate."""
    row = loan_book.agg(F.max("loan_id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def new_loan_rows(approved: DataFrame, loan_book: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Loan-book rows for approved applications, with ids continuing the book's."""
    rows = approved.select(
        "application_id", "customer_id", "loan_type", F.col("_amount").alias("amount"), "start_date", "end_date",
        next_period(F.col("start_date")).alias("next_due_date"), F.col("_installment").alias("installment"),
        F.col("_n").alias("installment_count"),
    )
    with_ids = continue_ids(rows, "application_id", "loan_id", max_loan_id(loan_book), width)
    return with_ids.select(*loan_book.columns)


@dataclass
class OnlineLoanResult:
    outcomes: DataFrame
    applications: DataFrame
    new_loans: DataFrame
    links: DataFrame
    guarantors: DataFrame


def originate_online_loans(loan_applications: DataFrame, parties: DataFrame, fixed_deposits: DataFrame,
                           rate_cards: DataFrame, loan_book: DataFrame | None = None,
                           width: int = DEFAULT_BUCKET_WIDTH) -> OnlineLoanResult:
    """Grant self-guaranteed online loans secured by a fixed deposit, approved at once.

    Checks, first failing wins: unknown applicant; no loan plan or unknown
    deposit (C03); three online loans already accepted for the customer in
    this run (C12); over the deposit-based limits (C18); no installment
    ('term').  A rejected request counts no guarantee.
    """
    customers = known_keys(parties, "customer_id")
    req = flag_membership(online_applications(loan_applications), "customer_id", customers, "_cust_known")
    req = req.join(fixed_deposits.select("fd_id", F.col("amount").alias("_fd_amount")), "fd_id", "left")
    req = loan_terms(with_loan_plan(req, rate_cards))
    pre = F.when(~F.col("_cust_known"), F.lit("unknown_customer")).when(
        F.col("loan_rate").isNull() | F.col("_fd_amount").isNull(), F.lit("C03")
    )
    post = F.when(online_limit_breached(F.col("principal"), F.col("_fd_amount")), F.lit("C18")).when(
        F.col("_n") < 1, F.lit("term")
    )
    req = req.withColumn("_pre", pre).withColumn("_post", post)
    eligible = F.col("_pre").isNull() & F.col("_post").isNull()
    req = req.withColumn("_eligible", eligible)
    counted = running_totals(
        req, ["customer_id"], "application_id",
        {"_before": F.when(F.col("_eligible"), F.lit(1)).otherwise(F.lit(0)).cast("long")}, width, inclusive=False,
    )
    full = F.col("_before") >= MAX_GUARANTEES
    decided = counted.withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(full, F.lit("C12")), F.col("_post"))
    ).withColumn("accepted", F.col("reason").isNull()).cache()
    ok = F.col("accepted")
    outcomes = decided.select(
        "application_id", "accepted", "reason", "fd_id",
        F.when(ok, F.col("_amount")).alias("loan_amount"),
        F.when(ok, F.col("_installment")).alias("installment"),
        F.when(ok, F.col("_n")).alias("installment_count"),
        F.when(ok, next_period(F.col("start_date"))).alias("next_due_date"),
    )
    approved = decided.filter(ok)
    book = loan_book if loan_book is not None else approved.sparkSession.createDataFrame(
        [], "loan_id bigint, customer_id string, loan_type string, amount decimal(13,2), start_date date, "
            "end_date date, next_due_date date, installment decimal(13,2), installment_count int, "
            "application_id bigint")
    new_loans = new_loan_rows(approved, book, width)
    links = new_loans.join(approved.select("application_id", "fd_id"), "application_id").select("loan_id", "fd_id")
    stored_apps = approved.select(
        "application_id", F.col("customer_id").alias("guarantor_id"), "purpose", "funds_source", "collateral_type",
        "collateral_notes", F.lit(True).alias("approved"), "customer_id", "loan_type",
        F.col("_amount").alias("amount"), "start_date", "end_date",
    )
    guarantors = approved.groupBy(F.col("customer_id").alias("guarantor_id")).agg(
        F.count(F.lit(1)).cast("int").alias("loan_count")
    )
    return OnlineLoanResult(outcomes, stored_apps, new_loans, links, guarantors)
