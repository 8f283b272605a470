"""The loan desk: branch and online applications decided in one order, under one guarantee count.

Each customer may back three accepted applications, their own online ones
included.  Whether an application passes all other checks doesn't depend on
the others, so a backer's first three that do are accepted, found with a
running count that never gathers one backer's applications into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, next_period, utc_midnight
from ledgerline.operators.keyed import DEFAULT_BUCKET_WIDTH, running_totals
from ledgerline.operators.loans import loan_terms, new_loan_rows
from ledgerline.operators.lookups import flag_membership, known_keys, with_loan_plan
from ledgerline.operators.reports import distinct_applications
from ledgerline.rules.checks import online_limit_breached
from ledgerline.schema import LOAN_TYPES, MAX_GUARANTEES


def decide_applications(loan_applications: DataFrame, parties: DataFrame, fixed_deposits: DataFrame,
                        loan_book: DataFrame, rate_cards: DataFrame, as_of: dt.date | str,
                        width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The status of every distinct application on ``as_of``, processed in ascending application_id.

    A branch application names a guarantor, an online one the fixed deposit that
    secures it; the online applicant is their own guarantor.  ``status`` is
    ``rejected`` (with the first failing check as ``reason``), ``pending`` (no
    officer approved it by then), ``refused`` (approved, but it can't become a
    loan, for ``reason``) or ``granted``.  ``backer`` is whose guarantee counts.
    """
    slim = distinct_applications(loan_applications.select(
        "application_id", "customer_id", "guarantor_id", "fd_id", "loan_type", "principal", "start_date", "end_date",
        "approved_ts"))
    online = F.col("fd_id").isNotNull() & F.col("guarantor_id").isNull()
    branch = F.col("guarantor_id").isNotNull() & F.col("fd_id").isNull()
    apps = slim.withColumn("channel", F.when(online, "online").when(branch, "branch"))
    apps = apps.withColumn("backer", F.coalesce(F.when(branch, F.col("guarantor_id")), "customer_id", F.lit("")))

    customers = known_keys(parties, "customer_id")
    apps = flag_membership(apps, "customer_id", customers, "_known")
    apps = flag_membership(apps, "backer", customers, "_backer_known")
    apps = flag_membership(apps, "application_id", known_keys(loan_book, "application_id"), "_has_loan")
    apps = apps.join(fixed_deposits.select("fd_id", F.col("amount").alias("_secured_by")), "fd_id", "left")
    apps = loan_terms(with_loan_plan(apps, rate_cards))

    is_online = F.col("channel") == "online"
    early = (
        F.when(F.col("loan_type").isNull() | ~F.trim("loan_type").isin(*LOAN_TYPES), "C01")
        .when(F.col("channel").isNull(), "channel")
        .when(~F.col("_known"), "unknown_customer")
        .when(~F.col("_backer_known"), "unknown_guarantor")
        .when(F.col("loan_rate").isNull() | (is_online & F.col("_secured_by").isNull()), "C03")
    )
    no_loan = (
        F.when(F.col("_has_loan"), "already_approved").when(F.col("_n") < 1, "term")
        .when((F.col("_amount") < 0) | (F.col("_installment") < 0), "C14")
    )
    late = F.when(is_online, F.when(online_limit_breached(F.col("principal"), F.col("_secured_by")), "C18")
                  .when(F.col("_n") < 1, "term").otherwise(no_loan))
    apps = apps.withColumn("_early", early).withColumn("_late", late).withColumn("_no_loan", no_loan)
    counts = F.when(F.col("_early").isNull() & F.col("_late").isNull(), 1).otherwise(0).cast("long")
    apps = running_totals(apps, ["backer"], "application_id", {"_backed": counts}, width, inclusive=False)
    rejected = F.coalesce("_early", F.when(F.col("_backed") >= MAX_GUARANTEES, "C12"), "_late")

    approved = F.coalesce(F.col("approved_ts") < utc_midnight(F.date_add(as_date(as_of), 1)), F.lit(False))
    status = (
        F.when(F.col("_rejected").isNotNull(), "rejected").when(is_online, "granted").when(~approved, "pending")
        .when(F.col("_no_loan").isNotNull(), "refused").otherwise("granted")
    )
    apps = apps.withColumn("_rejected", rejected).withColumn("status", status)
    reason = F.coalesce("_rejected", F.when(F.col("status") == "refused", F.col("_no_loan")))
    return apps.select("application_id", "channel", "status", reason.alias("reason"), "backer", "customer_id", "fd_id",
                       "loan_type", "start_date", "end_date", "_amount", "_installment", "_n")


def desk_outcomes(decided: DataFrame) -> DataFrame:
    """One row per application, with the terms of the loan if it was granted."""
    granted = F.col("status") == "granted"
    return decided.select(
        "application_id", "channel", "status", "reason", F.when(granted, F.col("_amount")).alias("loan_amount"),
        F.when(granted, F.col("_installment")).alias("installment"), F.when(granted, F.col("_n")).alias("installment_count"),
        F.when(granted, next_period(F.col("start_date"))).alias("next_due_date"))


def desk_tables(decided: DataFrame, loan_applications: DataFrame, loan_book: DataFrame,
                width: int = DEFAULT_BUCKET_WIDTH) -> dict[str, DataFrame]:
    """The tables that follow from the decisions: new loans, stored applications, guarantors and the quarantine."""
    every = distinct_applications(loan_applications)
    accepted = decided.where("status != 'rejected'")
    texts = every.select("application_id", "purpose", "funds_source", "collateral_type", "collateral_notes")
    stored = accepted.join(texts, "application_id").select(
        "application_id", F.col("backer").alias("guarantor_id"), *texts.columns[1:],
        (F.col("status") == "granted").alias("approved"), "customer_id", "loan_type", F.col("_amount").alias("amount"),
        "start_date", "end_date")
    return {
        "new_loans": new_loan_rows(decided.where("status = 'granted'"), loan_book, width),
        "loan_application": stored,
        "guarantor": accepted.groupBy(F.col("backer").alias("guarantor_id")).agg(
            F.count("application_id").cast("int").alias("loan_count")),
        "quarantine": every.join(decided.where("status = 'rejected'").select("application_id", "reason"), "application_id"),
    }
