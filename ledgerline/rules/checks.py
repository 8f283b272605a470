"""Value rules on single tables and simple lookups (codes C04 to C18)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.text import canon, char_length
from ledgerline.operators.lookups import with_savings_plan
from ledgerline.operators.reports import customer_ages
from ledgerline.schema import (
    DIGEST_LENGTH,
    MAX_GUARANTEES,
    MAX_MONTHLY_WITHDRAWALS,
    ONLINE_LOAN_CAP,
    ONLINE_LOAN_FD_SHARE,
    PHONE_LENGTH,
    SQLSTATE_NO_FUNDS,
    SQLSTATE_REJECTED,
)


def fires(violation: Column, code: str) -> Column:
    """``code`` where ``violation`` is true; null where it is false or unknown."""
    return F.when(violation, F.lit(code))


def with_sqlstate(df: DataFrame, reason: str = "reason", state: str = SQLSTATE_REJECTED) -> DataFrame:
    return df.withColumn("sqlstate", F.when(F.col(reason).isNotNull(), F.lit(state)))


def check_fd_types(rate_cards: DataFrame) -> DataFrame:
    """Fixed-deposit types with a negative rate or term."""
    t = rate_cards.filter(F.col("plan_kind") == "fixed_deposit")
    return with_sqlstate(t.select("plan_code", fires((F.col("rate") < 0) | (F.col("term") < 0), "C04").alias("reason")))


def check_savings_plans(rate_cards: DataFrame) -> DataFrame:
    """Savings plans with a negative rate or minimum balance."""
    t = rate_cards.filter(F.col("plan_kind") == "savings")
    bad = (F.col("rate") < 0) | (F.col("minimum_balance") < 0)
    return with_sqlstate(t.select("plan_code", fires(bad, "C07").alias("reason")))


def check_loan_plans(rate_cards: DataFrame) -> DataFrame:
    """Loan plans with a negative rate or duration."""
    t = rate_cards.filter(F.col("plan_kind") == "loan")
    return with_sqlstate(t.select("plan_code", fires((F.col("rate") < 0) | (F.col("term") < 0), "C13").alias("reason")))


def check_phones(parties: DataFrame, nominees: DataFrame) -> DataFrame:
    """Phone numbers that are not exactly ten characters (digits are not checked)."""
    def bad(df: DataFrame, table: str, id_col: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("id"), "phone").filter(
            F.col("phone").isNotNull() & (char_length(F.col("phone")) != PHONE_LENGTH)
        )

    both = bad(parties, "parties", "customer_id").unionByName(bad(nominees, "nominees", "nominee_id"))
    return both.distinct().withColumn("reason", F.lit("C05"))


def check_birth_dates(parties: DataFrame, staff: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Individuals and employees born after ``as_of``."""
    people = parties.filter(F.col("party_type") == "individual").select(
        F.lit("parties").alias("table_name"), F.col("customer_id").alias("id"), "birth_date"
    )
    employees = staff.select(F.lit("staff").alias("table_name"), F.col("employee_id").alias("id"), "birth_date")
    both = people.unionByName(employees).filter(F.col("birth_date") > as_date(as_of))
    return both.distinct().withColumn("reason", F.lit("C06"))


def check_balances(accounts: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Negative balances and balances under the savings plan minimum."""
    a = with_savings_plan(accounts.select("account_id", "account_type", "balance"), rate_cards)
    bad = (F.col("balance") < 0) | (F.col("balance") < F.col("plan_minimum"))
    return with_sqlstate(a.select("account_id", fires(bad, "C08").alias("reason")))


def check_withdrawal_counts(accounts: DataFrame) -> DataFrame:
    """Monthly withdrawal counts outside 0 to the monthly limit."""
    a = accounts.filter(F.col("withdrawal_count").isNotNull())
    bad = (F.col("withdrawal_count") < 0) | (F.col("withdrawal_count") > MAX_MONTHLY_WITHDRAWALS)
    return with_sqlstate(a.select("account_id", fires(bad, "C09").alias("reason")))


def age_misfit(account_type: Column, age: Column) -> Column:
    """The age rule of each savings type; other types and unknown ages pass."""
    t = canon(account_type)
    return ((t == "children") & (age > 18)) | (t.isin("teen", "adult") & (age < 18)) | ((t == "senior") & (age < 60))


def check_age_eligibility(accounts: DataFrame, parties: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Savings accounts whose holder's age does not fit the account type."""
    a = accounts.filter(F.col("account_type").isNotNull()).select("account_id", "customer_id", "account_type")
    a = a.join(customer_ages(parties, as_of), "customer_id", "left")
    return a.select("account_id", "age", fires(age_misfit(F.col("account_type"), F.col("age")), "C10").alias("reason"))


def check_fd_amounts(fixed_deposits: DataFrame) -> DataFrame:
    """C11: fixed deposits with a negative amount; zero passes here."""
    return with_sqlstate(fixed_deposits.select("fd_id", fires(F.col("amount") < 0, "C11").alias("reason")))


def guarantee_counts(loan_applications: DataFrame, loan_book: DataFrame) -> DataFrame:
    """Stored guarantee count per guarantor: distinct granted applications naming it."""
    granted = loan_book.select("application_id").distinct()
    apps = loan_applications.select("application_id", "guarantor_id").dropDuplicates(["application_id"])
    return (
        apps.join(granted, "application_id", "left_semi")
        .filter(F.col("guarantor_id").isNotNull())
        .groupBy("guarantor_id")
        .agg(F.countDistinct("application_id").cast("int").alias("stored_count"))
    )


def check_guarantor_cap(loan_applications: DataFrame, loan_book: DataFrame) -> DataFrame:
    """Pending branch applications whose guarantor already backs the maximum."""
    pending = (
        loan_applications.filter(F.col("guarantor_id").isNotNull())
        .select("application_id", "guarantor_id")
        .dropDuplicates(["application_id"])
        .join(loan_book.select("application_id").distinct(), "application_id", "left_anti")
    )
    p = pending.join(guarantee_counts(loan_applications, loan_book), "guarantor_id", "left").withColumn(
        "stored_count", F.coalesce(F.col("stored_count"), F.lit(0))
    )
    return p.select(
        "application_id", "guarantor_id", "stored_count",
        fires(F.col("stored_count") + 1 > MAX_GUARANTEES, "C12").alias("reason"),
    )


def check_loans(loan_book: DataFrame) -> DataFrame:
    """C14: loans with a negative amount, installment count or installment."""
    bad = (F.col("amount") < 0) | (F.col("installment_count") < 0) | (F.col("installment") < 0)
    return with_sqlstate(loan_book.select("loan_id", fires(bad, "C14").alias("reason")))


def installment_log_stand_in(channel_requests: DataFrame, loan_book: DataFrame) -> DataFrame:
    """One installment row per distinct repayment request of a known loan, paying its installment."""
    reqs = channel_requests.filter(F.col("kind") == "repayment").select("request_id", "loan_id", "ts")
    reqs = reqs.dropDuplicates(["request_id"])
    return reqs.join(loan_book.select("loan_id", F.col("installment").alias("amount")), "loan_id", "inner")


def check_installments(installments: DataFrame) -> DataFrame:
    """Installment rows with a negative amount."""
    return installments.select("request_id", "loan_id", "ts", "amount", fires(F.col("amount") < 0, "C15").alias("reason"))


def check_digests(user_logins: DataFrame) -> DataFrame:
    """Stored digests that are not 32 characters long (hex is not checked)."""
    bad = char_length(F.col("digest")) != DIGEST_LENGTH
    return with_sqlstate(user_logins.select("login_id", fires(bad, "C16").alias("reason")))


def check_transfer_funds(channel_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """C17: transfers whose sender's stored balance cannot cover the amount, each judged alone."""
    t = channel_requests.filter(F.col("kind") == "transfer").select("request_id", "account_id", "amount")
    t = t.dropDuplicates(["request_id"]).join(accounts.select("account_id", "balance"), "account_id", "left")
    out = t.select("request_id", fires(F.col("balance") - F.col("amount") < 0, "C17").alias("reason"))
    return with_sqlstate(out, state=SQLSTATE_NO_FUNDS)


def online_limit_breached(principal: Column, fd_amount: Column) -> Column:
    """More than the secured share of the deposit, or more than the cap (interest not counted)."""
    share = F.lit(ONLINE_LOAN_FD_SHARE).cast("decimal(3,2)")
    cap = F.lit(ONLINE_LOAN_CAP).cast("decimal(13,2)")
    return (principal > share * fd_amount) | (principal > cap)


def check_online_loan_limits(loan_applications: DataFrame, fixed_deposits: DataFrame) -> DataFrame:
    apps = loan_applications.filter(F.col("fd_id").isNotNull()).dropDuplicates(["application_id"])
    apps = apps.select("application_id", "principal", "fd_id").join(
        fixed_deposits.select("fd_id", F.col("amount").alias("fd_amount")), "fd_id", "left"
    )
    return apps.select(
        "application_id", "fd_amount",
        fires(online_limit_breached(F.col("principal"), F.col("fd_amount")), "C18").alias("reason"),
    )
