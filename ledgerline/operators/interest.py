"""Periodic interest and arrears jobs, each taking the business date as an argument."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, next_period
from ledgerline.functions.money import grow_by_rate, interest_on, to_money
from ledgerline.operators.lookups import fd_types, with_savings_plan
from ledgerline.schema import INSTALLMENT_DAYS, MONEY


@dataclass
class SavingsInterestResult:
    report: DataFrame
    accounts: DataFrame


def accrue_savings_interest(accounts: DataFrame, rate_cards: DataFrame) -> SavingsInterestResult:
    """Month end: credit each savings account its plan rate and reset withdrawal counts.

    The full plan rate applies each month, to any balance; savings accounts
    without a plan and current accounts keep their balance with no interest.
    """
    a = with_savings_plan(accounts, rate_cards)
    closing = F.when(F.col("plan_rate").isNotNull(), grow_by_rate(F.col("balance"), F.col("plan_rate"))).otherwise(
        F.col("balance")
    )
    a = a.withColumn("_closing", closing).withColumn(
        "_count", F.when(F.col("account_type").isNotNull(), F.lit(0)).cast("int")
    )
    report = a.select(
        "account_id", "account_type", F.col("balance").alias("opening_balance"),
        F.when(F.col("plan_rate").isNotNull(), (F.col("_closing") - F.col("balance")).cast(MONEY)).alias("interest"),
        F.col("_closing").alias("closing_balance"), F.col("_count").alias("withdrawal_count"),
    )
    new_accounts = a.withColumn("balance", F.col("_closing")).withColumn("withdrawal_count", F.col("_count")).select(
        *accounts.columns
    )
    return SavingsInterestResult(report, new_accounts)


def compound_savings_interest(accounts: DataFrame, rate_cards: DataFrame, months: int) -> DataFrame:
    """Balances after ``months`` month ends, rounding to cents every month.

    The repetition runs inside one projection (``aggregate`` over a sequence
    of months), so the plan stays the same size for any number of months.
    """
    a = with_savings_plan(accounts.select("account_id", "account_type", "balance"), rate_cards)
    months_col = F.sequence(F.lit(1), F.lit(months)) if months > 0 else F.array().cast("array<int>")
    grown = F.aggregate(
        months_col, F.col("balance").cast("decimal(18,2)"),
        lambda bal, _m: grow_by_rate(bal, F.col("plan_rate")).cast("decimal(18,2)"),
    )
    closing = F.when(F.col("plan_rate").isNotNull(), grown).otherwise(F.col("balance"))
    return a.select("account_id", to_money(closing).alias("closing_balance"))


@dataclass
class FdInterestResult:
    report: DataFrame
    accounts: DataFrame
    fixed_deposits: DataFrame


def accrue_fd_interest(fixed_deposits: DataFrame, accounts: DataFrame, rate_cards: DataFrame,
                       as_of: dt.date | str) -> FdInterestResult:
    """Daily: credit interest on deposits due ``as_of`` to their accounts and move their dates on.

    A due deposit earns ``amount x rate / 100`` rounded to cents, or nothing
    when its type is unknown; every due deposit's next date moves 30 days on.
    """
    day = as_date(as_of)
    due = fixed_deposits.filter(F.col("next_interest_date") == day).join(fd_types(rate_cards), "type_id", "left")
    earned = due.select("account_id", F.coalesce(interest_on(F.col("amount"), F.col("fd_rate")),
                                                 F.lit(0).cast(MONEY)).alias("_earned"))
    per_account = earned.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("fds_due"), to_money(F.sum("_earned")).alias("credit")
    )
    report = per_account.join(accounts.select("account_id", F.col("balance").alias("balance_before")), "account_id")
    report = report.select(
        "account_id", "fds_due", "credit", "balance_before",
        to_money(F.col("balance_before") + F.col("credit")).alias("balance_after"),
    )
    new_accounts = (
        accounts.join(per_account.select("account_id", "credit"), "account_id", "left")
        .withColumn("balance", to_money(F.col("balance") + F.coalesce(F.col("credit"), F.lit(0))))
        .select(*accounts.columns)
    )
    new_fds = fixed_deposits.withColumn(
        "next_interest_date",
        F.when(F.col("next_interest_date") == day, next_period(day)).otherwise(F.col("next_interest_date")),
    )
    return FdInterestResult(report, new_accounts, new_fds)


def accrue_fd_interest_between(fixed_deposits: DataFrame, accounts: DataFrame, rate_cards: DataFrame,
                               first: dt.date | str, last: dt.date | str) -> FdInterestResult:
    """What :func:`accrue_fd_interest` does on each date from ``first`` to ``last``, in one pass.

    A deposit earns the same amount every time, so only the number of its
    interest dates within these days matters.
    """
    start, end, due = as_date(first), as_date(last), F.col("next_interest_date")
    times = F.when((due >= start) & (due <= end), F.floor(F.datediff(end, due) / INSTALLMENT_DAYS) + 1).otherwise(0)
    counted = fixed_deposits.withColumn("_times", times.cast("int"))
    earned = counted.where("_times > 0").join(fd_types(rate_cards), "type_id", "left").select(
        "account_id", "_times",
        (F.coalesce(interest_on(F.col("amount"), F.col("fd_rate")), F.lit(0).cast(MONEY)) * F.col("_times")).alias("_earned"))
    per_account = earned.groupBy("account_id").agg(
        F.sum("_times").cast("int").alias("fds_due"), to_money(F.sum("_earned")).alias("credit"))
    report = per_account.join(accounts.select("account_id", F.col("balance").alias("balance_before")), "account_id").select(
        "account_id", "fds_due", "credit", "balance_before",
        to_money(F.col("balance_before") + F.col("credit")).alias("balance_after"))
    new_accounts = accounts.join(per_account.select("account_id", "credit"), "account_id", "left").withColumn(
        "balance", to_money(F.col("balance") + F.coalesce(F.col("credit"), F.lit(0)))).select(*accounts.columns)
    new_fds = counted.withColumn("next_interest_date", next_period(due, F.col("_times"))).select(*fixed_deposits.columns)
    return FdInterestResult(report, new_accounts, new_fds)


def late_loans(loan_book: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Loans whose next installment date lies before ``as_of``, even if nothing is owed."""
    return loan_book.filter(as_date(as_of) > F.col("next_due_date")).select("loan_id", "customer_id")


def log_late_loans(loan_book: DataFrame, as_of: dt.date | str, log: DataFrame | None = None) -> DataFrame:
    """The late-loan log after one daily run: loans already logged are not added again."""
    late = late_loans(loan_book, as_of)
    if log is None:
        return late
    return log.unionByName(late.join(log.select("loan_id"), "loan_id", "left_anti"))


def flush_late_loans(log: DataFrame) -> DataFrame:
    """The emptied late-loan log (same columns, no rows)."""
    return log.limit(0)
