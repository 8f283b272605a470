"""Periodic jobs: month-end savings interest, daily deposit interest and the arrears log.

Every job takes its business date as an argument and never reads the clock.
Snapshots go to a fresh run folder, so a retry starts from the input snapshot
and never from its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import interest as I
from ledgerline.session import run_dir
from ledgerline.sources.book import read_table
from ledgerline.sources.sinks import append_new_rows, write_snapshot

DEFAULT_FD_DAY = dt.date(2024, 3, 15)
DEFAULT_LATE_DAY = dt.date(2024, 1, 1)
DEFAULT_FLUSH_FIRST = dt.date(2023, 12, 1)
DEFAULT_CLOSE_DAY = dt.date(2024, 2, 1)
DEFAULT_MONTHS = 12


def _t(spark: SparkSession, book_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, book_dir, n) for n in names]


def month_end_savings_interest(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, rate_cards = _t(spark, book_dir, "accounts", "rate_cards")
    res = I.accrue_savings_interest(accounts, rate_cards)
    out = run_dir(spark, "accrue_savings_interest")
    write_snapshot(res.accounts, f"{out}/accounts")
    return write_snapshot(res.report, f"{out}/report")


def projected_savings_balances(spark: SparkSession, book_dir: str, months: int = DEFAULT_MONTHS) -> DataFrame:
    accounts, rate_cards = _t(spark, book_dir, "accounts", "rate_cards")
    return I.compound_savings_interest(accounts, rate_cards, months)


def daily_fd_interest(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_FD_DAY) -> DataFrame:
    fds, accounts, rate_cards = _t(spark, book_dir, "fixed_deposits", "accounts", "rate_cards")
    res = I.accrue_fd_interest(fds, accounts, rate_cards, as_of)
    out = run_dir(spark, "accrue_fd_interest")
    write_snapshot(res.fixed_deposits, f"{out}/fixed_deposits")
    write_snapshot(res.accounts, f"{out}/accounts")
    return write_snapshot(res.report, f"{out}/report")


def _empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "loan_id bigint, customer_id string")


def daily_late_loan_log(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_LATE_DAY) -> DataFrame:
    """The arrears log after one daily run on an empty log; only new loans are appended."""
    (loans,) = _t(spark, book_dir, "loan_book")
    log_path = f"{run_dir(spark, 'log_late_loans')}/late_loan"
    write_snapshot(_empty_log(spark), log_path)
    append_new_rows(I.late_loans(loans, as_of), log_path, "loan_id")
    return spark.read.parquet(log_path).select("loan_id", "customer_id")


def flushed_late_loan_log(spark: SparkSession, book_dir: str, first: dt.date = DEFAULT_FLUSH_FIRST,
                          as_of: dt.date = DEFAULT_LATE_DAY) -> DataFrame:
    """Log for ``first``, flush the log, then log for ``as_of``: only loans still late remain."""
    (loans,) = _t(spark, book_dir, "loan_book")
    out = run_dir(spark, "flush_late_loans")
    before = write_snapshot(I.log_late_loans(loans, first), f"{out}/late_loan_v1")
    flushed = write_snapshot(I.flush_late_loans(before), f"{out}/late_loan_v2")
    return write_snapshot(I.log_late_loans(loans, as_of, flushed), f"{out}/late_loan_v3")


def first_of_month_close(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_CLOSE_DAY) -> DataFrame:
    """Savings interest, then deposit interest on the new balances, then a fresh arrears log."""
    accounts, fds, loans, rate_cards = _t(spark, book_dir, "accounts", "fixed_deposits", "loan_book", "rate_cards")
    out = run_dir(spark, "month_end_close")
    savings = I.accrue_savings_interest(accounts, rate_cards)
    acc1 = write_snapshot(savings.accounts, f"{out}/accounts_after_savings_interest")
    fd = I.accrue_fd_interest(fds, acc1, rate_cards, as_of)
    write_snapshot(fd.fixed_deposits, f"{out}/fixed_deposits")
    acc2 = write_snapshot(fd.accounts, f"{out}/accounts")
    flushed = I.flush_late_loans(_empty_log(spark))
    write_snapshot(I.log_late_loans(loans, as_of, flushed), f"{out}/late_loan")
    return acc2.select("account_id", "balance", "withdrawal_count")


_PLAN = """
plan AS (
  SELECT lower(trim(plan_code)) AS plan_key, arg_min(rate, plan_code) AS rate
  FROM rate_cards WHERE plan_kind = 'savings' GROUP BY 1
)"""

ACCRUE_SAVINGS_INTEREST_SQL = f"""
WITH {_PLAN}, closed AS (
  SELECT a.account_id, a.account_type, a.balance AS opening_balance, p.rate,
         CASE WHEN p.rate IS NOT NULL THEN CAST(round(a.balance * (100 + p.rate) * 0.01, 2) AS DECIMAL(13,2))
              ELSE a.balance END AS closing_balance,
         CASE WHEN a.account_type IS NOT NULL THEN 0 END AS withdrawal_count
  FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
)
SELECT account_id, account_type, opening_balance,
       CAST(CASE WHEN rate IS NOT NULL THEN closing_balance - opening_balance END AS DECIMAL(13,2)) AS interest,
       closing_balance, withdrawal_count::INT AS withdrawal_count
FROM closed
"""

COMPOUND_SAVINGS_INTEREST_SQL = f"""
WITH RECURSIVE {_PLAN}, months(account_id, rate, m, balance) AS (
  SELECT a.account_id, p.rate, 0, CAST(a.balance AS DECIMAL(18,2))
  FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
  UNION ALL
  SELECT account_id, rate, m + 1,
         CASE WHEN rate IS NOT NULL THEN CAST(round(balance * (100 + rate) * 0.01, 2) AS DECIMAL(18,2))
              ELSE balance END
  FROM months WHERE m < 12
)
SELECT account_id, CAST(balance AS DECIMAL(13,2)) AS closing_balance FROM months WHERE m = 12
"""

_FD_CREDIT = """
due AS (
  SELECT f.fd_id, f.account_id,
         coalesce(CAST(round(f.amount * r.rate * 0.01, 2) AS DECIMAL(13,2)), 0.00) AS earned
  FROM fixed_deposits f LEFT JOIN rate_cards r ON r.plan_kind = 'fixed_deposit' AND r.plan_code = f.type_id
  WHERE f.next_interest_date = DATE '{day}'
), credit AS (
  SELECT account_id, count(*)::INT AS fds_due, CAST(sum(earned) AS DECIMAL(13,2)) AS credit
  FROM due GROUP BY account_id
)"""

ACCRUE_FD_INTEREST_SQL = f"""
WITH {_FD_CREDIT.format(day="2024-03-15")}
SELECT a.account_id, c.fds_due, c.credit, a.balance AS balance_before,
       CAST(a.balance + c.credit AS DECIMAL(13,2)) AS balance_after
FROM accounts a JOIN credit c ON c.account_id = a.account_id
"""

LOG_LATE_LOANS_SQL = "SELECT loan_id, customer_id FROM loan_book WHERE DATE '2024-01-01' > next_due_date"

FLUSH_LATE_LOANS_SQL = LOG_LATE_LOANS_SQL

MONTH_END_CLOSE_SQL = f"""
WITH {_PLAN}, {_FD_CREDIT.format(day="2024-02-01")[1:]}, closed AS (
  SELECT a.account_id,
         CASE WHEN p.rate IS NOT NULL THEN CAST(round(a.balance * (100 + p.rate) * 0.01, 2) AS DECIMAL(13,2))
              ELSE a.balance END AS balance,
         CASE WHEN a.account_type IS NOT NULL THEN 0 END AS withdrawal_count
  FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
)
SELECT c.account_id, CAST(c.balance + coalesce(d.credit, 0) AS DECIMAL(13,2)) AS balance,
       c.withdrawal_count::INT AS withdrawal_count
FROM closed c LEFT JOIN credit d ON d.account_id = c.account_id
"""
