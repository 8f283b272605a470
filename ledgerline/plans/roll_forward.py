"""Running the book forward over many months, each from the state that the last one left.

A month settles its own requests, credits fixed-deposit interest day by day and
closes: savings interest, the first day's deposit interest and a new arrears
log.  All tables of a month are written under a folder of its own, and one line
per table is appended to the list of closed months last, in a single file.  So
a month is closed entirely or not at all: a run that was stopped goes on after
the last closed month, and nothing is posted twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, utc_date, utc_midnight
from ledgerline.operators import interest as I
from ledgerline.plans.postings import settle_requests
from ledgerline.session import run_dir
from ledgerline.sources.book import read_table
from ledgerline.sources.sinks import stored_rows, write_snapshots

#: Tables that a month passes on to the next one.
CARRIED = ("accounts", "atms", "loan_book", "fixed_deposits")
CLOSED = "month_start date, table_name string, path string"


def next_month(first: dt.date) -> dt.date:
    """The first day of the month after the one that ``first`` begins."""
    return (first + dt.timedelta(days=31)).replace(day=1)


def months_of(requests: DataFrame) -> list[dt.date]:
    """First days of all UTC months from the earliest to the latest request."""
    span = requests.agg(utc_date(F.min("ts")).alias("first"), utc_date(F.max("ts")).alias("last")).first()
    months = []
    if span["first"]:
        month = span["first"].replace(day=1)
        while month <= span["last"]:
            months.append(month)
            month = next_month(month)
    return months


def run_month(book: dict[str, DataFrame], requests: DataFrame, first: dt.date, folder: str) -> dict[str, DataFrame]:
    """Settle and close one month from the state in ``book``; returns all tables written under ``folder``."""
    after = next_month(first)
    in_month = (F.col("ts") >= utc_midnight(as_date(first))) & (F.col("ts") < utc_midnight(as_date(after)))
    settled = settle_requests(book, requests.where(in_month), f"{folder}/settlement")
    rate_cards = book["rate_cards"]
    daily = I.accrue_fd_interest_between(book["fixed_deposits"], settled["accounts"], rate_cards,
                                         first + dt.timedelta(days=1), after - dt.timedelta(days=1))
    savings = I.accrue_savings_interest(daily.accounts, rate_cards)
    close = I.accrue_fd_interest(daily.fixed_deposits, savings.accounts, rate_cards, after)
    closing = close.accounts.select("account_id", F.col("balance").alias("closing_balance"))
    report = settled["accounts"].join(closing, "account_id").select(
        "account_id", F.lit(first).alias("month_start"), F.col("balance").alias("settled_balance"), "withdrawal_count",
        "closing_balance")
    written = write_snapshots({name: (df, f"{folder}/{name}") for name, df in {
        "accounts": close.accounts, "fixed_deposits": close.fixed_deposits, "report": report,
        "late_loan": I.late_loans(settled["loan_book"], after)}.items()})
    return settled | written


def roll_forward(book: dict[str, DataFrame], requests: DataFrame, out: str) -> DataFrame:
    """Run every month of ``requests`` from the tables in ``book``, going on after the last one closed in ``out``.

    Returns, for each account and month, its balance and withdrawal count after
    settlement and its balance after the month's close.
    """
    spark = requests.sparkSession
    closed: dict[dt.date, dict[str, str]] = {}
    for line in stored_rows(spark, f"{out}/closed", CLOSED).collect():  # a few lines a month
        closed.setdefault(line.month_start, {})[line.table_name] = line.path
    state, reports = dict(book), None
    for month in months_of(requests):
        if month not in closed:
            folder = f"{out}/{month:%Y-%m}/{uuid.uuid4().hex}"  # what a stopped run left is not touched
            tables = run_month(state, requests, month, folder)
            closed[month] = {n: f"{folder}/{n}" for n in ("accounts", "fixed_deposits", "report", "late_loan")} | {
                n: f"{folder}/settlement/{n}"
                for n in ("atms", "loan_book", "transfer_log", "atm_transaction_log", "loan_installment", "outcomes")}
            lines = spark.createDataFrame([(month, n, p) for n, p in closed[month].items()], CLOSED)
            lines.coalesce(1).write.mode("append").parquet(f"{out}/closed")
        else:
            tables = {n: spark.read.parquet(closed[month][n]) for n in (*CARRIED, "report")}
        state |= {name: tables[name] for name in CARRIED}
        reports = tables["report"] if reports is None else reports.unionByName(tables["report"])
    if reports is None:
        return spark.createDataFrame([], "account_id string, month_start date, settled_balance decimal(13,2), "
                                         "withdrawal_count int, closing_balance decimal(13,2)")
    return reports


def monthly_balances(spark: SparkSession, book_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stored book forward over all months of its request feed; ``out_dir`` of a stopped run resumes it."""
    names = (*CARRIED, "branches", "rate_cards")
    book = {name: read_table(spark, book_dir, name) for name in names}
    return roll_forward(book, read_table(spark, book_dir, "channel_requests"), out_dir or run_dir(spark, "roll_forward"))
