"""Overdue loans per calendar month, with the request stream as the clock.

Each request contributes its UTC date as an observation day.  The distinct days
of every micro-batch are stored, a tiny table, so a day counts whenever its
rows arrive.  Months hold at most 31 days and are broadcast, and a loan is
overdue in a month exactly when the month's last observation day is after its
due date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date

DAY_SCHEMA = "day date"
OUTPUT_SCHEMA = "loan_id bigint, customer_id string, month_start date, first_seen date"


def observed_days(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("ts").isNotNull()).select(utc_date(F.col("ts")).alias("day")).distinct()


def months_of(days: DataFrame) -> DataFrame:
    """Per calendar month, its distinct days in order."""
    return (
        days.groupBy(F.trunc("day", "month").alias("month_start")).agg(F.array_sort(F.collect_set("day")).alias("days"))
    )


def overdue_in_months(months: DataFrame, loan_book: DataFrame) -> DataFrame:
    """Loans overdue on some observation day of each month, with the first such day."""
    m = F.broadcast(months.withColumn("_last", F.array_max("days")))
    loans = loan_book.select("loan_id", "customer_id", "next_due_date")
    joined = loans.join(m, F.col("_last") > F.col("next_due_date"), "inner")
    return joined.select(
        "loan_id", "customer_id", "month_start",
        F.array_min(F.filter("days", lambda d: d > F.col("next_due_date"))).alias("first_seen"),
    )
