"""What customers hold and owe, alone and in groups tied by guarantees, and the loan desk's decisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.loan_desk import decide_applications, desk_outcomes, desk_tables
from ledgerline.operators.reports import distinct_applications
from ledgerline.session import run_dir
from ledgerline.sources.book import read_table
from ledgerline.sources.sinks import write_snapshot, write_snapshots

TOTAL = "decimal(23,2)"
DESK_DAY = dt.date(2024, 7, 1)


def customer_positions(spark: SparkSession, book_dir: str) -> DataFrame:
    """Each customer's accounts, fixed deposits and loans, and the net of what is held and owed.

    Each table is summed by customer before it is joined, so that holding
    several accounts and loans at once inflates no figure.
    """
    parties, accounts, deposits, loans = (
        read_table(spark, book_dir, n) for n in ("parties", "accounts", "fixed_deposits", "loan_book"))
    saved = deposits.groupBy("account_id").agg(F.sum("amount").alias("saved"))
    held = accounts.join(saved, "account_id", "left").groupBy("customer_id").agg(
        F.count("account_id").alias("account_count"), F.sum("balance").alias("balance_total"), F.sum("saved").alias("fd_total"))
    owed = loans.groupBy("customer_id").agg(F.count("loan_id").alias("loan_count"), F.sum("amount").alias("loan_owed"))
    found = parties.select("customer_id").distinct().join(held, "customer_id", "full").join(owed, "customer_id", "full")

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast(TOTAL)

    net = total("balance_total") + total("fd_total") - total("loan_owed")
    return found.select(
        "customer_id", F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
        total("balance_total").alias("balance_total"), total("fd_total").alias("fd_total"),
        F.coalesce("loan_count", F.lit(0)).cast("long").alias("loan_count"), total("loan_owed").alias("loan_owed"),
        net.cast(TOTAL).alias("net_position"))


def guarantee_groups(spark: SparkSession, book_dir: str) -> DataFrame:
    """Groups of customers tied by loan guarantees, directly or through others, and what each group owes."""
    loans, applications = read_table(spark, book_dir, "loan_book"), read_table(spark, book_dir, "loan_applications")
    named = distinct_applications(applications.select("application_id", "guarantor_id"))
    ties = write_snapshot(
        loans.select("loan_id", "customer_id", "amount", "application_id").join(named, "application_id", "left"),
        f"{run_dir(spark, 'guarantee_groups')}/ties")
    groups = connected_components(ties, "customer_id", "guarantor_id")
    borrowed = ties.groupBy("customer_id").agg(F.count("loan_id").alias("loans"), F.sum("amount").alias("owed"))
    people = borrowed.join(ties.select(F.col("guarantor_id").alias("customer_id")).where("customer_id is not null").distinct(),
                           "customer_id", "full")
    members = people.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").withColumn(
        "group_id", F.coalesce("component", "customer_id"))
    totals = members.groupBy("group_id").agg(
        F.count("customer_id").alias("group_size"), F.coalesce(F.sum("loans"), F.lit(0)).cast("long").alias("group_loans"),
        F.coalesce(F.sum("owed"), F.lit(0)).cast(TOTAL).alias("group_owed"))
    return members.select("customer_id", "group_id").join(totals, "group_id").select(
        "customer_id", "group_id", "group_size", "group_loans", "group_owed")


def loan_desk(spark: SparkSession, book_dir: str, as_of: dt.date = DESK_DAY) -> DataFrame:
    """Decide every loan application and publish the loans, guarantees and rejections that follow."""
    apps, parties, deposits, loans, cards = (
        read_table(spark, book_dir, n)
        for n in ("loan_applications", "parties", "fixed_deposits", "loan_book", "rate_cards"))
    out = run_dir(spark, "loan_desk")
    decided = write_snapshot(decide_applications(apps, parties, deposits, loans, cards, as_of), f"{out}/decisions")
    tables = desk_tables(decided, apps, loans)
    written = write_snapshots({n: (df, f"{out}/{n}") for n, df in tables.items()})
    online = decided.where("status = 'granted' and channel = 'online'").select("application_id", "fd_id")
    write_snapshots({
        "online_loan": (written["new_loans"].join(online, "application_id").select("loan_id", "fd_id"), f"{out}/online_loan"),
        "loan_book": (loans.unionByName(written["new_loans"]), f"{out}/loan_book"),
    })
    return desk_outcomes(decided)
