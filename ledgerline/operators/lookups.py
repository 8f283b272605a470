"""Key lookups shared by rules and postings.

The rate card holds one row per product and keeps a fixed, small size however
large the book grows, so its product tables are broadcast.  Every other lookup
is an equi-join left to Spark's planner and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import canon


def _one_per(df: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def savings_plans(rate_cards: DataFrame) -> DataFrame:
    """Savings plans keyed by ``plan_key``: the plan code trimmed and lower-cased."""
    plans = rate_cards.filter(F.col("plan_kind") == "savings").select(
        canon(F.col("plan_code")).alias("plan_key"),
        F.col("plan_code").alias("plan_code"),
        F.col("rate").alias("plan_rate"),
        F.col("minimum_balance").alias("plan_minimum"),
    )
    return F.broadcast(_one_per(plans, "plan_key", "plan_code"))


def fd_types(rate_cards: DataFrame) -> DataFrame:
    """Fixed-deposit types keyed by their exact code."""
    return F.broadcast(
        rate_cards.filter(F.col("plan_kind") == "fixed_deposit").select(
            F.col("plan_code").alias("type_id"), F.col("rate").alias("fd_rate"), F.col("term").alias("fd_term")
        )
    )


def loan_plans(rate_cards: DataFrame) -> DataFrame:
    """Loan plans keyed by their exact code; callers trim the requested loan type."""
    return F.broadcast(
        rate_cards.filter(F.col("plan_kind") == "loan").select(
            F.col("plan_code").alias("loan_key"), F.col("rate").alias("loan_rate"), F.col("term").alias("loan_term")
        )
    )


def with_savings_plan(accounts: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Accounts with ``plan_code``, ``plan_rate`` and ``plan_minimum`` of their savings plan (null if none)."""
    return (
        accounts.withColumn("plan_key", canon(F.col("account_type")))
        .join(savings_plans(rate_cards), "plan_key", "left")
        .drop("plan_key")
    )


def with_loan_plan(applications: DataFrame, rate_cards: DataFrame, type_col: str = "loan_type") -> DataFrame:
    return (
        applications.withColumn("loan_key", F.trim(F.col(type_col)))
        .join(loan_plans(rate_cards), "loan_key", "left")
        .drop("loan_key")
    )


def first_parties(parties: DataFrame) -> DataFrame:
    """Each customer's earliest onboarding row by ``received_ts``.

    Rows that tie on the earliest time are ordered by their other fields
    (nulls first), so the pick is deterministic.  Computed as a min over a
    struct, which combines map-side, so a customer sent many times never
    gathers all of its rows into one task.
    """
    return parties.groupBy("customer_id").agg(
        F.min(F.struct("received_ts", "party_type", "birth_date", "first_name", "last_name")).alias("p")
    ).select("customer_id", "p.party_type", "p.birth_date", "p.first_name", "p.last_name")


def known_keys(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of ``col``, for semi and anti joins."""
    name = alias or col
    return df.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()


def flag_membership(df: DataFrame, col: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add a Boolean ``flag``: does ``df[col]`` occur among ``keys`` (one column)?

    Null values are never members.
    """
    key_name = keys.columns[0]
    marked = keys.select(F.col(key_name).alias(col)).withColumn(flag, F.lit(True))
    return df.join(marked, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
