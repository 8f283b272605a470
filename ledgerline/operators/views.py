"""Reporting views over the book, also registered as SQL views.

Directory views are projections; the history views join each posted row to
the owners of its accounts, one lookup per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.keyed import descending_rank


def branch_details(branches: DataFrame) -> DataFrame:
    return branches.select("branch_code", "name")


def account_details(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "customer_id", "branch_code", "balance", "nominee_id")


def customer_details(individuals: DataFrame) -> DataFrame:
    """Individual customers: id, first and last name."""
    return individuals.select("customer_id", "first_name", "last_name")


def login_details(user_logins: DataFrame) -> DataFrame:
    return user_logins.select("username", "digest", "role")


def account_types(rate_cards: DataFrame) -> DataFrame:
    return rate_cards.filter(F.col("plan_kind") == "savings").select(F.col("plan_code").alias("account_type"))


def application_status(loan_applications: DataFrame) -> DataFrame:
    """Approval status of every application, online ones included."""
    return loan_applications.groupBy("application_id").agg(
        F.max(F.col("approved_ts").isNotNull()).alias("approved")
    )


def atm_details(atms: DataFrame) -> DataFrame:
    return atms.select("atm_id")


def _owners(accounts: DataFrame, account_col: str, owner_col: str) -> DataFrame:
    return accounts.select(F.col("account_id").alias(account_col), F.col("customer_id").alias(owner_col))


def transfer_history(transfer_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posted transfers with both owners, newest (highest request_id) first."""
    joined = transfer_log.join(_owners(accounts, "from_account_id", "from_customer_id"), "from_account_id", "left")
    joined = joined.join(_owners(accounts, "to_account_id", "to_customer_id"), "to_account_id", "left")
    ranked = descending_rank(joined, "request_id", "newest_rank")
    return ranked.select(
        "request_id", "from_account_id", "to_account_id", "ts", "amount", "from_customer_id", "to_customer_id",
        "newest_rank",
    ).orderBy("newest_rank")


def atm_history(withdrawal_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posted cash withdrawals with the owner of each account."""
    return withdrawal_log.join(_owners(accounts, "account_id", "customer_id"), "account_id", "left").select(
        "request_id", "account_id", "atm_id", "ts", "amount", "customer_id"
    )


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary SQL view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
