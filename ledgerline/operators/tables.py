"""Table changes on immutable snapshots: keyed merge, cascading delete and appends."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lookups import flag_membership, known_keys


def merge_by_key(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Keyed upsert: rows of ``changes`` replace stored rows with the same key; new keys are inserted.

    ``changes`` holds at most one row per key and the columns of ``stored``.
    """
    marked = changes.select(*stored.columns).withColumn("_new", F.lit(True))
    kept = stored.join(changes.select(key), key, "left_anti").withColumn("_new", F.lit(False))
    return kept.unionByName(marked).drop("_new")


def latest_versions(parties: DataFrame) -> DataFrame:
    """Per customer: the contact details of the latest record and the number of distinct records."""
    versions = parties.distinct()
    # Records tied on the latest time are ordered by their contact fields, so the pick is deterministic.
    return versions.groupBy("customer_id").agg(
        F.max(F.struct("received_ts", "address", "phone", "email")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    ).select("customer_id", "_last.address", "_last.phone", "_last.email", "_last.received_ts", "versions")


def first_versions(parties: DataFrame) -> DataFrame:
    return parties.groupBy("customer_id").agg(
        F.min(F.struct("received_ts", "address", "phone", "email")).alias("_first")
    ).select("customer_id", "_first.address", "_first.phone", "_first.email", "_first.received_ts")


@dataclass
class CascadeResult:
    outcomes: DataFrame
    accounts: DataFrame
    fixed_deposits: DataFrame


def delete_orphan_savings(accounts: DataFrame, parties: DataFrame, fixed_deposits: DataFrame,
                          loan_applications: DataFrame, channel_requests: DataFrame) -> CascadeResult:
    """Delete savings accounts whose customer is unknown, cascading to their fixed deposits.

    A delete is blocked, removing nothing, when one of the account's deposits
    secures a loan application ('online_loan'), else when a transfer or
    withdrawal names the account ('request_log').
    """
    keys = accounts.filter(F.col("account_type").isNotNull()).join(
        known_keys(parties, "customer_id"), "customer_id", "left_anti"
    ).select("account_id")
    fds = fixed_deposits.select("fd_id", "account_id").join(keys, "account_id", "left_semi")
    secured = known_keys(loan_applications, "fd_id")
    fds = flag_membership(fds, "fd_id", secured, "_secured")
    per_key = fds.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("_fds"), F.max("_secured").alias("_secured")
    )
    moves = channel_requests.filter(F.col("kind").isin("transfer", "withdrawal"))
    named = known_keys(moves, "account_id").unionByName(known_keys(moves, "to_account_id", "account_id")).distinct()
    k = keys.join(per_key, "account_id", "left")
    k = flag_membership(k, "account_id", named, "_logged")
    blocked = F.when(F.coalesce(F.col("_secured"), F.lit(False)), F.lit("online_loan")).when(
        F.col("_logged"), F.lit("request_log")
    )
    decided = k.withColumn("blocked_by", blocked).withColumn("deleted", F.col("blocked_by").isNull()).cache()
    outcomes = decided.select(
        "account_id", "deleted", "blocked_by",
        F.when(F.col("deleted"), F.coalesce(F.col("_fds"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias(
            "fds_removed"),
    )
    gone = decided.filter("deleted").select("account_id")
    return CascadeResult(
        outcomes,
        accounts.join(gone, "account_id", "left_anti"),
        fixed_deposits.join(gone, "account_id", "left_anti"),
    )
