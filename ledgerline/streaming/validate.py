"""Validating channel requests as they arrive.

Each micro-batch drops requests that it repeats or that an earlier one wrote,
however old they are, then runs the shape rules and looks keys up in the stored
tables.  Accepted and rejected requests go to separate sinks, written per
micro-batch so a replay after a restart overwrites rather than repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.lookups import known_keys
from ledgerline.plans.intake import request_shape_reason
from ledgerline.streaming.feed import first_deliveries, overwrite_batch, read_batches

OUTCOME_SCHEMA = "request_id bigint, kind string, ts timestamp, reason string"


def _flag(df: DataFrame, col: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: does ``df[col]`` occur among ``keys``?

    Most requests leave most keys null.  Each null is looked up under a stand-in
    of its own that matches nothing, so that nulls spread over all tasks.
    """
    probe = F.coalesce(F.col(col).cast("string"), F.concat(F.lit("\0"), F.col("request_id")))
    marked = keys.select(F.col(keys.columns[0]).cast("string").alias("_key"), F.lit(True).alias(flag))
    joined = df.withColumn("_key", probe).join(marked, "_key", "left").drop("_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validated_requests(requests: DataFrame, accounts: DataFrame, atms: DataFrame, branches: DataFrame,
                       loan_book: DataFrame, user_logins: DataFrame) -> DataFrame:
    """Each of the distinct requests with its reason: shape rule, else an unknown key (C03), else null."""
    s = requests.withColumn("_shape", request_shape_reason())
    acct = known_keys(accounts, "account_id")
    s = _flag(s, "account_id", acct, "_from")
    s = _flag(s, "to_account_id", acct, "_to")
    # Branches and ATMs keep a fixed size whatever the book's scale.
    s = _flag(s, "branch_code", F.broadcast(known_keys(branches, "branch_code")), "_branch")
    s = _flag(s, "atm_id", F.broadcast(known_keys(atms, "atm_id")), "_atm")
    s = _flag(s, "loan_id", known_keys(loan_book, "loan_id"), "_loan")
    s = _flag(s, "username", known_keys(user_logins, "username"), "_user")
    kind = F.col("kind")
    unknown = (
        ((kind == "transfer") & ~(F.col("_from") & F.col("_to") & F.col("_branch")))
        | ((kind == "withdrawal") & ~(F.col("_from") & F.col("_atm")))
        | ((kind == "deposit") & ~F.col("_from"))
        | ((kind == "repayment") & ~F.col("_loan"))
        | ((kind == "login") & ~F.col("_user"))
    )
    reason = F.coalesce(F.col("_shape"), F.when(unknown, F.lit("C03")))
    return s.select("request_id", "kind", "ts", reason.alias("reason"))


def run_validation(spark: SparkSession, stream: DataFrame, accounts: DataFrame, atms: DataFrame,
                   branches: DataFrame, loan_book: DataFrame, user_logins: DataFrame, out_dir: str,
                   checkpoint: str):
    """Start the validation stream; accepted rows to ``out_dir/accepted``, rejected to ``out_dir/rejected``."""
    sinks = {"accepted": F.col("reason").isNull(), "rejected": F.col("reason").isNotNull()}

    def sink(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        written = [read_batches(own, f"{out_dir}/{name}", OUTCOME_SCHEMA, but=batch_id) for name in sinks]
        fresh = first_deliveries(batch, written[0].union(written[1]))
        checked = validated_requests(fresh, accounts, atms, branches, loan_book, user_logins).cache()
        for name, rows in sinks.items():
            overwrite_batch(checked.where(rows), f"{out_dir}/{name}", batch_id)
        checked.unpersist()

    return (
        stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
