"""Stream jobs run over a book folder's request feed until it is drained.

Each job checkpoints under a fresh run folder, processes everything available
(``availableNow``) and returns its sink read back.  Started again with the
same folders, a job resumes from its checkpoint and adds no repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_dir
from ledgerline.sources.book import read_table, table_path
from ledgerline.sources.sinks import stored_rows
from ledgerline.streaming import late_loans as LL
from ledgerline.streaming import validate as SV
from ledgerline.streaming import withdrawals as SW
from ledgerline.streaming.feed import (
    batch_path,
    first_deliveries,
    is_folder,
    overwrite_batch,
    path_exists,
    read_batches,
    request_stream,
)


def _feed(spark: SparkSession, book_dir: str, feed_dir: str | None, max_files_per_trigger: int | None) -> DataFrame:
    """The request stream: every Parquet file of ``feed_dir``, or the book's own request table, a file or a folder."""
    table = feed_dir or table_path(book_dir, "channel_requests")
    if is_folder(spark, table):
        return request_stream(spark, table, None, max_files_per_trigger)
    folder, name = table.rsplit("/", 1)
    return request_stream(spark, folder, name, max_files_per_trigger)


def validate_feed(spark: SparkSession, book_dir: str, out_dir: str | None = None, feed_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate the request stream; one row per distinct request with its kind and reason."""
    out = out_dir or run_dir(spark, "stream_validate")
    stream = _feed(spark, book_dir, feed_dir, max_files_per_trigger)
    tables = [read_table(spark, book_dir, n) for n in ("accounts", "atms", "branches", "loan_book", "user_logins")]
    q = SV.run_validation(spark, stream, *tables, out_dir=out, checkpoint=f"{out}/_checkpoint")
    q.awaitTermination()
    accepted = read_batches(spark, f"{out}/accepted", SV.OUTCOME_SCHEMA)
    rejected = read_batches(spark, f"{out}/rejected", SV.OUTCOME_SCHEMA)
    return accepted.unionByName(rejected).select("request_id", "kind", "reason")


def run_debit_stream(spark: SparkSession, stream: DataFrame, accounts: DataFrame, rate_cards: DataFrame,
                     out_dir: str) -> None:
    """Store each distinct debit of the stream, then decide the stored ones as a second stream."""
    debits = f"{out_dir}/debits"

    def store(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(batch.sparkSession, debits, "request_id bigint, ts timestamp", but=batch_id)
        overwrite_batch(first_deliveries(batch, earlier), debits, batch_id)

    def decide(batch: DataFrame, batch_id: int) -> None:
        session, names = batch.sparkSession, [c.split()[0] for c in SW.STATE_SCHEMA.split(", ")]
        before = batch_path(f"{out_dir}/state", batch_id - 1)
        state = stored_rows(session, before, SW.STATE_SCHEMA)
        overwrite_batch(SW.debit_outcomes(batch, accounts, rate_cards, state), f"{out_dir}/outcomes", batch_id)
        moved = session.read.parquet(batch_path(f"{out_dir}/outcomes", batch_id)).where("last").select(*names)
        kept = state.join(moved, "account_id", "left_anti").select(*names)
        overwrite_batch(kept.unionByName(moved), f"{out_dir}/state", batch_id)

    _drain(stream.where(F.col("kind").isin("transfer", "withdrawal")), store, f"{out_dir}/_checkpoint_debits")
    if path_exists(spark, debits):
        _drain(request_stream(spark, debits, None), decide, f"{out_dir}/_checkpoint")


def _drain(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed everything available to ``sink``, one micro-batch at a time."""
    query = stream.writeStream.foreachBatch(sink).outputMode("append")
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def debit_stream_outcomes(spark: SparkSession, book_dir: str, out_dir: str | None = None,
                          feed_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accept or reject every debit of the stream against per-account state."""
    out = out_dir or run_dir(spark, "stream_withdrawals")
    stream = _feed(spark, book_dir, feed_dir, max_files_per_trigger)
    accounts, rate_cards = (read_table(spark, book_dir, n) for n in ("accounts", "rate_cards"))
    run_debit_stream(spark, stream, accounts, rate_cards, out)
    return read_batches(spark, f"{out}/outcomes", SW.OUTCOME_SCHEMA)


def monthly_late_loans(spark: SparkSession, book_dir: str, out_dir: str | None = None,
                       feed_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each overdue loan once per calendar month, with the first overdue observation day.

    A loan and month emitted by an earlier run stands, also if an earlier day
    of that month arrives later.
    """
    out = out_dir or run_dir(spark, "stream_late_loans")
    target = f"{out}/late_loans"

    def store(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(LL.observed_days(batch), f"{out}/days", batch_id)

    _drain(_feed(spark, book_dir, feed_dir, max_files_per_trigger), store, f"{out}/_checkpoint")
    months = LL.months_of(read_batches(spark, f"{out}/days", LL.DAY_SCHEMA))
    late = LL.overdue_in_months(months, read_table(spark, book_dir, "loan_book"))
    if path_exists(spark, target):
        emitted = spark.read.schema(LL.OUTPUT_SCHEMA).parquet(target)
        late = late.join(emitted, ["loan_id", "month_start"], "left_anti")
    late.write.mode("append").parquet(target)
    return spark.read.schema(LL.OUTPUT_SCHEMA).parquet(target)


STREAM_VALIDATE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM channel_requests),
s AS (
  SELECT request_id, kind, CASE
    WHEN kind IS NULL OR kind NOT IN ('transfer', 'withdrawal', 'deposit', 'repayment', 'login') THEN 'kind'
    WHEN (kind = 'transfer' AND (account_id IS NULL OR to_account_id IS NULL OR branch_code IS NULL))
      OR (kind = 'withdrawal' AND (account_id IS NULL OR atm_id IS NULL))
      OR (kind = 'deposit' AND account_id IS NULL)
      OR (kind = 'repayment' AND loan_id IS NULL)
      OR (kind = 'login' AND (username IS NULL OR secret IS NULL)) THEN 'missing'
    WHEN kind IN ('transfer', 'withdrawal', 'deposit') AND (amount IS NULL OR amount <= 0) THEN 'amount'
    WHEN (kind = 'transfer' AND (account_id NOT IN (SELECT account_id FROM accounts)
                                 OR to_account_id NOT IN (SELECT account_id FROM accounts)
                                 OR branch_code NOT IN (SELECT branch_code FROM branches)))
      OR (kind = 'withdrawal' AND (account_id NOT IN (SELECT account_id FROM accounts)
                                   OR atm_id NOT IN (SELECT atm_id FROM atms)))
      OR (kind = 'deposit' AND account_id NOT IN (SELECT account_id FROM accounts))
      OR (kind = 'repayment' AND loan_id NOT IN (SELECT loan_id FROM loan_book))
      OR (kind = 'login' AND username NOT IN (SELECT username FROM user_logins WHERE username IS NOT NULL))
      THEN 'C03' END AS reason
  FROM r
)
SELECT request_id, kind, reason FROM s
"""

STREAM_LATE_LOANS_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS d FROM channel_requests)
SELECT l.loan_id, l.customer_id, CAST(date_trunc('month', days.d) AS DATE) AS month_start, min(days.d) AS first_seen
FROM loan_book l JOIN days ON days.d > l.next_due_date
GROUP BY l.loan_id, l.customer_id, CAST(date_trunc('month', days.d) AS DATE)
"""
