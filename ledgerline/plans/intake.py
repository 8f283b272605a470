"""Intake jobs: typed scans, feed ingestion with quarantine, and whole-book validation."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date
from ledgerline.operators.onboarding import onboard_customers
from ledgerline.plans.audits import quarantine_rows
from ledgerline.rules.structure import parents_first, with_broken_references
from ledgerline.schema import LOAN_TYPES, REQUEST_KINDS, REQUEST_NEEDS
from ledgerline.session import run_dir
from ledgerline.sources.book import load_book, read_table, typed_scan
from ledgerline.sources.sinks import append_new_rows, write_snapshot

DEFAULT_AS_OF = dt.date(2024, 7, 1)


def scan_report(spark: SparkSession, book_dir: str) -> DataFrame:
    """What each of the book's tables holds, read with its declared schema."""
    return typed_scan(spark, book_dir)


def request_shape_reason() -> Column:
    """Why a channel request is malformed: unknown kind, a needed column missing, or a bad amount."""
    kind = F.col("kind")
    missing = None
    for k, cols in REQUEST_NEEDS.items():
        lacks = None
        for c in cols:
            lacks = F.col(c).isNull() if lacks is None else (lacks | F.col(c).isNull())
        term = (kind == k) & lacks
        missing = term if missing is None else (missing | term)
    bad_amount = kind.isin("transfer", "withdrawal", "deposit") & (F.col("amount").isNull() | (F.col("amount") <= 0))
    return (
        F.when(~kind.isin(*REQUEST_KINDS) | kind.isNull(), F.lit("kind"))
        .when(missing, F.lit("missing"))
        .when(bad_amount, F.lit("amount"))
    )


def shaped_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with their UTC date and shape reason (null when well formed)."""
    return (
        requests.dropDuplicates(["request_id"])
        .withColumn("ts_date", utc_date(F.col("ts")))
        .withColumn("reason", request_shape_reason())
    )


def ingest_requests(spark: SparkSession, book_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the request feed, drop repeated deliveries, route valid requests by kind or to quarantine.

    Valid requests are appended per kind, partitioned by date; invalid ones go
    to a quarantine table with their reason.  Both appends skip request ids
    already stored, so a rerun into the same folder adds no duplicate rows.
    """
    out = out_dir or run_dir(spark, "ingest_channel_requests")
    shaped = shaped_requests(read_table(spark, book_dir, "channel_requests")).cache()
    valid = shaped.filter(F.col("reason").isNull()).drop("reason", "ts_date")
    append_new_rows(valid, f"{out}/valid", "request_id", "ts", partition_by=("kind",))
    append_new_rows(shaped.filter(F.col("reason").isNotNull()), f"{out}/quarantine", "request_id")
    return shaped.select("request_id", "kind", "ts", "ts_date", "reason")


def application_channel() -> Column:
    online = F.col("fd_id").isNotNull() & F.col("guarantor_id").isNull()
    branch = F.col("guarantor_id").isNotNull() & F.col("fd_id").isNull()
    return F.when(online, F.lit("online")).when(branch, F.lit("branch"))


def ingest_applications(spark: SparkSession, book_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load applications, collapse double submissions, and route branch and online ones or quarantine them."""
    out = out_dir or run_dir(spark, "ingest_loan_applications")
    apps = read_table(spark, book_dir, "loan_applications").dropDuplicates(["application_id"])
    apps = apps.withColumn("channel", application_channel()).withColumn(
        "reason",
        F.when(~F.trim(F.col("loan_type")).isin(*LOAN_TYPES) | F.col("loan_type").isNull(), F.lit("C01"))
        .when(F.col("channel").isNull(), F.lit("channel")),
    ).cache()
    good = apps.filter(F.col("reason").isNull())
    append_new_rows(good.filter(F.col("channel") == "branch").drop("reason"), f"{out}/branch", "application_id")
    append_new_rows(good.filter(F.col("channel") == "online").drop("reason"), f"{out}/online", "application_id")
    append_new_rows(apps.filter(F.col("reason").isNotNull()), f"{out}/quarantine", "application_id")
    return apps.select("application_id", "channel", "reason")


def validated_book(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run every table rule over the book; publish accepted rows per table and one quarantine table.

    A row is accepted when no rule names its table and key, and once if it is
    repeated; a party record is accepted when onboarding accepts it (its customer's first valid record).
    Tables are judged in the order of their references, and a row that names a rejected parent is rejected with
    it (C03, with the parent's table as detail), so every reference among the accepted tables resolves.
    Returns the quarantine table as written.
    """
    out = run_dir(spark, "validate_book")
    book = load_book(spark, book_dir)
    shape = shaped_requests(book["channel_requests"]).where(F.col("reason").isNotNull()).select(
        F.lit("channel_requests").alias("table_name"), F.col("request_id").cast("string").alias("key_value"), "reason",
        F.lit("45000").alias("sqlstate"), F.col("kind").alias("detail"),
    )
    found = write_snapshot(quarantine_rows(spark, book_dir, as_of).unionByName(shape), f"{out}/steps/found")
    accepted: dict[str, DataFrame] = {}

    def publish(name: str) -> tuple[str, DataFrame, DataFrame]:
        df = book[name]
        key = df.columns[0]
        if name == "parties":
            sound = onboard_customers(df, as_of).accepted_rows
        else:
            rejected = found.filter(F.col("table_name") == name).select(F.col("key_value").alias("_k"))
            sound = df.join(rejected.distinct(), F.col(key).cast("string").eqNullSafe(F.col("_k")), "left_anti")
            sound = sound.dropDuplicates([key])
        judged = write_snapshot(with_broken_references(sound, name, accepted), f"{out}/steps/judged/{name}")
        orphans = judged.select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), F.lit("C03").alias("reason"),
            F.lit("45000").alias("sqlstate"), F.explode("_broken").alias("detail"))
        return name, write_snapshot(judged.where(F.size("_broken") == 0).drop("_broken"), f"{out}/accepted/{name}"), orphans

    # Tables of one group are independent; submitting them together keeps the executors busy.
    quarantine = found
    with ThreadPoolExecutor(max_workers=4) as pool:
        for group in parents_first(list(book)):
            for name, table, orphans in list(pool.map(publish, group)):
                accepted[name] = table
                quarantine = quarantine.unionByName(orphans)
    return write_snapshot(quarantine, f"{out}/quarantine")


INGEST_CHANNEL_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM channel_requests)
SELECT request_id, kind, ts, CAST(timezone('UTC', ts) AS DATE) AS ts_date,
  CASE
    WHEN kind IS NULL OR kind NOT IN ('transfer', 'withdrawal', 'deposit', 'repayment', 'login') THEN 'kind'
    WHEN (kind = 'transfer' AND (account_id IS NULL OR to_account_id IS NULL OR branch_code IS NULL))
      OR (kind = 'withdrawal' AND (account_id IS NULL OR atm_id IS NULL))
      OR (kind = 'deposit' AND account_id IS NULL)
      OR (kind = 'repayment' AND loan_id IS NULL)
      OR (kind = 'login' AND (username IS NULL OR secret IS NULL)) THEN 'missing'
    WHEN kind IN ('transfer', 'withdrawal', 'deposit') AND (amount IS NULL OR amount <= 0) THEN 'amount'
  END AS reason
FROM r
"""

INGEST_LOAN_APPLICATIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (application_id) * FROM loan_applications),
c AS (
  SELECT application_id, loan_type,
         CASE WHEN fd_id IS NOT NULL AND guarantor_id IS NULL THEN 'online'
              WHEN guarantor_id IS NOT NULL AND fd_id IS NULL THEN 'branch' END AS channel
  FROM a
)
SELECT application_id, channel,
       CASE WHEN loan_type IS NULL OR trim(loan_type) NOT IN ('1', '2', '3') THEN 'C01'
            WHEN channel IS NULL THEN 'channel' END AS reason
FROM c
"""


def _typed_scan_sql() -> str:
    from ledgerline.schema import BOOK_TABLES, TABLES

    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, {len(TABLES[t].fields)}::INT AS column_count "
        f"FROM {t}"
        for t in BOOK_TABLES
    )


TYPED_SCAN_SQL = _typed_scan_sql()
