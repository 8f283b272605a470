"""Posting jobs: onboarding, account opening, loans and request settlement.

Each job reads the book, runs its operator, writes every table it changes as
a new snapshot under a fresh run folder, and returns its outcomes read back
from what was written, so all tables of one run derive from one set of
outcomes.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import loans as L
from ledgerline.operators import onboarding as O
from ledgerline.operators import settlement as S
from ledgerline.operators import tables as T
from ledgerline.operators import views as V
from ledgerline.session import run_dir
from ledgerline.sources.book import read_table
from ledgerline.sources.sinks import append_new_rows, write_snapshot, write_snapshots

DEFAULT_AS_OF = dt.date(2024, 7, 1)
DEFAULT_APPROVAL_DAY = dt.date(2024, 4, 1)


def _t(spark: SparkSession, book_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, book_dir, n) for n in names]


def _write_all(out: str, tables: dict[str, DataFrame], partition_by: dict[str, tuple[str, ...]] | None = None
               ) -> dict[str, DataFrame]:
    parts = partition_by or {}
    if any(parts.values()):
        return {name: write_snapshot(df, f"{out}/{name}", parts.get(name, ())) for name, df in tables.items()}
    return write_snapshots({name: (df, f"{out}/{name}") for name, df in tables.items()})


# ---------------------------------------------------------------- customers and accounts


def onboarding_outcomes(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    (parties,) = _t(spark, book_dir, "parties")
    res = O.onboard_customers(parties, as_of)
    out = run_dir(spark, "onboard_customers")
    written = _write_all(out, {
        "outcomes": res.outcomes, "customer": res.customers, "individual": res.individuals,
        "organization": res.organizations, "quarantine": res.quarantine,
    })
    return written["outcomes"]


def individual_customer_view(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    (parties,) = _t(spark, book_dir, "parties")
    res = O.onboard_customers(parties, as_of)
    view = V.customer_details(res.individuals)
    V.register_views(spark, {"customer_details": view})
    return view


def savings_account_openings(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    accounts, parties, branches, nominees, rate_cards = _t(
        spark, book_dir, "accounts", "parties", "branches", "nominees", "rate_cards")
    res = O.open_savings_accounts(accounts, parties, branches, nominees, rate_cards, as_of)
    out = run_dir(spark, "open_savings_accounts")
    written = _write_all(out, {"outcomes": res.outcomes, "account": res.accounts,
                               "savings_account": res.savings_accounts})
    return written["outcomes"]


def fixed_deposit_openings(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    fds, accounts, rate_cards = _t(spark, book_dir, "fixed_deposits", "accounts", "rate_cards")
    res = O.open_fixed_deposits(fds, accounts, rate_cards, as_of)
    out = run_dir(spark, "open_fixed_deposits")
    outcomes = write_snapshot(res.outcomes, f"{out}/outcomes")
    opened = outcomes.filter("accepted").select("fd_id", "next_interest_date")
    accepted = fds.drop("next_interest_date").join(opened, "fd_id").select(*fds.columns)
    append_new_rows(accepted, f"{out}/fixed_deposit", "fd_id")
    return outcomes


def customer_merge(spark: SparkSession, book_dir: str) -> DataFrame:
    """Merge re-sent onboarding records into the customer table: latest record wins."""
    (parties,) = _t(spark, book_dir, "parties")
    out = run_dir(spark, "update_rows")
    stored = write_snapshot(T.first_versions(parties), f"{out}/customer_v1")
    latest = T.latest_versions(parties)
    merged = T.merge_by_key(stored, latest.drop("versions"), "customer_id")
    merged = write_snapshot(merged, f"{out}/customer_v2")
    return merged.join(latest.select("customer_id", "versions"), "customer_id").select(
        "customer_id", "address", "phone", "email", "received_ts", "versions"
    )


def orphan_savings_deletion(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, parties, fds, apps, requests = _t(
        spark, book_dir, "accounts", "parties", "fixed_deposits", "loan_applications", "channel_requests")
    res = T.delete_orphan_savings(accounts, parties, fds, apps, requests)
    out = run_dir(spark, "delete_cascade")
    written = _write_all(out, {"outcomes": res.outcomes, "accounts": res.accounts,
                               "fixed_deposits": res.fixed_deposits})
    return written["outcomes"]


# ---------------------------------------------------------------- loans


def loan_application_outcomes(spark: SparkSession, book_dir: str) -> DataFrame:
    apps, parties, rate_cards = _t(spark, book_dir, "loan_applications", "parties", "rate_cards")
    res = L.apply_for_loans(apps, parties, rate_cards)
    out = run_dir(spark, "apply_for_loans")
    written = _write_all(out, {"outcomes": res.outcomes, "loan_application": res.applications,
                               "guarantor": res.guarantors})
    return written["outcomes"]


def guarantor_table(spark: SparkSession, book_dir: str) -> DataFrame:
    """The guarantor table after applying for every branch loan, upserted into an empty one."""
    apps, parties, rate_cards = _t(spark, book_dir, "loan_applications", "parties", "rate_cards")
    res = L.apply_for_loans(apps, parties, rate_cards)
    out = run_dir(spark, "record_guarantees")
    empty = spark.createDataFrame([], "guarantor_id string, loan_count int")
    stored = write_snapshot(empty, f"{out}/guarantor_v0")
    added = res.outcomes.filter("accepted").join(apps.select("application_id", "guarantor_id").dropDuplicates(
        ["application_id"]), "application_id").groupBy("guarantor_id").agg(
        F.count(F.lit(1)).cast("int").alias("added"))
    return write_snapshot(L.upsert_guarantors(stored, added), f"{out}/guarantor_v1")


def loan_approvals(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_APPROVAL_DAY) -> DataFrame:
    apps, loans, parties, rate_cards = _t(spark, book_dir, "loan_applications", "loan_book", "parties", "rate_cards")
    res = L.approve_loans(apps, loans, parties, rate_cards, as_of)
    out = run_dir(spark, "approve_loans")
    written = _write_all(out, {"outcomes": res.outcomes, "loan_application": res.applications,
                               "new_loans": res.new_loans})
    write_snapshot(loans.unionByName(written["new_loans"]), f"{out}/loan_book")
    return written["outcomes"]


def new_loan_ids(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_APPROVAL_DAY) -> DataFrame:
    apps, loans, parties, rate_cards = _t(spark, book_dir, "loan_applications", "loan_book", "parties", "rate_cards")
    res = L.approve_loans(apps, loans, parties, rate_cards, as_of)
    return res.new_loans.select("application_id", "loan_id")


def online_loan_outcomes(spark: SparkSession, book_dir: str) -> DataFrame:
    apps, parties, fds, rate_cards, loans = _t(
        spark, book_dir, "loan_applications", "parties", "fixed_deposits", "rate_cards", "loan_book")
    res = L.originate_online_loans(apps, parties, fds, rate_cards, loans)
    out = run_dir(spark, "originate_online_loans")
    written = _write_all(out, {
        "outcomes": res.outcomes, "loan_application": res.applications, "new_loans": res.new_loans,
        "online_loan": res.links, "guarantor": res.guarantors,
    })
    return written["outcomes"]


# ---------------------------------------------------------------- settlement


def deposit_outcomes(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, rate_cards, requests = _t(spark, book_dir, "accounts", "rate_cards", "channel_requests")
    res = S.post_deposits(accounts, rate_cards, requests)
    out = run_dir(spark, "post_deposits")
    written = _write_all(out, {"outcomes": res.outcomes, "accounts": res.accounts})
    return written["outcomes"]


def repayment_outcomes(spark: SparkSession, book_dir: str) -> DataFrame:
    loans, requests = _t(spark, book_dir, "loan_book", "channel_requests")
    res = S.pay_installments(loans, requests)
    out = run_dir(spark, "pay_installments")
    written = _write_all(out, {"outcomes": res.outcomes, "loan_book": res.loan_book,
                               "loan_installment": res.installments},
                         {"loan_installment": ()})
    return written["outcomes"]


def _transfers(spark: SparkSession, book_dir: str) -> tuple[S.TransferResult, DataFrame]:
    accounts, branches, rate_cards, requests = _t(
        spark, book_dir, "accounts", "branches", "rate_cards", "channel_requests")
    return S.post_transfers(accounts, branches, rate_cards, requests), accounts


def transfer_outcomes(spark: SparkSession, book_dir: str) -> DataFrame:
    res, _ = _transfers(spark, book_dir)
    out = run_dir(spark, "post_transfers")
    written = _write_all(out, {"outcomes": res.outcomes, "accounts": res.accounts})
    append_new_rows(res.log, f"{out}/transfer_log", "request_id", "ts")
    return written["outcomes"]


def transfer_history_view(spark: SparkSession, book_dir: str) -> DataFrame:
    res, accounts = _transfers(spark, book_dir)
    out = run_dir(spark, "transfer_history")
    log = write_snapshot(res.log, f"{out}/transfer_log")
    view = V.transfer_history(log, accounts)
    V.register_views(spark, {"transfer_history": view})
    return view


def transfer_log_appends(spark: SparkSession, book_dir: str) -> DataFrame:
    """Append accepted transfers to an empty transfer log twice; the second append adds nothing."""
    res, _ = _transfers(spark, book_dir)
    out = run_dir(spark, "append_rows")
    accepted = write_snapshot(res.log, f"{out}/accepted")
    log_path = f"{out}/transfer_log"
    append_new_rows(accepted, log_path, "request_id", "ts")
    append_new_rows(accepted, log_path, "request_id", "ts")
    return spark.read.parquet(log_path).select(
        "request_id", "from_account_id", "to_account_id", "branch_code", "ts", "amount"
    )


def _withdrawals(spark: SparkSession, book_dir: str) -> tuple[S.WithdrawalResult, DataFrame]:
    accounts, atms, rate_cards, requests = _t(spark, book_dir, "accounts", "atms", "rate_cards", "channel_requests")
    return S.post_atm_withdrawals(accounts, atms, rate_cards, requests), accounts


def withdrawal_outcomes(spark: SparkSession, book_dir: str) -> DataFrame:
    res, _ = _withdrawals(spark, book_dir)
    out = run_dir(spark, "post_atm_withdrawals")
    written = _write_all(out, {"outcomes": res.outcomes, "accounts": res.accounts, "atms": res.atms})
    append_new_rows(res.log, f"{out}/atm_transaction_log", "request_id", "ts")
    return written["outcomes"]


def atm_history_view(spark: SparkSession, book_dir: str) -> DataFrame:
    res, accounts = _withdrawals(spark, book_dir)
    out = run_dir(spark, "atm_history")
    log = write_snapshot(res.log, f"{out}/atm_transaction_log")
    view = V.atm_history(log, accounts)
    V.register_views(spark, {"atm_history": view})
    return view


def settle_requests(book: dict[str, DataFrame], requests: DataFrame, out: str) -> dict[str, DataFrame]:
    """Settle deposits, then transfers, then withdrawals, then repayments, writing every table under ``out``.

    Each step starts from the snapshots the previous one wrote.  Returns the
    new accounts, ATMs and loan book, the three logs, the accounts after each
    step (``accounts_after_deposits``, ``accounts_after_transfers``) and one
    ``outcomes`` table, all read back.
    """
    rate_cards = book["rate_cards"]

    def account_chain() -> dict[str, DataFrame]:
        deposits = S.post_deposits(book["accounts"], rate_cards, requests)
        step = write_snapshots({"deposit": (deposits.outcomes, f"{out}/steps/deposit_outcomes"),
                                "accounts_after_deposits": (deposits.accounts, f"{out}/steps/accounts_after_deposits")})
        transfers = S.post_transfers(step["accounts_after_deposits"], book["branches"], rate_cards, requests)
        moved = write_snapshots({"transfer": (transfers.outcomes, f"{out}/steps/transfer_outcomes"),
                                 "accounts_after_transfers": (transfers.accounts, f"{out}/steps/accounts_after_transfers"),
                                 "transfer_log": (transfers.log, f"{out}/transfer_log")})
        cash = S.post_atm_withdrawals(moved["accounts_after_transfers"], book["atms"], rate_cards, requests)
        done = write_snapshots({"withdrawal": (cash.outcomes, f"{out}/steps/withdrawal_outcomes"),
                                "accounts": (cash.accounts, f"{out}/accounts"), "atms": (cash.atms, f"{out}/atms"),
                                "atm_transaction_log": (cash.log, f"{out}/atm_transaction_log")})
        return step | moved | done

    def loan_chain() -> dict[str, DataFrame]:
        repay = S.pay_installments(book["loan_book"], requests)
        return write_snapshots({"repayment": (repay.outcomes, f"{out}/steps/repayment_outcomes"),
                                "loan_book": (repay.loan_book, f"{out}/loan_book"),
                                "loan_installment": (repay.installments, f"{out}/loan_installment")})

    # Repayments touch only the loan book, so they settle alongside the account chain.
    with ThreadPoolExecutor(max_workers=2) as pool:
        accounts_side = pool.submit(account_chain)
        loans_side = pool.submit(loan_chain)
        tables = accounts_side.result() | loans_side.result()
    outcomes = None
    for kind in ("deposit", "transfer", "withdrawal", "repayment"):
        part = tables.pop(kind).select("request_id", F.lit(kind).alias("kind"), "accepted", "reason")
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    return tables | {"outcomes": write_snapshot(outcomes, f"{out}/outcomes")}


def end_of_day_settlement(spark: SparkSession, book_dir: str) -> DataFrame:
    """Settle the whole feed and publish the new book, the logs and one outcome per request.

    All tables are written together under one run folder, and a manifest naming
    them is written last: a run folder without its manifest is incomplete and is
    ignored, so the published tables change all together or not at all.
    """
    names = ["accounts", "atms", "branches", "loan_book", "rate_cards"]
    book = dict(zip(names, _t(spark, book_dir, *names), strict=True))
    (requests,) = _t(spark, book_dir, "channel_requests")
    out = run_dir(spark, "daily_settlement")
    published = settle_requests(book, requests, out)
    tables = ["accounts", "atms", "loan_book", "transfer_log", "atm_transaction_log", "loan_installment", "outcomes"]
    manifest = spark.createDataFrame([(t, f"{out}/{t}") for t in tables], "table_name string, path string")
    write_snapshot(manifest.coalesce(1), f"{out}/manifest")
    return published["outcomes"]


# ---------------------------------------------------------------- SQL statements of the results

_PLAN_MIN = """
plan AS (
  SELECT lower(trim(plan_code)) AS plan_key, min(plan_code) AS plan_code,
         arg_min(minimum_balance, plan_code) AS minimum_balance
  FROM rate_cards WHERE plan_kind = 'savings' GROUP BY 1
)"""

_STATE = "CASE WHEN reason IS NOT NULL THEN '45000' END AS sqlstate"

POST_DEPOSITS_SQL = f"""
WITH {_PLAN_MIN},
req AS (SELECT DISTINCT ON (request_id) request_id, account_id, amount FROM channel_requests WHERE kind = 'deposit'),
r AS (
  SELECT q.request_id, q.account_id, q.amount, a.balance, p.minimum_balance AS mn, a.account_id IS NOT NULL AS known,
         CASE WHEN q.amount IS NULL OR q.amount <= 0 THEN 'amount' WHEN a.account_id IS NULL THEN 'C03' END AS st
  FROM req q LEFT JOIN accounts a ON a.account_id = q.account_id
  LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
),
f AS (
  SELECT account_id, min(request_id) AS first_ok FROM r
  WHERE st IS NULL AND NOT (balance + amount < 0 OR (mn IS NOT NULL AND balance + amount < mn))
  GROUP BY account_id
),
d AS (
  SELECT r.*, coalesce(r.st IS NULL AND f.first_ok IS NOT NULL AND r.request_id >= f.first_ok, false) AS accepted
  FROM r LEFT JOIN f ON f.account_id = r.account_id
)
SELECT request_id, accepted, reason, {_STATE}, balance_after AS balance FROM (
  SELECT request_id, accepted, CASE WHEN NOT accepted THEN coalesce(st, 'C08') END AS reason,
         CASE WHEN known THEN CAST(balance + sum(CASE WHEN accepted THEN amount ELSE 0 END)
              OVER (PARTITION BY account_id ORDER BY request_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(13,2))
         END AS balance_after
  FROM d)
"""

PAY_INSTALLMENTS_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) request_id, loan_id FROM channel_requests WHERE kind = 'repayment'),
r AS (
  SELECT q.request_id, q.loan_id, l.amount, l.installment AS inst, l.installment_count AS cnt, l.next_due_date AS due,
         l.loan_id IS NOT NULL AS known,
         row_number() OVER (PARTITION BY q.loan_id ORDER BY q.request_id) AS k
  FROM req q LEFT JOIN loan_book l ON l.loan_id = q.loan_id
),
d AS (
  SELECT *, (inst < 0 OR cnt < 0) AS bad,
         CAST(amount * 100 AS BIGINT) AS owed_c, CAST(inst * 100 AS BIGINT) AS inst_c FROM r
),
e AS (
  SELECT *, (NOT bad AND amount - k * inst >= 0) AS ok,
         CASE WHEN bad OR amount < 0 THEN 0 WHEN inst = 0 THEN k ELSE owed_c // inst_c END AS total_ok
  FROM d
),
g AS (SELECT *, CASE WHEN ok THEN k ELSE least(k - 1, total_ok) END AS paid FROM e)
SELECT request_id, loan_id, accepted, reason, {_STATE}, amount_after, next_due_date FROM (
  SELECT request_id, loan_id, coalesce(known AND ok, false) AS accepted,
         CASE WHEN NOT known THEN 'C03' WHEN NOT ok THEN 'C14' END AS reason,
         CASE WHEN known THEN CAST(amount - paid * inst AS DECIMAL(13,2)) END AS amount_after,
         CASE WHEN known THEN CAST(due + CAST(30 * paid AS INTEGER) AS DATE) END AS next_due_date
  FROM g)
"""

_ONBOARD = """
rows AS (SELECT DISTINCT * FROM parties),
s AS (
  SELECT *, CASE
    WHEN address IS NULL OR party_type IS NULL OR party_type NOT IN ('individual', 'organization')
      OR (party_type = 'individual' AND (first_name IS NULL OR last_name IS NULL OR birth_date IS NULL
                                         OR marital_status IS NULL OR national_id IS NULL))
      OR (party_type = 'organization' AND org_name IS NULL)
      OR lower(trim(marital_status)) NOT IN ('married', 'unmarried')
      OR length(phone) > 10 OR length(national_id) > 12 THEN 'C01'
    WHEN phone IS NOT NULL AND length(phone) <> 10 THEN 'C05'
    WHEN birth_date > DATE '2024-07-01' THEN 'C06' END AS st
  FROM rows
),
w AS (
  SELECT *, CASE WHEN st IS NULL THEN row_number() OVER (
    PARTITION BY customer_id, st IS NULL ORDER BY received_ts, party_type NULLS FIRST, address NULLS FIRST,
      phone NULLS FIRST, email NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, birth_date NULLS FIRST,
      marital_status NULLS FIRST, national_id NULLS FIRST, org_name NULLS FIRST) END AS n
  FROM s
),
o AS (SELECT *, coalesce(st, CASE WHEN n > 1 THEN 'C02' END) AS reason FROM w)"""

ONBOARD_CUSTOMERS_SQL = f"""
WITH {_ONBOARD}
SELECT customer_id, received_ts, reason IS NULL AS accepted, reason, {_STATE} FROM o
"""

CUSTOMER_DETAILS_SQL = f"""
WITH {_ONBOARD}
SELECT customer_id, first_name, last_name FROM o WHERE reason IS NULL AND party_type = 'individual'
"""

_FIRST_AGE = """
first_party AS (
  SELECT customer_id, party_type, birth_date FROM (
    SELECT customer_id, party_type, birth_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY received_ts, party_type NULLS FIRST,
                              birth_date NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) AS n
    FROM parties)
  WHERE n = 1
), ages AS (
  SELECT customer_id, round((DATE '2024-07-01' - birth_date) / 365.0)::INT AS age
  FROM first_party WHERE party_type = 'individual'
)"""

OPEN_SAVINGS_ACCOUNTS_SQL = f"""
WITH {_PLAN_MIN}, {_FIRST_AGE[1:]},
d AS (
  SELECT a.account_id, p.plan_code, CASE
    WHEN p.plan_code IS NULL OR a.balance < p.minimum_balance THEN 'type'
    WHEN a.customer_id NOT IN (SELECT customer_id FROM parties)
      OR a.branch_code NOT IN (SELECT branch_code FROM branches)
      OR a.nominee_id NOT IN (SELECT nominee_id FROM nominees) THEN 'C03'
    WHEN (lower(trim(a.account_type)) = 'children' AND g.age > 18)
      OR (lower(trim(a.account_type)) IN ('teen', 'adult') AND g.age < 18)
      OR (lower(trim(a.account_type)) = 'senior' AND g.age < 60) THEN 'C10' END AS reason
  FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
  LEFT JOIN ages g ON g.customer_id = a.customer_id
  WHERE a.account_type IS NOT NULL
)
SELECT account_id, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN plan_code END AS account_type,
       CASE WHEN reason IS NULL THEN 0 END::INT AS withdrawal_count
FROM d
"""

OPEN_FIXED_DEPOSITS_SQL = """
SELECT fd_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN DATE '2024-07-31' END AS next_interest_date
FROM (
  SELECT fd_id, CASE
    WHEN amount <= 0 THEN 'amount'
    WHEN account_id NOT IN (SELECT account_id FROM accounts WHERE account_type IS NOT NULL)
      OR type_id NOT IN (SELECT plan_code FROM rate_cards WHERE plan_kind = 'fixed_deposit') THEN 'C03' END AS reason
  FROM fixed_deposits)
"""

UPDATE_ROWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM parties),
ranked AS (
  SELECT customer_id, address, phone, email, received_ts,
         row_number() OVER (PARTITION BY customer_id ORDER BY received_ts DESC, address DESC NULLS LAST,
                            phone DESC NULLS LAST, email DESC NULLS LAST) AS n,
         count(*) OVER (PARTITION BY customer_id) AS versions
  FROM v
)
SELECT customer_id, address, phone, email, received_ts, versions::INT AS versions FROM ranked WHERE n = 1
"""

DELETE_CASCADE_SQL = """
WITH keys AS (
  SELECT account_id FROM accounts
  WHERE account_type IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM parties)
), fds AS (
  SELECT account_id, count(*) AS n,
         bool_or(fd_id IN (SELECT fd_id FROM loan_applications WHERE fd_id IS NOT NULL)) AS secured
  FROM fixed_deposits WHERE account_id IN (SELECT account_id FROM keys) GROUP BY account_id
), named AS (
  SELECT account_id AS a FROM channel_requests WHERE kind IN ('transfer', 'withdrawal') AND account_id IS NOT NULL
  UNION
  SELECT to_account_id FROM channel_requests WHERE kind IN ('transfer', 'withdrawal') AND to_account_id IS NOT NULL
), d AS (
  SELECT k.account_id, f.n, CASE WHEN coalesce(f.secured, false) THEN 'online_loan'
                                 WHEN k.account_id IN (SELECT a FROM named) THEN 'request_log' END AS blocked_by
  FROM keys k LEFT JOIN fds f ON f.account_id = k.account_id
)
SELECT account_id, blocked_by IS NULL AS deleted, blocked_by,
       (CASE WHEN blocked_by IS NULL THEN coalesce(n, 0) ELSE 0 END)::INT AS fds_removed
FROM d
"""

_APPLIED = """
apps AS (SELECT DISTINCT ON (application_id) * FROM loan_applications WHERE guarantor_id IS NOT NULL),
r AS (
  SELECT a.*, a.customer_id IN (SELECT customer_id FROM parties) AS ck,
         a.guarantor_id IN (SELECT customer_id FROM parties) AS gk, lp.rate
  FROM apps a LEFT JOIN rate_cards lp ON lp.plan_kind = 'loan' AND lp.plan_code = trim(a.loan_type)
),
s AS (
  SELECT *, CASE WHEN NOT ck THEN 'unknown_customer' WHEN NOT gk THEN 'unknown_guarantor'
                 WHEN rate IS NULL THEN 'C03' END AS pre
  FROM r
),
c AS (
  SELECT *, sum(CASE WHEN pre IS NULL THEN 1 ELSE 0 END) OVER (
           PARTITION BY guarantor_id ORDER BY application_id ROWS UNBOUNDED PRECEDING) AS e
  FROM s
),
applied AS (
  SELECT *, (pre IS NULL AND e <= 3) AS accepted, coalesce(pre, CASE WHEN e > 3 THEN 'C12' END) AS reason,
         round(principal * (100 + rate) * 0.01, 2) AS priced
  FROM c
)"""

APPLY_FOR_LOANS_SQL = f"""
WITH {_APPLIED}
SELECT application_id, accepted, reason, {_STATE},
       CAST(CASE WHEN accepted THEN priced END AS DECIMAL(13,2)) AS amount,
       CASE WHEN gk THEN least(e, 3)::INT END AS guarantor_count
FROM applied
"""

RECORD_GUARANTEES_SQL = f"""
WITH {_APPLIED}
SELECT guarantor_id, count(*)::INT AS loan_count FROM applied WHERE accepted GROUP BY guarantor_id
"""

_CENTS_SPLIT = (
    "CAST(sign({a}) * ((2 * abs(CAST({a} * 100 AS BIGINT)) + {n}) // (2 * {n})) AS DECIMAL(18,0)) * 0.01"
)

APPROVE_LOANS_SQL = f"""
WITH {_APPLIED},
req AS (
  SELECT a.*, ((a.end_date - a.start_date + 15) // 30)::INT AS n,
         a.application_id IN (SELECT application_id FROM loan_book) AS granted
  FROM applied a WHERE a.approved_ts < TIMESTAMPTZ '2024-04-02 00:00:00+00'
),
t AS (
  SELECT *, CASE WHEN n >= 1 THEN {_CENTS_SPLIT.format(a="priced", n="n")} END AS inst FROM req
),
d AS (
  SELECT *, CASE WHEN NOT accepted THEN 'not_applied' WHEN granted THEN 'already_approved'
                 WHEN n < 1 THEN 'term' WHEN priced < 0 OR inst < 0 THEN 'C14' END AS why
  FROM t
)
SELECT application_id, why IS NULL AS accepted, why AS reason,
       CASE WHEN why IS NULL THEN customer_id END AS customer_id,
       CAST(CASE WHEN why IS NULL THEN priced END AS DECIMAL(13,2)) AS loan_amount,
       CAST(CASE WHEN why IS NULL THEN inst END AS DECIMAL(13,2)) AS installment,
       CASE WHEN why IS NULL THEN n END AS installment_count,
       CASE WHEN why IS NULL THEN CAST(start_date + 30 AS DATE) END AS next_due_date
FROM d
"""

ORIGINATE_ONLINE_LOANS_SQL = f"""
WITH apps AS (SELECT DISTINCT ON (application_id) * FROM loan_applications WHERE fd_id IS NOT NULL),
r AS (
  SELECT a.*, a.customer_id IN (SELECT customer_id FROM parties) AS ck, f.amount AS fd_amount, lp.rate,
         ((a.end_date - a.start_date + 15) // 30)::INT AS n
  FROM apps a LEFT JOIN fixed_deposits f ON f.fd_id = a.fd_id
  LEFT JOIN rate_cards lp ON lp.plan_kind = 'loan' AND lp.plan_code = trim(a.loan_type)
),
s AS (
  SELECT *, CASE WHEN NOT ck THEN 'unknown_customer' WHEN rate IS NULL OR fd_amount IS NULL THEN 'C03' END AS pre,
         CASE WHEN principal > 0.6 * fd_amount OR principal > 500000.00 THEN 'C18' WHEN n < 1 THEN 'term' END AS post,
         round(principal * (100 + rate) * 0.01, 2) AS priced
  FROM r
),
c AS (
  SELECT *, coalesce(sum(CASE WHEN pre IS NULL AND post IS NULL THEN 1 ELSE 0 END) OVER (
           PARTITION BY customer_id ORDER BY application_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS before
  FROM s
),
d AS (SELECT *, coalesce(pre, CASE WHEN before >= 3 THEN 'C12' END, post) AS why FROM c)
SELECT application_id, why IS NULL AS accepted, why AS reason, fd_id,
       CAST(CASE WHEN why IS NULL THEN priced END AS DECIMAL(13,2)) AS loan_amount,
       CAST(CASE WHEN why IS NULL THEN {_CENTS_SPLIT.format(a="priced", n="n")} END AS DECIMAL(13,2)) AS installment,
       CASE WHEN why IS NULL THEN n END AS installment_count,
       CASE WHEN why IS NULL THEN CAST(start_date + 30 AS DATE) END AS next_due_date
FROM d
"""
