"""Audit jobs: every rule over whole tables, giving each row's reason (null when it passes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.onboarding import onboard_customers
from ledgerline.rules import checks as C
from ledgerline.rules import structure as S
from ledgerline.schema import BOOK_TABLES, TABLES
from ledgerline.sources.book import load_book, read_table

DEFAULT_AS_OF = dt.date(2024, 7, 1)


def _t(spark: SparkSession, book_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, book_dir, n) for n in names]


def fd_type_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_fd_types(*_t(spark, book_dir, "rate_cards"))


def savings_plan_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_savings_plans(*_t(spark, book_dir, "rate_cards"))


def loan_plan_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_loan_plans(*_t(spark, book_dir, "rate_cards"))


def phone_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_phones(*_t(spark, book_dir, "parties", "nominees"))


def birth_date_audit(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    parties, staff = _t(spark, book_dir, "parties", "staff")
    return C.check_birth_dates(parties, staff, as_of)


def balance_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_balances(*_t(spark, book_dir, "accounts", "rate_cards"))


def withdrawal_count_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_withdrawal_counts(*_t(spark, book_dir, "accounts"))


def age_eligibility_audit(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    accounts, parties = _t(spark, book_dir, "accounts", "parties")
    return C.check_age_eligibility(accounts, parties, as_of)


def fd_amount_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_fd_amounts(*_t(spark, book_dir, "fixed_deposits"))


def guarantor_cap_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_guarantor_cap(*_t(spark, book_dir, "loan_applications", "loan_book"))


def loan_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_loans(*_t(spark, book_dir, "loan_book"))


def installment_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    requests, loans = _t(spark, book_dir, "channel_requests", "loan_book")
    return C.check_installments(C.installment_log_stand_in(requests, loans))


def digest_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_digests(*_t(spark, book_dir, "user_logins"))


def transfer_funds_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_transfer_funds(*_t(spark, book_dir, "channel_requests", "accounts"))


def online_limit_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return C.check_online_loan_limits(*_t(spark, book_dir, "loan_applications", "fixed_deposits"))


def schema_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return S.check_schema(load_book(spark, book_dir))


def primary_key_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return S.check_primary_keys(load_book(spark, book_dir))


def foreign_key_audit(spark: SparkSession, book_dir: str) -> DataFrame:
    return S.check_foreign_keys(load_book(spark, book_dir))


SQLSTATE_COL = "CASE WHEN reason IS NOT NULL THEN '45000' END AS sqlstate"

CHECK_FD_TYPES_SQL = f"""
SELECT plan_code, reason, {SQLSTATE_COL} FROM (
  SELECT plan_code, CASE WHEN rate < 0 OR term < 0 THEN 'C04' END AS reason
  FROM rate_cards WHERE plan_kind = 'fixed_deposit')
"""
CHECK_SAVINGS_PLANS_SQL = f"""
SELECT plan_code, reason, {SQLSTATE_COL} FROM (
  SELECT plan_code, CASE WHEN rate < 0 OR minimum_balance < 0 THEN 'C07' END AS reason
  FROM rate_cards WHERE plan_kind = 'savings')
"""
CHECK_LOAN_PLANS_SQL = f"""
SELECT plan_code, reason, {SQLSTATE_COL} FROM (
  SELECT plan_code, CASE WHEN rate < 0 OR term < 0 THEN 'C13' END AS reason
  FROM rate_cards WHERE plan_kind = 'loan')
"""
CHECK_PHONES_SQL = """
SELECT DISTINCT 'parties' AS table_name, customer_id AS id, phone, 'C05' AS reason
FROM parties WHERE phone IS NOT NULL AND length(phone) <> 10
UNION
SELECT DISTINCT 'nominees', nominee_id, phone, 'C05' FROM nominees WHERE phone IS NOT NULL AND length(phone) <> 10
"""
CHECK_BIRTH_DATES_SQL = """
SELECT DISTINCT 'parties' AS table_name, customer_id AS id, birth_date, 'C06' AS reason
FROM parties WHERE party_type = 'individual' AND birth_date > DATE '2024-07-01'
UNION
SELECT DISTINCT 'staff', employee_id, birth_date, 'C06' FROM staff WHERE birth_date > DATE '2024-07-01'
"""
_PLAN = """
plan AS (
  SELECT lower(trim(plan_code)) AS plan_key, arg_min(minimum_balance, plan_code) AS minimum_balance
  FROM rate_cards WHERE plan_kind = 'savings' GROUP BY 1
)"""
CHECK_BALANCES_SQL = f"""
WITH {_PLAN}
SELECT account_id, reason, {SQLSTATE_COL} FROM (
  SELECT a.account_id,
         CASE WHEN a.balance < 0 OR a.balance < p.minimum_balance THEN 'C08' END AS reason
  FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type)))
"""
CHECK_WITHDRAWAL_COUNTS_SQL = f"""
SELECT account_id, reason, {SQLSTATE_COL} FROM (
  SELECT account_id, CASE WHEN withdrawal_count < 0 OR withdrawal_count > 5 THEN 'C09' END AS reason
  FROM accounts WHERE withdrawal_count IS NOT NULL)
"""
CHECK_AGE_ELIGIBILITY_SQL = """
WITH first_party AS (
  SELECT customer_id, party_type, birth_date FROM (
    SELECT customer_id, party_type, birth_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY received_ts, party_type NULLS FIRST,
                              birth_date NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) AS n
    FROM parties)
  WHERE n = 1
), ages AS (
  SELECT customer_id, round((DATE '2024-07-01' - birth_date) / 365.0)::INT AS age
  FROM first_party WHERE party_type = 'individual'
)
SELECT a.account_id, g.age,
       CASE WHEN (lower(trim(a.account_type)) = 'children' AND g.age > 18)
              OR (lower(trim(a.account_type)) IN ('teen', 'adult') AND g.age < 18)
              OR (lower(trim(a.account_type)) = 'senior' AND g.age < 60) THEN 'C10' END AS reason
FROM accounts a LEFT JOIN ages g ON g.customer_id = a.customer_id
WHERE a.account_type IS NOT NULL
"""
CHECK_FD_AMOUNTS_SQL = f"""
SELECT fd_id, reason, {SQLSTATE_COL} FROM (
  SELECT fd_id, CASE WHEN amount < 0 THEN 'C11' END AS reason FROM fixed_deposits)
"""
CHECK_GUARANTOR_CAP_SQL = """
WITH apps AS (
  SELECT application_id, any_value(guarantor_id) AS guarantor_id FROM loan_applications GROUP BY application_id
), stored AS (
  SELECT guarantor_id, count(DISTINCT application_id) AS stored_count FROM apps
  WHERE application_id IN (SELECT application_id FROM loan_book) AND guarantor_id IS NOT NULL
  GROUP BY guarantor_id
)
SELECT a.application_id, a.guarantor_id, coalesce(s.stored_count, 0)::INT AS stored_count,
       CASE WHEN coalesce(s.stored_count, 0) + 1 > 3 THEN 'C12' END AS reason
FROM apps a LEFT JOIN stored s ON s.guarantor_id = a.guarantor_id
WHERE a.guarantor_id IS NOT NULL AND a.application_id NOT IN (SELECT application_id FROM loan_book)
"""
CHECK_LOANS_SQL = f"""
SELECT loan_id, reason, {SQLSTATE_COL} FROM (
  SELECT loan_id, CASE WHEN amount < 0 OR installment_count < 0 OR installment < 0 THEN 'C14' END AS reason
  FROM loan_book)
"""
CHECK_INSTALLMENTS_SQL = """
SELECT r.request_id, r.loan_id, r.ts, l.installment AS amount,
       CASE WHEN l.installment < 0 THEN 'C15' END AS reason
FROM (SELECT DISTINCT request_id, loan_id, ts FROM channel_requests WHERE kind = 'repayment') r
JOIN loan_book l ON l.loan_id = r.loan_id
"""
CHECK_DIGESTS_SQL = f"""
SELECT login_id, reason, {SQLSTATE_COL} FROM (
  SELECT login_id, CASE WHEN length(digest) <> 32 THEN 'C16' END AS reason FROM user_logins)
"""
CHECK_TRANSFER_FUNDS_SQL = """
SELECT request_id, reason, CASE WHEN reason IS NOT NULL THEN '45002' END AS sqlstate FROM (
  SELECT t.request_id, CASE WHEN a.balance - t.amount < 0 THEN 'C17' END AS reason
  FROM (SELECT DISTINCT request_id, account_id, amount FROM channel_requests WHERE kind = 'transfer') t
  LEFT JOIN accounts a ON a.account_id = t.account_id)
"""
CHECK_ONLINE_LOAN_LIMITS_SQL = """
SELECT a.application_id, f.amount AS fd_amount,
       CASE WHEN a.principal > 0.6 * f.amount OR a.principal > 500000.00 THEN 'C18' END AS reason
FROM (SELECT DISTINCT application_id, principal, fd_id FROM loan_applications WHERE fd_id IS NOT NULL) a
LEFT JOIN fixed_deposits f ON f.fd_id = a.fd_id
"""


def _primary_key_sql() -> str:
    parts = []
    for name in BOOK_TABLES:
        key = TABLES[name].fields[0].name
        parts.append(
            f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, sum(n)::BIGINT AS row_count, "
            f"count(*)::BIGINT AS distinct_rows FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) "
            f"GROUP BY {key} HAVING {key} IS NULL OR sum(n) > 1"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEYS_SQL = _primary_key_sql()


def _foreign_key_sql() -> str:
    parts = []
    for ref in S.REFERENCES:
        parent = f"SELECT {ref.parent_column} FROM {ref.parent}"
        if ref.parent_filter:
            parent += f" WHERE {ref.parent_filter}"
        probe = f"trim({ref.column})" if ref.trim else ref.column
        parts.append(
            f"SELECT '{ref.child}' AS table_name, '{ref.column}' AS column_name, CAST({ref.column} AS VARCHAR) "
            f"AS value, count(*)::BIGINT AS row_count FROM {ref.child} WHERE {ref.column} IS NOT NULL AND "
            f"{probe} NOT IN (SELECT {ref.parent_column} FROM ({parent}) WHERE {ref.parent_column} IS NOT NULL) "
            f"GROUP BY {ref.column}"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEYS_SQL = _foreign_key_sql()


def quarantine_rows(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every table rule over the whole book, as one table of rejected rows with reasons.

    Columns: table_name, key_value, reason, sqlstate, detail.  Structural
    rules (C01 to C03) and the value rules each contribute their failures;
    for re-sent parties, records after a customer's first valid one are
    rejected with C02 (detail: the record's received_ts).
    """
    book = load_book(spark, book_dir)
    rows = []

    def add(df: DataFrame, table: str, key: str, detail=None):
        rows.append(
            df.filter(F.col("reason").isNotNull()).select(
                F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "reason",
                F.lit("45000").alias("sqlstate"),
                (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
            )
        )

    schema = S.check_schema(book)
    rows.append(schema.select("table_name", "key_value", "reason", F.lit("45000").alias("sqlstate"),
                              F.concat_ws(":", "column_name", "detail").alias("detail")))
    # Re-sent parties are judged by the onboarding rules below: the first valid record stands.
    keys = S.check_primary_keys(book).filter((F.col("distinct_rows") > 1) & (F.col("table_name") != "parties"))
    rows.append(keys.select("table_name", "key_value", F.lit("C02").alias("reason"), F.lit("45000").alias("sqlstate"),
                            F.concat(F.lit("rows:"), F.col("row_count").cast("string")).alias("detail")))
    refs = S.orphan_rows(book)
    rows.append(refs.select("table_name", "key_value", F.lit("C03").alias("reason"),
                            F.lit("45000").alias("sqlstate"), F.col("column_name").alias("detail")))
    onboarding = onboard_customers(book["parties"], as_of).outcomes.filter(F.col("reason") == "C02")
    rows.append(onboarding.select(F.lit("parties").alias("table_name"), F.col("customer_id").alias("key_value"),
                                  "reason", "sqlstate", F.col("received_ts").cast("string").alias("detail")))
    add(C.check_fd_types(book["rate_cards"]), "rate_cards", "plan_code")
    add(C.check_savings_plans(book["rate_cards"]), "rate_cards", "plan_code")
    add(C.check_loan_plans(book["rate_cards"]), "rate_cards", "plan_code")
    phones = C.check_phones(book["parties"], book["nominees"])
    rows.append(phones.select("table_name", F.col("id").alias("key_value"), "reason", F.lit("45000").alias("sqlstate"),
                              F.concat(F.lit("phone:"), F.col("phone")).alias("detail")))
    births = C.check_birth_dates(book["parties"], book["staff"], as_of)
    rows.append(births.select("table_name", F.col("id").alias("key_value"), "reason", F.lit("45000").alias("sqlstate"),
                              F.col("birth_date").cast("string").alias("detail")))
    add(C.check_balances(book["accounts"], book["rate_cards"]), "accounts", "account_id")
    add(C.check_withdrawal_counts(book["accounts"]), "accounts", "account_id")
    add(C.check_age_eligibility(book["accounts"], book["parties"], as_of), "accounts", "account_id")
    add(C.check_fd_amounts(book["fixed_deposits"]), "fixed_deposits", "fd_id")
    add(C.check_loans(book["loan_book"]), "loan_book", "loan_id")
    add(C.check_digests(book["user_logins"]), "user_logins", "login_id")
    add(C.check_guarantor_cap(book["loan_applications"], book["loan_book"]), "loan_applications", "application_id")
    add(C.check_online_loan_limits(book["loan_applications"], book["fixed_deposits"]), "loan_applications",
        "application_id")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
