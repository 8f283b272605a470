"""Read-only reporting jobs: directory views, lookups, counts and ranks.

Each job takes a Spark session and the folder holding the book's tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports as R
from ledgerline.operators import views as V
from ledgerline.sources.book import read_table

DEFAULT_AS_OF = dt.date(2024, 7, 1)
DEFAULT_FD_DAY = dt.date(2024, 3, 15)


def _t(spark: SparkSession, book_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, book_dir, n) for n in names]


def branch_directory(spark: SparkSession, book_dir: str) -> DataFrame:
    (branches,) = _t(spark, book_dir, "branches")
    view = V.branch_details(branches)
    V.register_views(spark, {"branch_details": view})
    return view


def account_directory(spark: SparkSession, book_dir: str) -> DataFrame:
    (accounts,) = _t(spark, book_dir, "accounts")
    view = V.account_details(accounts)
    V.register_views(spark, {"account_details": view})
    return view


def login_directory(spark: SparkSession, book_dir: str) -> DataFrame:
    (logins,) = _t(spark, book_dir, "user_logins")
    view = V.login_details(logins)
    V.register_views(spark, {"login_details": view})
    return view


def savings_types_on_offer(spark: SparkSession, book_dir: str) -> DataFrame:
    (rate_cards,) = _t(spark, book_dir, "rate_cards")
    return V.account_types(rate_cards)


def application_approval_status(spark: SparkSession, book_dir: str) -> DataFrame:
    (apps,) = _t(spark, book_dir, "loan_applications")
    return V.application_status(apps)


def atm_directory(spark: SparkSession, book_dir: str) -> DataFrame:
    (atms,) = _t(spark, book_dir, "atms")
    return V.atm_details(atms)


def account_holder_birth_dates(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, parties = _t(spark, book_dir, "accounts", "parties")
    return R.account_holders(accounts, parties)


def account_plan_minimums(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, rate_cards = _t(spark, book_dir, "accounts", "rate_cards")
    return R.account_minimums(accounts, rate_cards)


def applicants_known(spark: SparkSession, book_dir: str) -> DataFrame:
    apps, parties = _t(spark, book_dir, "loan_applications", "parties")
    return R.customer_exists(apps, parties)


def guarantors_known(spark: SparkSession, book_dir: str) -> DataFrame:
    apps, loans = _t(spark, book_dir, "loan_applications", "loan_book")
    return R.guarantor_exists(apps, loans)


def account_counts(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, rate_cards = _t(spark, book_dir, "accounts", "rate_cards")
    return R.count_matches(accounts, rate_cards)


def transfers_newest_first(spark: SparkSession, book_dir: str) -> DataFrame:
    (requests,) = _t(spark, book_dir, "channel_requests")
    return R.newest_first(requests)


def newest_application_and_loan(spark: SparkSession, book_dir: str) -> DataFrame:
    apps, loans = _t(spark, book_dir, "loan_applications", "loan_book")
    return R.latest_row(apps, loans)


def first_account_per_customer(spark: SparkSession, book_dir: str) -> DataFrame:
    (accounts,) = _t(spark, book_dir, "accounts")
    return R.first_match(accounts)


def nominee_field_lengths(spark: SparkSession, book_dir: str) -> DataFrame:
    (nominees,) = _t(spark, book_dir, "nominees")
    return R.field_lengths(nominees)


def login_attempt_digests(spark: SparkSession, book_dir: str) -> DataFrame:
    (requests,) = _t(spark, book_dir, "channel_requests")
    return R.digest_column(requests)


def login_attempt_matches(spark: SparkSession, book_dir: str) -> DataFrame:
    requests, logins = _t(spark, book_dir, "channel_requests", "user_logins")
    return R.match_logins(requests, logins)


def individual_ages(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    (parties,) = _t(spark, book_dir, "parties")
    return R.customer_ages(parties, as_of)


def accounts_earning_interest(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_FD_DAY) -> DataFrame:
    accounts, fds = _t(spark, book_dir, "accounts", "fixed_deposits")
    return R.interest_bearing_accounts(accounts, fds, as_of)


def product_rate_lookup(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, fds, rate_cards = _t(spark, book_dir, "accounts", "fixed_deposits", "rate_cards")
    return R.product_rates(accounts, fds, rate_cards)


def savings_accounts_at_risk(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, rate_cards = _t(spark, book_dir, "accounts", "rate_cards")
    return R.accounts_at_risk(accounts, rate_cards)


def fixed_deposit_values(spark: SparkSession, book_dir: str) -> DataFrame:
    fds, rate_cards = _t(spark, book_dir, "fixed_deposits", "rate_cards")
    return R.fd_values(fds, rate_cards)


def following_due_dates(spark: SparkSession, book_dir: str) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loan_book")
    return R.next_due_dates(loans)


def application_installment_terms(spark: SparkSession, book_dir: str) -> DataFrame:
    apps, rate_cards = _t(spark, book_dir, "loan_applications", "rate_cards")
    return R.installment_terms(apps, rate_cards)


def rate_card_products(spark: SparkSession, book_dir: str) -> DataFrame:
    (rate_cards,) = _t(spark, book_dir, "rate_cards")
    return R.rate_card_tables(rate_cards)


BRANCH_DETAILS_SQL = "SELECT branch_code, name FROM branches"
ACCOUNT_DETAILS_SQL = "SELECT account_id, customer_id, branch_code, balance, nominee_id FROM accounts"
LOGIN_DETAILS_SQL = "SELECT username, digest, role FROM user_logins"
ACCOUNT_TYPES_SQL = "SELECT plan_code AS account_type FROM rate_cards WHERE plan_kind = 'savings'"
APPLICATION_STATUS_SQL = """
SELECT application_id, bool_or(approved_ts IS NOT NULL) AS approved
FROM loan_applications GROUP BY application_id
"""
ATM_DETAILS_SQL = "SELECT atm_id FROM atms"

# Each customer's earliest onboarding row, shared by several queries below.
_FIRST_PARTY = """
first_party AS (
  SELECT customer_id, party_type, birth_date FROM (
    SELECT customer_id, party_type, birth_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY received_ts, party_type NULLS FIRST,
                              birth_date NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) AS n
    FROM parties)
  WHERE n = 1
)"""

ACCOUNT_HOLDERS_SQL = f"""
WITH {_FIRST_PARTY}
SELECT a.account_id, a.customer_id, p.birth_date
FROM accounts a JOIN first_party p ON p.customer_id = a.customer_id
WHERE p.party_type = 'individual'
"""

_SAVINGS_PLAN = """
plan AS (
  SELECT lower(trim(plan_code)) AS plan_key, min(plan_code) AS plan_code,
         arg_min(rate, plan_code) AS rate, arg_min(minimum_balance, plan_code) AS minimum_balance
  FROM rate_cards WHERE plan_kind = 'savings' GROUP BY 1
)"""

ACCOUNT_MINIMUMS_SQL = f"""
WITH {_SAVINGS_PLAN}
SELECT a.account_id, a.account_type, p.minimum_balance
FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
"""

CUSTOMER_EXISTS_SQL = """
SELECT customer_id, customer_id IN (SELECT customer_id FROM parties WHERE customer_id IS NOT NULL) AS found
FROM (SELECT DISTINCT customer_id FROM loan_applications WHERE customer_id IS NOT NULL)
"""

GUARANTOR_EXISTS_SQL = """
WITH stored AS (
  SELECT DISTINCT guarantor_id FROM loan_applications
  WHERE application_id IN (SELECT application_id FROM loan_book) AND guarantor_id IS NOT NULL
)
SELECT g.guarantor_id, g.guarantor_id IN (SELECT guarantor_id FROM stored) AS found
FROM (SELECT DISTINCT guarantor_id FROM loan_applications WHERE guarantor_id IS NOT NULL) g
"""

COUNT_MATCHES_SQL = f"""
WITH {_SAVINGS_PLAN}
SELECT count(*)::BIGINT AS total, count(a.account_type)::BIGINT AS savings,
       count(*) FILTER (WHERE a.balance < p.minimum_balance)::BIGINT AS below_minimum
FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
"""

NEWEST_FIRST_SQL = """
SELECT request_id, row_number() OVER (ORDER BY request_id DESC)::BIGINT AS newest_rank
FROM (SELECT DISTINCT request_id FROM channel_requests WHERE kind = 'transfer')
ORDER BY newest_rank
"""

LATEST_ROW_SQL = """
SELECT 'loan_applications' AS source, application_id AS id, customer_id
FROM loan_applications WHERE application_id = (SELECT max(application_id) FROM loan_applications)
GROUP BY application_id, customer_id
UNION ALL
SELECT 'loan_book', loan_id, customer_id FROM loan_book WHERE loan_id = (SELECT max(loan_id) FROM loan_book)
"""

FIRST_MATCH_SQL = """
SELECT customer_id, min(account_id) AS account_id, arg_min(balance, account_id) AS balance
FROM accounts GROUP BY customer_id
"""

FIELD_LENGTHS_SQL = """
SELECT nominee_id, length(name)::INT AS name_length, length(address)::INT AS address_length,
       length(phone)::INT AS phone_length
FROM nominees
"""

DIGEST_COLUMN_SQL = """
SELECT DISTINCT request_id, md5(secret) AS digest FROM channel_requests WHERE kind = 'login'
"""

MATCH_LOGINS_SQL = """
WITH attempts AS (SELECT DISTINCT request_id, username, secret, role FROM channel_requests WHERE kind = 'login')
SELECT a.request_id, a.username,
       EXISTS (SELECT 1 FROM user_logins u
               WHERE u.username = a.username AND u.digest = md5(a.secret)
                 AND lower(trim(u.role)) = lower(trim(a.role))) AS matched
FROM attempts a
"""

CUSTOMER_AGES_SQL = f"""
WITH {_FIRST_PARTY}
SELECT customer_id, round((DATE '2024-07-01' - birth_date) / 365.0)::INT AS age
FROM first_party WHERE party_type = 'individual'
"""

INTEREST_BEARING_ACCOUNTS_SQL = """
WITH due AS (SELECT DISTINCT account_id FROM fixed_deposits WHERE next_interest_date = DATE '2024-03-15')
SELECT a.account_id, a.account_type IS NOT NULL AS is_savings, d.account_id IS NOT NULL AS has_fd_due
FROM accounts a LEFT JOIN due d ON d.account_id = a.account_id
WHERE a.account_type IS NOT NULL OR d.account_id IS NOT NULL
"""

PRODUCT_RATES_SQL = f"""
WITH {_SAVINGS_PLAN}
SELECT 'savings_account' AS product, a.account_id AS product_id, a.account_type AS plan_code, p.rate
FROM accounts a LEFT JOIN plan p ON p.plan_key = lower(trim(a.account_type))
WHERE a.account_type IS NOT NULL
UNION ALL
SELECT 'fixed_deposit', f.fd_id, f.type_id, r.rate
FROM fixed_deposits f LEFT JOIN rate_cards r ON r.plan_kind = 'fixed_deposit' AND r.plan_code = f.type_id
"""

FILTER_ROWS_SQL = f"""
WITH {_SAVINGS_PLAN}
SELECT a.account_id, a.balance, p.minimum_balance, a.withdrawal_count
FROM accounts a JOIN plan p ON p.plan_key = lower(trim(a.account_type))
WHERE a.balance < p.minimum_balance OR a.withdrawal_count >= 5
"""

APPLY_RATE_SQL = """
SELECT f.fd_id, f.type_id, r.rate,
       CAST(round(f.amount * (100 + r.rate) * 0.01, 2) AS DECIMAL(13,2)) AS value
FROM fixed_deposits f LEFT JOIN rate_cards r ON r.plan_kind = 'fixed_deposit' AND r.plan_code = f.type_id
"""

NEXT_DUE_DATES_SQL = """
SELECT loan_id, next_due_date, CAST(next_due_date + 30 AS DATE) AS following_due_date FROM loan_book
"""

# Money divided by a whole count, rounded half away from zero, in integer cents.
_DIVIDE_CENTS = (
    "CAST(sign({amount}) * ((2 * abs(CAST({amount} * 100 AS BIGINT)) + {n}) // (2 * {n})) AS DECIMAL(18,0))"
    " * 0.01"
)

INSTALLMENT_TERMS_SQL = f"""
WITH apps AS (
  SELECT application_id, any_value(principal) AS principal, any_value(start_date) AS start_date,
         any_value(end_date) AS end_date, any_value(loan_type) AS loan_type
  FROM loan_applications GROUP BY application_id
), priced AS (
  SELECT a.application_id, (a.end_date - a.start_date)::INT AS days,
         ((a.end_date - a.start_date + 15) // 30)::INT AS n,
         round(a.principal * (100 + r.rate) * 0.01, 2) AS amount
  FROM apps a LEFT JOIN rate_cards r ON r.plan_kind = 'loan' AND r.plan_code = trim(a.loan_type)
)
SELECT application_id, days, n AS installment_count, n >= 1 AS valid,
       CAST(CASE WHEN n >= 1 AND amount IS NOT NULL THEN {_DIVIDE_CENTS.format(amount="amount", n="n")} END
            AS DECIMAL(13,2)) AS installment
FROM priced
"""

RATE_CARD_TABLES_SQL = """
SELECT CASE plan_kind WHEN 'savings' THEN 'savings_plan' WHEN 'fixed_deposit' THEN 'fd_type'
                      WHEN 'loan' THEN 'loan_plan' END AS product_table,
       plan_code AS code, rate,
       CASE WHEN plan_kind = 'savings' THEN minimum_balance END AS minimum_balance,
       CASE WHEN plan_kind IN ('fixed_deposit', 'loan') THEN term END AS term
FROM rate_cards
"""


def guarantor_exposure_report(spark: SparkSession, book_dir: str) -> DataFrame:
    apps, loans = _t(spark, book_dir, "loan_applications", "loan_book")
    return R.guarantor_exposure(apps, loans)


GUARANTOR_EXPOSURE_SQL = """
WITH apps AS (SELECT DISTINCT application_id, guarantor_id FROM loan_applications WHERE guarantor_id IS NOT NULL),
owed AS (SELECT application_id, sum(amount) AS owed FROM loan_book GROUP BY application_id)
SELECT a.guarantor_id, count(*)::BIGINT AS applications, count(o.owed)::BIGINT AS granted,
       CAST(coalesce(sum(o.owed), 0) AS DECIMAL(13,2)) AS open_amount, count(o.owed) >= 3 AS at_cap
FROM apps a LEFT JOIN owed o ON o.application_id = a.application_id
GROUP BY a.guarantor_id
"""


def account_activity_report(spark: SparkSession, book_dir: str) -> DataFrame:
    accounts, requests = _t(spark, book_dir, "accounts", "channel_requests")
    return R.account_activity(accounts, requests)


ACCOUNT_ACTIVITY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, kind, account_id, to_account_id, ts FROM channel_requests
  WHERE kind IN ('transfer', 'withdrawal', 'deposit')
), named AS (
  SELECT account_id, kind, ts, 'from' AS side FROM r WHERE account_id IS NOT NULL
  UNION ALL
  SELECT to_account_id, kind, ts, 'to' FROM r WHERE kind = 'transfer' AND to_account_id IS NOT NULL
), per AS (
  SELECT account_id,
         count(*) FILTER (WHERE kind = 'transfer' AND side = 'from') AS transfers_sent,
         count(*) FILTER (WHERE kind = 'transfer' AND side = 'to') AS transfers_received,
         count(*) FILTER (WHERE kind = 'withdrawal') AS withdrawals,
         count(*) FILTER (WHERE kind = 'deposit') AS deposits,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM named GROUP BY account_id
)
SELECT a.account_id, coalesce(p.transfers_sent, 0)::BIGINT AS transfers_sent,
       coalesce(p.transfers_received, 0)::BIGINT AS transfers_received,
       coalesce(p.withdrawals, 0)::BIGINT AS withdrawals, coalesce(p.deposits, 0)::BIGINT AS deposits,
       p.first_ts, p.last_ts, p.first_ts IS NULL AS dormant
FROM accounts a LEFT JOIN per p ON p.account_id = a.account_id
"""


def branch_summary_report(spark: SparkSession, book_dir: str) -> DataFrame:
    branches, accounts, atms, requests = _t(spark, book_dir, "branches", "accounts", "atms", "channel_requests")
    return R.branch_summary(branches, accounts, atms, requests)


BRANCH_SUMMARY_SQL = """
WITH acc AS (
  SELECT branch_code, count(*) AS accounts, count(account_type) AS savings_accounts,
         CAST(sum(balance) AS DECIMAL(18,2)) AS total_balance
  FROM accounts GROUP BY branch_code
), machines AS (
  SELECT branch_code, count(*) AS atms, CAST(sum(cash) AS DECIMAL(18,2)) AS atm_cash FROM atms GROUP BY branch_code
), routed AS (
  SELECT branch_code, count(*) AS transfer_requests
  FROM (SELECT DISTINCT request_id, branch_code FROM channel_requests WHERE kind = 'transfer')
  GROUP BY branch_code
)
SELECT b.branch_code, b.name, coalesce(a.accounts, 0)::BIGINT AS accounts,
       coalesce(a.savings_accounts, 0)::BIGINT AS savings_accounts,
       coalesce(a.total_balance, CAST(0 AS DECIMAL(18,2))) AS total_balance,
       coalesce(m.atms, 0)::BIGINT AS atms, m.atm_cash, coalesce(r.transfer_requests, 0)::BIGINT AS transfer_requests
FROM branches b LEFT JOIN acc a ON a.branch_code = b.branch_code
LEFT JOIN machines m ON m.branch_code = b.branch_code
LEFT JOIN routed r ON r.branch_code = b.branch_code
"""


DEFAULT_PORTFOLIO_DAY = dt.date(2024, 1, 1)


def loan_portfolio_report(spark: SparkSession, book_dir: str, as_of: dt.date = DEFAULT_PORTFOLIO_DAY) -> DataFrame:
    (loans,) = _t(spark, book_dir, "loan_book")
    return R.loan_portfolio(loans, as_of)


LOAN_PORTFOLIO_SQL = """
SELECT trim(loan_type) AS loan_type, count(*)::BIGINT AS loans, CAST(sum(amount) AS DECIMAL(18,2)) AS owed,
       count(*) FILTER (WHERE DATE '2024-01-01' > next_due_date)::BIGINT AS overdue_loans,
       CAST(coalesce(sum(amount) FILTER (WHERE DATE '2024-01-01' > next_due_date), 0) AS DECIMAL(18,2))
         AS overdue_owed
FROM loan_book GROUP BY trim(loan_type)
"""
