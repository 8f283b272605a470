"""Each query with a SQL statement of its result is compared with DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from ledgerline.plans import audits as A
from ledgerline.plans import intake as N
from ledgerline.plans import periodic as P
from ledgerline.plans import postings as T
from ledgerline.plans import reports as R
from ledgerline.schema import BOOK_TABLES
from ledgerline.streaming import jobs as J

CASES = {
    "typed_scan": (N.scan_report, N.TYPED_SCAN_SQL),
    "post_deposits": (T.deposit_outcomes, T.POST_DEPOSITS_SQL),
    "pay_installments": (T.repayment_outcomes, T.PAY_INSTALLMENTS_SQL),
    "onboard_customers": (T.onboarding_outcomes, T.ONBOARD_CUSTOMERS_SQL),
    "customer_details": (T.individual_customer_view, T.CUSTOMER_DETAILS_SQL),
    "open_savings_accounts": (T.savings_account_openings, T.OPEN_SAVINGS_ACCOUNTS_SQL),
    "open_fixed_deposits": (T.fixed_deposit_openings, T.OPEN_FIXED_DEPOSITS_SQL),
    "update_rows": (T.customer_merge, T.UPDATE_ROWS_SQL),
    "delete_cascade": (T.orphan_savings_deletion, T.DELETE_CASCADE_SQL),
    "apply_for_loans": (T.loan_application_outcomes, T.APPLY_FOR_LOANS_SQL),
    "record_guarantees": (T.guarantor_table, T.RECORD_GUARANTEES_SQL),
    "approve_loans": (T.loan_approvals, T.APPROVE_LOANS_SQL),
    "originate_online_loans": (T.online_loan_outcomes, T.ORIGINATE_ONLINE_LOANS_SQL),
    "stream_validate": (J.validate_feed, J.STREAM_VALIDATE_SQL),
    "stream_late_loans": (J.monthly_late_loans, J.STREAM_LATE_LOANS_SQL),
    "rate_card_tables": (R.rate_card_products, R.RATE_CARD_TABLES_SQL),
    "installment_terms": (R.application_installment_terms, R.INSTALLMENT_TERMS_SQL),
    "match_logins": (R.login_attempt_matches, R.MATCH_LOGINS_SQL),
    "account_holders": (R.account_holder_birth_dates, R.ACCOUNT_HOLDERS_SQL),
    "account_minimums": (R.account_plan_minimums, R.ACCOUNT_MINIMUMS_SQL),
    "customer_exists": (R.applicants_known, R.CUSTOMER_EXISTS_SQL),
    "guarantor_exists": (R.guarantors_known, R.GUARANTOR_EXISTS_SQL),
    "count_matches": (R.account_counts, R.COUNT_MATCHES_SQL),
    "newest_first": (R.transfers_newest_first, R.NEWEST_FIRST_SQL),
    "latest_row": (R.newest_application_and_loan, R.LATEST_ROW_SQL),
    "first_match": (R.first_account_per_customer, R.FIRST_MATCH_SQL),
    "field_lengths": (R.nominee_field_lengths, R.FIELD_LENGTHS_SQL),
    "digest_column": (R.login_attempt_digests, R.DIGEST_COLUMN_SQL),
    "customer_ages": (R.individual_ages, R.CUSTOMER_AGES_SQL),
    "apply_rate": (R.fixed_deposit_values, R.APPLY_RATE_SQL),
    "next_due_dates": (R.following_due_dates, R.NEXT_DUE_DATES_SQL),
    "interest_bearing_accounts": (R.accounts_earning_interest, R.INTEREST_BEARING_ACCOUNTS_SQL),
    "product_rates": (R.product_rate_lookup, R.PRODUCT_RATES_SQL),
    "filter_rows": (R.savings_accounts_at_risk, R.FILTER_ROWS_SQL),
    "guarantor_exposure": (R.guarantor_exposure_report, R.GUARANTOR_EXPOSURE_SQL),
    "account_activity": (R.account_activity_report, R.ACCOUNT_ACTIVITY_SQL),
    "branch_summary": (R.branch_summary_report, R.BRANCH_SUMMARY_SQL),
    "loan_portfolio": (R.loan_portfolio_report, R.LOAN_PORTFOLIO_SQL),
    "branch_details": (R.branch_directory, R.BRANCH_DETAILS_SQL),
    "account_details": (R.account_directory, R.ACCOUNT_DETAILS_SQL),
    "login_details": (R.login_directory, R.LOGIN_DETAILS_SQL),
    "account_types": (R.savings_types_on_offer, R.ACCOUNT_TYPES_SQL),
    "application_status": (R.application_approval_status, R.APPLICATION_STATUS_SQL),
    "atm_details": (R.atm_directory, R.ATM_DETAILS_SQL),
    "accrue_savings_interest": (P.month_end_savings_interest, P.ACCRUE_SAVINGS_INTEREST_SQL),
    "accrue_fd_interest": (P.daily_fd_interest, P.ACCRUE_FD_INTEREST_SQL),
    "log_late_loans": (P.daily_late_loan_log, P.LOG_LATE_LOANS_SQL),
    "flush_late_loans": (P.flushed_late_loan_log, P.FLUSH_LATE_LOANS_SQL),
    "month_end_close": (P.first_of_month_close, P.MONTH_END_CLOSE_SQL),
    "compound_savings_interest": (P.projected_savings_balances, P.COMPOUND_SAVINGS_INTEREST_SQL),
    "ingest_channel_requests": (N.ingest_requests, N.INGEST_CHANNEL_REQUESTS_SQL),
    "ingest_loan_applications": (N.ingest_applications, N.INGEST_LOAN_APPLICATIONS_SQL),
    "check_guarantor_cap": (A.guarantor_cap_audit, A.CHECK_GUARANTOR_CAP_SQL),
    "check_loan_plans": (A.loan_plan_audit, A.CHECK_LOAN_PLANS_SQL),
    "check_loans": (A.loan_audit, A.CHECK_LOANS_SQL),
    "check_installments": (A.installment_audit, A.CHECK_INSTALLMENTS_SQL),
    "check_online_loan_limits": (A.online_limit_audit, A.CHECK_ONLINE_LOAN_LIMITS_SQL),
    "check_transfer_funds": (A.transfer_funds_audit, A.CHECK_TRANSFER_FUNDS_SQL),
    "check_primary_keys": (A.primary_key_audit, A.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (A.foreign_key_audit, A.CHECK_FOREIGN_KEYS_SQL),
    "check_fd_types": (A.fd_type_audit, A.CHECK_FD_TYPES_SQL),
    "check_phones": (A.phone_audit, A.CHECK_PHONES_SQL),
    "check_birth_dates": (A.birth_date_audit, A.CHECK_BIRTH_DATES_SQL),
    "check_savings_plans": (A.savings_plan_audit, A.CHECK_SAVINGS_PLANS_SQL),
    "check_balances": (A.balance_audit, A.CHECK_BALANCES_SQL),
    "check_withdrawal_counts": (A.withdrawal_count_audit, A.CHECK_WITHDRAWAL_COUNTS_SQL),
    "check_age_eligibility": (A.age_eligibility_audit, A.CHECK_AGE_ELIGIBILITY_SQL),
    "check_fd_amounts": (A.fd_amount_audit, A.CHECK_FD_AMOUNTS_SQL),
    "check_digests": (A.digest_audit, A.CHECK_DIGESTS_SQL),
}

CENT = decimal.Decimal("0.01")


def normalized(value):
    if isinstance(value, decimal.Decimal):
        return value.quantize(CENT) if value == value.quantize(CENT) else value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def duck(book_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in BOOK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(book_dir, t)}.parquet')")
    return con


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalized(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_query_matches_sql(spark, request, name, scale):
    book_dir = request.getfixturevalue(scale)
    job, sql = CASES[name]
    got = job(spark, book_dir)
    rel = duck(book_dir).sql(sql)
    assert got.columns == rel.columns
    assert rows_of(got.collect()) == rows_of(rel.fetchall())


def test_newest_first_is_ordered(spark, sf01):
    ranks = [r.newest_rank for r in R.transfers_newest_first(spark, sf01).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
