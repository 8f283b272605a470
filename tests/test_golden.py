"""Worked cases with hand-built rows, including boundary values and odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import account, rate_cards, request, table
from ledgerline.functions.dates import age_in_years
from ledgerline.operators import interest as I
from ledgerline.operators import loans as L
from ledgerline.operators import onboarding as O
from ledgerline.operators import reports as R
from ledgerline.operators import tables as T
from ledgerline.rules import checks as C


def by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_month_end_interest_and_counts(spark):
    accounts = table(spark, "accounts", [
        account("A1", "5000.00", "Adult", 3),
        account("A2", "-10.00", " teen ", 1),
        account("A3", "700.00", "Platinum", 2),
        account("A4", "900.00", None, None),
    ])
    res = I.accrue_savings_interest(accounts, rate_cards(spark))
    got = by(res.report.collect(), "account_id")
    assert got["A1"].closing_balance == D("5500.00") and got["A1"].interest == D("500.00")
    assert got["A2"].closing_balance == D("-11.10") and got["A2"].account_type == " teen "
    assert got["A3"].interest is None and got["A3"].closing_balance == D("700.00")
    assert got["A4"].withdrawal_count is None and got["A1"].withdrawal_count == 0
    assert got["A3"].withdrawal_count == 0


def test_compounding_rounds_every_month(spark):
    accounts = table(spark, "accounts", [account("A1", "5000.00", "Adult")])
    out = I.compound_savings_interest(accounts, rate_cards(spark), 12).collect()
    assert out[0].closing_balance == D("15692.16")


def test_fd_interest_second_run_credits_nothing(spark):
    day = dt.date(2024, 3, 15)
    fds = table(spark, "fixed_deposits", [
        {"fd_id": "F1", "account_id": "A1", "type_id": "FX12", "amount": D("60000.00"), "next_interest_date": day},
        {"fd_id": "F2", "account_id": "A1", "type_id": "NOPE", "amount": D("100.00"), "next_interest_date": day},
        {"fd_id": "F3", "account_id": "A1", "type_id": "FX12", "amount": D("100.00"),
         "next_interest_date": dt.date(2024, 3, 16)},
    ])
    accounts = table(spark, "accounts", [account("A1", "10.00")])
    first = I.accrue_fd_interest(fds, accounts, rate_cards(spark), day)
    row = first.report.collect()[0]
    assert (row.fds_due, row.credit, row.balance_after) == (2, D("6150.00"), D("6160.00"))
    dates = by(first.fixed_deposits.collect(), "fd_id")
    assert dates["F2"].next_interest_date == dt.date(2024, 4, 14)
    again = I.accrue_fd_interest(first.fixed_deposits, first.accounts, rate_cards(spark), day)
    assert again.report.count() == 0



def test_age_boundaries(spark):
    as_of = dt.date(2024, 7, 1)
    days = [6387, 6388, 6752, 6753, 21717, 21718]
    df = spark.createDataFrame([(as_of - dt.timedelta(days=d),) for d in days], "b date")
    ages = [r.a for r in df.select(age_in_years(F.col("b"), as_of).alias("a")).collect()]
    assert ages == [17, 18, 18, 19, 59, 60]


def test_phone_rule_counts_characters_only(spark):
    parties = table(spark, "parties", [
        {"customer_id": "P1", "party_type": "individual", "address": "x", "phone": "123456789", "received_ts": None},
        {"customer_id": "P2", "party_type": "individual", "address": "x", "phone": "abcdefghij"},
        {"customer_id": "P3", "party_type": "individual", "address": "x", "phone": None},
        {"customer_id": "P4", "party_type": "individual", "address": "x", "phone": "12345 6789"},
    ])
    nominees = table(spark, "nominees", [{"nominee_id": "N1", "name": "n", "address": "a", "phone": "12345678901"}])
    got = {(r.table_name, r.id) for r in C.check_phones(parties, nominees).collect()}
    assert got == {("parties", "P1"), ("nominees", "N1")}


def test_online_limit_boundary(spark):
    apps = table(spark, "loan_applications", [
        {"application_id": 1, "principal": D("36000.00"), "fd_id": "F1"},
        {"application_id": 2, "principal": D("36000.01"), "fd_id": "F1"},
        {"application_id": 3, "principal": D("500000.01"), "fd_id": "MISSING"},
        {"application_id": 4, "principal": D("10.00"), "fd_id": "MISSING"},
    ])
    fds = table(spark, "fixed_deposits", [{"fd_id": "F1", "amount": D("60000.00")}])
    got = {r.application_id: r.reason for r in C.check_online_loan_limits(apps, fds).collect()}
    assert got == {1: None, 2: "C18", 3: "C18", 4: None}


def test_installment_terms(spark):
    start = dt.date(2024, 1, 1)
    apps = table(spark, "loan_applications", [
        {"application_id": i, "loan_type": " 1 ", "principal": D("1000.00"), "start_date": start,
         "end_date": start + dt.timedelta(days=d)}
        for i, d in enumerate([14, 15, 75, 365, -3], start=1)
    ])
    got = by(R.installment_terms(apps, rate_cards(spark)).collect(), "application_id")
    assert [got[i].installment_count for i in range(1, 6)] == [0, 1, 3, 12, 0]
    assert [got[i].valid for i in range(1, 6)] == [False, True, True, True, False]
    assert got[2].installment == D("1050.00") and got[3].installment == D("350.00")
    assert got[4].installment == D("87.50") and got[1].installment is None


def test_branch_applications_count_guarantees(spark):
    parties = table(spark, "parties", [{"customer_id": c, "party_type": "individual", "address": "a"}
                                       for c in ["G1", "C1", "C2"]])
    apps = table(spark, "loan_applications", [
        {"application_id": i, "customer_id": "C1", "guarantor_id": "G1", "loan_type": "2",
         "principal": D("50000.00"), "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2025, 1, 1)}
        for i in range(1, 6)
    ] + [{"application_id": 9, "customer_id": "ZZ", "guarantor_id": "G1", "loan_type": "2",
          "principal": D("1.00")},
         {"application_id": 10, "customer_id": "C2", "guarantor_id": "C2", "loan_type": "7",
          "principal": D("1.00")}])
    res = L.apply_for_loans(apps, parties, rate_cards(spark))
    got = by(res.outcomes.collect(), "application_id")
    assert [got[i].reason for i in (1, 2, 3, 4, 5)] == [None, None, None, "C12", "C12"]
    assert got[1].amount == D("55000.00") and got[3].guarantor_count == 3
    assert got[9].reason == "unknown_customer" and got[9].guarantor_count == 3
    assert got[10].reason == "C03"
    assert {r.guarantor_id: r.loan_count for r in res.guarantors.collect()} == {"G1": 3}


def test_online_loans(spark):
    parties = table(spark, "parties", [{"customer_id": "C1", "party_type": "individual", "address": "a"}])
    fds = table(spark, "fixed_deposits", [{"fd_id": "F1", "account_id": "A1", "amount": D("60000.00")}])
    start = dt.date(2018, 11, 29)
    apps = table(spark, "loan_applications", [
        {"application_id": i, "customer_id": "C1", "fd_id": "F1", "loan_type": t, "principal": D(p),
         "start_date": start, "end_date": start + dt.timedelta(days=d)}
        for i, t, p, d in [(1, "1", "1000.00", 365), (2, "2", "36000.01", 365), (3, "2", "1000.00", 365),
                           (4, "3", "1000.00", 10), (5, "3", "1000.00", 365), (6, "1", "1.00", 365)]
    ])
    res = L.originate_online_loans(apps, parties, fds, rate_cards(spark))
    got = by(res.outcomes.collect(), "application_id")
    assert [got[i].reason for i in range(1, 7)] == [None, "C18", None, "term", None, "C12"]
    assert got[1].loan_amount == D("1050.00") and got[1].installment == D("87.50")
    assert got[5].installment == D("95.83") and got[1].next_due_date == dt.date(2018, 12, 29)
    ids = [r.loan_id for r in res.new_loans.orderBy("application_id").collect()]
    assert ids == sorted(ids) and len(set(ids)) == 3


def test_onboarding_first_valid_record_wins(spark):
    ts = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4)]
    base = {"party_type": "individual", "address": "a", "phone": "0123456789", "first_name": "Ann",
            "last_name": "Lee", "birth_date": dt.date(1990, 1, 1), "marital_status": " married ",
            "national_id": "X1"}
    rows = [
        dict(base, customer_id="P1", received_ts=ts[0], phone="12"),
        dict(base, customer_id="P1", received_ts=ts[1]),
        dict(base, customer_id="P1", received_ts=ts[1]),
        dict(base, customer_id="P1", received_ts=ts[2], email="e"),
        dict(base, customer_id="P2", received_ts=ts[0], marital_status="Divorced"),
        dict(base, customer_id="P3", received_ts=ts[0], birth_date=dt.date(2030, 1, 1)),
        {"customer_id": "P4", "party_type": "organization", "address": "a", "org_name": "Org", "received_ts": ts[3]},
    ]
    res = O.onboard_customers(table(spark, "parties", rows), dt.date(2024, 7, 1))
    got = {(r.customer_id, r.received_ts.day): r.reason for r in res.outcomes.collect()}
    assert got == {("P1", 1): "C05", ("P1", 2): None, ("P1", 3): "C02", ("P2", 1): "C01", ("P3", 1): "C06",
                   ("P4", 4): None}
    assert [r.marital_status for r in res.individuals.collect()] == ["Married"]
    assert res.organizations.count() == 1


def test_savings_opening_minimum(spark):
    parties = table(spark, "parties", [{"customer_id": "CU1", "party_type": "organization", "address": "a"}])
    branches = table(spark, "branches", [{"branch_code": "BR1", "name": "b"}])
    nominees = table(spark, "nominees", [{"nominee_id": "NM1", "name": "n", "address": "a", "phone": "0123456789"}])
    accounts = table(spark, "accounts", [account("A1", "999.99"), account("A2", "1000.00")])
    res = O.open_savings_accounts(accounts, parties, branches, nominees, rate_cards(spark), dt.date(2024, 7, 1))
    assert {r.account_id: r.reason for r in res.outcomes.collect()} == {"A1": "type", "A2": None}


def test_fd_amount_zero(spark):
    fds = table(spark, "fixed_deposits", [{"fd_id": "F1", "account_id": "A1", "type_id": "FX12", "amount": D("0.00")}])
    accounts = table(spark, "accounts", [account("A1", "10.00")])
    assert C.check_fd_amounts(fds).collect()[0].reason is None
    opened = O.open_fixed_deposits(fds, accounts, rate_cards(spark), dt.date(2024, 7, 1))
    assert opened.outcomes.collect()[0].reason == "amount"


def test_cascade_blocked_by_online_loan(spark):
    accounts = table(spark, "accounts", [account("A5", "10.00", customer="GONE"), account("A6", "1.00", customer="GONE")])
    parties = table(spark, "parties", [{"customer_id": "CU1", "party_type": "organization", "address": "a"}])
    fds = table(spark, "fixed_deposits", [{"fd_id": "F2", "account_id": "A5"}, {"fd_id": "F3", "account_id": "A6"}])
    apps = table(spark, "loan_applications", [{"application_id": 1, "fd_id": "F3"}])
    reqs = table(spark, "channel_requests", [request(1, "deposit", "A5", "1.00")])
    res = T.delete_orphan_savings(accounts, parties, fds, apps, reqs)
    got = by(res.outcomes.collect(), "account_id")
    assert got["A5"].deleted and got["A5"].fds_removed == 1
    assert got["A6"].blocked_by == "online_loan" and got["A6"].fds_removed == 0
    assert [r.fd_id for r in res.fixed_deposits.collect()] == ["F3"]


def test_late_loan_log_flush(spark):
    loans = table(spark, "loan_book", [
        {"loan_id": 1, "customer_id": "C", "next_due_date": dt.date(2023, 11, 20)},
        {"loan_id": 2, "customer_id": "C", "next_due_date": dt.date(2023, 12, 31)},
    ])
    first = I.log_late_loans(loans, dt.date(2023, 12, 1))
    assert [r.loan_id for r in first.collect()] == [1]
    again = I.log_late_loans(loans, dt.date(2024, 1, 1), first)
    assert sorted(r.loan_id for r in again.collect()) == [1, 2]
    fresh = I.log_late_loans(loans, dt.date(2023, 12, 31), I.flush_late_loans(first))
    assert [r.loan_id for r in fresh.collect()] == [1]
