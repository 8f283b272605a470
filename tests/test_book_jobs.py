"""Statements, positions, months and the loan desk against serial models and hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

import serial_book as B
from builders import RATE_CARD_ROWS, account, request, table
from ledgerline.operators.loan_desk import decide_applications, desk_tables
from ledgerline.plans import positions, roll_forward
from ledgerline.sources import load_book

D = Decimal


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def small():
    """A made-up book and three months of requests, some of them late or repeated."""
    rnd = random.Random(11)
    names = [f"A{k}" for k in range(5)]
    kinds = ["Adult", " teen", None, "Senior", "Platinum"]
    accounts = [account(a, f"{rnd.randint(500, 9000)}.37", kinds[k], None if kinds[k] is None else k) for k, a in enumerate(names)]
    requests = []
    for n in range(1, 70):
        at = {"minutes": rnd.randint(0, 60 * 24 * 90)}
        kind, amount = rnd.choice(["deposit", "transfer", "withdrawal", "repayment"]), f"{rnd.randint(0, 900)}.00"
        if kind == "repayment":
            requests.append(request(n, kind, None, None, loan_id=rnd.choice([1, 2, 9]), **at))
        else:
            requests.append(request(n, kind, rnd.choice(names), amount, to_account_id=rnd.choice(names), branch_code="BR1",
                                    atm_id="M1", **at))
        requests += [dict(requests[-1])] * (n % 9 == 0)
    day = dt.date(2024, 1, 1)
    book = {
        "accounts": accounts, "branches": [{"branch_code": "BR1", "name": "b"}],
        "atms": [{"atm_id": "M1", "officer_id": "E", "location": "l", "branch_code": "BR1", "cash": D("5000.00")}],
        "rate_cards": [dict(zip(["plan_code", "plan_kind", "rate", "minimum_balance", "term"], r, strict=True)) for r in RATE_CARD_ROWS],
        "loan_book": [{"loan_id": k, "customer_id": "CU1", "loan_type": "1", "amount": D("900.00"), "start_date": day,
                       "end_date": day, "next_due_date": day, "installment": D("300.00"), "installment_count": 3,
                       "application_id": k} for k in (1, 2)],
        "fixed_deposits": [{"fd_id": f"F{k}", "account_id": names[k % 5], "type_id": "FX12" if k % 4 else "FX?",
                            "amount": D("1234.56"), "next_interest_date": day + dt.timedelta(days=k * 7)} for k in range(9)],
    }
    return book, requests


def frames(spark, book):
    return {name: table(spark, name, part) for name, part in book.items()}


def test_months_equal_serial_and_resume(spark, small, monkeypatch, tmp_path):
    book, requests = small
    want = B.run_months(book, requests)
    own, feed, out = frames(spark, book), table(spark, "channel_requests", requests), str(tmp_path / "months")
    run, calls = roll_forward.run_month, []

    def stopped(state, part, first, folder):
        calls.append(first)
        done = run(state, part, first, folder)
        if len(calls) == 2:
            raise KeyboardInterrupt  # all tables of the second month are written, but it isn't closed
        return done

    monkeypatch.setattr(roll_forward, "run_month", stopped)
    with pytest.raises(KeyboardInterrupt):
        roll_forward.roll_forward(own, feed, out)
    for _ in range(2):
        got = roll_forward.roll_forward(own, feed, out).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    assert calls == [months[0], months[1], months[1], months[2]]


def test_no_requests_no_months(spark, small, tmp_path):
    own = frames(spark, small[0])
    assert roll_forward.roll_forward(own, table(spark, "channel_requests", []), str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_loan_desk_equals_serial(spark, request, folder):
    book = load_book(spark, request.getfixturevalue(folder))
    day = dt.date(2024, 3, 1)
    want, backed = B.serial_desk({n: rows(book[n]) for n in (
        "parties", "rate_cards", "fixed_deposits", "loan_book", "loan_applications")}, day)
    decided = decide_applications(*(book[n] for n in (
        "loan_applications", "parties", "fixed_deposits", "loan_book", "rate_cards")), day, width=64).cache()
    assert {r.application_id: (r.status, r.reason) for r in decided.collect()} == want
    tables = desk_tables(decided, book["loan_applications"], book["loan_book"])
    assert {r.guarantor_id: r.loan_count for r in tables["guarantor"].collect()} == backed
    assert tables["new_loans"].count() == sum(s == "granted" for s, _ in want.values())
    assert tables["quarantine"].count() + tables["loan_application"].count() == len(want)


def write(spark, folder, **tables):
    for name, part in tables.items():
        table(spark, name, part).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_positions_and_groups(spark, tmp_path):
    loan = {"loan_type": "1", "start_date": None, "installment": D("1.00"), "installment_count": 1}
    apps = [{"application_id": k, "customer_id": c, "guarantor_id": g} for k, c, g in
            [(1, "P", "Q"), (2, "R", "Q"), (2, "R", "Q"), (3, "S", None), (4, "T", "T")]]
    loans = [loan | {"loan_id": k, "customer_id": c, "amount": D(a), "application_id": k} for k, c, a in
             [(1, "P", "10.00"), (2, "R", "-3.00"), (3, "S", "5.00"), (4, "T", "7.00"), (5, "P", "1.00")]]
    deposits = [{"fd_id": f, "account_id": a, "type_id": "FX12", "amount": D("50.00")} for f, a in [("F1", "A"), ("F2", "A"), ("F3", "?")]]
    folder = write(spark, tmp_path, loan_book=loans, loan_applications=apps, fixed_deposits=deposits,
                   accounts=[account("A", "100.00", customer="P"), account("B", "-1.00", customer="P"), account("C", "9.00", customer="X")],
                   parties=[{"customer_id": c} for c in ("P", "P", "Z")])
    assert {tuple(r) for r in positions.guarantee_groups(spark, folder).collect()} == {
        ("P", "P", 3, 3, D("8.00")), ("Q", "P", 3, 3, D("8.00")), ("R", "P", 3, 3, D("8.00")),
        ("S", "S", 1, 1, D("5.00")), ("T", "T", 1, 1, D("7.00"))}
    got = {r.customer_id: tuple(r)[1:] for r in positions.customer_positions(spark, folder).collect()}
    assert got["P"] == (2, D("99.00"), D("100.00"), 2, D("11.00"), D("188.00"))
    assert got["Z"] == (0, D("0.00"), D("0.00"), 0, D("0.00"), D("0.00")) and set(got) == set("PRSTXZ")
