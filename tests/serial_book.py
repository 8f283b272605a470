"""Plain-Python serial models of whole business days and months, and of the loan desk."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import serial_model as M

CENT = Decimal("0.01")


def round_cents(x):
    return x.quantize(CENT, ROUND_HALF_UP)


def with_state(accounts, state):
    return [{**a, "balance": state[a["account_id"]][0], "withdrawal_count": state[a["account_id"]][1]} for a in accounts]


def settle(book, requests):
    """Settle one batch in place; returns the movements of every account, in order."""
    moves = {a["account_id"]: [] for a in book["accounts"]}
    start = {a["account_id"]: a["balance"] for a in book["accounts"]}
    out, state = M.serial_deposits(book["accounts"], book["rate_cards"], requests)
    by_id = {r["request_id"]: r for r in requests}
    for rid, (reason, _) in sorted(out.items()):
        if reason is None:
            r = by_id[rid]
            moves[r["account_id"]].append((rid, "deposit", r["ts"], r["amount"], None))
    book["accounts"] = with_state(book["accounts"], state)
    steps = [{k: tuple(v[:2]) for k, v in state.items()}]
    out, state = M.serial_transfers(book["accounts"], book["branches"], book["rate_cards"], requests)
    for rid, (reason, _) in sorted(out.items()):
        if reason is None:
            r = by_id[rid]
            own, other, amount = r["account_id"], r["to_account_id"], r["amount"]
            moves[own].append((rid, "transfer", r["ts"], Decimal("0.00") if own == other else -amount, other))
            if own != other:
                moves[other].append((rid, "transfer", r["ts"], amount, own))
    book["accounts"] = with_state(book["accounts"], state)
    steps.append({k: tuple(v[:2]) for k, v in state.items()})
    out, state, cash = M.serial_withdrawals(book["accounts"], book["atms"], book["rate_cards"], requests)
    for rid, (reason, *_) in sorted(out.items()):
        if reason is None:
            r = by_id[rid]
            moves[r["account_id"]].append((rid, "withdrawal", r["ts"], -r["amount"], None))
    book["accounts"] = with_state(book["accounts"], state)
    steps.append({k: tuple(v[:2]) for k, v in state.items()})
    book["atms"] = [{**m, "cash": cash[m["atm_id"]]} for m in book["atms"]]
    _, loans = M.serial_repayments(book["loan_book"], requests)
    book["loan_book"] = [{**x, "amount": loans[x["loan_id"]][0], "next_due_date": loans[x["loan_id"]][3]}
                         for x in book["loan_book"]]
    entries = set()
    for name, rows in moves.items():
        balance = start[name]
        for n, (rid, kind, ts, amount, other) in enumerate(rows, 1):
            balance += amount
            entries.add((name, n, rid, kind, ts, amount, other, balance))
    return entries, steps


def credit_deposits(book, day):
    rates = {r["plan_code"]: r["rate"] for r in book["rate_cards"] if r["plan_kind"] == "fixed_deposit"}
    credit = {}
    for fd in book["fixed_deposits"]:
        if fd["next_interest_date"] == day:
            earned = round_cents(fd["amount"] * rates[fd["type_id"]] / 100) if fd["type_id"] in rates else 0
            credit[fd["account_id"]] = credit.get(fd["account_id"], 0) + earned
            fd["next_interest_date"] = day + dt.timedelta(days=30)
    for a in book["accounts"]:
        a["balance"] += credit.get(a["account_id"], 0)


def run_months(book, requests):
    """(account, month, settled balance, withdrawals, closing balance) of every month, one day at a time."""
    book = {name: [dict(r) for r in rows] for name, rows in book.items()}
    rates = {r["plan_code"].strip().lower(): r["rate"] for r in book["rate_cards"] if r["plan_kind"] == "savings"}
    month, last, out = min(r["ts"] for r in requests).date().replace(day=1), max(r["ts"] for r in requests).date(), set()
    while month <= last:
        after = (month + dt.timedelta(days=31)).replace(day=1)
        settle(book, [r for r in requests if month <= r["ts"].date() < after])
        settled = {a["account_id"]: (a["balance"], a["withdrawal_count"]) for a in book["accounts"]}
        day = month + dt.timedelta(days=1)
        while day < after:
            credit_deposits(book, day)
            day += dt.timedelta(days=1)
        for a in book["accounts"]:
            kind = a["account_type"]
            if kind is not None:
                a["withdrawal_count"] = 0
                if kind.strip().lower() in rates:
                    a["balance"] = round_cents(a["balance"] * (100 + rates[kind.strip().lower()]) / 100)
        credit_deposits(book, after)
        out |= {(a["account_id"], month, *settled[a["account_id"]], a["balance"]) for a in book["accounts"]}
        month = after
    return out


def serial_desk(book, as_of):
    """(status, reason) of every application, one at a time."""
    customers = {p["customer_id"] for p in book["parties"]}
    plans = {r["plan_code"]: r["rate"] for r in book["rate_cards"] if r["plan_kind"] == "loan"}
    deposits = {f["fd_id"]: f["amount"] for f in book["fixed_deposits"]}
    has_loan = {x["application_id"] for x in book["loan_book"]}
    backed, out = {}, {}
    for a in sorted({a["application_id"]: a for a in book["loan_applications"]}.values(), key=lambda a: a["application_id"]):
        kind, online = (a["loan_type"] or "").strip(" "), a["fd_id"] is not None
        backer = a["customer_id"] if online else a["guarantor_id"]
        days = (a["end_date"] - a["start_date"]).days
        count = (days + 15) // 30

        def loan_fault(count=count, a=a, kind=kind):
            amount = round_cents(a["principal"] * (100 + plans[kind]) / 100)
            return ("already_approved" if a["application_id"] in has_loan else "term" if count < 1
                    else "C14" if amount < 0 else None)

        if kind not in ("1", "2", "3"):
            reason = "C01"
        elif online == (a["guarantor_id"] is not None):
            reason = "channel"
        elif a["customer_id"] not in customers:
            reason = "unknown_customer"
        elif backer not in customers:
            reason = "unknown_guarantor"
        elif kind not in plans or (online and a["fd_id"] not in deposits):
            reason = "C03"
        elif backed.get(backer, 0) >= 3:
            reason = "C12"
        elif online and (a["principal"] > Decimal("0.6") * deposits[a["fd_id"]] or a["principal"] > 500_000):
            reason = "C18"
        elif online and count < 1:
            reason = "term"
        else:
            reason = loan_fault() if online else None
        if reason:
            out[a["application_id"]] = ("rejected", reason)
            continue
        backed[backer] = backed.get(backer, 0) + 1
        if online:
            out[a["application_id"]] = ("granted", None)
        elif a["approved_ts"] is None or a["approved_ts"].date() > as_of:
            out[a["application_id"]] = ("pending", None)
        else:
            fault = loan_fault()
            out[a["application_id"]] = ("refused", fault) if fault else ("granted", None)
    return out, backed
