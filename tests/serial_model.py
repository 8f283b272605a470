"""Plain-Python serial models of the postings, for testing the Spark operators.

Each processes requests one at a time in request_id order, exactly as the
rules read, and is only ever run on small test inputs.
"""

from __future__ import annotations

from decimal import Decimal


def _floor_broken(balance, minimum):
    return balance < 0 or (minimum is not None and balance < minimum)


def plan_minimums(rate_cards):
    plans = {}
    for r in rate_cards:
        if r["plan_kind"] == "savings":
            plans.setdefault(r["plan_code"].strip().lower(), r["minimum_balance"])
    return plans


def account_state(accounts, rate_cards):
    plans = plan_minimums(rate_cards)
    state = {}
    for a in accounts:
        t = a["account_type"]
        mn = plans.get(t.strip().lower()) if t is not None else None
        state[a["account_id"]] = [a["balance"], a["withdrawal_count"], mn]
    return state


def distinct_requests(requests, kind):
    seen = {}
    for r in requests:
        if r["kind"] == kind and r["request_id"] not in seen:
            seen[r["request_id"]] = r
    return [seen[k] for k in sorted(seen)]


def serial_transfers(accounts, branches, rate_cards, requests):
    st = account_state(accounts, rate_cards)
    known_branches = {b["branch_code"] for b in branches}
    out = {}
    for r in distinct_requests(requests, "transfer"):
        f, t, amt = r["account_id"], r["to_account_id"], r["amount"]
        sender_bal = st[f][0] if f in st else None
        if amt is None or amt <= 0:
            reason = "amount"
        elif f not in st or t not in st or r["branch_code"] not in known_branches:
            reason = "C03"
        else:
            fb, fc, fm = st[f]
            tb, _, tm = st[t]
            if fb - amt < 0:
                reason = "C17"
            elif fm is not None and fb - amt < fm:
                reason = "C08"
            elif f != t and _floor_broken(tb + amt, tm):
                reason = "C08_receiver"
            elif fc is not None and fc + 1 > 5:
                reason = "C09"
            else:
                reason = None
                st[f][0] -= amt
                st[t][0] += amt
                if fc is not None:
                    st[f][1] = fc + 1
            sender_bal = st[f][0]
        out[r["request_id"]] = (reason, sender_bal)
    return out, st


def serial_withdrawals(accounts, atms, rate_cards, requests):
    st = account_state(accounts, rate_cards)
    cash = {m["atm_id"]: m["cash"] for m in atms}
    out = {}
    for r in distinct_requests(requests, "withdrawal"):
        a, m, amt = r["account_id"], r["atm_id"], r["amount"]
        if amt is None or amt <= 0:
            reason = "amount"
        elif a not in st or m not in cash:
            reason = "C03"
        elif cash[m] is None or cash[m] - amt < 0:
            reason = "atm_cash"
        elif _floor_broken(st[a][0] - amt, st[a][2]):
            reason = "C08"
        elif st[a][1] is not None and st[a][1] + 1 > 5:
            reason = "C09"
        else:
            reason = None
            st[a][0] -= amt
            cash[m] -= amt
            if st[a][1] is not None:
                st[a][1] += 1
        out[r["request_id"]] = (reason, st[a][0] if a in st else None, cash.get(m))
    return out, st, cash


def serial_deposits(accounts, rate_cards, requests):
    st = account_state(accounts, rate_cards)
    out = {}
    for r in distinct_requests(requests, "deposit"):
        a, amt = r["account_id"], r["amount"]
        if amt is None or amt <= 0:
            reason = "amount"
        elif a not in st:
            reason = "C03"
        elif _floor_broken(st[a][0] + amt, st[a][2]):
            reason = "C08"
        else:
            reason = None
            st[a][0] += amt
        out[r["request_id"]] = (reason, st[a][0] if a in st else None)
    return out, st


def serial_repayments(loan_book, requests):
    import datetime as dt

    loans = {l["loan_id"]: [l["amount"], l["installment"], l["installment_count"], l["next_due_date"]]
             for l in loan_book}
    out = {}
    for r in distinct_requests(requests, "repayment"):
        k = r["loan_id"]
        if k not in loans:
            out[r["request_id"]] = ("C03", None, None)
            continue
        owed, inst, count, due = loans[k]
        if owed - inst < 0 or inst < 0 or count < 0:
            reason = "C14"
        else:
            reason = None
            loans[k][0] = owed - inst
            loans[k][3] = due + dt.timedelta(days=30)
        out[r["request_id"]] = (reason, loans[k][0], loans[k][3])
    return out, loans


ZERO = Decimal("0.00")


def serial_stream_debits(accounts, rate_cards, requests):
    """Debits per sending account in request_id order with a monthly count and a lateness rule."""
    st = account_state(accounts, rate_cards)
    month, last_ts = {}, {}
    seen = {}
    for r in requests:
        if r["kind"] in ("transfer", "withdrawal") and r["request_id"] not in seen:
            seen[r["request_id"]] = r
    out = {}
    for rid in sorted(seen):
        r = seen[rid]
        a, amt, ts = r["account_id"], r["amount"], r["ts"]
        m = (ts.year, ts.month)
        if a in st and a not in month:
            month[a] = m
        if amt is None or amt <= 0:
            reason = "amount"
        elif a not in st:
            reason = "C03"
        else:
            bal, cnt, mn = st[a]
            eff = 0 if cnt is not None and m > month[a] else cnt
            if a in last_ts and ts < last_ts[a]:
                reason = "late"
            elif bal - amt < 0:
                reason = "C17"
            elif mn is not None and bal - amt < mn:
                reason = "C08"
            elif eff is not None and eff + 1 > 5:
                reason = "C09"
            else:
                reason = None
                st[a] = [bal - amt, None if eff is None else eff + 1, mn]
                month[a] = m
                last_ts[a] = ts
        out[rid] = (a, reason, st[a][0] if a in st else None)
    return out
