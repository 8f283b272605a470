"""Small hand-built book tables for tests.

Every value here is made up for the tests; names, ids and phone numbers are
invented and belong to no real person or system.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schema import TABLES

D = Decimal
TS0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

RATE_CARD_ROWS = [
    # plan_code, plan_kind, rate, minimum_balance, term: a small card of each product kind.
    ("Children", "savings", D("12.00"), D("0.00"), None),
    ("Teen", "savings", D("11.00"), D("500.00"), None),
    ("Adult", "savings", D("10.00"), D("1000.00"), None),
    ("Senior", "savings", D("13.00"), D("1000.00"), None),
    ("FX12", "fixed_deposit", D("10.25"), None, 12),
    ("FX99N", "fixed_deposit", D("-1.00"), None, -3),
    ("1", "loan", D("5.00"), None, 12),
    ("2", "loan", D("10.00"), None, 24),
    ("3", "loan", D("15.00"), None, 36),
]


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name`` with its declared schema; missing columns are null."""
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def rate_cards(spark):
    cols = ["plan_code", "plan_kind", "rate", "minimum_balance", "term"]
    return table(spark, "rate_cards", [dict(zip(cols, r)) for r in RATE_CARD_ROWS])


def account(account_id, balance, account_type="Adult", count=0, customer="CU1", branch="BR1", nominee="NM1"):
    return {
        "account_id": account_id, "customer_id": customer, "branch_code": branch, "balance": D(balance),
        "nominee_id": nominee, "account_type": account_type, "withdrawal_count": count,
        "opened_date": dt.date(2020, 1, 1),
    }


def request(request_id, kind, account_id=None, amount=None, minutes=0, **extra):
    row = {"request_id": request_id, "ts": TS0 + dt.timedelta(minutes=minutes or request_id), "kind": kind,
           "account_id": account_id, "amount": None if amount is None else D(amount)}
    row.update(extra)
    return row
