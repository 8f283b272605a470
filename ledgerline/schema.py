"""Declared schemas of the book's twelve tables and the value domains the rules use.

Money is ``decimal(13,2)`` everywhere; timestamps are UTC instants.  The first
column of every table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(13, 2)
STR = StringType()
DATE = DateType()
TS = TimestampType()
INT = IntegerType()
LONG = LongType()
BOOL = BooleanType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TABLES: dict[str, StructType] = {
    "rate_cards": _schema(
        ("plan_code", STR), ("plan_kind", STR), ("rate", MONEY), ("minimum_balance", MONEY), ("term", INT)
    ),
    "branches": _schema(("branch_code", STR), ("name", STR), ("manager_id", STR)),
    "staff": _schema(
        ("employee_id", STR), ("branch_code", STR), ("first_name", STR), ("last_name", STR),
        ("birth_date", DATE), ("address", STR),
    ),
    "atms": _schema(("atm_id", STR), ("officer_id", STR), ("location", STR), ("branch_code", STR), ("cash", MONEY)),
    "parties": _schema(
        ("customer_id", STR), ("party_type", STR), ("address", STR), ("phone", STR), ("email", STR),
        ("first_name", STR), ("last_name", STR), ("birth_date", DATE), ("marital_status", STR),
        ("national_id", STR), ("org_name", STR), ("received_ts", TS),
    ),
    "nominees": _schema(("nominee_id", STR), ("name", STR), ("address", STR), ("phone", STR)),
    "accounts": _schema(
        ("account_id", STR), ("customer_id", STR), ("branch_code", STR), ("balance", MONEY),
        ("nominee_id", STR), ("account_type", STR), ("withdrawal_count", INT), ("opened_date", DATE),
    ),
    "fixed_deposits": _schema(
        ("fd_id", STR), ("account_id", STR), ("type_id", STR), ("amount", MONEY), ("next_interest_date", DATE)
    ),
    "loan_applications": _schema(
        ("application_id", LONG), ("received_ts", TS), ("customer_id", STR), ("guarantor_id", STR),
        ("loan_type", STR), ("principal", MONEY), ("start_date", DATE), ("end_date", DATE), ("purpose", STR),
        ("funds_source", STR), ("collateral_type", STR), ("collateral_notes", STR), ("fd_id", STR),
        ("approved_ts", TS),
    ),
    "loan_book": _schema(
        ("loan_id", LONG), ("customer_id", STR), ("loan_type", STR), ("amount", MONEY), ("start_date", DATE),
        ("end_date", DATE), ("next_due_date", DATE), ("installment", MONEY), ("installment_count", INT),
        ("application_id", LONG),
    ),
    "user_logins": _schema(
        ("login_id", LONG), ("username", STR), ("customer_id", STR), ("digest", STR), ("role", STR)
    ),
    "channel_requests": _schema(
        ("request_id", LONG), ("ts", TS), ("kind", STR), ("account_id", STR), ("to_account_id", STR),
        ("atm_id", STR), ("branch_code", STR), ("loan_id", LONG), ("amount", MONEY), ("username", STR),
        ("secret", STR), ("role", STR),
    ),
}

BOOK_TABLES: tuple[str, ...] = tuple(TABLES)

# Columns that must be filled, per table (the declared NOT NULL columns).
REQUIRED: dict[str, tuple[str, ...]] = {
    "rate_cards": ("plan_code", "plan_kind", "rate"),
    "branches": ("branch_code", "name"),
    "staff": ("employee_id", "branch_code", "first_name", "last_name", "birth_date", "address"),
    "atms": ("atm_id", "officer_id", "location", "branch_code"),
    "parties": ("customer_id", "party_type", "address", "received_ts"),
    "nominees": ("nominee_id", "name", "address", "phone"),
    "accounts": ("account_id", "customer_id", "branch_code", "balance", "nominee_id", "opened_date"),
    "fixed_deposits": ("fd_id", "account_id", "type_id", "amount", "next_interest_date"),
    "loan_applications": (
        "application_id", "received_ts", "customer_id", "loan_type", "principal", "start_date", "end_date",
        "purpose", "funds_source", "collateral_type", "collateral_notes",
    ),
    "loan_book": (
        "loan_id", "customer_id", "loan_type", "amount", "start_date", "end_date", "next_due_date",
        "installment", "installment_count", "application_id",
    ),
    "user_logins": ("login_id", "digest"),
    "channel_requests": ("request_id", "ts", "kind"),
}

# Character limits of bounded text columns (the declared VARCHAR widths).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "rate_cards": {"plan_code": 20},
    "branches": {"branch_code": 20, "name": 20, "manager_id": 20},
    "staff": {"employee_id": 20, "branch_code": 20, "first_name": 20, "last_name": 20},
    "atms": {"atm_id": 20, "officer_id": 20, "location": 20, "branch_code": 20},
    "parties": {"customer_id": 20, "phone": 10, "national_id": 12},
    "nominees": {"nominee_id": 20, "name": 20, "phone": 10},
    "accounts": {"account_id": 20, "customer_id": 20, "branch_code": 20, "nominee_id": 20, "account_type": 20},
    "fixed_deposits": {"fd_id": 20, "account_id": 20, "type_id": 20},
    "loan_applications": {"customer_id": 20, "guarantor_id": 20, "fd_id": 20},
    "loan_book": {"customer_id": 20},
    "user_logins": {"username": 255, "customer_id": 20, "digest": 32},
    "channel_requests": {"account_id": 20, "to_account_id": 20, "atm_id": 20, "branch_code": 20, "username": 255},
}

# Enumerated domains.  Values compare after trimming outer spaces and, where the
# domain is case-insensitive, in lower case.
PARTY_TYPES = ("individual", "organization")
MARITAL_STATUSES = ("Married", "Unmarried")
LOAN_TYPES = ("1", "2", "3")
ROLES = ("admin", "user", "employee")
PLAN_KINDS = ("savings", "fixed_deposit", "loan")
REQUEST_KINDS = ("transfer", "withdrawal", "deposit", "repayment", "login")

# Columns each request kind needs.
REQUEST_NEEDS: dict[str, tuple[str, ...]] = {
    "transfer": ("account_id", "to_account_id", "branch_code"),
    "withdrawal": ("account_id", "atm_id"),
    "deposit": ("account_id",),
    "repayment": ("loan_id",),
    "login": ("username", "secret"),
}

# Business limits.
MAX_MONTHLY_WITHDRAWALS = 5
MAX_GUARANTEES = 3
ONLINE_LOAN_FD_SHARE = "0.6"
ONLINE_LOAN_CAP = "500000.00"
INSTALLMENT_DAYS = 30
PHONE_LENGTH = 10
DIGEST_LENGTH = 32
SQLSTATE_REJECTED = "45000"
SQLSTATE_NO_FUNDS = "45002"
