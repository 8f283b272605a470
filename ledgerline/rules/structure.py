"""Structural rules over the whole book: declared columns (C01), keys (C02) and references."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import canon, char_length
from ledgerline.schema import (
    LOAN_TYPES,
    MARITAL_STATUSES,
    MAX_LENGTH,
    PARTY_TYPES,
    PLAN_KINDS,
    REQUEST_KINDS,
    REQUIRED,
    ROLES,
    TABLES,
)

_VIOLATION = "struct<column_name:string,detail:string>"


def _violation(cond: Column, column: str, detail: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(detail).alias("detail")))


def _enum_violations(table: str) -> list[Column]:
    c = F.col
    if table == "parties":
        return [
            _violation(~c("party_type").isin(*PARTY_TYPES), "party_type", "unknown_value"),
            _violation(~canon(c("marital_status")).isin(*[v.lower() for v in MARITAL_STATUSES]), "marital_status", "unknown_value"),
        ]
    if table in ("loan_applications", "loan_book"):
        return [_violation(~F.trim(c("loan_type")).isin(*LOAN_TYPES), "loan_type", "unknown_value")]
    if table == "user_logins":
        return [_violation(~canon(c("role")).isin(*ROLES), "role", "unknown_value")]
    if table == "rate_cards":
        return [_violation(~c("plan_kind").isin(*PLAN_KINDS), "plan_kind", "unknown_value")]
    if table == "channel_requests":
        return [_violation(~c("kind").isin(*REQUEST_KINDS), "kind", "unknown_value")]
    return []


def _conditional_required(table: str) -> list[Column]:
    if table != "parties":
        return []
    person = F.col("party_type") == "individual"
    org = F.col("party_type") == "organization"
    needs = [
        _violation(person & F.col(col).isNull(), col, "missing")
        for col in ("first_name", "last_name", "birth_date", "marital_status", "national_id")
    ]
    return needs + [_violation(org & F.col("org_name").isNull(), "org_name", "missing")]


def schema_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per (row, column) breaking a declaration: missing, too long or unknown enum value.

    Output: table_name, key_value, column_name, detail, reason ('C01').
    Numbers are typed on read, so a value that does not fit its declared
    decimal or integer type already fails at the typed scan.
    """
    key = TABLES[table].fields[0].name
    checks = [_violation(F.col(col).isNull(), col, "missing") for col in REQUIRED[table]]
    checks += _conditional_required(table)
    checks += [
        _violation(char_length(F.col(col)) > limit, col, "too_long") for col, limit in MAX_LENGTH[table].items()
    ]
    checks += _enum_violations(table)
    found = df.select(
        F.col(key).cast("string").alias("key_value"),
        F.filter(F.array(*[ch.cast(_VIOLATION) for ch in checks]), lambda v: v.isNotNull()).alias("_v"),
    )
    return found.select(
        F.lit(table).alias("table_name"), "key_value", F.explode("_v").alias("_x")
    ).select("table_name", "key_value", "_x.column_name", "_x.detail", F.lit("C01").alias("reason"))


def check_schema(book: dict[str, DataFrame]) -> DataFrame:
    parts = [schema_violations(df, name) for name, df in book.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    """Key values that are null or held by more than one row, with distinct whole rows among them.

    Whole rows are collapsed first (a map-side combinable aggregate), so even
    a key repeated on a third of the table never meets in one task as raw rows.
    """
    key = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = copies.groupBy(key).agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count", "distinct_rows"
    )


def check_primary_keys(book: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(df, name) for name, df in book.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str
    parent_column: str
    parent_filter: str | None = None
    trim: bool = False


# Declared relationships of the book (child.column -> parent.column).
REFERENCES: tuple[Reference, ...] = (
    Reference("accounts", "customer_id", "parties", "customer_id"),
    Reference("accounts", "branch_code", "branches", "branch_code"),
    Reference("accounts", "nominee_id", "nominees", "nominee_id"),
    Reference("staff", "branch_code", "branches", "branch_code"),
    Reference("atms", "branch_code", "branches", "branch_code"),
    Reference("atms", "officer_id", "staff", "employee_id"),
    Reference("fixed_deposits", "account_id", "accounts", "account_id", "account_type IS NOT NULL"),
    Reference("fixed_deposits", "type_id", "rate_cards", "plan_code", "plan_kind = 'fixed_deposit'"),
    Reference("loan_applications", "customer_id", "parties", "customer_id"),
    Reference("loan_applications", "guarantor_id", "parties", "customer_id"),
    Reference("loan_applications", "fd_id", "fixed_deposits", "fd_id"),
    Reference("loan_applications", "loan_type", "rate_cards", "plan_code", "plan_kind = 'loan'", trim=True),
    Reference("loan_book", "customer_id", "parties", "customer_id"),
    Reference("loan_book", "application_id", "loan_applications", "application_id"),
    Reference("user_logins", "customer_id", "parties", "customer_id"),
    Reference("channel_requests", "account_id", "accounts", "account_id"),
    Reference("channel_requests", "to_account_id", "accounts", "account_id"),
    Reference("channel_requests", "branch_code", "branches", "branch_code"),
    Reference("channel_requests", "atm_id", "atms", "atm_id"),
    Reference("channel_requests", "loan_id", "loan_book", "loan_id"),
)


def parents_first(tables: list[str]) -> list[list[str]]:
    """The tables in groups, each of which refers only to tables of earlier groups."""
    waiting, groups = list(tables), []
    while waiting:
        ready = [t for t in waiting if not any(r.child == t and r.parent in waiting for r in REFERENCES)]
        groups.append(ready)
        waiting = [t for t in waiting if t not in ready]
    return groups


def with_broken_references(rows: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """Add ``_broken``: which columns of each row name a parent that is not among the accepted ones, and its table."""
    broken = []
    for k, ref in enumerate(r for r in REFERENCES if r.child == table):
        parent = accepted[ref.parent].where(ref.parent_filter or "true")
        known = parent.select(F.col(ref.parent_column).alias(f"_p{k}")).distinct()
        value = F.col(ref.column)
        rows = rows.join(known, (F.trim(value) if ref.trim else value) == F.col(f"_p{k}"), "left")
        missing = value.isNotNull() & F.col(f"_p{k}").isNull()
        broken.append(F.when(missing, F.lit(f"{ref.column}:rejected in {ref.parent}")))
    found = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return rows.withColumn("_broken", found).drop(*(f"_p{k}" for k in range(len(broken))))


def missing_parents(book: dict[str, DataFrame], ref: Reference) -> DataFrame:
    """Non-null child values of ``ref`` with no parent row, and how many child rows hold each."""
    child = book[ref.child].select(F.col(ref.column).alias("value")).filter(F.col("value").isNotNull())
    counted = child.groupBy("value").agg(F.count(F.lit(1)).alias("row_count"))
    parent = book[ref.parent]
    if ref.parent_filter:
        parent = parent.filter(ref.parent_filter)
    parents = parent.select(F.col(ref.parent_column).alias("_p")).distinct()
    probe = F.trim(F.col("value")) if ref.trim else F.col("value")
    orphans = counted.join(parents, probe == F.col("_p"), "left_anti")
    return orphans.select(
        F.lit(ref.child).alias("table_name"), F.lit(ref.column).alias("column_name"),
        F.col("value").cast("string").alias("value"), "row_count",
    )


def check_foreign_keys(book: dict[str, DataFrame]) -> DataFrame:
    parts = [missing_parents(book, ref) for ref in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(book: dict[str, DataFrame]) -> DataFrame:
    """Every child row with a broken reference, by the row's own key: table_name, key_value, column_name."""
    out = None
    for ref in REFERENCES:
        child = book[ref.child]
        missing = missing_parents(book, ref).select(F.col("value").alias("_value"))
        rows = child.join(missing, F.col(ref.column).cast("string") == F.col("_value"), "left_semi").select(
            F.lit(ref.child).alias("table_name"), F.col(child.columns[0]).cast("string").alias("key_value"),
            F.lit(ref.column).alias("column_name"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()
