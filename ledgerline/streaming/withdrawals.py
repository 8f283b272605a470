"""Per-account debit state from the request stream.

Each account keeps its balance, withdrawal count, the month the count
belongs to and the time of its last accepted debit, in state that never
expires.  Every micro-batch starts from the state that the one before it stored
and decides debits one at a time in request order.  Debits are partitioned by
account, sorted and walked as a stream, so no account's debits are held in
memory at once.  Credits, receivers and ATM cash are left to the batch postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date
from ledgerline.operators.settlement import accounts_with_minimum, cents, from_cents
from ledgerline.schema import MAX_MONTHLY_WITHDRAWALS

OUTCOME_SCHEMA = "request_id bigint, account_id string, accepted boolean, reason string, balance_after decimal(13,2)"
#: An account's state: balance in cents, withdrawals counted in ``month`` (year x 12 + month), last accepted debit.
STATE_SCHEMA = "account_id string, balance long, count long, month long, last_ts long"
#: Stands for no month or no accepted debit yet.
NEVER = -(1 << 62)

_DECIDED = pa.schema([("request_id", pa.int64()), ("account_id", pa.string()), ("reason", pa.string()), ("known", pa.bool_()),
                      ("last", pa.bool_()), *[(c, pa.int64()) for c in ("balance", "count", "month", "last_ts")]])
_DECIDED_DDL = ("request_id long, account_id string, reason string, known boolean, last boolean, balance long, count long, "
                "month long, last_ts long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_DECIDED)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _DECIDED, strict=True)], schema=_DECIDED)


def decide_debits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide debits sorted by account and request; an account's last row is marked and holds its new state."""
    current, held = object(), None
    for batch in batches:
        out = []
        for row in zip(*[c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns], strict=True):
            account, request, amount, ts, ts_month, known, counted, floor, *state = row
            if held:
                out.append((*held[:4], account != current, *held[5:]))
            if account != current or not held:
                current = account
                balance, count, month, last_ts = state
                if month == NEVER:
                    month = ts_month
            reason = None
            effective = 0 if ts_month > month else count
            if amount <= 0:
                reason = "amount"
            elif not known:
                reason = "C03"
            elif ts < last_ts:
                reason = "late"
            elif balance - amount < 0:
                reason = "C17"
            elif balance - amount < floor:
                reason = "C08"
            elif counted and effective + 1 > MAX_MONTHLY_WITHDRAWALS:
                reason = "C09"
            else:
                balance, count, month, last_ts = balance - amount, effective + 1, ts_month, ts
            held = (request, account, reason, known, False, balance, count, month, last_ts)
        yield _rows(out)
    if held:
        yield _rows([(*held[:4], True, *held[5:])])


def debit_outcomes(debits: DataFrame, accounts: DataFrame, rate_cards: DataFrame, state: DataFrame) -> DataFrame:
    """Outcomes of distinct transfers and withdrawals, decided per sending account from its ``state`` so far.

    Beside the outcome, the row marked ``last`` of each account holds its new state.
    """
    snap = accounts_with_minimum(accounts, rate_cards).select(
        "account_id", cents(F.col("balance")).alias("open_balance"), F.col("withdrawal_count").alias("open_count"),
        F.greatest(F.lit(0), cents(F.col("minimum"))).alias("floor"), F.lit(True).alias("known"),
    ).join(state, "account_id", "left")
    # Event time as UTC microseconds and UTC month, independent of the session time zone.
    day = utc_date(F.col("ts"))

    def filled(value, default, kind: str = "long"):
        return F.coalesce(value, F.lit(default)).cast(kind)

    rows = debits.join(snap, "account_id", "left").select(
        "account_id", "request_id", filled(cents(F.col("amount")), 0).alias("amount"),
        filled(F.unix_micros("ts"), 0).alias("ts"), filled(F.year(day) * 12 + F.month(day), 0).alias("ts_month"),
        filled(F.col("known"), False, "boolean").alias("known"), F.col("open_count").isNotNull().alias("counted"),
        filled(F.col("floor"), 0).alias("floor"), filled(F.coalesce("balance", "open_balance"), 0).alias("balance"),
        filled(F.coalesce("count", "open_count"), 0).alias("count"), filled(F.col("month"), NEVER).alias("month"),
        filled(F.col("last_ts"), NEVER).alias("last_ts"))
    decided = rows.repartition("account_id").sortWithinPartitions("account_id", "request_id").mapInArrow(
        decide_debits, _DECIDED_DDL)
    return decided.select(
        "request_id", "account_id", F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("known"), from_cents(F.col("balance"))).cast("decimal(13,2)").alias("balance_after"),
        (F.col("last") & F.col("known")).alias("last"), "balance", "count", "month", "last_ts")
