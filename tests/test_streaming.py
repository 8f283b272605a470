"""Stream jobs over a feed split into several files: several micro-batches, a restart, and batch equality."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import serial_model as M
from ledgerline.operators.interest import late_loans
from ledgerline.sources import load_book
from ledgerline.streaming import jobs
from ledgerline.streaming.validate import validated_requests
from ledgerline.streaming.withdrawals import NEVER, decide_debits


@pytest.fixture(scope="module")
def feed(tmp_path_factory, sf001):
    """The request table cut into four files in arrival order, one micro-batch each."""
    folder = tmp_path_factory.mktemp("feed")
    table = pq.read_table(f"{sf001}/channel_requests.parquet")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return str(folder)


def test_validation_stream_equals_batch_and_restarts(spark, sf001, feed, tmp_path):
    out = str(tmp_path / "validate")
    first = jobs.validate_feed(spark, sf001, out_dir=out, feed_dir=feed, max_files_per_trigger=1)
    rows = first.collect()
    book = load_book(spark, sf001)
    batch = validated_requests(book["channel_requests"].dropDuplicates(["request_id"]), book["accounts"], book["atms"], book["branches"],
                               book["loan_book"], book["user_logins"]).select("request_id", "kind", "reason")
    assert sorted(rows) == sorted(batch.collect())
    assert len({r.request_id for r in rows}) == len(rows)
    again = jobs.validate_feed(spark, sf001, out_dir=out, feed_dir=feed, max_files_per_trigger=1).collect()
    assert sorted(again) == sorted(rows)


def test_debit_stream_equals_serial_and_restarts(spark, sf001, feed, tmp_path):
    book = load_book(spark, sf001)
    want = M.serial_stream_debits([r.asDict() for r in book["accounts"].collect()],
                                  [r.asDict() for r in book["rate_cards"].collect()],
                                  [r.asDict() for r in book["channel_requests"].collect()])
    out = str(tmp_path / "debits")
    got = jobs.debit_stream_outcomes(spark, sf001, out_dir=out, feed_dir=feed, max_files_per_trigger=1).collect()
    assert {r.request_id: (r.account_id, r.reason, r.balance_after) for r in got} == want
    again = jobs.debit_stream_outcomes(spark, sf001, out_dir=out, feed_dir=feed, max_files_per_trigger=1).collect()
    assert len(again) == len(got)


def test_a_busy_account_is_decided_without_holding_its_debits():
    """Batches come out as they go in: an account's debits are a stream, and its last row carries the new state."""
    schema = "account request amount ts ts_month known counted floor balance count month last_ts".split()
    ends = []

    def batches():
        for k in range(3):
            ends.append(k)
            rows = {c: [0, 0] for c in schema} | {
                "account": ["A", "A"], "request": [2 * k, 2 * k + 1], "amount": [100, 100], "known": [True, True],
                "counted": [False, False], "balance": [500, 500], "month": [NEVER] * 2, "last_ts": [NEVER] * 2}
            yield pa.record_batch([pa.array(v) for v in rows.values()], names=schema)

    done = decide_debits(batches())
    first = next(done)
    assert ends == [0] and first.num_rows == 1
    rows = first.to_pylist() + [r for b in done for r in b.to_pylist()]
    assert [r["balance"] for r in rows] == [400, 300, 200, 100, 0, 0]
    assert [r["reason"] for r in rows] == [None] * 5 + ["C17"] and [r["last"] for r in rows] == [False] * 5 + [True]


def test_late_loans_stream_once_per_month(spark, sf001, feed, tmp_path):
    out = str(tmp_path / "late")
    got = jobs.monthly_late_loans(spark, sf001, out_dir=out, feed_dir=feed, max_files_per_trigger=1).collect()
    keys = [(r.loan_id, r.month_start) for r in got]
    assert len(keys) == len(set(keys))
    book = load_book(spark, sf001)
    days = sorted({r.ts.date() for r in book["channel_requests"].select("ts").collect()})
    want = set()
    for loan in book["loan_book"].collect():
        firsts = {}
        for d in days:
            if d > loan.next_due_date:
                firsts.setdefault(dt.date(d.year, d.month, 1), d)
        want |= {(loan.loan_id, loan.customer_id, m, f) for m, f in firsts.items()}
    assert {(r.loan_id, r.customer_id, r.month_start, r.first_seen) for r in got} == want
    again = jobs.monthly_late_loans(spark, sf001, out_dir=out, feed_dir=feed, max_files_per_trigger=1).collect()
    assert sorted(again) == sorted(got)
    assert late_loans(book["loan_book"], dt.date(2024, 1, 1)).count() >= 0


@pytest.fixture(scope="module")
def late_feed(tmp_path_factory, sf001):
    """The feed in three files, newest requests first, so that whole months arrive late."""
    folder = tmp_path_factory.mktemp("late_feed")
    table = pq.read_table(f"{sf001}/channel_requests.parquet").sort_by([("ts", "descending")])
    step = (table.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return folder


def test_old_requests_are_not_lost(spark, sf001, late_feed, tmp_path):
    ids = {r.request_id: r.kind for r in load_book(spark, sf001)["channel_requests"].select("request_id", "kind").collect()}
    checked = jobs.validate_feed(spark, sf001, str(tmp_path / "v"), str(late_feed), 1).collect()
    assert sorted(r.request_id for r in checked) == sorted(ids)
    debits = jobs.debit_stream_outcomes(spark, sf001, str(tmp_path / "d"), str(late_feed), 1).collect()
    assert sorted(r.request_id for r in debits) == sorted(i for i, k in ids.items() if k in ("transfer", "withdrawal"))


def test_later_runs_emit_only_new_late_loans(spark, sf001, late_feed, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "late")
    feed.mkdir()
    seen = []
    for part in sorted(late_feed.iterdir()):
        pq.write_table(pq.read_table(part), feed / part.name)
        rows = jobs.monthly_late_loans(spark, sf001, out, str(feed)).collect()
        assert set(seen) <= set(rows) and len({(r.loan_id, r.month_start) for r in rows}) == len(rows)
        seen = rows
    whole = jobs.monthly_late_loans(spark, sf001).collect()
    assert {(r.loan_id, r.month_start) for r in seen} == {(r.loan_id, r.month_start) for r in whole}
