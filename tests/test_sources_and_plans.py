"""Typed reads refuse changed files, and plans keep filters at the scan and avoid bad operators."""

from __future__ import annotations

import datetime as dt
import io
import os
import shutil
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline.operators import reports as R
from ledgerline.plans import intake
from ledgerline.schema import BOOK_TABLES
from ledgerline.sources import SchemaMismatch, load_book, read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_reports_every_table(spark, sf001):
    rows = {r.table_name: r for r in intake.scan_report(spark, sf001).collect()}
    assert set(rows) == set(BOOK_TABLES)
    assert rows["channel_requests"].row_count == pq.ParquetFile(f"{sf001}/channel_requests.parquet").metadata.num_rows
    assert rows["accounts"].column_count == 8


def test_changed_type_fails_naming_table(spark, sf001, tmp_path):
    for name in BOOK_TABLES:
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    t = pq.read_table(tmp_path / "branches.parquet")
    t = t.set_column(0, "branch_code", pa.array(range(t.num_rows), pa.int64()))
    pq.write_table(t, tmp_path / "branches.parquet")
    with pytest.raises(SchemaMismatch, match="branches"):
        read_table(spark, str(tmp_path), "branches")
    with pytest.raises(SchemaMismatch, match="branches"):
        intake.scan_report(spark, str(tmp_path))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    book = load_book(spark, sf001)
    text = plan_text(R.interest_bearing_accounts(book["accounts"], book["fixed_deposits"], dt.date(2024, 3, 15)))
    assert "EqualTo(next_interest_date,2024-03-15)" in text
    assert "ReadSchema: struct<account_id:string,next_interest_date:date>" in text
    assert "ReadSchema: struct<account_id:string,account_type:string>" in text
