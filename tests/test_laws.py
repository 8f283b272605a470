"""Laws of the multi-step jobs: conservation in settlement, id continuation, idempotent reruns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import loans as L
from ledgerline.plans import intake, postings
from ledgerline.rules.structure import check_foreign_keys
from ledgerline.sources import load_book


def _total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0] or Decimal("0")


def test_daily_settlement_conserves_money(spark, sf001):
    outcomes = postings.end_of_day_settlement(spark, sf001)
    rows = outcomes.collect()
    assert len({r.request_id for r in rows}) == len(rows)
    run = outcomes.inputFiles()[0].split("/outcomes/")[0]
    book = load_book(spark, sf001)
    accepted = outcomes.filter("accepted").select("request_id", "kind")
    reqs = book["channel_requests"].dropDuplicates(["request_id"]).join(accepted, ["request_id", "kind"])
    deposits = _total(reqs.filter("kind = 'deposit'"), "amount")
    withdrawals = _total(reqs.filter("kind = 'withdrawal'"), "amount")
    before = _total(book["accounts"], "balance")
    after = _total(spark.read.parquet(f"{run}/accounts"), "balance")
    assert after - before == deposits - withdrawals
    cash_before = _total(book["atms"], "cash")
    cash_after = _total(spark.read.parquet(f"{run}/atms"), "cash")
    assert cash_before - cash_after == withdrawals
    paid = spark.read.parquet(f"{run}/loan_installment")
    owed_before = _total(book["loan_book"], "amount")
    owed_after = _total(spark.read.parquet(f"{run}/loan_book"), "amount")
    assert owed_before - owed_after == _total(paid, "amount")


def test_new_loan_ids_continue_the_book(spark, sf01):
    book = load_book(spark, sf01)
    res = L.approve_loans(book["loan_applications"], book["loan_book"], book["parties"], book["rate_cards"],
                          dt.date(2024, 4, 1), width=16)
    ids = [(r.application_id, r.loan_id) for r in res.new_loans.select("application_id", "loan_id").collect()]
    top = book["loan_book"].agg(F.max("loan_id")).first()[0]
    assert ids and all(loan_id > top for _, loan_id in ids)
    assert len({loan_id for _, loan_id in ids}) == len(ids)
    ordered = [loan_id for _, loan_id in sorted(ids)]
    assert ordered == sorted(ordered)


def test_ingest_rerun_adds_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    first = intake.ingest_requests(spark, sf001, out)
    n_valid = spark.read.parquet(f"{out}/valid").count()
    n_bad = spark.read.parquet(f"{out}/quarantine").count()
    assert n_valid + n_bad == first.count()
    intake.ingest_requests(spark, sf001, out)
    assert spark.read.parquet(f"{out}/valid").count() == n_valid
    assert spark.read.parquet(f"{out}/quarantine").count() == n_bad
    apps_out = str(tmp_path / "apps")
    intake.ingest_applications(spark, sf001, apps_out)
    branch = spark.read.parquet(f"{apps_out}/branch").count()
    intake.ingest_applications(spark, sf001, apps_out)
    assert spark.read.parquet(f"{apps_out}/branch").count() == branch


def test_append_twice_adds_once(spark, sf001):
    log = postings.transfer_log_appends(spark, sf001)
    ids = [r.request_id for r in log.collect()]
    assert len(ids) == len(set(ids)) and ids


def test_validated_book_keeps_each_first_valid_party(spark, odd):
    quarantine = intake.validated_book(spark, odd)
    run = quarantine.inputFiles()[0].split("/quarantine/")[0]
    parties = spark.read.parquet(f"{run}/accepted/parties")
    assert parties.count() == parties.select("customer_id").distinct().count() > 0
    resent = quarantine.filter("table_name = 'parties' AND reason = 'C02'")
    assert resent.count() > 0
    assert resent.join(parties, resent.key_value == parties.customer_id, "left_semi").count() == resent.count()
    accounts = spark.read.parquet(f"{run}/accepted/accounts")
    flagged = quarantine.filter("table_name = 'accounts'").select(F.col("key_value").alias("account_id"))
    assert accounts.join(flagged, "account_id", "left_semi").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_accepted_tables_resolve_and_no_row_is_lost(spark, request, folder):
    source = load_book(spark, request.getfixturevalue(folder))
    quarantine = intake.validated_book(spark, request.getfixturevalue(folder))
    run = quarantine.inputFiles()[0].split("/quarantine/")[0]
    accepted = {name: spark.read.parquet(f"{run}/accepted/{name}") for name in source}
    assert check_foreign_keys(accepted).count() == 0
    assert quarantine.where("detail like '%:rejected in %'").count() > 0
    for name in ("accounts", "fixed_deposits", "loan_book", "channel_requests"):
        key = source[name].columns[0]
        kept = {r[0] for r in accepted[name].select(key).collect()}
        refused = {r[0] for r in quarantine.where(F.col("table_name") == name).select("key_value").collect()}
        every = {r[0] for r in source[name].select(key).distinct().collect()}
        assert kept and kept == {k for k in every if str(k) not in refused} and accepted[name].count() == len(kept)
