"""Closes that undo a run or pay every episode once, over several months."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cadenza.functions.money import money_sum
from cadenza.plans import close
from cadenza.sources.tables import Tables

from .support import data_dir, normalise

RUN = "close-2024-12-r2"
GROUP = ["ledger", "party_id", "month"]


def test_reversed_run_leaves_the_ledgers_as_without_it(spark, work_dir):
    root = data_dir("sf0.01")
    first = close.reverse_close_run(spark, root, RUN, work_dir).collect()
    assert first and normalise(close.reverse_close_run(spark, root, RUN, work_dir).collect()) == normalise(first)
    history = Tables(spark, root)["ledger_entries"]
    after = close.ledger_balances(history, close.read_postings(spark, work_dir)).where("amount <> 0")
    without = close.ledger_history(history.where(f"run_id <> '{RUN}'")).groupBy(*GROUP).agg(money_sum("amount").alias("amount"))
    assert normalise(after.collect()) == normalise(without.where("amount <> 0").collect())


def test_reversing_an_unknown_run_posts_nothing(spark, work_dir):
    assert close.reverse_close_run(spark, data_dir("sf0.001"), "no-such-run", work_dir).collect() == []


def test_later_close_skips_episodes_that_an_earlier_one_paid(spark, work_dir):
    root = data_dir("sf0.001")

    def pay(month: str) -> dict[str, Decimal]:
        return {r.earner_id: r.amount for r in close.host_payouts_unpaid_episodes_only(spark, root, month, ledger_root=work_dir).collect()}

    january = pay("2025-01-01")
    assert january and pay("2025-01-01") == january
    assert pay("2025-02-01") == {}


def test_late_reports_are_settled_once(spark, work_dir):
    root = data_dir("odd")
    first = sorted(map(str, close.settle_late_plays(spark, root, ledger_root=work_dir).collect()))
    assert first and sorted(map(str, close.settle_late_plays(spark, root, ledger_root=work_dir).collect())) == first
    assert close.settle_late_plays(spark, root, run_id="late-2025-01-r2", ledger_root=work_dir).count() == 0


def test_statements_add_up_to_the_close(spark, work_dir):
    root = data_dir("sf0.01")
    total = F.sum("amount").alias("amount")
    items = close.payee_statements(spark, root, out_root=work_dir).groupBy("ledger", "party_id").agg(total)
    paid = close.close_month(spark, root, ledger_root=work_dir).where("ledger <> 'service_revenue'").groupBy("ledger", "party_id").agg(total)
    left, right = ({(r.ledger, r.party_id): r.amount for r in df.collect()} for df in (items, paid))
    assert left.items() <= right.items()
    assert all(right[k] == 0 for k in right.keys() - left.keys())


def test_a_month_without_late_plays_any_more_is_emptied(spark, work_dir):
    import shutil

    import pyarrow.parquet as pq

    root = f"{work_dir}/tables"
    shutil.copytree(data_dir("sf0.001"), root, copy_function=shutil.copyfile)
    first = close.settle_late_plays(spark, root, ledger_root=f"{work_dir}/ledgers").collect()
    month = min(r.month for r in first)
    logs = pq.read_table(f"{data_dir('sf0.001')}/song_logs.parquet")
    pq.write_table(logs.filter([m != month for m in logs["month"].to_pylist()]), f"{root}/song_logs.parquet")
    second = close.settle_late_plays(spark, root, ledger_root=f"{work_dir}/ledgers").collect()
    assert [(r.ledger, r.amount) for r in second if r.month == month] == [("service_revenue", Decimal("0.00"))]
    assert normalise([r for r in second if r.month != month]) == normalise([r for r in first if r.month != month])
