"""Plan shape: the jobs stay inside Spark's built-in operators and push work to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from cadenza.plans import catalog, history, quality, reports, settlement

from .support import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

READ_ONLY_JOBS = [
    (module, name)
    for module in (settlement, reports, catalog, quality, history)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"collaboration_clusters", "forecast_song_plays"}
]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("module,name", READ_ONLY_JOBS, ids=[n for _, n in READ_ONLY_JOBS])
def test_no_cartesian_products_or_python_udfs(spark, module, name):
    text = plan_text(getattr(module, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_month_filter_reaches_the_play_log_scan(spark):
    text = plan_text(settlement.label_royalties_from_logs(spark, data_dir("sf0.001")))
    assert "EqualTo(month,2024-12-01)" in text


def test_only_needed_columns_are_read(spark):
    text = plan_text(reports.service_revenue_monthly(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("posted_at" not in line and "run_id" not in line for line in scan)


def test_logs_are_reduced_before_they_meet_the_catalogue(spark):
    text = plan_text(reports.album_plays_monthly(spark, data_dir("sf0.001")))
    assert text.count("HashAggregate") >= 4


LOG_JOBS = [
    (history, "artist_statement_history"),
    (history, "label_statement_history"),
    (history, "monthly_song_chart"),
    (settlement, "label_royalties_from_logs"),
    (settlement, "artist_payouts_from_logs"),
    (reports, "song_plays_monthly"),
    (reports, "artist_plays_monthly"),
    (reports, "album_plays_monthly"),
    (quality, "late_log_adjustments"),
    (quality, "repeated_log_rows"),
]


@pytest.mark.parametrize("module,name", LOG_JOBS, ids=[n for _, n in LOG_JOBS])
def test_raw_play_reports_never_shuffle_on_the_song_alone(spark, module, name):
    """Raw reports are shuffled only on their whole row, after a map-side partial aggregate.

    A hot song (or a report delivered many times) therefore spreads over
    many tasks; only per-(song, month) sums travel on the song key. Checked
    with broadcasting off, the plan a large catalogue would get.
    """
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(module, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    blocks = text.split("\n\n")
    for i, block in enumerate(blocks):
        lines = block.splitlines()
        if not lines or "Exchange" not in lines[0]:
            continue
        inputs = next((line for line in lines if line.startswith("Input")), "")
        args = next((line for line in lines if line.startswith("Arguments")), "")
        if "logged_at" in inputs and "hashpartitioning" in args:
            assert "logged_at" in args, f"{name}: {args}"
            assert "HashAggregate" in blocks[i - 1].splitlines()[0], f"{name}: no partial aggregate before {args}"


def test_seen_keys_are_probed_without_a_shuffle(spark, work_dir):
    """A stream batch finds its already-ingested keys by broadcasting itself over the seen scan.

    The seen table grows with everything ever ingested; a batch must never
    shuffle it. The plan is taken after execution, when adaptive execution
    has fixed the join strategy from the batch's measured size.
    """
    from cadenza.sources.tables import read_table
    from cadenza.streaming.deltas import DAY, arrival_day, unseen_rows, write_seen_rows

    columns = ["song_id", "play_count", "month", "logged_at"]
    logs = read_table(spark, data_dir("sf0.001"), "song_logs").dropDuplicates(columns)
    seen_root = f"{work_dir}/seen"
    write_seen_rows(logs.withColumn(DAY, arrival_day("logged_at")), columns, seen_root, 0)
    batch = logs.limit(50).withColumn(DAY, arrival_day("logged_at")).persist()
    new = unseen_rows(spark, batch, columns, seen_root, 1)
    assert new.count() == 0
    text = plan_text(new, "simple")
    assert "LeftSemi, BuildRight" in text
    seen_scan = next(line for line in text.splitlines() if "FileScan" in line and "_day_month" in line)
    above_scan = text[: text.index(seen_scan)].splitlines()[-3:]
    assert not any("Exchange hashpartitioning" in line for line in above_scan), above_scan
    batch.unpersist()


def test_links_of_a_hub_are_split(spark):
    """One artist linked with all others does not send all links to one task."""
    from cadenza.operators.graph import _large_star, ensure_checkpoint_dir

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    ensure_checkpoint_dir(spark)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        star = _large_star(spark.range(1, 200_000, numPartitions=8).selectExpr("id AS src", "0L AS dst"))
        assert len(star.collect()) == 199_999
        assert "skew=true" in plan_text(star, "simple")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
