"""Plan shape: one exchange for the per-cycle plan, a broadcast station join,
pushed-down scans and no Python evaluation."""

import pytest
from pyspark.sql import functions as F

from boardlens.operators import cleaning, cycles
from boardlens.plans import queries
from boardlens.schemas import CYCLE_KEY
from datasets import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cycle_plan_has_one_exchange(spark):
    p = plan(queries.cycle_kpis(spark, data_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning") == 1, p
    assert "Python" not in p


def test_station_join_is_broadcast(spark):
    p = plan(queries.quality_report(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in p, p
    assert "Python" not in p


@pytest.mark.parametrize("query", [
    queries.train_status, queries.status_first_shown, queries.status_notice, queries.last_platform,
    queries.platform_last_shown, queries.calendar_parts, queries.hour_slot, queries.extract_date])
def test_lines_are_summed_up_before_the_exchange(spark, query):
    above, below = plan(query(spark, data_dir("sf0.001"))).split("Exchange hashpartitioning")
    assert "Aggregate" in above and "Aggregate" in below, (above, below)


@pytest.mark.parametrize("query", [
    queries.dedup_events, queries.platform_runs, queries.platform_changes, queries.cycle_refresh_stats, queries.cycle_timeline])
def test_repeated_lines_go_in_one_sort(spark, query):
    above = plan(query(spark, data_dir("sf0.001"))).split("Exchange hashpartitioning")[0]
    whole_events = [step for step in above.split("\n") if " Sort [" in step and "pictogram" in step]
    tables = [step for step in above.split("\n") if "Aggregate(keys=" in step and "pictogram" in step.split("functions=")[0]]
    assert len(whole_events) == 1 and not tables, above


def test_tasks_grow_in_number_and_not_in_size(spark, monkeypatch):
    lines = queries.read_board_lines(spark, data_dir("sf0.01"))

    def tasks(bytes_per_task):
        monkeypatch.setattr(cycles, "BYTES_PER_TASK", bytes_per_task)
        return cycles.by_cycle(lines).rdd.getNumPartitions()

    few, many = tasks(20_000), tasks(10_000)
    assert few > spark.sparkContext.defaultParallelism and many in (2 * few - 1, 2 * few)
    events = cleaning.dedup_events(cleaning.validate_fields(lines))
    assert plan(events).count("Exchange hashpartitioning") == 1
    assert events.rdd.getNumPartitions() == pytest.approx(many, rel=0.3)
    assert events.select(*CYCLE_KEY, F.spark_partition_id().alias("at")).distinct().groupBy(*CYCLE_KEY).count().where("count > 1").isEmpty()
