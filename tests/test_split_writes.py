"""Tests that writes partitioned by a low-cardinality column do not require a sort."""

import json

import pytest

from bedwave.queries.catalog import QUERIES
from bedwave.sources.tables import split_unsorted
from tests.support import message, add_row_index, settings, write_tables


@pytest.fixture
def plans_run(spark, tmp_path_factory):
    """Yield a function that reads the test's executed physical plans from a Spark event log."""
    log_dir = tmp_path_factory.mktemp("log")
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def get_executed_plans() -> list[dict]:
        sc.listenerBus().waitUntilEmpty()
        events = map(json.loads, next(log_dir.glob("events*")).read_text().splitlines())
        return [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]

    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    yield get_executed_plans
    sc.removeSparkListener(listener)
    listener.stop()


def operators(plan: dict) -> set[str]:
    return {plan["nodeName"]}.union(*map(operators, plan["children"]))


@pytest.mark.parametrize(
    ("query", "split_by", "n_rows"),
    [
        ("quarantine_messages", "status", 1),
        ("stream_bed_status", "delivery", 1),
        ("stream_ingest_messages", "delivery", 21),
        ("stream_pressure_alerts", "delivery", 1),
        ("stream_scan_summaries", "delivery", 1),
    ],
)
def test_partitioned_write_does_not_sort(
    spark, tmp_path, plans_run, query, split_by, n_rows
):
    messages = [
        *(message("30", second) for second in range(20)),
        message("30", 20, span=-1),
    ]
    data_dir = write_tables(tmp_path, wave_messages=add_row_index(messages))
    assert QUERIES[query](spark, data_dir).count() == n_rows
    (write_plan,) = (
        plan for plan in plans_run() if f"[{split_by}#" in plan["simpleString"]
    )
    assert "WriteFiles" in operators(write_plan) and "Sort" not in operators(write_plan)


def find_sort_nodes(plan: dict) -> list[dict]:
    descendant_sorts = [
        sort for child in plan["children"] for sort in find_sort_nodes(child)
    ]
    return [plan, *descendant_sorts] if plan["nodeName"] == "Sort" else descendant_sorts


def test_series_is_sorted_only_before_bursts_are_exploded(spark, untidy_dir, plans_run):
    QUERIES["cohort_encounter_traces"](spark, untidy_dir)
    *_, write_plan = (plan for plan in plans_run() if "WriteFiles" in operators(plan))
    assert "Generate" in operators(write_plan) and find_sort_nodes(write_plan)
    assert not any(
        "Generate" in operators(sort) for sort in find_sort_nodes(write_plan)
    )


def test_session_conf_is_restored_after_failed_write(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {conf_key: "1"}):
        with pytest.raises(OSError), split_unsorted(spark, 2):
            raise OSError
        assert spark.conf.get(conf_key) == "1"
