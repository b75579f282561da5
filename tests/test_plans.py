"""Physical plans: batch jobs stay in the JVM, push filters into the scan and read only the
columns they use."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import logs, payments, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "AggregateInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, data_dir):
    plan = plan_of(logs.filter_activity(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(activity), EqualTo(activity,process_create)]" in plan
    projected = plan_of(logs.project_fields(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<log_seq:bigint,activity:string,unified_time:decimal(38,0),agent_id:string>" in projected


@pytest.mark.parametrize("job", [payments.switch_gate, payments.log_switch_gate_marked], ids=lambda j: j.__name__)
def test_the_global_switch_shuffles_only_its_own_changes(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [logs.sliding_activity_concat, logs.emit_on_clock, logs.early_fire_purge, logs.emit_every_n], ids=lambda j: j.__name__)
def test_rows_travel_before_they_are_copied_into_windows(spark, data_dir, job):
    above_the_copies = plan_of(job(spark, f"{data_dir}/sf0.001")).split("Generate explode(sequence(", 1)[0]
    assert "Exchange" not in above_the_copies


def test_sliding_texts_are_dealt_out_once(spark, data_dir):
    assert plan_of(logs.sliding_activity_concat(spark, f"{data_dir}/sf0.001")).count("Exchange ") == 1


def test_no_step_sorts_or_sends_whole_histories(spark, data_dir):
    plan = plan_of(payments.payment_state_profile(spark, f"{data_dir}/sf0.001"))
    finished = next(i for i, line in enumerate(plan.splitlines()) if " AS history" in line)
    assert not any(node in line for line in plan.splitlines()[:finished] for node in ("Exchange", "Sort ", "Window "))


def test_a_busy_order_is_not_scanned_in_one_piece(spark, data_dir):
    """Only the short columns may run over a whole order; its growing lists are built per time bucket."""
    plan = plan_of(payments.running_summary(spark, f"{data_dir}/sf0.001"))
    partitioned_by = re.findall(r"collect_list\(ts#[^()]*\) windowspecdefinition\((\w+)", plan)
    assert partitioned_by and "order_id" not in partitioned_by
