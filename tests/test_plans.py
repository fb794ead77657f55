"""Plan shape: no Python evaluation, no nested-loop joins, pruned scans."""

import os

from starmart import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_summaries_stay_in_the_jvm(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for fn in (jobs.fact_orders, jobs.summary_by_region, jobs.summary_by_product, jobs.summary_by_rep):
        plan = _plan(fn(spark, base))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan, (fn.__name__, bad)


def test_summary_scan_reads_only_needed_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = jobs.summary_by_rep(spark, base)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "customer_name" not in plan and "email" not in plan and "ingested_at" not in plan
