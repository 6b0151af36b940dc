"""Physical plans: pruned scans, no Cartesian products, Python only in the archive scan."""

from liftlens.operators.joins import dealt_by_size
from liftlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readout_plan_has_no_cartesian_product_and_one_python_stage(spark, sf0001):
    plan = _plan(jobs.segmented_t_test_job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count("MapInPandas") <= 1


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = jobs.weekly_frequency(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:string,order_created_at:string,order_id:string>" in plan \
        or "ReadSchema: struct<order_id:string,customer_id:string,order_created_at:string>" in plan


def test_density_plan_uses_no_python(spark, sf0001):
    plan = _plan(jobs.kernel_density(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_every_window_has_a_partition_key(spark, sf0001):
    for job in (jobs.lifecycle_segments, jobs.segment_transitions, jobs.stratified_assignment):
        plan = _plan(job(spark, sf0001))
        for line in plan.splitlines():
            if "Window [" in line and "WindowGroupLimit" not in line:
                assert "], [" in line and not line.rstrip().endswith("[], [")


def test_weekly_copies_of_customers_are_neither_grouped_nor_shuffled_by_customer(spark, sf0001):
    for job in (jobs.cumulative_weekly_readout, jobs.sequential_readout):
        above, copies, _ = _plan(job(spark, sf0001)).partition("Generate explode(")
        assert copies and "Aggregate" in above
        for line in above.splitlines():
            if "Aggregate(" in line or "Exchange" in line:
                keys = line.split("functions=")[0]
                assert "customer_id" not in keys, (job.__name__, line.strip())


def test_per_group_tables_are_broadcast_not_shuffled_by_group(spark, sf0001):
    # With automatic broadcasts off, only explicit ones remain. A shuffle join keyed on a
    # few group columns would gather a hot group into one task, so none may exist.
    group_keys = ("customer_categorization", "as_of_week", "_b#")
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                                  "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        for job in (jobs.kernel_density, jobs.density_all_groups, jobs.approx_kernel_density_job,
                    jobs.cumulative_weekly_readout, jobs.stratified_assignment):
            plan = _plan(job(spark, sf0001))
            for line in plan.splitlines():
                if "SortMergeJoin" in line or "ShuffledHashJoin" in line:
                    keys = line[line.index("Join") :].split("]")[0]
                    assert not any(g in keys for g in group_keys), (job.__name__, line.strip())
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_jobs_without_item_metrics_do_not_read_item_lists(spark, sf0001):
    for job in (jobs.join_merchant, jobs.join_segment, jobs.customer_lifetime_summary, jobs.result_lookup,
                jobs.cohort_slice, jobs.cap_exceedances):
        assert "items:string" not in _plan(job(spark, sf0001)), job.__name__


def test_weekly_readouts_sort_order_versions_without_item_lists(spark, sf0001):
    for job in (jobs.cumulative_weekly_readout, jobs.sequential_readout):
        sorted_by_order = [line for line in _plan(job(spark, sf0001)).splitlines() if "SortAggregate(" in line]
        assert sorted_by_order and not any("items#" in line for line in sorted_by_order), job.__name__


def test_tasks_become_more_as_the_orders_grow(spark):
    rows = spark.range(2000)
    assert dealt_by_size(rows, "id", 2000, part_rows=100).rdd.getNumPartitions() == 20
    assert dealt_by_size(rows, "id", 2000) is rows
