"""Physical plans: one scan for a profile, top-k without a global sort, pushed filters, no Python."""

from trialgrid.plans import feed_jobs, registry_questions, registry_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_profile_scans_once(spark, small_dir):
    plan = _plan(registry_questions.null_profile_all_columns(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_top_k_uses_take_ordered(spark, small_dir):
    for fn in (registry_questions.top_conditions, registry_questions.study_type_frequency, registry_reports.top_sponsors):
        assert "TakeOrderedAndProject" in _plan(fn(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(registry_questions.trial_durations(spark, small_dir))
    assert "PushedFilters: [IsNotNull(start_date), IsNotNull(completion_date)]" in plan
    assert "ReadSchema: struct<nct_number:string,start_date:string,completion_date:string>" in plan


def test_no_python_in_plans(spark, small_dir):
    jobs = [registry_questions.top_conditions, registry_questions.trial_duration_stats, registry_reports.condition_cooccurrence,
            registry_reports.trials_snapshot_dedup, feed_jobs.trial_status_history, registry_reports.keyword_trend_all_keywords]
    for fn in jobs:
        plan = _plan(fn(spark, small_dir))
        assert "PythonEval" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan


def test_keyword_table_is_broadcast(spark, small_dir):
    plan = _plan(registry_reports.keyword_trend_all_keywords(spark, small_dir))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


def test_reports_on_current_studies_read_only_their_columns(spark, small_dir):
    plan = _plan(registry_reports.top_sponsors(spark, small_dir))
    assert "ReadSchema: struct<nct_number:string,study_status:string,sponsor:string,last_update_posted:string>" in plan
