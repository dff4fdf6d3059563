"""Plan checks: Python runs only in page extraction, no fact table is pulled
into a single partition, and scans read only the columns a job needs."""

import pytest

from adlens.plans import classifieds, history, incremental, jobboard, text, trends

ROW_LOCAL_JOBS = [
    classifieds.sector_report_frame, classifieds.enriched_ad_snapshots, classifieds.classifieds_vacancies,
    classifieds.classifieds_value_frequencies, classifieds.ad_daily_profile, classifieds.translation_backlog,
    incremental.changed_sector_groups, incremental.sector_group_watermarks, incremental.classifieds_revisit_due,
    jobboard.job_text_flags, jobboard.job_category_recode, jobboard.role_industry_dummies,
    text.requirement_term_counts, text.top_noun_bigrams_per_ad, text.role_term_weights, text.role_keywords,
    trends.ad_lifetimes, trends.poster_activity, trends.regional_vacancy_share,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ROW_LOCAL_JOBS, ids=lambda f: f.__name__)
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sector_report_scans_only_needed_columns(spark, sf001):
    df = classifieds.sector_report_frame(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read_schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("description" not in r and "title" not in r for r in read_schemas)
    assert "PushedFilters: [Not(EqualNullSafe(employtype,Job Seeker))" in formatted


def test_revisit_cohorts_prune_by_date(spark, sf001):
    df = incremental.classifieds_revisit_due(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(postdate,2017-09-24)" in formatted


def test_daily_counts_of_all_groups_are_not_broadcast(spark, sf001):
    joins = [line for line in plan_of(history.snapshot_competition(spark, sf001)).splitlines() if "Join" in line]
    by_day = [line for line in joins if "subregion" in line]
    assert len(by_day) == 1 and "SortMergeJoin" in by_day[0]
