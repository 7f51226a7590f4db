"""Plan checks: no Python evaluation anywhere, scans read only the columns a
job needs, and the listing filter reaches the scan."""

import pytest

from quarry.plans import device_jobs, salary_jobs, tag_jobs, visit_jobs
from tests.helpers import data_dir

JOBS = [
    (visit_jobs, "top_countries"), (visit_jobs, "browser_usage_by_month"),
    (visit_jobs, "top_countries_without_robots"), (visit_jobs, "approx_distinct_visitors_by_country"),
    (salary_jobs, "salary_by_city_position"), (salary_jobs, "rejected_vacancies"),
    (tag_jobs, "tag_vocabulary"), (tag_jobs, "tag_cooccurrence"), (tag_jobs, "tag_candidate_pairs"),
    (device_jobs, "decode_device_readings"), (device_jobs, "device_minute_stats_by_device"),
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_in_plans(spark, module, name):
    plan = executed_plan(getattr(module, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_visit_scan_reads_only_the_line(spark):
    plan = executed_plan(visit_jobs.top_countries(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def scan_metadata(df) -> list[dict]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        meta = leaves.apply(i).metadata()
        out.append({k: meta.get(k).get() for k in ("PushedFilters", "ReadSchema")
                    if meta.contains(k)})
    return out


def test_first_files_filter_is_pushed_to_the_scan(spark):
    df = visit_jobs.browser_usage_first_files(spark, data_dir("sf0.001"))
    scans = scan_metadata(df)
    assert scans and all("In(file_name" in m["PushedFilters"] for m in scans)
    assert all(m["ReadSchema"] == "struct<file_name:string,line:string>" for m in scans)
