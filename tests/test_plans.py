"""Physical plans stay on the JVM and never pair two large inputs."""

import pytest

from airlytics import jobs

BATCH_JOBS = [
    "clean_readings",
    "cleaning_report",
    "impute_city",
    "nearest_neighbors",
    "rule_coverage",
    "list_cities",
    "stratified_sample",
    "add_continent",
    "pareto_cities",
    "box_summary_by_city_pollutant",
    "ttest_all_country_pairs",
    "correlation_by_country",
    "regression_by_country",
    "answer_exceedance_requests",
    "answer_describe_requests",
    "answer_ttest_requests",
    "answer_data_requests",
    "answer_facet_requests",
    "answer_continent_requests",
    "answer_correlation_requests",
    "answer_regression_requests",
    "approx_impute_city",
    "cross_border_imputations",
    "outlier_rate_by_city",
    "audit_limits",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


# The countries route has no filter: each logged request gets the full list of
# distinct countries, a pairing of two small, size-checked sides by definition.
ALLOWED = {"answer_facet_requests": {"BroadcastNestedLoopJoin"}}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in FORBIDDEN:
        if operator in ALLOWED.get(name, ()):
            continue
        assert operator not in plan, f"{name} plans {operator}"


def test_filters_reach_the_scan(spark, sf001):
    from airlytics.sources import tables

    requests = tables.read_requests(spark, sf001)
    plan = requests.where("route = 'describe'").select("request_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(route), EqualTo(route,describe)]" in plan
    assert "ReadSchema: struct<request_id:bigint,route:string>" in plan
