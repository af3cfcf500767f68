"""Physical plan checks: the shapes the jobs rely on to scale."""

import contextlib
import io

import pytest

from tripkit.plans import predictions, profiling, reports, routes
from tripkit.plans import cleaning as cleaning_plans


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.strip().startswith("(") and "Scan parquet" in line)


ALL_CHECKED = [
    cleaning_plans.cleaning_funnel,
    cleaning_plans.quarantine_rejected_trips,
    profiling.describe_columns,
    profiling.iqr_outlier_rows,
    profiling.value_histograms,
    reports.temporal_trend_report,
    reports.visual_report_tables,
    reports.demand_matrix,
    routes.top_routes,
    routes.zone_activity,
    predictions.compare_models,
]


@pytest.mark.parametrize("fn", ALL_CHECKED, ids=[f.__name__ for f in ALL_CHECKED])
def test_no_python_udfs(spark, sf_small, fn):
    text = plan(fn(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize(
    "fn",
    [
        cleaning_plans.cleaning_funnel,
        profiling.describe_columns,
        profiling.dataset_shape,
        reports.temporal_trend_report,
        routes.zone_activity,
    ],
    ids=lambda f: f.__name__,
)
def test_single_scan(spark, sf_small, fn):
    assert scans(plan(fn(spark, sf_small))) == 1


def test_cleaning_rules_reach_the_scan_and_columns_are_pruned(spark, sf_small):
    text = plan(routes.route_stats(spark, sf_small))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for bound in (
        "GreaterThan(fare_amount,3.0)",
        "LessThan(fare_amount,400.0)",
        "GreaterThan(trip_distance,0.62)",
        "LessThanOrEqual(passenger_count,4)",
        "GreaterThanOrEqual(tolls_amount,0.0)",
        "LessThan(total_amount,500.0)",
        "GreaterThan(PULocationID,0)",
    ):
        assert bound in pushed
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    for unused in ("source_file", "extra", "VendorID", "store_and_fwd_flag", "Airport_fee"):
        assert unused not in schema


def test_per_column_top_k_limits_before_the_shuffle(spark, sf_small):
    text = plan(profiling.iqr_outlier_rows(spark, sf_small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_zone_activity_needs_no_join(spark, sf_small):
    text = plan(routes.zone_activity(spark, sf_small))
    assert "Join" not in text
    assert "TakeOrderedAndProject" in text


def test_top_k_is_not_a_full_sort(spark, sf_small):
    for fn in (routes.top_routes, routes.top_pickup_zones, routes.route_graph_edges):
        text = plan(fn(spark, sf_small))
        assert "TakeOrderedAndProject" in text


def test_corrections_merge_in_one_join(spark, sf_small):
    from tripkit.operators.resubmissions import apply_resubmissions
    from tripkit.plans.tables import raw_trips, resubmissions

    text = plan(apply_resubmissions(raw_trips(spark, sf_small), resubmissions(spark, sf_small)))
    assert "SortMergeJoin FullOuter" in text and "BroadcastExchange" not in text
