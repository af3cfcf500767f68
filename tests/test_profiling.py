import math

import pytest

from tests.duckdb_check import assert_same, run_sql
from tripkit.plans import profiling

CASES = [
    (profiling.dataset_shape, profiling.DATASET_SHAPE_SQL, ["dataset"]),
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL, ["dataset", "column_name"]),
    (profiling.skewness_profile, profiling.SKEWNESS_PROFILE_SQL, ["column_name"]),
    (profiling.transformed_skewness, profiling.TRANSFORMED_SKEWNESS_SQL, ["column_name"]),
    (profiling.iqr_outlier_summary, profiling.IQR_OUTLIER_SUMMARY_SQL, ["column_name"]),
    (profiling.iqr_outlier_rows, profiling.IQR_OUTLIER_ROWS_SQL, ["column_name", "trip_id"]),
    (profiling.value_histograms, profiling.VALUE_HISTOGRAMS_SQL, ["column_name", "n_bins", "bin"]),
    (profiling.per_file_validity, profiling.PER_FILE_VALIDITY_SQL, ["source_file"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_profile_queries_match_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), run_sql(data_dir, sql), key=key, rel=1e-8)


def test_approximate_quartiles_are_close_ranked_values(spark, odd_dir):
    exact = {r.column_name: r for r in profiling.iqr_outlier_summary(spark, odd_dir).collect()}
    approx = profiling.approx_iqr_outlier_summary(spark, odd_dir).collect()
    values = run_sql(odd_dir, profiling.TRANSFORMED_LONG_SQL + " ORDER BY 2, 3")
    by_col: dict[str, list[float]] = {}
    for _, c, v in values.rows:
        if v is not None:
            by_col.setdefault(c, []).append(v)
    assert {r.column_name for r in approx} == set(exact)
    for r in approx:
        vals = by_col[r.column_name]
        n = len(vals)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, "quartile must be a value of the column"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r.iqr == pytest.approx(r.q3 - r.q1)
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * r.iqr)
        outside = sum(1 for v in vals if v < r.lower_fence or v > r.upper_fence)
        assert r.outlier_count == outside


def test_histogram_counts_sum_to_non_null_count(spark, sf_small):
    rows = profiling.value_histograms(spark, sf_small).collect()
    totals: dict[tuple, int] = {}
    for r in rows:
        totals[(r.column_name, r.n_bins)] = totals.get((r.column_name, r.n_bins), 0) + r["count"]
    assert len(totals) == 7
    assert len({v for (c, _), v in totals.items() if c == "log_tolls_amount"}) == 1


def test_file_inventory_lists_trip_file(spark, sf_small):
    rows = profiling.file_inventory(spark, sf_small).collect()
    assert [r.file_name for r in rows] == ["trip_records.parquet"]
    assert rows[0].file_count == 1 and rows[0].size_bytes > 0


def test_file_inventory_of_a_folder_table(spark, sf_small):
    import os
    import tempfile

    from tripkit.plans.tables import raw_trips

    root = tempfile.mkdtemp(prefix="tripkit-inventory-")
    raw_trips(spark, sf_small).repartition(3).write.parquet(os.path.join(root, "trip_records.parquet"))
    rows = profiling.file_inventory(spark, root).collect()
    assert len(rows) == 3 and all(r.file_count == 3 for r in rows)
    assert abs(sum(r.size_mb for r in rows) - rows[0].total_size_mb) < 1e-9


def test_description_is_compiled_and_covers_empty_tables(spark, sf_small):
    from tests.test_plans import plan
    from tripkit.operators.profiling import describe_columns
    from tripkit.plans.tables import raw_trips

    raw = raw_trips(spark, sf_small)
    described = describe_columns(raw)
    assert len(described.collect()) == 14
    final = plan(described).partition("Initial Plan")[0]
    assert final.count("HashAggregate (") == final.count("* HashAggregate (") == 2
    empty = describe_columns(raw.limit(0)).collect()
    assert len(empty) == 14 and {r["count"] for r in empty} == {0}


def test_inventory_totals_cover_all_folders(spark, tmp_path):
    from tripkit.sources.files import file_inventory

    path = str(tmp_path / "parts")
    spark.range(12).selectExpr("id", "id % 3 AS part").coalesce(1).write.partitionBy("part").parquet(path)
    rows = file_inventory(spark, path).collect()
    assert [r.file_count for r in rows] == [3] * 3
    assert abs(rows[0].total_size_mb - sum(r.size_mb for r in rows)) < 1e-12
