import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.duckdb_check import assert_same, run_sql
from tripkit.operators import resubmissions as RS
from tripkit.operators import routes as R
from tripkit.operators.cleaning import clean_trips, filter_valid_locations
from tripkit.plans import cleaning, resubmissions, streams
from tripkit.plans.tables import raw_trips
from tripkit.streaming import jobs as J
from tripkit.streaming.io import newest_parts, read_parts, replace_parts, run_to_completion


def _write_monthly(src_table: str, folder: str, months: list[str]) -> None:
    """Write one Parquet file per source month into ``folder``."""
    table = pq.read_table(src_table)
    for m in months:
        part = table.filter(pc.equal(table["source_file"], f"trips_2024-{m}.parquet"))
        pq.write_table(part, os.path.join(folder, f"trips_2024-{m}.parquet"))


MONTHS = [f"{i:02d}" for i in range(1, 13)]


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="tripkit-stream-")
    src = os.path.join(root, "incoming")
    os.makedirs(src)
    return src, os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _restarted(spark, odd_dir, folders, start):
    """Deliver late months first, stop, deliver the rest, restart."""
    src, out, cp = folders
    table = os.path.join(odd_dir, "trip_records.parquet")
    _write_monthly(table, src, MONTHS[6:])
    run_to_completion(start(spark, src, out, cp, max_files_per_trigger=2))
    _write_monthly(table, src, MONTHS[:6][::-1])
    run_to_completion(start(spark, src, out, cp, max_files_per_trigger=3))
    return out


def test_clean_stream_survives_restart(spark, odd_dir, folders):
    out = _restarted(spark, odd_dir, folders, J.start_clean_stream)
    got = J.read_clean_output(spark, out)
    assert_same(got, run_sql(odd_dir, cleaning.CLEAN_TRIPS_SQL), key=["trip_id"])


def test_hourly_demand_stream_matches_batch(spark, odd_dir, folders):
    out = _restarted(spark, odd_dir, folders, J.start_hourly_demand_stream)
    got = J.read_hourly_demand(spark, out)
    expected = J.hourly_demand_aggregate(raw_trips(spark, odd_dir))
    a = sorted(got.collect())
    b = sorted(expected.collect())
    assert [r[:2] for r in a] == [r[:2] for r in b]
    assert all(abs(x[2] - y[2]) <= 1e-6 * max(1.0, abs(y[2])) for x, y in zip(a, b))
    # late and odd-year pickups keep their own hour
    assert min(r.window_start for r in a).year < 2024


def test_zone_activity_stream_matches_batch(spark, odd_dir, folders):
    out = _restarted(spark, odd_dir, folders, J.start_zone_activity_stream)
    got = J.read_zone_activity(spark, out)
    valid = filter_valid_locations(clean_trips(raw_trips(spark, odd_dir)))
    expected = R.zone_activity_all(valid)
    assert sorted(got.collect()) == sorted(expected.collect())
    total = got.agg(F.sum("total_activity")).first()[0]
    assert total == 2 * valid.count()


def test_resubmission_stream_latest_wins_in_any_order(spark, odd_dir, folders):
    src, out, cp = folders
    msgs = pq.read_table(os.path.join(odd_dir, "trip_resubmissions.parquet"))
    order = pc.sort_indices(msgs, sort_keys=[("received_at", "descending")])
    msgs = msgs.take(order)
    # newest messages arrive first, older ones later, in three files
    cuts = [0, msgs.num_rows // 3, 2 * msgs.num_rows // 3, msgs.num_rows]
    for i in range(3):
        part = msgs.slice(cuts[i], cuts[i + 1] - cuts[i])
        pq.write_table(part, os.path.join(src, f"messages-{i}.parquet"))
        trips = raw_trips(spark, odd_dir)
        run_to_completion(J.start_resubmission_stream(spark, src, trips, out, cp, max_files_per_trigger=1))
    got = J.read_current_trips(spark, out)
    assert_same(got, run_sql(odd_dir, resubmissions.APPLY_TRIP_RESUBMISSIONS_SQL), key=["trip_id"])


def test_trips_delivered_later_enter_the_resubmission_stream(spark, sf_small, tmp_path):
    trips = pq.read_table(os.path.join(sf_small, "trip_records.parquet"))
    messages = pq.read_table(os.path.join(sf_small, "trip_resubmissions.parquet"))
    (tmp_path / "trip_records.parquet").mkdir()
    pq.write_table(messages, tmp_path / "trip_resubmissions.parquet")
    half = trips.num_rows // 2
    for name, part in (("a", trips.slice(0, half)), ("b", trips.slice(half))):
        pq.write_table(part, tmp_path / "trip_records.parquet" / f"{name}.parquet")
        got = streams.stream_trip_resubmissions(spark, str(tmp_path))
    assert_same(got, run_sql(sf_small, resubmissions.APPLY_TRIP_RESUBMISSIONS_SQL), key=["trip_id"])


def test_merge_deals_a_large_part_over_tasks(spark, sf_small, folders, monkeypatch):
    monkeypatch.setattr(J, "SLICE_ROWS", 100, raising=False)
    _, out, _ = folders
    trips = raw_trips(spark, sf_small)
    unchanged = {"received_at": F.lit(None).cast("timestamp_ntz"), "change_kind": F.lit(None).cast("string")}
    J.merge_messages(out, 1)(trips.withColumns(unchanged), 0)
    merged = read_parts(spark, out, J.MERGED_SCHEMA)
    in_files = [r["count"] for r in merged.groupBy(F.input_file_name()).count().collect()]
    assert sum(in_files) == trips.count() and max(in_files) < 1000


@pytest.mark.parametrize(
    "fn,sql",
    [
        (streams.stream_clean_trip_records, cleaning.CLEAN_TRIPS_SQL),
        (streams.stream_trip_resubmissions, resubmissions.APPLY_TRIP_RESUBMISSIONS_SQL),
    ],
    ids=["stream_clean_trip_records", "stream_trip_resubmissions"],
)
def test_stream_queries_over_data_folder(spark, sf_small, fn, sql):
    assert_same(fn(spark, sf_small), run_sql(sf_small, sql), key=["trip_id"])


def test_stream_aggregate_queries_over_data_folder(spark, sf_small):
    hours = streams.stream_hourly_demand(spark, sf_small)
    assert hours.agg(F.sum("trip_count")).first()[0] == clean_trips(raw_trips(spark, sf_small)).count()
    zones = streams.stream_zone_activity(spark, sf_small)
    assert sorted(zones.collect()) == sorted(
        R.zone_activity_all(filter_valid_locations(clean_trips(raw_trips(spark, sf_small)))).collect()
    )
    assert RS.CHANGE_KINDS == ("correction", "void")


@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (streams.stream_hourly_demand, streams.HOURLY_DEMAND_SQL, ["window_start"]),
        (streams.stream_zone_activity, streams.ZONE_ACTIVITY_TOTALS_SQL, ["LocationID"]),
    ],
    ids=["stream_hourly_demand", "stream_zone_activity"],
)
def test_stream_aggregates_match_sql(spark, odd_dir, fn, sql, key):
    assert_same(fn(spark, odd_dir), run_sql(odd_dir, sql), key=key, rel=1e-9)


def test_replayed_epoch_adds_nothing(spark, folders):
    _, out, _ = folders
    schema = "LocationID int, pickup_count long, part int"
    assert newest_parts(spark, out) == {}
    first = spark.createDataFrame([(1, 5, 0), (2, 7, 1)], schema)
    second = spark.createDataFrame([(1, 9, 0)], schema)
    replace_parts(first, out, 0)
    replace_parts(second, out, 1)
    replace_parts(second, out, 1)  # the same batch replayed after a failure
    got = sorted(tuple(r) for r in read_parts(spark, out, "LocationID int, pickup_count long").collect())
    assert got == [(1, 9), (2, 7)]


@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (streams.stream_clean_trip_records, cleaning.CLEAN_TRIPS_SQL, ["trip_id"]),
        (streams.stream_hourly_demand, streams.HOURLY_DEMAND_SQL, ["window_start"]),
        (streams.stream_zone_activity, streams.ZONE_ACTIVITY_TOTALS_SQL, ["LocationID"]),
    ],
    ids=["clean", "hourly_demand", "zone_activity"],
)
def test_stream_queries_resume(spark, sf_small, fn, sql, key):
    """A second call reads only the months that arrived since the first."""
    folder = tempfile.mkdtemp(prefix="tripkit-resume-")
    months = os.path.join(folder, "trip_records.parquet")
    os.makedirs(months)
    table = os.path.join(sf_small, "trip_records.parquet")
    _write_monthly(table, months, MONTHS[6:])
    before = fn(spark, folder).collect()
    assert sorted(fn(spark, folder).collect(), key=str) == sorted(before, key=str)
    _write_monthly(table, months, MONTHS[:6])
    assert_same(fn(spark, folder), run_sql(sf_small, sql), key=key)


def test_resubmission_query_resumes(spark, sf_small):
    """Newer messages come first; the older ones of the second call don't undo them."""
    folder = tempfile.mkdtemp(prefix="tripkit-resume-")
    shutil.copy(os.path.join(sf_small, "trip_records.parquet"), folder)
    arrived = os.path.join(folder, "trip_resubmissions.parquet")
    os.makedirs(arrived)
    messages = pq.read_table(os.path.join(sf_small, "trip_resubmissions.parquet"))
    messages = messages.take(pc.sort_indices(messages, sort_keys=[("received_at", "descending")]))
    half = messages.num_rows // 2
    pq.write_table(messages.slice(0, half), os.path.join(arrived, "late.parquet"))
    streams.stream_trip_resubmissions(spark, folder)
    pq.write_table(messages.slice(half), os.path.join(arrived, "early.parquet"))
    expected = run_sql(sf_small, resubmissions.APPLY_TRIP_RESUBMISSIONS_SQL)
    assert_same(streams.stream_trip_resubmissions(spark, folder), expected, key=["trip_id"])


def test_old_files_are_kept_with_a_longer_file_age(spark, odd_dir, folders):
    src, out, cp = folders
    table = os.path.join(odd_dir, "trip_records.parquet")
    _write_monthly(table, src, ["12"])
    run_to_completion(J.start_clean_stream(spark, src, out, cp, max_file_age="400d"))
    # a month delivered late, stamped a year earlier, as copied from an archive
    _write_monthly(table, src, ["01"])
    old = os.path.join(src, "trips_2024-01.parquet")
    stamp = os.path.getmtime(old) - 365 * 24 * 3600
    os.utime(old, (stamp, stamp))
    run_to_completion(J.start_clean_stream(spark, src, out, cp, max_file_age="400d"))
    months = {r.source_file for r in J.read_clean_output(spark, out).select("source_file").distinct().collect()}
    assert months == {"trips_2024-12.parquet", "trips_2024-01.parquet"}
