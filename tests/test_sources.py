import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tripkit.plans.tables import raw_trips
from tripkit.schema import TRIP_COLUMNS
from tripkit.sources.trips import read_trips, table_path, union_trips, write_trips


def test_monthly_files_match_columns_by_name(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tripkit-months-")
    table = pq.read_table(table_path(sf_small, "trip_records"))
    jan = table.filter(pc.equal(table["source_file"], "trips_2024-01.parquet"))
    feb = table.filter(pc.equal(table["source_file"], "trips_2024-02.parquet"))
    # January: columns in reverse order. February: no Airport_fee column and a
    # differently cased surcharge column name.
    pq.write_table(jan.select(list(reversed(jan.column_names))), os.path.join(folder, "trips_2024-01.parquet"))
    feb = feb.drop_columns(["Airport_fee"])
    feb = feb.rename_columns(["Congestion_Surcharge" if c == "congestion_surcharge" else c for c in feb.column_names])
    pq.write_table(feb, os.path.join(folder, "trips_2024-02.parquet"))

    got = read_trips(spark, folder)
    assert got.columns == TRIP_COLUMNS
    rows = {r.trip_id: r for r in got.collect()}
    assert len(rows) == jan.num_rows + feb.num_rows
    one_jan = jan.slice(0, 1).to_pylist()[0]
    assert rows[one_jan["trip_id"]].fare_amount == one_jan["fare_amount"]
    feb_ids = set(feb.column("trip_id").to_pylist())
    assert all(rows[i].Airport_fee is None for i in feb_ids)
    one_feb = feb.slice(0, 1).to_pylist()[0]
    assert rows[one_feb["trip_id"]].congestion_surcharge == one_feb["Congestion_Surcharge"]
    only = read_trips(spark, folder, glob="trips_2024-01*.parquet")
    assert only.count() == jan.num_rows


def test_write_and_read_round_trip(spark, sf_small):
    raw = raw_trips(spark, sf_small)
    out = os.path.join(tempfile.mkdtemp(prefix="tripkit-write-"), "trips")
    write_trips(raw, out, partition_by=["source_file"])
    back = read_trips(spark, out)
    assert back.columns == TRIP_COLUMNS
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_union_keeps_duplicates_and_fills_missing(spark, sf_small):
    raw = raw_trips(spark, sf_small)
    part = raw.drop("Airport_fee")
    both = union_trips(raw, part)
    assert both.count() == 2 * raw.count()
    assert both.filter("Airport_fee IS NULL").count() >= raw.count()


def test_per_file_validity_by_physical_file(spark, sf_small):
    from tripkit.operators.profiling import per_file_validity

    folder = tempfile.mkdtemp(prefix="tripkit-files-")
    table = pq.read_table(table_path(sf_small, "trip_records"))
    for m in ("03", "04"):
        part = table.filter(pc.equal(table["source_file"], f"trips_2024-{m}.parquet"))
        pq.write_table(part, os.path.join(folder, f"trips_2024-{m}.parquet"))
    raw = read_trips(spark, folder)
    by_file = {os.path.basename(r.source_file): r for r in per_file_validity(raw, physical_files=True).collect()}
    by_column = {r.source_file: r for r in per_file_validity(raw).collect()}
    assert set(by_file) == set(by_column) == {"trips_2024-03.parquet", "trips_2024-04.parquet"}
    for name in by_file:
        assert tuple(by_file[name])[1:] == tuple(by_column[name])[1:]


def test_months_of_differing_types(spark, tmp_path):
    from tripkit.sources.trips import combine_months

    # Made-up months: one with text times and long zones, one with a fraction of a passenger.
    months = {
        "a": "SELECT 1L trip_id, '2024-03-10 02:30:00.25' tpep_pickup_datetime, 161L PULocationID, 'a' source_file",
        "b": "SELECT 'b' source_file, CAST(2.0 AS DOUBLE) passenger_count, 2L trip_id "
        "UNION ALL SELECT 'b', CAST(1.5 AS DOUBLE), 3L",
    }
    for name, sql in months.items():
        spark.sql(sql).write.parquet(str(tmp_path / name))
    trips, misfits = combine_months(spark, [str(tmp_path / m) for m in months], str(tmp_path / "out"))
    got = {r.trip_id: r for r in trips.collect()}
    assert str(got[1].tpep_pickup_datetime) == "2024-03-10 02:30:00.250000" and got[1].PULocationID == 161
    assert (got[2].passenger_count, got[3].passenger_count) == (2, None)
    assert [tuple(r) for r in misfits.collect()] == [("b", "passenger_count", 1)]
    assert dict(trips.dtypes)["PULocationID"] == "int"
