import os
import tempfile

from tripkit import cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    names = [line.split()[0] for line in out.splitlines() if line.strip()]
    assert "top_routes" in names and "stream_zone_activity" in names
    assert len(names) == len(set(names)) == len(cli.jobs())
    assert all(len(line.split()) > 1 for line in out.splitlines() if line.strip())


def test_run_writes_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tripkit-cli-"), "routes")
    assert cli.main(["run", "top_routes", sf_small, "--output", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns[:3] == ["Pickup_Zone", "Dropoff_Zone", "trip_count"]
    assert 0 < back.count() <= 20


def test_run_shows_rows(spark, sf_small, capsys):
    assert cli.main(["run", "payment_distribution", sf_small, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "payment_type" in out and "count" in out
