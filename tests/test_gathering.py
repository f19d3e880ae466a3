"""Jobs move and hold no more rows than their step needs. All rows are made up for the test."""

from pyspark.sql import functions as F

from ridestats.plans import loads
from ridestats.schema import TRIP_COLUMNS
from ridestats.streaming.jobs import SummaryWriter


def test_live_summary_sums_up_days_in_many_tasks(spark):
    days = spark.createDataFrame([("2016-05-01", 2, 30.0, 2)], "weather_date string, ride_count bigint, duration_sum double, duration_n bigint")
    readings = spark.createDataFrame([("2016-05-01", 1, 9.0, 1)], "date string, readings bigint, tavg_sum double, tavg_n bigint")

    class Table:
        def commit(self, content):
            self.content = content

    table = Table()
    SummaryWriter(table, readings)(days.repartition(4, "weather_date"), 0)
    assert [tuple(r) for r in table.content.collect()] == [("2016-05-01", 15.0, 9.0, 2)]
    # Repartition with a shuffle; without one, a single task would hold the sums of all partitions.
    assert "Repartition 1, true" in table.content._jdf.queryExecution().optimizedPlan().toString()


def test_each_load_reads_only_its_own_files(spark, scratch, monkeypatch):
    rows = []
    for month in (5, 6):
        row = dict.fromkeys(TRIP_COLUMNS, "1") | {"source_file": f"20160{month}-a.csv"}
        rows.append(tuple((row | {"starttime": f"{month}/1/2016 08:00:00", "stoptime": f"{month}/1/2016 08:10:00"}).values()))
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIP_COLUMNS)).coalesce(1).write.parquet(f"{scratch}/trip_rows.parquet")
    weather = [("w.csv", "0", "S", "2016-05-01", "9", "0"), ("w.csv", "1", "S", "2016-06-01", "8", "0")]
    spark.createDataFrame(weather, "source_file string, _c0 string, station string, date string, tavg string, prcp string").write.parquet(f"{scratch}/weather_landed.parquet")
    read, load_trips = {}, loads.load_trips

    def noted(stored, trip_rows, readings, load):
        read[load] = trip_rows.inputFiles()
        load_trips(stored, trip_rows, readings, load)

    monkeypatch.setattr(loads, "load_trips", noted)
    found = loads.monthly_loads(spark, scratch, "S").select("load_month", "weather_date", "ride_count").collect()
    assert sorted(map(tuple, found)) == [("201605", "2016-05-01", 1), ("201606", "2016-06-01", 1)]
    assert set(read) == {"201605", "201606"} and not set(read["201605"]) & set(read["201606"])
