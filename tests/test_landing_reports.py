"""What landing jobs report about inputs they cannot use. Archives and requests are made up, some damaged on purpose."""

import io
import re
import zipfile

from ridestats.plans import landing
from ridestats.schema import TRIP_FIELDS


def _archive(member, text, damaged=False):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr(member, text)
    content = content.getvalue()
    return content.replace(b"Elm", b"Oak") if damaged else content


def _listed(spark, caplog):
    return spark.read.parquet(re.search(r"listed in (\S+)", caplog.text)[1])


def test_unusable_archives_are_listed_and_line_breaks_kept(spark, scratch, caplog):
    header = ",".join(TRIP_FIELDS)
    text = header + '\n1,2,3,4,"Elm St\nand 2 ""Ave"""' + "," * 10 + "\n5" + "," * 14 + "\n"
    rows = [
        ("201710-a.zip", _archive("201710-a.csv", text)),
        ("201710-b.zip", _archive("201710-b.csv", text, damaged=True)),
        ("201710-c.zip", _archive("other.csv", text)),
        ("201710-d.zip", b"PK"),
    ]
    archives = spark.createDataFrame(rows, "archive_name string, content binary").selectExpr("archive_name", "timestamp_ntz'2017-11-01' AS fetched_at", "content")
    archives.write.parquet(f"{scratch}/trip_archives.parquet")
    found = landing.zip_ingest(spark, scratch).select("source_file", "_c0", "tripduration", "start_station_name").collect()
    assert sorted(map(tuple, found)) == [("201710-a.csv", "0", "1", 'Elm St\nand 2 "Ave"'), ("201710-a.csv", "1", "5", None)]
    outcomes = {r.archive_name: r.outcome for r in _listed(spark, caplog).collect()}
    assert outcomes == {"201710-b.zip": "corrupt", "201710-c.zip": "no_member", "201710-d.zip": "unreadable"}


def test_requests_without_a_name_are_listed(spark, scratch, caplog):
    rows = [(1, "weather", None, None), (2, "trips", None, None), (3, "weather", "A", None), (4, "trips", None, 7)]
    requests = spark.createDataFrame(rows, "request_id bigint, kind string, station string, shard int")
    requests = requests.selectExpr("*", "'2016-05-01' AS period_start", "'2016-05-31' AS period_end")
    requests.write.parquet(f"{scratch}/fetch_requests.parquet")
    for name in ("trip_rows", "weather_landed"):
        spark.createDataFrame([], "source_file string").write.parquet(f"{scratch}/{name}.parquet")
    assert landing.pending_inputs(spark, scratch).count() == 2
    assert sorted(r.request_id for r in _listed(spark, caplog).collect()) == [1, 2]
