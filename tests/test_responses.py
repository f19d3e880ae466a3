"""Weather response bodies: classification and flattening."""

from datetime import datetime
from ridestats.plans import stored

# Made-up response bodies covering a good envelope, an empty array, an error
# object, a body cut short, a null body and an error status.
BODIES = [
    (1, "S1", 200, '{"data":[{"date":"2016-05-01","tavg":9.5},{"date":"2016-05-02","tavg":null}]}'),
    (2, "S1", 200, '{"data":[]}'),
    (3, "S1", 200, '{"error":1}'),
    (4, "S1", 200, '{"data":[{"date":"2016-05-0'),
    (5, "S1", 200, None),
    (6, "S1", 429, '{"message":"Too Many Requests"}'),
]


def _responses(spark, bodies=BODIES, fetched=None):
    rows = [
        (rid, st, "2016-05-01", "2016-05-31", fetched[i] if fetched else datetime(2018, 1, 1), status, body)
        for i, (rid, st, status, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows,
        "response_id bigint, station string, period_start string, period_end string, "
        "fetched_at timestamp_ntz, status int, body string",
    )


def test_new_fields_become_columns(spark, scratch):
    def replies(rows):
        return spark.createDataFrame(rows, "response_id bigint, body string")

    first = replies([(1, '{"data": [{"date": "d", "tavg": 5}, {"date": null, "tavg": null, "rhum": 3}]}'), (2, "cut {"), (3, '{"data": []}')])
    then = replies([(1, '{"data": [{"date": "again"}]}'), (4, '{"data": [{"tavg": 1.5, "rhum": 0.5, "remark": "n", "more": {"a": 1}}]}')])
    last = replies([(5, '{"data": [{"rhum": "low", "tavg": 2}]}')])
    assert stored.store_weather_records(first, scratch).count() == 2
    stored.store_weather_records(then, scratch)
    found = stored.store_weather_records(last, scratch)
    assert dict(found.dtypes)["tsun"] == "double"
    rows = found.select("response_id", "position", "date", "tavg", "rhum", "remark", "more", "rhum_string").collect()
    assert sorted(map(tuple, rows)) == [
        (1, 0, "d", 5.0, None, None, None, None),
        (1, 1, None, None, 3.0, None, None, None),
        (4, 0, None, 1.5, 0.5, "n", '{"a":1}', None),
        (5, 0, None, 2.0, None, None, None, "low"),
    ]
