"""Landing of uploaded event files."""

from tidemark.sources import ingest

# Made-up upload lines for the test: an array line, a single document,
# a blank line and text cut short in transit.
LINES = [
    '[{"event_id":"a","timestamp":"2026-03-01T10:00:00Z","platform":"web"},'
    '{"event_id":"b","timestamp":"2026-03-01T10:00:01.5+02:00","context":{"session_id":"s"}}]',
    '  {"event_id":"c","user_id":"u","properties":{"x":1}}  ',
    "",
    '{"event_id":"d","timestamp":"2026-03-0',
    "not json at all",
]


def test_land_uploads(spark):
    lines = spark.createDataFrame([(t,) for t in LINES], "line string")
    rows = {r["event_id"]: r for r in ingest.land_uploads(lines, "2026-03-21 00:00:00").collect()}
    assert len(rows) == 5
    assert rows["a"]["platform"] == "web"
    assert str(rows["b"]["event_ts"]) == "2026-03-01 08:00:01.500000"
    assert rows["b"]["session_id"] == "s"
    assert rows["c"]["user_id"] == "u" and rows["c"]["properties"] == '{"x":1}'
    assert rows["d"]["raw_data"] == '{"event_id":"d","timestamp":"2026-03-0'
    assert rows["d"]["platform"] is None
    hashed = [k for k in rows if k.startswith("sha256:")]
    assert len(hashed) == 1 and rows[hashed[0]]["raw_data"] == "not json at all"
    assert {r["status"] for r in rows.values()} == {"pending"}
    assert str(rows["a"]["received_at"]) == "2026-03-21 00:00:00"
