"""Landing files, bronze loads and the keyed state of streams, on small records made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from sellerlake.sources import api, files
from sellerlake.streaming import ingest

DAY, NEXT = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
LOADED = dt.datetime(2026, 1, 7, 6)
RECORDS = [
    ('{"order_sn":"A","n":1}', DAY), ('{"order_sn":"B"}', DAY), ('{"order_sn":"A","n":2}', NEXT), ('{"order_sn":"C"}', None),
    ('{"order_sn":""}', DAY), ('{"order_sn":null}', NEXT), ('{"n":3}', None), ('{"order_sn":0}', DAY),
]
WHOLE = sorted([("A", DAY), ("B", DAY), ("A", NEXT), ("C", None)], key=str)


def keys(df):
    return sorted(((r["order_sn"], r["extraction_date"]) for r in df.collect()), key=str)


def test_saved_records_load_with_their_dates_and_rejects_are_reported(spark, tmp_path):
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")
    files.write_landing(spark.createDataFrame(RECORDS, "raw_data string, extraction_date date"), landing)
    (tmp_path / "landing" / "2026-01-08.json").write_text('[{"order_sn":"D"},\n{"order_sn":"E"}]')
    load = files.load_landing(spark, landing, bronze, ["order_sn"], "order_sn", LOADED)
    assert (load.loaded, load.total, load.rejected.count()) == (6, 6, 4)
    extra = [("D", dt.date(2026, 1, 8)), ("E", dt.date(2026, 1, 8))]
    assert keys(files.read_bronze(spark, bronze)) == sorted(WHOLE + extra, key=str)
    again = files.load_landing(spark, landing, bronze, ["order_sn"], "order_sn", LOADED)
    assert (again.loaded, again.total) == (6, 12)
    assert files.read_landing(spark, str(tmp_path / "absent")).count() == 0


def test_dated_folders_stream_into_bronze_once(spark, tmp_path):
    landing, bronze, checkpoint = (str(tmp_path / n) for n in ("landing", "bronze", "checkpoint"))
    run = lambda: ingest.ingest_new_files(spark, landing, bronze, checkpoint, ["order_sn"], "order_sn", dated_lines=True)
    files.write_landing(spark.createDataFrame(RECORDS, "raw_data string, extraction_date date"), landing)
    assert run() == [ingest.FileLoad(accepted=4, rejected=4, total=4)]
    assert run() == [] and keys(files.read_bronze(spark, bronze)) == WHOLE
    later = [('{"order_sn":"Z"}', dt.date(2026, 1, 9)), ("{}", dt.date(2026, 1, 9))]
    files.write_landing(spark.createDataFrame(later, "raw_data string, extraction_date date"), landing)
    assert run() == [ingest.FileLoad(accepted=1, rejected=1, total=5)]


VERSIONS = "order_sn string, raw_data string, extraction_date date, loaded_at timestamp"


def test_the_newest_version_wins_in_any_order_and_after_a_restart(spark, tmp_path):
    source, updates, checkpoint = (str(tmp_path / n) for n in ("source", "updates", "checkpoint"))
    later = LOADED + dt.timedelta(1)
    deliveries = [
        [("a", "new", None, later), ("b", "undated", None, None), ("c", "x", DAY, LOADED)],
        [("a", "late", NEXT, LOADED), ("b", "dated", None, LOADED), ("c", "w", DAY, LOADED), ("c", "y", None, LOADED)],
        [],
        [("a", "newer", DAY, later)],
    ]
    seen = []
    for rows in deliveries:
        spark.createDataFrame(rows, VERSIONS).write.mode("append").parquet(source)
        schema = spark.read.parquet(source).schema
        newest = ingest.latest_versions_stream(spark, source, schema, updates, checkpoint, ["order_sn"])
        seen.append({r["order_sn"]: r["raw_data"] for r in newest.collect()})
        assert newest.count() == 3
    after = {"a": "new", "b": "dated", "c": "x"}
    assert seen == [{"a": "new", "b": "undated", "c": "x"}, after, after, after | {"a": "newer"}]


def test_a_repeated_batch_of_late_updates_changes_nothing(spark, tmp_path):
    first = spark.createDataFrame([("a", "old", DAY, LOADED), ("b", "old", DAY, LOADED)], VERSIONS)
    batch = spark.createDataFrame([("a", "new", NEXT, LOADED + dt.timedelta(1)), ("b", "late", DAY, None), ("c", "only", None, None)], VERSIONS)
    state = ingest.apply_late_updates(None, first, ["order_sn"], str(tmp_path / "0"))
    for path in ("1", "2"):
        state = ingest.apply_late_updates(state, batch, ["order_sn"], str(tmp_path / path))
        assert {r["order_sn"]: r["raw_data"] for r in state.collect()} == {"a": "new", "b": "old", "c": "only"}


def responses(spark, endpoint, *bodies):
    rows = [(f"r{i}", endpoint, "1", LOADED, json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id string, endpoint string, request_key string, fetched_at timestamp, body string")


def test_campaign_responses_of_every_shape(spark):
    def campaign(key, *days, **more):
        return {"campaign_id": key, "ad_type": "auto", "metrics_list": [{"date": d, "clicks": 1, **more} for d in days]}

    found = api.campaign_daily_records(responses(
        spark, api.CAMPAIGN_DAILY_ENDPOINT,
        {"error": "", "response": [campaign(1, "05-01-2026", "06-01-2026"), "not an object", campaign(None, "05-01-2026")]},
        {"error": None, "response": {"total": 1, "list": [campaign(0, "05-01-2026", ad_type="clash")], "more": [campaign(9, "05-01-2026")]}},
        {"response": {"empty": [], "list": [campaign(8, "05-01-2026")]}},
        {"error": "error_param", "response": [campaign(7, "05-01-2026")]},
    ))
    records = [json.loads(r["raw_data"]) for r in found.collect()]
    assert sorted((r["campaign_id"], r["date_iso"], r["ad_type"]) for r in records) == [
        (0, "2026-01-05", "auto"), (1, "2026-01-05", "auto"), (1, "2026-01-06", "auto"),
    ]


def test_keyword_responses_of_every_shape(spark):
    term = lambda text: {"keyword": text, "search_volume": 10, "quality_score": 3, "suggested_bid": 0.5}
    table = responses(
        spark, api.KEYWORD_ENDPOINT,
        {"error": "", "response": [term("a|b "), "not an object", term("")]},
        {"response": {"keyword_list": [term("in a list")]}},
        {"response": {"keyword_list": [], "keyword": "an empty list comes first"}},
        {"response": term("alone")},
        {"response": {}},
        {"error": "error_rate_limit", "message": "slow down"},
    )
    for_no_item = table.selectExpr("response_id", "endpoint", "'0' as request_key", "fetched_at", "body")
    found = api.keyword_records(table.unionByName(for_no_item), catalogue=[2]).collect()
    monday = dt.date(2026, 1, 5)
    assert sorted((r["keyword"], r["item_id"], r["data_snapshot"], r["no_catalogo"]) for r in found) == [
        ("alone", 1, monday, False), ("a|b ", 1, monday, False), ("in a list", 1, monday, False),
    ]
