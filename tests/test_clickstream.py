import json

from pyspark.sql import functions as F

from dunlin.functions.jsonx import is_json_object
from dunlin.operators import clickstream as cs

DAY1 = 1717171373669          # 2024-06-01 in China time
DAY2 = DAY1 + 86_400_000


def _raw(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq bigint, value string")


def test_json_object_validity(spark):
    # Made-up damaged messages for the test.
    vals = ["{}", "[1]", "{bad", '{"a":1}xyz', '{"a":1}}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}]x',
            ' {"a":1}\n', "", '"s"', "null"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.ok for r in df.select(is_json_object(F.regexp_replace("v", r"^\s+|\s+$", "")).alias("ok")).collect()]
    assert got == [True, False, False, False, False, False, False, False, True, False, False, False]


def test_quarantine_routes_and_count_law(spark):
    # Made-up damaged messages for the test.
    raw = _raw(spark, ["{}", "[1]", "{bad", None])
    out = cs.json_quarantine(raw).orderBy("seq").collect()
    assert [r.route for r in out] == ["valid", "dirty", "dirty"]
    assert cs.json_quarantine(raw, "drop").count() == 1


def _msg(mid, flag, ts, **extra):
    return json.dumps({"common": {"mid": mid, "is_new": flag}, "ts": ts, **extra})


def test_visitor_flag_examples(spark):
    raw = _raw(spark, [_msg("a", "1", DAY1), _msg("a", "1", DAY1 + 1000), _msg("a", "1", DAY2),
                       _msg("b", "0", DAY1), _msg("b", "1", DAY1 + 5)])
    out = cs.visitor_flag_repair(cs.parse_logs(raw)).orderBy("seq").collect()
    assert [r.is_new for r in out] == ["1", "1", "0", "0", "0"]


def test_fanout_examples(spark):
    # Made-up messages for the test, one of them damaged.
    raw = _raw(spark, [
        _msg("a", "1", DAY1, err={"code": 1}, start={"entry": "icon"}, displays=[{"item": 1}, {"item": 2}]),
        _msg("b", "1", DAY1, page={"page_id": "home"}, displays=[{"item": 1}, {"item": 2}], actions=[{"id": 3}]),
        "not json",
    ])
    out = cs.log_fanout(raw).collect()
    first = sorted(r.route for r in out if r.seq == 1)
    second = sorted(r.route for r in out if r.seq == 2)
    assert first == ["error", "start"]
    assert second == ["action", "display", "display", "page"]
    dirty = [r for r in out if r.route == "dirty"]
    assert len(dirty) == 1 and dirty[0].raw == "not json"


def test_split_outputs_and_numbers_as_text(spark):
    raw = _raw(spark, [_msg("a", "1", DAY1, page={"page_id": "p", "during_time": 12},
                            actions=[{"id": "x", "ts": 5}])])
    logs = cs.parse_logs(raw)
    page = cs.page_records(logs).first()
    assert page.page["during_time"] == "12"
    act = cs.action_records(logs).first()
    assert act.pos == 0 and act.action["ts"] == "5"
    assert "ts" not in cs.action_records(logs).columns


def test_day_buckets(spark):
    # Made-up messages for the test, some damaged.
    raw = _raw(spark, ['{"ts": 1700000000}', '{"ts": 1700000000000}', "{bad", '{"a": 1}', '{"ts": "x"}'])
    out = [r.bucket for r in cs.day_buckets(raw, zone="UTC").orderBy("seq").collect()]
    assert out == ["day=20231114", "day=20231114", "error_bucket", "day=19700101", "error_bucket"]


def test_shard_of_known_key(spark):
    df = spark.createDataFrame([("abc",), ("MID_100",)], "k string")
    out = [r.s for r in df.select(cs.shard_of(F.col("k"), 128, ["mid_100"]).alias("s")).collect()]
    assert out == ["0114", "9001"]


def test_latest_version_compares_parts_as_numbers(spark):
    df = spark.createDataFrame([(1, "b", "1.9"), (2, "b", "1.10"), (3, "b", "1.10.0"), (4, "b", "x.1"),
                                (5, "c", "bad")], "seq bigint, brand string, vc string")
    out = {r.brand: (r.latest, r.n_messages) for r in cs.latest_version(df, "brand", "vc").collect()}
    assert out == {"b": ("1.10", 4)}


def test_daily_calendar_fills_gaps_and_reversed_range(spark):
    norm = spark.createDataFrame([(20240601,), (20240601,), (20240603,)], "day_key int")
    out = cs.daily_counts(norm, cs.day_calendar(spark, 20240601, 20240603)).orderBy("day_key").collect()
    assert [(r.day_key, r.n_messages, r.is_gap) for r in out] == [(20240601, 2, False), (20240602, 0, True),
                                                                  (20240603, 1, False)]
    assert cs.day_calendar(spark, 20240603, 20240601).count() == 0


def test_local_times_ignore_the_session_time_zone(spark):
    raw = _raw(spark, [json.dumps({"ts": DAY1})])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = cs.time_normalize(cs.parse_logs(raw)).first()
            results.append((r.event_date, r.event_time, r.day_key))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert set(results) == {("2024-06-01", "2024-06-01 00:02:53", 20240601)}
