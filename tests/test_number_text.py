"""Numbers come out as they stand in the messages, and one bad element spoils no array."""

import json

import pytest

from dunlin.operators import cdc, clickstream as cs

# Made-up values for the test, with numbers that lose something as doubles.
VALUES = ('{"a":1.10,"b":1e3,"c":12345678901234567890.123,"d":12345678901234567890123,"e":-0.50,"f":"x, 1.50",'
          '"g":{"n":[2.0,3],"t":"4.0 \\"5.0\\""},"h":null,"i":true,"j":7}')
TEXTS = {"a": "1.10", "b": "1e3", "c": "12345678901234567890.123", "d": "12345678901234567890123", "e": "-0.50",
         "f": "x, 1.50", "g": '{"n":[2.0,3],"t":"4.0 \\"5.0\\""}', "h": None, "i": "true", "j": "7"}


def _df(spark, *values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq bigint, value string")


def test_change_feeds(spark):
    message = f'{{"before":{VALUES},"after":{VALUES},"source":{{"db":"shop_db","table":"t"}},"op":"u","ts_ms":5}}'
    row = cdc.capture_changes(_df(spark, message)).first()
    assert row.before == row.after == TEXTS and row.ts_ms == 5
    assert cdc.audit_rows(cdc.capture_changes(_df(spark, message))).first().log_after == VALUES
    feed = f'{{"database":"shop_db","table":"t","type":"insert","ts":6,"data":{VALUES}}}'
    row = cdc.filter_row_changes(_df(spark, feed)).first()
    assert row.data == TEXTS and row.ts == 6


def test_logs(spark):
    message = (f'{{"common":{{"mid":"m","is_new":"1","x":1.10}},"page":{VALUES},"err":{VALUES},'
               f'"displays":[{VALUES},5,null,{{"z":2.50}},"s",[1]],"actions":[{{"a":1}}],"ts":1717171373669.0}}')
    logs = cs.parse_logs(_df(spark, message, '{"common":{"mid":"n"},"displays":7,"ts":1}')).cache()
    pages = {r.seq: r for r in cs.page_records(logs).collect()}
    assert pages[1].page == TEXTS and pages[1].common["x"] == "1.10" and pages[1].ts == 1717171373669
    assert cs.error_records(logs).first().err == TEXTS
    assert [(r.pos, r.display) for r in cs.display_records(logs).orderBy("pos").collect()] == [
        (0, TEXTS), (1, None), (2, None), (3, {"z": "2.50"}), (4, None), (5, None)]
    assert [r.action for r in cs.action_records(logs).collect()] == [{"a": "1"}]


@pytest.mark.parametrize(("ts", "bucket"), [(1717171373669.0, "day=20240601"), ("1717171373669", "error_bucket"),
                                            (1717171373, "day=20240601"), (None, "error_bucket")])
def test_archive_days_of_any_number(spark, ts, bucket):
    assert cs.day_buckets(_df(spark, json.dumps({"ts": ts}))).first().bucket == bucket


def test_very_long_text_is_read(spark):
    message = json.dumps({"common": {"mid": "m"}, "err": {"msg": 'line "1"\n' * 100000, "n": 0}, "ts": 1}).replace(
        '"n": 0', '"n": 2.50')
    assert cs.error_records(cs.parse_logs(_df(spark, message))).first().err == {"msg": 'line "1"\n' * 100000, "n": "2.50"}
