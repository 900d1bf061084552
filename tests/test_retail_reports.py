"""Reports from the change feed and the click log, against plain loops over parsed messages."""

import base64
import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunlin.functions.wire import decimal_of_base64
from dunlin.operators import cdc, histories
from dunlin.plans import cdc as cdc_jobs

ZONE = timezone(timedelta(hours=8))


def _objects(spark, path):
    out = []
    for r in spark.read.parquet(path).select("seq", "value").orderBy("seq").collect():
        try:
            m = json.loads(r.value, parse_float=lambda t: float(t))
        except (TypeError, ValueError):
            continue
        if isinstance(m, dict):
            out.append((r.seq, r.value, m))
    return out


def _changes(spark, folder, table):
    for seq, text, m in _objects(spark, f"{folder}/db_changes.parquet"):
        source = m.get("source") or {}
        if m.get("op") in "rcud" and source.get("table") == table and source.get("db") == "shop_db":
            yield m["ts_ms"], seq, text, m["op"], m["before"] if m["op"] == "d" else m["after"]


def _current(spark, folder, table):
    latest = {}
    for ts, seq, _, op, image in sorted(_changes(spark, folder, table), key=lambda c: c[:2]):
        if image and image.get("id") is not None:
            latest[str(image["id"])] = None if op == "d" else image
    return {k: v for k, v in latest.items() if v}


def _text(value):
    return None if value is None else str(value)


def _day(ms):
    return datetime.fromtimestamp(ms / 1000, ZONE).strftime("%Y-%m-%d")


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_user_versions(spark, folder):
    seen, users = set(), defaultdict(list)
    for ts, seq, text, op, image in sorted(_changes(spark, folder, "user_info"), key=lambda c: c[1]):
        if text not in seen and image and image.get("id") is not None and ts is not None:
            users[str(image["id"])].append((ts, seq, op, image))
        seen.add(text)
    want = []
    for user, changes in users.items():
        changes.sort(key=lambda c: c[:2])
        known, version = {}, 0
        for i, (ts, _, op, image) in enumerate(changes):
            if op != "d":
                known, version = known | image, version + 1
                end = changes[i + 1][0] if i + 1 < len(changes) else None
                want.append((user, version, ts, end, *(_text(known.get(f)) for f in ("user_level", "nick_name", "email"))))
    assert _sorted(cdc_jobs.user_history_job(spark, folder).collect()) == _sorted(want) and want


@pytest.mark.parametrize("slice_ms", [1, 7, 1000])
def test_missing_fields_carry_over_and_nulls_do_not(spark, slice_ms):
    # Made-up changes for the test: a field left out, one given as NULL, a delete and a new start.
    images = [("c", 5, {"id": 1, "a": "x", "b": 1.50}), ("u", 9, {"id": 1, "b": 2}), ("u", 9, {"id": 1, "a": None}),
              ("d", 12, {"id": 1}), ("c", 30, {"id": 1, "c": 3}), ("u", 2, {"a": "no id"}), ("u", 11, {"id": 2})]
    rows = [(i, json.dumps({"before": m if op == "d" else None, "after": None if op == "d" else m, "op": op, "ts_ms": ts,
                            "source": {"db": "shop_db", "table": "t"}})) for i, (op, ts, m) in enumerate(images)]
    captured = cdc.capture_changes(spark.createDataFrame(rows + [(99, rows[0][1])], "seq bigint, value string"))
    got = histories.version_history(captured, "t", ["a", "b"], slice_ms=slice_ms)
    assert _sorted(got.collect()) == [
        ("1", 1, 5, 9, "x", "1.5"), ("1", 2, 9, 9, "x", "2"), ("1", 3, 9, 12, None, "2"), ("1", 4, 30, None, None, "2"),
        ("2", 1, 11, None, None, None)]


def test_daily_revenue(spark, folder):
    days = defaultdict(list)
    for image in _current(spark, folder, "order_info").values():
        created = image.get("create_time")
        try:
            raw = base64.b64decode(image.get("total_amount") or "!", validate=True)
            amount = Decimal(int.from_bytes(raw, "big", signed=True)) / 100
        except ValueError:
            amount = None
        days[_day(created) if isinstance(created, int) else None].append((image.get("user_id"), amount))
    want = [(day, len(orders), len({u for u, _ in orders if u is not None}), sum((a for _, a in orders if a is not None), Decimal(0)),
             sum(a is None for _, a in orders)) for day, orders in days.items()]
    got = cdc_jobs.daily_revenue_job(spark, folder).collect()
    assert sorted(got, key=lambda r: str(r.day)) == sorted(want, key=lambda r: str(r[0])) and want


def test_amounts_of_any_sign_and_size(spark):
    numbers = [0, 1, -1, 127, 128, -128, -129, 1234, -(2 ** 63), 2 ** 63, 10 ** 30 + 7, -(10 ** 33), 2 ** 119 - 1, -(2 ** 119)]
    rows = [(base64.b64encode(n.to_bytes((max(n, ~n).bit_length() + 8) // 8, "big", signed=True)).decode(), Decimal(n)) for n in numbers]
    bad = ["", None, "BNI", "B NI=", "####", "BNI=BNI=", "BNI=\n", base64.b64encode(b"\1" * 16).decode()]
    df = spark.createDataFrame(rows + [(b, None) for b in bad], "text string, n decimal(38,0)")
    for scale in (0, 2):
        got = df.select("n", decimal_of_base64(F.col("text"), scale).alias("v")).collect()
        assert [r.v for r in got[:len(rows)]] == [Decimal(f"{n}e-{scale}") for n in numbers]
        assert all(r.v is None for r in got[len(rows):])


def test_brand_ratings(spark, folder):
    products, brands = _current(spark, folder, "sku_info"), _current(spark, folder, "base_trademark")
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for image in _current(spark, folder, "comment_info").values():
        brand = _text((products.get(_text(image.get("sku_id"))) or {}).get("tm_id"))
        row = counts[brand if brand in brands else None]
        row[0] += 1
        if image.get("appraise") in ("1201", "1202", "1203"):
            row[int(image["appraise"]) - 1200] += 1
    want = [(b, brands[b].get("tm_name") if b else None, *n, n[1] / sum(n[1:]) if sum(n[1:]) else None) for b, n in counts.items()]
    assert _sorted(cdc_jobs.brand_ratings_job(spark, folder).collect()) == _sorted(want) and want


def test_brand_ratings_read_each_message_once(spark, scratch):
    """The messages are made up: keys that come twice, missing and NULL ids, a deleted product, text that is no JSON."""
    def change(table, op, ts, image):
        before, after = (image, "null") if op == "d" else ("null", image)
        return f'{{"op":"{op}","ts_ms":{ts},"before":{before},"after":{after},"source":{{"db":"shop_db","table":"{table}"}}}}'

    texts = [change("base_trademark", "c", 1, '{"id":7,"id":8,"tm_name":"A"}'), change("base_trademark", "c", 1, '{"id":9,"tm_name":null}'),
             *[change("sku_info", "c", 2, f'{{"id":{i},"tm_id":{7 if i < 3 else 9}}}') for i in range(1, 5)],
             change("sku_info", "d", 3, '{"id":2}'), change("sku_info", "c", 3, '{"tm_id":7}'),
             *[change("comment_info", "r", 4, f'{{"id":{i},"sku_id":{i % 6},"appraise":"{1200 + i % 5}"}}') for i in range(12)],
             change("comment_info", "u", 5, '{"id":1,"sku_id":null,"appraise":1201}'), change("comment_info", "u", 5, '{"id":null}'),
             change("comment_info", "d", 6, "null"), change("comment_info", "u", 6, "{}"), "", "{", None]
    feed = spark.createDataFrame(list(enumerate(texts)), "seq bigint, value string")
    feed.write.parquet(f"{scratch}/db_changes.parquet")
    got = cdc_jobs.brand_ratings_job(spark, scratch)
    assert "from_json" not in got._jdf.queryExecution().optimizedPlan().toString()
    rows = _sorted(got.collect())
    assert rows == _sorted(histories.brand_ratings(cdc.capture_changes(feed)).collect())
    assert {r[0]: r[1:3] for r in rows} == {"7": ("A", 1), "9": (None, 4), None: (None, 7)}


def _logs(spark, folder):
    return _objects(spark, f"{folder}/app_log.parquet")
