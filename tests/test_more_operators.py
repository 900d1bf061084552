import json
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dunlin.operators import cdc, clickstream as cs, portfolio as pf, profiling as pr, quality as q
from dunlin.plans import profiling


def _df(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq bigint, value string")


def _env(op, table, after=None, before=None, ts=1000, db="shop_db"):
    return json.dumps({"before": before, "after": after, "source": {"db": db, "table": table}, "op": op, "ts_ms": ts})


RULE = {"source_table": "t", "sink_table": "dim_t", "sink_family": "info", "sink_columns": "id,a", "sink_row_key": "id"}


def test_topic_router_skips_deletes_and_unruled_tables(spark):
    rules = _df(spark, [_env("r", "table_process_dim", RULE, ts=0, db="shop_config")])
    changes = _df(spark, [_env("c", "t", {"id": 1, "a": 2}, ts=5), _env("d", "t", None, {"id": 1}, ts=6),
                          _env("c", "order_info", {"id": 9}, ts=7)])
    msgs = cdc.topic_messages(cdc.capture_changes(changes), rules)
    rows = msgs.collect()
    assert [(r.seq, r.topic, r.operation) for r in rows] == [(1, "dim_t", "c")]
    payload = json.loads(msgs.select(cdc.topic_payload(msgs).alias("v")).first().v)
    assert payload == {"tableName": "t", "operation": "c", "data": {"id": "1", "a": "2"}}


def test_capture_startup_modes_and_database(spark):
    # Made-up change messages for the test, one of them damaged.
    changes = _df(spark, [_env("r", "t", {"id": 1}), _env("u", "t", {"id": 1}), _env("c", "t", {"id": 2}, db="other"),
                          "{broken", _env("x", "t", {"id": 3})])
    assert cdc.capture_changes(changes).count() == 2
    assert cdc.capture_changes(changes, startup="latest").count() == 1
    assert cdc.capture_changes(changes, database=None).count() == 3


def test_comment_rows_types(spark):
    after = {"id": 7, "user_id": 1, "nick_name": "n", "sku_id": 2, "spu_id": 3, "order_id": 4, "appraise": "1201",
             "comment_txt": "x", "create_time": 1717173503286}
    changes = _df(spark, [_env("c", "comment_info", after), _env("c", "comment_info", dict(after, create_time="12.5"))])
    rows = cdc.comment_rows(cdc.capture_changes(changes)).orderBy("seq").collect()
    assert rows[0].id == "7" and rows[0].create_time == 1717173503286
    assert str(rows[0].create_ts) == "2024-05-31 16:38:23"
    assert rows[1].create_time is None and rows[1].create_ts is None


def test_dim_lookup_and_delete(spark):
    dims = spark.createDataFrame([("dim_u", "1", {"id": "1"}), ("dim_u", "10", {"id": "10"}), ("dim_u", "2", {"id": "2"}),
                                  ("dim_v", "1", {"id": "1"})],
                                 "sink_table string, row_key string, cells map<string,string>")
    first = [(r.row_key, r.n_table_rows) for r in cdc.dim_lookup(dims, "dim_u", n=2).collect()]
    assert sorted(first) == [("1", 3), ("10", 3)]
    assert [r.row_key for r in cdc.dim_lookup(dims, "dim_u", keys=["2", "9"]).collect()] == ["2"]
    keys = spark.createDataFrame([("1",), ("1",), ("404",)], "row_key string")
    left = sorted(r.row_key for r in cdc.dim_delete_keys(dims, "dim_u", keys).collect())
    assert left == ["10", "2"]


def test_time_normalize_uses_china_time(spark):
    raw = _df(spark, [json.dumps({"ts": 1717171373669}), json.dumps({"a": 1})])
    rows = cs.time_normalize(cs.parse_logs(raw)).collect()
    assert [(r.event_date, r.event_time, r.day_key) for r in rows] == [("2024-06-01", "2024-06-01 00:02:53", 20240601)]


def test_text_audit_counts(spark):
    # Made-up client names for the test.
    df = spark.createDataFrame([("张三",), (None,), ("",), ("   ",), (" 李四",), ("Tom-1",), ("a b",)], "name string")
    r = q.text_column_audit(df, ["name"]).first()
    assert (r.n_rows, r.n_empty, r.n_blank, r.n_bad, r.n_ok) == (7, 2, 1, 2, 2)


def test_rekey_collisions(spark):
    df = spark.createDataFrame([("u1", "a", "2000-01-01", None), ("u2", "a", "2000-01-01", None),
                                ("u2", "a", "2000-01-01", None), ("u3", "b", None, "1")],
                               "user_id string, name string, birthday string, phone string")
    rows = q.key_collisions(q.rekey(df, ["name", "birthday", "phone"])).collect()
    assert len(rows) == 1 and rows[0].n_rows == 3 and rows[0].n_users == 2
    assert rows[0].row_key.endswith("_2000-01-01_")


def test_claim_statements_sum_exactly(spark):
    df = spark.createDataFrame([("u", Decimal("0.10")), ("u", Decimal("0.20")), ("u", None), ("v", None)],
                               "user_id string, claim_mnt decimal(35,6)")
    out = {r.user_id: (r.n_claims, r.total, r.words) for r in q.amount_statements(df, ["user_id"], "claim_mnt").collect()}
    assert out["u"] == (3, Decimal("0.300000"), "零元叁角") and out["v"] == (1, None, None)


def test_distinct_values_formats_doubles_plainly(spark):
    df = spark.createDataFrame([(1, 28.0, 10000000.0), (2, None, 0.5)], "id bigint, a double, b double")
    got = sorted((r.column_name, r.value or "<null>") for r in pr.distinct_values(df).collect())
    assert got == [("a", "28.0"), ("a", "<null>"), ("b", "0.5"), ("b", "10000000.0")]


def test_missing_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), ""), (None, None)], "a double, b string")
    got = {r.column_name: (r.data_type, r.n_present, r.n_missing) for r in pr.missing_profile(df).collect()}
    assert got == {"a": ("double", 1, 2), "b": ("string", 2, 1)}


def test_encode_and_feature_split(spark):
    df = spark.createDataFrame([(1, "Male", "1-2 year", " Yes", 0)], "id bigint, gender string, vehicle_age string, "
                                                                      "vehicle_damage string, response bigint")
    enc = pr.encode_categories(df).first()
    assert (enc.gender, enc.vehicle_age, enc.vehicle_damage) == (0, None, None)
    cols = pr.feature_label_split(pr.encode_categories(df)).columns
    assert cols == ["vehicle_age", "vehicle_damage", "label"]


def test_instalments_paid_rules(spark):
    df = spark.createDataFrame([(2, 10, None), (12, 10, None), (12, 10, "2015-01-01"), (3, 10, "2001-06-01")],
                               "y int, m int, lapse string")
    day = F.to_date(F.lit("2012-01-01"))
    buy = F.to_date(F.lit("2000-01-01"))
    k = pf.instalments_paid(F.col("y"), F.col("m"), F.to_date("lapse"), day, buy)
    assert [r.k for r in df.select(k.alias("k")).collect()] == [2, 10, 10, 2]


def test_response_model_auc(spark, data_root):
    d = f"{data_root}/sf0.1"
    scores = profiling.response_model_job(spark, d)
    labels = spark.read.parquet(f"{d}/cross_sell_leads.parquet").select("id", "response").dropDuplicates(["id"])
    rows = scores.join(labels, "id").select("score", F.col("response").cast("double").alias("response"))
    assert rows.count() >= 1000 and rows.filter("score is null or score not between 0 and 1").count() == 0
    area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="response", numBins=0).evaluate(rows)
    assert area >= 0.75


def test_large_amounts_in_words(spark):
    from dunlin.functions.checks import amount_in_words
    amounts = ["1000000000000", "1000000000005", "10000000000000000", "100000000", "1000100000000", "10000200030000"]
    df = spark.createDataFrame([(a,) for a in amounts], "a string")
    got = [r.w for r in df.select(amount_in_words(F.col("a").cast("decimal(38,6)")).alias("w")).collect()]
    assert got == ["壹万亿元整", "壹万亿零伍元整", "壹亿亿元整", "壹亿元整", "壹万零壹亿元整", "壹拾万零贰亿零叁万元整"]


def test_values_that_do_not_fit_are_kept(spark, scratch):
    from dunlin.sources.tables import publish_table
    df = spark.createDataFrame([(1, 2.5, 1e12), (2, 1e12, None), (3, None, 3.25)], "id int, a double, b double")
    assert publish_table(df, f"{scratch}/t", {"a": "decimal(7,2)", "b": "decimal(7,2)"}) == 2
    kept = spark.read.parquet(f"{scratch}/t_rejects").collect()
    assert sorted((r.id, r.column_name, float(r.value)) for r in kept) == [(1, "b", 1e12), (2, "a", 1e12)]
    assert {r.id: r.b for r in spark.read.parquet(f"{scratch}/t").collect()}[1] is None


def test_trailing_line_break_is_a_bad_character(spark):
    from dunlin.operators.quality import text_column_audit
    df = spark.createDataFrame([("abc",), ("abc\n",)], "name string")
    assert text_column_audit(df, ["name"]).first().n_bad == 1


def test_comment_of_a_rating_without_a_name_stays(spark):
    from dunlin.operators.cdc import dim_field_versions, enrich_with_dictionary
    cells = spark.createDataFrame(
        [("dim", "1", "dic_code", "1", 1, 10), ("dim", "2", "dic_name", "good", 2, 10), ("dim", "2", "dic_code", "2", 3, 10)],
        "sink_table string, row_key string, field string, value string, seq long, ts_ms long")
    life = spark.createDataFrame([], "action string, table_name string, ts_ms long")
    comments = spark.createDataFrame([(i, i, i, a, "text", 5, 20) for i, a in enumerate(["1", "2", "3", None])],
                                     "id int, user_id int, sku_id int, appraise string, comment_txt string, "
                                     "create_time int, ts_ms long")
    out = enrich_with_dictionary(comments, dim_field_versions(cells, life, "dim", "dic_name")).collect()
    assert sorted((r.appraise, r.appraise_name) for r in out) == [("1", None), ("2", "good")]


def test_error_records_whole_record_option(spark):
    raw = _df(spark, [json.dumps({"common": {"mid": "m"}, "err": {"code": 1}, "ts": 5})])
    logs = cs.parse_logs(raw)
    assert cs.error_records(logs).first().err == {"code": "1"}
    assert json.loads(cs.error_records(logs, whole_record=True).first().record)["err"] == {"code": 1}


def test_value_counts_by_second_column(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 0), (None, 1)], "x string, y bigint")
    got = sorted((r.by_value, r.value, r.n) for r in pr.value_counts_by(df, "x", "y").collect())
    assert got == [("0", "b", 1), ("1", "a", 2)]


def test_claim_quality_counts(spark):
    claims = spark.createDataFrame([
        ("p1", "u", "2020-01-01", "A", "2019-12-31", "sgbxj", Decimal("5")),
        ("p1", "u", "2020-01-01", "A", "2019-12-31", "sgbxj", Decimal("5")),
        ("p2", "u", "2020-01-01", "A", None, None, Decimal("-1")),
        ("p3", "v", "2020-01-01", "B", "2021-01-01", "scbxj", None)],
        "pol_no string, user_id string, buy_datetime string, insur_code string, claim_date string, "
        "claim_item string, claim_mnt decimal(35,6)")
    policies = spark.createDataFrame([("p1", "2020-01-01"), ("p2", "2020-01-01"), ("p3", "2020-01-01")],
                                     "pol_no string, buy_datetime string")
    got = {r.insur_code: tuple(r)[1:] for r in q.claim_quality(claims, policies).collect()}
    assert got == {"A": (3, 1, 1, 0, 2, 1, 1), "B": (1, 0, 0, 1, 0, 0, 0)}


def test_arrival_lateness(spark):
    import datetime as dt
    ts = 1717171373669
    arrive = dt.datetime(2024, 5, 31, 16, 2, 53, 669000)
    raw = spark.createDataFrame([(1, json.dumps({"ts": ts}), arrive + dt.timedelta(seconds=1)),
                                 (2, json.dumps({"ts": ts}), arrive + dt.timedelta(seconds=60)),
                                 (3, "{bad", arrive)], "seq bigint, value string, arrival_ts timestamp")
    r = cs.arrival_lateness(raw).first()
    assert (r.day_key, r.n_messages, r.n_late, r.max_late_s) == (20240601, 2, 1, 60.0)
