import json

from dunlin.operators import cdc


def _env(op, table, after=None, before=None, ts=1000, db="shop_db"):
    return json.dumps({"before": before, "after": after, "source": {"db": db, "table": table}, "op": op, "ts_ms": ts})


def _rule(op, after=None, before=None, ts=0):
    return _env(op, "table_process_dim", after, before, ts, "shop_config")


RULE = {"source_table": "t", "sink_table": "dim_t", "sink_family": "info", "sink_columns": "id,a",
        "sink_row_key": "id"}


def _df(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq bigint, value string")


def test_dim_upsert_keeps_omitted_fields_and_ignores_deletes(spark):
    rules = _df(spark, [_rule("r", RULE, ts=0)])
    changes = _df(spark, [_env("c", "t", {"id": 1, "a": 1, "b": 2}, ts=10),
                          _env("u", "t", {"id": 1, "a": 3}, ts=20),
                          _env("d", "t", None, {"id": 1, "a": 3}, ts=30)])
    captured = cdc.capture_changes(changes)
    dims = cdc.dim_upsert(captured, rules).collect()
    assert len(dims) == 1 and dims[0].cells == {"id": "1", "a": "3", "b": "2"}
    assert cdc.dim_upsert(captured, rules, apply_deletes=True).count() == 0
    pruned = cdc.dim_upsert(captured, rules, prune_columns=True).first()
    assert pruned.cells == {"id": "1", "a": "3"}


def test_rows_before_last_drop_are_gone_and_rules_apply_by_time(spark):
    renamed = dict(RULE, sink_table="dim_t2")
    rules = _df(spark, [_rule("r", RULE, ts=0), _rule("u", renamed, RULE, ts=50)])
    changes = _df(spark, [_env("c", "t", {"id": 1, "a": 1}, ts=10), _env("c", "t", {"id": 2, "a": 2}, ts=60)])
    dims = {(r.sink_table, r.row_key) for r in cdc.dim_upsert(cdc.capture_changes(changes), rules).collect()}
    assert dims == {("dim_t2", "2")}


def test_routing_state_ignores_redelivered_delete(spark):
    d = _rule("d", None, RULE, ts=5)
    rules = _df(spark, [_rule("r", RULE, ts=0), d, _rule("c", RULE, ts=9), d])
    state = cdc.routing_rule_state(rules).collect()
    assert [(r.source_table, r.seq) for r in state] == [("t", 3)]


def test_lifecycle_actions(spark):
    rules = _df(spark, [_rule("r", RULE, ts=0), _rule("u", RULE, RULE, ts=5), _rule("d", None, RULE, ts=9)])
    out = [(r.seq, r.step, r.action, r.table_name) for r in cdc.table_lifecycle(rules).orderBy("seq", "step").collect()]
    assert out == [(1, 1, "create", "dim_t"), (2, 1, "drop", "dim_t"), (2, 2, "create", "dim_t"), (3, 1, "drop", "dim_t")]


def test_row_change_filter(spark):
    feed = _df(spark, [json.dumps({"database": "shop_db", "table": "x", "type": "insert", "ts": 1, "data": {"id": 1}}),
                       json.dumps({"database": "shop_db", "table": "x", "type": "insert", "ts": 1, "data": {}}),
                       json.dumps({"database": "shop_db", "table": "x", "type": "bootstrap-start", "ts": 1,
                                   "data": {"id": 1}}),
                       json.dumps({"database": "other", "table": "x", "type": "insert", "ts": 1, "data": {"id": 1}}),
                       json.dumps({"database": "shop_db", "table": "x", "type": "Update", "ts": 1, "data": {"id": 1}})])
    out = cdc.filter_row_changes(feed).collect()
    assert [(r.seq, r.data) for r in out] == [(1, {"id": "1"})]


def test_audit_rows_sorted_json_and_upsert(spark):
    changes = _df(spark, [_env("c", "t", {"z": 1, "id": 7, "a": "x"}, ts=5), _env("c", "t", {"z": 1, "id": 7, "a": "x"}, ts=5)])
    rows = cdc.audit_rows(cdc.capture_changes(changes))
    serving = cdc.latest_by_key(rows, "id").collect()
    assert len(serving) == 1
    r = serving[0]
    assert r.id == "7_5" and r.op == "CREATE" and r.log_before is None
    assert r.log_after == '{"a":"x","id":7,"z":1}'


def test_envelopes_are_parsed_once(spark):
    """One pass over the text gives all fields; one of another type leaves the others alone.  The messages are made up."""
    source = '"source":{"db":"d","table":"t"}'
    texts = [f'{{"op":"u","before":{{"id":1,"p":1.10}},"after":{{"id":2,"o":{{"x":[1.50]}}}},{source},"ts_ms":7}}',
             f'{{"op":"c","before":"none","after":[1],{source},"ts_ms":"soon"}}',
             f'{{"ts_ms":1.5,"op":5,"after":{{"id":1,"id":2}},{source},"after":{{}}}}',
             '{"op":"c","source":"t","before":null,"after":{"id":null}}', "{}", "[]", "", None]
    got = cdc.parse_envelopes(spark.createDataFrame(list(enumerate(texts)), "seq int, value string"))
    assert got._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert {r.seq: tuple(r)[3:] for r in got.collect()} == {
        0: ("u", "d", "t", {"id": "1", "p": "1.10"}, {"id": "2", "o": '{"x":[1.50]}'}, 7), 1: ("c", "d", "t", None, None, None),
        2: ("5", "d", "t", None, {}, None), 3: ("c", None, None, None, {"id": None}, None), 4: (None,) * 6}
