import json
import os

import pytest

from dunlin.operators import cdc
from dunlin.sources.dimensions import DimensionStore

RULE = {"source_table": "t", "sink_table": "dim_t", "sink_family": "info", "sink_columns": "id,a", "sink_row_key": "id"}


def _env(op, table, after=None, before=None, ts=1000, db="shop_db"):
    # Made-up change messages for the tests.
    return json.dumps({"before": before, "after": after, "source": {"db": db, "table": table}, "op": op, "ts_ms": ts})


def _df(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq bigint, value string")


def _rule(op, after=None, before=None, ts=0):
    return _env(op, "rules", after, before, ts, "shop_config")


def _tables(actions):
    return sorted((r.sink_table, r.created_ms) for r in cdc.existing_tables(actions).collect())


def test_tables_exist_after_creates_drops_and_redeliveries(spark):
    other = dict(RULE, source_table="u", sink_table="dim_u")
    drop = _rule("d", None, RULE, ts=5)
    rules = [_rule("r", RULE, ts=0), drop, _rule("c", RULE, ts=9), drop, _rule("c", RULE, ts=11), _rule("c", other, ts=12)]
    # Creating a table again changes nothing, nor does the second delivery of the drop.
    assert _tables(cdc.table_actions(_df(spark, rules))) == [("dim_t", 9), ("dim_u", 12)]
    rules += [_rule("u", other, other, ts=20), _rule("d", None, RULE, ts=21)]
    assert _tables(cdc.table_actions(_df(spark, rules))) == [("dim_u", 20)]


def _write(store, spark, batch_id, changes, rules):
    captured, versions = cdc.capture_changes(changes), cdc.rule_versions(rules)
    store.write_batch(batch_id, cdc.dim_cell_writes(captured, versions), cdc.dim_row_deletes(captured, versions),
                      cdc.table_actions(rules))


def _rows(df):
    return sorted((r.sink_table, r.row_key, dict(r.cells)) for r in df.collect())


def test_store_lists_reads_deletes_and_compacts(spark, scratch):
    store = DimensionStore(spark, f"{scratch}/store", versioned=("dim_u",))
    empty = dict(RULE, source_table="e", sink_table="dim_empty")
    versioned = dict(RULE, source_table="u", sink_table="dim_u")
    rules = _df(spark, [_rule("r", RULE), _rule("r", empty, ts=3), _rule("r", versioned)])
    assert store.writes().count() == 0
    first = _df(spark, [_env("c", "t", {"id": i, "a": 1.50}, ts=10) for i in range(3)]
                + [_env("c", "u", {"id": 7, "a": "old"}, ts=10)])
    for _ in range(2):  # a batch that runs again changes nothing
        _write(store, spark, 0, first, rules)
    later = _df(spark, [_env("u", "t", {"id": 1, "a": 2}, ts=20), _env("u", "u", {"id": 7, "a": "new"}, ts=20),
                        _env("d", "t", None, {"id": 2}, ts=21)]).selectExpr("seq + 100 as seq", "value")
    _write(store, spark, 1, later, rules)
    want = [("dim_t", "0", {"id": "0", "a": "1.5"}), ("dim_t", "1", {"id": "1", "a": "2"}),
            ("dim_t", "2", {"id": "2", "a": "1.5"}), ("dim_u", "7", {"id": "7", "a": "new"})]
    assert _rows(store.rows()) == want
    assert len(_rows(store.rows("dim_t", apply_deletes=True))) == 2
    assert sorted(map(tuple, store.tables().collect())) == [("dim_empty", 3, 0), ("dim_t", 0, 3), ("dim_u", 0, 1)]
    store.compact()
    store.compact()
    assert _rows(store.rows()) == want
    assert store.writes("dim_t").count() == 6 and store.writes("dim_u").count() == 4
    keys = spark.createDataFrame([("0",), ("absent",), ("0",)], "row_key string")
    for _ in range(2):
        store.delete_rows("dim_t", keys)
        assert [k for _, k, _ in _rows(store.rows("dim_t"))] == ["1", "2"]
    _write(store, spark, 2, _df(spark, [_env("c", "t", {"id": 0, "a": 9}, ts=30)]).selectExpr("seq + 200 as seq", "value"), rules)
    assert _rows(store.rows("dim_t"))[0] == ("dim_t", "0", {"id": "0", "a": "9"})


def test_reading_one_table_reads_only_its_files(spark, scratch):
    store = DimensionStore(spark, f"{scratch}/store")
    rules = _df(spark, [_rule("r", RULE), _rule("r", dict(RULE, source_table="u", sink_table="dim_u"))])
    _write(store, spark, 0, _df(spark, [_env("c", t, {"id": 1}, ts=10) for t in "tu"]), rules)
    plan = store.writes("dim_t")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(sink_table#" in plan.split("PartitionFilters: [")[1]


def test_late_and_redelivered_rule_changes(spark):
    other = dict(RULE, sink_table="dim_new")
    drop = _rule("d", None, RULE, ts=20)
    # In order of arrival: the rule, its delete, a newer rule, the delete again, and a change that
    # was made between the first two but comes last.
    rules = _df(spark, [_rule("r", RULE, ts=0), drop, _rule("c", other, ts=30), drop,
                        _rule("u", dict(RULE, sink_table="dim_late"), RULE, ts=10)])
    changes = _df(spark, [_env("c", "t", {"id": ts}, ts=ts) for ts in (5, 15, 25, 35)])
    got = {r.seq: r.topic for r in cdc.topic_messages(cdc.capture_changes(changes), rules).collect()}
    # From its own time on the last change to arrive is in force, as in the present state.
    assert got == {1: "dim_t", 2: "dim_late", 3: "dim_late", 4: "dim_late"}
    assert [r.sink_table for r in cdc.routing_rule_state(rules).collect()] == ["dim_late"]
    without = rules.filter("seq < 5")
    got = {r.seq: r.topic for r in cdc.topic_messages(cdc.capture_changes(changes), without).collect()}
    assert got == {1: "dim_t", 2: "dim_t", 4: "dim_new"}
