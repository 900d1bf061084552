"""Change-data-capture: envelopes, routing rules, the dimension store and the fact jobs.

Two envelope forms arrive: row-image envelopes (``before``, ``after``, ``source``, ``op``,
``ts_ms``) and row-change envelopes (``database``, ``table``, ``type``, ``ts``, ``data``).
Both are parsed once with ``from_json`` into maps of text; numbers keep the text that they
have in the message.

Routing rules are a change stream of a small configuration table.  Rather than holding
them in operator state, each rule change becomes a *version* of its source table's rule
with a validity interval in change time, so "the rule in force when this change
happened" is an equi-join on the table name plus an interval test.  The rule versions
are bounded by the number of rule changes (a configuration table), which is why Spark
can broadcast them.

The dimension store is a table ``(sink_table, row_key, cells map<string,string>)``.  Its
current state is defined by the change history: per cell, the write with the largest
``seq`` wins, and cells written before their table's last drop are gone.  This makes
every update idempotent (replaying a change writes the same cell again) and lets a
skewed key (one user receiving a tenth of all updates) pre-aggregate on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.jsonx import (fraction_text, fraction_texts, is_json_object, keep_fractions, parsed_once,
                                    strip_ws)
from dunlin.operators.joins import broadcast_if_small

ENVELOPE_SCHEMA = ("before map<string,string>, after map<string,string>, source map<string,string>, "
                   "op string, ts_ms bigint")
ROW_CHANGE_SCHEMA = ("database string, table string, type string, ts bigint, data map<string,string>")
RULE_FIELDS = ["source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"]


def _marked_objects(df: DataFrame, value_col: str = "value") -> DataFrame:
    """The messages that are JSON objects, with ``_json``, the text to read them from."""
    text = df.withColumn("_text", strip_ws(F.col(value_col))).filter(is_json_object(F.col("_text")))
    return text.withColumn("_json", keep_fractions(F.col("_text"))).drop("_text")


def parse_envelopes(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Row-image envelopes that are JSON objects, with ``op, db, table_name, before,
    after, ts_ms`` lifted out (``_json`` keeps the marked message)."""
    df = _marked_objects(df, value_col).withColumn("_m", F.from_json("_json", ENVELOPE_SCHEMA))
    m = F.col("_m")
    return parsed_once(df, m["op"].alias("op"), m["source"]["db"].alias("db"), m["source"]["table"].alias("table_name"),
                       fraction_texts(m["before"]).alias("before"), fraction_texts(m["after"]).alias("after"),
                       m["ts_ms"].alias("ts_ms")).drop("_m")


def capture_changes(changes: DataFrame, database: str | None = "shop_db", tables: list[str] | None = None,
                    startup: str = "initial") -> DataFrame:
    """Valid changes of chosen tables.

    A valid change is a JSON object with op in r, c, u, d and a ``source.table``.
    ``startup='initial'`` keeps snapshot reads (op r) and all changes; ``'latest'``
    leaves snapshot reads out.  Replays are kept.
    """
    df = parse_envelopes(changes)
    ok = F.col("op").isin("r", "c", "u", "d") & F.col("table_name").isNotNull()
    if database is not None:
        ok = ok & (F.col("db") == F.lit(database))
    if tables:
        ok = ok & F.col("table_name").isin(*tables)
    if startup == "latest":
        ok = ok & (F.col("op") != "r")
    elif startup != "initial":
        raise ValueError(f"unknown startup mode: {startup}")
    return df.filter(ok)


CAPTURE_COLUMNS = ["seq", "op", "db", "table_name", "before", "after", "ts_ms"]


def slim_envelopes(changes: DataFrame) -> DataFrame:
    """Operation and the one image that matters: ``before`` for deletes, else ``after``."""
    df = parse_envelopes(changes).filter(F.col("op").isNotNull())
    return df.select("seq", "op", F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")).alias("image"),
                     "before", "after", "ts_ms")


def filter_row_changes(feed: DataFrame, database: str = "shop_db") -> DataFrame:
    """Well-formed row changes of one database: inserts, updates, deletes and bootstrap
    inserts whose ``data`` is an object with at least one field (type is case-sensitive)."""
    df = _marked_objects(feed)
    m = F.from_json(F.col("_json"), ROW_CHANGE_SCHEMA)
    df = parsed_once(df.select("seq", "_json"), m["database"].alias("database"), m["table"].alias("table_name"),
                     m["type"].alias("type"), fraction_texts(m["data"]).alias("data"), m["ts"].alias("ts"))
    ok = ((F.col("database") == F.lit(database))
          & F.col("type").isin("insert", "update", "delete", "bootstrap-insert")
          & (F.size(F.col("data")) > 0))
    return df.filter(F.coalesce(ok, F.lit(False))).select("seq", "table_name", "type", "data", "ts")


OP_NAMES = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def _image_json(text: Column, path: str) -> Column:
    v = F.try_variant_get(F.try_parse_json(text), path, "variant")
    return F.when(F.schema_of_variant(v) != "VOID", fraction_text(F.to_json(v)))


def audit_rows(captured: DataFrame) -> DataFrame:
    """One audit row per change: id = key + '_' + ts_ms, where the key is the image's
    ``id`` (``after``, or ``before`` for deletes), else its ``dic_code``; the operation
    name; database; table; both images as compact JSON with sorted keys; ts_ms as text."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    key = F.coalesce(image["id"], image["dic_code"])
    names = F.create_map(*[x for k, v in OP_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return captured.select(
        "seq",
        F.concat(key, F.lit("_"), F.col("ts_ms").cast("string")).alias("id"),
        F.element_at(names, F.col("op")).alias("op"),
        F.col("db").alias("db_name"), F.col("table_name").alias("t_name"),
        _image_json(F.col("_json"), "$.before").alias("log_before"),
        _image_json(F.col("_json"), "$.after").alias("log_after"),
        F.col("ts_ms").cast("string").alias("ts"))


AUDIT_COLUMNS = ["id", "op", "db_name", "t_name", "log_before", "log_after", "ts"]


def latest_by_key(rows: DataFrame, key: str | list[str], order: str = "seq") -> DataFrame:
    """Keep, per key, the row with the largest ``order`` (an upsert's end state)."""
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in rows.columns if c not in keys]
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_r"))
    return agg.select(*keys, "_r.*")


# ---------------------------------------------------------------------------------------
# Routing rules
# ---------------------------------------------------------------------------------------

def _first_delivery(rule_changes: DataFrame) -> DataFrame:
    """Drop redelivered copies of a rule change (same text), keeping the first."""
    return rule_changes.groupBy("value").agg(F.min("seq").alias("seq")).select("seq", "value")


def rule_events(rule_changes: DataFrame) -> DataFrame:
    """Rule changes as events per source table: ``kind`` 'set' with the rule, or 'remove'.

    r, c and u set the image's source table; d removes it; an update whose ``before``
    names another source table also removes that one.
    """
    s = slim_envelopes(_first_delivery(rule_changes)).filter(F.col("op").isin("r", "c", "u", "d"))
    rule = F.struct(*[F.col("image")[f].alias(f) for f in RULE_FIELDS])
    main = F.struct(F.col("image")["source_table"].alias("source_table"),
                    F.when(F.col("op") == "d", F.lit("remove")).otherwise(F.lit("set")).alias("kind"),
                    rule.alias("rule"))
    null_rule = F.lit(None).cast(rule_struct_type())
    renamed = F.when((F.col("op") == "u") & F.col("before")["source_table"].isNotNull()
                     & (F.col("before")["source_table"] != F.col("image")["source_table"]),
                     F.array(F.struct(F.col("before")["source_table"].alias("source_table"),
                                      F.lit("remove").alias("kind"), null_rule.alias("rule"))))
    events = F.concat(F.coalesce(renamed, F.array().cast(f"array<{event_struct_type()}>")), F.array(main))
    out = s.select("seq", "ts_ms", F.explode(events).alias("e"))
    return out.select("seq", "ts_ms", "e.source_table", "e.kind", "e.rule").filter(F.col("source_table").isNotNull())


def rule_struct_type() -> str:
    return "struct<" + ",".join(f"{f}:string" for f in RULE_FIELDS) + ">"


def event_struct_type() -> str:
    return f"struct<source_table:string,kind:string,rule:{rule_struct_type()}>"


def routing_rule_state(rule_changes: DataFrame) -> DataFrame:
    """Current rule per source table after the whole rule stream, in ``seq`` order."""
    ev = rule_events(rule_changes)
    last = ev.groupBy("source_table").agg(F.max_by(F.struct("kind", "rule", "seq"), F.col("seq")).alias("_e"))
    last = last.filter(F.col("_e.kind") == "set")
    return last.select("source_table", *[F.col(f"_e.rule.{f}").alias(f) for f in RULE_FIELDS[1:]],
                       F.col("_e.seq").alias("seq"))


def rule_versions(rule_changes: DataFrame) -> DataFrame:
    """Rule versions per source table with their validity in change time.

    The rules at a time are what all rule changes made up to then give in ``seq`` order; a
    redelivered copy changes nothing.  So a change that arrives late, after a newer one made
    before it, has no say from then on: it is a version only until a larger ``seq`` was there.
    A version starting at ``valid_from`` (its change's ``ts_ms``) holds until the next one of
    the same source table.  'remove' versions carry no rule.
    """
    in_time = Window.partitionBy("source_table").orderBy("ts_ms", "seq")
    before = F.max("seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    ev = rule_events(rule_changes).withColumn("_before", before).filter(
        F.col("_before").isNull() | (F.col("seq") >= F.col("_before")))
    return ev.select("source_table", "kind", "rule", "seq", F.col("ts_ms").alias("valid_from"),
                     F.lead("ts_ms").over(in_time).alias("valid_to"))


def rules_in_force(changes: DataFrame, versions: DataFrame, time_col: str = "ts_ms") -> DataFrame:
    """Attach to each change the rule of its table in force at its time (inner: changes of
    tables without a rule then drop)."""
    v = broadcast_if_small(versions.filter(F.col("kind") == "set").select(
        F.col("source_table").alias("_src"), F.col("rule").alias("_rule"), "valid_from", "valid_to"))
    cond = ((F.col("table_name") == F.col("_src")) & (F.col(time_col) >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to"))))
    return changes.join(v, cond).drop("_src", "valid_from", "valid_to")


def table_lifecycle(rule_changes: DataFrame) -> DataFrame:
    """Create and drop actions on dimension tables, one row per action.

    r or c: create ``after.sink_table``; d: drop ``before.sink_table``; u: drop the old
    table, then create the new one (step 2), even under the same name.
    """
    s = slim_envelopes(rule_changes.select("seq", "value")).filter(F.col("op").isin("r", "c", "u", "d"))

    def act(step: int, action: str, table: Column) -> Column:
        return F.struct(F.lit(step).alias("step"), F.lit(action).alias("action"), table.alias("table_name"))

    acts = (F.when(F.col("op").isin("r", "c"), F.array(act(1, "create", F.col("after")["sink_table"])))
            .when(F.col("op") == "d", F.array(act(1, "drop", F.col("before")["sink_table"])))
            .otherwise(F.array(act(1, "drop", F.col("before")["sink_table"]),
                               act(2, "create", F.col("after")["sink_table"]))))
    return s.select("seq", F.explode(acts).alias("a"), "ts_ms").select(
        "seq", "a.step", "a.action", "a.table_name", "ts_ms")


def table_actions(rule_changes: DataFrame) -> DataFrame:
    """The creates and drops to carry out: those of ``table_lifecycle`` without redelivered
    rule changes, which would drop or create a table again."""
    return table_lifecycle(_first_delivery(rule_changes))


def last_drops(lifecycle: DataFrame) -> DataFrame:
    """Time of each table's last drop."""
    return (lifecycle.filter((F.col("action") == "drop") & F.col("table_name").isNotNull())
            .groupBy("table_name").agg(F.max("ts_ms").alias("_dropped_at")))


def existing_tables(actions: DataFrame) -> DataFrame:
    """``sink_table, created_ms`` of the tables that exist after all actions in ``seq`` order.

    A table is as old as the create that made it; creating one that exists does nothing.
    """
    order = Window.partitionBy("table_name").orderBy("seq", "step")
    made = (F.col("action") == "create") & (F.coalesce(F.lag("action").over(order), F.lit("drop")) == "drop")
    steps = actions.filter(F.col("table_name").isNotNull()).withColumn("_made", F.when(made, F.struct("seq", "step", "ts_ms")))
    last = steps.groupBy("table_name").agg(F.max_by("action", F.struct("seq", "step")).alias("_last"),
                                           F.max("_made").alias("_made"))
    return last.filter(F.col("_last") == "create").select(
        F.col("table_name").alias("sink_table"), F.col("_made.ts_ms").alias("created_ms"))


# ---------------------------------------------------------------------------------------
# Dimension store
# ---------------------------------------------------------------------------------------

DIM_CELL_COLUMNS = ["sink_table", "row_key", "field", "value", "seq", "ts_ms"]


def dim_cell_writes(captured: DataFrame, versions: DataFrame, prune_columns: bool = False) -> DataFrame:
    """Every cell write of ruled inserts, updates and snapshot reads: one row per field of
    ``after`` under row key ``after[sink_row_key]`` of the rule's ``sink_table``."""
    df = rules_in_force(captured.filter(F.col("op") != "d"), versions)
    df = df.withColumn("sink_table", F.col("_rule.sink_table")).withColumn(
        "row_key", F.element_at(F.col("after"), F.col("_rule.sink_row_key")))
    if prune_columns:
        keep = F.split(F.col("_rule.sink_columns"), ",")
        df = df.withColumn("after", F.map_filter("after", lambda k, v: F.array_contains(keep, k)))
    df = df.filter(F.col("row_key").isNotNull() & F.col("sink_table").isNotNull())
    return df.select("sink_table", "row_key", F.explode("after").alias("field", "value"), "seq", "ts_ms")


def dim_row_deletes(captured: DataFrame, versions: DataFrame) -> DataFrame:
    """Row deletes of ruled tables: ``before[sink_row_key]`` with the delete's seq."""
    df = rules_in_force(captured.filter(F.col("op") == "d"), versions)
    return df.select(F.col("_rule.sink_table").alias("sink_table"),
                     F.element_at(F.col("before"), F.col("_rule.sink_row_key")).alias("row_key"),
                     F.col("seq").alias("_deleted_seq")).filter(F.col("row_key").isNotNull()) \
        .groupBy("sink_table", "row_key").agg(F.max("_deleted_seq").alias("_deleted_seq"))


def undropped(cells: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """The cell writes that no later drop of their table took away."""
    df = cells.join(last_drops(lifecycle).withColumnRenamed("table_name", "sink_table"), "sink_table", "left")
    return df.filter(F.col("_dropped_at").isNull() | (F.col("ts_ms") >= F.col("_dropped_at"))).drop("_dropped_at")


def dim_state(cells: DataFrame, lifecycle: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """The dimension rows: per cell the write with the largest seq, without cells written
    before their table's last drop (or, with ``deletes``, before their row's delete)."""
    df = undropped(cells, lifecycle)
    if deletes is not None:
        df = df.join(deletes, ["sink_table", "row_key"], "left").filter(
            F.col("_deleted_seq").isNull() | (F.col("seq") > F.col("_deleted_seq")))
    latest = df.groupBy("sink_table", "row_key", "field").agg(F.max_by("value", "seq").alias("value"))
    return latest.groupBy("sink_table", "row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("cells"))


def dim_upsert(captured: DataFrame, rule_changes: DataFrame, apply_deletes: bool = False,
               prune_columns: bool = False) -> DataFrame:
    """The dimension store after the whole change stream (batch form)."""
    versions = rule_versions(rule_changes)
    cells = dim_cell_writes(captured, versions, prune_columns)
    deletes = dim_row_deletes(captured, versions) if apply_deletes else None
    return dim_state(cells, table_lifecycle(rule_changes), deletes)


def topic_messages(captured: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Ruled inserts and updates, addressed to their rule's sink table as topic."""
    df = rules_in_force(captured.filter(F.col("op") != "d"), rule_versions(rule_changes))
    return df.select("seq", F.col("_rule.sink_table").alias("topic"), "table_name",
                     F.col("op").alias("operation"), F.col("after").alias("data"))


def topic_payload(messages: DataFrame) -> Column:
    """The compact message text ``{"tableName", "operation", "data"}``."""
    return F.to_json(F.struct(F.col("table_name").alias("tableName"), "operation", "data"))


# ---------------------------------------------------------------------------------------
# Comment facts
# ---------------------------------------------------------------------------------------

COMMENT_FIELDS = ["id", "user_id", "nick_name", "sku_id", "spu_id", "order_id", "appraise", "comment_txt"]


def comment_rows(captured: DataFrame, table: str = "comment_info") -> DataFrame:
    """Product comments lifted into typed columns (any op)."""
    df = captured.filter(F.col("table_name") == table)
    ct = F.col("after")["create_time"]
    create_time = F.when(ct.rlike(r"^-?[0-9]+$"), ct.try_cast("bigint"))
    return df.select("seq", *[F.col("after")[f].alias(f) for f in COMMENT_FIELDS],
                     create_time.alias("create_time"), "ts_ms").withColumn(
        "create_ts", F.timestamp_seconds(F.floor(F.col("create_time") / 1000)))


def dim_field_versions(cells: DataFrame, lifecycle: DataFrame, sink_table: str, field: str) -> DataFrame:
    """Versions of one field of one dimension table with the time they stop being visible.

    Writes of the row's other fields come along with ``named`` false: they show that the row
    exists, also when the field was never written.

    A write at ``ts_ms`` is visible until the first drop of its table after it
    (``killed_at``, NULL if never dropped).  Both sides are small (one dimension's
    history and the rule changes), and they meet on an equi-join on the table name.
    """
    writes = cells.filter(F.col("sink_table") == sink_table).withColumns({
        "named": F.col("field") == field, "value": F.when(F.col("field") == field, F.col("value"))})
    drops = lifecycle.filter(F.col("action") == "drop").select(
        F.col("table_name").alias("sink_table"), F.col("ts_ms").alias("_drop_ts"))
    j = writes.join(drops, "sink_table", "left").withColumn(
        "_after", F.when(F.col("_drop_ts") > F.col("ts_ms"), F.col("_drop_ts")))
    return j.groupBy("row_key", "named", "value", "seq", "ts_ms").agg(F.min("_after").alias("killed_at"))


def dictionary_names(captured: DataFrame, table: str = "base_dic", code: str = "dic_code",
                     name: str = "dic_name") -> DataFrame:
    """Versions of the names in a dictionary table, straight from its change topic.

    As in ``dim_field_versions``, changes without the name show that the code exists.  Deletes
    are left out, so a code that once existed stays known."""
    rows = captured.filter((F.col("table_name") == table) & F.col("after")[code].isNotNull())
    return rows.select(F.col("after")[code].alias("row_key"), F.map_contains_key("after", name).alias("named"),
                       F.col("after")[name].alias("value"), "seq", "ts_ms", F.lit(None).cast("bigint").alias("killed_at"))


def enrich_with_dictionary(comments: DataFrame, versions: DataFrame, latest: tuple[str, ...] = ("vseq",),
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Each comment with the dictionary name of its rating code as the dictionary stood at
    the comment's change time.

    ``versions`` are the dictionary's ``dic_name`` writes with their visibility
    (``dim_field_versions``).  A comment at time t sees the writes of its code made at or
    before t and not dropped by t, and takes the one with the largest seq, or the last by the
    ``latest`` fields (``vts`` is the time of a write).  ``keep`` names further columns of the
    comments.  Each code's
    few versions are gathered into one array on the (size-checked, broadcast) dictionary
    side, so the comments are matched by a hash lookup and an array scan per row: the
    growing comment side is never shuffled.  Comments with an unknown or NULL code, or
    with no visible version of its row, drop; a row without a name gives a NULL name.
    """
    per_code = versions.groupBy(F.col("row_key").alias("appraise")).agg(
        F.collect_list(F.struct("named", F.col("seq").alias("vseq"), F.col("ts_ms").alias("vts"), "killed_at",
                                F.col("value").alias("name"))).alias("_versions"))
    c = comments.filter(F.col("appraise").isNotNull()).join(broadcast_if_small(per_code), "appraise")
    visible = F.filter("_versions", lambda v: (v["vts"] <= F.col("ts_ms"))
                       & (v["killed_at"].isNull() | (v["killed_at"] > F.col("ts_ms"))))
    best = F.array_max(F.transform(visible, lambda v: F.struct(*[v[f].alias(f) for f in ("named", *latest, "name")])))
    out = c.withColumn("_best", best).filter(F.col("_best").isNotNull())
    return out.select(*keep, "id", "user_id", "sku_id", "appraise", F.col("_best.name").alias("appraise_name"),
                      "comment_txt", "create_time")


FACT_COLUMNS = ["id", "user_id", "sku_id", "appraise", "appraise_name", "comment_txt", "create_time"]


# ---------------------------------------------------------------------------------------
# Dimension reads
# ---------------------------------------------------------------------------------------

def dim_lookup(dims: DataFrame, sink_table: str, keys: list[str] | None = None, n: int = 10,
               columns: list[str] | None = None) -> DataFrame:
    """Rows of one dimension table by row key, or its first ``n`` keys in text order,
    each with the table's row count; ``columns`` also shows those cells as columns."""
    t = dims.filter(F.col("sink_table") == sink_table)
    total = t.groupBy("sink_table").agg(F.count(F.lit(1)).alias("n_table_rows"))
    if keys is not None:
        rows = t.filter(F.col("row_key").isin(*keys))
    else:
        rows = t.orderBy("row_key").limit(n)
    out = rows.join(total, "sink_table").select("row_key", "cells", "n_table_rows")
    return out.select("*", *[F.col("cells")[c].alias(c) for c in (columns or [])])


def dim_delete_keys(dims: DataFrame, sink_table: str, keys: DataFrame) -> DataFrame:
    """A dimension table without the given row keys (``keys`` has a ``row_key`` column)."""
    t = dims.filter(F.col("sink_table") == sink_table).select("row_key", "cells")
    return t.join(keys.select("row_key").distinct(), "row_key", "left_anti")
