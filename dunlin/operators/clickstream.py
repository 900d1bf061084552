"""Click-log cleaning, flag repair and splitting.

Every function here is a projection, filter or explode, so it works on batch and
streaming DataFrames alike; the only shuffles are the per-device anchor aggregate of
``visitor_flag_repair`` (a partial aggregate, so a device sending a third of all
messages still pre-aggregates on the map side) and the small reports.  A message is
parsed once with ``from_json`` into maps of text; numbers keep the text that they have in the
message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.jsonx import (fraction_texts, has_key, is_json_object, keep_fractions, object_elements,
                                    parsed_once, strip_ws)
from dunlin.functions.timex import CHINA, epoch_ms_auto, event_time_columns, local_date, local_time

LOG_SCHEMA = ("common map<string,string>, start map<string,string>, page map<string,string>, "
              "err map<string,string>, displays array<map<string,string>>, "
              "actions array<map<string,string>>, ts double")
_MAPS, _LISTS = ("common", "start", "page", "err"), ("displays", "actions")
_PARTS = _MAPS + _LISTS


def _parse(messages: DataFrame, valid: Column) -> DataFrame:
    """Add ``_m``, the parts of the messages with text ``_text`` that are ``valid``, and
    ``_json``, the text that they were read from."""
    marked = messages.withColumn("_json", F.when(valid, keep_fractions(F.col("_text"))))
    return marked.withColumn("_m", F.from_json("_json", LOG_SCHEMA))


def _message_parts() -> list[Column]:
    """The parts of a parsed message, its ``ts`` in whole epoch milliseconds (NULL unless a
    JSON number), and ``mid``, the device id when it is text."""
    mid = F.col("_m.common")["mid"]
    ts = F.coalesce("_m.ts", F.when(F.col("_json") != F.col("_text"), F.from_json("_text", "ts double")["ts"]))
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("_text"), "$.common.mid", "variant"))
    return [*[fraction_texts(F.col(f"_m.{c}")).alias(c) for c in _MAPS],
            *[object_elements(F.col(f"_m.{c}"), F.col("_json"), c).alias(c) for c in _LISTS],
            F.when(F.abs(ts) < 2.0 ** 63, ts.cast("bigint")).alias("ts"),
            F.when(F.coalesce(kind == "STRING", F.lit(True)), mid).alias("mid")]


def classify_json(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_text`` (the value without surrounding white space) and ``_valid`` (it is
    exactly one JSON object).  NULL values are kept with ``_valid`` False."""
    return df.withColumn("_text", strip_ws(F.col(value_col))).withColumn("_valid", is_json_object(F.col("_text")))


def json_quarantine(df: DataFrame, on_error: str = "quarantine", value_col: str = "value") -> DataFrame:
    """Route each non-NULL message to 'valid' or 'dirty'; dirty text stays unchanged.

    ``on_error``: 'quarantine' keeps both routes, 'drop' keeps valid rows only, 'fail'
    raises when any dirty message exists (this runs a count, so use it on batch input).
    """
    out = classify_json(df.filter(F.col(value_col).isNotNull()), value_col)
    out = out.withColumn("route", F.when(F.col("_valid"), F.lit("valid")).otherwise(F.lit("dirty")))
    if on_error == "drop":
        out = out.filter(F.col("_valid"))
    elif on_error == "fail":
        bad = out.filter(~F.col("_valid")).limit(1).count()
        if bad:
            raise ValueError("dirty messages in the log input")
    elif on_error != "quarantine":
        raise ValueError(f"unknown on_error: {on_error}")
    return out.drop("_text", "_valid")


def parse_logs(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid messages only, with their top-level parts parsed:
    ``common, start, page, err`` (maps), ``displays, actions`` (arrays of maps),
    ``ts`` (NULL when missing or not a number) and ``mid`` (NULL when missing or not text)."""
    v = classify_json(df, value_col).filter(F.col("_valid"))
    return parsed_once(_parse(v, F.lit(True)), *_message_parts()).drop("_m", "_json", "_valid")


def time_normalize(logs: DataFrame, zone: str = CHINA) -> DataFrame:
    """Uniform time columns for messages with a numeric ``ts`` (epoch ms, as given)."""
    df = logs.filter(F.col("ts").isNotNull())
    cols = event_time_columns(F.col("ts"), zone)
    return df.select("seq", F.col("ts").alias("ts_ms"), *[c.alias(n) for n, c in cols.items()])


def day_calendar(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Every ``yyyyMMdd`` day from ``first`` to ``last`` inclusive; none if reversed."""
    lo = F.to_date(F.lit(str(first)), "yyyyMMdd")
    hi = F.to_date(F.lit(str(last)), "yyyyMMdd")
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("_d")).select(
        F.date_format("_d", "yyyyMMdd").cast("int").alias("day_key"))


def daily_counts(normalized: DataFrame, calendar: DataFrame) -> DataFrame:
    """Messages per calendar day, 0 for days without any, and a gap flag."""
    counts = normalized.groupBy("day_key").agg(F.count(F.lit(1)).alias("n_messages"))
    df = calendar.join(counts, "day_key", "left")
    n = F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint")
    return df.select("day_key", n.alias("n_messages"), (n == 0).alias("is_gap"))


def shard_of(key: Column, n: int = 128, hot_keys: list[str] | tuple[str, ...] = ()) -> Column:
    """Storage shard of a key: the last three hex digits of its MD5, mod ``n``, as four
    digits; the i-th hot key (matched in lower case) gets its own shard 9001 + i - 1."""
    base = F.lpad(F.pmod(F.conv(F.substring(F.md5(key), -3, 3), 16, 10).cast("int"), F.lit(n)).cast("string"), 4, "0")
    if not hot_keys:
        return base
    hot = F.array(*[F.lit(h.lower()) for h in hot_keys])
    pos = F.array_position(hot, F.lower(key))
    return F.when(pos > 0, (F.lit(9000) + pos).cast("string")).otherwise(base)


def device_shards(logs: DataFrame, n: int = 128, hot_keys: tuple[str, ...] = ("mid_100",)) -> DataFrame:
    """Messages with a device id, tagged with their shard."""
    return logs.filter(F.col("mid").isNotNull()).withColumn("shard", shard_of(F.col("mid"), n, hot_keys))


def shard_load(sharded: DataFrame) -> DataFrame:
    """Messages and distinct devices per shard."""
    return sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n_messages"),
                                        F.count_distinct("mid").alias("n_devices"))


def version_key(vc: Column) -> Column:
    """A sortable key of a dotted version: one leading 'v' or 'V' dropped, parts as
    integers, trailing zero parts removed (so 1.10 ties 1.10.0).  NULL when a part is not
    an integer."""
    body = F.regexp_replace(vc, r"^[vV]", "")
    parts = F.split(body, r"\.")
    nums = F.transform(parts, lambda p: F.when(p.rlike(r"^[0-9]+$"), p.try_cast("decimal(38,0)")))
    ok = F.forall(nums, lambda x: x.isNotNull())
    nonzero = F.array_position(F.transform(F.reverse(nums), lambda x: x != 0), True)
    keep = F.when(nonzero > 0, F.size(nums) - nonzero + 1).otherwise(F.lit(0))
    return F.when(ok, F.slice(nums, 1, keep))


def latest_version(df: DataFrame, group: str, version: str, order: str = "seq") -> DataFrame:
    """Highest version per group; ties go to the smallest ``order``.  ``n_messages`` counts
    every row of the group.  Groups without a usable version have no row."""
    key = version_key(F.col(version))
    g = df.groupBy(group).agg(
        F.max_by(F.when(key.isNotNull(), F.col(version)),
                 F.when(key.isNotNull(), F.struct(key.alias("k"), (-F.col(order)).alias("o")))).alias("latest"),
        F.count(F.lit(1)).alias("n_messages"))
    return g.filter(F.col("latest").isNotNull())


def app_versions(logs: DataFrame) -> DataFrame:
    """Highest app version per phone brand."""
    df = logs.select("seq", F.col("common")["ba"].alias("brand"), F.col("common")["vc"].alias("vc"))
    df = df.filter(F.col("brand").isNotNull() & F.col("vc").isNotNull())
    return latest_version(df, "brand", "vc").select("brand", F.col("latest").alias("latest_vc"), "n_messages")


def day_buckets(df: DataFrame, zone: str = CHINA, value_col: str = "value") -> DataFrame:
    """Day folder of every raw line by its own event time.

    For a JSON object, t = top-level ts (0 if missing); below 10^10 it is seconds, else
    milliseconds; bucket = 'day=' + yyyyMMdd in ``zone``.  A NULL or non-object value, or
    a ts that is no number, goes to 'error_bucket'.
    """
    c = classify_json(df, value_col)
    number = F.from_json(F.col("_text"), "ts double")["ts"]
    ts = F.when(F.abs(number) < 2.0 ** 63, number.cast("bigint"))
    present = has_key(F.col("_text"), "ts")
    t = F.when(present, ts).otherwise(F.lit(0).cast("bigint"))
    day = F.date_format(local_time(epoch_ms_auto(t), zone), "yyyyMMdd")
    ok = F.col("_valid") & t.isNotNull()
    bucket = F.when(ok, F.concat(F.lit("day="), day)).otherwise(F.lit("error_bucket"))
    return c.withColumn("bucket", bucket).drop("_text", "_valid")


def first_visit_days(logs: DataFrame, zone: str = CHINA) -> DataFrame:
    """The date that each device's first message (in ``seq`` order) fixes, as ``mid,
    first_day``: its own date when it says '1', else the day before."""
    day = local_date(F.col("ts"), zone)
    first = F.when(F.col("common")["is_new"] == "1", day).otherwise(F.date_sub(day, 1))
    return logs.filter(F.col("mid").isNotNull() & F.col("ts").isNotNull()).groupBy("mid").agg(
        F.min_by(first, F.col("seq")).alias("first_day"))


def visitor_flag_repair(logs: DataFrame, zone: str = CHINA, first_days: DataFrame | None = None) -> DataFrame:
    """Repair ``is_new`` from a per-device first-visit date.

    A '1' becomes '0' when its date differs from the device's; other values pass
    unchanged.  ``first_days`` holds the dates known so far, by default those of ``logs``
    itself.  They are one pre-aggregated row per device, joined back to the messages; AQE
    splits a hot device on the join.
    """
    days = first_visit_days(logs, zone) if first_days is None else first_days
    df = logs.filter(F.col("mid").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "is_new_raw", F.col("common")["is_new"]).join(days, "mid")
    known = F.when(local_date(F.col("ts"), zone) == F.col("first_day"), "1").otherwise("0")
    return df.withColumn("is_new", F.when(F.col("is_new_raw") == "1", known).otherwise(
        F.col("is_new_raw"))).drop("first_day")


def error_records(logs: DataFrame, whole_record: bool = False) -> DataFrame:
    """The ``err`` object of every message that has one.  With ``whole_record`` the error
    output carries the whole message text instead (the record keeps its ``err``)."""
    errs = logs.filter(F.col("err").isNotNull())
    if whole_record:
        return errs.select("seq", F.col("_text").alias("record"), "ts")
    return errs.select("seq", "err", "ts")


def start_records(logs: DataFrame) -> DataFrame:
    """App-start messages, without their error part."""
    return logs.filter(F.col("start").isNotNull()).select("seq", "common", "start", "ts")


def display_records(logs: DataFrame) -> DataFrame:
    """One row per displayed item of a non-start message, with the page context."""
    df = logs.filter(F.col("start").isNull())
    return df.select("seq", F.posexplode("displays").alias("pos", "display"), "common", "page", "ts") \
        .select("seq", F.col("pos").cast("int"), "common", "page", "display", "ts")


def action_records(logs: DataFrame) -> DataFrame:
    """One row per user action of a non-start message, with the page context (the
    message's own ``ts`` is not carried; each action has its own)."""
    df = logs.filter(F.col("start").isNull())
    return df.select("seq", F.posexplode("actions").alias("pos", "action"), "common", "page") \
        .select("seq", F.col("pos").cast("int"), "common", "page", "action")


def page_records(logs: DataFrame) -> DataFrame:
    """Every non-start message, without errors, displays and actions."""
    return logs.filter(F.col("start").isNull()).select("seq", "common", "page", "ts")


FANOUT_SPEC = "route string, seq bigint, pos int, is_new string, body map<string,string>, raw string"


_RECORD = "struct<route:string,pos:int,body:map<string,string>>"


def _route_records() -> Column:
    """The route records of one clean message: 'error' per err object; 'start' when start
    is present; otherwise one 'page' record plus one per display and per action."""

    def rec(route: str, pos: Column, body: Column) -> Column:
        return F.struct(F.lit(route).alias("route"), pos.cast("int").alias("pos"), body.alias("body"))

    no_pos = F.lit(None).cast("int")
    err = F.when(F.col("err").isNotNull(), F.array(rec("error", no_pos, F.col("err"))))
    start = F.when(F.col("start").isNotNull(), F.array(rec("start", no_pos, F.col("start"))))
    page = F.array(rec("page", no_pos, F.col("page")))
    disp = F.transform(F.coalesce(F.col("displays"), F.array().cast("array<map<string,string>>")),
                       lambda d, i: rec("display", i, d))
    act = F.transform(F.coalesce(F.col("actions"), F.array().cast("array<map<string,string>>")),
                      lambda a, i: rec("action", i, a))
    empty = F.array().cast(f"array<{_RECORD}>")
    rest = F.when(F.col("start").isNotNull(), start).otherwise(F.concat(page, disp, act))
    return F.concat(F.coalesce(err, empty), rest)


def fanout_clean(repaired: DataFrame) -> DataFrame:
    """Route repaired clean messages to error, start, display, action and page rows.

    One ``explode`` of an array of tagged records per message (no union of separate
    scans).
    """
    out = repaired.select("seq", "is_new", F.explode(_route_records()).alias("r"))
    return out.select(F.col("r.route").alias("route"), "seq", F.col("r.pos").alias("pos"), "is_new",
                      F.col("r.body").alias("body"), F.lit(None).cast("string").alias("raw"))


def log_fanout(raw: DataFrame, zone: str = CHINA) -> DataFrame:
    """The whole click-log job in batch: quarantine, repair the flag, split."""
    return log_fanout_staged(parse_all(raw), zone)


def parse_all(raw: DataFrame, *extra: Column) -> DataFrame:
    """Every non-NULL message parsed once: ``clean`` (a JSON object with a text device id
    and a numeric ts), the parsed parts for valid messages, and the raw text kept only for
    the others.  Written as a stage table, it lets several outputs read the columns they
    need instead of parsing the text again.  ``extra`` columns are made from ``value``."""
    c = classify_json(raw.filter(F.col("value").isNotNull()))
    df = _parse(c, F.col("_valid")).select("seq", "value", *_message_parts())
    clean = F.col("mid").isNotNull() & F.col("ts").isNotNull()
    return df.select("seq", "mid", *_PARTS, "ts", clean.alias("clean"), F.when(~clean, F.col("value")).alias("raw"),
                     *extra)


def log_fanout_staged(parsed: DataFrame, zone: str = CHINA, first_days: DataFrame | None = None) -> DataFrame:
    """The click-log job over a ``parse_all`` stage: the flag repair reads four columns of
    the clean rows, and the outputs are built without parsing again."""
    clean = parsed.filter(F.col("clean"))
    repaired = visitor_flag_repair(clean, zone, first_days)
    dirty = parsed.filter(~F.col("clean")).select(
        F.lit("dirty").alias("route"), "seq", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("is_new"), F.lit(None).cast("map<string,string>").alias("body"), "raw")
    return fanout_clean(repaired).unionByName(dirty)


def _json_number(message: Column, path: str) -> Column:
    """A JSON number inside a parsed message as a double; NULL for text and other values."""
    kind = F.schema_of_variant(F.try_variant_get(message, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(message, path, "double"))


def cart_adds(raw: DataFrame, window_ms: int = 3_600_000, zone_hours: int = 8) -> DataFrame:
    """``window_ms, uid``: who put something in the cart in which window, each once.

    Only messages with actions and without an app start count.  The first action gives the
    time of the whole message; windows follow each other from midnight at the given offset.
    """
    valid = classify_json(raw.filter(F.col("value").isNotNull())).filter("_valid")
    m = valid.select(F.try_parse_json("_text").alias("m"), F.from_json(
        "_text", "start map<string,string>")["start"].alias("start"))
    ts = _json_number(F.col("m"), "$.actions[0].ts")
    uid = F.try_variant_get("m", "$.common.uid", "variant")
    actions = F.try_variant_get("m", "$.actions", "array<variant>")
    added = F.exists(actions, lambda a: F.coalesce(
        F.to_json(F.try_variant_get(a, "$.action_id", "variant")) == '"cart_add"', F.lit(False)))
    found = m.filter(F.col("start").isNull() & added).select(
        F.when(ts == F.floor(ts), ts.cast("bigint")).alias("ts"),
        F.when(F.schema_of_variant(uid) == "STRING", uid.cast("string")).alias("uid")).filter(
        "ts is not null and uid is not null")
    offset = zone_hours * 3_600_000
    start = F.floor((F.col("ts") + offset) / window_ms).cast("bigint") * window_ms - offset
    return found.select(start.alias("window_ms"), "uid").distinct()


def channel_traffic(logs: DataFrame, zone: str = CHINA) -> DataFrame:
    """Page views, visitors, new visitors, sessions and time spent per day and download channel.

    ``logs`` are messages parsed by ``parse_all``, with a digest of their text as ``copy``:
    resent copies of a message count once.  All distinct counts come from one chain of sums,
    per session, per device, per channel, so no row is copied for a second distinct count.
    """
    pages = visitor_flag_repair(logs.filter("clean"), zone).filter(F.col("start").isNull() & F.col("page").isNotNull())
    stay = F.col("page")["during_time"].try_cast("decimal(30,3)")
    views = pages.select(
        "copy", "mid", F.date_format(local_date(epoch_ms_auto(F.col("ts")), zone), "yyyy-MM-dd").alias("day"),
        F.col("common")["ch"].alias("channel"), F.col("common")["sid"].alias("sid"),
        (F.col("is_new") == "1").alias("new"), stay.alias("stay")).dropDuplicates(["copy"])
    sessions = views.groupBy("day", "channel", "mid", "sid").agg(
        F.count("*").alias("views"), F.max("new").alias("new"), F.sum("stay").alias("stay"))
    devices = sessions.groupBy("day", "channel", "mid").agg(
        F.sum("views").alias("views"), F.max("new").alias("new"), F.count("sid").alias("sessions"), F.sum("stay").alias("stay"))
    return devices.groupBy("day", "channel").agg(
        F.sum("views").alias("page_views"), F.count("*").alias("visitors"), F.count_if("new").alias("new_visitors"),
        F.sum("sessions").alias("sessions"), F.coalesce(F.sum("stay"), F.lit(0)).cast("bigint").alias("stay_ms"))


def arrival_lateness(raw: DataFrame, delay_ms: int = 5000, zone: str = CHINA) -> DataFrame:
    """Per event day: messages with an integer ts, how many arrived more than ``delay_ms``
    after their own event time (what a watermark with that delay would call late), and
    the largest lateness in seconds.  ``raw`` has ``seq, value, arrival_ts``."""
    logs = parse_logs(raw.filter(F.col("value").isNotNull())).filter(F.col("ts").isNotNull())
    late_us = F.unix_micros(F.col("arrival_ts")) - F.col("ts") * 1000
    df = logs.select(event_time_columns(F.col("ts"), zone)["day_key"].alias("day_key"), late_us.alias("_late"))
    return df.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("_late") > delay_ms * 1000).alias("n_late"),
        (F.max("_late") / 1_000_000.0).alias("max_late_s"))
