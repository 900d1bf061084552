"""Change-data-capture jobs over the shop database's change topic (``db_changes``), the
routing-rule change stream (``rule_changes``) and the second change feed
(``row_change_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import cdc, histories
from dunlin.session import run_dir
from dunlin.sources.tables import read_table, spread, stage_table
from dunlin.sources.topics import topic_sink

def _captured(spark: SparkSession, data_dir: str, startup: str = "initial", database: str = "shop_db",
              tables: list[str] | None = None) -> DataFrame:
    return cdc.capture_changes(spread(read_table(spark, data_dir, "db_changes").select("seq", "value")),
                               database, tables, startup)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_changes").select("seq", "value")


def envelope_slim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule change envelopes reduced to the operation and the image that matters."""
    return cdc.slim_envelopes(_rules(spark, data_dir)).select("seq", "op", "image")


def routing_rule_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current routing rule per source table."""
    return cdc.routing_rule_state(_rules(spark, data_dir))


def dim_table_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and drop actions on dimension tables as rules change."""
    return cdc.table_lifecycle(_rules(spark, data_dir))


def topic_router_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route ruled inserts and updates to per-table topics as compact JSON messages."""
    out_dir = out_dir or run_dir(spark, "cdc_topics")
    msgs = cdc.topic_messages(_captured(spark, data_dir), _rules(spark, data_dir))
    topic_sink(msgs.select("topic", cdc.topic_payload(msgs).alias("value")).hint("rebalance", "topic"), out_dir)
    return msgs


def comment_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product comments lifted out of the change feed."""
    return cdc.comment_rows(_captured(spark, data_dir)).drop("ts_ms")


def user_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each shop user with the time in which it was valid."""
    users = histories.version_history(_captured(spark, data_dir), "user_info", ["user_level", "nick_name", "email"])
    return stage_table(users, out_dir or run_dir(spark, "user_versions"))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers and revenue per day."""
    return histories.daily_revenue(_captured(spark, data_dir))


def brand_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ratings per brand.

    The changes of the three tables are stored once they are parsed, since each table is read from them."""
    changes = _captured(spark, data_dir, tables=["comment_info", "sku_info", "base_trademark"])
    return histories.brand_ratings(stage_table(changes.select(*cdc.CAPTURE_COLUMNS), run_dir(spark, "brand_ratings")))


# Reference SQL (DuckDB) of the change jobs, used by the tests.
_CHANGES = r"""
WITH raw AS (SELECT seq, value, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
             FROM db_changes),
ok AS MATERIALIZED (SELECT * FROM raw WHERE coalesce(json_valid(t) AND try(json_type(t)) = 'OBJECT', false)),
env AS (
  SELECT seq, value, t, t ->> '$.op' AS op, t ->> '$.source.db' AS db, t ->> '$.source.table' AS table_name,
    CASE WHEN json_type(t, '$.before') = 'OBJECT' THEN json_transform(t -> '$.before', '"MAP(VARCHAR, VARCHAR)"') END
      AS "before",
    CASE WHEN json_type(t, '$.after') = 'OBJECT' THEN json_transform(t -> '$.after', '"MAP(VARCHAR, VARCHAR)"') END
      AS "after",
    CASE WHEN json_type(t, '$.ts_ms') IN ('UBIGINT', 'BIGINT') THEN (t ->> '$.ts_ms')::BIGINT END AS ts_ms
  FROM ok),
captured AS (SELECT * FROM env WHERE op IN ('r', 'c', 'u', 'd') AND table_name IS NOT NULL AND db = 'shop_db')
"""

CDC_CAPTURE_SQL = _CHANGES + 'SELECT seq, op, db, table_name, "before", "after", ts_ms FROM captured'

COMMENT_TABLE_EXTRACT_SQL = _CHANGES + """
SELECT seq, "after"['id'] AS id, "after"['user_id'] AS user_id, "after"['nick_name'] AS nick_name,
       "after"['sku_id'] AS sku_id, "after"['spu_id'] AS spu_id, "after"['order_id'] AS order_id,
       "after"['appraise'] AS appraise, "after"['comment_txt'] AS comment_txt,
       CASE WHEN regexp_full_match("after"['create_time'], '-?[0-9]+') THEN "after"['create_time']::BIGINT END
         AS create_time,
       make_timestamp(floor(CASE WHEN regexp_full_match("after"['create_time'], '-?[0-9]+')
                                 THEN "after"['create_time']::BIGINT END / 1000)::BIGINT * 1000000) AS create_ts
FROM captured WHERE table_name = 'comment_info'
"""

_RULES = r"""
WITH raw AS (SELECT seq, value, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
             FROM rule_changes),
ok AS MATERIALIZED (SELECT * FROM raw WHERE coalesce(json_valid(t) AND try(json_type(t)) = 'OBJECT', false)),
env AS (
  SELECT seq, value, t ->> '$.op' AS op,
    CASE WHEN json_type(t, '$.before') = 'OBJECT' THEN json_transform(t -> '$.before', '"MAP(VARCHAR, VARCHAR)"') END
      AS "before",
    CASE WHEN json_type(t, '$.after') = 'OBJECT' THEN json_transform(t -> '$.after', '"MAP(VARCHAR, VARCHAR)"') END
      AS "after",
    (t ->> '$.ts_ms')::BIGINT AS ts_ms
  FROM ok WHERE t ->> '$.op' IS NOT NULL)
"""

CDC_ENVELOPE_SLIM_SQL = _RULES + """
SELECT seq, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image FROM env
"""

DIM_TABLE_LIFECYCLE_SQL = _RULES + """
SELECT seq, 1 AS step, 'create' AS action, "after"['sink_table'] AS table_name, ts_ms FROM env WHERE op IN ('r', 'c')
UNION ALL SELECT seq, 1, 'drop', "before"['sink_table'], ts_ms FROM env WHERE op IN ('d', 'u')
UNION ALL SELECT seq, 2, 'create', "after"['sink_table'], ts_ms FROM env WHERE op = 'u'
"""

ROUTING_RULE_STATE_SQL = _RULES + """
, first AS (SELECT * FROM env WHERE seq IN (SELECT min(seq) FROM env GROUP BY value)),
events AS (
  SELECT seq, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image,
         CASE WHEN op = 'd' THEN 'remove' ELSE 'set' END AS kind,
         (CASE WHEN op = 'd' THEN "before" ELSE "after" END)['source_table'] AS source_table
  FROM first WHERE op IN ('r', 'c', 'u', 'd')
  UNION ALL
  SELECT seq, NULL, 'remove', "before"['source_table'] FROM first
  WHERE op = 'u' AND "before"['source_table'] IS NOT NULL AND "before"['source_table'] <> "after"['source_table']),
last AS (SELECT source_table, arg_max(struct_pack(kind := kind, image := image, seq := seq), seq) AS e
         FROM events WHERE source_table IS NOT NULL GROUP BY source_table)
SELECT source_table, e.image['sink_table'] AS sink_table, e.image['sink_family'] AS sink_family,
       e.image['sink_columns'] AS sink_columns, e.image['sink_row_key'] AS sink_row_key, e.seq AS seq
FROM last WHERE e.kind = 'set'
"""

ROW_CHANGE_FILTER_SQL = r"""
WITH raw AS (SELECT seq, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
             FROM row_change_feed),
ok AS MATERIALIZED (SELECT * FROM raw WHERE coalesce(json_valid(t) AND try(json_type(t)) = 'OBJECT', false))
SELECT seq, t ->> '$.table' AS table_name, t ->> '$.type' AS type,
       json_transform(t -> '$.data', '"MAP(VARCHAR, VARCHAR)"') AS data,
       CASE WHEN json_type(t, '$.ts') IN ('UBIGINT', 'BIGINT') THEN (t ->> '$.ts')::BIGINT END AS ts
FROM ok
WHERE t ->> '$.database' = 'shop_db' AND t ->> '$.type' IN ('insert', 'update', 'delete', 'bootstrap-insert')
  AND json_type(t, '$.data') = 'OBJECT' AND len(json_keys(t, '$.data')) > 0
"""

# The dimension store from the change history: rule versions in change time, the rule in
# force for each change, cell writes, and cells written before their table's last drop
# removed.
_DIMS = _CHANGES.replace("captured AS", "captured0 AS") + r""",
captured AS (SELECT * FROM captured0),
rraw AS (SELECT seq, trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t FROM rule_changes),
rok AS MATERIALIZED (SELECT * FROM rraw WHERE coalesce(json_valid(t) AND try(json_type(t)) = 'OBJECT', false)),
renv AS (
  SELECT seq, t ->> '$.op' AS op, (t ->> '$.ts_ms')::BIGINT AS ts_ms,
    CASE WHEN json_type(t, '$.before') = 'OBJECT' THEN json_transform(t -> '$.before', '"MAP(VARCHAR, VARCHAR)"') END
      AS "before",
    CASE WHEN json_type(t, '$.after') = 'OBJECT' THEN json_transform(t -> '$.after', '"MAP(VARCHAR, VARCHAR)"') END
      AS "after"
  FROM rok WHERE t ->> '$.op' IN ('r', 'c', 'u', 'd')),
revents AS (
  SELECT seq, ts_ms, CASE WHEN op = 'd' THEN 'remove' ELSE 'set' END AS kind,
         CASE WHEN op = 'd' THEN "before" ELSE "after" END AS rule,
         (CASE WHEN op = 'd' THEN "before" ELSE "after" END)['source_table'] AS src
  FROM renv
  UNION ALL
  SELECT seq, ts_ms, 'remove', NULL, "before"['source_table'] FROM renv
  WHERE op = 'u' AND "before"['source_table'] IS NOT NULL AND "before"['source_table'] <> "after"['source_table']),
versions AS (SELECT *, lead(ts_ms) OVER (PARTITION BY src ORDER BY ts_ms, seq) AS valid_to
             FROM revents WHERE src IS NOT NULL),
ruled AS (
  SELECT c.*, v.rule FROM captured c JOIN versions v
    ON v.src = c.table_name AND c.ts_ms >= v.ts_ms AND (v.valid_to IS NULL OR c.ts_ms < v.valid_to)
  WHERE v.kind = 'set'),
lifecycle AS (
  SELECT ts_ms, 'create' AS action, "after"['sink_table'] AS table_name FROM renv WHERE op IN ('r', 'c', 'u')
  UNION ALL SELECT ts_ms, 'drop', "before"['sink_table'] FROM renv WHERE op IN ('d', 'u')),
drops AS (SELECT table_name, max(ts_ms) AS dropped_at FROM lifecycle
          WHERE action = 'drop' AND table_name IS NOT NULL GROUP BY table_name),
cells AS (
  SELECT rule['sink_table'] AS sink_table, "after"[rule['sink_row_key']] AS row_key,
         unnest(map_keys("after")) AS field, unnest(map_values("after")) AS value, seq, ts_ms
  FROM ruled WHERE op <> 'd' AND "after" IS NOT NULL),
live AS (
  SELECT c.* FROM cells c LEFT JOIN drops d ON d.table_name = c.sink_table
  WHERE c.row_key IS NOT NULL AND c.sink_table IS NOT NULL AND (d.dropped_at IS NULL OR c.ts_ms >= d.dropped_at)),
latest AS (SELECT sink_table, row_key, field, arg_max_null(value, seq) AS value FROM live GROUP BY ALL),
dims AS (SELECT sink_table, row_key, map_from_entries(list(struct_pack(k := field, v := value))) AS cells
         FROM latest GROUP BY sink_table, row_key)
"""

DIM_UPSERT_SQL = _DIMS + "SELECT sink_table, row_key, cells FROM dims"

CDC_TOPIC_ROUTER_SQL = _DIMS + """
SELECT seq, rule['sink_table'] AS topic, table_name, op AS operation, "after" AS data FROM ruled WHERE op <> 'd'
"""

DIM_LOOKUP_SQL = _DIMS + """
SELECT row_key, cells, (SELECT count(*) FROM dims WHERE sink_table = 'dim_user_info') AS n_table_rows
FROM dims WHERE sink_table = 'dim_user_info' ORDER BY row_key LIMIT 10
"""

DIM_DELETE_KEYS_SQL = _DIMS + """
SELECT row_key, cells FROM dims WHERE sink_table = 'dim_user_info'
  AND row_key NOT IN (SELECT "before"['id'] FROM captured
                      WHERE table_name = 'user_info' AND op = 'd' AND "before"['id'] IS NOT NULL)
"""

COMMENT_FACT_ENRICHMENT_SQL = _DIMS + """
, dic AS (
  SELECT c.row_key, c.value, c.seq AS vseq, c.ts_ms AS vts,
         (SELECT min(l.ts_ms) FROM lifecycle l WHERE l.action = 'drop' AND l.table_name = 'dim_base_dic'
            AND l.ts_ms > c.ts_ms) AS killed_at
  FROM cells c WHERE c.sink_table = 'dim_base_dic' AND c.field = 'dic_name' AND c.row_key IS NOT NULL),
comments AS (
  SELECT seq, ts_ms, "after"['id'] AS id, "after"['user_id'] AS user_id, "after"['sku_id'] AS sku_id,
         "after"['appraise'] AS appraise, "after"['comment_txt'] AS comment_txt,
         CASE WHEN regexp_full_match("after"['create_time'], '-?[0-9]+') THEN "after"['create_time']::BIGINT END
           AS create_time
  FROM captured WHERE table_name = 'comment_info' AND "after"['appraise'] IS NOT NULL)
SELECT any_value(c.id) AS id, any_value(c.user_id) AS user_id, any_value(c.sku_id) AS sku_id,
       any_value(c.appraise) AS appraise, arg_max_null(d.value, d.vseq) AS appraise_name,
       any_value(c.comment_txt) AS comment_txt, any_value(c.create_time) AS create_time
FROM comments c JOIN dic d ON d.row_key = c.appraise AND d.vts <= c.ts_ms AND (d.killed_at IS NULL OR d.killed_at > c.ts_ms)
GROUP BY c.seq
"""


def _sorted_image(path: str) -> str:
    return f"""CASE WHEN json_type(t, '{path}') = 'OBJECT' THEN '{{' || coalesce(array_to_string(list_transform(
      list_sort(json_keys(t, '{path}')),
      lambda k: to_json(k) || ':' || json_extract(t, '{path}."' || k || '"')::VARCHAR), ','), '') || '}}' END"""


CDC_AUDIT_UPSERT_SQL = _CHANGES + f"""
, rows AS (
  SELECT seq,
    coalesce((CASE WHEN op = 'd' THEN "before" ELSE "after" END)['id'],
             (CASE WHEN op = 'd' THEN "before" ELSE "after" END)['dic_code']) || '_' || ts_ms::VARCHAR AS id,
    CASE op WHEN 'r' THEN 'READ' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END AS op,
    db AS db_name, table_name AS t_name, {_sorted_image('$.before')} AS log_before,
    {_sorted_image('$.after')} AS log_after, ts_ms::VARCHAR AS ts
  FROM captured)
SELECT id, arg_max_null(op, seq) AS op, arg_max_null(db_name, seq) AS db_name, arg_max_null(t_name, seq) AS t_name,
       arg_max_null(log_before, seq) AS log_before, arg_max_null(log_after, seq) AS log_after,
       arg_max_null(ts, seq) AS ts
FROM rows GROUP BY id
"""
