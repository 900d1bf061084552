import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from dunlin.operators import clickstream as cs

DAY1 = 1717171373669
DAY2 = DAY1 + 86_400_000


def _write(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()),
                      "value": pa.array([r[1] for r in rows], pa.string())})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _msg(mid, flag, ts):
    return json.dumps({"common": {"mid": mid, "is_new": flag}, "ts": ts, "page": {"page_id": "p"}})


def _env(op, table, after, ts, seq_db="shop_db", before=None):
    return json.dumps({"before": before, "after": after, "source": {"db": seq_db, "table": table},
                       "op": op, "ts_ms": ts})


def test_staged_batch_fanout_equals_plain(spark):
    raw = spark.createDataFrame([(1, _msg("a", "1", DAY1)), (2, _msg("a", "1", DAY2)), (3, "[1]")],
                                "seq bigint, value string")
    staged = sorted((r.route, r.seq, r.is_new, r.raw) for r in cs.log_fanout_staged(cs.parse_all(raw)).collect())
    plain = sorted((r.route, r.seq, r.is_new, r.raw) for r in cs.log_fanout(raw).collect())
    assert staged == plain
