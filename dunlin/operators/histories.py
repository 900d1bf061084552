"""Present rows and version histories of source tables, from their change feed.

All functions take captured changes (``cdc.capture_changes``).  Changes are ordered by
``ts_ms``, then ``seq``, so replayed messages and late arrivals do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.timex import local_date
from dunlin.functions.wire import decimal_of_base64

DAY_MS = 86_400_000
WHOLE = r"^-?[0-9]+\z"


def keyed_changes(captured: DataFrame, table: str, key: str = "id") -> DataFrame:
    """The changes of one table with ``row_id``: the key in ``after``, or in ``before`` for
    deletes.  Changes without it drop."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return captured.filter(F.col("table_name") == table).withColumn("row_id", image[key]).filter("row_id is not null")


def current_rows(captured: DataFrame, table: str, fields: list[str], key: str = "id") -> DataFrame:
    """``row_id`` and the given fields, as text, of each row that the table has now.

    A row is the ``after`` image of its latest change; a deleted row is gone.  Changes are
    aggregated before they move, so a row with very many changes is no special case.
    """
    changes = keyed_changes(captured, table, key)
    image = F.struct("op", *[F.col("after")[f].alias(f) for f in fields])
    latest = changes.groupBy("row_id").agg(F.max_by(image, F.struct("ts_ms", "seq")).alias("_row"))
    return latest.filter("_row.op <> 'd'").select("row_id", *[f"_row.{f}" for f in fields])


def version_history(captured: DataFrame, table: str, fields: list[str], key: str = "id",
                    slice_ms: int = DAY_MS) -> DataFrame:
    """Every version of each row with the time in which it was valid.

    Returns ``id, version, valid_from, valid_to`` and the fields as text.  Each insert, update
    or snapshot read opens a version that the row's next change ends (``valid_to`` NULL: still
    valid); a delete only ends one.  A field that an image lacks keeps its value from the
    version before; a field given as NULL is NULL.  Copies of a message count once.

    A row's changes are numbered and filled up by time slice, and the slices are then linked by
    one small row each, so no task goes through all changes of a busy row.
    """
    once = keyed_changes(captured, table, key).filter("ts_ms is not null").groupBy(F.sha2("value", 256)).agg(
        F.min_by(F.struct("row_id", "op", "after", "ts_ms", "seq"), "seq").alias("_c")).select("_c.*")
    opens = F.col("op") != "d"
    given = {f: F.when(opens & F.map_contains_key("after", f), F.struct(F.col("after")[f].alias("v"))) for f in fields}
    changes = once.select("row_id", "op", "ts_ms", "seq", F.floor(F.col("ts_ms") / slice_ms).alias("slice"),
                          *[c.alias(f"_{f}") for f, c in given.items()])

    order = F.struct("ts_ms", "seq")
    slices = changes.groupBy("row_id", "slice").agg(
        F.min("ts_ms").alias("_first"), F.count_if(opens).alias("_n"),
        *[F.max_by(f"_{f}", F.when(F.col(f"_{f}").isNotNull(), order)).alias(f"_last_{f}") for f in fields])
    by_slice = Window.partitionBy("row_id").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    linked = slices.select(
        "row_id", "slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_slice).alias("_next"),
        *[F.last(f"_last_{f}", ignorenulls=True).over(earlier).alias(f"_carried_{f}") for f in fields])

    inside = Window.partitionBy("row_id", "slice").orderBy("ts_ms", "seq")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = changes.select(
        "row_id", "slice", "op", F.col("ts_ms").alias("valid_from"), F.lead("ts_ms").over(inside).alias("_to"),
        F.count_if(opens).over(so_far).alias("_at"),
        *[F.last(f"_{f}", ignorenulls=True).over(so_far).alias(f"_{f}") for f in fields]).filter(opens)
    return filled.join(linked, ["row_id", "slice"]).select(
        F.col("row_id").alias("id"), (F.col("_before") + F.col("_at")).cast("bigint").alias("version"), "valid_from",
        F.coalesce("_to", "_next").alias("valid_to"),
        *[F.coalesce(f"_{f}", f"_carried_{f}")["v"].alias(f) for f in fields])


def epoch_day(text: Column) -> Column:
    """``yyyy-MM-dd`` at UTC+8 of epoch milliseconds given as text; NULL if they are no whole number."""
    return F.date_format(local_date(F.when(text.rlike(WHOLE), text.try_cast("bigint"))), "yyyy-MM-dd")


def daily_revenue(captured: DataFrame) -> DataFrame:
    """Orders, buyers and exact revenue per day of order creation, each order as it is now.

    Amounts arrive as base64 text of a whole number of cents; orders whose amount cannot be
    read count, but add nothing to the revenue."""
    orders = current_rows(captured, "order_info", ["create_time", "user_id", "total_amount"])
    amount = decimal_of_base64(F.col("total_amount"), 2)
    days = orders.select(epoch_day(F.col("create_time")).alias("day"), "user_id", amount.alias("amount"))
    return days.groupBy("day").agg(
        F.count("*").alias("n_orders"), F.count_distinct("user_id").alias("n_buyers"),
        F.coalesce(F.sum(F.col("amount").cast("decimal(28,2)")), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
        F.count_if(F.col("amount").isNull()).alias("n_unreadable"))


def brand_ratings(captured: DataFrame, good: str = "1201", neutral: str = "1202", bad: str = "1203") -> DataFrame:
    """Comments per brand by rating code, from the present comments, products and brands.

    Comments are counted per product before the joins, so a product with a third of all
    comments is one row.  Those without a known brand form one row without ``tm_id``."""
    codes = {"n_good": good, "n_neutral": neutral, "n_bad": bad}
    per_product = current_rows(captured, "comment_info", ["sku_id", "appraise"]).groupBy("sku_id").agg(
        F.count("*").alias("n_comments"), *[F.count_if(F.col("appraise") == c).alias(n) for n, c in codes.items()])
    products = current_rows(captured, "sku_info", ["tm_id"]).select(F.col("row_id").alias("sku_id"), "tm_id")
    brands = current_rows(captured, "base_trademark", ["tm_name"]).select(F.col("row_id").alias("tm_id"), "tm_name")
    known = products.join(brands, "tm_id")
    rated = per_product.join(known, "sku_id", "left").groupBy("tm_id", "tm_name").agg(
        *[F.sum(c).alias(c) for c in ("n_comments", *codes)])
    return rated.withColumn("good_share", F.try_divide("n_good", F.col("n_good") + F.col("n_neutral") + F.col("n_bad")))
