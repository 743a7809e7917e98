"""What a shopper did with one product over time: seen, put in the cart, bought, and at which price.

Events are grouped by user and product, so even a very busy user is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import CART, DEFAULT_WINDOW, PURCHASE, VIEW, WindowSpec
from cartlens.functions.time import utc_day, window_start_of
from cartlens.operators.windows import GROUP_KEYS

PAIR = ("user_id", "product_id")


def shopping_funnel(events: DataFrame, hours: int = 24) -> DataFrame:
    """(day, viewed, carted, bought): products seen that day, put in the cart after, then bought.

    Counts user and product pairs. A view leads to the first cart event from then on, and that
    to the first purchase from then on; both count within ``hours`` of the view. Two
    running minima over a pair's events, latest first, find these without a join.
    """
    kind = F.col("event_type")
    acts = (
        events.where(F.col("event_ts").isNotNull() & kind.isin(VIEW, CART, PURCHASE))
        .where((F.col("user_id") != "") & (F.col("product_id") != ""))
        .select(*PAIR, "event_type", "event_ts")
        .distinct()
    )
    # Events of the same moment count as in order, so each sees those of its own moment too.
    onward = Window.partitionBy(*PAIR).orderBy(F.desc("event_ts")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bought = acts.withColumn("bought_at", F.min(F.when(kind == PURCHASE, F.col("event_ts"))).over(onward))
    in_cart = kind == CART
    led = bought.withColumn("carted_at", F.min(F.when(in_cart, F.col("event_ts"))).over(onward)).withColumn(
        "bought_at", F.min(F.when(in_cart, F.col("bought_at"))).over(onward)
    )
    limit = F.col("event_ts") + F.expr(f"INTERVAL {hours} HOURS")
    views = led.where(kind == VIEW).groupBy(utc_day("event_ts").alias("day"), *PAIR).agg(
        F.max(F.coalesce(F.col("carted_at") <= limit, F.lit(False))).alias("carted"),
        F.max(F.coalesce(F.col("bought_at") <= limit, F.lit(False))).alias("bought"),
    )
    return views.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("bought")
    )


def price_since_view(events: DataFrame, *, window: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Each cart line beside the last priced view of its product by the same user, and its fate.

    ``events`` are log lines with ``event_ts`` and ``price_cents``. Views and cart lines are put
    in one order, and each cart line takes the last view before it, so no line meets all
    others. ``abandoned`` tells that the line's window, user and session have no purchase.
    """
    kind = F.col("event_type")
    timed = events.where(F.col("event_ts").isNotNull())
    seen = (kind == VIEW) & F.col("price_cents").isNotNull()
    lines = timed.where((kind == CART) | seen).select(
        "log_line", *GROUP_KEYS, "product_id", "event_type", "event_ts", "price_cents"
    )
    earlier = Window.partitionBy(*PAIR, "apart").orderBy("event_ts", "log_line").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Lines without an id match nothing, and are spread instead of grouped.
    unnamed = (F.col("user_id") == "") | (F.col("product_id") == "")
    view = F.when(kind == VIEW, F.struct("event_ts", "price_cents"))
    priced = lines.withColumn("apart", F.when(unnamed, F.col("log_line"))).withColumn(
        "view", F.last(view, ignorenulls=True).over(earlier)
    )
    start = window_start_of("event_ts", window.size_seconds).alias("window_start")
    buyers = timed.where(kind == PURCHASE).select(start, *GROUP_KEYS).distinct().withColumn("sold", F.lit(True))
    carts = priced.where(kind == CART).select("*", start).join(buyers, ["window_start", *GROUP_KEYS], "left")
    return carts.select(
        "log_line",
        "product_id",
        F.col("view.event_ts").alias("viewed_at"),
        F.col("view.price_cents").alias("view_price"),
        F.col("price_cents").alias("cart_price"),
        (F.col("price_cents") - F.col("view.price_cents")).cast("decimal(18,2)").alias("price_change"),
        F.col("sold").isNull().alias("abandoned"),
    )
