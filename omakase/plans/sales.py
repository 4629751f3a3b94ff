"""Orders set against the units sold in them, the month's close and the kitchen's load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import canonical_channel, double_ratio, item_name, month_text
from omakase.operators.versions import current_orders
from omakase.plans import sqltext as q

SUM_OF_MONEY = "decimal(28,2)"

SALES_FACTS_SQL = rf"""
WITH o AS (SELECT c.*, d.segment FROM ({q.current_orders()}) c LEFT JOIN diners d USING (customer_id)),
u AS (SELECT order_id, {q.item_name("item")} AS item, count(*) AS units, coalesce(sum(unit_price), 0) AS list_value,
             coalesce(sum(gross_profit), 0) AS gross_profit
      FROM order_items GROUP BY ALL),
j AS (SELECT o.order_id, u.item, ordered_at, {q.canonical_channel("channel")} AS channel, customer_id, segment,
             coalesce(units, 0) AS units, coalesce(list_value, 0) AS list_value, coalesce(gross_profit, 0) AS gross_profit,
             CAST(revenue * 100 AS HUGEINT) AS cents,
             CASE WHEN u.order_id IS NULL THEN 1
                  WHEN sum(list_value) OVER (PARTITION BY o.order_id) = 0 THEN units
                  ELSE CAST(list_value * 100 AS HUGEINT) END AS weight
      FROM o LEFT JOIN u USING (order_id)),
p AS (SELECT *, cents * weight AS part, sum(weight) OVER (PARTITION BY order_id)::HUGEINT AS whole FROM j),
f AS (SELECT *, ((part % whole) + whole) % whole AS rest FROM p),
s AS (SELECT *, (part - rest) // whole AS share FROM f),
r AS (SELECT *, cents - sum(share) OVER (PARTITION BY order_id) AS missing,
             row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, item) AS turn FROM s)
SELECT order_id, item, ordered_at, channel, customer_id, segment, units, CAST(list_value AS DECIMAL(28,2)) AS list_value,
       CAST(gross_profit AS DECIMAL(28,2)) AS gross_profit,
       CAST(CAST(share + CASE WHEN turn <= missing THEN 1 ELSE 0 END AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS net_revenue
FROM r
"""


def sales_facts(meal_orders: DataFrame, order_items: DataFrame, diners: DataFrame) -> DataFrame:
    """Every order's revenue divided among the items sold in it, to the cent.

    Items share in proportion to their list prices, or to their units where an order's
    prices total nothing. Shares are rounded down; the cents left over go to the largest
    remainders. An order without units keeps its revenue in a row without an item. Units
    are summed per item before they meet their order, and all steps after the join work
    within an order, so they need no further shuffle or sort.
    """
    segments = diners.select("customer_id", "segment")
    orders = current_orders(meal_orders).select("order_id", "ordered_at", canonical_channel(F.col("channel")).alias("channel"), "customer_id", "revenue")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_OF_MONEY).alias(c)
    sold = order_items.groupBy("order_id", item_name("item").alias("item")).agg(
        F.count(F.lit(1)).alias("units"), money("unit_price"), money("gross_profit")
    )
    joined = orders.join(segments, "customer_id", "left").join(sold, "order_id", "left").fillna(0, ["units", "unit_price", "gross_profit"])

    order = Window.partitionBy("order_id")
    cents = lambda c: (F.col(c) * 100).cast("decimal(38,0)")
    units = F.greatest("units", F.lit(1))
    totals = joined.withColumns({"total": F.sum("unit_price").over(order), "all_units": F.sum(units).over(order)})
    # Weights of an order have a sum above zero, also where refunds made its prices total less than nothing.
    weight = F.when(F.col("total") > 0, cents("unit_price")).when(F.col("total") < 0, -cents("unit_price")).otherwise(units)
    whole = F.when(F.col("total") != 0, F.abs(cents("total"))).otherwise(F.col("all_units"))
    parts = totals.withColumns({"part": cents("revenue") * weight.cast("decimal(38,0)"), "whole": whole.cast("decimal(38,0)")})
    # The division cuts towards zero: where that leaves less than nothing, the share is a cent lower.
    left = F.col("part") - F.col("share") * F.col("whole")
    cut = parts.withColumn("share", F.call_function("div", "part", "whole")).withColumn("rest", left)
    below = F.col("rest") < 0
    shared = cut.withColumns({
        "share": F.when(below, F.col("share") - 1).otherwise(F.col("share")),
        "rest": F.when(below, F.col("rest") + F.col("whole")).otherwise(F.col("rest")),
    })
    # Ranked in a list per order, no longer than the menu: a window ordered by remainder
    # would sort, and so hold, all rows of a task once more.
    place = F.struct((-F.col("rest")).alias("rest"), "item")
    turn = F.array_position(F.sort_array(F.collect_list(place).over(order)), place)
    missing = cents("revenue").cast("bigint") - F.sum("share").over(order)
    whole_cents = F.col("share") + F.when((missing > 0) & (turn <= missing), 1).otherwise(0)
    return shared.select(
        "order_id", "item", "ordered_at", "channel", "customer_id", "segment", "units",
        F.col("unit_price").alias("list_value"), "gross_profit",
        (whole_cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("net_revenue"),
    )


ORDER_ITEM_RECONCILIATION_SQL = f"""
WITH o AS ({q.current_orders()}),
u AS (SELECT order_id, count(*) AS units, count(*) - count(unit_price) AS unpriced_units, coalesce(sum(unit_price), 0) AS items_total
      FROM order_items GROUP BY 1)
SELECT order_id, coalesce(units, 0) AS units, coalesce(unpriced_units, 0) AS unpriced_units,
       CAST(coalesce(items_total, 0) AS DECIMAL(28,2)) AS items_total, revenue, discount,
       CAST(revenue + discount - coalesce(items_total, 0) AS DECIMAL(30,2)) AS difference,
       CASE WHEN o.order_id IS NULL THEN 'unknown order' WHEN u.order_id IS NULL THEN 'no units'
            WHEN revenue IS NULL OR unpriced_units > 0 THEN 'incomplete'
            WHEN revenue + discount = items_total THEN 'equal' ELSE 'different' END AS status
FROM o FULL JOIN u USING (order_id)
"""


def order_item_reconciliation(meal_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every order's revenue and discount against the prices of its units, with a verdict.

    Orders without units and units without an order are listed as such.
    """
    orders = current_orders(meal_orders).select("order_id", "revenue", "discount", F.lit(True).alias("known"))
    sold = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("unit_price").isNull()).alias("unpriced_units"),
        F.coalesce(F.sum("unit_price"), F.lit(0)).cast(SUM_OF_MONEY).alias("items_total"),
    )
    joined = orders.join(sold, "order_id", "full").fillna(0, ["units", "unpriced_units", "items_total"])
    difference = (F.col("revenue") + F.col("discount") - F.col("items_total")).cast("decimal(30,2)")
    status = (
        F.when(F.col("known").isNull(), "unknown order")
        .when(F.col("units") == 0, "no units")
        .when(F.col("revenue").isNull() | (F.col("unpriced_units") > 0), "incomplete")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return joined.select(
        "order_id", "units", "unpriced_units", "items_total", "revenue", "discount", difference.alias("difference"), status.alias("status")
    )


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH cur AS ({q.current_orders()}),
o AS (SELECT order_id, date_trunc('month', ordered_at) AS month, coalesce(revenue, 0) AS current FROM cur),
c AS (SELECT o.order_id, coalesce(m.revenue, 0) AS closing
      FROM o JOIN meal_orders m ON m.order_id = o.order_id AND m.ingested_at < o.month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY m.ingested_at DESC) = 1)
SELECT strftime(month, '%Y-%m') AS month, count(closing) AS closed_orders, count(*) - count(closing) AS late_orders,
       CAST(coalesce(sum(closing), 0) AS DECIMAL(28,2)) AS closed_revenue,
       CAST(coalesce(sum(current) FILTER (closing IS NULL), 0) AS DECIMAL(28,2)) AS late_revenue,
       CAST(coalesce(sum(current - closing), 0) AS DECIMAL(28,2)) AS corrections,
       CAST(sum(current) AS DECIMAL(28,2)) AS current_revenue
FROM o LEFT JOIN c USING (order_id) GROUP BY 1
"""


def month_close_restatement(meal_orders: DataFrame) -> DataFrame:
    """How each month's revenue changed after the month closed: late orders and corrections.

    An order's last version decides its month; the last version that arrived within
    that month is the one the close knew. Both come from one pass over the order's
    versions.
    """
    versions = Window.partitionBy("order_id").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dated = meal_orders.where("order_id IS NOT NULL").select(
        "order_id",
        "ingested_at",
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.date_trunc("month", F.last("ordered_at").over(versions).cast("date")).cast("date").alias("month"),
    )
    in_time = F.when(F.trunc(F.col("ingested_at").cast("date"), "month") <= F.col("month"), F.col("ingested_at"))
    orders = dated.groupBy("order_id").agg(
        F.first("month").alias("month"), F.max_by("revenue", "ingested_at").alias("current"), F.max_by("revenue", in_time).alias("closing")
    )
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_OF_MONEY)
    late = F.col("closing").isNull()
    return orders.groupBy(month_text(F.col("month")).alias("month")).agg(
        F.count("closing").alias("closed_orders"),
        F.count_if(late).alias("late_orders"),
        money(F.col("closing")).alias("closed_revenue"),
        money(F.when(late, F.col("current"))).alias("late_revenue"),
        money(F.col("current") - F.col("closing")).alias("corrections"),
        money(F.col("current")).alias("current_revenue"),
    )


KITCHEN_LOAD_BY_DAY_SQL = f"""
WITH o AS (SELECT ordered_at AS moment, ordered_at + to_minutes(wait_minutes) AS ready FROM ({q.current_orders()}) WHERE wait_minutes >= 1),
e AS (SELECT moment, 1 AS placed, 1 AS change FROM o UNION ALL SELECT ready, 0, -1 FROM o),
i AS (SELECT moment, sum(placed) AS placed, sum(sum(change)) OVER (ORDER BY moment) AS load FROM e GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, CAST(sum(placed) AS BIGINT) AS order_count, CAST(max(load) AS BIGINT) AS peak_load,
       arg_min(moment, (-load, moment)) AS peak_at, CAST(sum(load * placed) AS DOUBLE) / CAST(sum(placed) AS DOUBLE) AS avg_load
FROM i WHERE placed > 0 GROUP BY 1
"""


def kitchen_load_by_day(meal_orders: DataFrame) -> DataFrame:
    """How many orders were waiting at the same time on each day, and when the peak came.

    An order adds one when it is placed and takes one away when it is ready; the sum of
    all changes so far is the load. The sum runs within each hour and, over one row per
    hour, across hours, so no task sees all orders.
    """
    waiting = current_orders(meal_orders).where("wait_minutes >= 1")
    ready = F.col("ordered_at") + F.make_dt_interval(mins=F.col("wait_minutes"))
    event = lambda at, placed, change: F.struct(at.alias("at"), F.lit(placed).alias("placed"), F.lit(change).alias("change"))
    events = waiting.select(F.inline(F.array(event(F.col("ordered_at"), 1, 1), event(ready, 0, -1))))
    instants = events.groupBy("at").agg(F.sum("placed").alias("placed"), F.sum("change").alias("change")).withColumns(
        {"day": F.to_date("at"), "hour": F.hour("at")}
    )
    hours = instants.groupBy("day", "hour").agg(F.sum("change").alias("change"))
    before = hours.select("day", "hour", (F.sum("change").over(Window.orderBy("day", "hour")) - F.col("change")).alias("before"))
    load = F.col("before") + F.sum("change").over(Window.partitionBy("day", "hour").orderBy("at"))
    loads = instants.join(before, ["day", "hour"]).withColumn("load", load).where("placed > 0")
    return loads.groupBy("day").agg(
        F.sum("placed").alias("order_count"),
        F.max("load").alias("peak_load"),
        F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
        double_ratio(F.sum(F.col("load") * F.col("placed")), F.sum("placed")).alias("avg_load"),
    )
