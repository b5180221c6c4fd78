"""Following users through time: their visits, the click behind each order, and carts left open.

One user may hold a large share of all rows, so no window spans a busy user's whole history. Their rows are judged
hour by hour. What an hour must know of those before it comes from a table with one row per user and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.actions import ORDER

CLICK = 2
CART = 4
ROWS_PER_TASK = 500_000
#: Users with more rows than this are busy: their history is too long to pass through one task at once.
BUSY_ROWS = 50_000


def hour_number(ts: Column | str) -> Column:
    """Hours since 1970 on the wall clock."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def busy_users(action: DataFrame, rows: int) -> dict[str, int]:
    """Number of rows of each user who has more than ``BUSY_ROWS`` of the ``rows`` rows of ``action``."""
    if rows <= BUSY_ROWS:
        return {}
    # Few users can have such a share, and they are found without a shuffle. In a very large log, Spark's least
    # share of one in 10,000 sets the limit.
    known = action.where(F.col("uid").isNotNull())
    often = known.stat.freqItems(["uid"], max(BUSY_ROWS / rows, 1e-4)).first()[0]
    counts = known.where(F.col("uid").isin(often)).groupBy("uid").count()
    return dict(map(tuple, counts.where(F.col("count") > BUSY_ROWS).collect()))


def sessions(action: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: ``(uid, session_start, session_end, actions, items, orders)``.

    A pause of more than ``gap_minutes`` ends a visit. ``items`` counts distinct items. Rows without a
    user or time are left out; repeated rows count each time.
    """
    longer = F.make_dt_interval(mins=F.lit(gap_minutes))
    count = action.count()
    busy = busy_users(action, count)
    known = (
        action.where(F.col("uid").isNotNull() & F.col("action_ts").isNotNull())
        .select("uid", "item_id", "action_ts", (F.col("action_type") == ORDER).alias("order"))
    )
    # Tasks are dealt out by number of rows, so that none grows with the log. These both sort and group theirs,
    # so they get half as many.
    usual = known.where(~F.col("uid").isin([*busy])).repartition(2 * count // ROWS_PER_TASK + 1, "uid")
    visits = _summed(_with_start(usual, longer, "uid").withColumnRenamed("start", "session_start"))
    if not busy:
        return visits
    tasks = sum(busy.values()) // ROWS_PER_TASK + 1
    return visits.unionByName(_summed(_by_hour(known.where(F.col("uid").isin([*busy])), longer, tasks)))


def _with_start(rows: DataFrame, longer: Column, *keys: str) -> DataFrame:
    """Add ``start``, when the latest visit began, as if the first row of ``keys`` began one; rows of one moment
    see each other."""
    inside = Window.partitionBy(*keys).orderBy("action_ts")
    pause = F.col("action_ts") - F.lag("action_ts").over(inside)
    return (
        rows.withColumn("opened", F.when(pause.isNull() | (pause > longer), F.col("action_ts")))
        .withColumn("start", F.last("opened", ignorenulls=True).over(inside))
    )


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid", "session_start").agg(
        F.max("action_ts").alias("session_end"), F.count(F.lit(1)).alias("actions"),
        F.count_distinct("item_id").alias("items"), F.count_if("order").alias("orders"))


def _by_hour(known: DataFrame, longer: Column, tasks: int) -> DataFrame:
    """Rows with their ``session_start``, for users whose history is too long for one task."""
    inside = Window.partitionBy("uid", "hour").orderBy("action_ts")
    begun = _with_start(known.withColumn("hour", hour_number("action_ts")).repartition(tasks, "uid", "hour"),
                        longer, "uid", "hour")
    hours = Window.partitionBy("uid").orderBy("hour")
    first_opens = F.col("before").isNull() | (F.col("first") - F.col("before") > longer)
    latest = F.when((F.col("start") > F.col("first")) | F.col("opens"), F.col("start"))
    # Hours whose first row goes on with an earlier visit, and when that visit began.
    carried = (
        begun.withColumns({"first": F.first("action_ts").over(inside), "next": F.lead("action_ts").over(inside)})
        .where(F.col("next").isNull()).select("uid", "hour", "first", "start", F.col("action_ts").alias("last"))
        .repartition(tasks, "uid")
        .withColumn("before", F.lag("last").over(hours)).withColumn("opens", first_opens)
        .withColumn("carried", F.last(latest, ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1)))
        .where(~F.col("opens")).select("uid", "hour", "first", "carried")
        .repartition(tasks, "uid", "hour")
    )
    start = F.when(F.col("start") == F.col("first"), F.col("carried")).otherwise(F.col("start"))
    return (
        begun.join(carried, ["uid", "hour"], "left")
        .select("uid", start.alias("session_start"), "item_id", "action_ts", "order")
        .repartition(tasks, "uid", "session_start", "item_id")
    )


def order_attribution(action: DataFrame) -> DataFrame:
    """Orders by the display position and recommendation type of the user's last click on the item:
    ``(credited, item_position, rec_type, orders)``.

    A click at the order's own time counts. Of several clicks at one time the smallest position is taken,
    then the smallest type, NULL last. Orders without such a click share one row. Rows without a user, item
    or time are left out.
    """
    click = F.struct(F.col("item_position").isNull().alias("no_position"), "item_position",
                     F.col("rec_type").isNull().alias("no_type"), "rec_type")
    keys = ["uid", "item_id"]
    moments = (
        action.where(F.col("action_type").isin(CLICK, ORDER) & F.col("uid").isNotNull()
                     & F.col("item_id").isNotNull() & F.col("action_ts").isNotNull())
        .groupBy(*keys, "action_ts")
        .agg(F.min(F.when(F.col("action_type") == CLICK, click)).alias("click"),
             F.count_if(F.col("action_type") == ORDER).alias("orders"))
        .withColumn("hour", hour_number("action_ts"))
    )
    hours = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy(*keys, "hour")
        .agg(F.max(F.when(F.col("click").isNotNull(), F.struct("action_ts", "click")))["click"].alias("latest"))
        .select(*keys, "hour", F.last("latest", ignorenulls=True).over(hours).alias("carried"))
    )
    inside = Window.partitionBy(*keys, "hour").orderBy("action_ts")
    credit = F.coalesce("within", "carried")
    return (
        moments.withColumn("within", F.last("click", ignorenulls=True).over(inside)).where(F.col("orders") > 0)
        .join(carried, [*keys, "hour"])
        .groupBy(credit.isNotNull().alias("credited"), credit["item_position"].alias("item_position"),
                 credit["rec_type"].alias("rec_type"))
        .agg(F.sum("orders").alias("orders"))
    )


def open_carts(action: DataFrame) -> DataFrame:
    """Items in a user's cart without an order since: ``(uid, item_id, first_carted, last_carted)``.

    An order at the time of a cart row or later closes it. Rows without a user, item or time are left out.
    """
    keys = ["uid", "item_id"]
    known = action.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull() & F.col("action_ts").isNotNull())
    orders = known.where(F.col("action_type") == ORDER).groupBy(*keys).agg(F.max("action_ts").alias("ordered"))
    return (
        known.where(F.col("action_type") == CART).select(*keys, "action_ts").distinct().join(orders, keys, "left")
        .where(F.col("ordered").isNull() | (F.col("action_ts") > F.col("ordered")))
        .groupBy(*keys).agg(F.min("action_ts").alias("first_carted"), F.max("action_ts").alias("last_carted"))
    )
