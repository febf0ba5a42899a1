"""Consistency audits of carts against the sellers' product history.

When a shop copies products to its carts one update at a time, a cart must not show an old
price of one product beside a newer state of another from the same seller: whoever has seen
the seller's fifth update has seen the fourth.

Two rules are offered:

* ``replication_anomalies`` -- the benchmark's own rule and weighting, kept as is.
* ``missed_updates``        -- the rule as intended: one row per update a cart item
  must have seen and did not.

Both work per cart and seller group ``(run_id, tid, seller_id)``. Groups with one
item are dropped before any join. Carts are not joined to updates: a running count finds
the range of updates that an item missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrace.functions.timecols import diff_micros
from shoptrace.operators.blocks import least_after, running_last_non_null, running_sum_before
from shoptrace.operators.history import distinct_history, latest_per_product
from shoptrace.operators.metrics import exact_percentiles

GROUP = ["run_id", "tid", "seller_id"]
STATE = ["run_id", "seller_id", "product_id", "version"]
ITEM_KEY = ["run_id", "tid", "item_idx"]
CART_COLUMNS = ["run_id", "customer_id", "tid", "item_idx", "seller_id", "product_id", "version",
                "price_cents", "freight_cents", "quantity", "voucher_cents"]


def distinct_items(carts: DataFrame) -> DataFrame:
    """Cart rows with exact copies counted once (an item is run, tid, item_idx).

    Rows sharing the item key are whole copies, so a distinct (hash aggregate) is
    used instead of a key deduplication with string ``first()`` buffers."""
    return carts.select(*CART_COLUMNS).distinct()


def checkout_times(submitted: DataFrame) -> DataFrame:
    """(run_id, tid, read_ts): the earliest submission of every customer session."""
    return submitted.where((F.col("worker") == "customer") & (F.col("tx_type") == "CUSTOMER_SESSION")).groupBy(
        "run_id", "tid").agg(F.min("ts").alias("read_ts"))


def tracked_carts(carts: DataFrame, submitted: DataFrame) -> DataFrame:
    """Cart items whose checkout session was submitted (semi-join on run and tid)."""
    sessions = submitted.where(
        (F.col("worker") == "customer") & (F.col("tx_type") == "CUSTOMER_SESSION")
    ).select("run_id", "tid")
    return distinct_items(carts).join(sessions, ["run_id", "tid"], "left_semi").select(*CART_COLUMNS)


def seller_baskets(carts: DataFrame) -> DataFrame:
    """Each cart's items grouped by seller in cart order; groups of one are dropped."""
    item = F.struct(
        F.col("item_idx").cast("int").alias("item_idx"), F.col("product_id").cast("bigint").alias("product_id"),
        F.col("version").alias("version"), F.col("price_cents").cast("bigint").alias("price_cents"),
    )
    g = distinct_items(carts).groupBy(*GROUP).agg(F.sort_array(F.collect_list(item)).alias("items"))
    return g.where(F.size("items") >= 2)


def cart_pivots(carts: DataFrame, history: DataFrame) -> DataFrame:
    """For each item, the largest seq of the seller's update with the item's product,
    version and price (null when the item shows a state no update produced)."""
    items = distinct_items(carts)
    h = distinct_history(history).select("run_id", "seller_id", "product_id", "version", "price_cents",
                                         F.col("seq").alias("_seq"))
    best = h.groupBy("run_id", "seller_id", "product_id", "version", "price_cents").agg(
        F.max("_seq").alias("pivot_seq"))
    out = items.join(best, ["run_id", "seller_id", "product_id", "version", "price_cents"], "left")
    return out.select("run_id", "tid", "item_idx", "seller_id", "product_id", "version", "price_cents",
                      "pivot_seq")


def _audited_items(carts: DataFrame, history: DataFrame) -> DataFrame:
    """Items of cart/seller groups with at least two items, with position i, size n
    and pivot seq."""
    p = cart_pivots(carts, history)
    w = Window.partitionBy(*GROUP)
    p = p.withColumn("n", F.count(F.lit(1)).over(w))
    p = p.where(F.col("n") >= 2)
    return p.withColumn("i", F.row_number().over(w.orderBy("item_idx")) - 1)


def _update_ranges(questions: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which updates of an item's product and version lie below ``upto`` and above the last
    one at the item's price.

    Updates are numbered 1, 2, ... per run, seller, product and version, so a range is two
    numbers, found by running counts over the updates and the distinct questions together.
    The work is linear in both, however many carts hold a product that is updated all the time.

    Returns the questions with ``low`` and ``high`` (updates low + 1 to high), without those
    that have an empty range, and the numbered updates (``number``).
    """
    updates = history.select(*STATE, "price_cents", "seq", (2 * F.col("seq")).alias("_at"), F.lit(True).alias("_is"))
    asked = [*STATE, "price_cents", "upto"]
    last = 2 * ((history.agg(F.max("seq")).first()[0] or 0) + 1)
    both = questions.select(*asked).distinct().withColumns({"_at": 2 * F.col("upto") - 1, "_is": F.lit(False)}).unionByName(
        updates, allowMissingColumns=True)
    both = running_sum_before(both, STATE, "_at", F.col("_is").cast("int"), "high", last_order=last)
    both = running_last_non_null(both, [*STATE, "price_cents"], "_at", {"low": F.when(F.col("_is"), F.col("high") + 1)},
                                 last_order=last)
    ranges = both.where(~F.col("_is")).select(*asked, F.coalesce("low", F.lit(0)).alias("low"), "high")
    numbered = running_sum_before(updates, STATE, "_at", F.lit(1), "high", last_order=last)
    return (questions.join(ranges.where("high > low"), asked),
            numbered.select(*STATE, "seq", (F.col("high") + 1).alias("number")))


def _listed(ranges: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per update in each range."""
    return ranges.withColumn("number", F.explode(F.sequence(F.col("low") + 1, F.col("high")))).join(
        updates, [*STATE, "number"])


def _missed(carts: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    later = Window.partitionBy(*GROUP).orderBy("item_idx").rowsBetween(1, Window.unboundedFollowing)
    it = _audited_items(carts, history).withColumn("upto", F.max("pivot_seq").over(later))
    it = it.where(F.col("upto") > F.coalesce("pivot_seq", F.lit(0)) + 1)
    return _update_ranges(it.select(*ITEM_KEY, "seller_id", "product_id", "version", "price_cents", "upto"),
                          distinct_history(history))


def missed_updates(carts: DataFrame, history: DataFrame) -> DataFrame:
    """Updates each item must have seen and did not, by the intended causal rule.

    own(j) is the item's pivot seq (0 when none); frontier(j) is the largest own
    among later items of the same group. Every update of item j's product and
    version with own(j) < seq < frontier(j) is missed.
    """
    return _listed(*_missed(carts, history)).select("run_id", "tid", "seller_id", "item_idx", "seq")


def _anomalies(carts: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint ranges of updates per item, each with the weight of its updates."""
    hist = distinct_history(history)
    sizes = hist.groupBy("run_id", "seller_id").agg(F.count("*").alias("_updates"))
    it = _audited_items(carts, history).join(sizes, ["run_id", "seller_id"], "left")
    it = it.withColumn("_pivot", F.coalesce("pivot_seq", F.coalesce("_updates", F.lit(0)) + 1))
    later = Window.partitionBy(*GROUP).orderBy("i").rowsBetween(1, Window.unboundedFollowing)
    mates = it.withColumn("_mates", F.collect_list(F.struct("i", F.col("_pivot").alias("upto"))).over(later))
    mates = mates.withColumn("_mate", F.explode("_mates"))
    asked = mates.select(*ITEM_KEY, "seller_id", "product_id", "version", "price_cents", "n", "_mate.i",
                         "_mate.upto")
    ranges, updates = _update_ranges(asked.where("upto > 2"), hist.where("seq >= 2"))
    # Ranges with the same low end overlap: an update counts for the first mate that finds it.
    earlier = Window.partitionBy(*ITEM_KEY, "low").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_found", F.max("high").over(earlier)).withColumn("low", F.greatest("low", "_found"))
    return ranges.where("high > low").withColumn("weight", (F.col("n") - F.col("i")).cast("bigint")), updates


def replication_anomalies(carts: DataFrame, history: DataFrame) -> DataFrame:
    """Stale-read anomalies by the benchmark's rule, with its weighting.

    For a group's items 0..n-1 and the seller's L updates numbered newest first
    (pos = L - seq): for every pair j < i, the updates of item j's product and
    version strictly between item i's pivot and the oldest update are scanned
    newest first; the first one at item j's price and all older ones are dropped
    and the rest are anomalies (j, pos). Each distinct anomaly weighs
    n - (smallest i that found it).

    Equivalently, with U_i the pivot seq of item i (L + 1 without a pivot), the anomalies
    of j for i are its updates below U_i and above the last one at item j's price, the
    seller's first update aside.
    """
    return _listed(*_anomalies(carts, history)).select("run_id", "tid", "seller_id", "item_idx", "seq", "weight")


def anomaly_counts(carts: DataFrame, history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: total weight and rows of the benchmark rule, missed updates, audited groups.
    Ranges of updates are measured, not listed."""
    size = F.col("high") - F.col("low")
    ra = _anomalies(carts, history)[0].groupBy("run_id").agg(
        F.sum(size * F.col("weight")).alias("anomalies"), F.sum(size).alias("anomaly_pairs"))
    mu = _missed(carts, history)[0].groupBy("run_id").agg(F.sum(size).alias("missed"))
    groups = distinct_items(carts).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    ag = groups.groupBy("run_id").agg(F.count(F.lit(1)).alias("audited_groups"))
    out = runs.select("run_id").join(ra, "run_id", "left").join(mu, "run_id", "left").join(ag, "run_id", "left")
    return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ["anomalies", "anomaly_pairs", "missed", "audited_groups"]])


def cart_divergences(carts: DataFrame, catalog: DataFrame, history: DataFrame, stock: DataFrame) -> DataFrame:
    """Label each item against its product's state at the end of the run and stock.

    Tested in order: DELETED (not catalogued, or another version), PRICE_DIVERGENCE,
    OUT_OF_STOCK (no stock row, or less available than the quantity), IN_STOCK.
    """
    items = distinct_items(carts)
    cat = catalog.select("seller_id", "product_id", F.col("version").alias("_cv"),
                         F.col("price_cents").alias("_cp")).distinct()
    last = latest_per_product(history).select(
        "run_id", "seller_id", "product_id", F.col("version").alias("_hv"), F.col("price_cents").alias("_hp"))
    st = stock.select("seller_id", "product_id", "qty_available").distinct()
    x = items.join(cat, ["seller_id", "product_id"], "left").join(last, ["run_id", "seller_id", "product_id"], "left")
    x = x.join(st, ["seller_id", "product_id"], "left")
    in_cat = F.col("_cv").isNotNull() | F.col("_cp").isNotNull()
    cur_v = F.when(in_cat, F.coalesce("_hv", "_cv"))
    cur_p = F.when(in_cat, F.when(F.col("_hv").isNotNull(), F.col("_hp")).otherwise(F.col("_cp")))
    status = (
        F.when(~in_cat | (cur_v != F.col("version")), F.lit("DELETED"))
        .when(cur_p != F.col("price_cents"), F.lit("PRICE_DIVERGENCE"))
        .when(F.col("qty_available").isNull() | (F.col("qty_available") < F.col("quantity")), F.lit("OUT_OF_STOCK"))
        .otherwise(F.lit("IN_STOCK"))
    )
    return x.select("run_id", "tid", "item_idx", "seller_id", "product_id", status.alias("status"),
                    cur_p.alias("current_price_cents"))


def replication_lag(carts: DataFrame, history: DataFrame, catalog: DataFrame, submitted: DataFrame,
                    replies: DataFrame) -> DataFrame:
    """Per run, how many cart items showed a state that their seller had already changed, and
    for how long it had been outdated when the cart was checked out.

    An update takes effect when the seller's request is answered. When the state that an
    update leaves is outdated depends on the later updates alone, so it is worked out once
    per update; items only look it up. Items in a state that no update and no catalog row
    had are left out.
    """
    product = ["run_id", "seller_id", "product_id"]
    effects = replies.where(F.col("worker") == "seller").groupBy("run_id", "tid").agg(F.min("ts").alias("effect"))
    updates = distinct_history(history).select(*STATE, "price_cents", "seq", "tid").join(effects, ["run_id", "tid"], "left")
    states = least_after(updates, product, "seq", "effect", "outdated").groupBy(*STATE, "price_cents").agg(
        F.max("seq").alias("own"), F.max_by("outdated", "seq").alias("outdated"))
    first = updates.groupBy(*product).agg(F.min("effect").alias("first_effect"))
    initial = catalog.select("seller_id", "product_id", "version", "price_cents", F.lit(True).alias("initial")).distinct()
    items = distinct_items(carts).select(*STATE, "price_cents", "tid").join(checkout_times(submitted), ["run_id", "tid"])
    items = items.join(states, [*STATE, "price_cents"], "left").join(
        initial, ["seller_id", "product_id", "version", "price_cents"], "left").join(first, product, "left")
    since = F.when(F.col("own").isNotNull(), F.col("outdated")).otherwise(F.col("first_effect"))
    items = items.where("own is not null or initial").select(
        "run_id", F.when(since < F.col("read_ts"), diff_micros(F.col("read_ts"), since)).alias("lag_us"))
    lags = exact_percentiles(items.where("lag_us is not null"), ["run_id"], "lag_us", (0.5, 0.99))
    counts = items.groupBy("run_id").agg(F.count(F.lit(1)).alias("items"), F.count("lag_us").alias("stale"))
    return counts.join(lags, "run_id", "left").select(
        "run_id", "items", "stale", *[(F.col(c) / F.lit(1000.0)).alias(f"{c}_ms") for c in ("p50", "p99", "max")])
