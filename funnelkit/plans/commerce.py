"""Orders, products and the catalog: order table and revenue checks, cart
abandonment, list click-through by position, product and category performance,
and catalog hygiene."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.rounding import pct
from funnelkit.operators.events import SESSION_KEY, distinct_rows, enrich, session_events
from funnelkit.operators.orders import ORDER_COLUMNS, order_table as build_order_table
from funnelkit.sources.export import ExportTables

#: What item analyses read of a session's events.
ITEM_EVENT_COLUMNS = [*SESSION_KEY, "event_name", "event_timestamp", "items"]


def zero_cents() -> Column:
    """A zero money amount."""
    return F.lit(0).cast("decimal(18,2)")


def valid_item(item_id: Column) -> Column:
    """A usable product id: not null, not empty and not ``(not set)``."""
    return item_id.isNotNull() & (item_id != F.lit("")) & (item_id != F.lit("(not set)"))


def clean_label(c: Column) -> Column:
    """Trim, collapse inner white space and lower-case; null if empty or ``(not set)``."""
    s = F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))
    return F.when(c.isNull() | (s == F.lit("")) | (s == F.lit("(not set)")), F.lit(None).cast("string")).otherwise(s)


def item_category(c: Column) -> Column:
    """Product category of an items entry: trimmed, lower-cased; null if empty or ``(not set)``."""
    s = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(c.isNull() | (s == F.lit("")) | (s == F.lit("(not set)")), F.lit(None).cast("string")).otherwise(s)


def order_table(t: ExportTables) -> DataFrame:
    """One row per valid transaction id: its first send, session, revenue, quantities, send count."""
    return build_order_table(t.events).select(*ORDER_COLUMNS)


def order_revenue_check(t: ExportTables) -> DataFrame:
    """Each order's stated revenue against the sum of its line revenues (cents)."""
    o = build_order_table(t.events)
    lines = F.aggregate(
        F.coalesce(F.col("items"), F.array()), zero_cents(),
        lambda acc, x: (acc + F.coalesce(x["item_revenue_in_usd"].cast("decimal(18,2)"), zero_cents()))
        .cast("decimal(18,2)"))
    return (o.select("transaction_id", "revenue", lines.alias("lines_revenue"))
             .withColumn("diff", (F.col("revenue") - F.col("lines_revenue")).cast("decimal(18,2)"))
             .withColumn("mismatch", F.col("diff").isNull() | (F.abs(F.col("diff")) > F.lit(0.01))))


def _session_items(t: ExportTables, names: list[str], distinct: bool = False) -> DataFrame:
    ev = session_events(t.events).where(F.col("event_name").isin(*names))
    if distinct:
        ev = distinct_rows(ev, ITEM_EVENT_COLUMNS)
    return ev.select(*SESSION_KEY, "event_name", "event_timestamp", F.explode("items").alias("it"))


def abandoned_cart_items(t: ExportTables) -> DataFrame:
    """Per product: sessions that carted it, bought it, and abandoned it."""
    it = _session_items(t, ["add_to_cart", "purchase"]).where(valid_item(F.col("it.item_id")))
    per = it.groupBy(*SESSION_KEY, F.col("it.item_id").alias("item_id")).agg(
        F.bool_or(F.col("event_name") == "add_to_cart").alias("carted"),
        F.bool_or(F.col("event_name") == "purchase").alias("bought"))
    return (per.where("carted").groupBy("item_id")
               .agg(F.count(F.lit(1)).cast("long").alias("cart_sessions"),
                    F.count_if("bought").cast("long").alias("bought_sessions"))
               .withColumn("abandoned_sessions", F.col("cart_sessions") - F.col("bought_sessions"))
               .withColumn("abandon_rate", pct(F.col("abandoned_sessions"), F.col("cart_sessions"), 2)))


def list_position_ctr(t: ExportTables) -> DataFrame:
    """Click-through of list impressions by the position the product was shown at."""
    rows = distinct_rows(session_events(t.events), ITEM_EVENT_COLUMNS)
    imps = (rows.where(F.col("event_name") == "view_item_list")
                .select(*SESSION_KEY, "event_timestamp", F.explode("items").alias("it"))
                .where(valid_item(F.col("it.item_id")) & F.col("it.item_list_index").isNotNull())
                .select(*SESSION_KEY, "event_timestamp", F.col("it.item_id").alias("item_id"),
                        F.col("it.item_list_index").alias("position")))
    views = (rows.where(F.col("event_name") == "view_item")
                 .select(*SESSION_KEY, "event_timestamp", F.explode("items").alias("it"))
                 .where(valid_item(F.col("it.item_id")))
                 .groupBy(*SESSION_KEY, F.col("it.item_id").alias("item_id"))
                 .agg(F.max("event_timestamp").alias("last_view")))
    joined = imps.join(views, [*SESSION_KEY, "item_id"], "left")
    return (joined.groupBy("position")
                  .agg(F.count(F.lit(1)).cast("long").alias("impressions"),
                       F.count_if(F.col("last_view") > F.col("event_timestamp")).cast("long").alias("clicks"))
                  .withColumn("ctr", pct(F.col("clicks"), F.col("impressions"), 2)))


def item_list_funnel(t: ExportTables) -> DataFrame:
    """Per product list (``item_list_name``): what the products it showed went on to do.

    ``impressions`` counts product entries on distinct list-view rows. A shown
    pair is a (session, product) the list showed; it is clicked (carted) when the
    session views (adds to cart) that product strictly after the list first showed
    it. Both sides are reduced to one row per (session, product) before the join,
    so a busy session is spread over its products.
    """
    rows = distinct_rows(session_events(t.events.where(F.col("event_name").isin("view_item_list", "view_item", "add_to_cart"))),
                         ITEM_EVENT_COLUMNS)
    items = (rows.select(*SESSION_KEY, "event_name", "event_timestamp", F.explode("items").alias("it"))
                 .where(valid_item(F.col("it.item_id"))))
    list_name = F.col("it.item_list_name")
    shown = (items.where((F.col("event_name") == "view_item_list") & list_name.isNotNull()
                         & (list_name != F.lit("")) & (list_name != F.lit("(not set)")))
                  .groupBy(list_name.alias("item_list_name"), *SESSION_KEY, F.col("it.item_id").alias("item_id"))
                  .agg(F.min("event_timestamp").alias("first_shown"),
                       F.count(F.lit(1)).cast("long").alias("impressions")))
    acted = (items.where(F.col("event_name") != "view_item_list")
                  .groupBy(*SESSION_KEY, F.col("it.item_id").alias("item_id"))
                  .agg(F.max(F.when(F.col("event_name") == "view_item", F.col("event_timestamp"))).alias("last_view"),
                       F.max(F.when(F.col("event_name") == "add_to_cart", F.col("event_timestamp")))
                       .alias("last_cart")))
    joined = shown.join(acted, [*SESSION_KEY, "item_id"], "left")
    return (joined.groupBy("item_list_name")
                  .agg(F.sum("impressions").cast("long").alias("impressions"),
                       F.count(F.lit(1)).cast("long").alias("shown_pairs"),
                       F.count_if(F.col("last_view") > F.col("first_shown")).cast("long").alias("clicked_pairs"),
                       F.count_if(F.col("last_cart") > F.col("first_shown")).cast("long").alias("carted_pairs"))
                  .withColumn("click_rate", pct(F.col("clicked_pairs"), F.col("shown_pairs"), 2))
                  .withColumn("cart_rate", pct(F.col("carted_pairs"), F.col("shown_pairs"), 2)))


def category_funnel(t: ExportTables) -> DataFrame:
    """Per product category: sessions viewing, carting and buying an item of it."""
    it = _session_items(t, ["view_item", "add_to_cart", "purchase"])
    cat = item_category(F.col("it.item_category"))
    per = (it.where(cat.isNotNull())
             .groupBy(*SESSION_KEY, cat.alias("category"))
             .agg(F.bool_or(F.col("event_name") == "view_item").alias("v"),
                  F.bool_or(F.col("event_name") == "add_to_cart").alias("c"),
                  F.bool_or(F.col("event_name") == "purchase").alias("p")))
    return (per.groupBy("category")
               .agg(F.count_if("v").cast("long").alias("view_sessions"),
                    F.count_if("c").cast("long").alias("cart_sessions"),
                    F.count_if("p").cast("long").alias("purchase_sessions"))
               .withColumn("cart_rate", pct(F.col("cart_sessions"), F.col("view_sessions"), 2)))


def _order_lines(t: ExportTables) -> DataFrame:
    o = build_order_table(t.events)
    return o.select("transaction_id", F.explode("items").alias("it"))


def item_performance(t: ExportTables) -> DataFrame:
    """Per product: impressions, detail views, cart units, units sold, item revenue, catalog presence."""
    rows = distinct_rows(enrich(t.events.where(F.col("event_name").isin("view_item_list", "view_item", "add_to_cart"))), ["event_name", "items"])
    ev = (rows.select("event_name", F.explode("items").alias("it"))
              .select("event_name", F.col("it.item_id").alias("item_id"), F.col("it.quantity").alias("q")))
    zero = F.lit(0).cast("long")
    activity = ev.select(
        "item_id",
        F.when(F.col("event_name") == "view_item_list", 1).otherwise(0).cast("long").alias("impressions"),
        F.when(F.col("event_name") == "view_item", 1).otherwise(0).cast("long").alias("views"),
        F.when(F.col("event_name") == "add_to_cart", F.coalesce("q", zero)).otherwise(zero).alias("cart_units"),
        zero.alias("units_sold"), zero_cents().alias("item_revenue"))
    sales = _order_lines(t).select(
        F.col("it.item_id").alias("item_id"), zero.alias("impressions"), zero.alias("views"),
        zero.alias("cart_units"), F.coalesce(F.col("it.quantity"), zero).alias("units_sold"),
        F.coalesce(F.col("it.item_revenue_in_usd").cast("decimal(18,2)"), zero_cents()).alias("item_revenue"))
    both = activity.unionByName(sales).where(
        F.col("item_id").isNotNull() & (F.col("item_id") != F.lit("(not set)")))
    per = both.groupBy("item_id").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("views").cast("long").alias("views"),
        F.sum("cart_units").cast("long").alias("cart_units"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("item_revenue").cast("decimal(18,2)").alias("item_revenue"))
    known = t.catalog.select("item_id", F.lit(True).alias("in_catalog"))
    return (per.join(known, "item_id", "left")
               .withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False))))


def revenue_by_category(t: ExportTables) -> DataFrame:
    """Item revenue and units of de-duplicated orders per product category, with revenue shares."""
    lines = _order_lines(t).select(
        "transaction_id",
        F.coalesce(item_category(F.col("it.item_category")), F.lit("unknown")).alias("category"),
        F.coalesce(F.col("it.quantity"), F.lit(0)).cast("long").alias("q"),
        F.coalesce(F.col("it.item_revenue_in_usd").cast("decimal(18,2)"), zero_cents()).alias("r"))
    per_order = lines.groupBy("category", "transaction_id").agg(F.sum("q").alias("q"), F.sum("r").alias("r"))
    per = per_order.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("q").cast("long").alias("units"),
        F.sum("r").cast("decimal(18,2)").alias("item_revenue"))
    cents = (F.col("item_revenue") * 100).cast("long")
    total = F.sum(cents).over(Window.partitionBy())
    return per.withColumn("revenue_share", pct(cents, total, 2))


def catalog_category_clean(t: ExportTables) -> DataFrame:
    """Catalog rows with their category label cleaned so spellings of one category agree."""
    c = t.catalog
    return c.select("item_id", "item_category", clean_label(F.col("item_category")).alias("category_clean"),
                    "is_active")


def items_unknown_to_catalog(t: ExportTables) -> DataFrame:
    """Product ids mentioned by events but missing from the catalog, with where and when."""
    rows = distinct_rows(enrich(t.events.where(F.col("items").isNotNull())), ["event_timestamp", "event_name", "items"])
    ids = F.array_distinct(F.transform("items", lambda x: x["item_id"]))
    mentions = (rows.select("event_timestamp", "event_name", F.explode(ids).alias("item_id"))
                    .where(valid_item(F.col("item_id"))))
    unknown = mentions.join(t.catalog.select("item_id"), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.array_sort(F.collect_set("event_name")).alias("event_names"))


def catalog_price_drift(t: ExportTables) -> DataFrame:
    """Per catalog product: how often event prices differ from the list price, and the price range."""
    rows = distinct_rows(enrich(t.events.where(F.col("items").isNotNull())), ["items"])
    entries = (rows.select(F.explode("items").alias("it"))
                   .select(F.col("it.item_id").alias("item_id"), F.col("it.price_in_usd").alias("price"))
                   .where(F.col("price").isNotNull()))
    cat = t.catalog.select("item_id", F.col("price_in_usd").alias("list_price"))
    j = entries.join(cat, "item_id", "inner")
    return j.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.count_if(F.abs(F.col("price") - F.col("list_price")) > F.lit(0.005)).cast("long").alias("off_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.first("list_price").alias("list_price"))


def price_status(shown: Column, listed: Column) -> Column:
    """``below_list``, ``at_list`` or ``above_list``: the shown price against the list
    price, with half a cent of tolerance for float noise."""
    return (F.when(shown < listed - F.lit(0.005), F.lit("below_list"))
             .when(shown > listed + F.lit(0.005), F.lit("above_list"))
             .otherwise(F.lit("at_list")))


def promotion_conversion(t: ExportTables) -> DataFrame:
    """Whether a product detail shown below its list price converts better.

    A viewed pair is a (session, catalog product, price status) from detail views
    with a shown price; it is carted (bought) when the session adds the product
    to the cart (buys it) strictly after its first such view. Rates are over
    viewed pairs. Both sides are reduced to one row per (session, product) before
    the join; the catalog join is left to the planner (a broadcast when small).
    """
    rows = session_events(t.events.where(F.col("event_name").isin("view_item", "add_to_cart", "purchase")))
    items = (rows.select(*SESSION_KEY, "event_name", "event_timestamp", F.explode("items").alias("it"))
                 .where(valid_item(F.col("it.item_id"))))
    catalog = t.catalog.select("item_id", F.col("price_in_usd").alias("list_price"))
    views = (items.where((F.col("event_name") == "view_item") & F.col("it.price_in_usd").isNotNull())
                  .select(*SESSION_KEY, "event_timestamp", F.col("it.item_id").alias("item_id"),
                          F.col("it.price_in_usd").alias("price"))
                  .join(catalog, "item_id", "inner")
                  .groupBy(*SESSION_KEY, "item_id", price_status(F.col("price"), F.col("list_price")).alias("price_status"))
                  .agg(F.min("event_timestamp").alias("first_view")))
    acted = (items.where(F.col("event_name") != "view_item")
                  .groupBy(*SESSION_KEY, F.col("it.item_id").alias("item_id"))
                  .agg(F.max(F.when(F.col("event_name") == "add_to_cart", F.col("event_timestamp"))).alias("last_cart"),
                       F.max(F.when(F.col("event_name") == "purchase", F.col("event_timestamp"))).alias("last_buy")))
    joined = views.join(acted, [*SESSION_KEY, "item_id"], "left")
    return (joined.groupBy("price_status")
                  .agg(F.count(F.lit(1)).cast("long").alias("viewed_pairs"),
                       F.count_if(F.col("last_cart") > F.col("first_view")).cast("long").alias("carted_pairs"),
                       F.count_if(F.col("last_buy") > F.col("first_view")).cast("long").alias("bought_pairs"))
                  .withColumn("cart_rate", pct(F.col("carted_pairs"), F.col("viewed_pairs"), 2))
                  .withColumn("purchase_rate", pct(F.col("bought_pairs"), F.col("viewed_pairs"), 2)))


def first_purchase_per_user(t: ExportTables) -> DataFrame:
    """Each cookie's first purchase: time, session and transaction."""
    p = enrich(t.events.where((F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull()))
    first = F.min(F.struct(
        F.col("event_timestamp").alias("ts"), F.col("event_bundle_sequence_id").alias("b"),
        F.col("transaction_id").isNull().alias("tnull"), F.col("transaction_id").alias("tid"),
        F.col("ga_session_id").alias("sid")))
    return (p.groupBy("user_pseudo_id").agg(first.alias("f"))
             .select("user_pseudo_id", F.col("f.ts").alias("event_timestamp"),
                     F.col("f.sid").alias("ga_session_id"), F.col("f.tid").alias("transaction_id")))


def social_proof_counts(t: ExportTables, days: int = 7) -> DataFrame:
    """Per shop-local day and product, the visitors who viewed and who bought it in the last ``days`` days.

    A visitor's day with the product counts for the days that follow it, until the
    visitor's next such day takes over. So each visitor counts once per window, and the
    counts add up without another distinct count.
    """
    day = F.to_date(F.col("event_timestamp") - F.expr("interval 8 hours"))
    last_day = t.events.agg(F.to_date(F.max("event_timestamp") - F.expr("interval 8 hours"))).scalar()
    who = ["item_id", "user_pseudo_id", "event_name"]
    contacts = (t.events.where(F.col("event_name").isin("view_item", "purchase") & (F.col("user_pseudo_id") != ""))
                .select("user_pseudo_id", "event_name", day.alias("day"), F.explode("items.item_id").alias("item_id"))
                .where(valid_item(F.col("item_id"))).distinct())
    following = F.lead("day").over(Window.partitionBy(*who).orderBy("day"))
    until = F.least(F.date_add("day", days - 1), F.date_sub(following, 1), last_day)
    return (contacts.withColumn("until", until)
            .select("item_id", "event_name", F.explode(F.sequence("day", "until")).alias("day"))
            .groupBy("day", "item_id")
            .agg(F.count_if(F.col("event_name") == "view_item").alias("viewers"),
                 F.count_if(F.col("event_name") == "purchase").alias("buyers")))
