"""Reports over the price fact table: prices, sales, customers and labels.

The fact table F is the existing price fact table (older rows read null in
the four sales columns) plus the cleaned landed events whose key it does
not hold yet. Reports group by product *label* (the name, else the id),
compared exactly, so ids sharing a name merge, as on the price dashboard.

Every report aggregates with partial (map-side) aggregation; "first/last
row per group" uses max/min over a struct instead of a ranking window, so
a product with a large share of events never lands in one task. The
ordered reports that need a predecessor or a global position use
partitioned windows over time buckets and per-partition offsets instead
of one global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import utc_date_text
from quarry.operators.events import bronze_outcomes, clean_events
from quarry.operators.ranking import numbered
from quarry.sources.lake import materialize
from quarry.sources.tables import bronze_events, price_facts

SALES_COLUMNS = {"quantity": "int", "amount": "double", "payment_method": "string", "customer": "string"}

FACT_COLUMNS = [
    "event_key", "component_id", "component_name", "price", "currency", "quantity", "amount",
    "payment_method", "customer", "event_timestamp", "received_at", "load_ts",
]


def with_sales_columns(facts: DataFrame) -> DataFrame:
    """Adds the four sales columns (null) where a fact table predates them."""
    for name, dtype in SALES_COLUMNS.items():
        if name not in facts.columns:
            facts = facts.withColumn(name, F.lit(None).cast(dtype))
    return facts


def new_fact_rows(clean: DataFrame, facts: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Cleaned events whose key the fact table does not hold yet (insert-if-absent)."""
    fresh = clean.join(facts.select("event_key"), "event_key", "left_anti")
    return fresh.withColumn("load_ts", load_ts if load_ts is not None else F.current_timestamp())


def price_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price fact table after loading every landed event: existing rows plus new keys."""
    existing = with_sales_columns(price_facts(spark, tables_dir))
    clean = clean_events(bronze_outcomes(bronze_events(spark, tables_dir)))
    appended = new_fact_rows(clean, existing)
    return existing.select(*FACT_COLUMNS).unionByName(appended.select(*FACT_COLUMNS))


def label() -> Column:
    """The product label: the name, else the id."""
    return F.coalesce(F.col("component_name"), F.col("component_id"))


def price_event_count(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count(F.lit(1)).alias("events"))


def _ranked_totals(facts: DataFrame, value: str, out: str, cast: str) -> DataFrame:
    """Sum of `value` per label (0 when all null), ranked; empty when no row has a value."""
    totals = materialize(
        facts.groupBy(label().alias("label")).agg(
            F.coalesce(F.sum(value), F.lit(0)).cast(cast).alias(out), F.count(value).alias("n_values")
        )
    )
    some = totals.agg(F.max("n_values") > 0).scalar()
    ranked = numbered(totals.filter(some), [F.desc(out), F.asc("label")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "label", out)


def revenue_by_product(facts: DataFrame) -> DataFrame:
    return _ranked_totals(facts, "amount", "amount", "double")


def units_by_product(facts: DataFrame) -> DataFrame:
    return _ranked_totals(facts, "quantity", "units", "bigint")


def payment_distribution(facts: DataFrame) -> DataFrame:
    counts = (
        facts.filter(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = counts.agg(F.sum("events")).scalar()
    return counts.withColumn("share", F.col("events") / total)


def optional_field_presence(facts: DataFrame) -> DataFrame:
    return facts.agg(
        (F.count("amount") > 0).alias("has_amount"),
        (F.count("quantity") > 0).alias("has_quantity"),
        (F.count("payment_method") > 0).alias("has_payment_method"),
    )


def latest_price_by_product(facts: DataFrame) -> DataFrame:
    """Latest row per label by event time, ties to the larger event_key."""
    last = F.max(F.struct("event_timestamp", "event_key", "price", "currency")).alias("_last")
    return facts.groupBy(label().alias("label")).agg(last).select(
        "label",
        F.col("_last.price").alias("price"),
        F.col("_last.currency").alias("currency"),
        F.col("_last.event_timestamp").alias("event_timestamp"),
    )


def daily_price_summary(facts: DataFrame) -> DataFrame:
    day = F.to_date(utc_date_text("event_timestamp")).alias("day")
    close = F.max(F.struct("event_timestamp", "event_key", "price"))
    return facts.groupBy(label().alias("label"), day).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        close["price"].alias("close_price"),
    )


def revenue_by_product_currency(facts: DataFrame) -> DataFrame:
    return facts.groupBy(label().alias("label"), "currency").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
    )


def customer_purchases(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
            F.count_distinct(label()).alias("products"),
        )
    )


def label_collisions(facts: DataFrame) -> DataFrame:
    """Labels carried by more than one product id, which merge in label-based reports."""
    per_label = facts.groupBy(label().alias("label")).agg(
        F.array_sort(F.collect_set("component_id")).alias("component_ids"),
        F.count(F.lit(1)).alias("events"),
    )
    return per_label.select(
        "label", F.size("component_ids").cast("bigint").alias("ids"), "component_ids", "events"
    ).filter(F.col("ids") > 1)


def distinct_customers_by_product(facts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per label (HyperLogLog++, mergeable partial sketches)."""
    return facts.groupBy(label().alias("label")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer", rsd).cast("double").alias("customers_est"),
    )


def price_series(facts: DataFrame) -> DataFrame:
    """Every fact row with its position in (event_timestamp, event_key) order."""
    cols = [
        "event_key", "component_id", "component_name", "price", "quantity", "amount",
        "payment_method", "customer", "event_timestamp",
    ]
    rows = numbered(facts.select(*cols), [F.col("event_timestamp"), F.col("event_key")], "seq")
    return rows.select("seq", "event_key", label().alias("label"), *cols[1:])


def price_changes(facts: DataFrame) -> DataFrame:
    """Each change of a label's price between consecutive priced events in event-time order.

    Rows are compared with their predecessor inside (label, hour) buckets,
    so a busy product is spread over many window partitions. The first row
    of a bucket takes its predecessor from the last row of the label's
    previous non-empty bucket, found on the much smaller per-bucket table.
    """
    priced = materialize(
        facts.filter(F.col("price").isNotNull()).select(
            label().alias("label"),
            F.date_trunc("hour", "event_timestamp").alias("_bucket"),
            "event_timestamp",
            "event_key",
            "price",
        )
    )
    in_bucket = Window.partitionBy("label", "_bucket").orderBy("event_timestamp", "event_key")
    with_prev = priced.withColumn("prev_price", F.lag("price").over(in_bucket)).withColumn(
        "_first_in_bucket", F.row_number().over(in_bucket) == 1
    )
    bucket_last = priced.groupBy("label", "_bucket").agg(
        F.max(F.struct("event_timestamp", "event_key", "price"))["price"].alias("_last_price")
    )
    by_label = Window.partitionBy("label").orderBy("_bucket")
    carry = bucket_last.select(
        "label", "_bucket", F.lag("_last_price").over(by_label).alias("_carried_price")
    )
    firsts = with_prev.filter("_first_in_bucket").join(carry, ["label", "_bucket"], "left")
    firsts = firsts.withColumn("prev_price", F.col("_carried_price")).drop("_carried_price")
    rest = with_prev.filter(~F.col("_first_in_bucket"))
    both = rest.unionByName(firsts)
    return both.filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        "event_key",
        "label",
        "event_timestamp",
        "prev_price",
        "price",
        (F.col("price") - F.col("prev_price")).alias("change"),
    )


def fact_contract_audit(facts: DataFrame) -> DataFrame:
    """Violations of the price fact table's constraints, always five rules."""
    from quarry.plans.trip_reports import _rules_to_rows

    per_key = facts.groupBy("event_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.length("component_id") > 60).alias("id_long"),
        F.count_if(F.length("component_name") > 200).alias("name_long"),
        F.count_if(F.length("currency") > 10).alias("cur_long"),
    )
    totals = per_key.agg(
        F.sum(F.when(F.col("event_key").isNull(), F.col("n"))).alias("key_null"),
        F.sum(F.when(F.col("event_key").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("key_repeated"),
        F.sum("id_long").alias("id_too_long"),
        F.sum("name_long").alias("name_too_long"),
        F.sum("cur_long").alias("currency_too_long"),
    )
    return _rules_to_rows(
        totals, ["key_null", "key_repeated", "id_too_long", "name_too_long", "currency_too_long"]
    )


# Entry points over the raw tables ------------------------------------------


def _over_facts(report):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(price_fact_table(spark, tables_dir))

    run.__name__ = f"{report.__name__}_from_tables"
    run.__doc__ = f"{report.__name__} over the price fact table after loading the landed events."
    return run


price_event_count_from_tables = _over_facts(price_event_count)
revenue_by_product_from_tables = _over_facts(revenue_by_product)
units_by_product_from_tables = _over_facts(units_by_product)
payment_distribution_from_tables = _over_facts(payment_distribution)
optional_field_presence_from_tables = _over_facts(optional_field_presence)
latest_price_by_product_from_tables = _over_facts(latest_price_by_product)
price_series_from_tables = _over_facts(price_series)
daily_price_summary_from_tables = _over_facts(daily_price_summary)
price_changes_from_tables = _over_facts(price_changes)
revenue_by_product_currency_from_tables = _over_facts(revenue_by_product_currency)
customer_purchases_from_tables = _over_facts(customer_purchases)
label_collisions_from_tables = _over_facts(label_collisions)
distinct_customers_by_product_from_tables = _over_facts(distinct_customers_by_product)


def fact_contract_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the existing price fact table as stored."""
    return fact_contract_audit(price_facts(spark, tables_dir))
