"""Whom an offer should reach, and which products sell together."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.money import money_sum, ratio
from promolens.schema import PURCHASE_COLUMNS
from promolens.sources.parquet import staged

GMV_TYPE = "decimal(22,2)"
DIGIT = 16              # bits counted in one pass of ``values_at_ranks``
ROWS_PER_TASK = 500_000  # rows that one task groups; each takes up to 1 KB of its memory


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks should group ``rows`` rows, so that one needs no more memory when tables grow."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def values_at_ranks(df: DataFrame, columns: list[str], ranks: list[int]) -> dict[str, list[int]]:
    """The values at ``ranks`` (1 is the smallest) of each whole-number column, without a sort.

    Values are counted by their leading bits, then by the next bits among those that begin
    like a wanted value.  At most 65,536 counts for each wanted value reach the driver.
    """
    found = {(c, r): (0, r) for c in columns for r in ranks}    # leading bits, rank among values that have them
    for shift in range(64 - DIGIT, -1, -DIGIT):
        digits = df.select(F.inline(F.array(*(
            F.struct(F.lit(c).alias("name"), F.shiftright(F.col(c), shift).alias("bits")) for c in columns))))
        if shift + DIGIT < 64:
            heads = {c: sorted({found[c, r][0] for r in ranks}) for c in columns}
            digits = digits.where(reduce(or_, (
                (F.col("name") == c) & F.shiftright("bits", DIGIT).isin(heads[c]) for c in columns)))
        counts = sorted(map(tuple, digits.groupBy("name", "bits").count().collect()))
        for (column, rank), (head, left) in found.items():
            for name, bits, n in counts:
                if name == column and (shift + DIGIT == 64 or bits >> DIGIT == head):
                    if left <= n:
                        found[column, rank] = bits, left
                        break
                    left -= n
    return {c: [found[c, r][0] for r in ranks] for c in columns}


def customer_scores(purchases: DataFrame) -> DataFrame:
    """Every customer's recency, frequency and value, each scored 1 (worst) to 5 against all customers.

    A score is one plus the number of fifths of all customers that do strictly worse, so equal
    customers score alike.  Repeated rows count once.
    """
    # Placed by customer and order, rows need no second shuffle to drop repeats and add up orders.
    tasks = tasks_for(purchases, purchases.count())
    rows = purchases.select(PURCHASE_COLUMNS).repartition(tasks, "customer_id", "order_id").distinct()
    orders = rows.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("day"), money_sum(F.col("final_price")).alias("gmv"),
        F.count("discount_percent").alias("known"),
        F.count(F.when(F.col("discount_percent") > 0, True)).alias("discounted"))
    customers = staged(orders.groupBy("customer_id").agg(
        F.unix_date(F.max("day")).cast("bigint").alias("recency"), F.count(F.lit(1)).alias("frequency"),
        (F.coalesce(F.sum("gmv"), F.lit(0)) * 100).cast("bigint").alias("value"),
        ratio(F.sum("discounted"), F.sum("known")).alias("discounted_share")), "customers")
    n, last = customers.agg(F.count(F.lit(1)), F.max("recency")).first()
    measures = ["recency", "frequency", "value"]
    limits = values_at_ranks(customers, measures, [-(-k * n // 5) for k in range(1, 5)]) if n else {}

    def score(measure: str) -> Column:
        passed = (F.when(F.col(measure) > limit, 1).otherwise(0) for limit in limits.get(measure, []))
        return sum(passed, F.lit(1)).alias(f"{measure}_score")

    return customers.select(
        "customer_id", (F.lit(last) - F.col("recency")).cast("int").alias("recency_days"),
        F.col("frequency").alias("orders"), (F.col("value").cast("decimal(20,0)") * F.expr("0.01BD")).cast(GMV_TYPE).alias("gmv"),
        "discounted_share", *map(score, measures))


def bundle_candidates(purchases: DataFrame, min_customers: int = 10) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers bought both of.

    ``lift`` says how many times more customers that is than if products were bought
    independently.  The customers with the most products would make most of the pairs.  As
    there are fewer of them than a pair needs, every wanted pair also occurs with someone else:
    theirs are never made, only looked up for the pairs of all others.
    """
    bought = staged(purchases.select("customer_id", "product_id").distinct(), "bought_products")
    baskets = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    made = F.col("n") * (F.col("n") - 1) / 2
    everyone, made_by_all = baskets.agg(F.count(F.lit(1)), F.coalesce(F.sum(made), F.lit(0)).cast("bigint")).first()
    top = baskets.orderBy(F.desc("n"), "customer_id").limit(max(min_customers, 1) - 1).collect()
    large = F.col("customer_id").isin([r.customer_id for r in top])
    products = staged(bought.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("customers"), F.collect_list(F.when(large, F.col("customer_id"))).alias("large"))
        .where(F.col("customers") >= min_customers), "bundle_products")
    # Pairs are counted within groups of customers first, which keeps frequent pairs from piling up in one task.
    tasks = tasks_for(bought, made_by_all - sum(r.n * (r.n - 1) // 2 for r in top))
    product = F.struct("product_id", "in_large")
    others = (bought.where(~large).join(products.select("product_id", F.size("large").alias("in_large")), "product_id")
              .select(F.pmod(F.hash("customer_id"), F.lit(tasks)).alias("part"), "customer_id", product.alias("product"))
              .repartition(tasks, "part").groupBy("part", "customer_id").agg(F.collect_list("product").alias("basket")))
    pairs = (others.select("part", "basket", F.explode("basket").alias("a"))
             .select("part", "a", F.explode("basket").alias("b")).where("a.product_id < b.product_id")
             .groupBy("part", F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.least("a.in_large", "b.in_large")).alias("more"))
             .repartition(tasks, "product_a", "product_b").groupBy("product_a", "product_b")
             .agg(F.sum("n").alias("n"), F.min("more").alias("more"))
             # Only pairs that the largest baskets could still complete are looked up there.
             .where(F.col("n") + F.col("more") >= min_customers).drop("more"))
    both = F.col("n") + F.size(F.array_intersect("large_a", "large_b"))
    return (pairs.join(products.toDF("product_a", "customers_a", "large_a"), "product_a")
            .join(products.toDF("product_b", "customers_b", "large_b"), "product_b")
            .withColumn("customers_both", both.cast("bigint")).where(F.col("customers_both") >= min_customers)
            .select("product_a", "product_b", "customers_a", "customers_b", "customers_both",
                    (F.col("customers_both").cast("double") * everyone
                     / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift")))
