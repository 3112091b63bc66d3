"""Association rule recommendations of products that a customer has not yet purchased."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    floor,
)

from starwharf.models.store import ModelStore
from starwharf.operators.baskets import frequent_pairs
from starwharf.operators.joins import lookup_join
from starwharf.operators.running import with_global_row_number
from starwharf.session import run_concurrently
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, Dataset
from starwharf.sources.scratch import materialize

_PURCHASE = ["customernumber", "productcode"]
_RANKS_PER_ROW = 1_000
_RULES_PER_ROW = 1_000
_OFFERS_PER_TASK = 2_000_000
# Customers with more distinct products than this are treated as skewed keys and scored across multiple tasks.
_BUSY_CUSTOMER = 5_000


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = RAW_ZONE_WATERMARK,
    count: int = 10,
    min_support: int = 2,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Recommend the top `count` unpurchased products to every customer with purchases by the cut-off.

    A rule a -> b requires both products to occur together in at least `min_support` orders, and in at least
    the fraction `min_confidence` of the orders containing a.

    A product's score is the total confidence of the rules from the customer's purchases to that product. Best
    sellers fill any remaining positions. Reports how many customers later ordered a recommended product,
    along with the same metric for a best-seller baseline.
    """
    lines = Dataset(spark, data_dir).order_lines()
    lines = materialize(
        lines.select(
            "ordernumber", *_PURCHASE, (col("orderdate") <= cut_off).alias("is_known")
        )
    )
    train_df = lines.filter("is_known")
    owned = materialize(train_df.select(_PURCHASE).distinct())
    mine_rules = partial(association_rules, train_df, min_support, min_confidence)
    rules, best_sellers = run_concurrently(
        spark, [mine_rules, partial(unowned_best_sellers, owned, count)]
    )
    recommendations = materialize(recommend_products(owned, rules, best_sellers, count))

    holdout_df = materialize(lines.filter("NOT is_known").select(_PURCHASE).distinct())
    hits, baseline_hits = run_concurrently(
        spark,
        [
            partial(_count_customers_with_hits, offers, holdout_df)
            for offers in (recommendations, best_sellers)
        ],
    )
    ModelStore(spark, out_dir).report(hits=hits, best_seller_hits=baseline_hits)
    return recommendations


def association_rules(
    lines: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine pairwise association rules as (productcode, suggestion, confidence, support, orders).

    `orders` counts the orders containing the product, and `support` counts those that also contain the suggestion.
    """
    pairs = frequent_pairs(
        lines.selectExpr("ordernumber AS basket", "productcode AS item"), min_support
    )
    directed = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (productcode, suggestion)",
        "baskets",
    )
    rules = lookup_join(
        directed, lines.groupBy("productcode").count(), ["productcode"], "inner"
    )
    count_exprs = "baskets AS support", "count AS orders"
    rules = rules.selectExpr(
        "productcode", "suggestion", "baskets / count AS confidence", *count_exprs
    )
    return materialize(rules.filter(col("confidence") >= min_confidence))


def recommend_products(
    owned: DataFrame, rules: DataFrame, best_sellers: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` unpurchased products by total confidence, falling back to best sellers.

    Joining purchases to rules has a large fan-out, so each product's rules are shuffled as compact integer
    arrays and exploded only in the task that aggregates the scores and selects the top results.
    """
    products = with_global_row_number(
        owned.select("productcode").distinct(), ["productcode"], "product_no"
    )
    products = materialize(
        products.withColumn("product_no", col("product_no").cast("int"))
    )
    product_counts = owned.groupBy("customernumber").count()
    skewed_keys = materialize(
        product_counts.filter(col("count") > _BUSY_CUSTOMER).select("customernumber")
    )
    rule_lists = materialize(_group_rules_by_product(rules, products))
    fallbacks = best_sellers.join(products, "productcode").selectExpr(
        "customernumber",
        "array(product_no) AS product_nos",
        "array(bigint(NULL)) AS supports",
        "sales_rank",
    )

    def build_offers(how: str) -> DataFrame:
        purchases, fallback_offers = (
            df.join(skewed_keys, "customernumber", how) for df in (owned, fallbacks)
        )
        rule_offers = purchases.join(rule_lists, "productcode").drop("productcode")
        return rule_offers.unionByName(fallback_offers, allowMissingColumns=True)

    max_offers = rules.agg(F.sum("orders")).first()[0] or 0
    num_tasks = max(
        int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        max_offers // _OFFERS_PER_TASK,
    )
    non_skewed = _top_offers_from_lists(
        build_offers("left_anti").repartition(num_tasks, "customernumber"), count
    )
    ranked = non_skewed.unionByName(
        _top_offers_from_lists(build_offers("left_semi"), count)
    ).join(products, "product_no")
    return ranked.selectExpr(
        "customernumber", "place AS recommendation_no", "productcode"
    )


def unowned_best_sellers(owned: DataFrame, count: int) -> DataFrame:
    """Return each customer's top `count` unpurchased products by number of buyers, with their sales_rank.

    The search covers only the first `count` ranks plus one for each top-ranked product the customer already
    owns, which avoids a cross join between customers and the full catalogue.
    """
    buyer_counts = owned.groupBy("productcode").agg(F.count("*").alias("buyers"))
    ranks = with_global_row_number(
        buyer_counts, [desc("buyers"), "productcode"], "sales_rank"
    ).drop("buyers")
    owned_ranks = owned.join(ranks, "productcode").drop("productcode")
    product_counts = owned.groupBy("customernumber").agg(F.count("*").alias("products"))
    rank_limits = (
        lookup_join(owned_ranks, product_counts, ["customernumber"], "inner")
        .groupBy("customernumber")
        .agg(expr(f"{count} + count_if(sales_rank <= products + {count}) AS reach"))
    )
    candidates = rank_limits.selectExpr(
        "*", f"explode(sequence(1, reach, {_RANKS_PER_ROW})) AS start"
    ).selectExpr(
        "customernumber",
        f"explode(sequence(start, least(reach, start + {_RANKS_PER_ROW - 1}))) AS sales_rank",
    )
    unowned = candidates.join(
        owned_ranks, ["customernumber", "sales_rank"], "left_anti"
    )
    return materialize(
        _top_n_per_customer(unowned, ["sales_rank"], count)
        .drop("place")
        .join(ranks, "sales_rank")
    )


def _group_rules_by_product(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each product's rules into chunked arrays. A self-reference with null support marks it as owned."""
    indexed_rules = lookup_join(
        rules,
        products.withColumnRenamed("productcode", "suggestion"),
        ["suggestion"],
        "inner",
    )
    row_number = F.row_number().over(
        Window.partitionBy("productcode").orderBy("product_no")
    )
    return (
        indexed_rules.unionByName(products, allowMissingColumns=True)
        .withColumn("chunk", floor(row_number / _RULES_PER_ROW))
        .groupBy("productcode", "chunk")
        .agg(
            F.max("orders").alias("orders"),
            expr("sort_array(collect_list((support, product_no))) AS listed"),
        )
        .selectExpr(
            "productcode",
            "orders",
            "listed.product_no AS product_nos",
            "listed.support AS supports",
        )
    )


def _top_offers_from_lists(offers: DataFrame, count: int) -> DataFrame:
    """Explode and score the offer arrays, keeping the top `count` unpurchased products per customer.

    Product numbers are assigned in product code order, so both break ties the same way.
    """
    scored = (
        offers.selectExpr(
            "*", "inline(arrays_zip(product_nos, supports)) AS (product_no, support)"
        )
        .groupBy("customernumber", "product_no")
        .agg(
            expr("round(sum(support / orders), 9) AS score"),
            expr("min(sales_rank) AS sales_rank"),
            expr("bool_or(support IS NULL AND sales_rank IS NULL) AS is_owned"),
        )
        .filter("NOT is_owned")
    )
    return _top_n_per_customer(
        scored,
        [desc_nulls_last("score"), asc_nulls_last("sales_rank"), "product_no"],
        count,
    )


def _top_n_per_customer(
    rows: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Keep the first `count` rows per customer by `order_by`.

    Spark applies this limit in every task before the shuffle, so few rows are shuffled even for skewed customers.
    """
    row_number = F.row_number().over(
        Window.partitionBy("customernumber").orderBy(*order_by)
    )
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def _count_customers_with_hits(offers: DataFrame, purchases: DataFrame) -> int:
    return (
        offers.join(purchases, _PURCHASE, "left_semi")
        .select("customernumber")
        .distinct()
        .count()
    )
