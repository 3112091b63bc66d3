"""Graph and similarity analysis: co-purchased products, duplicate or similar customers, and the sales hierarchy."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from starwharf.functions.money import amount
from starwharf.operators.baskets import frequent_pairs, frequent_itemsets
from starwharf.operators.cleaning import drop_null_keys
from starwharf.operators.graph import connected_components, page_rank, roll_up
from starwharf.operators.joins import lookup_join
from starwharf.operators.similarity import similar_sets
from starwharf.plans import sql_parts as sql
from starwharf.sales import EMPLOYEES, ORDERDETAILS
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import materialize

MIN_PHONE_DIGITS = 7

_BASKETS_CTE = """baskets AS (
    SELECT DISTINCT ordernumber, productcode FROM raw_orderdetails
    WHERE ordernumber IS NOT NULL AND productcode IS NOT NULL)"""


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    order_lines = drop_null_keys(
        Dataset(spark, data_dir)["raw_orderdetails"], ORDERDETAILS.keys
    )
    return order_lines.selectExpr("ordernumber AS basket", "productcode AS item")


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Return co-purchased product pairs with their lift, the ratio of observed to expected co-occurrence."""
    baskets = _read_baskets(spark, data_dir)
    pairs = frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    order_counts = baskets.groupBy("item").agg(count_distinct("basket"))
    for side in "ab":
        pairs = lookup_join(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    total_orders = baskets.agg(count_distinct("basket").cast("double")).scalar()
    lift = (
        col("pair_orders")
        * total_orders
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


PRODUCT_PAIR_AFFINITY_SQL = f"""
    WITH {_BASKETS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY productcode) AS orders FROM baskets)
    SELECT a.productcode AS product_a, b.productcode AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) * (SELECT count(DISTINCT ordernumber) FROM baskets) / (a.orders * b.orders) AS lift
    FROM counted a JOIN counted b ON a.ordernumber = b.ordernumber AND a.productcode < b.productcode
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
"""


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 10
) -> DataFrame:
    """Find bundle candidates: itemsets of three to five products that appear in at least `min_orders` orders."""
    itemsets = frequent_itemsets(
        _read_baskets(spark, data_dir), min_orders, min_size=3, max_size=5
    )
    return itemsets.selectExpr(
        "array_join(items, ',') AS product_set",
        "size(items) AS set_size",
        "baskets AS order_count",
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
    WITH RECURSIVE {_BASKETS_CTE},
    found(ordernumber, items) AS (
        SELECT ordernumber, [productcode] FROM baskets
        UNION ALL
        SELECT ordernumber, items || [productcode] AS larger FROM found JOIN baskets USING (ordernumber)
        WHERE productcode > items[-1] AND len(items) < 5 QUALIFY count(*) OVER (PARTITION BY larger) >= 10)
    SELECT array_to_string(items, ',') AS product_set, len(items) AS set_size, count(*) AS order_count
    FROM found WHERE len(items) >= 3 GROUP BY items
"""


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, min_orders: int = 2, iterations: int = 10
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared order count."""
    baskets = _read_baskets(spark, data_dir)
    edges = frequent_pairs(baskets, min_orders).toDF("a", "b", "weight")
    ranked = page_rank(baskets.selectExpr("item AS node").distinct(), edges, iterations)
    return ranked.toDF("productcode", "neighbour_count", "score")


PRODUCT_COPURCHASE_RANK_SQL = f"""
    WITH RECURSIVE {_BASKETS_CTE},
    arcs AS (
        SELECT a.productcode AS giver, b.productcode AS taker,
               count(*) / sum(count(*)) OVER (PARTITION BY a.productcode) AS share
        FROM baskets a JOIN baskets b ON a.ordernumber = b.ordernumber AND a.productcode <> b.productcode
        GROUP BY 1, 2 HAVING count(*) >= 2),
    products AS (
        SELECT productcode, (SELECT count(*) FROM arcs WHERE giver = productcode) AS neighbour_count,
               count(*) OVER () AS n
        FROM baskets GROUP BY 1),
    scores AS (
        SELECT 0 AS iteration, *, 1 / n AS score FROM products
        UNION ALL
        SELECT iteration + 1, productcode, neighbour_count, n,
               0.15::double / n + 0.85 * (coalesce(passed, 0) + sum(if(neighbour_count = 0, score, 0)) OVER () / n)
        FROM scores
        LEFT JOIN (SELECT taker, sum(share * score) AS passed FROM arcs JOIN scores ON giver = productcode
                   GROUP BY 1) ON taker = productcode
        WHERE iteration < 10)
    SELECT productcode, neighbour_count, score FROM scores WHERE iteration = 10
"""


def similar_customers(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(1, 2),
    min_products: int = 5,
) -> DataFrame:
    """Find all customer pairs whose purchased product sets have a Jaccard similarity of at least `threshold`."""
    purchases = (
        Dataset(spark, data_dir)
        .order_lines()
        .selectExpr("customernumber AS set_id", "productcode AS token")
    )
    pairs = similar_sets(purchases, threshold, min_products)
    return pairs.toDF("customer_a", "customer_b", "shared_products", "similarity")


SIMILAR_CUSTOMERS_SQL = f"""
    WITH ranges AS (
        SELECT customernumber, productcode, count(*) OVER (PARTITION BY customernumber) AS n
        FROM {sql.ORDER_LINES} GROUP BY 1, 2 QUALIFY n >= 5)
    SELECT a.customernumber AS customer_a, b.customernumber AS customer_b, count(*) AS shared_products,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM ranges a JOIN ranges b ON a.productcode = b.productcode AND a.customernumber < b.customernumber
    GROUP BY 1, 2, a.n, b.n HAVING similarity >= 0.5
"""


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customers that are linked, directly or transitively, by phone number or address.

    Phones match on digits only, and addresses are trimmed and lowercased. Each customer is linked only to
    the lowest customer number with the same match key, so common values do not create a quadratic edge count.
    """
    customers = Dataset(spark, data_dir)["src_customers"]
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    address = array(
        *(lower(trim(name)) for name in ("country", "postalcode", "addressline1"))
    )
    match_keys = array(
        when(length(phone_digits) >= MIN_PHONE_DIGITS, array(phone_digits)),
        when(forall(address, lambda part: part != ""), address),
    )
    match_key = explode(array_compact(match_keys)).alias("contact")
    customer_contacts = customers.select(col("customernumber").alias("a"), match_key)
    min_customer_ids = customer_contacts.groupBy("contact").agg(F.min("a").alias("b"))
    components = connected_components(
        lookup_join(customer_contacts, min_customer_ids, ["contact"], "inner")
    )

    clustered = customers.join(
        components.withColumnRenamed("node", "customernumber"), "customernumber", "left"
    )
    clustered = clustered.select(
        "customernumber", coalesce("component", "customernumber").alias("cluster_id")
    )
    sizes = components.groupBy(col("component").alias("cluster_id")).agg(
        expr("count(*) + 1 AS cluster_size")
    )
    with_cluster_size = lookup_join(clustered, sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )
    return with_cluster_size.select("customernumber", "cluster_id", "cluster_size")


CUSTOMER_DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE accounts AS (
        SELECT customernumber, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
               nullif(lower(trim(COLUMNS('^(country|postalcode|addressline1)$'), ' ')), '')
        FROM src_customers),
    links AS (
        SELECT x.customernumber AS a, y.customernumber AS b FROM accounts x JOIN accounts y USING (digits)
        WHERE length(digits) >= {MIN_PHONE_DIGITS}
        UNION SELECT x.customernumber, y.customernumber
              FROM accounts x JOIN accounts y USING (country, postalcode, addressline1)),
    reach(customernumber, other) AS (
        SELECT customernumber, customernumber FROM accounts
        UNION SELECT customernumber, b FROM reach JOIN links ON a = other)
    SELECT customernumber, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""


def sales_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up team size, depth, customers and revenue over each employee and their direct and indirect reports.

    Each member is counted once, even if reporting lines form a cycle or an employee has multiple managers.
    """
    dataset = Dataset(spark, data_dir)
    edges = materialize(
        dataset.sound_records(EMPLOYEES).selectExpr(
            "employeenumber AS child", "reportsto AS parent"
        )
    )
    customer_spend = (
        dataset.valued_orders()
        .groupBy("customernumber")
        .agg(F.sum("amount").alias("spend"))
    )
    sales_rep_totals = (
        dataset["src_customers"]
        .join(customer_spend, "customernumber", "left")
        .groupBy(col("salesrepemployeenumber").alias("child"))
        .agg(count("*").alias("customers"), F.sum("spend").alias("revenue"))
    )
    employees = edges.select("child").distinct().join(sales_rep_totals, "child", "left")
    employee_metrics = employees.select(
        col("child").alias("node"),
        lit(1).alias("team_size"),
        coalesce("customers", lit(0)).alias("customer_count"),
        amount("revenue").alias("team_revenue"),
    )
    return roll_up(materialize(employee_metrics), edges).selectExpr(
        "node AS employeenumber",
        "team_size",
        "depth AS team_depth",
        "customer_count",
        "team_revenue",
    )


SALES_TEAM_ROLLUP_SQL = f"""
    WITH RECURSIVE staff AS (SELECT DISTINCT employeenumber, reportsto FROM {sql.sound_records(EMPLOYEES)}),
    chains(path) AS (
        SELECT DISTINCT [employeenumber] FROM staff
        UNION ALL SELECT path || [employeenumber] FROM chains JOIN staff ON reportsto = path[-1]
                  WHERE NOT list_contains(path, employeenumber)),
    teams AS (SELECT path[1] AS leader, path[-1] AS member, min(len(path)) - 1 AS depth FROM chains GROUP BY ALL),
    books AS (
        SELECT salesrepemployeenumber AS member, count(DISTINCT customernumber) AS customers,
               sum(amount) AS revenue
        FROM src_customers LEFT JOIN {sql.ORDERS_WITH_AMOUNT} USING (customernumber) GROUP BY 1)
    SELECT leader AS employeenumber, count(*) AS team_size, max(depth) AS team_depth,
           coalesce(sum(customers), 0)::bigint AS customer_count, coalesce(sum(revenue), 0) AS team_revenue
    FROM teams LEFT JOIN books USING (member) GROUP BY 1
"""
