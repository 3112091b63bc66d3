"""First-in, first-out (FIFO) allocation between two queues of amounts, such as payments and orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, isnotnull

from starwharf.operators.running import with_running_aggregates


def allocate_in_order(
    supply: DataFrame, demand: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate each supply item to the earliest unfilled demand with the same key.

    Both inputs have the keys, a positive `amount`, and an `item` that identifies the row and sorts in queue
    order. The result has the keys, both items as `supply` and `demand`, and the amount `allocated`. Surplus
    supply is returned with a null demand.

    Cumulative sums turn each queue's items into intervals on a shared axis, where each overlap is an allocation.
    Every overlap begins at the start of one of its two intervals, so each item only needs to be matched with the
    other queue's interval that is open at its start. This takes two running aggregates instead of a range join,
    and a single key can be spread over any number of tasks.
    """
    # A trailing sentinel demand, equal to the total supply, absorbs any surplus.
    sentinel_demand = supply.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    queues = (
        supply.withColumnRenamed("item", "supply")
        .unionByName(
            demand.withColumnRenamed("item", "demand"), allowMissingColumns=True
        )
        .unionByName(sentinel_demand, allowMissingColumns=True)
        .withColumn("is_supply", isnotnull("supply"))
    )
    queue_order = ["supply", asc_nulls_last("demand")]
    with_offsets = with_running_aggregates(
        queues, queue_order, [*keys, "is_supply"], sums={"start": "amount"}
    )
    intervals = with_offsets.selectExpr(
        *keys, "is_supply", "start", "start + amount AS stop", "supply", "demand"
    )

    open_intervals = {
        "open_supply": expr("IF(is_supply, struct(stop, supply), NULL)"),
        "open_demand": expr("IF(is_supply, NULL, struct(stop, demand))"),
    }
    matched = with_running_aggregates(
        intervals, ["start", "is_supply"], keys, maxima=open_intervals
    )
    return (
        matched.withColumn(
            "other_stop", expr("IF(is_supply, open_demand.stop, open_supply.stop)")
        )
        .filter("other_stop > start")
        .selectExpr(
            *keys,
            "IF(is_supply, supply, open_supply.supply) AS supply",
            "IF(is_supply, open_demand.demand, demand) AS demand",
            "least(stop, other_stop) - start AS allocated",
        )
    )
