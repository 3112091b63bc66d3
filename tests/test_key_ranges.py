from random import Random

import pytest

from starwharf.operators.key_ranges import key_range_filter
from starwharf.sources.table import StoredTable

POWERS_OF_TWO = [
    sign * 2**power + offset
    for sign in (-1, 1)
    for power in range(63)
    for offset in (-1, 0, 1)
]


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        ("bigint", [-(2**63), 2**63 - 1, None]),
        ("bigint", POWERS_OF_TWO),
        ("bigint", Random(0).sample(range(-(10**9), 10**9), 500)),
        ("int", [-(2**31), 7, 7, 2**31 - 1]),
        ("string", ["b", "", None]),
        ("bigint", [None]),
        ("bigint", []),
    ],
)
def test_key_range_filter_keeps_all_batch_keys(frame, key_type, keys):
    batch_df = frame(f"key {key_type}", *zip(keys))
    assert batch_df.filter(key_range_filter(batch_df, "key")).count() == len(keys)


def test_outlier_key_does_not_cause_full_table_scan(
    spark, frame, tmp_path, as_if_large
):
    table = StoredTable(spark, str(tmp_path), "key bigint", order_by=["key"])
    table.append(spark.range(80_000).toDF("key"))
    pruned_df = table.read_near(frame("key bigint", (3,), (79_998,), (79_999,)), "key")
    keys = {key for (key,) in pruned_df.collect()}
    assert {3, 79_998, 79_999} <= keys
    assert len(keys) < 200
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 80_000 / 3
