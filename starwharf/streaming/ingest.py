"""Streaming ingestion jobs: load landed records, deduplicate replayed rows and maintain the sales fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from starwharf.operators.cleaning import clean_and_deduplicate
from starwharf.operators.key_blocks import KeyBitmapFilter
from starwharf.operators.ordered_join import ordered_join
from starwharf.operators.records import parse_records
from starwharf.sales import FACT_SALES, ORDERS
from starwharf.schema import TableSpec
from starwharf.sources.dataset import QUARANTINE_SCHEMA, filter_table_records
from starwharf.streaming.job import StreamJob
from starwharf.warehouse.star import with_line_total

_POSITION_TYPE = "struct<batch_date: date, file_id: bigint, line_no: bigint>"


class RecordLoader(StreamJob):
    """Maintains the current row per key from a stream of landed lines and quarantines individual invalid records.

    Insert-only columns come from a key's earliest record and the others from its latest, by landing position.
    Both positions are stored with the row, so the result is independent of arrival order.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str | None = None):
        super().__init__(spark, path)
        self.spec = spec
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)
        self._rows = self._table(
            spec.name,
            f"{spec.ddl}, first_seen {_POSITION_TYPE}, last_seen {_POSITION_TYPE}",
            spec.keys,
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return parse_records(
            filter_table_records(super().prepare(*streams), self.spec), self.spec
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)
        position = struct("batch_date", "file_id", "line_no")
        valid_df = batch_df.filter("reason IS NULL").select(
            *self.spec.columns,
            position.alias("first_seen"),
            position.alias("last_seen"),
        )
        keys_df = valid_df.select(*self.spec.keys)
        self._rows.rewrite(
            keys_df,
            lambda stored: self._first_and_last(stored.union(valid_df)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._rows.read().select(self.spec.columns)

    def _first_and_last(self, df: DataFrame) -> DataFrame:
        keys = self.spec.keys
        insert_only = self.spec.insert_only
        update_columns = [
            name for name in self.spec.columns if name not in keys + insert_only
        ]
        first = F.min(struct("first_seen", *insert_only))
        last = F.max(struct("last_seen", *update_columns))
        return (
            df.groupBy(*keys)
            .agg(first.alias("first"), last.alias("last"))
            .select(*keys, "first.*", "last.*")
        )


class StreamDeduplicator(StreamJob):
    """Appends exactly one row per non-null key to a table, with no time limit on duplicate detection."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str | None = None):
        super().__init__(spark, path)
        self.spec = spec
        self._passed = self._table(spec.name, spec.ddl, spec.keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = list(self.spec.keys)
        existing_df = self._passed.read_near(batch_df, keys[0])
        self._passed.append(
            clean_and_deduplicate(batch_df, keys, self.spec.columns).join(
                existing_df, keys, "left_anti"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._passed.read()


class SalesFact(StreamJob):
    """Maintains the sales fact table from streams of order headers and order lines, assuming no duplicates.

    Lines are written immediately. If a line's header is late, the header columns stay null until it arrives.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self._headers = self._table(ORDERS.name, ORDERS.ddl, ORDERS.keys)
        self._fact = self._table(FACT_SALES.name, FACT_SALES.ddl, FACT_SALES.keys)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        headers, lines = streams
        return headers.withColumn("is_header", lit(True)).unionByName(
            lines, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        headers = batch_df.filter("is_header")
        lines = batch_df.filter("is_header IS NULL")
        self._headers.append(headers, batch_id)
        matching_headers = KeyBitmapFilter(lines, "ordernumber").matching(
            self._headers.read_near(lines, "ordernumber")
        )
        merge = partial(
            _merge_headers_and_lines,
            headers=headers,
            lines=with_line_total(lines),
            own_headers=matching_headers,
        )
        self._fact.rewrite(
            headers.select("ordernumber"), merge, batch_id, in_key_order=True
        )

    def read(self) -> DataFrame:
        return self._fact.read()


def _merge_headers_and_lines(
    stored: DataFrame, headers: DataFrame, lines: DataFrame, own_headers: DataFrame
) -> DataFrame:
    """Join `stored` rows to the new `headers`, and new `lines` to `own_headers`, in a single shuffle."""
    header_columns = [name for name in ORDERS.columns if name not in ORDERS.keys]

    def union_with_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        existing_df = existing_df.withColumn("is_new", lit(False))
        new_df = new_df.withColumn("is_new", lit(True))
        return existing_df.unionByName(new_df, allowMissingColumns=True)

    fact_df = union_with_flag(
        stored, lines.select(stored.drop(*header_columns).columns)
    )
    lookup_df = union_with_flag(
        *(
            df.select("ordernumber", struct(header_columns).alias("head"))
            for df in (headers, own_headers)
        )
    )
    joined_df = ordered_join(fact_df, lookup_df, ["ordernumber", "is_new"])
    return joined_df.withColumns(
        {name: coalesce(f"head.{name}", name) for name in header_columns}
    ).select(stored.columns)
