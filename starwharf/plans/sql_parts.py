"""DuckDB SQL fragments shared by the jobs' queries."""

from collections.abc import Sequence

from starwharf.schema import MONEY, Field, TableSpec

ORDER_LINES = "(SELECT * FROM src_orderdetails JOIN src_orders USING (ordernumber))"

DATED_LINES = "(SELECT d.*, o.orderdate FROM src_orderdetails d JOIN src_orders o USING (ordernumber))"

ORDERS_WITH_AMOUNT = """(
    SELECT * FROM src_orders
    LEFT JOIN (SELECT ordernumber, sum(quantityordered::decimal(20) * priceeach) AS amount
               FROM src_orderdetails GROUP BY ALL) USING (ordernumber))"""

ORDER_DATE_SPINE = """(
    SELECT unnest(generate_series(min(orderdate), max(orderdate), INTERVAL 1 DAY))::date AS calendar_day
    FROM src_orders)"""

LINE_VALUE = "(quantityordered::decimal(20) * priceeach)"


def single_line(expr: str) -> str:
    return rf"regexp_replace({expr}, '[\r\n]', ' ', 'g')"


def matching_column_names(columns: Sequence[str], predicate: str) -> str:
    """Build SQL for the comma-separated names of columns matching `predicate`, where {0} is the column placeholder."""
    name_exprs = (
        f"if({predicate.format(column)}, '{column}', NULL)" for column in columns
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def csv_line(columns: Sequence[str]) -> str:
    """Build SQL that serializes a row as a CSV record in the landing format."""
    string_exprs = (
        single_line(f"coalesce({column}::varchar, '')") for column in columns
    )
    return " || ',' || ".join(
        f"""'"' || replace({expr}, '"', '""') || '"'""" for expr in string_exprs
    )


def as_landed(relation: str, fields: Sequence[Field]) -> str:
    """Build SQL that applies the landing format: line breaks become spaces and empty strings become null."""
    columns = (
        (
            f"nullif({single_line(field.name)}, '') AS {field.name}"
            if field.type == "string"
            else field.name
        )
        for field in fields
    )
    return f"(SELECT {', '.join(columns)} FROM {relation})"


def cleaned(spec: TableSpec, columns: Sequence[str]) -> str:
    """Build SQL that drops null keys from a raw table and keeps the first row per key, ordered by `columns`."""
    return f"""(
        SELECT {', '.join(columns)} FROM raw_{spec.name}
        WHERE {' AND '.join(f'{key} IS NOT NULL' for key in spec.keys)}
        QUALIFY row_number() OVER (PARTITION BY {', '.join(spec.keys)}
                                   ORDER BY {', '.join(f'{name} NULLS LAST' for name in columns)}) = 1)"""


def upserted(target: str, source: str, spec: TableSpec) -> str:
    """Build SQL for the result of upserting `source` into `target`, with each row's `outcome`."""
    join_condition = " AND ".join(f"t.{key} = s.{key}" for key in spec.keys)
    update_columns = [name for name in spec.columns if name not in spec.insert_only]
    change_condition = " OR ".join(
        f"t.{name} IS DISTINCT FROM s.{name}" for name in update_columns
    )
    columns = ", ".join(spec.columns)
    return f"""(
        SELECT {', '.join(f's.{name}' if name in update_columns else f't.{name}' for name in spec.columns)},
               if({change_condition}, 'changed', 'unchanged') AS outcome
        FROM {target} t JOIN {source} s ON {join_condition}
        UNION ALL SELECT {columns}, 'kept' FROM {target} t ANTI JOIN {source} s ON {join_condition}
        UNION ALL SELECT {columns}, 'inserted' FROM {source} s ANTI JOIN {target} t ON {join_condition})"""


def validated_records(spec: TableSpec) -> str:
    """Build SQL that parses a table's archived records into typed fields and a rejection `reason` (null if valid)."""
    type_patterns = {
        MONEY: r"-?\d{1,8}\.\d\d",
        "date": r"\d{4}-\d\d-\d\d",
        "int": r"-?\d+",
        "bigint": r"-?\d+",
    }
    record_pattern = ",".join([r'"((?:[^"\r\n]|"")*)"'] * len(spec.fields))
    string_exprs = (
        f"""nullif(replace(parts.{name}, '""', '"'), '') AS {name}"""
        for name in spec.columns
    )
    null_checks = (f"{field.name} IS NULL" for field in spec.fields if field.required)
    type_checks = [
        f"({field.name} IS NOT NULL AND (NOT regexp_full_match({field.name}, '{type_patterns[field.type]}')"
        f" OR {field.name} LIKE '0000-%' OR try_cast({field.name} AS {field.type}) IS NULL))"
        for field in spec.fields
        if field.type != "string"
    ]
    length_checks = (
        f"length({field.name}) > {field.max_length}"
        for field in spec.fields
        if field.max_length
    )
    return f"""(
        SELECT file_id, line_no, table_name, batch_date, csv_line,
               CASE WHEN NOT regexp_full_match(csv_line, '{record_pattern}') THEN 'format'
                    WHEN {' OR '.join(null_checks)} THEN 'required'
                    WHEN {' OR '.join(type_checks) or 'false'} THEN 'type'
                    WHEN {' OR '.join(length_checks)} THEN 'length' END AS reason,
               {', '.join(f'try_cast({field.name} AS {field.type}) AS {field.name}' for field in spec.fields)}
        FROM (SELECT *, {', '.join(string_exprs)}
              FROM (SELECT *, regexp_extract(csv_line, '^{record_pattern}$', {spec.columns}) AS parts
                    FROM landed_lines WHERE table_name = '{spec.name}' AND line_no <> 1)))"""


def sound_records(spec: TableSpec) -> str:
    return f"(SELECT * FROM {validated_records(spec)} WHERE reason IS NULL)"


def batch_rows(spec: TableSpec) -> str:
    """Build SQL that selects the latest valid record per key in each batch."""
    return f"""(
        SELECT * FROM {sound_records(spec)}
        QUALIFY row_number() OVER (PARTITION BY batch_date, {', '.join(spec.keys)}
                                   ORDER BY file_id DESC, line_no DESC) = 1)"""
