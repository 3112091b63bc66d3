"""Strict parsing and validation of landed CSV records.

Spark's CSV reader accepts unescaped quotes, padded numbers and short dates, and validates only the columns
a query reads. Loads need stricter validation, so records are parsed here with built-in expressions.
"""

from pyspark.sql import DataFrame

from starwharf.functions.text import quoted
from starwharf.schema import MONEY, Field, TableSpec

# Matches one quoted field. Possessive quantifiers keep matching linear and avoid stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"([^"\r\n]*+(?:""[^"\r\n]*+)*+)"'

# Expected format for each type. Numeric ranges and date validity are checked by the cast.
_TYPE_PATTERNS = {
    "string": r'[^"\r\n]++',
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    MONEY: r"-?[0-9]{1,8}\.[0-9]{2}",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's typed columns, parsed by position from csv_line, and a reject `reason`.

    Empty fields become null and nothing is trimmed. `reason` is null for a valid record. Otherwise it names
    the first failed check: format (quoting or field count), required, type or length.
    """
    fast_path_pattern = ",".join(
        f'"(?:{_TYPE_PATTERNS[field.type]})?"' for field in spec.fields
    )
    # Fast path: most records are well-formed with no embedded quotes, so one regex match and a split are enough.
    raw_fields = rf"""CASE WHEN _plain THEN split(replace(substr(csv_line, 2), '","', '"'), '"')
                      WHEN csv_line RLIKE r'\A{",".join([_QUOTED_FIELD_PATTERN] * len(spec.fields))}\z'
                      THEN regexp_extract_all(csv_line, r'{_QUOTED_FIELD_PATTERN}', 1) END"""
    typed_fields = ", ".join(
        f"{_value(field, raw)} AS {quoted(field.name)}"
        for field, raw in _field_expressions(spec)
    )
    # The single-element generators stop the optimizer from inlining these expressions into every downstream use.
    return (
        lines.selectExpr(
            "*", rf"explode(array(csv_line RLIKE r'\A{fast_path_pattern}\z')) AS _plain"
        )
        .selectExpr("*", f"explode(array({raw_fields})) AS _texts")
        .selectExpr("*", f"inline(array(struct({typed_fields})))")
        .selectExpr(
            "* EXCEPT (_plain, _texts)", f"{_reject_reason_sql(spec)} AS reason"
        )
    )


def _field_expressions(spec: TableSpec) -> list[tuple[Field, str]]:
    return [(field, f"_texts[{index}]") for index, field in enumerate(spec.fields)]


def _value(field: Field, raw: str) -> str:
    if field.type == "string":
        return f"""IF({raw} = '', NULL, replace({raw}, '""', '"'))"""
    is_well_formed = (
        rf"{raw} <> '' AND (_plain OR {raw} RLIKE r'\A{_TYPE_PATTERNS[field.type]}\z')"
    )
    return f"IF({is_well_formed}, try_cast({raw} AS {field.type}), NULL)"


def _reject_reason_sql(spec: TableSpec) -> str:
    checks_by_reason = {
        "format": ["_texts IS NULL"],
        "required": [
            f"{raw} = ''" for field, raw in _field_expressions(spec) if field.required
        ],
        "type": [
            f"({quoted(field.name)} IS NULL AND {raw} <> '')"
            for field, raw in _field_expressions(spec)
        ],
        "length": [
            f"length({quoted(field.name)}) > {field.max_length}"
            for field in spec.fields
            if field.max_length
        ],
    }
    cases = (
        f"WHEN {' OR '.join(checks)} THEN '{reason}'"
        for reason, checks in checks_by_reason.items()
        if checks
    )
    return f"CASE {' '.join(cases)} END"
