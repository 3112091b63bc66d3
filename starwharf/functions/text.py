"""String helpers for the landing format, which stores one record per physical line."""

from pyspark.sql import Column
from pyspark.sql.functions import base64, lit, nullif, replace


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so it can safely contain dots, spaces and keywords."""
    return "`" + name.replace("`", "``") + "`"


def single_line(text: Column | str) -> Column:
    """Replace each CR and LF with a space, so CRLF becomes two spaces."""
    space = lit(" ")
    return replace(replace(text, lit("\r"), space), lit("\n"), space)


def landed_text(text: Column | str) -> Column:
    """Normalize text as a landing file round trip does: line breaks become spaces and empty strings null."""
    return nullif(single_line(text), lit(""))


def base64_text(data: Column | str) -> Column:
    """Encode as padded base64, removing the line break that Spark inserts every 76 characters."""
    return replace(base64(data), lit("\r\n"), lit(""))
