"""Jobs that populate and maintain the warehouse: extract, load, build and refresh."""

from starwharf.warehouse.layout import Warehouse
from starwharf.warehouse.load import BatchRejected, load_table
from starwharf.warehouse.refresh import refresh_all
from starwharf.warehouse.star import build_star_table

__all__ = [
    "BatchRejected",
    "Warehouse",
    "build_star_table",
    "load_table",
    "refresh_all",
]
