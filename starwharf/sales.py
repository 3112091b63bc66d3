"""Sales warehouse table specs: column names, types, length limits, keys and watermark columns."""

from typing import NamedTuple

from starwharf.schema import MONEY, Field, TableSpec

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customernumber", "bigint", required=True),
        Field("customername", max_length=50),
        Field("contactlastname", max_length=50),
        Field("contactfirstname", max_length=50),
        Field("phone", max_length=50),
        Field("addressline1", max_length=50),
        Field("addressline2", max_length=50),
        Field("city", max_length=50),
        Field("state", max_length=50),
        Field("postalcode", max_length=15),
        Field("country", max_length=50),
        Field("salesrepemployeenumber", "bigint"),
        Field("creditlimit", MONEY),
    ),
    keys=("customernumber",),
    insert_only=("salesrepemployeenumber",),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("productcode", max_length=15, required=True),
        Field("productname", max_length=70),
        Field("productline", max_length=50, required=True),
        Field("productscale", max_length=10),
        Field("productvendor", max_length=50),
        Field("productdescription"),
        Field("quantityinstock", "int"),
        Field("buyprice", MONEY),
        Field("msrp", MONEY),
    ),
    keys=("productcode",),
)

PRODUCTLINES = TableSpec(
    "productlines",
    (
        Field("productline", max_length=50, required=True),
        Field("textdescription", max_length=4000),
        Field("htmldescription"),
        Field("image"),
    ),
    keys=("productline",),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("ordernumber", "bigint", required=True),
        Field("orderdate", "date"),
        Field("requireddate", "date"),
        Field("shippeddate", "date"),
        Field("status", max_length=15),
        Field("comments"),
        Field("customernumber", "bigint", required=True),
    ),
    keys=("ordernumber",),
    insert_only=("orderdate", "customernumber"),
)

ORDERDETAILS = TableSpec(
    "orderdetails",
    (
        Field("ordernumber", "bigint", required=True),
        Field("productcode", max_length=15, required=True),
        Field("quantityordered", "int"),
        Field("priceeach", MONEY),
        Field("orderlinenumber", "int", required=True),
        Field("orderdate", "date"),
    ),
    keys=("ordernumber", "productcode"),
    insert_only=("orderdate",),
)

PAYMENTS = TableSpec(
    "payments",
    (
        Field("customernumber", "bigint", required=True),
        Field("checknumber", max_length=50, required=True),
        Field("paymentdate", "date"),
        Field("amount", MONEY),
    ),
    keys=("customernumber", "checknumber"),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Field("employeenumber", "bigint", required=True),
        Field("lastname", max_length=50),
        Field("firstname", max_length=50),
        Field("extension", max_length=10),
        Field("email", max_length=100),
        Field("officecode", max_length=10),
        Field("reportsto", "bigint"),
        Field("jobtitle", max_length=50),
    ),
    keys=("employeenumber",),
)

DIM_CUSTOMERS = TableSpec(
    "dim_customers", CUSTOMERS.without("salesrepemployeenumber"), CUSTOMERS.keys
)

DIM_PRODUCTS = TableSpec(
    "dim_products",
    (*PRODUCTS.fields, Field("textdescriptionproductline", max_length=4000)),
    PRODUCTS.keys,
)

FACT_SALES = TableSpec(
    "fact_sales",
    (
        *ORDERDETAILS.pick("ordernumber", "orderlinenumber"),
        Field("customernumber", "bigint"),
        *ORDERDETAILS.pick("productcode"),
        *ORDERS.pick("orderdate", "requireddate", "shippeddate", "status", "comments"),
        *ORDERDETAILS.pick("quantityordered", "priceeach"),
        Field("totalprices", MONEY),
    ),
    ORDERDETAILS.keys,
)

RAW_TABLES = {
    spec.name: spec
    for spec in (CUSTOMERS, PRODUCTS, PRODUCTLINES, ORDERS, ORDERDETAILS)
}
STAR_TABLES = {spec.name: spec for spec in (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)}

# The watermark column for each table's incremental extract. Tables without one are extracted in full.
WATERMARK_COLUMNS = {
    "customers": None,
    "products": None,
    "productlines": None,
    "orders": "orderdate",
    "orderdetails": "orderdate",
    "payments": "paymentdate",
}

ORDER_TABLES = ("orders", "orderdetails")


class ParentTable(NamedTuple):
    """The parent table, join key and date column for a source table that has no date of its own."""

    table: str
    key: str
    date_column: str


PARENT_TABLES = {"orderdetails": ParentTable("orders", "ordernumber", "orderdate")}

# An order with this status is neither billed nor shipped.
VOIDED = "Voided"
