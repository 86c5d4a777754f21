"""Schemas of the seven retail tables: columns, lengths, defaults, keys and delete rules.

Parquet enforces none of these constraints, so they are declared here once and drive loading, integrity checks,
CDC messages and relational DDL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

RESTRICT = "restrict"
CASCADE = "cascade"

LOAD_TIMESTAMP_COLUMN = "updated_at"
WALK_IN_CUSTOMER_ID = 1


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` is the table whose `id` it references; `alias` is its source database name."""

    name: str
    data_type: str
    max_length: int | None = None
    required: bool = True
    default: str | None = None
    parent: str | None = None
    on_delete: str | None = None
    alias: str | None = None

    @property
    def source_name(self) -> str:
        return self.alias or self.name


@dataclass(frozen=True)
class Table:
    """A table definition. `row_key` identifies a row in change logs, whether or not it is enforced as a primary key."""

    name: str
    source_name: str
    fields: tuple[Field, ...]
    row_key: tuple[str, ...] = ("id",)
    has_primary_key: bool = True
    keyed_by: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        """All columns except the load timestamp, which is set by the database."""
        return [name for name in self.columns if name != LOAD_TIMESTAMP_COLUMN]

    @property
    def value_columns(self) -> list[str]:
        """All columns except the row key."""
        return [name for name in self.columns if name not in self.row_key]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def message_key(self) -> str:
        """The default message key column. Order lines use the order id, so they are co-partitioned with their order."""
        return self.row_key[0]

    @property
    def message_key_fields(self) -> list[Field]:
        return [self[name] for name in self.keyed_by or [self.message_key]]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


_LOAD_TIMESTAMP_FIELD = Field(LOAD_TIMESTAMP_COLUMN, "timestamp_ntz", required=False)

STORES = Table(
    "stores",
    "store",
    (
        Field("id", "bigint"),
        Field("name", "string", 20),
        Field("address", "string", 50),
        Field("district", "string", 50),
        Field("city", "string", 50),
        _LOAD_TIMESTAMP_FIELD,
    ),
)
PAYMENT_METHODS = Table(
    "payment_methods",
    "payment_method",
    (
        Field("id", "bigint"),
        Field("method_name", "string", 20),
        Field("bank", "string", 20),
        _LOAD_TIMESTAMP_FIELD,
    ),
)
PRODUCT_CATEGORIES = Table(
    "product_categories",
    "product_category",
    (Field("id", "bigint"), Field("name", "string", 20), _LOAD_TIMESTAMP_FIELD),
)
PRODUCTS = Table(
    "products",
    "products",
    (
        Field("id", "string", 250),
        Field("name", "string", 20),
        Field("category_id", "bigint", parent="product_categories", on_delete=RESTRICT),
        Field("unit_price", "int"),
        _LOAD_TIMESTAMP_FIELD,
    ),
)
CUSTOMERS = Table(
    "customers",
    "customers",
    (
        Field("id", "bigint"),
        Field("name", "string", 20),
        Field("phone_number", "string", 15),
        _LOAD_TIMESTAMP_FIELD,
    ),
)
ORDER_HEADERS = Table(
    "order_headers",
    "orders",
    (
        Field("id", "string", 250),
        Field("ordered_at", "timestamp_ntz", alias="timestamp"),
        Field("store_id", "bigint", parent="stores", on_delete=RESTRICT),
        Field("customer_id", "bigint", parent="customers", on_delete=RESTRICT),
        Field(
            "payment_method_id", "bigint", parent="payment_methods", on_delete=RESTRICT
        ),
        Field("num_product", "int"),
        Field("status", "string", 5, required=False),
    ),
)
ORDER_DETAILS = Table(
    "order_details",
    "order_details",
    (
        Field("order_id", "string", 250, parent="order_headers", on_delete=CASCADE),
        Field("product_id", "string", 250, parent="products", on_delete=CASCADE),
        Field("quantity", "int"),
        Field("discount_percent", "int", default="0"),
        Field("subtotal", "int"),
        Field("is_suggestion", "boolean", default="false"),
    ),
    row_key=("order_id", "product_id"),
    has_primary_key=False,
)

# Listed in dependency order: parent tables before their children.
DIMENSIONS = (STORES, PAYMENT_METHODS, PRODUCT_CATEGORIES, PRODUCTS, CUSTOMERS)
TABLES = (*DIMENSIONS, ORDER_HEADERS, ORDER_DETAILS)
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Tables captured in the point-of-sale change log and the back-office change log, respectively.
CDC_TABLES = (ORDER_HEADERS, ORDER_DETAILS, CUSTOMERS, PRODUCTS)
BACK_OFFICE_TABLES = (STORES, PAYMENT_METHODS, PRODUCT_CATEGORIES)


def get_tables_by_name(names: Sequence[str]) -> list[Table]:
    """Look up tables by library or source database name and return them in dependency order."""
    unknown_names = set(names) - {
        name for table in TABLES for name in (table.name, table.source_name)
    }
    if unknown_names:
        raise ValueError(f"There is no table {min(unknown_names)!r}")
    return [
        table for table in TABLES if table.name in names or table.source_name in names
    ]


def with_cascading_parents(tables: Sequence[Table]) -> list[Table]:
    """Return `tables` and their `ON DELETE CASCADE` parents, since cascaded deletes don't appear in the change log."""
    parents = [
        key.parent
        for table in tables
        for key in table.foreign_keys
        if key.on_delete == CASCADE
    ]
    return get_tables_by_name([*parents, *(table.name for table in tables)])


def with_message_keys(key_columns: Mapping[str, Sequence[str]]) -> list[Table]:
    """Return all seven tables, setting the message key of those in `key_columns` to the given columns, in order."""
    tables = dict(TABLES_BY_NAME)
    for name, columns in key_columns.items():
        [table] = get_tables_by_name([name])
        if (
            not columns
            or len(set(columns)) < len(columns)
            or not set(columns) <= set(table.columns)
        ):
            raise ValueError(
                f"The key of {name} must be distinct columns among {table.columns}, not {list(columns)}"
            )
        tables[table.name] = replace(table, keyed_by=tuple(columns))
    return list(tables.values())
