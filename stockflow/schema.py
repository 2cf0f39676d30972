"""Declared schemas and rules of the operational tables.

One ``TableSpec`` per table carries everything the generic operators need:
column types, which columns may be NULL, enumerated and length-limited text,
numeric ranges, the primary key, unique keys, foreign keys and the
descriptions written into the table metadata.  Loading, validation, cascades
and documented writes are all driven from these specs, so adding a table or a
rule is a change here only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
# Sums of money over many rows.
MONEY_SUM = T.DecimalType(18, 2)

# Allowed order and production-job statuses, in declaration order.
ORDER_STATUSES = ("new", "paid", "shipped", "cancelled")
JOB_STATUSES = ("new", "producing", "made", "cancelled")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    description: str = ""
    max_length: int | None = None
    enum: tuple[str, ...] | None = None
    min_value: int | None = None
    # Declared default for an insert that omits the column; ``NOW`` means the
    # insert time.  ``None`` with ``has_default`` False means "no default".
    default: object = None
    has_default: bool = False


NOW = object()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    description: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    # Column identifying a row in reports (first column, or entry_seq).
    row_key: str
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    # How the holder of a key value is chosen: columns ascending, or a column
    # whose largest value holds (usage reports: the latest entry wins).
    holder_order: tuple[str, ...] = ("created_at", "id")
    holder_latest: str | None = None
    stored: bool = True
    cluster_keys: tuple[str, ...] = field(default_factory=tuple)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _id(desc: str = "Surrogate key, assigned in increasing order.") -> Column:
    return Column("id", T.LongType(), description=desc)


def _audit() -> tuple[Column, Column]:
    return (
        Column("created_at", T.TimestampType(), description="When the row was inserted (UTC).",
               default=NOW, has_default=True),
        Column("updated_at", T.TimestampType(),
               description="When a value of the row last changed (UTC).",
               default=NOW, has_default=True),
    )


def _name(desc: str) -> Column:
    return Column("name", T.StringType(), description=desc, max_length=100)


def _description(desc: str = "Free-text description.") -> Column:
    return Column("description", T.StringType(), nullable=True, description=desc,
                  has_default=True)


def _stock(desc: str, ranged: bool) -> Column:
    return Column("stock", T.IntegerType(), description=desc, min_value=0 if ranged else None,
                  default=0, has_default=True)


TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> TableSpec:
    TABLES[spec.name] = spec
    return spec


_add(TableSpec(
    "storage_fields", "Warehouses and storage locations that hold inventory batches.",
    (
        _id(),
        Column("code", T.StringType(), nullable=True, max_length=50,
               description="Short warehouse code such as WH-07; unique when present.",
               has_default=True),
        _name("Warehouse name."),
        Column("address", T.StringType(), max_length=200, description="Postal address."),
        *_audit(),
    ),
    primary_key=("id",), row_key="id", unique_keys=(("code",),),
))

_add(TableSpec(
    "raw_materials", "Production inputs with their current stock.",
    (_id(), _name("Material name."), _description(),
     _stock("Units of the material in stock; never below zero.", True), *_audit()),
    primary_key=("id",), row_key="id",
))

_add(TableSpec(
    "products", "Finished goods with a base price and a product-level stock.",
    (
        _id(), _name("Product name."), _description(),
        Column("has_configurations", T.BooleanType(), default=False, has_default=True,
               description="Whether the product is sold through configurations (variants)."),
        Column("price", MONEY, min_value=0, description="Base catalog price."),
        _stock("Product-level stock, kept independently of variant and batch stock.", True),
        *_audit(),
    ),
    primary_key=("id",), row_key="id",
))

_add(TableSpec(
    "product_configurations", "Variants of a product, each with its own price and stock.",
    (
        _id(),
        Column("product_id", T.LongType(), description="The product this variant belongs to."),
        _name("Variant name."),
        Column("is_main", T.BooleanType(), default=False, has_default=True,
               description="Whether this is the product's main variant."),
        Column("price", MONEY, min_value=0, description="Catalog price of the variant."),
        _stock("Variant-level stock, lowered by every accepted order line.", True),
        *_audit(),
    ),
    primary_key=("id",), row_key="id", foreign_keys=(ForeignKey("product_id", "products"),),
))

_add(TableSpec(
    "client_accounts", "Customers who place orders.",
    (
        _id(),
        Column("first_name", T.StringType(), max_length=100, description="Given name."),
        Column("last_name", T.StringType(), max_length=100, description="Family name."),
        _description(),
        Column("manager_id", T.LongType(), nullable=True, has_default=True,
               description="Account manager; refers to no table."),
        Column("phone", T.StringType(), max_length=40, description="Phone number; unique."),
        Column("email", T.StringType(), nullable=True, max_length=100, has_default=True,
               description="E-mail address; unique when present."),
        *_audit(),
    ),
    primary_key=("id",), row_key="id", unique_keys=(("email",), ("phone",)),
))

_add(TableSpec(
    "order_headers", "Order headers with the stored order total.",
    (
        _id(),
        Column("client_id", T.LongType(), description="The client who placed the order."),
        Column("total_price", MONEY,
               description="Stored order total, raised as lines are posted."),
        Column("order_date", T.TimestampType(), default=NOW, has_default=True,
               description="When the order was placed (UTC)."),
        Column("status", T.StringType(), enum=ORDER_STATUSES, default="new", has_default=True,
               description="Order status: new, paid, shipped or cancelled."),
        *_audit(),
    ),
    primary_key=("id",), row_key="id", foreign_keys=(ForeignKey("client_id", "client_accounts"),),
    cluster_keys=("client_id", "order_date"),
))

_add(TableSpec(
    "order_items", "Order lines: a quantity of one configuration at a unit price.",
    (
        _id(),
        Column("order_id", T.LongType(), description="The order the line belongs to."),
        Column("configuration_id", T.LongType(), description="The configuration ordered."),
        Column("price_per_unit", MONEY, description="Unit price charged on the line."),
        Column("quantity", T.IntegerType(),
               description="Units ordered; negative for returns."),
        *_audit(),
    ),
    primary_key=("id",), row_key="id",
    foreign_keys=(ForeignKey("order_id", "order_headers"),
                  ForeignKey("configuration_id", "product_configurations")),
    cluster_keys=("order_id",),
))

_add(TableSpec(
    "product_items", "Inventory batches of one configuration in one warehouse.",
    (
        _id(),
        Column("configuration_id", T.LongType(), description="The configuration in the batch."),
        Column("storage_field_id", T.LongType(), description="The warehouse holding the batch."),
        _description(),
        _stock("Units left in the batch; may go negative through returns.", False),
        *_audit(),
    ),
    primary_key=("id",), row_key="id",
    foreign_keys=(ForeignKey("configuration_id", "product_configurations"),
                  ForeignKey("storage_field_id", "storage_fields")),
    cluster_keys=("configuration_id",),
))

_add(TableSpec(
    "manufacturing_items", "Production jobs that make units for a batch.",
    (
        _id(),
        Column("product_item_id", T.LongType(), description="The batch the job produces for."),
        _description(),
        Column("status", T.StringType(), enum=JOB_STATUSES, default="new", has_default=True,
               description="Job status: new, producing, made or cancelled."),
        Column("count", T.IntegerType(), default=0, has_default=True,
               description="Units the job makes."),
        *_audit(),
    ),
    primary_key=("id",), row_key="id",
    foreign_keys=(ForeignKey("product_item_id", "product_items"),),
))

_add(TableSpec(
    "manufacturing_used_materials", "Reports of raw material used by production jobs.",
    (
        Column("manufacturing_item_id", T.LongType(), description="The job that used the material."),
        Column("raw_material_id", T.LongType(), description="The material used."),
        Column("count", T.IntegerType(), description="Units of material used."),
        Column("recorded_at", T.TimestampType(), description="When the report was recorded (UTC)."),
        Column("entry_seq", T.LongType(),
               description="Report sequence number; a later report has a larger one."),
    ),
    primary_key=("manufacturing_item_id", "raw_material_id"), row_key="entry_seq",
    foreign_keys=(ForeignKey("manufacturing_item_id", "manufacturing_items"),
                  ForeignKey("raw_material_id", "raw_materials")),
    holder_order=(), holder_latest="entry_seq",
))

_add(TableSpec(
    "defected_products", "Defect records against inventory batches.",
    (
        _id(),
        Column("product_item_id", T.LongType(), description="The batch with the defect."),
        _description(),
        Column("losses", MONEY, default=0, has_default=True, description="Money lost."),
        Column("count", T.IntegerType(), default=0, has_default=True,
               description="Defective units."),
        *_audit(),
    ),
    primary_key=("id",), row_key="id", foreign_keys=(ForeignKey("product_item_id", "product_items"),),
))

_add(TableSpec(
    "incoming_order_lines", "Order lines waiting to be posted, in arrival order.",
    (
        Column("seq", T.LongType(), description="Arrival sequence number; copies share it."),
        Column("order_id", T.LongType(), description="The order the line is for."),
        Column("configuration_id", T.LongType(), description="The configuration ordered."),
        Column("price_per_unit", MONEY, nullable=True,
               description="Given unit price; NULL or zero means the catalog price."),
        Column("quantity", T.IntegerType(), nullable=True, description="Units ordered."),
        Column("event_time", T.TimestampType(), description="When the line was created (UTC)."),
        Column("arrival_time", T.TimestampType(), description="When the line arrived (UTC)."),
    ),
    primary_key=("seq",), row_key="seq", stored=False, holder_order=("seq",),
))

_add(TableSpec(
    "raw_material_receipts", "Deliveries of raw materials.",
    (
        _id("The delivery."),
        Column("raw_material_id", T.LongType(), description="The material delivered."),
        Column("quantity", T.IntegerType(), description="Units delivered, above zero."),
        Column("received_at", T.TimestampType(), description="When the delivery arrived (UTC)."),
    ),
    primary_key=("id",), row_key="id", foreign_keys=(ForeignKey("raw_material_id", "raw_materials"),), stored=False,
))

_add(TableSpec(
    "client_warehouses", "The warehouse that serves each client.",
    (
        Column("client_id", T.LongType(), description="The client account."),
        Column("storage_field_id", T.LongType(), description="The warehouse."),
        Column("assigned_at", T.TimestampType(), description="Since when it serves the client (UTC)."),
    ),
    primary_key=("client_id",), row_key="client_id", stored=False,
    foreign_keys=(ForeignKey("client_id", "client_accounts"), ForeignKey("storage_field_id", "storage_fields")),
))

# The eleven stored tables, in dependency order (parents before children).
STORED_TABLES: tuple[str, ...] = (
    "storage_fields", "raw_materials", "products", "product_configurations",
    "client_accounts", "order_headers", "order_items", "product_items",
    "manufacturing_items", "manufacturing_used_materials", "defected_products",
)

ALL_TABLES: tuple[str, ...] = STORED_TABLES + ("incoming_order_lines",)


def spec(name: str) -> TableSpec:
    return TABLES[name]


def children_of(parent: str) -> list[tuple[str, ForeignKey]]:
    """Every (child table, foreign key) whose key points at ``parent``."""
    return [(t, fk) for t in STORED_TABLES for fk in TABLES[t].foreign_keys if fk.parent == parent]
