"""Column, table and key definitions for the sales warehouse."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

TEXT = "string"
INTEGER = "int"
BIGINT = "bigint"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(38,2)"
COMMON_DECIMAL = "decimal(12,2)"  # Wide enough for any INTEGER or MONEY value.
DATE = "date"
TIMESTAMP = "timestamp"


@dataclass(frozen=True)
class Field:
    """A column definition. ``required`` columns must be non-null in the Gold layer."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    default: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition in the Bronze, Silver or Gold layer.

    ``lineage`` columns record the source of each row. They are stored when a load provides them,
    but are not part of the declared schema. ``month`` is the SQL expression used to partition the
    files. If ``upsert_key`` is set, an appended row replaces the existing row with the same key.
    """

    name: str
    layer: str
    fields: tuple[Field, ...]
    lineage: tuple[Field, ...] = ()
    month: str | None = None
    upsert_key: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, layer: str, /, **types: str) -> Table:
        """Create a table definition from column names and types."""
        return cls(
            name, layer, tuple(Field(column, dtype) for column, dtype in types.items())
        )

    @classmethod
    def like(cls, name: str, layer: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls.of(name, layer, **dict(df.dtypes))

    def upserted_by(self, *key: str) -> Table:
        return replace(self, upsert_key=key, lineage=(Field("revision", BIGINT),))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def id(self) -> str:
        """The primary key of a star schema table, which is always its first column."""
        return self.fields[0].name

    @property
    def traced(self) -> Table:
        """The table definition with its lineage columns prepended."""
        return Table(self.name, self.layer, (*self.lineage, *self.fields))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table whose members are derived from sales records.

    ``key`` is the natural key. ``attribute`` may vary between sales, and each member stores the
    minimum value. ``details`` must match across all sales with the same key; a mismatch is a
    key conflict.
    """

    key: tuple[str, ...] = ()
    attribute: str | None = None
    details: tuple[str, ...] = ()

    @property
    def label(self) -> str:
        return self.name.removeprefix("dim_")

    @property
    def key_column(self) -> str:
        """The helper column that holds the natural key as a single comparable value."""
        return f"{self.label}_key"

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == TEXT]

    @property
    def required_input(self) -> list[str]:
        """The source columns that must be non-null to derive a dimension member."""
        return [name for name in self.required if name != self.id]


# The columns of the sales sheet in file order, with their Silver types and length limits.
SHEET = (
    Field("continent", TEXT, 50),
    Field("country_or_state", TEXT, 100),
    Field("province_or_city", TEXT, 100),
    Field("shop_name", TEXT, 150),
    Field("shop_age", INTEGER, required=False),
    Field("pc_make", TEXT, 50),
    Field("pc_model", TEXT, 100),
    Field("storage_type", TEXT, 20),
    Field("storage_capacity", TEXT, 20),
    Field("ram", TEXT, 20),
    Field("pc_market_price", MONEY, required=False),
    Field("customer_name", TEXT, 100),
    Field("customer_surname", TEXT, 100),
    Field("customer_contact_number", TEXT, 50),
    Field("customer_email_address", TEXT, 200, required=False),
    Field("sales_person_name", TEXT, 100),
    Field("sales_person_department", TEXT, 100),
    Field("total_sales_per_employee", INTEGER, required=False),
    Field("cost_price", MONEY),
    Field("sale_price", MONEY),
    Field("payment_method", TEXT, 30),
    Field("discount_amount", MONEY, default=0),
    Field("purchase_date", DATE, required=False),
    Field("ship_date", DATE, required=False),
    Field("finance_amount", MONEY, default=0),
    Field("credit_score", INTEGER, required=False),
    Field("channel", TEXT, 20),
    Field("priority", TEXT, 20),
    Field("cost_of_repairs", MONEY, default=0),
)
SHEET_FIELDS = {field.name: field for field in SHEET}
SHEET_COLUMNS = tuple(SHEET_FIELDS)
REQUIRED_COLUMNS = tuple(field.name for field in SHEET if field.required)


def sheet_fields(*names: str) -> tuple[Field, ...]:
    return tuple(SHEET_FIELDS[name] for name in names)


def sheet_columns(*types: str) -> list[str]:
    """Return the names of the sheet columns whose Silver type is in ``types``."""
    return [field.name for field in SHEET if field.type in types]


def _build_dimension(
    label: str,
    key: tuple[str, ...],
    attribute: str | None = None,
    details: tuple[str, ...] = (),
) -> Dimension:
    source_fields = [
        field for field in SHEET if field.name in (*key, attribute, *details)
    ]
    fields = (Field(f"{label}_id", BIGINT), *source_fields)
    return Dimension(
        f"dim_{label}", "Gold", fields, key=key, attribute=attribute, details=details
    )


_RAW_SHEET = tuple(Field(name, TEXT, required=False) for name in SHEET_COLUMNS)
_SOURCE_FILE = Field("file_name", TEXT)
_LOAD_TIME = Field("load_date_time", TIMESTAMP)

SHEET_LINES = Table.of(
    "sheet_lines", "Bronze", file_name=TEXT, line_no=BIGINT, raw_line=TEXT
)
BRONZE = Table(
    "staging_sales", "Bronze", _RAW_SHEET, lineage=(_SOURCE_FILE, _LOAD_TIME)
)
SILVER = Table("cleaned_sales", "Silver", (*SHEET, _LOAD_TIME), lineage=(_SOURCE_FILE,))

LOCATION = _build_dimension(
    "location",
    key=("continent", "country_or_state", "province_or_city", "shop_name"),
    attribute="shop_age",
)
CUSTOMER = _build_dimension(
    "customer",
    key=("customer_contact_number",),
    details=("customer_name", "customer_surname", "customer_email_address"),
)
PRODUCT = _build_dimension(
    "product",
    key=("pc_make", "pc_model", "storage_type", "storage_capacity", "ram"),
    attribute="pc_market_price",
)
EMPLOYEE = _build_dimension(
    "employee",
    key=("sales_person_name", "sales_person_department"),
    attribute="total_sales_per_employee",
)
CALENDAR = Table.of(
    "dim_date",
    "Gold",
    date_id=BIGINT,
    full_date=DATE,
    day_of_month="tinyint",
    month_number="tinyint",
    month_name=TEXT,
    quarter_number="tinyint",
    year_number="smallint",
    weekday_name=TEXT,
)

DIMENSIONS = (LOCATION, CUSTOMER, PRODUCT, EMPLOYEE)
ATTRIBUTE_DIMENSIONS = (LOCATION, PRODUCT, EMPLOYEE)
DATE_ROLES = ("purchase_date", "ship_date")

# Sheet columns copied to the fact table unchanged.
MEASURES = sheet_fields(
    "cost_price",
    "sale_price",
    "payment_method",
    "discount_amount",
    "finance_amount",
    "channel",
    "priority",
    "cost_of_repairs",
    "credit_score",
)
FACT = Table(
    "fact_sales",
    "Gold",
    (
        Field("sale_id", BIGINT),
        *(Field(dimension.id, BIGINT) for dimension in DIMENSIONS),
        Field("purchase_date_id", BIGINT),
        Field("ship_date_id", BIGINT, required=False),
        *MEASURES,
    ),
    month="purchase_date_id div 100",
)
FOREIGN_KEYS: dict[str, Table] = {
    **{dimension.id: dimension for dimension in DIMENSIONS},
    **{f"{role}_id": CALENDAR for role in DATE_ROLES},
}

STAR = (*DIMENSIONS, CALENDAR, FACT)
SURROGATE_KEY_TABLES = (*DIMENSIONS, FACT)
LAYER_TABLES = (BRONZE, SILVER, *STAR)

# The source data has no sale ID, so this composite key identifies redelivered sales.
SALE_KEY_TEXT_COLUMNS = (*CUSTOMER.key, *PRODUCT.key)
SALE_KEY_COLUMNS = (*SALE_KEY_TEXT_COLUMNS, "purchase_date", "sale_price")
