"""Schema definitions for the input tables and the star schema built from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DAY = DateType()
AMOUNT = DecimalType(12, 2)
MEAN_AMOUNT = DecimalType(13, 2)
TOTAL = DecimalType(23, 2)
DIFFERENCE = DecimalType(25, 2)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types. The inverse of `columns`, used to derive one schema from another."""
    return {field.name: field.dataType for field in schema}


RAW_TABLE = "raw_sales"
RAW_SCHEMA = columns(
    id=BIGINT,
    customer_first_name=TEXT,
    customer_last_name=TEXT,
    customer_age=INT,
    customer_email=TEXT,
    customer_country=TEXT,
    customer_postal_code=TEXT,
    customer_pet_type=TEXT,
    customer_pet_name=TEXT,
    customer_pet_breed=TEXT,
    seller_first_name=TEXT,
    seller_last_name=TEXT,
    seller_email=TEXT,
    seller_country=TEXT,
    seller_postal_code=TEXT,
    product_name=TEXT,
    product_category=TEXT,
    product_price=DecimalType(10, 2),
    product_quantity=INT,
    sale_date=DAY,
    sale_customer_id=BIGINT,
    sale_seller_id=BIGINT,
    sale_product_id=BIGINT,
    sale_quantity=INT,
    sale_total_price=AMOUNT,
    store_name=TEXT,
    store_location=TEXT,
    store_city=TEXT,
    store_state=TEXT,
    store_country=TEXT,
    store_phone=TEXT,
    store_email=TEXT,
    pet_category=TEXT,
    product_weight=DecimalType(10, 2),
    product_color=TEXT,
    product_size=TEXT,
    product_brand=TEXT,
    product_material=TEXT,
    product_description=TEXT,
    product_rating=DecimalType(3, 2),
    product_reviews=INT,
    product_release_date=DAY,
    product_expiry_date=DAY,
    supplier_name=TEXT,
    supplier_contact=TEXT,
    supplier_email=TEXT,
    supplier_phone=TEXT,
    supplier_address=TEXT,
    supplier_city=TEXT,
    supplier_country=TEXT,
)

# Raw columns that are renamed in the star schema.
RAW_TO_STAR_COLUMNS = {
    "id": "original_id",
    "sale_customer_id": "customer_id",
    "sale_seller_id": "seller_id",
    "sale_product_id": "product_id",
}
CONFORMED_SCHEMA = columns(
    **{
        RAW_TO_STAR_COLUMNS.get(name, name): data_type
        for name, data_type in get_column_types(RAW_SCHEMA).items()
    }
)

CSV_RECORDS_TABLE = "csv_records"
CSV_RECORDS_SCHEMA = columns(file_name=TEXT, record_no=BIGINT, record_text=TEXT)

# Manually entered store and supplier records from invoices and delivery notes.
LISTINGS_TABLE = "firm_listings"
LISTINGS_SCHEMA = columns(
    listing_key=BIGINT,
    kind=TEXT,
    name=TEXT,
    address=TEXT,
    city=TEXT,
    country=TEXT,
    email=TEXT,
    phone=TEXT,
)

REJECTED_TABLE = "rejected_sales"


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension. Members are identified by all their attributes, never by source ID alone."""

    name: str
    attributes: tuple[str, ...]
    parent: Dimension | None = None
    derived: tuple[StructField, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def identity(self) -> tuple[str, ...]:
        """The stored natural key columns, in the sort order used to assign surrogate keys."""
        return (*self.attributes, self.parent.key) if self.parent else self.attributes

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The sales columns used to look up the matching dimension member."""
        return (
            (*self.attributes, *self.parent.source_columns)
            if self.parent
            else self.attributes
        )

    @property
    def schema(self) -> StructType:
        fields = [
            StructField(self.key, BIGINT),
            *(CONFORMED_SCHEMA[name] for name in self.attributes),
            *self.derived,
        ]
        if self.parent:
            fields.append(StructField(self.parent.key, BIGINT))
        return StructType(fields)


CUSTOMER = Dimension(
    "customer",
    (
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_age",
        "customer_email",
        "customer_country",
        "customer_postal_code",
        "customer_pet_type",
        "customer_pet_name",
        "customer_pet_breed",
    ),
)
SELLER = Dimension(
    "seller",
    (
        "seller_id",
        "seller_first_name",
        "seller_last_name",
        "seller_email",
        "seller_country",
        "seller_postal_code",
    ),
)
STORE = Dimension(
    "store",
    (
        "store_name",
        "store_location",
        "store_city",
        "store_state",
        "store_country",
        "store_phone",
        "store_email",
    ),
)
SUPPLIER = Dimension(
    "supplier",
    (
        "supplier_name",
        "supplier_contact",
        "supplier_email",
        "supplier_phone",
        "supplier_address",
        "supplier_city",
        "supplier_country",
    ),
)
PRODUCT = Dimension(
    "product",
    (
        "product_id",
        "product_name",
        "product_category",
        "product_price",
        "product_quantity",
        "pet_category",
        "product_weight",
        "product_color",
        "product_size",
        "product_brand",
        "product_material",
        "product_description",
        "product_rating",
        "product_reviews",
        "product_release_date",
        "product_expiry_date",
    ),
    parent=SUPPLIER,
)
DATE = Dimension(
    "date",
    ("sale_date",),
    derived=tuple(columns(year=INT, month=INT, day=INT, quarter=INT, day_of_week=TEXT)),
)

# In dependency order: a parent precedes the dimension that references it.
DIMENSIONS = (CUSTOMER, SELLER, STORE, SUPPLIER, PRODUCT, DATE)
# The fact table references suppliers only through the product dimension.
FACT_DIMENSIONS = (CUSTOMER, SELLER, STORE, PRODUCT, DATE)

FACT_TABLE = "fact_sales"
FACT_KEY = "sales_key"
FACT_SCHEMA = columns(
    sales_key=BIGINT,
    **{dimension.key: BIGINT for dimension in FACT_DIMENSIONS},
    sale_quantity=INT,
    sale_total_price=AMOUNT,
    original_id=BIGINT,
)

# In each of these tables the first column is the surrogate key.
STAR_SCHEMAS = {
    FACT_TABLE: FACT_SCHEMA,
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
}
SCHEMAS = {
    CSV_RECORDS_TABLE: CSV_RECORDS_SCHEMA,
    LISTINGS_TABLE: LISTINGS_SCHEMA,
    RAW_TABLE: RAW_SCHEMA,
    REJECTED_TABLE: RAW_SCHEMA,
    **STAR_SCHEMAS,
}
