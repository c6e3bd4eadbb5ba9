"""Profile a raw extract and detect data quality issues that would distort a star schema built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, NumericType, StringType

from martwright.functions.text import ascii_lower, quoted, trim_strings, tuple_hash
from martwright.operators.frames import strings_to_dataframe, union_all, union_labelled
from martwright.operators.joins import Lookup, with_group_totals
from martwright.plans.star.dimensions import conform
from martwright.runtime import materialize
from martwright.schema import CUSTOMER, PRODUCT, SELLER, TOTAL, Dimension
from martwright.sources.tables import TableStore

DISTINCT_SALES_TABLE = "distinct_sales"

# The columns that reports group by.
GROUPING_COLUMNS = (
    "customer_country",
    "store_city",
    "store_country",
    "supplier_city",
    "supplier_country",
    "product_category",
)

# Narrow columns, unaffected by trimming, that always match between duplicates and rarely between distinct sales.
_DEDUP_HASH_COLUMNS = (
    "id",
    "sale_date",
    "sale_customer_id",
    "sale_product_id",
    "sale_total_price",
)
_HASH_COLUMN = "_mark"

_PROFILE_DECIMAL_TYPE = DecimalType(21, 2)
_WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null and exact distinct counts, plus padding, length or range depending on type.

    The table is scanned once and reduced to per-column value counts, from which all statistics are computed.
    """
    value_counts_df = (
        _unpivot_columns(df)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero-count placeholder row per column so that an empty table still produces a profile.
    value_counts_df = union_all(
        [
            value_counts_df,
            strings_to_dataframe(df.sparkSession, "column_name", df.columns).withColumn(
                "rows", F.lit(0)
            ),
        ]
    )

    def has_type(data_type: type[DataType]) -> Column:
        return F.col("column_name").isin(
            [field.name for field in df.schema if isinstance(field.dataType, data_type)]
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_string = has_type(StringType)
    string_value = F.when(is_string, F.col("value"))
    numeric_value = F.when(
        has_type(NumericType), F.col("value").cast(_PROFILE_DECIMAL_TYPE)
    )
    date_value = F.when(has_type(DateType), F.col("value").cast("date"))
    return value_counts_df.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.when(is_string, count_rows_where(F.trim("value") == "")).alias("blank_count"),
        F.when(is_string, count_rows_where(F.trim("value") != F.col("value"))).alias(
            "padded_count"
        ),
        F.max(F.length(string_value)).alias("max_length"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(date_value).alias("min_date"),
        F.max(date_value).alias("max_date"),
    )


def count_id_attribute_conflicts(raw_df: DataFrame) -> DataFrame:
    """For each customer, seller and product attribute, count the source ids that have more than one distinct value."""
    sales_df = conform(raw_df)
    return union_labelled(
        "entity",
        {
            entity.name: _count_entity_conflicts(sales_df, entity)
            for entity in (CUSTOMER, SELLER, PRODUCT)
        },
    )


def find_spelling_variants(
    raw_df: DataFrame, columns: tuple[str, ...] = GROUPING_COLUMNS
) -> DataFrame:
    """Return spellings that differ only in whitespace or ASCII case, each with its group's most frequent spelling."""
    spellings_df = (
        _unpivot_columns(trim_strings(raw_df.select(*columns)))
        .groupBy("column_name", F.col("value").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "folded", ascii_lower(F.translate("spelling", _WHITESPACE_CHARS, ""))
        )
    )
    variants_df = with_group_totals(
        materialize(spellings_df).filter("folded != ''"),
        by=["column_name", "folded"],
        spellings=F.count("*"),
        usual=F.min(F.struct(-F.col("row_count"), "spelling")),
    )
    return variants_df.filter("spellings > 1").select(
        "column_name",
        "spelling",
        "folded",
        "row_count",
        F.col("usual.spelling").alias("usual_spelling"),
    )


def deduplicate_sales(raw_df: DataFrame, target: TableStore) -> DataFrame:
    """Write the trimmed, deduplicated sales to `target` and return the duplicate groups with their excess revenue.

    Only duplicate candidates are shuffled and compared on all columns. Other rows are written without a shuffle.
    `raw_df` is read more than once, so it should be a table or a checkpoint.
    """
    candidates_df, unique_df = _split_duplicate_candidates(raw_df)
    groups_df = materialize(
        trim_strings(candidates_df)
        .groupBy(*raw_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    target.replace(
        DISTINCT_SALES_TABLE,
        union_all([trim_strings(unique_df), groups_df.drop("copies")]),
    )
    excess_revenue = (F.col("sale_total_price") * (F.col("copies") - 1)).cast(TOTAL)
    return groups_df.filter("copies > 1").select(
        "id",
        "sale_date",
        "sale_customer_id",
        "sale_product_id",
        "store_name",
        "sale_total_price",
        "copies",
        excess_revenue.alias("excess_revenue"),
    )


def _split_duplicate_candidates(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into duplicate candidates and rows whose hash of `_DEDUP_HASH_COLUMNS` is unique.

    If there are too many duplicate hashes to broadcast, all sales are candidates: the join would shuffle them anyway.
    """
    hashed_df = raw_df.withColumn(_HASH_COLUMN, tuple_hash(_DEDUP_HASH_COLUMNS))
    duplicate_hashes = Lookup.measured(
        hashed_df.groupBy(_HASH_COLUMN).count().filter("count > 1").select(_HASH_COLUMN)
    )
    if not duplicate_hashes.fits_broadcast:
        return raw_df, raw_df.limit(0)
    candidates_df, unique_df = (
        hashed_df.join(duplicate_hashes.side, _HASH_COLUMN, how).drop(_HASH_COLUMN)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unique_df


def _unpivot_columns(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot all columns except `id_columns` into rows of `column_name` and string `value`."""
    value_columns = [name for name in df.columns if name not in id_columns]
    strings_df = df.selectExpr(
        *id_columns,
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in value_columns),
    )
    return strings_df.unpivot(list(id_columns), None, "column_name", "value")


def _count_entity_conflicts(sales_df: DataFrame, entity: Dimension) -> DataFrame:
    source_id, *attributes = entity.attributes
    members_df = (
        sales_df.select(*entity.attributes)
        .filter(F.col(source_id).isNotNull())
        .distinct()
    )
    distinct_counts_df = (
        _unpivot_columns(members_df, source_id)
        .distinct()
        .groupBy(source_id, "column_name")
        .agg(F.count("*").alias("seen"))
    )
    distinct_counts_df = union_all(
        [
            distinct_counts_df,
            strings_to_dataframe(
                sales_df.sparkSession, "column_name", attributes
            ).withColumn("seen", F.lit(0)),
        ]
    )
    return distinct_counts_df.groupBy(F.col("column_name").alias("attribute")).agg(
        F.count(source_id).alias("id_count"),
        F.count_if(F.col("seen") > 1).alias("conflicting_ids"),
        F.max("seen").alias("max_values"),
    )
