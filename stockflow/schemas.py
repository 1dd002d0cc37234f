"""Key columns and schemas of the input tables.

A *snapshot* is one shop's catalog at a given minute of the crawler's wall-clock time. A *variant* is
one purchasable form of a product; its title is part of its key and is never trimmed or normalized.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CAPTURE_TIME_COL = "snapshot_timestamp"
MONTH_COL = "snapshot_month"

SNAPSHOT_KEY = ["shop_id", CAPTURE_TIME_COL]
PRODUCT_KEY = ["shop_id", "product_id"]
VARIANT_KEY = [*PRODUCT_KEY, "variant_title"]
PAGE_KEY = ["crawl_id", "url"]


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, columns: list[str]) -> StructType:
    """Return a schema containing only the given columns of ``schema``."""
    return StructType([schema[name] for name in columns])


# Snapshot file header, in its usual column order. Table columns use these names in lowercase.
SNAPSHOT_HEADER = {
    "Product_Page": StringType(),
    "Product_Handle": StringType(),
    "Product_Title_HE": StringType(),
    "Product_ID": LongType(),
    "Product_Available": BooleanType(),
    "Price_Max": DoubleType(),
    "Price_Min": DoubleType(),
    "Published_At": TimestampType(),
    "Tags": StringType(),
    "Variant_Title": StringType(),
    "Variant_Available": BooleanType(),
    "Variant_Qty": LongType(),
    "Variant_Price": DoubleType(),
    "Variant_Currency": StringType(),
    "Published_Date": DateType(),
    "Published_Time": StringType(),
    "Tags_List": ArrayType(StringType()),
}
SNAPSHOT_TYPES = {
    name.lower(): data_type for name, data_type in SNAPSHOT_HEADER.items()
}
SNAPSHOT_COLUMNS = list(SNAPSHOT_TYPES)

# Snapshot columns extracted directly from a page; the other three are derived during type conversion.
SCRAPED_COLUMNS = SNAPSHOT_COLUMNS[:14]

# A sighting is one observation of a variant. ``row_seq`` orders the rows within a snapshot.
SIGHTING = make_schema(
    row_seq=LongType(),
    shop_id=LongType(),
    **SNAPSHOT_TYPES,
    snapshot_timestamp=TimestampNTZType(),
)
STOCK_HISTORY = StructType([*SIGHTING, StructField("arrived_at", TimestampNTZType())])
INCOMING_SNAPSHOTS = StructType([*STOCK_HISTORY, StructField("run_no", IntegerType())])

# Sightings with lineage columns: the source crawl or file and the position within it.
EXTRACTED_SIGHTING = StructType(
    [*make_schema(crawl_id=LongType(), row_no=LongType()), *SIGHTING]
)
FILE_SIGHTING = StructType(
    [*make_schema(file_path=StringType(), record_no=LongType()), *SIGHTING]
)

SNAPSHOT_FILES = make_schema(
    file_path=StringType(),
    shop_id=LongType(),
    modified_at=TimestampType(),
    content=StringType(),
)
SCRAPED_VARIANTS = make_schema(
    row_seq=LongType(),
    shop_id=LongType(),
    snapshot_timestamp=TimestampNTZType(),
    **dict.fromkeys(SCRAPED_COLUMNS, StringType()),
)
CRAWLS = make_schema(
    crawl_id=LongType(),
    shop_id=LongType(),
    captured_at=TimestampNTZType(),
    base_url=StringType(),
    start_url=StringType(),
)
SHOP_PAGES = make_schema(
    fetch_id=LongType(),
    crawl_id=LongType(),
    url=StringType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    html=StringType(),
    fetch_error=StringType(),
)
LINK_FAILURES = make_schema(
    shop_id=LongType(),
    snapshot_timestamp=TimestampNTZType(),
    product_handle=StringType(),
    product_link=StringType(),
    error=StringType(),
)
SHOPS = make_schema(shop_id=LongType(), shop_name=StringType(), segment=StringType())
OPTION_GLOSSARY = make_schema(
    entry_id=LongType(), shop_id=LongType(), term=StringType(), english=StringType()
)

TABLES = {
    "stock_history": STOCK_HISTORY,
    "incoming_snapshots": INCOMING_SNAPSHOTS,
    "snapshot_files": SNAPSHOT_FILES,
    "scraped_variants": SCRAPED_VARIANTS,
    "crawls": CRAWLS,
    "shop_pages": SHOP_PAGES,
    "link_failures": LINK_FAILURES,
    "shops": SHOPS,
    "option_glossary": OPTION_GLOSSARY,
}
