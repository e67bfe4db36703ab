"""Ingest delimited export files into staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from starmill.concurrency import run_concurrently
from starmill.operators.profiling import fingerprint_columns
from starmill.operators.summaries import union_all
from starmill.sources.delimited import (
    is_valid_record,
    read_delimited,
    split_record,
    unquote,
)
from starmill.sources.location import Location
from starmill.sources.scratch import resolve_output_folder
from starmill.sources.staging import (
    ORDER_FILE_LINE,
    ORDER_HEADERS,
    STG_ORDER,
    STG_STORE,
    STG_STORE_REGION,
    STORE_ALIAS,
    STORE_REGION_HEADERS,
    Staging,
)
from starmill.sources.tables import StoredTable, Table


def _identity_header_mapping(table: Table) -> dict[str, str]:
    return {name: name for name in table.columns}


# The staging table and column-to-header mapping for each extract.
EXTRACTS = (
    (STG_ORDER, ORDER_HEADERS),
    (STG_STORE, _identity_header_mapping(STG_STORE)),
    (STG_STORE_REGION, STORE_REGION_HEADERS),
)

_LINEAGE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_no": "int"}
STG_ORDER_FILE = Table("stg_order_file", {**_LINEAGE_COLUMNS, **STG_ORDER.columns})
MALFORMED_LINE = Table("malformed_order_line", ORDER_FILE_LINE.columns)


def _stage_aliases(source_dir: Location, root: Location, line_end: str) -> None:
    """Load the alias file if present; otherwise keep the existing staging table or create an empty one."""
    alias_file = source_dir / f"{STORE_ALIAS.name}.csv"
    alias_table = StoredTable(root, STORE_ALIAS)
    if alias_file.exists():
        alias_table.replace(
            read_delimited(
                root.spark,
                alias_file.path,
                _identity_header_mapping(STORE_ALIAS),
                line_end,
            )
        )
    elif not alias_table.folder.exists():
        alias_table.recreate()


def staging_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    line_end: str = "\n",
    single_line: bool = False,
) -> DataFrame:
    """Load the order, store and region extracts from `<table>.csv` into staging tables without transformation.

    Returns a fingerprint of every staged column for reconciliation with the source systems. The manually
    maintained alias list, which the build also needs, is loaded from `store_alias.csv` if present. Set
    `single_line` if no value contains a line break, so large files can be split and read in parallel.
    """
    root = resolve_output_folder(spark, target)

    def load_extract(table: Table, headers: dict[str, str]) -> DataFrame:
        staging_table = StoredTable(root, table)
        staging_table.replace(
            read_delimited(
                spark, f"{source}/{table.name}.csv", headers, line_end, single_line
            )
        )
        return fingerprint_columns(staging_table.read()).select(
            lit(table.name).alias("table_name"), "*"
        )

    _stage_aliases(Location(spark, source), root, line_end)
    return union_all(
        run_concurrently(
            spark, [partial(load_extract, *extract) for extract in EXTRACTS]
        )
    )


def split_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid lines parsed into staged orders with lineage columns, and malformed lines unchanged."""
    data_lines = lines.filter("line_no != 1")
    is_valid = is_valid_record(col("line_text"), len(ORDER_HEADERS))
    parsed_lines = data_lines.filter(is_valid).withColumn(
        "fields", split_record(col("line_text"))
    )
    orders = parsed_lines.select(
        *_LINEAGE_COLUMNS,
        *(
            unquote(get("fields", index)).alias(name)
            for index, name in enumerate(ORDER_HEADERS)
        ),
    )
    return orders, data_lines.filter(~is_valid)


def order_file_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse order export lines into staged orders and quarantine malformed lines.

    Returns every non-header line with its status; order fields are null for malformed lines.
    """
    root = resolve_output_folder(spark, target)
    order_table = StoredTable(root, STG_ORDER_FILE)
    quarantine_table = StoredTable(root, MALFORMED_LINE)
    orders, rejects = split_order_lines(Staging(spark, source).order_lines)
    run_concurrently(
        spark,
        [
            partial(order_table.replace, orders),
            partial(quarantine_table.replace, rejects),
        ],
    )
    return union_all(
        [
            order_table.read().withColumn("status", lit("loaded")),
            quarantine_table.read().withColumn("status", lit("malformed")),
        ]
    ).select(*_LINEAGE_COLUMNS, "status", *ORDER_HEADERS)
