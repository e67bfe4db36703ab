"""Staging tables: raw, string-typed extracts as exported by the source systems."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.location import Location
from starmill.sources.tables import Table

# Maps each staging column to its header in the order platform's export files, in file order.
ORDER_HEADERS = {
    "order_no": "NumeroPedido",
    "ordered_at": "DtHoraPedido",
    "integrated_at": "DtHoraIntegracaoERP",
    "store_code": "Cod Loja",
    "store_name": "Loja-Nome",
    "category_raw": "CategoriaProduto",
    "discount_raw": "HouveDesconto",
    "channel_raw": "CanalPedido",
    "items_raw": "QTD.Itens",
    "value_raw": "ValorLiquidoPedido(R$)",
    "picked_on": "Dt Separacao Estoque",
    "invoiced_on": "DtNotaFiscal",
    "dispatched_on": "Dt_Despacho_Transportadora",
    "delivered_on": "DtEntregaCliente",
}

# Maps each staging column to its header in the service-region spreadsheet, in file order.
STORE_REGION_HEADERS = {
    "store_code": "CodLoja",
    "region_code": "CodPraca",
    "region_name": "NomePraca",
    "division": "Regional",
    "households": "DomiciliosComPet",
    "weight": "PercentualPublico",
}


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


STG_ORDER = Table("stg_order", _string_columns(*ORDER_HEADERS))
STG_STORE = Table(
    "stg_store",
    _string_columns(
        "store_code",
        "store_name",
        "city",
        "state_code",
        "macro_region",
        "population",
        "sales_area",
        "tier",
        "store_format",
    ),
)
STG_STORE_REGION = Table("stg_store_region", _string_columns(*STORE_REGION_HEADERS))
STORE_ALIAS = Table(
    "store_alias", {"alias_id": "bigint", **_string_columns("alias_name", "store_name")}
)
STG_ORDER_DELTA = Table(
    "stg_order_delta",
    {"delta_id": "bigint", "extracted_at": "timestamp_ntz", **STG_ORDER.columns},
)
STG_STORE_EXTRACT = Table(
    "stg_store_extract",
    {"extract_id": "bigint", "extracted_at": "timestamp_ntz", **STG_STORE.columns},
)
ORDER_FILE_LINE = Table(
    "order_file_line",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)


class Staging:
    """A folder of staging tables, each named `<table>.parquet` and read with its declared schema.

    `orders` overrides the folder that `stg_order` is read from, e.g. with the output of a validation job.
    """

    def __init__(self, spark: SparkSession, folder: str, orders: str | None = None):
        self.spark = spark
        self.root = Location(spark, folder)
        self.orders_root = Location(spark, orders or folder)

    def read(self, table: Table) -> DataFrame:
        root = self.orders_root if table.name == STG_ORDER.name else self.root
        return self.spark.read.schema(table.schema).parquet(table.folder(root).path)

    def require(self, *tables: Table) -> None:
        """Raise if any of the tables is missing. Jobs call this to fail fast before writing anything."""
        for table in tables:
            self.read(table)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(STG_ORDER)

    @cached_property
    def order_changes(self) -> DataFrame:
        return self.read(STG_ORDER_DELTA)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read(ORDER_FILE_LINE)

    @cached_property
    def stores(self) -> DataFrame:
        return self.read(STG_STORE)

    @cached_property
    def store_extracts(self) -> DataFrame:
        return self.read(STG_STORE_EXTRACT)

    @cached_property
    def store_regions(self) -> DataFrame:
        return self.read(STG_STORE_REGION)

    @cached_property
    def aliases(self) -> DataFrame:
        return self.read(STORE_ALIAS)
