"""Revenue restatement report: the change feed's effect on each store's published monthly revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when

from starmill.operators.joins import join_aggregated, lookup_join
from starmill.operators.summaries import money, roll_up, union_all
from starmill.plans.intake.orders import clean_orders
from starmill.plans.intake.store_names import (
    resolve_stores,
    build_staged_store_lookup,
    aggregate_by_raw_store_name,
)
from starmill.plans.warehouse.maintenance import get_latest_messages
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.vocabulary import UNKNOWN_CODE

_GROUP_KEYS = ["store_code", "order_month"]
_AMOUNT_COLUMNS = [
    "revenue_before",
    "new_revenue",
    "moved_in",
    "moved_out",
    "corrected",
]


def revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Break down how merging the change feed would restate each store's monthly revenue.

    `revenue_after = revenue_before + new_revenue + moved_in - moved_out + corrected`. An order counts as
    moved if its store or month changes, and as corrected otherwise. Duplicate rows replaced by a message
    count as a correction. Only orders present in the feed are compared individually.
    """
    staging = Staging(spark, source)
    store_lookup = materialize(build_staged_store_lookup(staging))

    def aggregate_order_values(staged: DataFrame) -> DataFrame:
        orders = resolve_stores(
            materialize(_prepare_orders(staged)), store_lookup
        ).fillna({"store_code": UNKNOWN_CODE})
        return materialize(
            roll_up(
                orders, ["order_no", struct(*_GROUP_KEYS).alias("group")], ["net_value"]
            )
        )

    incoming = aggregate_order_values(get_latest_messages(staging.order_changes))
    existing = aggregate_order_values(
        lookup_join(staging.orders, incoming.select("order_no"), "order_no", "semi")
    )
    replaced = lookup_join(
        existing, incoming.selectExpr("order_no", "group AS later_group"), "order_no"
    )
    replaced = replaced.withColumn("stays", col("group") == col("later_group"))
    upserts = join_aggregated(
        incoming,
        replaced.groupBy("order_no").agg(bool_or("stays").alias("stays")),
        "order_no",
    )

    def net_value_if(condition: Column, name: str, sign: int = 1) -> Column:
        return when(condition, col("net_value") * sign).alias(name)

    is_same_group = col("stays")
    baseline_measures = {"revenue_before": F.sum("net_value")}
    revenue_components = [
        aggregate_by_raw_store_name(
            clean_orders(staging.orders),
            store_lookup,
            ["order_month"],
            baseline_measures,
        ),
        replaced.select(
            "group.*",
            net_value_if(~is_same_group, "moved_out"),
            net_value_if(is_same_group, "corrected", -1),
        ),
        upserts.select(
            "group.*",
            net_value_if(is_same_group.isNull(), "new_revenue"),
            net_value_if(~is_same_group, "moved_in"),
            net_value_if(is_same_group, "corrected"),
        ),
    ]
    totals = roll_up(
        union_all(revenue_components).fillna({"store_code": UNKNOWN_CODE}),
        _GROUP_KEYS,
        _AMOUNT_COLUMNS,
    ).fillna(0, _AMOUNT_COLUMNS)
    revenue_after = expr(
        "revenue_before + new_revenue + moved_in - moved_out + corrected"
    )
    return totals.withColumn("revenue_after", revenue_after).select(
        *_GROUP_KEYS, *map(money, [*_AMOUNT_COLUMNS, "revenue_after"])
    )


def _prepare_orders(staged: DataFrame) -> DataFrame:
    return clean_orders(staged).select(
        "order_no", "typed_name", "order_month", "net_value"
    )
