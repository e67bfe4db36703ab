"""Registry of all jobs.

A job takes a Spark session and a `source` folder and returns a DataFrame. Jobs that write tables
also take a `target` folder; if it is omitted, they do a trial run in a new scratch folder. Load jobs and
their audits take `orders`, a folder of screened orders to read instead of those in `source`.
"""

from starmill.models.categories import category_suggest_model
from starmill.models.discounts import discount_causal_effect
from starmill.models.forecast import daily_demand_forecast
from starmill.models.lead_time import lead_time_model
from starmill.models.order_value import missing_value_estimate
from starmill.models.stores import store_demand_model, store_segments
from starmill.plans.audits.controls import audit_expected_counts, audit_primary_keys
from starmill.plans.audits.findings import (
    bad_weight_sums,
    bridge_coverage_gaps,
    orphan_date_keys,
    unallocated_revenue_by_store,
)
from starmill.plans.audits.sources import (
    day_first_suspects,
    money_format_impact,
    region_attribute_conflicts,
    shadowed_stores,
    unreadable_numbers,
)
from starmill.plans.audits.stages import (
    audit_dimensions,
    audit_fact,
    audit_reconciliation,
    audit_staging,
    audit_static_tables,
    audited_warehouse_run,
)
from starmill.plans.intake.fields import (
    classify_categories,
    classify_channels,
    milestone_lags,
    normalize_discount_flags,
    parse_money,
    parse_order_times,
    parse_quantities,
)
from starmill.plans.intake.files import order_file_ingest, staging_load
from starmill.plans.intake.screening import order_deduplicate, order_quarantine
from starmill.plans.intake.spellings import (
    approx_frequent_spellings,
    approx_spelling_counts,
    category_spelling_clusters,
    column_profile,
    encoding_repair,
    rule_order_conflicts,
    unmapped_categories,
)
from starmill.plans.intake.store_names import (
    alias_chain_resolve,
    store_alias_suggest,
    store_code_conflicts,
    store_name_resolve,
)
from starmill.plans.reports.delivery import (
    backlog_by_day,
    bottleneck_stage,
    delivery_curve,
    lead_time_by_size,
    lead_time_percentiles,
    open_order_aging,
    slow_dispatch_stores,
)
from starmill.plans.reports.discounts import (
    approx_ticket_quantiles,
    discount_uplift,
    discount_uplift_by_basket,
    ticket_by_channel_discount,
)
from starmill.plans.reports.expansion import (
    data_gaps,
    expansion_shortlist,
    per_capita_ranking,
    top_stores,
)
from starmill.plans.reports.publishing import executive_report, order_wide_export
from starmill.plans.reports.regions import (
    allocation_to_cents,
    order_region_allocation,
    prorated_revenue,
    proration_proof,
    revenue_per_household,
    service_territories,
)
from starmill.plans.reports.restatement import revenue_restatement
from starmill.plans.reports.revenue import (
    category_share,
    channel_share,
    revenue_cube,
    size_category_revenue,
    store_monthly_trend,
    tier_share,
    tier_share_at_order_time,
    top_category_per_size,
    value_outliers,
)
from starmill.plans.warehouse.build import warehouse_build, warehouse_build_resume
from starmill.plans.warehouse.dimensions import (
    bridge_store_region_load,
    dim_category_load,
    dim_date_load,
    dim_region_load,
    dim_store_load,
)
from starmill.plans.warehouse.fact import fact_order_load, order_key_assign
from starmill.plans.warehouse.history import dim_store_history
from starmill.plans.warehouse.maintenance import (
    dim_category_extend,
    dim_date_extend,
    dim_store_upsert,
    fact_order_append,
    fact_order_compact,
    fact_order_upsert,
    late_store_rekey,
)
from starmill.plans.warehouse.refresh import warehouse_refresh
from starmill.plans.warehouse.screened import screened_warehouse_load
from starmill.plans.warehouse.summary import revenue_summary_refresh
from starmill.streaming.changes import stream_order_upsert, stream_store_progress
from starmill.streaming.orders import (
    stream_daily_channel_revenue,
    stream_fact_load,
    stream_quality_monitor,
    stream_region_revenue,
)

__all__ = [
    # Ingestion
    "staging_load",
    "order_file_ingest",
    "unmapped_categories",
    "rule_order_conflicts",
    "parse_order_times",
    "milestone_lags",
    "parse_money",
    "parse_quantities",
    "normalize_discount_flags",
    "classify_channels",
    "store_name_resolve",
    "column_profile",
    "encoding_repair",
    "order_deduplicate",
    "order_quarantine",
    "store_code_conflicts",
    "store_alias_suggest",
    "alias_chain_resolve",
    "category_spelling_clusters",
    "approx_spelling_counts",
    "approx_frequent_spellings",
    "classify_categories",
    # Warehouse
    "dim_date_load",
    "dim_store_load",
    "dim_category_load",
    "dim_region_load",
    "bridge_store_region_load",
    "fact_order_load",
    "warehouse_build",
    "screened_warehouse_load",
    "warehouse_build_resume",
    "order_key_assign",
    "fact_order_append",
    "fact_order_upsert",
    "dim_store_upsert",
    "dim_category_extend",
    "late_store_rekey",
    "dim_date_extend",
    "warehouse_refresh",
    "fact_order_compact",
    "dim_store_history",
    "revenue_summary_refresh",
    # Audits
    "audited_warehouse_run",
    "audit_staging",
    "audit_static_tables",
    "audit_dimensions",
    "audit_fact",
    "audit_reconciliation",
    "audit_expected_counts",
    "audit_primary_keys",
    "bad_weight_sums",
    "bridge_coverage_gaps",
    "orphan_date_keys",
    "unallocated_revenue_by_store",
    "unreadable_numbers",
    "region_attribute_conflicts",
    "shadowed_stores",
    "day_first_suspects",
    "money_format_impact",
    # Reports
    "lead_time_by_size",
    "category_share",
    "size_category_revenue",
    "ticket_by_channel_discount",
    "channel_share",
    "prorated_revenue",
    "proration_proof",
    "per_capita_ranking",
    "tier_share",
    "data_gaps",
    "executive_report",
    "bottleneck_stage",
    "top_category_per_size",
    "discount_uplift",
    "revenue_per_household",
    "top_stores",
    "order_wide_export",
    "order_region_allocation",
    "allocation_to_cents",
    "tier_share_at_order_time",
    "revenue_cube",
    "store_monthly_trend",
    "revenue_restatement",
    "lead_time_percentiles",
    "slow_dispatch_stores",
    "backlog_by_day",
    "open_order_aging",
    "delivery_curve",
    "discount_uplift_by_basket",
    "value_outliers",
    "expansion_shortlist",
    "service_territories",
    "approx_ticket_quantiles",
    # Streaming
    "stream_fact_load",
    "stream_order_upsert",
    "stream_store_progress",
    "stream_daily_channel_revenue",
    "stream_region_revenue",
    "stream_quality_monitor",
    # Models
    "lead_time_model",
    "missing_value_estimate",
    "store_demand_model",
    "store_segments",
    "daily_demand_forecast",
    "category_suggest_model",
    "discount_causal_effect",
]
