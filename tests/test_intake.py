"""Tests for ingestion job outputs and the accuracy of approximate profiling."""

from collections import Counter

import pytest

from starmill import jobs
from starmill.sources.staging import STG_ORDER, Staging
from starmill.statements import build_query
from tests.support import bag, run_sql, stated, collect_tuples, write_staging

COLUMNS = list(STG_ORDER.columns)

SPELLINGS_SQL = f"""
SELECT order_month, unnest(['order_no', 'store_name', 'category_raw', 'discount_raw', 'channel_raw']) AS column_name,
       strip_accents(upper(unnest([order_no, typed_name, category_raw, discount_raw, channel_raw]))) AS spelling
FROM ({build_query("clean_order")})
"""


@pytest.fixture(params=["awkward", "larger_sample"])
def source(request):
    return request.getfixturevalue(request.param)


def test_union_of_deduplicated_and_dropped_rows_equals_input(spark, awkward, tmp_path):
    jobs.order_deduplicate(spark, awkward, str(tmp_path))
    dropped = bag(spark.read.parquet(f"{tmp_path}/dropped_order.parquet"))
    assert bag(Staging(spark, tmp_path).orders) + dropped == bag(
        Staging(spark, awkward).orders
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, sample, tmp_path):
    jobs.order_quarantine(spark, sample, str(tmp_path))
    accepted = bag(Staging(spark, tmp_path).orders)
    quarantined = bag(
        spark.read.parquet(f"{tmp_path}/quarantined_order.parquet"), *COLUMNS
    )
    assert accepted and quarantined
    assert accepted + quarantined == bag(Staging(spark, sample).orders)


@pytest.mark.parametrize("job", [jobs.order_deduplicate, jobs.order_quarantine])
def test_deduplicate_and_quarantine_refuse_to_overwrite_input(spark, tmp_path, job):
    with pytest.raises(ValueError, match="must differ"):
        job(spark, str(tmp_path), f"file:{tmp_path}/")


def test_malformed_lines_are_stored_with_original_text(spark, awkward, tmp_path):
    jobs.order_file_ingest(spark, awkward, str(tmp_path))
    status_by_line_id = dict(
        collect_tuples(stated(awkward, "order_file_ingest"), "line_id", "status")
    )
    lines = collect_tuples(Staging(spark, awkward).order_lines)
    expected = Counter(
        line for line in lines if status_by_line_id.get(line[0]) == "malformed"
    )
    assert expected
    assert (
        bag(spark.read.parquet(f"{tmp_path}/malformed_order_line.parquet")) == expected
    )


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    exact_counts = run_sql(
        source,
        f"""SELECT column_name, coalesce(order_month, 'ALL'), count(*), count(DISTINCT spelling)
            FROM ({SPELLINGS_SQL}) GROUP BY column_name, ROLLUP (order_month)""",
    )
    estimates = sorted(collect_tuples(jobs.approx_spelling_counts(spark, source)))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05))
        for row in sorted(collect_tuples(exact_counts))
    ]


@pytest.mark.parametrize(
    "orders", [[], [{"order_no": "P1"}]], ids=["no_rows", "only_nulls"]
)
def test_approx_distinct_counts_are_zero_for_empty_or_null_input(
    spark, tmp_path, orders
):
    estimates = collect_tuples(
        jobs.approx_spelling_counts(spark, write_staging(tmp_path, stg_order=orders))
    )
    assert ("store_name", "ALL", len(orders), 0) in estimates


def test_approx_frequent_spellings_finds_all_heavy_hitters_within_error_bounds(
    spark, source
):
    predicate = "column_name IN ('store_name', 'category_raw') AND spelling IS NOT NULL"
    exact_counts = bag(
        run_sql(
            source,
            f"SELECT column_name, spelling FROM ({SPELLINGS_SQL}) WHERE {predicate}",
        )
    )
    row_count = Staging(spark, source).orders.count()
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(jobs.approx_frequent_spellings(spark, source))
    }
    assert estimates.keys() >= {
        spelling
        for spelling, count in exact_counts.items()
        if count >= 0.005 * row_count
    }
    for spelling, estimate in estimates.items():
        assert exact_counts[spelling] >= 0.004 * row_count
        assert abs(estimate - exact_counts[spelling]) <= 0.001 * row_count


def test_approx_ticket_quantiles_are_input_values_within_rank_tolerance(spark, source):
    sql = f"SELECT channel, discounted, list(net_value) FROM ({build_query('clean_order')}) WHERE net_value IS NOT NULL"
    values_by_group = {
        row[:2]: row[2]
        for row in collect_tuples(run_sql(source, f"{sql} GROUP BY 1, 2"))
    }
    for channel, discounted, count, *estimates in collect_tuples(
        jobs.approx_ticket_quantiles(spark, source)
    ):
        values = values_by_group.pop((channel, discounted))
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.002) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.002) * count
            )
    assert not values_by_group
