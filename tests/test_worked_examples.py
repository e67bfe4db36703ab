"""Report tests on synthetic retail data small enough to verify by hand, with ties, nulls, refunds and duplicates."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, zip_longest

import pytest

from starmill import jobs
from tests.support import (
    make_store_region_row,
    make_change_message,
    order,
    store,
    collect_tuples,
    write_staging,
)

UNKNOWN = "Nao Informado"


def make_order(
    order_no,
    store_code,
    order_date,
    lag_days,
    category,
    channel,
    discount,
    items,
    value,
) -> dict:
    """Build an order placed and integrated on `order_date`, with `lag_days` between consecutive milestones."""
    placed_on = date.fromisoformat(order_date)
    milestone_dates = [
        str(placed_on + timedelta(days)) for days in accumulate(lag_days)
    ]
    return order(
        order_no,
        **dict.fromkeys(
            ["ordered_at", "integrated_at"], f"{placed_on:%m/%d/%Y} 10:00 AM"
        ),
        **dict(
            zip_longest(
                ["picked_on", "invoiced_on", "dispatched_on", "delivered_on"],
                milestone_dates,
            )
        ),
        store_name=f"Loja {store_code}",
        category_raw=category,
        channel_raw=channel,
        discount_raw=discount,
        items_raw=items,
        value_raw=value,
    )


EXAMPLE_TABLES = {
    "stg_order": [
        make_order(
            "P1", "S1", "2024-01-10", (1, 2, 2, 1), "Ração", "Site", "S", "2", "100,00"
        ),
        make_order(
            "P1", "S1", "2024-01-10", (1, 2, 2, 1), "Ração", "Site", "S", "2", "100,00"
        ),
        make_order(
            "P2", "S1", "2024-02-05", (2, 1, 1, 3), "Petisco", "App", "N", "1", "50"
        ),
        make_order("P3", "S1", "2024-04-20", (1,), "racao", "site", "N", "1", "30.01"),
        make_order(
            "P4",
            "S2",
            "2024-01-15",
            (1, 1, 1, 1),
            "Petisco",
            "Site",
            "N",
            "12",
            "R$ 200,00",
        ),
        make_order(
            "P5", "S2", "2024-02-20", (3, 1, 1, 1), "Higiene", "App", "x", "-", "-50,00"
        ),
        make_order(
            "P6",
            "S3",
            "2024-02-01",
            (0, 0, 5, 1),
            "Brinquedo",
            "Telefone",
            "?",
            "4",
            "-",
        ),
        make_order("P7", "S4", "2024-04-17", (1, 1, 2), "Ração", "App", "N", "1", "0"),
        make_order(
            "P2", "closed", "2024-04-21", (), "Petisco", "Site", "S", "", "69,99"
        ),
    ],
    "stg_store": [
        store("S1", sales_area="149", population="1.000", tier="Ouro", city="Alfa"),
        store("S2", sales_area="400", population="2000", tier=" ouro ", city="Beta"),
        store("S3", sales_area="401", population="0", tier="Prata", city="Beta"),
        store("S4", sales_area="150", population="3.000"),
    ],
    "stg_store_region": [
        make_store_region_row("S1", "R1", "0.5", region_name="Norte", households="100"),
        make_store_region_row("S1", "R2", "0.5", region_name="Sul", households="50"),
        make_store_region_row("S2", "R3", "0.6", region_name="NORTE", households="100"),
        make_store_region_row("S3", "R4", "1", region_name="Leste", households="-"),
        make_store_region_row("S4", "R2", "1", region_name="Sul", households="50"),
    ],
}

EXPECTED_SORTED_RESULTS = {
    jobs.lead_time_by_size: [
        ("Grande", 1, 0, 0, 5, 1, 6),
        ("Media", 3, 1.7, 1, 1.3, 1, 5),
        (UNKNOWN, 1, None, None, None, None, None),
        ("Pequena", 4, 1.3, 1.7, 1.7, 1.7, 6.3),
    ],
    jobs.category_share: [
        ("Petisco", 319.99, 64),
        ("Racao", 230.01, 46),
        ("Higiene", -50, -10),
        ("Brinquedo", None, None),
    ],
    jobs.size_category_revenue: [
        ("Grande", "Brinquedo", None),
        ("Media", "Petisco", 200),
        ("Media", "Racao", 0),
        ("Media", "Higiene", -50),
        (UNKNOWN, "Petisco", 69.99),
        ("Pequena", "Racao", 230.01),
        ("Pequena", "Petisco", 50),
    ],
    jobs.ticket_by_channel_discount: [
        ("App", "Nao", 2, 25),
        ("App", "Sim", 1, -50),
        ("Site", "Nao", 2, 115.01),
        ("Site", "Sim", 3, 90),
        ("Telefone", UNKNOWN, 1, None),
    ],
    jobs.channel_share: [("Site", 500, 100), ("App", 0, 0), ("Telefone", None, None)],
    jobs.prorated_revenue: [
        ("NORTE", 100, 230.01),
        ("Sul", 50, 140.01),
        ("Leste", None, None),
    ],
    jobs.proration_proof: [(370.01, 69.99, 500)],
    jobs.per_capita_ranking: [
        ("S1", "Loja S1", 1000, 6, 6, 6.3),
        ("S2", "Loja S2", 2000, 12, 6, 5),
        ("S4", "Loja S4", 3000, 1, 0.33, None),
        ("S3", "Loja S3", 0, 4, None, 6),
    ],
    jobs.tier_share: [
        ("OURO", 430.01, 86),
        ("NAO INFORMADO", 69.99, 14),
        ("PRATA", None, None),
    ],
    jobs.top_stores: [
        (1, "S1", "Loja S1", "Alfa", 1000, 6, 6.3),
        (2, "S2", "Loja S2", "Beta", 2000, 6, 5),
        (3, "S4", "Loja S4", UNKNOWN, 3000, 0.33, None),
    ],
}

EXPECTED_RESULTS = {
    jobs.data_gaps: [
        ("no_store", 1, 11.1),
        ("not_delivered", 3, 33.3),
        ("no_items", 2, 22.2),
        ("no_value", 1, 11.1),
    ],
    jobs.bottleneck_stage: [
        ("Grande", "dispatch", 5),
        ("Media", "pick", 1.7),
        ("Pequena", "invoice", 1.7),
    ],
    jobs.discount_uplift: [
        ("App", 25, -50, -2, 0),
        ("Site", 115.01, 90, 0.78, 100),
        ("Telefone", None, None, None, None),
    ],
    jobs.delivery_curve: [
        ("Pequena", 6, 3, 2, 0.666666667),
        ("Pequena", 7, 1, 1, 1),
        ("Media", 4, 3, 1, 0.333333333),
        ("Media", 6, 1, 1, 1),
        ("Grande", 6, 1, 1, 1),
    ],
    jobs.open_order_aging: [
        ("S1", "invoice", 1, 30.01, 1, 1),
        ("S4", "deliver", 1, 0, 1, 1),
        ("N/I", "pick", 1, 69.99, 1, 1),
    ],
    jobs.store_monthly_trend: [
        ("S1", "2024-01", 200, None, None, 200, 1),
        ("S1", "2024-02", 50, 200, -75, 250, 1),
        ("S1", "2024-04", 30.01, None, None, 280.01, 1),
        ("S2", "2024-01", 200, None, None, 200, 1),
        ("S2", "2024-02", -50, 200, -125, 150, 3),
        ("S3", "2024-02", 0, None, None, 0, 2),
        ("S4", "2024-04", 0, None, None, 0, 2),
    ],
    jobs.expansion_shortlist: [
        ("R2", 2.8, 1, "S1", 6, 6.3, True),
        ("R1", 1.4, 2, "S1", 6, 6.3, True),
        ("R3", 0.9, 3, "S2", 6, 5, False),
    ],
}

DIRTY_SOURCE_TABLES = {
    "stg_order": [
        order("P1", value_raw="2.310"),
        order("P2", value_raw="2.31"),
        order("P3", category_raw="Petisco", ordered_at="02/10/2023 02:10 PM"),
        order(
            "P4", category_raw="Petisco", ordered_at="02/11/2023 02:10 PM", value_raw=""
        ),
    ],
    "stg_store": [
        store("S1", population="muitos", sales_area="-"),
        store("S2", store_name="LOJA  S1/SC", sales_area="120 m2"),
        store("S3", store_name=" "),
        store("S4", store_name=None),
    ],
    "stg_store_region": [
        make_store_region_row(
            "S1", "R1", "60%", region_name="Norte", households="96.000"
        ),
        make_store_region_row("S2", "r1", "1", region_name="norte", households="96000"),
        make_store_region_row("S3", "R1", "", region_name="Sul", households="148.000"),
    ],
}

EXPECTED_FINDINGS = {
    jobs.unreadable_numbers: [
        ("stg_store", "population", "S1", "muitos"),
        ("stg_store", "sales_area", "S2", "120 m2"),
        ("stg_store_region", "weight", "S1", "60%"),
    ],
    jobs.region_attribute_conflicts: [
        ("R1", "region_name", "SUL", "NORTE", 2),
        ("R1", "households", "148000", "96000", 2),
    ],
    jobs.shadowed_stores: [("S2", "LOJA S1", "S1")],
    jobs.day_first_suspects: [
        (
            "P3",
            "02/10/2023 02:10 PM",
            datetime(2023, 2, 10, 14, 10),
            datetime(2023, 10, 2, 14, 10),
            datetime(2023, 10, 2, 15),
        )
    ],
    jobs.money_format_impact: [("Racao", 1, 2312.31, 4.62), ("Petisco", 0, 100, 100)],
}


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    return write_staging(tmp_path_factory.mktemp("chain"), **EXAMPLE_TABLES)


def collect_rows(df) -> list[tuple]:
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in collect_tuples(df)
    ]


@pytest.mark.parametrize("job", EXPECTED_SORTED_RESULTS)
def test_report_returns_expected_rows_in_order(spark, chain, job):
    assert collect_rows(job(spark, chain)) == EXPECTED_SORTED_RESULTS[job]


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, chain, job):
    assert Counter(collect_rows(job(spark, chain))) == Counter(EXPECTED_RESULTS[job])


@pytest.mark.parametrize("job", EXPECTED_FINDINGS)
def test_data_quality_check_flags_dirty_source_data(spark, tmp_path, job):
    assert Counter(
        collect_rows(job(spark, write_staging(tmp_path, **DIRTY_SOURCE_TABLES)))
    ) == Counter(EXPECTED_FINDINGS[job])


def test_backlog_counts_open_orders_by_stage_through_last_day(spark, chain):
    backlog_df = jobs.backlog_by_day(spark, chain).filter(
        "store_size = 'Pequena' AND month(backlog_date) != 2"
    )
    assert [
        (f"{day:%m-%d}", stage, open_orders)
        for day, _, stage, open_orders in sorted(collect_rows(backlog_df))
    ] == [
        ("01-10", "pick", 2),
        ("01-11", "invoice", 2),
        ("01-12", "invoice", 2),
        ("01-13", "dispatch", 2),
        ("01-14", "dispatch", 2),
        ("01-15", "deliver", 2),
        ("04-20", "pick", 1),
        ("04-21", "invoice", 1),
        ("04-22", "invoice", 1),
    ]


def test_revenue_cube_counts_distinct_orders_per_subtotal(spark, chain):
    cube = {row[:4]: row[4:] for row in collect_rows(jobs.revenue_cube(spark, chain))}
    assert cube["ALL", "ALL", "ALL", "ALL"] == (9, 7, 23, 500)
    assert cube["ALL", "ALL", "Petisco", "ALL"] == (3, 2, 13, 319.99)
    assert cube["ALL", "ALL", "Petisco", "Site"] == (2, 2, 12, 269.99)
    assert cube["2024-04", UNKNOWN, "ALL", "ALL"] == (1, 1, None, 69.99)
    assert cube["2024-01", "Pequena", "Racao", "Site"] == (2, 1, 4, 200)
    assert cube["ALL", "Grande", "ALL", "ALL"] == (1, 1, 4, None)


def test_shares_are_null_when_total_is_zero(spark, tmp_path):
    source = write_staging(
        tmp_path,
        stg_order=[order("P1"), order("P2", category_raw="Petisco", value_raw="-100")],
    )
    assert collect_rows(jobs.category_share(spark, source)) == [
        ("Racao", 100, None),
        ("Petisco", -100, None),
    ]
    assert collect_rows(jobs.discount_uplift(spark, source)) == [
        ("WhatsApp", 0, None, None, None)
    ]


def test_restatement_separates_new_moved_and_corrected_revenue(spark, tmp_path):
    source = write_staging(
        tmp_path,
        stg_order=[order("P1"), order("P1"), order("P2"), order("P3")],
        stg_order_delta=[
            make_change_message(1, 5, "P1", value_raw="70"),
            make_change_message(2, 5, "P2", store_name="Loja S2", value_raw="90"),
            make_change_message(3, 1, "P2", value_raw="1"),
            make_change_message(
                4, 5, "P4", store_name="?", ordered_at="", value_raw="5"
            ),
        ],
        stg_store=[store("S1"), store("S2")],
    )
    assert sorted(collect_rows(jobs.revenue_restatement(spark, source))) == [
        ("N/I", "N/I", 0, 5, 0, 0, 0, 5),
        ("S1", "2023-10", 400, 0, 0, 100, -130, 170),
        ("S2", "2023-10", 0, 0, 90, 0, 0, 90),
    ]
