"""Tests for loading the fact table and for building, resuming and auditing the warehouse."""

import shutil
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from starmill import jobs
from starmill.cli import main
from starmill.operators.checks import DataQualityError
from starmill.plans.warehouse import fact
from starmill.plans.warehouse.schema import Warehouse
from starmill.session import session_settings
from starmill.sources.staging import Staging
from starmill.sources.tables import StaleTableError, IncompleteOutputError
from starmill.vocabulary import Period
from tests.support import (
    assert_results_equal,
    bag,
    read_folder_contents,
    list_parquet_files,
    make_store_region_row,
    order,
    stated,
    store,
    collect_tuples,
    write_staging,
)

CATEGORY_TEXTS = [
    "Ração Medicamentosa",
    "Petisco",
    "Ração",
    "Higiene",
    "Brinquedo",
    "Acessório",
    "Serviço",
]


@pytest.fixture(scope="module")
def sound(tmp_path_factory):
    """Valid staging tables that pass every audit."""
    return write_staging(
        tmp_path_factory.mktemp("sound"),
        stg_order=[
            order(f"P{n}", category_raw=text) for n, text in enumerate(CATEGORY_TEXTS)
        ],
        stg_store=[store("S1"), store("S2")],
        stg_store_region=[
            make_store_region_row("S1", "R1", "0.85"),
            make_store_region_row("S1", "R2", "0.15"),
            make_store_region_row("S2", "R3"),
        ],
    )


@pytest.fixture(scope="module")
def audited(spark, sound, tmp_path_factory):
    folder = tmp_path_factory.mktemp("audited")
    return folder, collect_tuples(
        jobs.audited_warehouse_run(spark, sound, str(folder)), "stage", "failed_checks"
    )


@pytest.fixture
def built(audited, tmp_path):
    """A per-test copy of the warehouse built from the valid staging tables."""
    return shutil.copytree(audited[0], tmp_path / "warehouse")


def test_fact_load_writes_each_staged_row_once_after_rerun(spark, awkward, tmp_path):
    jobs.fact_order_load(spark, awkward, str(tmp_path))
    fact_table = jobs.fact_order_load(spark, awkward, str(tmp_path)).toArrow()
    assert_results_equal(
        fact_table.drop_columns("order_key"), stated(awkward, "keyed_fact")
    )
    keys = fact_table["order_key"].to_pylist()
    assert len(set(keys)) == len(keys) and min(keys) > 0


@pytest.mark.parametrize(("task_size", "split"), [("64m", False), ("100k", True)])
def test_month_partition_has_one_file_unless_it_exceeds_advisory_size(
    spark, larger_sample, tmp_path, task_size, split
):
    Staging(spark, larger_sample).orders.repartition(4).write.parquet(
        f"{tmp_path}/parts/stg_order.parquet"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size}
    ):
        fact_df = jobs.fact_order_load(
            spark, larger_sample, str(tmp_path), orders=f"{tmp_path}/parts"
        )
    files_per_month = Counter(
        path.parent.name for path in list_parquet_files(tmp_path / "fact_order.parquet")
    )
    assert (max(files_per_month.values()) > 1) == split
    assert max(bag(fact_df.select("order_key")).values()) == 1


def test_audited_run_passes_on_valid_data_and_writes_results(audited):
    folder, audit_results = audited
    stages = ["staging", "static", "dimensions", "fact", "questions"]
    assert audit_results == [(stage, ()) for stage in stages]
    assert {path.stem for path in (folder / "audit").iterdir()} == set(stages)
    assert len(list((folder / "report").iterdir())) == 10


def test_reports_match_hand_computed_values(spark, audited):
    def read_report(name):
        return collect_tuples(spark.read.parquet(f"{audited[0]}/report/{name}.parquet"))

    assert read_report("lead_time_by_size") == [("Media", 7, 1, 2, 3, 4, 10)]
    assert read_report("channel_share") == [("WhatsApp", 700, 100)]
    assert read_report("proration_proof") == [(700, 0, 700)]


def test_failed_rebuild_blocks_downstream_jobs_and_resumes_from_failed_step(
    spark, sound, built, monkeypatch
):
    original_lookup = fact.keyed_directory
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="rows is 14, expected 7"
    ):
        patch.setattr(
            fact,
            "keyed_directory",
            lambda *args: original_lookup(*args).union(original_lookup(*args)),
        )
        jobs.warehouse_build(spark, sound, str(built))
    assert list_parquet_files(built / "fact_order.parquet")
    with pytest.raises(IncompleteOutputError):
        jobs.bad_weight_sums(spark, str(built))
    with pytest.raises(IncompleteOutputError):
        jobs.fact_order_append(spark, sound, str(built))

    completed_files = list_parquet_files(built) - list_parquet_files(
        built / "fact_order.parquet"
    )
    totals_df = jobs.warehouse_build_resume(spark, sound, str(built))
    assert completed_files <= list_parquet_files(built)
    assert_results_equal(
        totals_df.drop("finished_in_run"), stated(sound, "warehouse_build")
    )
    assert bag(totals_df, "finished_in_run") == {(2,): 5, (3,): 1}


@pytest.mark.parametrize(
    ("reload", "remedy"),
    [
        (jobs.dim_store_load, jobs.fact_order_load),
        (jobs.dim_category_load, jobs.fact_order_load),
        (jobs.dim_region_load, jobs.bridge_store_region_load),
    ],
)
def test_rekeyed_dimension_blocks_reports_until_dependent_table_is_reloaded(
    spark, built, tmp_path, reload, remedy
):
    extended_source = write_staging(
        tmp_path / "grown",
        stg_order=[
            order(f"P{n}", category_raw=f"A {text}")
            for n, text in enumerate(CATEGORY_TEXTS)
        ],
        stg_store=[store("S0"), store("S1"), store("S2")],
        stg_store_region=[
            make_store_region_row("S0", "R0"),
            make_store_region_row("S1", "R1", "0.85"),
            make_store_region_row("S1", "R2", "0.15"),
        ],
    )
    reload(spark, extended_source, str(built))
    with pytest.raises(StaleTableError):
        jobs.proration_proof(spark, str(built))
    remedy(spark, extended_source, str(built))
    assert collect_tuples(jobs.proration_proof(spark, str(built))) == [(700, 0, 700)]
    assert set(
        collect_tuples(jobs.order_region_allocation(spark, str(built)), "store_code")
    ) == {("S1",)}


@pytest.mark.parametrize("missing", ["stg_order", "store_alias"])
@pytest.mark.parametrize(
    "job",
    [
        jobs.warehouse_build,
        jobs.audit_static_tables,
        jobs.audited_warehouse_run,
        jobs.fact_order_load,
    ],
)
def test_missing_source_table_leaves_warehouse_unchanged(
    spark, sound, built, tmp_path, job, missing
):
    source = shutil.copytree(
        sound, tmp_path / "partial", ignore=shutil.ignore_patterns(f"{missing}.parquet")
    )
    contents_before = read_folder_contents(built)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(source), str(built))
    assert read_folder_contents(built) == contents_before


def override_columns(**columns):
    return lambda df: df.withColumns(
        {name: expr(sql_expr) for name, sql_expr in columns.items()}
    )


def drop_rows_where(condition):
    return lambda df: df.filter(f"NOT ({condition})")


@pytest.mark.parametrize(
    ("table", "fault", "audit", "caught_by"),
    [
        (
            "dim_category",
            override_columns(category="replace(category, 'Servico', 'Nao Informado')"),
            jobs.audit_dimensions,
            {"category_labels", "unmapped_spellings"},
        ),
        (
            "dim_category",
            override_columns(category="replace(category, 'Medicamento', 'Racao')"),
            jobs.audit_dimensions,
            {"category_labels", "rule_order"},
        ),
        (
            "dim_region",
            drop_rows_where("region_key = -1"),
            jobs.audit_dimensions,
            {"region_unknown_member"},
        ),
        (
            "bridge",
            drop_rows_where("weight = 0.15 OR store_code = 'S2'"),
            jobs.audit_dimensions,
            {"bridge_rows", "bad_weight_sums", "regions_in_bridge", "stores_in_bridge"},
        ),
        (
            "dim_category",
            drop_rows_where("category = 'Racao'"),
            jobs.audit_fact,
            {"orphan_category"},
        ),
        (
            "dim_date",
            drop_rows_where("month_no = 10"),
            jobs.audit_fact,
            {"orphan_order_date", "orphan_delivery_date"},
        ),
        (
            "fact",
            lambda df: df.union(df),
            jobs.audit_fact,
            {"row_count", "repeated_orders"},
        ),
        (
            "fact",
            override_columns(
                store_key="NULL",
                channel="'App'",
                days_to_pick="-1",
                ordered_at="'2023-02-10'",
            ),
            jobs.audit_fact,
            {
                "null_keys",
                "orphan_store",
                "whatsapp_present",
                "negative_lags",
                "order_date_range",
            },
        ),
    ],
)
def test_audits_detect_injected_faults(
    spark, sound, built, table, fault, audit, caught_by
):
    stored_table = getattr(Warehouse(spark, str(built)), table)
    stored_table.rewrite(fault(stored_table.read()))
    audit_results = collect_tuples(
        audit(spark, sound, str(built)), "check_name", "passed"
    )
    assert {name for name, passed in audit_results if passed is False} == caught_by


def test_audit_detects_duplicate_and_null_primary_keys(spark, sound, built):
    warehouse = Warehouse(spark, str(built))
    warehouse.fact.rewrite(
        override_columns(order_key="CASE WHEN order_no > 'P1' THEN 1 END")(
            warehouse.fact.read()
        )
    )
    warehouse.bridge.rewrite(override_columns(region_key="1")(warehouse.bridge.read()))
    assert sorted(
        collect_tuples(
            jobs.audit_primary_keys(spark, sound, str(built)).filter("NOT passed")
        )
    ) == [
        ("bridge_store_region", ("store_code", "region_key"), 3, 0, 1, 1, False),
        ("fact_order", ("order_key",), 7, 2, 1, 4, False),
    ]


def test_control_totals_detect_truncated_extract(spark, sound):
    control_totals = {
        "row_count": {"stg_order": 9, "stg_store": 2, "stg_store_region": 1}
    }
    verdict_counts = bag(
        jobs.audit_expected_counts(spark, sound, control_totals),
        "difference",
        "verdict",
    )
    assert verdict_counts == {
        (-2, "short"): 1,
        (0, "ok"): 1,
        (2, "over"): 1,
        (None, "unchecked"): 12,
    }


def test_reconciliation_detects_revenue_lost_in_either_join(spark, built):
    warehouse = Warehouse(spark, str(built))
    warehouse.dim_category.rewrite(
        warehouse.dim_category.read().filter("category != 'Racao'")
    )
    warehouse.bridge.rewrite(warehouse.bridge.read().filter("weight != 0.15"))
    assert collect_tuples(jobs.audit_reconciliation(spark, str(built))) == [
        (700, 600, 595, 0, 105, False, False)
    ]


def test_reconciliation_from_staging_detects_incorrect_key_assignment(
    spark, sound, monkeypatch
):
    original_fact_rows = fact.fact_rows
    shift_category_keys = override_columns(category_key="category_key + 1")
    monkeypatch.setattr(
        fact, "fact_rows", lambda *args: shift_category_keys(original_fact_rows(*args))
    )
    assert collect_tuples(jobs.audit_reconciliation(spark, sound)) == [
        (700, 600, 700, 0, 0, False, True)
    ]


def test_registered_store_does_not_collide_with_unknown_member(spark, tmp_path):
    source = write_staging(
        tmp_path,
        stg_order=[
            order("P1", store_name="Não Informado"),
            order("P2", store_name=None, value_raw="7"),
        ],
        stg_store=[store("N/I", store_name="Nao Informado")],
        stg_store_region=[make_store_region_row("N/I", "R1")],
    )
    assert collect_tuples(jobs.proration_proof(spark, source)) == [(100, 7, 107)]


def test_audited_build_reads_deduplicated_and_validated_orders_in_place(
    spark, tmp_path
):
    valid_orders = [
        order(f"P{n}", category_raw=text) for n, text in enumerate(CATEGORY_TEXTS)
    ]
    duplicates = [valid_orders[0]] * 2500 + [order("P1", delivered_on="")]
    source = write_staging(
        tmp_path / "staging",
        stg_order=[*valid_orders, *duplicates, order("P9", value_raw="free")],
        stg_store=[store("S1")],
    )
    deduplicated_path, validated_path, target = (
        str(tmp_path / name) for name in ("single", "vetted", "warehouse")
    )
    jobs.order_deduplicate(spark, source, deduplicated_path)
    main(
        [
            "order_quarantine",
            source,
            "--orders",
            deduplicated_path,
            "--target",
            validated_path,
        ]
    )
    audit_df = jobs.audited_warehouse_run(spark, source, target, orders=validated_path)

    assert dict(collect_tuples(audit_df, "stage", "failed_checks"))["fact"] == ()
    assert bag(Warehouse(spark, target).fact.read(), "order_no") == {
        (f"P{n}",): 1 for n in range(7)
    }
    assert bag(
        spark.read.parquet(f"{deduplicated_path}/dropped_order.parquet")
    ) == Counter(tuple(row.values()) for row in duplicates)


def test_export_is_partitioned_by_month_and_overwritten(
    spark, awkward, sound, tmp_path
):
    for source in (awkward, sound):
        jobs.order_wide_export(spark, source, str(tmp_path))
    assert {path.parent.name for path in list_parquet_files(tmp_path)} == {
        "order_month=2023-10"
    }


def test_warehouse_can_be_queried_with_sql(audited, capsys):
    query = "SELECT store_name, sum(net_value) AS v FROM fact_order JOIN dim_store USING (store_key) GROUP BY 1"
    main(["sql", str(audited[0]), query])
    assert "Loja S1|700.00" in capsys.readouterr().out


def test_period_rejects_out_of_order_dates():
    with pytest.raises(ValueError, match="out of order"):
        Period(as_of=date(2023, 1, 1))


def test_cli_passes_target_and_period_to_job(spark, sound, tmp_path, capsys):
    period = ["2023-10-01", "2023-10-02", "2023-10-03"]
    main(
        [
            "dim_date_load",
            sound,
            "--target",
            str(tmp_path),
            "--period",
            *period,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert "Outubro" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path)).dim_date.read().count() == 4
    assert (date(2023, 10, 2), 7) in collect_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "calendar_date", "orders_placed"
    )
