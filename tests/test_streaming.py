"""Streaming jobs must match the batch result after recovering from worst-case failures."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from starmill.cli import main
from starmill.streaming import changes
from starmill.streaming.changes import OrderStates, StoreProgress
from starmill.streaming.orders import (
    DailyChannelRevenue,
    FactStream,
    QualityMonitor,
    RegionRevenue,
)
from tests.support import (
    Crash,
    assert_results_equal,
    crash_on,
    get_executed_plan,
    make_store_region_row,
    make_change_message,
    order,
    stated,
    store,
    write_rows,
    write_staging,
)

INPUT_BATCHES = {
    "stg_order": [
        [order("P1", value_raw="0,01"), order("P2", ordered_at="03/01/2024 09:00 AM")],
        [
            order("P1", value_raw="0,01"),
            order("P3", ordered_at="", store_name="?", value_raw="-"),
        ],
    ],
    "stg_order_delta": [
        [
            make_change_message(1, 5, "P1", delivered_on=""),
            make_change_message(2, 5, "P2"),
        ],
        [
            make_change_message(3, 6, "P1", store_name="Loja S2", ordered_at=""),
            make_change_message(4, 1, "P2", value_raw="1"),
            make_change_message(2, 5, "P2"),
        ],
    ],
}


@pytest.fixture
def source(tmp_path):
    return write_staging(
        tmp_path / "staging",
        **{name: first + second for name, (first, second) in INPUT_BATCHES.items()},
        stg_store=[store("S1"), store("S2")],
        stg_store_region=[
            make_store_region_row("S1", "R1", "0.3"),
            make_store_region_row("S1", "R2", "0.7"),
        ],
    )


def write_landing_batch(job, tmp_path, batch_no: int) -> str:
    rows = INPUT_BATCHES[job.arrivals.name][batch_no]
    write_rows(tmp_path / "landing" / f"{batch_no}.parquet", job.arrivals, rows)
    return str(tmp_path / "landing")


@pytest.mark.parametrize(
    ("stream", "expected"),
    [
        (FactStream, "stream_fact_load"),
        (DailyChannelRevenue, "stream_daily_channel_revenue"),
        (RegionRevenue, "stream_region_revenue"),
        (QualityMonitor, "stream_quality_monitor"),
        (OrderStates, "stream_order_upsert"),
        (StoreProgress, "stream_store_progress"),
    ],
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, source, tmp_path, stream, expected
):
    class CrashingStream(stream):
        def store(self, batch, batch_no):
            super().store(batch, batch_no)
            raise Crash

    target = str(tmp_path / "live")
    stream(spark, source, target).catch_up(write_landing_batch(stream, tmp_path, 0))
    landing_dir = write_landing_batch(stream, tmp_path, 1)
    with pytest.raises(StreamingQueryException, match="Crash"):
        CrashingStream(spark, source, target).catch_up(landing_dir)
    restarted_job = stream(spark, source, target)
    restarted_job.catch_up(landing_dir)
    assert_results_equal(restarted_job.result(), stated(source, expected))


def test_store_progress_recovers_from_crash_between_table_writes(
    spark, source, tmp_path, monkeypatch
):
    job = StoreProgress(spark, source, str(tmp_path / "live"))
    job.catch_up(write_landing_batch(job, tmp_path, 0))
    landing_dir = write_landing_batch(job, tmp_path, 1)
    with crash_on(monkeypatch, changes, "upsert"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.catch_up(landing_dir)
    job.catch_up(landing_dir)
    assert_results_equal(job.result(), stated(source, "stream_store_progress"))


def test_replay_can_be_rerun_after_crash_in_last_batch(
    spark, source, tmp_path, monkeypatch
):
    job = FactStream(spark, source, str(tmp_path / "live"))
    with crash_on(monkeypatch, FactStream, "store", call_no=3), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.replay()
    for _ in range(2):
        assert_results_equal(job.replay(), stated(source, "stream_fact_load"))


def test_backlog_is_split_into_micro_batches_and_live_fact_is_compacted_by_month(
    spark, source, tmp_path
):
    for day in range(1, 11):
        rows = [order(f"P{day}", ordered_at=f"{day % 2 + 1}/{day}/2024 09:00 AM")]
        write_rows(tmp_path / "landing" / f"{day}.parquet", FactStream.arrivals, rows)
    job = FactStream(spark, source, str(tmp_path / "live"), max_batch_bytes=1)
    job.catch_up(str(tmp_path / "landing"))
    assert (
        len(
            list(
                (tmp_path / "live").glob("live_fact_order.parquet/_changes/change_no=*")
            )
        )
        == 2
    )
    february_df = job.table.read().filter("order_month = '2024-02'")
    assert february_df.count() == 5
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[isnotnull\(order_month",
                get_executed_plan(february_df),
            )
        )
        == 2
    )


def test_cli_watch_processes_landing_files(spark, source, tmp_path, capsys):
    landing_dir = write_landing_batch(FactStream, tmp_path, 0)
    main(
        [
            "watch",
            source,
            "--table",
            "live_fact_order",
            "--landing",
            landing_dir,
            "--target",
            f"{tmp_path}/live",
        ]
    )
    assert "P2" in capsys.readouterr().out
