"""Test that models beat simple baselines on holdout data, avoid data leakage, and handle edge cases."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from starmill import jobs
from tests.support import bag, order, stated, store, collect_tuples, write_staging

MARCH = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def fact(larger_sample) -> pd.DataFrame:
    return stated(larger_sample, "keyed_fact").to_pandas().astype({"net_value": float})


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_lead_time_model_beats_store_size_mean_baseline(spark, larger_sample, fact):
    predictions = table(jobs.lead_time_model(spark, larger_sample))
    assert len(predictions) == (fact.ordered_at >= MARCH).sum()
    store_sizes = (
        stated(larger_sample, "dim_store_load")
        .to_pandas()
        .set_index("store_code")
        .store_size
    )
    training = fact[(fact.ordered_at < MARCH) & fact.days_total.between(0, 90)]
    size_means = training.groupby(
        training.store_code.map(store_sizes)
    ).days_total.mean()
    labelled = predictions[predictions.actual_days.between(0, 90)]
    baseline_error = (
        (labelled.actual_days - labelled.store_size.map(size_means)) ** 2
    ).mean()
    assert (
        (labelled.actual_days - labelled.predicted_days) ** 2
    ).mean() < 0.95 * baseline_error


def test_value_estimates_beat_category_median_baseline(spark, larger_sample, fact):
    estimates = table(jobs.missing_value_estimate(spark, larger_sample)).astype(
        {"net_value": float}
    )
    is_holdout = fact.ordered_at >= MARCH
    expected_counts = {
        "holdout": (is_holdout & (fact.net_value > 0)).sum(),
        "missing": fact.net_value.isna().sum(),
    }
    assert estimates.row_kind.value_counts().to_dict() == expected_counts
    category_medians = (
        fact[~is_holdout & (fact.net_value > 0)].groupby("category").net_value.median()
    )
    holdout = estimates[estimates.row_kind == "holdout"]
    baseline_error = (
        (holdout.net_value - holdout.category.map(category_medians)).abs().median()
    )
    assert (
        holdout.net_value - holdout.estimated_value
    ).abs().median() < 0.8 * baseline_error


def test_store_demand_model_beats_median_baseline(spark, larger_sample):
    stores = table(jobs.store_demand_model(spark, larger_sample)).query(
        "items_sold > 0"
    )
    baseline_error = np.log(stores.items_sold / stores.items_sold.median()).abs().mean()
    assert (
        np.log(stores.items_sold / stores.expected_items).abs().mean()
        < 0.8 * baseline_error
    )


def test_forecast_beats_trailing_four_week_mean_baseline(spark, larger_sample, fact):
    forecast = table(jobs.daily_demand_forecast(spark, larger_sample))
    assert len(forecast) == 8 * 31
    assert (
        forecast.actual_orders.sum()
        == fact.order_date_key.between(20240301, 20240331).sum()
    )
    means = (
        fact[
            fact.ordered_at.between(MARCH - timedelta(28), MARCH, inclusive="left")
        ].category.value_counts()
        / 28
    )
    baseline_error = (
        (forecast.actual_orders - forecast.category.map(means)).abs().mean()
    )
    assert (
        forecast.actual_orders - forecast.forecast_orders
    ).abs().mean() < 0.8 * baseline_error


def test_forecast_extrapolates_linear_trend(spark, tmp_path):
    days = [date(2024, 3, 1) - timedelta(56 - n) for n in range(56)]
    orders = [
        order("P", ordered_at=f"{day:%m/%d/%Y} 10:00 AM")
        for n, day in enumerate(days)
        for _ in range(10 + n // 7)
    ]
    forecast = table(
        jobs.daily_demand_forecast(spark, write_staging(tmp_path, stg_order=orders))
    )
    weekly_means = (
        forecast.sort_values("forecast_date")
        .forecast_orders.to_numpy()[:28]
        .reshape(4, 7)
        .mean(axis=1)
    )
    assert weekly_means == pytest.approx([18, 19, 20, 21])


def test_forecast_is_robust_to_one_off_peak(spark, tmp_path):
    days = [date(2024, 3, 1) - timedelta(n) for n in range(1, 141)] * 10 + [
        date(2023, 11, 24)
    ] * 3000
    source = write_staging(
        tmp_path,
        stg_order=[order("P", ordered_at=f"{day:%m/%d/%Y} 10:00 AM") for day in days],
    )
    assert table(
        jobs.daily_demand_forecast(spark, source)
    ).forecast_orders.to_numpy() == pytest.approx(10, rel=0.03)
    assert (
        table(
            jobs.daily_demand_forecast(spark, source, peak_factor=None)
        ).forecast_orders.max()
        > 40
    )


def test_stores_are_assigned_to_nearest_centroid(spark, larger_sample, fact):
    matched = fact[fact.store_key > 0]
    shares = [
        pd.crosstab(matched.store_code, matched[column], normalize="index")
        for column in ("category", "channel")
    ]
    profiles = pd.concat(shares, axis=1, ignore_index=True)
    result = (
        table(jobs.store_segments(spark, larger_sample))
        .set_index("store_code")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert list(result.segment.unique()) == [1, 2, 3, 4]
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.98


def test_few_distinct_profiles_give_one_segment_each(spark, tmp_path):
    channels = {"S1": "Site", "S2": "App", "S3": "Site"}
    orders = [
        order("P", store_name=f"Loja {code}", channel_raw=channel)
        for code, channel in channels.items()
    ]
    source = write_staging(tmp_path, stg_order=orders, stg_store=map(store, channels))
    assert sorted(collect_tuples(jobs.store_segments(spark, source))) == [
        ("S1", 1, 1, 0),
        ("S2", 1, 2, 0),
        ("S3", 1, 1, 0),
    ]


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def predictions(name, **labels):
        holdout_order = order(
            "P9",
            ordered_at="03/02/2024 10:00 AM",
            integrated_at="03/02/2024 10:00 AM",
            **labels,
        )
        source = write_staging(
            tmp_path / name,
            stg_order=[order("P1"), holdout_order],
            stg_store=[store("S1")],
        )
        return [
            collect_tuples(jobs.lead_time_model(spark, source), "predicted_days"),
            collect_tuples(
                jobs.missing_value_estimate(spark, source), "estimated_value"
            ),
            collect_tuples(jobs.store_demand_model(spark, source), "expected_items"),
            bag(
                jobs.daily_demand_forecast(spark, source),
                "category",
                "forecast_date",
                "forecast_orders",
            ),
        ]

    with_low_labels = predictions(
        "quick", delivered_on="2024-03-03", value_raw="5", items_raw="2"
    )
    with_high_labels = predictions(
        "slow", delivered_on="2024-04-20", value_raw="5000", items_raw="2"
    )
    assert with_low_labels == with_high_labels


def test_store_sales_do_not_leak_into_own_expected_demand(spark, tmp_path):
    def get_expected_items_by_store(s1_items):
        stores = [store(f"S{n}", population=str(1000 * n)) for n in range(1, 12)]
        orders = [
            order("P", store_name=f"Loja S{n}", items_raw=str(n if n > 1 else s1_items))
            for n in range(1, 12)
        ]
        source = write_staging(
            tmp_path / str(s1_items), stg_order=orders, stg_store=stores
        )
        return dict(
            collect_tuples(
                jobs.store_demand_model(spark, source), "store_code", "expected_items"
            )
        )

    baseline = get_expected_items_by_store(1)
    with_outlier = get_expected_items_by_store(5000)
    assert baseline != with_outlier
    assert baseline["S1"] == with_outlier["S1"] == pytest.approx(1, rel=0.01)


def test_recovers_simulated_discount_effect_despite_confounding(spark, tmp_path):
    rng, orders = Random(7), []
    for n in range(4000):
        price_level, items = rng.randint(1, 4), rng.randint(1, 8)
        discounted = rng.random() < 0.1 * price_level + 0.06 * items
        value = (
            20
            * price_level
            * items
            * (0.8 if discounted else 1)
            * rng.lognormvariate(0, 0.2)
        )
        fields = {
            "items_raw": str(items),
            "value_raw": f"{value:.2f}",
            "discount_raw": "S" if discounted else "N",
        }
        orders.append(order(f"P{n}", store_name=f"Loja S{price_level}", **fields))
    stores = [store(f"S{price_level}") for price_level in range(1, 5)]
    source = write_staging(
        tmp_path, stg_order=[*orders, order("P", channel_raw="Site")], stg_store=stores
    )
    effects = table(jobs.discount_causal_effect(spark, source)).set_index("channel")
    estimate = effects.loc["WhatsApp"]
    assert estimate.naive_pct > 20
    assert -23 < estimate.low_pct < -20 < estimate.high_pct < -17
    assert np.isnan(effects.effect_pct["Site"])


def test_suggests_categories_for_unseen_typos_and_misclassified_text(
    spark, larger_sample, tmp_path
):
    # No rule labels these synthetic texts unambiguously, so they are excluded from the training set.
    expected = {
        "RCOES FILHOTE": "Racao",
        "MDICAMENTOS": "Medicamento",
        "PETSCOS": "Petisco",
        "HGIENE PET": "Higiene",
        "BRNQUEDOS": "Brinquedo",
        "ACESORIOS": "Acessorio",
        "SEVICOS TOSA": "Servico",
        "BRINQUEDOS PARA AVES": "Brinquedo",
        "ACESSORIOS COLEIRA": "Acessorio",
        "JARDIM": None,
        "OUTROS": None,
    }
    texts = [
        text
        for (text,) in collect_tuples(
            stated(larger_sample, "classify_categories"), "category_raw"
        )
    ]
    source = write_staging(
        tmp_path,
        stg_order=[order("P", category_raw=text) for text in [*texts, *expected]],
    )
    suggestions = dict(
        collect_tuples(
            jobs.category_suggest_model(spark, source), "spelling", "suggested_category"
        )
    )
    assert {text: suggestions[text] for text in expected} == expected
    assert "RACOES" not in suggestions


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.lead_time_model, "predicted_days"),
        (jobs.missing_value_estimate, "estimated_value"),
        (jobs.store_demand_model, "expected_items"),
        (jobs.store_segments, "distance"),
        (jobs.daily_demand_forecast, "forecast_orders"),
        (jobs.category_suggest_model, "confidence"),
        (jobs.discount_causal_effect, "order_count"),
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, awkward, tmp_path, job, column
):
    values = table(job(spark, awkward))[column]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()
    assert job(spark, write_staging(tmp_path)).collect() == []
