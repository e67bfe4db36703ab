"""Test generic operators against brute-force reference results, using multi-partition inputs."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, levenshtein, spark_partition_id

from starmill.operators import graph, similarity
from starmill.operators.allocation import apportion
from starmill.operators.filters import filter_without_pushdown
from starmill.operators.joins import lookup_join, find_orphans
from starmill.operators.ordering import (
    exact_percentiles,
    number_rows,
    rank_descending,
    top_k_per_group,
)
from starmill.operators.profiling import approx_frequent_values
from starmill.operators.similarity import find_fuzzy_matches, find_single_edit_links
from starmill.operators.versions import as_of, build_scd2_history
from starmill.session import session_settings
from starmill.sources.scratch import materialize
from tests.support import LARGE_DATA_CONF, bag, create_df, collect_tuples


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_min_reachable_nodes(edges) -> dict:
    """Map each node to the smallest node in its connected component, omitting nodes that map to themselves."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def add_typos(rng: Random, text: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "🐕"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN 999 ELSE id % 60 END AS k"
    df = spark.range(0, 8000, numPartitions=8).selectExpr("id % 5 AS v", key_expr)
    lookup_df = create_df(
        spark,
        "k int, label string",
        [(k, "a") for k in (None, *range(30))] + [(7, "b")],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert bag(lookup_join(df, lookup_df, "k", how)) == bag(
            df.join(lookup_df, "k", how)
        )


def test_salted_lookup_spreads_identical_hot_key_rows_across_partitions(spark):
    df = spark.range(0, 60000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            df, spark.range(60000).selectExpr("id AS k", "id AS v"), "k"
        )
        partition_sizes = bag(
            joined_df.select(spark_partition_id().alias("task"), "v"), "task"
        )
    assert partition_sizes.total() == 60000
    assert max(partition_sizes.values()) < 60000 / 6


def test_salted_lookup_recovers_from_lost_shuffle_files(spark):
    df = (
        spark.range(0, 9000, numPartitions=8)
        .selectExpr("id", "IF(id % 2 = 0, 0, id) AS k")
        .repartition("id")
    )
    joined_df = lookup_join(
        df, spark.range(9000).selectExpr("id AS k", "-id AS v"), "k"
    )
    before = sorted(joined_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(joined_df.collect()) == before


def test_null_keys_are_orphans(spark):
    fact_df = create_df(spark, "fk int", [(1,), (2,), (None,)])
    assert bag(
        find_orphans(fact_df, "fk", create_df(spark, "pk int", [(1,), (None,)]), "pk")
    ) == Counter([(2,), (None,)])


def test_filter_without_pushdown_matches_plain_filter(spark):
    df = create_df(spark, "x int", [(1,), (2,), (2,), (None,)])
    assert collect_tuples(filter_without_pushdown(df, col("x") > 1)) == [(2,), (2,)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_in_code_point_order_for_any_partitioning(
    spark, partitions
):
    texts = ["", " ", "é", "\uffee", "🐕", *(f"n{n}" for n in range(500))]
    df = create_df(spark, "t string", [(t,) for t in texts]).repartition(partitions)
    assert dict(collect_tuples(number_rows(df, ["t"], "n", start=10))) == {
        t: n for n, t in enumerate(sorted(texts), 10)
    }


@pytest.fixture
def amounts():
    rng = Random(2)
    values = [
        0,
        0,
        0,
        None,
        10**12,
        *(rng.randint(-(10**5), 10**5) for _ in range(60)),
        *range(90000, 90020),
    ]
    samples = [(rng.choice("ab"), rng.choice(values)) for _ in range(400)]
    return [(group, value and Decimal(value) / 100) for group, value in samples] + [
        ("c", Decimal(5)),
        ("d", None),
    ]


def test_tied_values_get_the_same_rank(spark, amounts):
    ranked_df = rank_descending(
        create_df(spark, "g string, v decimal(20,2)", amounts), ["g"], "v", "rank"
    )

    def compute_rank(group, value):
        return (
            None
            if value is None
            else 1 + sum(g == group and v is not None and v > value for g, v in amounts)
        )

    assert bag(ranked_df) == Counter((*row, compute_rank(*row)) for row in amounts)


def test_exact_percentiles_use_nearest_rank_method(spark, amounts):
    percents = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    expected = Counter()
    for group in "abc":
        values = sorted(v for g, v in amounts if g == group and v is not None)
        expected[
            (
                group,
                len(values),
                *(values[(p * len(values) + 99) // 100 - 1] for p in percents.values()),
            )
        ] = 1
    assert (
        bag(
            exact_percentiles(
                create_df(spark, "g string, v decimal(20,2)", amounts),
                ["g"],
                "v",
                percents,
            )
        )
        == expected
    )


def test_top_k_per_group_keeps_ties(spark):
    df = create_df(spark, "g int, v int", [(1, 5), (1, 5), (1, 4), (2, 1)])
    assert bag(top_k_per_group(df, ["g"], [desc("v")])) == Counter(
        [(1, 5), (1, 5), (2, 1)]
    )


def test_frequent_values_stay_within_error_bounds_when_long_tail_overflows_sketch(
    spark,
):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'Ração' WHEN id % 260 = 1 THEN 'rarer' WHEN id % 5 != 2 THEN string(id) END"
    df = spark.range(0, 400_000, numPartitions=5).selectExpr(f"{value_expr} AS v")
    result = collect_tuples(
        approx_frequent_values(df, ["v"], support=0.005, error=0.001)
    )
    assert result == [("v", "RACAO", pytest.approx(2000, abs=400))]


def test_scd2_history_starts_new_version_when_value_reverts(spark):
    times = [datetime(2024, 1, 1) + timedelta(hours=9 * step) for step in range(7)]
    df = create_df(
        spark,
        "k int, t timestamp_ntz, v string",
        [(1, *row) for row in zip(times, "aabbbaa")],
    )
    assert sorted(collect_tuples(build_scd2_history(df, "k", "t", ["v"]))) == [
        (1, 1, "a", times[0], times[2], False),
        (1, 2, "b", times[2], times[5], False),
        (1, 3, "a", times[5], None, True),
    ]


def test_as_of_finds_the_latest_version_at_or_before_each_event(spark):
    rng = Random(3)
    times = [datetime(2023, 11, 1) + timedelta(hours=200 * step) for step in range(30)]
    versions = [
        (key, start, end, rng.choice(["x", "y", "z", None]))
        for key, count in ((1, 12), (2, 2))
        for start, end in pairwise([*sorted(rng.sample(times[2:], count)), None])
    ]
    events = [
        (key, time)
        for key in (1, 1, 2, 3, None)
        for time in (*times, datetime(2025, 1, 1), None)
    ]

    def get_value_as_of(key, time):
        candidates = [
            (t, value) for k, t, _, value in versions if k == key and time and t <= time
        ]
        return max(candidates)[1] if candidates else None

    versions_df = create_df(
        spark,
        "k int, valid_from timestamp_ntz, valid_to timestamp_ntz, v string",
        versions,
    )
    date_range = (date(2024, 1, 15), date(2024, 4, 15))
    result_df = as_of(
        create_df(spark, "k int, t timestamp_ntz", events),
        "t",
        versions_df,
        "k",
        ["v"],
        date_range,
    )
    assert bag(result_df) == Counter(
        (*event, get_value_as_of(*event)) for event in events
    )


def test_apportion_preserves_totals_using_largest_remainder_method(spark):
    monthly_totals = [(1, 1, 1), (1, 2, Decimal("-0.02")), (2, 1, 1), (3, 1, 9)]
    totals_df = create_df(spark, "s int, m int, amount decimal(25,2)", monthly_totals)
    weights = [(1, r, Decimal("0.3333")) for r in "cab"] + [
        (2, "a", 1),
        (2, "b", 2),
        (2, "c", 0),
        (3, "a", None),
    ]
    shares_df = apportion(
        totals_df,
        create_df(spark, "s int, r string, weight decimal(6,4)", weights),
        "s",
        ["s", "m"],
        "r",
    )
    assert [
        (s, m, r, int(amount * 100))
        for s, m, r, amount in sorted(collect_tuples(shares_df))
    ] == [
        (1, 1, "a", 34),
        (1, 1, "b", 33),
        (1, 1, "c", 33),
        (1, 2, "a", -1),
        (1, 2, "b", -1),
        (1, 2, "c", 0),
        (2, 1, "a", 33),
        (2, 1, "b", 67),
    ]


def test_connected_components_span_long_paths_hubs_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LINKS_PER_CHUNK", 50)
    rng = Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((999, n) for n in range(400, 500)),
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        components_df = graph.connected_components(
            create_df(spark, "a long, b long", edges), "a", "b"
        )
    assert bag(components_df) == Counter(find_min_reachable_nodes(edges).items())


def test_resolve_pointer_chains_distinguishes_chains_from_cycles(spark):
    pointers = [
        *pairwise(range(41)),
        (50, 50),
        (51, 50),
        (60, 61),
        (61, 62),
        (62, 60),
        (63, 61),
    ]
    expected = [
        *((n, 40, 40 - n) for n in range(40)),
        (50, 50, 0),
        (51, 50, 1),
        *((n, None, None) for n in range(60, 64)),
    ]
    assert bag(
        graph.resolve_pointer_chains(
            create_df(spark, "a int, b int", pointers), "a", "b"
        )
    ) == Counter(expected)


@pytest.mark.parametrize("edits", [1, 2])
def test_fuzzy_matching_finds_all_pairs_for_rare_and_frequent_segments(
    spark, edits, monkeypatch
):
    monkeypatch.setattr(similarity, "_CROWD", 3)
    rng = Random(5)
    same_prefix_entries = [
        "lj " + "".join(rng.choices("abcdé", k=5)) for _ in range(150)
    ]
    entries = {
        *same_prefix_entries,
        "",
        "a",
        "abc",
        "aaaaaaaa",
        "uma nota bem mais longa " * 3,
    }
    probes = {
        add_typos(rng, text, rng.randint(0, 3))
        for text in sorted(entries)
        for _ in range(2)
    }
    distances = ((p, e, edit_distance(p, e)) for p in probes for e in entries)
    matches_df = find_fuzzy_matches(
        create_df(spark, "probe string", zip(probes)),
        create_df(spark, "entry string", zip(entries)),
        edits,
    )
    assert bag(matches_df) == Counter(pair for pair in distances if pair[2] <= edits)


def test_fuzzy_matching_avoids_row_explosion_on_long_common_prefix(spark, monkeypatch):
    rng = Random(7)
    prefix = "".join(rng.choices("abcdefgh ", k=200))
    entries = {prefix + "".join(rng.choices("abcd", k=6)) for _ in range(320)}
    probes = {add_typos(rng, text, rng.randint(1, 3)) for text in sorted(entries)}
    probes, entries = create_df(spark, "probe string", zip(probes)), create_df(
        spark, "entry string", zip(entries)
    )
    materialized = []
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )

    all_pairs_df = probes.crossJoin(entries).withColumn(
        "distance", levenshtein("probe", "entry", 2)
    )
    assert bag(find_fuzzy_matches(probes, entries, 2)) == bag(
        all_pairs_df.filter("distance >= 0")
    )
    assert len(materialized) <= 6 and max(df.count() for df in materialized) <= 320


def test_single_edit_links_give_same_components_as_brute_force(spark):
    rng = Random(6)
    originals = [
        "".join(rng.choices("abcdefg", k=size))
        for size in (0, 2, 5, 5, 9, 63, 64, 65, 128)
    ]
    typos = {
        add_typos(rng, text, rng.randint(0, 2)) for text in originals for _ in range(8)
    }
    block_boundary_deletions = {
        text[:pos] + text[pos + 1 :] for text in originals for pos in (0, 63, 64, 127)
    }
    texts = list(enumerate(sorted({*originals, *typos, *block_boundary_deletions})))
    expected_edges = [
        (i, j)
        for (i, a), (j, b) in combinations(texts, 2)
        if abs(len(a) - len(b)) < 2 and edit_distance(a, b) == 1
    ]
    edges = collect_tuples(
        find_single_edit_links(create_df(spark, "id long, t string", texts), "id", "t")
    )
    assert find_min_reachable_nodes(edges) == find_min_reachable_nodes(expected_edges)
