import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from starmill.llm.reports import near_copies
from starmill.llm.simhash import SimHash
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_rows,
    collect_row_counts,
    read_sample_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(
    fingerprints, max_distance: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct, find_near_duplicate_pairs(distinct)
    )
    group_doc_ids = {
        value: {doc_id for doc_id, other in fingerprints if other in components[value]}
        - {None}
        for value in distinct
    }
    return [
        (doc_id, value, min(group_doc_ids[value], default=None))
        for doc_id, value in fingerprints
    ]


def test_report_on_sample_documents(spark, sample):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(read_sample_rows(sample))
    ]
    assert collect_row_counts(near_copies(spark, sample)) == Counter(expected)


def test_groups_match_reference_on_edge_case_rows(spark):
    actual = SimHash().groups(create_corpus_df(spark, make_edge_case_rows())).collect()
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == Counter(reference_groups(make_edge_case_rows()))


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    deduplicated_df = SimHash().drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 7, 8, 9, 9, None, -1, 2**62]
    )


@pytest.mark.parametrize(
    "index",
    [SimHash(), SimHash(tile_size=4), SimHash(segments=2), SimHash(max_distance=1)],
)
def test_connected_components_match_brute_force_search(spark, index):
    rng = random.Random(0)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    seeds = [rng.getrandbits(64) for _ in range(150)]
    dense_cluster = [flip_random_bits(seeds[0], rng.randint(1, 6)) for _ in range(200)]
    fingerprints = {
        value - 2**63
        for value in [
            *seeds,
            *(flip_random_bits(seed, rng.randint(1, 5)) for seed in seeds),
            *dense_cluster,
        ]
    }
    edges = index.links(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        )
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, index.max_distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    edges = SimHash().links(spark.range(1024).toDF("fingerprint")).collect()
    assert (
        len(find_connected_components(range(1024), edges)[0]) == 1024
        and len(edges) < 10 * 1024
    )
