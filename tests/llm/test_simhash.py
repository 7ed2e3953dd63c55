import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    values_by_doc_id,
    create_documents_df,
    documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings
from tidemark.llm.components import find_component_roots
from tidemark.llm.gray_index import find_near_duplicate_edges, find_near_pairs
from tidemark.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)


def generate_clustered_fingerprints(
    seed, n_clusters, samples_per_cluster, max_bit_flips
):
    """Generate distinct signed fingerprints by flipping a few bits of random cluster centres."""
    rng = random.Random(seed)
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for centre in [rng.getrandbits(64) for _ in range(n_clusters)]
        for _ in range(samples_per_cluster)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text",
    [
        *(row[1] for row in EDGE_CASE_ROWS),
        "One",
        "a B c",
        "a b c d e",
        "É é\x0bÀ\x1c \u00a0z z z",
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_fingerprint((text or "").encode()) % 2**64 == brute_force.simhash(
        text
    )


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_tree_search_finds_exactly_the_pairs_within_hamming_distance(distance):
    fingerprints = generate_clustered_fingerprints(1, 8, 30, 5)
    is_near = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    assert set(zip(*find_near_pairs(fingerprints, None, distance))) == set(
        zip(*np.triu(is_near).nonzero())
    )
    assert set(zip(*find_near_pairs(fingerprints[::7], fingerprints, distance))) == set(
        zip(*is_near[::7].nonzero())
    )


@pytest.mark.parametrize(("page_size", "leading_blocks"), [(5, 1), (64, 2)])
def test_index_preserves_connectivity_across_pages_and_partitions(
    spark, page_size, leading_blocks
):
    values = [
        *generate_clustered_fingerprints(2, 150, 4, 4).tolist(),
        *generate_clustered_fingerprints(3, 1, 500, 6).tolist(),
        0,
        -1,
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        edges = find_near_duplicate_edges(
            fingerprints_df, 4, page_size, leading_blocks
        ).collect()
    expected = brute_force.near_duplicate_components(dict(zip(values, values)), 4)
    assert brute_force.connected_components(values, edges) == expected


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
    ]
    roots = dict(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_near_duplicates_are_grouped_with_their_original(spark):
    words = generate_text(1, 1500).split()
    edited = [
        " ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(0, 1500, 50)
    ]
    unrelated = [generate_text(seed, 200) for seed in range(2, 30)]
    texts = [None, *unrelated, *edited, " ".join(words).upper(), ""]
    expected = brute_force.near_duplicate_components(
        dict(enumerate(map(brute_force.simhash, texts))), 4
    )
    assert (
        values_by_doc_id(
            find_near_duplicate_groups(documents_from_texts(spark, texts)),
            "component_id",
        )
        == expected
    )
    assert len(set(expected.values())) == 30


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(12, 90)),
        (5, generate_text(5, 90), "de"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in (None, None, 1, 4, 5, 6, 6, 10, 11, 12)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_from_texts(spark, [])).isEmpty()
