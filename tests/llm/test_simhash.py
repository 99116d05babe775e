import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from axlework.execution import create_local_df
from axlework.llm import queries
from axlework.llm.components import connected_components
from axlework.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
)
from tests.support import collect_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_components(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return reference_connected_components(fingerprints, edges)


def test_components_match_brute_force_on_edge_case_texts(spark):
    words = generate_text(1, 400).split()
    edited_texts = [
        " ".join([*words[: 3 * step], *(word + "x" for word in words[3 * step :])])
        for step in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        *edited_texts,
        *["the same text again"] * 300,
    ]
    fingerprints = {n: reference_simhash(text) for n, text in enumerate(texts)}
    rows = find_near_duplicates(make_documents_df(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == brute_force_components(
        fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_are_within_hamming_radius_and_preserve_connectivity(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 120:
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 17, 31, 32, 40, 41, 50, 61, 62, 63], rng.randint(1, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = collect_tuples(
        find_fingerprint_edges(
            create_local_df(spark, zip(signed_fingerprints), "fingerprint long"), radius
        )
    )
    assert len(edges) == len(set(edges))
    assert all(0 < hamming_distance(a, b) <= radius for a, b in edges)
    brute_force_edges = [
        (a, b)
        for a, b in combinations(set(signed_fingerprints), 2)
        if hamming_distance(a, b) <= radius
    ]
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, brute_force_edges)


def test_connected_components_handles_long_chain_and_star_graphs(spark, both_plans):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((1000, n) for n in range(1001, 1200)),
        (-5, -6),
        (-6, -5),
        (7, 7),
    ]
    nodes_by_root = {}
    for node, root in collect_tuples(
        connected_components(create_local_df(spark, edges, "a long, b long"))
    ):
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == [
        [-6, -5],
        list(range(61)),
        list(range(1000, 1200)),
    ]


def test_drop_near_duplicates_keeps_one_row_with_smallest_id_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            generate_text(1),
            generate_text(1),
            generate_text(1).upper(),
            generate_text(2),
            None,
            " ",
        ],
        ids=[4, 4, 6, 5, 8, 7],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "root"))) == [
        (4, "my root"),
        (5, "my root"),
        (7, "my root"),
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_near_duplicate_groups_query_matches_brute_force(spark, medium):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in read_texts(medium).items()
    }
    components = brute_force_components(fingerprints)
    expected = [
        (n, f"{fingerprints[n]:016x}", components[n], components[n] == n)
        for n in sorted(fingerprints)
    ]
    assert (
        sorted(collect_tuples(queries.near_duplicate_groups(spark, medium))) == expected
    )
