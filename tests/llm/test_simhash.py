"""Test SimHash fingerprints, multi-index Hamming search and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from spokecast.llm import queries, simhash
from spokecast.llm.components import connected_components
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    components,
    documents,
    prose,
    table,
    add_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_similar_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "Two WORDS", "a b c d", "É\x0bé\x0cb", prose(1, 33_000)],
    ids=lambda _: "text",
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint((text or "").encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("distance, cell_size", [(2, 1000), (2, 12), (3, 40)])
def test_finds_all_pairs_within_hamming_distance_despite_skew(
    spark, distance, cell_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64)] * 4]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(600)
    ]
    fingerprints = dict(enumerate({rng.choice(centres) ^ mask for mask in flip_masks}))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    neighbours_df = simhash.find_hamming_neighbours(
        table(spark, signed_rows, "node long, fingerprint long"), distance, cell_size
    )
    pairs = {
        tuple(sorted((node, neighbour)))
        for node, neighbours in neighbours_df.collect()
        for neighbour in neighbours
    }
    assert pairs == brute_force_similar_pairs(fingerprints, distance)


def test_connected_components_merge_paths_and_stars_across_partitions(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 999) for leaf in range(200, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    adjacency_df = table(
        session, [(a, [b]) for a, b in edges], "node long, neighbours array<long>"
    ).repartition(3)
    expected = components({node for edge in edges for node in edge}, edges)
    actual = sorted(connected_components(adjacency_df).collect())
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_blank_texts_form_one_group_and_duplicate_rows_are_kept_once(spark):
    long_text = prose(5, 3000)
    rows = [
        (1, None),
        (2, " "),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text.upper()} more"),
        (5, prose(6)),
        (None, "a"),
    ]
    docs_df = add_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    groups_df = simhash.find_simhash_duplicates(docs_df).select(
        "doc_id", "component_id"
    )
    assert sorted(groups_df.collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 5),
    ]
    deduped_df = simhash.drop_simhash_duplicates(docs_df)
    assert (deduped_df.columns, sorted(row.doc_id for row in deduped_df.collect())) == (
        docs_df.columns,
        [1, 3, 5],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_simhash_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    component_ids = components(fingerprints, brute_force_similar_pairs(fingerprints, 2))
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted(queries.simhash_groups(spark, small_dir).collect()) == expected


def test_dedup_of_rows_with_same_doc_id_is_order_independent(spark):
    rows = [
        (1, prose(1), "en", "web"),
        (1, prose(1), "en", "book"),
        (1, prose(1).upper(), None, "news"),
    ]
    forward_df, reversed_df = (
        table(spark, ordered_rows, DOCUMENT_SCHEMA).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    deduped_rows = simhash.drop_simhash_duplicates(forward_df).collect()
    assert (
        len(deduped_rows) == 1
        and deduped_rows == simhash.drop_simhash_duplicates(reversed_df).collect()
    )


def test_group_representative_is_not_replaced_by_other_text_with_same_doc_id(spark):
    rows = [(doc_id, prose(seed)) for doc_id in range(8) for seed in (0, doc_id)]
    deduped_df = simhash.drop_simhash_duplicates(
        table(spark, rows, DOCUMENT_SCHEMA)
    ).select("doc_id", "text")
    assert sorted(deduped_df.collect()) == [
        (doc_id, prose(doc_id)) for doc_id in range(8)
    ]
