"""Test repeated span removal against a brute-force lookup of all windows in earlier documents."""

import hashlib
import random
from functools import partialmethod
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import anchors, parcels, queries
from spokecast.llm.burrows_wheeler import lcp_array, suffix_array
from spokecast.llm.repeated_spans import CHUNK_BYTES, remove_repeated_spans
from spokecast.llm.runtime import flatten_list_array
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose, table


def brute_force_remove_spans(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + length] = True
        seen.update(windows)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield list(map(tuple, spans.tolist())), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, texts, length, **sizes):
    actual = sorted(
        remove_repeated_spans(documents(spark, texts), length, **sizes).collect()
    )
    assert [(row.spans, row.kept) for row in actual] == list(
        brute_force_remove_spans(texts, length)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=80), st.integers(1, 12)
)
def test_lcp_array_is_exact_up_to_limit(symbols, limit):
    text = np.array(symbols, np.uint8)
    suffixes = suffix_array(text, limit)
    windows = [
        (bytes(symbols) * (limit + 1))[start : start + limit] for start in suffixes
    ]
    assert windows == sorted(windows)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(windows, windows[1:]))]
    assert lcp_array(text[suffixes - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    "length, sizes",
    [(50, {}), (50, {"chunk_bytes": 60_000, "block_bytes": 500}), (9, {})],
)
def test_shared_passages_overlaps_and_edge_cases_match_brute_force(
    spark, length, sizes
):
    rng = random.Random(length)
    source = prose(0, 400, "abcé")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 40_000,
        "b" + "a" * 40_000,
        prose(1, 50_000),
        prose(1, 50_000)[7:],
    ]
    texts += [source[:49], source[:49], source[:25], source[25:50], source[:50]]
    for seed in range(150):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        texts.append(
            prose(seed, 3).join(
                source[start : start + rng.randint(20, 120)] for start in starts
            )
        )
    assert_matches_brute_force(spark, texts, length, **sizes)


def test_removes_passage_shared_by_many_documents(spark):
    passage = prose(4, 12)
    texts = [f"{i * 7919:x}{passage}{i}" for i in range(18_000)]
    assert_matches_brute_force(spark, texts, 50, chunk_bytes=400_000)


def test_frequent_anchors_get_finer_grained_routes():
    def make_row(chunk, codes, counts):
        return {
            "receiver": 0,
            "sender": chunk,
            "codes": codes,
            "regions": [5] * len(codes),
            "counts": counts,
        }

    list_fields = {
        "codes": pa.list_(pa.int32()),
        "regions": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int16()),
    }
    rows = [
        make_row(0, [1, 2, 3, 4], [9, 1, 100, 16_000]),
        make_row(1, [2, 3, 4], [1, 100, 16_000]),
    ]
    routing_fields = {
        "receiver": pa.int64(),
        "sender": pa.int64(),
        "offsets": pa.list_(pa.int16()),
    }
    anchor_counts = pa.Table.from_pylist(rows, pa.schema(routing_fields | list_fields))
    for assignment in anchors.assign_bucket_routes(
        anchor_counts, parcels.Exchange(2)
    ).to_pylist():
        assert dict(zip(assignment["anchors"], assignment["routes"])) == {
            2: 5,
            3: 3,
            4: anchors.ROUTE_BY_WINDOW,
        }


def test_chunk_emits_few_rows_and_anchors_reach_their_buckets_at_100_tb_scale():
    n_buckets = 10**14 // (2 * CHUNK_BYTES)
    data = random.Random(0).randbytes(CHUNK_BYTES)
    runs = anchors.find_anchor_runs(data, np.array([0, len(data)]), 50, n_buckets)
    exchange = parcels.Exchange(n_buckets)
    anchor_counts = [
        anchors.count_chunk_anchors(chunk, runs, 50, exchange)
        for chunk in (20_000_000, 20_000_003)
    ]
    assert len(set(runs.keys)) > 250_000 and anchor_counts[0].num_rows <= 3500
    relayed = parcels.relay(
        pa.concat_tables(chunk_counts.slice(7, 1) for chunk_counts in anchor_counts)
    )
    codes, sizes = flatten_list_array(relayed["codes"])
    received_keys = np.repeat(relayed["receiver"].to_numpy(), sizes) << 32 | codes.view(
        np.uint32
    )
    sent_keys = set(runs.keys[(runs.keys >> 32) // exchange.width == 7])
    expected = [
        (chunk, anchor)
        for chunk in (20_000_000, 20_000_003)
        for anchor in sorted(sent_keys)
    ]
    assert (
        sorted(zip(parcels.sender_per_entry(relayed, sizes), received_keys)) == expected
    )


def test_relayed_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        parcels.Exchange,
        "__init__",
        partialmethod(parcels.Exchange.__init__, most_direct=1),
    )
    texts = [
        f"{prose(i, 30)} {prose(i % 40, 25)} {prose(i % 3, 15)}" for i in range(300)
    ]
    assert_matches_brute_force(spark, texts, 50, chunk_bytes=4000)


def test_ignores_repeats_within_same_doc_id_and_orders_null_ids_last(spark):
    text = prose(2)
    docs_df = table(
        spark,
        [(None, text), (1, text), (1, text), (2, text), (2, text)],
        DOCUMENT_SCHEMA,
    )
    result_df = (
        remove_repeated_spans(docs_df)
        .orderBy("doc_id")
        .selectExpr("doc_id", "length(kept)")
    )
    assert result_df.collect() == [
        (None, 0),
        (1, len(text)),
        (1, len(text)),
        (2, 0),
        (2, 0),
    ]


@pytest.mark.parametrize(
    "texts",
    [[], [None], [prose(1), prose(2)]],
    ids=["no rows", "no bytes", "no repeats"],
)
def test_removes_nothing_without_repeated_spans(spark, texts):
    assert_matches_brute_force(spark, texts, 50)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    docs = sorted(
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            docs, brute_force_remove_spans([doc.text for doc in docs], 50)
        )
    ]
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == expected
