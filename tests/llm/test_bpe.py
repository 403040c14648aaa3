"""Test that the BPE transducer matches tiktoken and that decoding restores the original text."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import bpe, queries
from spokecast.llm.transducer import Transducer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
)

VOCABULARY = queries.load_default_vocabulary()
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \n\t \x1c'''stremvldS1²é日🙂.,", "  ", "'ll", "the"])
).map("".join)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(VOCABULARY.ranks)


@pytest.fixture(scope="module")
def transducer():
    return Transducer(VOCABULARY.ranks)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x52F)),
        min_size=1,
        max_size=6,
    )
)
def test_batched_texts_are_encoded_independently(transducer, expected_ids, texts):
    assert bpe.encode_texts(texts, transducer).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_overlapping_merges_apply_by_rank_then_left_to_right():
    ranks = BYTE_RANKS | {
        token: 256 + rank
        for rank, token in enumerate([b"aa", b"ba", b"aaaa", b"ab", b"aab", b"aaa"])
    }
    texts = [
        f"{number:b}"[1:].translate({48: "a", 49: "b"}) for number in range(1, 2**11)
    ]
    assert bpe.encode_texts(texts, Transducer(ranks)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_state_eviction_mid_piece_does_not_change_token_ids(expected_ids):
    bounded_transducer = Transducer(VOCABULARY.ranks, max_arcs=150)
    for texts in ([prose(1, 100)], [prose(2, 150).replace(" ", "")] * 2):
        assert bpe.encode_texts(texts, bounded_transducer).to_pylist() == list(
            map(expected_ids, texts)
        )


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="no merge"):
        Transducer(BYTE_RANKS | {b"abc": 256})


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from("aé日🙂".encode() + b"\xed\xa0\xff"), max_size=5).map(
            bytes
        )
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = bpe.IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_multibyte_character_is_buffered_until_its_last_token(expected_ids):
    chunks = list(
        bpe.Decoder(VOCABULARY).stream([token] for token in expected_ids("a🙂"))
    )
    assert chunks == ["a", "", "🙂", ""]


def test_edge_case_and_very_long_texts_round_trip(spark, expected_ids):
    texts = [*EDGE_CASE_TEXTS, prose(3, 500) * 1000 + "日本"]
    result = collect_by_id(
        bpe.decode_documents(
            bpe.encode_documents(documents(spark, texts), VOCABULARY), VOCABULARY
        )
    )
    for doc_id, text in enumerate(texts):
        assert (result[doc_id].token_ids, result[doc_id].text) == (
            expected_ids(text or ""),
            text or "",
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (None, "b")], DOCUMENT_SCHEMA)
    assert list(map(tuple, bpe.encode_documents(docs, VOCABULARY).collect())) == [
        (1, [64]),
        (1, [64]),
        (None, [65]),
    ]
    assert (
        bpe.decode_documents(
            bpe.encode_documents(docs.limit(0), VOCABULARY), VOCABULARY
        ).count()
        == 0
    )


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    rows = [(None, "old"), ([], "old"), ([64, None, 10**6, -1], "old")]
    encoded_df = table(spark, rows, "token_ids array<int>, text string")
    assert [
        row.text for row in bpe.decode_documents(encoded_df, VOCABULARY).collect()
    ] == ["", "", "a���"]


def test_sample_corpus_matches_expected_digests(spark, small_dir, expected_ids):
    result = collect_by_id(queries.bpe_round_trip(spark, small_dir))
    for doc in queries.read_corpus_table(spark, small_dir, "documents").collect():
        ids = expected_ids(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc.text)
        ]
        assert list(result[doc.doc_id]) == [doc.doc_id, len(ids), *digests]
