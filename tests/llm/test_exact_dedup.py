"""Test exact deduplication with Grace hashing against brute-force grouping."""

import hashlib

import duckdb
import pytest

from spokecast.llm import queries
from spokecast.llm.exact_dedup import (
    MAX_TABLE_BYTES,
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    add_conflicting_columns,
)


def test_hash_table_distinguishes_contents_when_all_hashes_collide():
    hash_table = ContentHashTable(10**6)
    entries = [
        hash_table.add(7, b"%d" % (doc_id % 100), doc_id, 1) for doc_id in range(300)
    ]
    assert entries == [*range(100)] * 3
    assert (hash_table.keep_ids, hash_table.sizes) == ([*range(200, 300)], [3] * 100)


def test_full_hash_table_still_matches_existing_entries():
    hash_table = ContentHashTable(1)
    assert [hash_table.add(hash(text), text, 1, 1) for text in (b"a", b"b", b"a")] == [
        0,
        None,
        0,
    ]


@pytest.mark.parametrize(
    "table_bytes", [MAX_TABLE_BYTES, 6000], ids=["in memory", "spilling"]
)
def test_duplicate_groups_match_brute_force(spark, table_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Éa",
        "éA",
        "ÉA",
        "x ",
        "z" * 10**6,
        "Z" * 10**6,
    ]
    texts += [prose(i % 150) if i % 3 else "A third are COPIES" for i in range(400)]
    normalized = [(text or "").encode().lower() for text in texts]
    expected = []
    for doc_id, text in enumerate(normalized):
        group = [
            other_id
            for other_id, other_text in enumerate(normalized)
            if other_text == text
        ]
        expected.append(
            (
                doc_id,
                group[-1],
                len(group),
                doc_id == group[-1],
                hashlib.sha256(text).hexdigest(),
            )
        )
    assert (
        sorted(find_exact_duplicates(documents(spark, texts), table_bytes).collect())
        == expected
    )


def test_duplicate_rows_count_toward_group_size_and_are_kept_once(spark):
    docs_df = add_conflicting_columns(
        table(
            spark,
            [(2, "a"), (1, "A"), (None, "a"), (3, None), (2, "a")],
            DOCUMENT_SCHEMA,
        )
    )
    groups_df = find_exact_duplicates(docs_df).select("doc_id", "keep_id", "group_size")
    assert sorted(groups_df.collect()) == [(1, 2, 3), (2, 2, 3), (2, 2, 3), (3, 3, 1)]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.collect()) == sorted(
        set(docs_df.filter("doc_id > 1").collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(queries.exact_copies(spark, medium_dir).collect()) == sorted(expected)


def test_keeps_distinct_texts_with_same_doc_id(spark):
    rows = [
        (5, "Copied"),
        (5, "own"),
        (5, "OWN"),
        (5, "another"),
        (5, None),
        (7, "copied"),
    ]
    deduped_rows = drop_exact_duplicates(table(spark, rows, DOCUMENT_SCHEMA)).collect()
    expected = [(5, ""), (5, "another"), (5, "own"), (7, "copied")]
    assert (
        sorted((row.doc_id, (row.text or "").lower()) for row in deduped_rows)
        == expected
    )


def test_preserves_invalid_utf8_bytes(spark):
    # These byte sequences are intentionally invalid UTF-8.
    docs_df = table(
        spark, [(1, b"A\xff"), (2, b"a\xff"), (3, b"a\xfe")], "doc_id long, raw binary"
    )
    deduped_df = drop_exact_duplicates(
        docs_df.selectExpr("doc_id", "CAST(raw AS STRING) AS text")
    )
    assert sorted(deduped_df.selectExpr("doc_id", "hex(text)").collect()) == [
        (2, "61FF"),
        (3, "61FE"),
    ]
