"""Test token counting, incremental rollup of signed deltas and idempotent batch commits."""

import random
from collections import Counter

import pytest

from spokecast.llm import queries
from spokecast.llm.bpe import Vocabulary
from spokecast.llm.token_counts import WORD_TOKENIZER, TokenRollup, count_tokens
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, table, add_conflicting_columns


def counts(spark, *rows):
    df = table(spark, rows, "source string, lang string, tokenizer string, counted int")
    return (
        add_conflicting_columns(df)
        .drop("n_tokens")
        .withColumnRenamed("counted", "n_tokens")
    )


def test_counts_full_text_with_each_tokenizer(spark):
    docs_df = documents(spark, [None, "", " Hello,\tworld ", " the" * 100_000])
    byte_vocabulary = Vocabulary(tuple(bytes([byte]) for byte in range(256)))
    actual = count_tokens(
        docs_df, {"v1": queries.load_default_vocabulary(), "bytes": byte_vocabulary}
    ).collect()
    expected = {
        WORD_TOKENIZER: [0, 0, 2, 100_000],
        "v1": [0, 0, 5, 100_000],
        "bytes": [0, 0, 14, 400_000],
    }
    assert len(actual) == 12
    assert {
        name: [row.n_tokens for row in actual if row.tokenizer == name]
        for name in expected
    } == expected


def test_all_tokenizers_share_one_scan_without_shuffle(spark, small_dir, capsys):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    count_tokens(docs_df, {"v1": queries.load_default_vocabulary()}).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = table(
        spark,
        [(1, "a b", "en", "web"), (1, "a b", "en", "web"), (None, "c")],
        DOCUMENT_SCHEMA,
    )
    assert count_tokens(docs_df, {}).collect() == [
        (1, "web", "en", WORD_TOKENIZER, 2)
    ] * 2 + [(None, None, None, WORD_TOKENIZER, 1)]
    assert count_tokens(docs_df.limit(0), {}).count() == 0


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().count() == 0
    web_key = ("web", "en", "v1")
    book_key = ("book", "en", "v1")
    null_key = (None, None, "v1")
    rollup.commit(
        1,
        inserted=counts(
            spark, (*web_key, 10), (*web_key, 10), (*book_key, 7), (*null_key, None)
        ),
    )
    assert set(rollup.totals().collect()) == {
        (*web_key, 2, 20),
        (*book_key, 1, 7),
        (*null_key, 1, 0),
    }

    before_df = counts(spark, (*web_key, 10), (*null_key, None))
    after_df = counts(spark, (*web_key, 12), ("web", "de", "v2", 3))
    rollup.commit(
        2, deleted=counts(spark, (*book_key, 7)), revised=(before_df, after_df)
    )
    rollup.commit(3, inserted=counts(spark))
    assert set(rollup.totals().collect()) == {
        (*web_key, 2, 22),
        ("web", "de", "v2", 1, 3),
    }


def test_out_of_order_delete_cancels_later_insert(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = counts(spark, ("web", "en", "v1", 4))
    rollup.commit(2, deleted=counts_df)
    assert rollup.totals().collect() == [("web", "en", "v1", -1, -4)]
    rollup.commit(1, inserted=counts_df)
    assert rollup.totals().count() == 0


@pytest.mark.parametrize(
    "stop", ["while writing", "before the marker", "after the marker"]
)
def test_batch_retried_after_failure_is_applied_exactly_once(spark, tmp_path, stop):
    path = str(tmp_path / "totals")
    counts_df = counts(spark, ("web", "en", "v1", 4))
    if stop == "while writing":
        failing_df = counts_df.selectExpr(
            "source", "lang", "tokenizer", "raise_error('simulated stop') AS n_tokens"
        )
        with pytest.raises(Exception, match="simulated stop"):
            TokenRollup(spark, path).commit("a", inserted=failing_df)
    else:
        TokenRollup(spark, path).commit("a", inserted=counts_df)
    if stop == "before the marker":
        (success_marker,) = tmp_path.rglob("_SUCCESS")
        success_marker.unlink()
    rollup = TokenRollup(spark, path)
    applied = [
        rollup.commit(batch_id, inserted=counts_df) for batch_id in ("a", "b/* +a", "a")
    ]
    assert applied == [stop != "after the marker", True, False]
    assert rollup.totals().collect() == [("web", "en", "v1", 2, 8)]


def test_totals_match_final_state_after_overlapping_change_log_deliveries(spark):
    rng = random.Random(1)
    live_docs = {}
    change_log = []
    for step in range(400):
        batch_id, doc_id = step // 100, rng.randrange(60)
        new_row = (
            rng.choice(["web", "book", None]),
            rng.choice(["en", None]),
            "v1",
            rng.choice([None, 0, 3, 50]),
        )
        if doc_id not in live_docs:
            change_log.append(
                (batch_id, "insert", *live_docs.setdefault(doc_id, new_row))
            )
        elif rng.random() < 0.4:
            change_log.append((batch_id, "delete", *live_docs.pop(doc_id)))
        else:
            change_log += [
                (batch_id, "before", *live_docs[doc_id]),
                (batch_id, "after", *new_row),
            ]
            live_docs[doc_id] = new_row
    change_log += [
        (None, "insert", "web", "en", "v1", 9),
        (0, None, "web", "en", "v1", 9),
        (0, "?", "web", "en", "v1", 9),
    ]
    expected_docs = Counter()
    expected_tokens = Counter()
    for *key, n_tokens in live_docs.values():
        expected_docs[*key] += 1
        expected_tokens[*key] += n_tokens or 0

    changes_df = table(
        spark,
        change_log,
        "batch_id int, change string, source string, lang string, tokenizer string, n_tokens int",
    )
    totals_df = queries.token_totals(
        changes_df.limit(0),
        changes_df.filter("batch_id < 3"),
        changes_df.selectExpr("*", "'clash' AS n_docs"),
    )
    assert set(totals_df.collect()) == {
        (*key, expected_docs[key], expected_tokens[key]) for key in expected_docs
    }
