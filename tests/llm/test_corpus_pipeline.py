"""Test that each corpus pipeline stage operates on the output of the previous stage."""

import pytest

import corpus_pipeline
from spokecast.llm import queries
from spokecast.session import stored
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    table,
    add_conflicting_columns,
)


def test_injected_documents_are_dropped_at_expected_stages(spark, medium_dir):
    samples_df, labels_df = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    clean_df = (
        samples_df.join(labels_df, "doc_id")
        .filter("toxic = 0 AND quality = 1 AND n_chars > 1000")
        .orderBy("doc_id")
    )
    rows = [
        tuple(row)
        for row in clean_df.select("doc_id", "text", "lang", "source").collect()
    ]
    long_text = " ".join([rows[0][1], rows[1][1]] * 40)
    # The toxic text is synthetic test data.
    injected_rows = [
        (9001, "You stupid idiot, worthless moron."),
        (9002, long_text),
        (9003, long_text),
        (9003, long_text),
    ]
    injected_rows += [
        (9004, f"{long_text} more"),
        (9005, None),
        (9006, ""),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(table(spark, rows + injected_rows, DOCUMENT_SCHEMA))

    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, medium_dir), name)
        ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs.select("doc_id").collect()
        )

    def get_injected_ids_after(name):
        return [doc_id for doc_id in ids_by_stage[name] if doc_id > 9000]

    assert get_injected_ids_after("toxicity") == [9002, 9003, 9003, 9004, 9005, 9006]
    assert len(ids_by_stage["toxicity"]) == len(rows) + 7
    assert get_injected_ids_after("exact_dedup") == [9003, 9004, 9006]
    assert get_injected_ids_after("simhash_dedup") == [9003, 9006]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["simhash_dedup"])
    assert (
        ids_by_stage["byte_bpe"]
        == ids_by_stage["mixing"]
        == sorted(set(ids_by_stage["mixing"]))
    )
    texts = {row[0]: row[1] or "" for row in rows + injected_rows}
    assert all(
        row.text == texts[doc_id] and row.n_tokens == len(row.token_ids)
        for doc_id, row in collect_by_id(docs).items()
    )


def test_empty_tables_pass_through_all_stages(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_run_resumes_from_incomplete_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    def run_pipeline(data_dir, last_condition, *extra_args):
        stages = [
            make_filter_stage("few", "doc_id IN (1, 2, 3)"),
            make_filter_stage("last", last_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main(
            ["--data", data_dir, "--workspace", str(tmp_path / "stages"), *extra_args]
        )

    with pytest.raises(Exception, match="stopped halfway"):
        run_pipeline(small_dir, "assert_true(doc_id != 3, 'stopped halfway') IS NULL")
    run_pipeline(small_dir, "doc_id > 1", "--export", str(tmp_path / "mixture"))
    assert started_stages == ["few", "last", "last"]
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "few: 3 documents",
        "last: 2 documents",
    ]
    assert sorted(collect_by_id(spark.read.parquet(str(tmp_path / "mixture")))) == [
        2,
        3,
    ]

    run_pipeline(medium_dir, "true")
    assert started_stages[3:] == ["few", "last"]


def test_stage_output_is_plain_parquet_reused_only_with_success_marker(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_pipeline(row_limit):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("few", lambda spark, docs, sf_dir: docs.limit(row_limit))],
        )
        return corpus_pipeline.run_stages(spark, small_dir, str(tmp_path))[
            "few"
        ].count()

    assert [run_pipeline(3), run_pipeline(5)] == [3, 3]
    (success_marker,) = tmp_path.rglob("_SUCCESS")
    success_marker.unlink()
    assert run_pipeline(5) == 5
    assert spark.read.parquet(str(success_marker.parent)).count() == 3
    assert not list(tmp_path.rglob("*.json"))
