"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage consumes the output of the previous one. All but the last preserve the input schema.
Null text is treated as an empty string throughout. Deduplication keeps one copy of a duplicated row
and drops rows with a null id. Every stage accepts an empty DataFrame. Text is never truncated,
and extra columns are passed through unchanged, regardless of their names.
"""

import argparse
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from spokecast.session import build_session, new_scratch_path
from spokecast.sources.files import list_directory


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of SimHash fingerprints."""
    return simhash.drop_simhash_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest mixture that matches the target weights, without replacement.

    Languages missing from ``LANGUAGE_WEIGHTS`` have a target weight of 0, so their documents are dropped.
    """
    posteriors = mixing.domain_posteriors(
        docs, queries.train_language_classifier(spark, sf_dir)
    )
    return mixing.sample_mixture(
        docs,
        mixing.fit_sampling_rates(posteriors, queries.LANGUAGE_WEIGHTS, max_rate=1.0),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and return ``doc_id``, ``lang``, ``source``, ``token_ids``, the decoded ``text`` and ``n_tokens``."""
    encoded = bpe.encode_documents(
        docs, queries.load_default_vocabulary(), carry=["lang", "source"], decode=True
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("byte_bpe", tokenise),
]


def run_stages(
    spark: SparkSession, sf_dir: str, workspace: str
) -> dict[str, DataFrame]:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return their outputs keyed by stage name.

    Each output is checkpointed as Parquet under ``workspace`` and read back. Stages already completed for
    this ``sf_dir`` are skipped, so an interrupted run resumes; use a new workspace if the data changes.
    Each stage attempt writes to its own directory, so nothing is ever overwritten.
    """
    path_hash = hashlib.sha256(sf_dir.rstrip("/").encode()).hexdigest()
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        attempts_dir = f"{workspace.rstrip('/')}/{name}/{path_hash}"
        output_dir = _find_successful_attempt(spark, attempts_dir)
        if output_dir is None:
            output_dir = f"{attempts_dir}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = results[name] = spark.read.parquet(output_dir)
    return results


def _find_successful_attempt(spark: SparkSession, attempts: str) -> str | None:
    paths = (f"{attempts}/{name}" for name in list_directory(spark, attempts))
    return next(
        (path for path in paths if "_SUCCESS" in list_directory(spark, path)), None
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in a new workspace under the shared scratch directory and return the final output."""
    *_, tokenised = run_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return tokenised


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mixture."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents and labels"
    )
    parser.add_argument(
        "--workspace",
        required=True,
        help="where the stages are stored; a stopped run resumes here",
    )
    parser.add_argument(
        "--export", help="a new folder for the tokenised mixture, as plain Parquet"
    )
    options = parser.parse_args(argv)
    results = run_stages(
        SparkSession.getActiveSession() or build_session(),
        options.data,
        options.workspace,
    )
    for name, stage_df in results.items():
        print(f"{name}: {stage_df.count()} documents")
    if options.export:
        *_, tokenised = results.values()
        tokenised.write.parquet(options.export)


if __name__ == "__main__":
    main()
