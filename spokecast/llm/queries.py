"""Run the corpus operators with their production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.llm import bpe, language_id, mixing, toxicity, whitening
from spokecast.llm.embedding_dedup import find_embedding_duplicates
from spokecast.llm.exact_dedup import find_exact_duplicates
from spokecast.llm.nearest_neighbours import nearest_neighbours
from spokecast.llm.page_templates import extract_main_text
from spokecast.llm.repeated_spans import remove_repeated_spans
from spokecast.llm.simhash import find_simhash_duplicates
from spokecast.llm.token_alignment import (
    align_corpus,
    count_linked_ids,
    describe_alignments,
)
from spokecast.llm.token_counts import TokenRollup
from spokecast.llm.tokenizer_pair import TokenizerPair
from spokecast.session import new_scratch_path
from spokecast.sources.tables import get_table_path

TOKENIZER = "byte_bpe_50k"
PIECE_TOKENIZER = "piece_bpe_32k"
# Each language's share of the training mixture's tokens.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the ``TOKENIZER`` vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(
        os.path.join(directory, f"{TOKENIZER}.tiktoken")
    )


def load_default_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load ``TOKENIZER`` and ``PIECE_TOKENIZER`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerPair.from_files(
        f"{directory}/{TOKENIZER}.json", f"{directory}/{PIECE_TOKENIZER}.model"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train the toxicity model on the labelled documents, using the ``toxic`` label as the severity grade."""
    labels_df = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    examples = toxicity.sample_labelled_examples(
        read_corpus_table(spark, data_dir, "documents"), labels_df
    )
    return toxicity.fit_severity_model(examples)


def train_language_classifier(
    spark: SparkSession, data_dir: str
) -> mixing.DomainClassifier:
    """Train a domain classifier that uses the documents' language labels as domains."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return mixing.fit_domain_classifier(
        docs_df.select("doc_id", "text", F.col("lang").alias("domain"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(docs_df, load_default_vocabulary(), decode=True).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document of the group is kept."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups_df = find_simhash_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a corpus-sized mixture matching ``LANGUAGE_WEIGHTS``."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    posteriors_df = mixing.domain_posteriors(
        docs_df, train_language_classifier(spark, data_dir)
    )
    rates_df = mixing.with_copy_counts(
        mixing.fit_sampling_rates(posteriors_df, LANGUAGE_WEIGHTS)
    )
    posterior_cols = [
        F.col("posteriors")[language].alias(f"p_{language}")
        for language in LANGUAGE_WEIGHTS
    ]
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's similarity links and near-duplicate group."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, most likely grade, and whether it is rejected as toxic."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs_df, train_toxicity_model(spark, data_dir)).drop(
        "grade_probabilities"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_profiles(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, with a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def token_totals(*change_logs: DataFrame) -> DataFrame:
    """Replay change logs, which may contain duplicate batches, and return totals by source, language and tokenizer."""
    spark = change_logs[0].sparkSession
    rollup = TokenRollup(spark, new_scratch_path(spark, "token-totals"))
    for change_log in change_logs:
        rollup.replay(change_log)
    return rollup.totals()


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the alignment of each document's two tokenisations and the corpus frequency of its token pairs."""
    aligned_corpus = align_corpus(
        read_corpus_table(spark, data_dir, "documents"), load_default_tokenizer_pair()
    )
    return describe_alignments(
        aligned_corpus, count_linked_ids(aligned_corpus), lists=False
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.expr("IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's top 32 whitened components, and how far their covariance is from the identity."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(embeddings_df)
    whitened_df = model.apply(embeddings_df)
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        F.lit(model.explained).cast("array<double>")[F.col("pos")].alias("explained"),
        F.lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per vector whose id is divisible by 100, with the distance as ``score``."""
    neighbours_df = nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def _array_size(column: str) -> Column:
    return F.size(column).cast("long")
