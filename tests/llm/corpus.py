"""Helpers for building small synthetic test corpora."""

import random

from spokecast.sources.tables import create_df_from_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row repeat record hash content keep_id kept node component fingerprint mask key chunk route bucket word "
    "rate copies n_tokens posteriors token_ids severity expected_severity score lang_pred host tokens shard 0"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "日本語 🙂 ñandú",
    "a" * 3000,
    "na " * 2000,
    "\x00\x1f\u0085  it's",
]


def table(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_df_from_records(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def documents(spark, texts):
    """Create a documents DataFrame with IDs from 0 and extra columns that test for name collisions."""
    return add_conflicting_columns(
        table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)
    )


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def prose(seed, num_words=60, alphabet="abcdefghiklmnoprstu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
