"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams. Each text is assigned the language whose profile
has the smallest out-of-place distance (the sum of rank differences) to the text's profile.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokecast.llm.characters import character_classes, code_points
from spokecast.llm.runtime import (
    cast_to_long,
    run_start_mask,
    split_batches_by_size,
    sanitize_text,
)
from spokecast.session import distribute_library

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

_LETTER = 2
_CODE_POINT_BITS = np.uint64(21)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The top n-grams per language, encoded as in ``count_grams``, in descending order of frequency.

    ``size`` is both the maximum profile length and the distance penalty for a missing n-gram.
    """

    grams: dict[str, tuple[int, ...]]
    size: int


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct character 1- to 3-grams in ascending order, and their counts.

    Letters are lower-cased, combining marks are kept, and each run of other characters becomes one space.
    Each n-gram is encoded by packing its code points into one integer, so there are no collisions.
    A text without letters returns empty arrays.
    """
    characters = code_points(f" {text.lower()} ")
    char_classes = character_classes(r"\p{M}", r"\p{L}").take(characters)
    if char_classes.max() < _LETTER:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    in_word = char_classes > 0
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    unigrams = np.where(in_word, characters, _SPACE)[keep_mask].astype(np.uint64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    grams = np.sort(
        np.concatenate(
            [
                unigrams[in_word[keep_mask]],
                bigrams,
                bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:],
            ]
        )
    )
    starts = np.flatnonzero(run_start_mask(grams))
    return grams[starts].view(np.int64), np.diff(starts, append=len(grams))


def fit_profiles(
    labelled_df: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Count n-grams over the full ``text`` column per ``lang`` and keep the top ``size`` for each language.

    Rows with a null language or no letters are ignored. Ties are broken by the encoded n-gram value.
    Counts are pre-aggregated within each task, so a dominant language does not cause skew.
    """
    distribute_library(labelled_df.sparkSession)
    rows = labelled_df.select(F.col("lang").cast("string"), sanitize_text()).dropna()
    counts = rows.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, occurrences long"
    )
    totals = counts.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("occurrences"), "gram")
    )
    top_grams = totals.select("lang", rank.alias("place"), "gram").filter(
        F.col("place") <= size
    )
    grams_by_lang = defaultdict(list)
    for lang, _, gram in sorted(top_grams.collect()):
        grams_by_lang[lang].append(gram)
    return LanguageProfiles(
        {lang: tuple(grams) for lang, grams in grams_by_lang.items()}, size
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_grams: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Predict each row's language from its full ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score ranges from 1 (identical profiles) to 0 (no overlap). Ties are broken by language name.
    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no language
    profiles. Duplicate rows and null ids are kept, other columns are ignored, and empty input returns
    no rows. No shuffle is required.
    """
    distribute_library(docs.sparkSession)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _ProfileMatcher(profiles, document_grams)
        for batch in split_batches_by_size(batches, "text"):
            languages, scores = zip(*map(matcher.nearest, batch["text"].to_pylist()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    rows = docs.select(cast_to_long("doc_id"), sanitize_text())
    return rows.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


class _ProfileMatcher:
    """Matches texts against an n-gram by language rank matrix, whose last row is a sentinel for unknown n-grams."""

    def __init__(self, profiles: LanguageProfiles, document_grams: int):
        self._languages = sorted(profiles.grams)
        self._missing = profiles.size
        self._document_grams = document_grams
        vocabulary = {gram for grams in profiles.grams.values() for gram in grams}
        self._grams = np.array([*sorted(vocabulary), np.iinfo(np.int64).max])
        self._places = np.full(
            (len(self._grams), len(self._languages)), profiles.size + document_grams
        )
        for column, language in enumerate(self._languages):
            grams = profiles.grams[language]
            self._places[np.searchsorted(self._grams, grams), column] = np.arange(
                len(grams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        grams, counts = count_grams(text)
        if not len(grams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self._document_grams]]
        indices = np.searchsorted(self._grams, profile)
        ranks = self._places[np.where(self._grams[indices] == profile, indices, -1)]
        distances = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self._missing
        ).sum(axis=0)
        return self._languages[distances.argmin()], float(
            1 - distances.min() / (len(profile) * self._missing)
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        grams, counts = zip(*map(count_grams, batch["text"].to_pylist()))
        languages = batch["lang"].dictionary_encode()
        lang_indices = np.repeat(
            languages.indices.to_numpy(), [len(doc_grams) for doc_grams in grams]
        )
        table = pa.table(
            {
                "lang": lang_indices,
                "gram": np.concatenate(grams),
                "count": np.concatenate(counts),
            }
        )
        totals = table.group_by(["lang", "gram"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        columns = [
            languages.dictionary.take(totals["lang"]),
            totals["gram"],
            totals["count_sum"],
        ]
        yield from pa.table(columns, ["lang", "gram", "occurrences"]).to_batches()
