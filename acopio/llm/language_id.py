"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence-bits kernel (Ionescu, Popescu and Cahill, 2014): the
number of character n-grams of length up to four that two passages share, normalised so that
self-similarity is 1. The Nystroem approximation keeps the regression small: a passage's only
features are its kernel values against a few landmark passages.

A long text contains nearly every n-gram, so texts are split into passages and each one is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.llm.arrays import get_parent_indices, to_python_strings, slice_batches
from acopio.llm.corpus import document_id, row_struct, text_or_empty
from acopio.operators.ordering import top_per_group
from acopio.operators.sizing import repartition_if_small
from acopio.sources.outputs import write_table
from acopio.sources.scratch import materialize, scratch_scope
from acopio.sources.tables import local_table

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_CHARS = 2048
_MIN_TRAINING_PASSAGE_LENGTH = 32
_PASSAGES_PER_MATMUL = 64
_TRAINING_TASKS = 8
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


class LanguageModel(NamedTuple):
    """Language labels and one weight vector per language.

    Each vector is the sum of the landmark spectra weighted by their dual coefficients, so scoring
    needs no landmarks: multiplying by the weights equals multiplying kernel values by coefficients.
    """

    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame, sample_size: int = 4000, landmarks: int = 256, ridge: float = 0.1
) -> LanguageModel:
    """Fit a one-vs-rest regression for each language from ``text`` and ``lang``.

    Rows with a null label or no letters are ignored, and duplicates count once. At most
    ``sample_size`` documents are sampled by text hash, with an equal quota per language.
    The number of languages must not exceed ``landmarks``. If there is no usable training data,
    the model has no languages.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = _sample_by_language(docs, sample_size, landmarks)
        passages = materialize(
            sample.mapInArrow(_generate_training_passages, "lang string, text string")
        )
        languages = sorted(
            row.lang for row in passages.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel([], np.zeros((2**_SLOT_BITS, 0), np.float32))
        landmarks_per_language = landmarks // len(languages)
        landmark_rows = top_per_group(
            passages, ["lang"], [F.xxhash64("text")], landmarks_per_language
        )
        landmark_texts = sorted(row.text for row in landmark_rows.collect())
        partial_sums = passages.repartition(_TRAINING_TASKS).mapInArrow(
            partial(_accumulate_normal_equations, landmark_texts, languages),
            "sums binary",
        )
        total = sum(
            np.frombuffer(row.sums).reshape(len(landmark_texts), -1)
            for row in partial_sums.collect()
        )

    basis = compute_spectra(landmark_texts)
    penalty = ridge * (basis @ basis.T) + 1e-6 * np.eye(len(landmark_texts))
    coefficients = np.linalg.solve(
        total[:, : len(landmark_texts)] + penalty, total[:, len(landmark_texts) :]
    )
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def save_language_model(
    spark: SparkSession, model: LanguageModel, parent: str, name: str
) -> None:
    """Write the model to the Parquet table ``parent/name`` for later use on unlabelled text."""
    rows = zip(model.languages, model.weights.T.tolist())
    write_table(
        local_table(spark, rows, "lang string, weights array<float>"), parent, name
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``, stored as one row per language."""
    rows = sorted(spark.read.parquet(path).collect())
    weights = np.array([row.weights for row in rows], np.float32).reshape(
        -1, 2**_SLOT_BITS
    )
    return LanguageModel([row.lang for row in rows], weights.T)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, predicted from its text alone.

    ``score`` is the highest regression output, averaged over passages weighted by letter count and
    clipped to [0, 1]. Ties are broken alphabetically. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. Rows are scored
    independently, so null and duplicate ids pass through. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_predict(broadcast_model, batch["text"])}
            )

    texts = repartition_if_small(docs.select(document_id(), _text_if_has_letter()))
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows that ``identify_languages`` assigns to ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always
    dropped. A model with no languages cannot classify, so it keeps all other rows. Duplicate rows
    are kept or dropped together, and all columns are preserved regardless of their names.
    """
    if not model.languages:
        return docs.where(_text_if_has_letter().isNotNull())
    allowed_languages = list(model.languages if languages is None else languages)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def matches_language(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        predictions = pa.concat_tables(
            pa.table(_predict(broadcast_model, batch["text"])) for batch in batches
        )
        is_confident = predictions["score"].to_numpy() >= min_score
        return pa.array(
            is_confident
            & np.isin(predictions["lang_pred"].to_numpy(), allowed_languages)
        )

    rows = docs.select(row_struct(), _text_if_has_letter())
    return rows.where(F.arrow_udf(matches_language, "boolean")("text")).select("row.*")


def compute_spectra(passages: Sequence[str]) -> np.ndarray:
    """Return an L2-normalised row per lowercase passage; row dot products are kernel values."""
    presence, _ = _build_ngram_presence(passages)
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence


def _build_ngram_presence(passages: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary vector of hashed n-grams and a letter count for each passage.

    All non-letter ASCII characters map to one separator, which also pads both ends of a passage.
    """
    code_points = np.array(passages, "U").view(np.uint32).reshape(len(passages), -1)
    is_letter = (code_points > 0x7F) | (code_points - ord("a") < 26)
    code_points = np.pad(code_points * is_letter, [(0, 0), (1, 2 * _MAX_NGRAM_LENGTH)])
    num_positions = code_points.shape[1] - _MAX_NGRAM_LENGTH
    presence = np.zeros((len(passages), 2**_SLOT_BITS), np.float32)
    row_offsets = np.arange(len(passages))[:, None] << _SLOT_BITS
    hashes = np.full((len(passages), num_positions), _HASH_MULTIPLIER)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes ^= code_points[:, shift : shift + num_positions]
        hashes *= _HASH_MULTIPLIER
        presence.ravel()[row_offsets + (hashes >> (32 - _SLOT_BITS))] = 1
    return presence, is_letter.sum(axis=1)


def _text_if_has_letter() -> Column:
    """Return the text if it contains a letter, otherwise null."""
    return F.when(text_or_empty().rlike(r"\p{L}"), text_or_empty()).alias("text")


def _split_passages(text: str, initial_length: int = _PASSAGE_CHARS) -> list[str]:
    """Lowercase the text and split it into passages that grow 4x up to ``_PASSAGE_CHARS``."""
    text = text.lower()
    passages = []
    start = 0
    length = initial_length
    while start < len(text):
        passages.append(text[start : start + length])
        start = start + length
        length = min(4 * length, _PASSAGE_CHARS)
    return passages


def _sample_by_language(
    docs: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Take a stratified sample, prefiltering to shuffle only about twice each language's quota."""
    labelled = docs.select(F.col("lang").cast("string"), _text_if_has_letter()).dropna()
    text_counts = materialize(
        labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("size"))
    )
    num_languages = text_counts.count()
    if num_languages > min(max_languages, sample_size):
        raise ValueError(
            f"{num_languages} languages need more landmarks or a larger sample"
        )
    quota = sample_size // max(num_languages, 1)
    text_hash = F.xxhash64("text")
    downsampled = labelled.join(F.broadcast(text_counts), "lang").where(
        F.pmod(text_hash, "size") < 2 * quota
    )
    return top_per_group(
        downsampled.select("lang", "text").distinct(), ["lang"], [text_hash], quota
    )


def _generate_training_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield passages of varying lengths so the model is also trained on short texts."""
    for batch in slice_batches(batches):
        passages_by_doc = [
            list(
                filter(
                    _LETTER_PATTERN.search,
                    _split_passages(text, _MIN_TRAINING_PASSAGE_LENGTH),
                )
            )
            for text in to_python_strings(batch["text"])
        ]
        lang = batch["lang"].take(
            get_parent_indices(np.array(list(map(len, passages_by_doc))))
        )
        passages = pa.array(passages_by_doc, pa.list_(pa.string())).flatten()
        yield pa.record_batch({"lang": lang, "text": passages})


def _accumulate_normal_equations(
    landmarks: list[str], languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of [K'K | K'Y], for kernel values K and one-hot labels Y."""
    basis = compute_spectra(landmarks)
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in batches:
        for start in range(0, len(batch), _PASSAGES_PER_MATMUL):
            chunk = batch[start : start + _PASSAGES_PER_MATMUL]
            kernel = (compute_spectra(chunk["text"].to_pylist()) @ basis.T).astype(
                np.float64
            )
            labels = [
                [label == language for language in languages]
                for label in chunk["lang"].to_pylist()
            ]
            sums += kernel.T @ np.hstack([kernel, labels])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _predict(model: Broadcast[tuple], texts: pa.Array) -> dict[str, np.ndarray]:
    languages, weights = model.value
    passages_by_doc = [_split_passages(text) for text in to_python_strings(texts)]
    passages = [passage for doc_passages in passages_by_doc for passage in doc_passages]
    doc_indices = get_parent_indices(np.array(list(map(len, passages_by_doc))))
    # Append a column of ones so the same matrix product also counts each passage's n-grams.
    weights = np.column_stack([weights, np.ones(len(weights), np.float32)])
    score_sums = np.zeros((len(passages_by_doc), len(languages)))
    letter_totals = np.zeros(len(passages_by_doc))
    for start in range(0, len(passages), _PASSAGES_PER_MATMUL):
        chunk = slice(start, start + _PASSAGES_PER_MATMUL)
        presence, letter_counts = _build_ngram_presence(passages[chunk])
        product = presence @ weights
        np.add.at(
            score_sums,
            doc_indices[chunk],
            product[:, :-1] * (letter_counts / np.sqrt(product[:, -1]))[:, None],
        )
        np.add.at(letter_totals, doc_indices[chunk], letter_counts)

    undetermined_scores = np.where(letter_totals > 0, -np.inf, 0)
    scores = np.column_stack(
        [undetermined_scores, score_sums / np.maximum(letter_totals, 1)[:, None]]
    )
    labels = np.array([UNDETERMINED, *languages], object)
    return {
        "lang_pred": labels[scores.argmax(axis=1)],
        "score": scores.max(axis=1).clip(0, 1),
    }
