"""Map-side SentencePiece encoding and decoding of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from acopio.llm.arrays import (
    to_list_array,
    get_list_offsets,
    counts_to_offsets,
    to_python_strings,
    slice_batches,
)
from acopio.llm.corpus import document_id, text_or_empty
from acopio.llm.piece_automaton import PieceAutomaton
from acopio.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, PieceModel
from acopio.llm.word_cache import ID_LIST_TYPE, WordCache, broadcast_vocabulary
from acopio.operators.sizing import repartition_if_small

# SentencePiece's decoded output for an unknown piece.
_UNKNOWN_TEXT = " ⁇ "
_SLICE_BYTES = 2 * 2**20


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenise each document with the unigram or BPE model at ``model_path``.

    Returns ``(doc_id, ids, round_trip)``. Token ids match SentencePiece's output without BOS or EOS
    tokens; null or empty texts produce no ids. ``round_trip`` is true if the ids decode to the
    original text. It is false if normalisation changes the text, a character is out of vocabulary,
    or the text contains the whitespace marker U+2581.

    Rows are encoded independently, so null and duplicate document ids pass through. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    get_codec = broadcast_vocabulary(docs.sparkSession, model_path, PieceCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids = get_codec().encode(batch["text"])
            round_trip = pc.equal(get_codec().decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    texts = repartition_if_small(docs.select(document_id(), text_or_empty()))
    return texts.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, round_trip boolean"
    )


def decode_ids(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``.

    Null or empty lists decode to an empty string. Control ids are skipped, null and out-of-range
    ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    get_codec = broadcast_vocabulary(encoded_df.sparkSession, model_path, PieceCodec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids_df = encoded_df.select(document_id(), F.col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class PieceCodec:
    """Encodes and decodes Arrow arrays, using the SentencePiece library only for normalisation."""

    def __init__(self, file: bytes):
        model = PieceModel.parse(file)
        automaton = PieceAutomaton(model)
        self._normalize = SentencePieceProcessor(model_proto=file).normalize
        trims_whitespace = not self._normalize(" ")
        piece_to_id = model.ids_of_kind(NORMAL)
        self._trimmed_id = piece_to_id.get(" ", -1) if trims_whitespace else -1
        self._is_control = np.equal(model.kinds, CONTROL)
        self._loses_space_if_first = np.zeros(len(model.pieces), bool)
        if trims_whitespace or self._normalize("a").startswith(SPACE_MARK):
            space_prefixed_ids = [
                id_ for piece, id_ in piece_to_id.items() if piece.startswith(" ")
            ]
            self._loses_space_if_first[space_prefixed_ids] = True
        self._unknown = model.unknown_id
        self._surfaces = _surfaces(model)
        self._separable = _separable_byte_pairs(model)
        self._words = WordCache(
            self._cuts,
            lambda words: pa.array(list(map(automaton.encode, words)), ID_LIST_TYPE),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._normalize(text).replace(SPACE_MARK, " ")
            for text in to_python_strings(texts)
        ]
        return self._words.encode(pa.array(normalized, pa.large_string()))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = get_list_offsets(id_lists)
        decoded = to_python_strings(
            pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")
        )
        # Skip leading control tokens and, if the model trims whitespace, leading space tokens.
        is_space = ids == self._trimmed_id
        content_indices = np.append(
            np.flatnonzero(~is_space & ~self._is_control[ids]), len(ids)
        )
        content_starts = content_indices[np.searchsorted(content_indices, offsets[:-1])]
        cumulative_spaces = counts_to_offsets(is_space)
        skip_counts = (
            cumulative_spaces[content_starts] - cumulative_spaces[offsets[:-1]]
        )
        skip_counts += self._loses_space_if_first[np.append(ids, 0)[content_starts]]
        return pa.array(
            [text[skip:] for text, skip in zip(decoded, skip_counts)], pa.string()
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return self._separable.ravel()[byte_pairs]


def _surfaces(model: PieceModel) -> pa.Array:
    """Return the decoded bytes (surface form) of each token id."""
    surfaces = {id_: piece.encode() for piece, id_ in model.ids_of_kind(NORMAL).items()}
    surfaces |= {id_: bytes([byte]) for byte, id_ in model.byte_ids().items()}
    surfaces[model.unknown_id] = _UNKNOWN_TEXT.encode()
    return pa.array(
        [surfaces.get(id_, b"") for id_ in range(len(model.pieces))], pa.binary()
    )


def _separable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs that are safe split points because no piece spans them.

    Without byte fallback, consecutive unknown characters collapse into one id, so a split point
    must also be adjacent to a character that is guaranteed to be in the vocabulary.
    """
    pieces = [piece.encode() for piece in model.ids_of_kind(NORMAL)]
    separable = np.full((256, 256), bool(model.byte_ids()))
    separable[:, [piece[0] for piece in pieces if len(piece) == 1]] = True
    separable[:, 0x80:0xC0] = False
    left_bytes = np.frombuffer(b"".join(piece[:-1] for piece in pieces), np.uint8)
    right_bytes = np.frombuffer(b"".join(piece[1:] for piece in pieces), np.uint8)
    separable[left_bytes, right_bytes] = False
    return separable
