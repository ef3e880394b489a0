"""SentencePiece encoding and decoding, vectorised over Arrow batches.

Each batch is split into words, and BPE merges run only on the distinct words. The sentencepiece
library loads the model, normalises the texts and is the reference for validating every batch: ids
must match for all distinct words, and both ids and decoded text for a sample of whole texts.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from curbsight.llm.batches import (
    binary_array,
    binary_buffers,
    concat_texts,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
    text_bytes,
    values,
)
from curbsight.llm.merge_agenda import MergeRules
from curbsight.operators.skew import repartition_small_input

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenizerMismatchError(RuntimeError):
    """Raised when encoded or decoded output differs from the sentencepiece library's."""


class PieceCodec:
    """Encoder and decoder for a serialized SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.n_ids = processor.get_piece_size()
        self._pieces = {}
        self._byte_ids = np.full(256, -1)
        surfaces = []
        for piece_id in range(self.n_ids):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE, " ").encode())
                self._pieces[piece] = piece_id, processor.get_score(piece_id)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._pieces_span_words = any(
            _SPACE in piece.lstrip(_SPACE) for piece in self._pieces
        )
        # Find pieces whose leading space, at the start of a text, is the normaliser's dummy prefix.
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE)
        space_prefixed_ids = {
            i for piece, (i, _) in self._pieces.items() if piece[0] == _SPACE
        }
        self._openers = space_prefixed_ids if adds_dummy_prefix else set()
        self._silent = {
            piece_id for piece_id, surface in enumerate(surfaces) if not surface
        }

    @cached_property
    def _rules(self) -> MergeRules:
        return MergeRules(self._pieces, self.n_ids)

    def encode(
        self, texts: list[bytes], add_bos: bool = False, add_eos: bool = False
    ) -> pa.Array:
        """Encode texts as ids. Raise :class:`TokenizerMismatchError` if a word fails validation."""
        data, text_offsets = concat_texts(list(map(self.library.normalize, texts)))
        word_offsets = self._word_bounds(data, text_offsets)
        words = pc.dictionary_encode(binary_array(data, word_offsets))
        encoded_words = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded_words.values.to_numpy()
        id_offsets = encoded_words.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if add_bos:
            ids = np.insert(ids, id_offsets[:-1], self.library.bos_id())
            id_offsets = id_offsets + np.arange(len(id_offsets))
        if add_eos:
            ids = np.insert(ids, id_offsets[1:], self.library.eos_id())
            id_offsets = id_offsets + np.arange(len(id_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = encoded.flatten().to_numpy()
        id_offsets = lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = binary_buffers(self._surfaces.take(ids))
        # Control tokens emit no text, but bytes on either side must not combine into one character.
        breaks = byte_offsets[:-1][np.isin(ids, list(self._silent))].tolist()
        texts = []
        for (start, end), (first, last) in zip(
            pairwise(id_offsets), pairwise(byte_offsets[id_offsets].tolist())
        ):
            leading_id = next(
                (i for i in ids[start:end] if i not in self._silent), None
            )
            inner_breaks = breaks[
                bisect_right(breaks, first) : bisect_left(breaks, last)
            ]
            boundaries = [first + (leading_id in self._openers), *inner_breaks, last]
            texts.append(
                "".join(
                    _decode_utf8_lenient(data[a:b].tobytes())
                    for a, b in pairwise(boundaries)
                )
            )
        return pa.array(texts, pa.string())

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return text boundaries and, unless pieces span words, the start of each run of spaces."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            first, second, third = _SPACE.encode()
            spaces = np.flatnonzero(data == first)
            spaces = spaces[(data[spaces + 1] == second) & (data[spaces + 2] == third)]
            is_boundary[spaces] = True
            is_boundary[spaces + 3] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        text = binary_buffers(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        ids, offsets = self._without_strangers(
            *self._rules.merge(code_points, lengths_to_offsets(lengths))
        )
        encoded = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        self._check_words(words, encoded)
        return encoded

    def _without_strangers(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode out-of-vocabulary characters by byte fallback, or else one unknown id per run."""
        oov_idx = np.flatnonzero(symbols >= self.n_ids)
        id_counts = np.ones(len(symbols), np.int64)
        if self._byte_ids.min() >= 0:
            chars = map(chr, (symbols[oov_idx] - self.n_ids).tolist())
            data, byte_offsets = concat_texts([char.encode() for char in chars])
            id_counts[oov_idx], fallback_ids = (
                np.diff(byte_offsets),
                self._byte_ids[data],
            )
        else:
            id_counts[oov_idx] = (np.diff(oov_idx, prepend=-2) > 1) | np.isin(
                oov_idx, offsets
            )
            fallback_ids = self.library.unk_id()
        ids = np.repeat(symbols, id_counts)
        id_offsets = lengths_to_offsets(id_counts)
        ids[concat_ranges(id_offsets[oov_idx], id_counts[oov_idx])] = fallback_ids
        return ids, id_offsets[offsets]

    def _check_words(self, words: pa.Array, encoded: pa.Array) -> None:
        """Validate the ids against the library, joining a few dozen words per call for speed."""
        is_regular = pc.and_not(
            pc.starts_with(words, _SPACE), pc.ends_with(words, _SPACE)
        )
        data, offsets = binary_buffers(words.filter(is_regular))
        words_per_text = 1 if self._pieces_span_words else 32
        texts = values(
            binary_array(data, np.append(offsets[:-1:words_per_text], offsets[-1]))
        )
        plain_texts = (
            text.replace(_SPACE.encode(), b" ")[bool(self._openers) :] for text in texts
        )
        expected = [
            piece_id for text in plain_texts for piece_id in self.library.encode(text)
        ]
        if values(encoded.filter(is_regular).flatten()) != expected:
            raise TokenizerMismatchError(
                "The library splits a word otherwise; is this a BPE model?"
            )


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a model file from any file system that Spark supports."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def encode_texts(
    docs: DataFrame,
    model: bytes,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
    n_to_verify: int = 16,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, plus ``decoded`` text if ``round_trip``.

    Null text is treated as empty and produces only the requested BOS and EOS ids. Invalid UTF-8
    bytes are treated as U+FFFD. Duplicate rows and rows with a null id are encoded normally, and
    other columns are ignored. All words, plus ``n_to_verify`` whole texts per batch, are validated
    against the library, and any mismatch fails the job.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in split_batches_by_bytes(batches):
            codec = codec or PieceCodec(model)
            texts = values(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": codec.encode(texts, add_bos, add_eos),
            }
            for row in _evenly_spaced_indices(len(texts), n_to_verify):
                expected = codec.library.encode(
                    texts[row], add_bos=add_bos, add_eos=add_eos
                )
                if values(columns["ids"][row].values) != expected:
                    raise TokenizerMismatchError(
                        f"The library encodes {batch['doc_id'][row]} otherwise"
                    )
            if round_trip:
                columns["decoded"] = _decode_and_verify(
                    codec, columns["ids"], n_to_verify
                )
            yield pa.record_batch(columns)

    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), text_bytes())
    )
    return texts.mapInArrow(
        encode, "doc_id long, ids array<int>" + ", decoded string" * round_trip
    )


def decode_ids(encoded: DataFrame, model: bytes, n_to_verify: int = 16) -> DataFrame:
    """Return each row's ``doc_id`` and the text ``decoded`` from ``ids``; nulls emit no text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            decoded = _decode_and_verify(codec, batch["ids"], n_to_verify)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    rows = encoded.select(F.col("doc_id").cast("long"), ids)
    return rows.mapInArrow(decode, "doc_id long, decoded string")


def _decode_and_verify(
    codec: PieceCodec, encoded: pa.Array, n_to_verify: int
) -> pa.Array:
    decoded = codec.decode(encoded)
    for row in _evenly_spaced_indices(len(encoded), n_to_verify):
        if decoded[row].as_py() != codec.library.decode(values(encoded[row].values)):
            raise TokenizerMismatchError("The library decodes a text otherwise")
    return decoded


def _evenly_spaced_indices(n_rows: int, n_samples: int) -> list[int]:
    return (
        np.linspace(0, n_rows - 1, min(n_rows, n_samples)).round().astype(int).tolist()
    )


def _decode_utf8_lenient(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
