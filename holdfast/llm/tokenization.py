"""SentencePiece encoding and decoding for unigram and BPE models.

Each task splits its texts into words that keep their space marker, tokenizes each distinct word once in sorted order
(see `piece_lattice`), and concatenates the words' token ids for each text. No shuffle is needed. The `sentencepiece`
package is only used to read the model file and apply its normalisation rules.
"""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from holdfast.batches import gather
from holdfast.llm.arrays import arrow_schema, run_starts, slice_batches
from holdfast.llm.corpus import select_id_and_text
from holdfast.llm.piece_lattice import PieceLattice

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_SPACE_MARKER = "▁"
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 32 << 20
# Field numbers and type enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER_SPEC, _TYPE = 1, 2, 3
_UNIGRAM, _BPE, _USER_DEFINED = 1, 2, 4
# Unigram score for each character of a user-defined symbol after the first, so the symbol outscores any split of it.
_SYMBOL_BONUS = 0.1


def encode(
    docs: DataFrame, model_file: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenize every row, including duplicates, and return `doc_id`, `token_ids` and `n_tokens`.

    Null or empty text produces no tokens. With `verify`, the ids are decoded again and `round_trip` indicates whether
    the result matches the input. It is false if the model's normalisation changed the text, or if the text contains
    the marker U+2581, which decodes as a space. `model_file` defaults to `piece_bpe_32k.model` in the directory given
    by the TOKENIZER_DIR environment variable.

    When two segmentations of a word tie under a unigram model, every occurrence gets the same one, but it may differ
    from the one the `sentencepiece` package picks.
    """
    model = _broadcast_model(docs.sparkSession, model_file)
    schema_ddl = (
        "doc_id bigint, token_ids array<int>, n_tokens bigint"
        + ", round_trip boolean" * verify
    )
    schema = arrow_schema(schema_ddl)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for block in gather(slice_batches(batches, "text", _SLICE_BYTES), _BLOCK_BYTES):
            codec, chunks = codec or Codec(model.value), block.to_batches()
            for chunk, ids in zip(
                chunks, codec.encode([chunk["text"] for chunk in chunks])
            ):
                check_columns = (
                    [pc.equal(codec.decode(ids), chunk["text"])] if verify else []
                )
                yield pa.record_batch(
                    [chunk["doc_id"], ids, pc.list_value_length(ids), *check_columns],
                    schema=schema,
                )

    return select_id_and_text(docs).mapInArrow(encode_batches, schema_ddl)


def decode(tokens: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode rows of `doc_id` and `token_ids` into `doc_id` and `text`.

    A null list decodes to an empty string. Control tokens are dropped, null or out-of-vocabulary ids decode as the
    unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(tokens.sparkSession, model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(model.value)
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                yield pa.record_batch(
                    [chunk["doc_id"], codec.decode(chunk["token_ids"])],
                    ["doc_id", "text"],
                )

    typed_tokens = tokens.selectExpr(
        "bigint(doc_id) AS doc_id",
        "nvl(CAST(token_ids AS array<int>), array()) AS token_ids",
    )
    return typed_tokens.mapInArrow(decode_batches, "doc_id bigint, text string")


class Codec:
    """Per-task encoder and decoder that holds the lookup tables for one SentencePiece model."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._ids, self._byte_ids, scores, surfaces = {}, {}, {}, []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(processor.get_piece_size())))
        ):
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece], scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        # BPE models split out user-defined symbols before merging. Unigram models score them alongside other pieces.
        is_bpe = _model_type(model) == _BPE
        user_symbols = processor.id_to_piece(_user_defined_ids(model))
        self._set_apart = frozenset(user_symbols if is_bpe else ())
        escaped_symbols = (
            re.escape(symbol.encode())
            for symbol in sorted(self._set_apart, key=len, reverse=True)
        )
        self._symbol_pattern = re.compile(b"(%b)" % b"|".join(escaped_symbols))
        scores |= {symbol: _SYMBOL_BONUS * (len(symbol) - 1) for symbol in user_symbols}
        scores = {
            piece: score
            for piece, score in scores.items()
            if piece not in self._set_apart
        }
        self._lattice = PieceLattice(scores, is_bpe, whole=self._set_apart)
        self._added_space = b" " * processor.normalize("a").startswith(_SPACE_MARKER)
        # Splitting text into words is only safe at boundaries that no piece can span.
        self._cuts_at_spaces = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in scores
        )
        self._cuts_at_lines = not any(
            "\n" in piece and len(piece) > 1 for piece in scores
        )

    def encode(self, text_arrays: list[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token id lists for each array of texts. Each distinct word is tokenized once across all arrays."""
        word_lists = [
            pc.split_pattern(pa.array(self._with_cuts(texts), pa.binary()), _SEPARATOR)
            for texts in text_arrays
        ]
        dict_encoded = pa.chunked_array(
            [words.values for words in word_lists]
        ).dictionary_encode()
        word_offsets = [words.offsets for words in word_lists]
        del word_lists
        distinct_words = dict_encoded.chunk(0).dictionary.cast(pa.string())
        order = pc.sort_indices(distinct_words)
        word_token_ids = self._search(distinct_words.take(order))
        inverse_order = pc.sort_indices(order)
        for offsets, words in zip(word_offsets, dict_encoded.chunks, strict=True):
            ids = word_token_ids.take(inverse_order.take(words.indices))
            yield self._merged_unknowns(
                pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        surfaces = pa.ListArray.from_arrays(
            pc.subtract(id_lists.offsets, id_lists.offsets[0]),
            self._surfaces.take(valid_ids),
        )
        texts = pc.binary_join(surfaces, b"").to_pylist()
        return pa.array(
            [
                text.removeprefix(self._added_space).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    def _with_cuts(self, texts: pa.Array) -> Iterator[bytes]:
        for raw in texts.cast(pa.binary()).to_pylist():
            text = self._processor.normalize(raw) or b""
            segments = self._symbol_pattern.split(text) if self._set_apart else [text]
            segments[::2] = map(self._cut_into_words, segments[::2])
            yield _SEPARATOR.join(segments)

    def _cut_into_words(self, text: bytes) -> bytes:
        marker = _SPACE_MARKER.encode()
        if self._cuts_at_spaces:
            text = text.replace(marker, _SEPARATOR + marker).replace(
                marker + _SEPARATOR, marker
            )
        return (
            text.replace(b"\n", _SEPARATOR + b"\n" + _SEPARATOR)
            if self._cuts_at_lines
            else text
        )

    def _search(self, words: pa.Array) -> pa.ListArray:
        ids = array("i")
        offsets = array("i", [0])
        get_piece_id = self._ids.get
        word_iter = chain.from_iterable(
            words.slice(start, 4096).to_pylist() for start in range(0, len(words), 4096)
        )
        for pieces in self._lattice.split(word_iter):
            piece_ids = list(map(get_piece_id, pieces))
            ids.extend(
                chain.from_iterable(map(self._ids_or_fallback, pieces))
                if None in piece_ids
                else piece_ids
            )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.asarray(offsets, np.int32), np.asarray(ids, np.int32)
        )

    def _ids_or_fallback(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self._byte_ids
            else [self._processor.unk_id()]
        )

    def _merged_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown tokens into one if the model has no byte fallback."""
        if self._byte_ids:
            return id_lists
        ids = id_lists.values.to_numpy()
        keep_mask = run_starts(ids, id_lists.value_parent_indices().to_numpy()) | (
            ids != self._processor.unk_id()
        )
        offsets = np.concatenate([[0], np.cumsum(keep_mask)])[
            id_lists.offsets.to_numpy()
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[keep_mask])


def _broadcast_model(spark: SparkSession, model_file: str | None):
    """Load, validate and broadcast the model. The file only needs to exist on the driver."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    with open(path, "rb") as file:
        model = file.read()
    if _model_type(model) not in (_UNIGRAM, _BPE):
        raise ValueError(f"{path} must be a unigram or BPE model")
    return spark.sparkContext.broadcast(model)


def _model_type(model: bytes) -> int:
    trainer_spec = b"".join(
        value
        for field_number, value in _parse_protobuf_fields(model)
        if field_number == _TRAINER_SPEC
    )
    return dict(_parse_protobuf_fields(trainer_spec)).get(_TYPE, _UNIGRAM)


def _user_defined_ids(model: bytes) -> list[int]:
    pieces = (
        value
        for field_number, value in _parse_protobuf_fields(model)
        if field_number == _PIECES
    )
    # Cheap pre-filter: only parse pieces whose raw bytes contain the type's enum value.
    candidates = (
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if _USER_DEFINED in piece
    )
    return [
        piece_id
        for piece_id, piece in candidates
        if dict(_parse_protobuf_fields(piece)).get(_TYPE) == _USER_DEFINED
    ]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a protobuf message.

    This is needed because the `sentencepiece` package does not expose the model and piece types.
    """
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[offset : offset + size]
            offset += size
