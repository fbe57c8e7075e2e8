"""Tokenizer adapters that map tokens to a text's bytes, so two tokenizations can be aligned."""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from candlemill.llm import byte_bpe

# Each task caches the token ids of this many short words. Other words are encoded once per batch.
WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_BYTES = 24

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenizerAdapter(NamedTuple):
    """A tokenizer for use in Spark tasks.

    ``encode`` returns the token ids of texts that begin with a space, and ``spellings`` maps each
    id to its bytes.
    """

    encode: Callable[[list[bytes]], pa.ListArray]
    spellings: Broadcast

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian unsigned integer type that holds every token id."""
        return np.min_scalar_type(len(self.spellings.value) - 1).newbyteorder("<")

    def spell(self, texts: list[bytes]) -> list[bytes | None]:
        """Return each text's packed token ids, or None if they do not decode to the exact text."""
        encoded = self.encode(texts)
        ids = encoded.values.to_numpy().astype(self.id_type)
        offsets = encoded.offsets.to_numpy()
        tokens = pa.ListArray.from_arrays(offsets, self.spellings.value.take(ids))
        is_exact = pc.equal(pc.binary_join(tokens, b""), pa.array(texts)).to_pylist()
        ids_by_text = np.split(ids, offsets[1:-1])
        return [
            text_ids.tobytes() if exact else None
            for text_ids, exact in zip(ids_by_text, is_exact)
        ]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offset at which each token ends."""
        return np.cumsum(
            pc.binary_length(self.spellings.value).to_numpy()[ids], dtype=np.int32
        )


def load_tokenizer_adapter(
    spark: SparkSession, path: str, cache_size: int = WORD_CACHE_SIZE
) -> TokenizerAdapter:
    """Load a SentencePiece ``.model``, a ``.tiktoken`` rank file or a byte-level BPE ``.json``.

    Special token strings are treated as plain text. Only the vocabulary is broadcast.
    ``cache_size`` trades memory for speed, and never changes the result.
    """
    if path.endswith(".model"):
        return _build_sentencepiece_adapter(
            spark, SentencePieceProcessor(model_file=path), cache_size
        )
    read_vocabulary = (
        byte_bpe.read_rank_file
        if path.endswith(".tiktoken")
        else byte_bpe.read_tokenizer_json
    )
    ranks = read_vocabulary(path).ranks
    id_to_token = {rank: token for token, rank in ranks.items()}
    token_bytes = pa.array(
        [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
    )
    encode = byte_bpe.make_text_encoder(spark, byte_bpe.Vocabulary(ranks, {}))
    return TokenizerAdapter(encode, spark.sparkContext.broadcast(token_bytes))


def _build_sentencepiece_adapter(
    spark: SparkSession, model: SentencePieceProcessor, cache_size: int
) -> TokenizerAdapter:
    """Build an adapter that encodes each distinct word once, unless a piece can span two words."""
    token_bytes = [_piece_bytes(model, piece_id) for piece_id in range(len(model))]
    has_multiword_pieces = any(b" " in piece.lstrip(b" ") for piece in token_bytes)
    broadcast_model = spark.sparkContext.broadcast(model)
    cache: dict[bytes, bytes] = {}

    def encode_texts(texts: list[bytes]) -> pa.ListArray:
        # The model adds the leading space itself.
        ids = broadcast_model.value.encode([text[1:] for text in texts], num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_with_cache(words: list[bytes]) -> pa.ListArray:
        packed = list(map(cache.get, words))
        if misses := [word for word, ids in zip(words, packed) if ids is None]:
            encoded = _pack_ids(encode_texts(misses))
            cacheable = compress(
                zip(misses, encoded),
                (len(word) <= _MAX_CACHED_WORD_BYTES for word in misses),
            )
            cache.update(islice(cacheable, cache_size - len(cache)))
            encoded_iter = iter(encoded)
            packed = [next(encoded_iter) if ids is None else ids for ids in packed]
        return _unpack_ids(packed)

    def encode_by_word(texts: list[bytes]) -> pa.ListArray:
        words = _split_words(texts)
        distinct = words.values.dictionary_encode()
        ids = encode_with_cache(_to_bytes_list(distinct.dictionary)).take(
            distinct.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    encode = encode_texts if has_multiword_pieces else encode_by_word
    return TokenizerAdapter(encode, spark.sparkContext.broadcast(pa.array(token_bytes)))


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    return piece.replace(_SPACE_MARK, " ").encode()


def _split_words(texts: list[bytes]) -> pa.ListArray:
    """Split each text into words with their leading spaces.

    A single trailing space stays attached to the last word.
    """
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_space = np.frombuffer(joined + b" ", np.uint8) == ord(" ")
    is_boundary = is_space & ~np.roll(is_space, 1)
    is_boundary[text_offsets[1:] - 1], is_boundary[text_offsets] = False, True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets),
        _split_at_offsets(joined, word_offsets),
    )


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_bytes_list(values: pa.BinaryArray) -> list[bytes]:
    """Convert to a list like ``to_pylist``, without creating an Arrow scalar for every value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _pack_ids(id_lists: pa.ListArray) -> list[bytes]:
    """Serialise each list of 32-bit ids to bytes."""
    return _to_bytes_list(
        _split_at_offsets(
            id_lists.values.to_numpy().tobytes(), id_lists.offsets.to_numpy() * 4
        )
    )


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)], dtype=np.int32) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
