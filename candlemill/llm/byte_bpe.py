"""Byte-level BPE with tiktoken: encode text to token ids and losslessly decode ids to bytes."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.llm.corpus import PassthroughColumns, decode_utf8, map_column, map_texts

# The GPT-2 split pattern. The non-capturing group does not affect matches, but lets the regex
# engine run those alternatives without backtracking.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
CHUNK_CHARS = 32_768

# The Unicode White_Space characters, which \s matches in the split pattern.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# It is safe to split where non-whitespace is followed by whitespace, or a letter or digit by
# punctuation: no match or lookahead of the split pattern crosses these boundaries.
_SAFE_BOUNDARY = re.compile(
    f"(?<=[^{_WHITESPACE}])(?=[{_WHITESPACE}])"
    "|(?<=[A-Za-z0-9\u3041-\u3096\u4e00-\u9fa5])(?=[,.;/\uff0c\u3002\u3001])"
)
# The part of a long whitespace run that the split pattern consumes in a single match.
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<![{_WHITESPACE}])([{_WHITESPACE}]{{256,}})(?![^{_WHITESPACE}])"
)


class Vocabulary(NamedTuple):
    """BPE merge ranks keyed by token bytes, and special token ids keyed by their strings."""

    ranks: Mapping[bytes, int]
    specials: Mapping[str, int]


def read_rank_file(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file: a base64 token and its rank on each line."""
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, {}
    )


def read_tokenizer_json(path: str) -> Vocabulary:
    """Read a GPT-2 style ``tokenizers`` file for use with tiktoken (several times faster)."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if config["normalizer"] or not required_options.items() <= pre_tokenizer.items():
        raise ValueError(f"{path} is not a plain byte-level BPE")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"The ids in {path} are not in merge order")
    # The file stores printable bytes as themselves and maps the rest to code points from U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), start=0x100)
    )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return Vocabulary(ranks, special_tokens)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    passthrough: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return the ``passthrough`` columns and each text's token ``ids`` (empty for null or "").

    Texts longer than ``chunk_chars`` characters are encoded in chunks split at safe boundaries,
    which gives the same ids and bounds the tokenizer's working memory. Rows are independent, so
    null or duplicate ids pass through. There is no shuffle, and only the vocabulary is broadcast.
    """
    encode_batch = make_text_encoder(docs.sparkSession, vocabulary, chunk_chars)
    return map_texts(
        docs, lambda texts: [encode_batch(texts)], "ids array<int>", passthrough
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, passthrough: PassthroughColumns = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, keeping ``passthrough`` columns.

    The output is raw bytes, so no data is lost if the ids end mid-character. It is null if the
    array is null or contains a null or unknown id.
    """
    encoding = df.sparkSession.sparkContext.broadcast(
        _build_encoding(vocabulary, SPLIT_PATTERN)
    )

    def decode_ids(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return encoding.value.decode_bytes(ids.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    def kernel(id_lists: pa.Array) -> list[list[bytes | None]]:
        return [list(map(decode_ids, id_lists))]

    return map_column(df, col("ids"), kernel, "decoded binary", passthrough)


def make_text_encoder(
    spark: SparkSession, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> Callable[[list[bytes]], pa.ListArray]:
    """Create a batch text encoder for use in tasks. Each worker loads the vocabulary once."""
    whitespace_bytes = _WHITESPACE.encode()
    whitespace_ranks = {
        token: rank
        for token, rank in vocabulary.ranks.items()
        if not token.strip(whitespace_bytes)
    }
    encodings = spark.sparkContext.broadcast(
        (
            _build_encoding(vocabulary, SPLIT_PATTERN),
            _build_encoding(Vocabulary(whitespace_ranks, {}), r"\s+"),
        )
    )

    def encode_batch(texts: list[bytes]) -> pa.ListArray:
        ids = [
            _encode_text(decode_utf8(text), *encodings.value, chunk_chars)
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    return encode_batch


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + max(chunk_chars, 1)):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_encoding(vocabulary: Vocabulary, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "candlemill",
        pat_str=pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens=vocabulary.specials,
    )


def _encode_text(
    text: str,
    encoding: tiktoken.Encoding,
    whitespace_encoding: tiktoken.Encoding,
    chunk_chars: int,
) -> np.ndarray:
    if len(text) <= chunk_chars:
        return _encode_chunk(text, encoding)
    ids = []
    for index, part in enumerate(_LONG_WHITESPACE_RUN.split(text)):
        if index % 2:
            # The split pattern's lookahead overflows tiktoken's stack on very long whitespace runs.
            ids.append(_encode_chunk(part, whitespace_encoding))
        else:
            ids.extend(
                _encode_chunk(chunk, encoding)
                for chunk in split_at_safe_boundaries(part, chunk_chars)
            )
    return np.concatenate(ids)


def _encode_chunk(chunk: str, encoding: tiktoken.Encoding) -> np.ndarray:
    if encoding.special_tokens_set:
        return encoding.encode_to_numpy(chunk, allowed_special="all").astype(np.int32)
    return np.array(encoding.encode_ordinary(chunk), np.int32)
