"""Exact token counting that applies merge rules only to words that are not already one token."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlemill.llm.corpus import PassthroughColumns, decode_utf8, map_texts

# Limits of the per-task token count cache: number of words, and characters per word.
WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_CHARS = 64

# SentencePiece writes a space as "▁". Its pre-token is a word with its leading spaces.
_SPACED_WORD = re.compile("▁+[^▁]*|[^▁]+")
# Appended to a serialised model, this overrides its normalizer_spec (protobuf field 3, of 6 bytes):
# no precompiled_charsmap (2), no add_dummy_prefix (3) and no remove_extra_whitespaces (4).
_WITHOUT_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

CountFn = Callable[[str], int]


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode as a single token, verified by running the model on each.

    Being in the vocabulary is not enough: the merges may never reach an entry, and one without the
    end-of-word suffix can only be the start or the middle of a word.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(
        word for word in candidates if len(tokenizer.model.tokenize(word)) == 1
    )


def find_single_piece_words(model: bytes) -> frozenset[str]:
    """Like :func:`find_single_token_words`, but for a serialised SentencePiece model.

    Raises ``ValueError`` if a piece spans multiple words, as they cannot be counted independently.
    """
    processor = _load_without_normalizer(model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if not all(map(_SPACED_WORD.fullmatch, pieces)):
        raise ValueError("No piece may hold a space after another character")
    return frozenset(piece for piece in pieces if len(processor.encode(piece)) == 1)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    passthrough: PassthroughColumns = ("doc_id",),
) -> DataFrame:
    """Return the ``passthrough`` columns, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag.

    Counts match the sentencepiece library for a ``.model`` file and the tokenizers library for any
    other, without added BOS or EOS tokens, truncation or padding. A special token's string inside a
    text is plain text to sentencepiece and one token to tokenizers. A null or empty text has no
    tokens, and a long one is counted in full. Rows are independent, so null or duplicate ids pass
    through. There is no shuffle, and only the vocabulary is broadcast.
    """
    if tokenizer_path.endswith(".model"):
        model = SentencePieceProcessor(
            model_file=tokenizer_path
        ).serialized_model_proto()
        make_counter, ignores_whitespace = (
            partial(_make_piece_counter, model, find_single_piece_words(model)),
            False,
        )
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        specials, ignores_whitespace = _special_token_pattern(
            tokenizer
        ), _ignores_whitespace(tokenizer)
        make_counter = partial(
            _make_token_counter, tokenizer, find_single_token_words(tokenizer), specials
        )
    broadcast_factory = docs.sparkSession.sparkContext.broadcast(make_counter)
    counter_cache: list[CountFn] = []

    def count_batch(texts: list[bytes]) -> tuple:
        if not counter_cache:
            counter_cache.append(broadcast_factory.value())
        decoded = list(map(decode_utf8, texts))
        count_fn = counter_cache[0]
        totals = (
            _sum_word_counts(decoded, count_fn)
            if ignores_whitespace
            else list(map(count_fn, decoded))
        )
        return list(map(len, texts)), totals

    token_counts = map_texts(
        docs, count_batch, "n_bytes long, n_tokens long", passthrough
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def _special_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Build a regex that matches added tokens as the library does: leftmost-longest in raw text."""
    added_tokens = json.loads(tokenizer.to_str())["added_tokens"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in added_tokens for option in options):
        raise ValueError(f"Added tokens must match literally, without any of {options}")
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")


def _make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [pre_token for pre_token, _ in pre_tokenize(normalize(text))]


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check if ASCII whitespace only separates pre-tokens, so words can be counted independently."""
    pre_tokenize = _make_pre_tokenizer(tokenizer)
    sample_words = ("a", "7", "!")
    return all(
        pre_tokenize(left + separator + right)
        == pre_tokenize(left) + pre_tokenize(right)
        for separator in (*" \t\n\v\f\r", "  ")
        for left in sample_words
        for right in sample_words
    )


def _make_token_counter(
    tokenizer: Tokenizer, whole: frozenset[str], specials: re.Pattern
) -> CountFn:
    pre_tokenize = _make_pre_tokenizer(tokenizer)
    tokenize = tokenizer.model.tokenize

    def count_text_tokens(text: str) -> int:
        parts = specials.split(text)
        total = len(parts) - 1
        for part in parts:
            for pre_token in pre_tokenize(part):
                total += 1 if pre_token in whole else len(tokenize(pre_token))
        return total

    return _memoize(count_text_tokens)


def _load_without_normalizer(model: bytes) -> SentencePieceProcessor:
    """Load a processor for fragments of text that is already normalised."""
    return SentencePieceProcessor(model_proto=model + _WITHOUT_NORMALIZER)


def _make_piece_counter(model: bytes, whole: frozenset[str]) -> CountFn:
    normalize = SentencePieceProcessor(model_proto=model).normalize
    processor = _load_without_normalizer(model)
    count_pieces = _memoize(lambda word: len(processor.encode(word)))
    return lambda text: sum(
        1 if word in whole else count_pieces(word)
        for word in _SPACED_WORD.findall(normalize(text))
    )


def _memoize(count_fn: CountFn) -> CountFn:
    cached_fn = lru_cache(WORD_CACHE_SIZE)(count_fn)
    return lambda text: (
        cached_fn(text) if len(text) <= MAX_CACHED_WORD_CHARS else count_fn(text)
    )


def _sum_word_counts(texts: list[str], count_fn: Callable[[str], int]) -> np.ndarray:
    """Return each text's token count, calling ``count_fn`` once per distinct word in the batch."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    distinct = words.values.dictionary_encode()
    counts = np.fromiter(map(count_fn, distinct.dictionary.to_pylist()), np.int64)
    prefix_sums = np.concatenate([[0], np.cumsum(counts[distinct.indices.to_numpy()])])
    return np.diff(prefix_sums[words.offsets.to_numpy()])
