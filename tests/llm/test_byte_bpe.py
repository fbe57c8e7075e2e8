from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import byte_bpe, queries
from candlemill.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
)
from tests.support import get_physical_plan

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_rank_file(resolve_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.text("as'1, .\n\t\x1c\xa0語。", max_size=40), st.integers(1, 6))
def test_chunking_preserves_pretokenization(text, chunk_size):
    chunks = list(byte_bpe.split_at_safe_boundaries(text, chunk_size))
    matches = [match for chunk in chunks for match in regex.findall(PATTERN, chunk)]
    assert matches == regex.findall(PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [3, byte_bpe.CHUNK_CHARS])
def test_ids_match_tiktoken_and_round_trip(spark, vocabulary, library, chunk_chars):
    whitespace_texts = [f"a{' ' * 300}b", f"a{'\n ' * 300}", f"{'\t' * 257}'s"]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        generate_text(1, 20_000),
        "ab" * 30_000,
    ]
    encoded = byte_bpe.encode(documents(spark, texts), vocabulary, chunk_chars)
    rows = collect_sorted_by_id(byte_bpe.decode(encoded, vocabulary, ["doc_id", "ids"]))
    assert [row["ids"] for row in rows] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


def test_round_trips_whitespace_run_that_overflows_tiktoken(spark, vocabulary):
    text = f"a{' ' * 1_200_000}b"
    decoded = byte_bpe.decode(
        byte_bpe.encode(documents(spark, [text]), vocabulary), vocabulary
    )
    assert collect_sorted_by_id(decoded, "decoded") == [text.encode()]


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    spark, vocabulary
):
    id_lists = [[vocabulary.ranks[b"\xc3"]], [], None, [None], [10**6], [-1]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    assert collect_sorted_by_id(byte_bpe.decode(df, vocabulary), "decoded") == [
        b"\xc3",
        b"",
        *[None] * 4,
    ]


def test_tokenizer_json_ids_match_huggingface(spark):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 9_000),
        f"{generate_text(3, 9_000)}{' ' * 400}<|endoftext|>x",
    ]
    encoded = byte_bpe.encode(
        documents(spark, texts), byte_bpe.read_tokenizer_json(path)
    )
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    assert collect_sorted_by_id(encoded, "ids") == [
        encoding.ids for encoding in expected
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        byte_bpe.read_tokenizer_json(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))


def test_report_matches_reference_on_sample_corpus(spark, data_root, library):
    sf_dir, texts = load_sample_texts(data_root)
    report = queries.byte_bpe_round_trip(spark, sf_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert collect_sorted_by_id(report) == [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := library.encode_ordinary(text)),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in texts.items()
    ]
