import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from candlemill.llm import queries
from candlemill.llm.corpus import resolve_tokenizer_path
from candlemill.llm.token_counts import (
    count_tokens,
    find_single_piece_words,
    find_single_token_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
)

PIECE_MODEL = "piece_bpe_32k.model"


def reference_token_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [len(encoding.ids) for encoding in encodings]


def test_single_token_words_exclude_entries_unreachable_by_merges():
    vocabulary = ["a", "b", "a</w>", "b</w>", "c</w>", "ab", "bc</w>", "abc</w>"]
    merges = [("a", "b"), ("b", "c</w>"), ("a", "bc</w>")]
    model = models.BPE(
        dict(zip(vocabulary, range(8))), merges, end_of_word_suffix="</w>"
    )
    assert find_single_token_words(Tokenizer(model)) == {"a", "b", "c", "bc"}


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_counts_match_huggingface_tokenizers(spark, name):
    unicode_text = " ".join(
        f"a{chr(code)}B {chr(code)}" for code in range(0, 0x3100, 3)
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "x" * 5_000, unicode_text]
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), resolve_tokenizer_path(name))
    )
    assert [row["n_tokens"] for row in rows] == reference_token_counts(
        resolve_tokenizer_path(name), texts
    )
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_single_piece_words_exclude_control_and_byte_pieces():
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    words = find_single_piece_words(processor.serialized_model_proto())
    assert "▁the" in words and not words & {"<s>", "<unk>", "<0x41>"}


def test_counts_match_sentencepiece(spark):
    unicode_text = " ".join(
        f"a{chr(code)}B {chr(code)}" for code in range(0, 0x3100, 3)
    )
    whitespace_text = "".join(f"{' ' * n}the▁" for n in range(40))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "x" * 5_000,
        "<s> a</s> <0x41>",
        whitespace_text,
        unicode_text,
    ]
    encode = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    ).encode
    counts_df = count_tokens(
        documents(spark, texts), resolve_tokenizer_path(PIECE_MODEL)
    )
    assert collect_sorted_by_id(counts_df, "n_tokens") == [
        len(encode(text or "")) for text in texts
    ]


def test_token_limit_is_inclusive(spark):
    docs = documents(spark, ["a " * 2048, "a " * 2049])
    counts_df = count_tokens(docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    assert collect_sorted_by_id(counts_df, "over_limit") == [False, True]


def test_token_counts_query_matches_reference_on_sample_data(spark, data_root):
    data_dir, texts = load_sample_texts(data_root)
    expected = reference_token_counts(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER), texts.values()
    )
    assert (
        collect_sorted_by_id(queries.token_counts(spark, data_dir), "n_tokens")
        == expected
    )
