"""Test token alignment against a byte-by-byte reference built on the upstream tokenizers."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.alignment import (
    TokenizerPair,
    align,
    count_links,
    list_links,
    score_links,
)
from candlemill.llm.corpus import stored, resolve_tokenizer_path
from candlemill.llm.merge_path import partition_merge_path, find_overlaps
from candlemill.llm.spellers import load_tokenizer_adapter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
)
from tests.support import records

A_PATH, B_PATH = map(resolve_tokenizer_path, queries.ALIGNED_TOKENIZERS)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "<s> a</s> <0x41> <unk>",
    "a ▁ mark",
    generate_text(1, 400),
    generate_text(1, 400),
]
TEXTS += [
    "".join(parts)
    for n in range(1, 6)
    for parts in product([" ", "the", "\n"], repeat=n)
]

boundaries = st.sets(st.integers(1, 59)).map(
    lambda ends: np.array([*sorted(ends), 60], np.int32)
)


@cache
def load_reference_tokenizers():
    a_tokenizer = Tokenizer.from_file(A_PATH)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=B_PATH)


def align_by_byte(a_lengths, b_lengths):
    """Return ``(group, a_index, b_index, start)`` for each link, with ``start`` in bytes."""
    token_indices = (
        np.repeat(np.arange(len(lengths)), lengths).tolist()
        for lengths in (a_lengths, b_lengths)
    )
    links = [(-1, -1, -1, 0)]
    for offset, (a, b) in enumerate(zip(*token_indices, strict=True)):
        group, prev_a, prev_b, _ = links[-1]
        if (a, b) != (prev_a, prev_b):
            links.append((group + (a != prev_a and b != prev_b), a, b, offset))
    return links[1:]


def reference_links(text):
    """Return ``(group, a_index, b_index, a_id, b_id, start)`` for each link."""
    a_tokenizer, b_tokenizer = load_reference_tokenizers()
    pieces = b_tokenizer.encode(text or "", out_type=str)
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if piece[:3] == "<0x"
            else piece.replace("▁", " ").encode()
        )
        for piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    b_ids = b_tokenizer.encode(text)
    links = align_by_byte(list(map(len, encoded.tokens)), list(map(len, piece_bytes)))
    return [(group, i, j, a_ids[i], b_ids[j], start) for group, i, j, start in links]


def reference_report(texts):
    links_per_text = list(map(reference_links, texts))
    counts = Counter(link[3:5] for links in links_per_text for link in links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    for links in links_per_text:
        groups = defaultdict(lambda: ({}, {}))
        for group, i, j, a_id, b_id, _ in links:
            groups[group][0][i], groups[group][1][j] = str(a_id), str(b_id)
        serialized = (
            "|".join(",".join(side.values()) for side in sides)
            for sides in groups.values()
        )
        yield {
            "n_a": len({link[1] for link in links}),
            "n_b": len({link[2] for link in links}),
            "n_groups": len(groups),
            "n_links": len(links),
            "groups": ";".join(serialized),
            "n_best": sum(counts[link[3:5]] == max_counts[link[4]] for link in links),
            "count_sum": sum(counts[link[3:5]] for link in links),
        }


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair(
        load_tokenizer_adapter(spark, A_PATH),
        load_tokenizer_adapter(spark, B_PATH),
        piece_steps=5,
    )


@given(boundaries, boundaries)
def test_merge_path_partitions_match_sequential_merge(a_ends, b_ends):
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    expected = np.cumsum([0, *(side == "a" for _, side in merged)])
    assert (
        partition_merge_path(a_ends, b_ends, np.arange(len(expected))).tolist()
        == expected.tolist()
    )


@given(boundaries, boundaries, st.integers(1, 130))
def test_overlaps_match_reference_for_any_piece_size(a_ends, b_ends, piece_steps):
    actual = find_overlaps(a_ends, b_ends, piece_steps)
    expected = align_by_byte(np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0))
    assert list(zip(actual.group, actual.a, actual.b)) == [
        link[:3] for link in expected
    ]
    assert actual.closes.tolist() == (a_ends[actual.a] == b_ends[actual.b]).tolist()


def test_links_cover_each_text_without_gaps_or_overlaps(spark, pair):
    links = records(
        list_links(align(documents(spark, TEXTS), pair), pair), "doc_id", "start"
    )
    expected = [
        (n, *link) for n, text in enumerate(TEXTS) for link in reference_links(text)
    ]
    assert [tuple(link.values())[:-1] for link in links] == expected
    for link, next_link in zip(links, [*links[1:], {"start": 0}]):
        assert link["end"] == (
            next_link["start"] or len(TEXTS[link["doc_id"]].encode()) + 1
        )


@pytest.mark.parametrize(
    "max_common", [1, 300, 10**6], ids=["joined", "mixed", "broadcast"]
)
def test_scores_do_not_depend_on_which_pairs_are_broadcast(spark, pair, max_common):
    aligned = stored(align(documents(spark, TEXTS), pair))
    scored = score_links(aligned, pair, count_links(aligned, pair), max_common)
    assert collect_sorted_by_id(scored) == [
        {"doc_id": n} | row for n, row in enumerate(reference_report(TEXTS))
    ]


def test_null_empty_and_unencodable_texts_have_no_tokens(spark, pair):
    rows = records(align(documents(spark, [None, "", "a▁b"]), pair).drop("doc_id"))
    assert len(rows) == 3 and not any(value for row in rows for value in row.values())


@pytest.mark.parametrize("known_words", [0, 40, 10**6])
def test_cached_word_ids_match_sentencepiece(spark, known_words):
    adapter = load_tokenizer_adapter(spark, B_PATH, known_words)
    texts = list(filter(None, TEXTS))
    for batch in (texts[::2], texts, texts[::-1]):
        encoded = adapter.encode([f" {text}".encode() for text in batch])
        assert encoded.to_pylist() == load_reference_tokenizers()[1].encode(batch)
    # Deliberately malformed UTF-8.
    assert adapter.spell([b" a \xff b", b" \xe8\xaa"]) == [None, None]


def test_aligns_very_long_texts(spark):
    texts = [
        generate_text(2, 30_000),
        "-" * 70_001,
        f"a{' ' * 40_000}b ",
        "語" * 35_000,
    ]
    pair = queries.load_tokenizer_pair(spark)
    groups = collect_sorted_by_id(align(documents(spark, texts), pair), "groups")
    assert groups == [row["groups"] for row in reference_report(texts)]


def test_identical_vocabularies_align_one_to_one(spark):
    adapters = load_tokenizer_adapter(spark, A_PATH), load_tokenizer_adapter(
        spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    for row in records(align(documents(spark, TEXTS), TokenizerPair(*adapters))):
        assert row["n_a"] == row["n_b"] == row["n_groups"] == row["n_links"]
        assert bool(row["n_a"]) == bool(TEXTS[row["doc_id"]])


def test_report_matches_reference_on_sample_corpus(spark, data_root):
    sf_dir, texts = load_sample_texts(data_root)
    expected = [
        {"doc_id": n} | row for n, row in zip(texts, reference_report(texts.values()))
    ]
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and sha256(groups.encode()).hexdigest()
    assert collect_sorted_by_id(queries.token_alignment(spark, sf_dir)) == expected
