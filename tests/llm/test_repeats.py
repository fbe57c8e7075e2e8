import os
import random
from collections import defaultdict
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.corpus import scratch_tables
from candlemill.llm.repeat_index import index_repeats, find_repeat_groups
from candlemill.llm.repeats import remove_repeats, strip_repeated_text
from candlemill.llm.segments import segment_text, find_recurring_segments
from candlemill.llm.suffix_arrays import (
    TEXT_START,
    find_maximal_intervals,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
)
from tests.support import records


def reference_removal(texts, length):
    """Return each text's removed spans and retained bytes, using a set of all earlier windows."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        is_removed = [False] * len(data)
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                is_removed[pos : pos + length] = [True] * length
            seen.add(data[pos : pos + length])
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        retained = bytes(byte for byte, removed in zip(data, is_removed) if not removed)
        results.append(
            ([{"start": run[0], "end": run[-1] + 1} for run in runs], retained)
        )
    return results


def run_repeat_removal(spark, texts, *options):
    rows = collect_sorted_by_id(remove_repeats(documents(spark, texts), *options))
    return [(row["removed"], row["kept"]) for row in rows]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 4))
def test_lcp_scan_finds_exactly_the_maximal_repeats_with_all_occurrences(
    symbols, min_length
):
    suffix_array, lcp = build_suffix_array(np.array(symbols, int))
    suffixes = sorted(symbols[pos:] for pos in range(len(symbols)))
    assert [symbols[pos:] for pos in suffix_array] == suffixes
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]

    occurrences = defaultdict(set)
    for start in range(len(symbols)):
        for end in range(start + min_length, len(symbols) + 1):
            occurrences[tuple(symbols[start:end])].add(start)
    padded = [*symbols, "edge"]
    expected = [
        (len(substring), sorted(starts))
        for substring, starts in occurrences.items()
        if all(
            len({padded[pos + offset] for pos in starts}) > 1
            for offset in (-1, len(substring))
        )
    ]
    intervals = find_maximal_intervals(
        lcp, np.array([TEXT_START, *symbols])[suffix_array], min_length
    )
    groups = [
        (length, sorted(suffix_array[first : last + 1]))
        for length, first, last in zip(*intervals)
    ]
    assert sorted(groups) == sorted(expected)


def test_removal_requires_100_byte_match_without_crossing_document_boundaries(spark):
    passage = "".join(chr(33 + n % 90) + "ab"[n // 90] for n in range(50))
    texts = [
        f"<{passage}>",
        f"({passage[:99]})",
        f"[{passage}]",
        passage[:50],
        passage[50:],
    ]
    assert [retained for _, retained in run_repeat_removal(spark, texts)] == [
        text.encode() for text in (*texts[:2], "[]", *texts[3:])
    ]


def test_removal_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(1)
    long_text = generate_text(0, 30_000)
    passages = [generate_text(n, 10 * n) for n in range(1, 8)]
    mixed = [
        " ".join(
            rng.choice([*passages, generate_text(rng.random(), 9)]) for _ in "abcd"
        )
        for _ in range(40)
    ]
    edited = [
        long_text[: 900 + n] + "é" + long_text[905 + n : 3_000]
        for n in range(0, 400, 13)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed,
        *edited,
        long_text,
        long_text,
        "a" * 700,
        "\0" * 250,
        "xyz" * 200,
        *EDGE_CASE_TEXTS,
    ]
    assert run_repeat_removal(spark, texts) == reference_removal(texts, 100)


@pytest.mark.parametrize(
    ("length", "crowd_limit"), [(1, 1024), (12, 1024), (12, 2), (30, 1)]
)
def test_removal_matches_reference_on_small_alphabet(spark, length, crowd_limit):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("\0ab", [1, 12, 2], k=rng.randint(0, 200)))
        for _ in range(60)
    ]
    assert run_repeat_removal(spark, texts, length, crowd_limit) == reference_removal(
        texts, length
    )


@pytest.mark.parametrize("period", ["-", "ab", "a ", "0123456789" * 3 + "x"])
def test_periodic_text_yields_few_segments_of_bounded_length(period):
    data = (period * 300_000).encode()[:300_000]
    *_, starts, lengths = np.concatenate(list(segment_text(data, 32, 100)), axis=1)
    assert len(starts) < len(data) / 60 and lengths.max() < 200
    assert [*starts, len(data) - 99] == [0, *(starts + lengths - 99)]


def test_retains_only_first_period_of_long_periodic_text(spark):
    periods = ["-", "ab", "a "]
    assert run_repeat_removal(spark, [period * 2_000_000 for period in periods]) == [
        ([{"start": len(period), "end": len(period) * 2_000_000}], period.encode())
        for period in periods
    ]


def test_line_shared_by_all_documents_does_not_skew_anchors(spark):
    texts = [
        f"{generate_text(n, 30)} {generate_text(0, 25)} {generate_text(-n - 0.5, 30)}"
        for n in range(1, 200)
    ]
    with scratch_tables() as store:
        segments = find_recurring_segments(
            documents(spark, texts), 100, store, crowd_limit=10
        )
        assert (
            segments.distinct.groupBy("anchor").count().filter("count > 10").isEmpty()
        )
    assert run_repeat_removal(spark, texts, 100, 10) == reference_removal(texts, 100)


def test_group_lists_every_occurrence_of_its_substring(spark):
    passage = generate_text(0, 40)
    texts = [
        f"{generate_text(n, 9)} {passage[n:]} {generate_text(n + 50, 9)} {passage[:-n]}"
        for n in range(1, 12)
    ]
    encoded_texts = [text.encode() for text in texts]
    groups = defaultdict(list)
    for row in records(find_repeat_groups(documents(spark, texts)), "doc_id", "start"):
        groups[row["group_id"]].append(row)
    assert max(map(len, groups.values())) == 2 * len(texts)
    for first, *duplicates in groups.values():
        substring = encoded_texts[first["doc_id"]][first["start"] :][: first["length"]]
        occurrences = [
            (doc_id, pos)
            for doc_id, text in enumerate(encoded_texts)
            for pos in range(len(text))
            if text.startswith(substring, pos)
        ]
        assert [
            (row["doc_id"], row["start"]) for row in (first, *duplicates)
        ] == occurrences
        assert first["is_first"] and not any(row["is_first"] for row in duplicates)
        assert first["n_occurrences"] == len(occurrences) > 1 and len(substring) >= 100


def test_long_passage_forms_single_maximal_group(spark):
    passage_a = generate_text(1, 800)
    passage_b = generate_text(2, 500)
    texts = [
        f"<{passage_a}>({passage_b})",
        f"[[{passage_a}]{{{passage_b}}}",
        f"...{passage_a}",
    ]
    groups_df = find_repeat_groups(documents(spark, texts))
    size_a = len(passage_a.encode())
    size_b = len(passage_b.encode())
    assert set(
        groups_df.select("length", "n_occurrences", "doc_id", "start").collect()
    ) == {
        *((size_a, 3, n, n + 1) for n in range(3)),
        *((size_b, 2, n, size_a + n + 3) for n in range(2)),
    }


def collect_occurrences_by_group(spark, texts, *options):
    """Return the repeat groups as sorted (length, [(doc_id, start), ...]) tuples."""
    occurrences = defaultdict(list)
    for row in records(
        find_repeat_groups(documents(spark, texts), *options), "doc_id", "start"
    ):
        occurrences[row["group_id"], row["length"]].append(
            (row["doc_id"], row["start"])
        )
    return sorted((length, positions) for (_, length), positions in occurrences.items())


def test_duplicate_document_and_nested_passages_form_separate_groups(spark):
    header = generate_text(1, 700)
    inner = generate_text(2, 90)
    duplicate_text = f"{header}|{generate_text(3, 60)}|{inner}|{generate_text(4, 60)}"
    texts = [duplicate_text, duplicate_text, f"{header}!", f"({inner})", None, ""]
    inner_start = duplicate_text.encode().find(inner.encode())
    assert collect_occurrences_by_group(spark, texts) == [
        (len(inner.encode()), [(0, inner_start), (1, inner_start), (3, 1)]),
        (len(header.encode()), [(0, 0), (1, 0), (2, 0)]),
        (len(duplicate_text.encode()), [(0, 0), (1, 0)]),
    ]


def test_finds_duplicate_document_when_all_its_parts_are_more_frequent(spark):
    text = random.Random(1).randbytes(200).hex()
    assert collect_occurrences_by_group(
        spark, [text, text, text[:300], text[100:]]
    ) == [
        (200, [(0, 100), (1, 100), (2, 100), (3, 0)]),
        (300, [(0, 0), (1, 0), (2, 0)]),
        (300, [(0, 100), (1, 100), (3, 0)]),
        (400, [(0, 0), (1, 0)]),
    ]


def test_index_size_is_linear_for_periodic_text_and_ignores_duplicate_rows(spark):
    suffixes_df, groups_df = index_repeats(
        documents(spark, [(None, "ab" * 4_000)] * 2), block_slots=900
    )
    assert suffixes_df.filter("doc_id IS NULL").count() == suffixes_df.count() == 3_951
    assert sorted(groups_df.select("length", "n_occurrences").collect()) == [
        (length, (8_000 - length) // 2 + 1) for length in range(100, 8_000, 2)
    ]


def test_groups_are_exactly_the_maximal_repeats(spark):
    rng, length = random.Random(4), 12
    texts = [
        "".join(rng.choices("\0ab", [1, 6, 2], k=rng.randint(0, 70))) for _ in range(30)
    ]
    texts += [texts[3], texts[5][9:], "a" * 40]
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                occurrences[text[start:end]].append((doc_id, start))

    def extend_to_maximal(substring):
        extensions = (
            ext for symbol in "\0ab" for ext in (symbol + substring, substring + symbol)
        )
        equally_frequent = (
            ext
            for ext in extensions
            if len(occurrences.get(ext, ())) == len(occurrences[substring])
        )
        return next(map(extend_to_maximal, equally_frequent), substring)

    repeated = [
        substring for substring, positions in occurrences.items() if len(positions) > 1
    ]
    groups = collect_occurrences_by_group(spark, texts, length, 4, 7)
    substrings = [
        texts[doc_id][start : start + size] for size, ((doc_id, start), *_) in groups
    ]
    assert [positions for _, positions in groups] == [
        occurrences[substring] for substring in substrings
    ]
    assert sorted(substrings) == sorted(set(map(extend_to_maximal, repeated)))


@pytest.mark.parametrize("texts", [[], [None, "", generate_text(1, 50)]])
def test_returns_no_groups_without_repeats(spark, texts):
    assert collect_occurrences_by_group(spark, texts) == []


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = generate_text(1, 60)
    docs = documents(spark, [(None, text), (7, text), (7, text), (8, None)])
    assert collect_sorted_by_id(strip_repeated_text(docs), "text") == [
        text,
        text,
        None,
        "",
    ]


def test_partially_removed_multibyte_characters_are_dropped_from_text(spark):
    passage = generate_text(1, 40)
    docs = documents(spark, [f"ä{passage}é.", f"-Ĥ{passage}è!"])
    assert collect_sorted_by_id(remove_repeats(docs), "kept")[1] == b"-\xc4\xa8!"
    assert collect_sorted_by_id(strip_repeated_text(docs), "text")[1] == "-!"


def test_sample_report_matches_reference(spark, data_root):
    data_dir, texts = load_sample_texts(data_root)
    assert collect_sorted_by_id(queries.suffix_array_dedup(spark, data_dir)) == [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(retained),
            "n_spans": len(spans),
            "kept_sha256": sha256(retained).hexdigest(),
        }
        for (doc_id, text), (spans, retained) in zip(
            texts.items(), reference_removal(texts.values(), 100)
        )
    ]


def test_later_occurrences_of_maximal_repeats_match_removed_bytes(spark, data_root):
    data_dir, texts = load_sample_texts(data_root)
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    rows = queries.maximal_repeats(spark, data_dir).collect()
    positions = [position for _, *position in sorted({row[:3] for row in rows})]
    keep_masks = {
        doc_id: np.ones(len(text), bool) for doc_id, text in encoded_texts.items()
    }
    for slot, _, _, length, count in (row for row in rows if row.length):
        _, *duplicates = occurrences = sorted(positions[slot : slot + count])
        assert (
            len(
                {
                    encoded_texts[doc_id][start : start + length]
                    for doc_id, start in occurrences
                }
            )
            == 1
        )
        for doc_id, start in duplicates:
            keep_masks[doc_id][start : start + length] = False
    assert [
        bytes(compress(encoded_texts[doc_id], keep_masks[doc_id]))
        for doc_id in encoded_texts
    ] == [retained for _, retained in reference_removal(texts.values(), 100)]
