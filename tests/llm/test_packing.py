import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import packing, queries
from candlemill.llm.corpus import resolve_tokenizer_path
from candlemill.llm.packing_plan import (
    best_fit_decreasing,
    solve_cutting_stock_lp,
    plan_layouts,
    count_sequences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, records


def assert_layouts_match_histogram(layouts, histogram, capacity):
    placed_counts = Counter()
    for lengths, n_sequences in layouts:
        assert 0 < sum(lengths) <= capacity and n_sequences > 0
        for length in lengths:
            placed_counts[length] += n_sequences
    assert placed_counts == Counter(histogram)


def reference_pieces(doc_rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in doc_rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(token_ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4")
            )


def assert_valid_packing(packed_df, doc_rows):
    rows = records(packed_df, "offset")
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert Counter(tuple(map(row.get, columns)) for row in rows) == Counter(
        reference_pieces(doc_rows)
    )
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= 1024
    return sequence_lengths


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_assigns_each_piece_exactly_once(histogram, n_groups):
    assert_layouts_match_histogram(plan_layouts(histogram, 40, n_groups), histogram, 40)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        load = max((load for load in loads if load + length <= 20), default=0)
        if load:
            loads.remove(load)
        loads.append(load + length)
    layouts = best_fit_decreasing([], Counter(lengths), 20)
    assert sorted(
        sum(piece_lengths) for piece_lengths, n in layouts for _ in range(n)
    ) == sorted(loads)


def min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    return min(
        min_sequence_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_small_plans_almost_always_match_brute_force_optimum():
    rng = random.Random(1)
    cases = [[rng.randint(2, 24) for _ in range(rng.randint(1, 9))] for _ in range(200)]
    optimality_gaps = [
        count_sequences(plan_layouts(Counter(lengths), 40))
        - min_sequence_count(lengths, 40)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= len(cases) / 50


def test_plan_outperforms_best_fit_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert count_sequences(best_fit_decreasing([], histogram, 100)) == 1_100
    assert count_sequences(plan_layouts(histogram, 100, groups=5)) == 900


def test_plan_reclaims_capacity_lost_to_rounding():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.2, 0.9)) % 1024 + 1 for _ in range(20_000)]
    layouts = plan_layouts(Counter(lengths), 1024)
    assert_layouts_match_histogram(layouts, Counter(lengths), 1024)
    assert count_sequences(layouts) < 1.001 * sum(lengths) / 1024


def test_cutting_stock_lp_matches_known_optimum():
    _, pattern_counts = solve_cutting_stock_lp(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), 100
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {
        n: int(1e8 * rng.uniform(0.8, 1.2) / (1 + n / 300)) for n in range(1, 1025)
    }
    layouts = plan_layouts(histogram, 1024)
    assert_layouts_match_histogram(layouts, histogram, 1024)
    assert len(layouts) < 5_000
    assert (
        count_sequences(layouts)
        < 1.01 * sum(n * count for n, count in histogram.items()) / 1024
    )


def test_packs_edge_case_rows_and_lengths_near_capacity(spark):
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047, 2048)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_text(1, 20_000)]),
        (None, "x"),
        *[(3, "y")] * 9,
    ]
    assert_valid_packing(
        packing.pack_pieces(queries.build_training_pieces(documents(spark, rows))), rows
    )


def test_sequences_contain_each_piece_at_its_offset_regardless_of_partitioning(spark):
    texts = [generate_text(n, 7 * n) for n in range(90)]
    packed_df = packing.pack_pieces(
        queries.build_training_pieces(documents(spark, texts))
    )
    assert_same_rows(
        packed_df,
        packing.pack_pieces(queries.build_training_pieces(documents(spark, texts, 7))),
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(packing.assemble_sequences(packed_df))
    }
    for piece in records(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"].startswith(piece["ids"], 4 * piece["offset"])
        assert piece["offset"] in sequence["offsets"]


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 1024"):
        packing.pack_pieces(spark.createDataFrame([(length,)], "length long"))


def test_sample_report_is_valid_and_near_optimal(spark, data_root):
    data_dir, texts = load_sample_texts(data_root)
    sequence_lengths = assert_valid_packing(
        queries.packed_pieces(spark, data_dir), texts.items()
    )
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 1024 + 1
