"""Test every operator and stage with empty input, all-null rows and conflicting extra columns."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from candlemill.llm import (
    alignment,
    byte_bpe,
    pii,
    queries,
    repeats,
    simhash,
    toxicity,
    winnowing,
)
from candlemill.llm.corpus import resolve_tokenizer_path
from candlemill.llm.exact_dedup import find_exact_duplicates
from candlemill.llm.repetition import judge_repetition
from candlemill.llm.token_counts import count_tokens
from tests.llm.support import documents, generate_text, with_conflicting_columns

# The email address is synthetic.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    *[(3, f"{generate_text(1, 40)} a@example.org")] * 2,
    (None, generate_text(2, 40)),
]


def score_untrained(docs):
    labels_df = docs.select("doc_id", lit(0).alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train_tagger(docs, labels_df))


def encode(docs):
    return byte_bpe.encode(
        docs, byte_bpe.read_rank_file(resolve_tokenizer_path(queries.RANK_FILE))
    )


def align(docs):
    tokenizer_pair = queries.load_tokenizer_pair(docs.sparkSession)
    aligned_df = alignment.align(docs, tokenizer_pair)
    return alignment.score_links(
        aligned_df, tokenizer_pair, alignment.count_links(aligned_df, tokenizer_pair)
    )


OPERATORS = {
    "encode": encode,
    "count_tokens": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ),
    "near_duplicate_groups": simhash.near_duplicate_groups,
    "add_fingerprints": lambda docs: winnowing.add_fingerprints(docs)[
        "doc_id", "fingerprint"
    ],
    "find_personal_data": pii.find_personal_data,
    "remove_repeats": repeats.remove_repeats,
    "score_toxicity": score_untrained,
    "judge_repetition": judge_repetition,
    "align": align,
    "find_exact_duplicates": find_exact_duplicates,
}


def collect_multiset(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operators_handle_edge_case_inputs(spark, operator):
    baseline_df = operator(documents(spark, EDGE_CASE_ROWS))
    assert Counter(row.doc_id for row in baseline_df.collect()) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert collect_multiset(
        operator(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    ) == collect_multiset(baseline_df)
    assert len(operator(documents(spark, [(None, None)])).collect()) == 1
    empty_df = operator(documents(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_inputs(spark, data_root, name, stage):
    def run_stage(rows, add_columns=lambda docs: docs):
        null_columns = {
            "lang": lit(None).cast("string"),
            "n_chars": lit(None).cast("long"),
        }
        docs = add_columns(documents(spark, rows).withColumns(null_columns))
        result_df = stage(spark, docs, str(data_root / "sf0.001"))
        assert name == "best_fit_packing" or result_df.dtypes == docs.dtypes
        return result_df

    baseline_df = run_stage(EDGE_CASE_ROWS)
    wide_df = run_stage(EDGE_CASE_ROWS, with_conflicting_columns)
    assert baseline_df.count() == (3 if name == "simhash_near_dedup" else 5)
    assert collect_multiset(wide_df.select(*baseline_df.columns)) == collect_multiset(
        baseline_df
    )
    assert all(
        row[column] == column
        for row in wide_df.collect()
        for column in wide_df.drop(*baseline_df.columns).columns
    )
    assert (len(run_stage([(None, None)]).collect()), run_stage([]).collect()) == (
        1,
        [],
    )
