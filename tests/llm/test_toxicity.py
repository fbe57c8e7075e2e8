import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from candlemill.llm import crf, queries
from candlemill.llm.toxic_words import label_words, sample_labelled
from candlemill.llm.toxicity import Tagger, score_toxicity, train_tagger
from candlemill.llm.word_features import tokenize_words
from tests.llm.support import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_labelled_texts,
    generate_text,
)
from tests.support import assert_same_rows, records


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def tagger(spark):
    texts, labels = generate_labelled_texts()
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (10**9, 1),
        (len(texts), 1),
    ]
    labels_df = create_labels_df(spark, [*enumerate(labels), *edge_case_labels])
    return train_tagger(documents(spark, [*texts, None]), labels_df)


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.5, 9.0])
def test_marginals_match_brute_force(coupling):
    emissions = np.random.default_rng(1).normal(-coupling / 2, 2, 10)
    starts = np.isin(np.arange(10), [0, 6, 7])
    tags = np.array(list(product([0, 1], repeat=10)))
    pairs = tags[:, :-1] * tags[:, 1:] * ~starts[1:]
    weights = np.exp(tags @ emissions + coupling * pairs.sum(axis=1))
    marginals = crf.forward_backward(emissions, coupling, starts)
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals.tagged == pytest.approx(weights @ tags / weights.sum())
    assert marginals.both_tagged == pytest.approx(weights @ pairs / weights.sum())


def test_crf_learns_tag_that_depends_on_adjacent_word():
    word_ids = np.tile([0, 0, 1, 2, 0, 0, 2, 0, 2, 0], 60)
    tags = np.tile([0, 0, 1, 1, 0, 0, 0, 0, 0, 0], 60).astype(bool)
    chains = crf.Chains(np.arange(3)[:, None], word_ids, np.arange(600) % 10 == 0)
    params = crf.fit(chains, tags, feature_count=3, penalty=0.1)
    probs = crf.forward_backward(
        params.emissions(chains), params.coupling, chains.starts
    ).tagged
    assert np.array_equal(probs > 0.5, tags)


def test_spans_locate_toxic_words_by_code_point_offset(spark, tagger):
    insult_a, insult_b, insult_c = INSULTS[:3]
    text = f"İ😀 {generate_text(1, 20)} {insult_a.upper()}, {insult_b}! {generate_text(2, 20)} “{insult_c}”"
    (row,) = collect_sorted_by_id(score_toxicity(documents(spark, [text]), tagger))
    span_texts = [text[span["start"] : span["end"]] for span in row["spans"]]
    assert (span_texts, row["predicted"]) == (
        [f"{insult_a.upper()}, {insult_b}", insult_c],
        1,
    )


def test_scores_and_spans_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vocabulary = ["ab", "çd", "e", "fgh"]
    features = tokenize_words(vocabulary).spellings
    weights = rng.normal(0, 0.6, features.shape)
    tagger = Tagger(
        features.ravel(), crf.Parameters(weights.ravel(), -1.0, 0.8), 0.4, 0.2
    )
    texts = [", ".join(rng.choice(vocabulary, size)) for size in [*range(1, 10)] * 3]
    for text, row in zip(
        texts, collect_sorted_by_id(score_toxicity(documents(spark, texts), tagger))
    ):
        words = list(re.finditer(r"\w+", text))
        word_weights = weights[[vocabulary.index(word[0]) for word in words]]
        emissions = (
            word_weights[:, :-2].sum(axis=1)
            - 1
            + [0, *word_weights[:-1, -2]]
            + [*word_weights[1:, -1], 0]
        )
        tags = np.array(list(product([0, 1], repeat=len(words))))
        potentials = np.exp(
            tags @ emissions + 0.8 * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        probs = potentials @ tags / potentials.sum()
        sharpened_probs = 1 / (1 + (1 / probs - 1) ** (1 + 0.2 * np.log(len(words))))
        assert row["score"] == pytest.approx(1 - np.prod(1 - 0.4 * sharpened_probs))
        runs = re.finditer("1+", "".join(str(int(prob >= 0.5)) for prob in probs))
        assert row["spans"] == [
            {"start": words[run.start()].start(), "end": words[run.end() - 1].end()}
            for run in runs
        ]


def test_score_accumulates_over_low_confidence_words(spark):
    low_confidence_params = crf.Parameters(np.zeros(0), np.log(0.51 / 0.49), 0.0)
    tagger = Tagger(
        np.zeros(0, np.uint64), low_confidence_params, impact=0.25, discount=0.4
    )
    scored_df = score_toxicity(
        documents(spark, ["a " * 5, "a " * 6, "a " * 1_000]), tagger
    )
    short_score, medium_score, long_score = collect_sorted_by_id(scored_df, "score")
    assert short_score < 0.5 < medium_score < long_score and long_score > 0.999


def test_detecting_toxic_bigrams_requires_crf_coupling(spark, tmp_path):
    def make_text(n):
        verb, noun = f"verb{n % 3}", f"noun{n % 3}"
        filler = "" if n % 4 == 0 else generate_text(-n, 3)
        return f"{generate_text(n, 20)} {verb} {filler} {noun} {generate_text(n + 0.5, 20)}"

    labels = [int(n % 4 == 0) for n in range(600)]
    docs = documents(spark, map(make_text, range(600)))
    labels_df = create_labels_df(spark, enumerate(labels))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        collect_sorted_by_id(queries.toxicity_scores(spark, str(tmp_path)), "predicted")
        == labels
    )

    tagger = train_tagger(docs, labels_df)
    uncoupled_tagger = tagger._replace(
        parameters=tagger.parameters._replace(coupling=0.0)
    )
    assert (
        sum(collect_sorted_by_id(score_toxicity(docs, uncoupled_tagger), "predicted"))
        < sum(labels) / 2
    )


def test_long_text_causes_no_false_negative_or_false_positive(spark, tagger):
    long_text = generate_text(1, 300_000)
    scored_df = score_toxicity(
        documents(spark, [f"{long_text} {INSULTS[0]}", long_text, *EDGE_CASE_TEXTS]),
        tagger,
    )
    toxic_score, *clean_scores = collect_sorted_by_id(scored_df, "score")
    assert (
        0.5 < toxic_score <= 1
        and max(clean_scores) < 0.1
        and clean_scores[1:3] == [0, 0]
    )


def test_benign_words_in_toxic_near_duplicates_are_not_labelled_toxic():
    texts, labels = generate_labelled_texts()
    rare_words = " ".join(
        f"rare{n}x" for n in random.Random(1).sample(range(10**6), 80)
    )
    near_duplicates = [
        f"{rare_words} {INSULTS[0]} {generate_text(n, 2)}" for n in range(100)
    ]
    words = label_words(
        [*texts, *near_duplicates], np.array([*labels, *[1] * 100], bool)
    )
    assert len(set(words.spelling[words.is_toxic])) == len(INSULTS)


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [generate_text(1, 30), None])
    scored_df = score_toxicity(
        docs, train_tagger(docs, create_labels_df(spark, labels))
    )
    assert collect_sorted_by_id(scored_df, "score") == [0, 0]


def test_sampling_respects_limits_without_truncating_texts(spark):
    texts, labels = generate_labelled_texts()
    docs = documents(spark, texts)
    labels_df = create_labels_df(spark, enumerate(labels))
    assert sorted(sample_labelled(docs, labels_df, 3, 10**6)[1]) == [0, 0, 0, 1, 1, 1]
    sampled_texts, _ = sample_labelled(docs, labels_df, 100, 2_000)
    assert 2_000 < len("".join(sampled_texts).encode()) <= 4_000 and set(
        sampled_texts
    ) <= set(texts)


def test_tagger_save_and_load_preserves_scores(spark, tagger, tmp_path):
    tagger.save(spark, str(tmp_path / "tagger"))
    docs = documents(spark, generate_labelled_texts()[0][:20])
    loaded = Tagger.load(spark, str(tmp_path / "tagger"))
    assert_same_rows(
        score_toxicity(docs, loaded).drop("spans"),
        score_toxicity(docs, tagger).drop("spans"),
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).drop("spans")
    labels_df = queries.read_corpus(spark, data_dir, "labels")
    rows = records(scored_df.join(labels_df, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    for quality_levels, min_tp_per_error in (([1], 20), ([0, 1], 8)):
        held_out = [
            row for row in rows if row["held_out"] and row["quality"] in quality_levels
        ]
        errors = sum(row["toxic"] != row["predicted"] for row in held_out)
        assert (
            sum(row["toxic"] * row["predicted"] for row in held_out)
            > min_tp_per_error * errors
        )

    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    flipped_df = labels_df.join(scored_df, "doc_id").select(
        "doc_id", flipped_label.alias("toxic")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).drop("spans"), scored_df
    )
