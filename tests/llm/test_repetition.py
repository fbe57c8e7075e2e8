import random
import re
import tracemalloc
from collections import Counter

from candlemill.llm import queries
from candlemill.llm.repetition import _measure_repetition, judge_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
)


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]

    def find_repeated_ngram_starts(size):
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        counts = Counter(ngrams)
        return [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]

    repeated_indices = {
        i + offset for i in find_repeated_ngram_starts(5) for offset in range(5)
    }
    longest_repeat = 5 if repeated_indices else 0
    while repeated_indices and find_repeated_ngram_starts(longest_repeat + 1):
        longest_repeat += 1
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_indices),
        "repeat_chars": sum(len(words[i]) for i in repeated_indices),
        "longest_repeat": longest_repeat,
        "base_failed": len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    }


def assert_metrics_match_reference(df, texts):
    for row, text in zip(collect_sorted_by_id(df), texts, strict=True):
        expected = reference_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def generate_distinct_words(count, prefix="w"):
    return " ".join(f"{prefix}{n:04d}" for n in range(count))


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "é\n", "bb\t", "\r\n", " "]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c d e",
        "a b c d e",
        generate_text(1, 20_000),
    ]
    assert_metrics_match_reference(judge_repetition(documents(spark, texts)), texts)


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    def repeat_with_gap(passage, n_gap_words):
        return f"{passage} {generate_distinct_words(n_gap_words)} {passage}"

    cases = [
        (generate_distinct_words(10), False, True),
        (generate_distinct_words(9), True, False),
        (repeat_with_gap(generate_distinct_words(5, "r"), 40), False, True),
        (repeat_with_gap(generate_distinct_words(5, "r"), 39), True, False),
        (repeat_with_gap(generate_distinct_words(5, "longer"), 40), False, False),
        (repeat_with_gap(generate_distinct_words(100, "r"), 2_000), False, True),
        (repeat_with_gap(generate_distinct_words(101, "r"), 2_000), False, False),
    ]
    rows = collect_sorted_by_id(
        judge_repetition(documents(spark, [text for text, *_ in cases]))
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        case[1:] for case in cases
    ]
    assert [row["n_repeats"] for row in rows] == [0, 0, 1, 1, 1, 1, 1]


def test_rejects_long_run_of_single_word(spark):
    (row,) = collect_sorted_by_id(judge_repetition(documents(spark, ["la " * 300_000])))
    assert (row["n_repeat_words"], row["longest_repeat"], row["kept"]) == (
        300_000,
        299_999,
        False,
    )


def test_peak_memory_is_linear_in_word_count_for_repeated_word():
    tracemalloc.start()
    _measure_repetition([b"a " * 2**17], 5)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100 * 2**17


def test_sample_report_retains_high_quality_documents(spark, data_root):
    data_dir, texts = load_sample_texts(data_root)
    report_df = queries.repetition_rules(spark, data_dir)
    assert_metrics_match_reference(report_df, texts.values())
    high_quality_df = report_df.join(
        queries.read_corpus(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert high_quality_df.filter("kept").count() >= 0.9 * high_quality_df.count()
