"""All names, addresses, numbers and keys in this file are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from candlemill.llm import pii, queries
from candlemill.llm.weak_supervision import Example, fit_label_model, fit_logistic
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    load_sample_texts,
)
from tests.support import get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_valid_card_number(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, is_base):
    spans_per_doc = collect_sorted_by_id(
        pii.find_personal_data(documents(spark, texts)), "spans"
    )
    return [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"] == is_base
        ]
        for spans in spans_per_doc
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = "a.b@c.de @ . - + ( ) é 😀 x 1 25 255 256 007 1.2.3.4 4111111111111111 +49 5555".split()
    random_texts = [
        "".join(rng.choices([*parts, " ", " ", "\n"], k=40)) for _ in range(600)
    ]
    edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "00000255.0.0.0",
        "4111-1111 1111-1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        "+1234567",
        "+12345678",
        "+" + "1" * 15,
        "+" + "1" * 16,
        *random_texts,
    ]
    expected = list(map(reference_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_RULES)
    assert collect_spans(spark, texts, is_base=True) == expected


def test_handles_very_long_runs_and_many_spans(spark):
    runs = ["7" * 300_000, "1 " * 150_000, "a" * 300_000, "+1" + " " * 300_000]
    runs.append("0" * 99_999 + ".0.0.999")
    texts = [
        *(f"{run}, me@example.org" for run in runs),
        "x@" + "y." * 100_000 + "z",
        "a@b.c " * 20_000,
    ]
    assert list(map(len, collect_spans(spark, texts, is_base=True))) == [
        1,
        1,
        1,
        1,
        1,
        1,
        20_000,
    ]


@pytest.mark.parametrize("filler_texts", [0, 400])
def test_labelers_detect_pii_missed_by_base_patterns_without_false_positives(
    spark, filler_texts
):
    pii_cases = {
        "we met {} today": ("name", "Dr. Maria Schmidt"),
        "and {} said so": ("name", "John Smith"),
        "please call {} soon": ("phone", "(212) 555-0147"),
        "SSN: {}": ("national_id", "219-09-9999"),
        "pay to account {}.": ("iban", "DE89 3704 0044 0532 0130 00"),
        'set token = "{}"': ("secret", "9f2c4e6a8b0d1f3e5a7c9b2d4f6e8a0c"),
        "she was born on {} in town": ("birth_date", "1984-03-09"),
        "he lives at {} now": ("address", "12 Maple Grove Road"),
    }
    negative_cases = [
        "commit 9f2c4e6a8b0d1f3e5a7c9b2d4f6e8a0c1d2e3f4a",
        "order 4111111111111112 was sent on 2021-03-09",
        "the General Public License of New York",
        "Badefi Badefi Badefi 000-00-0000",
    ]
    filler = [
        f"{generate_text(n, 12).title()}, u{n}@example.org" for n in range(filler_texts)
    ]
    texts = [
        *(template.format(value) for template, (_, value) in pii_cases.items()),
        *negative_cases,
        *filler,
    ]
    extra_spans = collect_spans(spark, texts, is_base=False)
    actual = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, extra_spans)
    ]
    assert actual == [[span] for span in pii_cases.values()] + [[]] * (
        len(negative_cases) + filler_texts
    )


def test_expectation_maximisation_ranks_labelers_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    true_labels = rng.random(20_000) < 0.4
    is_correct = rng.random((20_000, 5)) < [0.97, 0.85, 0.7, 0.6, 0.5]
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * (
        rng.random((20_000, 5)) < 0.8
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(patterns, counts, np.zeros(len(counts), bool))
    assert list(np.argsort(-model.reliabilities)) == [0, 1, 2, 3, 4]

    features = 3 * np.arange(5) + patterns + 1
    weights = fit_logistic(
        list(map(Example, features, model.chances, counts)), np.full(15, 0.01)
    )
    predicted = (weights[features].sum(axis=1) > 0)[pattern_indices]
    assert (
        np.mean(predicted == true_labels)
        > np.mean((votes.sum(axis=1) > 0) == true_labels) + 0.04
    )


def test_label_model_on_aggregated_counts_matches_per_item_reference():
    label_matrix = np.random.default_rng(2).choice([-1, 0, 0, 1], (60, 3))
    label_matrix[:20, :2] = 1
    reliabilities = [0.9] * 3

    def likelihood(votes, true_label):
        return np.prod(
            [r if v == true_label else 1 - r for v, r in zip(votes, reliabilities) if v]
        )

    for _ in range(200):
        posteriors = [
            (1 in v) / (1 + likelihood(v, -1) / likelihood(v, 1)) for v in label_matrix
        ]
        for labeler, votes in enumerate(label_matrix.T):
            p_correct = [
                p if vote == 1 else 1 - p for vote, p in zip(votes, posteriors) if vote
            ]
            prior_weight = 20 + len(p_correct) / 10
            reliabilities[labeler] = (sum(p_correct) + 0.9 * prior_weight) / (
                len(p_correct) + prior_weight
            )
    patterns, pattern_indices, counts = np.unique(
        label_matrix, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(patterns, counts, np.zeros(len(counts), bool))
    assert model.chances[pattern_indices] == pytest.approx(posteriors, abs=1e-6)


def generate_pii_cases(rng):
    """Yield (kind, template, unseen value) cases. No labeler covers the last two templates."""

    def fill_digits(pattern):
        return "".join(
            str(rng.randint(1, 5)) if char == "#" else char for char in pattern
        )

    def generate_words(count):
        return " ".join(f"X{generate_text(rng.random(), 1)}" for _ in range(count))

    amex = fill_digits("37############")
    amex += next(
        str(check_digit)
        for check_digit in range(10)
        if is_valid_card_number(f"0{amex}{check_digit}")
    )
    yield "name", rng.choice(
        ["Dear {},", "we asked {} about it", "name: {}."]
    ), generate_words(2)
    yield "phone", rng.choice(["phone: {}", "call {} now"]), fill_digits("2## 5## ####")
    yield "national_id", rng.choice(["ssn is {}", "taxpayer number {}"]), fill_digits(
        "#########"
    )
    yield "secret", rng.choice(["password: {}", "my pwd is {}."]), fill_digits(
        "hunter#!x#"
    )
    yield "card", "amex card {}", amex
    yield "ip", "seen from {}", fill_digits(
        rng.choice(["2001:db8::#a#", "2001:db8:#:#:f#:#:#:#"])
    )
    yield "birth_date", "born on {}", fill_digits("19##-0#-1#")
    yield "address", "lives at {}", f"{fill_digits('##')} {generate_words(2)}"
    # Labelers recognise half of these values, so the model can learn the context from them.
    known_name = f"{rng.choice(['Maria', 'John', 'Yuki'])} {generate_words(1)}"
    yield "name", "badge owner: {}", rng.choice([known_name, generate_words(2)])
    yield "phone", "pager = {}", fill_digits(
        rng.choice(["(2##) 5##-####", "2##5######"])
    )


def test_detects_unseen_values_in_known_and_learned_contexts(spark, data_root):
    rng = random.Random(1)
    pii_cases = [case for _ in range(40) for case in generate_pii_cases(rng)]
    negative_cases = [
        ("", template, value)
        for n in range(100)
        for template, value in (
            ("chapter: {}", generate_text(n, 2).title()),
            ("total = {}", f"3{n**4:09d}"),
        )
    ]
    texts = [
        f"{generate_text(n, 9)}; {template.format(value)} {generate_text(n + 0.5, 9)}"
        for n, (_, template, value) in enumerate([*pii_cases, *negative_cases])
    ]
    extra_spans = collect_spans(
        spark, [*texts, *load_sample_texts(data_root)[1].values()], is_base=False
    )
    hits_by_template = defaultdict(list)
    for (kind, template, value), text, spans in zip(pii_cases, texts, extra_spans):
        hits_by_template[template].append(
            (kind, value) in [(label, text[start:end]) for label, start, end in spans]
        )
    assert {
        template: np.mean(hits)
        for template, hits in hits_by_template.items()
        if np.mean(hits) < 0.9
    } == {}
    assert not any(extra_spans[len(pii_cases) : len(texts)])


def test_masking_replaces_spans_and_merges_overlaps(spark):
    text = "é me@example.org, 10.0.0.1@example.org😀 +1 (212) 555-0147"
    rows = [
        (1, text),
        (1, text),
        (1, "at 10.0.0.1"),
        (2, None),
        (3, "clean"),
        (None, "a@b.c"),
    ]
    masked = pii.mask_personal_data(documents(spark, rows)).collect()
    assert sorted(masked, key=str) == [
        (1, "at [IP]"),
        *[(1, "é [EMAIL], [EMAIL]😀 [PHONE]")] * 2,
        (2, None),
        (3, "clean"),
        (None, "[EMAIL]"),
    ]


def reference_masking(text, spans):
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_masking_matches_reference_at_block_boundaries_and_with_many_spans(spark):
    rng = random.Random(1)
    cases = [
        ("é@b.c " * 100_000, [("email", pos, pos + 5) for pos in range(0, 600_000, 6)])
    ]
    for size in (1, 255, 256, 257, 512, 900) * 40:
        boundaries = sorted(
            {
                0,
                size,
                *(min(pos, size) for pos in (1, 90, 255, 256, 257, 511, 512, 700)),
            }
        )
        kinds = rng.choices(["ip", "card"], k=rng.randint(0, 4))
        spans = [(kind, *sorted(rng.sample(boundaries, 2))) for kind in kinds]
        cases.append(("".join(rng.choices("ab \r\n\0é😀", k=size)), spans))
    df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)],
        "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    masked_df = df.select(
        "doc_id", pii.mask_spans(col("text"), col("spans")).alias("text")
    )
    assert collect_sorted_by_id(masked_df, "text") == [
        reference_masking(*case) for case in cases
    ]


def test_sample_report_matches_reference_without_python_udfs(spark, data_root):
    data_dir, texts = load_sample_texts(data_root)
    report_df = queries.personal_data(spark, data_dir)
    candidates_df = pii.propose_spans(queries.read_corpus(spark, data_dir))
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(report_df) + get_physical_plan(candidates_df),
    )
    for row, text in zip(collect_sorted_by_id(report_df), texts.values(), strict=True):
        entries = [":".join(map(str, span)) for span in reference_spans(text)]
        assert row["base_sha256"] == sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row["spans"].split(","))
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(entry.startswith(kind) for entry in entries)
