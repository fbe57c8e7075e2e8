import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col, lit, repeat

from candlemill.llm.winnowing import (
    NGRAM_SIZE,
    WINDOW,
    add_fingerprints,
    format_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import get_physical_plan


def reference_winnow(text, ngram_size, window_size):
    ideographs = f"{chr(0x2E80)}-{chr(0x9FFF)}"
    tokens = re.findall(
        rf"[^\s{ideographs}]{{1,24}}|\S", (text or "").lower(), re.ASCII
    )
    tokens = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]

    def hash_ngram(ngram):
        value = reduce(lambda acc, x: (acc << 1 | acc >> 63) % 2**64 ^ x, ngram, 0)
        return value - (value >> 63 << 64)

    hashes = [
        hash_ngram(tokens[i : i + ngram_size])
        for i in range(max(len(tokens) - ngram_size + 1, 1))
    ]
    starts = range(max(len(hashes) - window_size + 1, 1)) if tokens else []
    windows = (range(i, min(i + window_size, len(hashes))) for i in starts)
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [{"position": i, "hash": hashes[i]} for i in sorted(selected_positions)]


@pytest.mark.parametrize(
    ("gram", "window"), [(NGRAM_SIZE, WINDOW), (1, 1), (3, 4), (70, 2)]
)
def test_fingerprints_match_reference(spark, gram, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 50,
        "x" * 500,
        *(generate_text(n, n) for n in (4, 5, 12, 36, 37, 30_000)),
    ]
    df = add_fingerprints(documents(spark, texts), gram=gram, window=window)
    assert collect_sorted_by_id(df, "fingerprint") == [
        reference_winnow(text, gram, window) for text in texts
    ]


def test_tie_break_selects_rightmost_hash(spark):
    df = add_fingerprints(documents(spark, ["la " * 7]), gram=2, window=4)
    assert [
        entry["position"] for entry in collect_sorted_by_id(df, "fingerprint")[0]
    ] == [3, 4, 5]


def test_passage_at_guarantee_threshold_is_detected_at_correct_offset(spark):
    passage = generate_text(0, NGRAM_SIZE + WINDOW - 1)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 20)}" for n in range(1, 40)
    ]
    passage_fingerprint, *doc_fingerprints = collect_sorted_by_id(
        add_fingerprints(documents(spark, [passage, *texts])), "fingerprint"
    )
    (entry,) = passage_fingerprint
    for word_offset, fingerprint in enumerate(doc_fingerprints, start=1):
        assert entry | {"position": entry["position"] + word_offset} in fingerprint


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 2_000)
    pairs = [
        (text, text.upper()),
        (text, text[: len(text) // 2]),
        (text, generate_text(2, 2_000)),
    ]
    df = spark.createDataFrame(
        [*pairs, (None, " "), (None, text)], "a string, b string"
    )
    fingerprints_df = add_fingerprints(df, {"a": "a", "b": "b"})
    similarities = [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]
    assert similarities == [1, pytest.approx(0.5, abs=0.05), 0, 1, 0]


def test_formats_positions_and_hashes_without_python_udf_or_shuffle(spark):
    df = add_fingerprints(
        spark.range(2).select(repeat(lit("word"), "id").alias("text"))
    )
    formatted_df = df.select(format_fingerprint(col("fingerprint")))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(formatted_df)
    )
    assert [text for (text,) in formatted_df.collect()] == [
        "",
        f"0:{xxhash.xxh64_intdigest(b'word', 42):X}",
    ]
