"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.functions import lit

from tests.support import records

SYLLABLES = "ba de fi go hu ja ke li mo nu pé qua ri so tu vö".split()

# Nonsense words used as placeholders for insults.
INSULTS = ["grawlix", "zwerk", "plonkish", "snarg", "wretchly"]

# Synthetic edge cases for tokenizers, word splitters and code that confuses bytes with characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "one two",
    "It's they'll I'M  two  spaces \n\n\n end ",
    "\0nul\0 \x1c\x1d sep \x85 next\xa0line",
    "ÉCOLE Straße ΟΔΥΣΣΕΥΣ İstanbul e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "日本語のテキスト、句読点。中文，没有空格" * 3,
    "😀😀 👩\N{ZERO WIDTH JOINER}👧 𝒜𝒷 ½ ² ٣",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "12345678901234567890 3.14 #*$%&|<> --- !!!",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row carried doc_rank text_hash kernel_input data ids score spans predicted fingerprint root
    first leader kept removed start end length piece offset sequence_id n_bytes n_tokens n_words
    kind has origin anchor digest payload capture copy original hash count _salt
    a_ids groups pair row_no leaf position tree index width id range value name place last claim
""".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from texts (with ids assigned from 0) or ``(doc_id, text)`` pairs."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted_by_id(df, column=None):
    sorted_rows = sorted(
        records(df), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )
    return [row[column] for row in sorted_rows] if column else sorted_rows


def load_sample_texts(data_root):
    """Return the directory of the smallest sample corpus and its texts keyed by id."""
    sf_dir = data_root / "sf0.001"
    table = parquet.read_table(sf_dir / "documents.parquet").sort_by("doc_id")
    return str(sf_dir), dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )


def generate_labelled_texts():
    """Return 300 texts and their toxicity labels; every fifth text contains insults."""
    rng = random.Random(0)
    labels = [int(n % 5 == 0) for n in range(300)]
    texts = [
        " ".join(
            [
                generate_text(n, 30),
                *rng.sample(INSULTS, 3 * toxic),
                generate_text(n + 0.5, 30),
            ]
        )
        for n, toxic in enumerate(labels, start=1_000)
    ]
    return texts, labels
