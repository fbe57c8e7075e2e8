"""Report queries for the corpus operators. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents``, ``labels`` and ``pages`` as ``<name>.parquet``. Large outputs are
reduced to digests so that two runs can be compared. Vocabulary files are loaded from
``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
    when,
)

from candlemill.llm import (
    alignment,
    byte_bpe,
    packing,
    pii,
    repeats,
    simhash,
    toxicity,
    warc,
)
from candlemill.llm.corpus import scratch_tables, resolve_tokenizer_path
from candlemill.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from candlemill.llm.pii_rules import BASE_KINDS
from candlemill.llm.repeat_index import index_repeats
from candlemill.llm.repetition import judge_repetition
from candlemill.llm.spellers import load_tokenizer_adapter
from candlemill.llm.token_counts import count_tokens
from candlemill.sources.datasets import dataset_path
from candlemill.sources.scratch import generate_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 2
FOLDS = 5


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(dataset_path(data_dir, name))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for packing, adding ``ids_crc32`` as a token ID checksum."""
    vocabulary = byte_bpe.read_tokenizer_json(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    pieces = packing.tokenize_into_pieces(docs, vocabulary, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def load_tokenizer_pair(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> alignment.TokenizerPair:
    """Load a byte-level BPE as tokenizer A and a SentencePiece model as tokenizer B."""
    paths = (resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    return alignment.TokenizerPair(
        *(load_tokenizer_adapter(spark, path) for path in paths)
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    vocabulary = byte_bpe.read_rank_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_corpus(spark, data_dir), vocabulary)
    summary_columns = [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
    ]
    decoded = byte_bpe.decode(encoded, vocabulary, ["doc_id", *summary_columns])
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds 2,048 tokens."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_corpus(spark, data_dir), tokenizer_path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return pii.find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement after packing into 1,024-token sequences."""
    return packing.pack_pieces(
        build_training_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document counts and output digests."""
    return repeats.remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all maximal repeats of at least 100 bytes and their occurrences as a suffix array.

    A row with a non-null ``length`` is a repeat spanning ``n_occurrences`` slots from ``slot``.
    """
    suffixes, groups = index_repeats(read_corpus(spark, data_dir))
    joined = suffixes.join(
        groups.withColumnRenamed("first_slot", "slot"), "slot", "left"
    )
    return joined.select("slot", "doc_id", "start", "length", "n_occurrences")


def warc_revisits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write pages as WARC to the new directory ``output``, read them back and resolve revisits."""
    archive_dir = output or generate_scratch_path(spark, "archives")
    pages = read_corpus(spark, data_dir, "pages")
    warc.write_archives(pages, archive_dir, run_time or datetime.now(timezone.utc))
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a tagger trained with one of five folds held out."""
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    docs = read_corpus(spark, data_dir)
    tagger = toxicity.train_tagger(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, tagger).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "spans"
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    metrics = judge_repetition(read_corpus(spark, data_dir))
    detail_columns = ["repeat_chars", "n_repeats", "longest_repeat"]
    return metrics.select(*metrics.drop(*detail_columns).columns, *detail_columns)


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    tokenizers = load_tokenizer_pair(spark, tokenizer_dir)
    aligned = alignment.align(read_corpus(spark, data_dir), tokenizers)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with scratch_tables() as materialize:
        aligned = materialize(aligned.withColumn("groups", digest))
        scored = alignment.score_links(
            aligned, tokenizers, alignment.count_links(aligned, tokenizers)
        )
    return scored.withColumn("groups_sha256", col("groups")).drop("groups")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the ID to keep."""
    digest = sha2(remove_whitespace(), 256).alias("text_sha256")
    groups = find_exact_duplicates(
        read_corpus(spark, data_dir), carry=["doc_id", digest]
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
