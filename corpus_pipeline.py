"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. All stages but the last preserve the input columns, including extra ones, and
recompute ``n_chars`` if they modify the text. Empty input produces empty output.

    spark-submit corpus_pipeline.py /data /lake/packed
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm import packing, pii, repeats, simhash, toxicity
from candlemill.llm.corpus import scratch_tables, stored
from candlemill.llm.queries import read_corpus, build_training_pieces
from candlemill.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept. Each row is classified by its text alone, regardless of its id.
    """
    tagger = toxicity.train_tagger(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, tagger)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Null texts and texts with no words form one group. Identical rows are kept at most once.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence.

    All rows are kept, even if their text becomes empty. Null texts remain null.
    """
    return repeats.strip_repeated_text(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept, and nulls remain null."""
    return pii.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset``.

    Every row is packed; a null or empty text yields only the EOS token. Other columns are dropped.
    """
    return packing.pack_pieces(build_training_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor never recomputes a completed stage. Only the final output is kept afterwards.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with scratch_tables() as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
