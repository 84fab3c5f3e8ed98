"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input columns. Every stage returns no rows for empty input and ignores
unrecognised columns.

When run as a script, it saves each stage's output and resumes interrupted runs.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from purser.llm import queries
from purser.llm.decontamination import drop_contaminated
from purser.llm.language import drop_rejected, fit_language_model
from purser.llm.packing import tokenize_into_chunks, assign_chunks_to_sequences
from purser.llm.pii.examples import labelled_examples
from purser.llm.pii.model import fit_span_model
from purser.llm.pii.redaction import redact
from purser.llm.runs import run_stages
from purser.llm.simhash import drop_near_duplicates
from purser.llm.tokenizing import TokenizerFile
from purser.session import build_session
from purser.sources.scratch import written
from purser.sources.tables import load, load_repartitioned


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop the documents it rejects.

    Documents with null text or no letters are dropped. Unlabelled documents are also classified.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Texts with no words are kept."""
    benchmark = load(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window_words=queries.WINDOW_WORDS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return redact(docs, fit_span_model(labelled_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with token IDs and positions. Null text yields only the end token."""
    tokenizer = TokenizerFile.read(queries.TOKENIZER)
    chunks = tokenize_into_chunks(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.PACKED_END_ID
    )
    return assign_chunks_to_sequences(chunks, queries.SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_tokens",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to shared storage as Parquet."""
    docs = load_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run any incomplete stages and print each stage's output path and row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the stages' rows; finished ones are reused"
    )
    args = parser.parse_args(argv)

    spark = build_session("purser corpus pipeline")
    report = run_stages(
        spark, STAGES, args.data_dir, args.output, other_tables=["benchmark"]
    )
    print(json.dumps(report, indent=2))


if __name__ == "__main__":
    main()
