"""Build packed training sequences from raw documents: python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the document schema. Documents with null or empty text pass every filter,
but are treated as duplicates of each other.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.llm import packing
from tarnworks.llm.byte_pairs import default_tokenizer_path
from tarnworks.llm.corpus import read_table, filter_training_rows
from tarnworks.llm.decontamination import drop_leaks
from tarnworks.llm.near_duplicates import drop_near_duplicates
from tarnworks.llm.queries import SEQUENCE_LENGTH
from tarnworks.llm.secret_scan import redact_secrets
from tarnworks.llm.toxicity import train_toxicity_model
from tarnworks.session import get_job_session, make_scratch_folder, scratch_scope
from tarnworks.sources.outputs import is_finished, read_saved, save_once


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    labels = filter_training_rows(read_table(spark, sf_dir, "labels"))
    return train_toxicity_model(
        read_table(spark, sf_dir, "documents"), labels
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and recompute ``n_chars``. No rows are dropped."""
    redacted = docs.withColumn("text", redact_secrets(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token chunks and assign each chunk a position in a sequence."""
    chunks = packing.chunk_documents(docs, default_tokenizer_path(), SEQUENCE_LENGTH)
    return packing.pack(chunks, SEQUENCE_LENGTH).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each stage's output under ``folder``.

    Rerunning with the same ``folder`` resumes from the first incomplete stage. It defaults to a new
    directory in the shared scratch space. Intermediate tables are cleaned up after each stage.
    """
    folder = folder or make_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        if not is_finished(spark, output_path):
            with scratch_scope(spark):
                save_once(stage(spark, docs, sf_dir), output_path)
        docs = read_saved(spark, output_path)
    return docs


def main() -> None:
    """Run the pipeline, and write its padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--stages", help="where to keep each stage's result, for a restart"
    )
    args = parser.parse_args()
    chunks = run(get_job_session(), args.data_dir, args.stages)
    packing.assemble_sequences(chunks, SEQUENCE_LENGTH).write.parquet(args.output)


if __name__ == "__main__":
    main()
