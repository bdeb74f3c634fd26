"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the `documents`
schema. `sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.contamination import remove_contaminated
from hazecast.llm.near_duplicates import remove_near_duplicates
from hazecast.llm.packing import pack_documents
from hazecast.llm.queries import TOKENIZER_FILE, read_table, training_labels
from hazecast.llm.repeated_passages import remove_repeated_passages
from hazecast.llm.staging import Workspace, keep
from hazecast.llm.tokens import read_tokenizer
from hazecast.llm.toxicity import remove_toxic
from hazecast.llm.toxicity_training import fit_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled corpus and drop the documents it flags."""
    training_data = read_table(spark, sf_dir, "documents"), training_labels(
        spark, sf_dir, "toxic"
    )
    return remove_toxic(docs, fit_toxicity_model(*training_data))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest id in each cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and drop documents left empty."""
    return remove_repeated_passages(docs, length_column="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4,096-token sequences."""
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir)).rows
        return keep(last_stage(spark, docs, sf_dir), last_name).rows
