"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All stages but the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm.jaccard import drop_near_duplicates
from spindlecast.llm.passages import find_repeated_passages, remove_passages
from spindlecast.llm.quality import cotrain_quality
from spindlecast.llm.queries import pack_documents
from spindlecast.llm.toxicity import train_toxicity
from spindlecast.sources.tables import read_table
from spindlecast.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that the co-trained classifier predicts as low quality.

    Rows are scored independently, regardless of id, and extra columns are preserved.
    """
    return cotrain_quality(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts are kept.

    Rows are scored independently, regardless of id, and extra columns are preserved.
    """
    return train_toxicity(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 0.8.
    Duplicate rows are kept once. Rows without words or an id, and extra columns, are preserved.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 or more words from all but the first document they occur in.

    Recomputes ``n_chars`` and drops documents emptied by the removal. All other rows, and extra
    columns, are preserved.
    """
    cleaned = remove_passages(docs, find_repeated_passages(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into segments of mixed-source sequences, treating null text as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), bulky=True)
    return docs
