"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages process the full
text and return no rows for empty input. The three filters leave retained rows unchanged, including extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import packing_manifest, read_table
from tallyhouse.llm.language_id import (
    filter_identified_documents,
    train_language_identifier,
)
from tallyhouse.llm.quality_classifier import (
    filter_quality_documents,
    train_quality_classifier,
)
from tallyhouse.storage.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified confidently.

    Null and empty texts are dropped. A null `lang` only excludes a row from training. Duplicate rows are all kept
    or all dropped.
    """
    return filter_identified_documents(docs, train_language_identifier(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text, source and language.

    Blank texts are dropped and classifier ties are kept. A null source or language is treated as a regular value,
    null labels are ignored, and duplicate rows are all kept or all dropped.
    """
    classifier = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return filter_quality_documents(
        docs, classifier, host=col("source"), path=col("lang")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.8.

    The lowest id is kept exactly once, even if its row is duplicated. Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens.

    Each chunk includes its token `ids`, which `packing.assemble_sequences` combines into one row per sequence.
    Null or empty text yields a single separator, and duplicate rows are packed separately. Only `doc_id` and `text`
    are read.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
