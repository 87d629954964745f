"""Jobs that run the operators with production settings, given a Spark session and a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `embeddings` (vec_id,
embedding, label) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, size

from tallyhouse.llm import packing
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.language_id import identify_languages, train_language_identifier
from tallyhouse.llm.piece_sampling import PieceVocabulary, sample_segmentations
from tallyhouse.llm.quality_classifier import score_quality, train_quality_classifier
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.tokenizing import get_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample one SentencePiece segmentation per document and validate it by decoding."""
    vocabulary = PieceVocabulary.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = sample_segmentations(
        read_table(spark, data_dir, "documents"), vocabulary, seed=seed
    )
    return encoded.withColumn("n_pieces", size("ids"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links and connected components among same-label vectors with a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, label_column="label"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so source and language serve as the host and path."""
    documents = read_table(spark, data_dir, "documents")
    classifier = train_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    )
    return score_quality(
        documents, classifier, host=col("source"), path=col("lang"), keep=["doc_id"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    identifier = train_language_identifier(documents.filter("NOT held_out"))
    return identify_languages(documents, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Shuffle texts into shards with equal row counts and return each text's post-shuffle position, size and checksum."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", coalesce("text", lit("")).alias("text")
    )
    return shuffle_into_shards(
        documents, n_shards, ["doc_id", "text"], seed=seed
    ).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # When balancing by exact row count, adding a shard reassigns rows across all shards.
        lit(None).cast("int").alias("grown_shard"),
    )


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position, `ids` and their checksum."""
    chunks = packing.tokenize_and_chunk(
        documents, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_manifest` for all documents, keeping the checksum but not the token ids."""
    manifest = packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return manifest.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the weakly supervised quality rules and return the result for each document."""
    results, _ = apply_quality_rules(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "quality")
