"""Sequence packing for LLM training. Only documents longer than one sequence are split."""

from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import (
    limit_arrow_batch_size,
    pack_row,
    named,
    unpack_with_results,
)
from tallyhouse.llm.memory import releasing
from tallyhouse.llm.packing_plan import PackingPattern, plan_sequences
from tallyhouse.llm.tokenizing import TextEncoder
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.storage.scratch import materialize


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    separator_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `separator_id`, and split it into chunks of at most `capacity` tokens.

    Returns the id, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (binary, little-endian uint32). No other input column is read. A null or empty text produces one chunk
    containing only the separator. Duplicate rows produce duplicate chunks.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts_df = documents.select(
        named(id_column).alias("id"), named(text_column).alias("text")
    )
    schema = StructType(
        [
            texts_df.schema["id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )

    @releasing
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_definition)
        for batch in batches:
            for row_slice in arrays.iter_text_slices(
                batch["text"], 2 * arrays.SLICE_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                token_counts = np.diff(offsets) + 1
                chunk_offsets = arrays.lengths_to_offsets(-(-token_counts // capacity))
                doc_indices = arrays.offsets_to_row_indices(chunk_offsets)
                chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
                lengths = np.minimum(
                    token_counts[doc_indices] - chunk_indices * capacity, capacity
                )
                packed_ids = arrays.pack_binary_rows(
                    np.insert(ids, offsets[1:], separator_id),
                    arrays.lengths_to_offsets(lengths),
                )
                span_columns = [
                    chunk_indices.astype(np.int32),
                    chunk_indices * capacity,
                    lengths,
                ]
                yield pa.record_batch(
                    [
                        batch["id"][row_slice].take(doc_indices),
                        *span_columns,
                        packed_ids,
                    ],
                    schema.names,
                )

    limit_arrow_batch_size(documents.sparkSession)
    return texts_df.mapInArrow(chunk_batches, schema).withColumnRenamed("id", id_column)


def _compute_placements(
    patterns: list[PackingPattern],
) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """Return the rank ranges assigned to each pattern, grouped by chunk length.

    Each range is (first rank, first sequence id, chunks per sequence, token offset).
    """
    runs_by_length = {}
    next_rank = {}
    first_sequence = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, group in groupby(lengths):
            chunks_per_sequence = len(list(group))
            runs_by_length.setdefault(length, []).append(
                (next_rank.get(length, 0), first_sequence, chunks_per_sequence, offset)
            )
            next_rank[length] = next_rank.get(length, 0) + chunks_per_sequence * repeats
            offset += chunks_per_sequence * length
        first_sequence += repeats
    return list(runs_by_length.items())


def _rank_within_length(chunks_df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` among the materialized chunks of each length.

    Chunks are ranked within their source partition (`stripe`), then offset by the cumulative count of preceding
    partitions. This avoids skew: even the most common length is spread over as many tasks as the input was.
    """
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("stripe")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        chunks_df.groupBy("length", "stripe")
        .count()
        .select(
            "length",
            "stripe",
            nvl(F.sum("count").over(preceding_window), lit(0)).alias("stripe_start"),
        )
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "stripe").orderBy("serial")
    )
    return chunks_df.join(offsets_df, ["length", "stripe"]).withColumn(
        "rank", col("stripe_start") + local_rank - 1
    )


def pack_pieces(
    chunks_df: DataFrame, *, capacity: int = 2048, length_column: str = "length"
) -> DataFrame:
    """Bin-pack chunks contiguously into sequences, adding `sequence_id` and `offset` to every row.

    Exact fits of up to four chunks are packed first, and the rest use best-fit decreasing. Only the length
    histogram is collected and only the plan is broadcast; both are bounded by `capacity`. Chunks of equal length,
    including duplicate rows, are assigned in input order.

    Rows whose length is null, below 1 or above `capacity` get a null `sequence_id` and `offset`. Empty input
    returns no rows. Output columns overwrite input columns with the same name.
    """
    length = named(length_column).cast("long")
    materialized_df = materialize(
        chunks_df.select(
            pack_row(chunks_df),
            when(length.between(1, capacity), length).otherwise(0).alias("length"),
            spark_partition_id().alias("stripe"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    length_counts = dict(
        materialized_df.filter("length > 0").groupBy("length").count().collect()
    )
    plan_df = create_literal_df(
        chunks_df.sparkSession,
        _compute_placements(plan_sequences(length_counts, capacity)),
        "length long, runs array<struct<first_rank: long, first_sequence: long, each: long, offset: long>>",
    )
    assigned_df = (
        _rank_within_length(materialized_df)
        .join(broadcast(plan_df), "length", "left")
        .withColumn(
            "run",
            expr("try_element_at(filter(runs, run -> run.first_rank <= rank), -1)"),
        )
    )
    return unpack_with_results(
        assigned_df,
        sequence_id=expr("run.first_sequence + (rank - run.first_rank) DIV run.each"),
        offset=expr("run.offset + (rank - run.first_rank) % run.each * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its chunks' concatenated binary `ids` and their `lengths`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (a, b) -> concat(a, b)) AS ids",
            "pieces.length AS lengths",
        )
    )
