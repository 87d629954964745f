"""SentencePiece segmentation sampling (Kudo, "Subword Regularization", 2018) and lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the path weights up to each position,
and backward sampling then draws one path with probability exactly proportional to its weight.

If no piece contains a given pair of adjacent bytes, every path has a boundary between them. Texts are split into
segments at these boundaries. The forward pass runs once per distinct segment in a batch, and sampling is
vectorized over all occurrences. Each random value is a hash of the seed, the row key and the position in the
text, so results are deterministic across batches, tasks and retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import (
    limit_arrow_batch_size,
    pack_row,
    named,
    unpack_with_results,
)

_SPACE_MARK = "▁"
_REPLACEMENT_CHAR = "�".encode()
_ID_BITS = 24


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary stored as UTF-8 bytes and indexed by a trie.

    State 0 is the trie root. `transitions[i]`, encoded as `state * 256 + byte`, leads to state i + 1.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    transitions: pd.Index
    piece_of_state: np.ndarray
    holds_byte_pair: np.ndarray
    leading_space: str

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load the vocabulary from a SentencePiece model, which must have byte fallback enabled.

        Unigram scores are already log-probabilities. BPE scores are only ranks, so probabilities are assigned
        using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(len(model))
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(piece_id) for piece_id in byte_pieces.tolist()):
            raise ValueError("Lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        texts = [
            (
                ""
                if any(check(piece_id) for check in special_checks)
                else model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            )
            for piece_id in ids
        ]
        encoded_pieces = [text.encode() for text in texts]

        transitions = {}
        terminal_pieces = {}
        holds_byte_pair = np.zeros((256, 256), bool)
        for piece_id, encoded_piece in enumerate(encoded_pieces):
            state = 0
            for byte in encoded_piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminal_pieces[state] = piece_id
            for pair in zip(encoded_piece, encoded_piece[1:]):
                holds_byte_pair[pair] = True
        piece_of_state = np.array(
            [-1, *(terminal_pieces.get(state, -1) for state in transitions.values())]
        )
        # Never end a segment before a UTF-8 continuation byte, which would split a character.
        holds_byte_pair[:, 0x80:0xC0] = True
        for byte, piece_id in enumerate(byte_pieces):
            encoded_pieces[piece_id] = bytes([byte])

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.maximum(np.cumsum([bool(text) for text in texts]), 1)
            scores = np.log(weights / weights[[bool(text) for text in texts]].sum())
        return cls(
            pa.array(encoded_pieces, pa.binary()),
            scores,
            np.array([len(text) == 1 for text in texts]),
            byte_pieces,
            pd.Index(list(transitions)),
            piece_of_state,
            holds_byte_pair.ravel(),
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else "",
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each piece in bytes."""
        return arrays.as_numpy(pc.binary_length(self.spellings)).astype(np.int64)


class _Lattice(NamedTuple):
    """Lattice edges grouped by end node. Node n follows byte n - 1, and node 0 is the start of every segment."""

    first_edge: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    chances: np.ndarray


def _build_edges(
    content: np.ndarray, offsets: np.ndarray, vocabulary: PieceVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and piece id of every vocabulary match within a segment.

    Out-of-vocabulary characters fall back to one edge per byte.
    """
    segment_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(len(content))
    states = np.zeros(len(content), np.int64)
    length = 0
    matches = []
    while len(starts):
        states = (
            vocabulary.transitions.get_indexer(states * 256 + content[starts + length])
            + 1
        )
        piece_ids = vocabulary.piece_of_state[states]
        length = length + 1
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((starts[matched], piece_ids[matched]))
        active = np.flatnonzero((states > 0) & (starts + length < segment_ends[starts]))
        starts, states = starts[active], states[active]
    starts, piece_ids = map(np.concatenate, zip(*matches))

    char_indices = np.cumsum(content >> 6 != 0b10)
    in_vocabulary = np.zeros(char_indices[-1] + 1, bool)
    in_vocabulary[char_indices[starts[vocabulary.is_character[piece_ids]]]] = True
    fallback_starts = np.flatnonzero(~in_vocabulary[char_indices])
    return np.append(starts, fallback_starts), np.append(
        piece_ids, vocabulary.byte_pieces[content[fallback_starts]]
    )


def _filter_forward(
    content: np.ndarray, offsets: np.ndarray, vocabulary: PieceVocabulary, alpha: float
) -> _Lattice:
    """Compute each edge's probability conditional on its end node, vectorized over nodes of equal depth."""
    starts, piece_ids = _build_edges(content, offsets, vocabulary)
    lengths = vocabulary.lengths
    depths = np.append(
        0, arrays.expand_spans(np.ones(len(offsets) - 1, np.int64), np.diff(offsets))
    )
    depth_order = np.argsort(depths)
    ranks = np.empty_like(depth_order)
    ranks[depth_order] = np.arange(len(depth_order))
    sorted_edges = np.sort(ranks[starts + lengths[piece_ids]] << _ID_BITS | piece_ids)
    ends = depth_order[sorted_edges >> _ID_BITS]
    piece_ids = sorted_edges & ((1 << _ID_BITS) - 1)
    sources = np.where(depths[ends] > lengths[piece_ids], ends - lengths[piece_ids], 0)

    edge_offsets = np.flatnonzero(np.diff(ends, prepend=0, append=0))
    nodes = ends[edge_offsets[:-1]]
    level_offsets = np.flatnonzero(np.diff(depths[nodes], prepend=0, append=0)).tolist()
    log_forward = np.zeros(len(depths))
    log_weights = alpha * vocabulary.log_probabilities[piece_ids]
    for low, high in zip(level_offsets, level_offsets[1:]):
        edges = slice(edge_offsets[low], edge_offsets[high])
        log_weights[edges] += log_forward[sources[edges]]
        log_forward[nodes[low:high]] = np.logaddexp.reduceat(
            log_weights[edges], edge_offsets[low:high] - edges.start
        )

    probabilities = np.exp(log_weights - log_forward[ends])
    # Each node's last edge absorbs any probability mass lost to rounding.
    probabilities[edge_offsets[1:] - 1] = np.inf
    first_edge = np.zeros(len(depths), np.int64)
    first_edge[nodes] = edge_offsets[:-1]
    return _Lattice(first_edge, piece_ids, sources, probabilities)


def _sample_edges(
    lattice: _Lattice, nodes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    edges = lattice.first_edge[nodes]
    remaining_mass = (
        arrays.splitmix64(seeds) >> np.uint64(11)
    ) * 2.0**-53 - lattice.chances[edges]
    active = np.flatnonzero(remaining_mass >= 0)
    while len(active):
        edges[active] += 1
        remaining_mass[active] -= lattice.chances[edges[active]]
        active = active[remaining_mass[active] >= 0]
    return edges


def sample_ids(
    texts: pa.Array, seeds: np.ndarray, vocabulary: PieceVocabulary, alpha: float
) -> pa.ListArray:
    """Sample one segmentation per text, using that text's 64-bit seed."""
    prefixed_texts = pc.binary_join_element_wise(
        vocabulary.leading_space, texts.cast(pa.string()), ""
    )
    content, offsets = arrays.flatten_bytes(
        pc.if_else(pc.equal(texts, ""), "", prefixed_texts).fill_null("")
    )
    piece_ending_at = np.full(len(content), -1, np.int32)
    if len(content):
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.holds_byte_pair[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.pack_binary_rows(content, boundaries).dictionary_encode()
        distinct_content, distinct_offsets = arrays.flatten_bytes(segments.dictionary)
        lattice = _filter_forward(distinct_content, distinct_offsets, vocabulary, alpha)
        lengths = vocabulary.lengths

        nodes = distinct_offsets[1:][arrays.as_numpy(segments.indices)]
        positions = boundaries[1:]
        base_seeds = np.repeat(
            seeds - offsets[:-1], np.diff(np.searchsorted(boundaries, offsets))
        )
        while len(nodes):
            edges = _sample_edges(
                lattice, nodes, (base_seeds + positions).view(np.uint64)
            )
            piece_ids = lattice.pieces[edges]
            nodes = lattice.sources[edges]
            piece_ending_at[positions - 1] = piece_ids
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            base_seeds = base_seeds[active]
            positions = (positions - lengths[piece_ids])[active]
    ends = np.flatnonzero(piece_ending_at >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(ends, offsets), piece_ending_at[ends], mask=texts.is_null()
    )


def decode_ids(ids: pa.ListArray, vocabulary: PieceVocabulary) -> pa.Array:
    """Decode each list of piece ids to text."""
    flat_ids = ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.spellings))
    )
    encoded_pieces = vocabulary.spellings.take(
        pc.if_else(in_vocabulary, flat_ids, None)
    ).fill_null(_REPLACEMENT_CHAR)
    offsets = arrays.lengths_to_offsets(
        arrays.as_numpy(pc.list_value_length(ids).fill_null(0))
    )
    encoded_texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, encoded_pieces), b""
    ).to_pylist()
    texts = [
        content.decode(errors="replace").removeprefix(vocabulary.leading_space)
        for content in encoded_texts
    ]
    return pa.array(texts, pa.string(), mask=arrays.as_numpy(ids.is_null()))


def sample_segmentations(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    alpha: float = 0.2,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text, sampling a segmentation in proportion to its probability raised to `alpha`.

    Returns the key, `ids` and `lossless` (whether the text round-trips through decoding). No other column is read
    and no shuffle is needed. Use a different `seed` for each epoch. Texts are not normalized, because
    normalization is lossy.

    A null text produces null ids, and an empty text an empty array. Null keys are treated like any other key, and
    duplicate rows get the same ids. Empty input returns no rows.
    """
    key, text = named(key_column), named(text_column)
    texts_df = documents.select(
        key.alias("key"), xxhash64(lit(seed), key).alias("seed"), text.alias("text")
    )
    schema = StructType(
        [
            texts_df.schema["key"],
            *StructType.fromDDL("ids array<int>, lossless boolean"),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_text_slices(batch["text"]):
                keys, seeds, texts = batch[row_slice].columns
                ids = sample_ids(texts, arrays.as_numpy(seeds), vocabulary, alpha)
                lossless = pc.equal(decode_ids(ids, vocabulary), texts).fill_null(True)
                yield pa.record_batch([keys, ids, lossless], schema.names)

    limit_arrow_batch_size(documents.sparkSession)
    return texts_df.mapInArrow(encode, schema).withColumnRenamed("key", key_column)


def decode_segmentations(
    encoded_df: DataFrame, vocabulary: PieceVocabulary, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode `ids_column` and add the result to each row as `text`.

    A null array decodes to null, and control pieces decode to an empty string. Null or out-of-vocabulary ids
    and invalid UTF-8 bytes decode to the Unicode replacement character.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        sizes = arrays.as_numpy(pc.list_value_length(ids).fill_null(0))
        return pa.concat_arrays(
            [
                decode_ids(ids[row_slice], vocabulary)
                for row_slice in arrays.iter_slices(sizes)
            ]
        )

    limit_arrow_batch_size(encoded_df.sparkSession)
    return unpack_with_results(
        encoded_df.select(pack_row(encoded_df), named(ids_column).alias("ids")),
        text=decode("ids"),
    )
