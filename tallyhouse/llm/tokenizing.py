"""Encode full texts as token IDs using a `tokenizers` vocabulary file."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm import arrays

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 200
_PLAIN_STEM = "^[A-Za-zÀ-ÖØ-öø-žЀ-џ]+$"
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = (
    "Two  Words, one\tline.\nÉtÉ!! it's 12.5%, (ABC)*** a&& ΟΔΟΣ? 漢字; x:  y$#"
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes batches of texts within one task, without adding special tokens.

    A tokenizer that lowercases, drops whitespace and splits punctuation from letters encodes a word the same
    way in any context. If a probe text confirms this, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix and token and token.endswith(suffix)) for token in tokens]
        )
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._word_by_word(probe)[0], self._text_by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Null texts produce no tokens."""
        return self._word_by_word(texts) if self.by_word else self._text_by_text(texts)

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(rows), ID_TYPE
        ), arrays.lengths_to_offsets([len(row) for row in rows])

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.split_words(texts)
        segments = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        ids, offsets = self._recall(arrays.as_numpy(segments.dictionary).tolist())
        ids, offsets = _take_rows(ids, offsets, arrays.as_numpy(segments.indices))
        ids, offsets = _take_rows(ids, offsets[::2], words.codes)
        return ids, offsets[words.offsets]

    def _recall(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._remembered) > MAX_CACHED_WORDS:
            self._remembered.clear()
        encoded = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for is_alpha in (True, False):
            indices = [i for i in cache_misses if words[i].isalpha() == is_alpha]
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch = indices[start : start + _WORDS_PER_CALL]
                for i, ids in zip(
                    batch, self._encode_words([words[i] for i in batch], is_alpha)
                ):
                    encoded[i] = self._remembered[words[i]] = ids
        content, offsets = arrays.flatten_bytes(pa.array(encoded, pa.binary()))
        return content.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _encode_words(self, words: list[str], is_alpha: bool) -> list[bytes]:
        """Encode each word. Alphabetic words are split at end-of-word tokens, at half the cost of offset tracking."""
        ends = ()
        if is_alpha:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            ends = np.searchsorted(encoding.word_ids, range(len(words)), "right")
        packed = ids.tobytes()
        bounds = [0, *(ends * ID_TYPE.itemsize).tolist()]
        return [packed[start:end] for start, end in zip(bounds, bounds[1:])]


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into an ASCII-lowercased alphabetic stem and trailing punctuation, or else the word and ''."""
    content, offsets = arrays.flatten_bytes(words)
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    has_plain_stem = arrays.as_numpy(pc.match_substring_regex(stems, _PLAIN_STEM))
    split_offsets = np.repeat(offsets, 2)[1:]
    split_offsets[1::2] = np.where(
        has_plain_stem,
        offsets[:-1] + arrays.as_numpy(pc.binary_length(stems)),
        offsets[1:],
    )
    segments = arrays.pack_binary_rows(content, split_offsets).view(pa.string())
    return pc.if_else(np.repeat(has_plain_stem, 2), pc.ascii_lower(segments), segments)


def _take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)[row_indices]
    return values[
        arrays.expand_spans(offsets[row_indices], lengths)
    ], arrays.lengths_to_offsets(lengths)
