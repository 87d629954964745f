"""Language-agnostic text statistics, computed in a single pass over the full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import make_text_udf

SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = ".,;:!?\"'()«»“”„’¿¡"
_SENTENCE_ENDS = b".!?\"')"

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_plain_words": "words of letters only, apart from punctuation around them",
    "n_short_words": "lower-case plain words of up to three letters, which are mostly function words",
    "n_shouted_words": "upper-case words of two or more characters",
    "n_exclamations": "words that end in an exclamation mark",
    "n_distinct_words": "different words",
    "n_stutters": "words equal to the one before",
    "n_repeat_words": "words in 3-word windows that occur twice or more, the first occurrence included",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_ended_lines": "lines that end like a sentence",
}


def _word_counts(words: arrays.DictionaryEncodedParts) -> dict[str, np.ndarray]:
    """Sum the word-level statistics for each text, evaluating each distinct word only once."""
    content, offsets = arrays.flatten_bytes(words.vocabulary)
    trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    trimmed_length = arrays.as_numpy(pc.utf8_length(trimmed))
    is_alpha = arrays.as_numpy(pc.utf8_is_alpha(trimmed))
    per_word = {
        "word_chars": arrays.as_numpy(pc.utf8_length(words.vocabulary)),
        "n_symbols": arrays.row_sums(
            np.isin(np.arange(256), list(SYMBOLS))[content], offsets
        ),
        "n_plain_words": is_alpha,
        "n_short_words": is_alpha
        & (trimmed_length <= 3)
        & arrays.as_numpy(pc.utf8_is_lower(trimmed)),
        "n_shouted_words": (trimmed_length > 1)
        & arrays.as_numpy(pc.utf8_is_upper(trimmed)),
        "n_exclamations": arrays.as_numpy(pc.ends_with(words.vocabulary, "!")),
    }
    return {
        name: arrays.row_sums(values[words.codes], words.offsets)
        for name, values in per_word.items()
    }


def _distinct_counts(parts: arrays.DictionaryEncodedParts) -> np.ndarray:
    distinct_keys = arrays.sorted_distinct(
        arrays.offsets_to_row_indices(parts.offsets) << 32 | parts.codes
    )
    return np.diff(np.searchsorted(distinct_keys, np.arange(len(parts.offsets)) << 32))


def _repetition_counts(words: arrays.DictionaryEncodedParts) -> dict[str, np.ndarray]:
    codes = words.codes
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    base = len(words.vocabulary)
    equals_previous = np.zeros(len(codes), bool)
    equals_previous[1:] = (codes[1:] == codes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )

    # Build collision-free trigram IDs one word at a time, pruning early when the leading bigram is unique.
    starts = np.flatnonzero(row_indices[2:] == row_indices[:-2])
    ids = row_indices[starts] * base + codes[starts]
    for shift in (1, 2):
        _, ids, counts = np.unique(
            ids * base + codes[starts + shift], return_inverse=True, return_counts=True
        )
        is_repeated = counts[ids] > 1
        starts = starts[is_repeated]
        ids = ids[is_repeated]
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[np.add.outer(starts, np.arange(3))] = True
    return {
        "n_stutters": arrays.row_sums(equals_previous, words.offsets),
        "n_repeat_words": arrays.row_sums(in_repeated_trigram, words.offsets),
    }


def _line_counts(lines: arrays.DictionaryEncodedParts) -> dict[str, np.ndarray]:
    content, offsets = arrays.flatten_bytes(pc.ascii_rtrim_whitespace(lines.vocabulary))
    ends_sentence = np.isin(content[offsets[lines.codes + 1] - 1], list(_SENTENCE_ENDS))
    return {
        "n_lines": np.diff(lines.offsets),
        "n_dup_lines": np.diff(lines.offsets) - _distinct_counts(lines),
        "n_ended_lines": arrays.row_sums(ends_sentence, lines.offsets),
    }


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = arrays.split_words(texts)
    counts = {
        "n_words": np.diff(words.offsets),
        "n_distinct_words": _distinct_counts(words),
    }
    counts |= (
        _word_counts(words)
        | _repetition_counts(words)
        | _line_counts(arrays.split_lines(texts))
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct column of all `STATISTICS`. Every count is 0 for null or blank text."""
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)
