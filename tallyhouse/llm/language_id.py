"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the full text.
SVMs within a family are trained only on that family's texts, so they learn to separate closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import pack_row, named, make_text_udf, unpack_with_results
from tallyhouse.operators.frames import create_literal_df, repartition_for_fanout
from tallyhouse.operators.ordering import top_per_group
from tallyhouse.storage.scratch import materialize

UNDETERMINED = "und"
# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
# The model is sent to every task. This limit caps its weights at 64 MB.
MAX_SVMS = 2048

_LETTER = r"\p{L}"
_FEATURE_HASH_BITS = 13
_N_FEATURES = 1 << _FEATURE_HASH_BITS
_NGRAM_SIZES = (2, 3, 4)
_ROWS_PER_SLICE = 256
_BYTES_PER_STEP = 2 * arrays.SLICE_BYTES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SVM_COST = 10.0
_MAX_EPOCHS, _TOLERANCE = 30, 0.05
# Sigmoid scale for converting a margin to a confidence: 0 maps to 0.5, and the training target of 1 maps to 0.98.
_MARGIN_SCALE = 4.0


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's n-gram counts, ignoring case, digits and punctuation."""
    content, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_letter = (content >= 128) | ((content >= ord("a")) & (content <= ord("z")))
    content = np.where(is_letter, content, np.uint8(0))
    # Zero-pad each text so that n-grams do not span adjacent texts.
    padding = max(_NGRAM_SIZES) - 1
    content = np.insert(content, np.repeat(offsets, padding), 0)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_HASH_BITS,
        np.diff(offsets) + padding,
    )

    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    for start in range(0, len(row_offsets), _BYTES_PER_STEP):
        window = content[start : start + _BYTES_PER_STEP + padding].astype(np.uint32)
        ngrams = window[padding:]
        for size in _NGRAM_SIZES:
            ngrams = (ngrams << np.uint32(8)) | window[padding - size + 1 : 1 - size]
            buckets = ngrams * (_HASH_MULTIPLIER + np.uint32(2 * size)) >> np.uint32(
                32 - _FEATURE_HASH_BITS
            )
            counts += np.bincount(
                row_offsets[start : start + _BYTES_PER_STEP] + buckets,
                minlength=len(counts),
            )
    counts = counts.reshape(len(texts), _N_FEATURES)
    # All-zero n-grams hash to the first feature and carry no language signal.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


_SPARSE_ENTRY = np.dtype([("feature", "<u2"), ("value", "<f2")])


def _extract_sparse_features(texts: pa.Array) -> pa.Array:
    dense = _extract_features(texts)
    rows, features = np.nonzero(dense)
    entries = np.rec.fromarrays([features, dense[rows, features]], dtype=_SPARSE_ENTRY)
    return arrays.pack_binary_rows(
        entries.view(np.uint32), np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with balanced class weights using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lot", "ascending"), ("side", "ascending")])
    content, offsets = arrays.flatten_bytes(examples["features"].combine_chunks())
    entries = content.view(_SPARSE_ENTRY)
    ends = offsets[1:-1] // _SPARSE_ENTRY.itemsize
    features = np.split(entries["feature"], ends)
    values = np.split(entries["value"].astype(np.float32), ends)
    labels = arrays.as_numpy(examples["side"])
    upper_bounds = _SVM_COST / (1 + labels * labels.mean())
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            negative_gradient = 1 - labels[i] * (weights[features[i]] @ values[i])
            step = min(max(negative_gradient, -duals[i]), upper_bounds[i] - duals[i])
            if step:
                duals[i] += step
                weights[features[i]] += step * labels[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


@dataclass(frozen=True)
class _OneVsOneStage:
    """A classifier over `n_options` classes, with one SVM per class pair, in order from index `first_machine`."""

    n_options: int
    first_machine: int

    def decide(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the largest minimum pairwise margin (first on ties) and that margin's confidence."""
        pairs = list(combinations(range(self.n_options), 2))
        margins = (
            weights[self.first_machine : self.first_machine + len(pairs)] @ features.T
        )
        min_margins = np.full((self.n_options, len(features)), np.inf)
        for (i, j), margin in zip(pairs, margins):
            min_margins[i], min_margins[j] = np.minimum(
                min_margins[i], margin
            ), np.minimum(min_margins[j], -margin)
        return min_margins.argmax(axis=0), 1 / (
            1 + np.exp(-_MARGIN_SCALE * min_margins.max(axis=0))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: its languages grouped by family, and one row of weights per pair in `_one_vs_one_pairs`."""

    families: tuple[tuple[str, ...], ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted `language` and `score` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            has_letter = arrays.as_numpy(pc.match_substring_regex(texts, _LETTER))
            family_ids, family_scores = _OneVsOneStage(len(self.families), 0).decide(
                features, self.weights
            )
            svm_offset = len(self.families) * (len(self.families) - 1) // 2
            for family_id, members in enumerate(self.families):
                rows = np.flatnonzero(has_letter & (family_ids == family_id))
                member_ids, member_scores = _OneVsOneStage(
                    len(members), svm_offset
                ).decide(features[rows], self.weights)
                languages[rows], scores[rows] = (
                    np.array(members, object)[member_ids],
                    family_scores[rows] * member_scores,
                )
                svm_offset += len(members) * (len(members) - 1) // 2
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["language", "score"]
        )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    family_by_language = {
        language: members for members in families.values() for language in members
    }
    groups = {
        tuple(
            sorted(set(family_by_language.get(language, [language])) & set(languages))
        )
        for language in languages
    }
    return tuple(sorted(groups))


def _one_vs_one_pairs(
    families: Sequence[Sequence[str]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each SVM's positive and negative languages: family pairs first, then pairs within each family."""
    language_pairs = [
        ([first], [second])
        for members in families
        for first, second in combinations(members, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _build_training_examples(
    labelled: DataFrame, sample: DataFrame, class_pairs: list, max_per_class: int
) -> DataFrame:
    """Return the `features` and class label (`side`) of the training examples for each SVM (`machine`).

    A class with several languages samples from them round-robin.
    """
    svm_labels = create_literal_df(
        labelled.sparkSession,
        [
            (language, svm_id, label)
            for svm_id, class_pair in enumerate(class_pairs)
            for label, members in zip((1, -1), class_pair)
            for language in members
        ],
        "lang string, machine int, side int",
    )
    assignments = top_per_group(
        sample.join(broadcast(svm_labels), "lang"),
        ["machine", "side"],
        ["turn", "lang"],
        max_per_class,
    )
    hash_cutoffs = sample.groupBy("lang").agg(F.max("lot").alias("last_lot"))
    featurize = make_text_udf(_extract_sparse_features, "binary", _ROWS_PER_SLICE)
    return (
        labelled.join(broadcast(hash_cutoffs), "lang")
        .filter("lot <= last_lot")
        .dropDuplicates(["lang", "lot"])
        .select("lang", "lot", featurize("text").alias("features"))
        .join(assignments, ["lang", "lot"])
    )


def train_language_identifier(
    documents: DataFrame,
    *,
    examples_per_side: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Fit each SVM in its own task, using at most `examples_per_side` distinct texts per class.

    Sampling is based on the text hash, so it is independent of partitioning and duplicates count once.
    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = documents.select(
        named(language_column).alias("lang"), named(text_column).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    labelled = labelled.withColumn("lot", xxhash64("text"))
    sampled_hashes = top_per_group(
        labelled.select("lang", "lot").distinct(), ["lang"], ["lot"], examples_per_side
    )
    sample = materialize(sampled_hashes.withColumnRenamed("position", "turn"))
    # Limit the languages collected: any more would exceed MAX_SVMS and be rejected below.
    language_groups = _group_by_family(
        [row.lang for row in sample.filter("turn = 1").take(MAX_SVMS + 2)], families
    )
    class_pairs = _one_vs_one_pairs(language_groups)
    if len(class_pairs) > MAX_SVMS:
        raise ValueError(
            f"These languages need {len(class_pairs)} machines or more; group them into families"
        )

    examples = _build_training_examples(
        labelled, sample, class_pairs, examples_per_side
    )
    fitted_svms = (
        repartition_for_fanout(examples, "machine")
        .groupBy("machine")
        .applyInArrow(_fit_svm, "machine int, weights binary")
    )
    weight_bytes = b"".join(weights for _, weights in sorted(fitted_svms.collect()))
    return LanguageIdentifier(
        language_groups,
        np.frombuffer(weight_bytes, np.float32).reshape(len(class_pairs), _N_FEATURES),
    )


def _predict_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text_column: str
) -> DataFrame:
    predict_udf = make_text_udf(
        identifier.predict, "language string, score double", _ROWS_PER_SLICE
    )
    return documents.select(
        pack_row(documents), predict_udf(named(text_column)).alias("prediction")
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` to every row, in one pass and without a shuffle.

    The score, from 0 to 1, is the product of the two stages' confidences. Texts that are null or have no
    letters get `und` and 0, as do all texts if the model has no languages. Ties are broken alphabetically.
    Texts are never truncated, and duplicate rows each get a prediction. Empty input returns no rows.
    Output columns overwrite input columns with the same name.
    """
    predictions = _predict_languages(documents, identifier, text_column)
    return unpack_with_results(
        predictions, lang_pred=col("prediction.language"), score=col("prediction.score")
    )


def filter_identified_documents(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score` and is in `languages`, if given.

    A model with no languages cannot score texts, so unless `languages` is given it only drops those with no letters.
    """
    if not identifier.families and languages is None:
        return documents.filter(named(text_column).rlike(_LETTER))
    language = col("prediction.language")
    language_filter = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    predictions = _predict_languages(documents, identifier, text_column)
    return unpack_with_results(
        predictions.filter(language_filter & (col("prediction.score") >= min_score))
    )
