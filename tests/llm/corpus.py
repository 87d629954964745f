"""Small test corpora and reference implementations. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import create_literal_df

DOCUMENTS_DDL = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  WORDS ",
    "nul\x00byte\x1f and no-break space\x85",
    "é İstanbul ΟΔΟΣ ǅ ß ﬁn ▁mark 漢字かな 🚚🚚 �",
    "It's 12.5%, isn't it?! <s> <0x41> <|endoftext|> a<|ENDOFTEXT|>. b.'s",
    "a b a b a b\na b\n\n \na b\na b \n",
]
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = "row id key lot rank block size home host statistics prediction stripe parts paths a.b x`y".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_literal_df(spark, rows, DOCUMENTS_DDL).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a column with the literal 'theirs' for each name in `CONFLICTING_COLUMNS` and `extra_columns`."""
    return df.select(
        "*",
        *(lit("theirs").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the `CONFLICTING_COLUMNS` values are unchanged and that column names are unique, ignoring case."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "theirs"
    }


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    chance: random.Random,
    n_words: int,
    syllables: str = "ta re on is la mu ko sen dor wi pa el",
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    syllable_pool = syllables.split()
    words = [
        "".join(chance.choices(syllable_pool, k=chance.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def junk(chance: random.Random, n_words: int) -> str:
    """Generate low-quality text by applying a randomly chosen corruption to synthetic prose."""
    words = prose(chance, n_words).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(words[:1] * n_words),
    ]
    return chance.choice(variants)


def brute_force_components(
    ids: Sequence, is_linked: Callable[[int, int], bool]
) -> list[tuple[int, object]]:
    """Return each row's degree and the minimum id in its connected component, by comparing all pairs."""
    pairs = [
        pair
        for pair in combinations(range(len(ids)), 2)
        if None not in (ids[pair[0]], ids[pair[1]])
    ]
    edges = [pair for pair in pairs if is_linked(*pair)]
    component_ids = list(ids)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degrees = Counter(node for edge in edges for node in edge)
    return [(degrees[node], component_ids[node]) for node in range(len(ids))]
