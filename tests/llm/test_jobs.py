"""Tests that run the jobs with production settings on the sample tables and compare with reference implementations."""

import html
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import definitions, jobs
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import split_words
from tests.support.compare import assert_matches, assert_same_rows, connect, rows_of


@pytest.fixture(scope="module")
def tables(sample_dir):
    return connect(sample_dir)


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return dict(
        tables.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


def test_duplicate_embeddings_match_reference_sql(spark, sample_dir, tables):
    expected = tables.sql(definitions.DUPLICATE_EMBEDDINGS_SQL).to_arrow_table()
    assert_matches(jobs.duplicate_embeddings(spark, sample_dir), expected)


def test_similar_documents_match_reference_sql(spark, sample_dir, tables):
    expected = tables.sql(definitions.SIMILAR_DOCUMENTS_SQL).to_arrow_table()
    assert expected["component_id"] != expected["doc_id"]
    assert_matches(jobs.similar_documents(spark, sample_dir), expected)


def test_sentencepiece_decodes_sampled_pieces_to_original_text(
    spark, sample_dir, texts
):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(jobs.PIECE_MODEL))
    sampled = rows_of(jobs.sampled_pieces(spark, sample_dir), "doc_id", "ids")
    assert {
        doc_id: model.decode(token_ids) if token_ids else ""
        for doc_id, token_ids in sampled
    } == texts


def test_page_texts_match_article_element_blocks(spark, sample_dir, tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block.replace("<br>", " "))).split()
            for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    expected = [
        (page_id, extract_article(page))
        for page_id, page in tables.sql("SELECT page_id, html FROM pages").fetchall()
    ]
    assert_same_rows(
        rows_of(jobs.page_texts(spark, sample_dir), "page_id", "text"), expected
    )


def test_identifies_languages_of_held_out_documents(spark, sample_dir, tables):
    labels = dict(tables.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = rows_of(
        jobs.document_languages(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        np.mean([labels[doc_id] == language for doc_id, language in predictions])
        >= 0.97
    )


def test_packing_preserves_tokens_and_nearly_fills_sequences(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, piece_index, piece_index * 2048, len(piece), zlib.crc32(piece))
            )
    packed_df = jobs.packed_documents(spark, sample_dir)
    assert_same_rows(
        rows_of(packed_df, "doc_id", "piece", "start", "length", "ids_crc32"), expected
    )

    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        rows_of(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 2048 + 1
    )


def test_shards_contain_each_document_once_in_contiguous_slots(
    spark, sample_dir, texts
):
    assignments = sorted(
        rows_of(
            jobs.document_shards(spark, sample_dir),
            "shard",
            "slot",
            "doc_id",
            "size",
            "text_crc32",
        )
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[2:] for row in assignments], expected)
    slots_by_shard = {
        shard: [row[1] for row in rows]
        for shard, rows in groupby(assignments, key=lambda row: row[0])
    }
    assert slots_by_shard == {
        shard: list(range((len(texts) + 7 - shard) // 8)) for shard in range(8)
    }


def test_rule_verdicts_use_full_text_statistics(spark, sample_dir, texts):
    def compute_stats(text: str) -> tuple:
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeated = len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
            words
        ) < 50 or 2 * n_repeated > len(words)
        return (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
            failed,
        )

    result_df = jobs.rule_verdicts(spark, sample_dir)
    assert_same_rows(
        rows_of(result_df.drop("kept", "quality")),
        [(doc_id, *compute_stats(text)) for doc_id, text in texts.items()],
    )
    assert result_df.filter("kept AND base_failed").isEmpty()
