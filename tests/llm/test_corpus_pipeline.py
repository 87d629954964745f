"""Tests for the pipeline from documents to packed sequences, using a synthetic corpus with injected bad records."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.jobs import PACKING_TOKENIZER, read_table
from tallyhouse.llm.packing import assemble_sequences
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.storage.scratch import materialize
from tests.llm.corpus import make_documents_df, junk, prose
from tests.support.compare import rows_of

SYLLABLES = {
    "en": "th e an ing sh wi ow ly of ck",
    "fr": "eau é qu oi le ç ai eur de ou",
}


def write_tables(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, lang, "site" if doc_id % 2 else None, text and len(text))
        for doc_id, text, lang in docs
    ]
    docs_df = create_literal_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_its_bad_records_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = [*SYLLABLES] * 40
    clean_docs = [
        (doc_id, prose(rng, rng.randint(60, 300), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    clean_docs.append((80, prose(rng, 3_000, SYLLABLES["en"]), None))
    bad_docs_by_stage = [
        [(100, None, "en"), (101, "12 34 --", None)],
        [(doc_id, junk(rng, 100), "en") for doc_id in range(200, 240)],
        [
            (300, clean_docs[0][1], "en"),
            (301, f"{clean_docs[80][1]} Thean.", "en"),
            clean_docs[1],
        ],
    ]
    labels = [(doc_id, 1) for doc_id in range(60)] + [
        (doc_id, 0) for doc_id in range(200, 230)
    ]
    data_dir = write_tables(spark, tmp_path, sum(bad_docs_by_stage, clean_docs), labels)

    docs_df = input_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for n_completed, (_, stage) in enumerate(filter_stages, start=1):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(rows_of(docs_df, "doc_id", "text", "lang")) == sorted(
            sum(bad_docs_by_stage[n_completed:], clean_docs)
        )
    assert sorted(
        rows_of(pack(spark, docs_df, data_dir).filter("piece = 0"), "doc_id")
    ) == [(doc_id,) for doc_id in range(81)]


def test_packing_stage_returns_training_tokens(spark, tmp_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    texts = [prose(rng, n_words) for n_words in (5, 80, 3_000)]
    packed_df = materialize(
        corpus_pipeline.pack_sequences(
            spark, make_documents_df(spark, list(enumerate(texts))), str(tmp_path)
        )
    )
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    tokens_by_doc = [[] for _ in texts]
    for piece in packed_df.sort("doc_id", "piece").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
