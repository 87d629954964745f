"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
import re

from pyspark.sql.functions import col

from tallyhouse.llm.chat_layouts import (
    TURNS_TYPE,
    Layout,
    Turn,
    TurnList,
    collect_turns,
    to_canonical_turns,
)
from tallyhouse.llm.chat_template import format_turns, parse_turns, extract_loss_texts
from tallyhouse.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.compare import rows_of

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def make_records_df(spark, values):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return create_literal_df(spark, zip(texts), "record string")


def test_all_layouts_normalize_to_same_turns(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    multipart = [
        {"content": [{"type": "text", "text": "H"}, {"text": "i"}], "role": "user"},
        messages[1],
    ]
    cases = [
        ("messages", {"messages": messages}),
        (
            "messages",
            {"prompt": "ignored", "meta": {"tags": [1]}, "messages": multipart},
        ),
        (
            "speakers",
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Hello"},
                ]
            },
        ),
        ("turns", {"turns": [{"role": role, "text": text} for role, text in EXCHANGE]}),
        ("instruction", {"instruction": "Hi", "input": "", "output": "Hello"}),
        ("instruction_response", {"instruction": "Hi", "response": "Hello"}),
        ("prompt", {"completion": "Hello", "prompt": "Hi", "system": None}),
        ("prompt_response", {"prompt": "Hi", "response": "Hello"}),
        ("question", {"question": "Hi", "answer": "Hello"}),
    ]
    result_df = to_canonical_turns(
        make_records_df(spark, [record for _, record in cases])
    )
    assert rows_of(result_df, "layout", "turns") == [
        (layout, EXCHANGE) for layout, _ in cases
    ]


def test_handles_optional_null_and_unknown_fields(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": [{"role": None, "content": "x"}, {"role": "tool"}, None]},
        *(
            {"messages": "no list"},
            {"messages": []},
            {"prompt": "alone"},
            [1],
            "{broken",
            "",
            None,
        ),
    ]
    assert rows_of(to_canonical_turns(make_records_df(spark, records)), "turns") == [
        ([("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],),
        ([("", "x"), ("tool", ""), ("", "")],),
        *[(None,)] * 7,
    ]


def test_fingerprint_depends_only_on_nested_field_paths(spark):
    records = [{"a": [{"b": 1}], "c": 2}, {"c": "x", "a": [{"b": None}, {"b": 5}]}]
    records += [{"a": [{"d": 1}], "c": 2}, {"a": {"b": 1}, "c": 2}]
    first, same_paths, *others = rows_of(
        to_canonical_turns(make_records_df(spark, records)), "fingerprint"
    )
    assert first == same_paths and len({first, *others}) == 3


def test_supports_custom_layouts_and_struct_records(spark):
    replies = TurnList("case.notes", "by.kind", "body", {"a": "assistant"})
    ticket_layout = Layout("ticket", [Turn("user", "case.opening"), replies])
    notes_expr = "array(struct(struct('a' AS kind) AS by, 'Hello' AS body)) AS notes"
    df = spark.sql(
        f"SELECT struct(struct('Hi' AS opening, {notes_expr}) AS `case`) AS record"
    )
    assert rows_of(
        to_canonical_turns(df, layouts=[ticket_layout]), "layout", "turns"
    ) == [("ticket", EXCHANGE)]


def test_template_delimits_turns_and_marks_assistant_loss_spans(spark):
    df = create_literal_df(
        spark, [(EXCHANGE,), ([(None, None)],), ([],), (None,)], f"turns {TURNS_TYPE}"
    )
    assert rows_of(format_turns(df), "formatted", "loss_spans") == [
        (
            "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n",
            [(52, 5)],
        ),
        ("<|im_start|>\n<|im_end|>\n", []),
        ("", []),
        (None, None),
    ]


def test_template_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(0)
    pieces = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        ">",
        "\\",
        "n",
        "\n",
        "🚚",
        " ",
        "\ufeff",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(pieces, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["assistant", "user", fuzz_text()]), fuzz_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    chats += [[("assistant", "<|long " * 300_000)], EXCHANGE * 20_000]
    formatted_df = format_turns(
        create_literal_df(spark, zip(chats), f"turns {TURNS_TYPE}")
    )
    text_col = col("formatted")
    actual = rows_of(
        formatted_df.select(
            text_col,
            parse_turns(text_col),
            extract_loss_texts(text_col, col("loss_spans")),
        )
    )
    for turns, (rendered, parsed_turns, loss_texts) in zip(chats, actual, strict=True):
        assert rendered.count("<|") == 2 * len(turns) and parsed_turns == turns
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_collect_turns_orders_rows_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 0, None, None), *[(None, 0, "user", "stray")] * 2]
    df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    assert rows_of(
        collect_turns(with_conflicting_columns(df, "turns")).orderBy("conv_id")
    ) == [
        *[(None, [("user", "stray")])] * 2,
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]),
    ]
    assert collect_turns(df.limit(0)).collect() == []


def test_formatting_avoids_python_udfs_and_shuffles_and_preserves_other_columns(
    spark, plan_of
):
    df = spark.range(2).selectExpr(
        "to_json(struct(id AS prompt, id AS completion)) AS record"
    )
    formatted_df = format_turns(
        to_canonical_turns(with_conflicting_columns(df, "Turns", "formatted"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(formatted_df))
    assert_conflicting_columns_preserved(formatted_df)
    assert format_turns(to_canonical_turns(make_records_df(spark, []))).collect() == []
