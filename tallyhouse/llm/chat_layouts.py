"""Normalise chat records of different layouts into canonical turns, using only built-in SQL functions.

Datasets store the same conversation as `messages`, as `instruction` and `output`, as `prompt` and `completion`
and so on, often within one table. The nested field paths of each record are hashed into a fingerprint, which
selects a declarative mapping. To support another layout, define it as a `Layout`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    nullif,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import pack_row, named, unpack_with_results

TURNS_TYPE = "array<struct<role: string, text: string>>"
PATH_DEPTH = 4


def _extract_text(record: Column, path: str) -> Column:
    """Extract a field as a string. If it is an array of content parts, concatenate their `text` fields."""
    parts = try_variant_get(record, f"$.{path}", "array<struct<text: string>>")["text"]
    return coalesce(
        array_join(parts, ""), try_variant_get(record, f"$.{path}", "string")
    )


@dataclass(frozen=True)
class Turn:
    """Maps the field `path` to one turn with a fixed role, appending a non-empty `addition` field after a blank line.

    An `optional` turn is omitted when empty, and its field is not required to match the layout.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain to match this turn."""
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        """Return an array containing this turn, or an empty array if the turn is omitted."""
        text = coalesce(_extract_text(record, self.path), lit(""))
        if self.addition:
            text = concat_ws(
                "\n\n", text, nullif(_extract_text(record, self.addition), lit(""))
            )
        turn_array = array(struct(lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class TurnList:
    """Maps each element of the array `path` to a turn. Roles missing from the `roles` mapping are left unchanged."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths a record must contain to match this turn list."""
        return [f"{self.path}[].{name}" for name in (self.role_field, self.text_field)]

    def turns(self, record: Column) -> Column:
        """Return an array with one canonical turn per list element."""

        def to_turn(element: Column) -> Column:
            role = coalesce(
                try_variant_get(element, f"$.{self.role_field}", "string"), lit("")
            )
            if self.roles:
                role_map = map_from_arrays(
                    lit(list(self.roles)), lit(list(self.roles.values()))
                )
                role = coalesce(role_map[role], role)
            return struct(
                role.alias("role"),
                coalesce(_extract_text(element, self.text_field), lit("")).alias(
                    "text"
                ),
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat record schema, defined as an ordered sequence of field-to-turn mappings."""

    name: str
    parts: Sequence[Turn | TurnList]

    def required_paths(self) -> list[str]:
        """Return the sorted field paths a record must contain to match this layout."""
        return sorted({path for part in self.parts for path in part.required_paths()})


_SYSTEM = Turn("system", "system", optional=True)
# Common chat dataset layouts. The first one that matches a record is used.
LAYOUTS = (
    Layout("messages", [_SYSTEM, TurnList("messages", "role", "content")]),
    Layout(
        "speakers",
        [
            _SYSTEM,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout("turns", [TurnList("turns", "role", "text")]),
    Layout(
        "instruction",
        [_SYSTEM, Turn("user", "instruction", "input"), Turn("assistant", "output")],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")]
    ),
    Layout(
        "prompt_response",
        [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [_SYSTEM, Turn("user", "question", "context"), Turn("assistant", "answer")],
    ),
)


def extract_field_paths(variant_column: str, depth: int = PATH_DEPTH) -> Column:
    """Return the sorted field paths of a variant column, such as `messages[].role`. Each field or `[]` is one level."""
    children_sql = """coalesce(
        transform(map_entries(try_cast(node.value AS map<string, variant>)),
                  entry -> struct(concat_ws('.', node.path, entry.key) AS path, entry.value AS value)),
        transform(try_cast(node.value AS array<variant>), value -> struct(concat(node.path, '[]') AS path, value)),
        array())"""
    return expr(
        f"""reduce(
            sequence(1, {depth}),
            CAST(struct(array(struct(NULL, {variant_column})), array())
                 AS struct<level: array<struct<path: string, value: variant>>, above: array<string>>),
            (walk, _) -> struct(flatten(transform(walk.level, node -> {children_sql})) AS level,
                                array_union(walk.above, walk.level.path) AS above),
            walk -> array_sort(array_compact(array_union(walk.above, walk.level.path))))"""
    )


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(paths, "\n"))


def _as_variant(records: DataFrame, column: str) -> Column:
    type_name = records.schema[column].dataType.typeName()
    if type_name == "variant":
        return named(column)
    return try_parse_json(
        named(column) if type_name == "string" else to_json(named(column))
    )


def to_canonical_turns(
    records: DataFrame,
    *,
    record_column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` (role and text) from a JSON string, variant, struct or map column.

    A layout matches if the record's fingerprint over that layout's required paths equals the layout's own, so extra
    fields and field order are ignored. The `fingerprint` column covers all paths down to `PATH_DEPTH`:
    group unmatched rows by it to find missing mappings. No shuffle is required.

    A record that is null, is not valid JSON within Spark's variant limits, or matches no layout is retained with
    null `layout` and `turns`. A null role or text becomes an empty string. Null struct fields are treated as absent.
    Duplicate rows are preserved. Empty input returns no rows, and result columns overwrite same-named input columns.
    """
    depth = max(
        PATH_DEPTH,
        *(
            1 + p.count(".") + p.count("[")
            for layout in layouts
            for p in layout.required_paths()
        ),
    )
    parsed = records.select(
        pack_row(records), _as_variant(records, record_column).alias("record")
    )
    with_paths = parsed.withColumn("paths", extract_field_paths("record", depth))

    def matches(layout: Layout) -> Column:
        required = lit(layout.required_paths())
        return _fingerprint(array_intersect(required, "paths")) == _fingerprint(
            required
        )

    def extract_turns(layout: Layout) -> Column:
        return concat(*(part.turns(col("record")) for part in layout.parts))

    with_layout = with_paths.withColumn(
        "layout", coalesce(*(when(matches(layout), layout.name) for layout in layouts))
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, extract_turns(layout))
            for layout in layouts
        )
    )
    return unpack_with_results(
        with_layout,
        fingerprint=_fingerprint(col("paths")),
        layout=col("layout"),
        turns=turns,
    )


def collect_turns(
    df: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into one row per conversation, with its id and ordered `turns`.

    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are preserved. A null
    role or text becomes an empty string. Each row with a null id becomes a separate conversation.
    A conversation is one training example and is collected into one value, so it must fit in a task's memory.
    """
    string_columns = (
        coalesce(named(name), lit("")) for name in (role_column, text_column)
    )
    turn_rows = df.select(named(id_column), named(turn_column), *string_columns).toDF(
        "id", "turn", "role", "text"
    )
    sorted_turns = expr(
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text)))"
    )
    turns = transform(
        sorted_turns,
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    grouped = turn_rows.filter("id IS NOT NULL").groupBy("id").agg(turns)
    null_id_rows = turn_rows.filter("id IS NULL").selectExpr(
        "id", "array(struct(role, text))"
    )
    return grouped.union(null_id_rows).toDF(id_column, "turns")
