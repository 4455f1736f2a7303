"""Convert chat records with varying schemas into training text with a loss mask, using only DataFrame functions.

Each record's nested field paths are hashed to a fingerprint, which selects a declarative `RecordLayout` that
locates the roles and texts. Paths not referenced by any layout are excluded from the hash, so extra metadata
is ignored. The normalised turns are then rendered with a `ChatTemplate`.
"""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    flatten,
    format_string,
    inline,
    length,
    lit,
    map_entries,
    raise_error,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

ASSISTANT = "assistant"
ESCAPE = "\\"


@dataclass(frozen=True)
class TurnSpec:
    """Specifies how to extract a turn from a record or, if `each` is set, from every element of that array.

    The role is read from `role_at`, or is the constant `role` if no path is set, and is mapped through `roles`.
    Non-empty values at the `text_at` paths are joined with a blank line. A path like `content[].text` yields one
    value per array element. An `optional` turn is dropped if its text is empty.
    """

    text_at: tuple[str, ...]
    role: str = ""
    role_at: str = ""
    each: str = ""
    roles: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    @property
    def paths(self) -> list[str]:
        return [
            f"{self.each}[].{path}" if self.each else path
            for path in (self.role_at, *self.text_at)
            if path
        ]

    def extract(self, record: Column) -> Column:
        """Extract the record's turns as an array of (role, text) structs."""
        nodes = (
            coalesce(_at(record, self.each, "array<variant>"), array())
            if self.each
            else array(record)
        )
        turns = transform(
            nodes,
            lambda node: struct(
                self._role(node).alias("role"), self._text(node).alias("text")
            ),
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )

    def _role(self, node: Column) -> Column:
        role = (
            coalesce(_extract_scalar(node, self.role_at), lit(""))
            if self.role_at
            else lit(self.role)
        )
        return coalesce(
            *(when(role == old, new) for old, new in self.roles.items()), role
        )

    def _text(self, node: Column) -> Column:
        texts = concat(*(_extract_scalars(node, path) for path in self.text_at))
        return array_join(array_remove(texts, ""), "\n\n")


@dataclass(frozen=True)
class RecordLayout:
    """A chat record schema. `optional` paths may be missing. `turn_at` locates a single-turn record's turn number."""

    name: str
    turns: tuple[TurnSpec, ...]
    optional: tuple[str, ...] = ()
    turn_at: str = ""

    @property
    def paths(self) -> set[str]:
        return {
            self.turn_at,
            *chain.from_iterable(turn.paths for turn in self.turns),
        } - {""}

    def shapes(self) -> list[list[str]]:
        """Return the sorted field paths for every combination of present and missing optional fields."""
        missing_paths = chain.from_iterable(
            combinations(self.optional, count)
            for count in range(len(self.optional) + 1)
        )
        return [sorted(self.paths.difference(paths)) for paths in missing_paths]


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)
# Field names commonly used by public chat and instruction datasets.
LAYOUTS = (
    RecordLayout("turn_row", (TurnSpec(("text",), role_at="role"),), turn_at="turn"),
    RecordLayout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("content",), role_at="role", each="messages")),
        ("system",),
    ),
    RecordLayout(
        "typed_messages",
        (
            _SYSTEM_TURN,
            TurnSpec(("content", "content[].text"), role_at="role", each="messages"),
        ),
        ("system", "messages[].content"),
    ),
    RecordLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("value",),
                role_at="from",
                each="conversations",
                roles={"human": "user", "gpt": ASSISTANT},
            ),
        ),
        ("system",),
    ),
    RecordLayout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), ASSISTANT),
        ),
        ("system",),
    ),
    RecordLayout(
        "prompt_response",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("response",), ASSISTANT),
        ),
        ("system",),
    ),
    RecordLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), ASSISTANT),
        ),
        ("system", "input"),
    ),
    RecordLayout(
        "instruction_response",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input", "context"), "user"),
            TurnSpec(("response",), ASSISTANT),
        ),
        ("system", "input", "context"),
    ),
    RecordLayout(
        "flat_question_answer",
        (TurnSpec(("question",), "user"), TurnSpec(("answer",), ASSISTANT)),
    ),
    RecordLayout(
        "question_answer",
        (TurnSpec(("question.text",), "user"), TurnSpec(("answer.text",), ASSISTANT)),
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn by concatenating `opening`, the role, `separator`, the text and `closing`.

    In texts and roles, a backslash is escaped as `\\0`, `opening` as `\\1` and `closing` as `\\2`. In roles,
    `separator` is also escaped as `\\3`.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        for marker in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if not marker or overlaps_itself or set(marker) & set(ESCAPE + "0123"):
                raise ValueError(f"{marker!r} cannot be told from the text around it.")

    def escape(self, value: Column, is_role: bool = False) -> Column:
        for token, escaped in self._codes(is_role):
            value = replace(value, lit(token), lit(escaped))
        return value

    def unescape(self, value: Column, is_role: bool = False) -> Column:
        for token, escaped in reversed(self._codes(is_role)):
            value = replace(value, lit(escaped), lit(token))
        return value

    def read_turns(self, text: Column) -> Column:
        """Parse formatted text back into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, self.separator, 1)
            role = self.unescape(
                substr(header, lit(len(self.opening) + 1)), is_role=True
            )
            body = self.unescape(substr(turn, length(header) + len(self.separator) + 1))
            return struct(role.alias("role"), body.alias("text"))

        return transform(
            array_remove(split(text, rf"\Q{self.closing}\E"), ""), parse_turn
        )

    def read_loss_text(self, text: Column, spans: Column) -> Column:
        """Return the unescaped text covered by the loss mask, concatenating the spans without a separator."""
        span_texts = transform(
            spans, lambda span: substr(text, span["start"] + 1, span["length"])
        )
        return self.unescape(array_join(span_texts, ""))

    def _codes(self, is_role: bool) -> list[tuple[str, str]]:
        reserved_tokens = [ESCAPE, self.opening, self.closing] + [
            self.separator
        ] * is_role
        return [
            (token, f"{ESCAPE}{index}") for index, token in enumerate(reserved_tokens)
        ]


def to_json_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `conv_id` and a JSON `record` of `columns` (default: all others), so different schemas can be unioned."""
    fields = (
        struct(*(df[name] for name in columns))
        if columns
        else struct("*").dropFields("conv_id")
    )
    return df.select(
        "conv_id", to_json(fields, {"ignoreNullFields": "false"}).alias("record")
    )


def fingerprint_records(
    records: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Return `conv_id`, the parsed `record`, its `fingerprint` and the matching `layout` (null if none matches).

    A layout's paths are only hashed if all its required fields are present, so an unrelated field named `text` or
    `input` is ignored. A record with all the fields of two layouts is ambiguous and gets a null layout.
    """
    depth = max(path.count(".") for layout in layouts for path in layout.paths) + 1
    parsed = records.select("conv_id", try_parse_json("record").alias("record"))
    parsed = parsed.withColumn("paths", _field_paths(col("record"), depth))
    candidate_paths = (
        when(
            size(array_except(lit(layout.shapes()[-1]), "paths")) == 0,
            lit(sorted(layout.paths)),
        )
        for layout in layouts
    )
    matched_paths = array_sort(
        array_intersect("paths", flatten(array_compact(array(*candidate_paths))))
    )
    layout_map_entries = chain.from_iterable(
        (xxhash64(lit(paths)), lit(layout.name))
        for layout in layouts
        for paths in layout.shapes()
    )
    fingerprinted = parsed.select(
        "conv_id", "record", xxhash64(matched_paths).alias("fingerprint")
    )
    return fingerprinted.withColumn(
        "layout", create_map(*layout_map_entries)[col("fingerprint")]
    )


def get_rejected_records(
    records: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Return `conv_id`, the parsed `record` and `fingerprint` for null, malformed, unknown and ambiguous records."""
    return fingerprint_records(records, layouts).filter("layout IS NULL").drop("layout")


def normalise_turns(
    records: DataFrame,
    layouts: Sequence[RecordLayout] = LAYOUTS,
    skip_rejected: bool = False,
) -> DataFrame:
    """Explode the JSON `record` column into one row per turn, with `conv_id`, `turn`, `role` and `text`.

    Other columns are ignored. Null roles and texts become empty strings, and non-text content such as images is
    dropped. Any rejected record (see `get_rejected_records`) fails the job unless `skip_rejected` is set. Empty
    input returns no rows.
    """
    record = col("record")

    def extract_turns(layout: RecordLayout) -> Column:
        def add_turn_number(turn: Column, index: Column) -> Column:
            return turn.withField(
                "turn",
                (
                    _at(record, layout.turn_at, "long")
                    if layout.turn_at
                    else index.cast("long")
                ),
            )

        return transform(
            concat(*(spec.extract(record) for spec in layout.turns)), add_turn_number
        )

    turns_expr = functools.reduce(
        lambda cases, layout: cases.when(
            col("layout") == layout.name, extract_turns(layout)
        ),
        layouts,
        F,
    )
    no_layout_error = raise_error(
        format_string("A record of conversation %s fits no layout.", "conv_id")
    )
    layout_name = (
        col("layout") if skip_rejected else coalesce("layout", no_layout_error)
    )
    # Drop skipped records with explode, because a filter would cause every fingerprint to be computed twice.
    matched = fingerprint_records(records, layouts).select(
        "conv_id", "record", explode(array_compact(array(layout_name))).alias("layout")
    )
    return matched.select("conv_id", inline(turns_expr)).select(
        "conv_id", "turn", "role", "text"
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Render turns as training text, returning `conv_id`, `part`, `text` and `loss_spans`.

    `loss_spans` holds the (start, length) of each assistant text in code points. Conversations are split into parts
    of `part_turns` turn numbers so that a very long one cannot overload a single task; concatenating the parts in
    order gives the full text. Turns with the same number, including duplicates, are all kept and sorted by role and
    text. Null turn numbers sort last. Rows with a null `conv_id` form one conversation.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turns_with_part = turns.select(
        "conv_id", turn_number.alias("turn"), role, text
    ).withColumn("part", expr(f"turn div {part_turns}"))
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    header = concat(
        lit(template.opening),
        template.escape(col("role"), True),
        lit(template.separator),
    )
    body = template.escape(col("text"))
    rendered = concat(header, body, lit(template.closing))
    end = F.sum(length(rendered)).over(window.rowsBetween(Window.unboundedPreceding, 0))
    start = col("end") - len(template.closing) - length(body)
    span = struct(start.cast("int").alias("start"), length(body).alias("length"))
    sorted_turns = array_sort(collect_list(struct("end", rendered.alias("written"))))
    return (
        turns_with_part.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            array_join(sorted_turns["written"], "").alias("text"),
            array_sort(collect_list(when(col("role") == ASSISTANT, span))).alias(
                "loss_spans"
            ),
        )
    )


def _at(node: Column, path: str = "", kind: str = "string") -> Column:
    return try_variant_get(node, f"$.{path}" if path else "$", kind)


def _is_scalar(value: Column) -> Column:
    return ~schema_of_variant(value).contains("<")


def _extract_scalar(node: Column, path: str) -> Column:
    """Return the scalar at `path`, or null for arrays and objects so their JSON stays out of the training text."""
    return when(_is_scalar(_at(node, path, "variant")), _at(node, path))


def _extract_scalars(node: Column, path: str) -> Column:
    array_path, _, element_path = path.rpartition("[].")
    if not array_path:
        return array(_extract_scalar(node, path))
    return transform(
        coalesce(_at(node, array_path, "array<variant>"), array()),
        lambda element: _extract_scalar(element, element_path),
    )


def _field_paths(node: Column, depth: int) -> Column:
    """Return an object's scalar field paths up to `depth` levels, such as `id`, `question.text` and `messages[].role`."""

    def get_entry_paths(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        return when(_is_scalar(value), array(name)).otherwise(
            get_nested_paths(name, value) if depth > 1 else array()
        )

    def get_nested_paths(name: Column, value: Column) -> Column:
        elements = coalesce(_at(value, kind="array<variant>"), array())
        element_paths = array_distinct(
            flatten(
                transform(elements, lambda element: _field_paths(element, depth - 1))
            )
        )
        return concat(
            transform(
                _field_paths(value, depth - 1),
                lambda path: concat(name, lit("."), path),
            ),
            transform(element_paths, lambda path: concat(name, lit("[]."), path)),
        )

    entries = map_entries(_at(node, kind="map<string,variant>"))
    return coalesce(flatten(transform(entries, get_entry_paths)), array())
