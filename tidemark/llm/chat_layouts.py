"""Normalizes JSON records in various chat layouts to canonical turns using only the DataFrame API.

A record's *fingerprint* is a hash of its nested field paths, such as `messages[].role`. Each layout
declares the paths it reads, which determine the fingerprints it matches. Supporting a new dataset
format only requires declaring a new `Layout`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    lit,
    map_entries,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tidemark.llm.frames import unique_column_name

TURNS_PER_PART = 256


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role. Its text is the values of `fields`, separated by blank lines."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        """Return the field paths this source reads."""
        return set(self.fields)

    def read(self, record: Column, optional: Sequence[str]) -> Column:
        """Return a single-turn array, or an empty array if all fields are optional and null."""
        texts = array_compact(
            array(*(_get_text_at_path(record, path) for path in self.fields))
        )
        turn = _make_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        is_present = (F.size(texts) > 0) | lit(not self.paths() <= set(optional))
        return when(is_present, array(turn)).otherwise(array())


@dataclass(frozen=True)
class TurnList:
    """An array at `path` whose elements have `role` and `text` fields. `aliases` renames roles."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """Return the field paths this source reads."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def read(self, record: Column, optional: Sequence[str]) -> Column:
        """Return one turn per array element."""

        def to_turn(element: Column) -> Column:
            raw_role = role = _get_text_at_path(element, self.role)
            for alias, canonical in self.aliases.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            return _make_turn(role, _get_text_at_path(element, self.text))

        return coalesce(
            transform(_get_array_at_path(record, self.path), to_turn), array()
        )


@dataclass(frozen=True)
class Layout:
    """A chat layout, defined by its ordered turn `sources`. Records may omit `optional` paths."""

    name: str
    sources: tuple[Turn | TurnList, ...]
    optional: tuple[str, ...] = ()

    def schemas(self) -> list[frozenset[str]]:
        """Return every set of field paths that matches this layout."""
        required = set().union(*(source.paths() for source in self.sources)) - set(
            self.optional
        )
        sizes = range(len(self.optional) + 1)
        optional_subsets = (
            subset for size in sizes for subset in combinations(self.optional, size)
        )
        return [frozenset(required.union(subset)) for subset in optional_subsets]


_SYSTEM_TURN = Turn("system", ("system",))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnList("messages", "role", "content")),
        ("system", "prompt"),
    ),
    Layout(
        "message_parts",
        (_SYSTEM_TURN, TurnList("messages", "role", "content[].text")),
        ("system",),
    ),
    Layout("contents", (TurnList("contents", "role", "parts[].text", _ROLE_ALIASES),)),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnList("conversations", "from", "value", _ROLE_ALIASES)),
        ("system",),
    ),
    Layout(
        "prompt",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
        ("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    Layout(
        "question",
        (Turn("user", ("question.text",)), Turn("assistant", ("answer.text",))),
    ),
)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Add `field_paths`, `fingerprint`, `layout` and `turns` (role, text) to each JSON record.

    The fingerprint covers only paths declared by some layout, so extra metadata is ignored. A null
    role or text becomes an empty string. Null, malformed and unmatched records are kept with null
    `layout` and `turns`; use `field_paths` to identify the missing layout. Rows are converted
    independently, so duplicates are preserved and empty input yields empty output.
    """
    layout_by_schema = {}
    for layout in layouts:
        for schema in layout.schemas():
            if layout_by_schema.setdefault(schema, layout.name) != layout.name:
                raise ValueError(
                    f"{layout_by_schema[schema]} and {layout.name} both fit {sorted(schema)}"
                )
    known_paths = sorted(frozenset().union(*layout_by_schema))
    layout_by_fingerprint = map_from_arrays(
        array(*(_fingerprint(lit(sorted(schema))) for schema in layout_by_schema)),
        lit(list(layout_by_schema.values())),
    )

    parsed_column = unique_column_name(records, "_parsed")
    record, turns = col(parsed_column), lit(None)
    for layout in layouts:
        layout_turns = concat(
            *(source.read(record, layout.optional) for source in layout.sources)
        )
        turns = when(col("layout") == layout.name, layout_turns).otherwise(turns)
    depth = max(path.count(".") + path.count("[]") for path in known_paths) + 1
    return (
        records.withColumn(parsed_column, try_parse_json(record_column))
        .withColumn("field_paths", field_paths(record, depth))
        .withColumn(
            "fingerprint",
            _fingerprint(array_intersect("field_paths", lit(known_paths))),
        )
        .withColumn("layout", try_element_at(layout_by_fingerprint, "fingerprint"))
        .withColumn("turns", turns)
        .drop(parsed_column)
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return the sorted, distinct field paths of a variant, up to `depth` levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = try_variant_get(parent["value"], "$", "array<variant>")
        path = parent["path"]
        return coalesce(
            transform(
                fields, lambda f: make_node(concat_ws(".", path, f["key"]), f["value"])
            ),
            transform(
                elements, lambda value: make_node(concat_ws("", path, lit("[]")), value)
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    return sort_array(array_distinct(array_compact(nodes["path"])))


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate rows (conv_id, turn, role, text) into canonical `turns` per `conv_id` and `part`.

    Each part covers `turns_per_part` turn numbers, which spreads very long conversations across
    tasks; concatenating the formatted parts in order gives the formatted conversation. Rows with a
    null turn number form a final part with a null `part`. Ties are ordered by role and text, and
    duplicates are preserved. A null role or text becomes an empty string, and null ids are grouped
    into one conversation.
    """
    entry = struct("turn", _make_turn(col("role"), col("text")).alias("said"))
    part = floor(col("turn") / turns_per_part).alias("part")
    turns = sort_array(collect_list(entry))["said"].alias("turns")
    return (
        df.select("conv_id", "turn", "role", "text").groupBy("conv_id", part).agg(turns)
    )


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _make_turn(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _get_array_at_path(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _get_text_at_path(value: Column, path: str) -> Column:
    """Return the text at `path`, concatenating the element texts if the path traverses an array."""
    array_path, array_marker, rest = path.partition("[].")
    if array_marker:
        return array_join(
            transform(
                _get_array_at_path(value, array_path),
                lambda e: _get_text_at_path(e, rest),
            ),
            "",
        )
    return try_variant_get(value, f"$.{path}", "string")
