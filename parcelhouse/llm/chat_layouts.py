"""Normalize chat records from different layouts to a common turn schema, using only built-in Spark functions.

A record is a JSON object, a struct or a variant. Its fingerprint, a hash of its nested field paths, selects
the `ChatLayout` that maps its fields to turns. Each turn has a `role` and a `text`.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
MAX_PATH_DEPTH = 3


@dataclass(frozen=True)
class TurnSpec:
    """Maps the field at path `text` to a single turn with a fixed role.

    If the field at path `more` is non-empty, it is appended after a blank line. An `optional` turn is omitted
    when its field is missing or empty.
    """

    role: str
    text: str
    more: str | None = None
    optional: bool = False

    @property
    def paths(self) -> dict[str, bool]:
        """The field paths this spec reads, each mapped to whether it is required."""
        return {self.text: not self.optional} | (
            {self.more: False} if self.more else {}
        )

    def read(self, record: Column) -> Column:
        extra_texts = (
            [F.nullif(_extract_text(record, self.more), F.lit(""))] if self.more else []
        )
        turns = F.array(
            turn(
                F.lit(self.role),
                F.concat_ws("\n\n", _extract_text(record, self.text), *extra_texts),
            )
        )
        return (
            F.filter(turns, lambda chat_turn: chat_turn["text"] != "")
            if self.optional
            else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """Maps each element of the array at path `items` to a turn. `roles` maps source role names to canonical ones."""

    items: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> dict[str, bool]:
        return {f"{self.items}.{self.role}": True, f"{self.items}.{self.text}": True}

    def read(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            role_cases = (
                F.when(role == alias, canonical)
                for alias, canonical in self.roles.items()
            )
            return turn(
                F.coalesce(*role_cases, role), _extract_text(message, self.text)
            )

        return F.transform(
            _elements(F.try_variant_get(record, f"$.{self.items}", "variant")),
            parse_message,
        )


@dataclass(frozen=True)
class ChatLayout:
    """A chat record layout, with `parts` in turn order. `ignored` lists other layouts' paths that may also appear."""

    name: str
    parts: Sequence[TurnSpec | MessageListSpec]
    ignored: Sequence[str] = ()

    @property
    def paths(self) -> dict[str, bool]:
        return dict.fromkeys(self.ignored, False) | dict(
            chain.from_iterable(part.paths.items() for part in self.parts)
        )

    @property
    def fingerprints(self) -> list[str]:
        """The fingerprints this layout accepts, one per subset of its optional paths."""
        required = [path for path, is_required in self.paths.items() if is_required]
        optional = [path for path in self.paths if path not in required]
        subsets = chain.from_iterable(
            combinations(optional, size) for size in range(len(optional) + 1)
        )
        return [_fingerprint([*required, *subset]) for subset in subsets]


_SYSTEM_FIELD = TurnSpec(SYSTEM, "system", optional=True)
_ROLE_ALIASES = {"human": USER, "gpt": ASSISTANT}
LAYOUTS = (
    ChatLayout("turns", [MessageListSpec("turns", "role", "text")]),
    ChatLayout(
        "messages",
        [_SYSTEM_FIELD, MessageListSpec("messages", "role", "content")],
        ignored=["prompt"],
    ),
    ChatLayout(
        "authored_messages",
        [MessageListSpec("messages", "author.role", "content.text")],
    ),
    ChatLayout(
        "from_value",
        [
            _SYSTEM_FIELD,
            MessageListSpec("conversations", "from", "value", _ROLE_ALIASES),
        ],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_FIELD,
            TurnSpec(USER, "instruction", more="input"),
            TurnSpec(ASSISTANT, "output"),
        ],
    ),
    ChatLayout(
        "instruction_context",
        [
            TurnSpec(USER, "instruction", more="context"),
            TurnSpec(ASSISTANT, "response"),
        ],
    ),
    ChatLayout(
        "prompt_completion",
        [_SYSTEM_FIELD, TurnSpec(USER, "prompt"), TurnSpec(ASSISTANT, "completion")],
    ),
    ChatLayout(
        "prompt_response",
        [_SYSTEM_FIELD, TurnSpec(USER, "prompt"), TurnSpec(ASSISTANT, "response")],
    ),
    ChatLayout(
        "question_answer",
        [TurnSpec(USER, "question", more="context"), TurnSpec(ASSISTANT, "answer")],
    ),
)


def normalize_conversations(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Detect the layout of each row's `record` and convert it to normalized turns.

    Returns `conv_id`, the field `paths`, `fingerprint`, the `layout` name and `turns`.

    The fingerprint only includes paths declared by a layout, so ids and metadata do not affect it. Null roles
    and texts become empty strings. Records that are null, are invalid JSON or match no layout are kept with
    a null layout and null turns. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input produces empty output. No shuffle is required.

    Spark treats JSON containing a string of over 20 million characters as malformed. Pass such records as
    structs or variants, which skip JSON parsing.
    """
    layout_names = {
        fingerprint: layout.name
        for layout in layouts
        for fingerprint in layout.fingerprints
    }
    if len(layout_names) < sum(len(layout.fingerprints) for layout in layouts):
        raise ValueError("Two layouts accept the same field paths.")
    known_paths = F.lit(sorted({path for layout in layouts for path in layout.paths}))
    fingerprint = F.md5(F.array_join(F.array_intersect(known_paths, "paths"), "\n"))
    layout_name = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(layout_names)), F.lit(list(layout_names.values()))
        ),
        "fingerprint",
    )
    layout_cases = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.read(F.col("record")) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.select("conv_id", _as_variant(records, "record").alias("record"))
        .withColumn(
            "paths", F.array_sort(_extract_field_paths(F.col("record"), MAX_PATH_DEPTH))
        )
        .withColumn("fingerprint", fingerprint)
        .withColumn("layout", layout_name)
        .select(
            "conv_id",
            "paths",
            "fingerprint",
            "layout",
            F.coalesce(*layout_cases).alias("turns"),
        )
    )


def find_unmapped_layouts(normalized: DataFrame) -> DataFrame:
    """Return the `paths` that matched no layout in `normalize_conversations`, with a record count and example id."""
    unmapped = normalized.filter(F.col("layout").isNull()).groupBy("paths")
    return unmapped.agg(
        F.count("*").alias("records"), F.min("conv_id").alias("example_conv_id")
    )


def collect_turns(df: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per conversation with ordered `turns`.

    Every row becomes a turn, including duplicates. Ties are broken by role and then text, null turn numbers
    sort last, and null roles and texts become empty strings. Each conversation is one training example and
    must fit in a single task. For unbounded logs, set `turns_per_part` to split conversations by turn number
    into parts that can be distributed across the cluster.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("bigint")
    )
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    entries = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    turns = F.transform(entries, lambda entry: turn(entry["role"], entry["text"]))
    return df.groupBy("conv_id", part.alias("part")).agg(turns.alias("turns"))


def turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced repeatedly or in nested lambdas."""
    return F.transform(F.array(value), func)[0]


def _as_variant(df: DataFrame, col_name: str) -> Column:
    match df.schema[col_name].dataType.typeName():
        case "variant":
            return F.col(col_name)
        case "struct":
            return F.to_variant_object(col_name)
    return F.try_parse_json(col_name)


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.md5(
        "\n".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def _extract_field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct dotted leaf paths, truncated at `depth`. Array elements share the array's path."""

    def get_entries(element: Column) -> Column:
        return F.map_entries(F.try_variant_get(element, "$", "map<string, variant>"))

    def prefix_paths(key: Column, paths: Column) -> Column:
        prefixed = F.transform(paths, lambda path: F.concat_ws(".", key, path))
        return F.when(F.size(paths) > 0, prefixed).otherwise(F.array(key))

    def get_leaf_paths(entry: Column) -> Column:
        if depth == 1:
            return F.array(entry["key"])
        return bind_once(
            _extract_field_paths(entry["value"], depth - 1),
            lambda paths: prefix_paths(entry["key"], paths),
        )

    fields = F.flatten(F.array_compact(F.transform(_elements(value), get_entries)))
    return F.array_distinct(F.flatten(F.transform(fields, get_leaf_paths)))


def _elements(value: Column) -> Column:
    return F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))


def _extract_text(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))
