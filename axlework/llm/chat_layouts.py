"""Normalize chat records with different layouts into canonical turns, using only built-in Spark functions.

Each JSON record is traversed to extract its nested field paths, such as ``messages[].role``. The hash of these paths
is the record's schema fingerprint, which selects a declarative mapping from fields to turns. Supporting a new layout
only requires an entry in ``LAYOUTS``; use ``summarize_layouts`` to find the layouts that are missing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import broadcast_if_small, materialize_and_count
from axlework.llm.documents import text_or_empty
from axlework.operators.dedup import distinct_with_counts
from axlework.operators.ordering import OrderedRows

SEGMENT_TURNS = 256
UNSEGMENTED = 0


@dataclass(frozen=True)
class Turn:
    """Mapping for a single turn, whose text is the fields at ``texts`` joined by blank lines.

    The role is read from the field at ``role_from`` and mapped through ``aliases``, falling back to ``role``.
    The turn is omitted if none of its fields is present.
    """

    texts: Sequence[str]
    role: str = ""
    role_from: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [*self.texts, self.role_from] if self.role_from else list(self.texts)

    def read(self, node: Column) -> Column:
        texts = F.concat(*(_get_strings_at(node, path) for path in self.texts))
        role = F.lit(self.role)
        is_present = F.size(texts) > 0
        if self.role_from:
            raw_role = F.get(_get_strings_at(node, self.role_from), 0)
            alias_cases = (
                F.when(raw_role == alias, canonical_role)
                for alias, canonical_role in self.aliases.items()
            )
            role = F.coalesce(*alias_cases, raw_role, role)
            is_present = raw_role.isNotNull() | is_present
        text = F.array_join(F.array_remove(texts, ""), "\n\n")
        return F.when(
            is_present, F.array(F.struct(role.alias("role"), text.alias("text")))
        ).otherwise(F.array())


@dataclass(frozen=True)
class RepeatedTurns:
    """Mapping that applies ``turns`` to each element of the array at ``path``, with paths relative to the element."""

    path: str
    turns: Sequence[Turn]

    def paths(self) -> list[str]:
        return [f"{self.path}[].{path}" for turn in self.turns for path in turn.paths()]

    def read(self, node: Column) -> Column:
        elements = _get_array_at(node, self.path)
        return F.flatten(
            F.transform(
                elements,
                lambda element: F.concat(*(turn.read(element) for turn in self.turns)),
            )
        )


@dataclass(frozen=True)
class ChatLayout:
    """A layout that matches records with the field paths of ``parts``; paths in ``optional`` may be missing."""

    name: str
    parts: Sequence[Turn | RepeatedTurns]
    optional: Sequence[str] = ()

    def path_sets(self) -> list[tuple[str, ...]]:
        required = {path for part in self.parts for path in part.paths()}.difference(
            self.optional
        )
        optional_subsets = chain.from_iterable(
            combinations(self.optional, size) for size in range(len(self.optional) + 1)
        )
        return [
            tuple(sorted(required.union(subset)))
            for subset in optional_subsets
            if required or subset
        ]

    def read(self, record: Column) -> Column:
        return F.concat(*(part.read(record) for part in self.parts))


# Common layouts of public instruction and chat datasets, and the role aliases they use.
ROLE_ALIASES = {"human": "user", "gpt": "assistant", "model": "assistant"}
LAYOUTS = (
    ChatLayout(
        "messages",
        [
            Turn(["system"], "system"),
            RepeatedTurns(
                "messages", [Turn(["content", "content[].text"], role_from="role")]
            ),
        ],
        optional=["system", "messages[].content", "messages[].content[].text"],
    ),
    ChatLayout(
        "speakers",
        [
            Turn(["system"], "system"),
            RepeatedTurns(
                "conversations",
                [Turn(["value"], role_from="from", aliases=ROLE_ALIASES)],
            ),
        ],
        optional=["system", "conversations[].value"],
    ),
    ChatLayout(
        "parts",
        [
            RepeatedTurns(
                "contents",
                [Turn(["parts[].text"], role_from="role", aliases=ROLE_ALIASES)],
            )
        ],
        optional=["contents[].parts[].text"],
    ),
    ChatLayout(
        "instruction",
        [
            Turn(["system"], "system"),
            Turn(["instruction", "input"], "user"),
            Turn(["output"], "assistant"),
        ],
        optional=["system", "input"],
    ),
    ChatLayout(
        "prompt",
        [
            Turn(["system"], "system"),
            Turn(["prompt"], "user"),
            Turn(["completion"], "assistant"),
        ],
        optional=["system"],
    ),
    ChatLayout(
        "exchanges",
        [
            RepeatedTurns(
                "dialogue.exchanges",
                [Turn(["question"], "user"), Turn(["answer"], "assistant")],
            )
        ],
        optional=["dialogue.exchanges[].answer"],
    ),
)


def normalize_turns(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    id_column: str = "conv_id",
    json_column: str = "record",
) -> DataFrame:
    """Parse each record into ``conv_id``, ``paths``, ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``).

    Fields that no layout references, such as ids and scores, are excluded from the fingerprint, and null fields
    are treated as missing. A missing role or text within a message becomes an empty string. Records that are
    null, are invalid JSON, have an unknown fingerprint or contain a string over the 20 million character limit
    of Spark's JSON parser are returned with a null layout and null turns. Duplicate rows are preserved, and
    empty input returns an empty result.
    """
    path_sets = [
        (paths, layout.name) for layout in layouts for paths in layout.path_sets()
    ]
    if len(dict(path_sets)) < len(path_sets):
        raise ValueError(
            "Two layouts have the same fields, so a fingerprint cannot choose between them."
        )
    known_paths = sorted({path for paths, _ in path_sets for path in paths})
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    fingerprints = F.array(
        *(F.xxhash64(F.lit(",".join(paths))) for paths, _ in path_sets)
    )
    layout_by_fingerprint = F.map_from_arrays(
        fingerprints, F.lit([name for _, name in path_sets])
    )
    layout_cases = (
        F.when(F.col("layout") == layout.name, layout.read(F.col("record")))
        for layout in layouts
    )
    return (
        records_df.select(
            records_df[id_column].alias("conv_id"),
            F.try_parse_json(json_column).alias("record"),
        )
        .withColumn("paths", extract_field_paths(F.col("record"), max_depth))
        .withColumn(
            "fingerprint",
            F.xxhash64(
                F.array_join(F.array_intersect("paths", F.lit(known_paths)), ",")
            ),
        )
        .withColumn("layout", F.try_element_at(layout_by_fingerprint, "fingerprint"))
        .withColumn("turns", F.coalesce(*layout_cases))
        .drop("record")
    )


def summarize_layouts(normalized_df: DataFrame) -> DataFrame:
    """Return the ``layout``, ``records`` count and one ``example`` per fingerprint in ``normalize_turns`` output."""
    example = F.min(F.struct("conv_id", "paths")).alias("example")
    return normalized_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), example
    )


def group_turns(df: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Group per-turn rows (``conv_id``, ``turn``, ``role``, ``text``) into ``conv_id``, ``segment`` and ``turns``.

    A conversation with at most ``segment_turns`` turns becomes one row with segment ``UNSEGMENTED``. Longer ones
    are split into consecutive segments numbered from 1, so no task has to collect the whole conversation.
    Concatenating the formatted segments gives the formatted text of the full conversation.

    A null role or text becomes an empty string, and a null id forms its own group. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are preserved. Other columns are ignored, and empty
    input returns an empty result.
    """
    turn = F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    turns_df = df.select(F.struct("conv_id").alias("chat"), "turn", turn.alias("said"))
    assigned_df = turns_df.withColumns(
        {"copies": F.lit(1), "segment": F.lit(UNSEGMENTED).cast("long")}
    )
    long_chats_df, num_long_chats = materialize_and_count(
        turns_df.groupBy("chat").count().where(F.col("count") > segment_turns)
    )
    if num_long_chats:
        long_chats_df = broadcast_if_small(long_chats_df, num_long_chats)
        segmented_df = _assign_segments(
            turns_df.join(long_chats_df, "chat", "left_semi"), segment_turns
        )
        assigned_df = assigned_df.join(long_chats_df, "chat", "left_anti").unionByName(
            segmented_df
        )
    repeated_turns = F.array_repeat("said", F.col("copies").cast("int")).alias(
        "repeated"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", repeated_turns))
    )
    return assigned_df.groupBy("chat.conv_id", "segment").agg(
        F.flatten(sorted_turns.repeated).alias("turns")
    )


def _assign_segments(turns_df: DataFrame, size: int) -> DataFrame:
    """Return one row per distinct turn and ``segment`` it falls in, with its number of ``copies`` in that segment."""
    ordered_turns = OrderedRows.by_value(
        distinct_with_counts(turns_df),
        ["chat"],
        [F.asc_nulls_last("turn"), F.col("said")],
    )
    copies_in_segment = F.expr(
        f"least(upto, segment * {size}) - greatest(upto - copies, (segment - 1) * {size})"
    )
    return (
        ordered_turns.running(upto=(F.sum, F.col("copies")))
        .result()
        .selectExpr(
            "*",
            f"explode(sequence((upto - copies) div {size} + 1, (upto - 1) div {size} + 1)) as segment",
        )
        .withColumn("copies", copies_in_segment)
        .drop("upto")
    )


def extract_field_paths(record: Column, depth: int) -> Column:
    """Return the sorted, distinct paths of the non-null values in a variant, up to ``depth`` levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(
            F.try_variant_get(parent.value, "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent.value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(
                    F.concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            F.transform(
                elements,
                lambda element: make_node(
                    F.concat_ws("", parent.path, F.lit("[]")), element
                ),
            ),
            F.array(parent),
        )

    root = F.array(make_node(F.lit(None).cast("string"), record))
    levels = F.sequence(F.lit(1), F.lit(depth))
    leaves = F.aggregate(
        levels, root, lambda nodes, _: F.flatten(F.transform(nodes, expand_node))
    )
    non_null_leaves = F.filter(
        leaves, lambda leaf: leaf.path.isNotNull() & ~F.is_variant_null(leaf.value)
    )
    return F.sort_array(F.array_distinct(non_null_leaves.path))


def _get_array_at(node: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(node, f"$.{path}", "array<variant>"), F.array())


def _get_strings_at(node: Column, path: str) -> Column:
    """Return the values at ``path`` as a string array, with at most one element unless the path traverses an array."""
    array_path, separator, element_path = path.partition("[].")
    if separator:
        return F.flatten(
            F.transform(
                _get_array_at(node, array_path),
                lambda element: _get_strings_at(element, element_path),
            )
        )
    is_array = F.try_variant_get(node, f"$.{path}", "array<variant>").isNotNull()
    value = F.when(~is_array, F.try_variant_get(node, f"$.{path}", "string"))
    return F.filter(F.array(value), lambda x: x.isNotNull())
