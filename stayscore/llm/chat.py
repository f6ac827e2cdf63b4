"""Convert a chat service's event log into training text with a loss mask.

Each event belongs to message ``message_id`` at position ``turn`` in conversation ``conv_id``.
A message's events are applied in ``seq`` order. Depending on ``kind``, an event's ``text``

- ``delta``: is appended to the message;
- ``edit``: replaces ``edit_length`` characters from offset ``edit_start`` (all by default);
- ``regenerate``: replaces the entire message.

Conversations are split into *parts* of consecutive messages, so a very long one is distributed
across tasks. Its full text is the concatenation of its parts in ascending order. A typical
conversation needs one shuffle, and no Python UDFs are used.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscore.errors import ConfigurationError
from stayscore.execution import broadcast_if_small, materialize, stored
from stayscore.sources.tables import require_columns

EVENT_TYPES = {
    "conv_id": "bigint",
    "turn": "bigint",
    "message_id": "bigint",
    "seq": "bigint",
    "kind": "string",
    "role": "string",
    "text": "string",
    "edit_start": "int",
    "edit_length": "int",
}
PART_KEY_COLUMNS = ["conv_id", "part"]
LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, role, ``role_end``, text, ``turn_end`` and a newline.

    Roles and texts are escaped to prevent marker injection: backslashes are doubled, and a
    backslash is inserted after the first character of any embedded marker.
    """

    turn_start: str = "<turn>"
    role_end: str = "<says>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = set(self._markers())
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ConfigurationError(
                "a chat template needs three different markers like <name>"
            )

    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers so that the text contains no literal marker."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for marker in self._markers():
            text = F.replace(text, F.lit(marker), F.lit(f"<\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``role`` and ``text`` structs."""
        turn_start, role_end, turn_end = (
            rf"\Q{marker}\E" for marker in self._markers()
        )
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}\n")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def under_mask(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss mask span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            ),
        )


def reconstruct_messages(
    events_df: DataFrame, turns_per_part: int = 256, events_per_part: int = 100_000
) -> DataFrame:
    """Replay events into one row per message: ``conv_id, part, turn, message_id, role, text``.

    Events are deduplicated, and those with an unknown or null kind leave the text unchanged. A null
    ``seq`` sorts first, and ties are broken by kind and text. Null text is treated as empty. The
    last non-null role is used, defaulting to an empty string. Null is a valid key in all three id
    columns. Other columns are ignored.

    A part covers ``turns_per_part`` turn numbers. One with over ``events_per_part`` events, e.g.
    due to duplicate or null turns, is split into chunks of up to ``turns_per_part`` messages.
    """
    require_columns(events_df, EVENT_TYPES)
    block = F.coalesce(F.expr(f"turn div {turns_per_part:d}"), F.lit(LAST_BLOCK)).alias(
        "block"
    )
    keyed_df = (
        events_df.select(
            *[F.col(name).cast(data_type) for name, data_type in EVENT_TYPES.items()]
        )
        .fillna({"text": ""})
        .withColumn("part", F.struct(block, F.lit(0).cast("bigint").alias("sheet")))
        .withColumn("key", F.struct(*PART_KEY_COLUMNS))
    )
    hot_keys_df = materialize(
        keyed_df.groupBy("key").count().filter(F.col("count") > events_per_part)
    )
    if hot_keys_df.isEmpty():
        return _fold(keyed_df.repartition(*PART_KEY_COLUMNS))

    hot_keys_df = broadcast_if_small(hot_keys_df)
    sort_keys = ["conv_id", *_message_order()]
    skewed_df = stored(_fold(keyed_df.join(hot_keys_df, "key", "left_semi")))
    sorted_df = skewed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    indexed_df = stored(sorted_df.withColumn("place", F.monotonically_increasing_id()))
    chunked_part = F.col("part").withField(
        "sheet", F.expr(f"place div {turns_per_part:d}")
    )
    non_skewed_df = _fold(
        keyed_df.join(hot_keys_df, "key", "left_anti").repartition(*PART_KEY_COLUMNS)
    )
    return non_skewed_df.unionByName(
        indexed_df.withColumn("part", chunked_part)
        .drop("place")
        .repartition(*PART_KEY_COLUMNS)
    )


def _message_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in ("turn", "role", "text", "message_id")]


def _fold(events_df: DataFrame) -> DataFrame:
    event = F.struct("seq", "kind", "text", "edit_start", "edit_length", "role")
    last_role = F.try_element_at(F.array_compact("events.role"), F.lit(-1))
    return (
        events_df.groupBy(*PART_KEY_COLUMNS, "turn", "message_id")
        .agg(F.sort_array(F.collect_set(event)).alias("events"))
        .withColumn("role", F.coalesce(last_role, F.lit("")))
        .withColumn("text", F.aggregate("events", F.lit(""), _apply_event))
        .drop("events")
    )


def _apply_event(message: Column, event: Column) -> Column:
    length = F.length(message)
    start = F.least(F.greatest(event["edit_start"], F.lit(0)), length)
    end = start + F.greatest(F.least(event["edit_length"], length), F.lit(0))
    edited = F.concat(
        F.left(message, start), event["text"], F.substring(message, end + 1, length)
    )
    return (
        F.when(event["kind"] == "delta", F.concat(message, event["text"]))
        .when(event["kind"] == "edit", edited)
        .when(event["kind"] == "regenerate", event["text"])
        .otherwise(message)
    )


def render_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render messages into one row per part: ``conv_id, part, n_turns, formatted, loss_spans``.

    Each span gives the ``start`` and ``length``, in code points, of a turn's text in a trained
    role. Messages are sorted by turn, nulls last. Ties are all kept and sorted by role and text.
    """
    sort_keys = _message_order()
    running_window = (
        Window.partitionBy(*PART_KEY_COLUMNS)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix = f"{template.turn_end}\n"
    prefix = [
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    ]
    turns_df = (
        messages_df.withColumn("body", template.escape(F.col("text")))
        .withColumn("written", F.concat(*prefix, "body", F.lit(suffix)))
        .withColumn("length", F.length("body"))
        .withColumn("end", F.sum(F.length("written")).over(running_window).cast("int"))
    )
    span = F.struct(
        (F.col("end") - len(suffix) - F.col("length")).alias("start"), "length"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "written")))["written"]
    is_trained_role = F.col("role").isin(list(trained_roles))
    return turns_df.groupBy(*PART_KEY_COLUMNS).agg(
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(is_trained_role, span))).alias("loss_spans"),
    )
