"""Deduplicate conversation snapshots in a chat log and format them as training text.

Services often log the whole conversation again after every turn. A rolling hash over each conversation's turns
identifies all its prefixes, and an anti-join drops conversations that are a prefix of another. Only hashes are
compared, and text is joined back for the retained conversations. Only built-in Spark functions are used.

A conversation that fits in one output part is processed by a single task, and its text is shuffled once. Longer
conversations are identified by row count first and distributed across tasks. Both paths produce the same hashes
and feed the same anti-join.

The log has one row per turn: ``conv_id, turn, role, text``. Other columns are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.operators.rows import skew_join
from planloom.operators.timeline import RunningAggregate, with_running
from planloom.storage.scratch import saved

_TURN_ORDER = ["turn", "role", "digest"]
_MAX_TURN = 2**63 - 1
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text, and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _normalize_messages(chat_log: DataFrame) -> DataFrame:
    return chat_log.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(turn, {_MAX_TURN}) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
        "unhex(md5(coalesce(text, ''))) AS digest",
    )


def _with_window_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the same sums as ``with_running`` using plain window functions, for keys known to have few rows."""
    return rows.selectExpr(
        "*",
        *(
            f"ifnull({agg.window(agg.value, keys, order)}, 0) AS {name}"
            for name, agg in sums.items()
        ),
    )


def _with_prefix_hashes(
    turns: DataFrame, with_sums: Callable[..., DataFrame]
) -> DataFrame:
    """Return each turn with its ``position``, an ``is_last`` flag and ``prefix``, the rolling hash through that turn.

    The hash has two 64-bit lanes, each derived from a running sum of hashes of position, role and text.
    """
    counts = {
        "before": RunningAggregate("sum", "1"),
        "after": RunningAggregate("sum", "1", over="later"),
    }
    turn_hashes = with_sums(
        turns.distinct(), ["conv_id"], _TURN_ORDER, counts
    ).selectExpr(
        "conv_id",
        *_TURN_ORDER,
        "before AS position",
        "after = 0 AS is_last",
        *(
            f"CAST(xxhash64('{lane}', before, role, digest) AS decimal(20)) AS {lane}"
            for lane in _HASH_LANES
        ),
    )
    prefix_sums = with_sums(
        turn_hashes,
        ["conv_id"],
        ["position"],
        {f"{lane}_sum": RunningAggregate("sum", lane) for lane in _HASH_LANES},
    )
    lanes_sql = ", ".join(
        f"xxhash64({lane}_sum + {lane}) AS {lane}" for lane in _HASH_LANES
    )
    return prefix_sums.selectExpr(
        "conv_id", *_TURN_ORDER, "position", "is_last", f"struct({lanes_sql}) AS prefix"
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id, n_copies`` for each distinct conversation that is not a proper prefix of another.

    Among duplicates, the smallest ``conv_id`` is retained.
    """
    conversations = prefixes.filter("is_last").groupBy("prefix")
    conversations = conversations.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("NOT is_last").select("prefix").distinct()
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _collect_turns_by_part(messages: DataFrame) -> DataFrame:
    """Collect distinct, sorted turns into one row per part.

    The tie-breaking digests are recomputed, which is cheaper than shuffling them.
    """
    distinct_turns = "collect_set(struct(turn, role, text))"
    sorted_turns = f"sort_array(transform({distinct_turns}, t -> struct(t.turn, t.role, unhex(md5(t.text)), t.text)))"
    turns = F.expr(f"transform({sorted_turns}, t -> struct(t.role, t.text)) AS turns")
    return messages.groupBy("conv_id", "part", "n_copies").agg(turns)


def deduplicate_snapshots(chat_log: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Return ``conv_id, part, n_copies, turns`` for conversations that are not a proper prefix of another.

    ``turns`` is an ordered array of ``role`` and ``text``. Each conversation is a single row (part 0) unless it has
    more than ``turns_per_part`` turns, in which case it is split into consecutive parts.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbers. Among ``n_copies``
    duplicates, the smallest ID is retained. Ties on turn number are broken by role, then by the MD5 of the text. Null
    turn numbers sort last, null roles become ``unknown`` and null text becomes an empty string. Rows with a null
    ``conv_id`` are dropped. Duplicate rows count once, and an empty log produces an empty DataFrame.
    """
    if turns_per_part < 1:
        raise ValueError("A part must have room for a turn.")
    messages = _normalize_messages(chat_log)
    message_counts = messages.groupBy("conv_id").count()
    long_chat_ids = saved(
        message_counts.filter(F.col("count") > turns_per_part).select("conv_id"),
        "long-chats",
    )
    short_chats, long_chats = (
        skew_join(messages, long_chat_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )

    short_prefixes = _with_prefix_hashes(
        short_chats.drop("text").repartition("conv_id"), _with_window_running_sums
    )
    long_prefixes = saved(
        _with_prefix_hashes(long_chats.drop("text"), with_running), "chat-prefixes"
    )
    maximal_chats = saved(
        _find_maximal_conversations(short_prefixes.unionByName(long_prefixes)),
        "maximal-chats",
    )

    turn_parts = long_prefixes.selectExpr(
        "conv_id", *_TURN_ORDER, f"position DIV {turns_per_part} AS part"
    )
    multi_part = skew_join(
        long_chats,
        skew_join(turn_parts, maximal_chats, ["conv_id"]),
        ["conv_id", *_TURN_ORDER],
    )
    single_part = short_chats.join(maximal_chats, "conv_id").selectExpr(
        "*", "0L AS part"
    )
    # Aggregate before the union, which would discard the conv_id partitioning from the join.
    return _collect_turns_by_part(single_part).unionByName(
        _collect_turns_by_part(multi_part)
    )


def _compute_training_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        spans = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        return F.struct(
            end.alias("chars"),
            F.when(turn["trained"], spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial_value = F.expr(
        "struct(0 AS chars, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate(turns, initial_value, add_turn)["spans"]


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Apply the chat template to each row of ``deduplicate_snapshots``.

    Returns ``conv_id, part, n_turns, n_copies, text, trained_spans``. Concatenating a conversation's parts gives its
    full transcript. ``trained_spans`` holds the end-exclusive code point offsets of the trained role's messages,
    including their closing delimiters.
    """

    def format_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.before_role), turn["role"], F.lit(template.after_role)
            ).alias("head"),
            F.concat(turn["text"], F.lit(template.after_text)).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    parts = deduplicate_snapshots(chat_log, turns_per_part).withColumn(
        "turns", F.transform("turns", format_turn)
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.expr(
            "array_join(transform(turns, turn -> turn.head || turn.body), '') AS text"
        ),
        _compute_training_spans(F.col("turns")).alias("trained_spans"),
    )
