"""Convert threads with quoted replies into plain conversations, using only built-in Spark functions.

A line's *level* is its number of leading ``>`` markers, outside code fences. Each level of a message is split into
passages: its lines, its sentences and its full text. Passages are normalized to lowercase letters and digits before
hashing, so a quote still matches after being trimmed or rewrapped. A passage's original is the first message in the
conversation that contains it unquoted, and each level links to the earlier original with the most matching text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import compute_once
from accordant.dataflow.joins import Dimension, skew_aware_join
from accordant.dataflow.numbering import with_row_number
from accordant.dataflow.storage import releasing_shuffles, spool
from accordant.llm.reply_order import compute_reply_order

# Shorter lines and sentences are too common to identify their source.
MIN_PASSAGE_LENGTH = 8
MESSAGES_PER_PART = 256

_MESSAGE_KEYS = ["conversation", "message"]
_PASSAGE_KEYS = ["conversation", "passage"]
_HAS_QUOTE = r"(?md)^[ \t]*+>"
# Matches an attribution line before a quote, such as "On Monday, Kim wrote:".
_ATTRIBUTION = r"(?mdU)^(?=.{1,300}:\s*\n\s*+>).*?\b(?:wrote|writes|schrieb|a écrit|escribió)\b.*\n"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Resolve the reply order of messages ``(conv_id, turn, role, text)`` and strip their quotes.

    A message's parent is the original of its outermost linked level, falling back to the previous message. The result
    adds its preorder ``position`` and ``depth`` in the reply tree, its parent's turn as ``reply_to``, and the linked
    ``quotes`` as (level, turn) pairs.

    Rows are deduplicated, and messages with the same turn are ordered by content hash. Null turns sort first, and
    messages with a null conv_id form one conversation. Texts without quotes, including nulls, are unchanged, and a
    quote is removed even if its original is not found. Other columns are ignored.
    """
    content_hash = F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text").alias(
        "content"
    )
    keys = [
        F.struct("conv_id").alias("conversation"),
        F.struct("turn", content_hash).alias("message"),
    ]
    messages = messages.select(*keys, "role", "text")
    with releasing_shuffles(messages.sparkSession):
        tree = spool(_build_reply_tree(messages))
        positions = tree.join(compute_reply_order(tree), ["conversation", "number"])
    stripped = messages.withColumn("text", _strip_quotes(F.col("text"))).dropDuplicates(
        _MESSAGE_KEYS
    )
    return stripped.join(positions, _MESSAGE_KEYS).selectExpr(
        "conversation.conv_id",
        "position",
        "message.turn",
        "role",
        "text",
        "reply_to",
        "depth",
        "quotes",
    )


def as_transcripts(
    linked_messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Group linked messages into (role, content) lists for chat templates. Long conversations are split into parts."""
    parts = linked_messages.groupBy(
        "conv_id", F.expr(f"position DIV {messages_per_part} AS part")
    )
    sorted_expr = "array_sort(collect_list(struct(position, role, text)))"
    return parts.agg(
        F.expr(
            f"transform({sorted_expr}, said -> struct(said.role, said.text AS content)) AS messages"
        )
    )


def _build_reply_tree(messages: DataFrame) -> DataFrame:
    """Return each message's ``number`` in turn order, ``parent`` number, ``reply_to`` turn and linked ``quotes``."""
    numbered = spool(
        with_row_number(
            messages.select(*_MESSAGE_KEYS).distinct(),
            ["conversation"],
            ["message"],
            "number",
        )
    )
    links = _find_quote_sources(messages)
    targets = numbered.selectExpr(
        "conversation", "message AS original", "number AS quoted_number"
    )
    quotes_expr = "array_sort(collect_list(struct(level, original.turn))) AS quotes"
    replies = skew_aware_join(links, targets, ["conversation", "original"]).groupBy(
        *_MESSAGE_KEYS
    )
    replies = replies.agg(
        F.min_by("quoted_number", "level").alias("quoted_number"), F.expr(quotes_expr)
    )
    tree = numbered.join(replies, _MESSAGE_KEYS, "left").selectExpr(
        *_MESSAGE_KEYS,
        "number",
        "coalesce(quoted_number, number - 1) AS parent",
        "coalesce(quotes, array()) AS quotes",
    )
    parent_turns = numbered.selectExpr(
        "conversation", "number AS parent", "message.turn AS reply_to"
    )
    return Dimension(parent_turns, ["conversation", "parent"]).join(
        tree, "left", costly=True
    )


def _find_quote_sources(messages: DataFrame) -> DataFrame:
    """Find the ``original`` for each quoted ``level`` of each message. Only passages that are quoted are shuffled."""
    quoted = spool(
        _extract_passages(messages.filter(F.col("text").rlike(_HAS_QUOTE)), "level > 0")
    )
    quoted_keys = Dimension(quoted.select(*_PASSAGE_KEYS).distinct(), _PASSAGE_KEYS)
    candidates = quoted_keys.join_wide(
        _extract_passages(messages, "level = 0"), "left_semi"
    )
    originals = Dimension(
        candidates.groupBy(*_PASSAGE_KEYS).agg(F.min("message").alias("original")),
        _PASSAGE_KEYS,
    )
    matches = originals.join(quoted, apart_by=["message"]).filter("original < message")
    overlaps = matches.groupBy(*_MESSAGE_KEYS, "level", "original").agg(
        F.sum("size").alias("size")
    )
    return spool(
        overlaps.groupBy(*_MESSAGE_KEYS, "level").agg(
            F.expr("max(struct(size, original)).original AS original")
        )
    )


def _extract_passages(messages: DataFrame, level_predicate: str) -> DataFrame:
    """Return a row per distinct ``passage`` hash, with its ``size``, for each matching ``level`` of each message."""
    levels = compute_once(messages, lines=_lines(F.col("text"))).selectExpr(
        *_MESSAGE_KEYS,
        f"""inline(transform(
            filter(array_distinct(lines.level), level -> {level_predicate}),
            level -> (level, lower(array_join(transform(lines, line -> if(line.level = level, line.text, '')), '\\n')))
        )) AS (level, text)""",
    )

    def normalize(passage: Column) -> Column:
        return F.regexp_replace(passage, r"[^\p{L}\p{N}]++", "")

    segments = F.concat(
        F.split("text", "\n"), F.split("text", r"[.!?]\s|\n[ \t\r>]*+\n")
    )
    long_segments = F.filter(
        F.transform(segments, normalize),
        lambda passage: F.length(passage) >= MIN_PASSAGE_LENGTH,
    )
    passages = F.array_remove(
        F.array_union(long_segments, F.array(normalize(F.col("text")))), ""
    )
    hashed = F.transform(
        passages, lambda passage: F.struct(F.xxhash64(passage), F.length(passage))
    )
    return levels.select(
        *_MESSAGE_KEYS, "level", F.inline(hashed).alias("passage", "size")
    )


def _lines(text: Column) -> Column:
    """Split text into lines tagged with their quote ``level``, dropping attributions and prepending a blank line."""

    def parse_section(section: Column, index: Column) -> Column:
        def with_level(line: Column) -> Column:
            n_markers = F.length(
                F.translate(F.regexp_extract(line, r"^[ \t>]*", 0), " \t", "")
            )
            return F.struct(
                F.when(index % 2 == 0, n_markers).otherwise(0).alias("level"),
                line.alias("text"),
            )

        return F.transform(F.split(section, "\n"), with_level)

    body = F.when(
        text.contains(">"), F.regexp_replace(text, _ATTRIBUTION, "")
    ).otherwise(text)
    # Odd-indexed sections are inside a code fence.
    return F.flatten(
        F.transform(F.split(F.concat(F.lit("\n"), body), r"\n(?=```)"), parse_section)
    )


def _strip_quotes(text: Column) -> Column:
    unquoted = F.array_join(
        F.filter(_lines(text), lambda line: line.level == 0).getField("text"), "\n"
    )
    return F.when(text.rlike(_HAS_QUOTE), F.btrim(unquoted, F.lit("\r\n"))).otherwise(
        text
    )
