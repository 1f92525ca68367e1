r"""Format reply trees as training conversations, using only built-in Spark functions.

A turn is serialized as ``<|im_start|>role\ntext<|im_end|>\n``. Every special token starts with
``<|``, so ``<|`` in message text is escaped as ``<\|``, ``<\|`` as ``<\\|``, and so on.
The escaping is reversible and leaves all other text unchanged. Roles are percent-encoded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.reply_trees import best_paths
from logtally.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def format_reply_trees(
    messages: DataFrame, branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. See :func:`logtally.llm.reply_trees.best_paths` for path ranking,
    tie-breaking, and the handling of orphans and cycles.

    The result has ``conv_id``, ``branch``, ``leaf_id``, ``path_score``, ``formatted`` and the loss
    mask ``loss_spans``: the zero-based ``start`` and ``length``, in code points of ``formatted``,
    of each ``trained_role`` message text.

    A null role or text is treated as empty, and a null or NaN score as 0. Rows with a null
    ``conv_id`` or ``message_id`` are dropped. Messages are deduplicated by keeping the row that
    sorts highest by score, role and text.
    """
    version = F.struct(
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("parent_id").alias("parent"),
    )
    nodes = materialize(
        messages.dropna(subset=["conv_id", "message_id"])
        .groupBy(F.col("conv_id").alias("tree"), F.col("message_id").alias("node"))
        .agg(F.max(version).alias("version"))
        .select("tree", "node", "version.*")
    )
    paths = best_paths(nodes.drop("role", "text"), branches)
    turns = paths.join(nodes, ["tree", "node"]).withColumns(
        {
            "header": F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")),
            "text": escape(F.col("text")),
        }
    )

    serialized = F.concat("header", "text", F.lit(TURN_END))
    running_window = Window.partitionBy("tree", "branch").orderBy("depth")
    start = (
        F.sum(F.length(serialized)).over(running_window)
        - len(TURN_END)
        - F.length("text")
    )
    span = F.struct(start.cast("int").alias("start"), F.length("text").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("role") == trained_role, span))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", serialized.alias("written")))
    )
    return (
        turns.groupBy("tree", "branch", "leaf", "path_score")
        .agg(
            F.array_join(sorted_turns["written"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .withColumnsRenamed({"tree": "conv_id", "leaf": "leaf_id"})
    )


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to single-branch reply trees.

    Each row becomes a reply to the previous one, so all rows are kept, including duplicates. Rows
    are ordered by ``turn``, ``role`` and ``text``, with null turns and roles last.
    """
    text = F.coalesce("text", F.lit(""))
    sort_keys = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), text]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    messages = turns.select("conv_id", row_number.alias("message_id"), "role", "text")
    return messages.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each span of the loss mask."""

    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
            )
            return unescape(
                F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")
            )

        return F.transform(loss_spans, extract_span)

    # Encode once as fixed-width UTF-32 so spans can be located without scanning from the start.
    return F.transform(F.array(F.encode(formatted, "UTF-32")), extract_spans)[0]


def audit_formatted(conversations: DataFrame) -> DataFrame:
    """Parse each formatted conversation and return counts and checksums of its contents.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped texts in the loss mask, joined without a separator.
    """
    parsed = conversations.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
