"""Format conversations as training text in which one reply at a time is trainable.

Every assistant turn becomes an example: all turns before it are its context, and
only its own text counts for the loss.  The formatted text of a conversation is
stored once, one segment per turn; an example names the prefix that is its
context by its length, so a long conversation isn't copied for each of its
replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.running import running_sum

BEGIN, END = "<s>", "</s>"
#: What follows the first character of a control string: <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
CONTROL = r"/?s>|/?INST\]|</?SYS>>"
#: Turns of one conversation that are ordered in one task.
TURNS_IN_BLOCK = 1024


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more into those that have some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    parts = F.split(unescape(line), r"\\\\")
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One segment per turn: ``<s>role``, a line end, the escaped text, ``</s>``.

    Returns ``conv_id``, ``turn``, ``segment``, ``start`` (characters of the
    conversation's text before the segment), ``is_target`` and, for targets,
    ``loss_from`` and ``loss_to`` (characters of that text, the end excluded).
    Turns follow each other by ``turn``, ties by role and text; a NULL turn
    comes first.  NULL roles and texts are empty; repeated rows are further
    turns; an empty table gives no segments; extra columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(BEGIN), _role_line(role), F.lit("\n"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), head.alias("head"), escape(text).alias("body"))
    turns = turns.select(
        "conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("segment"), (F.col("role") == "assistant").alias("is_target"),
        F.length("head").alias("head_chars"), F.length("body").alias("body_chars"),
        F.floor(F.col("turn") / TURNS_IN_BLOCK).alias("block")).withColumn("chars", F.length("segment").cast("long"))
    placed = running_sum(turns, "conv_id", "block", [F.col("turn"), F.col("segment")], "chars", "start")
    begin = F.when(F.col("is_target"), F.col("start") + F.col("head_chars"))
    return placed.select("conv_id", "turn", "segment", "start", "is_target", begin.alias("loss_from"),
                         (begin + F.col("body_chars")).alias("loss_to"))


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``format_turns``.

    An example's text is the first ``context_chars`` characters of its
    conversation followed by ``reply``; only characters ``loss_from`` to
    ``loss_to`` of it are trainable.  Conversations without a reply have none.
    """
    return turns.where("is_target").select("conv_id", "turn", F.col("start").alias("context_chars"),
                                           F.col("segment").alias("reply"), "loss_from", "loss_to")


def read_back(turns: DataFrame, examples: DataFrame) -> DataFrame:
    """Digests per conversation: of its turns, read from formatted segments, and of the trainable text of its examples.

    A conversation's text is gathered in one row, so it may not exceed 2 GB.
    """
    line_end = F.instr("segment", "\n")
    role = _role_of(F.substring(F.col("segment"), F.lit(len(BEGIN) + 1), line_end - len(BEGIN) - 1))
    text = unescape(F.substring(F.col("segment"), line_end + 1, F.length("segment") - line_end - len(END)))
    said = turns.select("conv_id", F.struct("start", F.concat(role, F.lit("\n"), text, F.lit("\n")).alias("said"), F.lit("").alias("loss")).alias("t"),
                        F.length("segment").alias("chars"))
    first, length = (F.col("loss_from") - F.col("context_chars") + 1).cast("int"), (F.col("loss_to") - F.col("loss_from")).cast("int")
    learnt = examples.select("conv_id", F.struct(F.col("context_chars").alias("start"), F.lit("").alias("said"),
                                                 unescape(F.substring(F.col("reply"), first, length)).alias("loss")).alias("t"), F.lit(None).cast("int").alias("chars"))
    gathered = said.unionByName(learnt).groupBy("conv_id").agg(
        F.count("chars").alias("n_turns"), F.array_sort(F.collect_list("t")).alias("t"), F.sum("chars").alias("formatted_chars"))
    said, loss_text = F.concat_ws("", "t.said"), F.concat_ws("", "t.loss")
    return gathered.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(loss_text).cast("long").alias("loss_chars"),
                           F.sha2(loss_text, 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations, expand their replies to examples, and return the digests of both."""
    turns = format_turns(conversations)
    return read_back(turns, expand_replies(turns))
