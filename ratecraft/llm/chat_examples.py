"""Chat training examples: every assistant reply with the whole conversation before it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows the opening bracket in the control strings of common chat templates:
#: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start + role + newline + text + end``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Break up control strings inside a text: one more backslash after the opening bracket.

    ``</s>`` becomes ``<\\/s>`` and ``<\\/s>`` becomes ``<\\\\/s>``, so :func:`unescape`
    restores every text, and no escaped text holds a control string.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def expand_replies(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One training example for each assistant turn, with all turns before it as context.

    Takes rows ``(conv_id, turn, role, text)`` and returns ``(conv_id, example, formatted,
    loss_start, loss_length)``: ``formatted`` ends with the reply, and only the
    ``loss_length`` code points from ``loss_start`` (0-based) are trained on. Turns after the
    last reply give a last example without trained text, so the examples of a conversation
    hold all of it. Contexts repeat by design: the output of a conversation grows with the
    square of its turns.

    Null texts and roles count as empty. Turns are ordered by ``turn`` (null first), then
    role and text, and repeated rows stay repeated turns. Rows without a ``conv_id`` form one
    conversation. An empty table gives no rows; other columns are left out.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(
                    F.lit(template.start), _escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(template.end)
                ).alias("piece"),
                F.when(t["role"] == template.trained_role, F.length(escape(t["text"]))).alias("trained"),
            ),
        ).alias("turns"),
    )
    last = F.size("turns")
    targets = F.filter(
        F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i)["trained"].isNotNull() | (i == last)
    )
    examples = talks.select("conv_id", "turns", F.posexplode(targets).alias("example", "target"))
    formatted = F.array_join(F.slice("turns", 1, F.col("target"))["piece"], "")
    length = F.coalesce(F.element_at("turns", F.col("target"))["trained"], F.lit(0))
    return examples.select("conv_id", "example", formatted.alias("formatted"), length.alias("loss_length")).select(
        "conv_id",
        "example",
        "formatted",
        (F.length("formatted") - len(template.end) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
    )


def trained_text(template: ChatTemplate = CHATML) -> Column:
    """The reply that an example is trained on, as it was before formatting."""
    return unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted example as an array of ``(role, text)``."""
    pieces = F.split(formatted, r"\Q" + template.end + r"\E")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            _unescape_role(F.substring_index(F.substr(p, F.lit(len(template.start) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """What formatted examples say, read back from them, one row per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` all
    trained text in order. Comparing them with digests of the source shows that formatting
    lost and changed nothing.
    """
    by_talk = examples.withColumn("trained", trained_text(template)).groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("example", "trained")))["trained"], ""
        ).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns = by_talk.withColumn("turns", parse_turns(F.col("longest"), template))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
