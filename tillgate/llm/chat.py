"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

Each assistant turn becomes a separate training example: the preceding turns are the context, and
the loss mask covers only that reply. Each turn is rendered once, and each example is a prefix of
the rendered conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``separator``, text and ``end``.

    These markers and the ``reserved`` strings of other common templates are always escaped in roles
    and text by inserting a backslash after their first character. If backslashes are already there,
    one more is added, which keeps the escaping reversible and leaves all other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        tokens = self.control_strings
        suffix_chars = "".join(token[1:] for token in tokens)
        if any(
            len(token) < 2 or "\\" in token or token[0] in suffix_chars
            for token in tokens
        ) or sum(
            token.startswith(prefix) for token in tokens for prefix in tokens
        ) > len(
            tokens
        ):
            raise ValueError(
                "Control strings need two characters and no backslash, none may start with "
                "another, and their first characters may not occur later in any of them"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All strings that are escaped."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, f"({self._openings()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, rf"({self._openings()})\\", "$1")

    def header(self, role: Column) -> Column:
        """Return the turn header: start marker, escaped role and separator."""
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs."""

        def parse_turn(rendered: Column) -> Column:
            parts = F.split(
                rendered, f"{re.escape(self.start)}|{re.escape(self.separator)}"
            )
            role = self.unescape(parts[1])
            text = self.unescape(parts[2])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def _openings(self) -> str:
        """Build a regex matching the first character of any control string, escaped or not."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.control_strings
        )


def expand_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    Each example contains ``conv_id``, its turn count ``n_turns``, the formatted ``text``, and the
    reply's code point range ``[loss_start, loss_end)``. To also train on the end marker, extend
    that range to the end of the text. With ``keep_unanswered``, a conversation that does not end in
    a reply produces one additional example with an empty loss range.

    Null texts and roles become empty strings. Turns are ordered by ``turn`` (nulls last), then by
    role and text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, regardless of name. Long texts are never truncated and appear in
    every later example of their conversation.

    Requires one shuffle. Each conversation is collected into a single row, since its last example
    needs the whole conversation anyway, and examples are sliced from that row one at a time.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )

    def render_turn(turn: Column) -> Column:
        return F.concat(
            template.header(turn.role), template.escape(turn.text), F.lit(template.end)
        )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn.role == ASSISTANT_ROLE
        keep_as_last_turn = F.lit(keep_unanswered) & (index + 1 == F.size("turns"))
        n_turns = (index + 1).alias("n_turns")
        return F.when(
            is_reply | keep_as_last_turn, F.struct(n_turns, is_reply.alias("is_reply"))
        )

    template_chars = len(
        template.start + ASSISTANT_ROLE + template.separator + template.end
    )
    reply_chars = F.length(F.element_at("rendered", F.col("n_turns"))) - template_chars
    loss_end = (F.length("text") - len(template.end)).cast("long")
    return (
        turns_df.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            F.transform("turns", render_turn).alias("rendered"),
            F.array_compact(F.transform("turns", build_target)).alias("targets"),
        )
        .select("conv_id", "rendered", F.inline("targets"))
        .withColumn("text", F.array_join(F.slice("rendered", 1, F.col("n_turns")), ""))
        .select(
            "conv_id",
            F.col("n_turns").cast("long"),
            "text",
            (loss_end - F.when(F.col("is_reply"), reply_chars).otherwise(0)).alias(
                "loss_start"
            ),
            loss_end.alias("loss_end"),
        )
    )


def summarize_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit metrics for each conversation using only its formatted examples.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text and newline per turn) come from
    parsing the longest example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under
    the loss masks, in order. ``formatted_chars`` is the total length of all examples.
    """
    start = F.col("loss_start")
    length = F.col("loss_end") - F.col("loss_start")
    loss_text = template.unescape(
        F.substring("text", (start + 1).cast("int"), length.cast("int"))
    )
    replies = F.sort_array(F.collect_list(F.struct("n_turns", loss_text.alias("text"))))
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    return (
        examples_df.groupBy("conv_id")
        .agg(
            F.max_by("text", "n_turns").alias("longest"),
            F.array_join(replies["text"], "").alias("trained"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumn("turns", template.parse(F.col("longest")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
