"""Chat conversations as training texts, and back.

The turns of a conversation are sorted, neighbouring turns of one role merge
into one block, and the blocks are joined to a text with control strings around
them.  Control strings inside a turn's text are escaped, so that no text can
open or close a turn, and reading the result gives exactly the turns back.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChatTemplate(NamedTuple):
    """Control strings around the blocks of a conversation.

    A block is ``before_role``, the role, ``after_role``, its texts with
    ``between`` each two, and ``after_block``.  All but ``after_role`` start with
    a character that none of them has further on; escaping relies on it.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    between: str = "<+>"
    after_block: str = "</s>\n"

    def marks(self) -> str:
        """Pattern for the places inside control strings where an escape goes: behind the first character."""
        controls = [c.strip() for c in (self.before_role, self.between, self.after_block)]
        firsts = {c[0] for c in controls}
        if any(first in c[1:] for c in controls for first in firsts):
            raise ValueError("a control string holds the first character of one")
        return "|".join(rf"(?<={re.escape(c[0])})%s(?=\\*{re.escape(c[1:])})" for c in controls)


#: Turns of these roles are learned, the others only read.
LEARNED_ROLES = ("assistant",)
SEGMENTS = "array<struct<text: string, learned: boolean>>"


def escape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Put a backslash into every control string, and one more where some are there already."""
    return F.regexp_replace(text, template.marks().replace("%s", ""), r"\\")


def unescape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, template.marks().replace("%s", r"\\"), "")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), learned: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One row per conversation: conv_id, formatted, and segments.

    ``turns`` has conv_id, turn, role and text.  ``segments`` cuts ``formatted``
    into pieces and marks those that a model learns from: the texts of
    ``learned`` roles, without any control string.  A null text or role counts as
    empty; turns with equal numbers, or none, are ordered by role and text, and
    repeated rows stay.  Rows with a null conv_id form one conversation.  Other
    columns don't matter.  A conversation is one value, so Spark's limit of 2 GB
    for a value applies to it.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", empty).alias("role"), escape(F.coalesce("text", empty), template).alias("text")).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    # Each turn joins the last block if that has its role, else it starts one.
    blocks = F.expr("""aggregate(turns, CAST(array() AS array<struct<role: string, texts: array<string>>>), (blocks, t) ->
        IF(try_element_at(blocks, -1).role = t.role,
           concat(slice(blocks, 1, size(blocks) - 1), transform(slice(blocks, -1, 1), b -> struct(b.role, concat(b.texts, array(t.text)) AS texts))),
           concat(blocks, array(struct(t.role AS role, array(t.text) AS texts)))))""")
    segment = lambda text, is_learned: F.struct(text.alias("text"), is_learned.alias("learned"))

    def pieces(block: Column) -> Column:
        head = F.concat(F.lit(template.before_role), F.url_encode(block.role), F.lit(template.after_role))
        texts = F.transform(block.texts, lambda text, i: F.array(
            segment(F.when(i == 0, head).otherwise(template.between), F.lit(False)), segment(text, block.role.isin(*learned))))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(template.after_block), F.lit(False))))

    return (sorted_turns.select("conv_id", blocks.alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", pieces)).cast(SEGMENTS).alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, in order, as structs of role and text."""
    quoted = lambda control: re.escape(control)
    blocks = F.split(formatted, quoted(template.after_block))

    def turns(block: Column) -> Column:
        parts = F.split(block, quoted(template.after_role), 2)
        role = F.url_decode(F.substring(parts[0], len(template.before_role) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], quoted(template.between)), lambda text: F.struct(role.alias("role"), unescape(text, template).alias("text")))

    return F.flatten(F.transform(F.filter(blocks, lambda block: block != ""), turns))


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that the segments mark as learned, unescaped, with nothing between."""
    learned = F.filter(segments, lambda s: s.learned)
    return F.array_join(F.transform(learned, lambda s: unescape(s.text, template)), "")
