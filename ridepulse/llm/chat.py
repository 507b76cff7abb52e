"""Format conversations as training text that can be read back exactly.

Grammar: a conversation is a sequence of turns, each ``<s>ROLE [INST] TEXT [/INST]</s>`` and a line
break.  A backslash right before a control string marks it as part of a role or text.  Each rendered
conversation is read back with the same grammar; if a turn differs from its source, the conversation
is rendered again with every control string inside its roles and texts escaped, and the job fails
should that ever differ too.

Null texts and roles are empty; turns with the same number follow each other by role, then text;
repeated rows are repeated turns; a null conversation id is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(?:</?s>|\[/?INST\])"
_TURN = r"(?s)<s>(.*?) \[INST\] (.*?) \[/INST\]</s>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?={CONTROL})", r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(?={CONTROL})", "")


def render(turns: Column, escaped: bool) -> Column:
    """Text of an array of turns (role, text)."""
    write = escape if escaped else (lambda text: text)
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<s>"), write(t["role"]), F.lit(" [INST] "), write(t["text"]), F.lit(" [/INST]</s>\n"))), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, formatted text, and the turns read back from that text."""
    said = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    grouped = rows.groupBy(conversation).agg(F.array_sort(F.collect_list(said)).alias("said")).select(
        conversation, F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    plain = grouped.withColumn("formatted", render(F.col("source"), False)).withColumn("turns", parse(F.col("formatted")))
    safe = plain.withColumn("formatted", F.when(F.col("turns") == F.col("source"), F.col("formatted")).otherwise(render(F.col("source"), True)))
    read = safe.withColumn("turns", parse(F.col("formatted")))
    checked = F.when(F.col("turns") == F.col("source"), F.col("turns")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back")))
    return read.select(conversation, "formatted", checked.alias("turns"))


def loss_text(turns: Column, role: str = "assistant") -> Column:
    """All text that a model is trained to produce: the role's texts in order, nothing between."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == role), lambda t: t["text"]), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests and sizes of each conversation's turns and loss text, as read back from its formatted text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return format_conversations(rows).withColumn("loss", loss_text(F.col("turns"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
