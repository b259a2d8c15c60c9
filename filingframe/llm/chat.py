"""Chat formatting with a grammar round trip.

Every turn is written between the marks of its role. The rendered conversation is
parsed again by the template's grammar; where the turns read back differ from the
source, or text holds a mark of its own, the texts are escaped and the result must
then read back identical. An escaped mark has a backslash after its first
character, one more than it had before, so escaping is reversible for any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM, USER, ASSISTANT, OTHER = ("<<SYS>>", "<</SYS>>"), ("[INST]", "[/INST]"), ("<s>", "</s>"), (
    "[TURN]", "[/TURN]")
_ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
_TAIL = r"(?:/?s>|</?SYS>>|/?INST\]|/?TURN\])"
MARK = rf"[<\[]{_TAIL}"
_TURN = r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|\[TURN\].*?\[/TURN\]"


def escape(text: Column) -> Column:
    """Text in which no mark of the template is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_TAIL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_TAIL})", "$1$2")


def _body(turn: Column) -> Column:
    """What stands between the marks; an unknown role is written with its length before the text."""
    return F.when(turn["role"].isin(*_ROLES), turn["text"]).otherwise(
        F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))


def _render(turn: Column, escaped: bool) -> Column:
    body = escape(_body(turn)) if escaped else _body(turn)
    out = F.concat(F.lit(OTHER[0]), body, F.lit(OTHER[1]))
    for role, (start, end) in _ROLES.items():
        out = F.when(turn["role"] == role, F.concat(F.lit(start), body, F.lit(end))).otherwise(out)
    return out


def _parse_turn(turn: Column) -> Column:
    def inner(marks: tuple[str, str]) -> Column:
        return unescape(F.substring(turn, F.lit(len(marks[0]) + 1),
                                    F.length(turn) - len(marks[0]) - len(marks[1])))

    size = F.substring_index(inner(OTHER), ":", 1)
    rest = F.substring(inner(OTHER), F.length(size) + 2, F.length(turn))
    n = F.coalesce(F.expr("try_cast(null as int)"), size.try_cast("int"), F.lit(0))
    out = F.struct(F.substring(rest, F.lit(1), n).alias("role"),
                   F.substring(rest, n + 1, F.length(turn)).alias("text"))
    for role, marks in _ROLES.items():
        out = F.when(turn.startswith(marks[0]),
                     F.struct(F.lit(role).alias("role"), inner(marks).alias("text"))).otherwise(out)
    return out


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, by the template's grammar."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _parse_turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def _loss_spans(parts: Column) -> Column:
    """Zero-based start and length of each assistant text in the joined parts."""
    empty = F.array().cast("array<struct<start:int,length:int>>")
    start, end = ASSISTANT

    def add(state: Column, part: Column) -> Column:
        span = F.struct((state["at"] + len(start)).alias("start"),
                        (F.length(part) - len(start) - len(end)).alias("length"))
        return F.struct((state["at"] + F.length(part)).alias("at"),
                        F.when(part.startswith(start), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
                       lambda state: state["spans"])


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans, escaped): one formatted text a conversation.

    Rows are turns (conv_id, turn, role, text) in the order of `turn`, null turns
    first, equal ones by role and text; repeated rows are repeated turns. A null text
    or role counts as empty. Rows with a null conv_id form one conversation. Other
    columns are ignored. `loss_spans` marks each assistant text. The job fails if a
    conversation does not read back as it was.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))

    def joined(parts: Column) -> Column:
        return F.array_join(parts, "")

    plain = F.transform("turns", lambda t: _render(t, escaped=False))
    tried = talks.withColumn("parts", plain)
    text = joined(F.col("parts"))
    clean = (F.regexp_count(text, F.lit(MARK)) == 2 * F.size("turns")) & (
        read_turns(text) == F.col("turns"))
    chosen = tried.withColumn("escaped", ~clean).withColumn("parts", F.when(
        F.col("escaped"), F.transform("turns", lambda t: _render(t, escaped=True))
    ).otherwise(F.col("parts"))).withColumn("formatted", joined(F.col("parts")))
    same = ~F.col("escaped") | (read_turns(F.col("formatted")) == F.col("turns"))
    return chosen.select(
        "conv_id",
        F.when(same, F.col("formatted")).otherwise(F.raise_error(
            F.concat(F.lit("conversation does not read back: "), F.col("conv_id").cast("string")))
        ).alias("formatted"),
        _loss_spans(F.col("parts")).alias("loss_spans"), "escaped")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn and loss digests read back from formatted conversations."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
