"""Chat formatting: typed message parts to one training text with a loss mask."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|body|>", "<|end|>\n"
#: Tokens that one unit of an attachment stands for: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PART = "struct<kind:string,text:string,ref:string,units:long>"


def escape(text: Column) -> Column:
    """Puts a tilde after every ``<``, so that no text can hold a control string, also not
    one that is spread over several parts. Other characters stay as they are."""
    return F.replace(text, F.lit("<"), F.lit("<~"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<~"), F.lit("<"))


def text_part(text: Column) -> Column:
    """A text as the list of one typed part."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("ref"), none.cast("long").alias("units")))


def _visit(part: Column, place: Column, tokens: Mapping[str, int]) -> Column:
    """What one part adds to the text and to the attachments, by its kind."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    rate = F.lit(0)
    for name, each in tokens.items():
        rate = F.when(kind == name, each).otherwise(rate)
    # A kind must not end its placeholder early.
    named = F.replace(escape(kind), F.lit("|>"), F.lit("|~>"))
    placeholder = F.concat(F.lit("<|"), named, F.lit(":"), place.cast("string"), F.lit("|>"))
    return F.struct(
        (kind != "text").alias("attached"),
        F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder).alias("shown"),
        kind.alias("kind"), place.alias("place"), part["ref"].alias("ref"),
        (F.coalesce(part["units"], F.lit(0)) * rate).alias("tokens"),
    )


def format_chats(messages: DataFrame, tokens: Mapping[str, int] = TOKENS_PER_UNIT, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    ``parts`` is an array of ``PART`` structs. A visitor turns each part into text: texts
    are escaped, every other kind becomes a placeholder ``<|kind:n|>`` with n counting the
    parts of its message from 0. Returned columns: conv_id, formatted, attachments (turn
    index, kind, place, ref and expanded tokens, in order) and loss_spans (turn index,
    start and length in code points inside that rendered turn) over the ``learn_from``
    role's bodies.

    Turns are ordered by turn, role and content, null turns first; repeated rows are kept
    as turns of their own. Null roles and texts are empty, null or empty part lists make an
    empty body, kinds without a rate expand to 0 tokens. A null conv_id is a conversation
    of its own. Other columns are ignored; an empty table stays empty."""
    parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))
    visited = F.transform(parts, lambda part, i: _visit(part, i, tokens))
    role = escape(F.coalesce(F.col("role"), F.lit("")))
    rendered = messages.select("conv_id", "turn", role.alias("role"), visited.alias("parts")).select(
        "conv_id", "turn", "role",
        F.array_join(F.transform("parts", lambda p: p["shown"]), "").alias("body"),
        F.filter("parts", lambda p: p["attached"]).alias("attached"),
    )
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "body", "attached")))
    chats = rendered.groupBy("conv_id").agg(turns.alias("turns"))
    text = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(BODY), t["body"], F.lit(END)))
    attachments = F.flatten(F.transform("turns", lambda t, i: F.transform(t["attached"], lambda a: F.struct(
        i.alias("turn_index"), a["kind"].alias("kind"), a["place"].alias("place"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    spans = F.transform("turns", lambda t, i: F.struct(
        t["role"].alias("role"), i.alias("turn_index"),
        (F.length(t["role"]) + len(START) + len(BODY)).alias("start"), F.length(t["body"]).alias("length")))
    learned = F.transform(F.filter(spans, lambda s: s["role"] == learn_from), lambda s: F.struct(s["turn_index"], s["start"], s["length"]))
    return chats.select("conv_id", F.array_join(text, "").alias("formatted"), attachments.alias("attachments"), learned.alias("loss_spans"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Reads formatted conversations back: conv_id, turns (role and text, unescaped, with
    placeholders left in place) and learned (the text under the loss mask)."""
    pieces = F.split("formatted", r"<\|end\|>\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    halves = F.transform(pieces, lambda p: F.split(p, r"<\|body\|>"))
    turns = F.transform(halves, lambda h: F.struct(
        unescape(F.substring(h[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(h[1]).alias("text")))
    masked = F.transform("loss_spans", lambda s: unescape(F.get(F.col("pieces"), s["turn_index"]).substr(s["start"] + 1, s["length"])))
    return chats.withColumn("pieces", pieces).select("conv_id", "formatted", turns.alias("turns"), F.array_join(masked, "").alias("learned"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Formats text messages (conv_id, turn, role, text), reads the result back and returns
    a digest of each conversation's turns and of the text that training learns from."""
    typed = messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(typed)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
