"""Repairs the turn structure of conversations at the least cost.

A conversation should read: an optional system message, then user and assistant in turn.
Four states say how far a valid reading has come: nothing yet, after a system message,
after a user's, after an assistant's. Each message is kept, given another role or deleted,
and empty messages may be inserted. Hirschberg's method finds the cheapest edits: cost
vectors over the states, from both ends, meet in the middle, which fixes the state there;
then each half is solved alone. Memory stays linear, and because whole stretches of a
conversation are solved like single messages, one conversation may spread over many tasks."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from riskloom.llm.common import stored

WHITE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: The next state for a role's initial; other initials can't follow.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or changed message takes in each state.
FITTING = "uuau"
#: What completes a conversation that ends in each state.
CLOSING = ("", "ua", "a", "")
#: Edits are written as K (kept), D (deleted), U or A (now the user's or assistant's), and u
#: or a for an empty message inserted before the next. Audits call the roles' letters R and I.
LETTERS, AUDIT = "UAua", "RRII"

Costs = tuple[int | None, ...]


def _only(state: int) -> Costs:
    return tuple(0 if s == state else None for s in range(4))


def _message_ways(code: str) -> list[list[tuple[int, str, str] | None]]:
    """Cheapest way (cost, audit, edits) from each state to each other over one message.

    ``code`` is x if the message must go, else its role's initial, in capitals if it is cut off."""
    ways: list[list[tuple[int, str, str] | None]] = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state, before, cost = start, "", 0
        for _ in range(3):
            found = [(state, DELETE, "D")]
            if code != "x":
                extra = TRUNCATED * code.isupper()
                fitting = FITTING[state]
                found.append((NEXT[state][fitting], RETYPE + extra, fitting.upper()))
                if code.lower() in NEXT[state]:
                    found.append((NEXT[state][code.lower()], extra, "K"))
            for end, price, edit in found:
                edits = before + edit
                way = (cost + price, edits.translate(str.maketrans(LETTERS, AUDIT)), edits)
                ways[start][end] = min(way, ways[start][end] or way)
            before, state, cost = before + FITTING[state], NEXT[state][FITTING[state]], cost + INSERT
    return ways


MESSAGE_WAYS = {code: _message_ways(code) for code in "xsuaoSUAO"}


def _ways(part: str | tuple) -> Sequence:
    """Ways over a message (by its code) or over a stretch of messages (as summarised)."""
    return MESSAGE_WAYS[part] if isinstance(part, str) else part


# Costs are kept relative to the cheapest state, so vectors recur and steps come from the cache.
@lru_cache(100_000)
def _forward(vector: tuple, part: str | tuple) -> tuple[int, tuple]:
    """Extends the paths to each state by one part. A path is (cost, place among the states'
    cheapest audits in ASCII order). No such audit begins another: each has one letter per
    message besides insertions and ends with one, so places alone decide later ties."""
    best: dict[int, tuple] = {}
    for known, ways in zip(vector, _ways(part)):
        for end, way in enumerate(ways):
            if known is not None and way is not None:
                path = (known[0] + way[0], known[1], way[1])
                best[end] = min(path, best.get(end, path))
    order = sorted(best, key=lambda s: best[s][1:])
    least = min(path[0] for path in best.values())
    return least, tuple((best[s][0] - least, order.index(s)) if s in best else None for s in range(4))


@lru_cache(100_000)
def _backward(costs: Costs, part: str | tuple) -> Costs:
    """Cheapest cost from each state over one part and on to the end."""
    totals = [[way[0] + rest for way, rest in zip(ways, costs) if way is not None and rest is not None] for ways in _ways(part)]
    least = min(min(t) for t in totals if t)
    return tuple(min(t) - least if t else None for t in totals)


def _paths(start: int, parts: Sequence) -> tuple[int, tuple]:
    total, vector = 0, tuple((0, 0) if s == start else None for s in range(4))
    for part in parts:
        shift, vector = _forward(vector, part)
        total += shift
    return total, vector


def crossings(parts: Sequence, start: int, final: Costs) -> list[int]:
    """The state after each part on the cheapest path, of equal ones that with the ASCII-least
    audit. ``final`` is the cost still to come in each end state."""
    half = len(parts) // 2
    ahead = _ways(parts[0])[start] if len(parts) == 1 else _paths(start, parts[:half])[1]
    behind = final if len(parts) == 1 else reduce(_backward, reversed(parts[half:]), final)
    able = [s for s in range(4) if ahead[s] is not None and behind[s] is not None]
    meet = min(able, key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    if len(parts) == 1:
        return [meet]
    return crossings(parts[:half], start, _only(meet)) + crossings(parts[half:], meet, final)


CLOSING_COSTS: Costs = tuple(INSERT * len(c) for c in CLOSING)


@lru_cache(100_000)
def summary(codes: str) -> tuple:
    """Ways over a whole stretch: (cost, place in audit order) from each state to each other."""
    found = [_paths(start, codes) for start in range(4)]
    return tuple(tuple(None if p is None else (total + p[0], p[1]) for p in vector) for total, vector in found)


@lru_cache(100_000)
def edits_of(codes: str, start: int, end: int | None) -> tuple[list[str], str]:
    """Edits of each message of a stretch, and what closes the conversation if it ends here."""
    states = crossings(codes, start, CLOSING_COSTS if end is None else _only(end))
    edits = [MESSAGE_WAYS[code][a][b][2] for code, a, b in zip(codes, [start, *states], states)]
    return edits, CLOSING[states[-1]] if end is None else ""


def _recalled(solve, codes: str, *ends: int | None):
    """Short conversations recur, so their solutions are kept; longer ones are solved anew."""
    return solve(codes, *ends) if len(codes) <= 64 else solve.__wrapped__(codes, *ends)


@F.udf(StringType(), useArrow=True)
def _summarised(codes: str) -> str:
    return json.dumps(_recalled(summary, codes))


@F.udf(ArrayType(IntegerType()), useArrow=True)
def _borders(summaries: list[str]) -> list[int]:
    """The state after each stretch of one conversation."""
    parts = [tuple(tuple(None if w is None else tuple(w) for w in ways) for ways in json.loads(s)) for s in summaries]
    return crossings(parts, 0, CLOSING_COSTS)


@F.udf(StructType().add("edits", ArrayType(StringType())).add("closing", StringType()), useArrow=True)
def _edited(codes: str, start: int, end: int | None) -> tuple[list[str], str]:
    return _recalled(edits_of, codes, start, end)


def _content(messages: DataFrame) -> DataFrame:
    """Messages with nulls in role and text as one space, and a digest of the text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    return messages.select("conv_id", "turn", role, text).withColumn("content", F.md5("text"))


def plan_repairs(messages: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a valid order of turns.

    ``messages`` has the columns conv_id, turn, role and text. Blank messages and those whose
    role and text came before must go; a message that does not end like a sentence costs 5 if
    it stays. Deleting costs 2, another role 1, an inserted empty message 5. Among equally
    cheap edits the audit that comes first in ASCII order wins.

    Returns a row per distinct message: conv_id, turn, role, content (digest of the text),
    copies, fault (blank, duplicate, truncated or null), previous (initial of the role before
    it, null for the first), edits and closing (see ``LETTERS``; closing follows the message
    and its copies, which are deleted). Conversations are ordered by turn, role and content,
    nulls first. A null conv_id is a conversation of its own, null roles and texts are one
    space, an empty table stays empty, and other columns are ignored.

    Only digests are sorted, into slices of near equal size. A conversation that lies in
    several slices is summarised per slice to fix the states at their borders."""
    place = ("conv_id", "turn", "role", "content")
    ending = F.rtrim("text", F.lit(WHITE))
    flags = (F.length(ending) == 0).alias("blank"), (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("cut")
    distinct = _content(messages).select(*place, *flags).groupBy(*place, "blank", "cut").agg(F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("key", F.struct(*place)), "distinct-messages")

    # A message comes first if it has the lowest turn among those with its role and text.
    lowest = F.when(F.count("turn") == F.count(F.lit(1)), F.min("turn")).alias("turn")
    first = distinct.groupBy("conv_id", "role", "content").agg(lowest).select(F.struct(*place).alias("key"), F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(letter)).otherwise(letter)
    faults = distinct.join(first, "key", "left").select(*place, "copies", fault.alias("fault"), code.alias("code"))
    sliced = faults.repartitionByRange(*place).withColumn("slice", F.spark_partition_id())
    inside = F.array_sort(F.collect_list(F.struct("turn", "role", "content", "copies", "fault", "code"))).alias("messages")
    # Stored, because another evaluation could cut other slices.
    stretches = stored(sliced.groupBy(F.struct("conv_id").alias("conversation"), "slice").agg(inside), "conversation-stretches")
    codes = F.array_join("messages.code", "")

    # Slices are contiguous, so at most one conversation lies across each border between them.
    parted = stored(stretches.groupBy("conversation").count().where("count > 1").select("conversation"), "parted-conversations")
    last = F.substring(F.element_at("messages", -1)["role"], 1, 1)
    parts = stretches.join(parted, "conversation").select("conversation", F.struct("slice", _summarised(codes).alias("summary"), last.alias("last")).alias("part"))
    chains = parts.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    chains = chains.withColumn("states", _borders("parts.summary"))
    border = F.transform("parts", lambda p, i: F.struct(
        p["slice"].alias("slice"), F.when(i > 0, F.get("states", i - 1)).otherwise(0).alias("start"),
        F.when(i < F.size("parts") - 1, F.get("states", i)).alias("end"), F.when(i > 0, F.get("parts", i - 1)["last"]).alias("before")))
    borders = stored(chains.select("conversation", F.inline(border)), "stretch-borders")

    edited = stretches.join(borders, ["conversation", "slice"], "left").select(
        "conversation", "messages", "before", _edited(codes, F.coalesce("start", F.lit(0)), F.col("end")).alias("plan"))
    rows = F.transform("messages", lambda m, i: F.struct(
        m["turn"].alias("turn"), m["role"].alias("role"), m["content"].alias("content"), m["copies"].alias("copies"), m["fault"].alias("fault"),
        F.when(i > 0, F.substring(F.get("messages", i - 1)["role"], 1, 1)).otherwise(F.col("before")).alias("previous"),
        F.get("plan.edits", i).alias("edits"), F.when(i == F.size("messages") - 1, F.col("plan.closing")).otherwise("").alias("closing")))
    return edited.select("conversation.conv_id", F.inline(rows))


def apply_repairs(messages: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn, role and content (the place of the message
    that a line belongs to), and ``lines``, its messages after the repair in order, each with
    role and text. Inserted messages are empty. Messages that leave nothing have no row."""
    place = ("conv_id", "turn", "role", "content")
    texts = _content(messages).select(F.struct(*place).alias("key"), "text").dropDuplicates(["key"])
    known = plan.where("edits <> 'D' or closing <> ''").withColumn("key", F.struct(*place)).join(texts, "key")

    def line(edit: Column) -> Column:
        role = F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.when(edit.isin("K", "U", "A"), F.col("text")).otherwise("").alias("text"))

    edits = F.filter(F.split(F.concat("edits", "closing"), ""), lambda e: ~e.isin("D", ""))
    return known.select(*place, F.transform(edits, line).alias("lines"))


def repair_report(messages: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired text for every conversation.

    gaps counts missing turns between the first and the last, illegal the neighbours whose
    roles cannot follow each other. The audit has one letter per edit: K kept, R another role,
    D deleted, I inserted."""
    plan = stored(plan_repairs(messages), "conversation-repairs")
    copies, fault = F.col("copies"), F.col("fault")
    pair = F.concat("previous", F.substring("role", 1, 1))
    audit = F.translate(F.concat("edits", F.repeat(F.lit("D"), (copies - 1).cast("int")), "closing"), LETTERS, AUDIT)
    spent = sum(F.length(F.translate(audit, "KRDI".replace(letter, ""), "")) * price for letter, price in (("R", RETYPE), ("D", DELETE), ("I", INSERT)))
    stays = (fault == "truncated") & ~F.col("edits").contains("D")
    order = F.struct("turn", "role", "content")
    found = plan.groupBy(F.struct("conv_id").alias("conversation")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(fault == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(fault == "duplicate", copies).when(fault == "blank", 0).otherwise(copies - 1)).alias("duplicate"),
        F.sum(F.when(fault == "truncated", 1).otherwise(0)).cast("long").alias("truncated"),
        F.sum(copies - 1 + F.when(pair.isNull() | pair.isin("su", "ua", "au"), 0).otherwise(1)).alias("illegal"),
        F.sum(spent + F.when(stays, TRUNCATED).otherwise(0)).cast("long").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct(order, audit.alias("audit")))).getField("audit"), "").alias("audit"))
    lines = F.transform("lines", lambda x: F.concat(x["role"], F.lit(":"), x["text"]))
    repaired = apply_repairs(messages, plan).select("conv_id", F.struct(order, F.array_join(lines, "\n").alias("text")).alias("part"))
    whole = F.array_join(F.array_sort(F.collect_list("part")).getField("text"), "\n")
    digests = repaired.groupBy(F.struct("conv_id").alias("conversation")).agg(F.sha2(whole, 256).alias("repaired_sha256"))
    joined = found.join(digests, "conversation", "left")
    empty = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return joined.select("conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", empty)
