"""Window packing, turn repair and vector codes against plain versions on small rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.packing import LEAST_PIECE, fill_windows, pack, window_sizes
from riskloom.llm.turn_repair import apply_repairs, edits_of, plan_repairs, repair_report
from riskloom.llm.vector_codes import compress, restore


def test_packed_pieces_hold_every_token_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n ", "It's <|endoftext|>NAÏVE ½ x² 北京 \x1cé é <|STARTOFTEXT|> 's", "same", "same", "word " * 40_000, "ΣΑΣ ς 12345 !!??"]
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}") for i, t in enumerate(texts)] + [(None, "no id", "s1")]
    docs = spark.createDataFrame(rows, "id int, text string, source string").withColumns({"queue": F.lit("kept"), "start": F.lit("own")})
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, path, text="text", source="source", end=2).collect():
        assert r.queue == "kept" and len(r.ids) == 4 * r.length
        pieces[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    library = tokenizers.Tokenizer.from_file(path)
    for i, text, _ in rows:
        found = sorted(pieces[i], key=lambda r: r.start)
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == want
        assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found)])[:-1].tolist() and found[0].doc_tokens == len(want)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] in {1 << b for b in range(13)}
    assert pack(docs.limit(0), path, text="text", source="source", end=2).count() == 0


def test_every_source_keeps_to_its_share():
    rng = random.Random(5)
    owners = [rng.choice([0] * 6 + [1] * 3 + [2]) for _ in range(900)]
    lengths = [rng.randint(1, 3_000) for _ in owners]
    totals = np.bincount(owners, lengths)
    shares = totals / totals.sum()
    found = fill_windows(lengths, owners, shares, np.zeros(3), window_sizes(sum(lengths), 4096))
    counts = np.zeros((max(found.window) + 1, 3))
    np.add.at(counts, (found.window, np.array(owners)[found.chunk]), found.length)
    off = np.cumsum(counts, axis=0) - np.cumsum(counts.sum(axis=1))[:, None] * shares
    assert np.abs(off).max() <= 3 * LEAST_PIECE  # at every window, not only in the end
    # A source that starts in debt waits until the others have caught up.
    late = fill_windows([4096, 4096], [0, 1], np.array([0.5, 0.5]), np.array([-9000.0, 9000.0]), [4096, 4096])
    assert [late.chunk[0], late.chunk[-1]] == [1, 0]


def plain_edits(codes: str) -> str:
    """The cheapest audit, least in ASCII order, from the costs of all suffixes in all states."""
    follow = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
    fits = ["u", "u", "a", "u"]
    costs = [[0] * 4 for _ in codes] + [[0, 10, 5, 0]]

    def options(i, state):
        if i < len(codes):
            code, extra = codes[i].lower(), 5 * codes[i].isupper()
            yield "D", 2 + costs[i + 1][state], i + 1, state
            if code != "x":
                yield "R", 1 + extra + costs[i + 1][follow[state][fits[state]]], i + 1, follow[state][fits[state]]
                if code in follow[state]:
                    yield "K", extra + costs[i + 1][follow[state][code]], i + 1, follow[state][code]

    for i in reversed(range(len(codes))):
        costs[i] = [min(o[1] for o in options(i, s)) for s in range(4)]
        for _ in range(2):
            costs[i] = [min(c, 5 + costs[i][follow[s][fits[s]]]) for s, c in enumerate(costs[i])]
    i = state = 0
    audit = ""
    while i < len(codes) or state in (1, 2):
        after = follow[state][fits[state]]
        choices = [*options(i, state), ("I", 5 + costs[i][after], i, after)]
        letter, _, i, state = min(o for o in choices if o[1] == costs[i][state])
        audit += letter
    return audit


def test_edits_are_cheapest_and_least():
    rng = random.Random(3)
    for n in [1, 2, 3, 4, 5, 6, 7, 30, 200] * 40:
        codes = "".join(rng.choice("xsuaoSUAO" if n % 2 else "uauaUAx") for _ in range(n))
        edits, closing = edits_of(codes, 0, None)
        assert ("".join(edits) + closing).translate(str.maketrans("UAua", "RRII")) == plain_edits(codes), codes


def test_one_long_conversation_spreads_over_slices(spark):
    # Made-up turns: one conversation holds most rows, with copies, blanks and cut-off texts.
    rng = random.Random(9)
    rows = [(1, i // 2, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["", "Yes.", f"It is {i}.", f"and {i}"])) for i in range(3_000)]
    rows += [(2, None, None, None), (None, 0, "user", "Hi."), (None, 1, "assistant", "Hi."), (None, 1, "assistant", "Hi."), (3, 0, "system", "Be kind.")]
    chats = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumns({"slice": F.lit("own"), "edits": F.lit("own")})
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        plan = plan_repairs(chats).collect()
        report = {r.conv_id: r for r in repair_report(chats).collect()}
    finally:
        spark.conf.unset(setting)
    place = sorted((r for r in plan if r.conv_id == 1), key=lambda r: (r.turn, r.role, r.content))
    codes = ["x" if r.fault in ("blank", "duplicate") else r.role[0].replace("t", "o") for r in place]
    codes = [c.upper() if r.fault == "truncated" else c for r, c in zip(place, codes)]
    whole = plain_edits("".join(codes))
    assert report[1].audit.replace("D", "") == whole.replace("D", "")
    assert report[1].audit.count("D") == whole.count("D") + sum(r.copies - 1 for r in place)
    assert report[None].audit == "KKD" and report[None].duplicate == 1
    assert (report[2].blank, report[2].audit, report[2].gaps) == (1, "D", 0)
    assert report[3].audit == "D" and report[3].cost == 2
    lines = {r.conv_id: r.lines for r in apply_repairs(chats, plan_repairs(chats)).where("turn = 0 and conv_id is null").collect()}
    assert [(x.role, x.text) for x in lines[None]] == [("user", "Hi.")]
    assert repair_report(chats.limit(0)).count() == 0


def test_codes_equal_all_distances(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-9, 9, (400, 12))
    x[200:] = x[:200]  # ties and repeated rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [1, None] * 6), (502, [1]), (None, [0] * 12)]
    vectors = spark.createDataFrame(rows, "id int, vector array<int>").withColumn("error", F.lit("own"))
    coded, books = compress(vectors, key="id", vector="vector", parts=3, entries=70, rounds=3)
    kept = np.vstack([x, np.zeros((1, 12), int)]).reshape(-1, 3, 4)
    want = kept[:70].swapaxes(0, 1).copy()
    for last in (False, False, False, True):
        squares = ((kept[:, :, None] - want[None]) ** 2).sum(axis=3)
        best = squares.argmin(axis=2)
        for p, e in np.ndindex(3, 70) if not last else ():
            if (best[:, p] == e).any():
                want[p, e] = kept[best[:, p] == e, p].sum(axis=0) // (best[:, p] == e).sum()
    assert (books == want).all()
    found = {r.id: r for r in restore(coded.withColumnRenamed("vector", "old"), books, "vector").collect()}
    assert set(found) == {*range(400), None}
    for i, r in found.items():
        row = 400 if i is None else i
        assert list(r.code) == best[row].tolist() and r.error == squares[row].min(axis=1).sum()
        assert r.vector == want[range(3), best[row]].ravel().tolist() and r.error == sum((a - b) ** 2 for a, b in zip(r.old, r.vector))
    assert compress(vectors.limit(0), key="id", vector="vector")[0].count() == 0
