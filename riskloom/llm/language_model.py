"""Hierarchical Pitman-Yor language model over words, with scores for whole texts.

The model is a hierarchy of Chinese restaurants. A token's customers sit in the restaurant
of its context, the word before it; every distinct context has its own. Every table there
sends one customer to the root restaurant, which all contexts share, and tables of the root
draw from a uniform choice over the known words and one unknown word.

How the work is dealt out: texts are cut into chunks. A chunk sends its distinct (word,
context) cells with their counts to the blocks of a grid, whose rows are groups of words and
whose columns are groups of contexts, so that neither a frequent word nor a frequent context
meets in one task. What a word or a context holds in all blocks is summed in a task that owns
it, and sent back to the blocks that have it; no task holds the totals of all restaurants.
Seating is a function of the counts, those sums and a seed. It is replayed where it is needed
instead of being stored, also after an executor is lost.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import text_slices
from riskloom.llm.words import split_words

END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and for the context of its first word
SWEEPS, BURN_IN, SEED = 3, 1, 11
STRENGTH = 1.0
EXACT = 24  # customers of one cell that are seated in a single exact draw
CHUNK_BYTES = 16_000_000
SCORE_STEP = 1e-4  # scores of single words travel in steps of this size
WORD, CONTEXT = 0, 1


def _group(hashes: np.ndarray, side: int, shift: int = 20) -> np.ndarray:
    return ((hashes >> np.uint64(shift)) % np.uint64(side)).astype(np.int64)


@dataclass
class Chunk:
    """Distinct cells of some texts, sorted by block, word and context."""

    blocks: np.ndarray  # block of each cell
    words: np.ndarray  # hash of each cell's word
    contexts: np.ndarray
    counts: np.ndarray  # occurrences in training texts
    tokens: np.ndarray  # the cell of each token
    sizes: np.ndarray  # tokens of each text

    def stamp(self) -> int:
        return zlib.crc32(self.contexts.tobytes(), zlib.crc32(self.words.tobytes()))


def _chunk(texts: pa.Array, training: np.ndarray, side: int) -> Chunk:
    found = split_words(texts)
    hashes = np.append(found.hashes(), END)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    hashes = hashes[order]
    sizes = np.bincount(found.rows, minlength=len(texts)) + 1
    sequence = np.full(sizes.sum(), rank[-1])
    sequence[np.arange(len(found.codes)) + found.rows] = rank[found.codes]
    # The token before a text's first word is the end of the text before it.
    keys, tokens = np.unique(sequence * len(hashes) + np.roll(sequence, 1), return_inverse=True)
    counts = np.bincount(tokens, weights=np.repeat(training, sizes), minlength=len(keys))
    word, context = np.divmod(keys, len(hashes))
    group = _group(hashes, side)
    blocks = group[word] * side + group[context]
    order = np.argsort(blocks, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    return Chunk(blocks[order], hashes[word[order]], hashes[context[order]], counts[order].astype(np.uint32), place[tokens], sizes)


def _chunks(batches: Iterator[pa.RecordBatch], side: int) -> Iterator[tuple[int, pa.RecordBatch, Chunk]]:
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(text_slices(batches, "text", CHUNK_BYTES)):
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(float)
        yield first + number, batch, _chunk(batch.column("text"), training, side)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    """A batch of rows; NumPy arrays become their bytes."""
    return pa.RecordBatch.from_pylist([{k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in row.items()} for row in rows])


def _packed(values: np.ndarray) -> bytes:
    """Numbers that are mostly small, by byte planes, so that they shrink to about what they tell."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(values.size, -1).T.tobytes()
    return values.size.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(bytes(data[8:]), size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).reshape(-1).view(kind)


def _packed_names(hashes: np.ndarray) -> bytes:
    """Rising hashes, by their distances."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_names(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


@dataclass
class Totals:
    """A few sums over all restaurants."""

    root_tables: float
    tables: float  # of all contexts: the customers of the root
    words: float  # distinct words of the training texts
    single: float  # words that occur once, whose seating never changes
    tokens: float
    discount: float
    root_discount: float

    def root(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of words in the root restaurant, given their customers and tables."""
        new = (STRENGTH + self.root_discount * self.root_tables) / (self.words + 1)
        return (customers - self.root_discount * tables + new) / (STRENGTH + self.tables)


def _partition_weights(discount: float) -> np.ndarray:
    """log of the weight of all ways to seat c customers at t tables, for c and t to EXACT."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[0, 0] = 0.0
    tables = np.arange(1, EXACT + 1)
    for c in range(EXACT):
        more = np.log(np.maximum(c - discount * tables, 1e-300)) + ways[c, 1:]
        ways[c + 1, 1:] = np.logaddexp(ways[c, :-1], np.where(tables <= c, more, -np.inf))
    return ways


def seat(rng: np.random.Generator, customers: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float) -> np.ndarray:
    """Draws the tables of each cell given everyone else: the Gibbs step.

    ``others`` are the restaurant's tables with other words. Up to EXACT customers, the
    number of tables is drawn from its exact conditional distribution. Further customers
    sit down in blocks of a sixteenth of those seated, each block under one probability and
    without regard to later ones. That gives frequent cells more tables than the exact
    distribution: often less than a fifth more, but two to four times as many where a busy
    restaurant expects few. What the surplus takes from the cell's own count is mostly below
    3% of it, and was 22% in the worst case measured."""
    tables = np.minimum(customers, 1.0)
    ways = _partition_weights(discount)
    first = np.minimum(customers, EXACT).astype(int)
    for c in range(2, EXACT + 1):
        cells = np.flatnonzero(first == c)
        new = np.log(STRENGTH + discount * (others[cells, None] + np.arange(c))) + np.log(parent[cells, None])
        tables[cells] = 1 + np.argmax(ways[c, 1 : c + 1] + np.cumsum(new, axis=1) + rng.gumbel(size=new.shape), axis=1)
    seated = EXACT
    cells = np.flatnonzero(customers > seated)
    while len(cells):
        block = np.minimum(customers[cells] - seated, max(1, seated // 16)).astype(int)
        new = (STRENGTH + discount * (others[cells] + tables[cells])) * parent[cells]
        tables[cells] += rng.binomial(block, new / (new + seated - discount * tables[cells]))
        seated += max(1, seated // 16)
        cells = cells[customers[cells] > seated]
    return tables


class Block:
    """All cells of a group of words with a group of contexts, from the messages of every chunk."""

    def __init__(self, number: int, side: int, messages: list[tuple]):
        self.number, self.side, self.messages = number, side, sorted(messages, key=lambda m: m[0])
        words = [np.repeat(_unpacked_names(m[2]), _unpacked(m[3], np.uint32)) for m in self.messages]
        contexts = [_unpacked_names(m[4])[_unpacked(m[5], np.uint32)] for m in self.messages]
        names = [np.unique(np.concatenate(x), return_inverse=True) for x in (words, contexts)]
        self.names = [n for n, _ in names]  # hashes of words and of contexts
        keys, self.places = np.unique(names[WORD][1] * len(self.names[CONTEXT]) + names[CONTEXT][1], return_inverse=True)
        self.cells = np.divmod(keys, len(self.names[CONTEXT]))  # word and context of each cell
        self.count = np.bincount(self.places, weights=np.concatenate([_unpacked(m[6], np.uint32) for m in self.messages]))

    def summed(self, kind: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.cells[kind], weights=values, minlength=len(self.names[kind]))

    def owners(self, kind: int, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The tasks that own the chosen words or contexts, each with the places of its own."""
        group = self.number // self.side if kind == WORD else self.number % self.side
        part = _group(self.names[kind][chosen], self.side, 40)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(self.side + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            yield group * self.side + int(i), chosen[order[cuts[i] : cuts[i + 1]]]

    def tell(self, kind: int, chosen: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, tuple]]:
        for owner, places in self.owners(kind, chosen):
            yield owner, (kind, self.number, _packed_names(self.names[kind][places]), _packed(np.stack([c[places] for c in columns]).astype(np.int64)))

    def hear(self, kind: int, chosen: np.ndarray, answers: dict, sweep: int, into: np.ndarray) -> np.ndarray:
        """``into`` with the columns of the chosen words or contexts replaced by their owners' sums."""
        into = into.copy()
        for owner, places in self.owners(kind, chosen):
            into[:, places] = _unpacked(answers[sweep, kind, owner], np.int64).reshape(-1, len(places))[: len(into)]
        return into


def _block(records: Iterator[tuple], side: int) -> tuple[Block | None, dict]:
    """The block of a task, and the sums its words and contexts got after each sweep."""
    messages, answers, number = [], {}, 0
    for number, record in records:
        if record[0] == "cells":
            messages.append(record[1:])
        else:
            answers[record[1:4]] = record[4]
    return (Block(number, side, messages) if messages else None), answers


def _replay(block: Block, answers: dict, history: list[Totals]) -> Iterator[tuple]:
    """Before any sweep and after each: tables of the cells, what words and contexts hold, and which can change.

    After the last sweep, the sums are still those of the sweep before, unless its answers are there."""
    everyone = [np.arange(len(n)) for n in block.names]
    held = [block.hear(k, everyone[k], answers, 0, np.zeros((3, len(everyone[k])))) for k in (WORD, CONTEXT)]
    customers, seen = held[CONTEXT][0], held[WORD][0]
    # A cell with one customer has one table, so only some sums change between sweeps.
    changing = [np.flatnonzero(seen > 1), np.flatnonzero(held[CONTEXT][1] > held[CONTEXT][2])]
    root = np.stack([held[WORD][1], np.minimum(held[WORD][1], 1.0)])
    context = held[CONTEXT][1:2]
    tables = np.minimum(block.count, 1.0)
    for sweep, totals in enumerate(history, 1):
        rng = np.random.default_rng([SEED, block.number, sweep])
        parent = totals.root(*root)[block.cells[WORD]]
        tables = seat(rng, block.count, context[0][block.cells[CONTEXT]] - tables, parent, totals.discount)
        before = root[1]
        if any(key[0] == sweep for key in answers):
            root = block.hear(WORD, changing[WORD], answers, sweep, root)
            context = block.hear(CONTEXT, changing[CONTEXT], answers, sweep, context)
        yield tables, before, root, context[0], customers, seen, changing


def _tell_counts(records: Iterator[tuple], side: int) -> Iterator[tuple[int, tuple]]:
    block, _ = _block(records, side)
    if block:
        cells = [block.count, np.minimum(block.count, 1.0), block.count == 1, block.count == 2]
        for kind in (WORD, CONTEXT):
            yield from block.tell(kind, np.arange(len(block.names[kind])), *[block.summed(kind, c) for c in cells])


def _tell_tables(records: Iterator[tuple], side: int, history: list[Totals]) -> Iterator[tuple[int, tuple]]:
    block, answers = _block(records, side)
    if block:
        *_, (tables, before, _, _, _, _, changing) = _replay(block, answers, history)
        yield from block.tell(WORD, changing[WORD], block.summed(WORD, tables), before)
        yield from block.tell(CONTEXT, changing[CONTEXT], block.summed(CONTEXT, tables))


def _owned(records: Iterator[tuple], history: list[Totals]) -> Iterator[tuple[int, int, list, np.ndarray, np.ndarray]]:
    """Sums of the words and contexts that a task owns, with root tables seated anew after a sweep."""
    told: tuple[list, list] = ([], [])
    owner = 0
    for owner, record in records:
        told[record[0]].append(record[1:])
    for kind, messages in enumerate(told):
        if not messages:
            continue
        names = [_unpacked_names(m[1]) for m in messages]
        known, places = np.unique(np.concatenate(names), return_inverse=True)
        columns = np.concatenate([_unpacked(m[2], np.int64).reshape(-1, len(n)) for m, n in zip(messages, names)], axis=1)
        sums = np.stack([np.bincount(places, weights=c) for c in columns])
        if history and kind == WORD:
            totals, before = history[-1], np.empty(len(known))
            before[places] = columns[1]
            rng = np.random.default_rng([SEED, owner, len(history), 1])
            sums[1] = seat(rng, sums[0], totals.root_tables - before, np.full(len(known), 1 / (totals.words + 1)), totals.root_discount)
        yield owner, kind, [(m[0], len(n)) for m, n in zip(messages, names)], places, sums


def _answer(records: Iterator[tuple], history: list[Totals]) -> Iterator[tuple[int, tuple]]:
    for owner, kind, senders, places, sums in _owned(records, history):
        start = 0
        for block, size in senders:
            yield block, ("sums", len(history), kind, owner, _packed(sums[:3, places[start : start + size]].astype(np.int64)))
            start += size


def _measure(records: Iterator[tuple], history: list[Totals]) -> Iterator[np.ndarray]:
    for _, kind, _, _, sums in _owned(records, history):
        if kind == WORD:
            once = [] if history else [(sums[0] == 1).sum(), (sums[0] == 2).sum(), (sums[0] > 0).sum()]
            yield np.append(sums.sum(axis=1), once)


def _same(number: int) -> int:
    return number


def _totals(sums: np.ndarray) -> Totals:
    """Totals with one table for each cell, and discounts from how many counts are 1 and 2."""
    tokens, tables, n1, n2, m1, m2, words = map(float, sums)

    def discount(once: float, twice: float) -> float:
        return float(np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.95))

    return Totals(words, tables, words, m1, tokens, discount(n1, n2), discount(m1, m2))


def score_texts(docs: DataFrame, key: str, text: str, training: str) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the ``training`` rows.

    A-Z is lower-cased; words end at ASCII white space, and every text ends with one end
    token. Returned columns: ``key``, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram model) and score, the mean of the predictive
    probabilities of the sampled seatings after burn-in; 10 ** (-score / n_tokens) is the
    perplexity of a text.

    Null and empty texts are a lone end token, a null training flag is false, and repeated
    rows are learned from and scored each. With nothing to learn from, all words are the
    unknown word. The number of input partitions sets how the work is dealt and thereby the
    random draws, so another partitioning gives slightly different scores. ``docs`` must give the same rows in the same order when read twice, as
    files do; a difference is found and raised."""
    flag = F.coalesce(F.col(training), F.lit(False)).alias("training")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), flag)
    side = math.ceil(math.sqrt(2 * max(1, rows.rdd.getNumPartitions())))  # the grid follows the size of the input

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, chunk in _chunks(batches, side):
            stamp, starts = chunk.stamp(), _runs(chunk.blocks)
            told = []
            for start, stop in zip(starts, [*starts[1:], len(chunk.blocks)]):
                words = chunk.words[start:stop]
                runs = _runs(words)
                spans = np.diff(np.append(runs, len(words))).astype(np.uint32)
                contexts, places = np.unique(chunk.contexts[start:stop], return_inverse=True)
                told.append({"block": int(chunk.blocks[start]), "chunk": number, "stamp": stamp, "words": _packed_names(words[runs]), "spans": _packed(spans), "contexts": _packed_names(contexts), "places": _packed(places.astype(np.uint32)), "counts": _packed(chunk.counts[start:stop])})
            yield _rows(told)

    def dealt(records: RDD) -> RDD:
        return records.partitionBy(side * side, _same)

    sent = rows.mapInArrow(send, "block long, chunk long, stamp long, words binary, spans binary, contexts binary, places binary, counts binary")
    known = dealt(sent.rdd.map(lambda r: (r[0], ("cells", *r[1:]))))
    told = dealt(known.mapPartitions(lambda records: _tell_counts(records, side)))
    history: list[Totals] = []
    for sweep in range(SWEEPS + 1):
        past = list(history)
        sums = told.mapPartitions(lambda records, past=past: _measure(records, past)).treeAggregate(np.zeros(2 if past else 7), np.add, np.add)
        first = history[0] if history else _totals(sums)
        history.append(Totals(sums[1] + first.single, sums[0] + first.single, first.words, first.single, first.tokens, first.discount, first.root_discount) if sweep else first)
        # Both sides are dealt alike, so the cells stay where they are.
        known = known.union(dealt(told.mapPartitions(lambda records, past=past: _answer(records, past))))
        if sweep < SWEEPS:
            now = list(history)
            told = dealt(known.mapPartitions(lambda records, now=now: _tell_tables(records, side, now)))
    totals = history[0]

    def answer(records: Iterator[tuple]) -> Iterator[tuple]:
        block, answers = _block(records, side)
        if not block:
            return
        likely = np.zeros(len(block.count))
        word, context = block.cells
        for sweep, (tables, _, root, context_tables, customers, seen, _) in enumerate(_replay(block, answers, history[:-1])):
            if sweep >= BURN_IN:
                new = (STRENGTH + totals.discount * context_tables[context]) * history[sweep + 1].root(*root)[word]
                likely += (block.count - totals.discount * tables + new) / (STRENGTH + customers[context])
        scores = np.rint(np.log10(likely / (SWEEPS - BURN_IN)) / SCORE_STEP).astype(np.int32)[block.places]
        start = 0
        for chunk, stamp, words, spans, *_ in block.messages:
            stop = start + int(_unpacked(spans, np.uint32).sum())
            counts = seen[np.searchsorted(block.names[WORD], _unpacked_names(words))].astype(np.int64)
            yield chunk, stamp, block.number, _packed(scores[start:stop]), _packed(counts), bytes(spans)
            start = stop

    answers = docs.sparkSession.createDataFrame(known.mapPartitions(answer), "chunk long, stamp long, block long, scores binary, seen binary, spans binary", verifySchema=False)
    kind = rows.schema["key"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch, chunk in _chunks(batches, side):
            own = _rows([{"chunk": number, "stamp": chunk.stamp(), "tokens": _packed(chunk.tokens), "sizes": chunk.sizes}])
            yield own.append_column("keys", pa.ListArray.from_arrays([0, batch.num_rows], batch.column("key")))

    def total(left: pa.Table, right: pa.Table) -> pa.Table:
        own = left.to_pylist()[0]
        parts = sorted(right.to_pylist(), key=lambda r: r["block"])
        if any(p["stamp"] != own["stamp"] for p in parts):
            raise ValueError("the documents changed between two readings; store them before scoring")
        scores = np.concatenate([_unpacked(p["scores"], np.int32) for p in parts]) * SCORE_STEP
        seen = np.concatenate([np.repeat(_unpacked(p["seen"], np.int64), _unpacked(p["spans"], np.uint32)) for p in parts])
        tokens, sizes = _unpacked(own["tokens"], np.uint32), np.frombuffer(own["sizes"], np.int64)
        starts = np.cumsum(sizes) - sizes
        base = np.log10((seen + 1) / (totals.tokens + totals.words + 1))
        sums = [np.add.reduceat(values[tokens], starts) for values in ((seen > 0).astype(np.int64), base, scores)]
        keys = left["keys"].combine_chunks().flatten()
        return pa.table([keys, pa.array(sizes), *map(pa.array, sums)], names=["key", "n_tokens", "n_known", "base_score", "score"])

    indexed = rows.mapInArrow(index, f"chunk long, stamp long, tokens binary, sizes binary, keys array<{kind}>")
    scored = indexed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(total, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(int(totals.tokens)).cast("long").alias("train_tokens"), "base_score", "score")
