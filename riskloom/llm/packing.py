"""Packs tokenised documents into training windows that keep the corpus's mixture.

Deficit round-robin: every source has a queue of documents and an account. A window credits
each account with the source's share of its tokens; sources in credit are served in turn and
pay for what they place. Debts and credits go on to the next window and the next slice."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.common import fresh_name, stored, text_slices, without

CHUNK_TOKENS = 16_384  # longer documents travel in several rows
SLICE_TOKENS = 2_000_000
RUN_SLICES = 1_000  # accounts are carried through runs of so many slices
LEAST_PIECE = 512
KNOWN_WORDS = 2_000_000
PLACED = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


#: A word of letters with punctuation behind it; the vocabulary cuts between the two.
WORD_AND_POINT = r"^(?P<word>\p{L}+)(?P<point>[.,;:!?*%&$#)]*)$"


def _joined(ids: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ``wanted`` of a table in a row, and their lengths. ``ends[i]`` is where entry i begins."""
    lengths = ends[wanted + 1] - ends[wanted]
    before = np.cumsum(lengths, dtype=np.int32) - lengths
    return ids[np.arange(lengths.sum(), dtype=np.int32) + np.repeat(ends[wanted] - before, lengths)], lengths


def _ends(lengths: np.ndarray, first: int = 0) -> np.ndarray:
    return np.concatenate([[first], first + np.cumsum(lengths)]).astype(np.int32)


class WordTokens:
    """Token ids of whole texts, from those of their distinct words.

    For vocabularies that lower-case, drop white space and part letters from punctuation."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        whole, *parts = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("Fine, thanks", "fine", ",", "thanks"))
        if whole != sum(parts, []):
            raise ValueError("this vocabulary keeps case or white space, or joins words and punctuation")
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, self.kind), np.zeros(1, np.int32)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in a row, and the number of each. Their letters and punctuation are
        encoded once each; plain lower-case letters need no normalising first."""
        parts = pc.extract_regex(pc.ascii_lower(words), WORD_AND_POINT)
        halves = pa.concat_arrays([pc.coalesce(pc.struct_field(parts, 0), words), pc.fill_null(pc.struct_field(parts, 1), "")])
        coded = halves.dictionary_encode()
        plain = pc.match_substring_regex(coded.dictionary, "^[a-z]+$")
        merge, encode = self.tokenizer.model.tokenize, self.tokenizer.encode_batch_fast
        found = [[t.id for t in merge(w)] for w in coded.dictionary.filter(plain).to_pylist()]
        found += [e.ids for e in encode(coded.dictionary.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter(chain.from_iterable(found), self.kind, int(lengths.sum()))
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        ids, lengths = _joined(ids, _ends(lengths), place[coded.indices.to_numpy().reshape(2, -1).T.ravel()])
        return ids, lengths.reshape(-1, 2).sum(axis=1)

    def learn(self, words: pa.Array) -> np.ndarray:
        """Places of ``words``, which are distinct, in the table of known words."""
        if len(self.words) + len(words) > KNOWN_WORDS:
            self.forget()
        places = pc.index_in(words, self.words)
        new, unknown = words.filter(places.is_null()), places.is_null().to_numpy(zero_copy_only=False)
        places = pc.fill_null(places, 0).to_numpy().copy()
        places[unknown] = len(self.words) + np.arange(len(new))
        ids, lengths = self._encode_words(new)
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, _ends(lengths, self.ends[-1])[1:]])
        return places

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end``, and the number of each text."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words, rows = lists.flatten().dictionary_encode(), pc.list_parent_indices(lists).to_numpy()
        known = self.learn(words.dictionary)[words.indices.to_numpy()]
        found, lengths = _joined(self.ids, self.ends, known)
        counts = np.bincount(rows, lengths, len(texts)).astype(np.int64) + 1
        inner = np.ones(counts.sum(), bool)
        inner[np.cumsum(counts) - 1] = False
        ids = np.full(len(inner), end, self.kind)
        ids[inner] = found
        return ids, counts


@lru_cache(1)
def _word_tokens(vocabulary: str) -> WordTokens:
    """A worker keeps its table of words from one task to the next."""
    return WordTokens(vocabulary)


def tokenise(docs: DataFrame, vocabulary: str, text: str, end: int) -> DataFrame:
    """Replaces ``text`` by chunks of token ids: ``turn`` (the chunk's number in its task),
    start, length, ids (whole numbers of the vocabulary's width) and doc_tokens."""
    kept = without(docs, text, "turn", "start", "length", "ids", "doc_tokens").columns
    with open(vocabulary, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokens, turn = _word_tokens(sent.value), TaskContext.get().partitionId()
        for batch in text_slices(batches, text):
            ids, counts = tokens.encode(batch.column(text), end)
            chunks = -(-counts // CHUNK_TOKENS)
            owner = np.repeat(np.arange(len(counts)), chunks)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK_TOKENS
            length = np.minimum(counts[owner] - start, CHUNK_TOKENS)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * np.int32(ids.itemsize)
            packed = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            columns = [pa.array(turn + np.arange(len(owner))), pa.array(start), pa.array(length), packed, pa.array(counts[owner])]
            rows = [batch.column(c).take(pa.array(owner)) for c in kept]
            turn += len(owner)
            yield pa.RecordBatch.from_arrays([*rows, *columns], names=[*kept, "turn", "start", "length", "ids", "doc_tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields)
    return docs.select(*kept, text).mapInArrow(run, f"{fields}, turn long, start long, length long, ids binary, doc_tokens long")


def window_sizes(total: int, window: int) -> list[int]:
    """Full windows, then the rest as powers of two, which need no padding either."""
    rest = total % window
    return [window] * (total // window) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


@dataclass
class Pieces:
    """Where stretches of chunks were placed: parallel lists, in the order of the windows."""

    chunk: list[int] = field(default_factory=list)
    start: list[int] = field(default_factory=list)
    length: list[int] = field(default_factory=list)
    window: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)


def fill_windows(lengths: list[int], owners: list[int], shares: np.ndarray, credit: np.ndarray, sizes: list[int], least: int = LEAST_PIECE) -> Pieces:
    """Places chunks (of ``lengths`` tokens, queued at their ``owners``) into windows.

    ``shares`` and ``credit`` hold each source's part of the mixture and its account. A source
    in credit places at least ``least`` tokens at a time if it can, so that documents aren't
    cut into crumbs; its account then pays for them."""
    queues: list[deque[int]] = [deque() for _ in shares]
    for chunk, owner in enumerate(owners):
        queues[owner].append(chunk)
    live = np.array([float(s) if q else 0.0 for s, q in zip(shares, queues)])
    credit, placed, out, last = credit.astype(float), [0] * len(lengths), Pieces(), 0
    for window, size in enumerate(sizes):
        offset = 0
        while offset < size:
            open_ = np.flatnonzero(live)
            # Skip the windows in which everyone still in the race would only pay off debts.
            waiting = max(0.0, float((-credit[open_] / live[open_]).min()))
            credit[open_] += live[open_] * (waiting + (size - offset) / live.sum())
            due = open_[credit[open_] > 0]
            for source in np.roll(due, -int(np.searchsorted(due, last))).tolist():
                queue, owed = queues[source], credit[source]
                while owed > 0 and queue and offset < size:
                    chunk = queue[0]
                    left, take = lengths[chunk] - placed[chunk], max(int(owed) + 1, least)
                    take = min(left if left - take < least else take, size - offset)
                    for column, value in zip((out.chunk, out.start, out.length, out.window, out.offset), (chunk, placed[chunk], take, window, offset)):
                        column.append(value)
                    placed[chunk] += take
                    offset, owed = offset + take, owed - take
                    if take == left:
                        queue.popleft()
                credit[source] = owed
                if not queue:
                    live[source] = 0.0
                last = source
                if offset == size:
                    break
    return out


def pack(docs: DataFrame, vocabulary: str, text: str, source: str, end: int, window: int = 4096) -> DataFrame:
    """Packs all texts into sequences of at most ``window`` tokens, without padding.

    Each document's ids end with ``end``. Documents are cut where a window is full or their
    source has had its turn; every id lies in exactly one piece. Returns a row per piece with
    the other columns of its document and start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset in the sequence.
    Every sequence has ``window`` tokens, or a smaller power of two at the end of a slice.

    The mixture is that of the whole corpus: tokens of each source, null being one of its own.
    Null and empty texts have only the end id. Repeated rows are packed each; an empty table
    gives an empty result. Existing columns with the new names are replaced."""
    docs = without(docs, "turn", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "slice")
    queue = fresh_name(docs, "queue")
    chunks = stored(tokenise(docs.withColumn(queue, F.col(source)), vocabulary, text, end), "token-chunks")
    total = chunks.agg(F.sum("length")).first()[0] or 0
    slices = total // SLICE_TOKENS + 1
    chunks = chunks.withColumn("slice", F.pmod("turn", F.lit(slices)))

    # What each source is owed when a slice begins: its share of the tokens before, less its own.
    of_source = F.struct(F.col(queue).alias("source")).alias("of")
    sums = chunks.groupBy("slice", of_source).agg(F.sum("length").alias("own")).withColumn("run", F.floor(F.col("slice") / RUN_SLICES))
    shares = sums.groupBy("of").agg((F.sum("own") / F.lit(float(max(total, 1)))).alias("share"))
    every = sums.groupBy("run", "slice").agg(F.sum("own").alias("all"))
    earlier = Window.partitionBy("run").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    every = every.select("slice", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("run", "of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("had", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    accounts = sums.join(every, "slice").join(shares, "of").select(
        "slice", "of.source", "share", (F.col("share") * F.col("before") - F.col("had")).alias("credit"))
    accounts = stored(accounts, "source-accounts")

    kept = [c for c in docs.columns if c.lower() != text.lower()]
    width = Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16

    def place(key: tuple, rows: pa.Table, accounts: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        known = {s: i for i, s in enumerate(accounts["source"].to_pylist())}
        owners = [known[s] for s in rows[queue].to_pylist()]
        lengths = rows["length"].to_pylist()
        sizes = window_sizes(sum(lengths), window)
        found = fill_windows(lengths, owners, accounts["share"].to_numpy(), accounts["credit"].to_numpy(), sizes)
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), "<u2" if width else "<u4").astype("<u4")
        chunk, start, length = (np.array(x, np.int64) for x in (found.chunk, found.start, found.length))
        first = (np.cumsum(lengths) - lengths)[chunk] + start
        ordered = ids[np.arange(len(ids)) + np.repeat(first - (np.cumsum(length) - length), length)]
        ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * np.int32(4)
        packed = pa.Array.from_buffers(pa.binary(), len(chunk), [None, pa.py_buffer(ends), pa.py_buffer(ordered)])
        taken = rows.select([*kept, "start", "doc_tokens"]).take(pa.array(chunk))
        columns = [taken[c] for c in kept]
        columns += [pc.add(taken["start"], pa.array(start)), pa.array(length), packed, taken["doc_tokens"]]
        columns += [pa.array((key[0].as_py() << 32) + np.array(found.window, np.int64)), pa.array(np.array(found.offset, np.int64))]
        return pa.table(columns, names=[*kept, *[f.split()[0] for f in PLACED.split(", ")]])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema.fields)
    return chunks.groupBy("slice").cogroup(accounts.groupBy("slice")).applyInArrow(place, f"{fields}, {PLACED}")
