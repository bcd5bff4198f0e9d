"""Token counts of whole texts, from piece counts of their distinct pre-tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskloom.llm.common import text_slices, without

#: How byte-level vocabularies cut a text before merging: contractions, letters, digits, marks and white space.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
KNOWN_PRE_TOKENS = 1_000_000


class PieceCounts(dict):
    """Pieces of each distinct pre-token, counted once by the vocabulary's own library."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A special token's string inside a text is one token, and cuts the text around it.
        self.cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)").split
        self.find = regex.compile(PRE_TOKEN).findall

    def learn(self, distinct: set[str]) -> None:
        new = list(distinct.difference(self))
        if len(self) + len(new) > KNOWN_PRE_TOKENS:
            self.clear()
            new = list(distinct)
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))

    def of(self, texts: list[str | None]) -> list[int]:
        parts = [self.cut(text or "") for text in texts]
        found = [[piece for part in cut for piece in self.find(part)] for cut in parts]
        self.learn(set().union(*found))
        return [sum(map(self.__getitem__, pieces)) + len(cut) - 1 for pieces, cut in zip(found, parts)]


def count_tokens(docs: DataFrame, vocabulary: str, text: str) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` to every row.

    ``vocabulary`` is the path of a byte-level tokenizer file, read here and sent along
    (its size does not depend on the data). Each task counts the pieces of a pre-token
    when it first meets it and joins those counts to the pre-tokens of each text; token
    ids of whole texts are never built.

    A null or empty text has 0 tokens; rows that repeat are counted alike. Existing
    columns with the new names are replaced; an empty table stays empty."""
    docs = without(docs, "n_bytes", "n_tokens")
    with open(vocabulary, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counts = PieceCounts(sent.value)
        for batch in text_slices(batches, text, 4_000_000):
            column = batch.column(text)
            n_bytes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            n_tokens = pa.array(counts.of(column.to_pylist()), pa.int64())
            kept = [c for i, c in enumerate(batch.columns) if i in keep]
            yield pa.RecordBatch.from_arrays([*kept, n_bytes, n_tokens], names=names)

    keep = set(range(len(docs.columns)))
    names = [*docs.columns, "n_bytes", "n_tokens"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(count, f"{fields}, n_bytes long, n_tokens long")
