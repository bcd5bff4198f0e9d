"""Words of Arrow text columns, as codes into the distinct words of a slice."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(n: int) -> np.ndarray:
    """An odd weight for each place in a word."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, 0xD1342543DE82EF95, np.uint64))])


@dataclass
class Words:
    """Every word of a text column in order: ``distinct[codes[i]]`` stands in text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, which must not be empty."""
        if not len(self.distinct):
            return np.empty(0, np.uint64)
        lengths = pc.binary_length(self.distinct).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(self.distinct)], self.distinct), "")[0].as_buffer(), np.uint8)
        places = np.arange(len(data)) - np.repeat(starts, lengths)
        return _mixed(np.add.reduceat(_BYTES[data] * _powers(int(lengths.max()))[places], starts))


def split_words(texts: pa.Array) -> Words:
    """Lower-cases A-Z and splits at ASCII white space; null texts have no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, rows = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    flat, rows = flat.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]
    coded = flat.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), rows)
