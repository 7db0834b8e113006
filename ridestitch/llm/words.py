"""Tokenize text into words on ASCII whitespace (tab through carriage return, and space)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridestitch.llm.arrays import sizes_to_bounds

WHITE_SPACE = b"\t\n\v\f\r "


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's bounds in it. Null texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    non_empty = pc.if_else(pc.greater(pc.binary_length(trimmed), 0), trimmed, None)
    words = pc.ascii_split_whitespace(non_empty)
    return words.flatten(), sizes_to_bounds(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's zero-based dictionary index, and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def word_starts(text: bytes) -> np.ndarray:
    """Return the byte offset at which each word starts."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
