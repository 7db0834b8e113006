"""Encode documents as byte-level BPE token ids, and decode token ids back to text."""

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import pre_tokenizers

from ridestitch.llm import arrays
from ridestitch.llm.execution import batch_udf
from ridestitch.llm.prefix_encoder import PrefixEncoder
from ridestitch.llm.words import dictionary_encode

_DEFAULT_FILE = "byte_bpe_50k.json"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_ACCENTED_LETTERS = [chr(code) for code in range(0xC0, 0x180) if chr(code).isalpha()]


class Vocabulary(NamedTuple):
    """A BPE vocabulary: token ids, ordered merge rules and special token ids."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    specials: dict[str, int]


class Tokenizer:
    """BPE column expressions that match the `tokenizers` library's output for the same file.

    `path` is a tokenizer file on the driver and defaults to $TOKENIZER_DIR/byte_bpe_50k.json.
    Texts are encoded in full, without inserted tokens, truncation or padding. Null and empty texts
    produce no tokens.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        vocabulary = read_vocabulary(
            path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        )
        self._spark = spark
        self._shared = spark.sparkContext.broadcast({"vocabulary": tuple(vocabulary)})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Special tokens that appear in the text map to their own ids."""
        broadcast = self._shared

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_get_encoder(broadcast.value).ids, batches)

        return batch_udf(self._spark, encode_batches, "array<int>")(text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in a text."""
        broadcast = self._shared

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_get_encoder(broadcast.value).lengths, batches)

        return batch_udf(self._spark, count_tokens, "long")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text, replacing invalid UTF-8 with U+FFFD.

        A null list decodes to an empty string. Null and unknown ids are skipped.
        """
        broadcast = self._shared

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = _build_token_bytes(Vocabulary(*broadcast.value["vocabulary"]))
            return (_decode(token_bytes, batch) for batch in batches)

        return batch_udf(self._spark, decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker instead of two, halving memory use.

        Returns a struct of `ids`, packed as little-endian uint32 values, and the decoded `text`.
        """
        broadcast = self._shared

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = _build_token_bytes(Vocabulary(*broadcast.value["vocabulary"]))
            for ids in map(_get_encoder(broadcast.value).ids, batches):
                flat_ids = ids.values.to_numpy().astype("<u4")
                bounds = ids.offsets.to_numpy()
                columns = [
                    arrays.binary_column(flat_ids, bounds),
                    _decode(token_bytes, ids),
                ]
                yield pa.StructArray.from_arrays(columns, ["ids", "text"])

        return batch_udf(self._spark, encode_and_decode, "ids binary, text string")(
            text
        )


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a JSON file of the tokenizers library, and refuse all but plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens = {token["content"]: token["id"] for token in added}
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(model.get(option) for option in unsupported)
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(re.search("[ ,.]", token) for token in special_tokens)
        or not _unicode_to_bytes().keys() <= model["vocab"].keys()
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    to_latin1 = str.maketrans(_unicode_to_bytes())
    regular_tokens = model["vocab"].keys() - special_tokens
    token_bytes = {
        token: token.translate(to_latin1).encode("latin-1") for token in regular_tokens
    }
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return Vocabulary(
        {raw_bytes: model["vocab"][token] for token, raw_bytes in token_bytes.items()},
        [(token_bytes[left], token_bytes[right]) for left, right in merges],
        special_tokens,
    )


class TextEncoder:
    """Encodes batches of texts within a task.

    Texts are split into roughly word-sized chunks at boundaries that no token can span. A batch has
    few distinct chunks, so they are deduplicated before encoding.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._specials = vocabulary.specials
        special_patterns = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._into_words = pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        self._words = PrefixEncoder(vocabulary.ids, vocabulary.merges)
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in self._specials]
        ] = False
        self._opens_line = self._opens_word & all(
            "\n" not in token for token in self._specials
        )
        punctuation = set(string.punctuation).difference(*self._specials)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        # Lookup table indexed by the last two bytes of a text.
        self._ends_in_letter = np.zeros((256, 256), dtype=bool)
        self._ends_in_letter[:, list(string.ascii_letters.encode())] = True
        for letter in _ACCENTED_LETTERS:
            self._ends_in_letter[tuple(letter.encode())] = True

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        encodings, chunk_idx, bounds = self._encode_chunks(texts)
        data, offsets = arrays.flat_bytes(encodings.take(chunk_idx))
        return arrays.list_column(data.view(np.int32), offsets[bounds] // 4)

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        encodings, chunk_idx, bounds = self._encode_chunks(texts)
        token_counts = pc.binary_length(encodings).to_numpy() // 4
        return pa.array(
            np.diff(arrays.sizes_to_bounds(token_counts[chunk_idx])[bounds])
        )

    def _encode_chunks(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed ids per distinct chunk, each chunk's dictionary index, and text bounds.

        A chunk starts at a space before a word, or at punctuation after a Latin letter. A newline
        before a word forms its own chunk.
        """
        data, bounds = arrays.flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        punct = (
            np.flatnonzero(
                np.frombuffer(data[2:].tobytes().translate(self._is_mark), bool)
            )
            + 2
        )
        is_boundary[punct] = self._ends_in_letter[data[punct - 2], data[punct - 1]]
        is_boundary[bounds] = True
        newlines = np.flatnonzero(data[:-1] == ord("\n"))
        newlines = newlines[
            self._opens_line[data[newlines + 1]] & ~np.isin(newlines + 1, bounds)
        ]
        is_boundary[newlines] = is_boundary[newlines + 1] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunk_idx, distinct = dictionary_encode(
            arrays.binary_column(data, chunk_bounds)
        )
        is_word = pc.match_substring_regex(distinct.view(pa.string()), r"^ ?\pL+$")
        encoded_words = arrays.binary_column(
            *self._encode_words(distinct.filter(is_word))
        )
        encoded_mixed = self._encode_mixed(
            distinct.filter(pc.invert(is_word)).to_pylist()
        )
        words_first = np.argsort(~is_word.to_numpy(zero_copy_only=False), kind="stable")
        encodings = pa.concat_arrays([encoded_words, encoded_mixed]).take(
            np.argsort(words_first)
        )
        return (
            encodings.cast(pa.large_binary()),
            chunk_idx,
            np.searchsorted(chunk_bounds, bounds),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._words.encode(*arrays.flat_bytes(words))

    def _encode_mixed(self, chunks: list[bytes]) -> pa.Array:
        """Encode chunks that may contain multiple words and special tokens."""
        parts = [list(self._split(chunk.decode(errors="replace"))) for chunk in chunks]
        flat = pa.array(chain.from_iterable(parts), pa.string())
        special_ids = arrays.binary_column(
            np.array(list(self._specials.values()), np.int32)
        )
        as_special = special_ids.take(
            pc.index_in(flat, pa.array(list(self._specials), flat.type))
        )
        as_words = arrays.binary_column(*self._encode_words(flat))
        data, offsets = arrays.flat_bytes(pc.coalesce(as_special, as_words))
        return arrays.binary_column(
            data, offsets[arrays.sizes_to_bounds(list(map(len, parts)))]
        )

    def _split(self, text: str) -> Iterator[str]:
        for part in self._around_specials(text):
            if part in self._specials:
                yield part
            else:
                yield from (
                    part[start:end] for _, (start, end) in self._into_words(part)
                )


def _get_encoder(broadcast_value: dict) -> TextEncoder:
    """Build the encoder once per Python worker, which caches broadcast values across tasks."""
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = TextEncoder(
            Vocabulary(*broadcast_value["vocabulary"])
        )
    return broadcast_value["encoder"]


def _unicode_to_bytes() -> dict[str, int]:
    """Map each character of the byte-level BPE alphabet to its byte.

    Visible Latin-1 characters map to themselves; the remaining bytes use code points from U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _build_token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    id_to_bytes = {
        token_id: raw_bytes for raw_bytes, token_id in vocabulary.ids.items()
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in vocabulary.specials.items()
    }
    return pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )


def _decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    data, offsets = arrays.flat_bytes(token_bytes.take(ids))
    bounds = offsets[
        arrays.sizes_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    texts = [
        str(data[start:end], "utf-8", "replace")
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.array(texts, pa.string())
