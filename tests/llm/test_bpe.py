"""Tests that BPE encoding and decoding match the `tokenizers` library."""

import json
import random
import string
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridestitch.llm.arrays import flat_bytes
from ridestitch.llm.bpe import TextEncoder, Tokenizer, read_vocabulary
from ridestitch.llm.prefix_encoder import PrefixEncoder
from tests.llm.builders import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    make_document_rows,
    with_conflicting_columns,
)

WHITE_SPACE = " \n\t\r\v\x1c\x85\xa0\u2003\u3000"
FRAGMENTS = [
    *WHITE_SPACE,
    *",.'<a9Zé漢😀\u0558\u0301",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(read_vocabulary(tokenizer_file))


def apply_merges_in_order(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    encode = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    ).encode
    words = [b"".join(rng.choices(tokens, k=1 + i % 7)) for i in range(120)]
    ids, offsets = encode(*flat_bytes(pa.array(words)))
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        assert [
            tokens[token_id] for token_id in ids[start:end]
        ] == apply_merges_in_order(word, merges)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_library_for_arbitrary_texts(encoder, library_tokenizer, texts):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.ids(pa.array(texts)).to_pylist() == expected
    assert encoder.lengths(pa.array(texts)).to_pylist() == list(map(len, expected))


def test_words_next_to_punctuation_and_newlines_skip_mixed_chunk_path(
    encoder, monkeypatch
):
    def spy_encode_mixed(chunks, encode=encoder._encode_mixed):
        mixed_chunks.extend(chunks)
        return encode(chunks)

    mixed_chunks = []
    monkeypatch.setattr(encoder, "_encode_mixed", spy_encode_mixed)
    encoder.lengths(pa.array(["Stop! GO! café, Fuß, done.\nNext.\nLast"]))
    assert sorted(mixed_chunks) == [b"\n", b"!", b",", b"."]


def test_punctuation_and_newline_splitting_matches_library(encoder, library_tokenizer):
    separators = [
        *string.punctuation,
        "\n",
        "\n\n",
        " \n",
        "\r\n",
        "\n ",
        "\n<|endoftext|>",
    ]
    fragments = [*map(chr, range(0x190)), *FRAGMENTS]
    texts = [
        f"a{fragment}{sep}s {fragment}{sep}{fragment}"
        for fragment in fragments
        for sep in separators
    ]
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.ids(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_rows_round_trip(spark, library_tokenizer):
    rows = make_edge_case_rows() + make_document_rows(
        ["a  <|endoftext|> b", "ab" * 100_000]
    )
    tokenizer = Tokenizer(spark)
    docs = with_conflicting_columns(documents(spark, rows), "ids").withColumn(
        "ids", tokenizer.encode("text")
    )
    docs = docs.withColumns(
        {"back": tokenizer.decode("ids"), "n": tokenizer.count("text")}
    )
    expected_ids = [
        library_tokenizer.encode(row[1] or "", add_special_tokens=False).ids
        for row in rows
    ]
    expected = [
        (row[0], len(ids), ids, row[1] or "") for row, ids in zip(rows, expected_ids)
    ]
    assert to_sorted_tuples(docs, "doc_id", "n", "ids", "back") == to_sorted_tuples(
        expected
    )
    expected_packed = [
        (row[0], struct.pack(f"<{row[1]}I", *row[2]), row[3]) for row in expected
    ]
    round_trip_df = docs.withColumn("both", tokenizer.round_trip("text"))
    assert to_sorted_tuples(
        round_trip_df, "doc_id", "both.ids", "both.text"
    ) == to_sorted_tuples(expected_packed)
    assert (
        documents(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    spark, library_tokenizer
):
    rng = random.Random(0)
    id_lists = [rng.choices(range(90, 260), k=8) for _ in range(200)] + [
        [],
        [64, 99_999, 50_256],
    ]
    df = spark.createDataFrame(zip([*id_lists, None, [None, -1, 64]]), "ids array<int>")
    texts = [row[0] for row in df.select(Tokenizer(spark).decode("ids")).collect()]
    assert texts == [
        *library_tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer_config(tokenizer_file, tmp_path):
    config = json.loads(tokenizer_file.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        read_vocabulary(tmp_path / "lower.json")
