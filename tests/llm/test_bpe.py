"""Test byte-pair encoding against the tokenizers library."""

import hashlib
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm import queries
from lowtide.llm.bpe import Tokenizer, decode_tokens, encode_texts
from lowtide.runtime.sizing import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    load_sample_rows,
    table,
)
from tests.support import rows

FRAGMENTS = [
    *"aaaeilnst AEΣİßǅ!!.'0²\n\t\x00\x1c\x85\xa0 ̣́語🙂가",
    *(
        "'s",
        "'LL",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
    ),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    path = tokenizer_path(request.param)
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def assert_same_as_library(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_edge_case_fragments_match_reference(pair, texts):
    assert_same_as_library(pair, texts)


def test_edge_case_texts_and_long_words_match_reference(pair):
    rng = random.Random(0)
    char_runs = [
        "".join(rng.choice(alphabet) * rng.randint(1, 150) for _ in range(200))
        for alphabet in ("aeho", ".!-_")
    ]
    long_words = [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("ah", "etaoinshr", "日本語é")
    ]
    assert_same_as_library(
        pair,
        [text or "" for text in EDGE_CASE_TEXTS]
        + char_runs
        + long_words
        + ["ha" * 4_001],
    )


def test_sample_digests_match_reference(spark, sample_dir):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    documents = load_sample_rows(sample_dir)
    expected = {}
    for doc_id, text, _ in documents:
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[doc_id] = (
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )
    assert (
        collect_by_id(
            queries.bpe_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    docs = table(
        spark, [*EDGE_CASE_ROWS, (None, "no id"), (77, "twice"), (77, "twice")]
    )
    decoded = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    assert rows(decoded) == rows(docs.select("doc_id", "text").fillna(""))
    assert encode_texts(table(spark, []), tokenizer).collect() == []


def test_decoding_skips_unknown_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoded = create_small_dataframe(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert rows(decode_tokens(encoded, tokenizer)) == [(1, ""), (2, "ab")]


def test_rejects_unsupported_normalizer():
    config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="StripAccents"):
        Tokenizer(config | {"normalizer": {"type": "StripAccents"}})
