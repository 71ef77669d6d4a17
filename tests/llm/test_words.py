"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lowtide.llm.batches import chunk_ranges
from lowtide.llm.words import WordSpans, rolling_reduce
from tests.llm.corpus import split_words

texts = st.lists(
    st.text("ab é\t\n\r\x0b\x0c\x00\x1c\xa0🙂", max_size=40), min_size=1, max_size=6
)


@given(texts)
def test_word_spans_tokenize_and_hash_words(batch):
    words = WordSpans(pa.array(["skipped", *batch]).slice(1))
    expected = [word for text in batch for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.strings(end_marks=True).to_pylist() == [
        word for text in batch for word in [*split_words(text), ""]
    ]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(WordSpans(pa.array(variants)).hashes())) == 100


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_rolling_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_reduce(np.array(values), width, np.minimum).tolist() == expected


@given(st.lists(st.integers(0, 30), max_size=30))
def test_chunk_ranges_cover_input_and_split_at_size_limit(sizes):
    chunks = [sizes[start:end] for start, end in chunk_ranges(np.array(sizes, int), 10)]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) < 10 for chunk in chunks)
