"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Each task deduplicates the words in its texts, applies BPE merges to all of them at once (see
``merges``), and maps the tokens back to the texts. No shuffle is required.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lowtide.llm.batches import Columns, map_texts, chunk_ranges
from lowtide.llm.documents import DOC_ID, TEXT
from lowtide.llm.merges import MergeTable
from lowtide.llm.words import WordSpans, to_list_array, counts_to_bounds, flatten_bytes
from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_IDS = "token_ids"

# Larger chunks contain more repeated words, and each distinct word is encoded only once per chunk.
_CHUNK_BYTES = 3 << 20

_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Sentinel prefix that marks added tokens in pre-tokenized text. No regular word can start with it.
_ADDED_TOKEN_PREFIX = "\nadded "

# Default byte-level pre-tokenizer pattern, used when the tokenizer file specifies none.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies map visible Latin-1 bytes to themselves and all other bytes to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, built from a parsed ``tokenizer.json``.

    Added tokens are matched in the raw text. No truncation, padding or special-token insertion is applied.
    Unsupported steps in the config raise ``ValueError``. Character classes, casing and normalization follow
    Python's Unicode tables, which may differ from other implementations for recently added characters.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config.get("added_tokens", [])
        unsupported = [
            option
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(option)
        ]
        unsupported += [
            option
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
            if token[option]
        ]
        _require_supported(
            model["type"] == "BPE" and not unsupported, unsupported or model["type"]
        )
        pattern = _get_pretokenizer_pattern(
            _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        )
        normalizers = _flatten_steps(config["normalizer"], "normalizers")
        self._drops_spaces = not re.search(
            r"\s", "".join(regex.findall(pattern, " a a 1 1 . .\n"))
        )
        if self._drops_spaces:
            # Whitespace is discarded, so newlines can delimit the distinct spans and all can be split in one pass.
            pattern, normalizers = rf"\n|{pattern}", [
                step for step in normalizers if step != _WHITESPACE_NORMALIZER
            ]
        self._word = regex.compile(pattern)
        self._normalizers = list(map(_build_normalizer, normalizers))

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(merges, reach=max(map(len, vocabulary)))
        self._inner_bytes = np.array([vocabulary[char] for char in _BYTE_TO_UNICODE])
        self._last_bytes = np.array(
            [vocabulary[char + suffix] for char in _BYTE_TO_UNICODE]
        )

        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        decoders = [
            step["type"] for step in _flatten_steps(config["decoder"], "decoders")
        ]
        _require_supported(decoders in ([], ["ByteLevel"]), decoders)
        unicode_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
        id_to_bytes = {
            id_: bytes(map(unicode_to_byte.get, token)) if decoders else token.encode()
            for token, id_ in vocabulary.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._separator = b"" if decoders else b" "

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a tokenizer from a local file. It is serialized to tasks, so executors do not need the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if not self._drops_spaces:
            words_by_text = [self._split(text) for text in texts.to_pylist()]
            ids_by_word = self._encode_words(
                pa.array(words_by_text, pa.list_(pa.string())).flatten()
            )
            return _concat_lists(
                ids_by_word, counts_to_bounds([len(words) for words in words_by_text])
            )

        spans = WordSpans(texts)
        dict_array = spans.strings().dictionary_encode()
        joined_spans = pc.binary_join(
            to_list_array(dict_array.dictionary, [0, len(dict_array.dictionary)]), "\n"
        )[0].as_py()
        words = pa.array(self._split(f"\n{joined_spans}\n"), pa.string())
        is_word = pc.not_equal(words, "\n").to_numpy(zero_copy_only=False)
        ids_by_span = _concat_lists(
            self._encode_words(words.filter(is_word)), np.cumsum(is_word)[~is_word]
        )
        return _concat_lists(ids_by_span.take(dict_array.indices), spans.bounds)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids.

        If no decoder is configured, the token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        token_bytes = self._spellings.take(
            np.minimum(flat_ids, len(self._spellings) - 1)
        )
        offsets = counts_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        if token_bytes.null_count:
            offsets = counts_to_bounds(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(token_bytes.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(self, text: str) -> list[str]:
        words = []
        for position, part in enumerate(self._added_pattern.split(text)):
            if position % 2:
                words.append(_ADDED_TOKEN_PREFIX + part)
            else:
                for normalize in self._normalizers:
                    part = normalize(part)
                words += self._word.findall(part)
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        data, offsets = flatten_bytes(dict_array.dictionary)
        symbols = self._inner_bytes.take(data)
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._last_bytes.take(data[last_byte_indices])
        tokens, counts = self._merges.apply(symbols, np.diff(offsets))

        added_ids = pa.array(
            [[id_] for id_ in self._added.values()], pa.list_(pa.int32())
        )
        id_lookup = pa.concat_arrays(
            [added_ids, to_list_array(tokens, counts_to_bounds(counts))]
        )
        added_tokens = pa.array(
            [_ADDED_TOKEN_PREFIX + token for token in self._added], pa.string()
        )
        added_indices = pc.index_in(dict_array.dictionary, added_tokens)
        lookup_indices = pc.coalesce(
            added_indices, np.arange(len(added_ids), len(id_lookup), dtype=np.int32)
        )
        return id_lookup.take(lookup_indices.take(dict_array.indices))


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``token_ids`` and optionally the ``decoded`` text.

    Null text is treated as empty and yields no tokens. Duplicate rows and rows with a null id are encoded
    like any other row. Other input columns are ignored.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if with_decoded else [ids]

    schema = f"{TOKEN_IDS} array<int>" + (", decoded string" if with_decoded else "")
    return map_texts(docs, [DOC_ID], encode_batch, schema, _CHUNK_BYTES)


def decode_tokens(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``. A null array decodes to an empty string."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                4 * batch[TOKEN_IDS].value_lengths().fill_null(0).to_numpy(),
                _CHUNK_BYTES,
            ):
                chunk = batch.slice(start, end - start)
                yield chunk.select([DOC_ID]).append_column(
                    TEXT, tokenizer.decode(chunk[TOKEN_IDS])
                )

    return encoded_df.select(DOC_ID, TOKEN_IDS).mapInArrow(
        decode_batches, encoded_df.select(DOC_ID, lit("").alias(TEXT)).schema
    )


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def _require_supported(is_supported: bool, feature: object) -> None:
    if not is_supported:
        raise ValueError(
            f"The tokenizer file asks for something that is not supported: {feature}"
        )


def _flatten_steps(stage: dict | None, key: str) -> list[dict]:
    if stage is None:
        return []
    return (
        [step for child in stage[key] for step in _flatten_steps(child, key)]
        if key in stage
        else [stage]
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizer format lowercases per character, so a capital sigma never becomes a final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    _require_supported(step == _WHITESPACE_NORMALIZER, step)
    return partial(re.compile(r"[^\S\x1c-\x1f]+").sub, " ")


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        f"The tokenizer file splits words in a way that is not supported: {steps}"
    )
