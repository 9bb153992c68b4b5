"""Tokenize texts into binary values that pack token ids as little-endian unsigned 32-bit integers.

Decode a value with `numpy.frombuffer(ids, "<u4")`. Spark's built-in `substring`, `octet_length` and
`crc32` can slice, measure and checksum it without a Python UDF.
"""

import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from fieldgrant.llm.expressions import utf8_bytes
from fieldgrant.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    ship_library,
    iter_slices,
    text_udf,
)

ID_DTYPE = np.dtype("<u4")
ID_BYTES = ID_DTYPE.itemsize

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-worker size limits for the word-to-ids cache and for each batch of text split into words.
MEMO_BYTES = 24 << 20
SPLIT_BYTES = 8 << 20

# Keep batches small: the tokenizer uses about 100 times its input size in memory.
ENCODE_BYTES = 64 << 10

# Tokenizers that preserve whitespace or merge across it encode this text differently word by word.
SPACING_PROBE = " One  two,\tthree's\n\nfour 56 (séven) "

# Most words are Latin letters with an optional trailing period or comma. These plain words can skip
# the expensive normalization and pre-tokenization steps.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
TRAILING_PUNCTUATION = ".,"
PLAIN_WORD_PATTERN = re.compile(f"([{PLAIN_LETTERS}]+)([{TRAILING_PUNCTUATION}]?)")


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> str:
    """Return the path of a tokenizer JSON file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Broadcast:
    """Broadcast a `TextEncoder`. The file is read on the driver, so executors do not need a copy."""
    ship_library(spark)
    tokenizer_json = Path(tokenizer_path or resolve_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    return spark.sparkContext.broadcast(TextEncoder(tokenizer_json, end_id))


def make_tokenize_udf(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Callable[[Column | str], Column]:
    """Build a UDF that maps text to token ids followed by `end_id`. Null is treated as empty."""
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    encode_udf = text_udf(
        spark, lambda texts: encoder.value.encode(texts), "binary", SPLIT_BYTES
    )
    return lambda text: encode_udf(utf8_bytes(text))


class TextEncoder:
    """A tokenizer wrapper that caches token ids per word when that does not change the output.

    This applies to tokenizers that split on whitespace and discard it. Others encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end = np.array([end_id], ID_DTYPE).tobytes()
        self._known_words = self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def works_by_word(self) -> bool:
        """Whether encoding word by word gives the same ids as encoding the whole text."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([SPACING_PROBE, *added_tokens])
        text_ids, *word_ids = self._ids_of([probe, *probe.split()])
        return text_ids == list(chain.from_iterable(word_ids)) and self._ids_of(
            [" \n"]
        ) == [[]]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a binary array as token ids followed by the end-of-document id."""
        ids = (
            self._encode_by_word(texts)
            if self.works_by_word
            else _encode_batch(texts, self._ids_of)
        )
        # Otherwise Arrow's pool retains the word list buffers, several times the size of the input.
        pa.default_memory_pool().release_unused()
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _ids_of(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _plain_spelling(self) -> dict[int, str] | None:
        """A character map equivalent to the tokenizer's preprocessing of plain words, if one exists."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if not (
            normalizer
            and pre_tokenizer
            and all(t.strip(PLAIN_LETTERS + TRAILING_PUNCTUATION) for t in added_tokens)
        ):
            return None

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(char): "".join(pre_tokenize(char))
            for char in PLAIN_LETTERS + TRAILING_PUNCTUATION
        }
        mapped_letters = PLAIN_LETTERS.translate(char_map)
        is_equivalent = all(
            pre_tokenize(PLAIN_LETTERS + p) == [mapped_letters, char_map[ord(p)]]
            for p in TRAILING_PUNCTUATION
        )
        return char_map if is_equivalent else None

    def _ids_of_words(self, words: Sequence[str]) -> list[list[int]]:
        char_map = self._plain_spelling
        tokenize = self._tokenizer.model.tokenize
        if char_map is None:
            return self._ids_of(words)
        matches = list(map(PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_ids = iter(
            self._ids_of(
                [w for w, match in zip(words, matches, strict=True) if not match]
            )
        )
        punctuation_ids = dict(
            zip(
                ["", *TRAILING_PUNCTUATION],
                self._ids_of(["", *TRAILING_PUNCTUATION]),
                strict=True,
            )
        )
        return [
            (
                [token.id for token in tokenize(match[1].translate(char_map))]
                + punctuation_ids[match[2]]
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        data, word_offsets = flatten_binary_array(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return build_binary_array(data, word_offsets[words.offsets.to_numpy()])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses and updating the LRU cache."""
        positions = pc.index_in(self._known_words, words)
        is_hit = positions.is_valid()
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        parts = [
            self._known_ids.filter(is_hit),
            _encode_batch(words.take(miss_idx), self._ids_of_words),
        ]
        ids = pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([hit_idx, miss_idx]))
        )

        is_unused = pc.invert(is_hit)
        all_words = pa.concat_arrays([words, self._known_words.filter(is_unused)])
        all_ids = pa.concat_arrays([ids, self._known_ids.filter(is_unused)])
        capacity = (
            np.searchsorted(
                flatten_binary_array(all_words)[1] + flatten_binary_array(all_ids)[1],
                MEMO_BYTES,
            )
            - 1
        )
        self._known_words, self._known_ids = all_words[:capacity], all_ids[:capacity]
        return ids


def _encode_batch(
    texts: pa.Array, encode_fn: Callable[[Sequence[str]], list[list[int]]]
) -> pa.Array:
    encoded_chunks = []
    for chunk in iter_slices(texts, ENCODE_BYTES):
        ids = encode_fn([text.decode(errors="replace") for text in chunk.to_pylist()])
        offsets = np.cumsum([0, *map(len, ids)]) * ID_BYTES
        encoded_chunks.append(
            build_binary_array(np.fromiter(chain.from_iterable(ids), ID_DTYPE), offsets)
        )
    return pa.concat_arrays(encoded_chunks)
