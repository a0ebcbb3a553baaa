"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import os
import string
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, islice
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from foldwright.llm import arrays
from foldwright.llm.documents import select_id_and_text
from foldwright.llm.tasks import CHUNK_BYTES, Columns, kept_by_worker, map_chunks

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 48
# The tokenizer is fastest on batches of about this many words.
WORDS_PER_CALL = 500

# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
IS_WORD_START = np.zeros(256, bool)
IS_WORD_START[0x21:0x7F] = IS_WORD_START[0xC3:0xE1] = IS_WORD_START[0xE4:] = True
IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition and its end-of-document token ID."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, directory: str | None = None) -> Self:
        """Load a file from ``directory`` (default: TOKENIZER_DIR), needed only on the driver."""
        if end_id < 0:
            raise ValueError("The end id can't be negative.")
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
        )

    @cached_property
    def size(self) -> int:
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    @property
    def digest(self) -> str:
        return hashlib.sha256(self.definition.encode()).hexdigest()


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id``, any ``extra_columns`` and token ``ids`` packed as ``vocabulary.id_type``.

    The end-of-document ID is always appended, so null or empty text yields only that ID. Text is
    never truncated. No other special tokens are added, and special token strings in the input are
    encoded as ordinary text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)
    id_type = vocabulary.id_type
    end_id = vocabulary.end_id
    text_df = select_id_and_text(docs, **extra_columns)
    passthrough_schema = text_df.drop("text").schema.toNullable()

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = kept_by_worker(_get_encoder, definition.value, id_type).encode(
            chunk["text"]
        )
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        packed_ids = arrays.to_binary_array(
            terminated_ids, offsets + np.arange(len(offsets))
        )
        return {name: chunk[name] for name in passthrough_schema.names} | {
            "ids": packed_ids
        }

    schema = f"{passthrough_schema.toDDL()}, ids binary"
    return map_chunks(
        text_df, encode_chunk, schema, limit=4 * CHUNK_BYTES, keep_state=True
    )


class Encoder:
    """Tokenizer wrapper that caches token IDs per word when doing so can't change the output.

    The byte-level pre-tokenizer splits at certain boundaries regardless of context and uses no
    lookbehind, so the spans between them can be encoded independently. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        pre_tokenizer = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.by_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and self.tokenizer.normalizer is None
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offset of each text."""
        if not self.by_words:
            encoded = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return self._joined(encoded), arrays.lengths_to_offsets(
                [len(enc) for enc in encoded]
            )
        data, offsets = arrays.get_bytes_and_offsets(texts)
        boundaries = _find_safe_boundaries(data, offsets)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        packed_ids = list(
            map(self.known.get, words.dictionary.to_numpy(zero_copy_only=False))
        )
        packed_ids = pa.array(packed_ids, pa.binary())
        uncached_ids = self._learn(words.dictionary.filter(packed_ids.is_null()))
        packed_ids = pc.replace_with_mask(
            packed_ids, packed_ids.is_null(), uncached_ids
        )
        ids, word_offsets = arrays.lists_of(
            packed_ids.take(words.indices), self.id_type
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _learn(self, words: pa.Array) -> pa.Array:
        """Batch-encode new words, split the IDs per word by byte length and update the cache."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            strings[i : i + WORDS_PER_CALL]
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        ids = self._joined(
            self.tokenizer.encode_batch_fast(
                batches, is_pretokenized=True, add_special_tokens=False
            )
        )
        _, word_starts = arrays.get_bytes_and_offsets(words)
        token_starts = arrays.lengths_to_offsets(self.token_bytes[ids])
        packed_ids = arrays.to_binary_array(
            ids, np.searchsorted(token_starts, word_starts)
        )
        if len(self.known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self.known = dict(islice(self.known.items(), MAX_CACHED_WORDS * 3 // 4))
        is_cacheable = np.diff(word_starts) <= MAX_CACHED_WORD_BYTES
        entries = (
            arr.filter(is_cacheable).to_numpy(zero_copy_only=False)
            for arr in (words, packed_ids)
        )
        self.known.update(zip(*entries))
        return packed_ids

    def _joined(self, encodings: list[Encoding]) -> np.ndarray:
        return np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), self.id_type
        )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries, pre-word whitespace and post-word punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    space_idx = space_idx[
        IS_WORD_START[data[space_idx + 1]] & ~is_boundary[space_idx + 1]
    ]
    punctuation_idx = 1 + np.flatnonzero(IS_PUNCTUATION[data[1:]])
    is_boundary[space_idx] = True
    # Unlike a space, a newline is not part of the following word.
    is_boundary[space_idx[data[space_idx] == ord("\n")] + 1] = True
    is_boundary[punctuation_idx[IS_ALPHANUMERIC[data[punctuation_idx - 1]]]] = True
    return np.flatnonzero(is_boundary)


def _get_encoder(definition: str, id_type: np.dtype) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, id_type)
