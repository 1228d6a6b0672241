"""Tokenization with a pre-token cache, so each worker runs the tokenizer once per distinct word.

A pre-token is a word with its leading whitespace, or the punctuation following a word. Common BPE
tokenizers split at the same boundaries, so a text's token ids are the concatenated ids of its
pre-tokens. If a probe text shows that this does not hold, whole texts are tokenized instead.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from batchlens.llm.batches import (
    as_bytes,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    is_whitespace,
    raw_bytes,
    worker_cache,
)
from batchlens.llm.byte_table import ByteTable

TOKEN_ID_DTYPE = np.dtype("<u4")

# At 14 bytes of text and five token ids per entry, a cache of this size uses 80 MB.
_MAX_CACHED_PRE_TOKENS = 1_500_000
_MEAN_KEY_BYTES = 14
_MEAN_VALUE_BYTES = 5 * TOKEN_ID_DTYPE.itemsize
# The tokenizer library needs on the order of a hundred bytes of memory per input byte in a batch.
_LIBRARY_BATCH_BYTES = 1 << 13

_CLOSING_PUNCTUATION = '.,;:!?)"#$%&*'
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(_CLOSING_PUNCTUATION.encode()))
_PROBE_TEXT = "It's  a\ttest.\n\nÉté \n\n12 345, (x)\r\n end " + " ".join(
    f"a{c}b" for c in _CLOSING_PUNCTUATION
)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in (char.encode() for char in map(chr, range(0x3001)) if char.isspace()):
        table[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    return table


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` (.json), ``sentencepiece`` (.model) or ``tiktoken`` file.

    The content is serialized with the tasks, so the file only needs to exist on the driver.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Self:
        """Read a file from ``folder`` (default: ``$TOKENIZER_DIR``) or from an absolute path."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        return cls(path.name, path.read_bytes())


class PreTokens(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``distinct[occurrences[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    occurrences: np.ndarray
    bounds: np.ndarray


class Encoder:
    """A tokenizer with a bounded cache. Does not add special tokens or truncate input."""

    def __init__(self, vocabulary: Vocabulary, cached: int = _MAX_CACHED_PRE_TOKENS):
        self._run_library, self.n_ids, special_tokens = _load_tokenizer(vocabulary)
        self._cache = ByteTable(
            cached, cached * _MEAN_KEY_BYTES, cached * _MEAN_VALUE_BYTES
        )
        probe = pa.array([" ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])])
        pre_tokens = _pre_tokenize(probe, at_words=True)
        concatenated_ids, _ = raw_bytes(
            self._encode_anew(pre_tokens.distinct).take(pre_tokens.occurrences)
        )
        self.cuts_at_words = np.array_equal(
            concatenated_ids, raw_bytes(self._encode_anew(probe))[0]
        )

    def split(self, texts: pa.Array) -> PreTokens:
        return _pre_tokenize(texts, self.cuts_at_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        distinct, occurrences, bounds = self.split(texts)
        data, offsets = raw_bytes(self.look_up(distinct).take(occurrences))
        bounds = offsets[bounds] // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        return (
            np.diff(raw_bytes(self.look_up(pre_tokens))[1]) // TOKEN_ID_DTYPE.itemsize
        )

    def look_up(self, pre_tokens: pa.Array) -> pa.Array:
        """Return packed token ids for the given distinct pre-tokens, encoding any cache misses."""
        cached_ids = self._cache.get(pre_tokens)
        misses = pre_tokens.filter(cached_ids.is_null())
        ids = self._encode_anew(misses)
        if not self._cache.add(misses, ids):
            # Evict everything when full: the few frequent words are quickly cached again.
            self._cache.clear()
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _encode_anew(self, inputs: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for chunk in iter_chunks(
            [pa.record_batch({"text": inputs})], n_bytes=_LIBRARY_BATCH_BYTES
        ):
            texts = [utf8.decode(errors="replace") for utf8 in as_bytes(chunk["text"])]
            ids = self._run_library(texts)
            flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
            encoded.append(
                to_binary_array(flat_ids, lengths_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(encoded)


@worker_cache
def shared_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return Encoder(vocabulary)


def _load_tokenizer(
    vocabulary: Vocabulary,
) -> tuple[Callable[[list[str]], list[list[int]]], int, list[str]]:
    """Return a batch encoding function, the vocabulary size and the special token strings."""
    if vocabulary.name.endswith(".model"):
        model = SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda texts: model.encode(texts, num_threads=1), model.vocab_size(), []

    # Disable tokenizer parallelism, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return encode, tokenizer.get_vocab_size(), special_tokens


def _pre_tokenize(texts: pa.Array, at_words: bool) -> PreTokens:
    data, offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_words:
        is_space = is_whitespace(data)
        is_letter = (data | 0x20) - ord("a") < 26
        space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        is_boundary[
            space_starts[
                ~_IS_WHITESPACE_SUFFIX[data[space_starts - 2], data[space_starts - 1]]
            ]
        ] = True
        word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_space[1:]) + 1
        is_boundary[word_ends[_IS_CLOSING_PUNCTUATION[data[word_ends]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
