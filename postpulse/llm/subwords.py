"""Encode batches of texts as subword ids using a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from postpulse.llm.arrays import (
    Ragged,
    texts_to_bytes,
    is_non_whitespace,
    iter_slices,
    spans_as_binary,
)

# Bytes of text per encoder call. Larger slices benefit more from word deduplication.
ENCODER_SLICE_BYTES = 8 * 1024 * 1024

_MAX_KNOWN_WORDS = 1_000_000
_MAX_KNOWN_WORD_BYTES = 32
_WORDS_PER_CALL = 256
# Lead bytes of the multi-byte UTF-8 sequences that can encode whitespace.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# tiktoken's regex engine overflows its stack on whitespace runs much longer than this.
_MAX_CHARACTERS_PER_CALL = 50_000


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _HuggingFaceTokenizer:
    """Backend for ``tokenizers`` JSON files. Special tokens in a text map to their own ids."""

    def __init__(self, path: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer is not None
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.tokens = [
            *map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        ]
        self.special = []
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self.tokens[token_id] = added_token.content.encode().decode("latin-1")
            self.special.append(self.tokens[token_id])

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        for i in range(0, len(words), _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words[i : i + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            yield encoding.ids


class _TiktokenTokenizer:
    """Backend for tiktoken files, which list one base64-encoded token and its rank per line."""

    special = ()

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [
            token.decode("latin-1") for token in sorted(ranks, key=ranks.get)
        ]
        self._encoding = tiktoken.Encoding(
            path, pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        step = _MAX_CHARACTERS_PER_CALL
        chunks = (
            word[i : i + step] for word in words for i in range(0, len(word), step)
        )
        return map(self._encoding.encode_ordinary, chunks)


class SubwordEncoder:
    """Caching encoder that returns the tokenizer's exact ids but encodes each distinct word once.

    Byte-level tokens never cross the start of a word or a letter-to-punctuation boundary, so text
    can be split there safely. ``tokens`` maps each id to a string with one character per byte.
    """

    def __init__(self, tokenizer_file: str):
        tokenizer_cls = (
            _TiktokenTokenizer
            if tokenizer_file.endswith(".tiktoken")
            else _HuggingFaceTokenizer
        )
        self._tokenizer = tokenizer_cls(tokenizer_file)
        self.tokens = self._tokenizer.tokens
        self._token_bytes = np.array([*map(len, self.tokens)])
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[[*_SPACE_LEAD_BYTES]] = False
        self._opens_word[[ord(token[0]) for token in self._tokenizer.special]] = False
        self._stops = [
            ord(char) for char in ".," if char not in "".join(self._tokenizer.special)
        ]
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids without adding special tokens. A null text yields no ids."""
        text_bytes = texts_to_bytes(texts)
        slice_offsets = (
            text_bytes.bounds[row_slice.start]
            + self._cuts(text_bytes.rows(row_slice.start, row_slice.stop))[1:]
            for row_slice in iter_slices(texts)
        )
        word_offsets = np.concatenate([[0], *slice_offsets], dtype=np.int32)
        words = spans_as_binary(text_bytes.values, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        bounds = np.asarray(ids.offsets)[
            np.searchsorted(word_offsets, text_bytes.bounds.astype(np.int32))
        ]
        return Ragged(np.asarray(ids.values), bounds.astype(np.int64))

    def _cuts(self, text: Ragged) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits fall at text boundaries, before the whitespace byte preceding a word (and after it,
        unless it is a space), and between a letter and any punctuation in ``_stops``.
        """
        data = text.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text.bounds] = True
        whitespace_idx = np.flatnonzero(~is_non_whitespace(data[:-1]))
        whitespace_idx = whitespace_idx[
            self._opens_word[data[whitespace_idx + 1]]
            & ~is_boundary[whitespace_idx + 1]
        ]
        is_boundary[whitespace_idx] = is_boundary[
            whitespace_idx[data[whitespace_idx] != 0x20] + 1
        ] = True
        for delimiter in self._stops:
            prev_idx = np.flatnonzero(data[1:] == delimiter)
            is_boundary[prev_idx[_IS_LETTER[data[prev_idx]]] + 1] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching short words until the cache is full."""
        cache_to_input = np.asarray(pc.index_in(self._known_words, words).fill_null(-1))
        cache_hits = np.flatnonzero(cache_to_input >= 0)
        result_idx = np.full(len(words), -1)
        result_idx[cache_to_input[cache_hits]] = np.arange(len(cache_hits))
        new_words = words.filter(result_idx < 0)
        new_ids = self._tokenize(new_words)
        result_idx[result_idx < 0] = np.arange(len(cache_hits), len(words))

        cacheable_idx = np.flatnonzero(
            np.asarray(pc.binary_length(new_words)) <= _MAX_KNOWN_WORD_BYTES
        )
        if len(to_cache := cacheable_idx[: _MAX_KNOWN_WORDS - len(self._known_words)]):
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.take(to_cache)]
            )
        return pa.concat_arrays([self._known_ids.take(cache_hits), new_ids]).take(
            result_idx
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids = np.fromiter(
            chain.from_iterable(self._tokenizer.encode(strings)), np.uint32
        )
        word_bounds = texts_to_bytes(pa.array(strings, pa.string())).bounds
        bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_bounds, side="right"
        )
        return Ragged(ids, bounds).to_arrow()


@cache
def load_encoder(tokenizer_file: str) -> SubwordEncoder:
    """Load an encoder, cached per process. The file must exist at this path on every node."""
    return SubwordEncoder(tokenizer_file)
