"""Test vectorized text batch operations against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import arrays, subwords
from tests.llm.support import split_words

TEXT_FRAGMENTS = [
    *" \t\n\x0b\r\x00a'sé1.,<  　🔥я",
    "  ",
    "abcdefgh",
    "<|endoftext|>",
    "'ll",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_match_iff_words_match(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    hashes = arrays.hash_words(arrays.texts_to_bytes(sliced))
    words = [word for text in texts for word in split_words(text)]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len({*zip(words, hashes.values, strict=True)})
        == len({*words})
        == len({*hashes.values})
    )
    assert hashes.distinct().sizes.tolist() == [
        len({*split_words(text)}) for text in texts
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(subwords.default_tokenizer_file())


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
def test_cached_encoding_matches_tokenizer(tokenizer, texts):
    encoder = subwords.load_encoder(subwords.default_tokenizer_file())
    ids = encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tiktoken_encoding_matches_tokenizer(tokenizer, texts):
    texts = [(text or "").replace("<|", "<") for text in texts]
    encoder = subwords.load_encoder(
        subwords.default_tokenizer_file("byte_bpe_50k.tiktoken")
    )
    ids = encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert ids == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_encodes_long_character_runs_without_truncation(name):
    encoder = subwords.load_encoder(subwords.default_tokenizer_file(name))
    ids = encoder.encode(pa.array([" " * 1_100_000 + "a" * 200_000]))
    assert (
        sum(len(encoder.tokens[token_id]) for token_id in ids.values.tolist())
        == 1_300_000
    )


def test_word_cache_overflow_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(subwords, "_MAX_KNOWN_WORDS", 3)
    encoder = subwords.SubwordEncoder(subwords.default_tokenizer_file())
    for text in ("one two three four five", "six five two one", "four two"):
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text).ids
        )


def test_rejects_non_byte_level_tokenizer():
    word_bpe_path = subwords.default_tokenizer_file().replace(
        "byte_bpe_50k", "word_bpe_49k"
    )
    with pytest.raises(ValueError, match="byte-level"):
        subwords.SubwordEncoder(word_bpe_path)


def test_rebatch_by_key_does_not_split_groups():
    keys = [[1, 1], [1], [], [1, 2, 3], [3, 3], [4]]
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    groups = [
        group.tolist()
        for batch, bounds in arrays.rebatch_by_key(batches, "key", min_bytes=1)
        for group in np.split(np.asarray(batch["key"]), bounds[1:-1])
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3, 3], [4]]
