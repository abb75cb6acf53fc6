import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from caseatlas.llm.tokenizing import WordEncoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

awkward = st.sampled_from(
    [*"ab Z.,'s1\n\t\r\x85\xa0 \u3000\u0301Σ\xe9", "<|endoftext|>"]
)
texts = st.lists(st.none() | st.text() | st.lists(awkward).map("".join), min_size=1)


def assert_same_ids(encoder: WordEncoder, tokenizer: Tokenizer, batch: list) -> None:
    token_ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_matches_full_text_tokenization_across_evictions(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = WordEncoder(tokenizer, tokenizer.get_vocab_size(), places=64)
    assert encoder.cuts_words

    @given(texts)
    @example([*EDGE_CASE_TEXTS, "a\n\n<|endoftext|>"])
    @example([f"{letter}x Q{letter} {letter}" for letter in map(chr, range(0x180))])
    @settings(deadline=None, max_examples=400)
    def check_batch(batch):
        assert_same_ids(encoder, tokenizer, batch)

    check_batch()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(tokenizer, tokenizer.get_vocab_size())
    assert not encoder.cuts_words
    assert_same_ids(encoder, tokenizer, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("token", ["new york", "zzyzx"])
def test_added_token_is_matched_within_and_across_words(token):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens([token])
    encoder = WordEncoder(tokenizer, tokenizer.get_vocab_size())
    assert_same_ids(encoder, tokenizer, [f"to {token}ers", token])
