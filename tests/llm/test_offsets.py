import random

import pytest
from tokenizers.normalizers import NFKC
from tokenizers.processors import ByteLevel

from crewledger.llm.chat import DEFAULT_TOKENIZER, TURN_END
from crewledger.llm.offsets import ByteOffsetEncoder, create_offset_encoder
from crewledger.llm.tokens import load_tokenizer
from tests.llm.corpus import generate_text


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = load_tokenizer(DEFAULT_TOKENIZER)
    tokenizer.add_special_tokens([TURN_END])
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return create_offset_encoder(tokenizer)


def assert_same_tokens(encoder, tokenizer, text):
    ids, offsets = encoder.encode(text)
    expected = tokenizer.encode(text, add_special_tokens=False)
    assert ids.tolist() == expected.ids
    assert list(map(tuple, offsets.tolist())) == expected.offsets


def test_offsets_from_cumulative_lengths_match_tokenizer_offsets(encoder, tokenizer):
    assert isinstance(encoder, ByteOffsetEncoder)
    rng = random.Random(0)
    fragments = [
        *generate_text(0).split(),
        TURN_END,
        "<|endoftext|>",
        "'ll",
        "  ",
        "2024",
        "é",
    ]
    fragments += [*" \n\r\t\0\x1c\x7f\x85\xa0\xad �'.-<|éßЩ字😀"] * 4
    for size in rng.choices(range(40), k=2000):
        text = "".join(rng.choices(fragments, k=size))
        assert_same_tokens(encoder, tokenizer, text)
        assert encoder.decode(encoder.encode(text)[0]) == text


@pytest.mark.parametrize("character", ["a", " ", "字"])
def test_long_run_of_repeated_characters_round_trips(encoder, character):
    text = f"x {character * 200_000} y"
    ids, offsets = encoder.encode(text)
    assert encoder.decode(ids) == text and offsets[-1, 1] == len(text)


def test_falls_back_to_native_offsets_for_lossy_tokenizers():
    nfkc_tokenizer = load_tokenizer(DEFAULT_TOKENIZER)
    nfkc_tokenizer.normalizer = NFKC()
    for tokenizer in (nfkc_tokenizer, load_tokenizer("word_bpe_49k.json")):
        assert_same_tokens(create_offset_encoder(tokenizer), tokenizer, "A  ﬁne ½ Day")
