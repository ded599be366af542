"""Tests for the double-array trie, Viterbi segmentation and SentencePiece encode/decode round trips."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from aulario.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_tokens,
    encode_texts,
    load_piece_model,
)
from aulario.llm.trie import END_OF_TEXT, DoubleArrayTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_extra_columns,
)
from tests.support import collect_dicts, create_df, collect_tuples


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def tiny_model(scores: dict[str, float]) -> PieceModel:
    """Build a model from piece scores, reserving ids 0 to 255 for byte fallback."""
    return PieceModel(
        [None] * 256 + list(scores), [0.0] * 256 + list(scores.values()), range(256)
    )


@settings(deadline=None)
@given(
    st.sets(st.text("ab\0é𝒳", min_size=1, max_size=4)), st.text("ab\0é𝒳", max_size=20)
)
def test_trie_finds_every_key_at_every_position(keys, text):
    key_ids = {key.encode(): i for i, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie.build(key_ids).matches(
        np.array([*data, END_OF_TEXT], np.uint8), np.arange(len(data))
    )
    occurrences = [
        (offset, key)
        for key in key_ids
        for offset in range(len(data))
        if data.startswith(key, offset)
    ]
    expected = [
        (offset, offset + len(key), key_ids[key]) for offset, key in occurrences
    ]
    assert sorted(zip(*matches)) == sorted(expected)


@settings(deadline=None)
@given(
    st.dictionaries(st.from_regex("▁?[aé]{1,3}", fullmatch=True), st.integers(-9, -1)),
    st.text("aé ", min_size=1),
)
def test_viterbi_finds_highest_scoring_segmentation(scores, text):
    scores = {"▁": -5, "▁▁": -6, "a": -5, "é": -5} | scores

    @cache
    def get_best_score(suffix):
        return (
            max(
                scores[p] + get_best_score(suffix[len(p) :])
                for p in scores
                if suffix.startswith(p)
            )
            if suffix
            else 0
        )

    tokenizer = tiny_model(scores)
    ids = tokenizer.encode(pa.array([text]))
    assert tokenizer.scores[ids[0].as_py()].sum() == get_best_score(
        f" {text}".replace(" ", "▁")
    )
    assert tokenizer.decode(ids).to_pylist() == [text]


def test_ties_prefer_longer_last_piece_and_unknown_characters_use_byte_fallback():
    tokenizer = tiny_model({"▁": -1, "▁a": -1, "ab": -1, "b": -1})
    assert tokenizer.encode(pa.array(["abñ"])).to_pylist() == [
        [256, 258, *"ñ".encode()]
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.sampled_from(["▁ ▁", "  a  ", "<s></s><unk><0x41>"]),
        max_size=5,
    )
)
def test_text_round_trips_through_model_and_sentencepiece_decoders(
    model, library, texts
):
    ids = model.encode(pa.array(["before", *texts], pa.string())[1:])
    assert model.decode(ids).to_pylist() == texts
    for text, token_ids in zip(texts, ids.to_pylist()):
        assert library.decode(token_ids or []) == (text or "") and not {0, 1, 2} & set(
            token_ids or []
        )


def test_english_tokenization_matches_sentencepiece(model, library):
    text = "The quick brown dog runs over the lazy river in 2024."
    assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_handles_edge_cases_long_texts_and_column_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS * 2, generate_prose(400_000, 0), "梦" * 100_000]
    encoded_df = encode_texts(
        with_extra_columns(
            create_df(spark, TEXTS_SCHEMA, [(None, t) for t in texts]),
            "encoded",
            "n_tokens",
        ),
        model,
    )
    rows = collect_dicts(encoded_df)
    assert all(row["round_trips"] and row["encoded"] == "encoded" for row in rows)
    assert [(row["token_ids"], row["n_tokens"]) for row in rows[:2]] == [
        (None, 0),
        ([], 0),
    ]
    assert [
        row["text"]
        for row in collect_dicts(decode_tokens(encoded_df.drop("text"), model))
    ] == texts
    assert encode_texts(create_df(spark, TEXTS_SCHEMA, []), model).collect() == []


def test_decode_skips_invalid_token_ids(spark):
    tokens_df = create_df(
        spark, "token_ids array<int>", [([256, None, -1, 9999, 0xC3],)]
    )
    assert collect_tuples(
        decode_tokens(tokens_df, tiny_model({"▁a": -1})).select("text")
    ) == [("a�",)]
