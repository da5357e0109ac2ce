"""Tests that encoding and decoding match the SentencePiece library."""

import hashlib
import os
from itertools import pairwise
from operator import xor
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from storepulse.llm import pieces, queries
from storepulse.llm.arrays import PairCache
from storepulse.llm.piece_model import PieceType, PieceModel
from storepulse.llm.prefix_table import PrefixTableEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows
from tests.support import frame, collect_sorted_rows

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
many_examples = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_FILE)


@pytest.fixture(
    scope="module", params=[0, 2, 10**9], ids=["side by side", "mixed", "one by one"]
)
def encoder(request, model):
    return PrefixTableEncoder(model, walked_alone=request.param)


def test_corpus_digests_match_sentencepiece(spark, corpus_dir, library):
    def compute_digests(text):
        ids = library.encode(text or "")
        outputs = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert (
        collect_sorted_rows(queries.sentencepiece_digests(spark, str(corpus_dir)))
        == expected
    )


@many_examples
@given(texts=st.lists(st.text() | st.text("  ▁\n\r-=*.aeht<s>"), max_size=5))
def test_encode_matches_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_for_all_pieces_and_repeated_characters(
    encoder, library, model
):
    shuffled_pieces = Random(0).sample(model.pieces, len(model.pieces))
    texts = [first + second for first, second in pairwise(shuffled_pieces)]
    texts += [
        char * count + suffix
        for char in " -=.a"
        for count in range(70)
        for suffix in ("", "a", "中")
    ]
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


@many_examples
@given(
    scores=st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=20
    ),
    text=st.text("ab", max_size=30),
)
def test_tied_and_unreachable_merges_match_reference_bpe(scores, text):
    vocabulary = {"a": 0, "b": 0, **scores}
    model = PieceModel(
        tuple(vocabulary),
        tuple(vocabulary.values()),
        (PieceType.NORMAL,) * len(vocabulary),
        False,
    )
    symbols = list(text)
    while merges := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        index = min(merges)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    for sequential_threshold in (0, 1):
        (ids,) = (
            PrefixTableEncoder(model, sequential_threshold).encode([text]).to_pylist()
        )
        assert [model.pieces[piece_id] for piece_id in ids] == symbols


def test_pair_cache_returns_correct_values_after_eviction():
    cache = PairCache(xor, slot_bits=3)
    rng = np.random.default_rng(0)
    for left_ids, right_ids in rng.choice([0, 1, 2, 77, 2**21 - 1], (20, 2, 30)):
        assert (
            cache.of_many(left_ids, right_ids).tolist()
            == (left_ids ^ right_ids).tolist()
        )


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, library, model):
    rng = Random(2)
    candidate_ids = [0, 1, 2, 3, 35, 131, 198, 229, 243, 259, 264, 28705]
    id_lists = [
        rng.choices([*candidate_ids, rng.randrange(32000)], k=rng.randrange(7))
        for _ in range(3000)
    ]
    ids_df = frame(
        spark,
        "number int, ids array<int>",
        enumerate([*id_lists, None, [None, -1, 32000]]),
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("number", pieces.decode("ids", model))
        )
    ]
    assert decoded == [library.decode(ids) or "" for ids in [*id_lists, [], [0, 0, 0]]]


def test_edge_case_texts_round_trip(spark, model):
    texts_df = frame(spark, "number int, text string", enumerate(EDGE_CASE_TEXTS * 2))
    decoded = collect_sorted_rows(
        texts_df.select("number", pieces.decode(pieces.encode("text", model), model))
    )
    assert [text for _, text in decoded] == [
        (text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS * 2
    ]


def test_rejects_non_bpe_model(tmp_path):
    # Build a synthetic model file by appending settings that override the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        MODEL_FILE.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="other than BPE"):
        PieceModel.load(tmp_path / "other.model")
