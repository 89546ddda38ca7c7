"""Check SentencePiece encoding against the `sentencepiece` package and brute force, and verify lossless round trips."""

import os
import struct
from itertools import combinations, pairwise, permutations
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm import jobs, tokenization
from holdfast.llm.piece_lattice import PieceLattice
from holdfast.sources.tables import create_local_df
from tests.llm.corpora import collect_by_id, documents, random_text

NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


@pytest.fixture(scope="module")
def model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / tokenization.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return tokenization.Codec(model)


@pytest.fixture(scope="module")
def package(model):
    return SentencePieceProcessor(model_proto=model)


def serialize_pieces(scores: dict[str, float], piece_type: int) -> bytes:
    """Serialize pieces of one type in the model's protobuf format. Append the result to a model to add the pieces."""
    fields = [
        b"\x0a%c%b\x15%b\x18%c"
        % (len(piece.encode()), piece.encode(), struct.pack("<f", score), piece_type)
        for piece, score in scores.items()
    ]
    return b"".join(b"\x0a%c%b" % (len(field), field) for field in fields)


def make_unigram_model() -> bytes:
    """Build a synthetic unigram model over a three-letter alphabet, without byte fallback pieces."""
    rng = Random(1)
    words = [
        "".join(letters) for size in (2, 3) for letters in permutations("abc", size)
    ]
    pieces = ["▁", "a", "b", *words, *(f"▁{word}" for word in words[::2])]
    return serialize_pieces({"<unk>": 0}, UNKNOWN) + serialize_pieces(
        {piece: -rng.uniform(1, 9) for piece in pieces}, NORMAL
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.text() | st.text("the inr\n\r;)=-é▁1"), min_size=1, max_size=8))
def test_bpe_ids_match_sentencepiece(codec, package, texts):
    (ids,) = codec.encode([pa.array(texts)])
    assert ids.to_pylist() == package.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_ids_match_sentencepiece():
    rng, model = Random(1), make_unigram_model()
    texts = [
        "".join(rng.choices("abc?\n ", [5, 5, 5, 1, 1, 3], k=30)) for _ in range(200)
    ]
    (ids,) = tokenization.Codec(model).encode([pa.array(texts)])
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-20, -1)),
    st.sets(st.text("ab", max_size=8)),
)
def test_lattice_finds_highest_scoring_segmentation(scores, words):
    scores = scores | {"a": -5, "b": -6}
    for word, pieces in zip(
        sorted(words), PieceLattice(scores, merges=False).split(sorted(words))
    ):
        boundary_sets = (
            boundaries
            for n in range(len(word))
            for boundaries in combinations(range(1, len(word)), n)
        )
        splits = (
            [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]
            for boundaries in boundary_sets
        )
        best_score = max(
            (sum(scores.get(piece, -1e9) for piece in split) for split in splits),
            default=0,
        )
        assert "".join(pieces) == word and sum(map(scores.get, pieces)) == best_score


def test_lattice_searches_shared_prefix_once():
    lattice = PieceLattice({"ab": -1.0}, merges=False)
    choose_calls = []
    original_choose = lattice._choose
    lattice._choose = lambda *args: choose_calls.append(1) or original_choose(*args)
    assert list(lattice.split(["abab", "ababa", "abb"])) == [
        ["ab", "ab"],
        ["ab", "ab", "a"],
        ["ab", "b"],
    ]
    assert len(choose_calls) == 6


def test_encode_decode_round_trip(spark, package):
    texts = [
        None,
        "",
        " ",
        " " * 70 + "x  y\r\n",
        "<s> 😀\0ﬁ",
        "x" * 30_000,
        random_text(Random(2), 200_000, "bb"),
    ]
    encoded_df = tokenization.encode(documents(spark, texts))
    assert collect_by_id(encoded_df, "token_ids") == {
        doc_id: package.encode(text or "") for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(tokenization.decode(encoded_df), "text") == {
        doc_id: text or "" for doc_id, text in enumerate(texts)
    }


def test_decode_handles_null_special_and_invalid_ids(spark, package):
    word_id = package.piece_to_id("▁the")
    lead_byte_id = package.piece_to_id("<0xC3>")
    id_sequences = [None, [1, word_id, 2], [word_id, None, -1, 10**6], [lead_byte_id]]
    decoded_df = tokenization.decode(
        create_local_df(
            spark, enumerate(id_sequences), "doc_id bigint, token_ids array<int>"
        )
    )
    assert collect_by_id(decoded_df, "text") == {
        0: "",
        1: "the",
        2: "the" + " ⁇ " * 3,
        3: "�",
    }


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_user_defined_symbol_ids_match_sentencepiece(spark, model, tmp_path, kind):
    # Self-overlapping symbols produce tied segmentations in a unigram model, so only test them with BPE.
    symbols = [
        "<sep>",
        "<sep>>",
        ">b<s",
        "aab",
        "c▁<",
        "⛄",
        "éaab",
        *["\n\n", "é⛄é"] * (kind == "bpe"),
    ]
    model = (model if kind == "bpe" else make_unigram_model()) + serialize_pieces(
        dict.fromkeys(symbols, 0), USER_DEFINED
    )
    (path := tmp_path / "own.model").write_bytes(model)
    rng = Random(3)
    fragments = [*(symbol.replace("▁", " ") for symbol in symbols), *"abc <>\né", "the"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(500)]
    actual = collect_by_id(
        tokenization.encode(documents(spark, texts), str(path)), "token_ids"
    )
    assert actual == dict(
        enumerate(SentencePieceProcessor(model_proto=model).encode(texts))
    )


def test_job_matches_sentencepiece(spark, sample, package):
    texts = collect_by_id(spark.read.parquet(f"{sample}/documents.parquet"), "text")
    expected = {
        doc_id: (ids := package.encode(text), len(ids), True)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(
            jobs.document_tokens(spark, sample), "token_ids", "n_tokens", "round_trip"
        )
        == expected
    )
