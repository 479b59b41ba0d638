"""Test suffix-array matching against a naive search, and token IDs against the sentencepiece library."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from chartreach.llm.queries import PIECE_VOCABULARY
from chartreach.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from chartreach.llm.suffix_array import Patterns, build_suffix_array
from chartreach.llm.texts import to_code_points
from chartreach.llm.tokens import resolve_vocabulary_path
from tests.helpers import assert_same_rows, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_edge_case_documents

# Model type and piece type enum values in a SentencePiece model file.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_vocabulary_path(PIECE_VOCABULARY))


def generate_random_texts(seed, pieces, count, max_pieces):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(pieces, k=rng.randint(1, max_pieces))) for _ in range(count)
    ]


def write_model(path, model_type, pieces):
    """Write a synthetic protobuf model from (piece, score, type) tuples and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in [("<unk>", 0, UNKNOWN), *pieces]
    )
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "ab\0é🌙" + "".join(map(chr, range(0x4E00, 0x4E40)))]
)
def test_finds_all_pattern_occurrences(alphabet):
    patterns = sorted(set(generate_random_texts(1, alphabet[:2] + "é", 80, 11)))
    for text in generate_random_texts(
        2, [*alphabet, *"ab"[: len(alphabet)] * 40], 30, 300
    ):
        code_points = to_code_points(pa.array([text])).values
        assert build_suffix_array(code_points, len(text)).tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        matches = zip(
            *Patterns(to_code_points(pa.array(patterns))).occurrences(code_points)
        )
        candidates = (
            (start, pattern_id)
            for start in range(len(text))
            for pattern_id in range(len(patterns))
        )
        assert sorted(matches) == [
            (start, pattern_id)
            for start, pattern_id in candidates
            if text.startswith(patterns[pattern_id], start)
        ]


def test_token_ids_match_sentencepiece(codec, library):
    vocabulary = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library))
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *vocabulary,
        *generate_random_texts(3, vocabulary, 4000, 8),
    ]
    texts += [
        *generate_random_texts(4, [*"  ab=-.\n▁🌙", " " * 7], 3000, 40),
        *(f"a{' ' * size}b" for size in range(70)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(4))
def test_synthetic_models_match_sentencepiece_with_tied_scores_and_unknown_characters(
    tmp_path, kind, seed
):
    rng = random.Random(seed)
    word_prefixes = ["▁" + letters for letters in generate_random_texts(9, "abc", 9, 2)]
    pieces = sorted(
        {*"▁abc", *generate_random_texts(seed, "abc", 60, 4), *word_prefixes}
    )
    path = write_model(
        tmp_path / "made.model",
        kind,
        [(piece, -rng.randint(1, 6), NORMAL) for piece in pieces],
    )
    texts = generate_random_texts(5, "aaabbbccc ?", 1500, 25)
    reference = SentencePieceProcessor(model_file=path)
    ids = PieceCodec(path).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert PieceCodec(path).decode(ids).to_pylist() == [
        reference.decode(text_ids) for text_ids in ids.to_pylist()
    ]


def test_rejects_bpe_model_with_user_defined_symbols(tmp_path):
    path = write_model(
        tmp_path / "made.model", BPE, [("▁", -1, NORMAL), ("<sep>", 0, USER_DEFINED)]
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(path)


def test_decode_handles_special_null_and_out_of_range_ids(codec, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xE4>")
    unknown_text = library.decode([0])
    valid_ids = [
        [],
        [1, word_id, word_id, 2],
        [0, word_id],
        [word_id, lead_byte_id, word_id],
        [2],
    ]
    decoded = codec.decode(
        pa.array([*valid_ids, None, [None], [-1, 32_000]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *map(library.decode, valid_ids),
        None,
        unknown_text,
        unknown_text * 2,
    ]


def test_edge_case_rows_round_trip(spark, library):
    rows = [*generate_edge_case_documents(), (None, "twice"), (None, "twice")]
    path = resolve_vocabulary_path(PIECE_VOCABULARY)
    encoded_df = encode_pieces(documents(spark, rows), path)
    assert_same_rows(
        tuples(encoded_df),
        [(doc_id, library.encode(text or "")) for doc_id, text in rows],
    )
    assert_same_rows(
        tuples(decode_pieces(encoded_df, path)),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_verify_flags_literal_whitespace_marker_as_lossy(spark):
    encoded_df = encode_pieces(
        documents(spark, [(1, "a b"), (2, "a▁b")]),
        resolve_vocabulary_path(PIECE_VOCABULARY),
        verify=True,
    )
    assert tuples(encoded_df.drop("ids")) == [(1, True), (2, False)]
