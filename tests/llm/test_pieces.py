"""Test SentencePiece encoding, decoding and token counts against the library and a dynamic programming reference."""

import math
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quayside.llm import piece_codec, piece_model, token_counts
from quayside.llm.piece_model import DEFAULT_MODEL, PieceKind, PieceModel
from quayside.llm.piece_transducer import PieceTransducer
from quayside.llm.queries import with_round_trip
from quayside.llm.tries import Trie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_corpus_texts,
    generate_prose,
    strings,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def generate_random_strings(alphabet, count=400):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


def build_unigram_model(
    add_dummy_prefix, remove_extra_whitespaces, byte_pieces=256, rules="identity"
):
    """Build a serialized unigram model with a synthetic vocabulary."""

    def encode_field(field_number, payload):
        size = len(payload)
        return (
            bytes(
                [
                    field_number << 3 | 2,
                    size & 0x7F | 0x80,
                    size >> 7 & 0x7F | 0x80,
                    size >> 14,
                ]
            )
            + payload
        )

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    rng = random.Random(1)
    pieces = [
        encode_piece("<unk>", 0, PieceKind.UNKNOWN),
        *(
            encode_piece(f"<0x{byte:02X}>", 0, PieceKind.BYTE)
            for byte in range(byte_pieces)
        ),
    ]
    for text in "▁ a b é ▁a ▁b ab ba aé ▁ab aba bab abab ▁▁ a▁b".split():
        pieces.append(
            encode_piece(text, -rng.randrange(256, 2048) / 256, PieceKind.NORMAL)
        )
    builtin_fields = dict(
        piece_model._fields(
            SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        )
    )
    normalizer_spec = builtin_fields[piece_model.NORMALIZER] + bytes(
        [0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, True]
    )
    return b"".join(
        [
            *pieces,
            encode_field(2, b"\x18\x01\x98\x02\x01"),
            encode_field(3, normalizer_spec),
        ]
    )


def test_trie_has_one_node_per_prefix():
    words = [b"tea", b"a", b"team", b"ten", b"t", b"\x00\x00", b"\xff"]
    trie = Trie.of(strings(words))
    prefixes = [b""]
    for parent, label in zip(trie.parent[1:], trie.label[1:]):
        prefixes.append(prefixes[parent] + bytes([label]))
    assert sorted(prefixes) == sorted(
        {word[:end] for word in words for end in range(len(word) + 1)}
    )
    assert [prefixes[node] for node in trie.terminals] == words


def test_shortest_path_encoding_matches_sentencepiece_bpe(model, library):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *load_corpus_texts(),
        Path(random.__file__).read_text(),
        "▁marked ▁",
        "ab" * 5000,
        "-" * 999,
    ]
    texts += [
        *generate_random_strings("aeinrst "),
        *generate_random_strings("  \n=-*"),
        *generate_random_strings("汉字한글😀ฉันé\x00 1"),
    ]
    encoded = piece_codec.encode_texts(PieceTransducer(model), strings(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert piece_codec.decode_ids(model, encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("normalizer", [(True, True), (True, False), (False, False)])
def test_shortest_path_encoding_matches_sentencepiece_unigram(normalizer):
    model_proto = build_unigram_model(*normalizer)
    parsed_model = PieceModel.parse(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    texts = [*EDGE_CASE_TEXTS[1:], *generate_random_strings("aaabbbé  c")]
    encoded = piece_codec.encode_texts(PieceTransducer(parsed_model), strings(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert piece_codec.decode_ids(parsed_model, encoded).to_pylist() == [
        library.decode(ids) for ids in encoded.to_pylist()
    ]


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("normalizer", [(True, True), (True, False), (False, False)])
def test_normalization_matches_sentencepiece(normalizer, rules):
    model_proto = build_unigram_model(*normalizer, rules=rules)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\x01",
        "e",
        "\u0301",
        "ﷺ",
        *generate_random_strings(
            "aAａbe \u0301\u0323\u0308\x01\n\u3000ﬁ㎒ｶﾞ\u1100\u1161¨"
        ),
    ]
    texts += [
        f"a{chr(code)}"
        for code in range(0, 0xD800, 7)
        if chr(code) != piece_model.SPACE_MARK
    ]
    transducer = PieceTransducer(PieceModel.parse(model_proto))
    for batch in (texts, [""], ["ab"]):
        encoded = piece_codec.encode_texts(transducer, strings(batch))
        assert encoded.to_pylist() == SentencePieceProcessor(
            model_proto=model_proto
        ).encode(batch)


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(build_unigram_model(True, True, byte_pieces=0))


def test_decodes_arbitrary_token_ids(model, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(400) for _ in range(rng.randrange(1, 6))] for _ in range(500)
    ]
    assert piece_codec.decode_ids(
        model, pa.array(id_lists)
    ).to_pylist() == library.decode(id_lists)
    edge_case_ids = pa.array([None, [], [None], [-1, 10**6]])
    assert piece_codec.decode_ids(model, edge_case_ids).to_pylist() == [
        "",
        "",
        " ⁇ ",
        " ⁇ " * 2,
    ]


def test_encoding_and_token_counts_match_sentencepiece_on_edge_cases(
    spark, model, library
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *load_corpus_texts()[:30], generate_prose(0, 50_000)]
        ),
        (4, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = sorted((doc_id, library.encode(text or "")) for doc_id, text in rows)
    encoded = collect_sorted_rows(
        with_round_trip(docs, model),
        "doc_id",
        "token_ids",
        "n_tokens",
        "round_trip",
        "size",
    )
    assert encoded == [
        (doc_id, ids, len(ids), True, "mine") for doc_id, ids in expected
    ]
    counts = collect_sorted_rows(
        token_counts.with_token_counts(docs, model),
        "doc_id",
        "n_tokens",
        "n_fallback_bytes",
    )
    assert counts == [
        (doc_id, len(ids), sum(map(library.is_byte, ids))) for doc_id, ids in expected
    ]
    total_tokens_df = token_counts.pre_token_counts(docs, model).selectExpr(
        "sum(n_tokens * occurrences)"
    )
    assert total_tokens_df.first()[0] == sum(len(ids) for _, ids in expected)


def test_shared_forward_scores_match_per_text_viterbi(spark, model):
    scores = model.log_probabilities()
    piece_scores = {
        model.surfaces[piece_id].decode(): scores[piece_id]
        for piece_id in model.ids(PieceKind.NORMAL)
    }
    texts = [generate_prose(seed, 40).replace("\n", "") for seed in range(20)]
    counts_df = token_counts.with_token_counts(
        documents(spark, enumerate(texts)), model
    )
    for text, score, n_tokens in collect_sorted_rows(
        counts_df, "text", "unigram_score", "n_unigram_tokens"
    ):
        forward = [(0.0, 0)]
        for end in range(1, len(text) + 2):
            edge_scores = (
                piece_scores.get(f" {text}"[start:end], -math.inf)
                for start in range(end)
            )
            forward.append(
                max(
                    (prefix_score + edge_score, length + 1)
                    for (prefix_score, length), edge_score in zip(forward, edge_scores)
                )
            )
        assert (score, n_tokens) == pytest.approx(forward[-1])


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, model, rows):
    docs = documents(spark, rows)
    assert collect_sorted_rows(
        with_round_trip(docs, model), "token_ids", "round_trip"
    ) == [([], True)] * len(rows)
    assert collect_sorted_rows(
        token_counts.with_token_counts(docs, model), *token_counts.COUNT_COLUMN_TYPES
    ) == [(0, 0, 0, 0, 0)] * len(rows)
