"""Encode text to SentencePiece ids by shortest path, and decode ids back to text. Neither requires a shuffle."""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import PackedStrings, to_list_array, lengths_to_offsets
from quayside.llm.piece_model import PieceKind, PieceModel
from quayside.llm.piece_transducer import ShortestPaths, PieceTransducer
from quayside.llm.tasks import initialize_workers, make_text_udf
from quayside.llm.tries import Trie, sums_from_root

REPLACE_EACH_BYTE = "quayside.replace_each_byte"
codecs.register_error(
    REPLACE_EACH_BYTE, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_col: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for each row's full text, without BOS or EOS tokens. Null or empty text yields no ids.

    The ids match those produced by the SentencePiece library.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(PieceTransducer(model))
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: encode_texts(transducer_bc.value, texts),
        "array<int>",
    )
    return docs.withColumn(into, encode_udf(text_col))


def decode(
    df: DataFrame,
    model: PieceModel,
    *,
    ids_col: str = "token_ids",
    into: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from each row's token ids. A null or empty list yields an empty string.

    Control pieces are dropped, null or unknown ids decode to `` ⁇ ``, and invalid UTF-8 bytes decode to U+FFFD. Text
    round-trips except for changes made by the normaliser: ``▁`` decodes to a space.
    """
    initialize_workers(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode_udf(column: pa.Array) -> pa.Array:
        return decode_ids(model_bc.value, column)

    return df.withColumn(into, decode_udf(ids_col))


def encode_texts(transducer: PieceTransducer, texts: PackedStrings) -> pa.ListArray:
    """Encode a batch of texts. Pre-tokens are deduplicated into a single acceptor, so each is composed only once."""
    pre_tokens = transducer.pre_tokens(texts)
    codes, unique_pre_tokens = pre_tokens.strings.numbered()
    acceptor = Trie.of(unique_pre_tokens)
    paths = transducer.shortest_paths(transducer.lexicon.compose(acceptor))
    piece_ids = _backtrack_piece_ids(paths, acceptor.terminals).take(codes)
    return to_list_array(
        piece_ids.values, piece_ids.offsets.to_numpy()[pre_tokens.bounds]
    )


def decode_ids(model: PieceModel, column: pa.ListArray) -> pa.Array:
    """Decode lists of ids by concatenating each piece's bytes and stripping the dummy prefix."""
    offsets = lengths_to_offsets(pc.fill_null(column.value_lengths(), 0).to_numpy())
    ids = pc.fill_null(column.flatten(), -1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(model.kinds)), ids, model.ids(PieceKind.UNKNOWN)[0]
    )
    surfaces = PackedStrings.of(pa.array(model.surfaces, pa.large_binary()).take(ids))
    starts = surfaces.offsets[offsets[:-1]]
    ends = surfaces.offsets[offsets[1:]]
    if model.dummy_prefix:
        non_empty = np.flatnonzero(ends > starts)
        first_piece = ids[
            np.searchsorted(surfaces.offsets, starts[non_empty], "right") - 1
        ]
        starts[non_empty] += (surfaces.data[starts[non_empty]] == ord(" ")) & (
            model.kinds[first_piece] == PieceKind.NORMAL
        )
    data = surfaces.data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array(
        [data[start:end].decode(errors=REPLACE_EACH_BYTE) for start, end in spans],
        pa.string(),
    )


def _backtrack_piece_ids(
    paths: ShortestPaths, final_states: np.ndarray
) -> pa.ListArray:
    """Return the piece ids emitted along the shortest path to each final state."""
    offsets = lengths_to_offsets(
        sums_from_root(paths.back, np.ones_like(paths.back))[final_states]
    )
    piece_ids = np.empty(offsets[-1], np.int32)
    states, positions = final_states, offsets[1:] - 1
    while len(states):
        piece_ids[positions] = paths.last[states]
        states = paths.back[states]
        states, positions = states[states > 0], positions[states > 0] - 1
    return to_list_array(piece_ids, offsets)
