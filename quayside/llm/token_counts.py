"""Count tokens without materializing them, using dynamic programming over a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts a batch's distinct
pre-tokens into a trie and computes each node's unigram forward score once for all words with that prefix. A terminal
node stores its word's token count, and a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import PackedStrings, to_struct_array, segment_sums
from quayside.llm.piece_model import PieceModel
from quayside.llm.piece_transducer import PieceTransducer
from quayside.llm.tasks import map_text_batches, make_text_udf
from quayside.llm.tries import Trie, sums_from_root

COUNT_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_fallback_bytes": "long",
    "n_pre_tokens": "long",
    "n_unigram_tokens": "long",
    "unigram_score": "double",
}


def with_token_counts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``COUNT_COLUMN_TYPES`` columns for each full text, without a shuffle. All are 0 for null or empty text.

    ``n_unigram_tokens`` and ``unigram_score`` are the length and log probability of the most likely segmentation.
    ``n_tokens`` is the tokenizer's actual count: the same for a unigram model, and for a BPE model the length of the
    best segmentation that its merges allow. ``n_fallback_bytes`` is how many of those are byte-fallback tokens for
    out-of-vocabulary characters.
    """
    transducer = docs.sparkSession.sparkContext.broadcast(PieceTransducer(model))

    def count_tokens(texts: PackedStrings) -> pa.Array:
        pre_tokens = transducer.value.pre_tokens(texts)
        codes, distinct = pre_tokens.strings.numbered()
        stats = _terminal_counts(transducer.value, distinct)
        return to_struct_array(
            **{
                name: segment_sums(
                    stats[name][codes], pre_tokens.bounds, stats[name].dtype
                )
                for name in COUNT_COLUMN_TYPES
            }
        )

    count_udf = make_text_udf(
        docs.sparkSession,
        count_tokens,
        ", ".join(
            f"{name} {data_type}" for name, data_type in COUNT_COLUMN_TYPES.items()
        ),
    )
    counts = count_udf("text")
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMN_TYPES})


def pre_token_counts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(pre_token, n_tokens, occurrences)``: each distinct pre-token's token count and corpus frequency."""
    transducer = docs.sparkSession.sparkContext.broadcast(PieceTransducer(model))

    def count_pre_tokens(texts: PackedStrings) -> pa.RecordBatch:
        codes, distinct = transducer.value.pre_tokens(texts).strings.numbered()
        n_tokens = _terminal_counts(transducer.value, distinct)["n_tokens"]
        columns = {
            "pre_token": distinct.to_arrow(pa.string()),
            "n_tokens": n_tokens,
            "occurrences": np.bincount(codes),
        }
        return pa.record_batch(columns)

    batch_counts = map_text_batches(
        docs, count_pre_tokens, "pre_token string, n_tokens long, occurrences long"
    )
    return batch_counts.groupBy("pre_token", "n_tokens").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _terminal_counts(
    transducer: PieceTransducer, distinct_pre_tokens: PackedStrings
) -> dict[str, np.ndarray]:
    trie = Trie.of(distinct_pre_tokens)
    lattice = transducer.lexicon.compose(trie)
    unigram_paths = transducer.shortest_paths(lattice, filtered=False)
    tokenizer_paths = (
        transducer.shortest_paths(lattice) if transducer.filter else unigram_paths
    )
    ones = np.ones_like(trie.parent)
    node_stats = {
        "n_tokens": sums_from_root(tokenizer_paths.back, ones),
        "n_fallback_bytes": sums_from_root(
            tokenizer_paths.back, ones * transducer.is_byte[tokenizer_paths.last]
        ),
        "n_pre_tokens": ones,
        "n_unigram_tokens": sums_from_root(unigram_paths.back, ones),
        "unigram_score": sums_from_root(
            unigram_paths.back, transducer.log_probabilities[unigram_paths.last]
        ),
    }
    return {name: values[trie.terminals] for name, values in node_stats.items()}
