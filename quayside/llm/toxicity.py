"""Score document toxicity by matching clauses against a weighted pattern grammar.

A lexicon maps terms to grammar symbols, the grammar scores each clause, and a logistic regression converts a text's
maximum clause score and score density into a probability. Labels are used twice: to weight and extend the lexicon's
insults, and to fit the regression. The regression uses out-of-fold weights to avoid target leakage, which would make
training texts look more toxic than unseen ones. Both steps use all labelled rows.

Near-duplicates share a fold and each fold's contribution is capped, so harmless words in a heavily duplicated toxic
text are not learned as insults.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.llm.abuse_words import FUNCTION_WORDS, INSULTS, PUNCTUATION_MARKS
from quayside.llm.arrays import (
    PackedStrings,
    Tokens,
    distinct_pairs,
    hash_sequences,
    concat_ranges,
    to_struct_array,
)
from quayside.llm.clause_grammar import (
    Symbol,
    Transducer,
    compile_grammar,
    score_clauses,
)
from quayside.llm.tasks import map_text_batches, make_text_udf
from quayside.llm.words import terms
from quayside.operators.joins import DIMENSION_BYTES, join_dimension
from quayside.operators.sizes import scanned_bytes

NUM_FOLDS = 5
COHORTS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]

# Limit the model size by learning at most this many insults, highest confidence first.
MAX_LEARNED_INSULTS = 20_000
MAX_INSULT_LENGTH = 64

# An insult may also be learned as a stem of this many characters, which then matches all its inflections.
STEM_CHARACTERS = 5

# The lift (frequency in toxic texts relative to clean ones) at which a term's confidence is 0.5, ignoring the prior.
HALF_INSULT_LIFT = 30

# The weight of a term's prior confidence, as a pseudo-count of texts.
PRIOR_TEXTS = 2
MIN_CONFIDENCE = 0.45

# Prior mean and precision of the coefficients (intercept, log max clause score, log density).
# The untrained model uses the prior mean.
PRIOR_COEFFICIENTS = (-3.0, 1.0, 6.0)
PRIOR_PRECISION = 0.05

# Coefficient bounds: for any labels, a text with no matched clause is not toxic, and more abuse never lowers a score.
LOWEST_CURVE = np.array([-np.inf, 0, 0])
HIGHEST_CURVE = np.array([-1, np.inf, np.inf])

# Density is the total clause score per 100 words, smoothed by adding this to the word count.
DENSITY_PADDING = 100


class Reading(NamedTuple):
    """A tokenized batch of texts: its terms and punctuation, their vocabulary codes, the vocabulary and its stems."""

    found: Tokens
    codes: np.ndarray
    vocabulary: pa.Array
    stems: pa.Array

    @classmethod
    def of(cls, texts: PackedStrings) -> Reading:
        """Tokenize and dictionary-encode a batch of texts."""
        tokens = terms(texts, "".join(PUNCTUATION_MARKS.values()))
        codes, distinct = tokens.strings.numbered()
        vocabulary = distinct.to_arrow(pa.string())
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, STEM_CHARACTERS), "*", ""
        )
        return cls(tokens, codes, vocabulary, stems)

    def folds(self) -> np.ndarray:
        """Assign each text to a fold by the MinHash of its terms, which small edits rarely change."""
        vocabulary = PackedStrings.of(self.vocabulary)
        min_hashes = np.full(len(self.found.bounds) - 1, np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes,
            self.found.owners,
            hash_sequences(vocabulary.data, vocabulary.offsets)[self.codes],
        )
        return min_hashes % NUM_FOLDS


@dataclass(frozen=True)
class ClauseMatcher:
    """A compiled grammar and its lexicon. Each term has one symbol, and one weight per row of ``strengths``."""

    grammar: Transducer
    lexicon: pa.Array
    symbols: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of(cls, insults: list[str], strengths: np.ndarray) -> ClauseMatcher:
        """Build a matcher from ``insults``, function words and punctuation. The last symbol is for unknown terms."""
        fixed_symbols = _fixed_symbols()
        symbols = np.array(
            [*[Symbol.INSULT] * len(insults), *fixed_symbols.values(), Symbol.WORD],
            np.uint8,
        )
        strengths = np.pad(
            strengths, [(0, 0), (0, len(fixed_symbols) + 1)], constant_values=1
        ) * (symbols != Symbol.WORD)
        return cls(
            compile_grammar(), pa.array([*insults, *fixed_symbols]), symbols, strengths
        )

    def evidence(
        self, tokenized: Reading, strength_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's matched clause count and regression features.

        ``strength_rows`` selects the row of ``strengths`` for each text. Only sentences with an insult or a violent
        verb are run through the grammar, since no others can match.
        """
        term_ids = self._entries(tokenized.vocabulary)
        stem_ids = self._entries(tokenized.stems)
        vocab_symbols = np.where(
            term_ids < len(self.lexicon), self.symbols[term_ids], self.symbols[stem_ids]
        )
        codes = np.insert(tokenized.codes, tokenized.found.bounds[1:], -1)
        symbols = vocab_symbols[codes]
        bounds = tokenized.found.bounds + np.arange(len(strength_rows) + 1)
        sentence_bounds = np.append(0, np.flatnonzero(symbols == Symbol.STOP) + 1)
        trigger_positions = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        candidates = np.unique(
            np.searchsorted(sentence_bounds, trigger_positions, "right") - 1
        )
        positions = concat_ranges(
            sentence_bounds[candidates], np.diff(sentence_bounds)[candidates]
        )
        text_indices = np.searchsorted(bounds, positions, "right") - 1
        strengths = np.maximum(
            *(
                self.strengths[strength_rows[text_indices], ids[codes[positions]]]
                for ids in (term_ids, stem_ids)
            )
        )
        clause_ends, scores = score_clauses(self.grammar, symbols[positions], strengths)

        total_score = np.bincount(text_indices[clause_ends], scores, len(strength_rows))
        max_score = np.zeros(len(strength_rows))
        np.maximum.at(max_score, text_indices[clause_ends], scores)
        n_words = np.diff(
            bounds - np.searchsorted(np.flatnonzero(symbols >= Symbol.QUOTE), bounds)
        )
        features = np.column_stack(
            [
                np.log1p(max_score),
                np.log1p(100 * total_score / (n_words + DENSITY_PADDING)),
            ]
        )
        return (
            np.bincount(
                text_indices[clause_ends[scores > 0]], minlength=len(strength_rows)
            ),
            features,
        )

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each term's lexicon index, followed by the index of the stop symbol appended to every text."""
        indices = pc.fill_null(pc.index_in(vocabulary, self.lexicon), len(self.lexicon))
        return np.append(indices, np.argmax(self.symbols == Symbol.STOP))


@dataclass(frozen=True)
class ToxicityModel:
    """A clause matcher with one row of strengths, and the logistic regression coefficients (``curve``)."""

    matcher: ClauseMatcher
    curve: np.ndarray

    @classmethod
    def untrained(cls) -> ToxicityModel:
        """Return the default model, which uses the built-in insults and prior coefficients and needs no labels."""
        insults = _built_in_insults()
        return cls(
            ClauseMatcher.of(
                list(insults), _confidence_to_strength(np.array([[*insults.values()]]))
            ),
            np.array(PRIOR_COEFFICIENTS),
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_learned_insults: int = MAX_LEARNED_INSULTS,
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels``, which has the columns ``(doc_id, toxic)``.

        Null labels are ignored and conflicting labels resolve to 1. Returns the untrained model if a class is empty.
        """
        examples = _prepare_training_examples(docs, labels)
        class_counts = np.array(
            examples.agg(
                F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
            ).first()
        )
        if not class_counts.all():
            return cls.untrained()
        insults, priors, counts = _select_candidate_insults(
            examples, class_counts, max_learned_insults
        )
        confidence = _estimate_confidence(counts, class_counts, priors)
        out_of_fold_confidence = np.array(
            [
                _estimate_confidence(
                    np.delete(counts, fold, axis=1), class_counts, priors
                )
                for fold in range(NUM_FOLDS)
            ]
        )
        coefs = _fit_logistic_regression(
            examples,
            ClauseMatcher.of(insults, _confidence_to_strength(out_of_fold_confidence)),
        )
        return cls(
            ClauseMatcher.of(insults, _confidence_to_strength(confidence[None])), coefs
        )

    def score(self, texts: PackedStrings) -> pa.Array:
        """Return a struct array with each text's ``toxicity`` score and ``toxic_clauses`` count."""
        n_clauses, features = self.matcher.evidence(
            Reading.of(texts), np.zeros(len(texts), int)
        )
        return to_struct_array(
            toxicity=_logistic(self.curve[0] + features @ self.curve[1:]),
            toxic_clauses=n_clauses,
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_clauses`` columns, scoring each row's full text independently.

    A text with no matched clause, including a null or empty one, gets the minimum score, which is below 0.5.
    """
    scores = _score_toxicity(docs, model)
    return docs.withColumns(
        {name: scores[name] for name in ("toxicity", "toxic_clauses")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, with their columns unchanged."""
    return docs.filter(_score_toxicity(docs, model)["toxicity"] < threshold)


def _score_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "toxicity double, toxic_clauses long"
    return make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), return_type
    )("text")


def _fixed_symbols() -> dict[str, Symbol]:
    word_symbols = {
        word: symbol
        for symbol, words in FUNCTION_WORDS.items()
        for word in words.split()
    }
    return word_symbols | {
        mark: symbol for symbol, marks in PUNCTUATION_MARKS.items() for mark in marks
    }


def _built_in_insults() -> dict[str, float]:
    return {
        word: confidence
        for confidence, words in INSULTS.items()
        for word in words.split()
    }


def _prepare_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to their labels. The result is read three times, so it is materialized if the join needs a shuffle."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("long")).alias("toxic")
    )
    examples = join_dimension(
        docs.select("doc_id", "text"), doc_labels, "doc_id", "inner"
    ).drop("doc_id")
    return (
        examples
        if scanned_bytes(doc_labels) <= DIMENSION_BYTES
        else materialize(examples)
    )


def _count_terms(texts: PackedStrings, labels: pa.Array) -> pa.RecordBatch:
    """Return the document frequency of each term and stem in each of the ``COHORTS``."""
    tokenized = Reading.of(texts)
    stems = tokenized.stems.dictionary_encode()
    all_terms = pa.concat_arrays([tokenized.vocabulary, stems.dictionary])
    stem_codes = len(tokenized.vocabulary) + stems.indices.to_numpy()[tokenized.codes]
    text_indices, codes = distinct_pairs(
        np.tile(tokenized.found.owners, 2), np.append(tokenized.codes, stem_codes)
    )
    cohorts = 2 * tokenized.folds() + labels.to_numpy()
    counts = np.bincount(
        cohorts[text_indices] * len(all_terms) + codes,
        minlength=len(COHORTS) * len(all_terms),
    )
    return pa.record_batch(
        [all_terms, *counts.reshape(len(COHORTS), len(all_terms))],
        names=["term", *COHORTS],
    )


def _select_candidate_insults(
    examples: DataFrame, texts: np.ndarray, limit: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the built-in and top new insults, their prior confidences, and their document counts by fold and label."""
    batch_counts = map_text_batches(
        examples, _count_terms, f"term string, {' long, '.join(COHORTS)} long", "toxic"
    )
    term_counts = batch_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in COHORTS)
    )
    n_clean, n_toxic = (F.expr(" + ".join(COHORTS[label::2])) for label in (0, 1))
    sorted_counts = F.sort_array(F.array(*COHORTS[1::2]), asc=False)
    n_toxic = (
        n_toxic - sorted_counts[0] + F.least(sorted_counts[0], sorted_counts[1] + 1)
    )
    confidence = n_toxic / (n_toxic + _clean_weight(texts) * n_clean + PRIOR_TEXTS)
    built_in = _built_in_insults()
    is_built_in = F.col("term").isin(*built_in)
    is_eligible = (F.length("term") <= MAX_INSULT_LENGTH) & ~F.col("term").isin(
        *_fixed_symbols()
    )
    candidates = term_counts.filter(
        is_built_in | is_eligible & (confidence >= MIN_CONFIDENCE)
    )
    top_rows = candidates.orderBy(is_built_in.desc(), confidence.desc(), "term").take(
        len(built_in) + limit
    )
    counts = dict.fromkeys(built_in, [0] * len(COHORTS)) | {
        row.term: row[1:] for row in top_rows
    }
    priors = np.array([built_in.get(term, 0.0) for term in counts])
    return (
        list(counts),
        priors,
        np.array(list(counts.values()), float).reshape(-1, NUM_FOLDS, 2),
    )


def _clean_weight(texts: np.ndarray) -> float:
    """Return the weight of a clean text relative to a toxic one. ``texts`` holds the (clean, toxic) class counts."""
    return float(HALF_INSULT_LIFT * texts[1] / texts[0])


def _estimate_confidence(
    counts: np.ndarray, texts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each term's insult confidence, capping its top per-fold toxic count at the second largest plus one."""
    sorted_counts = np.sort(counts[:, :, 1], axis=1)
    n_clean = counts[:, :, 0].sum(axis=1)
    n_toxic = np.minimum(sorted_counts, sorted_counts[:, [-2]] + 1).sum(axis=1)
    return (n_toxic + PRIOR_TEXTS * priors) / (
        n_toxic + _clean_weight(texts) * n_clean + PRIOR_TEXTS
    )


def _confidence_to_strength(confidence: np.ndarray) -> np.ndarray:
    """Convert confidence to a weight, sharply down-weighting low-confidence terms because they are far more common."""
    return np.where(confidence >= MIN_CONFIDENCE, confidence**4, 0)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(examples: DataFrame, matcher: ClauseMatcher) -> np.ndarray:
    """Fit a logistic regression with Newton's method, on a histogram of the features with bin width 0.02."""
    broadcast_matcher = examples.sparkSession.sparkContext.broadcast(matcher)

    def bin_features(texts: PackedStrings, labels: pa.Array) -> pa.RecordBatch:
        tokenized = Reading.of(texts)
        max_score, density = (
            np.round(
                broadcast_matcher.value.evidence(tokenized, tokenized.folds())[1].T * 50
            )
            / 50
        )
        return pa.record_batch(
            {"worst": max_score, "density": density, "toxic": labels}
        )

    binned = map_text_batches(
        examples, bin_features, "worst double, density double, toxic long", "toxic"
    )
    max_score, density, toxic, counts = np.array(
        sorted(binned.groupBy(*binned.columns).count().collect())
    ).T
    features = np.column_stack([np.ones_like(max_score), max_score, density])
    prior = np.array(PRIOR_COEFFICIENTS)

    def loss(coefs: np.ndarray) -> float:
        log_loss = counts @ np.logaddexp(0, (1 - 2 * toxic) * (features @ coefs))
        return log_loss + PRIOR_PRECISION / 2 * np.sum((coefs - prior) ** 2)

    coefs = prior
    for _ in range(50):
        predicted = _logistic(features @ coefs)
        gradient = features.T @ (counts * (predicted - toxic)) + PRIOR_PRECISION * (
            coefs - prior
        )
        is_free = np.where(gradient > 0, coefs > LOWEST_CURVE, coefs < HIGHEST_CURVE)
        hessian = (features * is_free).T * (counts * predicted * (1 - predicted)) @ (
            features * is_free
        ) + PRIOR_PRECISION * np.eye(3)
        step = np.linalg.solve(hessian, gradient * is_free)
        candidates = (
            np.clip(coefs - step / 2**halvings, LOWEST_CURVE, HIGHEST_CURVE)
            for halvings in range(12)
        )
        coefs = min([coefs, *candidates], key=loss)
    return coefs
