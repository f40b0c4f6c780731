"""Lexicon-based toxicity scoring, with optional learning of terms and weights from labelled texts."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, log, when

from retentia.llm.batches import map_slices, ship_library, text_or_empty
from retentia.llm.labelled import sample_labelled_texts
from retentia.llm.lexicon import STEM_WILDCARD, Matcher, folded_words
from retentia.runtime import store

TOXICITY_THRESHOLD = 0.7

# Hit rates are per 100 words, with this constant added to each text's word count. This prevents a single
# word from flagging a short text, while long texts are not penalized for their length.
SMOOTHING_WORDS = 300

# Common English insults and threats, with their weights.
SEED_WEIGHTS = {
    **dict.fromkeys(
        (
            "clown",
            "disgusting",
            "dumb",
            "fool",
            "garbage",
            "jerk",
            "pathetic",
            "trash",
            "ugly",
        ),
        14.0,
    ),
    **dict.fromkeys(
        ("idiot", "idiots", "imbecile", "loser", "losers", "moron", "morons", "scum"),
        16.0,
    ),
    **dict.fromkeys(("scumbag", "shut up", "stupid", "worthless"), 16.0),
    **dict.fromkeys(
        ("asshole", "bastard", "bitch", "fuck", "fuck*", "piece of shit"), 20.0
    ),
    **dict.fromkeys(("go die", "i will kill you", "kill yourself"), 30.0),
}

# Benign phrases that contain a seed term.
EXCEPTION_PHRASES = (
    "april fool",
    "circus clown",
    "clown fish",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "ugly duckling",
)

_STEM_LENGTHS = range(3, 9)
# Maximum number of distinct words that a single text can contribute to a stem's count.
_WORDS_PER_TEXT = 3
_CLEAN_TEXTS_PER_EXCEPTION = 3
_NEW_TERM_WEIGHT = 16.0
_EXPLAINED_LOGIT = 3.0
_PRIOR_STDDEV = 5.0
_FIT_ITERATIONS = 300


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that score a text as the sigmoid of ``bias`` plus its weighted hits per 100 words."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    bias: float = -6.0

    def matcher(self) -> Matcher:
        """Build a matcher whose term indices follow the order of ``weights``."""
        return Matcher(list(self.weights), self.exceptions)


SEED_LEXICON = Lexicon(SEED_WEIGHTS)


@dataclass(frozen=True)
class LexiconSettings:
    """Hyperparameters for fitting a lexicon.

    Fitting samples at most ``max_labelled_rows`` texts and adds up to ``max_new_terms`` terms per pass.
    A term qualifies if it is at least ``min_lift`` times as frequent in toxic texts as in clean ones and
    its log-likelihood ratio against chance is at least ``min_evidence``. Each of the ``passes`` uses only
    the toxic texts that are still false negatives. ``label_odds`` is the prior odds that a label is
    correct; infinity assumes no label noise.
    """

    max_labelled_rows: int = 12_000
    max_new_terms: int = 5_000
    min_lift: float = 20.0
    min_evidence: float = 10.0
    passes: int = 2
    label_odds: float = 100.0


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    settings: LexiconSettings = LexiconSettings(),
) -> Lexicon:
    """Extend ``seed`` with terms that indicate toxicity, then fit all weights starting from the seed values.

    Benign words that start with a toxic stem are added as exceptions. ``labels`` must have ``doc_id`` and
    ``label`` (1 for toxic). Returns ``seed`` if there are no usable labels.
    """
    sample = sample_labelled_texts(documents, labels, settings.max_labelled_rows)
    lexicon = seed
    for _ in range(settings.passes):
        false_negatives = store(drop_toxic(sample.filter("label = 1"), lexicon))
        terms = _find_discriminative_terms(
            false_negatives.union(sample.filter("label = 0")), lexicon, settings
        )
        if not terms:
            break
        lexicon = _extend_lexicon(lexicon, terms, false_negatives)
    benign_words = _find_exception_words(sample, lexicon, settings)
    return _refit_weights(
        replace(lexicon, exceptions=(*lexicon.exceptions, *benign_words)),
        sample,
        settings.label_odds,
    )


def score_toxicity(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a ``toxicity`` struct with ``score`` (0 to 1), ``n_words``, ``n_hits`` and the distinct matched ``terms``.

    Each row is scored independently on its full text, so duplicate rows and null ids need no special
    handling and there is no shuffle. Null or empty texts have no hits and get the minimum score. An
    existing ``toxicity`` column is overwritten.
    """
    ship_library(documents.sparkSession)
    return documents.withColumn(
        "toxicity", _build_scoring_udf(lexicon)(text_or_empty())
    )


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with columns unchanged. Null and empty texts are kept."""
    ship_library(documents.sparkSession)
    return documents.filter(
        _build_scoring_udf(lexicon)(text_or_empty())["score"] < threshold
    )


def _build_scoring_udf(lexicon: Lexicon) -> Callable[[Column], Column]:
    matcher = lexicon.matcher()
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    fields = {
        "score": pa.float64(),
        "n_words": pa.int64(),
        "n_hits": pa.int64(),
        "terms": pa.list_(pa.string()),
    }

    def score_text(text: str) -> tuple:
        words = folded_words(text)
        hits = matcher.hits(words)
        logit = lexicon.bias + sum(weights[hit] for hit in hits) * _hit_rate_scale(
            len(words)
        )
        return (
            (1 + math.tanh(logit / 2)) / 2,
            len(words),
            len(hits),
            sorted({terms[hit] for hit in hits}),
        )

    @arrow_udf("score double, n_words long, n_hits long, terms array<string>")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(text.as_py()) for text in texts], pa.struct(fields))

    return score_batch


def _hit_rate_scale(n_words: int) -> float:
    return 100 / (n_words + SMOOTHING_WORDS)


def _find_discriminative_terms(
    sample: DataFrame, lexicon: Lexicon, settings: LexiconSettings
) -> list[str]:
    """Return the words and stems overrepresented in toxic texts, by descending log-likelihood ratio."""
    counts = map_slices(
        sample,
        lambda batch: _count_terms(batch, lexicon),
        "term string, toxic long, clean long",
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    chars_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.length("text"))).collect()
    )
    if not (chars_by_label.get(0) and chars_by_label.get(1)):
        return []
    toxic_share = chars_by_label[1] / (chars_by_label[0] + chars_by_label[1])
    toxic = col("toxic")
    clean = col("clean")
    log_likelihood_ratio = sum(
        when(
            count > 0, count * log(count / ((toxic + clean) * expected_share))
        ).otherwise(0)
        for count, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    meets_min_lift = toxic / toxic_share >= settings.min_lift * clean / (
        1 - toxic_share
    )
    candidates = totals.filter(
        meets_min_lift & (log_likelihood_ratio >= settings.min_evidence)
    )
    top_terms = candidates.orderBy(
        log_likelihood_ratio.desc(), F.length("term").desc(), "term"
    ).take(settings.max_new_terms)
    return _drop_overlapping_terms([row["term"] for row in top_terms])


def _drop_overlapping_terms(terms: Sequence[str]) -> list[str]:
    """Deduplicate terms where one is a stem of another, keeping the first."""
    selected_terms, selected_stems = {}, set()
    for term in terms:
        stems = _candidate_stems(term.removesuffix(STEM_WILDCARD))
        if term not in selected_stems and selected_terms.keys().isdisjoint(stems):
            selected_terms[term] = None
            selected_stems.update(stems)
    return list(selected_terms)


def _extend_lexicon(
    lexicon: Lexicon, terms: Sequence[str], false_negatives: DataFrame
) -> Lexicon:
    """Greedily add each term that occurs in at least two texts not yet confidently flagged by earlier terms.

    Near-duplicates of one toxic text make all its rare words look discriminative. Greedy selection skips
    these redundant terms.
    """
    candidate_lexicon = replace(
        lexicon, weights={**lexicon.weights, **dict.fromkeys(terms, _NEW_TERM_WEIGHT)}
    )
    rates_by_term = defaultdict(dict)
    for text_idx, (_, rates) in enumerate(
        _collect_hit_rates(candidate_lexicon, false_negatives)
    ):
        for term, rate in rates:
            rates_by_term[term][text_idx] = rate
    weights = dict(lexicon.weights)
    logits = defaultdict(lambda: lexicon.bias)
    for term_idx, (term, weight) in enumerate(candidate_lexicon.weights.items()):
        if (
            term in weights
            or sum(
                logits[text_idx] < _EXPLAINED_LOGIT
                for text_idx in rates_by_term[term_idx]
            )
            > 1
        ):
            weights.setdefault(term, weight)
            for text_idx, rate in rates_by_term[term_idx].items():
                logits[text_idx] += weights[term] * rate
    return replace(lexicon, weights=weights)


def _find_exception_words(
    sample: DataFrame, lexicon: Lexicon, settings: LexiconSettings
) -> list[str]:
    """Return the words that match a lexicon stem but occur in several clean texts and in fewer toxic ones."""
    stems = {term for term in lexicon.weights if term.endswith(STEM_WILDCARD)}
    prefix_len = _STEM_LENGTHS[0]
    prefixes = {stem[:prefix_len] for stem in stems}

    def find_stem_matches(batch: pa.RecordBatch) -> dict:
        words = [
            [
                word
                for word in set(folded_words(text))
                if word[:prefix_len] in prefixes and stems & set(_candidate_stems(word))
            ]
            for text in batch["text"].to_pylist()
        ]
        return {
            "label": batch["label"],
            "words": pa.array(words, pa.list_(pa.string())),
        }

    matches = map_slices(
        sample, find_stem_matches, "label int, words array<string>"
    ).withColumn("word", explode("words"))
    counts = matches.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    benign_words = counts.filter(
        f"clean >= {_CLEAN_TEXTS_PER_EXCEPTION} AND clean > toxic"
    )
    return [
        row["word"]
        for row in benign_words.orderBy(desc("clean"), "word").take(
            settings.max_new_terms
        )
    ]


def _candidate_stems(word: str) -> list[str]:
    return [
        word[:length] + STEM_WILDCARD for length in _STEM_LENGTHS if length < len(word)
    ]


def _count_terms(batch: pa.RecordBatch, lexicon: Lexicon) -> dict:
    clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
    for text, label in zip(
        batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
    ):
        words = set(folded_words(text)) - lexicon.weights.keys()
        stem_counts = Counter(stem for word in words for stem in _candidate_stems(word))
        counts_by_label[label].update(words)
        for threshold in range(_WORDS_PER_TEXT):
            counts_by_label[label].update(
                stem for stem, count in stem_counts.items() if count > threshold
            )
    terms = list(clean_counts.keys() | toxic_counts.keys())
    return {
        "term": pa.array(terms, pa.string()),
        "toxic": pa.array([toxic_counts[term] for term in terms], pa.int64()),
        "clean": pa.array([clean_counts[term] for term in terms], pa.int64()),
    }


def _collect_hit_rates(
    lexicon: Lexicon, sample: DataFrame
) -> list[tuple[int, list[tuple[int, float]]]]:
    """Collect each text's label and per-term hits per 100 words from the bounded sample, in deterministic order."""
    matcher = lexicon.matcher()

    def compute_hit_rates(batch: pa.RecordBatch) -> dict:
        rates_per_text = [
            {
                term: count * _hit_rate_scale(len(words))
                for term, count in Counter(matcher.hits(words)).items()
            }
            for words in map(folded_words, batch["text"].to_pylist())
        ]
        return {
            "label": batch["label"],
            "rates": pa.array(rates_per_text, pa.map_(pa.int32(), pa.float64())),
        }

    rows = map_slices(
        sample, compute_hit_rates, "label int, rates map<int, double>"
    ).collect()
    return sorted((label, sorted(rates.items())) for label, rates in rows)


def _refit_weights(lexicon: Lexicon, sample: DataFrame, label_odds: float) -> Lexicon:
    """Fit a logistic regression on hit rates, with non-negative weights and a Gaussian prior on the current values.

    Each text's gradient contribution is L1-normalized, so a few texts that repeat a term cannot dominate its
    weight. The first phase treats all labels as correct; the second allows for label noise by combining each
    label with the model's prediction.
    """
    examples = _collect_hit_rates(lexicon, sample)
    if not examples:
        return lexicon
    # Model the bias as an extra term with a constant rate of 1 in every text.
    bias_idx = len(lexicon.weights)
    sparse_entries = [
        (row_idx, *hit)
        for row_idx, (_, hits) in enumerate(examples)
        for hit in (*hits, (bias_idx, 1.0))
    ]
    row_idx, term_idx, rates = map(np.array, zip(*sparse_entries, strict=True))
    signs = np.array([2 * label - 1 for label, _ in examples])
    weights = prior = np.array([*lexicon.weights.values(), lexicon.bias])
    normalized_rates = rates / np.bincount(row_idx, rates)[row_idx]
    # Upper bound on each weight's curvature, so that gradient steps cannot overshoot.
    curvature = np.bincount(term_idx, rates) / 4 + _PRIOR_STDDEV**-2
    for label_log_odds in np.repeat([math.inf, math.log(label_odds)], _FIT_ITERATIONS):
        logits = np.bincount(row_idx, rates * weights[term_idx])
        error = (
            np.tanh(logits / 2) - np.tanh((logits + label_log_odds * signs) / 2)
        ) / 2
        weights = (
            weights
            - (
                np.bincount(term_idx, normalized_rates * error[row_idx])
                + (weights - prior) / _PRIOR_STDDEV**2
            )
            / curvature
        )
        weights[:bias_idx] = np.maximum(weights[:bias_idx], 0)
    *term_weights, bias = weights.tolist()
    return replace(
        lexicon,
        weights=dict(zip(lexicon.weights, term_weights, strict=True)),
        bias=bias,
    )
