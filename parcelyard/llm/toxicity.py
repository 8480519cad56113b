"""Toxicity scoring with weak supervision.

Labeling functions (lexicons and regex patterns) vote on every document. A label model estimates
their accuracies and correlations from their agreement and assigns each document a posterior label.
A linear classifier is trained on those labels, so it also learns words that no labeling function
covers but that co-occur with covered ones. Hand labels are optional: they are used to mine extra
lexicons, which extend the model to other languages, and to anchor the label model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.batches import make_text_udf
from parcelyard.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from parcelyard.llm.linear import LinearModel, SparseBinaryMatrix, fit_distributed
from parcelyard.llm.tables import (
    deduplicate_texts,
    filter_by_text,
    sample_labelled_documents,
    sample_texts,
)
from parcelyard.llm.terms import (
    RECURRENCE_FLAG,
    TermPresenceMatrix,
    Terms,
    collect_terms,
    filter_terms_in_sample,
    select_discriminative_terms,
    featurize_sample,
)
from parcelyard.llm.voters import LabelingFunctionSet
from parcelyard.sources.scratch import scratch_scope, materialize

THRESHOLD = 0.3
# The driver collects one count per vote combination, and n functions give up to 2**n combinations.
MAX_LABELING_FUNCTIONS = 20

# A mined term needs a minimum support from toxic texts, plus a penalty per clean text containing
# it. A text's support decays with each selected term it contains, so its copies cannot add many.
_MIN_SUPPORT = 3.5
_COST_OF_CLEAN = 2
_FADING = 0.5
# Prefixes recur by chance far less often than they occur, so recurring ones need less support.
_MIN_SUPPORT_IF_RECURRING = 1.9


@dataclass(frozen=True)
class TrainingSettings:
    """Limits on the data collected for training. Votes and term counts cover all documents.

    Lexicon mining fetches ``terms`` candidates at a time until no term is worth adding. The
    classifier is fitted in tasks, each receiving about ``task_entries`` terms from long texts.
    """

    labelled_rows: int = 20_000
    classifier_rows: int = 40_000
    terms: int = 4096
    task_entries: int = 2_000_000
    mined_lexicons: int = 6
    l2: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier, its vocabulary, and the labeling functions and label model used to train it."""

    vocabulary: np.ndarray
    classifier: LinearModel
    panel: LabelingFunctionSet
    label_model: LabelModel


@scratch_scope()
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    panel: LabelingFunctionSet | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on all document texts and, if given, on ``labels`` with columns ``(doc_id, toxic)``.

    ``panel`` defaults to the English labeling functions. If none fires and no label is 1, scores
    are near 0. Exact duplicates of a text count once in votes and term counts.
    """
    panel = panel or LabelingFunctionSet.of_words()
    if not 0 < len(panel.names) <= MAX_LABELING_FUNCTIONS - settings.mined_lexicons:
        raise ValueError(
            f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters, mined lexicons included"
        )
    corpus = deduplicate_texts(documents).select("text")
    vote_input_df = corpus.withColumn("label", F.lit(UNLABELLED))
    if labels is not None:
        labelled_df = materialize(
            sample_labelled_documents(
                documents, labels, "toxic", settings.labelled_rows
            )
        )
        labelled_df = deduplicate_texts(labelled_df, "label")
        panel = replace(
            panel, lexicons={**panel.lexicons, **_mine_lexicons(labelled_df, settings)}
        )
        vote_input_df = vote_input_df.unionByName(labelled_df.select("text", "label"))
    label_model = fit_label_model(*_count_votes(vote_input_df, panel))

    def compute_posteriors(terms: Terms, _: pa.RecordBatch) -> np.ndarray:
        return label_model.posteriors(panel.votes(terms))

    doc_ids = documents.select("doc_id").distinct()
    sample = materialize(sample_texts(documents, doc_ids, settings.classifier_rows))
    # Terms absent from the training sample would get a weight of 0, so skip collecting them.
    terms_df = filter_terms_in_sample(
        select_discriminative_terms(corpus, compute_posteriors, label_model.prior),
        sample,
    )
    vocabulary = np.union1d(collect_terms(terms_df), panel.vocabulary)
    training_df = featurize_sample(
        sample,
        lambda terms: _extract_features(terms, vocabulary, panel),
        compute_posteriors,
    )
    num_features = len(vocabulary) + len(panel.patterns)
    classifier = fit_distributed(
        training_df, num_features, settings.l2, settings.task_entries
    )
    return ToxicityModel(vocabulary, classifier, panel, label_model)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and ``predicted`` label.

    The score depends only on the full text. A null or empty text scores the same as any text with
    no discriminative terms. Adding words around a text never lowers its score.
    """
    scored_df = documents.select(
        "doc_id", _build_scorer(model)("text")["score"].alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return filter_by_text(
        documents, _build_scorer(model), lambda result: result["score"] < threshold
    )


def _build_scorer(model: ToxicityModel) -> Callable[[str], Column]:
    def score_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        features = _extract_features(Terms(texts), model.vocabulary, model.panel)
        return {"score": model.classifier.probabilities(features)}

    return make_text_udf(score_batch, "score double")


def _extract_features(
    terms: Terms, vocabulary: np.ndarray, panel: LabelingFunctionSet
) -> SparseBinaryMatrix:
    """Build features from each text's terms, plus pattern matches that single words would miss."""
    term_matrix = terms.among(vocabulary)
    matches = np.array(panel.pattern_votes(terms.texts)).reshape(
        len(panel.patterns), term_matrix.height
    )
    pattern_indices, rows = np.nonzero(matches)
    return SparseBinaryMatrix(
        np.concatenate([term_matrix.rows, rows]),
        np.concatenate([term_matrix.columns, term_matrix.width + pattern_indices]),
        term_matrix.height,
        term_matrix.width + len(panel.patterns),
    )


def _mine_lexicons(
    labelled_df: DataFrame, settings: TrainingSettings
) -> dict[str, np.ndarray]:
    """Greedily select terms that cover the toxic labels and assign them round-robin to lexicons.

    Near-duplicates of one long text can fill a whole batch of candidates with their own words, so
    all terms are recounted with the remaining support until none has enough.
    """
    label_table = labelled_df.select("doc_id", "label").toArrow().sort_by("doc_id")
    doc_ids, support = label_table["doc_id"].to_numpy(), label_table[
        "label"
    ].to_numpy().astype(float)
    base_rate = support.sum() / max(len(support), 1)
    is_clean = support == 0

    def get_labels(_: Terms, batch: pa.RecordBatch) -> np.ndarray:
        return batch["label"].to_numpy().astype(float)

    def get_remaining_support(_: Terms, batch: pa.RecordBatch) -> np.ndarray:
        return support[np.searchsorted(doc_ids, batch["doc_id"].to_numpy())]

    is_recurring = F.col("term").bitwiseAND(int(RECURRENCE_FLAG)) != 0
    cost = F.when(is_recurring, _MIN_SUPPORT_IF_RECURRING).otherwise(_MIN_SUPPORT)
    cost += _COST_OF_CLEAN * (F.col("texts") - F.col("inside") / 1000)
    gain = F.col("support") - cost

    selected = []
    while True:
        already_selected = np.array(selected, np.uint64).view(np.int64).tolist()
        candidates = collect_terms(
            select_discriminative_terms(
                labelled_df, get_labels, base_rate, get_remaining_support
            )
            .filter((gain >= 0) & ~F.col("term").isin(already_selected))
            .orderBy(gain.desc(), F.desc("evidence"), "term")
            .limit(settings.terms)
        )
        presence = TermPresenceMatrix(labelled_df, candidates)
        costs = np.where(
            candidates & RECURRENCE_FLAG, _MIN_SUPPORT_IF_RECURRING, _MIN_SUPPORT
        )
        gains = presence.sums(support - _COST_OF_CLEAN * is_clean) - costs
        while gains.max(initial=-1) >= 0:
            best_index = gains.argmax()
            selected.append(candidates[best_index])
            support_decay = support * (1 - _FADING) * presence.has(best_index)
            support -= support_decay
            gains -= presence.sums(support_decay)
            gains[best_index] = -np.inf
        # Gains only decrease, so a batch below the limit already held every eligible candidate.
        if len(candidates) < settings.terms or len(selected) == len(already_selected):
            break
    num_lexicons = min(settings.mined_lexicons, len(selected))
    return {
        f"mined_{i}": np.array(selected[i::num_lexicons]) for i in range(num_lexicons)
    }


def _count_votes(
    df: DataFrame, panel: LabelingFunctionSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count rows by vote combination and label, returning ``(votes, counts, labels)``."""
    bit_masks = 1 << np.arange(len(panel.names))
    vote_udf = make_text_udf(
        lambda texts: {"ballot": panel.votes(Terms(texts)) @ bit_masks}, "ballot long"
    )
    counts = (
        df.select("label", vote_udf("text")["ballot"].alias("ballot"))
        .groupBy("ballot", "label")
        .count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("label", "ascending")])
    )
    votes = (counts["ballot"].to_numpy()[:, None] & bit_masks) > 0
    return votes, counts["count"].to_numpy(), counts["label"].to_numpy()
