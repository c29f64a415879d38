"""Toxicity scoring with weak supervision.

Lexicon and regex voters (labelling functions) vote on every document. A label model estimates their
accuracies and correlations from the whole corpus, and a linear classifier over hashed unigrams,
bigrams and the votes is trained on its posterior labels. Manual labels are optional: they are used
to mine a lexicon of corpus-specific slang and to anchor the label model. The classifier is never
trained on them directly.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfline.llm.batches import map_texts
from shelfline.llm.checksums import crc32
from shelfline.llm.factorization import (
    FEATURES_SCHEMA,
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from shelfline.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from shelfline.llm.lexicon_mining import mine_lexicon
from shelfline.llm.simhash import iter_shingle_hashes
from shelfline.llm.toxicity_features import FIRST_VOTE, WIDTH, extract_toxicity_features
from shelfline.llm.voters import (
    DEFAULT_VOTERS,
    MAX_VOTERS,
    SUSPECT,
    TOXIC,
    Lexicon,
    Voter,
    compute_vote_masks,
)
from shelfline.llm.words import unicode_alphabet
from shelfline.operators.counting import materialize_and_count
from shelfline.operators.layout import broadcast_if_within
from shelfline.operators.picks import first_per_key
from shelfline.sources.scratch import materialize

# The loss is convex, so a single round of averaging across shards is enough.
_LINEAR_TRAINING_CONFIG = TrainingConfig(rank=0, rounds=1, steps=300)

# Label model probabilities are clipped this far from 0 and 1 when initialising the classifier.
_MIN_PROBABILITY = 0.002

_SLICE_BYTES = 1 << 20


class ToxicityModel(NamedTuple):
    """A linear classifier with its voters, its lexicon and the label model used to train it.

    ``precisions`` maps each voter's name to its estimated precision (the fraction of the texts it
    fires on that are toxic), or to NaN if it never fires.
    """

    classifier: FactorizationMachine
    voters: tuple[Voter, ...]
    lexicon: list[str]
    label_model: LabelModel
    precisions: dict[str, float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    sample_rows: int = 15_000,
    classifier_rows: int = 8000,
    min_coverage: float = 0.01,
    max_voters: int = 24,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) and optional ``labels`` (doc_id, toxic as 0 or 1).

    Votes are counted over all documents. Terms are mined from a sample of at most ``sample_rows``
    labelled ids and as many other ids, with near-duplicates removed, and the classifier is fitted
    on about ``classifier_rows`` of those. Null labels and labels with no matching document are
    ignored; an id with conflicting labels counts as toxic. Rows with a null id are not sampled.

    A voter that never fires is not trusted: its terms are excluded from the lexicon, and its weight
    is just its prior ``leaning``. One count per distinct vote combination is collected to the
    driver, so ``max_voters`` (at most 63) bounds driver memory.
    """
    num_mined_voters = 0 if labels is None else len(_build_mined_voters(""))
    if len(voters) + num_mined_voters > min(max_voters, MAX_VOTERS):
        raise ValueError(
            f"max_voters is too low for {len(voters)} and {num_mined_voters} mined voters"
        )
    sample = _sample_training_data(docs, labels, sample_rows)
    labelled = sample.filter(col("label") != UNKNOWN)
    if labels is not None:
        mined_terms = mine_lexicon(
            labelled.selectExpr("text", "double(label) AS target"), min_coverage
        )
        voters = [*voters, *_build_mined_voters(" ".join(mined_terms))]

    alphabet = unicode_alphabet()

    def compute_votes(texts: pa.Array) -> np.ndarray:
        return compute_vote_masks(texts, alphabet.split(texts), voters)

    votes_col = map_texts("text", lambda texts: pa.array(compute_votes(texts)), "long")
    all_texts = docs.select("text", lit(UNKNOWN).alias("label")).union(labelled)
    votes_df = all_texts.select(votes_col.alias("votes"), "label")
    votes, observed_labels, counts = map(
        np.asarray, votes_df.groupBy(votes_df.columns).count().toArrow().columns
    )
    label_model = fit_label_model(
        votes, observed_labels, counts, [voter.leaning for voter in voters]
    )
    precisions = label_model.precisions(
        votes[observed_labels == UNKNOWN], counts[observed_labels == UNKNOWN]
    )

    # Run both steps in one UDF, since chaining two would use two Python workers per task.
    target = map_texts(
        "text",
        lambda texts: pa.array(label_model.posterior(compute_votes(texts))),
        "double",
    )
    examples, num_examples = materialize_and_count(
        sample.select("text", target.alias("target")), as_table=True
    )
    trusted_terms = {
        term
        for voter, precision in zip(voters, precisions)
        if isinstance(voter, Lexicon) and voter.leaning > 0 and precision >= 0.5
        for term in voter.terms.split()
    }
    lexicon = sorted(trusted_terms.union(mine_lexicon(examples, min_coverage)))
    subsample = examples.filter(
        pmod(xxhash64("text"), lit(max(num_examples, 1))) < classifier_rows
    )
    initial_params = _initial_weights(
        voters, label_model, is_silent=np.isnan(precisions)
    )
    classifier = _fit_classifier(subsample, voters, lexicon, *initial_params)
    precision_by_name = {
        voter.name: precision for voter, precision in zip(voters, precisions)
    }
    return ToxicityModel(
        classifier, tuple(voters), lexicon, label_model, precision_by_name
    )


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the text as a whole is toxic, based on the text alone.

    A null or empty text gets the same score as any text with no words or votes.
    """
    alphabet, (classifier, voters, lexicon, *_) = unicode_alphabet(), model

    def score_batch(texts: pa.Array) -> pa.Array:
        words = alphabet.split(texts)
        features = extract_toxicity_features(
            words, compute_vote_masks(texts, words, voters), lexicon
        )
        return pa.array(classifier.chance(features))

    return map_texts(text, score_batch, "double", _SLICE_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged and with no shuffle."""
    return docs.filter(toxicity("text", model) < threshold)


def _initial_weights(
    voters: Sequence[Voter], label_model: LabelModel, is_silent: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return weights and a bias that match the label model on texts with at most one vote."""
    vote_masks = np.r_[0, 1 << np.arange(len(voters))]
    probs = label_model.posterior(vote_masks).clip(
        _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    bias, *single_vote_logits = np.log(probs / (1 - probs))
    priors = [voter.leaning for voter in voters]
    vote_weights = np.where(is_silent, priors, np.subtract(single_vote_logits, bias))
    return np.pad(vote_weights, (FIRST_VOTE, WIDTH - FIRST_VOTE - len(voters))), float(
        bias
    )


def _fit_classifier(
    examples: DataFrame,
    voters: Sequence[Voter],
    lexicon: Sequence[str],
    weights: np.ndarray,
    bias: float,
) -> FactorizationMachine:
    """Fit the classifier, masking the votes on half the texts as they fully predict the target."""
    alphabet = unicode_alphabet()

    def featurize(texts: pa.Array) -> pa.Array:
        words = alphabet.split(texts)
        masked_votes = compute_vote_masks(texts, words, voters) * (crc32(texts) % 2)
        return extract_toxicity_features(words, masked_votes, lexicon).to_arrow()

    features = map_texts("text", featurize, FEATURES_SCHEMA, _SLICE_BYTES).alias(
        "found"
    )
    train_df = examples.select(features, "target").select("found.*", "target")
    return fit_factorization_machine(train_df, weights, _LINEAR_TRAINING_CONFIG, bias)


def _build_mined_voters(terms: str) -> list[Voter]:
    return [
        Lexicon("mined, once", SUSPECT, terms),
        Lexicon("mined, repeatedly", TOXIC, terms, min_uses=2),
        Lexicon("mined, densely", TOXIC, terms, min_share=0.005),
    ]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame | None, max_rows: int
) -> DataFrame:
    """Materialize ``text`` and ``label`` for the ids with the lowest hashes.

    Texts are deduplicated by MinHash value within each label. Otherwise, every rare word in a
    heavily duplicated toxic text would look toxic too.
    """

    def sample_ids(ids: DataFrame) -> DataFrame:
        return (
            ids.filter("doc_id IS NOT NULL")
            .orderBy(xxhash64("doc_id"), "label")
            .limit(max_rows)
        )

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        shingle_hashes = (
            iter_shingle_hashes(text, 5)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        min_hashes = [min(map(np.min, hashes), default=0) for hashes in shingle_hashes]
        return pa.array(np.array(min_hashes, np.uint64).view(np.int64))

    ids = sample_ids(docs.select("doc_id", lit(UNKNOWN).alias("label")))
    if labels is not None:
        valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
            "label IN (0, 1)"
        )
        ids = ids.union(sample_ids(valid_labels))
    sampled_ids = broadcast_if_within(
        ids.groupBy("doc_id").agg(F.max("label").alias("label")), 2 * max_rows
    )
    sample = docs.select("doc_id", "text").join(sampled_ids, "doc_id")
    hashed = sample.withColumn("family", map_texts("text", compute_min_hashes, "long"))
    deduplicated = first_per_key(hashed, ["family", "label"], ["doc_id", "text"])
    return materialize(
        deduplicated.selectExpr("make_valid_utf8(text) AS text", "label"), as_table=True
    )
