"""Detect licence notices in documents with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression over binary word unigram and bigram features. Licence
families are trained on augmented templates, and the *unknown* class on corpus paragraphs and notices that
name no known licence. Probabilities are calibrated on a holdout set.
"""

import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skilltide.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    offsets_to_row_indices,
    row_sums,
    decode_strings,
    iter_text_slices,
)
from skilltide.llm.frames import sample_by_hash, unpack_row_struct
from skilltide.llm.licence_templates import (
    FAMILIES,
    NOTICE_PHRASES,
    PROPRIETARY_FAMILY,
    STANDARD_NOTICES,
    get_family_templates,
)
from skilltide.llm.words import character_kinds, tokenize_alphanumeric, build_shingles

UNKNOWN_CLASS = len(FAMILIES)
MAX_UNKNOWN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75
EXAMPLES_PER_FAMILY = 100
MAX_EXAMPLE_CHARS = 2_000
HOLDOUT_INTERVAL = 5
GRADIENT_STEPS = 80
LEARNING_RATE = 0.25
L2_PENALTY = 2e-5
VOCABULARY_FILTER_BITS = 18

# A line of at most 100 characters that ends mid-sentence is treated as hard-wrapped and joined to the next.
_PARAGRAPH = re.compile(r"(?:[^\r\n]{1,100}+(?<=[\w,])\r?\n)*+[^\n]*")
_NOTICE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
    }
    | {"similarity": pa.float64(), "confirmed": pa.bool_()}
)


class Vocabulary:
    """Word unigrams and bigrams extracted from the given texts, used as classifier features."""

    def __init__(self, texts: list[str], char_classes: np.ndarray) -> None:
        self._kinds = char_classes
        words = tokenize_alphanumeric(texts, char_classes)
        self._grams = np.union1d(words.hashes, build_shingles(words, 2)[0])
        self.is_bigram = ~np.isin(self._grams, words.hashes)
        self._may_hold = np.zeros(1 << VOCABULARY_FILTER_BITS, bool)
        self._may_hold[self._grams >> 64 - VOCABULARY_FILTER_BITS] = True

    def __len__(self) -> int:
        return len(self._grams)

    def features(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature indices as a ragged array of (indices, offsets)."""
        words = tokenize_alphanumeric(texts, self._kinds)
        flat_indices = []
        for ngrams, offsets in ((words.hashes, words.bounds), build_shingles(words, 2)):
            candidates = np.flatnonzero(
                self._may_hold[ngrams >> 64 - VOCABULARY_FILTER_BITS]
            )
            feature_indices = np.searchsorted(self._grams, ngrams[candidates])
            in_vocabulary = (
                self._grams.take(feature_indices, mode="clip") == ngrams[candidates]
            )
            flat_indices.append(
                offsets_to_row_indices(offsets)[candidates[in_vocabulary]] * len(self)
                + feature_indices[in_vocabulary]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        row_indices, feature_indices = np.divmod(
            flat_indices[run_start_mask(flat_indices)], len(self)
        )
        return feature_indices, np.searchsorted(row_indices, np.arange(len(texts) + 1))


class LicenceModel(NamedTuple):
    """Trained licence classifier.

    ``weights`` is indexed by feature and class. For each family, ``templates`` holds the normalised feature
    weights of its templates, and ``naming`` is a mask of its distinctive features.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    biases: np.ndarray
    templates: list[np.ndarray]
    naming: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return class probabilities: one row per paragraph, with columns for ``FAMILIES`` followed by unknown."""
        return _softmax(
            row_sums(self.weights[features], offsets, np.float32) + self.biases
        )


def fit_licence_model(
    documents: DataFrame, max_paragraphs: int = 2_000, seed: int = 0
) -> LicenceModel:
    """Train the classifier on the templates and a hash-based sample of at most ``max_paragraphs`` corpus lines.

    Only the sampled lines, each at most ``MAX_EXAMPLE_CHARS`` characters, are collected to the driver. Those
    that match no template are used as negative examples. The corpus may be empty.
    """
    sampled_documents = sample_by_hash(
        documents, max_paragraphs, F.xxhash64("doc_id", F.lit(seed))
    )
    lines = sampled_documents.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    eligible_lines = lines.where(F.length("line").between(1, MAX_EXAMPLE_CHARS))
    sampled_lines = eligible_lines.orderBy(
        F.xxhash64("doc_id", "line_no", F.lit(seed)), "line"
    ).limit(max_paragraphs)
    sample = decode_strings(sampled_lines.toArrow()["line"])

    vocabulary = Vocabulary(
        [text for family in FAMILIES for text in get_family_templates(family)],
        character_kinds(),
    )
    template_weights = _compute_template_weights(vocabulary)
    features, offsets = vocabulary.features(sample)
    all_template_weights = np.hstack(template_weights)
    row_slices = map(slice, offsets[:-1], offsets[1:])
    negatives = [
        line
        for line, row_slice in zip(sample, row_slices)
        if _template_similarity(all_template_weights, features[row_slice])
        < MIN_SIMILARITY
    ]

    texts, labels = _build_training_examples(negatives, random.Random(seed))
    is_holdout = np.arange(len(texts)) % HOLDOUT_INTERVAL == 0
    weights, biases = _fit_logistic_regression(
        *vocabulary.features(list(texts[~is_holdout])),
        labels[~is_holdout],
        len(vocabulary),
    )
    features, offsets = vocabulary.features(list(texts[is_holdout]))
    scale, shifts = _calibrate(
        row_sums(weights[features], offsets, np.float32) + biases, labels[is_holdout]
    )
    weights = (scale * weights).astype(np.float32)
    biases = scale * biases + shifts
    return LicenceModel(
        vocabulary,
        weights,
        biases,
        template_weights,
        _find_distinctive_features(vocabulary),
    )


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Add the columns ``notices`` (detected notices) and ``licences`` (sorted families of the confirmed ones).

    A paragraph is a single line or a run of hard-wrapped lines. If the combined probability of the known
    families exceeds that of unknown, a notice is emitted for the most probable family, with ties broken
    alphabetically. Each notice has the paragraph's ``start`` and ``end`` character offsets, the ``family``, its
    ``probability``, and ``similarity``: the weighted fraction of the family's best-matching template found in
    the paragraph. A notice is ``confirmed`` if its similarity is at least ``MIN_SIMILARITY``, in which case the
    paragraph may yield further confirmed notices, e.g. for a dual licence. A proprietary notice is ignored if
    the same paragraph also grants a licence.

    Null and empty texts have no notices. Each row is scanned independently, without truncation or
    deduplication. Existing columns with the output names are replaced. Empty input produces an empty result.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_NOTICE_TYPE)))
    def detect_notices_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _detect_notices(decode_strings(text_slice), model)
                for text_slice in iter_text_slices(texts)
            ]
        )

    scanned = documents.select(
        F.struct("*").alias("row"), detect_notices_udf("text").alias("notices")
    )
    confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
        "family"
    ]
    return unpack_row_struct(
        scanned,
        {
            "licences": F.sort_array(F.array_distinct(confirmed_families)),
            "notices": F.col("notices"),
        },
    )


def _detect_notices(texts: list[str], model: LicenceModel) -> pa.Array:
    paragraphs_by_text = [
        [match for match in _PARAGRAPH.finditer(text) if match.end() > match.start()]
        for text in texts
    ]
    paragraphs = [match for matches in paragraphs_by_text for match in matches]
    features, feature_offsets = model.vocabulary.features(
        [match[0] for match in paragraphs]
    )
    paragraph_indices, notices = [], []
    for index in np.flatnonzero(
        model.probabilities(features, feature_offsets)[:, UNKNOWN_CLASS]
        < MAX_UNKNOWN_PROBABILITY
    ):
        for prediction in _classify_paragraph(
            features[feature_offsets[index] : feature_offsets[index + 1]], model
        ):
            paragraph_indices.append(index)
            notices.append((*paragraphs[index].span(), *prediction))
    notice_offsets = np.searchsorted(
        paragraph_indices,
        lengths_to_offsets([len(matches) for matches in paragraphs_by_text]),
    )
    return pa.ListArray.from_arrays(notice_offsets, pa.array(notices, _NOTICE_TYPE))


def _classify_paragraph(
    features: np.ndarray, model: LicenceModel
) -> list[tuple[str, float, float, bool]]:
    """Predict the licence families of one paragraph.

    After each confirmed match, that family's distinctive features are removed and the paragraph is reclassified.
    """
    predictions = {}
    while True:
        (probabilities,) = model.probabilities(
            features, lengths_to_offsets([len(features)])
        )
        family_index = probabilities[:UNKNOWN_CLASS].argmax()
        if (
            probabilities[UNKNOWN_CLASS] >= MAX_UNKNOWN_PROBABILITY
            or FAMILIES[family_index] in predictions
        ):
            break
        similarity = _template_similarity(model.templates[family_index], features)
        confirmed = similarity >= MIN_SIMILARITY
        if confirmed or not predictions:
            predictions[FAMILIES[family_index]] = (
                round(float(probabilities[family_index]), 4),
                similarity,
                confirmed,
            )
        if not confirmed:
            break
        features = features[~model.naming[family_index, features]]
    return [
        (name, *prediction)
        for name, prediction in predictions.items()
        if name != PROPRIETARY_FAMILY or len(predictions) == 1
    ]


def _find_distinctive_features(vocabulary: Vocabulary) -> np.ndarray:
    """Return a (family, feature) mask of each family's template features used by fewer than half of all families."""
    has_feature = np.zeros((len(FAMILIES), len(vocabulary)), bool)
    for family_index, family in enumerate(FAMILIES):
        has_feature[
            family_index, vocabulary.features(get_family_templates(family))[0]
        ] = True
    return has_feature & (has_feature.mean(axis=0) < 0.5)


def _compute_template_weights(vocabulary: Vocabulary) -> list[np.ndarray]:
    """Compute normalised bigram weights for each family's templates.

    Bigrams shared by many families, such as "licensed under", are down-weighted.
    """
    bigram_indicators = []
    for family in FAMILIES:
        features, offsets = vocabulary.features(get_family_templates(family))
        bigram_indicators.append(
            np.zeros((len(vocabulary), len(offsets) - 1), np.float32)
        )
        bigram_indicators[-1][features, offsets_to_row_indices(offsets)] = (
            vocabulary.is_bigram[features]
        )
    family_counts = sum(
        matrix.max(axis=1, keepdims=True) for matrix in bigram_indicators
    )
    weights = [
        matrix / np.sqrt(np.maximum(family_counts, 1)) for matrix in bigram_indicators
    ]
    return [matrix / matrix.sum(axis=0) for matrix in weights]


def _template_similarity(template_weights: np.ndarray, features: np.ndarray) -> float:
    return round(float(template_weights[features].sum(axis=0).max()), 4)


def _build_training_examples(
    negatives: list[str], rng: random.Random
) -> tuple[np.ndarray, np.ndarray]:
    """Build training texts and labels for the licence families and the unknown class.

    Notices are augmented by randomly dropping words and adding a version number or surrounding text.
    """

    def augment(notice: str) -> str:
        words = [word for word in notice.split() if rng.random() > 0.03]
        prefix, suffix = (
            rng.choice(negatives) if negatives and rng.random() < 0.3 else ""
            for _ in range(2)
        )
        version = f"{rng.randint(1, 4)}.0" if rng.random() < 0.3 else ""
        return " ".join((prefix, *words, version, suffix))

    examples = [(text, UNKNOWN_CLASS) for text in negatives]
    for label, family in enumerate(FAMILIES):
        examples += [
            (template, label)
            for template in 2 * get_family_templates(family)
            + 5 * list(STANDARD_NOTICES[family])
        ]
        for template in rng.choices(
            get_family_templates(family), k=EXAMPLES_PER_FAMILY
        ) + 10 * list(STANDARD_NOTICES[family]):
            # A licence grant often follows "All rights reserved", in which case the grant takes precedence.
            copyright_prefix = (
                "Copyright. All rights reserved. " if rng.random() < 0.15 else ""
            )
            examples.append((augment(copyright_prefix + template), label))
    template_words = sorted(
        {
            word
            for family in FAMILIES
            for text in get_family_templates(family)
            for word in text.split()
        }
    )
    unknown_names = (
        "the Other License",
        "the Other Public License, Version 2.0",
        "a license",
        "other terms",
    )
    for _ in range(3 * EXAMPLES_PER_FAMILY):
        examples.append(
            (
                augment(rng.choice(NOTICE_PHRASES).format(rng.choice(unknown_names))),
                UNKNOWN_CLASS,
            )
        )
        examples.append(
            (
                " other ".join(rng.choices(template_words, k=rng.randint(0, 30))),
                UNKNOWN_CLASS,
            )
        )
    rng.shuffle(examples)
    return np.array([text for text, _ in examples], object), np.array(
        [label for _, label in examples]
    )


def _fit_logistic_regression(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by minimising L2-regularised log loss with full-batch Adam on sparse rows."""
    feature_order = np.argsort(features)
    row_indices = offsets_to_row_indices(offsets)[feature_order]
    column_offsets = lengths_to_offsets(np.bincount(features, minlength=n_features))
    parameters, first_moment, second_moment = np.zeros(
        (3, n_features + 1, UNKNOWN_CLASS + 1), np.float32
    )
    for step in range(1, GRADIENT_STEPS + 1):
        errors = _softmax(
            row_sums(parameters[features], offsets, np.float32) + parameters[-1]
        )
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack(
            (
                row_sums(errors[row_indices], column_offsets, np.float32),
                errors.sum(axis=0),
            )
        ) / len(labels)
        gradient[:-1] += L2_PENALTY * parameters[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return parameters[:-1], parameters[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the inverse temperature and unknown-class logit shift that minimise holdout log loss."""

    def log_loss(candidate: tuple[float, np.ndarray]) -> float:
        scale, shifts = candidate
        return -np.log(
            _softmax(scale * logits + shifts)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    unknown_one_hot = np.eye(UNKNOWN_CLASS + 1)[UNKNOWN_CLASS]
    param_grid = [
        (scale, shift * unknown_one_hot)
        for scale in np.geomspace(0.25, 4, 17)
        for shift in np.linspace(-3, 3, 13)
    ]
    return min(param_grid, key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
