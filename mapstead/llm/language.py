"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one voting among linear SVMs on hashed byte n-grams. Each second-stage SVM
is trained on only two related languages, so it learns the features that distinguish that pair.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions.batch import DOUBLE, arrow_batch_udf, arrow_struct_type
from mapstead.functions.ragged import offsets, struct_array
from mapstead.llm.text import Texts, binary_column, slice_by_bytes
from mapstead.operators.skew import Lookup
from mapstead.workspace import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages, grouped by family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "tk", "tr", "uz"),
}

FEATURE_BITS = 14
NUM_FEATURES = 1 << FEATURE_BITS
NGRAM_SIZES = 2, 3, 4

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# The SVM penalty C (margin violations vs. regularization) and the number of training epochs.
SVM_COST = 1.0
EPOCHS = 8

SparseRow = tuple[np.ndarray, np.ndarray]


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of square-root-scaled n-gram frequencies, with one row per text.

    Non-letter ASCII characters are treated as spaces, and runs of spaces are skipped.
    """
    for rows in slice_by_bytes(texts, row_bytes=NUM_FEATURES // 8):
        batch = texts[rows].cast(pa.binary()).fill_null(b"")
        padded = Texts.of(
            pc.binary_join_element_wise(b" ", batch, b"   ", b"")
        ).lowered()
        is_letter = (padded.data - ord("a") < 26) | (padded.data > 0x7F)
        data = np.append(padded.data * is_letter, np.zeros(3, np.uint8))
        ngram_starts = np.flatnonzero(is_letter[:-1] | is_letter[1:])
        four_grams = np.ndarray(len(is_letter), "<u4", data, strides=(1,))[ngram_starts]
        sizes = np.diff(np.searchsorted(ngram_starts, padded.bounds))
        row_offsets = np.repeat(np.arange(len(batch)) * NUM_FEATURES, sizes)
        ngrams = (
            (four_grams & (1 << 8 * n) - 1) + np.uint32(n << 29) for n in NGRAM_SIZES
        )
        flat_indices = np.concatenate(
            [
                row_offsets + (ngram * _HASH_MULTIPLIER >> 32 - FEATURE_BITS)
                for ngram in ngrams
            ]
        )
        counts = np.bincount(flat_indices, minlength=len(batch) * NUM_FEATURES).astype(
            np.float32
        )
        counts = counts.reshape(len(batch), NUM_FEATURES)
        counts /= np.maximum(len(NGRAM_SIZES) * sizes, 1).astype(np.float32)[:, None]
        yield np.sqrt(counts, out=counts)


@arrow_batch_udf(arrow_struct_type(indices=pa.binary(), values=pa.binary()))
def _extract_sparse_features(texts: pa.Array) -> pa.Array:
    batches = []
    for features in _extract_features(texts):
        rows, cols = np.nonzero(features)
        bounds = offsets(np.count_nonzero(features, axis=1))
        indices = binary_column(cols.astype(np.uint16), bounds)
        batches.append(
            struct_array(
                indices=indices, values=binary_column(features[rows, cols], bounds)
            )
        )
    return pa.concat_arrays(batches)


def _fit_svm(rows: Sequence[SparseRow], targets: np.ndarray) -> np.ndarray:
    """Fit a linear SVM using dual coordinate descent (Hsieh et al., 2008).

    The weights are scaled so that a margin is the log-odds of the positive class (Platt, 1999).
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    duals = np.zeros(len(rows))
    shuffle = np.random.default_rng(0).permutation
    for _ in range(EPOCHS):
        for i in shuffle(len(rows)):
            indices, values = rows[i]
            violation = 1 - targets[i] * weights.take(indices).dot(values)
            if step := min(max(duals[i] + violation, 0), SVM_COST) - duals[i]:
                duals[i] += step
                weights[indices] += np.float32(step * targets[i]) * values

    margins = targets * [weights.take(indices).dot(values) for indices, values in rows]
    smoothing = 1 / (len(rows) / 2 + 2)
    scales = np.geomspace(0.5, 32, 25)
    log_odds = np.outer(scales, margins)
    losses = (1 - smoothing) * np.logaddexp(0, -log_odds) + smoothing * np.logaddexp(
        0, log_odds
    )
    return weights * np.float32(scales[losses.sum(axis=1).argmin()])


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """A multiclass classifier with one SVM for each pair of ``classes``."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: Sequence[SparseRow], labels: np.ndarray, classes: np.ndarray):
        """Fit one SVM per pair of classes, using the rows labelled with either class."""
        weights = []
        for positive, negative in combinations(classes, 2):
            pair_indices = np.flatnonzero((labels == positive) | (labels == negative))
            targets = np.where(labels[pair_indices] == positive, 1.0, -1.0)
            weights.append(_fit_svm([rows[i] for i in pair_indices], targets))
        return cls(classes, np.array(weights, np.float32).reshape(-1, NUM_FEATURES))

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and its probability, breaking ties by probability."""
        num_classes = len(self.classes)
        positive, negative = np.triu_indices(num_classes, 1)
        log_odds = np.zeros((len(features), num_classes, num_classes))
        # Unlike matmul, vecdot sums each row in the same order regardless of the rest of the batch.
        log_odds[:, positive, negative] = np.vecdot(
            features[:, None], self.weights
        ).clip(-30, 30)
        log_odds -= log_odds.transpose(0, 2, 1)
        probs = 1 / np.exp(-log_odds).sum(axis=2)
        best = ((log_odds > 0).sum(axis=2) + probs).argmax(axis=1)
        return self.classes[best], probs[np.arange(len(best)), best]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: _OneVsOneClassifier
    languages: Mapping[str, _OneVsOneClassifier]

    def identify(self, text: Column | str) -> Column:
        """Classify the full text into a struct of ``family``, ``lang`` and ``score``.

        ``score`` is the probability of ``lang``. Null texts and texts without letters get ``und``
        with score 0, as do all texts if the training set was empty. Exact ties resolve to the name
        that sorts first. The result depends only on the text, so duplicate rows get equal results.
        """

        @arrow_batch_udf(
            arrow_struct_type(family=pa.string(), lang=pa.string(), score=DOUBLE)
        )
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(features) for features in _extract_features(texts)]
            )

        return identify(
            F.when(_has_letter(text), F.col(text) if isinstance(text, str) else text)
        )

    def _predict(self, features: np.ndarray) -> pa.Array:
        family, lang = np.full((2, len(features)), UNDETERMINED, object)
        score = np.zeros(len(features))
        if self.languages:
            predicted_family, family_prob = self.families.predict(features)
            has_ngrams = features.any(axis=1)
            for name, classifier in self.languages.items():
                rows = np.flatnonzero(has_ngrams & (predicted_family == name))
                lang[rows], lang_prob = classifier.predict(features[rows])
                family[rows], score[rows] = name, family_prob[rows] * lang_prob
        family = pa.array(family, pa.string())
        lang = pa.array(lang, pa.string())
        return struct_array(family=family, lang=lang, score=score)


def _has_letter(text: Column | str) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def _sample_training_data(
    documents: DataFrame, sample_size: int
) -> tuple[list[SparseRow], np.ndarray]:
    """Collect features and labels for up to ``sample_size`` documents, in deterministic order."""
    labelled_df = documents.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    lang_counts = Lookup(labelled_df.groupBy("lang").count(), languages=F.count("*"))
    samples_per_lang = sample_size / max(lang_counts.metrics["languages"], 1)
    sample_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * F.col("count")
    )
    sampled_df = materialize(
        lang_counts.join(labelled_df, ["lang"])
        .where((sample_rank < samples_per_lang) & _has_letter("text"))
        .select(
            sample_rank.alias("place"),
            "lang",
            _extract_sparse_features("text").alias("features"),
        )
        .selectExpr(
            "place", "lang", "monotonically_increasing_id() AS row", "features.*"
        )
    )
    selected_ids_df = (
        sampled_df.orderBy("place", "lang").limit(sample_size).select("row")
    )
    sample = sampled_df.join(F.broadcast(selected_ids_df), "row").toArrow()
    order = pc.sort_indices(
        sample, [("place", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    rows = [
        (
            np.frombuffer(indices.as_buffer(), np.uint16),
            np.frombuffer(values.as_buffer(), np.float32),
        )
        for indices, values in zip(sample["indices"], sample["values"])
    ]
    return [rows[i] for i in order], np.array(sample["lang"].to_pylist(), object)[order]


def fit_identifier(
    documents: DataFrame,
    sample_size: int = 6_000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageIdentifier:
    """Train an identifier on the full ``text`` and ``lang`` of up to ``sample_size`` documents.

    Documents are sampled by a hash of ``doc_id``, stratified equally by language. The sample is
    collected to the driver at up to 96 kB per document, typically a tenth of that. Rows with no
    label or no letters are ignored. A language not listed in ``families`` forms its own family.
    """
    rows, lang_labels = _sample_training_data(documents, sample_size)
    family_by_lang = {code: name for name, codes in families.items() for code in codes}
    family_labels = np.array(
        [family_by_lang.get(code, code) for code in lang_labels], object
    )
    lang_classifiers = {
        name: _OneVsOneClassifier.fit(
            rows, lang_labels, np.unique(lang_labels[family_labels == name])
        )
        for name in np.unique(family_labels)
    }
    return LanguageIdentifier(
        _OneVsOneClassifier.fit(rows, family_labels, np.unique(family_labels)),
        lang_classifiers,
    )
