"""Language identification with a nearest-centroid classifier over TF-IDF vectors.

Each text is represented as a unit vector of hashed character n-grams, weighted by log frequency
and inverse document frequency. Spherical k-means fits a few centroids per language to cover
different kinds of text. A text whose similarity to its nearest centroid is far below the mean for
that language and length is rejected as an unknown language or non-linguistic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.errors import InvalidArgumentError
from staylens.llm.arrays import run_start_mask
from staylens.llm.running import map_batches, share

UNDETERMINED = "und"
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 400
MAX_LANGUAGES = 200
# Low enough to keep a text that mixes two known languages.
MIN_SIMILARITY_SHARE = 0.35
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_PASSES = 6

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier with one ``centroids`` column per entry of ``languages``.

    ``usual`` maps each language to its similarity baseline: log text lengths and the mean
    similarity of its training texts at each length.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    usual: dict[str, np.ndarray] = field(default_factory=dict)

    def classify(self, text: str | None) -> tuple[str, float, float | None]:
        """Return the nearest language, its cosine similarity and the log length of the text."""
        indices, counts = count_ngrams(text)
        if not len(indices):
            return UNDETERMINED, 0.0, None
        log_length = float(np.log2(counts.sum()))
        if not self.languages:
            return UNDETERMINED, 0.0, log_length
        similarities = _compute_tfidf_weights(
            indices, counts, self.idf
        ) @ self.centroids.take(indices, axis=0)
        nearest = similarities.argmax()
        return (
            self.languages[nearest],
            min(float(similarities[nearest]), 1.0),
            log_length,
        )

    def usual_similarity(self, language: str, log_length: float) -> float:
        return (
            float(np.interp(log_length, *self.usual[language]))
            if language in self.usual
            else 0.0
        )


def train_language_model(
    documents: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Document frequencies and similarity baselines use the full training set. Centroids are fitted on
    at most ``sample_per_language`` untruncated texts per language, sampled by hash. To bound model
    size, more than ``max_languages`` labels is an error. Empty input gives a model with no languages.
    """
    labelled = documents.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    labelled = labelled.filter(r"text RLIKE '\\p{L}'")
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise InvalidArgumentError(
            f"lang has more than {max_languages} different values"
        )

    idf = _compute_idf(labelled)
    languages, centroids = [], [np.zeros((len(idf), 0), np.float32)]
    for language, samples in _sample_ngram_counts(
        labelled, dict(text_counts), sample_per_language
    ).items():
        vectors = [
            (indices, _compute_tfidf_weights(indices, counts, idf))
            for indices, counts in samples
        ]
        centroids.append(_cluster(vectors, centroids_per_language))
        languages += [language] * centroids[-1].shape[1]
    model = LanguageModel(idf, languages, np.ascontiguousarray(np.hstack(centroids)))

    scores_by_length = (
        _classified(labelled, F.col("lang"), model, 0)
        .filter("lang_pred = carried")
        .groupBy("lang_pred", F.floor("length"))
        .agg(F.expr("avg(length) AS length"), F.expr("avg(score) AS score"))
        .collect()
    )
    baselines = {language: [(0, 0)] for language in languages}
    for row in scores_by_length:
        baselines[row.lang_pred].append(
            (round(row.length or 0, 6), round(row.score, 6))
        )
    return replace(
        model,
        usual={lang: np.array(sorted(points)).T for lang, points in baselines.items()},
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_share: float = MIN_SIMILARITY_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each row.

    A text is rejected if its score is below ``min_share`` times the baseline. Null texts and texts
    with no letters are ``und``, score 0 and are rejected. A model with no languages also labels all
    other texts ``und``, but does not reject them. Ties are broken by language name. Texts are not
    truncated, ids pass through, other columns are ignored, and empty input returns no rows.
    """
    predictions = _classified(documents, F.expr("bigint(doc_id)"), model, min_share)
    return predictions.selectExpr("carried AS doc_id", "lang_pred", "score", "rejected")


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_share: float = MIN_SIMILARITY_SHARE
) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with all columns unchanged."""
    predictions = _classified(documents, F.struct("*"), model, min_share)
    return predictions.filter("NOT rejected").select("carried.*")


def count_ngrams(text: str | None) -> SparseVector:
    """Return hashed indices and counts of lowercase 2- to 4-grams, collapsing word separators."""
    code_points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    code_points = (code_points * is_letter)[keep_mask]
    hashes = (code_points + np.uint32(1)) * _MULTIPLIER
    ngram_hashes = []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] >> 15 ^ hashes[:-1]) + code_points[offset:]
        ) * _MULTIPLIER
        ngram_hashes.append(hashes)
    indices = np.sort(np.concatenate(ngram_hashes) >> 32 - _FEATURE_BITS)
    starts = np.flatnonzero(run_start_mask(indices))
    return (
        indices[starts].astype(np.int64),
        np.append(starts[1:], len(indices)) - starts,
    )


def _compute_tfidf_weights(
    indices: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[indices]
    return weights / np.sqrt(weights @ weights)


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute the IDF of each hash bucket, using an extra bucket for the total document count."""
    partial_counts = map_batches(
        labelled.select("text"), _count_holders, "slot bigint, texts bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.expr("sum(texts) AS texts")).toArrow()
    doc_freqs = np.zeros((1 << _FEATURE_BITS) + 1)
    doc_freqs[totals["slot"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    doc_freqs = np.zeros((1 << _FEATURE_BITS) + 1, np.int64)
    for batch in batches:
        doc_freqs[-1] += len(batch)
        for text in batch["text"].to_pylist():
            doc_freqs[count_ngrams(text)[0]] += 1
    yield {"slot": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}


def _sample_ngram_counts(
    labelled: DataFrame, text_counts: dict[str, int], sample_size: int
) -> dict[str, list[SparseVector]]:
    """Count n-grams in each language's lowest-hash distinct texts. A prefilter limits the shuffle."""
    if not text_counts:
        return {}
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in text_counts.items()
            for item in (lang, (2 * sample_size + 50) / count)
        )
    )
    sampled = (
        labelled.selectExpr(
            "*", "shiftrightunsigned(xxhash64(1, text), 11) / pow(2, 53) AS draw"
        )
        .filter(F.col("draw") < fractions[F.col("lang")])
        .distinct()
        .selectExpr(
            "lang",
            "text",
            "row_number() OVER (PARTITION BY lang ORDER BY draw) AS place",
        )
        .filter(F.col("place") <= sample_size)
    )
    schema = "lang string, place int, slots array<int>, counts array<int>"
    table = map_batches(sampled, _count_grams, schema).toArrow()
    table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
    samples: dict[str, list[SparseVector]] = {}
    for language, indices, counts in zip(
        table["lang"].to_pylist(), table["slots"], table["counts"]
    ):
        if len(indices):
            vector = (indices.values.to_numpy(), counts.values.to_numpy())
            samples.setdefault(language, []).append(vector)
    return samples


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        vectors = [count_ngrams(text) for text in batch["text"].to_pylist()]
        yield {
            "lang": batch["lang"],
            "place": batch["place"],
            "slots": [indices.astype(np.int32) for indices, _ in vectors],
            "counts": [counts.astype(np.int32) for _, counts in vectors],
        }


def _cluster(vectors: list[SparseVector], n_clusters: int) -> np.ndarray:
    """Run spherical k-means, excluding each vector from its own centroid when reassigning it."""
    assignments = np.arange(len(vectors)) % n_clusters
    cluster_sums = np.zeros((1 << _FEATURE_BITS, n_clusters), np.float32)
    for (indices, weights), cluster in zip(vectors, assignments):
        cluster_sums[indices, cluster] += weights
    sq_norms = np.square(cluster_sums, dtype=np.float64).sum(0)
    for _ in range(_CLUSTERING_PASSES):
        for i, (indices, weights) in enumerate(vectors):
            dots = (weights @ cluster_sums.take(indices, axis=0)).astype(np.float64)
            old_cluster = assignments[i]
            dots[old_cluster] -= 1
            sq_norms[old_cluster] = max(
                sq_norms[old_cluster] - 2 * dots[old_cluster] - 1, 0
            )
            # Total cosine similarity is the sum of the cluster norms, so maximise the gain in norm.
            candidate_sq_norms = sq_norms + 2 * dots + 1
            assignments[i] = new_cluster = np.argmax(
                np.sqrt(candidate_sq_norms) - np.sqrt(sq_norms)
            )
            sq_norms[new_cluster] = candidate_sq_norms[new_cluster]
            if new_cluster != old_cluster:
                cluster_sums[indices, old_cluster] -= weights
                cluster_sums[indices, new_cluster] += weights
    non_empty = np.unique(assignments)
    return (
        np.maximum(cluster_sums[:, non_empty], 0) / np.sqrt(sq_norms[non_empty])
    ).astype(np.float32)


def _classified(
    documents: DataFrame,
    passthrough_col: Column,
    model: LanguageModel,
    min_share: float,
) -> DataFrame:
    inputs = documents.select("text", passthrough_col.alias("carried"))
    schema = StructType.fromDDL(
        "lang_pred string, score double, length double, rejected boolean"
    )
    schema.add("carried", inputs.schema["carried"].dataType)
    broadcast_model = share(documents.sparkSession, model)
    return map_batches(
        inputs, _classify, schema, model=broadcast_model, min_share=min_share
    )


def _classify(
    batches: Iterator[pa.RecordBatch], model: Broadcast, min_share: float
) -> Iterator[dict]:
    for batch in filter(len, batches):
        predictions = [model.value.classify(text) for text in batch["text"].to_pylist()]
        rejected = [
            log_length is None
            or score < min_share * model.value.usual_similarity(language, log_length)
            for language, score, log_length in predictions
        ]
        columns = dict(zip(("lang_pred", "score", "length"), zip(*predictions)))
        yield {**columns, "rejected": rejected, "carried": batch["carried"]}
