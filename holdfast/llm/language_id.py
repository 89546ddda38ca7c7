"""Language identification with a byte-level bidirectional recurrent network.

The full text is lowercased and split into consecutive windows. The network classifies every byte, and the per-byte
probabilities are averaged over the text. A bilingual text's score is therefore roughly its dominant language's share.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import literal
from holdfast.llm import gru
from holdfast.llm.arrays import concat_ranges, slice_batches
from holdfast.llm.corpus import select_id_and_text
from holdfast.sources.storage import Journal

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.5

_WINDOW_BYTES = 64
_EXCERPT_BYTES = 1024
_TRAINING_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 512
_LEARNING_RATE = 0.03
_HAS_LETTER = r"text RLIKE '\\p{L}'"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its class labels. If `languages` is empty, every text is classified as undetermined."""

    languages: list[str]
    network: gru.Network | None

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save this model as the latest version in `model_dir`."""
        weights = [tensor.tolist() for tensor in self.network or ()]
        Journal(spark, model_dir).write(
            {"languages": self.languages, "weights": weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageIdentifier":
        if (stored := Journal(spark, model_dir).last()) is None:
            raise FileNotFoundError(f"No model has been saved in {model_dir}")
        weights = [np.array(tensor, np.float32) for tensor in stored["weights"]]
        return cls(stored["languages"], gru.Network(*weights) if weights else None)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return probabilities with shape (n_texts, n_languages). The row for an empty text is all zeros."""
        data, starts, lengths = _concat_lowercase_bytes(texts)
        n_windows = -(-lengths // _WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        window_starts = starts[text_idx] + _WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for offset in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
            batch_idx = text_idx[offset : offset + _INFERENCE_BATCH_SIZE]
            windows = _extract_windows(
                data,
                window_starts[offset : offset + _INFERENCE_BATCH_SIZE],
                starts[batch_idx] + lengths[batch_idx],
            )
            np.add.at(prob_sums, batch_idx, self.network.label(windows).sum(axis=1).T)
        return np.minimum(prob_sums / np.maximum(lengths, 1)[:, None], 1)

    def prediction(self) -> Column:
        """Return a struct column of `lang_pred` and `score`, predicted from the `text` column."""

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            # Column 0 is the undetermined label, which argmax selects only when all other probabilities are zero.
            labels = pa.array([UNDETERMINED, *self.languages])
            label_idx = []
            scores = []
            for batch in slice_batches(
                [pa.record_batch([texts], ["text"])], "text", 4 << 20
            ):
                probs = np.zeros((len(batch), len(labels)))
                if self.languages:
                    probs[:, 1:] = self.probabilities(batch["text"].to_pylist())
                label_idx += probs.argmax(axis=1).tolist()
                scores += probs.max(axis=1).tolist()
            columns = [
                labels.take(pa.array(label_idx, pa.int64())),
                pa.array(scores, pa.float64()),
            ]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        # Mark this expensive UDF nondeterministic so Spark won't push it below a repartition or run it once per field.
        return predict.asNondeterministic()(
            F.expr(f"binary(if({_HAS_LETTER}, text, ''))")
        )


def fit_language_identifier(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    hidden_size: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Samples at most `max_rows` rows, balanced across languages, and takes a 1 KiB excerpt from each at a hash-derived
    offset. The sample and the model do not depend on partitioning. The default `hidden_size` and `steps` suit a few
    languages; increase both for larger label sets.
    """
    sample = _collect_training_sample(docs, max_rows, seed)
    if not sample:
        return LanguageIdentifier([], None)
    languages = sorted({lang for lang, _ in sample})
    rng = np.random.default_rng(seed)
    network = gru.Network.random(hidden_size, len(languages), rng)
    lr_schedule = (
        np.minimum(np.linspace(2, 0, steps, endpoint=False), 1) * _LEARNING_RATE
    )
    return LanguageIdentifier(
        languages,
        gru.train(network, _iter_training_batches(sample, languages, rng), lr_schedule),
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, the most likely language `lang_pred` and its probability `score` for every input row.

    Duplicate rows are preserved. A text that is null or has no letters is labeled `und` with score 0. Ties resolve to
    the language that sorts first.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", model.prediction().alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all the model's) with a score of at least `min_score`.

    Each row is classified from its text alone, so no shuffle is needed and ids are ignored.
    """
    allowed = model.languages if languages is None else list(languages)
    scored = docs.select(F.struct("*").alias("row"), model.prediction().alias("found"))
    return scored.filter(
        F.col("found.lang_pred").isin(allowed) & (F.col("found.score") >= min_score)
    ).select("row.*")


def _collect_training_sample(
    docs: DataFrame, max_rows: int, seed: int
) -> list[tuple[str, bytes]]:
    labeled = docs.selectExpr("string(lang) AS lang", "string(text) AS text")
    labeled = labeled.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    # Count and sample by distinct text so that duplicates don't inflate the counts or the training set.
    lang_counts = labeled.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    if not lang_counts:
        return []
    count_entries = ", ".join(
        f"{literal(lang)}, {literal(float(count))}" for lang, count in lang_counts
    )
    offset_expr = f"pmod(xxhash64(text, {seed}), greatest(octet_length(text) - {_EXCERPT_BYTES}, 0) + 1)"
    excerpts = labeled.selectExpr(
        f"pmod(xxhash64({seed}, text), 1000000000000) / 1e12 * map({count_entries})[lang] AS turn",
        "lang",
        f"substring(binary(text), int({offset_expr}) + 1, {_EXCERPT_BYTES}) AS excerpt",
    )
    sampled = (
        excerpts.filter(F.col("turn") < max_rows / len(lang_counts))
        .distinct()
        .orderBy(*excerpts.columns)
        .limit(max_rows)
    )
    return [(row.lang, bytes(row.excerpt)) for row in sampled.collect()]


def _iter_training_batches(
    sample: list[tuple[str, bytes]], languages: list[str], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random (windows, labels) batches indefinitely, weighting languages equally and excerpts by byte length."""
    data, starts, lengths = _concat_lowercase_bytes([excerpt for _, excerpt in sample])
    labels = np.array([languages.index(lang) for lang, _ in sample])
    cum_weights = np.cumsum(lengths / np.bincount(labels, lengths)[labels])
    while True:
        batch_idx = np.searchsorted(
            cum_weights, rng.uniform(0, cum_weights[-1], _TRAINING_BATCH_SIZE)
        )
        window_starts = starts[batch_idx] + rng.integers(
            np.maximum(lengths[batch_idx] - _WINDOW_BYTES // 8, 1)
        )
        yield _extract_windows(
            data, window_starts, starts[batch_idx] + lengths[batch_idx]
        ), labels[batch_idx]


def _concat_lowercase_bytes(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase and concatenate the texts, returning the byte buffer and each text's start offset and length.

    Uppercase letters are too rare for the model to learn.
    """
    texts = [text.decode(errors="ignore").lower().encode() for text in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        np.frombuffer(b"".join(texts), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
    )


def _extract_windows(
    data: np.ndarray, window_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    offsets = window_starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        offsets < text_ends, data.take(offsets, mode="clip"), np.int16(gru.PAD)
    )
