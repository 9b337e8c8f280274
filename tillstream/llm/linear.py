"""Linear text models, trained on a size-limited sample, with feature extraction and inference on the executors."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.llm.arrays import to_list_array, counts_to_row_indices, mark_run_starts
from tillstream.llm.documents import create_literal_df

HASH_BITS = 18
FEATURES_TYPE = "array<struct<column: int, value: float>>"

# The objective value at a point, and a callable that lazily computes the gradient there.
Evaluation = tuple[float, Callable[[], np.ndarray]]


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text size in bytes of a training sample."""

    rows: int = 5_000
    text_bytes: int = 16 * 2**20


def sample_training_data(labelled: DataFrame, limit: SampleLimit) -> DataFrame:
    """Sample distinct rows of `labelled` by content hash, skipping texts that exceed the remaining byte budget."""
    hashed = labelled.withColumn("draw", F.xxhash64(*labelled.columns))
    candidates = (
        hashed.select("draw", F.octet_length("text"))
        .distinct()
        .orderBy("draw")
        .limit(limit.rows)
    )
    sample_keys = []
    remaining_bytes = limit.text_bytes
    for row_hash, n_bytes in candidates.collect():
        if n_bytes <= remaining_bytes:
            sample_keys.append({"draw": row_hash})
            remaining_bytes -= n_bytes
    sample_keys = F.broadcast(
        create_literal_df(labelled.sparkSession, sample_keys, "draw long")
    )
    return hashed.join(sample_keys, "draw", "semi").dropDuplicates(["draw"])


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], tuple]) -> tuple:
    """Run `fit` on a size-limited training sample in a single task, collecting only the fitted arrays to the driver."""
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {
                    "fitted": [
                        pickle.dumps(
                            fit(pa.Table.from_batches(batches).sort_by("draw"))
                        )
                    ]
                }
            )

    fitted = sample.repartition(1).mapInArrow(fit_partition, "fitted binary").collect()
    return pickle.loads(fitted[0].fitted) if fitted else fit(schema.empty_table())


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `height` rows in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, n_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> "SparseRows":
        """Build a matrix of the occurrence counts of each (row, column) pair."""
        keys = np.sort(rows << 32 | columns)
        run_starts = np.flatnonzero(mark_run_starts(keys))
        return cls(
            n_rows,
            keys[run_starts] >> 32,
            keys[run_starts] & 0xFFFFFFFF,
            np.diff(run_starts, append=len(keys)),
        )

    @classmethod
    def from_arrow(cls, features: pa.ChunkedArray) -> "SparseRows":
        lists = features.combine_chunks()
        columns, values = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(
            len(lists),
            counts_to_row_indices(lists.value_lengths().to_numpy()),
            columns,
            values,
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array of type `FEATURES_TYPE`."""
        fields = [self.columns.astype(np.int32), self.values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return to_list_array(entries, self.offsets)

    @property
    def offsets(self) -> np.ndarray:
        return self.rows.searchsorted(np.arange(self.height + 1))

    def with_columns(self, mask: np.ndarray) -> "SparseRows":
        """Select the columns where `mask` is true and reindex them from zero."""
        keep = mask[self.columns]
        return SparseRows(
            self.height,
            self.rows[keep],
            (np.cumsum(mask) - 1)[self.columns[keep]],
            self.values[keep],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        offsets = self.offsets
        sums = np.zeros(self.height)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        sums[non_empty_rows] = np.add.reduceat(
            weights.take(self.columns) * self.values, offsets[non_empty_rows]
        )
        return sums

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, np.diff(self.offsets)) * self.values, width
        )


def compute_hashed_frequencies(
    n_rows: int, row_indices: np.ndarray, hashes: np.ndarray
) -> SparseRows:
    """Return the square roots of each text's relative token frequencies, a unit vector regardless of text length."""
    counts = SparseRows.counting(
        n_rows, row_indices, (hashes >> (64 - HASH_BITS)).view(np.int64)
    )
    return replace(
        counts,
        values=np.sqrt(
            counts.values / np.bincount(row_indices, minlength=n_rows)[counts.rows]
        ),
    )


@dataclass(frozen=True)
class SoftmaxModel:
    """Multinomial logistic regression on hashed features, with a row of `weights` and a bias for each class."""

    weights: np.ndarray
    biases: np.ndarray

    def log_probabilities(self, features: SparseRows) -> np.ndarray:
        logits = (
            np.column_stack([features.times(weights) for weights in self.weights])
            + self.biases
        )
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return np.exp(self.log_probabilities(features))


def fit_softmax(
    features: SparseRows, targets: np.ndarray, ridge: float = 0.01, steps: int = 40
) -> SoftmaxModel:
    """Fit a softmax model by minimising L2-regularised cross-entropy. Each row of `targets` is a class distribution."""
    # Most features occur in a single text and could only overfit to it, so their weights are left at 0.
    is_active = np.bincount(features.columns) > 1
    active, features = np.flatnonzero(is_active), features.with_columns(is_active)

    def objective(params: np.ndarray) -> Evaluation:
        def compute_gradient() -> np.ndarray:
            errors = (np.exp(log_probs) - targets).T
            return ridge * params + [
                np.append(row.sum(), features.transposed_times(row, len(active)))
                for row in errors
            ]

        log_probs = SoftmaxModel(params[:, 1:], params[:, 0]).log_probabilities(
            features
        )
        return (
            ridge / 2 * (params**2).sum() - (targets * log_probs).sum(),
            compute_gradient,
        )

    # Diagonal preconditioner: rare features get larger steps, and adding 1 caps the step size.
    curvature = (
        np.append(features.height, np.bincount(features.columns, features.values**2))
        + 1
    )
    params = minimise(
        objective, np.zeros((targets.shape[1], len(active) + 1)), curvature, steps
    )
    weights = np.zeros((len(params), 2**HASH_BITS), np.float32)
    weights[:, active] = params[:, 1:]
    return SoftmaxModel(weights, params[:, 0])


def minimise(
    objective: Callable[[np.ndarray], Evaluation],
    initial_params: np.ndarray,
    curvature: np.ndarray,
    steps: int,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a smooth convex function with accelerated projected gradient descent (Beck and Teboulle, 2009).

    Each coordinate's update is scaled by the inverse of `curvature`, and the result is clipped to `lower_bound`.
    The step size is chosen by backtracking line search, and momentum restarts whenever the objective increases.
    """
    params = prev_params = initial_params
    loss, step_size, momentum_steps = np.inf, 1.0, 0
    for _ in range(steps):
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - prev_params
        )
        lookahead_loss, gradient_fn = objective(lookahead)
        gradient = gradient_fn()
        step_size = 1.4 * step_size
        while True:
            update = (
                np.maximum(lookahead - step_size * gradient / curvature, lower_bound)
                - lookahead
            )
            new_loss, _ = objective(lookahead + update)
            if (
                new_loss
                <= lookahead_loss
                + ((gradient + update * curvature / (2 * step_size)) * update).sum()
                + 1e-9
            ):
                break
            step_size /= 2
        momentum_steps = 0 if new_loss > loss else momentum_steps + 1
        prev_params = params
        params = lookahead + update
        loss = new_loss
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
