"""A factorisation machine: a linear model plus low-rank pairwise feature interactions.

The weight of a pair is the inner product of the two features' factors. Since the sum over all pairs
is half of "the square of the sum minus the sum of the squares", a row is scored in time linear in
its features. With rank 0 the model reduces to logistic regression.

Training runs on Spark using iterative parameter mixing: in each round, tasks take mini-batch steps
on their own shard of the examples, and the resulting parameters are averaged. Tree aggregation
means the driver collects only a few parameter sets regardless of the number of shards.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from shelfline.llm.batches import sizes_to_offsets
from shelfline.llm.label_model import sigmoid
from shelfline.operators.counting import observe_counts
from shelfline.sources.scratch import materialize

FEATURES_SCHEMA = "features array<int>, amounts array<float>"
_STATE_SUM_SCHEMA = "shard long, parts long, state binary"

# Target number of feature values per shard of examples.
SHARD_VALUES = 1 << 20

# Maximum number of parameter sets summed by any one task or by the driver.
FAN_IN = 16

_BATCH_ROWS = 64
_FACTOR_INIT_SCALE = 0.02

# Keeps a rare feature's first updates proportional to its small gradients.
_ADAGRAD_EPSILON = 1e-4


class SparseRows(NamedTuple):
    """A CSR matrix with row offsets ``borders``, indices ``features`` and values ``amounts``."""

    borders: np.ndarray
    features: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(
        cls, num_rows: int, coo_chunks: Sequence[tuple[np.ndarray, ...]]
    ) -> "SparseRows":
        """Build from chunks of (row, feature, amount) arrays in COO format."""
        row_indices, features, amounts = map(np.concatenate, zip(*coo_chunks))
        order = np.argsort(row_indices, kind="stable")
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows))
        return cls(
            offsets, features[order].astype(np.int32), amounts[order].astype(np.float32)
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        """Build from an Arrow table with the ``FEATURES_SCHEMA`` columns."""
        offsets = sizes_to_offsets(np.asarray(pc.list_value_length(table["features"])))
        return cls(
            offsets,
            *(np.asarray(pc.list_flatten(table[name])) for name in cls._fields[1:]),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow struct array matching ``FEATURES_SCHEMA``."""
        columns = [
            pa.ListArray.from_arrays(self.borders.astype(np.int32), values)
            for values in self[1:]
        ]
        return pa.StructArray.from_arrays(columns, self._fields[1:])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry along the last axis."""
        non_empty = np.flatnonzero(np.diff(self.borders))
        sums = np.zeros((*values.shape[:-1], len(self.borders) - 1))
        sums[..., non_empty] = np.add.reduceat(
            values, self.borders[non_empty], axis=-1, dtype=np.float64
        )
        return sums


class FactorizationMachine(NamedTuple):
    """Model parameters. ``table`` has a column per feature: its linear weight, then its factors."""

    bias: float
    table: np.ndarray

    def chance(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return sigmoid(self.forward(rows)[0])

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, the parameters scaled by each feature value, and their row sums."""
        scaled = self.table.take(rows.features, axis=1) * rows.amounts
        sums = rows.sums(scaled)
        squares = rows.sums(np.square(scaled[1:]).sum(axis=0))
        return (
            self.bias + sums[0] + (np.square(sums[1:]).sum(axis=0) - squares) / 2,
            scaled,
            sums,
        )

    def slopes(
        self, rows: SparseRows, targets: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the bias gradient, active features and their gradients for mean cross-entropy."""
        logits, scaled, sums = self.forward(rows)
        errors = (sigmoid(logits) - targets) / len(targets)
        row_indices = np.repeat(np.arange(len(targets)), np.diff(rows.borders))
        partials = sums[:, row_indices] - scaled
        partials[0] = 1
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        entry_grads = partials * (errors[row_indices] * rows.amounts)
        return (
            errors.sum(),
            active_features,
            np.array([np.bincount(inverse, grad) for grad in entry_grads]),
        )


class TrainingConfig(NamedTuple):
    """Training hyperparameters. Each of the ``rounds`` runs ``steps`` AdaGrad steps per shard.

    ``ridge`` and ``factor_ridge`` are L2 penalties on the weights and factors of the features
    active in a step.
    """

    rank: int = 8
    rounds: int = 5
    steps: int = 60
    rate: float = 0.2
    ridge: float = 2e-3
    factor_ridge: float = 2e-2
    shard_values: int = SHARD_VALUES


def fit_factorization_machine(
    examples: DataFrame,
    weights: np.ndarray,
    training: TrainingConfig,
    bias: float = 0.0,
) -> FactorizationMachine:
    """Fit to the ``FEATURES_SCHEMA`` columns and a ``target`` in [0, 1].

    Training starts from ``weights`` and ``bias``. Examples are sharded and ordered by their hash,
    so the result does not depend on partitioning or task retries. They are evaluated once and
    deduplicated. If there are no examples, the weights are unchanged and all factors are zero.
    """
    hashed_df = examples.selectExpr(
        "*", "xxhash64(features, amounts, target) draw", "size(features) n"
    )
    observed_df, observation = observe_counts(hashed_df, sum_of="n")
    materialized_df = materialize(observed_df, as_table=True)
    params = np.pad(weights[None], ((0, training.rank), (0, 0))).astype(np.float32)
    if not observation.get["rows"]:
        return FactorizationMachine(bias, params)
    params[1:] = np.random.default_rng(0).normal(
        0, _FACTOR_INIT_SCALE, params[1:].shape
    )
    num_shards = max(ceil(observation.get["n"] / training.shard_values), 1)
    distinct_df = materialized_df.withColumn(
        "shard", pmod("draw", lit(num_shards))
    ).dropDuplicates(["draw"])
    sharded = materialize(distinct_df, as_table=True).groupBy("shard")

    # Pack the bias as an extra column, and stack the parameters with their AdaGrad accumulators.
    state = np.zeros((2, len(params), len(weights) + 1), np.float32)
    state[0, :, :-1], state[0, 0, -1] = params, bias
    for round_number in range(training.rounds):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            updated = _run_adagrad(
                broadcast_state.value, shard.sort_by("draw"), training, round_number
            )
            return pa.table(
                {
                    "shard": shard["shard"][:1],
                    "parts": [1],
                    "state": [updated.tobytes()],
                }
            )

        state = _average_states(
            sharded.applyInArrow(train_shard, _STATE_SUM_SCHEMA), num_shards
        ).reshape(state.shape)
        broadcast_state.destroy()
    return FactorizationMachine(float(state[0, 0, -1]), state[0, :, :-1].copy())


def _average_states(sums: DataFrame, num_shards: int) -> np.ndarray:
    while num_shards > FAN_IN:
        regrouped = sums.withColumn("shard", expr(f"shard div {FAN_IN}"))
        sums = regrouped.groupBy("shard").applyInArrow(_sum_states, _STATE_SUM_SCHEMA)
        num_shards = ceil(num_shards / FAN_IN)
    (total,) = _sum_states(sums.toArrow()).to_pylist()
    return np.frombuffer(total["state"], np.float32) / np.float32(total["parts"])


def _sum_states(sums: pa.Table) -> pa.Table:
    """Sum states in sorted order so that floating-point rounding is independent of arrival order."""
    serialized_states = sums.sort_by([("shard", "ascending"), ("state", "ascending")])[
        "state"
    ]
    total = sum(
        np.frombuffer(state.as_buffer(), np.float32) for state in serialized_states
    )
    num_parts = pc.sum(sums["parts"]).as_py()
    return pa.table(
        {"shard": sums["shard"][:1], "parts": [num_parts], "state": [total.tobytes()]}
    )


def _run_adagrad(
    state: np.ndarray, shard: pa.Table, training: TrainingConfig, seed: int
) -> np.ndarray:
    state = state.copy()
    params, squared_grads = state
    ridge = np.r_[training.ridge, np.full(training.rank, training.factor_ridge)][
        :, None
    ]
    order = np.random.default_rng(seed).permutation(len(shard))
    for batch_indices in np.resize(
        order, (training.steps, min(_BATCH_ROWS, len(shard)))
    ):
        batch = shard.take(batch_indices)
        rows = SparseRows.from_arrow(batch)
        targets = batch["target"].to_numpy()
        bias_grad, active, grads = FactorizationMachine(params[0, -1], params).slopes(
            rows, targets
        )
        grads = np.c_[
            grads + ridge * params[:, active], np.r_[bias_grad, np.zeros(training.rank)]
        ]
        active = np.r_[active, -1]
        squared_grads[:, active] += np.square(grads)
        params[:, active] -= (
            training.rate * grads / np.sqrt(squared_grads[:, active] + _ADAGRAD_EPSILON)
        )
    return state
