"""Learn from labelled documents how likely a text is to be of good quality.

1. Each text is reduced to a few statistics, such as the share of capitals or how
   often words repeat. Nothing else of a document enters the score.
2. Random Fourier features of the scaled statistics approximate a Gaussian kernel:
   their inner products are near the kernel's values.
3. Ridge regression on them needs only sums over the rows. Each partition adds up its
   own normal equations, partitions' sums are added in groups, and the small system is
   solved at once.
4. Isotonic calibration on rows that the regression did not see turns its output into
   probabilities that never fall as the output rises.

Null texts count as empty and are scored like any other. Labels that are null, or whose
document is missing, are ignored. Without any label every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import each_text

#: Characters counted together, each as a share of the text.
CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "commas": b",",
    "stops": b".",
    "exclamations": b"!?",
    "brackets": b"()[]{}",
    "markup": b"<>|=\\/_~^`",
    "symbols": b"#*$%&@+",
    "quotes": b"\"'",
    "lines": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *CHARACTERS, "words", "word_length", "distinct_words", "commonest_word", "short_words",
    "repeated_lines", "doubled_words",
)
GROUPS = np.stack([np.isin(np.arange(256), list(chars)) for chars in CHARACTERS.values()], axis=1)


@dataclass(frozen=True)
class QualityRules:
    """How the model is fitted."""

    features: int = 256
    #: Width of the kernel, in standard deviations of the statistics taken together.
    width: float = 4.0
    ridge: float = 1e-3
    #: Steps of the regression's output that calibration tells apart.
    steps: int = 1000
    seed: int = 11


def text_statistics(text: str) -> list[float]:
    """The values of STATISTICS for one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    of_word = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    return [
        *(counts @ GROUPS / max(1, len(data))).tolist(),
        float(np.log1p(len(words))),
        (len(data) - n + 1) / n,
        len(of_word) / n,
        max(of_word.values(), default=0) / n,
        sum(c for w, c in of_word.items() if len(w) <= 3) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(eq, words, words[1:])) / n,
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([text_statistics(t) for t in each_text(texts)], pa.list_(pa.float64()))


def statistics(text: Column | str) -> Column:
    """The statistics of a text column as an array of doubles."""
    return _statistics(text)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of statistics as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


@dataclass
class FourierFeatures:
    """The map from statistics to features; the same for the same rules and scaling."""

    mean: np.ndarray
    scale: np.ndarray
    rules: QualityRules

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(self.rules.seed)
        size = self.rules.features
        turns = random.normal(size=(len(self.mean), size)) / self.rules.width
        shifts = random.uniform(0, 2 * np.pi, size)
        scaled = np.clip((rows - self.mean) / self.scale, -5, 5)
        waves = np.sqrt(2 / size) * np.cos(scaled @ turns + shifts)
        return np.hstack([waves, np.ones((len(rows), 1))])


def normal_equations(labelled: DataFrame, features: FourierFeatures) -> np.ndarray:
    """The sums of products of all features and the label, in one square matrix."""
    side = features.rules.features + 2

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            rows = np.column_stack([features(matrix(batch.column(0))), label])
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def add_sums(sums: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(side * side)
        for batch in sums:
            for each in batch.column(0):
                total += np.frombuffer(each.as_py())
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    partial = labelled.select("statistics", "label").mapInArrow(add_rows, "sums binary")
    # A few tasks add up what many have summed, so the driver gets a few small matrices.
    few = partial.repartition(8).mapInArrow(add_sums, "sums binary")
    return sum(np.frombuffer(row.sums) for row in few.toLocalIterator()).reshape(side, side)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest values that never fall: neighbours that do are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, count = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += count
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


@dataclass
class QualityModel:
    """A fitted model. ``outputs`` and ``chances`` are the calibration's curve."""

    features: FourierFeatures
    coefficients: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def output(self, column: Column | str) -> Column:
        """The regression's output for a column of statistics."""

        @F.arrow_udf(T.DoubleType())
        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(self.features(matrix(rows)) @ self.coefficients)

        return predict(column)

    def score(self, column: Column | str) -> Column:
        """How likely label 1 is, from 0 to 1, for a column of statistics."""

        @F.arrow_udf(T.DoubleType())
        def predict(rows: pa.Array) -> pa.Array:
            output = self.features(matrix(rows)) @ self.coefficients
            return pa.array(np.interp(output, self.outputs, self.chances))

        return predict(column)


def fit_quality(labelled: DataFrame, rules: QualityRules = QualityRules()) -> QualityModel:
    """Fit on all rows (statistics, label, calibrates).

    Rows with ``calibrates`` true serve the calibration and the others the regression.
    """
    known = labelled.where("label is not null")
    fitted = known.where("not calibrates")
    size = len(STATISTICS)
    each = [F.get("statistics", F.lit(i)) for i in range(size)]
    moments = fitted.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    moments = np.array([m or 0.0 for m in moments])
    features = FourierFeatures(moments[:size], np.maximum(moments[size:], 1e-6), rules)
    sums = normal_equations(fitted, features)
    rows = max(1.0, sums[-2, -2])
    penalty = rules.ridge * rows * np.eye(len(sums) - 1)
    coefficients = np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1])
    model = QualityModel(features, coefficients, np.zeros(1), np.full(1, 0.5))
    # Outputs lie near 0 to 1. Their steps number a few thousand at most.
    step = F.round(F.greatest(F.least(model.output("statistics"), F.lit(2)), F.lit(-1)) * rules.steps)
    curve = known.where("calibrates").groupBy(step.alias("step"))
    points = sorted(curve.agg(F.avg("label"), F.count(F.lit(1))).collect())
    if points:
        steps, shares, counts = np.array(points, float).T
        model.outputs, model.chances = steps / rules.steps, isotonic(shares, counts)
    return model
