"""Compress vectors to one small code per part, with codebooks learnt from all of them.

Components become integers, 4,096 to a unit, so every sum and distance is exact and
reruns agree. A vector is cut into equal parts, and each part position has a codebook. Its
entries start as the parts of the first vectors and then move, round by round, to
the mean of the parts nearest to them.

Finding the nearest entry is most of the work. Each part falls into a cell of a coarse
grid. For a cell, an entry whose least distance to the cell's box is above another entry's
greatest distance can be nearest to no part there. The entries that remain are remembered
by cell, and a part is compared with those of its cell alone.

A round is one pass over the integers. Tasks add up their own parts, and only sums by entry
are shuffled and reach the driver; their number depends on the codebooks, not on the table.

Vectors that are null, empty or hold null or non-finite components are left out.
Components beyond 16,384 count as that, so that distances fit 64 bits. A length that the
number of parts doesn't divide is filled up with zeros, and so are vectors shorter than the
longest of the first ones; longer ones are left out. Repeated rows each have their code.
With fewer vectors than entries, codebooks are smaller. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.joins import join_values
from cartlens.operators.lineage import cut_lineage

#: Integer steps in a unit, and the largest component in units.
STEPS, LARGEST = 4096, 16_384
#: Cells that a task remembers for a part position; further ones are worked out each time.
REMEMBERED = 1 << 16


@dataclass(frozen=True)
class CodeRules:
    parts: int = 8
    entries: int = 16
    rounds: int = 6
    #: Side of a grid cell, in integer steps.
    cell: int = 512


def is_usable(vector: Column | str) -> Column:
    """True for a vector with components, all of them finite numbers."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(
        column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)
    )
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def as_integers(vector: Column | str) -> Column:
    """Each component as the integer below its multiple of STEPS."""

    def step(x: Column) -> Column:
        held = F.least(F.greatest(x.cast("double"), F.lit(float(-LARGEST))), F.lit(float(LARGEST)))
        return F.floor(held * STEPS).cast("int")

    return F.transform(vector, step)


class Codebook:
    """The entries for one part position, and which of them can be nearest in a cell."""

    def __init__(self, entries: np.ndarray, cell: int):
        self.entries = entries
        self.cell = cell
        self.possible: dict[bytes, np.ndarray] = {}

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (a row of grid coordinates): which entries may be nearest to a part in it."""
        low = (cells * self.cell)[:, None, :]
        below, above = low - self.entries, self.entries - (low + self.cell - 1)
        outside = np.maximum(np.maximum(below, above), 0)
        reach = np.maximum(np.abs(below), np.abs(above))
        least = np.einsum("nkd,nkd->nk", outside, outside)
        greatest = np.einsum("nkd,nkd->nk", reach, reach)
        return least <= greatest.min(axis=1, keepdims=True)

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """``undominated`` of each part's cell, looked up where the cell was met before."""
        cells = np.ascontiguousarray(parts // self.cell)
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel()
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        names = [keys[i].tobytes() for i in first]
        new = [i for i, name in enumerate(names) if name not in self.possible]
        found = dict(zip([names[i] for i in new], self.undominated(cells[first[new]]))) if new else {}
        masks = np.stack([found[n] if n in found else self.possible[n] for n in names])
        if len(self.possible) < REMEMBERED:
            self.possible |= found
        return masks[place.ravel()]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equals, and its squared distance."""
        if not len(parts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        row, entry = np.nonzero(self.candidates(parts))
        apart = parts[row] - self.entries[entry]
        distance = np.einsum("nd,nd->n", apart, apart)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        best = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == best[row])
        return entry[hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]], best


def _parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """A batch of integer vectors as (part position, row, place in the part)."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(sizes), parts * width), np.int64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return table.reshape(len(sizes), parts, width).transpose(1, 0, 2)


def _moved(vectors: DataFrame, books: np.ndarray, cell: int) -> np.ndarray:
    """The codebooks after one round over all ``vectors``."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(book, cell) for book in books]
        # Behind the components' sums stands the number of parts.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for book, mine, held in zip(known, _parts(batch.column(0), parts, width), sums):
                np.add.at(held, book.nearest(mine)[0], np.pad(mine, ((0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots, pa.int64()), pa.array(sums.ravel()[slots], pa.int64())], ["slot", "held"]
        )

    by_slot = vectors.select("steps").mapInArrow(add_up, "slot long, held long")
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, held in by_slot.groupBy("slot").agg(F.sum("held")).collect():
        sums[slot] = held
    sums = sums.reshape(parts, entries, width + 1)
    totals, counts = sums[..., :-1], sums[..., -1:]
    return np.where(counts > 0, totals // np.maximum(counts, 1), books)


def learn_codebooks(vectors: DataFrame, rules: CodeRules) -> np.ndarray:
    """(part position, entry, place in the part) from rows (id, steps)."""
    start = [row.steps for row in vectors.orderBy(F.asc_nulls_last("id"), "steps").limit(rules.entries).collect()]
    width = -(-max(map(len, start), default=0) // rules.parts)
    first = np.zeros((len(start), rules.parts * width), np.int64)
    for row, steps in zip(first, start):
        row[: len(steps)] = steps
    books = first.reshape(len(start), rules.parts, width).transpose(1, 0, 2)
    for _ in range(rules.rounds if len(start) else 0):
        books = _moved(vectors.where(F.size("steps") <= rules.parts * width), books, rules.cell)
    return books


def codebooks_text(books: np.ndarray) -> str:
    """All entries' components by part, entry and place, comma-joined."""
    return ",".join(map(str, books.ravel().tolist()))


def compress(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    rules: CodeRules = CodeRules(),
) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every usable vector.

    ``code`` has two hexadecimal digits for each part. ``error`` is the squared distance
    between a vector's integers and the entries that stand for it, and ``label_error`` its
    sum over the vectors with the same label; those without one belong together.
    """
    usable = vectors.where(is_usable(vector))
    ready = cut_lineage(
        usable.select(
            F.col(vec_id).alias("id"),
            F.struct(F.col(label)).alias("label"),
            F.monotonically_increasing_id().alias("row"),
            as_integers(vector).alias("steps"),
        )
    )
    books = learn_codebooks(ready, rules)
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(book, rules.cell) for book in books]
        digits = np.array([f"{i:02x}" for i in range(books.shape[1])])
        for batch in batches:
            code, error = np.full(batch.num_rows, "", "U1"), np.zeros(batch.num_rows, np.int64)
            for book, mine in zip(known, _parts(batch.column("steps"), parts, width)):
                entry, distance = book.nearest(mine)
                code, error = np.char.add(code, digits[entry]), error + distance
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "label", "row"]).columns, pa.array(code.tolist(), pa.string()), pa.array(error)],
                ["id", "label", "row", "code", "error"],
            )

    fields = [ready.schema[name] for name in ("id", "label", "row")]
    schema = T.StructType([*fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    coded = cut_lineage(ready.where(F.size("steps") <= parts * width).mapInArrow(encode, schema))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    digest = hashlib.sha256(codebooks_text(books).encode()).hexdigest()
    return join_values(coded, labels, "label", "n", spread_by="row").select(
        F.col("id").alias(vec_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
