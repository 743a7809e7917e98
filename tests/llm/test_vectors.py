"""Vector codes and near vectors against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cartlens.llm import vector_codes, vector_dedup
from cartlens.llm.joins import join_values

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n_links int"


def vector_rows(seed: int = 3) -> list[tuple]:
    """Random vectors, near and exact copies of some, ties, and vectors that can't be used."""
    random = np.random.default_rng(seed)
    vectors = [v / np.linalg.norm(v) for v in random.normal(size=(300, 16))]
    vectors += [vectors[i] + random.normal(size=16) * 0.04 for i in range(0, 60, 3) for _ in range(4)]
    vectors += [vectors[7]] * 40 + [np.full(16, 0.25), np.full(16, -0.25)]
    rows = [(1000 - 2 * i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    rows += [
        (1, None, 1), (3, [0.0] * 16, 0), (5, [math.nan] + [0.1] * 15, 0), (7, [math.inf] * 16, None),
        (9, [None] + [0.1] * 15, 2), (11, [], 2),
    ]
    return [(*row, "x", 5) for row in rows]


def usable(rows: list[tuple]) -> list[tuple]:
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    return sorted(kept, key=lambda r: r[0])


def plain_codes(rows: list[tuple]) -> dict[int, tuple]:
    kept = usable(rows)
    steps = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 4096).astype(int).reshape(-1, 8, 2)
    books = steps[:16].copy()

    def distances() -> np.ndarray:
        return ((steps[:, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(6):
        nearest = distances().argmin(axis=1)
        for part in range(8):
            for entry in range(16):
                mine = steps[nearest[:, part] == entry, part]
                if len(mine):
                    books[entry, part] = mine.sum(axis=0) // len(mine)
    nearest, error = distances().argmin(axis=1), distances().min(axis=1).sum(axis=1)
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    by_label: dict[int | None, int] = {}
    for row, lost in zip(kept, error):
        by_label[row[2]] = by_label.get(row[2], 0) + int(lost)
    return {
        r[0]: ("".join(f"{c:02x}" for c in code), int(lost), by_label[r[2]], digest)
        for r, code, lost in zip(kept, nearest, error)
    }


def test_vector_codes_equal_a_plain_version(spark):
    rows = vector_rows()
    coded = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert coded.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in coded.collect()} == plain_codes(rows)


@pytest.mark.parametrize("cell", [1, 64, 100_000])
def test_grid_cells_never_lose_the_nearest_entry(cell):
    random = np.random.default_rng(5)
    book = vector_codes.Codebook(random.integers(-900, 900, (16, 3)), cell)
    parts = np.concatenate([random.integers(-2000, 2000, (500, 3)), book.entries])
    apart = ((parts[:, None] - book.entries) ** 2).sum(axis=2)
    for _ in range(2):  # the second time from memory
        entry, distance = book.nearest(parts)
        assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_vector_codes_of_small_odd_tables(spark):
    def coded(rows):
        return vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()

    assert coded([]) == [] and coded([(1, None, None, "", 0)]) == []
    one = coded([(None, [0.5, -1e30, 3e38], None, "", 0)] * 3)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in one] == [(None, "00" * 8, 0, 0)] * 3


def plain_links(rows: list[tuple], threshold: float) -> dict[int, tuple]:
    kept = [r for r in usable(rows) if any(r[1])]
    unit = np.array([r[1] for r in kept], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    ids = np.array([r[0] for r in kept])
    component = ids.copy()
    for _ in ids:
        component = np.where(linked, component, ids.max() + 1).min(axis=1)
    found = dict(zip(ids.tolist(), zip((linked.sum(axis=1) - 1).tolist(), component.tolist())))
    return {r[0]: found.get(r[0], (0, r[0])) for r in rows}


def test_near_vectors_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SMALL_BLOCK", 60)
    rows = vector_rows()
    near = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert near.columns == ["vec_id", "n_links", "component_id", "kept"]
    found = near.collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_links(rows, 0.9)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_near_vectors_of_small_odd_tables(spark):
    def near(rows):
        found = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        return sorted(map(tuple, found), key=str)

    assert near([]) == []
    assert near([(1, None, 1, "", 0)]) == [(1, 0, 1, True)]
    # Rows that repeat an id, or have none, are vectors of their own; a short one ends in zeros.
    same = [(4, [1e38, 0.0], 1, "", 0), (4, [1.0], 1, "", 0), (None, [2e-38], 1, "", 0), (9, [0.0, 1.0], 1, "", 0)]
    assert near(same) == [(4, 2, 4, False), (4, 2, 4, True), (9, 0, 9, True), (None, 2, 4, False)]


def test_tiles_decide_pairs_close_to_the_threshold(monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 8)
    import pyarrow as pa

    angles = np.linspace(0, math.pi / 2, 400)
    block = vector_dedup.Quantised(pa.array(np.column_stack([np.cos(angles), np.sin(angles)]).tolist()), 2)
    every = slice(0, 400)
    pairs = set(zip(*map(np.ndarray.tolist, vector_dedup.similar_pairs(block, block, every, every, 0.9))))
    near = block.exact @ block.exact.T >= 0.9
    assert pairs == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_values_join_by_frequent_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr("cartlens.llm.joins.FREQUENT", 1)
    rows = spark.createDataFrame([(i, "hot" if i % 2 else f"k{i}") for i in range(40)], "row int, key string")
    values = rows.groupBy("key").count().selectExpr("key", "count as n", "upper(key) as name").where("key != 'k4'")
    joined = join_values(rows, values, "key", "n", spread_by="row").collect()
    assert sorted((r.row, r.name) for r in joined) == [
        (i, "HOT" if i % 2 else None if i == 4 else f"K{i}") for i in range(40)
    ]
