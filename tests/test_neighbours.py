"""The search within one block of fit rows, against all distances of made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pitwall.operators import neighbors
from pitwall.operators.preprocessing import Preprocessing


def test_block_search_finds_the_nearest_of_many_sorted_rows():
    rng = np.random.default_rng(5)
    n, k = 3 * neighbors.STRIP_ROWS + 7, 7
    prep = Preprocessing({"x": (0.0, 1.0, 1.0), "y": (0.0, 1.0, 1.0)}, {"band": ["a", "b"], "team": [str(i) for i in range(30)]})

    def rows(x, key: str) -> dict:
        size = len(x)
        team = rng.integers(0, 33, size).astype(str)  # 30 to 32 are not in the vocabulary
        return {key: np.arange(size), "x_z": x, "y_z": rng.integers(0, 9, size) / 4, "band_key": rng.choice(["a", "b"], size), "team_key": team}

    fit, asked = rows(np.sort(rng.normal(0, 3, n)), "_fkey"), rows(rng.normal(6, 1, 90), "_skey")
    fit["team_key"] = rng.integers(0, 30, n).astype(str)
    fit["_flabel"] = rng.integers(0, 2, n).astype(float)
    search = neighbors._nearest(prep, k, pa.table({c: pa.array(x.tolist()) for c, x in fit.items()}))
    found = pa.Table.from_batches(search(iter([pa.RecordBatch.from_pydict({c: pa.array(x.tolist()) for c, x in asked.items()})])))
    for i in range(90):
        d2 = (asked["x_z"][i] - fit["x_z"]) ** 2 + (asked["y_z"][i] - fit["y_z"]) ** 2
        d2 += np.where(asked["band_key"][i] == fit["band_key"], 0, 2)
        d2 += 1 if int(asked["team_key"][i]) >= 30 else np.where(asked["team_key"][i] == fit["team_key"], 0, 2)
        own = found.filter(pa.compute.equal(found["_skey"], i))
        assert own["_fkey"].to_pylist() == np.argsort(d2, kind="stable")[:k].tolist()


def test_near_rows_share_a_leaf_and_the_search_stays_exact():
    rng = np.random.default_rng(6)
    n, k = 100_000, 7
    prep = Preprocessing({"x": (0.0, 1.0, 1.0), "y": (0.0, 1.0, 1.0)}, {"team": [str(i) for i in range(200)]})

    def rows(size: int, key: str) -> dict:
        return {key: np.arange(size), "x_z": rng.normal(size=size), "y_z": rng.normal(size=size), "team_key": rng.integers(0, 200, size).astype(str)}

    order, bounds, least, greatest = neighbors._leaves(rng.normal(size=(n, 2)).astype(np.float32))
    assert sorted(order.tolist()) == list(range(n)) and np.diff(bounds).max() <= neighbors.LEAF_ROWS
    assert np.median((greatest - least).max(1)) < 0.3  # near points lie together

    fit, asked = rows(n, "_fkey"), rows(50, "_skey")
    search = neighbors._nearest(prep, k, pa.table({**fit, "_flabel": np.zeros(n)}))
    found = pa.Table.from_batches(search(iter([pa.RecordBatch.from_pydict({c: pa.array(x.tolist()) for c, x in asked.items()})])))
    for i in range(50):
        d2 = sum((asked[c][i] - fit[c]) ** 2 for c in ("x_z", "y_z")) + np.where(asked["team_key"][i] == fit["team_key"], 0, 2)
        assert found.filter(pa.compute.equal(found["_skey"], i))["_fkey"].to_pylist() == np.argsort(d2, kind="stable")[:k].tolist()
