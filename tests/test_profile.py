"""Profiling reports whose results are bounded rather than fixed."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from civicsift.plans import jobs

NUMERIC = ["Place_ID", "Lat", "Long", "Pop_Estimate_2022", "Parent_ID"]


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_approximate_quartiles_are_close_in_rank(spark, data_root, sub):
    folder = f"{data_root}/{sub}"
    raw = pd.read_parquet(f"{folder}/entities.parquet", columns=NUMERIC)
    got = {r["column_name"]: r for r in jobs.numeric_summary_approx(spark, folder).collect()}
    for c in NUMERIC:
        v = np.sort(raw[c].dropna().to_numpy(dtype=float))
        n = len(v)
        r = got[c]
        assert r["count"] == n
        assert r["min"] == v.min() and r["max"] == v.max()
        assert r["mean"] == pytest.approx(v.mean(), rel=1e-9)
        assert r["std"] == pytest.approx(v.std(ddof=1), rel=1e-9)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = r[name]
            assert q in set(v)
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            # Some rank of the value lies within 0.01 n of p n.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_exact_quartiles_match_numpy(spark, data_root):
    folder = f"{data_root}/odd"
    raw = pd.read_parquet(f"{folder}/entities.parquet", columns=NUMERIC)
    got = {r["column_name"]: r for r in jobs.numeric_summary(spark, folder).collect()}
    for c in NUMERIC:
        v = raw[c].dropna().to_numpy(dtype=float)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert got[c][name] == pytest.approx(np.quantile(v, p), rel=1e-12)
