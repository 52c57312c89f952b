"""Property tests of the sequence rules, without Spark."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from alarmlens.operators.watermarks import _top_n_values, running_kth_largest
from tests.models import last_n_model, top_n_fast_model, top_n_model

times = st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=60)


@settings(max_examples=200, deadline=None)
@given(times, st.integers(min_value=1, max_value=8))
def test_top_n_vectorised_equals_model(ts, n):
    k = max(n - 1, 1)
    kth = _top_n_values(np.array(ts, dtype=np.int64), np.array([], dtype=np.int64), k)
    absent = np.iinfo(np.int64).min
    got = [ts[0] if v == absent else max(int(v), ts[0]) for v in kth]
    assert got == top_n_model(ts, n) == top_n_fast_model(ts, n)


@settings(max_examples=200, deadline=None)
@given(times, st.integers(min_value=1, max_value=8), st.integers(min_value=0, max_value=60))
def test_top_n_split_anywhere(ts, n, cut):
    """Carrying the k largest distinct values across a split changes nothing."""
    k = max(n - 1, 1)
    cut = min(cut, len(ts))
    whole = _top_n_values(np.array(ts, dtype=np.int64), np.array([], dtype=np.int64), k)
    carried = np.array(sorted(set(ts[:cut]), reverse=True)[:k], dtype=np.int64)
    tail = _top_n_values(np.array(ts[cut:], dtype=np.int64), carried, k)
    assert list(whole[cut:]) == list(tail)


@settings(max_examples=200, deadline=None)
@given(times, st.integers(min_value=1, max_value=8))
def test_watermarks_never_fall(ts, n):
    for wm in (top_n_model(ts, n), last_n_model(ts, n)):
        assert all(a <= b for a, b in zip(wm, wm[1:]))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40, unique=True),
       st.integers(min_value=1, max_value=6))
def test_running_kth_largest(values, k):
    got = running_kth_largest(np.array(values, dtype=float), k)
    for i in range(len(values)):
        top = sorted(values[: i + 1], reverse=True)
        assert got[i] == (top[k - 1] if len(top) >= k else -np.inf)
