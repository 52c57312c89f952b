"""Plain-Python step-by-step models of the sequence rules, for brute-force checks."""

from __future__ import annotations


def top_n_model(times, n):
    """Watermark after each record: max(first, k-th largest distinct so far)."""
    k = max(n - 1, 1)
    seen = set()
    out = []
    for t in times:
        seen.add(t)
        top = sorted(seen, reverse=True)
        kth = top[k - 1] if len(top) >= k else None
        out.append(times[0] if kth is None else max(times[0], kth))
    return out


def last_n_model(times, n):
    out, best = [], None
    for i in range(len(times)):
        m = min(times[max(0, i - n + 1): i + 1])
        best = m if best is None else max(best, m)
        out.append(best)
    return out


def bounded_model(times, delay):
    out, best = [], None
    for t in times:
        best = t if best is None else max(best, t)
        out.append(best - delay)
    return out


def statuses_model(times, wms, size, lateness):
    out = []
    prev = None
    for t, wm in zip(times, wms):
        end = t - t % size + size
        if prev is None or prev < end:
            out.append("on_time")
        elif prev < end + lateness:
            out.append("late_ok")
        else:
            out.append("too_late")
        prev = wm
    return out


def firings_model(seqs, times, keys, wms, statuses, size):
    """Replay the emission rule record by record; returns a sorted list of firings."""
    counts, fired_at = {}, {}
    out = []
    for seq, t, key, wm, st in zip(seqs, times, keys, wms, statuses):
        if st in ("on_time", "late_ok"):
            w = (key, t - t % size)
            counts[w] = counts.get(w, 0) + 1
        for w, c in counts.items():
            end = w[1] + size
            if c > 0 and end <= wm and fired_at.get(w) != c:
                out.append((w[0], w[1], c, seq))
                fired_at[w] = c
    for w, c in counts.items():
        if fired_at.get(w) != c:
            out.append((w[0], w[1], c, None))
    return sorted(out, key=lambda r: (r[0], r[1], r[2], -1 if r[3] is None else r[3]))


def top_n_fast_model(times, n):
    """Same rule as top_n_model, with a heap of the k largest distinct values."""
    import heapq

    k = max(n - 1, 1)
    heap, members, out = [], set(), []
    for t in times:
        if t not in members:
            if len(heap) < k:
                heapq.heappush(heap, t)
                members.add(t)
            elif t > heap[0]:
                members.discard(heapq.heapreplace(heap, t))
                members.add(t)
        kth = heap[0] if len(heap) >= k else None
        out.append(times[0] if kth is None else max(times[0], kth))
    return out


def delta_model(rows, threshold):
    """rows: (seq, value) of one key and window. Returns [(seq, count)] firings."""
    anchor, out = None, []
    for i, (seq, v) in enumerate(sorted(rows), start=1):
        if anchor is None:
            anchor = v
        elif abs(v - anchor) > threshold:
            out.append((seq, i))
            anchor = v
    return out


def firings_fast_model(seqs, times, keys, wms, statuses, size):
    """firings_model with a set of windows whose count changed since they last fired."""
    counts, dirty, out = {}, set(), []
    for seq, t, key, wm, st in zip(seqs, times, keys, wms, statuses):
        if st in ("on_time", "late_ok"):
            w = (key, t - t % size)
            counts[w] = counts.get(w, 0) + 1
            dirty.add(w)
        due = [w for w in dirty if w[1] + size <= wm]
        for w in due:
            out.append((w[0], w[1], counts[w], seq))
            dirty.discard(w)
    for w in dirty:
        out.append((w[0], w[1], counts[w], None))
    return sorted(out, key=lambda r: (r[0], r[1], r[2], -1 if r[3] is None else r[3]))
