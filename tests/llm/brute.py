"""Plain Python versions of the operators' rules, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def shingles(text, n=5):
    w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def quality(text):
    w, text = words(text), text or ""
    windows = list(zip(w, w[1:], w[2:]))
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w))


def secrets(text):
    text = text or ""
    kinds = [("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), k, name, m.end()) for k, (name, p, g, least) in enumerate(kinds)
             for m in re.finditer(p, text) if len(m[g]) >= least]
    listed = ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))
    counts = Counter(x[2] for x in found)
    return counts["assign"], counts["access"], counts["hex"], hashlib.sha256(listed.encode()).hexdigest(), listed


def targets(sizes):
    """source -> target, shared out in rounds until no source is above twice its size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, got = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        for s in full or free:
            got[s] = 2 * sizes[s] if full else unit * weight[s]
            left -= got[s]
        free -= full or free
    return got


def substring_dedup(docs, n=20):
    """docs: [(id, text)] -> {id: (n_words, n_removed, digest)}."""
    first, out = {}, {}
    tokens = {d: words(t) for d, t in docs}
    for d in sorted(tokens):
        w = tokens[d]
        for i in range(len(w) - n + 1):
            first.setdefault(tuple(w[i:i + n]), (d, i))
    for d, w in tokens.items():
        gone = {i + k for i in range(len(w) - n + 1) if first[tuple(w[i:i + n])] < (d, i) for k in range(n)}
        kept = [x for i, x in enumerate(w) if i not in gone]
        out[d] = (len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


def near_groups(docs, percent=85):
    """docs: [(id, text)] -> {id: (n_shingles, component)} by comparing all pairs that share a shingle."""
    sets = {d: shingles(t) for d, t in docs}
    holders, root = {}, {d: d for d in sets}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)

    def find(d):
        while root[d] != d:
            root[d] = root[root[d]]
            d = root[d]
        return d

    common = Counter()
    for ids in holders.values():
        common.update((a, b) for i, a in enumerate(ids) for b in ids[i + 1:])
    for (a, b), both in common.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def ranked(docs, items, k=10):
    """docs, items: [(id, text)] -> [(item, rank, doc, score)] by scoring every document for every item."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    counts = [(d, c) for d, c in ((d, Counter(terms(t))) for d, t in docs) if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holders, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in set(terms(text))}
        scores = []
        for d, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if t in c)
            if score > 0:
                scores.append((-score, d is None, d))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:k])]
    return out


def trie(conversations):
    """{id: [(role, text)]} -> rows of the prefix trie, from a dictionary of all prefixes."""
    members, children, totals, out = {}, {}, {}, []
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    for p in sorted(members, key=len, reverse=True):
        below = [totals[q] for q in children.get(p, ())]
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        totals[p] = sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        out.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(below),
                    *totals[p], hashlib.sha256(ends.encode()).hexdigest()))
    return out
