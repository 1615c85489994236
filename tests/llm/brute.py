"""Plain definitions of what the corpus operators return, for small tables."""

import hashlib
import math
import re


def remove_repeats(docs, length=50):
    """{doc_id: (n_bytes, n_removed, n_spans, digest of the rest)} for unique ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        strings = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + length] = b"\1" * length
        seen.update(strings)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(rest).hexdigest())
    return out


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def near_groups(docs, words, percent):
    """{doc_id: (n_shingles, component_id, kept)}, all pairs compared."""
    sets = {}
    for doc_id, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)} if len(found) >= words else {tuple(found)} if found else set()
    group = {k: k for k in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    owners = {}
    for doc_id, shingles in sets.items():
        for s in shingles:
            owners.setdefault(s, []).append(doc_id)
    for doc_id, shingles in sets.items():
        for other in {x for s in shingles for x in owners[s] if x < doc_id}:
            both = len(shingles & sets[other])
            if 100 * both >= percent * (len(shingles) + len(sets[other]) - both):
                a, b = sorted((root(doc_id), root(other)))
                group[b] = a
    return {k: (len(s), root(k), root(k) == k) for k, s in sets.items()}


def benchmark_hits(docs, items, window=10):
    """{doc_id: (n_words, n_hit, sorted item ids as text)}."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item_id, text in items:
        words = split(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= ids
        out[doc_id] = (len(words), len(hit), sorted(map(str, found)))
    return out


def base_secrets(text):
    """The spans of assignments, access keys and long hex runs as kind:start:end texts."""
    text, found = text or "", []
    for m in re.finditer(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, "assign", m.end())] if len(m[2]) >= 6 else []
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(found)]


def nearest(vectors, queries, k):
    """[(query_id, rank, vec_id, score)] over sound vectors, all compared."""
    sound = {i: v for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    size = {i: math.sqrt(sum(x * x for x in v)) for i, v in sound.items()}
    out = []
    for q in queries:
        if q in sound:
            scores = sorted((-sum(a * b for a, b in zip(sound[q], v)) / size[q] / size[i], i) for i, v in sound.items() if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return out
