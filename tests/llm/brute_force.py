"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def without_repeats(rows: list[tuple], window: int, by_word: bool) -> list[tuple]:
    """(doc_id, units, removed, runs, digest of what is left), by doc_id; no
    doc_id counts as the last one, and rows with one doc_id don't see each other."""
    first: dict = {}
    texts = []
    for doc, text in rows:
        raw = (text or "").encode()
        units = raw.split() if by_word else raw
        texts.append((doc, units))
        for i in range(len(units) - window + 1):
            key = tuple(units[i:i + window]) if by_word else units[i:i + window]
            first[key] = min(first.get(key, 2**63), 2**63 - 1 if doc is None else doc)
    out = []
    for doc, units in texts:
        gone = [False] * len(units)
        for i in range(len(units) - window + 1):
            key = tuple(units[i:i + window]) if by_word else units[i:i + window]
            if first[key] < (2**63 - 1 if doc is None else doc):
                gone[i:i + window] = [True] * window
        runs = sum(g and not b for g, b in zip(gone, [False, *gone]))
        kept = [u for u, g in zip(units, gone) if not g]
        out.append((doc, len(units), sum(gone), runs, digest(b" ".join(kept) if by_word else bytes(kept))))
    return out


def copies(rows: list[tuple]) -> dict:
    """doc_id -> (keep_id, group_size, kept, digest), for distinct ids."""
    groups: dict = {}
    for doc, text in rows:
        groups.setdefault(SPACE.sub(" ", text or ""), []).append(doc)
    return {d: (min(docs), len(docs), d == min(docs), digest(text)) for text, docs in groups.items() for d in docs}


def shingles(text: str | None, size: int) -> frozenset:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    if 0 < len(words) < size:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def linked(rows: list[tuple], size: int, percent: int) -> dict:
    """doc_id -> (shingles, smallest linked doc_id), for distinct ids."""
    sets = {doc: shingles(text, size) for doc, text in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    holders: dict = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    pairs = {(a, b) for docs in holders.values() for a in docs for b in docs if a < b}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def measures(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    repeat = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeat)


BASE = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)


def base_secrets(text: str | None) -> list[tuple]:
    """(start, kind, end) of the secrets that are certain by themselves."""
    return sorted((m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(BASE)
                  for m in p.finditer(text or "") if len(m[group]) >= least)


def base_digest(text: str | None) -> str:
    return digest(",".join(f"{BASE[k][0]}:{a}:{b}" for a, k, b in base_secrets(text)))
