"""Plain models of what the operators return, written for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact_copies(docs: list[tuple]) -> list[tuple]:
    """(doc_id, keep_id, group_size, kept, digest) of (doc_id, text) rows with different ids."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], sha(text))
        for text, group in groups.items()
        for _, doc_id in group
    ]


def fingerprint(text: str | None, size: int = 4) -> int:
    own = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not own:
        return 0
    shingles = [" ".join(own[k : k + size]) for k in range(max(1, len(own) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(docs: list[tuple], max_bits: int = 4) -> list[tuple]:
    """(doc_id, fingerprint, component_id) of (doc_id, text) rows."""
    prints = {doc_id: fingerprint(text) for doc_id, text in docs}
    left, found = sorted(prints), {}
    while left:
        start = left.pop(0)
        reached = [start]
        while reached:
            one = reached.pop()
            found[one] = start
            near = [x for x in left if (prints[x] ^ prints[one]).bit_count() <= max_bits]
            reached += near
            left = [x for x in left if x not in near]
    return [(doc_id, f"{prints[doc_id]:016x}", found[doc_id]) for doc_id in prints]


def quality_counts(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    own = words(text)
    windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if words(line)]
    return (
        len(own),
        sum(map(len, own)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(own) < 20 or 100 * len(repeated) > 30 * len(own),
    )


def base_secrets(text: str | None) -> list[tuple]:
    """(kind, start, end) of the spans that are secrets by their form alone."""
    text, found = text or "", []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], a, b) for a, kind, b in sorted(found)]


def without_repeats(docs: list[tuple], size: int = 13) -> list[tuple]:
    """(doc_id, n_words, n_removed, kept) of (doc_id, text) rows."""
    first: dict[tuple, int] = {}
    for doc_id, text in sorted(docs, key=lambda row: row[0]):
        own = words(text)
        for k in range(len(own) - size + 1):
            first.setdefault(tuple(own[k : k + size]), doc_id)
    out = []
    for doc_id, text in docs:
        own = words(text)
        gone = {
            k + j
            for k in range(len(own) - size + 1)
            if first[tuple(own[k : k + size])] < doc_id
            for j in range(size)
        }
        kept = " ".join(word for k, word in enumerate(own) if k not in gone)
        out.append((doc_id, len(own), len(gone), kept))
    return out
