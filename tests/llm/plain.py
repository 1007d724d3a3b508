"""Plain versions of the corpus jobs, one document at a time, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(A_TO_Z))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def near_duplicates(docs: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked document of each document, from all pairs."""
    sets = {i: shingles(t, size) for i, t in docs.items()}
    leader = {i: i for i in docs}

    def top(i: int) -> int:
        while leader[i] != i:
            i = leader[i]
        return i

    ids = sorted(i for i in docs if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= percent * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (small + large - both):
                    x, y = top(a), top(b)
                    leader[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i)) for i in docs}


def without_repeats(docs: dict[int, str | None], length: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i in sorted(docs):
        words = WORD.findall(docs[i] or "")
        gone = [False] * len(words)
        for start in range(len(words) - length + 1):
            window = tuple(words[start:start + length])
            if window in seen:
                gone[start:start + length] = [True] * length
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def host_and_path(url: str | None) -> tuple[str, str]:
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(A_TO_Z), re.match(r"[^?#]*", rest[len(host):])[0]


def longest_rule(host: str, path: str, rules: list[tuple[str, str]]) -> tuple[str | None, str | None]:
    best = (None, None)
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest) and len(rule) > len(best[0] or ""):
            best = (rule, verdict)
    return best


def exact_notices(text: str | None, phrases: dict[str, str]) -> tuple[int, int, int | None, int | None, str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))
    places, labels = [], set()
    for phrase, label in phrases.items():
        wanted = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(wanted)] == wanted:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def luhn(digits: str) -> bool:
    total = 0
    for n, d in enumerate(map(int, reversed(digits))):
        total += d if n % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def personal_data(text: str | None) -> tuple[dict[str, int], str]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, holds)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if holds(m[0])]
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    counts = Counter(f[2] for f in found)
    return {k: counts[k] for k in kinds}, hashlib.sha256(spans.encode()).hexdigest()


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = WORD.findall(text)
    starts = defaultdict(list)
    for i in range(len(words) - 4):
        starts[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in starts.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 10 or 100 * len(repeated) > 20 * n)


def jump_hash(key: int, buckets: int) -> int:
    b, j, key = -1, 0, key % 2 ** 64
    while j < buckets:
        b = j
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        j = int((b + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return b
