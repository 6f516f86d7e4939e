"""Plain one-text-at-a-time versions of the operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def line_dedup(docs: dict[int, str | None]) -> dict[int, tuple]:
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def page_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            inside |= {i, i + 1, i + 2}
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        n < 50 or 100 * len(inside) > 50 * n,
    )


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def license_phrases(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str | None) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m))


def personal_digest(text: str | None) -> str:
    names = ("email", "ip", "card", "phone")
    return sha(",".join(f"{names[k]}:{a}:{b}" for a, k, b in personal_data(text)))


def pieces(text: str | None, tokenizer, size: int = 2048) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    first = (len(ids) - 1) % size + 1
    cuts = [0, *range(first, len(ids) + 1, size)]
    pack = lambda part: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    return [(n, a, b - a, pack(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]


def phrase_similarity(a: str, b: str) -> float:
    def bag(text: str) -> Counter:
        words = text.lower().split()
        n = min(5, len(words))
        return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if words else Counter()

    x, y = bag(a), bag(b)
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def leaks(docs: dict[int, list[str]], items: dict[int, list[str]]) -> dict[tuple[int, int], float]:
    """Items of 9 words or more, each with a template of its own, of lower-case words and numbers: the share of their runs in each text."""

    def runs(words: list[str]) -> set[tuple]:
        found = set()
        for i in range(len(words) - 7):
            run = words[i : i + 8]
            last, back = {}, []
            for k, w in enumerate(run):
                back.append(k - last[w] if w.isdigit() and w in last else 0)
                last[w] = k
            if sum(not w.isdigit() for w in run) >= 4:
                found.add((i, tuple("#" if w.isdigit() else w for w in run), tuple(back)))
        return found

    def passages(words: list[str], n: int) -> set[tuple]:
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    out = {}
    for d, text in docs.items():
        there = {run[1:] for run in runs(text)}
        for i, item in items.items():
            own, n = runs(item), min(13, len(item))
            share = sum(run[1:] in there for run in own) / len(own)
            if share >= 0.3 or passages(item, n) & passages(text, n):
                out[d, i] = max(share, len(passages(item, n) & passages(text, n)) / len(passages(item, n)))
    return out


def notices(words: list[str], known: list[tuple]) -> str:
    """Labels of the notices that a block of 64 words, one every 32, has 80 % of the distinct words of."""
    found = set()
    for start in range(0, max(len(words) - 32, 1), 32):
        block = set(words[start : start + 64])
        for label, notice, required, excluded in known:
            own = set(notice.split())
            if 10 * len(own & block) >= 8 * len(own) and required in block and excluded not in block:
                found.add(label)
    return ",".join(sorted(found))


def hard_negatives(vectors: dict[int, tuple[list[float], int]], every: int = 10) -> list[tuple]:
    """Of one row per id: 5 positives of each anchor, and 3 negatives for each positive."""
    ints = {k: [int(x * 256 // 1) for x in v] for k, (v, _) in vectors.items()}
    out = []
    for a in (k for k in vectors if k % every == 0):
        score = {k: sum(x * y for x, y in zip(v, ints[a], strict=False)) for k, v in ints.items()}
        order = sorted(vectors, key=lambda k: (-score[k], k))
        for p in [k for k in order if k != a and vectors[k][1] == vectors[a][1]][:5]:
            fits = [k for k in order if vectors[k][1] != vectors[a][1] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            out += [(a, p, i, k, score[p], score[k]) for i, k in enumerate(fits[:3], 1)]
    return sorted(out)


def shingle_components(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {k: k for k in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in docs}


def _tree(hashes: list[str]) -> tuple[str, list[str]]:
    """The root over runs of three, and for each leaf the hashes beside its way up."""
    beside, place, level = [""] * len(hashes), list(range(len(hashes))), hashes
    while len(level) > 1:
        for i, at in enumerate(place):
            first = at // 3 * 3
            beside[i] += "".join(h for k, h in enumerate(level[first : first + 3], first) if k != at)
            place[i] = at // 3
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], beside


def manifest(leaves: dict[int, tuple[str | None, str]]) -> dict[int, tuple]:
    sources = defaultdict(list)
    for k, (source, _) in sorted(leaves.items()):
        sources[source].append(k)
    order = sorted(sources, key=lambda s: (s is not None, s or ""))
    trees = [_tree([leaves[k][1] for k in sources[s]]) for s in order]
    root, upper = _tree([top for top, _ in trees])
    return {
        k: (leaves[k][1], top, root, sha(own + above))
        for s, (top, beside), above in zip(order, trees, upper, strict=True)
        for k, own in zip(sources[s], beside, strict=True)
    }
