"""Plain versions of the text operators, and texts made up to be awkward for them."""

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, row string, text_key int, high int, lang string"


def made_up_texts(count: int = 60) -> list[tuple[int, str | None]]:
    """Random words with shared passages and lines, near and exact copies, nulls, blanks and one long text."""
    rng = random.Random(5)
    words = ["Alpha", "bêta", "gamma", "delta", "épsilon", "zeta", "eta,", "theta.", "iota", "kappa", "x", "日本"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))
    passage, line = text(70), "  A line that many documents HOLD twice or more \t"
    texts = [text(rng.randint(0, 120)) for _ in range(count)]
    texts = [t + (passage if i % 7 == 0 else "") + (f"\n{line}\n{line.upper()}\nend" if i % 5 == 0 else "") for i, t in enumerate(texts)]
    texts += [texts[3], texts[3], texts[8] + " more", texts[9].upper(), passage, None, "", " \n\t ", "one", "one two three", text(3000)]
    return list(enumerate(texts))


def rows(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [(i, t, "other", 1, None, None) for i, t in texts]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeated_passages(texts, window):
    first: dict[tuple, int] = {}
    for i, t in texts:
        w = split(t)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    out = {}
    for i, t in texts:
        w = split(t)
        drop = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out[i] = (len(w), len(drop), " ".join(x for k, x in enumerate(w) if k not in drop))
    return out


def without_repeated_lines(texts, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders: dict[str, set[int]] = {}
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and max(holders[key(line)]) != i
    out = {}
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def near_duplicate_groups(texts, size, percent):
    sets = {}
    for i, t in texts:
        w = split((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}
