"""Plain-Python statements of the rules the jobs implement, for brute-force checks."""

from __future__ import annotations

import math
from collections import Counter


def java_split(text: str) -> list[str]:
    """``text.split(" ")`` as Java does it: trailing empty strings removed."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def index_words(text: str) -> list[str]:
    return java_split(text.replace("\n", " "))


def java_hash(s: str) -> int:
    """Java ``String.hashCode``: over UTF-16 code units, 32-bit wrap-around."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_bucket(s: str, width: int = 200) -> int:
    return java_hash(s) % width


def naive_bayes(docs: list[tuple[float, str]], width: int = 200, smoothing: float = 1.0):
    """(labels, pi, theta) of multinomial naive Bayes over hashed classifier tokens."""
    labels = sorted({y for y, _ in docs})
    n = len(docs)
    pi, theta = [], []
    for c in labels:
        members = [t for y, t in docs if y == c]
        pi.append(math.log(len(members) + smoothing) - math.log(n + len(labels) * smoothing))
        sums = Counter(java_bucket(tok, width) for t in members for tok in java_split(t))
        total = sum(sums.values())
        theta.append([math.log(sums.get(j, 0) + smoothing) - math.log(total + width * smoothing) for j in range(width)])
    return labels, pi, theta


def logistic_gd(rows: list[tuple[float, dict[int, float]]], width: int, steps: int, step_size: float = 1.0, reg: float = 0.01):
    """Full-batch gradient descent, step size ``step_size / sqrt(t)``, L2 shrink ``1 - reg·eta``."""
    w = [0.0] * width
    n = len(rows)
    for t in range(1, steps + 1):
        grad = [0.0] * width
        for y, x in rows:
            m = sum(w[j] * v for j, v in x.items())
            r = 1.0 / (1.0 + math.exp(-m)) - y
            for j, v in x.items():
                grad[j] += r * v
        eta = step_size / math.sqrt(t)
        w = [wj * (1.0 - reg * eta) - eta * g / n for wj, g in zip(w, grad)]
    return w
