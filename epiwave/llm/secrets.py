"""Secrets in texts: known forms by pattern, unknown ones by the entropy of a sliding window."""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame

from epiwave.llm.batches import map_texts

#: Kinds of spans, in the order that breaks ties between spans of one start.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Every access key, hex string and high-entropy window lies inside a run of these characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes, narrowest first, with the bits per character from which a window counts as random.
CLASSES = ((re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0), (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.5), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9))
#: Strings that look random but are no secrets: identifiers in UUID form, published example keys, inlined media.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*EXAMPLE.*|(iVBORw0KGgo|R0lGOD|/9j/).*", re.DOTALL)


def random_windows(text: str, bits: float, width: int = 20) -> list[tuple[int, int]]:
    """Merged spans of the windows whose Shannon entropy is at least ``bits``.

    The sum of c log c over the character counts c changes by two terms as the
    window moves, so each step costs the same whatever the width.
    """
    term = [0.0, *(c * log2(c) for c in range(1, width + 1))]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, new in enumerate(text):
        c = counts.get(new, 0)
        total += term[c + 1] - term[c] if c < width else 0.0
        counts[new] = c + 1
        if i >= width - 1:
            if log2(width) - total / width >= bits:
                begin = i - width + 1
                if spans and begin <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + 1)
                else:
                    spans.append((begin, i + 1))
            old = text[i - width + 1]
            c = counts[old]
            total += term[c - 1] - term[c]
            counts[old] = c - 1
    return spans


def outside(a: int, b: int, found: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The parts of the span from a to b that no span found so far covers."""
    parts = []
    for x, y in sorted((x, y) for _, x, y in found if x < b and a < y):
        if a < x:
            parts.append((a, x))
        a = max(a, y)
    return [*parts, (a, b)] if a < b else parts


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; positions count characters."""
    found = []
    low = (text or "").lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    unknown = []
    for run in CANDIDATE.finditer(text or ""):
        s, at = run[0], run.start()
        if "AKIA" in s:
            found += [("access", at + m.start(), at + m.end()) for m in ACCESS.finditer(s) if len(m[0]) >= 20]
        found += [("hex", at + m.start(), at + m.end()) for m in HEX.finditer(s)]
        if any(c in s for c in "0123456789") and not ALLOWED.fullmatch(s):
            unknown.append((s, at))
    for s, at in unknown:
        for chars, bits in CLASSES:
            for m in chars.finditer(s):
                if len(m[0]) >= 20 and any(c.isdigit() for c in m[0]) and not m[0].isdigit():
                    for a, b in random_windows(m[0], bits):
                        a, b = at + m.start() + a, at + m.start() + b
                        found += [("entropy", *part) for part in outside(a, b, found)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


SPANS = "secrets array<struct<kind:string,start:int,end:int>>"


def scan_secrets(docs: DataFrame, *, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """The spans of secrets in every whole text, as an array that is empty where there are none.

    Credential assignments, access keys and long hex strings are found by
    pattern and always reported. Other strings count if a window of 20 characters of
    one class is as good as random, unless they are on the allow-list; of those that
    overlap a reported span, the parts outside it are reported. Null texts have no spans; repeated rows stay.
    """
    return map_texts(docs, lambda: _scan, SPANS, text_col=text_col, carry=carry)


def _scan(texts):
    return [[[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts]]


def redact_secrets(docs: DataFrame, *, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret replaced by ``mask``; other texts stay as they are."""

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for _, a, b in find_secrets(text):
            if b > at:
                out += [text[at:max(a, at)], mask if a >= at else ""]
                at = b
        return text if not out else "".join(out) + text[at:]

    others = [c for c in docs.columns if c != text_col]
    cleaned = map_texts(docs, lambda: lambda texts: [[clean(t) for t in texts]], f"`{text_col}` string",
                        text_col=text_col, carry=others)
    return cleaned.select(docs.columns)
