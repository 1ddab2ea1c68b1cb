"""Secrets in texts: known forms, and strings that pass tests of randomness.

Known forms are assignments to names such as ``password``, access keys and
long hexadecimal numbers. Other long tokens are tested against the hypothesis
that their characters are drawn at random from the alphabet of their encoding:
by chi-squared tests of uniformity, a runs test, a serial-correlation test and
a likelihood ratio against ordinary text, which tells short words apart.
Ordinary words, paths and names fail it. Which tokens fail is decided for the
whole corpus under false-discovery control, apart for each range of lengths,
as short tokens give weaker evidence; those that don't fail are secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textarrays import run_bounds, text_buffers
from quarry.session import store

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")

IN_TOKEN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
TOKEN_LENGTH = 20
#: Encodings from the narrowest: name, alphabet, and its parts, whose shares are tested too.
ENCODINGS = [
    ("hex", "0123456789abcdef", ["0123456789", "abcdef"]),
    ("upper hex", "0123456789ABCDEF", ["0123456789", "ABCDEF"]),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "234567"]),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz", ["0123456789", "abcdefghijklmnopqrstuvwxyz"]),
    ("upper base36", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
     ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/-_"]),
]
#: Shares of the letters a to z in ordinary text, in thousandths.
LETTERS = [82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1]
#: Kinds of ordinary tokens (words, names, capitals, numbers): shares of small letters, capitals, digits and signs.
ORDINARY = [(0.97, 0.0, 0.0, 0.03), (0.8, 0.1, 0.05, 0.05), (0.0, 0.92, 0.03, 0.05), (0.0, 0.0, 0.9, 0.1)]
#: Lengths at which a new range of the false-discovery control begins.
LENGTHS = [20, 28, 40, 64]
SPANS = "array<struct<start:int,kind:int,end:int>>"
TOKENS = "array<struct<start:int,end:int,lengths:int,level:int>>"


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _chi_squared_tail(counts: np.ndarray, shares: np.ndarray) -> float:
    """Chance of a fit worse than ``counts`` under ``shares`` (Wilson-Hilferty approximation)."""
    expected, freedom = counts.sum() * shares, len(counts) - 1
    value = float(((counts - expected) ** 2 / expected).sum())
    return _normal_tail(((value / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom)))


def _ordinary_shares() -> dict[str, np.ndarray]:
    """Log-probability of each character in each kind of ordinary token."""
    letters = (np.array(LETTERS) + 5) / (sum(LETTERS) + 5 * len(LETTERS))
    groups = [(ENCODINGS[-1][2][1], letters), (ENCODINGS[-1][2][0], letters), ("0123456789", np.full(10, 0.1)), ("+/-_", np.full(4, 0.25))]
    return {
        sign: np.log([max(kind[k] * share, 1e-30) for kind in ORDINARY])
        for k, (signs, shares) in enumerate(groups) for sign, share in zip(signs, shares, strict=True)
    }


ORDINARY_SHARES = _ordinary_shares()


def _ordinary_tail(token: str, size: int) -> float:
    """Bound on the chance that a random token over ``size`` characters is as likely as ordinary text as this one.

    A likelihood ratio has mean 1 for random tokens, so it reaches x with a chance of at most 1 / x.
    """
    likely = np.sum([ORDINARY_SHARES[c] for c in token], axis=0)
    ratio = len(token) * math.log(size) + float(np.logaddexp.reduce(likely)) - math.log(len(ORDINARY))
    return math.exp(-min(max(ratio, 0.0), 600.0))


def randomness(token: str) -> float:
    """Chance of a random string of the token's encoding looking at least as orderly (0 to 1)."""
    token = token.rstrip("=")
    fitting = [(alphabet, parts) for _, alphabet, parts in ENCODINGS if set(token) <= set(alphabet)]
    if len(token) < 8 or not fitting:
        return 0.0
    alphabet, parts = fitting[0]
    codes, n = np.array([alphabet.index(c) for c in token]), len(token)
    shares = np.array([len(p) for p in parts]) / len(alphabet)
    chances = [
        _chi_squared_tail(np.bincount(codes, minlength=len(alphabet)), np.full(len(alphabet), 1 / len(alphabet))),
        _chi_squared_tail(np.array([sum(c in p for c in token) for p in parts]), shares),
    ]
    high = codes >= len(alphabet) // 2
    ups, downs = int(high.sum()), int((~high).sum())
    if not ups or not downs:
        return 0.0
    mean = 1 + 2 * ups * downs / n
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    chances.append(2 * _normal_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread))
    centred = codes - codes.mean()
    serial = float(centred[1:] @ centred[:-1]) / max(1e-9, float(centred @ centred))
    chances.append(2 * _normal_tail(abs(serial * n + 1) / math.sqrt(n)))
    chances.append(_ordinary_tail(token, len(alphabet)))
    return min(1.0, len(chances) * min(chances))


def level(chance: float) -> int:
    """Tenths of a decimal order by which a chance lies below 1, at most 300."""
    return min(300, int(-10 * math.log10(max(chance, 1e-30))))


def known_secrets(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of the known forms; ``tokens`` are the text's long tokens."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for start, end in tokens:
        for kind, form, least in ((1, ACCESS, 20), (2, HEX, 24)):
            found += [(m.start(), kind, m.end()) for m in form.finditer(text, start, end) if m.end() - m.start() >= least]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([(k, pa.int32()) for k in ("start", "kind", "end")]))),
        ("tokens", pa.list_(pa.struct([(k, pa.int32()) for k in ("start", "end", "lengths", "level")]))),
    ])
    for batch in batches:
        for row, data, offsets in text_buffers(batch.column(1)):
            starts, ends, first = run_bounds(IN_TOKEN[data], offsets)
            spans, tokens = [], []
            for k in range(len(offsets) - 1):
                raw = data[offsets[k] : offsets[k + 1]].tobytes()
                text = raw.decode()
                own = np.arange(first[k], first[k + 1])
                own = own[ends[own] - starts[own] >= TOKEN_LENGTH]
                places = []
                for a, b in zip(starts[own] - offsets[k], ends[own] - offsets[k], strict=True):
                    at = int(a) if len(text) == len(raw) else len(raw[:a].decode())
                    places.append((at, at + int(b - a)))
                known = known_secrets(text, places)
                spans.append([{"start": s, "kind": kind, "end": e} for s, kind, e in known])
                tokens.append([
                    {"start": a, "end": b, "lengths": int(np.searchsorted(LENGTHS, b - a, side="right")), "level": level(randomness(text[a:b]))}
                    for a, b in places if not any(s < b and a < e for s, _, e in known)
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(spans)), pa.array(spans, schema.field(1).type), pa.array(tokens, schema.field(2).type)], schema=schema
            )


def find_secrets(docs: DataFrame, discovery_rate: float = 0.01) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs`` (``doc_id``, ``text``; null counts as empty).

    ``spans`` lists ``start, kind, end`` by start, in code points with the end
    exclusive; ``kind`` is the place in ``KINDS``. Of the long tokens outside
    known forms, those that fail the tests of randomness are ordinary text; at
    most the share ``discovery_rate`` of these is expected to be random after
    all (Benjamini and Hochberg's rule on a fixed scale of levels, in each
    range of lengths), so the cut is stricter where more tokens are random. The
    others are added as kind ``random``.
    """
    text = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = store(text.mapInArrow(_scan, f"doc_id bigint, spans {SPANS}, tokens {TOKENS}"), "secret_spans")
    counts = scanned.select(F.explode("tokens").alias("t")).groupBy("t.lengths", "t.level").count().collect()
    failing = [level(0) + 1] * (len(LENGTHS) + 1)  # lowest level that fails, for each range of lengths
    for lengths in {row.lengths for row in counts}:
        own = sorted(((row.level, row["count"]) for row in counts if row.lengths == lengths), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        for at, n in own:
            so_far += n
            if total * 10 ** (-at / 10) <= discovery_rate * so_far:
                failing[lengths] = min(failing[lengths], at)
    limits = F.lit(failing)
    added = F.transform(
        F.filter("tokens", lambda t: t["level"] < F.get(limits, t["lengths"])),
        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")),
    )
    return scanned.select("doc_id", F.array_sort(F.concat("spans", added)).alias("spans"))
