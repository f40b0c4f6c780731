"""Compute kernels with no Spark built-in equivalent. They run on executors, over Arrow batches.

This module imports nothing from the package and is pickled by value with the tasks that use it, so
executors need NumPy and PyArrow but do not need this library installed.
"""

import json
import math
import re
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Characters with the Unicode White_Space property.
WHITE_SPACE = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)
LONE_SURROGATE = re.compile("[\ud800-\udfff]")

EXACT_KS_SAMPLE_LIMIT = 10_000
# To 12 decimal places, the p-value is 1 for scaled KS statistics below this range and 0 above it.
KS_CERTAIN_MATCH, KS_CERTAIN_DRIFT = 0.1, 4

DISTANCE_BLOCK_SIZE = 1 << 16


def standard_spelling(text: str | None) -> str | None:
    """Lowercase ``text``, strip accents, and trim and collapse whitespace. Return None if the result is empty."""
    decomposed = unicodedata.normalize("NFD", text or "")
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return WHITE_SPACE.sub(" ", unaccented.lower()).strip(" ") or None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_request_features(
    bodies: Sequence[bytes | None], features: Sequence[str]
) -> list[list[str | None] | None]:
    """Extract the string values of ``features`` from each JSON body's ``data`` object, or None if it has none."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant, parse_int=float)

    def parse_body(body: bytes | None) -> list[str | None] | None:
        try:
            request = decoder.decode((body or b"").decode())
        except (ValueError, RecursionError):
            return None
        data = request.get("data") if isinstance(request, dict) else None
        if not isinstance(data, dict):
            return None
        values = [
            value if isinstance(value, str) else None
            for value in map(data.get, features)
        ]
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        return (
            [text and LONE_SURROGATE.sub("\ufffd", text) for text in values]
            if b"\\u" in body
            else values
        )

    return [parse_body(body) for body in bodies]


def ks_p_value(statistic: float, n: int, m: int) -> float:
    """Return the two-sample Kolmogorov-Smirnov p-value of ``statistic`` for sample sizes ``n`` and ``m``.

    The result is rounded to 12 decimal places so that floating-point error cannot push a p-value of
    exactly 0.05 below that threshold.
    """
    scaled_statistic = statistic * math.sqrt(n * m / (n + m))
    if scaled_statistic > KS_CERTAIN_DRIFT:
        return 0.0
    if max(n, m) <= EXACT_KS_SAMPLE_LIMIT:
        p_value = 1 - _ks_exact_cdf(round(statistic * n * m), min(n, m), max(n, m))
    elif scaled_statistic < KS_CERTAIN_MATCH:
        p_value = 1.0
    else:
        p_value = 2 * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * (k * scaled_statistic) ** 2)
            for k in range(1, 101)
        )
    return max(0.0, round(p_value, 12))


def _ks_exact_cdf(bound: int, n: int, m: int) -> float:
    """Return the fraction of pooled-sample orderings where ``|i*m - j*n| < bound`` always holds (Hodges 1958).

    ``paths[j]`` counts the lattice paths through ``i`` values of one sample and ``j`` of the other. It
    is rescaled for each ``i`` to avoid overflow, since the exact counts have thousands of digits.
    """
    paths, log_factors = np.zeros(m + 1), []
    paths[0] = 1
    for i in range(n + 1):
        in_bounds_paths = paths[
            max(0, (i * m - bound) // n + 1) : (i * m + bound - 1) // n + 1
        ]
        total = in_bounds_paths.sum()
        if total == 0:
            return 0.0
        in_bounds_paths[:] = np.cumsum(in_bounds_paths) / total
        log_factors.append(math.log(total * i / (m + i)) if i else 0.0)
    return math.exp(math.fsum(log_factors))


def weighted_distance_sums(
    anchors: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of Euclidean distances from each anchor to ``points``.

    Squared distances are computed as a single matrix product, which is exact for integer coordinates.
    Anchors are processed in blocks so that the product fits in the CPU cache.
    """
    left = np.column_stack(
        [-2 * anchors, np.square(anchors).sum(axis=1), np.ones(len(anchors))]
    )
    right = np.column_stack(
        [points, np.ones(len(points)), np.square(points).sum(axis=1)]
    ).T.copy()
    sums = np.zeros(len(anchors))
    block_rows = max(1, DISTANCE_BLOCK_SIZE // max(1, len(points)))
    for start in range(0, len(anchors), block_rows):
        squared = left[start : start + block_rows] @ right
        sums[start : start + block_rows] = (
            np.sqrt(np.abs(squared, out=squared), out=squared) @ weights
        )
    return sums


cloudpickle.register_pickle_by_value(sys.modules[__name__])
