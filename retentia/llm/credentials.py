"""Detect credentials in text, including weak matches that occur near a complementary match.

Strong findings are always reported. Weak findings, such as a username, a host or a short password, are
too common to report alone, so they require a complementary finding nearby in the same paragraph:
an identifier or endpoint needs a secret, and a secret needs an identifier or endpoint. Only built-in
Spark functions are used, and only match offsets are shuffled, never the text.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
)

from retentia.errors import SettingsError
from retentia.llm.batches import text_or_empty
from retentia.runtime import store

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Detector:
    """A regex detection rule. Group 1 of ``pattern`` must end the match, and is a finding if at least ``min_length`` long."""

    kind: str
    role: str | None
    is_strong: bool
    pattern: str
    min_length: int = 1


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    Detector("access", IDENTIFIER, True, r"(AKIA[A-Z0-9]{14,})"),
    Detector("hex", SECRET, True, r"([0-9a-f]{16,})"),
    Detector(
        "password",
        SECRET,
        False,
        rf"""(?i:password|passwd|passphrase|pwd|secret|secret_access_key|token|api_?key){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
    ),
    Detector(
        "key",
        SECRET,
        False,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,39}[0-9])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/])",
    ),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i:user(?:_?name|_?id)?|login|(?:account|client|access_key)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{3,}})",
    ),
    Detector(
        "url", ENDPOINT, False, r"""(?<![a-z0-9+])([a-z][a-z0-9+]{1,15}://[^\s"'<>]+)"""
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]++\.[\w.:-]*\w)",
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_strong)

_PARAGRAPH_BREAK = Detector("break", None, False, r"(\n[\x20\t\r]*\n)")


def find_credentials(
    documents: DataFrame, reach: int = 256, *, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of each finding's ``start``, ``kind``, ``end``, ``role`` and ``is_linked``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then by
    ``DETECTORS`` order. Complementary findings are linked if they are at most ``reach`` characters apart.
    A weak finding with the same start as a strong one is dropped as a duplicate.

    By default, the span of an assignment covers only its value. With ``whole_matches``, a strong finding
    spans the full match, including the assigned name. This does not affect which findings are reported or linked.

    Every input row produces one output row, including duplicates and rows with a null id. Other columns
    are ignored. Null or empty text has no spans. Runtime is linear in the text length.
    """
    if reach < 1:
        raise SettingsError("reach must be positive.")
    texts = documents.select("doc_id", text_or_empty())
    scanned = store(
        texts.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            _matches().alias("matches"),
        )
    )
    findings = _with_link_flag(_locate_findings(scanned), reach)
    has_strong_at_start = F.max("is_strong").over(Window.partitionBy("row", "start"))
    reported = findings.withColumn("repeats_strong", has_strong_at_start).filter(
        "is_strong OR is_linked AND NOT repeats_strong"
    )
    if whole_matches:
        reported = reported.withColumn(
            "start", expr("if(is_strong, match_start, start)")
        )
    sorted_spans = array_sort(
        collect_list(struct("start", "detector", "kind", "end", "role", "is_linked"))
    )
    spans = reported.groupBy("row").agg(
        transform(sorted_spans, lambda span: span.dropFields("detector")).alias("spans")
    )
    return scanned.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _matches() -> Column:
    """Return all detector matches. Most texts have no strong or secret match, so a prefilter short-circuits them to null."""
    prefilter_detectors = (
        detector
        for detector in DETECTORS
        if detector.is_strong or detector.role == SECRET
    )
    is_candidate = reduce(
        operator.or_,
        (col("text").rlike(detector.pattern) for detector in prefilter_detectors),
    )
    per_detector = (
        _extract_matches(index, detector)
        for index, detector in enumerate((*DETECTORS, _PARAGRAPH_BREAK))
    )
    return when(is_candidate, concat(*per_detector))


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Extract a detector's matches. Spark returns no match offsets, so ``advance`` holds the distance between match ends."""
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, 1).alias("finding"),
    )
    return transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment, ordinal: struct(
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.role).cast("string").alias("role"),
            lit(detector.is_strong).alias("is_strong"),
            lit(detector.min_length).alias("min_length"),
            ordinal.alias("ordinal"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole"]).alias("match_length"),
            length(segment["finding"]).alias("length"),
        ),
    )


def _locate_findings(scanned: DataFrame) -> DataFrame:
    """Return one row per finding, with ``start``, ``end``, ``match_start`` and the paragraph index as ``scope``."""
    end = F.sum("advance").over(
        Window.partitionBy("row", "detector").orderBy("ordinal")
    )
    paragraph_index = count_if(col("role").isNull()).over(
        Window.partitionBy("row").orderBy("start")
    )
    return (
        scanned.filter(col("matches").isNotNull())
        .repartition("row")
        .select("row", inline("matches"))
        .withColumn("end", end)
        .filter("length >= min_length")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("scope", paragraph_index)
        .filter(col("role").isNotNull())
        .select(
            "row",
            "scope",
            "detector",
            "kind",
            "role",
            "is_strong",
            "start",
            "end",
            "match_start",
        )
    )


def _with_link_flag(findings: DataFrame, reach: int) -> DataFrame:
    """Add ``is_linked`` using a binned interval join that avoids enumerating pairs of findings.

    Offsets are split into bins of ``reach`` characters, and each side is aggregated to its minimum start
    and maximum end per bin. A finding's search window is wider than a bin, so it overlaps a finding in
    that bin if and only if it overlaps the aggregated range.
    """

    def explode_bins(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / reach), floor(high / reach)))

    start = col("start")
    end = col("end")
    is_secret = col("role") == SECRET
    join_keys = ["row", "scope", "cell", "of_secrets"]
    binned = findings.withColumn("cell", explode_bins(start, end)).withColumn(
        "of_secrets", is_secret
    )
    bin_bounds = binned.groupBy(*join_keys).agg(
        F.min(start).alias("first_start"), F.max(end).alias("last_end")
    )
    probes = findings.withColumn(
        "cell", explode_bins(start - reach, end + reach)
    ).withColumn("of_secrets", ~is_secret)
    overlaps = (col("first_start") <= end + reach) & (col("last_end") >= start - reach)
    return (
        probes.join(bin_bounds, join_keys, "left")
        .groupBy(*findings.columns)
        .agg((count_if(overlaps) > 0).alias("is_linked"))
    )
