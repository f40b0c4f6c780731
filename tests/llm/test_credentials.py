"""Tests for credential scanning against a Python regex reference. All keys and passwords are fake."""

import random
import re

from retentia.llm.credentials import DETECTORS, SECRET, find_credentials
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
LONG_KEY = "Example9" * 5
FRAGMENTS = [
    *(
        ACCESS_ID,
        "AKIASHORT",
        LONG_KEY,
        "0123456789abcdef",
        "abcdef0123",
        "😀",
        "é",
        " ",
        "\n",
        "\n \n",
        "x" * 25,
    ),
    *(
        'TOKEN": "0123456789abcdef01"',
        "Api_Key = not.a-real/one",
        "secret=token=short",
        "pwd=made#up",
        "passwd:",
    ),
    *("user=nobody", "host: db.example.com", "https://example.com/a", " "),
]


def brute_force_spans(text: str, max_distance: int) -> list[tuple]:
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    candidates = [
        (
            *match.span(1),
            sum(offset <= match.start(1) for offset in paragraph_breaks),
            detector,
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.min_length
    ]
    strong_starts = {
        start for start, _, _, detector in candidates if detector.is_strong
    }
    spans = []
    for start, end, paragraph, detector in sorted(
        candidates, key=lambda candidate: candidate[0]
    ):
        is_linked = any(
            other_paragraph == paragraph
            and (other_detector.role == SECRET) != (detector.role == SECRET)
            for other_start, other_end, other_paragraph, other_detector in candidates
            if other_start <= end + max_distance and other_end >= start - max_distance
        )
        if detector.is_strong or (is_linked and start not in strong_starts):
            spans.append((start, detector.kind, end, detector.role, is_linked))
    return spans


def test_spans_match_brute_force_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=10),
        (10, texts[0]),
        (None, texts[1]),
        (500, " ".join(texts[:150])),
    ]
    actual = find_credentials(documents(spark, rows), reach=20).collect()
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows((doc_id, brute_force_spans(text or "", 20)) for doc_id, text in rows)


def test_weak_matches_require_nearby_counterpart_in_same_paragraph(spark):
    cases = {
        f"{ACCESS_ID} {LONG_KEY}": ["access", "key"],
        f"{ACCESS_ID}\n\n{LONG_KEY}": ["access"],
        f"{ACCESS_ID}{' ' * 256}{LONG_KEY}": ["access", "key"],
        f"{ACCESS_ID}{' ' * 257}{LONG_KEY}": ["access"],
        "host=db.example.com user=nobody pwd=madeup": ["host", "account", "password"],
        "host=db.example.com user=nobody": [],
        f"pwd=madeup {LONG_KEY}": [],
        "token=0123456789abcdef": ["assign", "hex"],
    }
    actual = (
        find_credentials(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in actual] == list(cases.values())


def test_whole_matches_only_changes_start_offset_of_strong_assignments(spark):
    texts = [
        "user=nobody token=not-a-real-token pwd=madeup",
        f"user=nobody{' ' * 25}token=not-a-real-token",
    ]
    result_df = find_credentials(
        documents(spark, list(enumerate(texts))), reach=30, whole_matches=True
    )
    assert [
        [(span.kind, span.start, span.is_linked) for span in spans]
        for _, spans in sorted(result_df.collect())
    ] == [
        [("account", 5, True), ("assign", 12, True), ("password", 39, True)],
        [("assign", 36, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(documents(spark, [])).count() == 0
