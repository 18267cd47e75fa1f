"""Test PII spans against Python regexes. All addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

from shelftally.llm import queries
from shelftally.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    assert_column_conflicts_handled,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import get_physical_plan

CARD_NUMBER = "4111111111111111"
SECRET_KEY = "9f86d081884c7d659a2feaa0c55ad015"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    values = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(values) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[list[str]]:
    return [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m.group())
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]


def collect_detections(spark, *texts: str) -> list[list[tuple]]:
    rows = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (kind, row.text[start:end], score)
            for kind, start, end, score in row.personal_data
        ]
        for row in rows
    ]


def collect_redacted_texts(spark, *texts: str | None) -> list[str | None]:
    redacted_df = redact_personal_data(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [row.text for row in redacted_df.collect()]


def test_spans_match_reference_regexes_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"@@..  --+_()a01😀\n",
        "b.c",
        "a@b.c",
        "255",
        "256",
        "007.",
        "1.2.",
        "+44 20",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    rows = [
        *enumerate([*texts, "a@b.c_d@e.f", "1.1.1.00000000000000000001"]),
        *edge_case_rows(),
    ]
    result_df = queries.personal_data_spans(spark, write_documents(tmp_path, rows))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    for actual, (doc_id, text) in zip(result_df.collect(), rows, strict=True):
        spans = reference_spans(text or "")
        serialized = ",".join(sum(spans, []))
        assert actual[:6] == (
            doc_id,
            *map(len, spans),
            sha256(serialized.encode()).hexdigest(),
        ), text
        assert actual.spans.startswith(serialized)


def test_iban_and_card_detection_requires_valid_checksum(spark):
    iban = "GB82 WEST 1234 5698 7654 32"
    assert collect_detections(
        spark, f"{iban} NOW", iban.replace("82", "83"), f"{CARD_NUMBER[:-1]}2"
    ) == [
        [("iban", iban, 0.85)],
        [],
        [],
    ]


def test_context_words_adjust_score(spark):
    contexts = ["Card: {}", "discard {}", "order {}", "order by {} visa"]
    cards = collect_detections(
        spark, *(context.format(CARD_NUMBER) for context in contexts)
    )
    assert [spans[0][2] for spans in cards] == [1.0, 0.65, 0.3, 1.0]
    assert collect_detections(
        spark, f'api_key = "{SECRET_KEY}"', SECRET_KEY, "SSN 123-45-6789", "123-45-6789"
    ) == [
        [("secret", SECRET_KEY, 0.65)],
        [],
        [("ssn", "123-45-6789", 0.75)],
        [],
    ]


def test_detects_adjacent_numbers_separately(spark):
    text = f"+1 (202) 555-0147 192.0.2.17 {CARD_NUMBER}"
    assert collect_redacted_texts(spark, text) == ["<TELEPHONE> <IP> <PAN>"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"﻿😀 {CARD_NUMBER}@192.0.2.1﻿ é a@b.example", "nothing here", "", None]
    assert collect_redacted_texts(spark, *texts) == [
        "﻿😀 <EMAIL>﻿ é <EMAIL>",
        *texts[1:],
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    runs = f"{'a' * 300_000} @ {'1 ' * 100_000}.{'2' * 300_000}.3 +{'4' * 100_000}"
    assert collect_redacted_texts(
        spark, runs, f"x@y{'.z' * 100_000}", "é a@b.example " * 30_000
    ) == [
        runs,
        "<EMAIL>",
        "é <EMAIL> " * 30_000,
    ]


def test_handles_column_conflicts_and_empty_input(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, CARD_NUMBER)]), "personal_data", "kind", "start"
    )
    assert_column_conflicts_handled(find_personal_data(df), "personal_data")
    assert_column_conflicts_handled(redact_personal_data(df))
    assert find_personal_data(documents(spark, [])).collect() == []
