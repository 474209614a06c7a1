"""Test PII detection against Python regexes, and disclosure limits on a handcrafted corpus.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re

from mapstead.llm import reports
from mapstead.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    sample_folder,
    sample_texts,
    with_edge_case_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_luhn_valid(value):
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_identifiers(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_detected_identifiers_match_reference_regexes(spark):
    parts = "a", "@", "b.c", ".", ".", "_", " ", "-", "+1", "("
    parts += "1.2", "255", "256", "00", "😀", "4111", "1111"
    texts = ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(400)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000000000000001.2.3.4"]
    texts += [
        "😀 4111 1111-1111 1111, 4111111111111112, 4111 1111 1111 1111 1111",
        "7 " * 100_000,
    ]
    texts += [" ".join(f"é u{n % 3000}@x.org" for n in range(6_000))]
    rows, texts_by_id = with_edge_case_rows(texts)
    actual = collect_by_doc_id(sanitise(make_documents_df(spark, rows)))
    assert actual.keys() == texts_by_id.keys()
    for doc_id, row in actual.items():
        expected = reference_identifiers(texts_by_id[doc_id])
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.kind in REFERENCE_DETECTORS
        ] == expected
        assert (row.text != texts_by_id[doc_id]) == bool(expected)


def test_quasi_identifiers_are_generalised_or_redacted(spark, both_routes):
    padding = "the " * 40
    expected = {
        # "Marzipan" occurs only near this address, but "Mar" prefixes a common word; "Qyx" does not.
        "Write to Marzipan Qyxel at mq@x.org": "Write to Mar* [REMOVED] at [EMAIL]",
        f"\ufeffQyxel {padding}mq@x.org is Marzipan Qyxel": (
            f"\ufeff[REMOVED] {padding}[EMAIL] is Mar* [REMOVED]"
        ),
        "Zebulon is at 10.0.0.1": "Zebulon is at [IP]",
        f"Faraway {padding}+1 555 010 0199": f"Faraway {padding}[PHONE]",
        f"Faraway {padding}is +1 555 010 0199": f"Faraway {padding}is [PHONE]",
        "call +10.20.30.40 now": "call [PHONE] now",
    }
    expected |= {
        text: text
        for text in (f"Write to the Market, it is at n{n}" for n in range(60))
    }
    sanitised_df = sanitise(make_documents_df(spark, list(enumerate(expected))), "term")
    assert sanitised_df.columns == ["doc_id", "text", "term", "spans"]
    actual = [row.text for row in sorted(sanitised_df.collect())]
    assert actual == list(expected.values())


def test_redacts_terms_only_above_max_disclosure(spark):
    # The address is in 2 of 8 documents and in half of those with "Kim", disclosing 1 of 2 bits.
    texts = ["Kim k@x.org"] * 2 + ["Kim"] * 2 + ["other"] * 4
    for threshold, expected_text in (0.49, "[REMOVED] [EMAIL]"), (0.51, "Kim [EMAIL]"):
        sanitised_df = sanitise(
            make_documents_df(spark, list(enumerate(texts))),
            policy=SanitisationPolicy(max_disclosure=threshold),
        )
        assert [row.text for row in sorted(sanitised_df.collect())] == [
            expected_text
        ] * 2 + texts[2:]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_documents(spark):
    actual = collect_by_doc_id(reports.personal_data(spark, sample_folder()))
    texts = sample_texts()
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = reference_identifiers(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(formatted_spans)
