"""Test format- and context-based PII detection. All addresses, numbers and credentials are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    read_stored_rows,
)
from tillroll.llm import queries
from tillroll.llm.identifiers import (
    KINDS,
    find_candidate_spans,
    find_filler_spans,
    find_verified_spans,
)
from tillroll.llm.personal_data import CUES, PersonalDataSearch, redact

TEXT_FRAGMENTS = [
    "a",
    "@",
    "@b.c",
    ".",
    "+",
    "+1",
    " ",
    "-",
    "(",
    "é",
    "1.2",
    "255",
    "256",
    "007",
    "4111111111111111",
    "٣",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_scans_match_reference_regexes(text):
    assert find_verified_spans(text) == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "a@", " @a.b", "+1", "+1 (", "0" * 5000 + "."],
    ids=range(8),
)
def test_scans_avoid_quadratic_time_on_repetitive_input(unit):
    text = unit * (300_000 // len(unit))
    start_time = time.process_time()
    find_verified_spans(text)
    list(find_candidate_spans(text))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "unit",
    ["a", "a.", "1 ", "a=", "=“", "token ", "token=", "token '", ": "],
    ids=range(9),
)
def test_find_filler_spans_avoids_quadratic_time(unit):
    start_time = time.process_time()
    list(find_filler_spans(unit * (300_000 // len(unit)), CUES))
    assert time.process_time() - start_time < 5


def test_redacts_cued_learned_and_known_values_in_any_format(spark):
    # These credentials, names and numbers are synthetic test data.
    cases = {
        "password=hunter2": "password=[IDENTIFIER]",
        "é password=correcthorse.": "é password=[IDENTIFIER].",
        '{"API_KEY": "two plain words"}': '{"API_KEY": "[IDENTIFIER]"}',
        "user=ada&passwd=abc123!x$y": "user=ada&passwd=[IDENTIFIER]",
        "ssn 123 45 6789 on file": "ssn [IDENTIFIER] on file",
        "IBAN GB00 TEST 1234 5698 7654 32, thanks": "IBAN [IDENTIFIER], thanks",
        "token=ada@mail.example/secret": "token=[EMAIL]/[IDENTIFIER]",
        "😀 try hunter2 or correcthorse, not correcthorses": "😀 try [IDENTIFIER] or [IDENTIFIER], not correcthorses",
        "it was 123 45 6789": "it was [IDENTIFIER]",
        "token: the": "token: [IDENTIFIER]",
        "the password policy of the firm, the 12 and the 34": "the password policy of the firm, the 12 and the 34",
        "reach me 55 01 now": "reach me [IDENTIFIER] now",
        "signed by Q-7781": "signed by [IDENTIFIER]",
    }
    names = ["Zoë Nobody", "x1", "#swordfish"]
    cases |= {f"signed by {name}": "signed by [IDENTIFIER]" for name in names}
    cases |= {f"reach me user{n}@mail.example": "reach me [EMAIL]" for n in range(3)}
    known_df = make_df(spark, [(name,) for name in [*names, ""]], "text string")
    redacted = (
        redact(documents(spark, list(enumerate(cases))), known=known_df)
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(redacted) == list(enumerate(cases.values()))


def test_pattern_bootstrapping_finds_identifiers_two_hops_from_seeds(spark):
    emails = [f"user{n}@mail.example" for n in range(20)]
    handles = [f"handle-{n}{n}" for n in range(5)]
    phrases = [f"reach me {value}" for value in emails + handles]
    phrases += [f"member code {value}" for value in [*handles, "MC-7781"]]
    phrases += ["MC-7781", "order 123456", "see the 654321"]
    phrases += [f"see the {value}" for value in emails] + ["see the sea"] * 100
    phrases += [f"B-{n}{n}{n}{n} holds badge" for n in range(4)]
    rows = [
        (n, f"é {random_text(n, 3)} {phrase} {random_text(n + 1000, 3)}")
        for n, phrase in enumerate(phrases)
    ]
    known_df = make_df(
        spark, [("B-0000",), ("B-1111",), ("B-2222",), (None,)], "text string"
    )

    search = PersonalDataSearch(documents(spark, rows), known=known_df)
    spans = search.spans().selectExpr("doc_id", "inline(spans)").collect()
    actual = [(kind, rows[doc_id][1][start:end]) for doc_id, kind, start, end in spans]
    expected_identifiers = [*handles, "MC-7781"] * 2 + [
        "B-0000",
        "B-1111",
        "B-2222",
        "B-3333",
    ]
    assert to_multiset(actual) == to_multiset(
        ("email" if "@" in value else "identifier", value)
        for value in emails * 2 + expected_identifiers
    )
    learned_patterns = {row.pattern for row in search.patterns.collect()}
    assert learned_patterns == {
        "reach me _",
        "me _",
        "member code _",
        "code _",
        "_ holds badge",
    }


def test_redaction_changes_only_detected_spans(large_scale):
    cases = {
        "😀 to ada@mail.example, from 10.0.0.255 not 10.0.0.256": "😀 to [EMAIL], from [IP] not 10.0.0.256",
        "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
        "root@10.0.0.1": "[EMAIL]",
        "+1 (555) 555-0100 4012888888881881": "[IDENTIFIER] [IDENTIFIER]",
        'password=hunter22, token = "a1b2c3d4" and a password policy': (
            'password=[IDENTIFIER], token = "[IDENTIFIER]" and a password policy'
        ),
        f"{LONG_TEXT} +1 (555) 555-0199": f"{LONG_TEXT} [PHONE]",
    }
    doc_ids = [None, 1, 1, 2, 3, 4]
    docs_df = documents(large_scale, [*zip(doc_ids, cases)] * 2 + EDGE_CASE_ROWS)
    assert to_multiset(
        redact(docs_df).select("doc_id", "text").collect()
    ) == to_multiset([*zip(doc_ids, cases.values())] * 2 + EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "no digit")]], ids=["no rows", "no candidates"]
)
def test_input_without_pii_has_no_spans(spark, rows):
    actual = (
        PersonalDataSearch(documents(spark, rows))
        .spans()
        .select("doc_id", "spans")
        .collect()
    )
    assert sorted(actual) == [(doc_id, []) for doc_id, _ in rows]


def test_query_matches_brute_force(spark, data_root):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(
            spark, str(data_root / "sf0.01")
        ).collect()
    }
    for doc_id, text in read_stored_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        spans = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        assert results_by_id[doc_id][1:6] == (
            *counts,
            brute_force.sha256(serialized_spans),
        )
        assert results_by_id[doc_id].spans.startswith(serialized_spans)
