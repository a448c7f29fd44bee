"""Identifiers by format against plain patterns, and learned ones; all people and numbers are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carepipe.llm import identifiers

SCHEMA = "doc_id bigint, text string, spans string, found string, row string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def fits(kind, text):
    digits = re.sub(r"\D", "", text)
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def by_patterns(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits(k, m[0])]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", "+", "1", "22", "255", "256", "4111111111111111", " ", "(", ")", "é", "\n", "1.2.3.4"]),
                max_size=25).map("".join))
def test_formats_equal_patterns(text):
    assert [f for f in identifiers.find_formats(text) if f[0]] == by_patterns(text)


@pytest.mark.parametrize("part", ["x", "1", "1 ", "@", "a@", "+1 ", "1.", "a.b@c ", "(", "+"])
def test_long_texts_take_linear_time(part):
    assert isinstance(identifiers.find_formats(part * 200_000), list)


def texts():
    known = [f"Dear team, please call me +44 20 7946 {i:04}." for i in range(6)]
    return known + [
        "Tomorrow please call me 555-0199 after lunch.",                        # learned from the cue "call me"
        "é Our desk: 555-0199. In the shop: ring Sam 555-0199, thanks.",          # found again, and a further cue
        "Later ring Sam 555-0142 or +44 20 7946 1111.", "Then ring Sam +44 20 7946 2222.", "ring Sam +44 20 7946 3333",
        "now ring Sam 555-0177", "Part number 777-1234 is sold out.",             # no cue
        "Part number 777-1235", "Part number 777-1236", "Part number +44 20 7946 9999", None, "", "no numbers here"]


def test_learned_identifiers(spark):
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts())], SCHEMA).repartition(3)
    found = {r.doc_id: r.spans for r in identifiers.find_identifiers(docs).collect()}
    learned = {(i, texts()[i][s.start:s.stop]) for i, spans in found.items() for s in spans if s.learned}
    assert learned == {(6, "555-0199"), (7, "555-0199"), (8, "555-0142"), (11, "555-0177")}
    assert sum(s.learned for s in found[7]) == 2
    for i, text in enumerate(texts()):
        assert [(s.kind, s.start, s.stop) for s in found[i] if not s.learned] == by_patterns(text or "")


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(i, texts()[0], None, None, None) for i in (1, 1, None, None)], SCHEMA)
    found = identifiers.find_identifiers(docs).collect()
    assert len(found) == 4 and all([s.kind for s in r.spans] == ["phone"] for r in found)
    assert identifiers.find_identifiers(spark.createDataFrame([], SCHEMA)).count() == 0
