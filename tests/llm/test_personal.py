import re

import pytest

from streetlens.llm.personal import KINDS, disguised_spans, normalise, personal_data, plain_spans
from tests.llm.samples import odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented identifiers, some of them broken on purpose.
TEXTS = [
    "write to a.b+c@mail1.example.com%d@e.f or x@y@z.example",
    "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 007.1.2.3 9.9.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 1  2 3",
    "+1 (555) 555-7713 +44.20 +123456789012345678 +1((((",
    "@@@a@b a@b.c@d.e é@x.yz 1.1.1.1@1.1.1.1",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 10 <= len(digits) <= 15,
            }[kind]():
                spans.append((m.start(), order, m.end()))
    return sorted(spans)


@pytest.mark.parametrize("text", TEXTS)
def test_plain_spans_follow_the_patterns(text):
    assert plain_spans(text) == expected(text)


def test_random_strings_follow_the_patterns():
    import random

    draw = random.Random(5)
    for _ in range(4000):
        text = "".join(draw.choice("12345 .-+()@aB%é") for _ in range(draw.randrange(40)))
        assert plain_spans(text) == expected(text), text


@pytest.mark.parametrize(
    ("text", "hidden"),
    [
        ("ask jane [at] example [dot] com now", "jane [at] example [dot] com"),
        ("ask jane at example dot com now", "jane at example dot com"),
        ("ask jane(at)example.com, please", "jane(at)example.com"),
        ("ask jаne＠example.com now", "jаne＠example.com"),  # a Cyrillic letter and a wide sign
        ("ask ja​ne@exa​mple.com now", "ja​ne@exa​mple.com"),
        ("host one nine two dot one six eight dot one dot one up", "one nine two dot one six eight dot one dot one"),
        ("call plus one five five five five five five seven seven one three today", "plus one five five five five five five seven seven one three"),
        ("call +１ 555 555 ７７13 today", "+１ 555 555 ７７13"),
    ],
)
def test_disguised_identifiers_map_back_to_the_text(text, hidden):
    found = disguised_spans(text, [])
    assert [text[a:b] for a, _, b in found] == [hidden]


# Invented addresses whose last part also reads as a plain one.
@pytest.mark.parametrize("hidden", ["j\u0430ne@example.com", "jane [dot] doe@example.com"])
def test_partly_plain_identifiers_are_found_whole(hidden):
    text = f"ask {hidden} now"
    plain = plain_spans(text)
    assert len(plain) == 1
    assert [text[a:b] for a, _, b in disguised_spans(text, plain)] == [hidden]


# Invented numbers; none has a sign of disguise but the spelled parts.
@pytest.mark.parametrize("hidden", ["plus 1 555 555 7713", "+1 555 five five 7713 12", "+1 555 555 seven\nseven\none\nthree"])
def test_numbers_do_not_hang_on_other_words(hidden):
    for text in (f"call {hidden}, please", f"call {hidden}, please. A dot here"):
        assert hidden in [text[a:b] for a, _, b in disguised_spans(text, plain_spans(text))]


# Invented addresses; the last one is written with Greek and Cyrillic capitals.
@pytest.mark.parametrize(
    "hidden",
    ["jan [at] voorbeeld [dot] nl", "jan at voorbeeld dot nl", "jan (at) host (dot) internal", "jan at example.com", "jan at example [dot] com", "J\u0391N@EX\u0410MPLE.COM"],
)
def test_addresses_under_any_domain(hidden):
    text = f"ask {hidden}, please"
    assert [text[a:b] for a, _, b in disguised_spans(text, [])] == [hidden]


# Invented addresses of roles.
@pytest.mark.parametrize("name", ["support", "contact", "me", "sales"])
def test_role_addresses_with_a_spelled_dot(name):
    text = f"questions go to {name} at example dot com, please"
    assert [text[a:b] for a, _, b in disguised_spans(text, [])] == [f"{name} at example dot com"]


@pytest.mark.parametrize("text", ["lunch at noodle.bar", "prices at amazon.com", "staff at target.com", "read more at example.com today", "visit us at example.com", "we looked at red dot in the sky", "meet jan at noon.Then go"])
def test_sites_in_prose_are_no_addresses(text):
    assert disguised_spans(text, plain_spans(text)) == []


@pytest.mark.parametrize("text", ["we looked at the dot on the map", "one two three four", "meet at noon. Then (at) last", "привет всем"])
def test_prose_is_left_alone(text):
    assert disguised_spans(text, plain_spans(text)) == []


def test_normalised_characters_map_to_their_source():
    text = "a [at] b​c dot one two"
    new, back, _ = normalise(text)
    assert new == "a@bc.12"
    assert [text[slice(*back(i, i + 1))] for i in range(len(new))] == ["a", " [at] ", "b", "c", " dot ", "one ", "two"]


def test_odd_rows(spark):
    rows = personal_data(odd_documents(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS) + 6
    by_id = {r.doc_id: [(s.start, KINDS.index(s.kind), s.end) for s in r.plain] for r in rows}
    assert by_id == {i + 1: expected(t) for i, t in enumerate(TEXTS)} | {None: []} | {len(TEXTS) + i: [] for i in range(1, 5)}
