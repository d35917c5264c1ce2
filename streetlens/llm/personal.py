"""Personal data in text: e-mail addresses, IP addresses, card numbers and phone numbers.

Plain identifiers are found as written.  A chain of transducers then undoes
common disguises (look-alike characters, invisible characters, spelled digits,
``at`` and ``dot`` in place of signs), the same detectors run over the
normalised text, and every hit is mapped back to the characters it came from.

Results for odd input: a null or empty text has no spans; repeated rows each get
their own result; an empty table gives an empty one; columns other than the two named
ones are passed over.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from streetlens.llm.domains import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The number patterns also match shorter runs, so that a run which fails is passed over once.
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, position of the kind in KINDS, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (done := domain.end())
        at = text.find("@", max(done, at + 1))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in _DOTTED.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written, leftmost and without overlap within a kind."""
    finders = (_emails, _addresses, _cards, _phones)
    return sorted((s, k, e) for k, find in enumerate(finders) for s, e in find(text))


# -- disguises -----------------------------------------------------------------

# Letters of other scripts that look like Latin ones.
_LOOKALIKES = dict(
    zip(
        "аеорсухіјѕԁһԛԝοανικρτυχ" "АВЕКМНОРСТУХІЈЅԚԜ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeopcyxijsdhqwoavikptux" "ABEKMHOPCTYXIJSQW" "ABEZHIKMNOPTYX",
        strict=True,
    )
)
_SPELLED = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())}
# What stands before "at" in prose that goes on with the name of a site.
_PROSE = frozenset(
    """a about again all and are available back be book buy call check contact details download email find found free go here hosted
    information is it join learn live located look looked looking mail me meet more now official online or order out page pages posted
    published read register reach see shop site sign sold stay support that the them there this today up us visit was web website work
    working works you""".split()
)
# Those of them that also name mailboxes.
_MAILBOXES = frozenset("book contact details email find information join learn mail me official online order register shop support us web work".split())
_CUE = re.compile(r"\b(?:e-?mails?|mail(?:ed|ing|s)?|write|wrote|ask|contact|reach|address|send|sent|cc|reply|message)\b", re.I)
_CUE_WITHIN = 40  # characters before the address
_INVISIBLE = r"\u00ad\u200b-\u200d\u2060\ufeff"
_OTHER_DIGITS = (0x0660, 0x06F0, 0x0966)  # zero in Arabic, Persian and Devanagari
_FOREIGN = re.compile(f"[{_INVISIBLE}\uff01-\uff5e{''.join(f'{chr(z)}-{chr(z + 9)}' for z in _OTHER_DIGITS)}{''.join(_LOOKALIKES)}]")
_SAME_LENGTH = (
    {ord(a): b for a, b in _LOOKALIKES.items()}
    | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    | {zero + n: str(n) for zero in _OTHER_DIGITS for n in range(10)}
)
_DIGIT = f"(?:{'|'.join(_SPELLED)})"
_TOKEN = re.compile(
    rf"""(?P<none>[{_INVISIBLE}]+)
    |(?P<at>\s{{0,3}}[\[({{<]\s{{0,3}}(?:at|@)\s{{0,3}}[\])}}>]\s{{0,3}}
        |(?<=\w)\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}(?:\s{{1,3}}dot\s|\s{{0,3}}[\[({{<]\s{{0,3}}(?:dot|\.)\s{{0,3}}[\])}}>]|\.[a-z0-9])))
    |(?P<dot>\s{{0,3}}[\[({{<]\s{{0,3}}(?:dot|\.)\s{{0,3}}[\])}}>]\s{{0,3}}|(?<=\w)\s{{1,3}}dot\s{{1,3}}(?=\w))
    |(?P<plus>\bplus\s{{1,3}}(?=[0-9]|{_DIGIT}\b))
    |\b(?P<digit>{_DIGIT})\b(?:[\s-]{{1,3}}(?={_DIGIT}\b))?""",
    re.I | re.X,
)
_SIGNS = {"none": "", "at": "@", "dot": ".", "plus": "+"}


def normalise(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]], Callable[[int, int], bool]] | None:
    """Undo disguises: the new text, a map from its spans to spans of the old, and a test whether a span changed.

    None where the text holds nothing that looks disguised.
    """
    foreign = not text.isascii() and _FOREIGN.search(text)
    same = text.translate(_SAME_LENGTH) if foreign else text
    out, size, done = [], 0, 0
    # Each rewritten token: where it is now, its length there, and where it was.
    new_at, width, old_at, old_end = [0], [0], [0], [0]
    for m in _TOKEN.finditer(same):
        sign = _SPELLED[m["digit"].lower()] if m["digit"] else _SIGNS[m.lastgroup]
        out += same[done : m.start()], sign
        size += m.start() - done
        new_at.append(size)
        width.append(len(sign))
        old_at.append(m.start())
        old_end.append(m.end())
        size += len(sign)
        done = m.end()
    if not foreign and not done:
        return None
    out.append(same[done:])

    def source(position: int) -> tuple[int, int]:
        i = bisect_right(new_at, position) - 1
        past = position - new_at[i] - width[i]
        return (old_at[i], old_end[i]) if past < 0 else (old_end[i] + past, old_end[i] + past + 1)

    def back(start: int, end: int) -> tuple[int, int]:
        return source(start)[0], source(end - 1)[1]

    def changed(start: int, end: int) -> bool:
        a, b = back(start, end)
        return text[a:b] != new[start:end]

    new = "".join(out)
    return new, back, changed


def _reads_as_prose(text: str, start: int, end: int, address: str) -> bool:
    """Whether an address with blanks is rather a sentence with "at" or "dot"; brackets around a sign show that it is none.

    Who spells out the dot means an address, unless a word like "looked" comes before
    "at".  With a plain dot, "lunch at noodle.bar" looks like one too, so a word such as
    "mail" or "ask" must stand shortly before.
    """
    written = text[start:end]
    if not re.search(r"\s", written) or re.search(r"[\[({<]", written):
        return False
    if address.rpartition(".")[2].lower() not in TOP_LEVEL:
        return True
    if "@" in written:
        return False
    before = address.partition("@")[0].lower()
    if re.search(r"\sdot\s", written, re.I):
        return before in _PROSE - _MAILBOXES
    return before in _PROSE or not _CUE.search(text, max(0, start - _CUE_WITHIN), start)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are undone, as spans of the text as written."""
    if not (found := normalise(text)):
        return []
    new, back, changed = found
    spans = []
    for start, kind, end in plain_spans(new):
        word_before = start and new[start - 1].isalnum()
        if word_before or new[end : end + 1].isalnum() or not changed(start, end):
            continue
        a, b = back(start, end)
        if kind == 0 and _reads_as_prose(text, a, b, new[start:end]):
            continue
        if not any(k == kind and s <= a and b <= e for s, k, e in plain):
            spans.append((a, kind, b))
    return spans


def personal_data(rows: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data per row: the id, ``plain`` and ``disguised``.

    Both are arrays of (start, kind, end) in code points, end exclusive, sorted by
    start and then by the order of ``KINDS``.  One pass, without a shuffle.
    """
    span = "array<struct<start:int,kind:string,end:int>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            plain = [plain_spans(t) for t in texts]
            more = [disguised_spans(t, p) for t, p in zip(texts, plain, strict=True)]
            found = [pa.array(map(named, x), kind) for x in (plain, more)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], [doc_id, "plain", "disguised"])

    id_type = rows.schema[doc_id].dataType.simpleString()
    return rows.select(doc_id, text).mapInArrow(scan, f"`{doc_id}` {id_type}, plain {span}, disguised {span}")
