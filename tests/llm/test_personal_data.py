"""Spans of personal data against Python's regular expressions.  All names and numbers are made up."""

from __future__ import annotations

import random
import re

from emberlog.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def _search(text, kind):
    return [m.span() for m in re.finditer(PATTERNS[kind], text or "") if _holds(kind, m[0])]


def test_equals_python_patterns(documents):
    rng = random.Random(5)
    parts = ["a@b.c", "x.y@z-1.org", "@", ".", "..", "1.2.3.4", "255.0.0.1", "256.1.1.1", "001.02.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 123-4567", "+1", "7", " ", " ", "-", "é", "🙂", "\n", "word", "0000000000000000", "+12345678901234567", "%", "٣"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 12)))) for i in range(600)]
    rows += [(700, None), (701, ""), (702, "7" * 60_000), (703, "a" * 60_000 + "@"), (704, "1." * 20_000), (705, "a@b" + ".c" * 20_000), (706, "+1" + " " * 30_000 + "2"), (707, "1 " * 20_000)]
    got = {r.doc_id: r for r in find_personal_data(documents(rows)).collect()}
    for i, text in rows:
        for kind in PATTERNS:
            assert [(s.start, s.end) for s in got[i][kind]] == _search(text, kind), (text or "")[:200]


def test_checks_and_context(documents):
    rows = [
        (1, "Account: GB82 WEST 1234 5698 7654 32 today"), (2, "Account: GB83 WEST 1234 5698 7654 32 today"),
        (3, "my SSN is 123-45-6789"), (4, "part no. 123-45-6789"), (5, "SSN 000-45-6789"),
    ]
    got = {r.doc_id: (len(r.iban), len(r.ssn)) for r in find_personal_data(documents(rows)).collect()}
    assert got == {1: (1, 0), 2: (0, 0), 3: (0, 1), 4: (0, 0), 5: (0, 0)}


def test_no_documents(documents):
    assert find_personal_data(documents([])).count() == 0
