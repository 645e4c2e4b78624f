"""Secrets of known formats against Python's regular expressions, also in texts with very many of them."""

import random
import re

from lakeward.llm import secret_scan

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def _known(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return sorted(found)


def _masked(text, spans):
    out, at = "", 0
    for start, _, end in spans:
        if end > at:
            out, at = out + text[at : max(at, start)] + "[secret]", end
    return out + text[at:]


def _made_up_text(rng, n):
    """Words and credentials, all made up for the test; some lie inside others."""
    def hexes(k):
        return "".join(rng.choices("0123456789abcdef", k=k))

    kinds = [
        lambda: f"password={hexes(8)}", lambda: f"token: '{hexes(30)}'", lambda: hexes(rng.randrange(20, 40)), lambda: "secret=ab",
        lambda: "AKIA" + "".join(rng.choices("ABCXYZ0189", k=rng.randrange(12, 24))), lambda: "é𝒳 word", lambda: "api_key=AKIA" + "Z9" * 9,
        lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=32)), lambda: "\n", lambda: "=" * 24,
    ]
    return " ".join(rng.choice(kinds)() for _ in range(n))


def test_spans_and_masks_equal_regular_expressions(spark):
    rng = random.Random(7)
    texts = [_made_up_text(rng, n) for n in (0, 1, 2, 5, 20, 100, 255, 256, 257, 600, 3000)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    masks = {r.doc_id: r.text for r in secret_scan.without_secrets(docs).collect()}
    for row in secret_scan.find_secrets(docs).collect():
        text, spans = texts[row.doc_id], [tuple(s) for s in row.spans]
        assert [s for s in spans if s[1] < 3] == _known(text)
        random_ones = [s for s in spans if s[1] == 3]
        assert all(re.fullmatch(r"[A-Za-z0-9+/_=-]{20,}", text[a:b]) for a, _, b in random_ones)
        assert not any(a < end and start < b for a, _, b in random_ones for start, _, end in _known(text))
        assert masks[row.doc_id] == _masked(text, spans)
