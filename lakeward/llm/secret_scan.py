"""Find credentials in texts: known formats, and strings that look random.

Everything is a Spark SQL expression. Known formats are regular expressions.
Other long tokens go through a battery of randomness tests for the encoding
they seem to use: chi-squared for even use of the alphabet, runs above and
below its middle, and correlation of neighbours. Text fails such tests and a
key does not. Which p-values count as failures is settled for each length by
false-discovery control over the whole corpus, since short strings give the
tests less to go by.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.tables import hex_digest, staged

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
# An encoded token of 20 characters ends in at most six of padding (base32). With fewer others it is a line or a heading.
LEAST_ENCODED = 14

BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX_ALPHABET = "0123456789abcdef"

# Of the tokens dismissed as text, at most this share may have been random after all.
FALSE_DISMISSALS = 0.01
_BINS = 400  # of -8 ln(p): p-values down to exp(-50)


_PIECE = 256
_SPAN = "struct<start: int, end: int, match: string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def _pieces(items: Column) -> Column:
    """The array cut into arrays of _PIECE items; at least one, which may be empty."""
    last = F.greatest(F.lit(0), F.floor((F.size(items) - 1) / _PIECE)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * _PIECE + 1, F.lit(_PIECE)))


def _in_turn(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` gives for each item, as an array of ``kind``; each item also gets the state that the one before left.

    Appending copies an array, so results are gathered in pieces of _PIECE items
    first. A text with very many matches then costs little more for each of them.
    """
    none, no_pieces = F.expr(f"CAST(array() AS array<{kind}>)"), F.expr(f"CAST(array() AS array<array<{kind}>>)")

    def add(seen: Column, item: Column) -> Column:
        state, result = step(seen["state"], item)
        return F.struct(state.alias("state"), F.concat(seen["done"], F.array(result)).alias("done"))

    def add_piece(seen: Column, piece: Column) -> Column:
        worked = F.aggregate(piece, F.struct(seen["state"].alias("state"), none.alias("done")), add)
        return _bound(worked, lambda w: F.struct(w["state"].alias("state"), F.concat(seen["done"], F.array(w["done"])).alias("done")))

    return F.flatten(F.aggregate(_bound(items, _pieces), F.struct(first.alias("state"), no_pieces.alias("done")), add_piece)["done"])


def _found(text: Column, pattern: str) -> Column:
    """All matches with their places: array<struct<start, end, match>>, in code points, end exclusive.

    The pieces between matches come from the same expression, so summing the
    lengths of pieces and matches gives the places.
    """

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        return end, F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))

    # The text after the last match is a gap without a match.
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
    )
    matched = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    return F.when(text.rlike(pattern), _in_turn(matched, F.lit(0), place, _SPAN)).otherwise(F.expr(f"CAST(array() AS array<{_SPAN}>)"))


def _apart(tokens: Column, known: Column) -> Column:
    """The tokens (which never overlap one another) that no known span overlaps.

    In the order of starts, a known span that overlaps a token either began
    earlier and reaches into it, or comes right after it.
    """

    def entry(start: Column, is_token: bool, end: Column, match: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(is_token).alias("is_token"), end.alias("end"), match.alias("match"))

    merged = F.array_sort(
        F.concat(
            F.transform(known, lambda k: entry(k["start"], False, k["end"], F.lit(""))),
            F.transform(tokens, lambda t: entry(t["start"], True, t["end"], t["match"])),
        )
    )
    with_next = _bound(
        merged,
        lambda m: F.zip_with(
            m, F.slice(m, F.lit(2), F.greatest(F.size(m), F.lit(1))), lambda here, after: F.struct(here.alias("here"), after.alias("after"))
        ),
    )

    def judge(reached: Column, pair: Column) -> tuple[Column, Column]:
        here, after = pair["here"], pair["after"]
        met = (reached > here["start"]) | F.coalesce(~after["is_token"] & (after["start"] < here["end"]), F.lit(False))
        span = F.struct(here["start"].alias("start"), here["end"].alias("end"), here["match"].alias("match"))
        return (
            F.when(here["is_token"], reached).otherwise(F.greatest(reached, here["end"])),
            F.when(here["is_token"] & ~met, span),
        )

    return F.filter(_in_turn(with_next, F.lit(0), judge, _SPAN), lambda span: span.isNotNull())


def _kind(spans: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))


def _tail(z: Column) -> Column:
    """An upper bound of the chance that a normal variable exceeds z."""
    return F.when(z <= 0, F.lit(1.0)).otherwise(F.exp(-z * z / 2))


def randomness(token: Column) -> Column:
    """The chance that a random string of the token's encoding looks as uneven as this one does.

    The encoding is inferred from the characters: hex, base32 or base64 (with - and _ read as + and /).
    """
    body = F.translate(token, "-_=", "+/")
    is_hex, is_base32 = body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), body.rlike("^[A-Z2-7]+$")
    alphabet = F.when(is_hex, HEX_ALPHABET).when(is_base32, BASE32_ALPHABET).otherwise(BASE64_ALPHABET)
    body = F.when(is_hex, F.lower(body)).otherwise(body)

    def tested(t: Column) -> Column:
        size, n = F.length(t["alphabet"]).cast("double"), F.size(t["codes"]).cast("double")
        squares = F.aggregate(
            F.array_distinct(t["codes"]),
            F.lit(0.0),
            lambda total, code: total + F.pow(F.size(F.filter(t["codes"], lambda c: c == code)), F.lit(2)),
        )
        uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

        # The same over the alphabet's quarters: a few letter classes stand out even in short tokens.
        quarters = F.aggregate(
            F.array(*(F.lit(float(q)) for q in range(4))),
            F.lit(0.0),
            lambda total, q: total
            + F.pow(F.size(F.filter(t["codes"], lambda c: F.floor((c - 1) * 4 / size) == q)).cast("double"), F.lit(2)),
        )
        lopsided = F.greatest(F.lit(3.0), 4 / n * quarters - n)
        lopsided_tail = F.pow(lopsided * F.exp(F.lit(1.0)) / 3, F.lit(1.5)) * F.exp(-lopsided / 2)

        pairs = F.zip_with(
            F.slice(t["codes"], F.lit(1), F.size(t["codes"]) - 1),
            F.slice(t["codes"], F.lit(2), F.size(t["codes"]) - 1),
            lambda a, b: F.struct(a.alias("a"), b.alias("b")),
        )
        middle = (size + 1) / 2
        # Under randomness each step crosses the middle with a chance of one half.
        crossings = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        runs = F.abs(crossings - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
        serial = F.abs(products) / (F.sqrt(n - 1) * (size * size - 1) / 12)
        return F.least(F.lit(1.0), 4 * F.least(_tail(uneven), lopsided_tail, _tail(runs), _tail(serial)))

    prepared = F.array(F.struct(alphabet.alias("alphabet"), _codes(body, alphabet).alias("codes")))
    return F.transform(prepared, tested)[0]


def _codes(body: Column, alphabet: Column) -> Column:
    """Each character's place in the alphabet, from 1."""
    letters = F.split(alphabet, "")
    return F.transform(F.filter(F.split(body, ""), lambda c: c != ""), lambda c: F.array_position(letters, c))


def _length_band(span: Column) -> Column:
    return F.least(F.floor((span["end"] - span["start"]) / 8), F.lit(16)).cast("int")


def _dismissal_limits(tokens: DataFrame) -> dict[int, int]:
    """For each length band, from which bin of -8 ln(p) on a token is dismissed as text.

    Benjamini and Hochberg's rule, on counts per bin, so the table that reaches
    the driver has at most 17 x 401 rows however many tokens there are.
    """
    bins = tokens.groupBy("band", "bin").count().toPandas()
    limits = {}
    for band, own in bins.groupby("band"):
        own = own.sort_values("bin", ascending=False)
        allowed = FALSE_DISMISSALS * own["count"].cumsum() / own["count"].sum()
        passing = own["bin"][(2.718281828459045 ** (-own["bin"] / 8)) <= allowed]
        limits[int(band)] = int(passing.min()) if len(passing) else _BINS + 1
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and ``spans``: array<struct<start, kind, end>>, ordered, with kind an index into KINDS.

    Places are code points, end exclusive. Spans of known formats may overlap one
    another; a random-looking token is added only where none of them lies. A NULL
    text counts as empty; every input row gives one row.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.filter(
            _found(text, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= 6
        ).alias("assign"),
        _found(text, ACCESS_KEY).alias("access"),
        _found(text, HEX_STRING).alias("hex"),
        _found(text, TOKEN).alias("tokens"),
    ).select(
        "doc_id",
        "text_hash",
        F.array_sort(F.concat(_kind(F.col("assign"), "assign"), _kind(F.col("access"), "access"), _kind(F.col("hex"), "hex"))).alias("known"),
        "tokens",
    )
    encoded = F.filter("tokens", lambda t: F.length(F.translate(t["match"], "=", "")) >= LEAST_ENCODED)
    free = F.when(F.size("known") == 0, encoded).otherwise(_apart(encoded, F.col("known")))
    tested = F.transform(
        free,
        lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"), _length_band(t).alias("band"),
            F.least(F.lit(_BINS), F.floor(-8 * F.log(randomness(t["match"])))).cast("int").alias("bin"),
        ),
    )
    scanned = staged(scanned.select("doc_id", "text_hash", "known", tested.alias("tokens")), "secret-candidates")
    limits = _dismissal_limits(scanned.select(F.inline("tokens")))
    limit = F.create_map(*(F.lit(x) for pair in (limits or {0: 0}).items() for x in pair))
    random = _kind(F.filter("tokens", lambda t: t["bin"] < limit[t["band"]]), "random")
    return scanned.select("doc_id", "text_hash", F.array_sort(F.concat("known", random)).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by one mark; overlapping spans give one mark for each piece."""

    def mark(reached: Column, span: Column) -> tuple[Column, Column]:
        cut = F.struct(reached.alias("after"), F.greatest(span["start"], reached).alias("start"), span["end"].alias("end"))
        return F.greatest(reached, span["end"]), F.when(span["end"] > reached, cut)

    def rewritten(piece: Column) -> Column:
        # Finding a place in a text takes time by its distance, so each piece of spans looks in its own part only.
        first = piece[0]["after"]
        part = F.substring(text, first + 1, F.element_at(piece, -1)["end"] - first)
        return _bound(
            F.struct(first.alias("first"), part.alias("part")),
            lambda own: F.array_join(
                F.transform(
                    piece, lambda m: F.concat(F.substring(own["part"], m["after"] - own["first"] + 1, m["start"] - m["after"]), F.lit("[secret]"))
                ),
                "",
            ),
        )

    marks = F.filter(_in_turn(spans, F.lit(0), mark, "struct<after: int, start: int, end: int>"), lambda m: m.isNotNull())
    changed = _bound(
        marks,
        lambda m: F.concat(
            F.array_join(F.transform(_pieces(m), rewritten), ""), F.substring(text, F.element_at(m, -1)["end"] + 1, F.length(text))
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(changed)


def without_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by a mark."""
    found = find_secrets(docs).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("found_id"), "text_hash", "spans")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    text = F.when(found["spans"].isNull(), docs["text"]).otherwise(masked(docs["text"], found["spans"]))
    return docs.join(found, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == KINDS.index(kind)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts for each known format, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    count = {k: F.size(F.filter("spans", _is(k))).cast("bigint") for k in KINDS}
    known = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))
    return found.select(
        "doc_id", count["assign"].alias("n_assign"), count["access"].alias("n_access"), count["hex"].alias("n_hex"),
        hex_digest(_listed(known)).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
