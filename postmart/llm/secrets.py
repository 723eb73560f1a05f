"""Find credentials in texts: known shapes, and tokens that test as random.

Known shapes are assignments to secret-like names, access key ids and long hexadecimal
strings.  Besides, every long token of an encoding alphabet goes through a battery of
randomness tests for the encoding it seems to use:

- chi-squared: are the symbols of the alphabet used evenly?
- runs: do values above and below the middle alternate as often as chance has it?
- serial correlation: is a symbol independent of the one before?

A token that passes is reported if ordinary text is also an unlikely source: names and words
prefer some pairs of letters, and rarely switch between lower case, upper case and digits.  How
unlikely is measured against random symbols of the same encoding, so that keys in few symbols
count as well.  The probability bound shrinks with the token's length, and the false-discovery
rate over all tokens tested in a document is controlled (Benjamini-Hochberg).

Everything is computed inside each row by Spark's own functions, without any shuffle.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.line_cleaning import let
from postmart.llm.tables import read_documents

#: Pattern, capture group whose length counts, and least length, by kind in reporting order.
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}+"

#: Alphabets in symbol order, narrowest first, with the pattern that infers them.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: Standard deviations from chance at which a token fails a randomness test.
TEST_LIMIT = 3.5
#: How often characters of names and words change between cases and digits.
TEXT_SWITCHES = 0.15
#: Bits of each letter a-z in words, in quarters from "A" on: first at the start, then after a, b, ... z.
#: Counted in the distinct words of program messages in English, German, French, Spanish, Italian,
#: Dutch and Portuguese, accents removed.
LETTER_PAIRS = (
    r"PRQRSVTWS[TTQTVQ]RORWVX^\[ XTSQ_[UYU\VOQLZV`MQOVXZ_Y[ J[\`L`^]M\aO]^N^ePV\Nb]cZb KaW^O`aKOdTV_`K_cS[RTbcdae K]_YI^]ZL[_Z\^K]dUV\R_^a]_ "
    r"WYRTVXV\T_YQSK]W^KMRZX]W]\ N]\XNP[^I_aS^]LYdRVURc``]a LZ_ZJaVUOb\V[SP[dPSWNa[c^b I``\KabZLc_UZYN_dTZSPa\e]c QVPSQWT``ZYRSKQX]SPP^V`]^W "
    r"H[_UL[^]N_S\^WNZe]WbNZ_e`Z I[^^L_]RNbYW\ZMWdVTTP`Ve\a K\]VK\Z\K_]QZ]N\d_VSR\abY` IP^]K^^aNc`ZU\OPc]X[S__a_b N]SNOXM\P\Y\^XQ^b^RMVZ`cZ[ "
    r"ZVSTXYV]Y_XQPJVT_LOSSVZ`^_ K`Z\L]\WPd_Q]`NTaLUTRa`b^d Qe``Ze_eUee\bbZ^ZZ\YCaZebc KZXUJ]W^MaYYUWO\bVTRT[]c[^ O\P]M\]SNaWX[]QS_\QKR]]bY_ "
    r"K_[^J^_ULa]Y^^N^dOTUS`^cY] QTUVQXV^Q]WPQM[TaMPP^\[\\[ J^]^G^`cKcd\_\M^eXY_X^a`_d G^^ZK_^YMb^[^UO\eVY_Vd_^]b OWPVOW]ZMc]ZW_TMcYULW_]SX` "
    r"H[Z[PaZbQ`[WRSOOeXQUQ^^`\^ I\]^Jb\XK_`\^]Pab^^ZQaXd]T"
).split()
FALSE_DISCOVERY_RATE = 0.001

_SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/-_"

#: Values that are combined at a time, characters that are counted at a time, and a place behind any text.
RUNNING_BLOCK = 64
CHUNK_CHARACTERS = 1024
LAST = (1 << 31) - 1

SPANS = "array<struct<start: int, end: int, rank: int, kind: string, value: string>>"


def _running(values: Column, start: Column, combine) -> Column:
    """For every value, ``start`` combined with all values before it.

    Values are combined in blocks, and then within each, so very long arrays take little more than linear time.
    """
    block = F.lit(RUNNING_BLOCK)

    def spread(before: Column) -> Column:
        return F.transform(values, lambda _, at: F.aggregate(
            F.slice(values, at - at % block + 1, at % block), F.get(before, F.floor(at / block).cast("int")), combine))

    firsts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), block)
    sums = F.transform(firsts, lambda at: F.aggregate(F.slice(values, at + 1, block), start, combine))
    before = F.aggregate(sums, F.array(start), lambda found, one: F.concat(found, F.array(combine(F.element_at(found, -1), one))))
    return F.when(F.size(values) > 0, let(before, spread)).otherwise(values)


def _matches(text: Column, pattern: str, group: int, rank: int, kind: str) -> Column:
    """All matches of a pattern, left to right, with code point positions.

    The parts between matches and the matches themselves add up to the positions.
    """
    regex = F.lit(pattern)

    def located(found: Column) -> Column:
        lengths = F.zip_with(F.slice(found["gaps"], 1, F.size(found["hits"])), found["hits"], lambda gap, hit: F.length(gap) + F.length(hit))

        def span(before: Column, at: Column) -> Column:
            start = before + F.length(F.get(found["gaps"], at))
            end = start + F.length(F.get(found["hits"], at))
            return F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.get(found["values"], at).alias("value"))

        return let(lengths, lambda known: F.transform(_running(known, F.lit(0), lambda total, one: total + one), span))

    parts = F.struct(
        F.regexp_extract_all(text, regex, F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("values"),
        F.split(text, pattern, -1).alias("gaps"),
    )
    return F.when(text.rlike(pattern), let(parts, located)).otherwise(F.array().cast(SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the known shapes, by start and then kind."""
    def long_enough(rank: int, kind: str) -> Column:
        pattern, group, least = KNOWN[kind]
        return F.filter(_matches(text, pattern, group, rank, kind), lambda span: F.length(span["value"]) >= least)

    return F.array_sort(F.concat(*(long_enough(rank, kind) for rank, kind in enumerate(KNOWN))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _alphabet(token: Column) -> Column:
    """Symbols of the encoding that a token seems to use."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, symbols in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
    return alphabet


def _looks_random(token: Column) -> Column:
    """Whether a token passes the test battery for the encoding it seems to use."""
    def battery(state: Column) -> Column:
        codes, size = state["codes"], state["size"].cast("double")
        n = F.size(codes).cast("double")
        counts = F.transform(F.sequence(F.lit(1), state["size"]), lambda code: F.size(F.filter(codes, lambda one: one == code)).cast("double"))
        chi = _total(F.transform(counts, lambda count: count * count)) * size / n - n
        even = (chi - (size - 1)) / F.sqrt(2 * (size - 1))
        high = F.transform(codes, lambda code: (code * 2 > size).cast("double"))
        ups = _total(high)
        changes = _total(F.transform(high, lambda one, at: F.when((at > 0) & (one != F.get(high, at - 1)), 1.0).otherwise(0.0)))
        expected = 2 * ups * (n - ups) / n
        runs = F.when(expected > 1, (changes - expected) / F.sqrt(expected * (expected - 1) / (n - 1) + 1e-9)).otherwise(99.0)
        mean = (size + 1) / 2
        spread = (size * size - 1) / 12
        lagged = _total(F.transform(codes, lambda one, at: F.when(at > 0, (one - mean) * (F.get(codes, at - 1) - mean)).otherwise(0.0)))
        serial = lagged / spread / F.sqrt(n - 1)
        return (even < TEST_LIMIT) & (F.abs(runs) < TEST_LIMIT) & (F.abs(serial) < TEST_LIMIT)

    return let(_alphabet(token), lambda symbols: let(
        F.struct(
            F.filter(F.transform(F.split(token, ""), lambda one: F.instr(symbols, one)), lambda code: code > 0).alias("codes"),
            F.length(symbols).alias("size"),
        ),
        battery,
    ))


def _text_probability(token: Column) -> Column:
    """Upper bound of the chance that ordinary text looks as random as the token does.

    That is the token's likelihood as text over its likelihood as random symbols of its encoding
    (Markov's inequality), times the number of encodings there are to choose from.
    """
    def described(symbol: Column) -> Column:
        code = F.instr(F.lit(_SYMBOLS), symbol)
        return F.struct(
            F.when(code <= 52, (code - 1) % 26 + 1).otherwise(0).alias("letter"),
            F.when(code <= 26, 0).when(code <= 52, 1).when(code <= 62, 2).otherwise(3).alias("kind"),
        )

    def chance(symbols: Column) -> Column:
        def bits(one: Column, at: Column) -> Column:
            before = F.get(symbols, at - 1)
            switch = F.when(one["kind"] == before["kind"], -log2(1 - TEXT_SWITCHES)).otherwise(-log2(TEXT_SWITCHES / 3))
            letter = (F.ascii(F.substring(F.get(F.lit(LETTER_PAIRS), before["letter"]), one["letter"], F.lit(1))) - ord("A")) / 4
            return F.when(at == 0, 0.0).otherwise(switch + F.when(one["letter"] > 0, letter).when(one["kind"] == 2, log2(10)).otherwise(2.0))

        random = (F.size(symbols) - 1) * F.log2(F.length(_alphabet(token)))
        return F.least(F.lit(1.0), len(ENCODINGS) * F.pow(F.lit(2.0), random - _total(F.transform(symbols, bits))))

    return let(F.transform(F.filter(F.split(token, ""), lambda one: one != ""), described), chance)


def random_spans(text: Column) -> Column:
    """Spans of tokens that test as random, after false-discovery control in the text."""
    tested = F.transform(
        _matches(text, TOKEN, 0, len(KNOWN), RANDOM),
        lambda span: F.struct(_text_probability(span["value"]).alias("chance"), span.alias("span")),
    )

    def accepted(ordered: Column) -> Column:
        limit = F.aggregate(
            F.transform(ordered, lambda one, at: F.when(one["chance"] * F.size(ordered) <= (at + 1) * F.lit(FALSE_DISCOVERY_RATE), one["chance"]).otherwise(-1.0)),
            F.lit(-1.0), lambda most, chance: F.greatest(most, chance),
        )
        return let(limit, lambda most: F.transform(
            F.filter(ordered, lambda one: (one["chance"] <= most) & _looks_random(one["span"]["value"])), lambda one: one["span"]
        ))

    return let(F.array_sort(tested), accepted)


def secret_spans(text: Column) -> Column:
    """All spans of a text, by start and then kind: the known ones, and random tokens outside them."""
    def apart(spans: Column) -> Column:
        """Without random spans that a known one before or behind them reaches into."""
        known = lambda span: span["kind"] != RANDOM
        ends = F.transform(spans, lambda span: F.when(known(span), span["end"]).otherwise(0))
        starts = F.reverse(F.transform(spans, lambda span: F.when(known(span), span["start"]).otherwise(LAST)))
        around = F.struct(
            let(ends, lambda found: _running(found, F.lit(0), lambda a, b: F.greatest(a, b))).alias("before"),
            F.reverse(let(starts, lambda found: _running(found, F.lit(LAST), lambda a, b: F.least(a, b)))).alias("behind"),
        )
        return let(around, lambda near: F.filter(spans, lambda span, at: known(span) | (
            (F.get(near["before"], at) <= span["start"]) & (F.get(near["behind"], at) >= span["end"]))))

    def merged(found: Column) -> Column:
        return F.when(F.size(found["random"]) == 0, found["known"]).otherwise(let(F.array_sort(F.concat(found["known"], found["random"])), apart))

    return let(F.struct(known_spans(text).alias("known"), random_spans(text).alias("random")), merged)


def _between(chunks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text given in chunks, which spares counting from its beginning."""
    size = F.lit(CHUNK_CHARACTERS)
    first, last = F.floor(start / size).cast("int"), F.floor(end / size).cast("int")
    head, tail = F.coalesce(F.get(chunks, first), F.lit("")), F.coalesce(F.get(chunks, last), F.lit(""))
    middle = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    return F.when(first == last, F.substring(head, start % size + 1, end - start)).otherwise(
        F.concat(F.substring(head, start % size + 1, size), middle, F.substring(tail, F.lit(1), end % size))
    )


def redact(text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret span replaced by a mask; overlapping spans give one mask."""
    def masked(state: Column) -> Column:
        spans, chunks = state["spans"], state["chunks"]

        def joined(ends: Column) -> Column:
            """Every span adds the text since the last one and a mask, unless an earlier span reaches into it."""
            pieces = F.transform(spans, lambda span, at: F.when(
                span["start"] >= F.get(ends, at), F.concat(_between(chunks, F.get(ends, at), span["start"]), F.lit(mask))).otherwise(""))
            rest = _between(chunks, F.greatest(F.element_at(ends, -1), F.element_at(spans, -1)["end"]), F.length(text))
            return F.concat(F.array_join(pieces, ""), rest)

        return let(F.transform(spans, lambda span: span["end"]), lambda own: let(_running(own, F.lit(0), lambda a, b: F.greatest(a, b)), joined))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARACTERS}}}"), 0)
    return let(secret_spans(text), lambda spans: F.when(
        F.size(spans) > 0, let(F.struct(spans.alias("spans"), chunks.alias("chunks")), masked)).otherwise(text))


def _described(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document, the number of spans of each known kind, a digest of them, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive.  A null text counts as
    empty and has no spans.  Repeated rows are each scanned; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", secret_spans(text).alias("found"))
    known = found.select("doc_id", "found", F.filter("found", lambda span: span["kind"] != RANDOM).alias("known"))
    count = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")
    return known.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KNOWN),
        F.sha2(_described(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _described(F.col("found")).alias("spans"),
    )


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for secrets."""
    return scan_secrets(read_documents(spark, tables_dir))
