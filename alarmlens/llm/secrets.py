"""Find credentials in documents and take them out, with column functions only.

Four kinds of span are found in each whole text:

- ``assign``: a key word such as ``password`` or ``api_key`` with a value;
- ``access``: an access key id (``AKIA...``);
- ``hex``: a long run of lower-case hexadecimal digits;
- ``entropy``: any other long token whose characters look random.

For the last kind a window slides over each candidate token. The window's
character counts are updated by one character in and one out, and with them
its Shannon entropy. A token is a secret when one window reaches the bound of
the token's character class, unless an allow-list pattern explains the token.

Positions count code points from 0, and a span's end lies behind its last
character. A null text counts as empty and has no spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values assigned to a key word; the value is the last group.
ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ASSIGN_VALUE_CHARS = 12
# Runs are taken whole, so a length bound inside the pattern equals a later filter.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

# Matches of a text that are located together.
CHUNK_MATCHES = 256

KINDS = ("assign", "access", "hex", "entropy")

# Tokens whose entropy is measured: at least a window of these characters.
WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
CANDIDATE = rf"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{{{WINDOW},}}+"
# Character classes from narrow to wide, with the bits per character at which
# a window of 20 counts as random. Its greatest possible entropy is 4.32 bits.
CLASS_BITS = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"^[A-Za-z0-9+/=_-]+$", 3.7))
# Tokens that look random or long for a known, harmless reason.
ALLOWED = (
    r"^[A-Za-z]+$",  # a long word
    r"^[0-9]+$",  # a number
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # a UUID
    # Hyphenated words and paths of words. Possessive, as Java matches other repeated groups by recursion.
    r"^/?[A-Za-z]++(?:[-_/=][A-Za-z]++)*+[-_/=]*+$",
    r"(?i)example|sample|placeholder|dummy",  # documentation values
)


def _located(text: Column, pattern: str, value_group: int = 0, value_chars: int = 0) -> Column:
    """Every match as a struct of start, end and value, in text order.

    The gaps between matches and the matches themselves alternate, so running
    lengths give the positions. Matches whose value (the given group) is
    shorter than ``value_chars`` are left out after matching.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    no_chunks = F.array().cast("array<array<struct<start:int,end:int,value:string>>>")

    def begin(at: Column) -> Column:
        return F.struct(at.alias("at"), none.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        counts = part["hit"].isNotNull() & (F.length(part["value"]) >= value_chars)
        spans = F.when(counts, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def located(parts: Column) -> Column:
        """Each append copies its list, so spans are appended to a short list per chunk of matches."""

        def chunk(state: Column, first: Column) -> Column:
            last = F.aggregate(F.slice(parts, first, F.lit(CHUNK_MATCHES)), begin(state["last"]["at"]), step)
            return F.struct(F.concat(state["done"], F.array(state["last"]["spans"])).alias("done"), last.alias("last"))

        chunks = F.sequence(F.lit(1), F.size(parts), F.lit(CHUNK_MATCHES))
        start = F.struct(no_chunks.alias("done"), begin(F.lit(0)).alias("last"))
        return F.aggregate(chunks, start, chunk, lambda state: F.concat(F.flatten(state["done"]), state["last"]["spans"]))

    # A list of one binds the parts to a name, so that they are computed once.
    return F.when(text.rlike(pattern), F.transform(F.array(parts), located)[0]).otherwise(none)


def window_entropy(token: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits per character, of any window of ``token``.

    ``token`` consists of characters of ``ALPHABET``. With c the count of a
    character in a full window of w, the entropy is log2(w) - sum(c log2 c) / w.
    Each step changes two counts at most, and the sum by their difference. A
    token shorter than the window gives 0.
    """
    letters = F.filter(F.split(token, ""), lambda c: c != "")
    behind = F.slice(F.concat(F.array_repeat(F.lit(""), window), letters), F.lit(1), F.size(letters))
    state = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("weighted"),
        F.lit(0).alias("seen"),
        F.lit(0.0).alias("best"),
    )

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def step(now: Column, move: Column) -> Column:
        new = F.position(move["new"], F.lit(ALPHABET))
        old = F.when(move["old"] == "", F.lit(0)).otherwise(F.position(move["old"], F.lit(ALPHABET)))
        entering = F.get(now["counts"], new - 1)
        leaving = F.when(old > 0, F.get(now["counts"], old - 1)).otherwise(F.lit(0))
        change = weight(entering + 1) - weight(entering) + weight(leaving - 1) - weight(leaving)
        weighted = now["weighted"] + F.when(new == old, F.lit(0.0)).otherwise(change)
        counts = F.transform(now["counts"], lambda c, i: c + (i == new - 1).cast("int") - (i == old - 1).cast("int"))
        bits = F.when(now["seen"] + 1 >= window, F.log2(F.lit(float(window))) - weighted / window).otherwise(F.lit(0.0))
        return F.struct(
            counts.alias("counts"),
            weighted.alias("weighted"),
            (now["seen"] + 1).alias("seen"),
            F.greatest(now["best"], bits).alias("best"),
        )

    return F.aggregate(F.arrays_zip(letters.alias("new"), behind.alias("old")), state, step, lambda end: end["best"])


def _known(token: Column, allowed: Sequence[str]) -> Column:
    known = F.lit(False)
    for pattern in allowed:
        known = known | token.rlike(pattern)
    return known


def _looks_random(token: Column, allowed: Sequence[str]) -> Column:
    """True when no allow-list pattern explains the token and its class's bound is reached."""
    bound = F.lit(99.0)
    for pattern, bits in reversed(CLASS_BITS):
        bound = F.when(token.rlike(pattern), F.lit(bits)).otherwise(bound)
    return F.when(_known(token, allowed), F.lit(False)).otherwise(window_entropy(token) >= bound)


def _uncovered(token: Column, allowed: Sequence[str]) -> Column:
    """Parts of a token, at least a window long, that no span of ``base`` covers.

    A token that an allow-list pattern explains as a whole has none.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def with_part(state: Column, end: Column) -> Column:
        start = state["at"]
        # Separators before a part would hide it from the allow-list.
        value = F.regexp_replace(F.substring(token["value"], start - token["start"] + 1, end - start), "^[-_/=+]+", "")
        part = F.array(F.struct(start.alias("start"), end.alias("end"), value.alias("value")))
        return F.when(end - start >= WINDOW, F.concat(state["parts"], part)).otherwise(state["parts"])

    def step(state: Column, span: Column) -> Column:
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), with_part(state, span["start"]).alias("parts"))

    touching = F.filter("base", lambda b: (b["start"] < token["end"]) & (b["end"] > token["start"]))
    start = F.struct(token["start"].alias("at"), none.alias("parts"))
    parts = F.aggregate(touching, start, step, lambda state: with_part(state, token["end"]))
    return F.when(F.size(touching) == 0, F.array(token)).when(_known(token["value"], allowed), none).otherwise(parts)


def _span(kind: str):
    return lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
    )


def with_secret_spans(df: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add the secrets of each text as ``base`` and ``spans``.

    Both are arrays of structs (start, rank, end, kind), ordered by start and
    then by the order of ``KINDS``. ``base`` holds the pattern kinds alone,
    ``spans`` also the random-looking tokens, or what pattern spans leave of them.
    Columns of these two names, or ``tokens``, are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(
        F.transform(_located(whole, ASSIGN, 2, ASSIGN_VALUE_CHARS), _span("assign")),
        F.transform(_located(whole, ACCESS), _span("access")),
        F.transform(_located(whole, HEX), _span("hex")),
    )
    df = df.withColumns({"base": F.array_sort(base), "tokens": _located(whole, CANDIDATE)})

    df = df.withColumn("tokens", F.flatten(F.transform("tokens", lambda token: _uncovered(token, allowed))))
    added = F.transform(F.filter("tokens", lambda token: _looks_random(token["value"], allowed)), _span("entropy"))
    return df.withColumn("spans", F.array_sort(F.concat("base", added))).drop("tokens")


def joined(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its id, the counts by kind and all spans.

    ``base_sha256`` is a digest of the pattern spans as text, so that two runs
    can be compared without listing them. Rows are kept as they are: repeated
    ids give repeated rows, and a null or empty text gives zeros.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = with_secret_spans(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        count("entropy"),
    )


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mark``; other columns stay.

    Overlapping spans are replaced together. A null text stays null.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    found = with_secret_spans(docs.select(row, F.col(text_col).alias("text")))

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.length("text")
    clean = F.aggregate(
        "spans", start, step, lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, rest))
    )
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
