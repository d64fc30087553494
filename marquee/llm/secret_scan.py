"""Find credentials in text: fixed formats plus high-entropy strings.

Three formats are always reported: assignments to a password-like name, cloud
access ids, and long hexadecimal strings. Beyond them, every unbroken string of
key characters is scored by the Shannon entropy of a window that slides over it.
The entropy sum is kept up to date from the counts of the one character that
enters and the one that leaves. A string is reported where its windows exceed
the threshold of its character class, unless the allow-list explains it.

All work is done by column expressions, row by row, without a shuffle. A null
or empty text has no findings. Repeated rows each get their own result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import let, match_spans, running, uncovered

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
LEAST_ASSIGNED = 6

# An unbroken string of key characters, 20 or more, with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20

# Character classes in the order they are tried: name, the strings it holds,
# and the bits per character above which a window of 20 looks random.
CHARACTER_CLASSES = (
    ("random_hex", r"^[0-9a-fA-F]+$", 3.0),
    ("random_upper", r"^[A-Z0-9]+$", 3.4),
    ("random_mixed", r"^.+$", 3.7),
)

# What stands between two of + / _ = - is ordinary if it is short and a word or number
# (module2, 3rd, HttpServer), or belongs to a UUID.
EDGE_BEFORE, EDGE_AFTER = r"(?<![^+/_=-])", r"(?![^+/_=-])"
WORD_OR_NUMBER = r"(?![^+/_=-]{16})[0-9]*[A-Z]*[a-z]*(?:[A-Z][a-z]+)*[0-9]*"
UUID = [f"[0-9a-fA-F]{{{size}}}" for size in (8, 4, 4, 4, 12)]
IN_UUID = "|".join(
    (f"(?<={EDGE_BEFORE}{'-'.join(UUID[:i])}-)" if i else "") + "-".join(UUID[i:]) for i in range(len(UUID))
)
UNUSUAL_PART = rf"{EDGE_BEFORE}(?!(?:{WORD_OR_NUMBER}|{IN_UUID}){EDGE_AFTER})[^+/_=-]"

# Strings that look random but are no secrets.
ALLOW_LIST = (
    r"^[0-9+/_=-]+$",  # numbers, dates, phone and card numbers
    rf"^(?!.*{UNUSUAL_PART})",  # identifiers, paths, UUIDs: only ordinary parts
    r"(?i)example|sample|dummy|placeholder|changeme|your_",  # documentation
    r"(?i)0123456789|abcdefghij|qwertyuiop",  # alphabets and keyboard rows
    r"^(?:sha1|sha256|sha384|sha512|md5)[-=]",  # checksums of packages
)

KINDS = ("assign", "access", "hex", *(name for name, _, _ in CHARACTER_CLASSES))
FOUND_TYPE = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _found(spans: Column, kind: str) -> Column:
    rank = KINDS.index(kind)
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )


def _if_any(text: Column, pattern: str, spans: Column) -> Column:
    """``spans`` for texts that match at all; most texts stop at this test."""
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(FOUND_TYPE))


def fixed_formats(text: Column) -> Column:
    """Findings of the three fixed formats, sorted by start, then kind."""
    assigned = F.filter(match_spans(text, ASSIGNMENT, 2), lambda s: F.length(s["value"]) >= LEAST_ASSIGNED)
    return F.array_sort(
        F.concat(
            _if_any(text, ASSIGNMENT, _found(assigned, "assign")),
            _if_any(text, ACCESS_ID, _found(match_spans(text, ACCESS_ID), "access")),
            _if_any(text, HEX_STRING, _found(match_spans(text, HEX_STRING), "hex")),
        )
    )


def random_part(value: Column, threshold: Column, window: int = WINDOW) -> Column:
    """Where ``value`` has windows of at least ``threshold`` bits a character.

    Returns a struct with the start of the first such window and the end of the
    last one; both are null if there is none. ``value`` holds ASCII only.
    """
    # count * log2(count) for each count that a window can hold
    weigh = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def times(character: Column, held: Column) -> Column:
        return F.length(held) - F.length(F.replace(held, character, F.lit("")))

    def enter(state: Column, character: Column) -> Column:
        count = times(character, state["held"])
        grown = state["weighed"] + weigh[count + 1] - weigh[count]
        held = F.concat(state["held"], character)
        leaving = F.substring(held, 1, 1)
        left = times(leaving, held)
        full = F.length(held) > window
        return F.struct(
            F.when(full, F.substring(held, 2, window)).otherwise(held).alias("held"),
            F.when(full, grown + weigh[left - 1] - weigh[left]).otherwise(grown).alias("weighed"),
            (state["end"] + 1).alias("end"),
            state["first"].alias("first"),
            state["last"].alias("last"),
        )

    def judge(state: Column) -> Column:
        bits = F.lit(math.log2(window)) - state["weighed"] / window
        high = (F.length(state["held"]) == window) & (bits >= threshold)
        return F.struct(
            state["held"].alias("held"),
            state["weighed"].alias("weighed"),
            state["end"].alias("end"),
            F.when(high, F.coalesce(state["first"], state["end"] - window)).otherwise(state["first"]).alias("first"),
            F.when(high, state["end"]).otherwise(state["last"]).alias("last"),
        )

    nothing = F.lit(None).cast("bigint")
    return F.aggregate(
        F.regexp_extract_all(value, F.lit("."), F.lit(0)),
        F.struct(
            F.lit("").alias("held"),
            F.lit(0.0).alias("weighed"),
            F.lit(0).cast("bigint").alias("end"),
            nothing.alias("first"),
            nothing.alias("last"),
        ),
        lambda state, character: let(enter(state, character), judge),
        lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")),
    )


def random_strings(text: Column, allow_list: tuple[str, ...] = ALLOW_LIST) -> Column:
    """Findings by entropy: the random-looking part of each candidate string."""
    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def class_of(value: Column, pick: int) -> Column:
        chosen = None
        for row in CHARACTER_CLASSES:
            kind = F.lit(row[pick])
            chosen = F.when(value.rlike(row[1]), kind) if chosen is None else chosen.when(value.rlike(row[1]), kind)
        return chosen

    candidates = F.filter(match_spans(text, CANDIDATE), lambda s: ~s["value"].rlike(allowed))
    scored = F.transform(
        candidates,
        lambda s: F.struct(
            s["start"].alias("start"),
            class_of(s["value"], 0).alias("kind"),
            random_part(s["value"], class_of(s["value"], 2)).alias("part"),
        ),
    )
    ranks = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    found = F.transform(
        F.filter(scored, lambda s: s["part"]["first"].isNotNull()),
        lambda s: F.struct(
            (s["start"] + s["part"]["first"]).alias("start"),
            ranks[s["kind"]].alias("rank"),
            s["kind"].alias("kind"),
            (s["start"] + s["part"]["last"]).alias("end"),
        ),
    )
    return _if_any(text, CANDIDATE, found)


def find_secrets(text: Column, allow_list: tuple[str, ...] = ALLOW_LIST) -> Column:
    """All findings in ``text``: structs of start, rank, kind and end, sorted by start, then kind.

    Findings of the fixed formats always stay. A random-looking string inside
    one of them adds nothing and is left out.
    """
    whole = F.coalesce(text, F.lit(""))

    def merged(parts: Column) -> Column:
        both = F.concat(
            F.transform(parts["fixed"], lambda s: _by_width(s, True)),
            F.transform(parts["random"], lambda s: _by_width(s, False)),
        )
        random = F.filter(uncovered(F.array_sort(both), lambda s: s["fixed"]), lambda s: ~s["fixed"])
        added = F.transform(
            random,
            lambda s: F.struct(
                s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")
            ),
        )
        return F.when(F.size(parts["random"]) == 0, parts["fixed"]).otherwise(
            F.array_sort(F.concat(parts["fixed"], added))
        )

    found = F.struct(fixed_formats(whole).alias("fixed"), random_strings(whole, allow_list).alias("random"))
    return let(found, merged)


def _by_width(span: Column, fixed: bool) -> Column:
    return F.struct(
        span["start"].alias("start"),
        (-span["end"]).alias("width"),
        span["rank"].alias("rank"),
        span["kind"].alias("kind"),
        span["end"].alias("end"),
        F.lit(fixed).alias("fixed"),
    )


def redact(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """``text`` with every finding replaced by ``marker``; overlapping findings share one."""

    def pieces(items: Column) -> Column:
        reach = running(F.transform(items, lambda s: s["end"]), 0, F.greatest)
        parts = F.zip_with(
            items,
            reach,
            lambda s, done: F.when(
                (s["start"] >= done) & ((s["start"] > done) | (done == 0)),
                F.concat(F.substring(text, done + 1, s["start"] - done), F.lit(marker)),
            ).otherwise(F.lit("")),
        )
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(F.transform(items, lambda s: s["end"])) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(spans, pieces)).otherwise(text)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the findings of each text in column ``into`` (replaced if it exists)."""
    return docs.withColumn(into, find_secrets(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; other columns and null texts stay as they are."""
    spans = "__secret_spans"
    return scan_secrets(docs, text, spans).withColumn(text, redact(F.col(text), F.col(spans))).drop(spans)
