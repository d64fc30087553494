"""Find licence notices in text by ordered signature rules.

A text is read as lower-case words, so line breaks, punctuation and markup do
not matter. Texts in which no rule can match are passed over after one search.
For the others, each rule whose own keyword occurs runs as a regular expression
over the words. Where detections overlap, one that lies inside another is
dropped, and of equal ones the rule with the better (lower) priority stays.

All work is done by column expressions, row by row, without a shuffle. A null
or empty text has no words and no detections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import let, match_spans, uncovered

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"(?:[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence by themselves: words, label.
NAMED_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Licences by name: label, keyword that is part of whatever the pattern matches, pattern of the name, versions.
LICENCES = (
    ("0bsd", "0bsd", r"0bsd", ""),
    ("academic-free", "academic", r"academic free", "1 1|1 2|2 0|2 1|3 0"),
    ("affero-gpl", "affero", r"(?:gnu )?affero general public", "1 0|3 0|3"),
    ("affero-gpl", "agpl", r"(?:gnu )?agpl(?:v?3)?", "1 0|3 0|3"),
    ("apache", "apache", r"apache(?: software)?", "1 0|1 1|2 0|2"),
    ("apple-public-source", "apple", r"apple public source", "1 0|1 1|1 2|2 0"),
    ("artistic", "artistic", r"(?:perl )?artistic", "1 0|2 0"),
    ("beerware", "beerware", r"beerware", ""),
    ("boost", "boost", r"boost software", "1 0"),
    ("boost", "bsl", r"bsl", "1 0"),
    ("bsd", "bsd", r"(?:new |revised |modified |simplified |original )?bsd(?: (?:2|3|4|two|three|four) clause)?", ""),
    ("business-source", "business", r"business source", "1 0|1 1"),
    ("cc-by", "attribution", r"creative commons attribution(?: international| unported| generic)?", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "commercial", r"creative commons attribution non ?commercial", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "nc", r"cc by nc", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa", "2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "nd", r"cc by nd", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "sa", r"cc by sa", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "alike", r"creative commons attribution share ?alike", "2 0|2 5|3 0|4 0"),
    ("cc0", "cc0", r"cc0", "1 0"),
    ("cc0", "zero", r"(?:cc|creative commons) zero", "1 0"),
    ("cddl", "cddl", r"cddl", "1 0|1 1"),
    ("cddl", "distribution", r"common development and distribution", "1 0|1 1"),
    ("cecill", "cecill", r"cecill(?: [bc])?", "1 0|1 1|2 0|2 1"),
    ("common-public", "common", r"common public", "1 0"),
    ("eclipse", "eclipse", r"eclipse (?:public|distribution)", "1 0|2 0"),
    ("elastic", "elastic", r"elastic", "1 0|2 0"),
    ("eupl", "eupl", r"eupl", "1 0|1 1|1 2"),
    ("eupl", "european", r"european union public", "1 0|1 1|1 2"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation", "1 1|1 2|1 3"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", "1 1|1 2|1 3"),
    ("gpl", "general", r"(?:gnu )?general public", "1|2|3|1 0|2 0|3 0"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?:v?[123])?", "1|2|3|1 0|2 0|3 0"),
    ("isc", "isc", r"isc", ""),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public", "2 1|3 0|3"),
    ("lgpl", "library", r"(?:gnu )?library general public", "2 0|2"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v?[23])?", "2 0|2 1|3 0|2|3"),
    ("lucent-public", "lucent", r"lucent public", "1 0|1 02"),
    ("microsoft-public", "microsoft", r"microsoft (?:public|reciprocal)", ""),
    ("mit", "mit", r"(?:mit|mit x11|mit expat)", ""),
    ("mit", "expat", r"expat", ""),
    ("mozilla", "mozilla", r"mozilla public", "1 0|1 1|2 0"),
    ("mozilla", "mpl", r"mpl", "1 0|1 1|2 0"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?", ""),
    ("odbl", "database", r"open (?:data commons )?(?:open )?database", "1 0"),
    ("odbl", "odbl", r"odbl", "1 0"),
    ("open-font", "font", r"(?:sil )?open font", "1 0|1 1"),
    ("open-software", "osl", r"osl", "1 0|2 0|2 1|3 0"),
    ("open-software", "software", r"open software", "1 0|2 0|2 1|3 0"),
    ("openssl", "openssl", r"openssl", ""),
    ("php", "php", r"php", "3 0|3 01"),
    ("postgresql", "postgresql", r"postgresql", ""),
    ("python", "python", r"(?:python software foundation|python)", "2|2 0"),
    ("python", "psf", r"psf", "2|2 0"),
    ("qt-public", "public", r"(?:q|qpl|qt) public", "1 0"),
    ("ruby", "ruby", r"ruby", ""),
    ("server-side-public", "sspl", r"sspl", "1|1 0"),
    ("server-side-public", "server", r"server side public", "1|1 0"),
    ("unicode", "unicode", r"unicode(?: dfs)?", "2015|2016|3 0"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ""),
    ("wtfpl", "wtfpl", r"wtfpl", "1|2"),
    ("x11", "x11", r"x11", ""),
    ("zlib", "zlib", r"zlib(?: libpng)?", ""),
    ("zope", "zope", r"zope public", "1 1|2 0|2 1"),
)

GRANTED = r"(?:licen[cs]ed|released|distributed|published|available|provided) under"

# How a notice uses a name, best first: pattern around {name} and {version}, confidence.
# Each holds GRANTED or the word licence, by which texts are chosen.
NOTICES = (
    (r"spdx licen[cs]e identifier {name}(?: (?:{version}))?(?: only| or later)?", 1.0),
    (
        GRANTED + r" (?:the )?"
        r"(?:terms (?:and conditions )?of )?(?:the )?{name}(?: licen[cs]e)?(?: (?:version |v ?)?(?:{version}))?",
        0.95,
    ),
    (r"{name} licen[cs]e(?: agreement)? (?:version |v ?)?(?:{version})", 0.9),
    (r"{name}(?: (?:version |v ?)?(?:{version}))? licen[cs]e", 0.8),
)

# Sentences that only occur in the text of a licence: label, keyword, pattern, confidence.
CLAUSES = (
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "purpose", r"permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 1.0),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public", 1.0),
    ("apache", "compliance", r"you may not use this file except in compliance with the license", 0.9),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 1.0),
    ("cc-by", "by", r"cc by(?: (?:1 0|2 0|2 5|3 0|4 0))?", 0.9),
    ("public-domain", "domain", r"(?:dedicated to|released into|placed in|in) the public domain", 0.7),
    ("proprietary", "reserved", r"all rights reserved", 0.5),
    ("unnamed", "licen", r"(?:see|read) the (?:file )?licen[cs]e(?: file)? for (?:more )?(?:details|information)", 0.3),
)


def rules() -> list[tuple[str, str, str, float]]:
    """All rules, best first: label, keyword, pattern over words, confidence."""
    out = [(label, keyword, pattern, confidence) for label, keyword, pattern, confidence in CLAUSES if confidence == 1]
    for notice, confidence in NOTICES:
        for label, keyword, name, versions in LICENCES:
            if versions or "licen[cs]e(?: agreement)? (?:version" not in notice:
                pattern = notice.format(name=name, version=versions or "(?!)")
                out.append((label, keyword, pattern, confidence))
    return out + [row for row in CLAUSES if row[3] < 1]


def any_notice() -> str:
    """A pattern that occurs in every text, as written, in which a phrase or rule matches."""
    parts = ["licen[cs]e", GRANTED, *(phrase for phrase, _ in NAMED_PHRASES), *(pattern for _, _, pattern, _ in CLAUSES)]
    # Matches begin where a word does; WORD_ANY_CASE without its + is one character of a word.
    return f"(?i)(?<!{WORD_ANY_CASE[:-1]})(?:{'|'.join(parts).replace(' ', BETWEEN_WORDS)})"


def words(text: Column) -> Column:
    """The words of ``text`` in lower case (only A-Z change), with one space around each."""
    lowered = F.translate(text, UPPER, LOWER)
    return F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), " "), F.lit(" "))


def _word_spans(spaced: Column, pattern: str | Column) -> Column:
    """Places of whole-word matches, counted in words from 0."""
    regex = F.concat(F.lit("(?<= )(?:"), F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(")(?= )"))
    return F.transform(
        match_spans(spaced, regex, measure=lambda piece: F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))),
        # A match starts behind the space that precedes its word and ends before the next one.
        lambda s: F.struct(
            (s["start"] - 1).alias("start"),
            s["end"].alias("end"),
            s["value"].alias("value"),
        ),
    )


def find_phrases(spaced: Column, phrases: tuple[tuple[str, str], ...] = NAMED_PHRASES) -> Column:
    """Every place of a phrase: start and end in words, and the phrase itself."""
    return _word_spans(spaced, "|".join(phrase for phrase, _ in phrases))


def find_notices(spaced: Column) -> Column:
    """Detections that remain: structs of start, width, priority, end, label and confidence."""
    table = F.array(
        *[
            F.struct(
                F.lit(i).alias("priority"),
                F.lit(label).alias("label"),
                F.lit(keyword).alias("keyword"),
                F.lit(pattern).alias("pattern"),
                F.lit(float(confidence)).alias("confidence"),
            )
            for i, (label, keyword, pattern, confidence) in enumerate(rules())
        ]
    )

    def detections(rule: Column) -> Column:
        return F.transform(
            _word_spans(spaced, rule["pattern"]),
            lambda s: F.struct(
                s["start"].alias("start"),
                (-s["end"]).alias("width"),
                rule["priority"].alias("priority"),
                s["end"].alias("end"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    active = F.filter(table, lambda rule: F.contains(spaced, rule["keyword"]))
    return uncovered(F.array_sort(F.flatten(F.transform(active, detections))), lambda s: F.lit(True))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` (places of named phrases) and ``notices`` (detections).

    Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.struct(
        find_phrases(F.col("__spaced")).alias("phrases"), find_notices(F.col("__spaced")).alias("notices")
    )
    return (
        docs.withColumn("__spaced", F.when(whole.rlike(any_notice()), words(whole)))
        .withColumn("__found", F.when(F.col("__spaced").isNotNull(), found))
        .withColumn("n_words", F.regexp_count(whole, F.lit(WORD_ANY_CASE)).cast("bigint"))
        .withColumn("phrases", F.coalesce(F.col("__found.phrases"), F.array()))
        .withColumn("notices", F.coalesce(F.col("__found.notices"), F.array()))
        .drop("__spaced", "__found")
    )
