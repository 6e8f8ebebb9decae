"""License scans: find license notices in text with ordered signature rules.

Texts are compared as lower-case words joined by single blanks, so comment marks,
line breaks and punctuation don't matter.  Each license has signatures for its
SPDX tag, its address and its name.  A rule's regular expression only runs on
texts that contain its keyword.  Where detections overlap, one that lies within
another of the same or a higher priority is dropped: "GNU General Public License
version 3" is not also "a GNU license".

Everything is built from Spark's own functions and runs in one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Priorities: lower numbers win.
TAG, ADDRESS, NAME, FAMILY = 0, 1, 2, 3
CONFIDENCE = (1.0, 0.95, 0.9, 0.6)
PHRASE_CONFIDENCE = 0.5

#: Phrases that are always reported, with their label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_V = "(?:version |v ?)?"
_OR_LATER = "(?: or (?:any )?later)?"
_GPL = f"(?:the )?(?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?{_V}"
_LGPL = f"(?:the )?(?:gnu )?(?:lesser|library) general public licen[cs]e (?:as published by the free software foundation )?(?:either )?{_V}"
_CC_NAMES = ("creative commons ", "cc ")
_CC = f"(?:{'|'.join(_CC_NAMES)})"
_BY, _SA, _NC, _ND = "(?:by|attribution)", " (?:sa|share ?alike)", " (?:nc|non ?commercial)", " (?:nd|no ?derivatives|no ?derivs)"
_INTERNATIONAL = "(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?"

#: SPDX id, keyword that every match of the name has, signature of the name, address without punctuation.
SIGNATURES = (
    ("Apache-1.0", "apache", f"apache (?:software )?licen[cs]e {_V}1 0", "apache org licenses license 1 0"),
    ("Apache-1.1", "apache", f"apache (?:software )?licen[cs]e {_V}1 1", "apache org licenses license 1 1"),
    ("Apache-2.0", "apache", f"apache (?:software )?(?:licen[cs]e )?{_V}2(?: 0)?", "apache org licenses license 2 0"),
    ("MIT", "mit licen", "(?:the )?mit licen[cs]e", "opensource org licenses mit"),
    ("MIT", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software", "mit license org"),
    ("MIT-0", "mit no attribution", "mit no attribution", "opensource org licenses mit 0"),
    ("ISC", "isc licen", "isc licen[cs]e", "opensource org licenses isc"),
    ("ISC", "hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc org licenses"),
    ("0BSD", "bsd", "(?:zero clause bsd|bsd zero clause|0bsd)", "opensource org licenses 0bsd"),
    ("BSD-2-Clause", "bsd", "(?:(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause)(?: licen[cs]e)?", "opensource org licenses bsd 2 clause"),
    ("BSD-3-Clause", "bsd", "(?:(?:new|revised|modified|3 clause|three clause) bsd|bsd 3 clause)(?: licen[cs]e)?", "opensource org licenses bsd 3 clause"),
    ("BSD-4-Clause", "bsd", "(?:(?:original|old|4 clause|four clause) bsd|bsd 4 clause)(?: licen[cs]e)?", "spdx org licenses bsd 4 clause"),
    ("BSD-3-Clause", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted", "opensource org licenses bsd license"),
    ("GPL-1.0", "general public licen", f"{_GPL}1(?: 0)?{_OR_LATER}", "gnu org licenses gpl 1 0"),
    ("GPL-2.0", "general public licen", f"{_GPL}2(?: 0)?{_OR_LATER}", "gnu org licenses gpl 2 0"),
    ("GPL-2.0", "gpl", "(?:gnu )?gpl ?v? ?2(?: 0)?", "gnu org licenses old licenses gpl 2 0"),
    ("GPL-3.0", "general public licen", f"{_GPL}3(?: 0)?{_OR_LATER}", "gnu org licenses gpl 3 0"),
    ("GPL-3.0", "gpl", "(?:gnu )?gpl ?v? ?3(?: 0)?", "gnu org copyleft gpl"),
    ("LGPL-2.0", "general public licen", f"{_LGPL}2(?: 0)?{_OR_LATER}", "gnu org licenses lgpl 2 0"),
    ("LGPL-2.1", "general public licen", f"{_LGPL}2 1{_OR_LATER}", "gnu org licenses lgpl 2 1"),
    ("LGPL-3.0", "general public licen", f"{_LGPL}3(?: 0)?{_OR_LATER}", "gnu org licenses lgpl 3 0"),
    ("LGPL-3.0", "lgpl", "(?:gnu )?lgpl ?v? ?3(?: 0)?", "gnu org copyleft lesser"),
    ("AGPL-3.0", "affero general public licen", f"(?:gnu )?affero general public licen[cs]e (?:as published by the free software foundation )?(?:either )?{_V}3(?: 0)?{_OR_LATER}", "gnu org licenses agpl 3 0"),
    ("AGPL-3.0", "agpl", "(?:gnu )?agpl ?v? ?3(?: 0)?", "opensource org licenses agpl"),
    ("GFDL-1.2", "free documentation licen", f"gnu free documentation licen[cs]e {_V}1 2", "gnu org licenses fdl 1 2"),
    ("GFDL-1.3", "free documentation licen", f"gnu free documentation licen[cs]e {_V}1 3", "gnu org licenses fdl 1 3"),
    ("MPL-1.1", "mozilla public licen", f"mozilla public licen[cs]e {_V}1 1", "mozilla org mpl 1 1"),
    ("MPL-2.0", "mozilla public licen", f"mozilla public licen[cs]e {_V}2(?: 0)?", "mozilla org mpl 2 0"),
    ("EPL-1.0", "eclipse public licen", f"eclipse public licen[cs]e {_V}1(?: 0)?", "eclipse org legal epl v10"),
    ("EPL-2.0", "eclipse public licen", f"eclipse public licen[cs]e {_V}2(?: 0)?", "eclipse org legal epl 2 0"),
    ("EDL-1.0", "eclipse distribution licen", f"eclipse distribution licen[cs]e {_V}1(?: 0)?", "eclipse org org documents edl v10"),
    ("CDDL-1.0", "common development and distribution licen", f"common development and distribution licen[cs]e(?: cddl)? {_V}1 0", "opensource org licenses cddl 1 0"),
    ("CDDL-1.1", "common development and distribution licen", f"common development and distribution licen[cs]e(?: cddl)? {_V}1 1", "glassfish java net public cddl gplv2"),
    ("CPL-1.0", "common public licen", f"common public licen[cs]e {_V}1(?: 0)?", "opensource org licenses cpl1 0"),
    ("CPAL-1.0", "common public attribution licen", f"common public attribution licen[cs]e {_V}1(?: 0)?", "opensource org licenses cpal 1 0"),
    ("EUPL-1.1", "european union public licen", f"european union public licen[cs]e(?: eupl)? {_V}1 1", "opensource org licenses eupl 1 1"),
    ("EUPL-1.2", "european union public licen", f"european union public licen[cs]e(?: eupl)? {_V}1 2", "opensource org licenses eupl 1 2"),
    ("Artistic-1.0", "artistic licen", f"artistic licen[cs]e {_V}1(?: 0)?", "opensource org licenses artistic 1 0"),
    ("Artistic-2.0", "artistic licen", f"artistic licen[cs]e {_V}2(?: 0)?", "opensource org licenses artistic 2 0"),
    ("BSL-1.0", "boost software licen", f"boost software licen[cs]e(?: {_V}1(?: 0)?)?", "boost org license 1 0"),
    ("BUSL-1.1", "business source licen", f"business source licen[cs]e(?: {_V}1 1)?", "mariadb com bsl11"),
    ("SSPL-1.0", "server side public licen", f"server side public licen[cs]e(?: {_V}1)?", "mongodb com licensing server side public license"),
    ("Elastic-2.0", "elastic licen", f"elastic licen[cs]e {_V}2(?: 0)?", "elastic co licensing elastic license"),
    ("Zlib", "zlib", "zlib(?: libpng)? licen[cs]e", "opensource org licenses zlib"),
    ("Libpng", "libpng licen", "libpng licen[cs]e", "libpng org pub png src libpng license"),
    ("Libpng", "png reference library licen", "png reference library licen[cs]e", "spdx org licenses libpng"),
    ("Unlicense", "unlicense", "(?:the )?unlicense", "unlicense org"),
    ("Unlicense", "public domain", "free and unencumbered software released into the public domain", "spdx org licenses unlicense"),
    ("WTFPL", "do what the fuck you want", "do what the fuck you want to public licen[cs]e", "wtfpl net"),
    ("CC0-1.0", "cc0", f"cc0(?: {_V}1 0)?(?: universal)?", "creativecommons org publicdomain zero 1 0"),
    ("PDM-1.0", "public domain", "public domain mark(?: 1 0)?", "creativecommons org publicdomain mark 1 0"),
    ("PSF-2.0", "python software foundation licen", f"python software foundation licen[cs]e(?: {_V}2)?", "python org psf license"),
    ("Python-2.0", "python licen", f"python licen[cs]e {_V}2(?: 0)?", "docs python org license"),
    ("PHP-3.01", "php licen", f"php licen[cs]e {_V}3 01", "php net license 3 01"),
    ("Ruby", "ruby licen", "ruby licen[cs]e", "ruby lang org en about license"),
    ("PostgreSQL", "postgresql licen", "postgresql licen[cs]e", "opensource org licenses postgresql"),
    ("OpenSSL", "openssl licen", "openssl licen[cs]e", "openssl org source license"),
    ("NCSA", "ncsa open source licen", "(?:university of illinois )?ncsa open source licen[cs]e", "opensource org licenses ncsa"),
    ("UPL-1.0", "universal permissive licen", f"universal permissive licen[cs]e(?: {_V}1 0)?", "oss oracle com licenses upl"),
    ("MS-PL", "microsoft public licen", "microsoft public licen[cs]e", "opensource org licenses ms pl"),
    ("MS-RL", "microsoft reciprocal licen", "microsoft reciprocal licen[cs]e", "opensource org licenses ms rl"),
    ("OSL-3.0", "open software licen", f"open software licen[cs]e {_V}3(?: 0)?", "opensource org licenses osl 3 0"),
    ("AFL-3.0", "academic free licen", f"academic free licen[cs]e {_V}3(?: 0)?", "opensource org licenses afl 3 0"),
    ("OFL-1.1", "open font licen", f"(?:sil )?open font licen[cs]e {_V}1 1", "scripts sil org ofl"),
    ("ODbL-1.0", "database licen", f"open (?:data commons open )?database licen[cs]e(?: {_V}1 0)?", "opendatacommons org licenses odbl"),
    ("ODC-By-1.0", "open data commons attribution licen", f"open data commons attribution licen[cs]e(?: {_V}1 0)?", "opendatacommons org licenses by"),
    ("PDDL-1.0", "public domain", "public domain dedication and licen[cs]e", "opendatacommons org licenses pddl"),
    ("CDLA-Permissive-2.0", "community data licen", f"community data licen[cs]e agreement permissive(?: {_V}2 0)?", "cdla dev permissive 2 0"),
    ("OGL-UK-3.0", "open government licen", f"open government licen[cs]e(?: {_V}3(?: 0)?)?", "nationalarchives gov uk doc open government licence version 3"),
    ("OpenRAIL-M", "rail m", "(?:creativeml )?open ?rail m(?: licen[cs]e)?", "huggingface co spaces compvis stable diffusion license"),
)

#: Creative Commons licenses: the letters of each and how its name goes on after "Creative Commons".
_CREATIVE_COMMONS = {
    "BY": _BY, "BY-SA": _BY + _SA, "BY-NC": _BY + _NC, "BY-ND": _BY + _ND,
    "BY-NC-SA": _BY + _NC + _SA, "BY-NC-ND": _BY + _NC + _ND,
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Label, keyword and signature of notices that name no exact license.
FAMILIES = (
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("gpl", "general public licen", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "general public licen", "(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("agpl", "affero general public licen", "(?:gnu )?affero general public licen[cs]e"),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]e"),
    ("mozilla", "mozilla public licen", "mozilla public licen[cs]e"),
    ("eclipse", "eclipse public licen", "eclipse public licen[cs]e"),
    ("artistic", "artistic licen", "artistic licen[cs]e"),
    ("creative-commons", "creative commons", "creative commons(?: licen[cs]e)?"),
    ("creative-commons", "cc by", "cc by(?: nc| sa| nd){0,3}"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)"),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}"),
)


def _words(spdx: str) -> str:
    return spdx.lower().replace("-", " ").replace(".", " ")


def rules() -> list[tuple[str, int, str, str]]:
    """All rules: label, priority, keyword, regular expression."""
    table = list(SIGNATURES)
    for letters, name in _CREATIVE_COMMONS.items():
        for version in _CC_VERSIONS:
            number = version.replace(".", " ")
            table.append((f"CC-{letters}-{version}", f"{number} ", f"{_CC}{name} {_V}{number}{_INTERNATIONAL}",
                          f"creativecommons org licenses {_words(letters)} {number}"))
    out = []
    for spdx in dict.fromkeys(row[0] for row in table):
        out.append((spdx, TAG, "spdx license identifier", f"spdx license identifier {_words(spdx)}(?: only| or later)?"))
    for spdx, keyword, name, address in table:
        out += [(spdx, ADDRESS, address, address), (spdx, NAME, keyword, name)]
    return out + [(label, FAMILY, keyword, pattern) for label, keyword, pattern in FAMILIES]


def _gates() -> tuple[str, ...]:
    """Words of which every match of every rule has one: the keywords, but for those that contain another.

    Most keywords contain "licen".  That of a Creative Commons name is a version
    number, found in many texts, so the start of the name stands for it.
    """
    versions = {f"{version.replace('.', ' ')} " for version in _CC_VERSIONS}
    found = {"licen", *(f" {name}" for name in _CC_NAMES), *(keyword for _, _, keyword, _ in rules())} - versions
    return tuple(sorted(x for x in found if not any(y in x for y in found - {x})))


#: A text without any of these has no detection.
GATES = _gates()


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(low: Column) -> Column:
    """All matches of all rules in a text: start, end (negated for sorting), priority, label."""
    table = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(keyword).alias("keyword"),
                 F.lit(f"(?<= )(?:{pattern})(?= )").alias("pattern"))
        for label, priority, keyword, pattern in rules()
    ])

    def places(rule: Column) -> Column:
        matched = F.regexp_extract_all(low, rule["pattern"], F.lit(0))
        between = F.split(low, rule["pattern"], -1)
        step = F.arrays_zip(F.slice(between, F.lit(1), F.size(matched)).alias("gap"), matched.alias("match"))
        none = F.array().cast("array<struct<start:int,until:int,priority:int,label:string>>")

        def add(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["gap"])
            end = start + F.length(x["match"])
            found = F.struct(start.alias("start"), (-end).alias("until"), rule["priority"].alias("priority"), rule["label"].alias("label"))
            return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

        return F.aggregate(step, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])

    return F.array_sort(F.flatten(F.transform(F.filter(table, lambda r: F.contains(low, r["keyword"])), places)))


def _unsuppressed(found: Column) -> Column:
    """Detections that lie within no other of the same or a higher priority.

    Sorted by start, then longest first: whatever contains a detection comes before it.
    """
    reach = [f"reach{p}" for p in range(len(CONFIDENCE))]
    none = F.array().cast("array<struct<start:int,until:int,priority:int,label:string>>")

    def add(state: Column, x: Column) -> Column:
        end = -x["until"]
        inside = F.lit(False)
        for p, name in enumerate(reach):
            inside = inside | ((x["priority"] >= p) & (state[name] >= end))
        return F.struct(
            *[F.when(x["priority"] == p, F.greatest(state[name], end)).otherwise(state[name]).alias(name) for p, name in enumerate(reach)],
            F.when(inside, state["kept"]).otherwise(F.array_append(state["kept"], x)).alias("kept"),
        )

    start = F.struct(*[F.lit(-1).alias(name) for name in reach], none.alias("kept"))
    return F.aggregate(found, start, add, lambda s: s["kept"])


def license_scan(docs: DataFrame) -> DataFrame:
    """License notices of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``; ``n_words``; for the fixed phrases
    of :data:`PHRASES` ``n_base`` (all places), ``first_word`` and ``last_word``
    (smallest and largest start, in words from 0; NULL if there is none) and
    ``base_labels``; ``labels`` of phrases and detections together; ``score``, the
    confidence of the surest one; and ``detections`` (start and end in the text's
    words joined by blanks, priority and label).  Labels are distinct, sorted and
    joined by commas.  A NULL or empty text has no words and no labels.
    """
    kept = docs.select(
        "doc_id",
        F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")).alias("w"),
    ).select("doc_id", F.when(F.col("w") == "", " ").otherwise(F.concat(F.lit(" "), "w", F.lit(" "))).alias("w"))
    low = F.col("low")
    gate = F.lit(False)
    for word in GATES:
        gate = gate | F.contains(low, F.lit(word))
    has_phrase = F.lit(False)
    for phrase in PHRASES:
        has_phrase = has_phrase | F.contains(low, F.lit(f" {phrase} "))
    pattern = F.lit("(?i)(?<= )(?:" + "|".join(PHRASES) + ")(?= )")
    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    no_text, no_found = F.array().cast("array<string>"), F.array().cast("array<struct<start:int,until:int,priority:int,label:string>>")
    found = (
        kept.select("doc_id", "w", F.lower("w").alias("low"))
        .select(
            "doc_id", (_spaces(F.col("w")) - 1).cast("bigint").alias("n_words"),
            F.when(has_phrase, F.split("w", pattern, -1)).otherwise(no_text).alias("between"),
            F.when(has_phrase, F.transform(F.regexp_extract_all("w", pattern, F.lit(0)), F.lower)).otherwise(no_text).alias("phrases"),
            F.when(gate, _unsuppressed(_detections(low))).otherwise(no_found).alias("found"),
        )
    )
    n_base = F.size("phrases").cast("bigint")
    base_labels = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: labels[p])))
    all_labels = F.array_sort(F.array_union(base_labels, F.transform("found", lambda d: d["label"])))
    sure = F.array(*[F.lit(c) for c in CONFIDENCE])
    return found.select(
        "doc_id", "n_words", n_base.alias("n_base"),
        F.when(n_base > 0, _spaces(F.element_at("between", 1)) - 1).cast("bigint").alias("first_word"),
        F.when(n_base > 0, F.col("n_words") - (_spaces(F.element_at("between", -1)) - 1) - _spaces(F.element_at("phrases", -1)) - 1)
        .cast("bigint").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(all_labels, ",").alias("labels"),
        F.greatest(
            F.when(n_base > 0, PHRASE_CONFIDENCE).otherwise(0.0),
            F.coalesce(F.array_max(F.transform("found", lambda d: sure[d["priority"]])), F.lit(0.0)),
        ).alias("score"),
        F.transform("found", lambda d: F.struct(d["start"].alias("start"), (-d["until"]).alias("end"),
                                                d["priority"].alias("priority"), d["label"].alias("label"))).alias("detections"),
    )
