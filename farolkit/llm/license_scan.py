"""License notices in documents, by ordered signature rules over normalized words."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count wherever their words follow each other, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and title of each license.  A title is a regular expression over lower-case words
#: joined by single spaces and begins with a plain word.
LICENSE_TITLES = [
    ("0bsd", "zero clause bsd"), ("0bsd", "bsd zero clause"), ("afl-3.0", "academic free license(?: v(?:ersion)? ?3(?: 0)?| 3(?: 0)?)?"),
    ("agpl-3.0", "gnu affero general public license(?: v(?:ersion)? ?3(?: 0)?| 3(?: 0)?)?"), ("agpl-3.0", "affero general public license"), ("agpl-3.0", "agpl ?v?3?"),
    ("apache-1.1", "apache (?:software )?license,? (?:version )?1 1"), ("apache-2.0", "apache (?:software )?license(?: v(?:ersion)?)? ?2(?: 0)?"), ("apache-2.0", "apache 2(?: 0)?"),
    ("artistic-2.0", "artistic license(?: 2(?: 0)?)?"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-2-clause", "simplified bsd"), ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-3-clause", "new bsd"), ("bsd-3-clause", "modified bsd"), ("bsd-4-clause", "bsd 4 clause"), ("bsd", "bsd(?: style)? license"), ("bsl-1.0", "boost software license"),
    ("cc-by-4.0", "creative commons attribution(?: international)? 4 0"), ("cc-by-3.0", "creative commons attribution(?: unported)? 3 0"),
    ("cc-by-sa", "creative commons attribution share ?alike"), ("cc-by-sa", "cc by sa"), ("cc-by-nc", "creative commons attribution non ?commercial"), ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:s|atives)"), ("cc-by-nd", "cc by nd"), ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-sa", "cc by nc sa"), ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:s|atives)"), ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by", "creative commons attribution"), ("cc0-1.0", "creative commons zero"), ("cc0-1.0", "cc0"), ("cc0-1.0", "cc zero"), ("creative-commons", "creative commons license"),
    ("cddl-1.0", "common development and distribution license"), ("cecill-2.1", "cecill(?: free software license)?"), ("cpl-1.0", "common public license"),
    ("ecl-2.0", "educational community license"), ("epl-1.0", "eclipse public license v? ?1(?: 0)?"), ("epl-2.0", "eclipse public license(?: v? ?2(?: 0)?)?"),
    ("eupl-1.2", "european union public licen[cs]e"), ("gfdl", "gnu free documentation license"), ("gpl-1.0", "gnu general public license v?(?:ersion )?1(?: 0)?"),
    ("gpl-2.0", "gnu general public license v?(?:ersion )?2(?: 0)?"), ("gpl-3.0", "gnu general public license v?(?:ersion )?3(?: 0)?"), ("gpl-2.0", "gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl(?: version)? ?v?3(?: 0)?"), ("gpl", "gnu gpl"), ("ipl-1.0", "ibm public license"), ("isc", "isc license"), ("lgpl-2.1", "gnu lesser general public license v?(?:ersion )?2 1"),
    ("lgpl-3.0", "gnu lesser general public license v?(?:ersion )?3(?: 0)?"), ("lgpl", "gnu lesser general public license"), ("lgpl", "gnu library general public license"),
    ("lgpl-2.1", "lgpl(?: version)? ?v?2 1"), ("lgpl-3.0", "lgpl(?: version)? ?v?3(?: 0)?"), ("lgpl", "lgpl"), ("lppl-1.3c", "latex project public license"), ("mit", "mit licen[cs]e"), ("mit", "expat license"), ("mpl-1.1", "mozilla public license (?:v(?:ersion)? ?)?1 1"),
    ("mpl-2.0", "mozilla public license(?: (?:v(?:ersion)? ?)?2(?: 0)?)?"), ("ms-pl", "microsoft public license"), ("ms-rl", "microsoft reciprocal license"), ("ncsa", "university of illinois ncsa"),
    ("odbl-1.0", "open database license"), ("odc-by-1.0", "open data commons attribution"), ("ofl-1.1", "sil open font license"), ("osl-3.0", "open software license"),
    ("postgresql", "postgresql license"), ("psf-2.0", "python software foundation license"), ("public-domain", "public domain"), ("unlicense", "unlicense"),
    ("upl-1.0", "universal permissive license"), ("wtfpl", "wtfpl"), ("zlib", "zlib license"), ("zpl-2.1", "zope public license"),
]
#: How texts grant a license: priority, confidence and the words before the title.
GRANTS = [
    (3, 0.95, "licensed under (?:the )?(?:terms of (?:the )?)?"), (3, 0.95, "released under (?:the )?(?:terms of (?:the )?)?"), (3, 0.95, "distributed under (?:the )?(?:terms of (?:the )?)?"),
    (3, 0.9, "available under (?:the )?(?:terms of (?:the )?)?"), (3, 0.9, "published under (?:the )?(?:terms of (?:the )?)?"), (2, 0.9, "spdx license identifier "), (1, 0.7, ""),
]
#: The standard headers of the GNU licenses name the version after the publisher.
PUBLISHED = " as published by the free software foundation (?:either )?version "
HEADERS = [
    ("gpl-2.0", "gnu general public license" + PUBLISHED + "2"), ("gpl-3.0", "gnu general public license" + PUBLISHED + "3"),
    ("lgpl-2.0", "gnu (?:lesser|library) general public license" + PUBLISHED + "2"), ("lgpl-2.1", "gnu lesser general public license" + PUBLISHED + "2 1"),
    ("lgpl-3.0", "gnu lesser general public license" + PUBLISHED + "3"), ("agpl-3.0", "gnu affero general public license" + PUBLISHED + "3"),
]
#: Notices without a license's name: label, confidence and pattern.
NOTICES = [
    ("mit", 0.9, "permission is hereby granted free of charge to any person obtaining a copy"), ("isc", 0.9, "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", 0.9, "redistribution and use in source and binary forms with or without modification"), ("proprietary", 0.6, "all rights reserved"),
    ("proprietary", 0.6, "no part of this (?:publication|book|work) may be reproduced"), ("public-domain", 0.8, "dedicated to the public domain"),
    ("unlicense", 0.9, "this is free and unencumbered software released into the public domain"),
]
#: Words that a rule looks at, from its first one on.
REACH = 16
#: Words that begin a title too, since its version can be joined to its first word.
JOINED_WORDS = {"gpl": ("gplv2", "gplv3", "gpl2", "gpl3"), "agpl": ("agplv3", "agplv", "agpl3"), "lgpl": ("lgplv2", "lgplv3", "lgpl2", "lgpl3")}
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_rules() -> list[dict]:
    """All rules in order: each title in each form of grant, each label as a declared identifier,
    the standard headers, then the notices without a title."""
    rules = [(label, priority, confidence, before + title, title.split(" ")[0].split("(")[0]) for priority, confidence, before in GRANTS for label, title in LICENSE_TITLES]
    identifiers = sorted({label for label, _ in LICENSE_TITLES} | {label for label, _ in HEADERS})
    rules += [(label, 4, 0.99, "spdx license identifier " + re.sub("[-.]", " ", label), "spdx") for label in identifiers]
    rules += [(label, 3, 0.95, pattern, "published") for label, pattern in HEADERS]
    rules += [(label, 1, confidence, pattern, pattern.split(" ")[1]) for label, confidence, pattern in NOTICES]
    return [{"label": label, "priority": priority, "confidence": confidence, "pattern": f"^(?:{pattern})(?= |$)", "first": pattern.split(" ")[0].split("(")[0], "keyword": keyword}
            for label, priority, confidence, pattern, keyword in rules]


_RULES = "map<string,array<struct<label:string,priority:int,confidence:double,pattern:string,keyword:string>>>"


def _rules_by_first_word() -> tuple[Column, list[str]]:
    by_first: dict[str, list[dict]] = {}
    for rule in license_rules():
        for first in (rule["first"], *JOINED_WORDS.get(rule["first"], ())):
            by_first.setdefault(first, []).append(rule)
    return F.from_json(F.lit(json.dumps(by_first)), _RULES), sorted(by_first)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``base`` and ``found``.

    Words are runs of ASCII letters in lower case, digits and characters beyond ASCII.
    ``base`` lists every place of a base phrase as (place, label), places in words from 0.
    ``found`` lists the detections of the signature rules as (start, end, priority,
    confidence, label).  Rules are tried only at words that begin one, and only if their
    keyword is near.  At each word the longest match wins, then the highest priority; a
    detection inside a longer one is dropped.

    Null texts count as empty; null and repeated ids are kept as they are.  Other columns
    are ignored.  Documents without any license word skip all of this but the word count.
    """
    rules, first_words = _rules_by_first_word()
    text = F.coalesce(F.col(text_column), F.lit(""))
    lower = F.lower(text)
    keywords = ("licen", "copyright", "rights reserved", "public domain", "creative", "gpl", "cc", "spdx", "permission", "redistribution", "apache", "bsd", "mozilla", "cecill", "reproduced", "unencumbered", "wtfpl", "ncsa", "commons")
    gate = F.lit(False)
    for keyword in keywords:
        if keyword == "cc":
            gate = gate | F.regexp_like(lower, F.lit("cc(?:0|[^0-9a-z]+(?:by|zero))"))
        elif " " in keyword:  # any separators can stand between the words
            gate = gate | F.regexp_like(lower, F.lit(keyword.replace(" ", SEPARATORS)))
        else:
            gate = gate | F.contains(lower, F.lit(keyword))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), gate.alias("gate"))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    joined = F.trim(F.regexp_replace(F.translate("text", capitals, small), SEPARATORS, " "))
    rows = rows.select("id", F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
                       F.when(F.col("gate"), F.split(joined, " ")).otherwise(F.array().cast("array<string>")).alias("words"))
    anchors = F.filter(F.transform("words", lambda w, k: F.when(w.isin(first_words), k)), F.isnotnull)
    rows = rows.withColumn("windows", F.transform(anchors, lambda k: F.struct(k.alias("place"), F.array_join(F.slice("words", k + 1, REACH), " ").alias("words"))))
    rows = rows.select("id", "n_words", F.filter("windows", lambda w: w["words"] != "").alias("windows"))

    base = F.expr("filter(transform(windows, w -> struct(w.place as place, {} as label)), b -> b.label is not null)".format(_case()))

    def best(window: Column) -> Column:
        near = F.filter(F.element_at(rules, F.substring_index(window["words"], " ", 1)), lambda r: F.contains(window["words"], r["keyword"]))
        tried = F.transform(near, lambda r: F.struct(F.regexp_substr(window["words"], r["pattern"]).alias("match"), r.alias("rule")))
        matched = F.filter(tried, lambda t: F.isnotnull(t["match"]))
        return F.array_max(F.transform(matched, lambda t: F.struct(
            F.size(F.split(t["match"], " ")).alias("length"), t["rule"]["priority"].alias("priority"), t["rule"]["confidence"].alias("confidence"), t["rule"]["label"].alias("label"))))

    detections = F.filter(F.transform("windows", lambda w: F.struct(w["place"].alias("place"), best(w).alias("best"))), lambda d: F.isnotnull(d["best"]))
    rows = rows.select("id", "n_words", base.alias("base"), detections.alias("detections"))
    # A detection starts at its own word and spans REACH words at most, so only the REACH before it can contain it.
    end = lambda d: d["place"] + d["best"]["length"]
    outer = F.filter("detections", lambda d, k: ~F.exists(F.slice("detections", F.greatest(k - REACH + 1, F.lit(1)), F.least(k, F.lit(REACH))), lambda e: end(e) >= end(d)))
    found = F.transform(outer, lambda d: F.struct(d["place"].alias("start"), end(d).alias("end"), d["best"]["priority"].alias("priority"),
                                                  d["best"]["confidence"].alias("confidence"), d["best"]["label"].alias("label")))
    return rows.select(F.col("id").alias(id_column), "n_words", "base", found.alias("found"))


def _case() -> str:
    """The label of the base phrase that a window begins with."""
    whens = " ".join(f"when startswith(concat(w.words, ' '), '{words} ') then '{label}'" for words, label in BASE_PHRASES.items())
    return f"case {whens} end"
