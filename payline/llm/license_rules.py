"""Signature rules for license and copyright wording.

A rule is a sequence of word patterns, read over lower-case words without
punctuation: ``version?`` is optional, ``v2|2`` is either. ``RULES`` holds (label,
priority, keyword, regular expression); a rule is tried only on texts that hold
its keyword as a word. Priorities: 4 machine-readable tag, 3 license notice,
2 named license, 1 phrase that only hints at one.
"""

from __future__ import annotations

#: Phrases whose every place is reported, whatever other rules find there.
BASE = [
    ("cc-by", 1, "cc", "cc by"),
    ("gpl", 1, "license", "general public license"),
    ("reserved", 1, "rights", "all rights reserved"),
]

#: Label, then the license's name as people write it.
NAMES = [
    ("agpl-3.0", "gnu? affero general public license version|v? 3|v3 0?"),
    ("apache-1.1", "apache software? license version|v? 1 1"),
    ("apache-2.0", "apache software? license version|v? 2 0?"),
    ("artistic-1.0", "artistic license version? 1 0"),
    ("artistic-2.0", "artistic license version? 2 0"),
    ("afl-3.0", "academic free license version|v? 3 0"),
    ("bsd-2-clause", "bsd 2|two clause license"),
    ("bsd-2-clause", "simplified bsd license"),
    ("bsd-3-clause", "bsd 3|three clause license"),
    ("bsd-3-clause", "new|revised|modified bsd license"),
    ("bsd-4-clause", "original bsd license"),
    ("bsl-1.0", "boost software license version? 1 0"),
    ("cc0-1.0", "cc0 1 0 universal? license?"),
    ("cddl-1.0", "common development and distribution license version? 1 0"),
    ("cddl-1.1", "common development and distribution license version? 1 1"),
    ("cecill-2.1", "cecill free? software? license version? 2 1"),
    ("cpl-1.0", "common public license version? 1 0"),
    ("ecl-2.0", "educational community license version? 2 0"),
    ("epl-1.0", "eclipse public license version|v? 1 0"),
    ("epl-2.0", "eclipse public license version|v? 2 0"),
    ("eupl-1.1", "european union public licence|license version|v? 1 1"),
    ("eupl-1.2", "european union public licence|license version|v? 1 2"),
    ("fdl-1.2", "gnu? free documentation license version? 1 2"),
    ("fdl-1.3", "gnu? free documentation license version? 1 3"),
    ("gpl-2.0", "gnu? general public license version|v? 2|v2 0?"),
    ("gpl-3.0", "gnu? general public license version|v? 3|v3 0?"),
    ("isc", "isc license"),
    ("lgpl-2.0", "gnu? library general public license version|v? 2|v2 0?"),
    ("lgpl-2.1", "gnu? lesser general public license version|v? 2 1"),
    ("lgpl-3.0", "gnu? lesser general public license version|v? 3|v3 0?"),
    ("lppl-1.3", "latex project public license version? 1 3|3c"),
    ("mit", "mit license"),
    ("mit", "x11|expat license"),
    ("mpl-1.1", "mozilla public license version|v? 1 1"),
    ("mpl-2.0", "mozilla public license version|v? 2 0"),
    ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("ncsa", "university of illinois ncsa open source license"),
    ("odbl-1.0", "open database license version|v? 1? 0?"),
    ("ofl-1.1", "sil? open font license version? 1 1"),
    ("openssl", "openssl license"),
    ("osl-3.0", "open software license version|v? 3 0"),
    ("php-3.01", "php license version? 3 01"),
    ("postgresql", "postgresql license"),
    ("python-2.0", "python software foundation license version? 2?"),
    ("qpl-1.0", "q public license version? 1 0"),
    ("ruby", "ruby license"),
    ("unlicense", "the unlicense license?"),
    ("upl-1.0", "universal permissive license version|v? 1 0"),
    ("vim", "vim license"),
    ("w3c", "w3c software notice? and? license"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("zlib", "zlib license"),
    ("zpl-2.1", "zope public license version? 2 1"),
]

#: Ways to place a text under a license; each is combined with every name above.
NOTICES = [
    "licensed under the? terms? of? the? {}",
    "released under the? terms? of? the? {}",
    "distributed under the? terms? of? the? {}",
    "available under the? terms? of? the? {}",
    "subject to the? terms? of? the? {}",
]

#: Wording that stands for a license or a claim without naming it in full.
PHRASES = [
    ("apache-2.0", 3, "apache", "apache org licenses license 2 0"),
    ("bsd", 2, "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", 2, "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", 2, "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd", 1, "bsd", "bsd license"),
    ("cc-by", 2, "attribution", "creative commons attribution"),
    ("cc-by-sa", 3, "attribution", "creative commons attribution share|sharealike alike?"),
    ("cc-by-nc", 3, "attribution", "creative commons attribution non|noncommercial commercial?"),
    ("copyright", 1, "copyright", "copyright c? \\d+"),
    ("copyright", 1, "copyright", "c copyright"),
    ("gpl", 2, "gpl", "gnu? gpl"),
    ("gpl-2.0", 2, "gplv2", "gplv2"),
    ("gpl-3.0", 2, "gplv3", "gplv3"),
    ("gpl", 3, "gnu", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", 3, "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("lgpl", 2, "lgpl", "gnu? lgpl"),
    ("mit", 3, "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", 2, "warranty", "the software is provided as is without warranty of any kind"),
    ("proprietary", 2, "proprietary", "proprietary and confidential"),
    ("proprietary", 2, "permission", "may not be reproduced without prior? written? permission"),
    ("public-domain", 2, "domain", "released|dedicated into|to the public domain"),
    ("public-domain", 1, "domain", "in the public domain"),
    ("reserved", 1, "rights", "some rights reserved"),
    ("unlicense", 3, "unencumbered", "free and unencumbered software released into the public domain"),
    ("zlib", 3, "warranty", "provided as is without any express or implied warranty"),
]


def _creative_commons() -> list[tuple[str, int, str, str]]:
    """The numbered licenses of the family, as codes: cc by nc sa 4 0."""
    kinds = ["by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"]
    versions = ["1 0", "2 0", "2 5", "3 0", "4 0"]
    named = [(f"cc-{k}-{v.replace(' ', '.')}", 2, "cc", f"cc {k} {v}") for k in kinds for v in versions]
    plain = [(f"cc-{k}", 2, "cc", f"cc {k}") for k in kinds[1:]]
    return [(label.replace(" ", "-"), *rest) for label, *rest in named + plain]


#: Words that many licenses share; they choose a rule only if it has no other.
COMMON = {"license", "public", "software", "the", "of", "to", "and", "do", "what", "new", "open", "free", "common"}


def _keyword(words: str) -> str:
    """The most telling word that a pattern can't do without."""
    fixed = [w for w in words.split() if w.isalnum()]
    return next((w for w in fixed if w not in COMMON and not w.isdigit()), "license")


def _tags() -> list[tuple[str, int, str, str]]:
    labels = dict.fromkeys(label for label, _ in NAMES)
    spell = lambda label: " ".join("".join(c if c.isalnum() else " " for c in label).split())
    return [(label, 4, "spdx", f"spdx license identifier {spell(label)}") for label in labels]


def as_regex(words: str) -> str:
    """A regular expression over a text in which every word stands between two spaces of its own."""
    out = []
    for w in words.split():
        optional, w = w.endswith("?"), w.removesuffix("?")
        out.append(f"(?: (?:{w}) )?" if optional else f" (?:{w}) " if "|" in w else f" {w} ")
    return "".join(out)


def all_rules() -> list[tuple[str, int, str, str]]:
    named = [(label, 2, _keyword(name), name) for label, name in NAMES]
    notices = [(label, 3, _keyword(name), form.format(name)) for label, name in NAMES for form in NOTICES]
    rules = BASE + PHRASES + named + notices + _creative_commons() + _tags()
    return [(label, priority, keyword, as_regex(words)) for label, priority, keyword, words in rules]


RULES = all_rules()
