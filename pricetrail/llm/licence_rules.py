"""Sentence patterns and sequence rules for common licences and licence notices.

Sentence patterns are Java regular expressions over normalised text: lower case, American spelling,
single spaces and no punctuation. Patterns match substrings, so a sentence may contain extra text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Rule(NamedTuple):
    """A licence, its kind and its ordered sentence ids. A ``?`` suffix marks an id as optional."""

    licence: str
    kind: str
    sentences: str


@dataclass(frozen=True)
class Catalogue:
    """Prefilter keywords, sentence patterns and licence rules. Earlier rules take precedence."""

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[Rule, ...]


# Ordered from least to most restrictive.
KINDS = ("public_domain", "permissive", "copyleft", "restricted", "reserved")

# Prefilter: a sentence with none of these keywords is never tested against the patterns below, so
# anything they can match must contain at least one.
_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "liable",
    "endorse",
    "advertising",
    "public",
    "commons",
    "software",
    "released",
    "under",
    "covered",
    "governed",
    "terms",
    "gpl",
    "gnu",
)

# Phrases that precede the licence name in a licence declaration.
_GRANT_PHRASE = (
    r"(?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|(?:governed|covered) by|subject to the terms of|spdx license identifier|^license)"
)
_NOT_NEGATED = r"(?<!\b(?:not|never|no longer|n t)(?: be| been)? )"
_FILLER_WORDS = r"(?: (?!not\b|than\b|unlike\b|with\b)\w+){0,10}? "
# The leading lookahead avoids evaluating the expensive lookbehind at almost every position.
_GRANT_PREFIX = rf"\b(?={_GRANT_PHRASE}){_NOT_NEGATED}{_GRANT_PHRASE}{_FILLER_WORDS}"
_VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?"
_UNVERSIONED = rf"\b(?!{_VERSION}\d)"

_GPL = r"(?<!lesser |library |affero )(?:general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) (?:general public license|gpl)|lgpl)"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)\b"
_SA = r" (?:sa|share ?alike)\b"
_ND = r" (?:nd|no ?deriv\w+)\b"

# Licences that a single sentence can grant by name: (SPDX identifier, kind, name pattern).
_NAMED_LICENCES = [
    ("MIT", "permissive", r"(?:mit|expat)\b"),
    ("ISC", "permissive", r"isc\b"),
    ("Zlib", "permissive", r"zlib\b"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1 0)\b"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?(?: license)?{_VERSION}2\b"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)\b"),
    ("MPL-2.0", "copyleft", rf"(?:mozilla public license|mpl){_VERSION}2\b"),
    ("EPL-1.0", "copyleft", rf"(?:eclipse public license|epl){_VERSION}1\b"),
    ("EPL-2.0", "copyleft", rf"(?:eclipse public license|epl){_VERSION}2\b"),
    ("LicenseRef-GPL", "copyleft", _GPL + _UNVERSIONED),
    ("LicenseRef-LGPL", "copyleft", _LGPL + _UNVERSIONED),
    ("LicenseRef-GFDL", "copyleft", r"(?:gnu free documentation license|gfdl)\b"),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)\b"),
    ("Unlicense", "public_domain", r"unlicense\b"),
]

# GNU licences, each with an "-only" and an "-or-later" variant.
_GNU_LICENCES = [
    ("GPL-2.0", rf"{_GPL}{_VERSION}2\b"),
    ("GPL-3.0", rf"{_GPL}{_VERSION}3\b"),
    ("LGPL-2.1", rf"{_LGPL}{_VERSION}2 1\b"),
    ("LGPL-3.0", rf"{_LGPL}{_VERSION}3\b"),
    ("AGPL-3.0", rf"(?:affero (?:general public license|gpl)|agpl){_VERSION}3\b"),
]

# Creative Commons licences by their conditions; each comes in several versions.
_CREATIVE_COMMONS = [
    ("CC-BY", "permissive", rf"{_CC_BY}\b(?!{_NC}|{_SA}|{_ND})"),
    ("CC-BY-SA", "copyleft", _CC_BY + _SA),
    ("CC-BY-ND", "restricted", _CC_BY + _ND),
    ("CC-BY-NC", "restricted", f"{_CC_BY}{_NC}(?!{_SA}|{_ND})"),
    ("CC-BY-NC-SA", "restricted", _CC_BY + _NC + _SA),
    ("CC-BY-NC-ND", "restricted", _CC_BY + _NC + _ND),
]
_CC_VERSIONS = {
    "{}-4.0": rf"(?: license)?{_VERSION}4\b",
    "{}-3.0": rf"(?: license)?{_VERSION}3\b",
    "LicenseRef-{}": rf"(?!(?: license)?{_VERSION}[34]\b)",
}

# Patterns for clauses in the licence texts, keyed by sentence id.
_CLAUSES = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of "
    "this software .{0,80}to deal in the software without restriction",
    "MIT_NOTICE": "the above copyright notice and this permission notice .{0,40}shall be included",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted provided that",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification "
    "are permitted provided that",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose including "
    "commercial applications",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_RELEASE": "free and unencumbered software released into the public domain",
    "UNLICENSE_GRANT": "anyone is free to copy modify publish use compile sell or distribute",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_AS_IS": "distributed under the license is distributed on an as is basis",
    "APACHE_SEE": "see the license for the specific language governing permissions",
    "GNU_LATER": r"(?:gpl|general public license).{0,140}\b(?:any|or) later\b",
    "GNU_NO_WARRANTY": "distributed in the hope that it will be useful but without any warranty",
    "GNU_SEE": "see the gnu .{0,10}general public license for more details",
    "GNU_COPY": "you should have received a copy of the gnu",
    "AS_IS": "(?:the|this) software is provided (?:by .{0,80})?as is",
    "NO_LIABILITY": "in no event (?:shall|will) .{0,80}be (?:held )?liable for any",
    "PUBLIC_DOMAIN": r"\bthis \w+ (?:is|has been) (?:hereby )?"
    r"(?:in|dedicated to|(?:placed|released) in(?:to)?) the public domain",
    "RIGHTS_RESERVED": r"\ball rights reserved",
}

_BSD = "RIGHTS_RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY"
_DISCLAIMER = "AS_IS? NO_LIABILITY?"
_GNU_TAIL = "GNU_NO_WARRANTY? GNU_SEE? GNU_COPY?"

_TEXT_RULES = [
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT {_DISCLAIMER}",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT {_DISCLAIMER}"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} AS_IS NO_LIABILITY?"),
    Rule(
        "MIT", "permissive", "RIGHTS_RESERVED? MIT_GRANT MIT_NOTICE AS_IS NO_LIABILITY?"
    ),
    Rule("ISC", "permissive", f"RIGHTS_RESERVED? ISC_GRANT {_DISCLAIMER}"),
    Rule("Zlib", "permissive", f"{_DISCLAIMER} ZLIB_GRANT ZLIB_ORIGIN"),
    Rule(
        "Unlicense",
        "public_domain",
        f"UNLICENSE_RELEASE UNLICENSE_GRANT? {_DISCLAIMER}",
    ),
    Rule(
        "Apache-2.0",
        "permissive",
        "RIGHTS_RESERVED? UNDER_APACHE_2_0 APACHE_COPY APACHE_AS_IS? APACHE_SEE?",
    ),
]
_FALLBACK_RULES = [
    Rule("LicenseRef-Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    Rule("LicenseRef-All-Rights-Reserved", "reserved", "RIGHTS_RESERVED"),
]


def _grant_sentence_id(licence: str) -> str:
    """Return the id of the sentence that grants a licence by name."""
    name = licence.removeprefix("LicenseRef-").upper()
    return "UNDER_" + name.replace("-", "_").replace(".", "_")


def common_licences() -> Catalogue:
    """Build the catalogue of common open-source and Creative Commons licences."""
    named_licences = _NAMED_LICENCES + [
        (id_template.format(licence), kind, pattern + version_pattern)
        for licence, kind, pattern in _CREATIVE_COMMONS
        for id_template, version_pattern in _CC_VERSIONS.items()
    ]
    grants = {
        _grant_sentence_id(licence): _GRANT_PREFIX + pattern
        for licence, *_, pattern in [*named_licences, *_GNU_LICENCES]
    }
    gnu_rules = [
        Rule(f"{licence}-{scope}", "copyleft", f"{sentences} {_GNU_TAIL}")
        for licence, _ in _GNU_LICENCES
        for scope, sentences in (
            ("or-later", f"{_grant_sentence_id(licence)} GNU_LATER"),
            ("only", _grant_sentence_id(licence)),
        )
    ]
    grant_rules = [
        Rule(licence, kind, _grant_sentence_id(licence))
        for licence, kind, _ in named_licences
    ]
    rules = (*_TEXT_RULES, *gnu_rules, *grant_rules, *_FALLBACK_RULES)
    return Catalogue(_KEYWORDS, {**grants, **_CLAUSES}, rules)
