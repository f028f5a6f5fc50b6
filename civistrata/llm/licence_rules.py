"""Patterns for known licence sentences, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with "license" spelled with an s and every run of non-alphanumeric
characters replaced by a single space, so "Version 2.0" becomes "version 2 0". Licences use their SPDX identifiers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceRule:
    """A rule that detects ``licence`` when the space-separated ids in ``sentences`` occur consecutively and in order.

    A ``fallback`` rule applies only if no earlier rule has matched the text.
    """

    licence: str
    sentences: str
    fallback: bool = False


@dataclass(frozen=True)
class LicenceCatalogue:
    """Patterns keyed by sentence id, rules in evaluation order, and lowercase prefilter keywords (``cues``).

    A sentence is looked up only if it contains a keyword and, once normalised, matches the ``gate`` regex. This avoids
    running the full pattern list on ordinary prose. Every known sentence must pass both prefilters.
    """

    sentences: Mapping[str, str]
    rules: Sequence[LicenceRule]
    cues: Sequence[str]
    gate: str = ""


_VERSION_PREFIX_PATTERN = " ?(?:version |v ?)?"
_VERSION_SUFFIX_PATTERN = r"(?: 0)?\b(?! \d\b)"
_PUBLISHED_BY_PATTERN = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER_PATTERN = "(?: of the license)? or (?:at your option )?(?:any )?later"
_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )\b(?:licensed|released|distributed|published|available|provided|modify it) under "
    r"(?:the terms of )?(?:the |an? )?|\bspdx license identifier |^license )"
)

# Name pattern and versions for each GNU licence family.
_GNU_LICENCES = {
    "GPL": ("(?:gnu )?(?:general public license(?: gpl)?|gpl)", ("2.0", "3.0")),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("(?:gnu )?(?:affero general public license(?: agpl)?|agpl)", ("3.0",)),
}
# Creative Commons licence elements (abbreviated and full forms), and the combinations and versions in use.
_CC_ELEMENTS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w*",
    "SA": "sa|share ?alike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    return (
        _VERSION_PREFIX_PATTERN
        + version.removesuffix(".0").replace(".", " ")
        + _VERSION_SUFFIX_PATTERN
    )


def _build_name_patterns() -> dict[str, str]:
    """Map each licence id to a regex that matches its name in a grant sentence."""
    patterns = {
        "MIT": r"mit\b(?! 0| no attribution)",
        "ISC": r"isc\b",
        "Apache-2.0": "apache(?: software)?(?: license)?"
        + _build_version_pattern("2.0"),
        "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
        "BSD-3-Clause": "bsd 3 clause|3 clause bsd|new bsd",
        "MPL-2.0": "(?:mozilla public license|mpl)" + _build_version_pattern("2.0"),
        "EPL-2.0": "(?:eclipse public license|epl)" + _build_version_pattern("2.0"),
        "BSL-1.0": "boost software license|bsl 1 0",
        "Unlicense": r"unlicense\b",
        "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero)\b|creative commons zero",
    }
    for family, (name, versions) in _GNU_LICENCES.items():
        patterns[family] = (
            rf"(?>{name})\b(?!{_PUBLISHED_BY_PATTERN}{_VERSION_PREFIX_PATTERN}\d)"
        )
        for version in versions:
            versioned_name = (
                f"{name}{_PUBLISHED_BY_PATTERN}{_build_version_pattern(version)}"
            )
            patterns[f"{family}-{version}-or-later"] = (
                versioned_name + _OR_LATER_PATTERN
            )
            patterns[f"{family}-{version}-only"] = (
                f"{versioned_name}(?!{_OR_LATER_PATTERN})"
            )
    for kind in _CC_KINDS:
        name = "(?:cc|creative commons(?: cc)?)" + "".join(
            f" (?:{_CC_ELEMENTS[part]})" for part in kind.split("-")
        )
        patterns[f"CC-{kind}"] = (
            rf"{name}\b(?! (?:{'|'.join(_CC_ELEMENTS.values())})\b|{_VERSION_PREFIX_PATTERN}\d)"
        )
        patterns |= {
            f"CC-{kind}-{version}": name + _build_version_pattern(version)
            for version in _CC_VERSIONS
        }
    return patterns


# Distinctive phrases that identify sentences in full licence texts and standard notices.
_CLAUSE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "mit_warranty": "the software is provided as is without warranty of any kind",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "isc_warranty": "the software is provided as is and .{1,60} disclaims? all warranties",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such and must not be misrepresented",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement including the above license grant",
    "apache_title": "apache license version 2 0 january 2004",
    "apache_terms": "license shall mean the terms and conditions for use reproduction and distribution",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "lgpl21_title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3_title": "gnu affero general public license version 3 19 november 2007",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "mozilla_notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|los derechos reservados",
}

# Order matters: a longer sequence must come before any rule that matches a prefix of it.
_CLAUSE_SEQUENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenceRule("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    LicenceRule("BSD-2-Clause", "bsd_grant bsd_source bsd_binary"),
    LicenceRule("MIT", "mit_grant mit_notice"),
    LicenceRule("MIT-0", "mit_grant mit_warranty"),
    LicenceRule("ISC", "isc_grant isc_notice"),
    LicenceRule("0BSD", "isc_grant isc_warranty"),
    LicenceRule("Zlib", "zlib_grant zlib_origin zlib_altered"),
    LicenceRule("BSL-1.0", "boost_grant boost_notice"),
    LicenceRule("Apache-2.0", "apache_title apache_terms"),
    # The text of a GNU licence does not say whether later versions apply too; only a notice does.
    LicenceRule("GPL-2.0", "gpl2_title gnu_verbatim"),
    LicenceRule("GPL-3.0", "gpl3_title gnu_verbatim"),
    LicenceRule("LGPL-2.1", "lgpl21_title gnu_verbatim"),
    LicenceRule("LGPL-3.0", "lgpl3_title gnu_verbatim"),
    LicenceRule("AGPL-3.0", "agpl3_title gnu_verbatim"),
    LicenceRule("MPL-2.0", "mozilla_notice"),
    LicenceRule("Unlicense", "unlicense_release public_domain"),
)

_PREFILTER_KEYWORDS = "licen under right permission warrant redistribut advertising misrepresent domain rechte droits derechos"

DEFAULT_CATALOGUE = LicenceCatalogue(
    sentences=_CLAUSE_PATTERNS
    | {
        f"under_{licence}": f"{_GRANT_PATTERN}(?:{name})"
        for licence, name in _build_name_patterns().items()
    },
    rules=(
        *_CLAUSE_SEQUENCE_RULES,
        *(
            LicenceRule(licence, f"under_{licence}")
            for licence in _build_name_patterns()
        ),
        LicenceRule("Public-Domain", "public_domain"),
        LicenceRule("All-Rights-Reserved", "rights_reserved", fallback=True),
    ),
    cues=_PREFILTER_KEYWORDS.split(),
    gate="|".join([_GRANT_PATTERN, *_CLAUSE_PATTERNS.values()]),
)
