"""Reference data for license detection: legal keywords, normalization rules, sentence patterns and matching rules."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license, usually named by its SPDX identifier, and the consecutive sentences that grant it."""

    license: str
    terms: str
    sentences: tuple[str, ...]


TERMS = ("public_domain", "permissive", "copyleft", "restricted")
"""License categories, ordered from least to most restrictive."""

# Keyword prefixes that flag a sentence as legal text. Every known sentence contains one.
CUE_PATTERN = (
    r"(?:un)?licen[cs]|copyright|rights\W+reserved|warrant|redistribut|permission|public\W+domain|advertising"
    r"|creative\W+commons|cc\W?(?:by\b|0)|[al]?gpl|(?:released|distributed)\W+under"
)

# Regex replacements, applied in order, that normalize a lowercased sentence to its canonical form.
NORMALIZATION_RULES = (
    (r"(?<=[0-9])\+", " or later"),
    (r"©", " copyright "),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    (r"[^\p{L}0-9.]+", " "),
    (r"licenc", "licens"),
    (r"(?<=[0-9])\.0\b", ""),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=[0-9])", " "),
    (r"\b([0-9](?:\.[0-9])?) of the ([al]?gpl)", "$2 $1"),
    (r"creative commons attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
    (r" +", " "),
)

NEGATION_PATTERN = r"\b(?:not|never|no longer|isn t) (?:be )?(?:licensed|released|distributed|available|covered) (?:under|by)\b"
"""Sentences matching this pattern do not grant a license, even if they name one."""

_GRANT_PATTERN = r"(?:\b(?:under|subject to|governed by|covered by|spdx license identifier)|^license)\b.{0,120}\b"
_GNU_VERSIONS = ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
_CC_TERMS = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
}


def _license_name_pattern(name: str) -> str:
    """Build a regex that matches a normalized license name unless another modifier or version follows it."""
    normalized = name.lower().removesuffix(".0").replace("-", " ").replace(".", r"\.")
    return normalized + (
        r"\b(?!\.)" if name[-1].isdigit() else r"\b(?! (?:nc|nd|sa|[2-4](?:\.[15])?)\b)"
    )


# Licenses that a single sentence can grant by name, mapped to their name pattern and terms.
_NAMED_LICENSES = {
    "MIT": (r"mit(?: license| or | and |$)", "permissive"),
    "ISC": (r"isc(?: license| or | and |$)", "permissive"),
    "Apache-2.0": (r"apache (?:software )?(?:license )?2\b", "permissive"),
    "BSD-2-Clause": (r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSD-3-Clause": (
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        "permissive",
    ),
    "CC0-1.0": (r"(?:cc0|creative commons zero)\b", "public_domain"),
    "Unlicense": (r"unlicense\b", "public_domain"),
    **{
        name: (_license_name_pattern(name), "copyleft")
        for name in ("MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0")
    },
    **{
        name: (_license_name_pattern(name), "copyleft")
        for name in (*_GNU_VERSIONS, "GPL", "LGPL", "AGPL")
    },
    **{
        name + version: (_license_name_pattern(name + version), terms)
        for name, terms in _CC_TERMS.items()
        for version in ("-2.0", "-2.5", "-3.0", "-4.0", "")
    },
}

# Maps each sentence id to the regex that a normalized sentence must match.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": _GRANT_PATTERN + pattern
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
    "or-later": r"gpl [0-9.]+ (?:of the license )?or (?:at your option )?(?:any )?later",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"this permission notice .{0,40}shall be included in all copies or substantial portions",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "isc-notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software without",
    "as-is": r"(?:software|program) is provided .{0,120}\bas is\b",
    "gnu-no-warranty": r"is distributed in the hope that it will be useful but without any warranty",
    "gnu-details": r"see the [al]?gpl for more details",
    "gnu-copy": r"you should have received a copy of the [al]?gpl",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"distributed under the license is distributed on an as is basis",
    "apache-details": r"see the license for the specific language governing permissions",
    "unencumbered": r"this is free and unencumbered software",
    "public-domain": r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "rights-reserved": r"\ball rights reserved\b",
}

BOILERPLATE_SENTENCE_IDS = (
    "as-is",
    "gnu-no-warranty",
    "gnu-details",
    "gnu-copy",
    "apache-copy",
    "apache-as-is",
    "apache-details",
)
"""Boilerplate sentences that often follow a license grant and do not affect which license applies."""

_BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")

# Rules are applied in order and consume the sentences they match, so more specific rules come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement", "as-is"),
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement", "as-is")
    ),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_CLAUSES, "as-is")),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-permission", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-permission", "isc-notice")),
    LicenseRule("0BSD", "permissive", ("isc-permission", "as-is")),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "public-domain")),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (f"grant:{name}", "or-later"))
        for name in _GNU_VERSIONS
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", (f"grant:{name}",))
        for name in _GNU_VERSIONS
    ),
    *(
        LicenseRule(name, terms, (f"grant:{name}",))
        for name, (_, terms) in _NAMED_LICENSES.items()
        if name not in _GNU_VERSIONS
    ),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "restricted", ("rights-reserved",)),
)
