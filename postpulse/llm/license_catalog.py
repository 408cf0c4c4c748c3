"""Catalog for the license scan: normalization rules, sentence patterns and sequence rules.

Licenses are named by their SPDX identifiers. Patterns are Java regular expressions.
"""

# Prefilter: sentences without any of these keywords are ignored. It runs before normalization,
# so it must accept every spelling of the licenses in LICENSE_NAME_PATTERNS.
LEGAL_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\s+reserved|permission|redistribut|warrant|liab(?:le|ility)"
    r"|public\s+domain|creative[\W_]*commons|cc[\W_]*(?:by|0|zero|attribution)|gpl|bsd|apache|©"
    r"|(?<![\pL\pN])(?:mpl|(?:gfdl|epl|isc|zlib|(?:the|under|identifier|or|and)[\W_]+mit)(?!\p{L}))"
)

# Replacements applied in order to a lowercased sentence, leaving single-spaced words and numbers.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"©|\(c\)(?= *\d{4})", " copyright "),
    (r"n['’]t\b", " not"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"(?:gnu )?(?:general public license|\bgpl)", "gpl"),
    (r"(?:gnu )?free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"apache (?:software )?license", "apache"),
    (r"creative ?commons(?: org licenses)?", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv\w*(?: works)?", "nd"),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"\b(\d(?:\.\d)?) of the ([al]?gpl)\b", "$2 $1"),
    (r"(?<=\d)\.0\b", ""),
)

# Sentences from well-known license texts and notices, keyed by sentence id, in order of appearance.
SENTENCE_PATTERNS = {
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice .{0,40}shall be included in all",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted provided that",
    "0bsd_permission": r"for any purpose with or without fee is hereby granted$",
    "bsd_permission": r"redistribution and use in source and binary forms .{0,40}are permitted",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright",
    "bsd_binary": r"redistributions in binary form must reproduce the (?:above )?copyright",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_see": r"see the [al]?gpl for more details",
    "gnu_copy": r"you should have received a copy of the [al]?gpl",
    "no_warranty": r"\bas is\b.{0,80}warrant|without any warranty",
    "no_liability": r"\bin no event (?:shall|will)\b",
}

# A sentence grants the licenses it names if it matches GRANT_PATTERN but not DENIAL_PATTERN.
GRANT_PATTERN = (
    r"\b(?:(?:re)?licensed|released|distributed|published|available|provided|offered|shared"
    r"|modify it|used) under\b|\b(?:subject to|governed by|covered by|licensed as)\b"
    r"|spdx license identifier|^(?:the )?(?:license|mit license$)"
)
DENIAL_PATTERN = (
    r"\b(?:not|never|no longer) (?:\w+ )?(?:(?:re)?licensed|released|distributed|published"
    r"|available|provided|offered|shared|used|subject|governed|covered|in the public)\b"
)

# Ownership notices, which may appear in the same sentence as a grant.
NOTICE_PATTERNS = {
    "copyright": r"\bcopyright (?:\w+ )?\d{4}\b",
    "reserved": r"\ball rights reserved\b",
    "public_domain": r"\b(?:is in|placed in|released into|dedicated to) the public domain\b",
}

_GNU_VERSIONS = {
    "GPL": (1, 2, 3),
    "LGPL": (2, 2.1, 3),
    "AGPL": (3,),
    "GFDL": (1.2, 1.3),
}
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = (1, 2, 2.5, 3, 4)
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"


def _version_pattern(version: float) -> str:
    return f"{version:g}".replace(".", r"\.") + r"(?![\d.])"


# License names as they appear in grants. A name without a version maps to an unversioned id.
LICENSE_NAME_PATTERNS = {
    "MIT": r"(?:the|under|identifier|license|or|and) mit\b",
    "ISC": r"isc\b",
    "Zlib": r"zlib\b",
    "Unlicense": r"unlicense\b",
    "Apache-1.1": r"apache 1\.1",
    "Apache-2.0": r"apache 2\b",
    "Apache": r"apache\b(?! \d| software| org)",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "BSD": r"(?:the|a|under) bsd\b(?! \d)",
    "MPL-1.1": r"mpl 1\.1",
    "MPL-2.0": r"mpl 2\b",
    "EPL-1.0": r"epl 1\b",
    "EPL-2.0": r"epl 2\b",
    "CC0-1.0": r"cc(?: ?0| zero)\b",
    **{family: rf"{family.lower()}\b(?! \d)" for family in _GNU_VERSIONS},
    **{
        f"{family}-{version:.1f}-{scope}": f"{family.lower()} {_version_pattern(version)}{ending}"
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for scope, ending in (("only", f"(?!{_OR_LATER})"), ("or-later", _OR_LATER))
    },
    **{
        f"CC-{terms}{suffix}": f"cc {terms.lower().replace('-', ' ')}{ending}"
        for terms in _CC_TERMS
        for suffix, ending in (
            ("", r"\b(?! (?:\d|(?:nc|nd|sa)\b))"),
            *(
                (f"-{version:.1f}", f" {_version_pattern(version)}")
                for version in _CC_VERSIONS
            ),
        )
    },
}

RESERVED = "LicenseRef-All-Rights-Reserved"
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"

# Each rule pairs a license with the sentence sequence that identifies it. A rule consumes the
# sentences it matches, so longer sequences must precede those they contain. An open license also
# consumes the customary "All rights reserved" in the preceding copyright lines.
_COPYRIGHT_PREFIX = r"(?:<copyright>(?:<reserved>)?){0,20}"
RULES = (
    (
        "BSD-3-Clause",
        _COPYRIGHT_PREFIX + "<bsd_permission><bsd_source><bsd_binary><bsd_endorsement>",
    ),
    ("BSD-2-Clause", _COPYRIGHT_PREFIX + "<bsd_permission><bsd_source><bsd_binary>"),
    ("BSD-1-Clause", _COPYRIGHT_PREFIX + "<bsd_permission><bsd_source>"),
    ("MIT", _COPYRIGHT_PREFIX + "<mit_permission><mit_notice>"),
    ("MIT-0", _COPYRIGHT_PREFIX + "<mit_permission><no_warranty>"),
    ("ISC", _COPYRIGHT_PREFIX + "<isc_permission>"),
    ("0BSD", _COPYRIGHT_PREFIX + "<0bsd_permission>"),
    ("Zlib", _COPYRIGHT_PREFIX + "<no_warranty><no_liability><zlib_permission>"),
    ("Unlicense", "<unlicense_release>"),
    ("$1", _COPYRIGHT_PREFIX + "<grant:([^>]+)>"),
    (PUBLIC_DOMAIN, "<public_domain>"),
    (RESERVED, "<reserved>"),
)

# License categories, most restrictive first, each with a pattern matching its license identifiers.
CATEGORY_PATTERNS = {
    "reserved": RESERVED,
    "restricted": r"-N[CD]\b",
    "copyleft": r"GPL|GFDL|MPL|EPL|-SA\b",
    "permissive": r".",
}
