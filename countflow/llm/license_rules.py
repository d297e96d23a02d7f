"""Signature rules for licence notices.

Patterns are matched against normalised text: ASCII letters in lower case, and
one space between words, so "Apache-2.0" reads "apache 2 0". Each rule names a
keyword that must occur before its pattern is tried.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    priority: int
    confidence: float


#: Label, keyword, and how the licence is written in running text.
NAMES = [
    ("mit", "mit", r"mit(?: x11| expat)?"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("apache-1.0", "apache", r"apache(?: software)?(?: license)?(?: version| v)? 1 0"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version| v)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?1(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public license(?: version| v)? ?2(?: 0)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: version| v)? ?3(?: 0)?"),
    ("gfdl-1.2", "documentation license", r"(?:gnu )?free documentation license(?: version| v)? ?1 2"),
    ("gfdl-1.3", "documentation license", r"(?:gnu )?free documentation license(?: version| v)? ?1 3"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|2 clause bsd|bsd 2 clause)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|3 clause bsd|bsd 3 clause)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|4 clause bsd|bsd 4 clause)"),
    ("0bsd", "bsd", r"(?:zero clause bsd|0bsd|bsd zero clause)"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("edl-1.0", "eclipse", r"eclipse distribution license(?: version| v)? ?1(?: 0)?"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: version| v)?(?: 1 0)?"),
    ("cpl-1.0", "common public", r"common public license(?: version| v)?(?: 1 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: version| v)? ?1 2"),
    ("eupl-1.1", "european union", r"european union public licen[cs]e(?: version| v)? ?1 1"),
    ("artistic-1.0", "artistic", r"artistic license(?: version| v)? ?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: version| v)? ?2(?: 0)?"),
    ("bsl-1.0", "boost", r"boost software license(?: version| v)?(?: 1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("libpng", "libpng", r"libpng"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "what the", r"do what the [a-z]+ you want to public license"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-2.0", "creative commons", r"creative commons attribution(?: license)?(?: version| v)? ?2 0"),
    ("cc-by-2.5", "creative commons", r"creative commons attribution(?: license)?(?: version| v)? ?2 5"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution(?: license)?(?: version| v)? ?3 0"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution(?: license)?(?: version| v)? ?4 0"),
    ("cc-by-sa-3.0", "share", r"(?:creative commons )?attribution share ?alike(?: license)?(?: version| v)? ?3 0"),
    ("cc-by-sa-4.0", "share", r"(?:creative commons )?attribution share ?alike(?: license)?(?: version| v)? ?4 0"),
    ("cc-by-nc-3.0", "commercial", r"(?:creative commons )?attribution non ?commercial(?: license)?(?: version| v)? ?3 0"),
    ("cc-by-nc-4.0", "commercial", r"(?:creative commons )?attribution non ?commercial(?: license)?(?: version| v)? ?4 0"),
    ("cc-by-nd-4.0", "derivatives", r"(?:creative commons )?attribution no ?derivatives(?: license)?(?: version| v)? ?4 0"),
    ("cc-by-4.0", "cc by", r"cc by ?4(?: 0)?"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa ?4(?: 0)?"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc ?4(?: 0)?"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", r"cc by nc sa ?4(?: 0)?"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", r"cc by nc nd ?4(?: 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version| v)?(?: 1 1)?"),
    ("odbl-1.0", "open database", r"open database license(?: version| v)?(?: 1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license(?: v?1 0)?"),
    ("ogl-uk-3.0", "open government", r"open government licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("psf-2.0", "python software", r"python software foundation license(?: version| v)?(?: 2)?"),
    ("ruby", "ruby", r"ruby license"),
    ("php-3.01", "php", r"php license(?: version| v)? ?3 01"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("openssl", "openssl", r"openssl license"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("afl-3.0", "academic free", r"academic free license(?: version| v)? ?3(?: 0)?"),
    ("osl-3.0", "open software", r"open software license(?: version| v)? ?3(?: 0)?"),
    ("sspl-1.0", "server side", r"server side public license(?: version| v)?(?: 1)?"),
    ("busl-1.1", "business source", r"business source license(?: version| v)?(?: 1 1)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: version| v)? ?2(?: 0)?"),
]

#: Three ways to state a named licence: a tag, a grant and a mention.
FORMS = [
    ("spdx license identifier {name}(?: only| or later)?", 90, 1.0),
    ("(?:licen[cs]ed|released|distributed|available|provided|published)(?: to you)? under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[cs]e)?(?: or later)?", 70, 0.95),
    ("(?:the )?{name} licen[cs]e", 50, 0.8),
]

#: Sentences that only one licence, or one kind of notice, contains.
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledg"),
    ("apache-2.0", "apache", r"you may not use this file except in compliance with the license you may obtain a copy of the license at(?: http)?(?: www)? apache org"),
    ("gpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2.0", "either version 2", r"gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "either version 3", r"gnu general public license as published by the free software foundation either version 3"),
    ("lgpl", "lesser general", r"under the terms of the gnu lesser general public license"),
    ("agpl", "affero", r"under the terms of the gnu affero general public license"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("apache", "apache", r"apache license"),
    ("mit", "mit", r"mit license"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsl-1.0", "obtaining a copy", r"boost software license version 1 0"),
    ("zlib", "as is without", r"provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "public domain", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived all", r"has waived all copyright and related or neighboring rights"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc", "creative commons", r"licensed under a creative commons"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "rights reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|use|distribution|reproduction) of this (?:file|software|document|work)"),
    ("see-license-file", "license file", r"see (?:the )?license file(?: in the project root)? for (?:details|license information|full license information)"),
]


def rules() -> list[Rule]:
    """All rules, those of the highest priority first."""
    made = []
    for label, keyword, name in NAMES:
        for form, priority, confidence in FORMS:
            made.append((label, keyword, form.format(name=f"(?:{name})"), priority, confidence))
        if "licen" in name:  # such a name says by itself what it is
            made.append((label, keyword, name, 45, 0.8))
    # A full sentence is sure; the short ones at the end of a family only hint at it.
    made += [(label, keyword, text, 80 if len(text) > 60 else 30, 0.95 if len(text) > 60 else 0.6) for label, keyword, text in SENTENCES]
    compiled = [
        Rule(label, keyword, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()), priority, confidence)
        for label, keyword, pattern, priority, confidence in made
    ]
    return sorted(compiled, key=lambda rule: -rule.priority)
