"""Signature rules for licence mentions, over lower-case words joined by single spaces.

``NAMES`` lists, from the most to the least specific name, a label, a keyword that every
match contains, and the pattern of the name.  A rule is tried only on texts with its
keyword and with the words that its form of statement needs.  ``SENTENCES`` are the
telling parts of licence texts.  ``SHORT_NAMES`` are identifiers and everyday names, which
stand for a licence only in an SPDX line or after words like "released under".
A rule earlier in ``signature_rules`` has priority over a later one.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A pattern that stands for a licence, with how sure a match makes its label."""

    priority: int
    label: str
    keyword: str
    statement: str
    pattern: str
    confidence: float


V = r"(?: version| v)?"
ONLY = r"(?: only| or (?:any )?later(?: version)?)?"

NAMES = [
    ("agpl-3.0", "affero general public license", rf"(?:gnu )?affero general public license{V} v?3(?: 0)?{ONLY}"),
    ("agpl-1.0", "affero general public license", rf"affero general public license{V} v?1(?: 0)?"),
    ("agpl", "affero general public license", r"(?:gnu )?affero general public license"),
    ("lgpl-3.0", "lesser general public license", rf"(?:gnu )?lesser general public license{V} v?3(?: 0)?{ONLY}"),
    ("lgpl-2.1", "lesser general public license", rf"(?:gnu )?lesser general public license{V} v?2 1{ONLY}"),
    ("lgpl-2.0", "library general public license", rf"(?:gnu )?library general public license{V} v?2(?: 0)?{ONLY}"),
    ("lgpl", "lesser general public license", r"(?:gnu )?lesser general public license"),
    ("gpl-3.0", "general public license", rf"(?:gnu )?general public license{V} v?3(?: 0)?{ONLY}"),
    ("gpl-2.0", "general public license", rf"(?:gnu )?general public license{V} v?2(?: 0)?{ONLY}"),
    ("gpl-1.0", "general public license", rf"(?:gnu )?general public license{V} v?1(?: 0)?{ONLY}"),
    ("gpl", "general public license", r"gnu general public license"),
    ("agpl-3.0", "agpl", rf"agpl{V} ?v?3(?: 0)?{ONLY}"),
    ("lgpl-3.0", "lgpl", rf"lgpl{V} ?v?3(?: 0)?{ONLY}"),
    ("lgpl-2.1", "lgpl", rf"lgpl{V} ?v?2 1{ONLY}"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{V} ?v?3(?: 0)?{ONLY}"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{V} ?v?2(?: 0)?{ONLY}"),
    ("gfdl-1.3", "free documentation license", rf"(?:gnu )?free documentation license{V} 1 3{ONLY}"),
    ("gfdl-1.2", "free documentation license", rf"(?:gnu )?free documentation license{V} 1 2{ONLY}"),
    ("gfdl", "free documentation license", r"(?:gnu )?free documentation license"),
    ("apache-2.0", "apache", rf"apache (?:software )?license{V} 2(?: 0)?"),
    ("apache-1.1", "apache", rf"apache (?:software )?license{V} 1 1"),
    ("apache-1.0", "apache", rf"apache (?:software )?license{V} 1(?: 0)?"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("cc-by-nc-nd-4.0", "cc by nc", r"cc by nc nd 4 0"),
    ("cc-by-nc-nd-3.0", "cc by nc", r"cc by nc nd 3 0"),
    ("cc-by-nc-nd", "cc by nc", r"cc by nc nd"),
    ("cc-by-nc-sa-4.0", "cc by nc", r"cc by nc sa 4 0"),
    ("cc-by-nc-sa-3.0", "cc by nc", r"cc by nc sa 3 0"),
    ("cc-by-nc-sa", "cc by nc", r"cc by nc sa"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc 4 0"),
    ("cc-by-nc-3.0", "cc by nc", r"cc by nc 3 0"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nd-4.0", "cc by nd", r"cc by nd 4 0"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc by sa", r"cc by sa 3 0"),
    ("cc-by-sa-2.5", "cc by sa", r"cc by sa 2 5"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "creative commons attribution", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: \d \d)?"),
    ("cc-by-nc-sa", "creative commons attribution", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?"),
    ("cc-by-nc", "creative commons attribution", r"creative commons attribution non ?commercial(?: \d \d)?"),
    ("cc-by-nd", "creative commons attribution", r"creative commons attribution no ?deriv(?:ative)?s(?: \d \d)?"),
    ("cc-by-sa", "creative commons attribution", r"creative commons attribution share ?alike(?: \d \d)?"),
    ("cc-by-4.0", "creative commons attribution", r"creative commons attribution 4 0(?: international)?"),
    ("cc-by", "creative commons attribution", r"creative commons attribution"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|free ?bsd)(?: license)?"),
    ("0bsd", "bsd", r"(?:bsd zero clause|zero clause bsd|0bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("mit-0", " mit ", r"mit (?:no attribution|0)(?: license)?"),
    ("mit", " mit ", r"mit(?: style| expat)? license"),
    ("isc", "isc license", r"isc license"),
    ("mpl-2.0", "mozilla public license", rf"mozilla public license{V} 2(?: 0)?"),
    ("mpl-1.1", "mozilla public license", rf"mozilla public license{V} 1 1"),
    ("mpl", "mozilla public license", r"mozilla public license"),
    ("epl-2.0", "eclipse public license", rf"eclipse public license{V} 2(?: 0)?"),
    ("epl-1.0", "eclipse public license", rf"eclipse public license{V} 1(?: 0)?"),
    ("epl", "eclipse public license", r"eclipse public license"),
    ("eupl-1.2", "european union public licen", rf"european union public licen[cs]e{V} 1 2"),
    ("eupl", "european union public licen", r"european union public licen[cs]e"),
    ("cddl-1.0", "development and distribution license", rf"common development and distribution license{V} 1 0"),
    ("cddl", "development and distribution license", r"common development and distribution license"),
    ("cpl-1.0", "common public license", r"common public license(?: version 1 0)?"),
    ("artistic-2.0", "artistic license", rf"artistic license{V} 2(?: 0)?"),
    ("artistic", "artistic license", r"(?:perl )?artistic license"),
    ("bsl-1.0", "boost software license", r"boost software license(?: version 1 0)?"),
    ("busl-1.1", "business source license", r"business source license(?: 1 1)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2.0", "python software foundation license", r"python software foundation license(?: version 2)?"),
    ("php-3.01", "php license", r"php license(?: version 3 01)?"),
    ("openssl", "openssl license", r"openssl license"),
    ("ofl-1.1", "open font license", r"(?:sil )?open font license(?: version 1 1| 1 1)?"),
    ("odbl-1.0", "database license", r"open (?:data commons open )?database license(?: v?1 0)?"),
    ("odc-by-1.0", "open data commons attribution license", r"open data commons attribution license"),
    ("ms-pl", "microsoft public license", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal license", r"microsoft reciprocal license"),
    ("postgresql", "postgresql license", r"postgresql license"),
    ("ncsa", "university of illinois", r"university of illinois(?: ncsa)? open source license"),
    ("ssi-public-domain", "to the public domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
]

#: Labels, keywords and patterns of wording that only the text of a licence, or the notice it asks for, has.
REDISTRIBUTION = "redistribution and use in source and binary forms with or without modification are permitted"
GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
PUBLISHED = r"general public license(?: v?[23](?: [01])?)? as published by the free software foundation(?: either)? version"
SENTENCES = [
    ("bsd-4-clause", REDISTRIBUTION, rf"{REDISTRIBUTION} .{{1,1500}}? all advertising materials mentioning .{{1,1500}}? to endorse or promote products"),
    ("bsd-3-clause", REDISTRIBUTION, rf"{REDISTRIBUTION} .{{1,1500}}? to endorse or promote products"),
    ("bsd-2-clause", REDISTRIBUTION, rf"{REDISTRIBUTION} .{{1,1500}}? materials provided with the distribution this software is provided"),
    ("bsd", REDISTRIBUTION, REDISTRIBUTION),
    ("mit-0", GRANT, rf"{GRANT} .{{1,500}}? furnished to do so the software is provided"),
    ("mit", GRANT, GRANT),
    ("bsl-1.0", "any person or organization obtaining a copy", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "is hereby granted provided that", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "is hereby granted the software", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software"),
    ("postgresql", "without a written agreement is hereby granted", "without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "distributed on an as is basis", "distributed under the license is distributed on an as is basis"),
    ("zlib", "any express or implied warranty", "as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "free and unencumbered software", "free and unencumbered software released into the public domain"),
    ("wtfpl", "you want to public license", r"do what the \S{1,9} you want to public license"),
    ("agpl-3.0", "affero general public license", rf"(?:gnu )?affero {PUBLISHED} 3"),
    ("lgpl-3.0", "lesser general public license", rf"(?:gnu )?lesser {PUBLISHED} 3"),
    ("lgpl-2.1", "lesser general public license", rf"(?:gnu )?lesser {PUBLISHED} 2 1"),
    ("lgpl-2.0", "library general public license", rf"(?:gnu )?library {PUBLISHED} 2"),
    ("gpl-3.0", "gnu general public license", rf"gnu {PUBLISHED} 3"),
    ("gpl-2.0", "gnu general public license", rf"gnu {PUBLISHED} 2"),
]

#: Labels, keywords and patterns of identifiers and everyday names, longer ones first.
SHORT_NAMES = [
    ("agpl-3.0", "agpl", rf"agpl ?v?3(?: 0)?{ONLY}"),
    ("agpl", "agpl", "agpl"),
    ("lgpl-3.0", "lgpl", rf"lgpl ?v?3(?: 0)?{ONLY}"),
    ("lgpl-2.1", "lgpl", rf"lgpl ?v?2 1{ONLY}"),
    ("lgpl-2.0", "lgpl", rf"lgpl ?v?2(?: 0)?{ONLY}"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl ?v?3(?: 0)?{ONLY}"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl ?v?2(?: 0)?{ONLY}"),
    ("gpl-1.0", "gpl", rf"(?:gnu )?gpl ?v?1(?: 0)?{ONLY}"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gfdl-1.3", "gfdl", rf"gfdl 1 3{ONLY}"),
    ("gfdl-1.2", "gfdl", rf"gfdl 1 2{ONLY}"),
    ("gfdl", "gfdl", "gfdl"),
    ("apache-2.0", " apache ", rf"apache{V} v?2(?: 0)?"),
    ("apache-1.1", " apache ", rf"apache{V} v?1 1"),
    ("apache-1.0", " apache ", rf"apache{V} v?1 0"),
    ("apache", " apache ", "apache"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("bsd-4-clause", "bsd 4 clause", "bsd 4 clause"),
    ("bsd-3-clause", "bsd 3 clause", "bsd 3 clause"),
    ("bsd-2-clause", "bsd 2 clause", "bsd 2 clause"),
    ("0bsd", " 0bsd ", "0bsd"),
    ("bsd", " bsd ", "bsd"),
    ("mit-0", " mit 0 ", "mit 0"),
    ("mit", " mit ", "mit"),
    ("isc", " isc ", "isc"),
    ("mpl-2.0", " mpl", rf"mpl{V} ?v?2(?: 0)?"),
    ("mpl-1.1", " mpl", rf"mpl{V} ?v?1 1"),
    ("mpl", " mpl ", "mpl"),
    ("epl-2.0", " epl", rf"epl{V} ?v?2(?: 0)?"),
    ("epl-1.0", " epl", rf"epl{V} ?v?1(?: 0)?"),
    ("epl", " epl ", "epl"),
    ("eupl-1.2", " eupl", rf"eupl{V} ?v?1 2"),
    ("eupl", " eupl ", "eupl"),
    ("cddl-1.0", " cddl", rf"cddl{V} ?v?1 0"),
    ("cddl", " cddl ", "cddl"),
    ("cpl-1.0", " cpl 1 0 ", "cpl 1 0"),
    ("artistic-2.0", " artistic 2 0 ", "artistic 2 0"),
    ("artistic", " artistic 1 0 ", "artistic 1 0(?: perl| cl8)?"),
    ("bsl-1.0", " bsl 1 0 ", "bsl 1 0"),
    ("busl-1.1", " busl 1 1 ", "busl 1 1"),
    ("zlib", " zlib ", "zlib"),
    ("unlicense", " unlicense ", "unlicense"),
    ("wtfpl", " wtfpl ", "wtfpl"),
    ("python-2.0", " python 2 0 ", "python 2 0"),
    ("python-2.0", " psf 2 0 ", "psf 2 0"),
    ("php-3.01", " php 3 01 ", "php 3 01"),
    ("openssl", " openssl ", "openssl"),
    ("ofl-1.1", " ofl", "ofl(?: 1 1)?"),
    ("odbl-1.0", " odbl", "odbl(?: 1 0)?"),
    ("odc-by-1.0", " odc by 1 0 ", "odc by 1 0"),
    ("ms-pl", " ms pl ", "ms pl"),
    ("ms-rl", " ms rl ", "ms rl"),
    ("postgresql", " postgresql ", "postgresql"),
    ("ncsa", " ncsa ", "ncsa"),
]

#: Words before a licence's name that state it, and what every such statement contains.
UNDER = r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?"
SPDX = "spdx license identifier "
STATEMENTS = [(SPDX, SPDX), (" under ", UNDER)]


def signature_rules() -> list[Rule]:
    """All rules in order of priority: licence texts, stated short names, then full names with and without a statement."""
    rules = [(label, keyword, "", pattern, 1.0) for label, keyword, pattern in SENTENCES]
    # A statement can list up to four licences: "MIT OR Apache-2.0".
    first_words = "|".join(sorted({keyword.split()[0] for _, keyword, _ in SHORT_NAMES} | {"cc"}))
    version = "(?: ?v?[0-9]{1,2})?(?: [0-9]{1,2})?(?: clause)?(?: only| or later)?"
    listed = f"(?:(?:gnu )?(?:{first_words})(?: by| pl| rl)?(?: nc)?(?: sa| nd)?{version}(?: license)? (?:or|and) (?:the )?)?" * 3
    for statement, before in STATEMENTS:
        for label, keyword, name in SHORT_NAMES:
            rules.append((label, keyword, statement, f"{name}(?= )(?<= {before}{listed}{name})", 1.0))
    for label, keyword, name in NAMES:
        rules.append((label, keyword, " under ", f"{UNDER}(?:{name})", 1.0))
        rules.append((label, keyword, SPDX, f"{SPDX}(?:{name})", 1.0))
        rules.append((label, keyword, "", f"(?:{name})(?: license)?", 0.8))
    return [
        Rule(priority, label, keyword, statement, f"(?<= ){pattern}(?= )", confidence)
        for priority, (label, keyword, statement, pattern, confidence) in enumerate(rules)
    ]
