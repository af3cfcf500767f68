"""Signature rules that recognise licence notices.

All patterns run over normalised text: lower-case words with one space
between them, so "Apache License, Version 2.0" reads
"apache license version 2 0". Every licence has a hand-written pattern for its
name; signatures (an SPDX tag, a grant, a link, the bare name) put those names
into the places where notices carry them. Full-text signatures follow.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Label; the words of its SPDX tag; a word that every mention holds; its name.
LICENSES = [
    ("mit", "mit", "mit", r"(?:mit|expat) licen[sc]e"),
    ("mit-0", "mit 0", "mit", r"mit no attribution(?: licen[sc]e)?"),
    ("apache-1.1", "apache 1 1", "apache", r"apache (?:software )?licen[sc]e (?:version |v)?1 1"),
    ("apache-2.0", "apache 2 0", "apache", r"apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?"),
    ("gpl-1.0", "gpl 1 0", "general", r"gnu general public licen[sc]e (?:version |v)1(?: 0)?"),
    ("gpl-2.0", "gpl 2 0", "general", r"gnu general public licen[sc]e (?:version |v)2(?: 0)?"),
    ("gpl-3.0", "gpl 3 0", "general", r"gnu general public licen[sc]e (?:version |v)3(?: 0)?"),
    ("gpl", "gpl", "general", r"gnu general public licen[sc]e"),
    ("lgpl-2.0", "lgpl 2 0", "library", r"gnu library general public licen[sc]e(?: (?:version |v)2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl 2 1", "lesser", r"gnu lesser general public licen[sc]e (?:version |v)2 1"),
    ("lgpl-3.0", "lgpl 3 0", "lesser", r"gnu lesser general public licen[sc]e (?:version |v)3(?: 0)?"),
    ("lgpl", "lgpl", "lesser", r"gnu lesser general public licen[sc]e"),
    ("agpl-3.0", "agpl 3 0", "affero", r"gnu affero general public licen[sc]e(?: (?:version |v)3(?: 0)?)?"),
    ("gfdl-1.2", "gfdl 1 2", "documentation", r"gnu free documentation licen[sc]e (?:version |v)1 2"),
    ("gfdl-1.3", "gfdl 1 3", "documentation", r"gnu free documentation licen[sc]e(?: (?:version |v)1 3)?"),
    ("bsd-1-clause", "bsd 1 clause", "bsd", r"(?:1|one) clause bsd licen[sc]e|bsd (?:1|one) clause"),
    ("bsd-2-clause", "bsd 2 clause", "bsd", r"(?:2|two) clause bsd licen[sc]e|bsd (?:2|two) clause|simplified bsd licen[sc]e"),
    ("bsd-3-clause", "bsd 3 clause", "bsd", r"(?:3|three) clause bsd licen[sc]e|bsd (?:3|three) clause|(?:new|modified|revised) bsd licen[sc]e"),
    ("bsd-4-clause", "bsd 4 clause", "bsd", r"(?:4|four) clause bsd licen[sc]e|bsd (?:4|four) clause|original bsd licen[sc]e"),
    ("0bsd", "0bsd", "bsd", r"(?:zero|0) clause bsd(?: licen[sc]e)?"),
    ("bsd", "bsd", "bsd", r"bsd (?:style )?licen[sc]e"),
    ("isc", "isc", "isc", r"isc licen[sc]e"),
    ("mpl-1.0", "mpl 1 0", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1 0"),
    ("mpl-1.1", "mpl 1 1", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1 1"),
    ("mpl-2.0", "mpl 2 0", "mozilla", r"mozilla public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("epl-1.0", "epl 1 0", "eclipse", r"eclipse public licen[sc]e (?:version |v)?1(?: 0)?"),
    ("epl-2.0", "epl 2 0", "eclipse", r"eclipse public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("edl-1.0", "edl 1 0", "eclipse", r"eclipse distribution licen[sc]e(?: (?:version |v)?1(?: 0)?)?"),
    ("cddl-1.0", "cddl 1 0", "distribution", r"common development and distribution licen[sc]e(?: (?:version |v)?1 0)?"),
    ("cddl-1.1", "cddl 1 1", "distribution", r"common development and distribution licen[sc]e (?:version |v)?1 1"),
    ("cpl-1.0", "cpl 1 0", "common", r"common public licen[sc]e(?: (?:version |v)?1 0)?"),
    ("cpal-1.0", "cpal 1 0", "attribution", r"common public attribution licen[sc]e(?: (?:version |v)?1 0)?"),
    ("ipl-1.0", "ipl 1 0", "ibm", r"ibm public licen[sc]e(?: (?:version |v)?1 0)?"),
    ("apsl-2.0", "apsl 2 0", "apple", r"apple public source licen[sc]e(?: (?:version |v)?2 0)?"),
    ("artistic-1.0", "artistic 1 0", "artistic", r"artistic licen[sc]e (?:version |v)?1 0"),
    ("artistic-2.0", "artistic 2 0", "artistic", r"artistic licen[sc]e(?: (?:version |v)?2 0)?"),
    ("bsl-1.0", "bsl 1 0", "boost", r"boost software licen[sc]e(?: (?:version |v)?1 0)?"),
    ("busl-1.1", "busl 1 1", "business", r"business source licen[sc]e(?: (?:version |v)?1 1)?"),
    ("sspl-1.0", "sspl 1 0", "side", r"server side public licen[sc]e(?: (?:version |v)?1)?"),
    ("elastic-2.0", "elastic 2 0", "elastic", r"elastic licen[sc]e(?: (?:version |v)?2 0)?"),
    ("zlib", "zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng-2.0", "libpng 2 0", "png", r"png reference library licen[sc]e"),
    ("ijg", "ijg", "jpeg", r"independent jpeg group licen[sc]e"),
    ("openssl", "openssl", "openssl", r"openssl licen[sc]e"),
    ("php-3.01", "php 3 01", "php", r"php licen[sc]e(?: (?:version |v)?3 01)?"),
    ("psf-2.0", "psf 2 0", "python", r"python software foundation licen[sc]e(?: (?:version |v)?2)?"),
    ("python-2.0", "python 2 0", "python", r"python licen[sc]e 2 0"),
    ("ruby", "ruby", "ruby", r"ruby s? ?licen[sc]e"),
    ("postgresql", "postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("unlicense", "unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl(?: licen[sc]e)?"),
    ("vim", "vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", "w3c", r"w3c software (?:notice and )?(?:document )?licen[sc]e"),
    ("x11", "x11", "x11", r"x11 licen[sc]e"),
    ("ncsa", "ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("afl-3.0", "afl 3 0", "academic", r"academic free licen[sc]e(?: (?:version |v)?3 0)?"),
    ("osl-3.0", "osl 3 0", "open", r"open software licen[sc]e(?: (?:version |v)?3 0)?"),
    ("eupl-1.1", "eupl 1 1", "european", r"european union public licen[sc]e (?:version |v)?1 1"),
    ("eupl-1.2", "eupl 1 2", "european", r"european union public licen[sc]e(?: (?:version |v)?1 2)?"),
    ("cecill-2.1", "cecill 2 1", "cecill", r"cecill (?:free software )?licen[sc]e(?: agreement)?"),
    ("ms-pl", "ms pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "ms rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ofl-1.1", "ofl 1 1", "font", r"(?:sil )?open font licen[sc]e(?: (?:version |v)?1 1)?"),
    ("upl-1.0", "upl 1 0", "universal", r"universal permissive licen[sc]e(?: (?:version |v)?1 0)?"),
    ("qpl-1.0", "qpl 1 0", "q", r"q public licen[sc]e(?: (?:version |v)?1 0)?"),
    ("zpl-2.1", "zpl 2 1", "zope", r"zope public licen[sc]e(?: (?:version |v)?2 1)?"),
    ("lppl-1.3c", "lppl 1 3c", "latex", r"latex project public licen[sc]e(?: (?:version |v)?1 3c?)?"),
    ("mulanpsl-2.0", "mulanpsl 2 0", "mulan", r"mulan permissive software licen[sc]e(?: (?:version |v)?2)?"),
    ("odbl-1.0", "odbl 1 0", "database", r"open database licen[sc]e(?: (?:version |v)?1 0)?"),
    ("odc-by-1.0", "odc by 1 0", "commons", r"open data commons attribution licen[sc]e"),
    ("pddl-1.0", "pddl 1 0", "dedication", r"(?:open data commons )?public domain dedication and licen[sc]e"),
    ("ogl-uk-3.0", "ogl uk 3 0", "government", r"open government licen[sc]e(?: v3 0)?"),
    ("cc0-1.0", "cc0 1 0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "", "creative", r"creative commons attribution(?: [1-4] [05])?(?: international)?(?: licen[sc]e)?"),
    ("cc-by-sa", "", "creative", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "", "creative", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by-nc", "", "creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "", "creative", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
]

#: Label, a word that must occur, pattern: short and adjective forms.
SHORT_FORMS = [
    ("mit", "mit", r"mit licen[sc]ed"),
    ("apache-2.0", "apache", r"apache (?:version |v)?2(?: 0)?(?: licen[sc]ed)?"),
    ("apache-2.0", "asl", r"asl 2 0"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[sc]ed?"),
    ("bsd", "bsd", r"bsd licen[sc]ed"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl (?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl (?:version |v)?3(?: 0)?"),
    ("gpl", "gpl", r"gnu gpl|gpl licen[sc]ed?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl (?:version |v)?2 1"),
    ("lgpl-3.0", "lgplv3", r"lgplv3"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl (?:version |v)?3(?: 0)?"),
    ("lgpl", "lgpl", r"gnu lgpl|lgpl licen[sc]ed?"),
    ("agpl-3.0", "agplv3", r"agplv3"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: (?:version |v)?3(?: 0)?| licen[sc]ed?)"),
    ("mpl-2.0", "mpl", r"mpl (?:version |v)?2 0"),
    ("epl-2.0", "epl", r"epl (?:version |v)?2 0"),
]

#: Label, a word that must occur, pattern: links to licence texts.
LINKS = [
    ("mit", "opensource", r"opensource org licen[sc]es? mit"),
    ("bsd-2-clause", "opensource", r"opensource org licen[sc]es? bsd 2 clause"),
    ("bsd-3-clause", "opensource", r"opensource org licen[sc]es? bsd 3 clause"),
    ("isc", "opensource", r"opensource org licen[sc]es? isc"),
    ("apache-2.0", "apache", r"apache org licen[sc]es licen[sc]e 2 0"),
    ("gpl", "gnu", r"gnu org (?:licen[sc]es|copyleft) gpl"),
    ("lgpl", "gnu", r"gnu org (?:licen[sc]es|copyleft) lgpl"),
    ("agpl-3.0", "gnu", r"gnu org licen[sc]es agpl"),
    ("gfdl-1.3", "gnu", r"gnu org licen[sc]es fdl"),
    ("mpl-2.0", "mozilla", r"mozilla org mpl 2 0"),
    ("epl-2.0", "eclipse", r"eclipse org legal epl"),
    ("bsl-1.0", "boost", r"boost org licen[sc]e 1 0"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("cc-by", "creativecommons", r"creativecommons org licen[sc]es by [1-4]"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licen[sc]es by sa"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licen[sc]es by nd"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licen[sc]es by nc [1-4]"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licen[sc]es by nc sa"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licen[sc]es by nc nd"),
]

#: Label, a word that must occur, pattern: sentences of the licence texts.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "noninfringement", r"the software is provided as is without warranty of any kind (?:\S+ ){1,12}noninfringement"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("mpl-2.0", "subject", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", "organization", r"permission is hereby granted free of charge to any person or organization"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in|in ?to) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
]

GRANT = (
    r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|shared)"
    r"(?: \S+){0,2} under (?:the )?(?:terms of (?:the )?)?(?:NAME)"
)


@dataclass(frozen=True)
class Rule:
    """One signature. A lower ``priority`` wins where detections overlap;
    ``keywords`` must all occur as words before ``pattern`` is tried."""

    label: str
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str

    def compiled(self) -> re.Pattern[bytes]:
        # The trailing space is only looked at, so neighbours may share it.
        return re.compile(f" (?:{self.pattern})(?= )".encode())


def signature_rules() -> list[Rule]:
    """Every signature, strongest first."""
    tags, grants, names = [], [], []
    for label, tag, word, name in LICENSES:
        if tag:
            tags.append(Rule(label, 1, 1.0, ("spdx",), f"spdx licen[sc]e identifier {tag}(?: only| or later)?"))
        grants.append(Rule(label, 2, 0.95, (word, "under"), GRANT.replace("NAME", name)))
        names.append(Rule(label, 4, 0.7, (word,), name))
    names += [Rule(label, 4, 0.7, (word,), pattern) for label, word, pattern in SHORT_FORMS]
    links = [Rule(label, 3, 0.9, (word,), pattern) for label, word, pattern in LINKS]
    sentences = [Rule(label, 3, 0.9, (word,), pattern) for label, word, pattern in SENTENCES]
    return tags + grants + links + sentences + names
