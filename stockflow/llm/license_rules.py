"""Rules that recognise licences in texts whose words are lower-cased and separated by one space.

``LICENSES`` lists names by hand; each gives a rule for a bare name, for a notice
("licensed under ...") and for a machine-readable tag.  ``SENTENCES`` are
phrases of the licence texts themselves.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str  # occurs in every match of the pattern
    pattern: str
    rank: int  # 3: notices, tags and licence texts, 2: names, 1: hints


# One licence a line: label | keyword | name. L stands for "license" in both spellings, <2> for "2",
# "2.0", "v2" or "version 2", and a name with <> and versions behind a colon gives one licence for each.
LICENSES = """
mit | mit l | mit L
mit-0 | mit no attribution | mit no attribution(?: L)?
x11 | x11 l | x11 L
apache | apache | apache(?: software)?(?: L)? <> : 1 1.1 2
apache | apache | apache(?: software)? L
gpl | general public l | gnu general public L(?: as published by the free software foundation(?: either)?)? <> : 1 2 3
gpl | general public l | gnu general public L
gpl | gpl | (?:gnu )?gpl ?<> : 1 2 3
gpl | gnu gpl | gnu gpl
lgpl | general public l | gnu (?:lesser|library) general public L <> : 2 2.1 3
lgpl | general public l | gnu (?:lesser|library) general public L
lgpl | lgpl | (?:gnu )?lgpl ?<> : 2 2.1 3
lgpl | gnu lgpl | gnu lgpl
agpl | affero general public l | (?:gnu )?affero general public L <> : 1 3
agpl | affero general public l | (?:gnu )?affero general public L
agpl | agpl | (?:gnu )?agpl ?<> : 1 3
gfdl | free documentation l | gnu free documentation L <> : 1.1 1.2 1.3
gfdl | free documentation l | gnu free documentation L
bsd-2-clause | bsd | (?:2 clause|simplified|freebsd) bsd(?: L)?|bsd 2 clause(?: L)?
bsd-3-clause | bsd | (?:3 clause|new|revised|modified) bsd(?: L)?|bsd 3 clause(?: L)?
bsd-4-clause | bsd | (?:4 clause|original|old) bsd(?: L)?|bsd 4 clause(?: L)?
0bsd | bsd | (?:zero clause bsd|0bsd)(?: L)?
bsd | bsd l | bsd L
isc | isc l | isc L
zlib | zlib | zlib(?: libpng)? L
boost | boost software l | boost software L(?: <1>)?
unlicense | unlicense | the unlicense
wtfpl | what the fuck public | do what the fuck you want to public L
mpl | mozilla public l | mozilla public L <> : 1 1.1 2
mpl | mozilla public l | mozilla public L
mpl | mpl | mpl <> : 1.1 2
epl | eclipse public l | eclipse public L <> : 1 2
epl | eclipse public l | eclipse public L
cpl | common public l | common public L(?: <1>)?
cddl | common development and distribution | common development and distribution L <> : 1 1.1
cddl | common development and distribution | common development and distribution L
eupl | european union public l | european union public L <> : 1 1.1 1.2
eupl | european union public l | european union public L
osl | open software l | open software L <> : 1 2 2.1 3
afl | academic free l | academic free L <> : 1.2 2 2.1 3
artistic | artistic l | (?:the )?artistic L <> : 1 2
artistic | artistic l | (?:the )?artistic L
apsl | apple public source | apple public source L(?: <2>)?
ms-pl | microsoft public l | microsoft public L
ms-rl | microsoft reciprocal | microsoft reciprocal L
python | python software foundation l | python software foundation L(?: <2>)?
php | php l | php L(?: <3>)?
ruby | ruby l | ruby L
perl | as perl | same terms as perl(?: itself)?
postgresql | postgresql l | postgresql L
openssl | openssl l | openssl L
w3c | w3c | w3c software(?: notice and)? L
ncsa | ncsa | (?:university of illinois )?ncsa open source L
sleepycat | sleepycat | sleepycat L
vim | vim l | vim L
json | json l | json L
beerware | beer | beer ?ware(?: L)?
cecill | cecill | cecill(?: L)? <> : 1 2 2.1
ofl | open font l | (?:sil )?open font L(?: <1.1>)?
lppl | latex project public | latex project public L
odbl | open database l | open (?:data commons )?(?:open )?database L
odc-by | open data commons attribution | open data commons attribution L
pddl | public domain dedication | public domain dedication and L
cc0 | cc0 | (?:creative commons )?cc0(?: <1>)?(?: universal)?
cc-by | attribution | creative commons attribution(?: L)?(?: [1-4](?: [05])?)?
cc-by-sa | attribution share | creative commons attribution share ?alike(?: L)?(?: [1-4](?: [05])?)?
cc-by-nd | attribution no | creative commons attribution no deriv(?:ative)?s(?: L)?(?: [1-4](?: [05])?)?
cc-by-nc | attribution non | creative commons attribution non ?commercial(?: L)?(?: [1-4](?: [05])?)?
cc-by-nc-sa | attribution non | creative commons attribution non ?commercial share ?alike(?: L)?(?: [1-4](?: [05])?)?
cc-by-nc-nd | attribution non | creative commons attribution non ?commercial no deriv(?:ative)?s(?: L)?(?: [1-4](?: [05])?)?
cc-by | cc by | cc by(?: [1-4](?: [05])?)?
cc-by-sa | cc by sa | cc by sa(?: [1-4](?: [05])?)?
cc-by-nd | cc by nd | cc by nd(?: [1-4](?: [05])?)?
cc-by-nc | cc by nc | cc by nc(?: [1-4](?: [05])?)?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1-4](?: [05])?)?
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1-4](?: [05])?)?
openrail | rail | (?:creativeml |bigscience )?open ?rail(?: m)?(?: L)?
"""

# Phrases of licence texts and of notices without a name: label | rank | phrase; the phrase is its own keyword.
SENTENCES = """
mit | 3 | permission is hereby granted free of charge to any person obtaining a copy
isc | 3 | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | 3 | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | 3 | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | 3 | all advertising materials mentioning features or use of this software must display the following acknowledgement
gpl | 3 | this program is free software you can redistribute it and or modify it
lgpl | 3 | this library is free software you can redistribute it and or modify it
apache-2 | 3 | you may not use this file except in compliance with the license
mpl-2 | 3 | this source code form is subject to the terms of the mozilla public license
boost | 3 | permission is hereby granted free of charge to any person or organization obtaining a copy
zlib | 3 | this software is provided as is without any express or implied warranty
unlicense | 3 | this is free and unencumbered software released into the public domain
ofl | 3 | this font software is licensed under the sil open font license
gfdl | 3 | permission is granted to copy distribute and or modify this document
public-domain | 2 | released into the public domain
public-domain | 2 | dedicated to the public domain
public-domain | 1 | in the public domain
proprietary | 3 | this software is proprietary and confidential
proprietary | 2 | unauthorized copying of this file
proprietary | 1 | all rights reserved
"""

_NOTICE = ("(?:licen[cs]ed|released|distributed|available|published|provided|offered|shared|redistributed) under "
           "(?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?")


def _version(number: str) -> str:
    whole = number.replace(".", " ") + ("" if "." in number else "(?: 0)?")
    return f"(?:version |v |version v|v)?{whole}"


def _written(name: str) -> str:
    name = name.replace("L", "licen[cs]e")
    while "<" in name.replace("(?<", ""):
        start, end = name.index("<"), name.index(">")
        name = name[:start] + _version(name[start + 1:end]) + name[end + 1:]
    return name


def rules() -> list[Rule]:
    """All rules, one after the other."""
    out = []
    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(" | ", 2)
        name, _, versions = name.partition(" : ")
        # A keyword ending in "l" stands for the start of "license", which has two spellings.
        keyword = keyword[:-1] + "licen" if keyword.endswith(" l") else keyword
        for version in versions.split() or [None]:
            full = _written(name if version is None else name.replace("<>", f"<{version}>"))
            own = f"{label}-{version}" if version else label
            out.append(Rule(own, keyword, f"(?:{full})", 2))
            out.append(Rule(own, keyword, f"{_NOTICE}(?:{full})", 3))
            tag = own.replace("-", " ").replace(".", " ")
            out.append(Rule(own, "spdx licen", f"spdx licen[cs]e identifier {tag}(?: [0-9]){{0,2}}(?: only| or later)?", 3))
    for line in SENTENCES.strip().splitlines():
        label, rank, phrase = line.split(" | ")
        out.append(Rule(label, phrase, phrase, int(rank)))
    return list(dict.fromkeys(out))
