"""Licence scan against a plain search of the words."""

import re

from metroframe.llm.license_rules import GRANTED_NAMES, NAMES, NOTICES, SENTENCES, SHORT_NAMES, rules
from metroframe.llm.license_scan import REACH, license_scan

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEXTS = [None, "", "...", "All rights reserved.", "Licensed under the Apache License, Version 2.0.\nAll Rights RESERVED all rights reserved",
         "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0. Cc: by é cc by",
         "Released under the MIT License.", "occ by the general public licensed", "SPDX-License-Identifier: MPL-2.0",
         "cc by " * 4000, "general public\nÄrger license"]

#: Labels | statement, one for each way of writing that the rules know.
STATEMENTS = """
gpl | It is GPL-licensed software
gpl | This tool is GPL'ed; the GPLed part is small
gpl-1.0 | GPL-1.0-only
gpl-2.0 | under GNU GPL v2
gpl-3.0 | GPL-3.0-only
gpl-2.0-or-later | GPL version 2 or any later version
gpl-3.0-or-later | GPL-3.0-or-later
gpl-2.0 | GPLv2 only
gpl-3.0 | released under the GPLv3
gpl-2.0-or-later | GPLv2 or later
gpl-3.0-or-later | GPLv3 or (at your option) any later version
gpl-2.0 | License: GPL2
gpl-3.0 | License: GPL3
lgpl | linked with LGPL code
lgpl-2.0 | LGPL-2.0
lgpl-2.1 | LGPL v2.1
lgpl-3.0 | LGPL version 3
lgpl-2.0-or-later | LGPL-2.0-or-later
lgpl-2.1-or-later | LGPL-2.1-or-later
lgpl-3.0-or-later | LGPL 3 or later
lgpl-2.0 | LGPLv2
lgpl-2.1 | LGPLv2.1
lgpl-2.1-or-later | LGPLv2.1 or later
lgpl-3.0 | LGPLv3
lgpl-3.0-or-later | LGPLv3 or later
lgpl-3.0 | LGPL3
lgpl | the Lesser GPL
lgpl-2.1 | GNU Lesser GPL v2.1
lgpl-3.0 | GNU Lesser GPL 3
agpl | an AGPL server
agpl-3.0 | AGPL-3.0-only
agpl-3.0-or-later | AGPL-3.0-or-later
agpl-3.0 | AGPLv3
agpl-3.0-or-later | AGPLv3 or later
agpl-3.0 | AGPL3
agpl | the Affero GPL
agpl-3.0 | GNU Affero GPL version 3
gfdl | GFDL 1.3
gfdl | the GNU FDL
mpl | MPL licensed
mpl-1.1 | MPL 1.1
mpl-2.0 | MPL-2.0
mpl-2.0 | MPLv2.0
mpl-2.0 | MPL2
epl | EPL licensed
epl-1.0 | EPL-1.0
epl-2.0 | EPL v2.0
epl-2.0 | EPLv2
cddl | CDDL-1.0
eupl | EUPL-1.2
apache-1.1 | Apache-1.1
apache-2.0 | Apache-2.0
apache-2.0 | an Apache 2 licensed client
apache-2.0 | Apachev2
apache-2.0 | the Apache2 license
apache-2.0 | ASL 2.0
bsd-2-clause | BSD-2-Clause
bsd-3-clause | BSD-3-Clause
bsd-4-clause | BSD-4-Clause
bsd-2-clause | two-clause BSD
bsd-3-clause | 3-clause BSD
bsd-4-clause | four-clause BSD
0bsd | 0BSD
apache-2.0,mit | MIT or Apache-2.0
mit | MIT licensed
bsd | BSD-licensed
isc | ISC licensed
mit-0 | MIT No Attribution
boost | BSL-1.0
bsl-1.1 | BSL 1.1
bsl-1.1 | BUSL-1.1
artistic-1.0 | Artistic-1.0-Perl
artistic-2.0 | Artistic-2.0
ofl-1.1 | OFL-1.1
python-2.0 | PSF-2.0
unlicense | Unlicense
odbl | ODbL 1.0
odc-by | ODC-By-1.0
pddl | PDDL-1.0
afl | AFL-3.0
osl | OSL-3.0
apsl | APSL-2.0
ms-pl | MS-PL
ms-rl | MS-RL
ncsa | the NCSA license
sspl | SSPL-1.0
elastic-2.0 | Elastic-2.0
elastic-2.0 | ELv2
cecill | CeCILL-B
lppl | LPPL 1.3c
lppl | LaTeX Project Public License
ipl-1.0 | IBM Public License
npl | Netscape Public License
zpl | Zope Public License
rpl | Reciprocal Public License
upl-1.0 | Universal Permissive License
mulan-psl | Mulan PSL v2
blueoak-1.0 | Blue Oak Model License 1.0.0
ecl-2.0 | Educational Community License, Version 2.0
ogl | Open Government Licence v3.0
etalab-2.0 | Etalab 2.0
w3c | W3C Software Notice and License
unicode | Unicode License
libpng | libpng license
freetype | FreeType Project License
sleepycat | Sleepycat License
beerware | Beerware
commons-clause | with the Commons Clause
polyform | PolyForm Noncommercial
openrail | OpenRAIL-M
llama | Llama 3.1 Community License
creative-commons | a Creative Commons license
cc-by | https://creativecommons.org/licenses/by/4.0/
cc-by-sa | https://creativecommons.org/licenses/by-sa/4.0/
cc-by-nd | https://creativecommons.org/licenses/by-nd/4.0/
cc-by-nc | https://creativecommons.org/licenses/by-nc/4.0/
cc-by-nc-sa | https://creativecommons.org/licenses/by-nc-sa/4.0/
cc-by-nc-nd | https://creativecommons.org/licenses/by-nc-nd/4.0/
cc0 | https://creativecommons.org/publicdomain/zero/1.0/
mit | "license": "MIT",
apache | released under the terms of Apache
bsd | License: BSD
isc | license = "ISC"
zlib | available under zlib
x11 | distributed under X11
mpl | covered under the MPL
epl | License: EPL
python-2.0 | License: PSF
artistic | License: Artistic
mit | free of charge, to any person obtaining a copy of this software and associated documentation files
mit | copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software
mit | shall be included in all copies or substantial portions of the Software
boost | free of charge, to any person or organization obtaining a copy of the software
boost | solely in the form of machine-executable object code generated by a source language processor
isc | Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
hpnd | this software and its documentation for any purpose without fee is hereby granted
postgresql | for any purpose, without fee, and without a written agreement is hereby granted
bsd | Redistribution and use in source and binary forms, with or without modification, are permitted
bsd | Redistributions of source code must retain the above copyright notice
bsd | Redistributions in binary form must reproduce the above copyright notice
bsd-3-clause | may be used to endorse or promote products derived from this software
bsd-4-clause | All advertising materials mentioning features or use of this software must display
apache-2.0 | Unless required by applicable law or agreed to in writing, software distributed under the License
apache-2.0 | http://www.apache.org/licenses/LICENSE-2.0
apache-2.0 | non-exclusive, no-charge, royalty-free, irrevocable copyright license
apache | This product includes software developed at The Apache Software Foundation
openssl | This product includes software developed by the OpenSSL Project
gpl-2.0 | GNU General Public License as published by the Free Software Foundation; version 2 of the License.
gpl-3.0 | GNU General Public License as published by the Free Software Foundation, version 3.
gpl-2.0-or-later | GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.
gpl-3.0-or-later | GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
lgpl-2.1-or-later | GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.
lgpl-3.0-or-later | GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
agpl-3.0-or-later | GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
copyleft | This program is free software: you can redistribute it and/or modify it
copyleft | Everyone is permitted to copy and distribute verbatim copies of this license document
agpl-3.0 | offer all users interacting with it remotely through a computer network
gfdl | with no Invariant Sections
mpl-2.0 | If a copy of the MPL was not distributed with this file
mpl-2.0 | "Incompatible With Secondary Licenses"
zlib | In no event will the authors be held liable for any damages arising from the use of this software
zlib | The origin of this software must not be misrepresented
zlib | Altered source versions must be plainly marked as such
unlicense | This is free and unencumbered software released into the public domain
unlicense | copy, modify, publish, use, compile, sell, or distribute this software
cc0 | has waived all copyright and related or neighboring rights
creative-commons | share, copy and redistribute the material in any medium or format
ofl-1.1 | with Reserved Font Name
json | The Software shall be used for Good, not Evil.
beerware | this stuff is worth it, you can buy me a beer in return
wtfpl | Everyone is permitted to copy and distribute verbatim or modified copies of this license document
elastic-2.0 | provide the software to third parties as a hosted or managed service
bsl-1.1 | Additional Use Grant
sspl | functionality of the Program or a modified version available to third parties as a service
proprietary | Unauthorized copying of this file, via any medium, is strictly prohibited
proprietary | Unauthorised copying of this file, via any medium, is strictly prohibited
proprietary | You may not reverse engineer, decompile or disassemble
restricted | No part of this book may be reproduced or transmitted
non-commercial | for noncommercial use only
no-warranty | the implied warranty of merchantability or fitness for a particular purpose
eula | End User License Agreement
dual-licence | It is dual-licensed
restricted | Reprinted with permission of the author
lgpl-2.0 | GNU Library General Public License v2
lgpl-2.0-or-later | GNU Library General Public License, version 2 or later
lgpl-2.1 | GNU Lesser General Public License v2.1
lgpl-2.1-or-later | GNU Lesser General Public License, version 2.1 or later
lgpl-3.0-or-later | GNU Lesser General Public License, version 3 or later
agpl-3.0-or-later | GNU Affero General Public License v3 or later
"""
#: Texts that hold a licence's name in another sense.
OTHERS = ["Apache 2.4 and Apache 2.0.65 are web servers", "Er kam mit dem Zug", "a study published by MIT", "written in Python 2.0",
          "the MS plans to apply", "EPL results of the week", "the isc of it"]


def base_places(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
             if words[k:k + len(phrase.split())] == phrase.split()]
    return words, found


def test_base_phrases_and_labels(make):
    got = {r.doc_id: r for r in license_scan(make(list(enumerate(TEXTS)))).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, found = base_places(text)
        r, starts = got[i], [k for k, _ in found]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[4].labels == "apache-2.0,reserved"
    assert got[5].labels == "gpl,gpl-3.0"
    assert got[6].labels == "cc-by,cc-by-nc"
    assert (got[7].labels, got[7].score) == ("mit", 0.75)
    assert got[9].labels == "mpl-2.0"


def test_statements_get_exactly_their_label(make):
    stated = [line.split(" | ") for line in STATEMENTS.strip().split("\n")] + [["", text] for text in OTHERS]
    got = {r.doc_id: r for r in license_scan(make([(k, text) for k, (_, text) in enumerate(stated)])).collect()}
    for k, (labels, text) in enumerate(stated):
        wanted = {*labels.split(","), *got[k].base_labels.split(",")} - {""}
        assert set(filter(None, got[k].labels.split(","))) == wanted, text


def test_each_short_name_and_sentence_has_a_statement():
    texts = [" ".join(base_places(line.split(" | ")[1])[0]) for line in STATEMENTS.strip().split("\n")]
    written = SHORT_NAMES + GRANTED_NAMES + SENTENCES
    unseen = [(label, key) for label, head, key, tail in written
              if not any(re.search(f"(?<![^ ]){head}{key}{tail}(?![^ ])", text) for text in texts)]
    assert unseen == []
    assert len({*NAMES, *written, *NOTICES}) > 200


def test_rules_are_valid_and_within_reach():
    found = rules()
    assert len(found) > 200
    for r in found:
        re.compile(r.head), re.compile(r.tail)
        assert max(r.head.count(" "), r.tail.count(" ")) <= REACH


def test_empty_table(make):
    assert license_scan(make([])).collect() == []
