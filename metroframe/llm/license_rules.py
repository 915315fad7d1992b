"""Signature rules for licence texts.

A rule is anchored at a keyword: ``head`` must match the words right before it, ``tail``
those right after it.  Patterns see lower-case words; in ``head`` every word is followed
by one space, in ``tail`` every word has one before it.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int  # 1 weak hint, 2 a licence's name, 3 a grant under it, 4 an identifier
    key: str
    head: str
    tail: str
    base: bool = False


#: Phrases whose every occurrence is reported.
BASE = [
    Rule("cc-by", 4, "cc", "", " by", True),
    Rule("gpl", 4, "general", "", " public license", True),
    Rule("reserved", 4, "reserved", "all rights ", "", True),
]

_V = "( (version|ver|v))? v?"  # before a number
_LICENSE = " licen[sc]ed?"
_L = f"( software| public| free| open source)?({_LICENSE})"
_LATER = "( of the licen[sc]e)?( or)( at your option)?( any)? (later|newer)( version)?"

#: Licence names: label, words before the keyword, keyword, words after it.
NAMES = [
    ("apache-1.1", "", "apache", f"{_L}{_V}1 1"),
    ("apache-2.0", "", "apache", f"{_L}{_V}2( 0)?"),
    ("apache", "", "apache", _L),
    ("mit", "", "mit", "( x11| expat| style)?( licen[sc]ed?)"),
    ("expat", "", "expat", " licen[sc]ed?"),
    ("x11", "", "x11", " licen[sc]ed?"),
    ("isc", "", "isc", " licen[sc]ed?"),
    ("bsd-2-clause", "(simplified |freebsd |2 clause )", "bsd", " licen[sc]ed?"),
    ("bsd-3-clause", "(modified |new |revised |3 clause )", "bsd", " licen[sc]ed?"),
    ("bsd-4-clause", "(original |old |4 clause )", "bsd", " licen[sc]ed?"),
    ("bsd", "", "bsd", "( style)?( licen[sc]ed?)"),
    ("zlib", "", "zlib", "( libpng)?( licen[sc]ed?)"),
    ("gpl-1.0", "gnu ", "general", f" public licen[sc]e{_V}1( 0)?"),
    ("gpl-2.0", "gnu ", "general", f" public licen[sc]e{_V}2( 0)?"),
    ("gpl-3.0", "gnu ", "general", f" public licen[sc]e{_V}3( 0)?"),
    ("gpl-2.0-or-later", "gnu ", "general", f" public licen[sc]e{_V}2( 0)?{_LATER}"),
    ("gpl-3.0-or-later", "gnu ", "general", f" public licen[sc]e{_V}3( 0)?{_LATER}"),
    ("lgpl-2.0", "gnu (lesser|library) ", "general", f" public licen[sc]e{_V}2( 0)?"),
    ("lgpl-2.0-or-later", "gnu (lesser|library) ", "general", f" public licen[sc]e{_V}2( 0)?{_LATER}"),
    ("lgpl-2.1", "gnu (lesser|library) ", "general", f" public licen[sc]e{_V}2 1"),
    ("lgpl-2.1-or-later", "gnu (lesser|library) ", "general", f" public licen[sc]e{_V}2 1{_LATER}"),
    ("lgpl-3.0-or-later", "gnu lesser ", "general", f" public licen[sc]e{_V}3( 0)?{_LATER}"),
    ("agpl-3.0-or-later", "gnu affero ", "general", f" public licen[sc]e{_V}3( 0)?{_LATER}"),
    ("lgpl-3.0", "gnu lesser ", "general", f" public licen[sc]e{_V}3( 0)?"),
    ("lgpl", "gnu (lesser|library) ", "general", " public licen[sc]ed?"),
    ("agpl-3.0", "gnu affero ", "general", f" public licen[sc]e{_V}3( 0)?"),
    ("agpl", "affero ", "general", " public licen[sc]ed?"),
    ("gfdl", "gnu free ", "documentation", " licen[sc]ed?"),
    ("mpl-1.1", "", "mozilla", f" public licen[sc]e{_V}1 1"),
    ("mpl-2.0", "", "mozilla", f" public licen[sc]e{_V}2( 0)?"),
    ("mpl", "", "mozilla", " public licen[sc]ed?"),
    ("epl-1.0", "", "eclipse", f" public licen[sc]e{_V}1( 0)?"),
    ("epl-2.0", "", "eclipse", f" public licen[sc]e{_V}2( 0)?"),
    ("epl", "", "eclipse", " public licen[sc]ed?"),
    ("edl", "", "eclipse", " distribution licen[sc]ed?"),
    ("cddl", "common ", "development", " and distribution licen[sc]ed?"),
    ("cpl", "", "common", " public licen[sc]ed?"),
    ("eupl", "", "european", " union public licen[sc]ed?"),
    ("artistic-1.0", "", "artistic", f" licen[sc]e{_V}1( 0)?"),
    ("artistic-2.0", "", "artistic", f" licen[sc]e{_V}2( 0)?"),
    ("artistic", "", "artistic", " licen[sc]ed?"),
    ("boost", "", "boost", " software licen[sc]ed?"),
    ("unlicense", "the ", "unlicense", ""),
    ("wtfpl", "", "wtfpl", ""),
    ("python-2.0", "", "python", "( software foundation)?( licen[sc]ed?)"),
    ("php", "", "php", " licen[sc]ed?"),
    ("ruby", "", "ruby", " licen[sc]ed?"),
    ("openssl", "", "openssl", " licen[sc]ed?"),
    ("postgresql", "", "postgresql", " licen[sc]ed?"),
    ("ofl-1.1", "sil ", "open", " font licen[sc]ed?"),
    ("odbl", "", "open", " database licen[sc]ed?"),
    ("odc-by", "open data commons ", "attribution", " licen[sc]ed?"),
    ("ms-pl", "", "microsoft", " public licen[sc]ed?"),
    ("ms-rl", "", "microsoft", " reciprocal licen[sc]ed?"),
    ("apsl", "apple ", "public", " source licen[sc]ed?"),
    ("vim", "", "vim", " licen[sc]ed?"),
    ("json", "", "json", " licen[sc]ed?"),
    ("ncsa", "university of ", "illinois", " ncsa open source licen[sc]ed?"),
    ("afl", "", "academic", " free licen[sc]ed?"),
    ("osl", "", "open", " software licen[sc]ed?"),
    ("qpl", "q ", "public", " licen[sc]ed?"),
    ("bsl-1.1", "", "business", " source licen[sc]ed?"),
    ("sspl", "server side ", "public", " licen[sc]ed?"),
    ("elastic-2.0", "", "elastic", " licen[sc]ed?"),
    ("cc0", "", "cc0", "( 1 0)?( universal)?"),
    ("cc-by-sa", "", "cc", " by sa( [1-4]( [05])?)?"),
    ("cc-by-nd", "", "cc", " by nd( [1-4]( [05])?)?"),
    ("cc-by-nc", "", "cc", " by nc( [1-4]( [05])?)?"),
    ("cc-by-nc-sa", "", "cc", " by nc sa( [1-4]( [05])?)?"),
    ("cc-by-nc-nd", "", "cc", " by nc nd( [1-4]( [05])?)?"),
    ("cc-by-sa", "creative commons ", "attribution", " share ?alike( [1-4]( [05])?)?"),
    ("cc-by-nc", "creative commons ", "attribution", " non ?commercial( [1-4]( [05])?)?"),
    ("cc-by-nc-sa", "creative commons ", "attribution", " non ?commercial share ?alike( [1-4]( [05])?)?"),
    ("cc-by-nd", "creative commons ", "attribution", " no ?deriv(s|atives)( [1-4]( [05])?)?"),
    ("cc-by", "creative commons ", "attribution", "( [1-4]( [05])?)?( international)?( licen[sc]e)?"),
    ("public-domain", "public ", "domain", "( dedication)?"),
]

_GNU = "(gnu )?"
_LESSER = "(gnu )?(lesser|library) "
_AFFERO = "(gnu )?affero "

#: Abbreviations and identifiers, as they stand in running text and in package metadata.
SHORT_NAMES = [
    ("gpl", _GNU, "gpl", f"({_LICENSE})?"),
    ("gpl-1.0", _GNU, "gpl", f"{_V}1( 0)?( only)?"),
    ("gpl-2.0", _GNU, "gpl", f"{_V}2( 0)?( only)?"),
    ("gpl-3.0", _GNU, "gpl", f"{_V}3( 0)?( only)?"),
    ("gpl-2.0-or-later", _GNU, "gpl", f"{_V}2( 0)?{_LATER}"),
    ("gpl-3.0-or-later", _GNU, "gpl", f"{_V}3( 0)?{_LATER}"),
    ("gpl-2.0", _GNU, "gplv2", "( 0)?( only)?"),
    ("gpl-3.0", _GNU, "gplv3", "( 0)?( only)?"),
    ("gpl-2.0-or-later", _GNU, "gplv2", f"( 0)?{_LATER}"),
    ("gpl-3.0-or-later", _GNU, "gplv3", f"( 0)?{_LATER}"),
    ("gpl-2.0", _GNU, "gpl2", ""),
    ("gpl-3.0", _GNU, "gpl3", ""),
    ("gpl", "", "gpled", ""),
    ("lgpl", _GNU, "lgpl", f"({_LICENSE})?"),
    ("lgpl-2.0", _GNU, "lgpl", f"{_V}2( 0)?( only)?"),
    ("lgpl-2.1", _GNU, "lgpl", f"{_V}2 1( only)?"),
    ("lgpl-3.0", _GNU, "lgpl", f"{_V}3( 0)?( only)?"),
    ("lgpl-2.0-or-later", _GNU, "lgpl", f"{_V}2( 0)?{_LATER}"),
    ("lgpl-2.1-or-later", _GNU, "lgpl", f"{_V}2 1{_LATER}"),
    ("lgpl-3.0-or-later", _GNU, "lgpl", f"{_V}3( 0)?{_LATER}"),
    ("lgpl-2.0", _GNU, "lgplv2", "( 0)?( only)?"),
    ("lgpl-2.1", _GNU, "lgplv2", " 1( only)?"),
    ("lgpl-2.1-or-later", _GNU, "lgplv2", f" 1{_LATER}"),
    ("lgpl-3.0", _GNU, "lgplv3", "( 0)?( only)?"),
    ("lgpl-3.0-or-later", _GNU, "lgplv3", f"( 0)?{_LATER}"),
    ("lgpl-3.0", _GNU, "lgpl3", ""),
    ("lgpl", _LESSER, "gpl", ""),
    ("lgpl-2.1", _LESSER, "gpl", f"{_V}2 1"),
    ("lgpl-3.0", _LESSER, "gpl", f"{_V}3( 0)?"),
    ("agpl", _GNU, "agpl", f"({_LICENSE})?"),
    ("agpl-3.0", _GNU, "agpl", f"{_V}3( 0)?( only)?"),
    ("agpl-3.0-or-later", _GNU, "agpl", f"{_V}3( 0)?{_LATER}"),
    ("agpl-3.0", _GNU, "agplv3", "( 0)?( only)?"),
    ("agpl-3.0-or-later", _GNU, "agplv3", f"( 0)?{_LATER}"),
    ("agpl-3.0", _GNU, "agpl3", ""),
    ("agpl", _AFFERO, "gpl", ""),
    ("agpl-3.0", _AFFERO, "gpl", f"{_V}3( 0)?"),
    ("gfdl", _GNU, "gfdl", "( v?1 [1-3])?( only| or later)?"),
    ("gfdl", "gnu ", "fdl", ""),
    ("mpl", "", "mpl", _LICENSE),
    ("mpl-1.1", "", "mpl", f"{_V}1 1"),
    ("mpl-2.0", "", "mpl", f"{_V}2( 0)?"),
    ("mpl-2.0", "", "mplv2", "( 0)?"),
    ("mpl-2.0", "", "mpl2", ""),
    ("epl", "", "epl", _LICENSE),
    ("epl-1.0", "", "epl", f"{_V}1 0"),
    ("epl-2.0", "", "epl", f"{_V}2 0"),
    ("epl-2.0", "", "eplv2", "( 0)?"),
    ("cddl", "", "cddl", "( v?1 [01])?"),
    ("eupl", "", "eupl", "( v?1 [0-2])?"),
    ("apache-1.1", "", "apache", " 1 1(?! [0-9])"),
    ("apache-2.0", "", "apache", " v?2 0(?! [0-9])"),
    ("apache-2.0", "", "apache", f"{_V}2( 0)?( software| public)?{_LICENSE}"),
    ("apache-2.0", "", "apachev2", "( 0)?"),
    ("apache-2.0", "", "apache2", _LICENSE),
    ("apache-2.0", "", "asl", f"{_V}2( 0)?"),
    ("bsd-2-clause", "", "bsd", f" 2 clause({_LICENSE})?"),
    ("bsd-3-clause", "", "bsd", f" 3 clause({_LICENSE})?"),
    ("bsd-4-clause", "", "bsd", f" 4 clause({_LICENSE})?"),
    ("bsd-2-clause", "(2|two) clause ", "bsd", f"({_LICENSE})?"),
    ("bsd-3-clause", "(3|three) clause ", "bsd", f"({_LICENSE})?"),
    ("bsd-4-clause", "(4|four) clause ", "bsd", f"({_LICENSE})?"),
    ("0bsd", "", "0bsd", ""),
    ("mit", "", "mit", "(?= (or|and) (the )?(apache|bsd|gpl))"),
    ("mit-0", "", "mit", f" no attribution({_LICENSE})?"),
    ("boost", "", "bsl", " 1 0"),
    ("bsl-1.1", "", "bsl", " 1 1"),
    ("bsl-1.1", "", "busl", "( 1 1)?"),
    ("artistic-1.0", "", "artistic", " 1 0( perl)?"),
    ("artistic-2.0", "", "artistic", " 2 0"),
    ("ofl-1.1", "(sil )?", "ofl", "( v?1 1)?"),
    ("python-2.0", "", "psf", f"( 2 0|{_LICENSE})"),
    ("unlicense", "", "unlicense", ""),
    ("odbl", "", "odbl", "( v?1 0)?"),
    ("odc-by", "", "odc", " by( 1 0)?"),
    ("pddl", "", "pddl", "( 1 0)?"),
    ("afl", "", "afl", " (2 [01]|3 0)"),
    ("osl", "", "osl", " (2 [01]|3 0)"),
    ("apsl", "", "apsl", "( [12] [0-2])?"),
    ("ms-pl", "", "ms", " pl"),
    ("ms-rl", "", "ms", " rl"),
    ("ncsa", "", "ncsa", _LICENSE),
    ("sspl", "", "sspl", "( v?1( 0)?)?"),
    ("elastic-2.0", "", "elastic", " 2 0"),
    ("elastic-2.0", "", "elv2", ""),
    ("cecill", "", "cecill", "( [bc])?( [12] [01])?"),
    ("lppl", "", "lppl", "( 1 [0-3][ac]?)?"),
    ("lppl", "latex project ", "public", _LICENSE),
    ("ipl-1.0", "ibm ", "public", _LICENSE),
    ("npl", "netscape ", "public", _LICENSE),
    ("zpl", "zope ", "public", _LICENSE),
    ("rpl", "reciprocal ", "public", _LICENSE),
    ("upl-1.0", "universal ", "permissive", _LICENSE),
    ("mulan-psl", "", "mulan", " (psl|permissive software licen[sc]e)( v?2)?"),
    ("blueoak-1.0", "blue ", "oak", f" model{_LICENSE}( 1 0( 0)?)?"),
    ("ecl-2.0", "", "educational", f" community{_LICENSE}({_V}2( 0)?)?"),
    ("ogl", "open ", "government", f"{_LICENSE}({_V}[1-3]( 0)?)?"),
    ("etalab-2.0", "", "etalab", "( 2 0)?"),
    ("w3c", "", "w3c", f" (software|document)( notice and)?{_LICENSE}"),
    ("unicode", "", "unicode", _LICENSE),
    ("libpng", "", "libpng", _LICENSE),
    ("freetype", "", "freetype", f"( project)?{_LICENSE}"),
    ("sleepycat", "", "sleepycat", _LICENSE),
    ("beerware", "", "beerware", f"({_LICENSE})?"),
    ("commons-clause", "", "commons", " clause"),
    ("polyform", "", "polyform", " (non ?commercial|small business|shield|strict|free trial)"),
    ("openrail", "", "openrail", "( m)?"),
    ("llama", "", "llama", f"( [234]( [0-9])?)? community{_LICENSE}"),
    ("creative-commons", "creative ", "commons", f"({_LICENSE})?"),
    ("cc-by", "", "creativecommons", " org licenses by( [1-4] [05])?"),
    ("cc-by-sa", "", "creativecommons", " org licenses by sa( [1-4] [05])?"),
    ("cc-by-nd", "", "creativecommons", " org licenses by nd( [1-4] [05])?"),
    ("cc-by-nc", "", "creativecommons", " org licenses by nc( [1-4] [05])?"),
    ("cc-by-nc-sa", "", "creativecommons", " org licenses by nc sa( [1-4] [05])?"),
    ("cc-by-nc-nd", "", "creativecommons", " org licenses by nc nd( [1-4] [05])?"),
    ("cc0", "", "creativecommons", " org publicdomain zero( 1 0)?"),
]

_UNDER = ("((licen[sc]ed|released|(re)?distributed|available|published|provided|offered|covered) "
          "under (either )?(the )?(terms )?(and conditions )?(of )?(the )?|licen[sc]e (type |name |is )?)")
_ALONE = r"(?!( version| v| software| public| style| x11| expat)?( v?[0-9]| licen[sc]ed?)(?![^ ]))"

#: Names that also mean something else: they count alone only behind a grant or the word "license".
GRANTED_NAMES = [(label, _UNDER, key, _ALONE) for label, key in (
    ("mit", "mit"), ("apache", "apache"), ("bsd", "bsd"), ("isc", "isc"), ("zlib", "zlib"), ("x11", "x11"),
    ("mpl", "mpl"), ("epl", "epl"), ("python-2.0", "psf"), ("artistic", "artistic"))]

_PUBLISHED = "general public licen[sc]e as published by the free software "

#: Sentences of licence texts and of the headers that put a file under a licence.
SENTENCES = [
    ("mit", "free of charge to any person ", "obtaining", " a copy of this software and associated documentation"),
    ("mit", "copy modify merge publish distribute ", "sublicense", " and or sell copies of the software"),
    ("mit", "shall be included in all copies or ", "substantial", " portions of the software"),
    ("boost", "free of charge to any person or organization ", "obtaining", " a copy of the software"),
    ("boost", "solely in the form of ", "machine", " executable object code generated by a source language processor"),
    ("isc", "permission to use copy modify and( or)? distribute this software for any purpose with or without ", "fee", " is hereby granted"),
    ("hpnd", "this software and its documentation for any purpose (with or )?without ", "fee", " is hereby granted"),
    ("postgresql", "for any purpose without fee and without a written ", "agreement", " is hereby granted"),
    ("bsd", "", "redistribution", " and use in source and binary forms with or without modification are permitted"),
    ("bsd", "", "redistributions", " of source code must retain the (above )?copyright notice"),
    ("bsd", "", "redistributions", " in binary form must reproduce the (above )?copyright notice"),
    ("bsd-3-clause", "may be used to ", "endorse", " or promote products derived from this software"),
    ("bsd-4-clause", "all ", "advertising", " materials mentioning features or use of this software must display"),
    ("apache-2.0", "unless required by ", "applicable", " law or agreed to in writing software distributed under the license"),
    ("apache-2.0", "", "apache", " org licenses license 2 0"),
    ("apache-2.0", "non exclusive no charge royalty free ", "irrevocable", " (copyright license|except as stated in this section)"),
    ("apache", "this product includes software developed (by|at) the ", "apache", " software foundation"),
    ("openssl", "this product includes software developed by the ", "openssl", " project"),
    ("gpl-2.0", f"gnu {_PUBLISHED}", "foundation", "( either)? version 2( of the licen[sc]e)?"),
    ("gpl-3.0", f"gnu {_PUBLISHED}", "foundation", "( either)? version 3( of the licen[sc]e)?"),
    ("gpl-2.0-or-later", f"gnu {_PUBLISHED}", "foundation", f" either version 2{_LATER}"),
    ("gpl-3.0-or-later", f"gnu {_PUBLISHED}", "foundation", f" either version 3{_LATER}"),
    ("lgpl-2.1-or-later", f"gnu lesser {_PUBLISHED}", "foundation", f" either version 2 1{_LATER}"),
    ("lgpl-3.0-or-later", f"gnu lesser {_PUBLISHED}", "foundation", f" either version 3{_LATER}"),
    ("agpl-3.0-or-later", f"gnu affero {_PUBLISHED}", "foundation", f" either version 3{_LATER}"),
    ("copyleft", "is free software you can ", "redistribute", " it and or modify it"),
    ("copyleft", "everyone is permitted to copy and distribute ", "verbatim", " copies of this license document"),
    ("agpl-3.0", "offer all users interacting with it ", "remotely", " through a computer network"),
    ("gfdl", "with no ", "invariant", " sections"),
    ("mpl-2.0", "if a copy of the ", "mpl", " was not distributed with this file"),
    ("mpl-2.0", "", "incompatible", " with secondary licenses"),
    ("zlib", "in no event will the authors be held ", "liable", " for any damages arising from the use of this software"),
    ("zlib", "the origin of this software must not be ", "misrepresented", ""),
    ("zlib", "", "altered", " source versions must be plainly marked as such"),
    ("unlicense", "this is free and ", "unencumbered", " software released into the public domain"),
    ("unlicense", "copy modify publish use ", "compile", " sell or distribute this software"),
    ("cc0", "", "waived", " all copyright and related or neighbou?ring rights"),
    ("creative-commons", "share copy and ", "redistribute", " the material in any medium or format"),
    ("ofl-1.1", "with reserved ", "font", " name"),
    ("json", "the software shall be used for good not ", "evil", ""),
    ("beerware", "this stuff is worth it you can buy me a ", "beer", " in return"),
    ("wtfpl", "everyone is permitted to copy and distribute ", "verbatim", " or modified copies of this license document"),
    ("elastic-2.0", "provide the software to third parties as a ", "hosted", " or managed service"),
    ("bsl-1.1", "", "additional", " use grant"),
    ("sspl", "functionality of the program or a modified version available to third ", "parties", " as a service"),
    ("proprietary", "", "unauthorised", " copying of this file via any medium is strictly prohibited"),
    ("proprietary", "", "unauthorized", " copying of this file via any medium is strictly prohibited"),
    ("proprietary", "you may not reverse engineer ", "decompile", " or disassemble"),
    ("restricted", "no part of this (book|publication|document|work) may be ", "reproduced", "( distributed| stored)?( or transmitted)?"),
]

#: Notices that name no licence.
NOTICES = [
    Rule("copyright", 1, "copyright", "", "( c)?( [12][0-9]{3})+"),
    Rule("copyright", 1, "copyrighted", "", ""),
    Rule("copyright", 1, "rights", "(all|some|no) ", " reserved"),
    Rule("no-warranty", 1, "warranty", "without( any)? ", ""),
    Rule("no-warranty", 1, "warranties", "without ", "( or conditions)?( of any kind)?"),
    Rule("no-warranty", 1, "warranty", "(as is without|comes with absolutely no|disclaims all) ", ""),
    Rule("permissive", 2, "permission", "", " is hereby granted free of charge( to any person)?"),
    Rule("permissive", 2, "redistribution", "", " and use in source and binary forms"),
    Rule("proprietary", 2, "proprietary", "", "( and confidential)"),
    Rule("proprietary", 2, "confidential", "strictly ", ""),
    Rule("restricted", 2, "reproduced", "may not be ", "( distributed)?( or transmitted)?"),
    Rule("restricted", 2, "permission", "without( the)?( prior)?( express)?( written) ", ""),
    Rule("see-license", 1, "license", "see( the)? ", "( file| txt| md)?( for details)?"),
    Rule("non-commercial", 1, "commercial", "(not for|no|non) ", " use"),
    Rule("non-commercial", 1, "noncommercial", "", " (use|purposes)( only)?"),
    Rule("no-warranty", 1, "merchantability", "warrant(y|ies) of ", "( or| and)?( fitness for a particular purpose)?"),
    Rule("eula", 2, "user", "end ", " licen[sc]e agreement"),
    Rule("dual-licence", 1, "dual", "", " licen[sc]ed"),
    Rule("restricted", 1, "reprinted", "", " (with|by) permission( of)?"),
]

_GRANT = ("((re)?licen[sc]ed|released|distributed|available|provided|published|covered|dedicated|made available) "
          "(under|by|to|in|via) (the )?(terms )?(and conditions )?(of )?(the )?(a |an )?(gnu )?")


def rules() -> list[Rule]:
    """All written rules; a licence's name also counts more behind a grant and as an SPDX identifier."""
    found = [*BASE, *NOTICES, *(Rule(label, 3, key, head, tail) for label, head, key, tail in GRANTED_NAMES + SENTENCES)]
    for label, head, key, tail in NAMES + SHORT_NAMES:
        found.append(Rule(label, 2, key, head, tail))
        found.append(Rule(label, 3, key, _GRANT + head.removeprefix("gnu "), tail))
    for label in sorted({name[0] for name in NAMES + SHORT_NAMES}):
        words = label.replace(".", "-").split("-")
        found.append(Rule(label, 4, "spdx", "", " licen[sc]e identifier " + " ".join(words) + "( only)?"))
    return found
