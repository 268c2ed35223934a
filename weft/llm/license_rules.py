"""Signature rules of the license scan: which wording shows which license.

Patterns match texts that are lower-cased and reduced to words with one blank
between them, so "Apache License, Version 2.0" reads "apache license version 2 0".
"""

from __future__ import annotations

# Label, pieces of text of which one must occur before the pattern is tried, and
# the wordings that name the license.  More specific licenses come
# first: of two findings over the same words, the earlier rule wins.
LICENSES = [
    ("agpl", ["affero", "agpl"],
     r"(?:gnu )?affero (?:gnu )?(?:general public license|gpl)|agpl(?:v?3)?(?: 0)?"),
    ("lgpl", ["general public licen", "lgpl"],
     r"(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl(?:v?[23])?(?: [01])?"),
    ("gfdl", ["free documentation licen", "gfdl"],
     r"(?:gnu )?free documentation license|gfdl(?: 1 [0-3])?"),
    ("gpl", ["general public licen", "gpl"],
     r"(?:gnu )?general public license|gnu gpl(?:v?[23])?|gpl ?v?[23](?: 0)?"),
    ("apache", ["apache licen", "apache software licen", "apache 2 0", "asl 2 0"],
     r"apache license|apache software license|apache 2 0|asl 2 0"),
    ("mit-0", ["mit no attribution", "mit 0"],
     r"mit no attribution(?: license)?|mit 0"),
    ("mit", ["mit licen", "mit x11", "expat licen", "x11 licen"],
     r"mit license|mit x11(?: license)?|expat license|x11 license"),
    ("bsd-4", ["clause bsd", "original bsd licen", "bsd 4 clause"],
     r"(?:4|four) clause bsd(?: license)?|original bsd license|bsd 4 clause"),
    ("bsd-3", ["clause bsd", "bsd licen", "bsd 3 clause"],
     r"(?:3|three) clause bsd(?: license)?|(?:new|modified|revised) bsd license|bsd 3 clause"),
    ("bsd-2", ["clause bsd", "simplified bsd licen", "simplified licen", "freebsd", "bsd 2 clause"],
     r"(?:2|two) clause bsd(?: license)?|(?:simplified|freebsd) (?:bsd )?license|bsd 2 clause"),
    ("0bsd", ["zero clause bsd", "0bsd"],
     r"zero clause bsd(?: license)?|0bsd"),
    ("bsd", ["bsd licen", "bsd style licen"],
     r"bsd (?:style )?license"),
    ("isc", ["isc licen"],
     r"isc license"),
    ("mpl", ["mozilla public licen", "mpl 1", "mpl 2"],
     r"mozilla public license|mpl (?:1 [01]|2 0)"),
    ("epl", ["eclipse public licen", "epl 1", "epl 2"],
     r"eclipse public license|epl [12] 0"),
    ("cddl", ["distribution licen", "cddl"],
     r"common development and distribution license|cddl(?: 1 [01])?"),
    ("eupl", ["union public licen", "eupl"],
     r"european union public licen[cs]e|eupl(?: 1 [12])?"),
    ("cc0", ["creative commons zero", "cc0"],
     r"(?:creative commons zero|cc0)(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", ["cc by", "attribution non"],
     r"cc by nc nd|(?:creative commons )?attribution noncommercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", ["cc by", "attribution non"],
     r"cc by nc sa|(?:creative commons )?attribution noncommercial share ?alike"),
    ("cc-by-nc", ["cc by", "attribution non"],
     r"cc by nc|(?:creative commons )?attribution non ?commercial"),
    ("cc-by-nd", ["cc by", "attribution no"],
     r"cc by nd|(?:creative commons )?attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", ["cc by", "attribution share"],
     r"cc by sa|(?:creative commons )?attribution share ?alike"),
    ("cc-by", ["cc by", "creative commons attribution"],
     r"cc by|creative commons attribution"),
    ("cc", ["creative commons"],
     r"creative commons(?: license)?"),
    ("unlicense", ["the unlicen", "unlicense org"],
     r"the unlicense|unlicense org"),
    ("wtfpl", ["you want to public licen", "wtfpl"],
     r"do what the fuck you want to public license|wtfpl"),
    ("zlib", ["zlib licen", "zlib libpng licen"],
     r"zlib license|zlib libpng license"),
    ("boost", ["boost software licen", "bsl 1"],
     r"boost software license|bsl 1 0"),
    ("artistic", ["artistic licen"],
     r"(?:clarified )?artistic license"),
    ("psf", ["python software foundation licen", "psf licen"],
     r"(?:python software foundation|psf) license"),
    ("openssl", ["openssl licen"],
     r"openssl license"),
    ("ofl", ["open font licen", "ofl 1"],
     r"(?:sil )?open font license|ofl 1 [01]"),
    ("odbl", ["open database licen", "odbl"],
     r"open database license|odbl(?: 1 0)?"),
    ("odc-by", ["open data commons", "odc by"],
     r"open data commons attribution license|odc by"),
    ("pddl", ["dedication and licen", "pddl"],
     r"public domain dedication and license|pddl"),
    ("ms-pl", ["microsoft public licen", "ms pl"],
     r"microsoft public license|ms pl"),
    ("ms-rl", ["microsoft reciprocal licen", "ms rl"],
     r"microsoft reciprocal license|ms rl"),
    ("ecl", ["educational community licen"],
     r"educational community license"),
    ("afl", ["academic free licen"],
     r"academic free license"),
    ("osl", ["open software licen"],
     r"open software license"),
    ("cpl", ["common public licen"],
     r"common public license"),
    ("ipl", ["ibm public licen"],
     r"ibm public license"),
    ("qpl", ["q public licen"],
     r"q public license"),
    ("cecill", ["cecill"],
     r"cecill(?: [bc])?(?: license)?"),
    ("php", ["php licen"],
     r"php license"),
    ("ruby", ["ruby licen"],
     r"ruby license"),
    ("w3c", ["w3c software"],
     r"w3c software (?:notice and )?license"),
    ("unicode", ["unicode licen"],
     r"unicode license agreement"),
    ("vim", ["vim licen"],
     r"vim license"),
    ("sspl", ["server side public licen", "sspl"],
     r"server side public license|sspl"),
    ("busl", ["business source licen"],
     r"business source license"),
    ("ogl", ["open government licen"],
     r"open government licen[cs]e"),
    ("free-art", ["free art licen", "licence art libre"],
     r"free art license|licence art libre"),
]

# Wording around a name and its certainty.  ``{}`` stands for the license's own wording.
NOTICES = [
    ("notice", r"(?:licen[cs]ed|distributed|released|published|available) under (?:the )?(?:terms of )?(?:the )?(?:{})"
               r"(?: version [0-9]+(?: [0-9]+)?)?", 0.95),
    ("tag", r"spdx license identifier (?:{})(?: only| or later)?", 0.99),
    ("grant", r"(?:subject to|governed by|covered by|under the terms of) (?:the )?(?:{})", 0.9),
    ("name", r"(?:{})(?: version [0-9]+(?: [0-9]+)?)?", 0.6),
]

# SPDX identifiers as they read after "SPDX-License-Identifier:", alone or joined by AND and OR.
IDENTIFIERS = [
    ("agpl", r"agpl [13] 0"), ("lgpl", r"lgpl (?:2 [01]|3 0)"), ("gfdl", r"gfdl 1 [1-3]"), ("gpl", r"gpl [1-3] 0"),
    ("apache", r"apache (?:1 [01]|2 0)"), ("mit-0", r"mit 0"), ("mit", r"mit|x11"), ("bsd-4", r"bsd 4 clause(?: uc)?"),
    ("bsd-3", r"bsd 3 clause(?: clear| lbnl)?"), ("bsd-2", r"bsd 2 clause(?: patent| views| freebsd)?"),
    ("bsd", r"bsd 1 clause|bsd source code"), ("0bsd", r"0bsd"), ("isc", r"isc"), ("mpl", r"mpl (?:1 [01]|2 0)"),
    ("epl", r"epl [12] 0"), ("cddl", r"cddl 1 [01]"), ("eupl", r"eupl 1 [0-2]"), ("cc0", r"cc0 1 0"),
    ("cc-by-nc-nd", r"cc by nc nd [1-4] [05]"), ("cc-by-nc-sa", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nc", r"cc by nc [1-4] [05]"), ("cc-by-nd", r"cc by nd [1-4] [05]"), ("cc-by-sa", r"cc by sa [1-4] [05]"),
    ("cc-by", r"cc by [1-4] [05]"), ("unlicense", r"unlicense"), ("wtfpl", r"wtfpl"),
    ("zlib", r"zlib(?: acknowledgement)?|libpng(?: 2 0)?"), ("boost", r"bsl 1 0"),
    ("artistic", r"artistic (?:1 0(?: perl| cl8)?|2 0)|clartistic"), ("psf", r"psf 2 0|python 2 0"),
    ("openssl", r"openssl"), ("ofl", r"ofl 1 [01](?: no rfn| rfn)?"), ("odbl", r"odbl 1 0"), ("odc-by", r"odc by 1 0"),
    ("pddl", r"pddl 1 0"), ("ms-pl", r"ms pl"), ("ms-rl", r"ms rl"), ("ecl", r"ecl [12] 0"), ("afl", r"afl (?:1 [12]|2 [01]|3 0)"),
    ("osl", r"osl (?:1 [01]|2 [01]|3 0)"), ("cpl", r"cpl 1 0"), ("ipl", r"ipl 1 0"), ("qpl", r"qpl 1 0"),
    ("cecill", r"cecill (?:1 [01]|2 [01]|b|c)"), ("php", r"php 3 0(?:1)?"), ("ruby", r"ruby"),
    ("w3c", r"w3c(?: 19980720| 20150513)?"), ("unicode", r"unicode (?:dfs 201[56]|tou|3 0)"), ("vim", r"vim"),
    ("sspl", r"sspl 1 0"), ("busl", r"busl 1 1"), ("ogl", r"ogl uk [1-3] 0"), ("free-art", r"lal 1 [23]"),
]

# What stands before a short name.
UNDER = ["licensed under", "licenced under", "released under", "distributed under", "published under", "available under",
         "provided under", "offered under"]

# Short names that show a license only where a text says what it is licensed under.
SHORT_NAMES = [
    ("agpl", r"(?:gnu )?agpl"), ("lgpl", r"(?:gnu )?lgpl"), ("gfdl", r"(?:gnu )?(?:gfdl|fdl)"), ("gpl", r"(?:gnu )?gpl"),
    ("apache", r"apache(?: v?2)?|asl|al2"), ("mit", r"mit|expat|x11"), ("bsd", r"bsd"), ("isc", r"isc"),
    ("mpl", r"(?:mozilla )?mpl(?: ?v?[12])?"), ("epl", r"(?:eclipse )?epl(?: ?v?[12])?"), ("cddl", r"cddl"), ("eupl", r"eupl"),
    ("cc0", r"cc ?0|cc zero"), ("unlicense", r"unlicense"), ("wtfpl", r"wtfpl"), ("zlib", r"zlib|libpng"), ("boost", r"boost|bsl"),
    ("artistic", r"artistic"), ("psf", r"psf|psfl"), ("openssl", r"openssl"), ("ofl", r"(?:sil )?ofl"), ("odbl", r"odbl"),
    ("pddl", r"pddl"), ("ms-pl", r"mspl"), ("ms-rl", r"msrl"), ("ecl", r"ecl"), ("afl", r"afl"), ("osl", r"osl"), ("cpl", r"cpl"),
    ("ipl", r"ipl"), ("qpl", r"qpl"), ("php", r"php"), ("ruby", r"ruby"), ("vim", r"vim"), ("sspl", r"sspl"), ("busl", r"busl"),
    ("ogl", r"ogl"),
]

# Sentences that belong to one license and don't name it: label, wording, certainty and gates.
SENTENCES = [
    ("ofl", r"permission is hereby granted free of charge to any person obtaining a copy of the font software", 0.95, ["font software"]),
    ("unicode", r"permission is hereby granted free of charge to any person obtaining a copy of the unicode data files", 0.95, ["unicode data"]),
    ("boost", r"permission is hereby granted free of charge to any person or organization obtaining a copy", 0.95, ["or organization obtaining"]),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", 0.95, ["permission is hereby"]),
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", 0.9, ["this permission notice"]),
    ("mit", r"rights to use copy modify merge publish distribute sublicense and or sell copies of the software", 0.9, ["and or sell copies"]),
    ("0bsd", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided", 0.95, ["hereby granted the software"]),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", 0.95, ["permission to use"]),
    ("isc", r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that", 0.8, ["permission to use"]),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", 0.95, ["redistribution and use"]),
    ("bsd", r"redistributions (?:of source code must retain|in binary form must reproduce) the above copyright notice", 0.85, ["must retain the above copyright", "must reproduce the above copyright"]),
    ("bsd-4", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 0.95, ["advertising materials mentioning"]),
    ("bsd-3", r"neither the names? of (?:[^ ]+ ){1,16}?may be used to endorse or promote products derived from this software", 0.95, ["endorse or promote products"]),
    ("bsd-2", r"the views and conclusions contained in the software and documentation are those of the authors", 0.8, ["views and conclusions contained"]),
    ("agpl", r"must prominently offer all users interacting with it remotely through a computer network", 0.95, ["interacting with it remotely"]),
    ("lgpl", r"this library is free software you can redistribute it and or modify it", 0.9, ["this library is free software"]),
    ("lgpl", r"this library is distributed in the hope that it will be useful but without any warranty", 0.9, ["hope that it will be useful"]),
    ("lgpl", r"contains no derivative of any portion of the library but is designed to work with the library", 0.95, ["portion of the library"]),
    ("gpl", r"either version [23] of the license or at your option any later version", 0.9, ["later version"]),
    ("gpl", r"this program is free software you can redistribute it and or modify it", 0.85, ["this program is free software"]),
    ("gpl", r"this program is distributed in the hope that it will be useful but without any warranty", 0.85, ["hope that it will be useful"]),
    ("gpl", r"the licenses for most software (?:and other practical works )?are designed to take away your freedom", 0.9, ["take away your freedom"]),
    ("gfdl", r"permission is granted to copy distribute and or modify this document", 0.9, ["modify this document"]),
    ("gfdl", r"no invariant sections(?: with)? no front cover texts and(?: with)? no back cover texts", 0.95, ["invariant sections"]),
    ("cddl", r"when distributing covered code include this cddl header", 0.95, ["cddl"]),
    ("apache", r"you may not use this file except in compliance with the license", 0.9, ["compliance with the license"]),
    ("apache", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", 0.9, ["agreed to in writing software"]),
    ("apache", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", 0.9, ["contributor hereby grants"]),
    ("apache", r"this product includes software developed (?:by|at) the apache software foundation", 0.8, ["the apache software foundation"]),
    ("mpl", r"if a copy of the mpl was not distributed with this file you can obtain one at", 0.95, ["copy of the mpl"]),
    ("mpl", r"for the specific language governing rights and limitations under the license", 0.8, ["governing rights and limitations"]),
    ("epl", r"this program and the accompanying materials are made available under the terms of", 0.8, ["and the accompanying materials"]),
    ("eupl", r"willingness to license under the eupl", 0.9, ["eupl"]),
    ("cc0", r"has dedicated the work to the public domain by waiving all", 0.95, ["by waiving all"]),
    ("cc0", r"has waived all copyright and related or neighbou?ring rights to", 0.95, ["waived all copyright"]),
    ("cc-by-nd", r"if you remix transform or build upon the material you may not distribute the modified material", 0.9, ["remix transform"]),
    ("cc-by-sa", r"if you remix transform or build upon the material you must distribute your contributions under the same license", 0.9, ["remix transform"]),
    ("cc-by-nc", r"you may not use the material for commercial purposes", 0.8, ["material for commercial purposes"]),
    ("cc-by", r"you must give appropriate credit provide a link to the license and indicate if changes were made", 0.85, ["give appropriate credit"]),
    ("unlicense", r"this is free and unencumbered software released into the public domain", 0.95, ["unencumbered"]),
    ("unlicense", r"anyone is free to copy modify publish use compile sell or distribute this software", 0.95, ["anyone is free to copy"]),
    ("wtfpl", r"you just do what the fuck you want to", 0.9, ["just do what the fuck"]),
    ("zlib", r"in no event will the authors be held liable for any damages arising from the use of this software", 0.85, ["authors be held liable"]),
    ("zlib", r"the origin of this software must not be misrepresented", 0.95, ["must not be misrepresented"]),
    ("zlib", r"altered source versions must be plainly marked as such", 0.95, ["altered source versions"]),
    ("boost", r"solely in the form of machine executable object code generated by a source language processor", 0.95, ["source language processor"]),
    ("artistic", r"copyright holder maintains some (?:semblance of )?artistic control over the development of th(?:e|at) package", 0.95, ["artistic control"]),
    ("psf", r"psf (?:hereby grants licensee a nonexclusive|is making python available to licensee)", 0.95, ["psf hereby", "psf is making"]),
    ("openssl", r"this product includes software developed by the openssl project", 0.9, ["the openssl project"]),
    ("ofl", r"neither the font software nor any of its individual components", 0.95, ["font software"]),
    ("odbl", r"freely share modify and use this database while maintaining this same freedom for others", 0.95, ["freely share modify"]),
    ("odc-by", r"freely share modify and use this database subject only to the attribution requirements", 0.95, ["freely share modify"]),
    ("pddl", r"freely share modify and use this work for any purpose and without any restrictions", 0.95, ["freely share modify"]),
    ("ms-rl", r"you must provide recipients the source code to that file along with a copy of this license", 0.95, ["source code to that file"]),
    ("ms-pl", r"this license governs use of the accompanying software if you use the software you accept this license", 0.7, ["use of the accompanying software"]),
    ("osl", r"means the use distribution or communication of the original work or derivative works in any way", 0.9, ["communication of the original work"]),
    ("qpl", r"freedom to share and change the software regulated by this license under the open source model", 0.95, ["regulated by this license"]),
    ("php", r"this product includes php software freely available from", 0.9, ["includes php software"]),
    ("ruby", r"give away verbatim copies of the source form of the software without restriction", 0.85, ["verbatim copies of the source form"]),
    ("w3c", r"is being provided by the copyright holders under the following license", 0.9, ["provided by the copyright holders under"]),
    ("vim", r"vim is charityware", 0.8, ["charityware"]),
    ("sspl", r"if you make the functionality of the program or a modified version available to third parties as a service", 0.95, ["third parties as a service"]),
    ("busl", r"create derivative works redistribute and make non production use of the licensed work", 0.95, ["make non production use"]),
    ("public-domain", r"(?:released|placed|dedicated) (?:in ?to|in|to) the public domain", 0.8, ["public domain"]),
    ("proprietary", r"all rights reserved", 0.4, ["rights reserved"]),
    ("proprietary", r"proprietary and confidential|confidential and proprietary", 0.7, ["proprietary and", "and proprietary"]),
]

# Gates of sentences that contain none of the other keywords are keywords themselves.
_COMMON = ["licen", "gpl", "affero", "gfdl", "apache", "asl 2 0", "mit no attribution", "mit 0", "mit x11", "bsd",
           "mpl 1", "mpl 2", "epl 1", "epl 2", "cddl", "eupl", "creative commons", "cc0", "cc by", "attribution",
           "wtfpl", "bsl 1", "ofl 1", "odbl", "open data commons", "odc by", "pddl", "ms pl", "ms rl", "cecill",
           "w3c software", "sspl", "hereby", "permission to use", "copyright", "later version", "public domain",
           "released under", "distributed under", "published under", "available under", "provided under", "offered under"]

# Every finding contains one of these or stands right after one, so a text without any of them matches nothing.
KEYWORDS = _COMMON + sorted({gate for *_, gates in SENTENCES for gate in gates if not any(word in gate for word in _COMMON)})


def _listed(lead: str, names: list[tuple[str, str]], ending: str) -> list[tuple[str, str]]:
    """Label and pattern of each name where it follows ``lead``, at once or after up to three others of the list.

    The name is matched first and what stands before it is looked at only then,
    which spares most positions of a text the long look back.
    """
    # Written out three times, as a look back must have a plain greatest length.
    others = f"(?:(?:{'|'.join(name for _, name in names)}){ending} (?:and|or) (?:the )?)?" * 3
    return [(label, f"(?<= )(?:{name})(?= )(?<= {lead} {others}(?:{name})){ending}(?= )") for label, name in names]


def signature_rules() -> list[dict]:
    """Every rule in order of priority: label, kind, pattern, certainty and gates."""
    rules = [dict(label=label, kind="sentence", pattern=f"(?<= )(?:{p})(?= )", certainty=c, gates=gates)
             for label, p, c, gates in SENTENCES]
    rules += [dict(label=label, kind="tag", pattern=p, certainty=0.99, gates=["spdx license identifier"])
              for label, p in _listed("spdx license identifier", IDENTIFIERS, "(?: only| or later)?")]
    rules += [dict(label=label, kind="notice", pattern=p, certainty=0.9, gates=UNDER)
              for label, p in _listed(f"(?:{'|'.join(UNDER)})(?: either| both)?(?: the)?(?: terms of(?: the)?)?", SHORT_NAMES,
                                      "(?: licen[cs]es?)?")]
    rules += [dict(label=label, kind=kind, pattern=f"(?<= )(?:{around.format(names)})(?= )", certainty=c, gates=gates)
              for kind, around, c in NOTICES for label, gates, names in LICENSES]
    return [dict(rule=i, **r) for i, r in enumerate(rules)]
