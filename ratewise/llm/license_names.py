"""Licenses by label, and how texts name them.

Texts are compared as lower-case words with one blank between them, so "CC BY-NC 4.0" reads
"cc by nc 4 0". Each entry is (label, regular expression of the name, SPDX identifier in words).
"""

L = r"licen[cs]e"
V = r"(?: version)? v?"

LICENSES = [
    ("mit", rf"(?:mit|expat|x11) {L}", "mit"),
    ("mit-0", rf"mit(?: no attribution| 0) {L}", "mit 0"),
    ("apache-2", rf"apache(?: software)? {L}{V}2(?: 0)?", "apache 2 0"),
    ("apache-1.1", rf"apache(?: software)? {L}{V}1 1", "apache 1 1"),
    ("apache", rf"apache(?: software)? {L}", "apache"),
    ("gpl-3", rf"(?:gnu )?(?:general public {L}|gpl){V}3(?: 0)?", "gpl 3 0"),
    ("gpl-2", rf"(?:gnu )?(?:general public {L}|gpl){V}2(?: 0)?", "gpl 2 0"),
    ("gpl-1", rf"(?:gnu )?(?:general public {L}|gpl){V}1(?: 0)?", "gpl 1 0"),
    ("gpl", rf"gnu (?:general )?public {L}", "gpl"),
    ("lgpl-3", rf"(?:gnu )?(?:lesser general public {L}|lgpl){V}3(?: 0)?", "lgpl 3 0"),
    ("lgpl-2.1", rf"(?:gnu )?(?:lesser general public {L}|lgpl){V}2 1", "lgpl 2 1"),
    ("lgpl-2", rf"(?:gnu )?(?:library general public {L}|lgpl){V}2(?: 0)?", "lgpl 2 0"),
    ("lgpl", rf"(?:gnu )?(?:lesser|library) general public {L}", "lgpl"),
    ("agpl-3", rf"(?:gnu )?(?:affero general public {L}|agpl){V}3(?: 0)?", "agpl 3 0"),
    ("agpl", rf"(?:gnu )?affero general public {L}", "agpl"),
    ("gfdl-1.3", rf"(?:gnu )?free documentation {L}{V}1 3", "gfdl 1 3"),
    ("gfdl-1.2", rf"(?:gnu )?free documentation {L}{V}1 2", "gfdl 1 2"),
    ("gfdl", rf"(?:gnu )?free documentation {L}", "gfdl"),
    ("bsd-2-clause", rf"(?:2|two) clause bsd {L}|simplified bsd {L}|freebsd {L}", "bsd 2 clause"),
    ("bsd-3-clause", rf"(?:3|three) clause bsd {L}|(?:new|modified|revised) bsd {L}", "bsd 3 clause"),
    ("bsd-4-clause", rf"(?:4|four) clause bsd {L}|original bsd {L}", "bsd 4 clause"),
    ("bsd", rf"bsd(?: style)? {L}", "bsd"),
    ("0bsd", rf"(?:0|zero) clause bsd {L}", "0bsd"),
    ("isc", rf"isc {L}", "isc"),
    ("mpl-2", rf"mozilla public {L}{V}2(?: 0)?", "mpl 2 0"),
    ("mpl-1.1", rf"mozilla public {L}{V}1 1", "mpl 1 1"),
    ("mpl", rf"mozilla public {L}", "mpl"),
    ("epl-2", rf"eclipse public {L}{V}2(?: 0)?", "epl 2 0"),
    ("epl-1", rf"eclipse public {L}{V}1(?: 0)?", "epl 1 0"),
    ("epl", rf"eclipse public {L}", "epl"),
    ("cddl-1.1", rf"common development and distribution {L}{V}1 1", "cddl 1 1"),
    ("cddl", rf"common development and distribution {L}", "cddl 1 0"),
    ("cpl", rf"common public {L}", "cpl 1 0"),
    ("eupl-1.2", rf"european union public {L}{V}1 2", "eupl 1 2"),
    ("eupl", rf"european union public {L}", "eupl 1 1"),
    ("artistic-2", rf"artistic {L}{V}2(?: 0)?", "artistic 2 0"),
    ("artistic", rf"artistic {L}", "artistic 1 0"),
    ("bsl-1", rf"boost software {L}", "bsl 1 0"),
    ("busl", rf"business source {L}", "busl 1 1"),
    ("zlib", rf"zlib(?: libpng)? {L}", "zlib"),
    ("libpng", rf"(?:lib)?png(?: reference library)? {L}", "libpng"),
    ("unlicense", r"(?:the )?unlicense", "unlicense"),
    ("wtfpl", rf"(?:do what the fuck you want to public {L}|wtfpl {L})", "wtfpl"),
    ("python-2", rf"python(?: software foundation)? {L}", "psf 2 0"),
    ("php", rf"php {L}", "php 3 01"),
    ("ruby", rf"ruby {L}", "ruby"),
    ("perl", rf"same terms as perl|perl(?: 5)? {L}", "perl"),
    ("postgresql", rf"postgresql {L}", "postgresql"),
    ("openssl", rf"openssl {L}", "openssl"),
    ("curl", rf"curl {L}", "curl"),
    ("ncsa", rf"(?:university of illinois )?ncsa(?: open source)? {L}", "ncsa"),
    ("afl-3", rf"academic free {L}", "afl 3 0"),
    ("osl-3", rf"open software {L}", "osl 3 0"),
    ("ms-pl", rf"microsoft public {L}", "ms pl"),
    ("ms-rl", rf"microsoft reciprocal {L}", "ms rl"),
    ("ofl-1.1", rf"(?:sil )?open font {L}", "ofl 1 1"),
    ("odbl", rf"open (?:data commons open )?database {L}", "odbl 1 0"),
    ("odc-by", rf"open data commons attribution {L}", "odc by 1 0"),
    ("pddl", rf"public domain dedication and {L}", "pddl 1 0"),
    ("ogl-3", rf"open government {L}", "ogl uk 3 0"),
    ("vim", rf"vim {L}", "vim"),
    ("w3c", rf"w3c software(?: notice and)? {L}", "w3c"),
    ("sleepycat", rf"sleepycat {L}", "sleepycat"),
    ("upl", rf"universal permissive {L}", "upl 1 0"),
    ("ecl-2", rf"educational community {L}", "ecl 2 0"),
    ("lppl", rf"latex project public {L}", "lppl 1 3c"),
    ("qpl", rf"q public {L}", "qpl 1 0"),
    ("mulan", rf"mulan (?:psl|permissive software {L})", "mulanpsl 2 0"),
    ("openrail", rf"(?:creativeml )?open ?rail(?: m)? {L}", "openrail"),
    ("cc-by-nc-nd", r"(?:cc |creative commons )(?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)", "cc by nc nd 4 0"),
    ("cc-by-nc-sa", r"(?:cc |creative commons )(?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)", "cc by nc sa 4 0"),
    ("cc-by-nc", r"(?:cc |creative commons )(?:by|attribution) (?:nc|non ?commercial)", "cc by nc 4 0"),
    ("cc-by-nd", r"(?:cc |creative commons )(?:by|attribution) (?:nd|no ?deriv(?:ative)?s?)", "cc by nd 4 0"),
    ("cc-by-sa", r"(?:cc |creative commons )(?:by|attribution) (?:sa|share ?alike)", "cc by sa 4 0"),
    ("cc-by", r"cc by|creative commons attribution", "cc by 4 0"),
    ("cc0", r"cc0(?: 1 0)?|creative commons zero", "cc0 1 0"),
]

#: What stands before a license's name when it is granted.
GRANT = (r"(?:licensed|released|distributed|available|provided|published|covered|redistribut\w*|used?|made available) "
         r"(?:\w+ ){0,3}?(?:under|by|with)(?: the)?(?: terms)?(?: and conditions)?(?: of)?(?: the)?(?: an?)?")

FORMS = "redistribution and use in source and binary forms"
FREE = "permission is hereby granted free of charge to any person"
FEE = r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
FSF = r"as published by the free software foundation(?: inc)?(?: either)? version"
MODIFY = r"modify(?: it| this \w+)? under the terms of the gnu"

#: Sentences of license texts and of the usual file headers: (label, regular expression). A longer
#: stretch decides between licenses that begin alike.
WORDING = [
    ("mit", rf"{FREE} obtaining a copy of (?:this|the) (?:software|code|library|program)"),
    ("mit", r"the above copyright notice and this permission notice(?: \w+ \w+ \w+)? shall be included in all copies or substantial portions"),
    ("mit", r"governed by an? mit style licen[cs]e"),
    ("mit-0", rf"{FREE} obtaining a copy of this software .{{0,400}}? furnished to do so the software is provided as is"),
    ("json", r"the software shall be used for good not evil"),
    ("ncsa", rf"{FREE} obtaining a copy of .{{0,600}}? redistributions of source code must retain"),
    ("bsl-1", rf"{FREE} or organization obtaining a copy of the software and accompanying documentation"),
    ("bsl-1", r"use modification and distribution (?:are|is) subject to the boost software licen[cs]e"),
    ("ofl-1.1", rf"{FREE} obtaining a copy of the font software"),
    ("unicode", rf"{FREE} obtaining a copy of (?:the unicode )?data files"),
    ("upl", r"any person obtaining a copy of this software associated documentation and or data"),
    ("isc", rf"{FEE} provided that the above copyright notice and this permission notice appear in all copies"),
    ("curl", rf"{FEE} provided that .{{0,900}}? except as contained in this notice the name of a copyright holder"),
    ("0bsd", rf"{FEE} the software is provided as is"),
    ("hpnd", r"permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and without fee| is hereby granted)"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("bsd", rf"{FORMS}"),
    ("bsd", r"governed by a bsd style licen[cs]e"),
    ("bsd-2-clause", rf"{FORMS} .{{0,700}}? materials provided with the distribution (?:\w+ )?this software is provided"),
    ("bsd-3-clause", rf"{FORMS} .{{0,700}}? materials provided with the distribution (?:\w+ )?(?:neither )?the names? .{{0,300}}? be used to endorse or promote products"),
    ("bsd-4-clause", rf"{FORMS} .{{0,700}}? all advertising materials mentioning features .{{0,600}}? be used to endorse or promote products"),
    ("apache-1.1", rf"{FORMS} .{{0,700}}? the end user documentation included with the redistribution"),
    ("openssl", rf"{FORMS} .{{0,1500}}? redistributions of any form whatsoever must retain the following acknowledgment"),
    ("sleepycat", r"redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("zlib", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("zlib", r"altered source versions must be plainly marked as such"),
    ("libpng", r"permission is hereby granted to use copy modify and distribute this source code or portions hereof for any purpose"),
    ("apache-2", r"licensed to the apache software foundation asf under one or more contributor licen[cs]e agreements"),
    ("apache-2", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e to reproduce"),
    ("apache-2", r"terms and conditions for use reproduction and distribution 1 definitions"),
    ("gpl-1", rf"{MODIFY} general public license {FSF} 1"),
    ("gpl-2", rf"{MODIFY} general public license {FSF} 2"),
    ("gpl-3", rf"{MODIFY} general public license {FSF} 3"),
    ("gpl-2", r"modify(?: it)? under the terms of version 2 of the gnu general public license"),
    ("gpl-3", r"modify(?: it)? under the terms of version 3 of the gnu general public license"),
    ("lgpl-2", rf"{MODIFY} (?:library|lesser) general public license {FSF} 2"),
    ("lgpl-2.1", rf"{MODIFY} lesser general public license {FSF} 2 1"),
    ("lgpl-3", rf"{MODIFY} lesser general public license {FSF} 3"),
    ("agpl-3", rf"{MODIFY} affero general public license {FSF} 3"),
    ("gpl-2", r"a notice placed by the copyright holder saying it may be distributed under the terms of this general public license"),
    ("gpl-3", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl-3", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("gfdl", r"make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("mpl-2", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0"),
    ("mpl-1.1", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-1", r"made available under the terms of the eclipse public license v(?:ersion)? ?1 0"),
    ("epl-2", r"made available under the terms of the eclipse public license v(?:ersion)? ?2 0"),
    ("cddl", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0", r"waived all copyright and related or neighbou?ring rights"),
    ("cc0", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("wtfpl", r"you just do what the fuck you want to"),
    ("beerware", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("artistic", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", r"this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("perl", r"redistribute it and or modify it under the same terms as perl"),
    ("python-2", r"this license agreement is between the python software foundation"),
    ("php", r"this source file is subject to version 3 0\d? of the php license"),
    ("ruby", r"you may make and give away verbatim copies of the source form of the software without restriction"),
    ("vim", r"there are no restrictions on distributing unmodified copies of vim"),
    ("lppl", r"distributed and or modified under the conditions of the latex project public license"),
    ("ms-pl", r"this license governs use of the accompanying software if you use the software you accept this license"),
    ("busl", r"the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("elastic-2", r"you may not provide the software to third parties as a hosted or managed service"),
    ("sspl", r"make the functionality of the program or a modified version available to third parties as a service"),
]

#: Notices that name no license: (label, regular expression).
NOTICES = [
    ("all-rights-reserved", r"all rights reserved"),
    ("all-rights-reserved", r"alle rechte vorbehalten"),
    ("all-rights-reserved", r"tous droits réservés"),
    ("all-rights-reserved", r"todos los derechos reservados"),
    ("public-domain", r"(?:placed |released |dedicated )?(?:in|into|to) the public domain"),
    ("proprietary", r"proprietary and confidential"),
    ("proprietary", r"unauthori[sz]ed (?:copying|reproduction|distribution) .{0,60}?prohibited"),
    ("copyright", r"copyright (?:c )?(?:19|20)\d\d"),
]
