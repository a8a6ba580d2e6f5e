"""Sentences by which the texts of licences and notices are known, as regular expressions over lower-case text.

Each entry has a label, the expression, where a space stands for any white space, and keywords, of which the text must hold one.
"""

SENTENCES = [
    # permissive licences
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", "permission is hereby granted"),
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies", "this permission notice shall"),
    ("mit-0", r"mit no attribution|mit-0 licen[cs]e", "mit no attribution|mit-0"),
    ("isc", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted", "permission to use, copy"),
    ("0bsd", r"zero[- ]clause bsd|bsd zero clause", "bsd"),
    ("bsd", r"redistributions of source code must retain the above copyright notice", "redistributions of source"),
    ("bsd", r"redistributions in binary form must reproduce the above copyright notice", "redistributions in binary"),
    ("bsd", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse", "neither the name of"),
    ("bsd", r"all advertising materials mentioning features or use of this software must display", "all advertising materials"),
    ("bsd", r"this software is provided by the (?:copyright holders|regents) and contributors", "this software is provided by"),
    ("apache", r"you may not use this file except in compliance with the license", "except in compliance with"),
    ("apache", r"(?:www\.)?apache\.org/licenses/license-\d\.\d", "apache.org/licenses"),
    ("apache", r"licensed to the apache software foundation \(asf\) under one or more contributor license agreements", "apache software foundation"),
    ("zlib", r"altered source versions must be plainly marked as such", "altered source versions"),
    ("zlib", r"this notice may not be removed or altered from any source distribution", "removed or altered from"),
    ("boost", r"distributed under the boost software license", "boost software"),
    ("boost", r"boost\.org/license_1_0\.txt", "boost.org/license"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("unlicense", r"unlicense\.org", "unlicense.org"),
    ("wtfpl", r"you just do what the f\S+ you want to", "you just do what"),
    ("beerware", r"you can buy me a beer in return|beer-?ware licen[cs]e", "beer"),
    ("postgresql", r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee", "and its documentation for any purpose"),
    ("curl", r"curl licen[cs]e|licensed (?:as|like) curl", "curl"),
    ("openssl", r"this product includes software developed by the openssl project", "openssl project"),
    ("x11", r"x11 licen[cs]e|except as contained in this notice, the name of the x consortium", "x11|x consortium"),
    ("ncsa", r"to deal with the software without restriction", "deal with the software"),
    ("libpng", r"png reference library licen[cs]e|libpng licen[cs]e", "png"),
    ("freetype", r"freetype (?:project )?licen[cs]e", "freetype"),
    ("upl", r"universal permissive licen[cs]e", "universal permissive"),
    ("blueoak", r"blue oak model licen[cs]e", "blue oak"),
    ("mulan", r"mulan (?:psl|permissive software licen[cs]e)", "mulan"),
    ("artistic", r"the intent of this document is to state the conditions under which a package may be copied", "the intent of this document"),
    # licences that bind changes
    ("gpl", r"this program is free software[:;] you can redistribute it and/or modify it", "this program is free software"),
    ("gpl", r"either version \d(?:\.\d)? of the license, or \(at your option\) any later version", "at your option"),
    ("gpl", r"you should have received a copy of the gnu general public license", "received a copy of the gnu general"),
    ("gpl", r"(?:www\.)?gnu\.org/licenses/(?:old-licenses/)?gpl", "gnu.org/licenses"),
    ("gpl", r"gpl-[23]\.0(?:-only|-or-later|\+)?", "gpl-"),
    ("lgpl", r"you should have received a copy of the gnu (?:lesser|library) general public license", "received a copy of the gnu l"),
    ("lgpl", r"(?:www\.)?gnu\.org/licenses/(?:old-licenses/)?lgpl", "gnu.org/licenses"),
    ("lgpl", r"lgpl-[23]\.[01](?:-only|-or-later|\+)?", "lgpl-"),
    ("agpl", r"you should have received a copy of the gnu affero general public license", "received a copy of the gnu affero"),
    ("agpl", r"agpl-3\.0(?:-only|-or-later|\+)?", "agpl-"),
    ("gfdl", r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license", "modify this document"),
    ("gfdl", r"with no invariant sections, no front-cover texts,? and no back-cover texts", "invariant sections"),
    ("mpl", r"this source code form is subject to the terms of the mozilla public license", "source code form is subject"),
    ("mpl", r"mozilla\.org/mpl", "mozilla.org/mpl"),
    ("epl", r"this program and the accompanying materials are made available under the terms of the eclipse public license", "accompanying materials are made"),
    ("cddl", r"the contents of this file are subject to the terms of the common development and distribution license", "common development and"),
    ("eupl", r"you may not use this work except in compliance with the licen[cs]e", "may not use this work"),
    ("cecill", r"cecill(?:-[bc])? (?:free software )?licen[cs]e|governed by the cecill", "cecill"),
    ("sleepycat", r"sleepycat licen[cs]e", "sleepycat"),
    # works other than software
    ("cc0", r"to the extent possible under law, .{1,200}? has waived all copyright", "to the extent possible under law"),
    ("cc0", r"creativecommons\.org/publicdomain/zero", "publicdomain/zero"),
    ("public-domain", r"creativecommons\.org/publicdomain/mark", "publicdomain/mark"),
    ("public-domain", r"this (?:work|book|text|file|image) is in the public domain", "in the public domain"),
    ("public-domain", r"(?:copyright has expired|no known copyright restrictions)", "copyright has expired|no known copyright"),
    ("public-domain", r"work of the (?:u\.s\.|united states) (?:federal )?government", "work of the u"),
    ("cc-by", r"creativecommons\.org/licenses/by/\d\.\d", "licenses/by/"),
    ("cc-by-sa", r"creativecommons\.org/licenses/by-sa/\d\.\d", "licenses/by-sa/"),
    ("cc-by-nd", r"creativecommons\.org/licenses/by-nd/\d\.\d", "licenses/by-nd/"),
    ("cc-by-nc", r"creativecommons\.org/licenses/by-nc/\d\.\d", "licenses/by-nc/"),
    ("cc-by-nc-sa", r"creativecommons\.org/licenses/by-nc-sa/\d\.\d", "licenses/by-nc-sa/"),
    ("cc-by-nc-nd", r"creativecommons\.org/licenses/by-nc-nd/\d\.\d", "licenses/by-nc-nd/"),
    ("cc-by-sa", r"cc[ -]by-sa(?![\w-])", "by-sa"),
    ("cc-by-nd", r"cc[ -]by-nd(?![\w-])", "by-nd"),
    ("cc-by-nc", r"cc[ -]by-nc(?![\w-])", "by-nc"),
    ("cc-by-nc-sa", r"cc[ -]by-nc-sa(?![\w-])", "by-nc-sa"),
    ("cc-by-nc-nd", r"cc[ -]by-nc-nd(?![\w-])", "by-nc-nd"),
    ("cc-by-sa", r"text is available under the creative commons attribution-?share ?alike", "text is available under"),
    ("cc", r"some rights reserved", "some rights reserved"),
    ("odbl", r"© openstreetmap contributors|openstreetmap\.org/copyright", "openstreetmap"),
    ("ofl", r"this font software is licensed under the sil open font license", "this font software"),
    ("ogl", r"open government licen[cs]e", "open government"),
    ("ogl", r"contains public sector information licensed under", "public sector information"),
    ("gutenberg", r"project gutenberg(?:-tm|™)? licen[cs]e", "project gutenberg"),
    # terms that restrict
    ("non-commercial", r"(?:for|only for) (?:personal,? )?non-?commercial (?:use|purposes) only", "commercial use|commercial purposes"),
    ("non-commercial", r"(?:may|must) not be used for commercial purposes", "for commercial purposes"),
    ("non-commercial", r"free for (?:personal|academic|educational|private) use(?: only)?", "free for"),
    ("no-derivatives", r"(?:may|must) not (?:create|make|prepare) derivative works", "derivative works"),
    ("no-reproduction", r"(?:reproduction|duplication|redistribution) (?:in whole or in part |of this \w+ )?(?:without (?:prior )?(?:written )?permission )?is (?:strictly )?(?:prohibited|forbidden)", "prohibited|forbidden"),
    ("no-reproduction", r"without the (?:prior |express )*written (?:permission|consent) of the (?:publisher|author|copyright (?:owner|holder))", "written permission|written consent"),
    ("no-training", r"(?:may|must) not be used (?:to train|for training|for the training of) (?:artificial|machine|ai|language|generative)", "to train|for training|for the training"),
    ("no-training", r"text and data mining (?:rights )?(?:is|are) (?:expressly )?reserved", "data mining"),
    ("proprietary", r"this (?:software|document|material) (?:is|contains) (?:the )?(?:confidential|proprietary)", "confidential|proprietary"),
    ("proprietary", r"end[- ]user licen[cs]e agreement|\beula\b", "end-user|end user|eula"),
    ("proprietary", r"unauthori[sz]ed (?:copying|use|distribution|reproduction) .{0,80}?is (?:strictly )?prohibited", "unauthori"),
    ("busl", r"use limitation: .{0,200}?change date|change license: ", "use limitation|change license"),
    ("sspl", r"making the functionality of the program or modified version available to third parties as a service", "available to third parties"),
    ("commons-clause", r"commons clause licen[cs]e condition|does not grant to you,? the right to sell the software", "commons clause|the right to sell"),
    ("rail", r"(?:open)?rail(?:-[ms]+)? licen[cs]e|responsible ai licen[cs]e", "rail|responsible ai"),
    ("llama", r"llama \d(?:\.\d)? community licen[cs]e", "community licen"),
]
