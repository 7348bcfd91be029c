"""Regex patterns for license detection. Labels are lowercase SPDX identifiers, where one exists.

Patterns match whole words in normalized text: lowercased, with each run of ASCII punctuation and whitespace
collapsed to one space. ``GPL-2.0`` becomes ``gpl 2 0``, and ``opensource.org/licenses`` becomes
``opensource org licenses``.
"""

LICENSE = r"licen[sc]e"
VERSION = r"(?:version |ver |v ?)?"
OR_LATER = r"or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
AS_IS = r"\W?as is\W?"

# Prefixes that mark the following license name as granted or denied.
GRANT_PREFIX = (
    r"(?:(?:re|dual )?licen[sc]ed|released|(?:re)?distributed|published|provided|available|offered|shared|modify it)"
    r" under (?:the terms (?:and conditions )?of )?(?:the |an? |either )?"
)
DENIAL_PREFIX = rf"(?:not|never|no longer|isn t) (?:{GRANT_PREFIX}|(?:under|covered by|subject to) (?:the |an? )?)"

# A license exception in an SPDX expression, such as "WITH Classpath-exception-2.0".
EXCEPTION = r"with (?:[^ ]+ ){1,4}?(?:exception|note)"


def word_gap_pattern(max_words: int) -> str:
    """Return a regex that matches a space followed by up to ``max_words`` words."""
    return rf" (?:[^ ]+ ){{0,{max_words}}}?"


# Literal phrases found in any mention of the four most common license families.
MENTIONS = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# License name patterns, grouped by category from least to most restrictive.
NAMES = {
    "public-domain": {
        "cc0-1.0": r"cc0(?: 1 0)?(?: universal)?",
        "cc-pdm-1.0": r"public domain mark(?: 1 0)?",
        "pddl-1.0": rf"public domain dedication (?:and )?{LICENSE}",
        "unlicense": r"unlicense",
        "wtfpl": r"wtfpl",
        "0bsd": r"(?:0|zero clause )bsd",
        "mit-0": r"mit (?:0 licen[sc]e|no attribution)",
    },
    "permissive": {
        "mit": rf"(?:mit|expat|mit x11)(?: style)? {LICENSE}d?",
        "x11": rf"x11 {LICENSE}",
        "isc": rf"isc {LICENSE}d?",
        "apache": rf"apache (?:software )?{LICENSE}d?",
        "apache-1.1": rf"apache (?:software )?(?:{LICENSE} )?{VERSION}1 1",
        "apache-2.0": rf"apache (?:(?:software )?{LICENSE} {VERSION}2(?: 0)?|{VERSION}2 0(?! [0-9])(?: {LICENSE})?)",
        "bsd": rf"bsd(?: style| like)? {LICENSE}d?",
        "bsd-2-clause": rf"(?:(?:2 clause|two clause|simplified) |(?=bsd 2 clause))bsd(?: 2 clause)?(?: {LICENSE})?",
        "bsd-3-clause": rf"(?:(?:3 clause|new|revised|modified) |(?=bsd 3 clause))bsd(?: 3 clause)?(?: {LICENSE})?",
        "bsd-4-clause": rf"(?:(?:4 clause|four clause|original) |(?=bsd 4 clause))bsd(?: 4 clause)?(?: {LICENSE})?",
        "bsd-3-clause-clear": rf"clear bsd {LICENSE}",
        "bsl-1.0": rf"boost software {LICENSE}(?: {VERSION}1 0)?",
        "zlib": rf"zlib(?: libpng)? {LICENSE}",
        "libpng": rf"libpng {LICENSE}",
        "curl": rf"curl {LICENSE}",
        "openssl": rf"openssl {LICENSE}",
        "postgresql": rf"postgresql {LICENSE}",
        "psf-2.0": rf"python software foundation {LICENSE}",
        "php-3.01": rf"php {LICENSE} {VERSION}3 01",
        "ruby": rf"ruby(?: s)? {LICENSE}",
        "tcl": rf"tcl tk {LICENSE}",
        "ncsa": rf"ncsa open source {LICENSE}",
        "afl-3.0": rf"academic free {LICENSE}(?: afl)? {VERSION}3 0",
        "ecl-2.0": rf"educational community {LICENSE} {VERSION}2 0",
        "upl-1.0": rf"universal permissive {LICENSE}",
        "blueoak-1.0.0": rf"blue oak model {LICENSE}",
        "mulanpsl-2.0": rf"mulan (?:psl|permissive software {LICENSE}) {VERSION}2",
        "ms-pl": rf"microsoft public {LICENSE}",
        "artistic-1.0": rf"artistic {LICENSE} {VERSION}1 0",
        "artistic-2.0": rf"artistic {LICENSE} {VERSION}2(?: 0)?",
        "zpl-2.1": rf"zope public {LICENSE}(?: zpl)? {VERSION}2 1",
        "w3c": rf"w3c software (?:and document )?(?:notice and )?{LICENSE}",
        "unicode": rf"unicode (?:inc )?{LICENSE}",
        "icu": rf"icu {LICENSE}",
        "ftl": rf"freetype (?:project )?{LICENSE}",
        "oldap": rf"openldap public {LICENSE}",
        "hpnd": r"historical permission notice and disclaimer",
        "edl-1.0": rf"eclipse distribution {LICENSE}",
        "beerware": rf"beer ?ware {LICENSE}",
        "odc-by-1.0": r"open data commons attribution",
        "cdla-permissive": rf"(?:cdla|community data {LICENSE} agreement) permissive",
        "ogl": rf"open government {LICENSE}",
        "etalab": r"licence ouverte",
        "dl-de-by-2.0": r"datenlizenz deutschland (?:– )?namensnennung",
    },
    "weak-copyleft": {
        "mpl": rf"mozilla public {LICENSE}",
        "mpl-1.1": rf"mozilla public {LICENSE}(?: mpl)? {VERSION}1 1",
        "mpl-2.0": rf"mozilla public {LICENSE}(?: mpl)? {VERSION}2(?: 0)?",
        "epl": rf"eclipse public {LICENSE}",
        "epl-1.0": rf"eclipse public {LICENSE}(?: epl)? {VERSION}1 0",
        "epl-2.0": rf"eclipse public {LICENSE}(?: epl)? {VERSION}2 0",
        "cddl": rf"common development and distribution {LICENSE}",
        "cpl-1.0": rf"common public {LICENSE}",
        "ipl-1.0": rf"ibm public {LICENSE}",
        "spl-1.0": rf"sun public {LICENSE}",
        "npl": rf"netscape public {LICENSE}",
        "apsl": rf"apple public source {LICENSE}",
        "ms-rl": rf"microsoft reciprocal {LICENSE}",
        "erlpl-1.1": rf"erlang public {LICENSE}",
        "cecill-c": r"cecill c",
        "lppl": rf"latex project public {LICENSE}",
        "ofl": rf"(?:sil )?open font {LICENSE}",
        "nasa-1.3": r"nasa open source agreement",
    },
    "copyleft": {
        "eupl": rf"european union public {LICENSE}",
        "osl": rf"open software {LICENSE}",
        "cecill": rf"cecill (?:free software )?{LICENSE}",
        "cpal-1.0": rf"common public attribution {LICENSE}",
        "rpl": rf"reciprocal public {LICENSE}",
        "qpl-1.0": rf"q public {LICENSE}",
        "sleepycat": rf"sleepycat (?:public )?{LICENSE}",
        "cal-1.0": rf"cryptographic autonomy {LICENSE}",
        "odbl-1.0": rf"open database {LICENSE}",
        "cdla-sharing": rf"(?:cdla|community data {LICENSE} agreement) sharing",
        "lal": rf"free art {LICENSE}",
    },
    "restricted": {
        "sspl-1.0": rf"server side public {LICENSE}",
        "busl-1.1": rf"business source {LICENSE}",
        "elastic": rf"elastic {LICENSE}",
        "fsl": rf"functional source {LICENSE}",
        "commons-clause": r"commons clause",
        "polyform": r"polyform (?:noncommercial|small business|shield|strict|perimeter|free trial|internal use)",
        "prosperity": rf"prosperity public {LICENSE}",
        "hippocratic": rf"hippocratic {LICENSE}",
        "openrail": r"(?:creativeml |bigscience |bigcode )?open ?rail m",
        "json": rf"json {LICENSE}",
        "cpol": rf"code project open {LICENSE}",
        "aladdin": rf"aladdin free public {LICENSE}",
    },
    "proprietary": {
        "eula": rf"end user {LICENSE} agreement",
        "commercial": rf"(?:commercial|proprietary) (?:software )?{LICENSE}",
    },
}

# Abbreviations that only count as a license after a grant prefix or the word "license", as in package metadata.
ABBREVIATIONS = {
    "mit": r"mit",
    "isc": r"isc",
    "bsd": r"bsd",
    "zlib": r"zlib",
    "apache": r"apache",
    "apache-2.0": rf"apache ?{VERSION}2(?: 0)?",
    "bsl-1.0": r"bsl 1 0",
    "psf-2.0": r"psf(?: 2 0)?",
    "afl-3.0": rf"afl ?{VERSION}3(?: 0)?",
    "artistic-2.0": r"artistic 2(?: 0)?",
    "upl-1.0": r"upl(?: 1 0)?",
    "zpl-2.1": r"zpl 2 1",
    "ms-pl": r"ms pl",
    "ms-rl": r"ms rl",
    "mpl": r"mpl",
    "mpl-1.1": rf"mpl ?{VERSION}1 1",
    "mpl-2.0": rf"mpl ?{VERSION}2(?: 0)?",
    "epl": r"epl",
    "epl-1.0": rf"epl ?{VERSION}1(?: 0)?",
    "epl-2.0": rf"epl ?{VERSION}2(?: 0)?",
    "cddl": r"cddl(?: 1 [01])?",
    "eupl": rf"eupl(?: {VERSION}1 [012])?",
    "osl": rf"osl ?{VERSION}[123] [01]",
    "lppl": r"lppl",
    "ofl": r"(?:sil )?ofl(?: 1 1)?",
    "odbl-1.0": r"odbl(?: 1 0)?",
    "odc-by-1.0": r"odc by(?: 1 0)?",
    "pddl-1.0": r"pddl(?: 1 0)?",
    "sspl-1.0": rf"sspl(?: ?{VERSION}1(?: 0)?)?",
    "busl-1.1": r"bu?sl 1 1",
}

# GNU license families: (category, full name pattern, versions). Each also matches by its label, as in "GPLv3".
GNU = {
    "gpl": ("copyleft", rf"(?:gnu )?general public {LICENSE}", ("1.0", "2.0", "3.0")),
    "lgpl": (
        "weak-copyleft",
        rf"(?:gnu )?(?:lesser|library) general public {LICENSE}",
        ("2.0", "2.1", "3.0"),
    ),
    "agpl": ("copyleft", rf"(?:gnu )?affero general public {LICENSE}", ("1.0", "3.0")),
    "gfdl": ("copyleft", rf"gnu free documentation {LICENSE}", ("1.1", "1.2", "1.3")),
}

# Creative Commons families: (category, pattern that follows "Attribution" in the full name).
CREATIVE_COMMONS = {
    "by": ("permissive", r""),
    "by-sa": ("copyleft", r" share ?alike"),
    "by-nd": ("restricted", r" no ?deriv(?:s|atives|ative works)"),
    "by-nc": ("restricted", r" non ?commercial"),
    "by-nc-sa": ("restricted", r" non ?commercial share ?alike"),
    "by-nc-nd": ("restricted", r" non ?commercial no ?deriv(?:s|atives|ative works)"),
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Categories for labels that are detected only by a clause, not by name.
UNNAMED_LICENSE_TERMS = {
    "public-domain": "public-domain",
    "fsfap": "permissive",
    "non-commercial": "restricted",
    "research-only": "restricted",
    "no-text-mining": "proprietary",
    "all-rights-reserved": "proprietary",
    "confidential": "proprietary",
}

MIT_GRANT = r"permission is hereby granted free of charge to any person obtaining a copy of this software"
ISC_GRANT = r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
BSD_GRANT = r"redistribution and use in source and binary forms with or without modification are permitted"

# Clauses from license texts and common rights notices. The pattern for a variant that adds a clause starts
# with the base license's pattern, so its match contains the base match and suppresses it.
CLAUSES = (
    ("mit", MIT_GRANT),
    (
        "mit-0",
        rf"{MIT_GRANT}{word_gap_pattern(50)}furnished to do so the software is provided",
    ),
    (
        "x11",
        rf"{MIT_GRANT}{word_gap_pattern(180)}except as contained in this notice the name",
    ),
    (
        "json",
        rf"(?:{MIT_GRANT}{word_gap_pattern(90)})?the software shall be used for good not evil",
    ),
    (
        "ncsa",
        rf"{MIT_GRANT}{word_gap_pattern(10)}to deal with the software without restriction",
    ),
    ("isc", rf"{ISC_GRANT} is hereby granted provided that"),
    ("0bsd", rf"{ISC_GRANT} is hereby granted the software is provided"),
    ("bsd-2-clause", BSD_GRANT),
    (
        "bsd-3-clause",
        rf"{BSD_GRANT}{word_gap_pattern(110)}be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        rf"{BSD_GRANT}{word_gap_pattern(80)}all advertising materials{word_gap_pattern(70)}promote products derived",
    ),
    (
        "hpnd",
        r"permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation",
    ),
    (
        "zlib",
        rf"this software is provided {AS_IS} without any express or implied warranty in no event will",
    ),
    ("zlib", r"altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        r"to any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    (
        "postgresql",
        r"for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "apache-2.0",
        r"unless required by applicable law or agreed to in writing software distributed under",
    ),
    (
        "apache-2.0",
        r"licensed to the apache software foundation asf under one or more contributor license",
    ),
    ("apache-2.0", r"terms and conditions for use reproduction and distribution"),
    (
        "openssl",
        r"software developed by the openssl project for use in the openssl toolkit",
    ),
    ("psf-2.0", r"this license agreement is between the python software foundation"),
    (
        "unicode",
        r"obtaining a copy of (?:the unicode )?data files and any associated documentation",
    ),
    ("ofl", r"to any person obtaining a copy of the font software"),
    (
        "fsfap",
        r"copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("mpl-2.0", r"if a copy of the mpl was not distributed with this file"),
    ("cddl", r"when distributing covered code include this cddl header in each file"),
    (
        "eupl",
        r"as soon (?:as )?they will be approved by the european commission (?:– )?subsequent versions",
    ),
    (
        "gpl-2.0",
        r"by contrast the gnu general public license is intended to guarantee your freedom to share and "
        r"change free software",
    ),
    (
        "gpl-3.0",
        r"the gnu general public license is a free copyleft license for software",
    ),
    (
        "lgpl-2.1",
        r"this license the lesser general public license applies to some specially designated",
    ),
    (
        "lgpl-3.0",
        r"gnu lesser general public license incorporates the terms and conditions of version 3 of the "
        r"gnu general public license",
    ),
    (
        "agpl-3.0",
        r"the gnu affero general public license is a free copyleft license for software",
    ),
    ("gfdl", r"with no invariant sections (?:with )?no front cover texts"),
    ("artistic-1.0", r"to state the conditions under which a package may be copied"),
    ("artistic-1.0", r"under the same terms as perl(?: 5)? itself"),
    ("lppl", r"this work has the lppl maintenance status"),
    ("beerware", r"you can buy me a beer in return"),
    ("busl-1.1", r"the licensor may make an additional use grant"),
    (
        "elastic",
        r"you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        r"the license does not grant to you the right to sell the software",
    ),
    (
        "unlicense",
        r"this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", r"ha(?:s|ve) waived all copyright and related or neighbou?ring rights"),
    ("cc0-1.0", r"creative commons zero"),
    (
        "public-domain",
        r"(?:released|placed|put|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        r"this (?:work|file|code|text|image|software|document) is in the public domain",
    ),
    ("public-domain", r"the authors? disclaims? copyright to this source code"),
    ("public-domain", r"no known copyright restrictions"),
    ("public-domain", r"not subject to copyright protection in the united states"),
    (
        "non-commercial",
        r"for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        r"(?:may|must|shall) not be used for (?:any )?commercial purposes?",
    ),
    (
        "non-commercial",
        r"commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted|not allowed)",
    ),
    ("research-only", r"for (?:academic (?:and |or )?)?research (?:use|purposes) only"),
    ("no-text-mining", r"including (?:those|rights) for text and data mining"),
    (
        "no-text-mining",
        r"not be used (?:to|for) train(?:ing)? (?:ai|artificial intelligence|machine learning)",
    ),
    ("all-rights-reserved", r"all rights (?:are )?reserved"),
    ("all-rights-reserved", r"alle rechte vorbehalten"),
    ("all-rights-reserved", r"tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", r"todos los derechos reservados"),
    ("all-rights-reserved", r"todos os direitos reservados"),
    ("all-rights-reserved", r"tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", r"alle rechten voorbehouden"),
    ("all-rights-reserved", r"wszelkie prawa zastrze[żz]one"),
    ("all-rights-reserved", r"alla rättigheter förbehållna"),
    ("all-rights-reserved", r"tüm haklar[ıi] sakl[ıi]d[ıi]r"),
    ("all-rights-reserved", r"[Вв]се права защищены"),
    (
        "all-rights-reserved",
        r"reproduction (?:in whole or in part )?without (?:written )?permission is prohibited",
    ),
    (
        "all-rights-reserved",
        r"no part of this (?:book|work|publication|document) may be reproduced",
    ),
    (
        "all-rights-reserved",
        r"may not be published broadcast rewritten or redistributed",
    ),
    ("confidential", r"(?:proprietary|private) (?:and )?confidential"),
    ("confidential", r"confidential (?:and )?proprietary"),
    (
        "confidential",
        r"unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
)

OSI = r"opensource org licenses?"

# Normalized URLs of the published license texts.
URL_PATTERNS = (
    ("mit", rf"{OSI} mit(?: license)?"),
    ("mit", r"mit license org"),
    ("isc", rf"{OSI} isc"),
    ("zlib", rf"{OSI} zlib"),
    ("bsd-2-clause", rf"{OSI} bsd 2 clause"),
    ("bsd-3-clause", rf"{OSI} bsd 3 clause"),
    ("apache-2.0", rf"{OSI} apache 2 0"),
    ("apache-2.0", r"apache org licenses license 2 0"),
    ("mpl-2.0", r"mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", r"eclipse org legal epl v10"),
    ("epl-2.0", r"eclipse org legal epl (?:2 0|v20)"),
    ("edl-1.0", r"eclipse org org documents edl v10"),
    ("bsl-1.0", r"boost org license 1 0"),
    ("php-3.01", r"php net license 3 01"),
    ("artistic-2.0", r"perlfoundation org artistic license 2 ?0"),
    ("upl-1.0", r"oss oracle com licenses upl"),
    ("blueoak-1.0.0", r"blueoakcouncil org license 1 0 0"),
    ("lppl", r"latex project org lppl"),
    ("ofl", r"scripts sil org ofl"),
    ("cecill", r"cecill info"),
    ("unlicense", r"unlicense org"),
    ("wtfpl", r"wtfpl net"),
    ("cc0-1.0", r"creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", r"creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", r"opendatacommons org licenses odbl"),
    ("odc-by-1.0", r"opendatacommons org licenses by"),
    ("pddl-1.0", r"opendatacommons org licenses pddl"),
    ("ogl", r"nationalarchives gov uk doc open government licence"),
    ("polyform", r"polyformproject org licenses"),
)

# Phrases that resemble a license or rights notice but should not count as one.
FALSE_POSITIVE_PATTERNS = (
    r"cc by (?:e ?mail|mistake|accident|default|fax|post)",
    r"mit licen[sc]e (?:plates?|office)",
    rf"all rights reserved(?={word_gap_pattern(12)}(?:{BSD_GRANT}|{MIT_GRANT}|use of this source code is governed))",
)
