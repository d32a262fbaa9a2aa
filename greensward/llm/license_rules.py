"""Signatures of well-known licences, in order of precedence.

Patterns match whole words in normalized text, where A-Z is lowercased and each run of ASCII
punctuation and whitespace is collapsed to one space: ``Apache-2.0`` becomes ``apache 2 0``. Every
match must contain one of the rule's keywords, because texts are prefiltered by keyword.
Labels follow the lowercase SPDX identifiers and are only as specific as the evidence allows.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """The type of evidence a match provides. Higher values take precedence when matches overlap."""

    RESERVATION = 1
    FAMILY = 2
    NAME = 3
    WORDING = 4
    IDENTIFIER = 5
    DENIAL = 6


class Rule(NamedTuple):
    """A licence detection rule, evaluated if any of its space-separated ``keywords`` is present.

    A rule without a label only suppresses other matches.
    """

    label: str | None
    keywords: str
    pattern: str
    evidence: Evidence


CONFIDENCE = {
    Evidence.RESERVATION: 0.4,
    Evidence.FAMILY: 0.6,
    Evidence.NAME: 0.8,
    Evidence.WORDING: 0.95,
    Evidence.IDENTIFIER: 1.0,
    Evidence.DENIAL: 0.0,
}

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Reusable regex fragments, referenced in patterns as <name>.
_PATTERN_FRAGMENTS = {
    "<gpl>": "(?:(?:gnu )?general public <license>(?: gpl)?|(?:gnu )?gpl)<fsf>",
    "<lgpl>": "(?:gnu )?(?:(?:lesser|library) general public <license>(?: lgpl)?|lgpl)<fsf>",
    "<agpl>": "(?:gnu )?(?:affero (?:general public <license>(?: agpl)?|gpl)|agpl)<fsf>",
    "<gfdl>": "(?:(?:gnu )?free documentation <license>|gfdl)",
    "<fsf>": "(?: as published by the free software foundation)?(?: either)?",
    "<later>": "(?: of the <license>)? or (?:at your option )?(?:any )?later",
    "<by>": "(?:cc by|creative commons (?:<license> )?(?:attribution|by))",
    "<nc>": "(?:nc|non ?commercial)",
    "<nd>": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "<sa>": "(?:sa|share ?alike)",
    "<deed>": "creativecommons org licenses",
    "<spdx>": "spdx <license> identifier",
    "<osi>": "opensource org licenses?",
    "<v>": "(?:version |ver |v ?)?",
    "<license>": "licen[sc]e",
    "<few>": "(?: [^ ]+){0,12}?",
    "<many>": "(?: [^ ]+){0,90}?",
    "<bsd>": "redistribution and use in source and binary forms",
}

_DENIALS = (
    (
        None,
        "licensed licenced",
        "(?:not|never|no longer) <license>d under (?:the |an? )?[^ ]+",
    ),
    (None, "released", "(?:not|never|no longer) released under (?:the |an? )?[^ ]+"),
    (None, "distributed", "(?:not|no longer) distributed under (?:the |an? )?[^ ]+"),
    (None, "covered", "not covered by (?:the |an? )?[^ ]+"),
    (None, "incompatible", "incompatible with (?:the )?[^ ]+"),
    (
        None,
        "formerly previously",
        "(?:formerly|previously) <license>d under (?:the )?[^ ]+",
    ),
    (None, "domain", "not (?:yet )?(?:in|part of) the public domain"),
)

_IDENTIFIERS = (
    ("0bsd", "spdx", "<spdx> 0bsd"),
    ("agpl-3.0-or-later", "spdx", "<spdx> agpl 3 0 or later"),
    ("agpl-3.0", "spdx", "<spdx> agpl 3 0"),
    ("apache-2.0", "spdx", "<spdx> apache 2 0"),
    ("bsd-2-clause", "spdx", "<spdx> bsd 2 clause"),
    ("bsd-3-clause", "spdx", "<spdx> bsd 3 clause"),
    ("bsl-1.0", "spdx", "<spdx> bsl 1 0"),
    ("cc0-1.0", "spdx", "<spdx> cc0 1 0"),
    ("epl-2.0", "spdx", "<spdx> epl 2 0"),
    ("gpl-2.0-or-later", "spdx", "<spdx> gpl 2 0 or later"),
    ("gpl-2.0", "spdx", "<spdx> gpl 2 0"),
    ("gpl-3.0-or-later", "spdx", "<spdx> gpl 3 0 or later"),
    ("gpl-3.0", "spdx", "<spdx> gpl 3 0"),
    ("isc", "spdx", "<spdx> isc"),
    ("lgpl-2.1-or-later", "spdx", "<spdx> lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", "<spdx> lgpl 2 1"),
    ("lgpl-3.0-or-later", "spdx", "<spdx> lgpl 3 0 or later"),
    ("lgpl-3.0", "spdx", "<spdx> lgpl 3 0"),
    ("mit-0", "spdx", "<spdx> mit 0"),
    ("mit", "spdx", "<spdx> mit"),
    ("mpl-2.0", "spdx", "<spdx> mpl 2 0"),
    ("unlicense", "spdx", "<spdx> unlicense"),
    ("zlib", "spdx", "<spdx> zlib"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", "<osi> bsd 2 clause"),
    ("bsd-3-clause", "opensource", "<osi> bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by-nc-nd", "creativecommons", "<deed> by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", "<deed> by nc sa"),
    ("cc-by-nc", "creativecommons", "<deed> by nc"),
    ("cc-by-nd", "creativecommons", "<deed> by nd"),
    ("cc-by-sa", "creativecommons", "<deed> by sa"),
    ("cc-by", "creativecommons", "<deed> by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "<osi> isc"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", "<osi> mit"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
)

_WORDINGS = (
    (
        "agpl-3.0",
        "interacting",
        "prominently offer all users interacting with it remotely",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation(?: asf)? under one",
    ),
    (
        "apache-2.0",
        "apache",
        "apache <license> version 2 0<few> you may not use this file except",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "bsd-4-clause",
        "advertising",
        "<bsd><many> all advertising materials<many> neither the name",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "<bsd><many> all advertising materials mentioning features",
    ),
    ("bsd-3-clause", "redistribution", "<bsd><many> neither the names?"),
    (
        "bsd-2-clause",
        "redistribution",
        "<bsd><many> redistributions in binary form must reproduce",
    ),
    ("bsd", "redistribution", "<bsd>"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "classpath-exception",
        "modules",
        "permission to link this library with independent modules",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    ("gfdl", "invariant", "with no invariant sections<few> cover texts"),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "this file are subject to the mozilla public <license> <v>1 1",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "source code form is subject to the terms of the mozilla public",
    ),
    ("ms-pl", "governs", "this <license> governs use of the accompanying software"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file<few> prohibited",
    ),
    ("psf-2.0", "psf", "psf hereby grants licensee a nonexclusive"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

_NAMES = (
    ("agpl-3.0-or-later", "affero agpl agplv3", "(?:<agpl> <v>|agplv)3(?: 0)?<later>"),
    ("agpl-3.0", "affero agpl agplv3", "(?:<agpl> <v>|agplv)3(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser library lgpl lgplv3",
        "(?:<lgpl> <v>|lgplv)3(?: 0)?<later>",
    ),
    ("lgpl-3.0", "lesser library lgpl lgplv3", "(?:<lgpl> <v>|lgplv)3(?: 0)?"),
    (
        "lgpl-2.1-or-later",
        "lesser library lgpl lgplv2",
        "(?:<lgpl> <v>|lgplv)2 1<later>",
    ),
    ("lgpl-2.1", "lesser library lgpl lgplv2", "(?:<lgpl> <v>|lgplv)2 1"),
    (
        "lgpl-2.0-or-later",
        "lesser library lgpl lgplv2",
        "(?:<lgpl> <v>|lgplv)2(?: 0)?<later>",
    ),
    ("lgpl-2.0", "lesser library lgpl lgplv2", "(?:<lgpl> <v>|lgplv)2(?: 0)?"),
    (
        "gpl-3.0-or-later",
        "license licence gpl gplv3",
        "(?:<gpl> <v>|gplv)3(?: 0)?<later>",
    ),
    ("gpl-3.0", "license licence gpl gplv3", "(?:<gpl> <v>|gplv)3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "license licence gpl gplv2",
        "(?:<gpl> <v>|gplv)2(?: 0)?<later>",
    ),
    ("gpl-2.0", "license licence gpl gplv2", "(?:<gpl> <v>|gplv)2(?: 0)?"),
    ("gpl-3.0", "gnu", "version 3 of the gnu (?:general public <license>|gpl)"),
    ("gpl-2.0", "gnu", "version 2 of the gnu (?:general public <license>|gpl)"),
    ("gfdl-1.3", "documentation gfdl", "<gfdl> <v>1 3"),
    ("gfdl-1.2", "documentation gfdl", "<gfdl> <v>1 2"),
    ("gfdl-1.1", "documentation gfdl", "<gfdl> <v>1 1"),
    ("cc-by-nc-nd", "cc commons", "<by> <nc> <nd>"),
    ("cc-by-nc-sa", "cc commons", "<by> <nc> <sa>"),
    ("cc-by-nc", "cc commons", "<by> <nc>"),
    ("cc-by-nd", "cc commons", "<by> <nd>"),
    ("cc-by-sa", "cc commons", "<by> <sa>"),
    ("cc-by", "cc commons", "<by> <v>[1-4] [05]"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-nd", "attribution", "attribution pas de modification"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?derivadas",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("afl-2.1", "academic afl", "(?:academic free <license>|afl) <v>2 1"),
    ("afl-3.0", "academic afl", "(?:academic free <license>|afl) <v>3 0"),
    ("apache-1.1", "apache", "apache (?:software )?<license> <v>1 1"),
    ("apache-2.0", "apache", "apache (?:software )?<license> <v>2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        "apache <v>2(?: 0)? <license>d?|under (?:the )?apache <v>2 0",
    ),
    ("apsl-2.0", "apple apsl", "(?:apple public source <license>|apsl) <v>2 0"),
    ("artistic-1.0", "artistic", "artistic (?:<license> )?<v>1 0"),
    ("artistic-2.0", "artistic", "artistic (?:<license> )?<v>2 0"),
    ("blueoak-1.0.0", "oak", "blue oak model <license>"),
    ("bsd-2-clause", "bsd", "bsd 2 clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd) <license>"),
    ("bsd-3-clause-clear", "bsd", "clear bsd <license>|bsd 3 clause clear"),
    ("bsd-3-clause", "bsd", "bsd 3 clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd <license>"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd 4 clause|(?:4|four) clause bsd|original bsd <license>",
    ),
    ("bsl-1.0", "boost", "boost software <license>"),
    ("busl-1.1", "license licence busl", "business source <license>|busl 1 1"),
    ("cddl-1.0", "license licence cddl", "(?:and distribution <license>|cddl) <v>1 0"),
    ("cddl-1.1", "license licence cddl", "(?:and distribution <license>|cddl) <v>1 1"),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data <license> agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:community data <license> agreement|cdla) sharing"),
    ("cecill-2.1", "cecill", "cecill (?:<license> )?<v>2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cpal-1.0", "attribution", "common public attribution <license>"),
    ("cpl-1.0", "license licence", "common public <license>"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    ("ecl-2.0", "educational", "educational community <license> <v>2 0"),
    ("elastic-2.0", "elastic elv2", "elastic <license> <v>2 0|elv2"),
    ("epl-1.0", "eclipse epl", "(?:eclipse public <license>|epl) <v>1 0"),
    ("epl-2.0", "eclipse epl", "(?:eclipse public <license>|epl) <v>2 0"),
    ("etalab-2.0", "ouverte etalab", "(?:licence ouverte|etalab) <v>2 0"),
    ("eupl-1.1", "european eupl", "(?:european union public <license>|eupl) <v>1 1"),
    ("eupl-1.2", "european eupl", "(?:european union public <license>|eupl) <v>1 2"),
    ("ftl", "freetype", "freetype (?:project )?<license>"),
    ("ipl-1.0", "ibm", "ibm public <license>"),
    ("isc", "isc", "isc <license>d?"),
    ("lppl-1.3c", "latex lppl", "(?:latex project public <license>|lppl) <v>1 3c"),
    ("miros", "miros", "miros <license>"),
    ("mit-0", "mit", "mit no attribution|mit 0 <license>"),
    ("mit", "license licence", "(?:mit|expat) <license>|<license> mit"),
    ("mpl-1.1", "mozilla mpl", "(?:mozilla public <license>|mpl) <v>1 1"),
    ("mpl-2.0", "mozilla mpl", "(?:mozilla public <license>|mpl) <v>2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public <license>"),
    ("ms-rl", "reciprocal", "microsoft reciprocal <license>"),
    ("mulanpsl-2.0", "mulan", "mulan (?:psl|permissive software <license>) <v>2"),
    ("ncsa", "ncsa", "ncsa (?:open source )?<license>"),
    ("odbl-1.0", "database odbl", "open database <license>|odbl"),
    ("odc-by-1.0", "commons odc", "open data commons attribution|odc by"),
    ("ofl-1.1", "font ofl", "(?:open font <license>|ofl) <v>1 1"),
    ("ogl-canada-2.0", "canada", "open government <license> (?:– )?canada"),
    (
        "ogl-uk-3.0",
        "license licence ogl",
        "(?:open government <license>|ogl) <v>3(?: 0)?",
    ),
    ("osl-3.0", "license licence osl", "(?:open software <license>|osl) <v>3 0"),
    ("pddl-1.0", "dedication", "public domain dedication and <license>"),
    ("php-3.01", "php", "php <license> <v>3 01|version 3 01 of the php <license>"),
    ("polyform-noncommercial", "polyform", "polyform <nc>"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("postgresql", "postgresql", "postgresql <license>"),
    ("psf-2.0", "python psf", "(?:python software foundation|psf) <license>"),
    ("qpl-1.0", "q", "q public <license>"),
    ("ruby", "ruby", "ruby <license>"),
    ("sleepycat", "sleepycat", "sleepycat <license>"),
    ("sspl-1.0", "server sspl", "server side public <license>|sspl"),
    ("unicode", "unicode", "unicode (?:inc )?<license>"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", "universal permissive <license>"),
    ("vim", "vim", "vim <license>"),
    ("w3c", "w3c", "w3c (?:software|document)<few> <license>"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11 <license>"),
    ("zlib", "zlib", "zlib (?:libpng )?<license>"),
    ("zpl-2.1", "zope zpl", "(?:zope public <license>|zpl) <v>2 1"),
)

_FAMILIES = (
    ("agpl", "affero agpl", "<agpl>"),
    ("lgpl", "lesser library lgpl", "<lgpl>"),
    ("gpl", "license licence gpl", "<gpl>"),
    ("gfdl", "documentation gfdl", "<gfdl>"),
    ("afl", "academic", "academic free <license>"),
    ("apache", "apache", "apache (?:software )?<license>d?"),
    ("apsl", "apple", "apple public source <license>"),
    ("artistic", "artistic", "perl artistic <license>|under the artistic <license>"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("bsd", "bsd", "bsd (?:style |like )?<license>d?"),
    ("cc-by", "cc commons", "<by>"),
    ("cc-by", "commons", "creative commons (?:namensnennung|atribución|paternité)"),
    ("cc", "commons", "creative commons (?:<license>|lizenz)"),
    (
        "cddl",
        "cddl license licence",
        "common development and distribution <license>|cddl",
    ),
    ("cecill", "cecill", "cecill"),
    ("epl", "eclipse", "eclipse public <license>"),
    ("eupl", "european eupl", "european union public <license>|eupl"),
    ("hippocratic", "hippocratic", "hippocratic <license>"),
    ("lal", "license licence", "free art <license>|licence art libre"),
    ("lppl", "latex", "latex project public <license>"),
    ("mit", "mit", "mit (?:style|like) <license>|mit <license>d|under (?:the )?mit"),
    ("mpl", "mozilla", "mozilla public <license>"),
    ("ofl", "font", "open font <license>"),
    ("ogl", "license licence", "open government <license>"),
    ("openrail", "openrail rail", "open ?rail(?: [msd])? <license>"),
    ("opl", "publication", "open publication <license>"),
    ("zpl", "zope", "zope public <license>"),
)

_RESERVATIONS = (
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "domaine", "est dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "reproduced", "no part of this<few> may be reproduced"),
    ("no-redistribution", "redistributed", "may not be<few> redistributed"),
    ("no-redistribution", "redistribute", "do not (?:copy or )?redistribute"),
    (
        "no-text-mining",
        "mining",
        "text and data mining<few> (?:is|are) (?:reserved|prohibited)",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    ("non-commercial", "personal", "for personal use only"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", "end user <license> agreement"),
)


def _expand_fragments(pattern: str) -> str:
    for name, fragment in _PATTERN_FRAGMENTS.items():
        pattern = pattern.replace(name, fragment)
    return pattern


RULES = tuple(
    Rule(label, keywords, _expand_fragments(pattern), evidence)
    for evidence, signatures in (
        (Evidence.DENIAL, _DENIALS),
        (Evidence.IDENTIFIER, _IDENTIFIERS),
        (Evidence.WORDING, _WORDINGS),
        (Evidence.NAME, _NAMES),
        (Evidence.FAMILY, _FAMILIES),
        (Evidence.RESERVATION, _RESERVATIONS),
    )
    for label, keywords, pattern in signatures
)
