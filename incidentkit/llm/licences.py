"""Licence notices recognised sentence by sentence.

A text is cut into sentences, each sentence is normalised (lower case, letters
and digits only) and looked up in a table of known licence sentences.  The
identifiers found, in text order, are matched against rules: each rule is an
ordered list of identifiers that names one licence.  Other sentences may stand
between those of a rule, so notices with added remarks still match.  Lines with
``SPDX-License-Identifier`` name their licences themselves.

Everything happens inside one row with built-in functions: no shuffle, and no
text leaves the JVM.  NULL and empty texts have no licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentkit.llm.common import bound

#: Known sentences, normalised, with their identifiers.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-reference",
    "licensed under the apache license version 2 0 the license": "apache-reference",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "released under the mit license": "mit-reference",
    "licensed under the mit license": "mit-reference",
    "this project is licensed under the mit license": "mit-reference",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation"
    " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to"
    " permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
    " following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission": "bsd-endorsement",
    "this work is licensed under the gnu general public license version 3": "gpl-3-reference",
    "licensed under the gnu general public license version 3": "gpl-3-reference",
    "licensed under the gnu general public license version 2": "gpl-2-reference",
    "licensed under cc by nc 4 0": "cc-by-nc-reference",
    "licensed under cc by 4 0": "cc-by-reference",
    "licensed under cc by sa 4 0": "cc-by-sa-reference",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-reference",
    "all rights reserved": "all-rights-reserved",
    "the name of the author may not be used to endorse or promote products derived from this software without specific"
    " prior written permission": "bsd-endorsement",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2-reference",
    "mozilla public license version 2 0": "mpl-2-reference",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-reference",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to"
    " alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
    " accompanying documentation covered by this license the software to use reproduce display distribute execute and"
    " transmit the software and to prepare derivative works of the software and to permit third parties to whom the"
    " software is furnished to do so all subject to the following": "boost-reference",
}
for _and in ("and or", "and"):
    _grant = f"permission to use copy modify {_and} distribute this software for any purpose with or without fee is hereby granted"
    SENTENCES[_grant] = "0bsd-grant"
    SENTENCES[_grant + " provided that the above copyright notice and this permission notice appear in all copies"] = "isc-grant"

#: Licence and the identifiers that name it, in order.
RULES = [
    ("Apache-2.0", ["apache-reference"]),
    ("MIT", ["mit-reference"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0", ["gpl-3-reference"]),
    ("GPL-2.0", ["gpl-2-reference"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-reference"]),
    ("CC-BY-4.0", ["cc-by-reference"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-reference"]),
    ("Proprietary", ["all-rights-reserved"]),
    ("MPL-2.0", ["mpl-2-reference"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("BSL-1.0", ["boost-reference"]),
    ("BSD-3-Clause", ["bsd-3-reference"]),
    ("BSD-2-Clause", ["bsd-2-reference"]),
]

#: GNU licences: name, short name, and their versions with the date in the title of the full text.
_GNU = [
    ("gnu general public license", "GPL", {"2": "june 1991", "3": "29 june 2007"}),
    ("gnu lesser general public license", "LGPL", {"2 1": "february 1999", "3": "29 june 2007"}),
    ("gnu library general public license", "LGPL", {"2": "june 1991"}),
    ("gnu affero general public license", "AGPL", {"3": "19 november 2007"}),
]
_CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial", "by-nd": "attribution noderivatives",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives",
}
#: Names by which a sentence such as "Licensed under the MIT License" refers to a licence.
_NAMES = {
    "the mit license": "mit-reference", "the apache license version 2 0": "apache-reference", "the apache license 2 0": "apache-reference",
    "the mozilla public license version 2 0": "mpl-2-reference", "the mozilla public license 2 0": "mpl-2-reference",
    "the boost software license version 1 0": "boost-reference", "the isc license": "isc-grant",
    "the bsd 3 clause license": "bsd-3-reference", "the 3 clause bsd license": "bsd-3-reference",
    "the bsd 2 clause license": "bsd-2-reference", "the 2 clause bsd license": "bsd-2-reference",
}


def _add_families() -> None:
    """Fill in the sentences and rules that differ only by licence name and version."""
    for name, short, versions in _GNU:
        terms = f"{short.lower()}-terms" if "library" not in name else "lgpl-library-terms"
        modify = f"you can redistribute it and or modify it under the terms of the {name}"
        published = " as published by the free software foundation"
        SENTENCES[modify + published] = terms
        for version, date in versions.items():
            number = version.replace(" ", ".") if " " in version else f"{version}.0"
            own = f"{short.lower()}-{version.replace(' ', '.')}-reference"
            SENTENCES[f"{name} version {version} {date}"] = own
            _NAMES[f"the {name} version {version}"] = _NAMES[f"the {name} v{version}"] = own
            SENTENCES[f"{modify} version {version}{published}"] = own
            for which in (f"version {version}", f"version {version} of the license", f"either version {version} of the license"):
                for later in ("", " or at your option any later version"):
                    SENTENCES[f"{modify}{published} {which}{later}"] = own
                    SENTENCES[which + later] = f"version-{version.replace(' ', '.')}"
            RULES.extend([(f"{short}-{number}", [own]), (f"{short}-{number}", [terms, f"version-{version.replace(' ', '.')}"])])
    for short, name in _CREATIVE_COMMONS.items():
        own = f"cc-{short}-reference"
        SENTENCES[f"creative commons {name} 4 0 international public license"] = own
        _NAMES[f"a creative commons {name} 4 0 international license"] = _NAMES[f"cc {short.replace('-', ' ')} 4 0"] = own
        RULES.append((f"CC-{short.upper()}-4.0", [own]))
    for name, own in _NAMES.items():
        for subject in ("", "this project is ", "this work is ", "this software is ", "this code is ", "this file is "):
            for verb in ("licensed", "released", "distributed"):
                SENTENCES[f"{subject}{verb} under {name}"] = own


_add_families()

#: Every known notice has one of these; texts without any are not cut up.
CUES = ("licen", "permission", "redistribution", "copyright", "all rights reserved", "public domain", "under cc", "version")

SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)"

#: Sentences end at closing punctuation before white space, at list marks and at empty lines.
SENTENCE_END = r"[.;:!?]\s+|\n\s*\n|(?m:^\W*(?:\d+|\(?[a-z]\))[.)]\s+)"


def _normalised(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    # The holder's name may be any, and a full stop in it may have cut the sentence.
    named = r"^(?:neither the names? of .*)?nor the names of (?:its |their |any |other )*contributors "
    return F.regexp_replace(plain, named, "nor the names of its contributors ")


def spdx_licences(text: Column) -> Column:
    """Licences that SPDX lines name; those with and without later versions are one."""
    lines = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPDX), F.lit(1))
    plain = F.transform(lines, lambda x: F.regexp_replace(x, r"\s+WITH\s+[^\s()]+", " "))
    names = F.flatten(F.transform(plain, lambda x: F.split(x, r"[()\s]+")))
    names = F.filter(names, lambda x: ~x.isin("", "AND", "OR", "-"))
    return F.array_distinct(F.transform(names, lambda x: F.regexp_replace(x, r"(?:-only|-or-later|\+)$", "")))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    text = F.coalesce(text, F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    known = F.filter(F.transform(F.split(text, SENTENCE_END), _normalised), lambda s: s.isin(*SENTENCES))
    cued = F.lower(text).rlike("|".join(c.replace(" ", r"\s+") for c in CUES))
    return F.when(cued, F.transform(known, lambda s: names[s])).otherwise(F.array().cast("array<string>"))


def _in_order(ids: Column, rule: list[str]) -> Column:
    """Whether ``ids`` has the identifiers of ``rule`` in this order."""
    if len(rule) == 1:
        return F.array_contains(ids, rule[0])
    wanted = F.array(*map(F.lit, rule))
    reached = F.aggregate(ids, F.lit(0), lambda n, s: F.when(F.get(wanted, n) == s, n + 1).otherwise(n))
    return reached == len(rule)


def matched_licences(ids: Column) -> Column:
    """Licences whose rule the identifiers satisfy, each once; the longest rule of a family wins."""
    hits = F.array_distinct(F.filter(
        F.array(*[F.when(_in_order(ids, rule), F.lit(name)) for name, rule in RULES]), lambda x: x.isNotNull()
    ))
    return F.when(F.array_contains(hits, "BSD-3-Clause"), F.array_remove(hits, "BSD-2-Clause")).otherwise(hits)


def _granted(licences: Column) -> Column:
    """Notices of real licences also reserve all other rights, which makes nothing proprietary."""
    return bound(licences, lambda names: F.when(F.size(names) > 1, F.array_remove(names, "Proprietary")).otherwise(names))


def licence_scan(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, licences, and the licence sentences that were recognised."""
    found = F.struct(F.col("doc_id"), sentence_ids(F.col("text")).alias("sentences"), spdx_licences(F.col("text")).alias("spdx"))
    scanned = bound(found, lambda r: F.struct(
        r["doc_id"].alias("doc_id"),
        _granted(F.array_union(
            F.when(F.size(r["sentences"]) > 0, matched_licences(r["sentences"])).otherwise(F.array().cast("array<string>")), r["spdx"]
        )).alias("licences"),
        r["sentences"].alias("sentences"),
    ))
    return docs.select(scanned.alias("r")).select("r.doc_id", "r.licences", "r.sentences")
