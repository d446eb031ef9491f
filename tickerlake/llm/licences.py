"""Licences stated in texts, recognised sentence by sentence.

A text is cut into sentences, and each is normalised (letters, digits and plus
signs only, in lower case). A sentence says something about licences in one of
three ways: it is a known sentence of a licence text (``SENTENCES``), it puts a
work under a licence that it names ("released under the ..."), or it is a title
that only names one. Names are those of ``NAMES``, with their versions.

The sequence of these sentences is matched against licence rules, each an
ordered list of identifiers with the most other sentences that may stand
between two of them. The longest rule that fits at a place wins and uses up its
sentences. A title belongs to the licence text below it.

Licences have their SPDX identifiers. A name without a version gives the family
alone, such as GPL or CC-BY. The notice "All rights reserved." gives
``RESERVED``, unless it heads a licence.

Defined cases: a null or empty text states no licence; a licence stated twice
gives two rows; documents without one give none; list numbers are no sentences.
"""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.texts import LONG, code_points, per_text, struct

RESERVED = "all-rights-reserved"
MOST_BETWEEN = 2  # other sentences between a title or notice and what belongs to it

#: Sentences of well-known licence texts.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
                  "the Software.",
    "mit0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                  "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                  "permit persons to whom the Software is furnished to do so.",
    "apache-use": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                  "with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-at": "You may obtain a copy of the License at",
    "apache-link": "http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                          "that the following conditions are met:",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement:",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                     "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                  "alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                   "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                   "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
                   "to whom the Software is furnished to do so, all subject to the following:",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "unlicense-more": "For more information, please refer to <http://unlicense.org/>",
    "wtfpl-grant": "You just DO WHAT THE FUCK YOU WANT TO.",
    "terms-end": "END OF TERMS AND CONDITIONS",
    "cc-end": "Creative Commons may be contacted at creativecommons.org.",
    "cc-end-link": "Creative Commons may be contacted at http://creativecommons.org/.",
    "mpl-end": "This Source Code Form is \"Incompatible With Secondary Licenses\", as defined by the Mozilla Public License, v. 2.0.",
    "lgpl3-end": "If the Library as you received it specifies that a proxy can decide whether future versions of the GNU Lesser General "
                 "Public License shall apply, that proxy's public statement of acceptance of any version is permanent authorization "
                 "for you to choose that version for the Library.",
    "gfdl-end": "If your document contains nontrivial examples of program code, we recommend releasing these examples in parallel under "
                "your choice of free software license, such as the GNU General Public License, to permit their use in free software.",
    "mpl1-end": "You should use the text of this Exhibit A rather than the text found in the Original Code Source Code for Your "
                "Modifications.]",
    "cc0-end": "Affirmer understands and acknowledges that Creative Commons is not a party to this document and has no duty or obligation "
               "with respect to this CC0 or use of the Work.",
}

#: Licence rules: identifiers in the order in which their sentences stand, and how many others may stand between two:
#: as many as in the full text, and two more for line breaks in odd places.
RULES = {
    ("mit-grant", "mit-notice"): ("MIT", 2),
    ("mit0-grant",): ("MIT-0", 0),
    ("apache-use", "apache-copy"): ("Apache-2.0", 2),
    ("apache-use", "apache-copy-at", "apache-link"): ("Apache-2.0", 2),
    ("apache-use",): ("Apache-2.0", 0),
    ("bsd-redistribution", "bsd-advertising", "bsd-names"): ("BSD-4-Clause", 4),
    ("bsd-redistribution", "bsd-names"): ("BSD-3-Clause", 4),
    ("bsd-redistribution",): ("BSD-2-Clause", 0),
    ("isc-grant",): ("ISC", 0),
    ("isc-grant-and",): ("ISC", 0),
    ("0bsd-grant",): ("0BSD", 0),
    ("zlib-grant",): ("Zlib", 0),
    ("boost-grant",): ("BSL-1.0", 0),
    ("unlicense-grant", "unlicense-more"): ("Unlicense", 12),
    ("unlicense-grant",): ("Unlicense", 0),
    ("wtfpl-grant",): ("WTFPL", 0),
}

_CC, _BY, _NC = r"(?:creative commons|cc|creativecommons org licenses) ", r"(?:attribution|by)", r" (?:non ?commercial|nc)"
_SA, _ND = r" (?:share ?alike|sa)", r" (?:no ?deriv(?:ative)?s?(?: works)?|nd)"
_GNU = r"(?:gnu )?(?:{0}general public licen[sc]e|{1}gpl)"

#: Licence families: how their names are written, once normalised, and their versions. Longer names come first.
NAMES = {
    "CC-BY-NC-SA": (_CC + _BY + _NC + _SA, "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-NC-ND": (_CC + _BY + _NC + _ND, "2.0 2.5 3.0 4.0"),
    "CC-BY-NC": (_CC + _BY + _NC, "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-SA": (_CC + _BY + _SA, "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-ND": (_CC + _BY + _ND, "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY": (_CC + _BY, "1.0 2.0 2.5 3.0 4.0"),
    "CC0-1.0": (r"(?:creative commons )?(?:cc0|cc zero|zero)|creativecommons org publicdomain zero", ""),
    "AGPL": (_GNU.format("affero ", "a"), "1.0 3.0"),
    "LGPL": (_GNU.format("(?:lesser|library) ", "l"), "2.0 2.1 3.0"),
    "GPL": (_GNU.format("", ""), "1.0 2.0 3.0"),
    "GFDL": (r"gnu free documentation licen[sc]e|(?:gnu )?g?fdl", "1.1 1.2 1.3"),
    "MIT-0": (r"mit 0|mit no attribution", ""),
    "MIT": (r"mit(?: x11| expat)?|expat", ""),
    "Apache": (r"apache(?: software)?(?: licen[sc]e)?|asl", "1.0 1.1 2.0"),
    "0BSD": (r"0bsd|(?:bsd )?(?:zero|0) clause(?: bsd)?", ""),
    "BSD-4-Clause": (r"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd", ""),
    "BSD-3-Clause": (r"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd", ""),
    "BSD-2-Clause": (r"bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|free) ?bsd", ""),
    "BSD": (r"bsd", ""),
    "MPL": (r"mozilla public licen[sc]e|mpl", "1.0 1.1 2.0"),
    "EPL": (r"eclipse public licen[sc]e|epl", "1.0 2.0"),
    "CDDL": (r"common development and distribution licen[sc]e|cddl", "1.0 1.1"),
    "EUPL": (r"european union public licen[sc]e|eupl", "1.0 1.1 1.2"),
    "Artistic": (r"artistic licen[sc]e|artistic(?= \d)", "1.0 2.0"),
    "OFL": (r"sil open font licen[sc]e|open font licen[sc]e|ofl", "1.0 1.1"),
    "ODbL": (r"open (?:data commons open )?database licen[sc]e|odbl", "1.0"),
    "PSF": (r"python software foundation licen[sc]e|psf", "2.0"),
    "BSL-1.0": (r"boost software licen[sc]e|bsl(?= 1 0)", ""),
    "ISC": (r"isc", ""),
    "Zlib": (r"zlib(?: libpng)?", ""),
    "Unlicense": (r"unlicense", ""),
    "WTFPL": (r"wtfpl|do what the fuck you want to public licen[sc]e", ""),
}
GNU = ("AGPL", "LGPL", "GPL", "GFDL")  # whose identifiers tell whether later versions may be chosen

#: The last sentences of long licence texts, which name other licences on the way, and the families that end so.
ENDS = {"terms-end": ("Apache", *GNU), "lgpl3-end": ("LGPL",), "gfdl-end": ("GFDL",), "mpl-end": ("MPL",), "mpl1-end": ("MPL",),
        "cc-end": ("CC",), "cc-end-link": ("CC",), "cc0-end": ("CC0",)}
LONGEST, APPENDIX = 400, 40  # sentences that such a text and the appendix after it have at most

_NAME = re.compile("|".join(f"(?P<n{i}>{name})" for i, (name, _) in enumerate(NAMES.values())).join(("(?:", r")(?![a-uw-z])")).encode())
_VERSION = re.compile(rb"(?: (?:public|licen[sc]e|agpl|lgpl|gpl|mpl|epl|as published by the free software foundation|either|version|ver|the))*"
                      rb" ?v? ?(\d)(?: (\d)(?!\d))?(?!\d)")
_LATER = re.compile(rb"\+|(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer|greater|higher)")
_MORE = re.compile(rb"(?: licen[sc]es?)?(?: and or| and| or)(?: the| a| an)* ")
_UNDER = re.compile(
    rb"(?<!not )(?<!not be )\b(?:(?:licen[sc]ed|released|distributed?|redistributed?|published|available|provided|covered|offered|shared"
    rb"|modify it|used?|governed|subject)(?: to you| freely| publicly| only)? (?:under|(?<=subject )to|(?<=ed )by) "
    rb"|spdx licen[sc]e identifier |^licen[sc]e (?:is )?(?:osi approved )?|http (?:www )?(?=creativecommons org ))"
    rb"(?:(?:the|a|an|either|both|terms|and|conditions|of|version (?P<major>\d)(?: (?P<minor>\d))?) )*")
_NAMES_BSD = re.compile(rb"(?:neither the names? of .* may|the names? of .* may not) be used to endorse or promote products derived from this software without specific "
                        rb"prior written permission$")

#: A sentence ends at a stop or colon before white space, or at an empty line; single line breaks may fall inside it.
#: "v. 2.0", "Some Name Inc. nor", "License: MIT" and "free software: you can" go on.
_END = r"(?:(?<![\s(][vV])[.!?](?=\s|$)(?!\s+nor\s)|(?<!icense)(?<!ICENSE)(?<!dentifier)(?<!:):(?=\s|$)(?!\s+you can)|\n\s*\n)"
_SENTENCE = re.compile(rf"\S[^.:!?\n]*+(?:(?!{_END})[.:!?\n][^.:!?\n]*+)*+{_END}?".encode())
_LETTERS = bytes(b if b > 127 or b == 43 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_NUMBER = re.compile(rb"(?:\d{1,2}|[a-z]|[ivx]+)?$")


def normalised(sentence: bytes) -> bytes:
    return b" ".join(sentence.translate(_LETTERS).split()).replace(b"https ", b"http ")


KNOWN = {normalised(text.encode()): name for name, text in SENTENCES.items()}
_KNOWN_ENDS = tuple(b" " + words for words in KNOWN)
HEADS = {names[0] for names in RULES}  # sentences that licence texts begin with


def named(words: bytes, at: int, version: tuple[bytes | None, bytes | None] = (None, None)) -> tuple[str, int] | None:
    """The licence that normalised ``words`` name at a place, and where its name ends; ``version`` is one said before."""
    m = _NAME.match(words, at)
    if not m:
        return None
    family = list(NAMES)[int(m.lastgroup[1:])]
    at, versions = m.end(), NAMES[family][1].split()
    if not versions:
        return family, at
    after = _VERSION.match(words, at)
    major, minor = after.groups() if after and not version[0] else version
    number = f"{(major or b'').decode()}.{(minor or b'0').decode()}"
    if number not in versions:
        return family, at
    at = after.end() if after and not version[0] else at
    later = _LATER.match(words, at) if family in GNU else None
    return f"{family}-{number}" + (("-or-later" if later else "-only") if family in GNU else ""), later.end() if later else at


def meaning(words: bytes) -> list[str]:
    """What a normalised sentence says about licences: identifiers of ``SENTENCES``, "under:" or "title:" with a
    licence, or ``RESERVED``."""
    if words in KNOWN:
        return [KNOWN[words]]
    if words.endswith(b"all rights reserved"):
        return [RESERVED]
    if words.startswith((b"neither the name", b"the name")) and _NAMES_BSD.match(words):
        return ["bsd-names"]
    if not (b"licen" in words or b" under " in words or b"cc" in words or b"ed by " in words or b"subject to " in words):
        return []
    for m in _UNDER.finditer(words):
        found, own = [], named(words, m.end(), m.group("major", "minor"))
        while own:
            found.append(f"{'link' if m.group().startswith(b'http') else 'under'}:{own[0]}")
            more = _MORE.match(words, own[1])
            own = named(words, more.end()) if more else None
        if found:
            return found
    if len(words) < 120 and (b"licen" in words or words[:2] == b"cc") and (
            own := named(words, 4 if words[:4] == b"the " else 0)):
        rest = words[own[1]:].split()
        if len(rest) <= 9 and not {b"is", b"are", b"was", b"and", b"or", b"for", b"to", b"this", b"has"} & set(rest):
            return [f"title:{own[0]}"]
    return []


def sentences(text: bytes) -> list[tuple[str, int, int, int]]:
    """Sentences of a text that say something about licences: what, number of the sentence, and its bytes from start
    to end. A line of its own, such as a title without a stop, counts as a sentence too."""
    found, n = [], 0
    for m in _SENTENCE.finditer(text):
        whole = m.group().rstrip()
        words = normalised(whole)
        if _NUMBER.match(words):
            continue
        n += 1
        start, end = m.start(), m.start() + len(whole)
        last = next((k for k in KNOWN if words.endswith(b" " + k)), None) if words.endswith(_KNOWN_ENDS) else None
        if b"\n" not in whole and not last:
            found += [(what, n, start, end) for what in meaning(words)]
            continue
        if last:  # after a title or copyright lines
            starts = [w.start() for w in re.finditer(rb"\S+", whole.translate(_LETTERS))]
            end = start + starts[-last.count(b" ") - 1]
        said = [] if last else meaning(words)
        if not (said or last or b"licen" in words or b"reserved" in words or b"cc" in words):
            continue
        if said and not said[0].startswith(("under:", "title:", "link:")):
            found += [(what, n, start, end) for what in said]
            continue
        at, lines = start, []
        for line in text[start:end].split(b"\n"):
            lines += [(what, n, at, at + len(line)) for what in meaning(normalised(line))]
            at += len(line) + 1
        if said and [what for what, *_ in lines] != said:  # it goes on over a line break
            lines = [(what, n, lines[0][2] if lines else start, end) for what in said]
        found += lines
        if last:
            found.append((KNOWN[last], n, end, start + len(whole)))
    return found


def rule_at(found: list[tuple[str, int, int, int]], i: int) -> tuple[str, int] | None:
    """Licence of the longest rule that fits at a place, and how many sentences it uses."""
    best = None
    for names, (licence, between) in RULES.items():
        part = found[i:i + len(names)]
        if (len(names) > (best[1] if best else 0) and tuple(s[0] for s in part) == names
                and all(b[1] - a[1] <= between + 1 for a, b in zip(part, part[1:], strict=False))):
            best = licence, len(names)
    return best


def below_title(found: list[tuple[str, int, int, int]], i: int, licence: str) -> tuple[str, int]:
    """Licence of a title with the text below it, and how many sentences they use."""
    family, first = licence.split("-")[0], found[i][1]
    for j in range(i + 1, len(found)):
        what, n = found[j][:2]
        if n > first + LONGEST or (family == "Apache" and what.startswith(("title:GPL", "title:LGPL", "title:AGPL"))):
            break
        if family in ENDS.get(what, ()):
            own = [k for k in takewhile(lambda k: found[k][1] <= n + APPENDIX, range(j, len(found)))
                   if k == j or found[k][0].startswith((f"under:{family}", f"title:{family}", family.lower()))]
            return licence, own[-1] + 1 - i
    for j in range(i + 1, len(found)):
        if found[j][1] > first + MOST_BETWEEN + 2:
            break
        if found[j][0] != RESERVED:
            own = rule_at(found, j)
            return (own[0], j + own[1] - i) if own and own[0].split("-")[0] == family else (licence, 1)
    return licence, 1


def licences_in(text: bytes | None) -> list[tuple[str, int, int]]:
    """Licences stated in a text with the code points from start to end of their sentences."""
    found = sentences(text) if text else []
    stated, i = [], 0
    while i < len(found):
        kind, _, licence = found[i][0].partition(":")
        best = rule_at(found, i)
        if kind == "title":
            best = below_title(found, i, licence)
        elif kind in ("under", "link"):
            best = licence, 1
        if best and best[1] == 1 and i + 1 < len(found) and found[i + 1][0] == f"link:{best[0]}" and (
                found[i + 1][1] - found[i][1] <= MOST_BETWEEN + 1):
            best = licence, 2
        if kind == RESERVED and not (i + 1 < len(found) and found[i + 1][0] in HEADS and found[i + 1][1] - found[i][1] <= 2):
            best = RESERVED, 1
        if best:
            stated.append((best[0], found[i][2], found[i + best[1] - 1][3]))
        i += best[1] if best else 1
    at = code_points(text or b"", [place for _, start, end in stated for place in (start, end)])
    return [(licence, at[start], at[end]) for licence, start, end in stated]


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row per licence that a document states: doc_id, licence, start, end (code points)."""
    kind = struct(found=T.ArrayType(struct(licence=T.StringType(), start=LONG, end=LONG)))
    keys = ("licence", "start", "end")
    scan = per_text(lambda: lambda text: ([dict(zip(keys, row, strict=True)) for row in licences_in(text)],), kind)
    return docs.select("doc_id", F.explode(scan("text")["found"]).alias("l")).select("doc_id", "l.*")
