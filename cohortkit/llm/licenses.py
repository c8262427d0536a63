"""Find licence notices in texts by patience alignment with known wordings.

Words unique to both a stretch of text and a template anchor the alignment;
the longest ascending series of anchors is kept and the gaps between them are
aligned in the same way.  Coverage is the share of the template's words that
find their place, so reworded or broken notices are found too.  Words that tell
licences, their variants and versions apart must match.

A notice lacks only so many words of its template.  Of one more than that, at
least one is there, so only the rarest ones, in that number, are looked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortkit.llm.patience import align

COVERAGE = 0.8

_GNU = (
    "This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version."
)


def _gnu(name: str, version: str, short: str, dated: str, kind: str = "program") -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        _GNU.format(kind=kind, name=name, version=version),
        f"Licensed under the {short} v{version}.",
        f"Licensed under the {short}v{version}.",
        f"GNU {name} Version {version}, {dated}",
    ]


def _creative_commons() -> dict[str, list[str]]:
    """Both usual notices of each variant and version."""
    names = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    out = {}
    for parts in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"]):
        for version, kind in (("4.0", "International"), ("3.0", "Unported")):
            short, long = "-".join(["BY", *parts]), "-".join(["Attribution", *[names[p] for p in parts]])
            if version == "3.0":
                long = long.replace("NoDerivatives", "NoDerivs")
            out[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {long} {version} {kind} License.",
            ]
    return out


#: Usual notices of common licences.
TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache 2.0 License.",
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "Licensed under the MPL 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL-2.0": _gnu("General Public License", "2", "GPL", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "GPL", "29 June 2007"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "LGPL", "June 1991", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "LGPL", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "LGPL", "29 June 2007", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "AGPL", "19 November 2007"),
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work.",
    ],
    **_creative_commons(),
}
for _name, _notices in TEMPLATES.items():
    _notices.append(f"SPDX-License-Identifier: {_name}")

#: Words that tell licences and their variants apart.  A notice must have those
#: of its template, and no others.
VARIANTS = frozenset(
    "mit isc apache mozilla bsd lesser affero cc0 nc sa nd noncommercial sharealike noderivatives noderivs".split()
)
#: Short names that a notice must have if its template does.
SHORT_NAMES = frozenset("gpl lgpl agpl mpl cc".split())
#: Words of templates that any text is full of.
ORDINARY = frozenset("a an and any as be by can for from in is it may of or that the this to under use with without work you".split())

_PLAIN = "".join(chr(c).lower() if chr(c).isalnum() else " " for c in range(128))


def plain_words(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return text.translate(_PLAIN).split()


def _tells(word: str) -> bool:
    """Whether a notice must have this word of its template: names and versions."""
    return word in VARIANTS or word in SHORT_NAMES or any(c.isdigit() for c in word)


def _probes(template: list[str], coverage: float) -> list[int]:
    """Positions of the template of which every notice has at least one."""
    names = [i for i, w in enumerate(template) if w in VARIANTS or w in SHORT_NAMES]
    if names:
        return names[:1]
    missing = len(template) - math.ceil(coverage * len(template) - 1e-9)
    rarest = sorted(range(len(template)), key=lambda i: (template[i] in ORDINARY or template[i].isdigit(), -len(template[i])))
    return rarest[: missing + 1]


def _same_variant(template: list[str], words: list[str], blocks: list[tuple[int, int, int]]) -> bool:
    """Whether the words that tell licences apart agree.  One that matches
    without a neighbour belongs to other text."""
    matched = {i + k for i, _, n in blocks if n > 1 for k in range(n)}
    if any(_tells(w) and i not in matched for i, w in enumerate(template)):
        return False
    gaps = zip(blocks, blocks[1:])
    return all(VARIANTS.isdisjoint(words[j + n : k]) for (_, j, n), (_, k, _) in gaps)


class Scanner:
    """Templates ready to be looked for."""

    def __init__(self, templates: dict[str, list[str]], coverage: float = COVERAGE) -> None:
        self.coverage = coverage
        self.templates = [(name, plain_words(t)) for name, texts in templates.items() for t in texts]
        # Where each word that is looked for stands in its templates.
        self.places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(self.templates):
            for i in _probes(words, coverage):
                self.places.setdefault(words[i], []).append((n, i))

    def notices(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first word, end) of each notice in the text; of
        overlapping ones the longest match."""
        words = plain_words(text)
        places = self.places
        cells = set()
        for at in [at for at, word in enumerate(words) if word in places]:
            for n, i in places[words[at]]:
                cells.add((n, (at - i) // (len(self.templates[n][1]) // 5 + 2)))
        found = []
        for n, cell in cells:
            template = self.templates[n][1]
            slack = len(template) // 5 + 2
            start = max(0, (cell - 1) * slack)
            window = words[start : (cell + 2) * slack + len(template)]
            there = set(window)
            if sum(w in there for w in template) < self.coverage * len(template):
                continue
            blocks = align(template, window)
            matched = sum(b[2] for b in blocks)
            if matched >= self.coverage * len(template) and _same_variant(template, window, blocks):
                first, end = start + blocks[0][1], start + blocks[-1][1] + blocks[-1][2]
                found.append((matched, matched / len(template), -(end - first), first, end, self.templates[n][0]))
        out: list[tuple[str, float, int, int]] = []
        for _, share, _, first, end, name in sorted(found, key=lambda f: (-f[0], -f[1], -f[2], f[3], f[5])):
            if all(end <= a or first >= b for _, _, a, b in out):
                out.append((name, share, first, end))
        return sorted(out, key=lambda f: f[2])


def license_notices(
    docs: DataFrame,
    keys: list[str],
    text: str = "text",
    templates: dict[str, list[str]] | None = None,
    coverage: float = COVERAGE,
) -> DataFrame:
    """One row per notice: the ``keys`` columns, ``license``, ``coverage``, and
    ``first_word`` and ``end_word`` (positions among the text's words).

    Texts are read whole; null and empty ones have no notices.
    """
    scanner = Scanner(templates or TEMPLATES, coverage)
    schema = T.StructType([docs.schema[k] for k in keys])
    for name, kind in (("license", "string"), ("coverage", "double"), ("first_word", "long"), ("end_word", "long")):
        schema = schema.add(name, kind)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.iloc[:, 0]
            hits = [(i, *hit) for i, t in enumerate(texts) if t for hit in scanner.notices(t)]
            named = batch.iloc[[h[0] for h in hits], 1:].reset_index(drop=True)
            told = pd.DataFrame([h[1:] for h in hits], columns=schema.names[len(keys) :])
            yield pd.concat([named, told], axis=1) if hits else pd.DataFrame(columns=schema.names)

    return docs.select(text, *keys).mapInPandas(scan, schema)
