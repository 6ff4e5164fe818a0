"""Licence texts and notices inside documents, by Dice coefficient over word bigrams.

Text and templates are normalised to lower-case words of letters and digits. A
passage matches a template when twice their shared distinct bigrams reach the
threshold's share of their distinct bigrams together. That bounds sizes: a
passage must have between t / (2 - t) and (2 - t) / t times the template's bigrams,
and the document as a whole must hold enough of them. Only templates
within these bounds are compared, and only around the places that share bigrams.

Licences of one family differ in few words, so each has templates of its own and
a passage goes to the nearest.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8
_WORD = re.compile(r"[^\W_]+")

# The notices by which works usually name their licence.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above"
        " copyright notice and this permission notice shall be included in all copies or substantial portions of the"
        " Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
        " any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License version 3 as published by the Free Software Foundation.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)"
        " any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License version 2 as published by the Free Software Foundation.",
    ),
    "GPL-1.0": (
        "This work is licensed under the GNU General Public License, version 1.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 1 of the License, or (at your option)"
        " any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
        " any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License version 3 as published by the Free Software Foundation.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option)"
        " any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option)"
        " any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)"
        " any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)"
        " any later version.",
    ),
    "LGPL-2.0": (
        "This work is licensed under the GNU Library General Public License, version 2.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)"
        " any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Library General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)"
        " any later version.",
    ),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use"
        " this file except in compliance with the License.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-3.0": (
        "Licensed under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    ),
    "CC-BY-SA-3.0": (
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    ),
    "CC-BY-NC-3.0": (
        "Licensed under CC BY-NC 3.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.",
    ),
    "CC-BY-ND-3.0": (
        "Licensed under CC BY-ND 3.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.",
    ),
    "CC-BY-NC-SA-3.0": (
        "Licensed under CC BY-NC-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
    ),
    "CC-BY-NC-ND-3.0": (
        "Licensed under CC BY-NC-ND 3.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
}


def _with_full_texts(notices: Mapping[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    """The notices and, after them, the texts in ``license_texts``, whose files are named for their licences."""
    out = dict(notices)
    for file in sorted(resources.files("kosha.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        out[name] = (*out.get(name, ()), file.read_text(encoding="utf-8"))
    return out


TEMPLATES = _with_full_texts(NOTICES)


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class Templates:
    """Templates as numbered words and bigrams."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        self.words: dict[str, int] = {}
        self.names, lengths, owns = [], [], []
        for name, texts in templates.items():
            for text in texts:
                ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in _WORD.findall(text.lower())], np.int64)
                self.names.append(name)
                lengths.append(len(ids) - 1)
                owns.append(np.unique(ids[:-1] << 32 | ids[1:]))
        self.pairs = np.unique(np.concatenate(owns))
        self.holds = np.stack([np.isin(self.pairs, own) for own in owns], axis=1)  # by bigram and template
        self.sizes, self.lengths = np.array([len(own) for own in owns]), np.array(lengths)
        self.shortest = np.ceil(threshold / (2 - threshold) * self.sizes)

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, score, first word, word after the last) of the best passage for each licence.

        Where passages of several licences overlap, only the one with the highest score counts.
        """
        words = _WORD.findall(text.lower())
        ids = np.fromiter((self.words.get(w, 0) for w in words), np.int64, len(words))
        pairs = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = self.pairs[at] == pairs
        near = np.flatnonzero(self.holds[np.unique(at[hit])].sum(axis=0) >= self.shortest)
        if not hit.any() or not len(near):
            return []
        others: dict[str, int] = {}
        for i in np.flatnonzero(ids == 0).tolist():
            ids[i] = len(self.words) + 1 + others.setdefault(words[i], len(others))
        earlier = _earlier(ids[:-1] << 32 | ids[1:])
        found = []
        for n in near.tolist():
            free = np.ones(len(words), dtype=bool)
            for score, size, start, stop in sorted(self._passages(n, hit & self.holds[at, n], earlier)):
                if free[start:stop].all():
                    free[start:stop] = False
                    found.append((score, size, self.names[n], start, stop))
        best: dict[str, tuple[str, float, int, int]] = {}
        owner = np.zeros(len(words), dtype=np.int64)
        number = {name: i for i, name in enumerate(self.names, 1)}
        for score, _, name, start, stop in sorted(found):
            taken = owner[start:stop]
            if not ((taken != 0) & (taken != number[name])).any():
                taken[:] = number[name]
                best.setdefault(name, (name, -score, start, stop))
        return list(best.values())

    def _passages(self, n: int, shared: np.ndarray, earlier: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
        """(-score, -words, start, stop) of the best passage from each shared bigram, if it reaches the threshold."""
        places = np.flatnonzero(shared)
        longest = int((2 - self.threshold) / self.threshold * self.lengths[n]) + 1
        stop = np.searchsorted(places, places + longest)
        for first in np.flatnonzero(stop - np.arange(len(places)) >= self.shortest[n]).tolist():
            begin, end = int(places[first]), int(places[stop[first] - 1]) + 1
            new = earlier[begin:end] < begin
            score = 2 * np.cumsum(new & shared[begin:end]) / (np.cumsum(new) + self.sizes[n])
            last = int(np.argmax(score))
            if score[last] >= self.threshold:
                yield -float(score[last]), -last - 2, begin, begin + last + 2


def _earlier(pairs: np.ndarray) -> np.ndarray:
    """For each bigram, the last place before it that has the same one, or -1."""
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    out = np.full(len(pairs), -1)
    out[order[1:][same]] = order[:-1][same]
    return out


def _scan(templates: Templates) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *m) for row, text in enumerate(batch.column(1)) for m in templates.matches(text.as_py() or "")]
            row, name, score, start, stop = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), pa.array(name, pa.string()),
                                   pa.array(score, pa.float64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                                  names=["id", "license", "score", "start_word", "stop_word"])
    return run


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, tuple[str, ...]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``(id, license, score, start_word, stop_word)``: each document's best passage for each licence it carries.

    ``score`` is the passage's Dice coefficient with the nearest template, at least ``threshold``; the passage runs from
    ``start_word`` up to, not including, ``stop_word``, counting the document's words from 0. Documents without a licence, with a null or an empty text give no row; repeated rows repeat theirs. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scan(Templates(templates, threshold)),
                           f"id {kind}, license string, score double, start_word int, stop_word int"
                           ).withColumnRenamed("id", id_col)
