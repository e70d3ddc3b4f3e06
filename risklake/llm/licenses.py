"""License scan of a file tree.

Files are compared with templates by the cosine of TF-IDF weights.  A license file is first compared as
a whole with the full texts in ``license_texts``.  Otherwise every line and every paragraph of a file is
compared with the statements that projects put at the head of their files.  A file without a statement of
its own takes the license of the nearest directory above it that holds a license file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: License ids and the statements that name them.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                 "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("proprietary", "All rights reserved"),
]
#: Statements that also stand in other licenses.  They count only if nothing later in this list, or outside of it, is found.
SHARED = ("proprietary", "BSD-2-Clause")
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.\w+)?$"
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: A line without a letter or digit, as between the paragraphs of a comment.
BETWEEN_PARAGRAPHS = re.compile(r"\n[^\w\n]*(?=\n)")
#: A whole license file has to be at least this much like a full text; the years and holders may differ.
LEAST_WHOLE = 0.9


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def full_texts() -> list[tuple[str, str]]:
    """License ids and full texts that come with this package."""
    return [(p.name.removesuffix(".txt"), p.read_text()) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


class TemplateMatcher:
    """TF-IDF vectors of templates, weighted by how many of the scanned files hold each word."""

    def __init__(self, templates: list[tuple[str, str]], files: int, files_with: dict[str, int], least: float,
                 shared: tuple[str, ...] = ()):
        self.least, self.shared, self.rarest = least, shared, math.log(1 + files) + 1
        self.idf = {w: math.log((1 + files) / (1 + files_with.get(w, 0))) + 1 for _, text in templates for w in words(text)}
        self.vectors = [(name, self.weights(words(text))) for name, text in sorted(templates)]
        # a text without these words of a template stays below the least cosine
        self.telling: set[str] = set()
        for _, vector in self.vectors:
            rest = 1.0
            for word, weight in sorted(vector.items(), key=lambda x: -x[1]):
                if rest < least ** 2:
                    break
                self.telling.add(word)
                rest -= weight ** 2

    def weights(self, text: list[str]) -> dict[str, float]:
        """Unit-length weights; words that no template has count as the rarest."""
        raw = {w: n * self.idf.get(w, self.rarest) for w, n in Counter(text).items()}
        length = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {w: x / length for w, x in raw.items()}

    def best(self, parts: Iterator[str]) -> dict:
        """The license whose template one of the parts is most like, the ``shared`` ones last; ties go to the first by name."""
        found: dict[str, float] = {}
        for part in parts:
            weights = self.weights(words(part))
            for name, vector in self.vectors:
                cosine = round(sum(x * weights.get(w, 0.0) for w, x in vector.items()), 9)
                if cosine >= max(self.least, found.get(name, 0.0)):
                    found[name] = cosine
        if not found:
            return {"license": None, "cosine": 0.0}
        name = min(found, key=lambda n: (-self.shared.index(n) if n in self.shared else -len(self.shared), -found[n], n))
        return {"license": name, "cosine": found[name]}

    def parts(self, text: str) -> Iterator[str]:
        """The lines and paragraphs of a text that hold telling words."""
        text = text.lower()
        telling = [w for w in self.telling if w in text]
        if telling:
            lines, paragraphs = text.split("\n"), BETWEEN_PARAGRAPHS.split(text)
            for part in dict.fromkeys(lines + paragraphs):
                if any(w in part for w in telling):
                    yield part


def files_with_words(files: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """In how many files each word of the templates occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(vocabulary.intersection(words(text.as_py() or "")))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return dict(files.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect())


def statements(files: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """Add ``own`` (``struct<license, cosine>``): what the file itself says."""
    texts = full_texts()
    count, known = files.count(), files_with_words(files, {w for _, text in templates + texts for w in words(text)})
    matcher = TemplateMatcher(templates, count, known, least, SHARED)
    whole = TemplateMatcher(texts, count, known, LEAST_WHOLE)

    @F.arrow_udf("license string, cosine double")
    def match_statements(texts: pa.Array, is_license: pa.Array) -> pa.Array:
        found = []
        for text, alone in zip(texts, is_license):
            text = text.as_py() or ""
            own = whole.best(iter([text])) if alone.as_py() else {"license": None}
            found.append(own if own["license"] else matcher.best(matcher.parts(text)))
        return pa.array(found, pa.struct([("license", pa.string()), ("cosine", pa.float64())]))

    return files.withColumn("own", match_statements("text", F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))))


def scan(files: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.6) -> DataFrame:
    """The license of every file.

    ``files`` has ``file_id``, ``path`` (with ``/``) and ``text``.  Returns ``file_id``, ``path``,
    ``license``, ``cosine`` (of the file's own statement, 0 if it has none) and ``inherited_from``, the
    directory whose license file decided.  A license file speaks for its directory and all below it.
    Files without a path only have their own statement; a null text has none.  Of several license files in
    one directory the one most like its template speaks, on ties the last by license id.  Repeated rows
    are scanned and returned each time.  Other columns, whatever their names, are left out.
    """
    own = statements(files.select("file_id", "path", "text"), templates or STATEMENTS, least).select(
        "file_id", "path", "own", F.regexp_replace("path", r"/?[^/]*$", "").alias("directory")).checkpoint()
    given = (own.where(F.col("path").rlike(LICENSE_FILE) & F.col("own.license").isNotNull())
             .groupBy(F.col("directory").alias("above"))
             .agg(F.max_by("own.license", F.struct("own.cosine", "own.license")).alias("given")))
    parts = F.split("directory", "/")
    upward = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)),
                                                     lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))
    nearest = (own.select("directory").distinct().withColumn("above", F.explode(F.array_distinct(upward)))
               .join(given, "above").groupBy("directory")
               .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest")))
    inherits = F.col("own.license").isNull()
    return own.join(nearest, "directory", "left").select(
        "file_id", "path", F.coalesce("own.license", "nearest.given").alias("license"), F.col("own.cosine").alias("cosine"),
        F.when(inherits, F.col("nearest.above")).alias("inherited_from"))
