"""Licences of files: from statements in their text, or from the nearest directory above.

What may state a licence are single lines, paragraphs and the comment at the
top of a file, if they speak of a licence, copyright or permission, and licence
files as a whole. The words of each form a sparse TF-IDF vector; the template
with the highest cosine names the licence if the two are close enough. A file
without a statement of its own takes the licence of the nearest directory above
it that holds a licence file. Of equally close licences the last by name counts.

Equal statements are compared once, and directories are resolved once for all
files in them. Only Spark's own functions run on the executors. A null text is
empty; a file without a path has no directory to take a licence from. Repeated
rows each keep their own result; without files there are no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""

# By SPDX name: usual notices, titles of long licences, and short licences in full.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "ISC": (
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "Zlib": (
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions:""",
    ),
    "BSL-1.0": (
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties
        to whom the Software is furnished to do so, all subject to the following:""",
    ),
    "Unicode-3.0": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of data files and any associated
        documentation (the "Data Files") or software and any associated documentation (the "Software") to deal in the
        Data Files or Software without restriction""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "GPL-1.0": ("GNU General Public License Version 1, February 1989", _GNU_NOTICE.format("GNU General Public License", 1)),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        _GNU_NOTICE.format("GNU General Public License", 2),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        _GNU_NOTICE.format("GNU General Public License", 3),
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        _GNU_NOTICE.format("GNU Affero General Public License", 3),
    ),
    "LGPL-2.0": ("GNU Library General Public License Version 2, June 1991", _GNU_NOTICE.format("GNU Library General Public License", 2)),
    "LGPL-2.1": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU Lesser General Public License Version 2.1, February 1999",
        _GNU_NOTICE.format("GNU Lesser General Public License", 2.1),
    ),
    "LGPL-3.0": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        _GNU_NOTICE.format("GNU Lesser General Public License", 3),
    ),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", f"{_REDISTRIBUTION} {_DISCLAIMER}"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", f"{_REDISTRIBUTION} {_NO_ENDORSEMENT} {_DISCLAIMER}"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}

STATEMENT = r"(?i)licen[cs]e|copyright|permission|permitted|redistribut|spdx|public domain|creative commons|cc0"
_COMMENT = r"^\s*(?:#|//|/?\*|--|;|<!--|$)"
# The end of a line, if the next one has no letters or digits.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
MIN_COSINE = 0.7


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), lambda w: w != "")


def _texts() -> list[tuple[str, str, str]]:
    texts = [(name, text) for name, all_of in TEMPLATES.items() for text in (*all_of, f"SPDX-License-Identifier: {name}")]
    return [(name, str(n), text) for n, (name, text) in enumerate(texts)]


def template_weights(spark: SparkSession) -> DataFrame:
    """Rows (licence, template, term, weight) of unit vectors, and (null, null, term, idf) for each term."""
    texts = _texts()
    templates = spark.createDataFrame(texts, "licence string, template string, text string")
    counts = templates.select("licence", "template", F.explode(_terms(F.col("text"))).alias("term")).groupBy("licence", "template", "term").count()
    idf = counts.groupBy("term").agg((F.log(F.lit(float(len(texts))) / F.count("*")) + 1).alias("idf"))
    weighted = counts.join(F.broadcast(idf), "term").withColumn("raw", F.col("count") * F.col("idf"))
    length = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    return weighted.join(F.broadcast(length), "template").select("licence", "template", "term", "idf", (F.col("raw") / F.col("length")).alias("weight"))


def statement_licences(statements: DataFrame) -> DataFrame:
    """Rows (statement, licence, cosine) for those of ``statements`` (statement, text) that are close to a template."""
    templates = template_weights(statements.sparkSession)
    known = templates.select("term", "idf").distinct()
    unknown = math.log(len(_texts())) + 1  # a word of no template weighs as much as the rarest
    terms = statements.select("statement", F.explode(_terms(F.col("text"))).alias("term")).groupBy("statement", "term").count()
    # The templates are few and fixed, whatever the input.
    terms = terms.join(F.broadcast(known), "term", "left").withColumn("value", F.col("count") * F.coalesce("idf", F.lit(unknown)))
    length = terms.groupBy("statement").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    dots = (
        terms.join(F.broadcast(templates.select("licence", "template", "term", "weight")), "term")
        .groupBy("statement", "licence", "template")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
        .groupBy("statement")
        .agg(F.max(F.struct("dot", "licence")).alias("best"))
    )
    scored = dots.join(length, "statement").select("statement", "best.licence", F.round(F.col("best.dot") / F.col("length"), 6).alias("cosine"))
    return scored.where(F.col("cosine") >= MIN_COSINE)


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _statements(path: Column, text: Column) -> Column:
    """The parts of a file that may state its licence."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(_COMMENT)), F.lit(False)).cast("int")
    header = F.array_join(F.when(code > 0, F.slice(lines, 1, code - 1)).otherwise(lines), "\n")
    whole = F.when(path.rlike(LICENCE_FILE), text)
    parts = F.concat(lines, F.split(text, _PARAGRAPH_END), F.array(header, whole))
    return F.when(text.rlike(STATEMENT), F.array_distinct(F.filter(parts, lambda part: part.rlike(STATEMENT))))


def file_licences(files: DataFrame) -> DataFrame:
    """Rows (doc_id, path, licence, cosine, licensed_by) for each row of ``files`` (doc_id, path, text).

    ``licensed_by`` is the file's own path, or the directory that the licence
    comes from. All three are null for a file without any licence.
    """
    rows = files.select("doc_id", "path", _statements(F.col("path"), F.col("text")).alias("parts"))
    stated = rows.select("doc_id", "path", F.explode("parts").alias("text")).withColumn("statement", F.md5("text"))
    different = stated.groupBy("statement").agg(F.first("text").alias("text"))
    named = stated.select("doc_id", "path", "statement").join(statement_licences(different), "statement")
    own = named.groupBy("doc_id", "path").agg(F.max(F.struct("cosine", "licence")).alias("own"))

    licensed = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(F.max("own").alias("given"))
    directories = rows.where("path is not null").select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))
    )

    mine = own.select(F.col("doc_id").alias("of_id"), F.col("path").alias("of_path"), "own")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & F.col("path").eqNullSafe(F.col("of_path"))
    joined = rows.select("doc_id", "path", _directory(F.col("path")).alias("directory")).join(mine, same, "left").join(nearest, "directory", "left")
    best = F.coalesce("own", "nearest.given")
    return joined.select(
        "doc_id",
        "path",
        best["licence"].alias("licence"),
        best["cosine"].alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("licensed_by"),
    )
