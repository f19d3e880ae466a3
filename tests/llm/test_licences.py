"""Licences of whole files, headers and lines, against plain Python and by the opening words of published licences."""

import collections
import math
import random
import re

from ridestats.llm import licences

FILES = {
    "GPL-2.0": """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.""",
    "GPL-3.0": """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

  13. Use with the GNU Affero General Public License.""",
    "AGPL-3.0": """                    GNU AFFERO GENERAL PUBLIC LICENSE
                       Version 3, 19 November 2007

  13. Remote Network Interaction; Use with the GNU General Public License.""",
    "ISC": """Copyright (c) 2020 Somebody

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}


def _licences(spark, rows):
    schema = "doc_id bigint, path string, text string, licence string, statement string"
    found = licences.file_licences(spark.createDataFrame([(*r, "x", "x") for r in rows], schema)).collect()
    return sorted((r.doc_id, r.licence, r.licensed_by) for r in found)


def test_licence_files_and_headers_get_their_own_names(spark):
    bsd = (licences._REDISTRIBUTION, licences._DISCLAIMER)
    files = FILES | {"BSD-2-Clause": "\n\n".join(bsd), "BSD-3-Clause": f"{bsd[0]}\n{licences._NO_ENDORSEMENT}\n\n{bsd[1]}"}
    rows = [(k, f"{name}/COPYING", "Copyright (c) 1999 Some Body.\n\n" + text) for k, (name, text) in enumerate(files.items())]
    # The same as comments above code.
    for name, text in files.items():
        rows.append((len(rows), f"code/{name}.c", "\n".join(f"# {line}" for line in text.split("\n")) + "\nint main() {}\n"))
    expected = [(k, name, path) for (k, path, _), name in zip(rows, [*files, *files])]
    assert _licences(spark, rows) == expected


def test_odd_files(spark):
    mit = "Released under the MIT License."
    rows = [(1, "a/x", mit), (1, "a/x", mit), (2, "a/LICENSE", None), (3, "a/y", ""), (4, None, mit), (5, "b/COPYING", "word " * 200_000 + "\n" * 100_000 + mit)]
    assert _licences(spark, rows) == [(1, "MIT", "a/x"), (1, "MIT", "a/x"), (2, None, None), (3, None, None), (4, "MIT", None), (5, "MIT", "b/COPYING")]
    assert _licences(spark, []) == []


def _cosines(text: str) -> dict[str, float]:
    """The highest cosine of each licence's templates."""
    texts = licences._texts()

    def terms(of):
        return collections.Counter(w for w in re.split(r"[^a-z0-9.]+|\.(?![0-9])", of.lower()) if w)

    having = collections.Counter(w for _, _, template in texts for w in terms(template))
    idf = {w: math.log(len(texts) / n) + 1 for w, n in having.items()}

    def vector(of):
        raw = {w: n * idf.get(w, math.log(len(texts)) + 1) for w, n in terms(of).items()}
        length = math.sqrt(sum(v * v for v in raw.values()))
        return {w: v / length for w, v in raw.items()}

    mine, best = vector(text), {}
    for name, _, template in texts:
        cosine = sum(v * mine.get(w, 0) for w, v in vector(template).items())
        best[name] = max(best.get(name, 0), cosine)
    return best


def test_cosines_equal_plain_python(spark):
    rng = random.Random(3)
    texts = []
    for _, _, template in licences._texts():
        words = template.split()
        texts.append(" ".join(rng.choice(["other", "version", "3"]) if rng.random() < 0.2 else w for w in words))
    rows = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "statement string, text string")
    found = {int(r.statement): r for r in licences.statement_licences(rows).collect()}
    for k, text in enumerate(texts):
        cosines = _cosines(text)
        best = max(cosines.values())
        assert (k in found) == (best >= licences.MIN_COSINE)
        if k in found:
            assert abs(found[k].cosine - best) < 1e-6 and abs(cosines[found[k].licence] - best) < 1e-6
