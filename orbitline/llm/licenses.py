"""Licence statements in documents, by word-pair overlap with known statements.

Texts are compared to licence templates, one-line statements as well as whole
licence texts, by the Dice coefficient of their sets of adjacent word pairs.
What is compared is every stretch of words of about a template's length,
across line ends and inside longer paragraphs.  A stretch shorter than its
template counts only if it is made of whole lines: otherwise, leaving out a
changed word at the end would make any beginning of a statement alike.

Everything is DataFrame expressions on one row at a time.  The template list
is short and kept by hand, so no text is shuffled; texts that hold too few of
the templates' rarer pairs are passed over before any stretch is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8

#: Licence statements as they stand in texts, with their SPDX identifiers.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.
"""

#: Whole licence texts, and the headers that stand for the long ones.
TEXTS = (
    ("Apache-2.0", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_THIRD + _BSD_END),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", 3)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", 3)),
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""),
)


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in statements and texts as (license, template)."""
    return spark.createDataFrame([*STATEMENTS, *TEXTS], "license string, template string")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where Spark moves it into a loop or a filter."""
    return F.transform(F.array(value), use)[0]


def _pairs(words: Column) -> Column:
    """Hashes of the adjacent pairs of an array of words."""
    return _once(words, lambda w: F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                                              lambda word, at: F.xxhash64(F.get(w, at), word)))


def _longs(numbers: Iterable[int]) -> Column:
    return F.expr(f"cast(array({', '.join(f'{n}L' for n in numbers)}) AS array<bigint>)")


def _known_templates(templates: DataFrame, closeness: float) -> tuple[Column, Column]:
    """The templates as one array of structs, and the marks of all of them.

    A stretch that is like enough holds at least the share ``closeness`` of a
    template's pairs.  So of any half of them, the marks, it holds ``needed``
    or more; the longest pairs of words are taken, as they are the rarest.
    """
    rows = (templates.where("license IS NOT NULL AND template IS NOT NULL")
            .select("license", _words(F.col("template")).alias("_words")).where("size(_words) > 1")
            .select("license", "_words", _pairs(F.col("_words")).alias("_pairs")).distinct().collect())
    known, marks = [], set()
    for row in rows:
        width = {pair: len(a) + len(b) for pair, a, b in zip(row._pairs, row._words, row._words[1:])}
        missing = floor(len(width) * (1 - closeness) + 1e-6)
        own = sorted(width, key=lambda pair: (-width[pair], pair))[:max(missing + 1, len(width) // 2)]
        marks.update(own)
        known.append(F.struct(F.lit(row.license).alias("license"), _longs(width).alias("pairs"),
                              _longs(own).alias("marks"), F.lit(len(own) - missing).alias("needed"),
                              F.lit(len(row._pairs)).alias("length")))
    kind = "array<struct<license:string,pairs:array<bigint>,marks:array<bigint>,needed:int,length:int>>"
    return F.array(*known).cast(kind), _longs(sorted(marks))


def license_statements(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id``, ``line`` (from 0) where it begins, ``license`` and ``dice`` of every licence statement.

    Of overlapping stretches only the likest counts; of equally like ones, the
    longest, then the first by name.  Null texts and texts of fewer than two
    words match nothing.
    """
    closeness = min_dice / (2 - min_dice)
    known, marks = _known_templates(templates, closeness)
    low, high = f"cast(ceil(t.length * {closeness!r} - 1e-6) AS int)", f"cast(floor(t.length / {closeness!r} + 1e-6) AS int)"
    begins, ends = "NOT (_lines[i] <=> get(_lines, i - 1))", "NOT (_lines[j + 1] <=> get(_lines, j + 2))"
    stretches = f"""flatten(transform(_known, t -> transform(array(transform(_pairs, p -> array_contains(t.pairs, p))), inside ->
        flatten(transform(
            filter(sequence(0, size(_pairs) - 1), i -> i + {low} <= size(_pairs)
                   AND (inside[i] OR coalesce(get(inside, i + t.length - 1), false) OR {begins})),
            i -> transform(
                filter(sequence(i + {low} - 1, least(i + {high}, size(_pairs)) - 1), j ->
                       (j - i + 1 = t.length AND (inside[i] OR inside[j])) OR (j - i + 1 > t.length AND inside[i] AND inside[j])
                       OR ({begins} AND {ends})),
                j -> named_struct('shared', size(array_intersect(slice(_pairs, i + 1, j - i + 1), t.pairs)),
                                  'all', size(array_distinct(slice(_pairs, i + 1, j - i + 1))) + size(t.pairs),
                                  'license', t.license, 'low', i, 'high', j + 1)))))[0]))"""
    placed = f"""array_sort(transform(filter({stretches}, s -> 2 * s.shared / s.all >= {min_dice!r}D),
        s -> named_struct('low', s.low, 'high', s.high, 'order', -2 * s.shared / s.all, 'shorter', -s.shared, 'license', s.license)))"""
    # Stretches overlap only within a run of them, so each run is settled by itself.
    runs = f"""transform(array({placed}), found -> transform(array(aggregate(found,
            named_struct('starts', cast(array() AS array<int>), 'at', 0, 'reach', -1),
            (r, s) -> named_struct('starts', if(s.low > r.reach, array_append(r.starts, r.at), r.starts),
                                   'at', r.at + 1, 'reach', greatest(r.reach, s.high)), r -> r.starts)),
        starts -> transform(starts, (start, i) -> slice(found, start + 1, coalesce(get(starts, i + 1), size(found)) - start)))[0])[0]"""
    apart = f"""flatten(transform({runs}, run -> aggregate(
        array_sort(transform(run, s -> named_struct('order', s.order, 'shorter', s.shorter, 'license', s.license, 'low', s.low, 'high', s.high))),
        cast(array() AS array<struct<order:double,shorter:int,license:string,low:int,high:int>>),
        (kept, s) -> if(exists(kept, k -> k.low <= s.high AND s.low <= k.high), kept, array_append(kept, s)))))"""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.array_intersect(_pairs(_words(F.col("text"))), marks).alias("_marks"))
            .where(F.size("_marks") > 0)
            .select("doc_id", "text", _once(F.col("_marks"), lambda held: F.filter(
                known, lambda t: F.size(F.array_intersect(held, t.marks)) >= t.needed)).alias("_known"))
            .where(F.size("_known") > 0)
            .select("doc_id", "_known", _pairs(_words(F.col("text"))).alias("_pairs"), F.flatten(F.transform(
                F.split("text", "\n"), lambda line, at: F.transform(_words(line), lambda _: at))).alias("_lines"))
            .select("doc_id", "_lines", F.explode(F.expr(apart)).alias("_best"))
            .select("doc_id", F.expr("_lines[_best.low]").alias("line"), "_best.license", (-F.col("_best.order")).alias("dice")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return license_statements(spark.read.parquet(f"{sf_dir}/documents.parquet"), license_templates(spark))
