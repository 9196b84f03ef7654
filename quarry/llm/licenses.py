"""License scan: passages compared with license texts by Dice coefficient over word bigrams.

Passages are the lines of a document, its blocks between blank lines, and runs
of neighbouring blocks, as most licenses have several paragraphs. Two sets of a and b bigrams can reach a Dice coefficient of t only if a lies
between t/(2-t)*b and (2-t)/t*b, so each passage meets only templates of about
its own size. A run can match a template only if the document has t/(2-t) of
the template's bigrams, so runs are formed in few documents. All work is done by Spark's own functions; the templates are a
constant of this module and small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8

#: Names that one-line notices use for a license.
NOTICE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": ["MIT License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}"]

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Header of the GNU licenses, by name and version.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{0} Public License as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public
License for more details."""
_CC_NOTICE = """This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this
license, visit http://creativecommons.org/licenses/{}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain
View, CA 94042, USA."""

#: Bodies and standard headers of common licenses.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_DISCLAIMER,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.0": _GNU_HEADER.format("Library General", "2"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty.
You should have received a copy of the CC0 Public Domain Dedication along with this software. If not, see
<http://creativecommons.org/publicdomain/zero/1.0/>.""",
    "CC-BY-4.0": _CC_NOTICE.format("Attribution", "by"),
    "CC-BY-SA-4.0": _CC_NOTICE.format("Attribution-ShareAlike", "by-sa"),
    "CC-BY-NC-4.0": _CC_NOTICE.format("Attribution-NonCommercial", "by-nc"),
}


_BLANK_LINE = r"\n[\t\r ]*\n"


def _words(text: Column) -> Column:
    """Lower-cased words (letters and digits)."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """Distinct hashes of neighbouring words."""

    def pairs(words: Column) -> Column:
        n = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b)))

    # through an array of one, so that the words are split once and not at each mention
    return F.transform(F.array(words), pairs)[0]


def _bigrams(text: Column) -> Column:
    return _pairs(_words(text))


def _where(value: Column, test: Callable[[Column], Column]) -> Column:
    """Generator of the value if it passes; a filter on it would compute it a second time."""
    return F.explode(F.filter(F.array(value), test))


def templates() -> list[tuple[str, str]]:
    """(license, text) of every notice and license text; GNU headers speak of a program or a library."""
    notices = [(key, notice.format(name)) for key, names in NOTICE_NAMES.items() for name in names for notice in NOTICES]
    libraries = [(key, text.replace("This program", "This library")) for key, text in TEXTS.items() if "This program" in text]
    return [*notices, *TEXTS.items(), *libraries]


def _apart(runs: Column) -> Column:
    """The best of sorted runs, the best of those that do not overlap it, and so on."""

    def free(chosen: Column, run: Column) -> Column:
        return ~F.exists(chosen, lambda c: (c["n"] < run["n"] + run["blocks"]) & (run["n"] < c["n"] + c["blocks"]))

    return F.aggregate(runs, F.slice(runs, 1, 0), lambda chosen, run: F.when(free(chosen, run), F.concat(chosen, F.array(run))).otherwise(chosen))


def _matching_runs(texts: DataFrame, known: DataFrame, threshold: float, largest: int) -> DataFrame:
    """Runs of two or more blocks of `texts` (id, text) that match a template better than what they overlap.

    A run has at most as many words as a passage of the largest size has that repeats no bigram.
    """
    least, longest = threshold / (2 - threshold), int((2 - threshold) / threshold * largest) + 1
    listed = known.groupBy("template", "license").agg(F.collect_list("bigram").alias("bigrams"))
    listed = listed.agg(
        F.collect_list(F.struct("template", "license", "bigrams")).alias("templates"),
        F.array_distinct(F.flatten(F.collect_list("bigrams"))).alias("all_bigrams"),
    )
    blocks = F.filter(F.transform(F.split("text", _BLANK_LINE), _words), lambda words: F.size(words) > 0)
    several = texts.where(F.regexp_like("text", F.lit(_BLANK_LINE))).select("id", _where(blocks, lambda b: F.size(b) > 1).alias("blocks"))

    def present(held: Column) -> Column:
        return F.filter("templates", lambda t: F.size(F.array_intersect(held, t["bigrams"])) >= least * F.size(t["bigrams"]))

    held = F.array_intersect(_pairs(F.flatten("blocks")), "all_bigrams")
    near = F.transform(F.array(held), present)[0]
    hopeful = several.crossJoin(F.broadcast(listed)).select("id", "blocks", _where(near, lambda t: F.size(t) > 0).alias("near"))

    # every block has a word, so no run has more than `longest` blocks
    starts = F.posexplode(F.transform("blocks", lambda _, n: F.slice("blocks", n + 1, longest))).alias("n", "rest")
    joined = F.transform(F.sequence(F.lit(1), F.size("rest")), lambda k: F.flatten(F.slice("rest", 1, k)))
    # a single block takes part at any length, as runs have to be better than it
    runs = F.posexplode(F.filter(joined, lambda words, k: (k == 0) | (F.size(words) <= longest))).alias("more", "words")

    def best(bigrams: Column) -> Column:
        def dice(t: Column) -> Column:
            shared = F.size(F.array_intersect(bigrams, t["bigrams"]))
            return 2 * shared / (F.size(bigrams) + F.size(t["bigrams"]))

        return F.array_max(F.transform("near", lambda t: F.struct(dice(t).alias("dice"), (-t["template"]).alias("order"), t["license"].alias("license"))))

    matched = (
        hopeful.select("id", "near", starts)
        .select("id", "near", "n", runs)
        .select("id", "n", "more", _where(F.transform(F.array(_pairs(F.col("words"))), best)[0], lambda b: b["dice"] >= threshold).alias("best"))
    )
    run = F.struct((-F.col("best.dice")).alias("order"), (F.col("more") + 1).alias("blocks"), "n", "best.license", "best.dice")
    return (
        matched.groupBy("id").agg(F.array_sort(F.collect_list(run)).alias("runs"))
        .select("id", F.explode(_apart(F.col("runs"))).alias("run"))
        .where("run.blocks > 1")
        .select("id", F.lit("run").alias("kind"), "run.n", "run.license", "run.dice")
    )


def find_licenses(
    documents: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """License passages of `documents`: id, kind ('line', 'block' or 'run'), n (counted from 0), license and dice.

    Each passage has its best license with a Dice coefficient of at least `threshold`; ties go to
    the first in sorted order. For a run, n counts the blocks with words before it; runs do not
    overlap, and each is closer to its license than its blocks alone. Null and empty texts, and passages of fewer
    than two words, match nothing.
    """
    spark = documents.sparkSession
    known = (
        spark.createDataFrame([(n, *t) for n, t in enumerate(templates())], "template int, license string, text string")
        .select("template", "license", _bigrams(F.col("text")).alias("bigrams"))
        .select("template", "license", F.size("bigrams").alias("template_size"), F.explode("bigrams").alias("bigram"))
    )
    least, most = threshold / (2 - threshold), (2 - threshold) / threshold
    smallest, largest = known.agg(F.min("template_size"), F.max("template_size")).first()

    def passages(kind: str, parts: Column) -> DataFrame:
        found = documents.select(F.col(id_column).alias("id"), F.posexplode(parts).alias("n", "text"))
        fitting = _where(_bigrams(F.col("text")), lambda b: F.size(b).between(least * smallest, most * largest))
        return found.select("id", F.lit(kind).alias("kind"), "n", fitting.alias("bigrams"))

    blocks = F.filter(F.split(text_column, _BLANK_LINE), lambda block: F.contains(F.trim(block), F.lit("\n")))
    units = passages("line", F.split(text_column, "\n")).unionByName(passages("block", blocks))
    shared = (
        units.select("id", "kind", "n", F.size("bigrams").alias("size"), F.explode("bigrams").alias("bigram"))
        .join(F.broadcast(known), "bigram")
        .where(F.col("size").between(least * F.col("template_size"), most * F.col("template_size")))
        .groupBy("id", "kind", "n", "size", "template", "license", "template_size")
        .agg(F.count("*").alias("shared"))
    )
    dice = 2 * F.col("shared") / (F.col("size") + F.col("template_size"))
    best = F.max_by(F.struct("license", "dice"), F.struct("dice", -F.col("template")))
    single = (
        shared.withColumn("dice", dice)
        .where(F.col("dice") >= threshold)
        .groupBy("id", "kind", "n")
        .agg(best.alias("best"))
        .select("id", "kind", "n", "best.license", "best.dice")
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return single.unionByName(_matching_runs(texts, known, threshold, largest)).withColumnRenamed("id", id_column)
