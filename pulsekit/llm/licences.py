"""Licence detection: TF-IDF cosine of statements to templates, then inheritance down the folders."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.native import let
from pulsekit.plans.outputs import stage

_GNU = {"": "General", "L": "Lesser General", "A": "Affero General"}
#: Licences by SPDX name, with the names that notices call them by.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Unlicense": ["Unlicense"], "Zlib": ["zlib License"], "0BSD": ["Zero-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD License", "BSD-style license"],
    "Apache-1.1": ["Apache License, Version 1.1"], "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-1.1": ["Mozilla Public License, v. 1.1", "Mozilla Public License, version 1.1"], "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License, v. 1.0"], "EPL-2.0": ["Eclipse Public License, v. 2.0"],
    "CC0-1.0": ["CC0 1.0 license", "CC0 1.0 Universal license"],
}
#: How else licences are stated in a line or a header.
NOTICES = {
    "MIT": ["Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
                   """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information
        regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""],
    "MPL-2.0": ["This source code form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "MPL-1.1": ["""The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.mozilla.org/MPL/"""],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "Zlib": ["""This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
        1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product
        documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
        3. This notice may not be removed or altered from any source distribution."""],
}
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"
WORD = r"[^a-z0-9]+"
#: Every template has one of these; texts and lines without any state no licence.
SPEAKS = r"licen[cs]|copyright|spdx|permission|redistribut|public domain|creative commons|\bcc by\b|\bcc0\b|\b[al]?gpl"
#: Paragraphs that a header or licence inside a file may have.
PARAGRAPHS = 6
#: Statements of so many words are headers or licences; they outweigh short ones, such as names in their own text.
LONG = 30


def _gnu(kind: str, version: str) -> list[str]:
    """Names, titles and the standard header of a GNU licence."""
    name, what = f"GNU {_GNU[kind]} Public License", "library" if kind == "L" else "program"
    terms = f"either version {version} of the License, or (at your option) any later version."
    warranty = f"""This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
        See the {name} for more details. You should have received a copy of the {name} along with this {what}. If not, see <https://www.gnu.org/licenses/>."""
    grant = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
    return [f"{name}, version {version}", f"This work is licensed under the {name}, version {version}.", f"This {what} is licensed under the {name}, version {version}.",
            f"Licensed under the {name} v{version}", f"Licensed under the {kind}GPL, version {version}.", f"Licensed under the {kind}GPLv{version}", f"{kind}GPLv{version} license", f"{kind}GPL-{version} license",
            grant + terms, grant + f"version {version} of the License.", f"{grant}{terms} {warranty}", f"{grant}version {version} of the License. {warranty}"]


def licence_templates() -> list[tuple[str, str]]:
    """(licence, text) of every known statement: SPDX lines, names, standard headers and full texts.

    The full text of AGPL-3.0 is put together from that of GPL-3.0 to compare with, not to quote.
    """
    found = [(licence, text) for licence, texts in NOTICES.items() for text in texts]
    named = {licence: list(names) for licence, names in NAMES.items()}
    for kind, versions in (("", ("1.0", "2.0", "3.0")), ("L", ("2.0", "2.1", "3.0")), ("A", ("3.0",))):
        for version in versions:
            licence = f"{kind}GPL-{version}"
            found += [(licence, text) for said in {version, version.removesuffix(".0")} for text in _gnu(kind, said)]
            found += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("", "+", "-only", "-or-later")]
    found += [(f"{kind}GPL-{least}-or-later", text) for kind, least in (("", "1.0"), ("L", "2.0"))  # no version stands for any
              for text in (f"GNU {_GNU[kind]} Public License", f"Licensed under the GNU {_GNU[kind]} Public License.", f"Licensed under the {kind}GPL.", f"{kind}GPL license")]
    terms = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for short, long in terms.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
            licence, name = f"CC-{short}-{version}", f"Creative Commons {long} {version} {kind}"
            named[licence] = [f"CC {short} {version}", f"Creative Commons {long} {version} License", f"{name} License"]
            found += [(licence, f"Licensed under CC {short} {version}."), (licence, f"{name} Public License"),
                      (licence, f"This work is licensed under the {name} License. To view a copy of this license, visit http://creativecommons.org/licenses/{short.lower()}/{version}/")]
    for licence, names in named.items():
        found += [(licence, f"SPDX-License-Identifier: {licence}")]
        found += [(licence, text.format(name)) for name in names for text in ("{} license", "The {}", "Released under the {}.", "Licensed under the {}.", "This project is licensed under the {}.")]
    for path in sorted(package_files("pulsekit.llm").joinpath("licence_texts").iterdir(), key=lambda path: path.name):
        licence, text = path.name.removesuffix(".txt"), path.read_text(encoding="utf-8")
        found.append((licence, text))
        if len(text) < 2000:  # a short licence is also known by its grant
            found += [(licence, part) for part in re.split(r"\n\s*\n", text) if part.startswith("Permission ")]
    return [(licence, text) for licence, text in dict.fromkeys(found) if re.search(SPEAKS, text.lower())]


def template_weights(templates: list[tuple[str, str]]) -> tuple[list[str], dict[str, float], dict[str, list[tuple[int, float]]]]:
    """Licences in order, inverse document frequency of each word, and its weight in each template as a unit vector.

    Templates are numbered so that ``number % len(licences)`` is the licence.
    """
    counts = [(licence, Counter(w for w in re.split(WORD, text.lower()) if w)) for licence, text in templates]
    found_in = Counter(w for _, words in counts for w in words)
    idf = {w: math.log((1 + len(templates)) / n) for w, n in found_in.items()}
    licences, weights = sorted({licence for licence, _ in counts}), defaultdict(list)
    for k, (licence, words) in enumerate(counts):
        length = math.sqrt(sum((n * idf[w]) ** 2 for w, n in words.items()))
        for w, n in words.items():
            weights[w].append((k * len(licences) + licences.index(licence), n * idf[w] / length))
    return licences, idf, weights


def statements(text: str = "text") -> Column:
    """All that may state a licence in a text, as words between single spaces.

    These are its lines, runs of up to ``PARAGRAPHS`` paragraphs and the whole of it.  Lines
    without words, as in comment frames, part paragraphs.
    """
    lowered = F.regexp_replace(F.lower(text), r"[^a-z0-9\n]+", " ")
    joined = lambda part: F.trim(F.regexp_replace(part, r"[ \n]+", " "))
    speaking = lambda parts: F.filter(parts, lambda x: F.rlike(x, F.lit(SPEAKS)))
    runs = lambda parts: F.flatten(F.transform(parts, lambda _, i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(PARAGRAPHS), F.size(parts) - i)), lambda n: F.array_join(F.slice(parts, i + 1, n), " "))))
    paragraphs = lambda plain: let(F.transform(F.split(plain, r"\n *(?:\n *)+"), joined), runs)
    return let(lowered, lambda p: F.array_distinct(speaking(F.concat(F.transform(F.split(p, "\n"), joined), paragraphs(p), F.array(joined(p))))))


def nearest_templates(spark: SparkSession, said: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """(key, score, licence) of the template nearest to each statement (key, words).

    Words that no template has weigh the most.
    """
    licences, idf, weights = template_weights(templates)
    kind = pa.list_(pa.struct([("template", pa.int32()), ("weight", pa.float64())]))
    table = pa.table({"word": list(idf), "idf": list(idf.values()),
                      "found_in": pa.array([[{"template": t, "weight": x} for t, x in weights[w]] for w in idf], kind)})
    known = F.broadcast(spark.createDataFrame(table))  # as large as the templates, whatever the input
    counts = said.select("key", F.explode(F.split("words", " ")).alias("word")).groupBy("key", "word").agg(F.count("*").alias("n"))
    x = F.col("n") * F.coalesce("idf", F.lit(math.log(1 + len(templates))))
    own = F.array(F.struct(F.lit(-1).alias("template"), F.col("x").alias("weight")))  # gives the statement's own length
    parts = counts.join(known, "word", "left").withColumn("x", x).select("key", "x", F.explode(F.concat(own, F.coalesce("found_in", F.array()))).alias("of"))
    sums = parts.groupBy("key", "of.template").agg(F.sum(F.col("x") * F.col("of.weight")).alias("dot"))
    best = F.max(F.when(F.col("template") >= 0, F.struct("dot", (F.col("template") % len(licences)).alias("licence"))))
    found = sums.withColumn("dot", F.round("dot", 9)).groupBy("key").agg(best.alias("best"), F.max(F.when(F.col("template") < 0, F.sqrt("dot"))).alias("length"))
    name = F.element_at(F.array(*map(F.lit, licences)), F.col("best.licence") + 1)
    return found.where("best IS NOT NULL").select("key", F.least(F.lit(1.0), F.round(F.col("best.dot") / F.col("length"), 6)).alias("score"), name.alias("licence"))


def scan_licences(spark: SparkSession, files: DataFrame, least: float = 0.7, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of every file: path, licence, score, stated_in.

    ``files`` has path and text.  Lines, runs of paragraphs and whole texts are statements; the
    one nearest to a template, at a cosine of ``least`` or more, gives the file's own licence
    (headers and licence texts before short statements; ties: the later name).  Other files
    take that of the nearest folder above them that holds a licence file with one.
    ``stated_in`` is the file's path or that folder; all three are null where nothing is
    stated.  Null texts state nothing, null paths inherit nothing, and repeated paths are
    judged each.
    """
    folder, name = F.regexp_extract("path", r"(?s)^(.*?)/?([^/]*)$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    said = F.when(F.rlike("text", F.lit("(?i)" + SPEAKS.replace(" ", WORD))), statements())
    rows = stage(spark, files.select("path", folder.alias("folder"), name.alias("name"), said.alias("said"), F.monotonically_increasing_id().alias("row")), "licences")
    each = rows.select("row", F.explode("said").alias("words")).withColumn("key", F.md5("words"))
    scored = nearest_templates(spark, each.select("key", "words").dropDuplicates(["key"]), templates or licence_templates())
    scored = stage(spark, scored.where(F.col("score") >= least), "licences", "scored")  # equal statements are scored once
    own = F.max(F.struct((F.size(F.split("words", " ")) >= LONG).alias("long"), "score", "licence"))
    own = stage(spark, each.join(scored, "key").groupBy("row").agg(own.alias("own")).select("row", F.struct("own.score", "own.licence").alias("own")), "licences", "own")
    rows = rows.drop("said").join(own, "row", "left")
    stated = rows.where(F.col("own").isNotNull() & F.rlike("name", F.lit(LICENCE_FILE)))
    stated = stated.groupBy("folder").agg(F.max("own").alias("given")).withColumnRenamed("folder", "above")
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above"))))
    folders = rows.where("own IS NULL AND path IS NOT NULL").select("folder").distinct().select("folder", above.alias("up")).select("folder", "up.*")
    nearest = folders.join(stated, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "given")).alias("up"))
    given = stage(spark, nearest.select("folder", "up.above", "up.given"), "licences", "given")
    joined = rows.join(given, "folder", "left")
    own = F.col("own").isNotNull()
    taken = F.when(own, F.col("own")).otherwise(F.col("given"))
    return joined.select("path", taken["licence"].alias("licence"), taken["score"].alias("score"), F.when(own, F.col("path")).otherwise(F.col("above")).alias("stated_in"))
