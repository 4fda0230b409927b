"""Find license notices in documents and name the licenses.

Short overlapping windows slide over the word pairs of a text.  Each window
and each notice template has one MinHash value per band; a window that equals
a template in any band retrieves it.  A short wording counts as present when
all of its word pairs stand in order around the window, since one word can
make it another license.  A passage of a license text counts when three
quarters of its telling word pairs stand there, so changed words do not hide
it.  Windows are so short that a whole notice shares half of its pairs with
some window: twelve bands then miss it in one of four thousand cases at most,
longer notices far less often.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkrank.llm.repeats import keyed
from linkrank.sources.tables import read_table

BANDS = 12
#: Word pairs of a window, and from one window to the next.
WINDOW, STEP = 4, 2
#: Share of a passage's word pairs that must stand in a text.
CONTAINED = 0.75
#: Letters of both words from which a pair tells a passage from other prose.
TELLING = 9

#: License notices as their authors ask for them to be written, by SPDX name.
NOTICES = {
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "licensed under CC BY-SA 4.0",
    "CC0-1.0": "dedicated to the public domain under CC0 1.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "MIT": "released under the MIT License",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "reserved": "All rights reserved",
}

#: Other usual wordings, and passages that tell a license text from others.
#: Three words at least; a wording also covers longer ones that hold it.
WORDINGS = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3", "GNU AGPL v3", "under the AGPLv3", "licensed under AGPLv3",
                 "GNU Affero General Public License as published by the Free Software Foundation, either version 3"],
    "Apache-2.0": ["Apache License, Version 2", "Apache License 2.0", "Apache License v2", "Apache 2.0 License", "Apache Software License 2.0", "Apache Software License, Version 2.0", "under Apache 2.0", "under the Apache 2.0"],
    "BSD": ["Redistribution and use in source and binary forms", "under the BSD License", "under a BSD license"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License",
                     "contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "BSL-1.0": ["Boost Software License", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0", "creativecommons.org/licenses/by/4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "creativecommons.org/licenses/by-nc/4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Attribution-NonCommercial-NoDerivatives 4.0", "creativecommons.org/licenses/by-nc-nd/4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0", "creativecommons.org/licenses/by-nc-sa/4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Attribution-NoDerivatives 4.0", "creativecommons.org/licenses/by-nd/4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "creativecommons.org/licenses/by-sa/4.0"],
    "CC0-1.0": ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2", "Eclipse Public License v 2.0", "Eclipse Public License version 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2", "General Public License (GPL) version 2", "GNU GPL v2", "GNU GPL version 2", "under the GPLv2", "licensed under GPLv2",
                "GNU General Public License as published by the Free Software Foundation; either version 2", "GNU General Public License as published by the Free Software Foundation; version 2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3", "General Public License (GPL) version 3", "GNU GPL v3", "GNU GPL version 3", "under the GPLv3", "licensed under GPLv3",
                "GNU General Public License as published by the Free Software Foundation, either version 3", "GNU General Public License as published by the Free Software Foundation, version 3"],
    "ISC": ["under the ISC License", "with or without fee is hereby granted, provided that the above copyright notice"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1",
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3", "GNU LGPL v3", "under the LGPLv3", "licensed under LGPLv3",
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version 3"],
    "MIT": ["the MIT License", "an MIT license", "under MIT license", "MIT License Copyright", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "reserved": ["All rights are reserved", "Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados"],
}

#: Passages of license texts, long enough that no other license shares most of one.
PASSAGES = {
    "Apache-2.0": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the License.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying
        documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software,
        and to prepare derivative works of the Software""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "Unlicense": """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}


def _templates() -> dict[str, list[str]]:
    tags = {k: [f"SPDX-License-Identifier: {k}"] for k in WORDINGS if k not in ("BSD", "reserved")}
    return {k: [*([NOTICES[k]] if k in NOTICES else []), *WORDINGS[k], *tags.get(k, [])] for k in WORDINGS}


#: All templates by license; "BSD" and "reserved" are no SPDX names, the first leaves open how many clauses hold.
TEMPLATES = _templates()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once per row."""
    return F.transform(F.array(value), use)[0]


def word_pairs(text: Column) -> Column:
    """Hashes of neighbouring words, ASCII punctuation and case aside; empty below two words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F:-@\[-`{-\x7F]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def pairs(h: Column) -> Column:
        joined = F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b))
        return F.slice(joined, 1, F.greatest(F.size(h) - 1, F.lit(0)))

    return _let(hashes, pairs)


def least(pairs: Column, band: int) -> Column:
    """The pairs under the hash function of a band; a window's minimum is its band value."""
    return F.transform(pairs, lambda p: F.xxhash64(p, F.lit(band)))


def notice_table(spark: SparkSession, notices: dict[str, list[str]], passages: dict[str, str]) -> DataFrame:
    """All templates as rows (license, template, whole, reach, band, least).

    ``whole`` marks wordings, which must stand in a text as they are; ``reach``
    is the length in word pairs.  A passage is known by its telling pairs only.
    """

    def row(license: str, text: str, template: Column, whole: bool) -> Column:
        return F.struct(F.lit(license).alias("license"), template.alias("template"), F.lit(whole).alias("whole"), F.size(word_pairs(F.lit(text))).alias("reach"))

    def telling(passage: str) -> Column:
        words = re.findall("[a-z0-9]+", passage.lower())
        return F.array_distinct(F.flatten(F.array(*(word_pairs(F.lit(f"{a} {b}")) for a, b in zip(words, words[1:]) if len(a + b) >= TELLING))))

    rows = [row(k, v, word_pairs(F.lit(v)), True) for k, wordings in sorted(notices.items()) for v in wordings]
    rows += [row(k, v, telling(v), False) for k, v in sorted(passages.items())]
    table = spark.range(1).select(F.inline(F.array(*rows))).filter("size(template) > 0")
    values = F.array(*(F.array_min(least(F.col("template"), b)) for b in range(BANDS)))
    return table.select("*", F.posexplode(values).alias("band", "least"))


def retrieved(pairs: Column, known: Column, wanted: Column, reach: int) -> Column:
    """Windows whose band value is that of a notice: structs (band, least, around).

    A window can only have the value of a notice if it holds one of its pairs,
    so band values are worked out for windows that touch a ``known`` pair.
    ``wanted`` has the values of all notices by band.
    """

    def hits(p: Column) -> Column:
        return _let(F.array_intersect(p, known), lambda some: F.when(F.size(some) > 0, around(p, some)))

    def around(p: Column, some: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(p), F.lit(STEP)), lambda s: F.arrays_overlap(F.slice(p, s, WINDOW), some))

        def of_window(s: Column) -> Column:
            first = F.greatest(s - reach, F.lit(1))
            values = F.array(*(F.struct(F.lit(b).alias("band"), F.array_min(least(F.slice(p, s, WINDOW), b)).alias("least")) for b in range(BANDS)))
            found = F.filter(values, lambda v: F.array_contains(F.get(wanted, v["band"]), v["least"]))
            return F.transform(found, lambda v: F.struct(v["band"].alias("band"), v["least"].alias("least"), F.slice(p, first, 2 * reach + WINDOW).alias("around")))

        return F.flatten(F.transform(starts, of_window))

    return _let(pairs, hits)


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = TEMPLATES, passages: dict[str, str] = PASSAGES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the licenses whose notices stand in each text.

    Returns one row per input row: ``row`` (the input row as a struct) and
    ``licenses``, the sorted names, empty for null and empty texts.  Notices
    need two words or more; each may have several wordings.  ``passages`` are
    found with some of their words changed.  Rows that repeat an id and its text
    get the same names.
    """
    table = notice_table(docs.sparkSession, notices, passages)
    entries = table.collect()
    table = docs.sparkSession.createDataFrame(entries, table.schema)
    known = F.array(*map(F.lit, sorted({p for r in entries for p in r["template"]})))
    wanted = F.array(*(F.array(*map(F.lit, sorted({r["least"] for r in entries if r["band"] == b}))) for b in range(BANDS)))
    reach = max(r["reach"] for r in entries)

    docs = keyed(docs, id_col, text_col)
    texts = docs.select("key", word_pairs(F.col("text")).alias("pairs")).filter("size(pairs) > 0")
    hits = texts.select("key", F.explode(retrieved(F.col("pairs"), known, wanted, reach)).alias("hit")).select("key", "hit.*")
    inside = F.exists(F.sequence(F.lit(1), F.size("around")), lambda s: F.slice("around", s, F.size("template")) == F.col("template"))
    mostly = F.size(F.array_intersect("around", "template")) >= CONTAINED * F.size("template")
    found = hits.join(table, ["band", "least"]).filter(F.when(F.col("whole"), inside).otherwise(mostly)).groupBy("key").agg(F.sort_array(F.collect_set("license")).alias("licenses"))
    none = F.expr("CAST(array() AS array<string>)")
    return docs.select("key", "row").join(found, "key", "left").select("row", F.coalesce("licenses", none).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that stand in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_licenses(docs)
    return found.select("row.doc_id", "licenses")
