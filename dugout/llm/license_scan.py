"""License scan: canonical digests of texts and lines, looked up among known licenses.

Texts are brought to a canonical form in which case, punctuation, white space, copyright lines and
equivalent spellings make no difference. A document's whole text and each of its lines are hashed
and joined with the digests of known license texts and notices.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.row_ids import with_ids, without_marks

#: Lines that differ from copy to copy of the same license.
OWNER_LINE = r"(?m)^[^\p{L}\n]*(?:copyright(?! (?:notice|holder|owner|law|interest))|\(c\)|©|all rights reserved)[^\n]*$"
#: Spellings that count as equal, applied after punctuation became spaces.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "sub license": "sublicense",
    "isation": "ization",
    "recognise": "recognize",
    "per cent": "percent",
    "https": "http",
}
#: Title lines under which the license texts usually stand.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License", "The zlib License", "The zlib/libpng License"],
    "Apache-2.0": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache License\nVersion 2.0, January 2004"],
    "GPL-2.0": ["GNU General Public License\nVersion 2, June 1991"],
    "GPL-3.0": ["GNU General Public License\nVersion 3, 29 June 2007"],
    "LGPL-3.0": ["GNU Lesser General Public License\nVersion 3, 29 June 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code\nCC0 1.0 Universal", "CC0 1.0 Universal"],
}
#: Advice on how to apply a license follows this line, and is often left out.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: Short names of licenses in notices.
NOTICE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICE_STARTS = [
    "{}",
    "SPDX-License-Identifier: {}",
    *(f"{start} under {the}{{}}"
      for start in ("Licensed", "Released", "Distributed", "Available", "This work is licensed", "This project is licensed",
                    "This software is licensed", "This file is licensed", "This document is licensed")
      for the in ("", "the ", "the terms of the ")),
]


def canonical(text: Column) -> Column:
    """The text without case, punctuation, copyright lines or variant spellings; lines remain."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), OWNER_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    for variant, common in SPELLINGS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(common))
    return plain


def _one_line(canonical_text: Column) -> Column:
    return F.trim(F.regexp_replace(canonical_text, r"\s+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text`` of the license texts and notices that come with the library.

    Each text is there with and without its title, and with and without advice after its terms.
    """
    folder = resources.files("dugout.llm") / "license_texts"
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    texts += [(name, text[: text.index(TERMS_END)] + TERMS_END) for name, text in texts if TERMS_END in text]
    rows = [(name, f"{title}\n\n{text}") for name, text in texts for title in TITLES.get(name, [])]
    rows += [(name, start.format(x)) for name, names in NOTICE_NAMES.items() for x in names for start in NOTICE_STARTS]
    return spark.createDataFrame(sorted(texts) + sorted(rows), "license string, text string")


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """``doc_id, license, notices`` for every row of ``documents(doc_id, text)``.

    ``license`` is the license whose text is the document's entire text, or null. ``notices`` lists,
    sorted, the licenses that an entire line names or quotes. ``licenses(license, text)`` holds the
    known texts, by default those that come with the library; where two licenses share a canonical
    text, the first by name counts. Null, empty and blank texts have no license. Rows that share a
    ``doc_id``, a null one too, share their findings. Other columns are ignored.
    """
    documents = with_ids(documents, "text")
    known = licenses if licenses is not None else known_licenses(documents.sparkSession)
    known = known.select("license", F.sha2(_one_line(canonical(F.col("text"))), 256).alias("digest"))
    known = known.filter(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("license").alias("license"))

    plain = documents.select("doc_id", canonical(F.col("text")).alias("plain"))
    units = F.concat(F.array(_one_line(F.col("plain"))), F.split("plain", "\n"))
    parts = plain.select("doc_id", F.posexplode(units).alias("nth", "part"))
    parts = parts.select("doc_id", (F.col("nth") == 0).alias("whole"), F.sha2(F.trim("part"), 256).alias("digest"))
    found = (
        parts.join(known, "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        )
    )
    none = F.array().cast("array<string>")
    rows = documents.select("doc_id").join(found, "doc_id", "left")
    return without_marks(rows.select("doc_id", "license", F.coalesce("notices", none).alias("notices")))
