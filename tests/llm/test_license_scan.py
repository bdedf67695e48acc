"""License scan on small texts, some with odd rows."""

from importlib import resources

from pyspark.sql import functions as F

from dugout.llm.license_scan import known_licenses, scan_licenses
from tests.llm.corpora import frame


def test_whole_texts_and_notices(spark):
    mit = next(r.text for r in known_licenses(spark).collect() if r.license == "MIT" and len(r.text) > 500)
    changed = "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("\n", "\n  ").replace(",", " -- ")
    rows = [
        (1, mit),
        (2, changed),
        (3, mit + "and more"),
        (4, "Some text.\nReleased under the MIT Licence\nlicensed under cc by nc 4.0!\nReleased under the MIT license."),
        (5, "It was not Released under the MIT License."),
        (6, None),
        (7, " \n"),
        (None, "SPDX-License-Identifier: Apache-2.0"),
        (4, "Some text"),
        (8, "word " * 50_000 + "\nAvailable under the terms of the GNU GPL v3"),
    ]
    found = {(r.doc_id, r.license, tuple(r.notices)) for r in scan_licenses(frame(spark, rows)).collect()}
    assert found == {
        (1, "MIT", ()),
        (2, "MIT", ()),
        (3, None, ()),
        (4, None, ("CC-BY-NC-4.0", "MIT")),
        (5, None, ()),
        (6, None, ()),
        (7, None, ()),
        (8, None, ("GPL-3.0",)),
        (None, "Apache-2.0", ("Apache-2.0",)),
    }
    assert scan_licenses(frame(spark, rows)).count() == len(rows)
    assert scan_licenses(frame(spark, rows).filter(F.lit(False))).count() == 0


def test_given_licenses(spark):
    own = spark.createDataFrame([("Own", "Do what\nyou like."), ("Blank", ""), ("Null", None)], "license string, text string")
    found = scan_licenses(frame(spark, [(1, "do WHAT you like"), (2, "")]), own).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Own"), (2, None)}


def test_whole_files_with_their_titles(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (resources.files("dugout.llm") / "license_texts").iterdir()}
    owner = "Copyright (c) 2020 Some One\nAll rights reserved.\n"
    apache, terms_end = texts["Apache-2.0"], "END OF TERMS AND CONDITIONS"
    files = {
        "MIT": f"MIT License\n\n{owner}\n{texts['MIT']}",
        "ISC": f"ISC License\n\n{owner}\n{texts['ISC']}",
        "BSD-3-Clause": f"BSD 3-Clause License\n\n{owner}\n{texts['BSD-3-Clause']}",
        "Apache-2.0": f"   Apache License\n  Version 2.0, January 2004\n  https://www.apache.org/licenses/\n\n{apache}",
        "GPL-2.0": f"GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n{texts['GPL-2.0']}",
        "GPL-3.0": f"GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n{texts['GPL-3.0']}",
        "LGPL-3.0": f"GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n{texts['LGPL-3.0']}",
        "MPL-2.0": f"Mozilla Public License Version 2.0\n=====\n\n{texts['MPL-2.0']}",
        "CC0-1.0": f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{texts['CC0-1.0']}",
    }
    names = [*files, "Apache-2.0", "Apache-2.0"]
    rows = list(enumerate([*files.values(), apache, apache[: apache.index(terms_end)] + terms_end]))
    found = {r.doc_id: r.license for r in scan_licenses(frame(spark, rows)).collect()}
    assert found == dict(enumerate(names))
