"""Small corpora made up for the tests: invented words, copied passages and odd rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Clashing column names that operators must ignore.
SCHEMA = "doc_id long, text string, lang string, source string, bucket int, size string, `set` long, keys string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def corpus(seed: int, documents: int = 60, vocabulary: int = 400) -> list[tuple[int | None, str | None]]:
    """Texts that share passages, copy each other wholly or nearly, and a few odd ones."""
    rng = random.Random(seed)
    alphabet = "abcdeéñßü漢🙂\u00a0"
    known = ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(vocabulary)]
    passages = [rng.choices(known, k=n) for n in (30, 49, 50, 51, 70, 120)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(documents):
        if i > 10 and rng.random() < 0.3:
            own = words(rng.choice([x for _, x in rows if x]))
            if rng.random() < 0.6 and own:
                own[rng.randrange(len(own))] = "changed"
        else:
            own = rng.choices(known, k=rng.randint(0, 150))
            for _ in range(rng.randint(0, 2)):
                at = rng.randint(0, len(own))
                own[at:at] = rng.choice(passages)
        text = "".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in own)
        rows.append((i * 7 % documents * 3, text))
    repeated = "again and " * 60
    odd = [None, "", " \n\t ", "one", "four words of text", repeated, "x" * 120, "ab " * 3000, "\x00\x1f odd", repeated.upper()]
    return rows + [(1000 + i, x) for i, x in enumerate(odd)]


def frame(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    full = [(i, x, "en" if i is None or i % 2 else None, None, 1, "s", 2, "k") for i, x in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)
