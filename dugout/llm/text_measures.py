"""Counts over whole texts that quality rules and quality models build on."""

from __future__ import annotations

import numpy as np

from dugout.llm import scan

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8


def _flags(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_IS_SYMBOL = _flags(SYMBOLS)


def per_text(part: scan.Texts, flagged: np.ndarray) -> np.ndarray:
    """How many bytes of each text have a flag."""
    total = np.concatenate([[0], np.cumsum(flagged)])
    return np.diff(total[part.offset])


def again(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within their texts: is it equal to an earlier one, and does it occur twice or more."""
    own = scan.mix(key ^ scan.mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    later, twice = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return later, twice


def lines(part: scan.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each line that has a word; lines end at line feeds only."""
    feed = np.flatnonzero(part.data == 10)
    end = np.concatenate([feed, part.offset[1:]])
    start = np.concatenate([part.offset[:-1], feed + 1])
    doc = np.searchsorted(part.offset, feed, "right") - 1
    doc_end = np.concatenate([doc, np.arange(len(part.rows))])
    doc_start = np.concatenate([np.arange(len(part.rows)), doc])
    end = end[np.lexsort((end, doc_end))]
    order = np.lexsort((start, doc_start))
    start, doc = start[order], doc_start[order]
    solid = np.concatenate([[0], np.cumsum(~scan.is_space(part.data))])
    full = solid[end] > solid[start]
    return doc[full], scan.range_hashes(scan.byte_values(part.data), start[full], end[full])


def measures(part: scan.Texts, word: scan.Words) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated runs.

    A run of ``REPEAT_WORDS`` words is repeated if the text has it twice or more, and then all
    of its words count, in its first place too. A line counts when an earlier one equals it.
    """
    n = len(part.rows)
    line_doc, line = lines(part)
    later, _ = again(line_doc, line)
    run = scan.window_hashes(word.hash, REPEAT_WORDS)
    at = np.flatnonzero(word.doc[: len(run)] == word.doc[REPEAT_WORDS - 1 :]) if len(run) else np.empty(0, np.int64)
    _, twice = again(word.doc[at], run[at])
    repeated = scan.cover(at[twice], at[twice] + REPEAT_WORDS, len(word.doc))
    return {
        "n_words": np.bincount(word.doc, minlength=n),
        "word_chars": per_text(part, ~scan.is_space(part.data) & ((part.data & 0xC0) != 0x80)),
        "n_symbols": per_text(part, _IS_SYMBOL[part.data]),
        "n_dup_lines": np.bincount(line_doc[later], minlength=n),
        "n_repeat_words": np.bincount(word.doc[repeated], minlength=n),
    }
