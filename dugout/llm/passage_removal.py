"""Removal of passages that an earlier document has too, located with Aho-Corasick automata.

A passage is ``window`` consecutive words. Each holds a phrase of ``phrase`` words that its
content alone selects, so equal passages hold the same phrase. Phrases found in two documents or
more are recurring; each partition compiles the recurring phrases of its documents into automata
and streams the documents through them to locate every occurrence. Only passages around an
occurrence are then compared, by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dugout.llm import recurring, scan
from dugout.llm.packing import Packing, Sender, bucket_count
from dugout.llm.row_ids import with_ids, without_marks

_PASSAGES = Packing({"passage": "u8"}, {"doc": "i8", "at": "i4"})


def _phrase_keys(word: scan.Words, phrase: int, window: int) -> np.ndarray:
    """Hash of the phrase at each word; ``NO_KEY`` where the text ends or is too short."""
    keys = np.full(len(word.doc), scan.NO_KEY)
    whole = scan.window_hashes(word.hash, phrase)
    count = np.bincount(word.doc)
    fits = (word.doc[: len(whole)] == word.doc[phrase - 1 :]) & (count[word.doc[: len(whole)]] >= window)
    keys[: len(whole)][fits] = whole[fits]
    return keys


def _plain(text: np.ndarray) -> str:
    """A text's words with single spaces around them, one character per byte."""
    text = np.concatenate([[32], text, [32]]).astype(np.uint8)
    space = scan.is_space(text)
    text[space] = 32
    return text[~(space & np.append(False, space[:-1]))].tobytes().decode("latin-1")


def _located(part: scan.Texts, word: scan.Words, recurs: np.ndarray, phrase: int) -> np.ndarray:
    """Words at which a phrase begins that recurs anywhere in the slice's documents."""
    first = np.searchsorted(word.doc, np.arange(len(part.rows) + 1))
    plain, automaton = {}, ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in np.flatnonzero(recurs):
        doc = word.doc[at]
        if doc not in plain:
            text = _plain(part.data[part.offset[doc] : part.offset[doc + 1]])
            plain[doc] = text, np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
        text, space = plain[doc]
        nth = at - first[doc]
        automaton.add_word(text[space[nth] : space[nth + phrase] + 1])
    automaton.make_automaton()
    out = np.zeros(len(word.doc), bool)
    for doc, (text, space) in plain.items():
        ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
        out[first[doc] + np.searchsorted(space, ends) - phrase] = True
    return out


def remove_recurring_passages(documents: DataFrame, window: int = 50, phrase: int = 8) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``documents(doc_id, text)``.

    A word goes if any passage that covers it also starts in a document with a smaller
    ``doc_id``; passages are judged on the input texts. Words are runs without ASCII white space,
    compared as they are; ``kept_text`` joins the rest with single spaces. Null, empty and blank
    texts have no words; texts shorter than a passage stay whole. A null ``doc_id`` is the smallest.
    Repeated rows are one document; rows that share a ``doc_id`` but not their text stay whole. Other
    columns are ignored.
    """
    buckets = bucket_count(documents.sparkSession)
    texts = with_ids(documents, "text")

    def phrases(part: scan.Texts) -> tuple[np.ndarray, np.ndarray]:
        word = scan.words(part)
        keys = _phrase_keys(word, phrase, window)
        at = scan.anchors(keys, window - phrase + 1)
        return word.doc[at], keys[at]

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(_PASSAGES, buckets)
        for part in scan.texts(batches):
            listed = part.rows.column(2)
            if listed.null_count == len(listed):
                continue
            word = scan.words(part)
            keys = _phrase_keys(word, phrase, window)
            at = scan.anchors(keys, window - phrase + 1)
            recurs = np.zeros(len(keys), bool)
            recurs[at] = recurring.is_recurring(word.doc[at], keys[at], listed)
            found = np.flatnonzero(_located(part, word, recurs, phrase))
            near = scan.cover(np.maximum(found - window + phrase, 0), found + 1, len(keys))
            passage = scan.window_hashes(word.hash, window)
            near = np.flatnonzero(near[: len(passage)] & (word.doc[: len(passage)] == word.doc[window - 1 :]))
            if not len(near):
                continue
            least = scan.sliding(np.minimum, keys, window - phrase + 1)[near]
            new = np.append(True, (least[1:] != least[:-1]) | (near[1:] != near[:-1] + 1))
            begin = near[new]
            first = np.searchsorted(word.doc, word.doc[begin])
            yield from sender.add(
                (least >> np.uint64(1)).astype(np.int64), np.cumsum(new) - 1, {"passage": passage[near]},
                {"doc": part.rows.column(0).to_numpy()[word.doc[begin]], "at": begin - first},
            )
        yield from sender.flush()

    def compare(rows: pa.Table) -> pa.Table:
        got = _PASSAGES.unpack(rows)
        gone = recurring.repeats_of_earlier(got["doc"], got["passage"])
        gone = recurring.joined(got["doc"][gone], (got["at"] + got["nth"])[gone], window)
        return recurring.packed_ranges(*gone, buckets)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in scan.texts(batches):
            word = scan.words(part)
            count = np.bincount(word.doc, minlength=len(part.rows))
            gone = recurring.flags(part, np.cumsum(count) - count, len(word.doc))
            kept = ~gone
            data = np.append(part.data, np.uint8(32))
            data[scan.is_space(data)] = 32
            stays = scan.cover(word.start[kept], np.minimum(word.end[kept] + 1, part.offset[word.doc[kept] + 1]), len(data))
            left = np.concatenate([[0], np.cumsum(stays)])[part.offset]
            text = data[stays].tobytes().decode("latin-1")
            text = [text[a:b].rstrip(" ").encode("latin-1").decode() for a, b in zip(left, left[1:])]
            removed = np.bincount(word.doc[gone], minlength=len(part.rows))
            yield pa.RecordBatch.from_arrays(
                [part.rows.column(0), pa.array(count), pa.array(removed), pa.array(text, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    found = texts.join(recurring.recurring_anchors(texts, phrases), "doc_id", "left").mapInArrow(locate, _PASSAGES.schema)
    found = found.groupBy("bucket").applyInArrow(compare, recurring.RANGES)
    found = recurring.ranges_by_document(found)
    cut = recurring.with_ranges(texts, found, recurring.text_marks(texts)).mapInArrow(
        finish, "doc_id long, n_words long, n_removed long, kept_text string"
    )
    return without_marks(cut)
