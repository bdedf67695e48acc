"""Token ids of texts by byte-pair encoding in linear time, and texts of token ids.

Encoding finds the longest token at every position of a word with an Aho-Corasick automaton and
goes through the word from left to right. A token may follow another only if merging their joint
text would give just these two, which a table of merges tells without encoding it. Where no token
fits, the one before is taken back for a shorter one, and a position that failed once isn't tried
again. The ids are those of the merge rules, yet no merge is ever carried out.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dugout.llm import scan

#: Pieces of text, words and pairs of tokens whose outcome a worker keeps; a full table starts anew.
KNOWN = 300_000
#: The last symbol of a word is another symbol than the same byte before it; it is moved up by this.
WORD_END = 0x1000
#: Below this character, upper case, word classes and normal forms are the same in every Unicode version.
LATIN_END = "\u0250"
#: Normalizers and word splits that are done here for Latin text, as the library takes far longer.
LATIN_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
#: Tokens decoded at a time.
DECODE_TOKENS = 1 << 18


class Encoder:
    """Encodes as the tokenizers library does with the same file.

    The file must hold a byte-pair model whose merges follow the order of their ids, without a
    decoder and without tokens that reach over spaces; ``ValueError`` tells of any other.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        model, added = rules["model"], rules["added_tokens"]
        plain = all(
            not (x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"]) and not re.search(r"\s", x["content"])
            for x in added
        )
        if model["type"] != "BPE" or model["ignore_merges"] or rules["decoder"] or not plain:
            raise ValueError(f"{path} isn't a plain byte-pair model")
        suffix = model["end_of_word_suffix"] or ""
        self.marks_end = bool(suffix)
        vocabulary: dict[str, int] = model["vocab"]
        self.texts = {i: self._symbols(x, suffix) for x, i in vocabulary.items()}
        self.added = {x["content"]: x["id"] for x in added}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        last = -1
        for left, right in (x if isinstance(x, list) else x.split(" ") for x in model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            made = vocabulary[left.removesuffix(suffix) + right]
            if made <= max(last, *pair):
                raise ValueError(f"the merges of {path} don't follow the order of their ids")
            self.parts[made], self.merged[pair], last = pair, made, made

        ids = {x: i for i, x in self.texts.items()}
        self.size = [len(self.texts.get(i, "")) for i in range(max(self.texts) + 1)]
        #: The next shorter token that a token begins with.
        self.shorter = [-1] * len(self.size)
        for i, x in self.texts.items():
            self.shorter[i] = next((ids[x[:n]] for n in range(len(x) - 1, 0, -1) if x[:n] in ids), -1)
        self.automaton = ahocorasick.Automaton()
        for i, x in self.texts.items():
            self.automaton.add_word(x, (i, len(x) - 1))
        self.automaton.make_automaton()

        steps = (rules["normalizer"] or {}).get("normalizers", []) + (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.latin_words = None
        if [x["type"] for x in steps] == LATIN_STEPS and steps[3]["invert"] and not steps[4]["add_prefix_space"]:
            self.latin_words = regex.compile(steps[3]["pattern"]["Regex"])
        # Bytes that don't print stand for themselves moved up, in order.
        hidden = [*range(33), *range(127, 161), 173]
        self.byte_symbols = {x: 256 + i for i, x in enumerate(hidden)}

        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def _symbols(self, token: str, suffix: str) -> str:
        if not suffix or not token.endswith(suffix):
            return token
        token = token.removesuffix(suffix)
        return token[:-1] + chr(ord(token[-1]) + WORD_END)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges turn the joint text of both tokens into just these two.

        Undoes the merges next to the border from the latest on. If the two tokens that meet there
        merge earlier than the merge just undone, the border wouldn't have lasted.
        """
        next_merge = len(self.texts) + len(self.added)
        while True:
            if self.merged.get((left, right), next_merge) < next_merge:
                return False
            # Of two equal merges, the left one comes first.
            if left > right:
                if left not in self.parts:
                    return True
                next_merge, left = left, self.parts[left][1]
            else:
                if right not in self.parts:
                    return True
                next_merge, right = right + 1, self.parts[right][0]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, given in the symbols of the model."""
        if self.marks_end:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        size, shorter, fits = self.size, self.shorter, self.known_pairs
        whole = len(word)
        longest = [-1] * whole
        for end, (token, before) in self.automaton.iter(word):
            longest[end - before] = token
        found: list[int] = []
        failed = set()
        at, token, last = 0, longest[0], -1
        while True:
            while token >= 0:
                if at + size[token] not in failed:
                    if last < 0:
                        break
                    good = fits.get((last, token))
                    if good is None:
                        good = fits[last, token] = self.compatible(last, token)
                    if good:
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at += size[token]
                if at == whole:
                    break
                last, token = token, longest[at]
            elif found:
                failed.add(at)
                token = found.pop()
                at -= size[token]
                last = found[-1] if found else -1
            else:
                raise ValueError("the model has no token for a symbol")
        if len(fits) > KNOWN:
            fits.clear()
        return found

    def _words(self, text: str) -> list[str]:
        """The words of a text without spaces, in the symbols of the model."""
        if self.latin_words and max(text) < LATIN_END:
            words = self.latin_words.findall(text.lower())
            if text.isascii() and text.isprintable():
                return words
            return [x.encode().decode("latin-1").translate(self.byte_symbols) for x in words]
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _piece_ids(self, piece: str) -> bytes:
        """Ids of a text without spaces, as little-endian 32-bit integers."""
        out = []
        for part in self.split_added.split(piece) if self.added else [piece]:
            if part in self.added:
                out.append(array("i", [self.added[part]]).tobytes())
            elif part:
                for word in self._words(part):
                    ids = self.known_words.get(word)
                    if ids is None:
                        if len(self.known_words) > KNOWN:
                            self.known_words.clear()
                        ids = self.known_words[word] = array("i", self.word_ids(word)).tobytes()
                    out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; each distinct piece is encoded once."""
        pieces = text.replace("\n", " ").split(" ")
        known = self.known
        if len(known) > KNOWN:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._piece_ids(piece)
        return b"".join(map(known.__getitem__, pieces))


class Decoder:
    """The text of every id, one after the other, and where each begins."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        if tokenizer.decoder is not None:
            raise ValueError(f"{path} has a decoder of its own")
        named = {i: x for x, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        pieces = [f"{named[i]} ".encode() if i in named else b"" for i in range(max(named) + 1)]
        self.table = np.frombuffer(b"".join(pieces), np.uint8)
        self.offset = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """One text for each count, of that many consecutive ids. Ids without a token are left out."""
        ids = np.where((ids >= 0) & (ids < len(self.offset) - 1), ids, len(self.offset) - 1)
        offset = np.append(self.offset, self.offset[-1])
        length = offset[ids + 1] - offset[ids]
        total = np.concatenate([[0], np.cumsum(length)])
        data = np.empty(total[-1], np.uint8)
        for i in range(0, len(ids), DECODE_TOKENS):
            some = slice(i, i + DECODE_TOKENS)
            data[total[i] : total[min(i + DECODE_TOKENS, len(ids))]] = self.table[scan.spread(offset[ids[some]], length[some])]
        end = total[np.concatenate([[0], np.cumsum(counts)])]
        # Each token brings the space after it; the last one of a text goes.
        full = np.diff(end) > 0
        keep = np.ones(len(data), bool)
        keep[end[1:][full] - 1] = False
        end[1:] -= np.cumsum(full)
        return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(end.astype(np.int64)), pa.py_buffer(data[keep]))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept for the next task of the same worker."""
    return Encoder(path)


@lru_cache(maxsize=1)
def decoder(path: str) -> Decoder:
    """The decoder of a file, kept likewise."""
    return Decoder(path)


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``documents(doc_id, text)``.

    ``tokenizer`` is a file of the tokenizers library that all executors can read (see ``Encoder``);
    no special tokens are added, but those that stand in a text are found. A null or empty text has
    no ids. Rows are encoded one by one, so null and repeated ids stay as they are. Other columns
    are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for part in scan.texts(batches):
            found = [known.encode(x) if x else b"" for x in part.rows.column(1).to_pylist()]
            offset = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offset), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([part.rows.column(0), ids], names=["doc_id", "ids"])

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` of every row of ``encoded(doc_id, ids)``.

    Looks up each id's bytes in one table by offset. Null ids, alone or in a list, give no text.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = decoder(tokenizer)
        for batch in batches:
            total = np.cumsum(np.asarray(batch.column(1).value_lengths().fill_null(0)), dtype=np.int64)
            at = 0
            while at < len(batch):
                # Rows of DECODE_TOKENS at most, or one longer row.
                before = total[at - 1] if at else 0
                upto = max(at + 1, int(np.searchsorted(total, before + DECODE_TOKENS, "right")))
                rows, ids = batch.slice(at, upto - at), batch.column(1).slice(at, upto - at)
                counts = np.diff(total[at:upto], prepend=before)
                texts = known.decode(np.asarray(ids.flatten().fill_null(-1)), counts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), ids, texts.cast(pa.string())], names=["doc_id", "ids", "text"]
                )
                at = upto

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
