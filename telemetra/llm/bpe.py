"""Byte-pair encoding of whole texts as a stream, and the way back.

A merge list in training order has this property: a row of tokens is the
encoding of its text exactly if every two neighbours are the encoding of theirs.
So the encoding of each prefix of a word ends in one token that fits the last
token of a shorter prefix.  The transducer keeps that token for the prefixes that
a coming token can still start from.  Once the encodings of all of these begin
with the same tokens, those are stable and leave.  No decision reaches
further back than ``lookahead`` symbols (the number of merges times the longest
token), so a word of any length takes constant memory; in practice a few tokens
are open at a time.

The vocabulary file is in the format of the ``tokenizers`` library: byte-level
symbols, a mark on each word's last symbol, and texts in lower case and
without white space.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from telemetra.llm.texts import slices
from telemetra.session import ship_package

#: Words, and pairs of tokens, that each worker keeps once worked out; the longest such word.
KEPT, KEPT_CHARS = 400_000, 40


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, get the
    characters from U+0100.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    rest = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in own else next(rest) for b in range(256)]


class Vocabulary:
    """A vocabulary with its merges, and the encodings that were worked out before."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.end = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.ids)
        self.lookahead = len(merges) * self.longest
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        split = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(split)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = dict(enumerate(byte_symbols()))
        self.fitting: dict[tuple[str | None, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a short row of symbols, the earliest merge first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, sys.maxsize), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == sys.maxsize:
                break
            symbols[at:at + 2] = ["".join(symbols[at:at + 2])]
        return symbols

    def _fits(self, before: str | None, token: str) -> bool:
        """Whether two tokens (or one alone) are the encoding of their text."""
        found = self.fitting.get((before, token))
        if found is None:
            plain = token.removesuffix(self.end)
            symbols = [*(before or ""), *plain[:-1], plain[-1] + token[len(plain):]]
            found = self._merged(symbols) == ([token] if before is None else [before, token])
            if len(self.fitting) >= KEPT:
                self.fitting.clear()
            self.fitting[before, token] = found
        return found

    def word_tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of a word whose symbols come one by one, each token once it is stable."""
        text, last = "", [None]  # open symbols; the last token of the encoding up to each place
        symbols = iter(symbols)
        coming = next(symbols, None)
        while coming is not None:
            text, coming = text + coming, next(symbols, None)
            at, mark = len(text), self.end if coming is None else ""
            for start in range(max(0, at - self.longest), at):
                token = text[start:] + mark
                if token in self.ids and self._fits(last[start], token):
                    break
            last.append(token)
            if coming is None or at % (4 * self.longest) == 0:
                # A coming token starts at one of the last places: what all of them share is stable.
                places = {at} if coming is None else set(range(at - self.longest, at + 1))
                while len(places) > 1:
                    place = max(places)
                    places.remove(place)
                    places.add(place - len(last[place]))
                place = stable = places.pop()
                out = []
                while place > 0:
                    out.append(last[place])
                    place -= len(last[place].removesuffix(self.end))
                yield from reversed(out)
                text, last = text[stable:], last[stable:]

    def _word_ids(self, word: str) -> bytes:
        symbols = map(self.symbols.__getitem__, word.encode())
        ids = b"".join(self.ids[token].to_bytes(4, "little") for token in self.word_tokens(symbols))
        if len(word) <= KEPT_CHARS:
            if len(self.known) >= KEPT:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for i, part in enumerate(self.special_split.split(text)):
            if i % 2:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            part = unicodedata.normalize("NFC", part)
            # Characters are lowered one by one: the form of a final sigma plays no part.
            part = part.lower() if "Σ" not in part else "".join(map(str.lower, part))
            known = self.known
            out += [known.get(word) or self._word_ids(word) for word in self.word.findall(part)]
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' own strings with a space between, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def readable(self, ids: Iterable[int]) -> Iterator[str]:
        """Plain text piece by piece: words with a space behind, bytes held until a character is whole."""
        values = {symbol: byte for byte, symbol in self.symbols.items()}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for token in map(self.tokens.__getitem__, ids):
            if token in self.special:
                yield state.decode(b"", True) + token
                state.reset()
                continue
            plain = token.removesuffix(self.end)
            done = len(plain) < len(token)
            yield state.decode(bytes(map(values.__getitem__, plain)), done) + " " * done
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(json.loads(definition))


def _encode(definition, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = vocabulary.encode(text or "")
                numbers = memoryview(ids).cast("I")
                decoded = vocabulary.decode(numbers)
                rows.append((len(numbers), hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest(), numbers.tolist() if with_ids else None))
            counts, digests, decoded, ids = zip(*rows)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def encode_documents(documents: DataFrame, vocabulary_path: str, with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.
    ``vocabulary_path`` is a file on the driver.  Returns one row per input row:
    ``doc_id, n_tokens``, digests of the ids (``ids_sha256``, as little-endian
    unsigned 32-bit integers) and of the decoded text (``decoded_sha256``), and
    the ``ids`` themselves if asked for.  A null text is empty and has no tokens.
    The strings of special tokens in a text become those tokens.
    """
    ship_package(documents.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        _encode(definition, with_ids), schema)
