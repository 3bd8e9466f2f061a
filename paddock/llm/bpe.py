"""Byte-pair encoding and decoding of whole texts, exact to the id.

A word's encoding is found by dynamic programming over its prefixes.  A suffix automaton of
the vocabulary, fed one character at a time, names all tokens that end at each position.
Exactly one of them can be the last token of the prefix: the one that is compatible with the
last token of the prefix before it, where two tokens are compatible if encoding their joined
text gives the same two tokens.  Following the stored tokens back from the end gives the ids.

Words repeat, so every Python worker remembers the ids of words and of white-space-delimited
chunks it has met, within a fixed number of entries.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from paddock.llm.common import col, kept_by_worker, text_steps

#: Words, chunks and token pairs remembered per worker; a full memory starts afresh.
REMEMBERED = 400_000
#: A chunk's last character stands this much higher inside the automaton: it ends a word.
_END = 256
#: Printable characters below U+0250: they are in composed form and lower-case one by one.
_PLAIN = re.compile("[!-~\xa1-ɏ]*").fullmatch


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones as they are, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class SuffixAutomaton:
    """All substrings of the vocabulary, with the tokens that end in each state."""

    def __init__(self, tokens: dict[str, int]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        for token in tokens:
            last = 0
            for letter in token:
                last = self._extend(last, letter)
        ends: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for token, number in tokens.items():
            state = 0
            for letter in token:
                state = self.next[state][letter]
            ends[state].append((len(token), number))
        #: Per state, its tokens and those of its suffixes, longest first.
        self.tokens: list[tuple[tuple[int, int], ...]] = [()] * len(ends)
        for state in sorted(range(1, len(ends)), key=self.length.__getitem__):
            own = tuple(sorted(ends[state], reverse=True))
            above = self.tokens[self.link[state]]
            self.tokens[state] = own + above if own else above

    def _copy(self, state: int, letter: str, source: int, length: int) -> int:
        """Split ``state`` so that its strings of up to ``length`` letters get a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(length)
        self.link.append(self.link[state])
        self.link[state] = copy
        while source >= 0 and self.next[source].get(letter) == state:
            self.next[source][letter] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, letter: str) -> int:
        known = self.next[last].get(letter)
        if known is not None:
            fits = self.length[known] == self.length[last] + 1
            return known if fits else self._copy(known, letter, last, self.length[last] + 1)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and letter not in self.next[last]:
            self.next[last][letter] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][letter]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._copy(known, letter, last, self.length[last] + 1)
        return new


class PrefixEncoder:
    """Encodes one word: the dynamic programme over its prefixes."""

    def __init__(self, spec: dict):
        model = spec["model"]
        suffix, letters = model["end_of_word_suffix"], byte_letters()

        def inner(token: str) -> str:
            """The token with one character per byte, the last one raised where it ends a word."""
            ends = token.endswith(suffix)
            plain = [letters[c] for c in (token.removesuffix(suffix) if ends else token)]
            return "".join(map(chr, plain[:-1])) + chr(plain[-1] + _END * ends)

        names = {token: inner(token) for token in model["vocab"]}
        self.text = {number: names[token] for token, number in model["vocab"].items()}
        self.ranks = {(names[a], names[b]): i for i, (a, b) in enumerate(map(_pair, model["merges"]))}
        self.automaton = SuffixAutomaton({names[token]: number for token, number in model["vocab"].items()})
        #: Token pairs that were tried, as one number each: left << 32 | right.
        self.pairs: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short text: always the pair of lowest rank, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their joined text is encoded."""
        if left < 0:
            fits = len(self._merged(self.text[right])) == 1
        else:
            fits = self._merged(self.text[left] + self.text[right]) == [self.text[left], self.text[right]]
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left << 32 | right] = fits
        return fits

    def encode(self, word: bytes) -> list[int]:
        """Ids of one pre-split word, given as its UTF-8 bytes."""
        text = word[:-1].decode("latin-1") + chr(word[-1] + _END)
        follow, link, length, tokens = (
            self.automaton.next,
            self.automaton.link,
            self.automaton.length,
            self.automaton.tokens,
        )
        pairs = self.pairs
        last = [-1]  # last[i]: the last token of the first i characters
        sizes = [0]
        state = matched = 0
        for at, letter in enumerate(text, 1):
            while letter not in follow[state]:
                state = link[state]
                matched = length[state]
            state = follow[state][letter]
            matched += 1
            for size, token in tokens[state]:
                if size > matched or (before := last[at - size]) is None:
                    continue
                fits = pairs.get(before << 32 | token)
                if self._compatible(before, token) if fits is None else fits:
                    last.append(token)
                    sizes.append(size)
                    break
            else:
                last.append(None)
                sizes.append(0)
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        return ids[::-1]


def _pair(merge: str | list[str]) -> tuple[str, str]:
    a, b = merge.split(" ") if isinstance(merge, str) else merge
    return a, b


class TextEncoder:
    """Whole texts to packed ids, for vocabularies whose words end in a suffix and drop white space.

    ``encode_word`` gives the ids of one pre-split word.  White space never reaches a token and
    nothing joins across it, so chunks between blanks are encoded once each and joined.
    """

    def __init__(self, spec: dict, encode_word: Callable[[bytes], list[int]]):
        self.encode_word = encode_word
        # Only the steps before the model are used, so the library need not hold the vocabulary a second time.
        steps = spec | {"added_tokens": [], "post_processor": None, "model": spec["model"] | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(steps))
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {"": b""}

    def _word(self, word: str, data: bytes) -> bytes:
        packed = array("I", self.encode_word(data)).tobytes()
        if len(word) <= 40:
            self.words[word] = packed
        return packed

    def _chunk(self, chunk: str) -> bytes:
        if _PLAIN(chunk) and not (self.specials and "<" in chunk and self.specials.search(chunk)):
            known = self.words
            words = self.split(chunk.lower())
            if words == [chunk]:
                words = [chunk]  # both memories then share one string
            return b"".join([known.get(w) or self._word(w, w.encode()) for w in words])
        out = []
        for i, part in enumerate(self.specials.split(chunk) if self.specials else [chunk]):
            if i % 2:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    out.append(array("I", self.encode_word(bytes(map(self.letters.__getitem__, word)))).tobytes())
        return b"".join(out)

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self.chunks) > REMEMBERED:
            self.chunks = {"": b""}
        if len(self.words) > REMEMBERED:
            self.words = {}
        chunks = text.replace("\n", " ").split(" ")
        known = self.chunks
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            pass
        out = []
        for chunk in chunks:
            packed = known.get(chunk)
            if packed is None:
                packed = self._chunk(chunk)
                if len(chunk) <= 60:
                    known[chunk] = packed
            out.append(packed)
        return b"".join(out)


def read_spec(path: str) -> str:
    """The tokenizer file's text; checked to describe a vocabulary this module can encode with."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    model = json.loads(text)["model"]
    if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
        raise ValueError(f"{path}: a BPE vocabulary with an end-of-word suffix is needed")
    return text


def _coders(spec: str, decode: bool) -> tuple[TextEncoder, Decoder | None]:
    """One encoder, and a decoder if asked for, per worker process; tasks that follow find its memory filled."""

    def build() -> tuple[TextEncoder, Decoder | None]:
        parsed = json.loads(spec)
        return TextEncoder(parsed, PrefixEncoder(parsed).encode), Decoder(parsed) if decode else None

    return kept_by_worker(("prefix encoder", spec, decode), build)


class Decoder:
    """Ids back to text: the vocabulary's tokens joined as the tokenizer file prescribes."""

    def __init__(self, spec: dict):
        if spec.get("decoder") is not None:
            raise ValueError("only vocabularies without a decoder of their own are supported")
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.tokens = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]

    def __call__(self, packed: bytes) -> bytes:
        """The decoded text in UTF-8: without a decoder, tokens stand apart by one space."""
        ids = array("I")
        ids.frombytes(packed)
        return b" ".join(map(self.tokens.__getitem__, ids))


def encode_texts(
    docs: DataFrame, tokenizer: str, text: str = "text", decode: bool = False, pack: Callable[[bytes], bytes] | None = None
) -> DataFrame:
    """``row`` (a struct of all columns but ``text``), ``ids`` and, if asked for, ``decoded`` per row.

    ``ids`` is binary: little-endian unsigned 32-bit token ids.  ``decoded`` is what decoding
    those ids gives.  ``tokenizer`` is a tokenizer file readable by the driver; its content
    travels with the tasks, whose size is that of the vocabulary.  ``pack`` turns each text's ids
    into another form in the same step, so that no second set of workers is needed for it.

    * Null and empty texts have no ids and decode to an empty text.
    * Special tokens written out in a text become their own ids, as in the tokenizers library.
    * Repeated rows stay.  An empty table gives an empty result.  Any column names may occur.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, to_text = _coders(spec.value, decode)
        for batch in text_steps(batches, "text"):
            ids = [to_ids(t or "") for t in batch.column("text").to_pylist()]
            columns = [batch.column("row"), pa.array(map(pack, ids) if pack else ids, pa.binary())]
            if to_text:
                columns.append(pa.array(map(to_text, ids), pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["row", "ids", "decoded"][: len(columns)])

    others = [col(c).alias(c) for c in docs.columns if c != text] or [F.lit(0).alias("none")]
    rows = docs.select(F.struct(*others).alias("row"), col(text).alias("text"))
    schema = T.StructType(
        [T.StructField("row", rows.schema["row"].dataType), T.StructField("ids", T.BinaryType())]
        + [T.StructField("decoded", T.StringType())] * decode
    )
    return rows.mapInArrow(encode, schema)
