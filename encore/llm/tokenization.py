"""Encode and decode documents with a byte-pair encoding, run as an automaton.

Each merge rule ``u v -> uv`` is a gadget in an automaton over tokens: wherever
arcs ``u`` and ``v`` follow each other, it adds an arc ``uv`` and closes ``v``
behind ``u``.  After all rules exactly one path spells a given word, and its arc
labels are the word's tokens.  So encoding follows table entries from left to
right instead of searching for merges, and decoding emits the labels.

A state is the token that led to it.  Compiling the rules in order records when
each token is absorbed by a longer one, which tells for any two tokens whether a
rule closed the second behind the first.  That answer is looked up once for each
pair that occurs in a text and then kept in the transition table.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from encore.sources.tables import read_table

WORD_END = "</w>"
_END = "\n"
#: The words of a text in lower case: contractions, letters, single digits, and
#: runs of other characters.  Unicode white space separates them.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d|"
_WORDS = regex.compile(_ENDINGS + r"\p{L}+|\p{N}|[^" + _SPACE + r"\p{L}\p{N}]+")
_ASCII_WORDS = re.compile(_ENDINGS + r"[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
#: A longer text is split into words piece by piece, cut at spaces.
_PIECE = 1 << 20
#: Words remembered by a task before it starts anew, which bounds its memory.
_REMEMBERED = 400_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in token labels: visible Latin-1
    characters stand for themselves, the others for letters from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


_LETTERS = _byte_letters()
_TO_LETTERS = {i: c for i, c in enumerate(_LETTERS) if chr(i) != c}


class TokenAutomaton(dict):
    """The compiled rules.  As a dict: each word met so far, by its number."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        super().__init__()
        self.special = special
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.labels = [""] * size
        for label, token in [*vocabulary.items(), *special.items()]:
            self.labels[token] = label
        self.size = size
        self.rules: dict[int, int] = {}
        # The first parts of each token, outermost first, and its end parts, each
        # with the rank of the rule that absorbs it into the part before.
        never = len(merges)
        self.firsts: list[tuple[tuple[int, int], ...]] = [((t, never),) for t in range(size)]
        self.lasts: list[tuple[tuple[int, int], ...]] = [((t * size, never),) for t in range(size)]
        made = {t for label, t in vocabulary.items() if len(label.removesuffix(WORD_END)) == 1}
        for rank, (left, right) in enumerate(merges):
            x, y, token = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.rules[x * size + y] = rank
            if token not in made:
                made.add(token)
                self.firsts[token] += ((x, rank), *self.firsts[x][1:])
                self.lasts[token] += ((y * size, rank), *self.lasts[y][1:])
        # Spelling table: token of each label, -1 for the beginning of a longer one.
        # One character marks the end of a word.
        self.spelling: dict[str, int] = {}
        for label, token in vocabulary.items():
            if token in made:
                label = label.replace(WORD_END, _END)
                self.spelling[label] = token
                for end in range(1, len(label)):
                    self.spelling.setdefault(label[:end], -1)
        self.forget()

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def __reduce__(self):
        return _restored, ({k: v for k, v in self.__dict__.items() if k not in ("flat", "starts", "arcs")},)

    def forget(self) -> None:
        """Empty the tables of known words and transitions."""
        self.clear()
        self.arcs: dict[int, bool] = {}
        self.flat: list[int] = []
        self.starts: list[int] = [0]

    def follows(self, left: int, right: int) -> bool:
        """Whether the arc ``right`` is open behind ``left``.

        It is closed if a rule joins an end part of ``left`` and a first part of
        ``right`` before either is absorbed into the next longer part.  If one rule
        does both, the pair further left comes first.
        """
        rules = self.rules
        for x, until_left in self.lasts[left]:
            for y, until_right in self.firsts[right]:
                rank = rules.get(x + y)
                if rank is not None and rank < until_left and rank <= until_right:
                    return False
        return True

    def _arcs_from(self, word: str, start: int) -> list[tuple[int, int]]:
        """(token, end) of every label spelled at ``start``, the longest last."""
        found, get = [], self.spelling.get
        for end in range(start + 1, len(word) + 1):
            token = get(word[start:end])
            if token is None:
                break
            if token >= 0:
                found.append((token, end))
        return found

    def path(self, word: str) -> list[int]:
        """The tokens of a word given in byte letters.

        Tries long labels first.  Only one path leads to each place in the word,
        so a place from which no arc goes on is never entered again.
        """
        word += _END
        tokens, ends, closed = [], [0], set()
        choices = [self._arcs_from(word, 0)]
        while ends[-1] < len(word):
            if not choices[-1]:
                choices.pop()
                closed.add(ends.pop())
                tokens.pop()
                continue
            token, end = choices[-1].pop()
            if end in closed:
                continue
            if tokens:
                arc = tokens[-1] * self.size + token
                is_open = self.arcs.get(arc)
                if is_open is None:
                    is_open = self.arcs[arc] = self.follows(tokens[-1], token)
                if not is_open:
                    continue
            tokens.append(token)
            ends.append(end)
            choices.append(self._arcs_from(word, end) if end < len(word) else [])
        return tokens

    def __missing__(self, word: str) -> int:
        if word in self.special:
            tokens = [self.special[word]]
        else:
            tokens = self.path(word.encode("utf-8").decode("latin-1").translate(_TO_LETTERS))
        self[word] = number = len(self.starts) - 1
        self.flat.extend(tokens)
        self.starts.append(len(self.flat))
        return number

    def word_numbers(self, text: str) -> np.ndarray:
        """The numbers of a text's words, in order."""
        found = []
        marks = [text]
        if any(s in text for s in self.special):
            marks = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        for i, part in enumerate(marks):
            if i % 2:
                found.append(np.array([self[part]], np.int64))
                continue
            at = 0
            while at < len(part):
                cut = part.find(" ", at + _PIECE) if len(part) - at > _PIECE else -1
                piece, at = (part[at:], len(part)) if cut < 0 else (part[at:cut], cut)
                if piece.isascii():
                    words = _ASCII_WORDS.findall(piece.lower())
                else:
                    # Letter by letter: a final sigma is lowered as any other.
                    words = _WORDS.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
                found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the texts, and where each text's tokens start and end."""
        if len(self) > _REMEMBERED:
            self.forget()
        numbers = [self.word_numbers(t or "") for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(n) for n in numbers])]).astype(np.int64)
        words = np.concatenate(numbers) if numbers else np.empty(0, np.int64)
        starts, flat = np.array(self.starts, np.int64), np.array(self.flat, np.int32)
        sizes = starts[words + 1] - starts[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        tokens = flat[np.arange(ends[-1]) + np.repeat(starts[words] - ends[:-1], sizes)]
        return tokens, ends[bounds]


def _restored(state: dict) -> TokenAutomaton:
    automaton = TokenAutomaton.__new__(TokenAutomaton)
    automaton.__dict__.update(state)
    automaton.forget()
    return automaton


def encode_documents(docs: DataFrame, automaton: TokenAutomaton) -> DataFrame:
    """``docs`` with ``tokens``, the token ids of the whole ``text``.

    NULL and empty texts have no tokens.  A column ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    docs = docs.drop("tokens")
    at = [c.lower() for c in docs.columns].index("text")

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for part in parts:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(part.column(at)), 0).to_numpy(zero_copy_only=False))
            row = 0
            while row < len(part):
                # About 2 MB of text at a time.
                stop = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + (1 << 21), "right")))
                rows = part.slice(row, stop - row)
                tokens, bounds = automaton.encode(rows.column(at).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "tokens"])
                row = stop

    return docs.mapInArrow(encode, StructType([*docs.schema.fields]).add("tokens", ArrayType(IntegerType())))


def decode_documents(encoded: DataFrame, automaton: TokenAutomaton) -> DataFrame:
    """``encoded`` with ``decoded``: the labels of ``tokens``, joined by spaces.

    NULL tokens give a NULL.  A column ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(automaton.labels)
    encoded = encoded.drop("decoded")
    at = [c.lower() for c in encoded.columns].index("tokens")

    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(shared.value)
        for part in parts:
            for row in range(0, len(part), 512):
                rows = part.slice(row, 512)
                lists = rows.column(at)
                starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
                named = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), labels.take(lists.flatten()))
                text = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), pc.binary_join(named, " "))
                yield pa.RecordBatch.from_arrays([*rows.columns, text], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields]).add("decoded", StringType()))


def word_automaton(folder: str | None = None) -> TokenAutomaton:
    """The lower-case word tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return TokenAutomaton.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def tokenization_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the token ids and of
    the text decoded from them."""
    automaton = word_automaton()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, automaton).select("doc_id", "tokens"), automaton)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return both.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
