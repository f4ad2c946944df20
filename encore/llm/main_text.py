"""Extract the main text of web pages with a recurrent labeller of their blocks.

A page becomes the sequence of its leaf blocks: paragraphs, headings, list items and
other stretches of text without a block element inside.  Each block has a vector of
its tag path (the names, classes and ids around it), of its hashed words, and of a few
measures such as the share of linked text.  A bidirectional LSTM reads the sequence, so
that every block is judged by all blocks before and after it, and labels it as main
text or not.

``train_labeller`` learns from made-up pages whose labels are known: ``PageMaker`` puts
random text into random layouts, with menus, notices, adverts, forms, sidebars and
comments around and inside the main text.  The same seed gives the same network.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.llm.frames import unused
from encore.llm.textarrays import span_hashes, words
from encore.sources.tables import read_table

PATH_SIZE, WORD_SIZE, MEASURES = 4096, 1024, 6
UNITS = 20
#: Blocks that one step of the network may hold, padding included.
_BATCH_BLOCKS = 4096

# HTML's elements without an end tag, those whose content is no text of the page, and
# those that stand within a line.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head iframe noembed noframes script style svg template title".split())
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same kind, and where the search for it stops.
_ENDS_LIKE = {"li": "ul ol", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    path: tuple[int, ...]
    linked: int


def _feature(name: str) -> int:
    # With this factor no two of the usual tags and names below share a number.
    return (zlib.crc32(name.encode()) * 131 >> 16) % PATH_SIZE


def _own_features(tag: str, attributes: str) -> set[int]:
    found = {_feature("<" + tag)}
    for names in _NAMES.findall(attributes):
        for part in _NAME_PART.findall("".join(names)):
            found.add(_feature("." + part.lower().removesuffix("s")))
    return found


def leaf_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space single.

    Reads whatever there is: missing end tags, text outside elements, a cut-off end."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[int, ...]]] = []
    n_open: dict[str, int] = {}
    held: list[str] = []
    path: tuple[int, ...] = ()
    linked = hidden = place = 0

    def close(upto: int) -> None:
        nonlocal hidden
        while len(stack) > upto:
            name = stack.pop()[0]
            n_open[name] -= 1
            hidden -= name in _HIDDEN

    def last(name: str, until: tuple[str, ...] = ()) -> int:
        """Place of the innermost open element of this name, or -1."""
        if n_open.get(name):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    return i
                if stack[i][0] in until:
                    break
        return -1

    def finish() -> None:
        nonlocal held, linked
        text = " ".join(html.unescape("".join(held)).split()) if held else ""
        if text:
            blocks.append(Block(text, path, linked))
        held, linked = [], 0

    while place < len(page):
        tag = _TAG.search(page, place)
        stop = tag.start() if tag else len(page)
        if stop > place and not hidden:
            text = page[place:stop]
            if not held or not path:
                path = stack[-1][1] if stack else ()
            held.append(text)
            if n_open.get("a"):
                linked += len(text)
        if not tag:
            break
        place = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            held.append(" ")
            continue
        if name not in _INLINE:
            finish()
        if tag[1]:
            at = last(name)
            if at >= 0:
                close(at)
            continue
        if name in _VOID:
            continue
        if name not in _INLINE:
            at = last("p")
            if at >= 0:
                close(at)
        if name in _ENDS_LIKE:
            at = last(name, tuple(_ENDS_LIKE[name].split()))
            if at >= 0:
                close(at)
        around = stack[-1][1] if stack else ()
        own = _own_features(name, tag[3])
        stack.append((name, around if own.issubset(around) else around + tuple(own.difference(around))))
        n_open[name] = n_open.get(name, 0) + 1
        hidden += name in _HIDDEN
        if name in _RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, place)
            place = end.start() if end else len(page)
    finish()
    return blocks


class Vectors(NamedTuple):
    """Of a sequence of blocks: each path feature's block and number, and one row of
    hashed words and measures for each block."""

    rows: np.ndarray
    features: np.ndarray
    others: np.ndarray


def joined(parts: list[Vectors]) -> Vectors:
    before = np.cumsum([0, *(len(p.others) for p in parts[:-1])])
    return Vectors(np.concatenate([p.rows + n for p, n in zip(parts, before, strict=True)]), np.concatenate([p.features for p in parts]), np.concatenate([p.others for p in parts]))


def block_vectors(blocks: list[Block]) -> Vectors:
    found = np.zeros((len(blocks), WORD_SIZE + MEASURES), np.float32)
    rows = np.repeat(np.arange(len(blocks)), [len(b.path) for b in blocks])
    features = np.fromiter((f for b in blocks for f in b.path), np.int64, len(rows))
    if not blocks:
        return Vectors(rows, features, found)
    encoded = [b.text.encode("utf-8", "replace") for b in blocks]
    sizes = np.array([len(t) for t in encoded])
    data, bounds = np.frombuffer(b"".join(encoded), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
    starts, ends, first = words(data, bounds)
    n_words = np.maximum(np.diff(first), 1)
    at = np.repeat(np.arange(len(blocks)), np.diff(first)) * WORD_SIZE + (span_hashes(data, starts, ends) % np.uint64(WORD_SIZE)).astype(np.int64)
    counts = np.bincount(at, minlength=len(blocks) * WORD_SIZE).reshape(len(blocks), WORD_SIZE)
    found[:, :-MEASURES] = counts / np.maximum(np.sqrt((counts.astype(np.float64) ** 2).sum(axis=1)), 1)[:, None]
    marks = np.add.reduceat(np.isin(data, np.frombuffer(b".,;:!?", np.uint8)).astype(np.float64), bounds[:-1])
    linked = np.array([b.linked for b in blocks]) / np.maximum(sizes, 1)
    found[:, -MEASURES:] = np.stack([np.log1p(n_words) / 4, n_words < 4, np.minimum(linked, 1), np.minimum(marks / n_words, 1), n_words > 12, np.ones(len(blocks))], axis=1)
    return Vectors(rows, features, found)


class BlockLabeller:
    """A bidirectional LSTM with one output; the first axis of its weights is the direction."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.weights = {
            # Features never seen in training keep their zeros and change nothing.
            "path": np.zeros((2, PATH_SIZE, 4 * UNITS), np.float32),
            "input": np.zeros((2, WORD_SIZE + MEASURES, 4 * UNITS), np.float32),
            "state": (rng.standard_normal((2, UNITS, 4 * UNITS)) / np.sqrt(UNITS)).astype(np.float32),
            "output": (rng.standard_normal((2, UNITS)) / np.sqrt(UNITS)).astype(np.float32),
            "offset": np.zeros(1, np.float32),
        }
        # Start with cells that remember, and with differing inputs to them.
        self.weights["input"][:, -1, UNITS : 2 * UNITS] = 1
        self.weights["input"][:, -1, 3 * UNITS :] = rng.standard_normal((2, UNITS)) / 2

    @staticmethod
    def _reading(lengths: np.ndarray, longest: int) -> np.ndarray:
        """For both directions and each sequence the places in reading order."""
        steps = np.broadcast_to(np.arange(longest), (len(lengths), longest))
        return np.stack([steps, np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)])

    def _forward(self, blocks: Vectors, lengths: np.ndarray, keep: bool) -> tuple[np.ndarray, dict]:
        """Scores (sequence, place) of padded sequences."""
        w, longest, n = self.weights, int(lengths.max()), len(lengths)
        places = np.minimum(np.concatenate([[0], np.cumsum(lengths)[:-1]])[:, None] + self._reading(lengths, longest), len(blocks.others) - 1)
        used, columns = np.unique(blocks.features, return_inverse=True)
        paths = np.zeros((len(blocks.others), len(used)), np.float32)
        paths[blocks.rows, columns] = 1
        gates = (paths @ w["path"][:, used] + blocks.others @ w["input"])[np.arange(2)[:, None, None], places]
        hidden, cell = np.zeros((2, n, UNITS), np.float32), np.zeros((2, n, UNITS), np.float32)
        states, kept = np.empty((longest, 2, n, UNITS), np.float32), []
        for t in range(longest):
            z = gates[:, :, t] + hidden @ w["state"]
            s = 1 / (1 + np.exp(-np.clip(z[..., : 3 * UNITS], -30, 30)))
            new = np.tanh(z[..., 3 * UNITS :])
            before, cell = cell, s[..., UNITS : 2 * UNITS] * cell + s[..., :UNITS] * new
            squashed = np.tanh(cell)
            if keep:
                kept.append((s, new, before, squashed, hidden))
            hidden = s[..., 2 * UNITS :] * squashed
            states[t] = hidden
        parts = np.einsum("tdnu,du->dnt", states, w["output"])
        back = self._reading(lengths, longest)
        scores = parts[0] + np.take_along_axis(parts[1], back[1], axis=1) + w["offset"]
        return scores, {"used": used, "paths": paths, "places": places, "states": states, "kept": kept, "back": back}

    def scores(self, pages: list[Vectors]) -> list[np.ndarray]:
        """Each block's score, page by page; above 0 it is main text."""
        found: list[np.ndarray] = [np.empty(0, np.float32)] * len(pages)
        lengths = np.array([len(p.others) for p in pages])
        order = [i for i in np.argsort(lengths, kind="stable") if lengths[i]]
        while order:
            n = max(min(len(order), _BATCH_BLOCKS // lengths[order[-1]]), 1)
            batch, order = order[-n:], order[:-n]
            scores, _ = self._forward(joined([pages[i] for i in batch]), lengths[batch], keep=False)
            for i, s in zip(batch, scores, strict=True):
                found[i] = s[: lengths[i]]
        return found

    def gradients(self, blocks: Vectors, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over all blocks."""
        w = self.weights
        scores, run = self._forward(blocks, lengths, keep=True)
        n, longest = scores.shape
        inside = np.arange(longest) < lengths[:, None]
        error = np.zeros((n, longest), np.float32)
        error[inside] = (1 / (1 + np.exp(-np.clip(scores[inside], -30, 30))) - labels) / len(labels)
        both = np.stack([error, np.take_along_axis(error, run["back"][1], axis=1)])
        found = {"output": np.einsum("dnt,tdnu->du", both, run["states"]), "offset": np.array([error.sum()]), "state": np.zeros_like(w["state"])}
        gates = np.zeros((2, n, longest, 4 * UNITS), np.float32)
        d_hidden, d_cell = np.zeros((2, n, UNITS), np.float32), np.zeros((2, n, UNITS), np.float32)
        for t in range(longest - 1, -1, -1):
            s, new, before, squashed, hidden = run["kept"][t]
            enter, keep, leave = s[..., :UNITS], s[..., UNITS : 2 * UNITS], s[..., 2 * UNITS :]
            d_hidden = d_hidden + both[:, :, t, None] * w["output"][:, None]
            d_cell = d_cell + d_hidden * leave * (1 - squashed**2)
            z = np.concatenate([d_cell * new * enter * (1 - enter), d_cell * before * keep * (1 - keep), d_hidden * squashed * leave * (1 - leave), d_cell * enter * (1 - new**2)], axis=-1)
            gates[:, :, t] = z
            found["state"] += hidden.transpose(0, 2, 1) @ z
            d_hidden, d_cell = z @ w["state"].transpose(0, 2, 1), d_cell * keep
        by_row = np.zeros((2, len(labels), 4 * UNITS), np.float32)
        for d in (0, 1):
            by_row[d, run["places"][d][inside]] = gates[d][inside]
        found["input"] = blocks.others.T @ by_row
        found["path"] = np.zeros_like(w["path"])
        found["path"][:, run["used"]] = run["paths"].T @ by_row
        return found


# What the made-up pages are built of: common names of containers, and phrases that
# often stand in them.
_MAIN_NAMES = "content post entry article story body main text page blog read prose markdown document detail news"
_PLAIN_NAMES = "container wrapper row col inner outer section box block grid layout site left right center clearfix css wide item"
_ASIDE_NAMES = {
    "nav": ("nav menu navbar navigation breadcrumb topbar toc pagination pager tabs links skip", "Home|About|Contact|News|Next page|Previous|Products|Login|Menu|Skip to content"),
    "header": ("header masthead branding logo top hero site-header", "Welcome to our site|Your daily source|Search|Sign in|Edition"),
    "footer": ("footer bottom copyright legal colophon imprint credits site-footer", "© 2024 All rights reserved|Privacy policy|Terms of use|Imprint|Powered by"),
    "aside": ("sidebar aside widget related recommended popular trending more archive rail teaser", "Most read|Related articles|You may also like|Tags|Recent posts|Archive"),
    "ad": ("ad ads advert advertisement sponsored sponsor promo banner adsense promotion commercial", "Advertisement|Sponsored|Buy now|Special offer|Shop the sale|Learn more"),
    "notice": ("notice cookie consent gdpr alert popup modal overlay banner message warning paywall disclaimer", "We use cookies to improve this site|Accept all|Your browser is out of date|Please enable JavaScript|Subscribe to continue"),
    "form": ("form newsletter subscribe signup login search contact survey poll", "Subscribe to our newsletter|Your e-mail|Send|Name|Search|Sign up"),
    "share": ("share social follow sharing buttons toolbar print like byline meta", "Share|Tweet|Follow us|Print|Send by mail|Like"),
    "comments": ("comment comments reply replies respond discussion disqus thread responses feedback reader", "Reply|Report|Leave a comment|3 comments|says:|Log in to comment"),
}
_OWN_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


class PageMaker:
    """Random pages with the texts of their main blocks."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        syllables = "a e i o u n an er in th st re ou le la de ch é ü ño ti sch".split()
        self.words = ["".join(self.random.choices(syllables, k=self.random.randint(1, 6))) for _ in range(5000)]

    def _word(self) -> str:
        return self.random.choice(self.words)

    def _sentence(self, n: int) -> str:
        return " ".join(self.random.choices(self.words, k=n)).capitalize() + self.random.choice([".", ".", ".", "!", "?", ""])

    def _prose(self) -> str:
        if self.random.random() < 0.05:
            return " ".join([self._word()] * self.random.randint(2, 60))
        if self.random.random() < 0.08:
            return self._sentence(self.random.randint(1, 2))
        return " ".join(self._sentence(self.random.randint(3, 15)) for _ in range(self.random.choice([1, 1, 2, 4, 8])))

    def _open(self, tag: str, names: str, chance: float) -> str:
        """A start tag that mostly has one or two of the names, as class or id."""
        r = self.random
        chosen = r.sample(names.split(), min(r.choice([1, 1, 2]), len(names.split()))) if r.random() < chance else []
        if r.random() < 0.25:
            chosen.append(r.choice(_PLAIN_NAMES.split()))
        if not chosen:
            return f"<{tag}>"
        return f'<{tag} {r.choice(["class", "class", "id"])}="{r.choice("- _").join(chosen)}">'

    def _aside(self, kind: str) -> str:
        """A part that is no main text."""
        r = self.random
        names, phrases = _ASIDE_NAMES[kind]
        own = kind in _OWN_TAGS and r.random() < 0.6
        tag = _OWN_TAGS[kind] if own else r.choice(["div", "div", "section", "ul" if kind == "nav" else "div"])
        wordy = 0.7 if kind in ("comments", "ad", "notice", "aside", "footer") else 0.3
        inside = []
        for _ in range(r.choice([1, 1, 2, 3, 6])):
            text = self._prose() if r.random() < wordy else r.choice([r.choice(phrases.split("|")), self._sentence(r.randint(1, 3))])
            inner = "li" if tag == "ul" else r.choice(["", "p", "div", "li", "span", "h3", "label" if kind == "form" else "a"])
            if kind in ("nav", "share") or (kind in ("aside", "footer") and r.random() < 0.5):
                text = f'<a href="/{self._word()}">{text}</a>'
            inside.append(f"<{inner}>{text}</{inner}>" if inner else text + "<hr>")
        return f"{self._open(tag, names, 0.4 if own else 1)}{''.join(inside)}</{tag}>"

    def page(self) -> tuple[str, set[str]]:
        r, main = self.random, set()

        def block(tag: str, text: str) -> str:
            main.add(text)
            if tag in ("ul", "ol"):
                return f"<{tag}><li>{text}</li></{tag}>"
            if tag == "p" and r.random() < 0.2:
                return f"<p><b>{text}<br>"
            return f"<{tag}>{text}</{tag}>"

        parts = [block("h1", self._sentence(r.randint(2, 9)))] if r.random() < 0.85 else []
        if parts and r.random() < 0.15:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(r.choice([1, 2, 4, 8, 14])):
            if r.random() < 0.12:
                parts.append(self._aside(r.choice(["ad", "share", "aside", "form", "notice", "nav"])))
            tag = r.choice(["p"] * 8 + ["h2", "h3", "ul", "ol", "blockquote", "div", "pre", "td"])
            parts.append(block(tag, self._sentence(r.randint(1, 7)) if tag in ("h2", "h3") else self._prose()))
        if r.random() < 0.25:
            parts.append(self._aside(r.choice(["comments", "share", "aside"])))
        tag = r.choice(["article", "article", "main", "div", "section"])
        body = f"{self._open(tag, _MAIN_NAMES, 0.3 if tag in ('article', 'main') else 0.9)}{''.join(parts)}{'' if r.random() < 0.05 else f'</{tag}>'}"
        if r.random() < 0.12:
            body = "".join(parts)
        for _ in range(r.choice([0, 0, 1, 2])):
            body = f"{self._open('div', _PLAIN_NAMES + ' ' + _MAIN_NAMES, 0.7)}{body}</div>"
        often = r.choice([0, 0.4, 0.5, 0.6])
        before = [self._aside(k) for k in ("notice", "header", "nav", "ad", "aside", "form") if r.random() < often]
        after = [self._aside(k) for k in ("share", "comments", "aside", "ad", "form", "notice", "footer", "footer") if r.random() < often]
        r.shuffle(before)
        return f"<html><head><title>{self._word()}</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>", main


def train_labeller(pages: int = 3000, rounds: int = 2, seed: int = 11) -> BlockLabeller:
    """A network trained by Adam on ``pages`` made-up pages, some seconds' work."""
    maker, network, rng = PageMaker(seed), BlockLabeller(seed), np.random.default_rng(seed)
    examples = []
    for _ in range(pages):
        page, main = maker.page()
        blocks = leaf_blocks(page)
        examples.append((block_vectors(blocks), np.array([b.text in main for b in blocks], np.float32)))
    examples.sort(key=lambda e: len(e[1]))
    batches = [examples[i : i + 24] for i in range(0, len(examples), 24)]
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in network.weights.items()}
    step, steps = 0, rounds * len(batches)
    for _ in range(rounds):
        for b in rng.permutation(len(batches)):
            step += 1
            vectors, labels = zip(*batches[b], strict=True)
            found = network.gradients(joined(vectors), np.array([len(y) for y in labels]), np.concatenate(labels))
            scale = min(1.0, 1 / float(np.sqrt(sum(np.vdot(g, g) for g in found.values())) + 1e-9))
            for name, gradient in found.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient * scale - mean)
                square += 0.01 * ((gradient * scale) ** 2 - square)
                rate = 0.02 * (1 - step / (steps + 1))
                network.weights[name] -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html_column: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the blocks labelled as main text, in page order,
    joined by single spaces.

    The whole page is read, however long; a page without main text, an empty and a NULL
    page give an empty text.  Repeated rows stay, other columns pass through, and a
    column that is already called ``main_text`` keeps its name while the new one gets
    underscores in front.  An empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    at, name = pages.columns.index(html_column), unused(pages, "main_text")

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for low in range(0, len(part), 256):
                rows = part.slice(low, 256)
                blocks = [leaf_blocks(page.as_py() or "") for page in rows.column(at)]
                scores = shared.value.scores([block_vectors(b) for b in blocks])
                texts = [" ".join(b.text for b, s in zip(found, label, strict=True) if s > 0) for found, label in zip(blocks, scores, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, name])

    return pages.mapInArrow(extract, StructType([*pages.schema.fields]).add(name, "string"))


def main_text_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train_labeller())
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
