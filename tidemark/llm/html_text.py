"""Extract the main text of web pages.

A page is cut into leaf blocks, the runs of text between block-level tags.  A
linear-chain conditional random field labels the sequence of blocks as main
text or other, from the tags and class names around each block and from its
text.  It is trained on labelled pages and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S)
REST = re.compile(r"()()()(.+)", re.S)  # what follows the last tag is text
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[a-z]+")
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
STEP = 4.0  # of the training
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "nobr", "picture", "q", "rb", "rp", "rt", "rtc", "ruby", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A new one of these ends an open one of the same group.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """A leaf block: its text, the tags and names around it, and how much of it is link text."""

    text: str
    around: frozenset[str]
    linked: float


def with_names(around: frozenset[str], names: set[str]) -> frozenset[str]:
    """The union of both; the same object if nothing is new, so that deep nesting costs little."""
    return around if names <= around else around | names


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page in order.  Unclosed and misnested tags are taken as browsers take them, roughly.

    What contains the page's first article or main element is its layout.  Names
    there tell which other parts the page has, so they say nothing about a block.
    """
    found: list[Block] = []
    # Each open tag with all names from the page's outermost tag down to it, and how often each tag is open.
    open_: list[tuple[str, frozenset[str]]] = []
    depth: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = at = 0
    page = page or ""
    last_tag_end, main_seen = page.rfind(">"), False

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            around = open_[-1][1] if open_ else frozenset()
            found.append(Block(text, around, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def end_tag() -> str:
        name = open_.pop()[0]
        depth[name] -= 1
        return name

    while match := (TOKEN if at <= last_tag_end else REST).match(page, at):
        at = match.end()
        closing, tag, rest, text = match.groups()
        if text is not None:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            if depth[tag]:
                while end_tag() != tag:
                    pass
            links = 0
        elif tag == "svg" and rest.endswith("/"):
            continue
        elif tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID:
            while open_ and open_[-1][0] in SIBLINGS.get(tag, ()):
                end_tag()
            if tag in ("article", "main") and not main_seen:
                main_seen = True
                outer: frozenset[str] = frozenset()
                for i, (name, _) in enumerate(open_):
                    outer = with_names(outer, {"<" + name})
                    open_[i] = name, outer
            names = set() if tag in ("html", "body") else {p for m in NAMED.finditer(rest) for p in PART.findall((m[1] or m[2] or m[3] or "").lower())}
            open_.append((tag, with_names(open_[-1][1] if open_ else frozenset(), {"<" + tag, *names})))
            depth[tag] += 1
    end_block()
    return found


def features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    words = block.text.count(" ") + 1
    return [*block.around, f"words {min(6, words.bit_length())}", f"links {round(3 * block.linked)}",
            "stop" if block.text[-1] in ".!?:\"”»" else "no stop", "mark" if block.text[0] in "©®|»›" else "no mark",
            "always"]


@dataclass
class BlockModel:
    """Weights of the conditional random field: per feature and label, and per pair of neighbouring labels."""

    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def labels(self, page: list[Block]) -> list[bool]:
        """The most likely sequence of labels (Viterbi)."""
        if not page:
            return []
        known = self.index
        own = [self.weights[[known[f] for f in features(b) if f in known]].sum(0).tolist() for b in page]
        (stay0, go1), (go0, stay1) = self.moves.tolist()
        other, main = own[0]
        back = []
        for to_other, to_main in own[1:]:
            from_main = (main + go0 > other + stay0, main + stay1 > other + go1)
            other, main = (to_other + max(other + stay0, main + go0), to_main + max(other + go1, main + stay1))
            back.append(from_main)
        label = main > other
        path = [label]
        for from_main in reversed(back):
            label = from_main[label]
            path.append(label)
        return path[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 300, penalty: float = 0.001) -> BlockModel:
    """Fit the field by gradient steps on the likelihood of labelled pages; all pages go through together."""
    index: dict[str, int] = {}
    for page, _ in pages:
        for block in page:
            for name in features(block):
                index.setdefault(name, len(index))
    n, longest = len(pages), max(len(p) for p, _ in pages)
    x = np.zeros((longest, n, len(index)))
    y = np.zeros((longest, n, 2))
    real = np.zeros((longest, n, 1))
    for i, (page, labels) in enumerate(pages):
        for t, (block, label) in enumerate(zip(page, labels)):
            x[t, i, [index[f] for f in features(block)]] = 1
            y[t, i, int(label)] = real[t, i] = 1
    weights, moves = np.zeros((len(index), 2)), np.zeros((2, 2))
    seen_moves = np.einsum("tia,tib->ab", y[:-1], y[1:])
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(rounds):
        own = np.exp(np.clip(x @ weights, -30, 30))
        step = np.exp(moves)
        forward, back = np.empty_like(own), np.ones_like(own)
        forward[0] = own[0] / own[0].sum(1, keepdims=True)
        for t in range(1, longest):
            now = (forward[t - 1] @ step) * own[t]
            forward[t] = now / now.sum(1, keepdims=True)
        expected_moves = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            ahead = back[t + 1] * own[t + 1]
            pair = forward[t][:, :, None] * step * ahead[:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            expected_moves += (pair * real[t + 1][:, :, None]).sum(0)
            now = ahead @ step.T
            back[t] = np.where(real[t + 1] > 0, now / now.sum(1, keepdims=True), 1.0)
        chance = forward * back
        chance /= chance.sum(2, keepdims=True)
        slopes = [np.einsum("tif,tia->fa", x, (y - chance) * real) / n - penalty * weights,
                  (seen_moves - expected_moves) / n - penalty * moves]
        for value, past, slope in zip((weights, moves), speed, slopes):
            past *= 0.9
            past += 0.1 * slope
            value += STEP * past
    return BlockModel(index, weights, moves)


# Names that sites give to the parts of a page beside its main text, by part.
OTHER_PARTS = {
    "menu": ["<nav>", '<div class="menu">', '<ul id="navigation">', '<div class="navbar nav-links">',
             '<div class="breadcrumb">', '<div role="navigation">', '<div class="toc">'],
    "header": ["<header>", '<div class="site-header">', '<div id="masthead">', '<div id="header">', '<div class="top-bar">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="site-footer">', '<div class="copyright">',
               '<div class="bottom legal">'],
    "sidebar": ["<aside>", '<div class="sidebar">', '<div class="widget">', '<div class="related-posts">',
                '<div id="secondary">', '<div class="recommended more">', '<div class="share social">', '<div class="tags">'],
    "notice": ['<div class="cookie-notice">', '<div id="consent">', '<div class="banner alert">', '<div role="dialog">',
               '<div class="newsletter">', '<div class="popup modal">', '<div class="gdpr privacy">', '<div class="notice">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="sponsored">',
               '<div class="promo">', '<div id="advertisement">', '<aside class="ad-slot">'],
    "form": ["<form>", '<form class="search">', '<div class="login subscribe"><form>', "<fieldset>", "<select>", "<button>"],
    "comments": ['<section class="comments">', '<div id="comments">', '<ol class="comment-list">',
                 '<div class="comment">', '<div class="replies reply">', '<div id="disqus_thread">',
                 '<section class="responses">', '<div class="discussion">'],
}
MAIN_PARTS = ["<article>", "<main>", '<div class="content">', '<div class="post">', '<div id="main">',
              '<div class="entry-content">', '<div class="article-body">', '<section class="story text">', "<div>"]


def sample_pages(count: int = 400, seed: int = 1) -> list[tuple[list[Block], list[bool]]]:
    """Labelled pages put together at random from the parts above, with made-up words as text."""
    draw = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(1, 9)))
                 for _ in range(draw.randint(low, high))]
        return " ".join(words) + draw.choice(["", ".", ".", "!"])

    def other(kind: str) -> str:
        opened = draw.choice(OTHER_PARTS[kind])
        if kind in ("menu", "sidebar", "header") and draw.random() < 0.7:
            inner = "".join(f'<li><a href="/">~{text(1, 4)}</a></li>' for _ in range(draw.randint(1, 8)))
        elif kind == "footer":
            inner = draw.choice(["", "<p>"]) + "~" + draw.choice(["© ", ""]) + text(1, 12)
        else:
            inner = "".join(f"<p>~{text(1, 40)}</p>" for _ in range(draw.randint(1, 3)))
        closes = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opened)))
        return opened + inner + closes

    def main() -> str:
        opened = draw.choice(MAIN_PARTS)
        body = [f"<h1>{text(1, 12)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 9)):
            tag = draw.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"])
            body.append(f"<{tag}>{text(1, 90)}</{tag}>")
            if draw.random() < 0.12:
                body.append(other(draw.choice(["advert", "sidebar", "notice", "form", "comments", "menu"])))
        return opened + "".join(body) + f"</{opened[1:].split()[0].rstrip('>')}>"

    pages = []
    for _ in range(count):
        before = draw.sample(["menu", "header", "notice", "advert", "form", "sidebar"], draw.randint(0, 4))
        after = draw.sample(["footer", "sidebar", "comments", "advert", "menu", "notice", "form"], draw.randint(0, 4))
        page = (f"<html><head><title>~{text(1, 9)}</title></head><body>" + "".join(map(other, before)) + main()
                + "".join(map(other, after)) + "</body></html>")
        # A tilde marks the blocks that are not main text.
        marked = [(Block(b.text.replace("~", ""), b.around, b.linked), "~" not in b.text) for b in blocks(page)]
        marked = [(b, label) for b, label in marked if b.text]
        pages.append(([b for b, _ in marked], [label for _, label in marked]))
    return pages


def main_text(page: str | None, model: BlockModel) -> str:
    """The main text of a page, one block a line; empty if there is none."""
    found = blocks(page)
    return "\n".join(b.text for b, keep in zip(found, model.labels(found)) if keep)


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``; a null page has an empty text.

    Pages are dealt out to all tasks first, because one file block, which Spark
    reads in one task, can hold a large part of them.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, shared.value) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=list(map(len, texts)))

    dealt = pages.select(F.col("page_id").cast("long"), "url", "html").hint("rebalance", "page_id")
    return dealt.mapInPandas(
        run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return extract_main_text(read_table(spark, folder, "pages"), train(sample_pages()))
