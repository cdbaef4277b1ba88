"""Main text of web pages, by a recurrent labeller of text blocks.

A page is cut into leaf blocks of text, each with the path of tags above it.  A
bidirectional LSTM reads the blocks in page order, as tag-path and hashed-word
vectors, and decides for every block whether it belongs to the article, with the
whole page as context.  It learns from invented pages whose blocks are known.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags that separate blocks; all others are part of the running text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select "
    "summary table tbody td tfoot th thead title tr ul".split()
)
# Content that is never text.  That of raw tags holds no markup and ends at the closing tag
# or with the page; the others hide nothing unless they are closed.
RAW_TAGS = frozenset("script style textarea title iframe".split())
HIDDEN_TAGS = frozenset("noscript template svg object".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the key closes open ones of the value.
CLOSED_BY = {t: ("p",) for t in BLOCK_TAGS} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
    "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",),
}
# Parts of the tag path that the labeller can see: tags, then words of class, id and role.
PATH_TAGS = "article aside blockquote details dialog div dl figure footer form h1 h2 h3 header li main nav ol p pre section table ul a button label".split()
PATH_WORDS = (
    "ad ads advert advertisement article banner body byline comment comments complementary consent content cookie "
    "disclaimer discussion entry footer gdpr header hero main masthead menu modal nav navbar navigation newsletter notice "
    "page popup post promo related reply replies responses share sidebar signup site social sponsor sponsored story "
    "subscribe text widget wrapper "
    # These say how a page is laid out, as in "page-wrapper has-sidebar".
    "column container has inner layout left no outer right row single template theme with without"
).split()
SECTION_TAGS = frozenset("article aside dialog footer form header main nav".split())
WORD_CELLS = 32
PATH = {name: k for k, name in enumerate([*PATH_TAGS, *("." + w for w in PATH_WORDS)])}
# The path is seen twice: from the nearest section on, and above it.
INPUTS = 2 * len(PATH) + WORD_CELLS + 5
UNITS = 16
# Blocks of a page, and of all pages read together, that are held as vectors at once.
STRETCH = 16_384

_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"""|<[a-zA-Z/!?][^>]*(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text of a block, the path above it as places in the input, how many of its
    characters are links, and the share of the page's text in the nearest section."""

    text: str
    path: frozenset[int]
    linked: int
    share: float


class Level(NamedTuple):
    """An open element: marks from its section on, marks above that, and the section."""

    tag: str
    near: frozenset[int]
    above: frozenset[int]
    section: int


def _marks(tag: str, rest: str) -> frozenset[int]:
    names = {tag} if tag in PATH else set()
    if rest:
        for m in _NAMES.finditer(rest):
            names.update("." + w for w in _NAME_WORD.findall((m[1] or m[2] or m[3] or "").lower()))
    return frozenset(PATH[n] for n in names if n in PATH)


def _raw_end(html: str, tag: str, at: int) -> int:
    end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
    return end.end() if end else len(html)


def _hidden_ends(html: str, at: int) -> dict[int, int]:
    """Where the content of each closed hidden element from ``at`` on begins, and where
    its closing tag ends."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = {t: [] for t in HIDDEN_TAGS}
    while m := _MARKUP.search(html, at):
        at, tag = m.end(), (m["tag"] or "").lower()
        if tag in RAW_TAGS and not m["close"]:
            at = _raw_end(html, tag, at)
        elif tag in HIDDEN_TAGS:
            if not m["close"]:
                if not _is_empty(tag, m["rest"]):
                    begun[tag].append(at)
            elif begun[tag]:
                ends[begun[tag].pop()] = at
    return ends


def _is_empty(tag: str, rest: str) -> bool:
    """True for a self-closed drawing; HTML ignores the slash in its own elements."""
    return tag == "svg" and rest.endswith("/")


def leaf_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order, character references decoded and white
    space collapsed.  Unclosed and cut-off markup is tolerated."""
    out: list[tuple[str, Level, int]] = []
    page = Level("", frozenset(), frozenset(), 0)
    stack: list[Level] = []
    parts: list[str] = []
    within = [0]  # the section around each section
    linked = links = at = 0
    hidden: dict[int, int] | None = None

    def end_block() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            out.append((text, stack[-1] if stack else page, linked))
        parts.clear()
        linked = 0

    while at < len(html):
        m = _MARKUP.search(html, at)
        text = html[at : m.start()] if m else html[at:]
        if text:
            parts.append(text)
            linked += len(text) * (links > 0)
        if not m:
            break
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in RAW_TAGS and not m["close"]:
            at = _raw_end(html, tag, at)
        elif tag in HIDDEN_TAGS and not m["close"]:
            if hidden is None:
                hidden = _hidden_ends(html, m.start())
            at = hidden.get(at, at)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if m["close"] else 1
        elif tag in BLOCK_TAGS:
            end_block()
            if m["close"]:
                depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == tag), None)
                if depth is not None:
                    del stack[depth:]
            else:
                while stack and stack[-1].tag in CLOSED_BY.get(tag, ()):
                    stack.pop()
                if tag not in VOID_TAGS:
                    around, marks = stack[-1] if stack else page, _marks(tag, m["rest"])
                    if tag in SECTION_TAGS or any(k >= len(PATH_TAGS) for k in marks):
                        within.append(around.section)
                        stack.append(Level(tag, marks, around.above | around.near, len(within) - 1))
                    else:
                        stack.append(Level(tag, around.near | marks, around.above, around.section))
    end_block()
    held = [0] * len(within)
    for text, level, _ in out:
        held[level.section] += len(text)
    for section in range(len(within) - 1, 0, -1):  # inner sections come later
        held[within[section]] += held[section]
    return [
        Block(text, level.near | {len(PATH) + k for k in level.above}, linked, held[level.section] / held[0]) for text, level, linked in out
    ]


def block_vectors(blocks: list[Block], low: int = 0, high: int | None = None) -> np.ndarray:
    """Input of the labeller for blocks ``low`` to ``high`` of a page: tag path, hashed
    words, length, share of links, share of the section, place."""
    part = blocks[low:high]
    out = np.zeros((len(part), INPUTS), np.float32)
    for k, block in enumerate(part):
        out[k, list(block.path)] = 1
        words = block.text.lower().encode().split()
        cells = np.bincount([zlib.crc32(w) % WORD_CELLS for w in words], minlength=WORD_CELLS)
        out[k, 2 * len(PATH) : 2 * len(PATH) + WORD_CELLS] = cells / len(words)
        place = low + k
        out[k, -5:] = np.log1p(len(words)) / 5, block.linked / len(block.text), block.share, place / len(blocks), place == 0
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction.  ``forward`` keeps what ``backward`` needs; arrays are [step, page, unit]."""

    def __init__(self, rng: np.random.Generator):
        self.weights = [
            rng.normal(0, 0.1, (INPUTS, 4 * UNITS)).astype(np.float32),
            rng.normal(0, 0.1, (UNITS, 4 * UNITS)).astype(np.float32),
            np.repeat(np.array([0, 1, 0, 0], np.float32), UNITS),  # remembers at first
        ]

    def forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False, state: tuple | None = None) -> np.ndarray:
        w, u, b = self.weights
        given, (steps, pages) = x @ w + b, there.shape
        h, c = state or np.zeros((2, pages, UNITS), np.float32)
        out, self.kept = np.zeros((steps, pages, UNITS), np.float32), []
        for t in range(steps):
            z = given[t] + h @ u
            i, f, o = np.split(_sigmoid(z[:, : 3 * UNITS]), 3, axis=1)
            g, on = np.tanh(z[:, 3 * UNITS :]), there[t][:, None]
            # Padding lies at one end; the state stays as it is there.
            new = np.where(on, f * c + i * g, c)
            shown = np.tanh(new)
            if keep:
                self.kept.append((h, c, i, f, o, g, shown, on))
            c, h = new, np.where(on, o * shown, h)
            out[t] = h
        self.state = h, c
        return out

    def backward(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        _, u, _ = self.weights
        dh = dc = np.zeros(slope.shape[1:], np.float32)
        dz = np.zeros((*slope.shape[:2], 4 * UNITS), np.float32)
        du = np.zeros_like(u)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, state, on = self.kept[t]
            total = dh + slope[t]
            inner = dc + np.where(on, total * o * (1 - state**2), 0)
            own = [inner * g * i * (1 - i), inner * c * f * (1 - f), total * state * o * (1 - o), inner * i * (1 - g**2)]
            dz[t] = np.hstack(own) * on
            du += h.T @ dz[t]
            dh, dc = dz[t] @ u.T + np.where(on, 0, total), np.where(on, inner * f, dc)
        return [np.einsum("tbi,tbj->ij", x, dz), du, dz.sum((0, 1))]


class BlockLabeller:
    """Bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(rng), Lstm(rng)
        self.out = [rng.normal(0, 0.1, 2 * UNITS).astype(np.float32), np.zeros(1, np.float32)]

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages))
        x, there = np.zeros((steps, len(pages), INPUTS), np.float32), np.zeros((steps, len(pages)), bool)
        for k, page in enumerate(pages):
            x[: len(page), k], there[: len(page), k] = page, True
        return x, there

    def _states(self, x: np.ndarray, there: np.ndarray, keep: bool = False) -> np.ndarray:
        return np.concatenate(
            [self.ahead.forward(x, there, keep), self.back.forward(x[::-1], there[::-1], keep)[::-1]], axis=2
        )

    def chance(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of being article text, per block of each page."""
        x, there = self._padded(pages)
        chance = _sigmoid(self._states(x, there) @ self.out[0] + self.out[1])
        return [chance[: len(p), k] for k, p in enumerate(pages)]

    def chance_in_stretches(self, blocks: list[Block]) -> np.ndarray:
        """The same for one long page, of which it holds the vectors of one stretch at a time."""
        total, starts = np.full(len(blocks), self.out[1][0]), range(0, len(blocks), STRETCH)
        for reader, weight, turn in ((self.ahead, self.out[0][:UNITS], 1), (self.back, self.out[0][UNITS:], -1)):
            state = None
            for low in starts[::turn]:
                x = block_vectors(blocks, low, low + STRETCH)[::turn, None]
                total[low : low + len(x)] += (reader.forward(x, np.ones((len(x), 1), bool), state=state)[:, 0] @ weight)[::turn]
                state = reader.state
        return _sigmoid(total)

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 10, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
        weights = [*self.ahead.weights, *self.back.weights, *self.out]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        rng = np.random.default_rng(1)
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for at in range(0, len(pages), batch):
                chosen = order[at : at + batch]
                x, there = self._padded([pages[k] for k in chosen])
                y = np.zeros(there.shape, np.float32)
                for n, k in enumerate(chosen):
                    y[: len(labels[k]), n] = labels[k]
                states = self._states(x, there, keep=True)
                off = (_sigmoid(states @ self.out[0] + self.out[1]) - y) * there / there.sum()
                slope = off[..., None] * self.out[0]
                slopes = [
                    *self.ahead.backward(x, slope[..., :UNITS]),
                    *self.back.backward(x[::-1], slope[::-1, :, UNITS:]),
                    np.einsum("tb,tbj->j", off, states), off.sum(keepdims=True)[0],
                ]
                step += 1
                for w, s, m, v in zip(weights, slopes, first, second):  # Adam
                    m += 0.1 * (s - m)
                    v += 0.001 * (s**2 - v)
                    w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def invented_words(rng: np.random.Generator, number: int = 5_000) -> np.ndarray:
    """Letter sequences that stand for words on invented pages."""
    letters = rng.integers(ord("a"), ord("z") + 1, (number, 10), np.uint8)
    return np.array([bytes(w[:n]).decode() for w, n in zip(letters, rng.integers(2, 10, number))], object)


def invented_page(rng: np.random.Generator, known_words: np.ndarray) -> tuple[str, list[int]]:
    """A page of such words, and for each of its blocks whether it is article text."""
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: known_words[rng.integers(len(known_words))]
    words = lambda low, high: " ".join(known_words[rng.integers(len(known_words), size=rng.integers(low, high))])
    labels: list[int] = []

    def block(tag: str, text: str, label: int) -> str:
        labels.append(label)
        return f"<{tag}>{text}</{tag}>"

    def menu() -> str:
        items = "".join(block("li", f'<a href="/{word()}">{words(1, 3)}</a>', 0) for _ in range(rng.integers(1, 9)))
        return pick("<nav>{}</nav>", '<div class="menu">{}</div>', '<div id="main-nav">{}</div>', '<nav class="site-nav">{}</nav>').format(f"<ul>{items}</ul>")

    def aside(*frames: str) -> str:
        # Side matter comes as bare text or as paragraphs, short or long like an article's.
        many = rng.integers(0, 4)
        inner = "".join(block(pick("p", "h3", "p"), words(1, 60), 0) for _ in range(many))
        if not many:
            inner = words(1, 40)
            labels.append(0)
        return pick(*frames).format(inner)

    def advert() -> str:
        return aside('<div class="ad">{}</div>', '<div class="advert banner">{}</div>', '<div class="sponsored">{}</div>', '<section class="promo">{}</section>')

    def notice() -> str:
        return aside('<div class="cookie-notice">{}</div>', '<div id="consent">{}</div>', '<div class="newsletter">{}</div>', "<form>{}</form>", '<div role="dialog" class="modal popup">{}</div>')

    def side() -> str:
        return aside("<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div class="related">{}</div>', '<div class="social share">{}</div>', '<div class="widget">{}</div>')

    def comments() -> str:
        return aside('<section id="comments">{}</section>', '<div class="comments">{}</div>', '<div class="comment"><article>{}</article></div>', '<ol class="replies">{}</ol>')

    def article() -> str:
        parts = [block("h1", words(1, 12), 1)] if rng.random() < 0.8 else []
        for _ in range(rng.integers(1, 16)):
            parts.append(block(pick("p", "p", "p", "p", "h2", "li", "blockquote", "pre"), words(1, pick(4, 30, 120)), 1))
            if rng.random() < 0.04:
                parts.append(pick(advert, side, notice)())
        return pick("<article>{}</article>", "<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', '<div id="post" class="entry">{}</div>', '<div class="story-body">{}</div>', '<main><article class="post">{}</article></main>', "<div>{}</div>", "{}").format("".join(parts))

    def layout(inner: str) -> str:
        # Wrappers are named after what they hold, or what stands beside it.
        name = f"{pick('page', 'site', 'content', 'main', 'outer', 'post', 'inner', 'single')}{pick('-', '_', ' ')}{pick('wrapper', 'container', 'layout', 'template', 'row', 'inner')}"
        part = pick("sidebar", "comments", "header", "footer", "menu", "nav", "ads", "related", "banner", "widget", "newsletter", "share")
        extra = pick("", f" {pick('has', 'with', 'no', 'without')}-{part}", f" {pick('has', 'with')}-{part}", f" {part}-{pick('left', 'right')} layout")
        return f'<{pick("div", "div", "section", "main")} class="{name}{extra}">{inner}</div>'

    if rng.random() < 0.12:  # nothing but an article, or some text
        labels.clear()
        bare = pick(words(1, 200), "", "")
        if bare:
            labels.append(1)
        else:
            bare = "".join(block(pick("p", "p", "div", "h1"), words(1, 80), 1) for _ in range(rng.integers(1, 5)))
        return pick("{}", "<html><body>{}</body></html>", "<body>{}</body>").format(layout(bare) if rng.random() < 0.3 else bare), labels
    head = lambda: aside("<header>{}</header>", '<div class="site-header">{}</div>', '<div id="masthead">{}</div>')
    foot = lambda: aside("<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="site-footer">{}</div>')
    before = [part() for part in (head, menu, notice, advert, side) if rng.random() < 0.5]
    body = article()
    inside = rng.integers(0, 4)  # how much a wrapper takes in: nothing, the article, what follows too, or all
    body = layout(body) if inside == 1 or rng.random() < 0.2 else body
    after = [part() for part in (comments, side, advert, notice, foot) if rng.random() < 0.5]
    page = f"{''.join(before)}{layout(body + ''.join(after))}" if inside == 2 else f"{''.join(before)}{body}{''.join(after)}"
    return f"<html><body>{layout(page) if inside == 3 else page}</body></html>", labels


def fit_labeller(pages: int = 800, seed: int = 0) -> BlockLabeller:
    """Fit on so many invented pages."""
    rng, vectors, known = np.random.default_rng(seed), [], []
    known_words = invented_words(rng)
    while len(vectors) < pages:
        page, labels = invented_page(rng, known_words)
        vectors.append(block_vectors(leaf_blocks(page)))
        known.append(np.array(labels, np.float32))
    return BlockLabeller(seed).fit(vectors, known)


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """Article text of each page, one line per block; empty if it has none."""
    blocks = [leaf_blocks(p or "") for p in pages]
    out = [""] * len(pages)
    # Pages of similar length share a batch, so little of it is padding.
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]), reverse=True)
    while order:
        longest = len(blocks[order[0]])
        together = max(1, min(64, STRETCH // longest))
        chosen, order = order[:together], order[together:]
        if longest > STRETCH:
            chances = [labeller.chance_in_stretches(blocks[chosen[0]])]
        else:
            chances = labeller.chance([block_vectors(blocks[k]) for k in chosen])
        for k, chance in zip(chosen, chances):
            out[k] = "\n".join(b.text for b, c in zip(blocks[k], chance) if c >= 0.5)
    return out


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with a column ``text``, the main text of ``html``, replacing one of that
    name.  A null or empty page has an empty text; every row is read whole and on
    its own."""
    labeller = labeller or fit_labeller()
    columns = [c for c in pages.columns if c != "text"]
    schema = pages.select(*columns, F.lit("").alias("text")).schema
    at = columns.index("html")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                texts = pa.array(main_texts(part.column(at).to_pylist(), labeller), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return pages.select(*columns).mapInArrow(extracted, schema)
