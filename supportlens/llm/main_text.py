"""Main text of web pages: a recurrent network labels every block of a page.

A bidirectional LSTM reads the blocks of a page in order. Each block is the average
vector of the names on its tag path, that of its hashed words, and its length and share
of links. Both directions together decide on a block in the light of the whole page.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.llm.html_blocks import Block, page_blocks
from supportlens.llm.words import small_batches

#: Pages on which the network is fitted at most.
TRAINING_PAGES = 300

#: Vectors for names and words, their numbers, and the state of each direction.
NAME_BUCKETS, WORD_BUCKETS = 4096, 2048
NAME_WIDTH, WORD_WIDTH, STATE = 16, 4, 12
INPUT = NAME_WIDTH + WORD_WIDTH + 3

EPOCHS = 12
STEP_PAGES = 16
LEARNING_RATE = 0.02

#: Paths that hold an article, and paths of what stands around or inside it without belonging to it.
ARTICLE_PATHS = ("article", "main", "main article", "div .content", "div .post", "div .article .body", "div .entry .content", "section .story", "div .main .text")
OTHER_PATHS = (
    "nav", "nav ul li a", "div .menu", "ul .navigation li a", "header", "header .site .title", "div .header", "div .breadcrumb a",
    "footer", "div .footer", "footer p", "aside", "aside p", "aside h", "div .sidebar", "div .widget", "div .related a", "div .ad",
    "div .ads", "div .advert", "div .advertisement", "div .promo", "div .sponsored", "div .banner", "div .cookie", "div .cookie .notice",
    "div .consent", "div .notice", "div .popup", "div .modal", "form", "form label", "form button", "button", "div .newsletter form",
    "div .subscribe", "div .search form", "div .share a", "div .social", "section .comments", "section .comments p", "section .comments h", "div .comments", "div .comment p",
    "ol .comment .list li", "div .comment .body", "section .comments article", "div .copyright", "div .legal", "div .disclaimer",
)

#: Ends of the paths of an article's own blocks.
ARTICLE_LEAVES = ("p", "h", "div", "pre", "ul li", "ol li", "blockquote p", "table tr td", "figure figcaption", "dl dd", "section p")

#: Names on a path that mark a block as outside the article even within it, and the elements that hold articles.
OUTSIDE = frozenset(name for path in OTHER_PATHS for name in path.split() if name[0] == "." and name not in (".body", ".list", ".site", ".title")) | frozenset(
    ("nav", "footer", "aside", "form", "button", "head", "title")
)
ARTICLE_TAGS = frozenset(("article", "main"))


def marked_label(block: Block) -> int:
    """1 if a page's own markup puts a block into an article and not into something else there."""
    return int(not ARTICLE_TAGS.isdisjoint(block.path) and OUTSIDE.isdisjoint(block.path))


def varied(blocks: Sequence[Block], rng: np.random.Generator) -> list[tuple[Block, int]]:
    """A training page: the blocks of a real one with other containers and with further blocks around and inside.

    Words are kept, so the network can't learn them by heart in place of the structure.
    """
    home = ARTICLE_PATHS[rng.integers(len(ARTICLE_PATHS))].split() if rng.random() < 0.6 else None
    out = []
    for block in blocks:
        label = marked_label(block)
        path = block.path
        if label and home:
            path = tuple(n for name in path for n in (home if name in ARTICLE_TAGS else [name]))
        if label and rng.random() < 0.2:
            path = (*path[:-1], *ARTICLE_LEAVES[rng.integers(len(ARTICLE_LEAVES))].split())
        elif not label and rng.random() < 0.3:
            path = ("html", "body", *OTHER_PATHS[rng.integers(len(OTHER_PATHS))].split())
        out.append((Block(block.text, path, block.link_chars), label))
    texts = [block.text for block in blocks]
    inside = ("html", "body", *(home or ["article"]))
    for _ in range(rng.integers(0, 7)):
        other = OTHER_PATHS[rng.integers(len(OTHER_PATHS))].split()
        text = texts[rng.integers(len(texts))]
        around = inside if rng.random() < 0.3 else ("html", "body")
        at = rng.integers(len(out) + 1)
        new = [(Block(text, (*around, *other), len(text) * (other[-1] == "a")), 0)] * int(rng.integers(1, 4))
        out[at:at] = new
    return out


def block_features(blocks: Sequence[Block]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
    """Buckets of each block's names and words, and its numbers."""
    names = [[zlib.crc32(n.encode()) % NAME_BUCKETS for n in b.path] or [0] for b in blocks]
    words = [[zlib.crc32(w.encode()) % WORD_BUCKETS for w in b.text.split()] for b in blocks]
    numbers = np.array([(np.log1p(len(b.text)) / 8, min(1.0, b.link_chars / len(b.text)), 1.0) for b in blocks], dtype=np.float32)
    return names, words, numbers.reshape(len(blocks), 3)


class BlockLabeller:
    """The network: ``parts`` holds its arrays by name."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    @staticmethod
    def fresh(rng: np.random.Generator) -> BlockLabeller:
        def normal(*shape: int, size: float = 0.2) -> np.ndarray:
            return rng.normal(0, size, shape).astype(np.float32)

        parts = {"names": normal(NAME_BUCKETS, NAME_WIDTH, size=0.5), "words": normal(WORD_BUCKETS, WORD_WIDTH, size=0.1), "out": normal(2 * STATE), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            parts |= {f"{way}_in": normal(INPUT, 4 * STATE), f"{way}_state": normal(STATE, 4 * STATE), f"{way}_bias": np.repeat(np.float32([0, 1, 0, 0]), STATE)}
        return BlockLabeller(parts)

    def inputs(self, pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, dict]:
        """Block vectors as (place in page, page, number), and what is needed to pass slopes back."""
        names, words, numbers = block_features([b for page in pages for b in page])
        sizes = np.array([len(page) for page in pages])
        page = np.repeat(np.arange(len(pages)), sizes)
        place = np.arange(len(page)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns, kept = [], {"sizes": sizes, "page": page, "place": place}
        for part, buckets in (("names", names), ("words", words)):
            counts = np.array([len(b) for b in buckets])
            flat = np.array([i for b in buckets for i in b], dtype=np.int64)
            columns.append(np.add.reduceat(self.parts[part][flat], np.cumsum(counts) - counts) / counts[:, None])
            kept[part] = (flat, counts)
        x = np.zeros((sizes.max(), len(pages), INPUT), dtype=np.float32)
        x[place, page] = np.concatenate([*columns, numbers], axis=1)
        return x, kept

    def run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction after each block."""
        w_in, w_state, bias = (self.parts[f"{way}_{k}"] for k in ("in", "state", "bias"))
        h = c = np.zeros((x.shape[1], STATE), dtype=np.float32)
        driven, states, steps = x @ w_in + bias, np.empty((*x.shape[:2], STATE), np.float32), []
        for t in range(len(x)):
            z = driven[t] + h @ w_state
            gates = 1 / (1 + np.exp(-z[:, : 3 * STATE]))
            i, f, o, g = gates[:, :STATE], gates[:, STATE : 2 * STATE], gates[:, 2 * STATE :], np.tanh(z[:, 3 * STATE :])
            before, c = (h, c), f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            steps.append((before, i, f, o, g, squashed))
        return states, steps

    @staticmethod
    def turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Every page from its last block to its first; the empty places stay behind."""
        t = np.arange(len(x))[:, None]
        return x[np.where(t < sizes, sizes - 1 - t, t), np.arange(x.shape[1])]

    def odds(self, pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, dict]:
        """The probability of each block to belong to the article, pages one after the other."""
        x, kept = self.inputs(pages)
        ahead, kept["ahead"] = self.run("ahead", x)
        back, kept["back"] = self.run("back", self.turned(x, kept["sizes"]))
        both = np.concatenate([ahead, self.turned(back, kept["sizes"])], axis=2)[kept["place"], kept["page"]]
        kept |= {"x": x, "both": both}
        return 1 / (1 + np.exp(-(both @ self.parts["out"] + self.parts["bias"]))), kept

    def slopes(self, wrong: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
        """Slopes of the loss for every part, given those for the blocks' logits."""
        x, sizes, page, place = kept["x"], kept["sizes"], kept["page"], kept["place"]
        out = {"out": kept["both"].T @ wrong, "bias": wrong.sum(keepdims=True)}
        d_both = np.zeros((*x.shape[:2], 2 * STATE), dtype=np.float32)
        d_both[place, page] = wrong[:, None] * self.parts["out"]
        d_x = self._back_through("ahead", x, d_both[..., :STATE], kept["ahead"], out)
        d_x = d_x + self.turned(self._back_through("back", self.turned(x, sizes), self.turned(d_both[..., STATE:], sizes), kept["back"], out), sizes)
        d_blocks, at = d_x[place, page], 0
        for part, width in (("names", NAME_WIDTH), ("words", WORD_WIDTH)):
            flat, counts = kept[part]
            out[part] = np.zeros_like(self.parts[part])
            np.add.at(out[part], flat, np.repeat(d_blocks[:, at : at + width] / counts[:, None], counts, axis=0))
            at += width
        return out

    def _back_through(self, way: str, x: np.ndarray, d_states: np.ndarray, steps: list, out: dict) -> np.ndarray:
        w_in, w_state = self.parts[f"{way}_in"], self.parts[f"{way}_state"]
        d_z = np.empty((*x.shape[:2], 4 * STATE), dtype=np.float32)
        d_h = d_c = np.zeros((x.shape[1], STATE), dtype=np.float32)
        d_w = np.zeros_like(w_state)
        for t in range(len(x) - 1, -1, -1):
            (h, c), i, f, o, g, squashed = steps[t]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z[t] = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
            d_w += h.T @ d_z[t]
            d_h, d_c = d_z[t] @ w_state.T, d_c * f
        out |= {f"{way}_in": np.einsum("tni,tnj->ij", x, d_z), f"{way}_state": d_w, f"{way}_bias": d_z.sum(axis=(0, 1))}
        return d_z @ w_in.T


def fit(pages: Sequence[str | None], seed: int = 7) -> BlockLabeller:
    """Fit a labeller on pages whose markup names their article, varied anew in each pass.

    Pages without such markup are left out. Without any, a page made of the container
    names alone is used.
    """
    rng = np.random.default_rng(seed)
    read = [blocks for page in pages if any(map(marked_label, blocks := page_blocks(page)))]
    plain = Block("text of an article", ("html", "body", "article", "p"), 0)
    read = read or [[plain] * 3]
    read = read * max(1, TRAINING_PAGES // len(read))
    model = BlockLabeller.fresh(rng)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.parts.items()}
    step = 0
    for _ in range(EPOCHS):
        # Pages of like length share a step, so few places stay empty.
        made = sorted((varied(blocks, rng) for blocks in read), key=len)
        starts = np.arange(0, len(made), STEP_PAGES)
        for at in rng.permutation(starts):
            some = made[at : at + STEP_PAGES]
            odds, kept = model.odds([[b for b, _ in page] for page in some])
            labels = np.array([label for page in some for _, label in page], dtype=np.float32)
            slopes = model.slopes(((odds - labels) / len(labels)).astype(np.float32), kept)
            step += 1
            rate = LEARNING_RATE * min(1.0, 2 - 2 * step / (EPOCHS * len(starts))) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, slope in slopes.items():
                first, second = moments[k]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                model.parts[k] -= (rate * first / (np.sqrt(second) + 1e-6)).astype(np.float32)
    return model


#: Blocks labelled together, which bounds the memory of a step.
BLOCKS_AT_ONCE = 1 << 15


def main_texts(model: BlockLabeller, pages: Sequence[str | None]) -> list[str]:
    """The main text of each page: its article's blocks joined by one space, or an empty string."""
    read = [page_blocks(page) for page in pages]
    out = [""] * len(read)
    order = sorted((i for i, blocks in enumerate(read) if blocks), key=lambda i: len(read[i]))
    while order:
        # Pages of like length go together; the longest stands at the end.
        some = order[-max(1, BLOCKS_AT_ONCE // len(read[order[-1]])) :]
        del order[-len(some) :]
        odds, at = model.odds([read[i] for i in some])[0], 0
        for i in some:
            out[i] = " ".join(b.text for b, p in zip(read[i], odds[at : at + len(read[i])], strict=True) if p >= 0.5)
            at += len(read[i])
    return out


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = TRAINING_PAGES) -> BlockLabeller:
    """Fit a labeller on at most ``most`` pages, drawn by a hash of their ids."""
    texts = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    drawn = texts.select("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(most)
    rows = texts.join(F.broadcast(drawn), "id").groupBy("id").agg(F.max("html").alias("html")).collect()
    return fit([r["html"] for r in sorted(rows, key=lambda r: r["id"])])


def extract_main_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html") -> DataFrame:
    """``pages`` with the column main_text in place of the html: the article's blocks, joined by one space.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out.
    Null, empty and textless pages give an empty string. Pages are read whole.
    """
    kept = pages.select(*[c for c in pages.columns if c not in (html_col, "main_text")], html_col)
    sent = pages.sparkSession.sparkContext.broadcast(model.parts)  # of fixed size

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = BlockLabeller(sent.value)
        for batch in small_batches(batches, 256):
            texts = pa.array(main_texts(labeller, batch.column(batch.num_columns - 1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "main_text"])

    return kept.mapInArrow(extract, T.StructType([*kept.schema.fields[:-1], T.StructField("main_text", T.StringType())]))
