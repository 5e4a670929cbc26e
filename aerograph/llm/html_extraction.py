"""Main text of web pages, chosen by a linear-chain conditional random field.

A page is cut into leaf blocks, the stretches of text between block-level tags.
Each block is described by the tags above it, by words of their class and id
attributes, and by its text; the field weighs these together with the label of
the block before, and Viterbi decoding picks the most likely labels for the page.
The weights are learnt from labelled pages that this module composes.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOILERPLATE, MAIN = 0, 1

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is never text of the page.
HIDDEN_TAGS = frozenset("script style template noscript title textarea select button iframe object svg".split())

# Tags that end an open one without an end tag, unless a container lies between.
_ENDS = {
    "p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
}
CONTAINERS = frozenset("ul ol dl table div section article main aside nav header footer form body blockquote".split())


@dataclass
class Block:
    text: str
    features: list[str]


def _text_features(text: str, linked: int) -> list[str]:
    size = min(len(text).bit_length(), 8)
    share = round(4 * linked / max(len(text), 1))
    return [f"size={size}", f"links={min(share, 4)}", f"sentence={text[-1] in '.!?:'}", f"notice={'©' in text}"]


def leaf_blocks(page: str | None) -> list[Block]:
    """The page's blocks with text, in order: references decoded, white space runs turned into one space."""
    source, at = page or "", 0
    above: list[tuple[str, list[str]]] = []  # open elements with their features
    pieces: list[str] = []
    linked = 0
    blocks: list[Block] = []

    def close_block(context: list[tuple[str, list[str]]]) -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            seen = dict.fromkeys(feature for _, features in context for feature in features)
            blocks.append(Block(text, [*seen, *_text_features(text, linked)]))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(html.unescape(text))
            linked += len(text) if any(tag == "a" for tag, _ in above) else 0

    while tag := _TAG.search(source, at):
        add(source[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        if name in BLOCK_TAGS:
            close_block(above)
        if tag[1]:
            for depth in range(len(above) - 1, -1, -1):
                if above[depth][0] == name:
                    del above[depth:]
                    break
        elif name in HIDDEN_TAGS and not tag[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif name not in VOID_TAGS and not tag[3].endswith("/"):
            for depth in range(len(above) - 1, -1, -1):
                if above[depth][0] in _ENDS.get(name, ()):
                    del above[depth:]
                    break
                if above[depth][0] in CONTAINERS:
                    break
            named = " ".join(a or b or c for a, b, c in _NAMED.findall(tag[3])).lower()
            if name in BLOCK_TAGS or name == "a":
                above.append((name, [f"in={name}", *(f"named={word}" for word in re.findall("[a-z]+", named))]))
    add(source[at:])
    close_block(above)
    return blocks


class ChainField:
    """Linear-chain conditional random field with the labels ``BOILERPLATE`` and ``MAIN``."""

    def __init__(self):
        self.weights: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def _scores(self, blocks: list[Block]) -> list[list[float]]:
        known = [[self.weights[f] for f in block.features if f in self.weights] for block in blocks]
        return [[sum(w[label] for w in ws) for label in (0, 1)] for ws in known]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels, by Viterbi."""
        scores, best, back = self._scores(blocks), [0.0, 0.0], []
        for i, score in enumerate(scores):
            if i:
                before = [max((0, 1), key=lambda a: best[a] + self.moves[a][b]) for b in (0, 1)]
                best = [best[before[b]] + self.moves[before[b]][b] + score[b] for b in (0, 1)]
                back.append(before)
            else:
                best = score
        labels = [int(best[1] > best[0])] if blocks else []
        for before in reversed(back):
            labels.append(before[labels[-1]])
        return labels[::-1]

    def learn(self, pages: list[tuple[list[Block], list[int]]], passes: int = 20, rate: float = 0.2, decay: float = 1e-4) -> None:
        """Climbs the likelihood of the pages' labels, one page at a time."""
        log_sum = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        for _ in range(passes):
            for blocks, labels in pages:
                for block in blocks:
                    for feature in block.features:
                        self.weights[feature]
                scores, n, m = self._scores(blocks), len(blocks), self.moves
                ahead, behind = [scores[0]], [[0.0, 0.0]]
                for score in scores[1:]:
                    ahead.append([log_sum(ahead[-1][0] + m[0][b], ahead[-1][1] + m[1][b]) + score[b] for b in (0, 1)])
                for score in reversed(scores[1:]):
                    later = behind[-1]
                    behind.append([log_sum(m[a][0] + score[0] + later[0], m[a][1] + score[1] + later[1]) for a in (0, 1)])
                behind.reverse()
                total = log_sum(*ahead[-1])
                expected = [[[math.exp(ahead[i - 1][a] + m[a][b] + scores[i][b] + behind[i][b] - total) for b in (0, 1)] for a in (0, 1)] for i in range(1, n)]
                for i, block in enumerate(blocks):
                    for label in (0, 1):
                        gap = (labels[i] == label) - math.exp(ahead[i][label] + behind[i][label] - total)
                        for feature in block.features:
                            weight = self.weights[feature]
                            weight[label] += rate * (gap - decay * weight[label])
                for a in (0, 1):
                    for b in (0, 1):
                        seen = sum(x == a and y == b for x, y in zip(labels, labels[1:]))
                        m[a][b] += rate * (seen - sum(e[a][b] for e in expected)) / n
        self.weights = dict(self.weights)


# Openings of regions around and inside articles, as sites write them.
_BEFORE = ("nav", "header", 'div class="menu"', 'div id="navbar"', 'ul class="navigation"', 'div class="banner"', 'div class="cookie notice"', 'div role="navigation"', 'div class="breadcrumb"')
_ASIDE = ("aside", 'div class="ad"', 'div class="advert"', 'div class="sidebar"', 'div class="sponsored promo"', 'div class="related links"', 'div class="share social"', 'div class="popup consent"', "form", 'div class="newsletter signup"')
_AFTER = ("footer", 'div class="comments"', 'section id="comments"', 'div class="comment reply"', 'div id="footer"', 'div class="copyright legal"', 'div role="contentinfo"')
# Readers' comments stand behind the article or inside it.
_COMMENTS = ('div class="comments"', 'section id="comments"', 'ol class="comment list"', 'div class="comment reply"')
_MAIN = ("article", "main", 'div class="content"', 'div id="article"', 'div class="post body"', 'section class="story entry"', 'div role="main"')


def labelled_pages(n_pages: int = 400, seed: int = 0) -> list[tuple[str, list[int]]]:
    """Composed pages with a label per leaf block: varied regions around an article, words made up."""
    draw = random.Random(seed)
    words = lambda n: " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(n))
    pages = []
    for _ in range(n_pages):
        parts, labels = [], []

        def region(opening: str, label: int) -> None:
            inside = []
            for _ in range(draw.randint(1, 6)):
                text = words(draw.choice((1, 3, 12, 60))) + draw.choice(("", "."))
                if label == MAIN:
                    tag = draw.choice(("p", "p", "p", "h1", "h2", "li", "blockquote", "td"))
                    text = f'{text} <a href="#">{words(1)}</a> {words(5)}.' if draw.random() < 0.2 else text
                else:
                    tag = draw.choice(("p", "li", "div", "h3"))
                    text = f'<a href="#">{text}</a>' if draw.random() < 0.5 else draw.choice(("", "&copy; ")) + text
                inside.append(f"<{tag}>{text}</{tag}>")
                labels.append(label)
            parts.append(f"<{opening}>{''.join(inside)}</{opening.split()[0]}>")

        for opening in draw.sample(_BEFORE, draw.randint(0, 3)) + draw.sample(_ASIDE, draw.randint(0, 2)):
            region(opening, BOILERPLATE)
        main = draw.choice(_MAIN)
        parts.append(f"<{main}>")
        for opening in ["section", *draw.sample(_ASIDE, draw.randint(0, 1)), "div"][: draw.randint(1, 3)]:
            region(opening, BOILERPLATE if opening in _ASIDE else MAIN)
        for opening in draw.sample(_COMMENTS, draw.randint(0, 1)):
            region(opening, BOILERPLATE)
        parts.append(f"</{main.split()[0]}>")
        for opening in draw.sample(_ASIDE, draw.randint(0, 2)) + draw.sample(_AFTER, draw.randint(0, 3)):
            region(opening, BOILERPLATE)
        pages.append((f"<html><body>{''.join(parts)}</body></html>", labels))
    return pages


def trained_field(pages: list[tuple[str, list[int]]] | None = None) -> ChainField:
    """A field learnt from ``pages``, or from the composed ones."""
    field = ChainField()
    field.learn([(leaf_blocks(page), labels) for page, labels in pages or labelled_pages()])
    return field


def main_text(page: str | None, field: ChainField) -> str:
    """The page's main blocks, joined by a space; empty if it has none."""
    blocks = leaf_blocks(page)
    return " ".join(block.text for block, label in zip(blocks, field.decode(blocks)) if label == MAIN)


def extract(pages: DataFrame, key: str = "page_id", page: str = "html", field: ChainField | None = None) -> DataFrame:
    """(key, text) per row; a null page has an empty text."""
    field = field or trained_field()
    chosen = pages.select(F.col(key).alias("key"), F.col(page).alias("page"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [main_text(p.as_py(), field) for p in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    return chosen.mapInArrow(read, f"key {chosen.schema['key'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(F.struct("page_id", "url").alias("page"), "html")
    return extract(pages, "page").select("key.page_id", "key.url", "text", F.length("text").cast("long").alias("n_chars"))
