r"""Finds credentials in text, also behind layers of encoding.

A worklist starts with the text itself.  Each layer is searched, then unwrapped:
URL escapes, ``\u`` escapes, base64 and zlib or gzip data give new layers until
none is new.  Every finding is mapped back to the span of the original text that
holds it, so it can be reported and blanked there.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "oversized")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_MIN_ASSIGNED = 6

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
# A base64 run, or several that follow one another line by line.
_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=\r?\n[\x20\t]*[A-Za-z0-9+/_-]))"
    r"(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)*+={0,2}"
)
_LINE = re.compile(r"[^\s=]+")
_MIN_BASE64 = 16

# Decoded bytes between others that no text has, which decode to lone surrogates or
# are control characters.  Shorter pieces can't hold a secret.
_TEXT = re.compile("[^\x00-\x08\x0e-\x1f\x7f\udc80-\udcff]{12,}")
# How gzip and zlib streams begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

# A compressed layer that unpacks to more bytes than this is itself reported.
MAX_UNPACKED = 1 << 26

MASK = "[REDACTED]"

Span = tuple[str, int, int]


def plain_secrets(text: str) -> list[Span]:
    """(kind, start, end) of the secrets that stand in ``text`` as they are."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


@dataclass
class Layer:
    """A text and where its parts come from in the layer it was unwrapped from.

    ``pieces`` are (start here, start there, end there, copied): copied pieces
    map character by character, decoded ones as a whole.
    """

    text: str
    parent: Layer | None = None
    pieces: list[tuple[int, int, int, bool]] = field(default_factory=list)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that holds ``text[start:end]``."""
        if self.parent is None:
            return start, end
        starts = [p[0] for p in self.pieces]
        at, low, _, copied = self.pieces[bisect_right(starts, start) - 1]
        low += start - at if copied else 0
        at, first, high, copied = self.pieces[bisect_right(starts, end - 1) - 1]
        return self.parent.origin(low, first + end - at if copied else high)


def _unescaped(layer: Layer, pattern: re.Pattern, decode) -> Iterator[Layer]:
    """The whole text with every run of escapes decoded, if it has any that decodes."""
    parts, pieces, length, done = [], [], 0, 0
    for run in pattern.finditer(layer.text):
        plain = decode(run[0])
        if plain is None:
            continue
        for part, low, high, copied in ((layer.text[done : run.start()], done, run.start(), True), (plain, *run.span(), False)):
            if part:
                parts.append(part)
                pieces.append((length, low, high, copied))
                length += len(part)
        done = run.end()
    if done:
        if done < len(layer.text):
            parts.append(layer.text[done:])
            pieces.append((length, done, len(layer.text), True))
        yield Layer("".join(parts), layer, pieces)


def _url_text(run: str) -> str | None:
    return _readable(bytes.fromhex(run.replace("%", "")))


def _unicode_text(run: str) -> str | None:
    units = re.findall(r"[ux]([0-9A-Fa-f]+)", run)
    return b"".join(int(u, 16).to_bytes(2, "big") for u in units).decode("utf-16-be", "replace")


def _readable(data: bytes) -> str | None:
    """``data`` as text, or None if it is not UTF-8 or holds control characters."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return None if re.search(r"[\x00-\x08\x0e-\x1f\x7f]", text) else text


def _texts(data: bytes) -> Iterator[tuple[int, int]]:
    """(start, end) of the pieces of ``data`` that are text."""
    text, at, done = data.decode("utf-8", "surrogateescape"), 0, 0
    for piece in _TEXT.finditer(text):
        at += len(text[done : piece.start()].encode("utf-8", "surrogateescape"))
        end = at + len(piece[0].encode())
        yield at, end
        at, done = end, piece.end()


def _streams(data: bytes) -> Iterator[tuple[int, int, bytes | None]]:
    """(start, end, content) of the zlib and gzip streams in ``data``; no content if it is too large."""
    done = 0
    for head in _PACKED.finditer(data):
        if head.start() < done:
            continue
        stream = zlib.decompressobj(wbits=47)
        try:
            plain = stream.decompress(memoryview(data)[head.start() :], MAX_UNPACKED)
        except zlib.error:
            continue
        end = len(data) - len(stream.unused_data)
        done = end if stream.eof else done
        yield head.start(), end, None if stream.unconsumed_tail else plain


def _unpacked(data: bytes) -> Iterator[tuple[int, int, bytes | None]]:
    """Like ``_streams``, with the streams inside their contents too; equal contents are opened once."""
    for start, end, plain in _streams(data):
        todo, seen = [plain], set()
        while todo:
            plain = todo.pop()
            if plain in seen:
                continue
            seen.add(plain)
            yield start, end, plain
            if plain is not None:
                todo += [inner for _, _, inner in _streams(plain)]


@dataclass
class Run:
    """Base64 characters of one or more lines; ``lines`` are their spans in the text, the last with its padding."""

    text: str
    lines: list[tuple[int, int]]

    def __post_init__(self):
        parts = [self.text[start:end].rstrip("=") for start, end in self.lines]
        self.body = "".join(parts)
        self.firsts = [0, *accumulate(map(len, parts))]  # of each line in the body, and the body's end

    def place(self, at: int) -> int:
        """Where character ``at`` of the body stands in the text."""
        line = bisect_right(self.firsts, at, hi=len(self.lines)) - 1
        return self.lines[line][0] + at - self.firsts[line]

    def end(self, at: int) -> int:
        """Where the body's first ``at`` characters end in the text; padding belongs to the last one."""
        return self.lines[-1][1] if at >= len(self.body) - 1 else self.place(at - 1) + 1

    def decoded(self) -> Iterator[tuple[int, bytes]]:
        """The bytes read from each of the first four characters on; any later start continues one of them."""
        plain = self.body.replace("-", "+").replace("_", "/")
        for shift in range(4):
            size = len(plain) - shift
            yield shift, binascii.a2b_base64(plain[shift : len(plain) - (size % 4 == 1)] + "=" * (-size % 4 % 3))

    def pieces(self, shift: int, start: int, end: int) -> list[tuple[int, int, int, bool]]:
        """Where the decoded bytes from ``start`` to ``end`` come from, line by line.

        Other characters may stand before the encoded text, such as a path or a
        prefix.  They end at the first '/', '-', '_' or line break after which
        the encoding can begin.
        """
        first, last = shift + start * 4 // 3, shift + -(-end * 4 // 3)
        begins = range(first + (shift - first) % 4, last, 4)
        lines = set(self.firsts)
        begin = next((at for at in begins if at in lines or self.body[at - 1] in "/-_"), first)
        cuts = sorted({first, begin, *self.firsts[bisect_right(self.firsts, begin) : bisect_left(self.firsts, last)]})
        found = []
        for low, high in zip(cuts, [*cuts[1:], last]):
            at = max(-(-(low - shift) * 3 // 4), start) - start
            if at < end - start:
                found.append((at, self.place(low), self.end(high), False))
        return found


def _decoded(layer: Layer) -> Iterator[Layer | Span]:
    """A layer per text in base64, packed or not; the span of packed data that is oversized.

    Lines that follow one another are decoded each on its own and together.
    Layers hold a character per byte, which keeps ASCII and with it all secrets.
    """
    for block in _BASE64.finditer(layer.text):
        lines = [(block.start() + m.start(), block.start() + m.end()) for m in _LINE.finditer(block[0])]
        lines[-1] = lines[-1][0], block.end()
        for chosen in [[line] for line in lines] + [lines] * (len(lines) > 1):
            if chosen[-1][1] - chosen[0][0] < _MIN_BASE64:
                continue
            run = Run(layer.text, chosen)
            for shift, data in run.decoded():
                for start, end in _texts(data):
                    yield Layer(data[start:end].decode("latin-1"), layer, run.pieces(shift, start, end))
                for start, end, plain in _unpacked(data):
                    span = run.place(shift + start * 4 // 3), run.end(shift + -(-end * 4 // 3))
                    if plain is None:
                        yield ("oversized", *span)
                    elif plain:
                        yield Layer(plain.decode("latin-1"), layer, [(0, *span, False)])


def _without_repeats(text: str, found: set[Span], plain: set[Span]) -> set[Span]:
    """``found`` without spans of several lines whose lines are all found, and without lines of other such spans.

    ``plain`` spans, of secrets that stand in the open, always stay.
    """
    repeats = set()
    for kind, start, end in found:
        if "\n" in text[start:end]:
            lines = {(kind, start + m.start(), start + m.end()) for m in re.finditer(r"\S+", text[start:end])}
            repeats |= {(kind, start, end)} if lines <= found else lines
    return found - (repeats - plain)


def find_secrets(text: str | None) -> list[Span]:
    """All (kind, start, end) in ``text``, by start and kind; positions count code points.

    Secrets that stand in the open keep their spans; a secret inside an encoded
    run has the span that encodes it.  A null or empty text has none.  Equal
    layers from the same place are searched once, which also ends cycles.
    """
    found, todo, seen = set(), [Layer(text or "")], set()
    while todo:
        layer = todo.pop()
        known = layer.text, layer.origin(0, len(layer.text))
        if known in seen:
            continue
        seen.add(known)
        found.update((kind, *layer.origin(start, end)) for kind, start, end in plain_secrets(layer.text))
        if "%" in layer.text:
            todo += _unescaped(layer, _URL, _url_text)
        if "\\" in layer.text:
            todo += _unescaped(layer, _UNICODE, _unicode_text)
        for inner in _decoded(layer):
            if isinstance(inner, Layer):
                todo.append(inner)
            else:
                found.add((inner[0], *layer.origin(*inner[1:])))
    return sorted(_without_repeats(text or "", found, set(plain_secrets(text or ""))), key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def masked(text: str | None) -> str | None:
    """``text`` with every secret, overlapping ones as one, replaced by ``MASK``."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_secrets(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and the column ``length`` brought up to date.

    No row is dropped; a null text stays null and keeps its length.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    clean = docs.withColumn(text, mask(F.col(text)))
    if length in docs.columns:
        size = F.coalesce(F.length(text), F.col(length)).cast(docs.schema[length].dataType)
        clean = clean.withColumn(length, size)
    return clean.select(docs.columns)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, plain, spans) per row: secrets in the open and all secrets, as arrays of (kind, start, end)."""
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = lambda found: [dict(zip(("kind", "start", "end"), span)) for span in found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            plain = [rows(sorted(plain_secrets(t or ""), key=_order)) for t in texts]
            every = [rows(find_secrets(t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain, spans), pa.array(every, spans)], names=["key", "plain", "spans"]
            )

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return chosen.mapInArrow(search, f"key {chosen.schema['key'].dataType.simpleString()}, plain {kind}, spans {kind}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of secrets in the open by kind, a digest of their spans, and all spans."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("key").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(text("plain"), 256).alias("base_sha256"), text("spans").alias("spans"),
    )
