"""Secrets in text, also below layers of encoding.

Each text starts a worklist of layers. A layer is scanned for secrets and for
parts that are URL-encoded, Unicode-escaped, base64 or compressed; each part
that decodes to text becomes a layer of its own, until no new layer appears.
A layer already seen at the same place is not opened again, which ends cycles; a
copy elsewhere in the text is opened as well. Every layer can tell for each of its
characters which characters of the original text it came from, so a secret is
always reported, and can be masked, in the original text.

Layers are made when their turn comes and dropped once they are scanned, and long
compressed parts are scanned piece by piece as they unpack. So memory grows with
the text and not with what is hidden in it.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import unquote_to_bytes

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")

# An escape may be escaped itself any number of times, which shows nothing new in between.
URL_ESCAPES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})++")
ESCAPED_ESCAPE = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})++")
# Base64 may be wrapped, and may follow other characters of its alphabet, as in an address.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]++=*+")
SEPARATOR = re.compile(r"[/_-]")
# Stretches of UTF-8 among other bytes. No secret, encoded or not, has under 12 characters.
UTF8 = re.compile(rb"(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){12,}+")

PACKED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")  # how gzip and zlib data start
UNPACKED = 16 << 20  # bytes of a compressed part that are unpacked at once
OVERLAP = 1 << 16  # bytes that two such pieces share, so that no secret is cut in two

# The first character and the end, exclusive, of what a layer's character came from.
Place = Callable[[int], tuple[int, int]]
Layer = tuple[str, Place]


def _scan(text: str) -> list[tuple[str, int, int]]:
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _unpack(unzip, data: bytes | memoryview) -> Iterator[bytes]:
    while not unzip.eof:
        piece = unzip.decompress(data, UNPACKED)
        data = unzip.unconsumed_tail
        if not piece and not data:  # cut off
            return
        yield piece


def _packed_length(data: memoryview) -> int:
    """How many bytes the gzip or zlib part at the start of ``data`` takes, 0 for other data."""
    if data[:2] not in PACKED:
        return 0
    unzip = zlib.decompressobj(wbits=47)
    try:
        for _ in _unpack(unzip, data):
            pass
    except zlib.error:
        return 0
    return len(data) - len(unzip.unused_data)


def _unpacked_texts(data: memoryview) -> Iterator[str]:
    """The text of a compressed part, in overlapping pieces."""
    tail = b""
    for piece in _unpack(zlib.decompressobj(wbits=47), data):
        yield (tail + piece).decode("utf-8", "replace")
        tail = (tail + piece)[-OVERLAP:]


def _byte_offsets(text: str) -> Callable[[int], int]:
    """Where each character of a text starts in its UTF-8 bytes."""
    if text.isascii():
        return lambda i: i
    offsets = array("q", accumulate((len(c.encode()) for c in text), initial=0))
    return lambda i: offsets[i]


def _decoded(run: str) -> Iterator[Layer]:
    """Texts in a run of base64 characters, with the places in the run that each character came from.

    The code may start with the run, with a line or after a separator. Starts a
    multiple of four characters apart decode alike, so four passes cover all.
    A character comes from the line, or lines, that hold it.
    """
    lines = [m.span() for m in BASE64_LINE.finditer(run)]
    code = "".join(run[a:b] for a, b in lines).rstrip("=")
    firsts = [0, *accumulate(b - a for a, b in lines[:-1])]  # where each line starts in the code
    line = lambda at: bisect_right(firsts, at) - 1
    place = lambda at: lines[line(at)][0] + at - firsts[line(at)]
    starts = sorted({*firsts, *(m.end() for m in SEPARATOR.finditer(code))})
    code = code.replace("-", "+").replace("_", "/")
    for shift in range(4):
        mine = [at for at in starts if at % 4 == shift and at < len(code) - 1]
        if not mine:
            continue
        base = mine[0]
        part = code[base:len(code) - ((len(code) - base) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        offsets = [(at - base) // 4 * 3 for at in mine]
        for at, offset in zip(mine, offsets):
            if size := _packed_length(memoryview(data)[offset:]):
                whole = place(at), lines[line(min(len(code) - 1, at + (8 * size - 1) // 6))][1]
                for text in _unpacked_texts(memoryview(data)[offset:]):
                    yield text, lambda i, whole=whole: whole
        pairs = list(zip(offsets, mine))
        for stretch in UTF8.finditer(data):
            text = stretch[0].decode("utf-8", "replace")
            yield text, _stretch_places(text, stretch.start(), base, pairs, place, lines, line)


def _stretch_places(text, begin, base, starts, place, lines, line) -> Place:
    """Places of a text that starts at byte ``begin`` of what was decoded from character ``base`` of the code.

    ``starts`` pairs bytes where a code may start with their characters.
    """
    offset = _byte_offsets(text)
    first = bisect_left(starts, (begin,))  # the first start within the text

    def where(i):
        at = begin + offset(i)
        end = at + len(text[i].encode())
        _, known = starts[first if first < len(starts) and starts[first][0] <= at else first - 1]
        return (max(place(known), lines[line(base + 8 * at // 6)][0]), lines[line(base + (8 * end - 1) // 6)][1])

    return where


def _unescape_unicode(run: str) -> str:
    units = bytes.fromhex(run.replace("\\u", ""))
    return units.decode("utf-16-be", "replace")


def _unescape_url(run: str) -> str:
    return unquote_to_bytes(ESCAPED_ESCAPE.sub("%", run)).decode("utf-8", "replace")


def _unescaped(layer: Layer, escapes: re.Pattern, decode: Callable[[str], str]) -> Iterator[Layer]:
    """The layer with all its escapes of one type decoded in place, if it has any."""
    content, place = layer
    # Where each decoded run starts and ends in the new text, and in the old one.
    new_start, new_end, old_start, old_end = (array("q", [0]) for _ in range(4))
    out, at = [], 0
    for m in escapes.finditer(content):
        plain = decode(m[0])
        out += [content[at:m.start()], plain]
        start = new_end[-1] + m.start() - at
        new_start.append(start)
        new_end.append(start + len(plain))
        old_start.append(m.start())
        old_end.append(at := m.end())
    if not out:
        return

    def where(i):
        run = bisect_right(new_start, i) - 1
        if i < new_end[run]:
            return place(old_start[run])[0], place(old_end[run] - 1)[1]
        return place(old_end[run] + i - new_end[run])

    yield "".join(out) + content[at:], where


def _inside(layer: Layer) -> Iterator[Layer]:
    """What the encoded parts of a layer decode to."""
    content, place = layer
    if "%" in content:
        yield from _unescaped(layer, URL_ESCAPES, _unescape_url)
    if "\\u" in content:
        yield from _unescaped(layer, UNICODE_ESCAPES, _unescape_unicode)
    for m in BASE64.finditer(content):
        for text, where in _decoded(m[0]):
            def whence(i, start=m.start(), where=where):
                a, b = where(i)
                return place(start + a)[0], place(start + b - 1)[1]

            yield text, whence


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, depth)`` of every secret, by start, then kind as in ``KINDS``.

    Positions count code points of the original text, the end is exclusive.
    ``depth`` is 0 for a secret in plain sight, else the number of layers
    unwrapped. A secret that several layers show is listed once, at the
    least depth. NULL has no secrets.
    """
    least: dict[tuple[str, int, int], int] = {}
    seen: set[tuple[int, ...]] = set()
    work = deque([(iter([(text or "", lambda i: (i, i + 1))]), 0)])
    while work:
        layers, depth = work[0]
        if not (layer := next(layers, None)):
            work.popleft()
            continue
        content, place = layer
        if not content:
            continue
        known = hash(content), len(content), place(0)[0], place(len(content) - 1)[1]
        if known not in seen:
            seen.add(known)
            for kind, a, b in _scan(content):
                least.setdefault((kind, place(a)[0], place(b - 1)[1]), depth)
            work.append((_inside(layer), depth + 1))
    return sorted(((*span, depth) for span, depth in least.items()),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask_secrets(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret replaced; touching or nested spans become one mask."""
    out, at = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return text if not out else "".join(out) + text[at:]


def secrets(text: Column) -> Column:
    """Secrets in a text column: an array of (kind, start, end, depth)."""
    find = F.udf(find_secrets, "array<struct<kind:string,start:int,end:int,depth:int>>", useArrow=True)
    return find(text)


def masked(text: Column) -> Column:
    """The text column with its secrets masked; NULL stays NULL."""
    return F.udf(mask_secrets, "string", useArrow=True)(text)
