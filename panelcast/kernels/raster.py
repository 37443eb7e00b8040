"""Minimal PNG line chart renderer, so that executors need no plotting library."""

import struct
import unicodedata
import zlib
from collections.abc import Mapping

import numpy as np

WIDTH, HEIGHT = 800, 400
LEFT, RIGHT, TOP, BOTTOM = 70, 770, 50, 340

# Palette order: background, text, frame, then one colour per line.
_PALETTE = bytes.fromhex("ffffff 222222 d3d3d3 4682b4 ff8c00")
_INK, _FRAME, _FIRST_LINE = 1, 2, 3

# A 3x5 bitmap font. Each digit encodes one glyph row as three bits.
_GLYPHS = {
    **dict(
        zip(
            "ABCDEFGHI", "25755 65656 34443 65556 74647 74644 34553 55755 72227".split()
        )
    ),
    **dict(
        zip(
            "JKLMNOPQR", "11152 55655 44447 57755 65555 25552 65644 25563 65655".split()
        )
    ),
    **dict(zip("STUVWXYZ", "34216 72222 55557 55552 55775 55255 55222 71247".split())),
    **dict(
        zip(
            "0123456789",
            "75557 26227 61247 61216 55711 74616 34757 71222 75757 75716".split(),
        )
    ),
    **dict(
        zip(
            " .,:-+_/'?",
            "00000 00002 00024 02020 00700 02720 00007 11244 22000 61202".split(),
        )
    ),
    **dict(zip('"()[]', "55000 12221 42224 64446 31113".split())),
}
# Two extra rows above a letter for its accent: grave, acute, circumflex, tilde, diaeresis, ring or caron.
_ACCENTS = {
    "": "00",
    **dict(
        zip(
            "\u0300\u0301\u0302\u0303\u0308\u030a\u030c", "42 12 25 36 50 22 52".split()
        )
    ),
}
_DOT, _ADVANCE, _LINE_HEIGHT = 2, 8, 22
_TITLE_COLUMNS = (RIGHT - LEFT) // _ADVANCE


def render_line_chart(
    title: str, epoch_days: np.ndarray, lines: Mapping[str, np.ndarray]
) -> bytes:
    """Render one or two named lines against days since 1970 as a PNG with a title, axis limit labels and a legend.

    Long titles wrap and increase the image height. Distinct titles render differently; see :func:`_text_to_glyphs`.
    The title is also stored in the PNG ``Title`` metadata.
    """
    glyphs = _text_to_glyphs(title)
    title_lines = [
        glyphs[start : start + _TITLE_COLUMNS]
        for start in range(0, len(glyphs), _TITLE_COLUMNS)
    ]
    canvas = np.zeros((HEIGHT + _LINE_HEIGHT * len(title_lines[1:]), WIDTH), np.uint8)
    for index, line in enumerate(title_lines):
        _draw_glyphs(canvas, line, LEFT, TOP - 28 + _LINE_HEIGHT * index)
    image = canvas[-HEIGHT:]
    image[[TOP, BOTTOM], LEFT : RIGHT + 1] = image[TOP:BOTTOM, [LEFT, RIGHT]] = _FRAME
    y_min = min(map(np.min, lines.values()))
    y_max = max(map(np.max, lines.values()))
    for value, top in ((y_max, TOP), (y_min, BOTTOM)):
        _write(image, f"{value:>7.4g}", 6, top - 4)
    for day, left in ((epoch_days[0], LEFT), (epoch_days[-1], RIGHT - 10 * _ADVANCE)):
        _write(image, str(np.datetime64(int(day), "D")), left, BOTTOM + 10)
    for index, (name, values) in enumerate(lines.items()):
        colour = _FIRST_LINE + index
        legend_x = 300 + 120 * index
        _draw_line(
            image,
            _scale_to_range(epoch_days, epoch_days[0], epoch_days[-1], LEFT, RIGHT),
            _scale_to_range(values, y_min, y_max, BOTTOM, TOP),
            colour,
        )
        _draw_line(
            image, np.array([legend_x, legend_x + 28]), np.array([378, 378]), colour
        )
        _write(image, name, legend_x + 36, 374)
    return _encode_png(canvas, title)


def _scale_to_range(
    values: np.ndarray, low: float, high: float, start: int, end: int
) -> np.ndarray:
    with np.errstate(all="ignore"):
        return start + (end - start) * np.nan_to_num(
            (values - low) / (high - low), nan=0.5
        ).clip(0, 1)


def _draw_line(image: np.ndarray, xs: np.ndarray, ys: np.ndarray, colour: int) -> None:
    arc_lengths = np.concatenate(([0], np.hypot(np.diff(xs), np.diff(ys)).cumsum()))
    steps = np.linspace(0, arc_lengths[-1], int(arc_lengths[-1]) + 2)
    columns, rows = (
        np.interp(steps, arc_lengths, coords).astype(int) for coords in (xs, ys)
    )
    image[rows[:, None] + [0, 0, 1, 1], columns[:, None] + [0, 1, 0, 1]] = colour


def _text_to_glyphs(text: str) -> list[str]:
    """Convert text to bitmap glyphs. The font is single-case, so uppercase letters are underlined.

    Unsupported characters and square brackets are escaped as a bracketed hex code point, such as ``[3B1]``.
    """
    glyphs = []
    for character in text:
        decomposed = unicodedata.normalize("NFD", character)
        letter, accent = decomposed[0], decomposed[1:]
        is_in_font = (
            letter.isascii()
            and letter not in "[]"
            and letter.upper() in _GLYPHS
            and accent in _ACCENTS
        )
        if is_in_font and unicodedata.is_normalized("NFC", character):
            glyphs.append(_build_glyph(letter.upper(), accent, letter.isupper()))
        else:
            glyphs += map(_build_glyph, f"[{ord(character):X}]")
    return glyphs


def _build_glyph(letter: str, accent: str = "", is_underlined: bool = False) -> str:
    return f"{_ACCENTS[accent]}0{_GLYPHS[letter]}0{7 * is_underlined}"


def _write(image: np.ndarray, label: str, left: int, top: int) -> None:
    _draw_glyphs(image, _text_to_glyphs(label.lower()), left, top)


def _draw_glyphs(image: np.ndarray, glyphs: list[str], left: int, top: int) -> None:
    """Draw one line of glyphs with the top of the letters at pixel row ``top``. Accents extend above it."""
    rows = np.array([list(map(int, glyph)) for glyph in glyphs]).T
    bitmap = (rows[:, :, None] << 1 >> [3, 2, 1, 0] & 1).reshape(len(rows), -1)
    ys, xs = bitmap.repeat(_DOT, 0).repeat(_DOT, 1).nonzero()
    image[top - 3 * _DOT + ys, left + xs] = _INK


def _encode_png(image: np.ndarray, title: str) -> bytes:
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", WIDTH, len(image), 8, 3, 0, 0, 0),
        b"PLTE" + _PALETTE,
        b"iTXtTitle" + bytes(5) + title.encode(),
        b"IDAT" + zlib.compress(np.pad(image, ((0, 0), (1, 0))).tobytes()),
        b"IEND",
    )
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)
