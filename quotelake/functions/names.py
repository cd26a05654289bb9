"""Snake-case naming of raw columns."""

from __future__ import annotations

SEPARATORS = ".-"


def _starts_word(before: str, char: str, after: str) -> bool:
    """Whether a capital begins a word: after a small letter or digit, or before a small letter."""
    def small(c: str) -> bool:
        return "a" <= c <= "z"

    return "A" <= char <= "Z" and (small(before) or "0" <= before <= "9" or small(after))


def snake_case(name: str) -> str:
    """Snake-case form of one column name.

    Blanks, dots and hyphens part words, and so does a capital that begins a
    word; parts are joined by single underscores, in lower case.
    ``'Adj Close' -> 'adj_close'``, ``'HTTPServer' -> 'http_server'``.
    """
    name = name.strip()
    out: list[str] = []
    for before, char, after in zip(" " + name, name, name[1:] + " "):
        parts = char.isspace() or char in SEPARATORS or char == "_"
        if (parts or (out and _starts_word(before, char, after))) and out[-1:] != ["_"]:
            out.append("_")
        if not parts:
            out.append(char)
    return "".join(out).lower()


class ColumnNameCollision(ValueError):
    """Two source columns map to the same snake-case name."""


def snake_case_mapping(names: list[str]) -> list[tuple[str, str]]:
    """``(source, snake)`` pairs in the given order; raises on a collision."""
    pairs = [(name, snake_case(name)) for name in names]
    seen: dict[str, str] = {}
    for source, snake in pairs:
        if snake in seen:
            raise ColumnNameCollision(
                f"columns {seen[snake]!r} and {source!r} both become {snake!r}"
            )
        seen[snake] = source
    return pairs
