"""Column-name sanitizing applied when the raw export lands in bronze.

Columnar files reject some characters in field names. A name is rewritten only
when it holds one of them; the rewrite then turns spaces and '/' into '_' and
deletes parentheses, and changes nothing else. So 'a/b' and 'a;b' keep their
names while 'Wind Speed(mph)' becomes 'Wind_Speedmph'.
"""

from __future__ import annotations

from collections.abc import Iterable

# Characters whose presence triggers the rename: space ( ) ; { } = newline tab.
TRIGGER_CHARACTERS = (" ", "(", ")", ";", "{", "}", "=", "\n", "\t")

# Replacements applied to a triggered name, in order.
REPLACEMENTS = ((" ", "_"), ("(", ""), (")", ""), ("/", "_"))


class ColumnNameCollision(ValueError):
    """Two sanitized names are equal when letter case is ignored."""


def sanitize_name(name: str) -> str:
    """Sanitize one column name."""
    if not any(ch in name for ch in TRIGGER_CHARACTERS):
        return name
    for old, new in REPLACEMENTS:
        name = name.replace(old, new)
    return name


def sanitized_names(names: Iterable[str]) -> list[str]:
    """Sanitize all names of a table, failing on a case-insensitive collision."""
    names = list(names)
    result = [sanitize_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, result):
        key = new.lower()
        if key in seen:
            raise ColumnNameCollision(
                f"columns {seen[key]!r} and {original!r} both become {new!r}"
            )
        seen[key] = original
    return result
