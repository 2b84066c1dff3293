"""The flat file format, character by character, to check the library's expressions against."""

from __future__ import annotations

from random import Random

from logcellar.functions.text import TRIM_CHARS

_SPECIAL_TOKENS = [
    *"a1 \t\n\r,\"\\#'\x00\x1f\x85\u00e9\u2028\ufeff\uffff\U0001f600",
    "\\N",
    "\r\n",
]


def random_texts(count: int) -> list[str]:
    """Short texts made of the characters that CSV code tends to get wrong."""
    random = Random(1)
    return [
        "".join(random.choices(_SPECIAL_TOKENS, k=random.randint(0, 6)))
        for _ in range(count)
    ]


def format_record(offset: int, value: str | None) -> str:
    if value is None:
        return f"{offset},"
    value = value.strip(TRIM_CHARS)
    if not value or set(value) & set(',"\r\n'):
        value = quote_field(value)
    return f"{offset},{value}"


def quote_field(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def parse_file(text: str) -> list[tuple[str | None, str | None]]:
    """Return the first two fields of each record, with None for an empty or missing one."""
    found, position = [], 0
    while position < len(text):
        if text[position] == "\n":
            position += 1
            continue
        fields, ended_by = [], ","
        while ended_by == ",":
            field, position = _read_field(text, position)
            fields.append(field or None)
            ended_by = text[position : position + 1]
            position = position + 1
        found.append((fields[0], fields[1] if len(fields) > 1 else None))
    return found


def _read_field(text: str, position: int) -> tuple[str, int]:
    field = ""
    if text[position : position + 1] == '"':
        position += 1
        while position < len(text) and text[position] != '"':
            if text[position : position + 2] in ('\\"', "\\\\"):
                position += 1
            field += text[position]
            position += 1
        position += 1
    while position < len(text) and text[position] not in ",\n":
        field += text[position]
        position += 1
    return field, position
