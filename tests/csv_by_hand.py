"""A character-by-character reference CSV parser, used to verify the regex-based parser."""

from collections.abc import Iterable


def expected_records(files: Iterable[tuple[str, str | None]]) -> list[tuple]:
    """Return the file name and four fields of every record in the well-formed files."""
    rows = []
    for name, content in files:
        records = (_records((content or "").removeprefix("\ufeff")) or [])[1:]
        if all(len(record) == 4 for record in records):
            rows += [(name, *(field or None for field in record)) for record in records]
    return rows


def _records(text: str) -> list[list[str]] | None:
    """Parse all records, or return ``None`` if a quoted field is not properly closed."""
    records, fields, pos = [], [], 0

    def get_newline_length() -> int:
        return 2 if text.startswith("\r\n", pos) else int(text.startswith("\n", pos))

    while pos < len(text) or fields:
        if not fields and get_newline_length():
            pos += get_newline_length()
            continue
        field = ""
        if text.startswith('"', pos):
            pos += 1
            while text.startswith('""', pos) or not text.startswith('"', pos):
                if pos >= len(text):
                    return None
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while pos < len(text) and text[pos] != "," and not get_newline_length():
                field += text[pos]
                pos += 1
        fields.append(field)
        if text.startswith(",", pos):
            pos += 1
        elif pos >= len(text) or get_newline_length():
            records.append(fields)
            fields, pos = [], pos + get_newline_length()
        else:
            return None
    return records
