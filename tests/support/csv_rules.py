"""Pure-Python reference for parsing a single CSV file, inferring its column types and rendering it as Markdown."""

import re

_FIELD = re.compile(r'"((?:[^"]|"")*)"(?!")|([^",\r\n]*)')
_MISSING = re.compile(
    r"NA|N/A|n/a|<NA>|#NA|#N/A( N/A)?|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)"
)
_TYPES = {
    "boolean": "(?ai)true|false",
    "integer": "[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
}


def records(text: str) -> list[list[str]] | None:
    """Parse CSV text into a header and records padded with empty cells. Return None if it is empty or malformed."""
    text = text.removeprefix(chr(0xFEFF)) + "\n"
    pos = 0
    rows = []
    while pos < len(text):
        if text[pos] not in "\r\n":
            rows.append([])
            pos -= 1
            while not rows[-1] or text[pos] == ",":
                field = _FIELD.match(text, pos + 1)
                rows[-1].append(
                    field[2] if field[1] is None else field[1].replace('""', '"')
                )
                pos = field.end()
            if text[pos] not in "\r\n" or len(rows[-1]) > len(rows[0]):
                return None
        pos += 1
    return [row + [""] * (len(rows[0]) - len(row)) for row in rows] or None


def column_type(cells) -> str:
    non_empty = [cell for cell in cells if cell]
    matching_types = (
        name
        for name, pattern in _TYPES.items()
        if all(re.fullmatch(pattern, cell) for cell in non_empty)
    )
    return next(matching_types, "text") if non_empty else "empty"


def reference_markdown(text: str) -> list[str]:
    def to_single_line(cell: str) -> str:
        return re.sub(r"\r\n|\r|\n", " ", cell).strip(" ")

    columns = []
    for header, *cells in zip(*records(text) or []):
        cells = ["" if _MISSING.fullmatch(cell) else cell for cell in cells]
        dtype = column_type(cells)
        if dtype == "integer" and all(cells):
            formatted = [str(int(cell)) for cell in cells]
        elif dtype in ("integer", "decimal"):
            formatted = ["%g" % float(cell or "nan") for cell in cells]
        else:
            formatted = [
                (
                    "nan"
                    if not cell
                    else cell.title() if dtype == "boolean" else to_single_line(cell)
                )
                for cell in cells
            ]
        width = max([len(to_single_line(header)) + 2, *map(len, formatted)])
        pad = str.ljust if dtype in ("text", "boolean") else str.rjust
        header_cell, *body_cells = (
            f" {pad(cell, width)} " for cell in [to_single_line(header), *formatted]
        )
        columns.append([header_cell, pad(":", width + 2, "-"), *body_cells])
    return [f"|{'|'.join(line)}|" for line in zip(*columns)]
