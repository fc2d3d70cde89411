"""A plain-Python reading of the catalog feed rules, to check the Spark loader."""

from __future__ import annotations

import re

_INT = re.compile(r"-?[0-9]+\Z")


def split_line(line: str) -> list[str] | None:
    """Split one line into fields; None when the quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            field = line[i:] if j < 0 else line[i:j]
            if '"' in field[:1]:
                return None
            fields.append(field)
            if j < 0:
                return fields
            i = j + 1


def parse_line(line: str):
    """Typed 13-tuple for a valid data line, else None."""
    fields = split_line(line)
    if fields is None or len(fields) != 13:
        return None
    price, year, sales = fields[10], fields[11], fields[12]
    if not (_INT.match(price) and _INT.match(year) and _INT.match(sales)):
        return None
    p, y, s = int(price), int(year), int(sales)
    if not (-(2**63) <= p < 2**63 and -(2**31) <= y < 2**31 and -(2**63) <= s < 2**63):
        return None
    return tuple(fields[:10]) + (p, y, s)


def expected_load(rows):
    """(typed rows, rejected keys, header keys) for (source_file, line_no, line) rows."""
    headers = {f: line for f, no, line in rows if no == 1}
    typed, rejected, header = [], [], []
    for f, no, line in rows:
        if line == headers.get(f):
            header.append((f, no))
            continue
        parsed = parse_line(line)
        if parsed is None:
            rejected.append((f, no))
        else:
            typed.append((f, no) + parsed)
    return typed, rejected, header
