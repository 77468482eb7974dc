"""A plain-Python reading of the delivery CSV dialect, used as a test oracle.

Fields are split on commas outside double quotes; a quoted field loses its
enclosing quotes and reads ``""`` as one quote; an unquoted empty field or
``\\N`` is None and a quoted empty field is ''.
"""

from __future__ import annotations

NULL_TOKEN = "\\N"


def split_line(line: str) -> list[str | None]:
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
            value = "".join(buf)
            fields.append(None if value == NULL_TOKEN else value)
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            value = line[i:j]
            fields.append(None if value in ("", NULL_TOKEN) else value)
            i = j
        if i >= n:
            return fields
        i += 1


def land(lines: list[tuple], feed: str, width: int) -> list[tuple]:
    """Rows of ``(file_name, line_no, *fields, delivered_at)`` for one feed."""
    out = []
    for file_name, line_feed, line_no, line, delivered_at in lines:
        if line_feed != feed or line_no == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = split_line(line)[:width]
        fields += [None] * (width - len(fields))
        out.append((file_name, line_no, *fields, delivered_at))
    return out
