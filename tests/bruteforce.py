"""Plain-Python restatements of the loader rules, used as test oracles."""

from __future__ import annotations

import collections
import csv
import re

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def period(path: str):
    parts = path.split("/")
    if len(parts) < 2:
        return None
    name, parent = parts[-1], parts[-2]
    if not name.endswith(".psv") or not re.fullmatch(r"[0-9]{4}", parent):
        return None
    m = re.match(r"round([0-9]+)", name[:-4], re.I)
    return (int(parent), int(m.group(1))) if m else None


def parse_line(line: str):
    """(reason, values): reason is 'short', 'blank', 'bad_rank' or None."""
    if line.endswith("\r"):
        line = line[:-1]
    fields = next(csv.reader([line], delimiter="#"), [])
    if len(fields) < 7:
        return "short", None
    if not any(f.strip() for f in fields[:7]):
        return "blank", None
    vals = []
    for i in range(7):
        v = fields[i].strip()
        if i >= 5:
            if v == "Gender-Neutral":
                v = -1.0
            elif v == "":
                v = None
            elif NUMBER.fullmatch(v):
                v = float(v)
            else:
                return "bad_rank", None
        vals.append(v)
    return None, tuple(vals)


def load(rows):
    """rows: dicts with path, line_no, line. Returns ({(path, line_no): values + (year, round)},
    {(path, line_no): reason})."""
    loaded, skipped = {}, {}
    for r in rows:
        per = period(r["path"])
        if per is None or r["line_no"] == 1:
            continue
        reason, vals = parse_line(r["line"])
        key = (r["path"], r["line_no"])
        if reason:
            skipped[key] = reason
        else:
            loaded[key] = vals + per
    return loaded, skipped


def copies(rows):
    """Groups of accepted paths with identical line lists: {first: (others, n)}."""
    files = collections.defaultdict(dict)
    for r in rows:
        if period(r["path"]) is not None:
            files[r["path"]][r["line_no"]] = r["line"]
    groups = collections.defaultdict(list)
    for p, ls in files.items():
        groups[tuple(sorted(ls.items()))].append(p)
    out = {}
    for key, paths in groups.items():
        if len(paths) > 1:
            paths = sorted(paths, key=lambda s: s.encode())
            out[paths[0]] = (paths[1:], len(key))
    return out
