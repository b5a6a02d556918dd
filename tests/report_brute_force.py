"""A plain-Python statement of the report rules, used as a brute-force check.

It reads each report file line by line with the ``csv`` module and applies
the documented rules directly, independently of the Spark implementation.
"""

from __future__ import annotations

import csv
import posixpath
import re

CLOSING = {"production": "Date Range:", "lease": "District:", "disposition": "District:"}
HEADING = {"production": "Lease Name", "lease": "Date", "disposition": "Date"}


def kind_of(path: str):
    base = posixpath.basename(path)
    for k in ("production", "lease", "disposition"):
        if base.startswith(k) and base.endswith(".csv"):
            return k
    return None


def fields(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True))


def label_value(line: str, label: str):
    if line[1:1 + len(label)] != label:
        return None
    rest = line[1 + len(label):]
    if '"' in rest:
        rest = rest[:rest.rindex('"')]
    return rest.strip()


def preamble(lines, kind):
    values, closed = {}, False
    for line in lines:
        for label in ("Initial View:", "Well Type:", "District:", "Lease Name:", "Date Range:"):
            v = label_value(line, label)
            if v is not None:
                values[label] = v
        if label_value(line, CLOSING[kind]) is not None:
            closed = True
            break
    return values, closed


def details(lines, kind):
    out = []
    for line in lines:
        stripped = re.sub(r'"([^"]|"")*"', "", line)
        if "," not in stripped:
            continue
        f = fields(line)
        if f[0].strip() in ("", HEADING[kind], "Total"):
            continue
        out.append(f)
    return out


def number(v, drop_commas=True):
    if v is None:
        return 0
    if drop_commas:
        v = v.replace(",", "")
    v = v.strip()
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else 0


def latest(files):
    best = {}
    for path, loaded, body in files:
        if path not in best or loaded > best[path][0]:
            best[path] = (loaded, body)
    return {p: b for p, (_, b) in best.items()}


def lease_rows(files):
    rows = []
    for path, body in latest(files).items():
        if kind_of(path) != "lease":
            continue
        lines = re.split(r"\r?\n", body)
        pre, closed = preamble(lines, "lease")
        if not closed:
            continue
        name_no = pre.get("Lease Name:", "")
        if ", Lease No.:" in name_no:
            name, no = name_no.split(", Lease No.:", 1)[0], name_no.rsplit(", Lease No.:", 1)[1]
        else:
            name, no = name_no, ""
        wt = pre.get("Well Type:", "")
        for f in details(lines, "lease"):
            g = f + [None] * (9 - len(f))
            if wt == "Oil":
                bp, bd, mp, md = (number(g[i]) for i in (1, 2, 3, 4))
            elif wt == "Gas":
                mp, md, bp, bd = (number(g[i]) for i in (1, 2, 3, 4))
            else:
                bp = bd = mp = md = 0
            rows.append((g[0].strip(), mp, md, bp, bd, g[5] or "", number(g[6], drop_commas=False),
                         (g[7] or "").replace('"', ""), number(g[8]), no.strip(), name.strip(), wt,
                         pre.get("District:", ""), path))
    return rows


def production_rows(files):
    rows = []
    for path, body in latest(files).items():
        if kind_of(path) != "production":
            continue
        lines = re.split(r"\r?\n", body)
        pre, closed = preamble(lines, "production")
        if not closed:
            continue
        date = pre.get("Date Range:", "").split("-", 1)[0].strip()
        for f in details(lines, "production"):
            g = f + [None] * (8 - len(f))
            rows.append((pre.get("Initial View:", ""), pre.get("Well Type:", ""), date, g[0] or "",
                         (g[1] or "").strip(), (g[2] or "").strip(), g[3] or "",
                         number(g[4]), number(g[5]), number(g[6]), number(g[7])))
    return rows


def disposition_rows(files, well_type):
    rows = []
    for path, body in latest(files).items():
        if kind_of(path) != "disposition":
            continue
        lines = re.split(r"\r?\n", body)
        pre, closed = preamble(lines, "disposition")
        if not closed or pre.get("Well Type:", "") != well_type:
            continue
        name_no = pre.get("Lease Name:", "")
        name = name_no.split(", Lease No.:", 1)[0].strip()
        no = name_no.rsplit(", Lease No.:", 1)[1].strip() if ", Lease No.:" in name_no else ""
        for f in details(lines, "disposition"):
            g = f + [None] * (23 - len(f))
            rows.append((no, name, well_type, pre.get("District:", ""), g[0].strip(),
                         *[number(g[i]) for i in range(1, 23)]))
    return rows


def audit_rows(files):
    out = []
    for path, body in latest(files).items():
        kind = kind_of(path)
        if kind is None:
            continue
        lines = re.split(r"\r?\n", body)
        _, closed = preamble(lines, kind)
        n = len(details(lines, kind)) if closed else 0
        status = "no_closing_label" if not closed else ("no_rows" if n == 0 else "ok")
        has_total = any(fields(l)[0].strip() == "Total" for l in lines if l != "")
        out.append((path, kind, status, n, has_total))
    return out
