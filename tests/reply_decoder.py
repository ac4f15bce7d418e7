"""Straightforward reply decoder used as an independent check.

It decodes one stored reply body at a time with the standard-library JSON and
XML parsers, so tests can compare the Spark decoder against it row by row.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

_INT = re.compile(r"[+-]?[0-9]+")


def _fitment(hit: ET.Element) -> int | None:
    node = hit.find("aplicacion")
    if node is None:
        return 0
    text = (node.text or "").strip()
    if not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def decode(body: str | None, cap: int = 30):
    """Return (status, n_results, hits) for one reply body."""
    if body is None:
        return "failed", None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return "failed", None, None
    data = doc.get("data") if isinstance(doc, dict) else None
    xml = data.get("results") if isinstance(data, dict) else None
    if not isinstance(xml, str):
        return "failed", None, None
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "failed", None, None
    if root.tag != "busqueda":
        return "failed", None, None
    children = list(root)
    if not children and not root.attrib and not (root.text or "").strip():
        return "empty", 0, []
    rows = [c for c in children if c.tag == "fila"]
    if not rows:
        return "bad_shape", None, None
    if any(r.find("numero_refax") is None for r in rows[:cap]):
        return "bad_shape", None, None
    hits = []
    for r in rows:
        node = r.find("numero_refax")
        sku = None if node is None or not node.text else node.text
        hits.append((sku, _fitment(r)))
    return "ok", len(rows), hits
