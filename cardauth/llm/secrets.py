"""Secret scans with linking of multipart credentials.

Three kinds of spans are secrets by their form alone: assignments to names such
as ``password``, access key identifiers and long hexadecimal strings. Weaker
candidates (identifiers in capitals, random-looking strings and endpoints) are
common in clean texts. They are reported only where complementary parts meet:
an identifier or an endpoint with a secret, in one paragraph and close together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardauth.llm.tables import map_rows

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

#: Weak parts: an identifier, a random-looking string, the place that they open.
IDENTIFIER = re.compile(r"\b(?=[A-Z]*\d)(?=\d*[A-Z])[A-Z0-9]{16,32}\b", re.ASCII)
_TOKEN = "A-Za-z0-9+/_-"
#: All conditions look at the string itself, so a long text without spaces is read once.
RANDOM = re.compile(
    rf"(?<![A-Za-z0-9+/=_-])(?=[{_TOKEN}]{{20}})(?=[A-Za-z+/_-]*\d)(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
    rf"[{_TOKEN}]{{20,}}={{0,2}}(?![A-Za-z0-9+/=_-])",
    re.ASCII,
)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}", re.ASCII)
SCOPE = re.compile(r"\n[\x20\t\r]*\n")
#: Characters between two parts of one credential, at most.
REACH = 200

KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")
#: Texts without any of this have no span: endpoints and identifiers never count alone.
HINT = (
    r"(?i:passw|secret|token|api_?key)|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"
    r"|[A-Za-z0-9+/_-]{20}"
)


def scan(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) in code points, by start and kind; the end is exclusive."""
    strong = [m.span() + (0,) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    strong += [m.span() + (1,) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    strong += [m.span() + (2,) for m in HEX.finditer(text)]
    return sorted((a, kind, b) for a, b, kind in [*strong, *linked_parts(text, strong)])


def linked_parts(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak spans (start, end, kind) that lie near a complementary part in their scope."""
    strong = sorted(strong)
    taken = [start for start, _, _ in strong]

    def free(start: int, end: int) -> bool:
        before = bisect_left(taken, end)
        return not any(b > start for _, b, _ in strong[max(0, before - 3) : before])

    secrets = [(*m.span(), 4) for m in RANDOM.finditer(text) if free(*m.span())]
    keys = [(*m.span(), 3) for m in IDENTIFIER.finditer(text) if free(*m.span())]
    if not (secrets or strong):
        return []
    # an endpoint may have a secret in its path or query
    keys += [(*m.span(), 5) for m in ENDPOINT.finditer(text) if free(m.start(), m.start() + 1)]
    borders = [m.start() for m in SCOPE.finditer(text)]

    def near(spans: list, others: list) -> list:
        """The spans that have one of ``others`` within reach: only the nearest on each side matter."""
        others = sorted(others)
        starts = [start for start, _, _ in others]
        # of those that start before a span, the nearest is the one that ends last
        last = list(accumulate(others, lambda a, b: max(a, b, key=lambda span: span[1])))
        found = []
        for span in spans:
            k = bisect_left(starts, span[0])
            for other in last[max(0, k - 1) : k] + others[k : k + 1]:
                first, second = sorted((span, other))
                close = second[0] - first[1] <= REACH
                if close and bisect_left(borders, first[0]) == bisect_left(borders, second[0]):
                    found.append(span)
                    break
        return found

    openers = keys + [span for span in strong if span[2] == 1]
    sealed = secrets + [span for span in strong if span[2] != 1]
    return near(secrets, openers) + near(keys, sealed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, spans) with all spans of each text, as structs (kind, start, end).

    Whole texts are read; null and empty ones have no spans. There is one row for
    each row of ``docs``, and other columns don't matter.
    """

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text")
            hinted = pc.match_substring_regex(texts, HINT).fill_null(False).to_pylist()
            rows = [
                [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in scan(text.as_py())]
                if hint
                else []
                for text, hint in zip(texts, hinted, strict=True)
            ]
            return {"doc_id": batch.column("doc_id"), "spans": rows}

        return work

    schema = "doc_id long, spans array<struct<kind string, start int, end int>>"
    return map_rows(docs.select("doc_id", F.col("text")), schema, make)
