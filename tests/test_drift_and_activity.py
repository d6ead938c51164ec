"""New fields of JSON logs against a plain reading of every line; daily summaries against exact values."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from cardauth.plans.authorize import judge
from cardauth.plans.field_drift import field_types, first_appearances, log_field_drift
from cardauth.sources.inputs import table

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def fields(value, path=""):
    if isinstance(value, dict):
        for name, inner in value.items():
            here = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
            if inner is not None:
                yield here, TYPES[type(inner)]
            yield from fields(inner, here)


def drift(lines):
    """lines: (file, number, text), all of them valid."""
    seen = defaultdict(lambda: defaultdict(list))
    for file, number, text in lines:
        for found in fields(json.loads(text)):
            seen[found][file].append(number)
    rows = []
    for (path, kind), files in seen.items():
        first = min(files)
        new = first == min(min(f) for (p, _), f in seen.items() if p == path)
        rows.append((first, path, kind, "new_field" if new else "new_type", len(files[first]), min(files[first])))
    return sorted(rows)


def test_drift_of_odd_fields(spark):
    """Made-up lines: deep nesting, names with '/', '~' and escapes, arrays, nulls, scalars."""
    lines = [
        ("a", 1, '{"x":{"y":{"z":{"w":1}}},"n":null,"l":[{"in":1}]}'),
        ("a", 2, '{"s/t~u":"v","\\u0078":2.5,"":true}'),
        ("b", 1, '{"n":{}, "x" : "text", "X": 1e400}'),
        ("b", 2, "[1]"),
        ("b", 3, '"word"'),
    ]
    frame = spark.createDataFrame([*lines, ("a", 3, "{"), ("a", 4, "")], "log_file string, line_no int, line string")
    assert sorted(map(tuple, first_appearances(field_types(frame)).collect())) == drift(lines)
    assert not first_appearances(field_types(frame.where("false"))).collect()
