"""DuckDB statements that restate what some jobs return, used to check them.

Each statement runs over views named after the tables (``auth_inputs``,
``auth_lines``, ``auth_state``, ``violation_codes``). Statements may refer to
derived relations, supplied here as common table expressions when used:

* ``messages``: the distinct messages of the log;
* ``verdicts``: the flagship verdict statement; ``verdicts_I_N`` is the same
  with an interval of I seconds and a burst size of N;
* ``tx_windows``: every valid transaction with its anchored window;
* ``context``: every valid event with its key's state before it.

The files live in ``sql/`` beside this module, one per job they describe.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).resolve().parent / "sql"

_MESSAGES = "SELECT DISTINCT ON (log_partition, log_offset) * FROM auth_inputs"
_VARIANT = re.compile(r"\bverdicts_(\d+)_(\d+)\b")

# How an account record is keyed, and the order within a key: by its own
# account id in offset order, or (the original single-key design) always on
# the default key in (partition, offset) order.
_KEYINGS = {
    "account": ("coalesce(account.account_id, 'default-account-id')", "log_offset, log_partition"),
    "reference": ("'default-account-id'", "log_partition, log_offset"),
}


def _text(name: str, interval_s: int = 120, max_txns: int = 3, keying: str = "account") -> str:
    account_key, key_order = _KEYINGS[keying]
    return (
        (_DIR / f"{name}.sql")
        .read_text()
        .replace("${interval_us}", str(int(interval_s) * 1_000_000))
        .replace("${max_txns}", str(int(max_txns)))
        .replace("${account_key}", account_key)
        .replace("${key_order}", key_order)
    )


def _code(body: str) -> str:
    return re.sub(r"--[^\n]*", "", body)


def _uses(body: str) -> list[str]:
    """Derived relations a statement refers to, in an order that defines each before use."""
    code = _code(body)
    used = [n for n in ("messages", "tx_windows", "context") if re.search(rf"\b{n}\b", code)]
    if "context" in used:
        used = list(dict.fromkeys(["messages", "tx_windows", *used]))
    if "tx_windows" in used and "messages" not in used:
        used.insert(0, "messages")
    if re.search(r"\bverdicts\b", code):
        used.append("verdicts")
    used += sorted(set(m.group(0) for m in _VARIANT.finditer(code)))
    return used


def _definition(name: str, **params) -> str:
    if name == "messages":
        return _MESSAGES
    if name == "verdicts":
        return _text("authorize_inputs", **params)
    variant = _VARIANT.fullmatch(name)
    if variant:
        return _text(
            "authorize_inputs",
            interval_s=int(variant.group(1)),
            max_txns=int(variant.group(2)),
            keying=params.get("keying", "account"),
        )
    return _text(name, **params)


def statement(name: str, **params) -> str:
    """The DuckDB statement of job ``name``, with the derived relations it uses defined.

    ``params`` change the verdict statement: ``interval_s`` and ``max_txns``
    (120 s and 3 by default) and ``keying`` (``"account"`` or ``"reference"``).
    """
    body = _text(name, **params)
    needed = _uses(body)
    if not needed:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_definition(n, **params)}\n)" for n in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
