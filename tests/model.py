"""Plain-Python models used only by the tests: a sequential authorizer and a
JSON line decoder. They process one event at a time, the simplest possible
statement of the rules, to check the distributed jobs against."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone

DEFAULT_ACCOUNT = "default-account-id"
DEFAULT_TXN = "default-transaction-id"
CODES = [
    "ACCOUNT_ALREADY_INITIALIZED",
    "ACCOUNT_NOT_INITIALIZED",
    "CARD_NOT_ACTIVE",
    "INSUFFICIENT_LIMIT",
    "HIGH_FREQUENCY_SMALL_INTERVAL",
    "DOUBLED_TRANSACTION",
]


@dataclass
class KeyState:
    account: tuple | None = None  # (active, limit)
    last_txn: tuple | None = None  # (tid, acct, merchant, amount, time_us)
    window: tuple | None = None  # (start_us, count)
    extra: dict = field(default_factory=dict)


def judge_sequence(events, interval_s=120, max_txns=3, state: KeyState | None = None):
    """Verdicts of one key's events, given in arrival order.

    Each event is a dict with optional 'account': (active, limit) and
    'txn': (tid, acct, merchant, amount, time_us). Returns (verdicts, state)
    where each verdict is (shown_account, codes).
    """
    st = state or KeyState()
    interval = interval_s * 1_000_000
    out = []
    for ev in events:
        acc = ev.get("account")
        txn = ev.get("txn")
        codes = []
        if acc is not None and st.account is not None:
            codes.append(CODES[0])
        if txn is not None:
            tid, tacct, merchant, amount, t = txn
            if st.account is None:
                codes.append(CODES[1])
            if st.account is not None and not st.account[0]:
                codes.append(CODES[2])
            if st.account is not None and amount > st.account[1]:
                codes.append(CODES[3])
            if st.window is not None and t < st.window[0] + interval and st.window[1] >= max_txns:
                codes.append(CODES[4])
            if (
                st.last_txn is not None
                and t < st.last_txn[4] + interval
                and st.last_txn[:4] == (tid, tacct, merchant, amount)
            ):
                codes.append(CODES[5])
        shown = acc if acc is not None else st.account
        out.append((shown, codes))
        if acc is not None and st.account is None:
            st.account = acc
        if txn is not None:
            t = txn[4]
            if st.window is not None and t < st.window[0] + interval:
                st.window = (st.window[0], st.window[1] + 1)
            else:
                st.window = (t, 1)
            st.last_txn = txn
    return out, st


# ---------------------------------------------------------------------------
# JSON lines
# ---------------------------------------------------------------------------

_ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
)


class _Dup(Exception):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(set(keys)) != len(keys):
        raise _Dup()
    return dict(items)


def _constant(_):
    raise ValueError("non-finite number")


_BAD = object()


def _as_int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return _BAD
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        n = int(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    else:
        return _BAD
    if -(2**31) <= n < 2**31:
        return n
    return _BAD


def _as_bool(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if v in ("true", "false"):
        return v == "true"
    return _BAD


def _as_str(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return _BAD
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def _as_time(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return _BAD
    if isinstance(v, (int, float)):
        return round(v * 1_000_000)
    if isinstance(v, str) and _ISO.match(v):
        s = v.replace("Z", "+00:00")
        if re.search(r"[+-][0-9]{4}$", s):
            s = s[:-2] + ":" + s[-2:]
        try:
            d = datetime.fromisoformat(s)
        except ValueError:
            return _BAD
        return int(round(d.astimezone(timezone.utc).timestamp() * 1_000_000))
    return _BAD


def decode_line(line: str):
    """(reason, decoded) for one line; decoded is None for invalid lines."""
    try:
        doc = json.loads(line, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, _Dup):
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "empty_event", None
    acc = doc.get("account")
    txn = doc.get("transaction")
    has_a = isinstance(acc, dict)
    has_t = isinstance(txn, dict)
    if not (has_a or has_t):
        return "empty_event", None
    if set(doc) - {"account", "transaction"}:
        return "unknown_field", None
    if has_a and set(acc) - {"accountId", "active-card", "available-limit"}:
        return "unknown_field", None
    if has_t and set(txn) - {"transactionId", "accountId", "merchant", "amount", "time"}:
        return "unknown_field", None
    if (acc is not None and not has_a) or (txn is not None and not has_t):
        return "bad_value", None
    out = {"has_account": has_a, "has_txn": has_t}
    a = acc if has_a else {}
    t = txn if has_t else {}
    vals = {
        "account_id": _as_str(a.get("accountId")),
        "active_card": _as_bool(a.get("active-card")),
        "available_limit": _as_int(a.get("available-limit")),
        "transaction_id": _as_str(t.get("transactionId")),
        "txn_account_id": _as_str(t.get("accountId")),
        "merchant": _as_str(t.get("merchant")),
        "amount": _as_int(t.get("amount")),
        "time_us": _as_time(t.get("time")),
    }
    if any(v is _BAD for v in vals.values()):
        return "bad_value", None
    if has_t and vals["time_us"] is None:
        return "missing_time", None
    out.update(vals)
    return None, out
