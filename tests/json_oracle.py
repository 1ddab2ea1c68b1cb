"""A brute-force Python decoder of click envelopes, to check the Spark decoding against.

Bare (unquoted) field names are quoted first, then the line is read with the
standard JSON parser; the envelope rules are applied on the result.
"""

import json

FIELDS = ("ak", "udid", "op", "ts", "uid", "sid", "ip", "av", "dm", "ch", "ifa")


def quote_bare_names(text):
    """Put quotes around unquoted object keys (identifier characters only)."""
    out, i, n, in_str, expect_key = [], 0, len(text), False, False
    while i < n:
        c = text[i]
        if in_str:
            out.append(c)
            if c == "\\":
                out.append(text[i + 1] if i + 1 < n else "")
                i += 2
                continue
            if c == '"':
                in_str = False
            i += 1
            continue
        if c == '"':
            in_str, expect_key = True, False
        elif c in "{,":
            expect_key = True
        elif expect_key and (c.isalpha() or c in "_$"):
            j = i
            while j < n and (text[j].isalnum() or text[j] in "_$"):
                j += 1
            k = j
            while k < n and text[k] in " \t\r\n":
                k += 1
            if k < n and text[k] == ":":
                out.append('"' + text[i:j] + '"')
                i, expect_key = j, False
                continue
            expect_key = False
        elif not c.isspace():
            expect_key = False
        out.append(c)
        i += 1
    return "".join(out)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(value):
    """The envelope as a dict, or None when the line is malformed."""
    if value is None or not value.strip():
        return None
    try:
        obj = json.loads(quote_bare_names(value))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    param = obj.get("param")
    if param is not None and not isinstance(param, dict):
        return None
    event = {f: as_text(obj.get(f)) for f in FIELDS}
    event["param"] = None if param is None else {k: as_text(v) for k, v in param.items()}
    return event


def data_items(param):
    if not param or "DATA" not in param or param["DATA"] is None:
        return None
    try:
        items = json.loads(param["DATA"])
    except ValueError:
        return "bad"
    if not isinstance(items, list):
        return "bad"
    return [as_text(x) for x in items]
