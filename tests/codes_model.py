"""Plain-Python statement of the diagnosis cleaning steps, used to check the Spark version."""

from __future__ import annotations

import re

from claimflow.operators.codes import REPAIR_RULES

_RULES = dict(REPAIR_RULES)


def _ws_strip(s: str) -> str:
    return s.strip()


def _alnum(s: str) -> bool:
    return bool(re.search(r"[a-zA-Z]", s)) and bool(re.search(r"[0-9]", s))


def clean(text, rules=_RULES, pattern=False):
    if text is None:
        return []
    out = []
    for piece in text.split(","):
        p = piece.replace('"', "").replace("'", "").replace("nan", "")
        p = _ws_strip(p)
        if p.endswith("."):
            p = p[:-1]
        p = p.upper()
        keep = _alnum(p)
        for part in p.split("&"):
            part = part if keep else ""
            for word in part.split(" "):
                token = _ws_strip("" if len(word) > 10 else word)
                if pattern:
                    code = r"[A-Z][0-9]{2}(?:\.[0-9])?"
                    if re.fullmatch(rf"{code}(?:[.-]?{code})+", token):
                        token = ",".join(re.findall(code, token))
                else:
                    token = rules.get(token, token)
                ok = _alnum(token)
                for final in token.split(","):
                    final = final if ok else ""
                    for ch in ".[]\\/":
                        final = final.replace(ch, "")
                    out.append(final if 3 <= len(final) <= 6 else None)
    return out
