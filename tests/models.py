"""Small plain-Python models of the text rules, written from their specification.

They process one text at a time and serve only as independent checks of the
Spark jobs, which must give the same answers on every input.
"""

from __future__ import annotations

import math
import re
import string
from decimal import ROUND_HALF_UP, Decimal

from murmur.operators.sentiment import IDIOMS

WS = re.compile("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
                "\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def clean(text):
    return WS.sub(" ", text or "").strip(" ")


def _upper(w):
    return w.upper() == w and w.lower() != w


def sentiment(text, lexicon, up, down, negators):
    raw = [w for w in clean(text).split(" ") if len(w) > 1]
    toks = []
    for w in raw:
        s = w.strip(string.punctuation)
        toks.append(s if len(s) > 1 else w)
    low = [t.lower() for t in toks]
    caps = sum(_upper(t) for t in toks)
    capdiff = 0 < caps < len(toks)
    but = low.index("but") if "but" in low else -1
    role_in_lex = {w for w in set(up) | set(down) | set(negators) | {"never", "so", "this", "least"}
                   if w in lexicon}

    def neg(w):
        return w.lower() in negators or "n't" in w.lower()

    ends, inside = {}, set()
    for i in range(len(low)):
        for n in (2, 3):
            phrase = " ".join(low[i:i + n])
            if phrase in IDIOMS and i + n <= len(low):
                ends[i + n - 1] = IDIOMS[phrase]
                inside |= set(range(i, i + n - 1))

    total = Decimal(0)
    for i, t in enumerate(toks):
        lw = low[i]
        if i in inside:
            continue
        if i not in ends:
            if lw not in lexicon or lw in up or lw in down:
                continue
            if lw == "kind" and i + 1 < len(low) and low[i + 1] == "of":
                continue
        v = ends[i] if i in ends else lexicon[lw]
        if _upper(t) and capdiff:
            v = v + 0.733 if v > 0 else v - 0.733
        for k in (1, 2, 3):
            if i - k < 0 or low[i - k] in role_in_lex:
                continue
            p = toks[i - k]
            s = 0.293 if low[i - k] in up else (-0.293 if low[i - k] in down else 0.0)
            if v < 0:
                s = -s
            if s != 0 and _upper(p) and capdiff:
                s = s + 0.733 if v > 0 else s - 0.733
            v = v + s * (1.0, 0.95, 0.9)[k - 1]
            if k == 1:
                if neg(p):
                    v *= -0.74
            else:
                if low[i - k] == "never" and low[i - k + 1] in ("so", "this"):
                    v *= {2: 1.5, 3: 1.25}[k]
                elif neg(p):
                    v *= -0.74
        if i >= 1 and low[i - 1] == "least" and "least" not in role_in_lex and (
                i < 2 or low[i - 2] not in ("at", "very")):
            v *= -0.74
        if but >= 0 and i < but:
            v *= 0.5
        elif but >= 0 and i > but:
            v *= 1.5
        total += Decimal(v).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)
    s = float(total)
    t = clean(text)
    amp = min(t.count("!"), 4) * 0.292
    q = t.count("?")
    amp += 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
    if s > 0:
        s += amp
    elif s < 0:
        s -= amp
    score = s / math.sqrt(s * s + 15)
    return float(Decimal(repr(score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def ranked_phrases(text, stops):
    low = re.sub(r"[\x00-\x08]", "", clean(text)).lower()
    sentences = re.split(r"(?<=[.!?]) ", low)
    runs = []
    for sent in sentences:
        toks = re.findall(r"[\w]+|[^\s\w]+", sent)
        cur = []
        for t in toks:
            if t in stops or (len(t) == 1 and t in string.punctuation):
                runs.append(cur)
                cur = []
            else:
                cur.append(t)
        runs.append(cur)
    runs = [r for r in runs if 2 <= len(r) <= 4]
    freq, deg = {}, {}
    for r in runs:
        for w in r:
            freq[w] = freq.get(w, 0) + 1
            deg[w] = deg.get(w, 0) + len(r)
    scored = [(round(sum(deg[w] / freq[w] for w in r), 9), " ".join(r)) for r in runs]
    scored.sort(reverse=True)
    return [p for _, p in scored]


def select(ranked, fillers, limit=5):
    out = []
    for p in ranked:
        if p is None or p in fillers or len(p) < 5:
            continue
        if p.replace(" ", "").isdecimal():
            continue
        if p in out:
            continue
        out.append(p)
        if len(out) == limit:
            break
    return out


def cloud_terms(rows, stops, threshold=30.0, top=50):
    """rows: (label, phrase). Returns {label: [(term, count), ...]} best first."""
    from collections import Counter

    def xlogx(v):
        return v * math.log(v) if v > 0 else 0.0

    def llr(c12, c1, c2, n):
        k11, k12, k21, k22 = c12, c1 - c12, c2 - c12, n - c1 - c2 + c12
        cells = xlogx(k11) + xlogx(k12) + xlogx(k21) + xlogx(k22)
        return 2.0 * (cells - xlogx(k11 + k12) - xlogx(k21 + k22)
                      - xlogx(k11 + k21) - xlogx(k12 + k22) + xlogx(n))

    out = {}
    for label in sorted({r[0] for r in rows}):
        words, pairs = Counter(), Counter()
        for lab, phrase in rows:
            if lab != label:
                continue
            toks = [re.sub(r"'s$", "", t) for t in re.findall(r"\w[\w']*", phrase.lower())]
            toks = [t for t in toks if t and not t.isdigit() and t not in stops]
            words.update(toks)
            pairs.update(zip(toks, toks[1:]))
        fold = {w: w[:-1] for w in words if w.endswith("s") and not w.endswith("ss")
                and w[:-1] in words}
        uni = Counter()
        for w, c in words.items():
            uni[fold.get(w, w)] += c
        bi = Counter()
        for (a, b), c in pairs.items():
            bi[(fold.get(a, a), fold.get(b, b))] += c
        n = sum(bi.values())
        colloc = {p: c for p, c in bi.items()
                  if p[0] != p[1] and llr(c, uni[p[0]], uni[p[1]], n) > threshold}
        taken = Counter()
        for (a, b), c in colloc.items():
            taken[a] += c
            taken[b] += c
        terms = {w: c - taken[w] for w, c in uni.items() if c - taken[w] > 0}
        terms.update({f"{a} {b}": c for (a, b), c in colloc.items()})
        out[label] = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    return out
