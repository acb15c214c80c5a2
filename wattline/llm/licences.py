"""Licence scan: notice phrases and identifier tags.

One Aho-Corasick automaton finds all phrases in a single pass over the words of a whole text. Where
it finds the words of an identifier tag, the licence expression behind the tag is read from the text
and evaluated with Dijkstra's shunting-yard method.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

# Phrases every scan looks for, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices with their labels.
NOTICES = {
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "isc license": "isc",
    "eclipse public license": "epl", "creative commons zero": "cc0", "public domain": "public-domain",
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd",
}
TAG = "spdx license identifier"
# How freely text under a label may be used again, from 0 (not at all) to 1. Others count as 0.5.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache": 0.9, "cc-by": 0.9, "mpl": 0.7, "epl": 0.7,
    "cc-by-sa": 0.6, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5
STRENGTH = {"or": 1, "and": 2, "with": 3}

# Bytes of words: digits, a-z and everything outside ASCII; A-Z become a-z, all others blanks.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_TAG_AND_EXPRESSION = re.compile(r"spdx[\x00-/:-@\[-`{-\x7f]+license[\x00-/:-@\[-`{-\x7f]+identifier[ \t]*:?[ \t]*([^\r\n]*)", re.I | re.A)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its family for known ones, else the identifier."""
    name = identifier.lower()
    return next((label for label in sorted(FREEDOM, key=len, reverse=True) if re.match(rf"{re.escape(label)}\b", name)), name)


def evaluate_expression(expression: str) -> tuple[set[str], float] | None:
    """Labels of a licence expression and the freedom it grants: ``or`` lets the user take the freer
    side, ``and`` binds to the stricter one, and ``with`` adds an exception, which never binds more.
    Reads up to the first thing that can't go on the expression; None if nothing can be read."""
    values, operators, labels = [], [], set()

    def apply():
        right, left, operator = values.pop(), values.pop(), operators.pop()
        values.append({"or": max, "and": min, "with": lambda a, _: a}[operator](left, right))

    wanted = True  # whether a licence, not an operator, has to follow
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if wanted and word == "(":
            operators.append(word)
        elif wanted and word != ")" and word not in STRENGTH:
            exception = bool(operators) and operators[-1] == "with"
            label = label_of(token)
            if not exception:
                labels.add(label)
            values.append(FREEDOM.get(label, UNKNOWN_FREEDOM))
            wanted = False
        elif not wanted and word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif not wanted and word in STRENGTH:
            while operators and operators[-1] != "(" and STRENGTH[operators[-1]] >= STRENGTH[word]:
                apply()
            operators.append(word)
            wanted = True
        else:
            break
    if wanted and operators and values:  # the expression broke off behind an operator
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    operators = [o for o in operators if o != "("]
    while operators and len(values) > 1:
        apply()
    return (labels, values[0]) if values else None


def scan_text(text: str | None) -> tuple:
    """Words, places of base phrases, first and last word where one starts, base labels, all labels,
    freedom. Null texts have no words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in _automaton().iter(joined)]
    if not hits:
        return len(words), 0, None, None, "", "", 0.0
    base, labels, at, word, free = [], set(), 0, 0, []
    for start, phrase in sorted(hits):
        word, at = word + joined.count(" ", at, start), start
        if phrase in BASE_PHRASES:
            base.append((word, BASE_PHRASES[phrase]))
        if phrase != TAG:
            labels.add(BASE_PHRASES.get(phrase) or NOTICES[phrase])
    free += [FREEDOM[x] for x in labels]
    if any(phrase == TAG for _, phrase in hits):
        for match in _TAG_AND_EXPRESSION.finditer(text):
            if found := evaluate_expression(match[1]):
                labels |= found[0]
                free.append(found[1])
    first, last = (base[0][0], base[-1][0]) if base else (None, None)
    return (len(words), len(base), first, last, ",".join(sorted({x for _, x in base})), ",".join(sorted(labels)), min(free, default=0.0))


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def with_licences(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with what the scan finds in each whole text: ``n_words``, ``n_base`` (places of
    base phrases), ``first_word`` and ``last_word`` (where the first and last of them start; else null),
    ``base_labels``, ``labels`` and ``score`` (the freedom that all notices together leave; 0 without any).
    Columns of these names are replaced; every row gives one row."""
    names = [c.split()[0] for c in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(list(map(scan_text, texts)), columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    found = documents.drop(*names).withColumn("_licences", scan(F.col(text)))
    return found.select("*", "_licences.*").drop("_licences")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return with_licences(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
