"""Small documents made up for the tests, with odd rows and brute-force helpers."""

from __future__ import annotations

import hashlib

GAP = " \t\n\x0b\x0c\r"
SHARED = "This notice about the use of these pages stands in many documents."
#: Columns whose names the operators use inside.
CLASHES = "text_hash long, pos int, line string, keep int, size long, block int, part int, fp long, row int"
SCHEMA = f"doc_id long, text string, lang string, source string, {CLASHES}"


def prose(seed: int, n_words: int) -> str:
    """Invented words that differ from seed to seed."""
    digests = (hashlib.md5(f"{seed}-{i}".encode()).hexdigest() for i in range(n_words))
    return " ".join("".join("abcdefghijklmnop"[int(c, 16)] for c in d[:4 + int(d[0], 16) % 5]) for d in digests)


def rows() -> list[tuple[int | None, str | None, str | None]]:
    """(doc_id, text, source): ordinary documents, then copies, empty, null, repeated and very long ones."""
    near = prose(900, 400)
    out = [(i, f"{prose(i, 40)}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{prose(i, 5)}", f"host{i % 3}")
           for i in range(30)]
    out += [(100, near, "host0"), (101, near, "host0"), (102, near + " end", "host1")]
    out += [(200, None, "host1"), (201, "", None), (202, " \n\t\n ", "host2"), (203, "word", None)]
    out += [(300, "é ß 漢字 \N{GRINNING FACE}\n" + SHARED, "host2"), (301, prose(7, 30_000), "host0")]
    return out + [(302, prose(8, 30), "host1")] * 2 + [(None, SHARED, None)]


def documents(spark, given=None):
    return spark.createDataFrame([(i, t, "en", s, *[1] * 2, "x", *[1] * 6) for i, t, s in given or rows()], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
