"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ki", "lo", "mu", "ne", "shi") for b in ("ta", "ru", "so", "vi", "", "n")]


def prose(seed: int, words: int) -> str:
    """Invented words with now and then another blank than a space."""
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + str(draw.randrange(40)) + draw.choice([" "] * 9 + ["\n", "\t ", "  "])
                   for _ in range(words))


def odd_documents() -> list[tuple]:
    """(doc_id, text): copies, shared passages, repeated rows and ids, nulls, empty and very long texts."""
    shared, line = prose(1, 60), prose(2, 13)
    rows = [(10 + k, prose(100 + k, 30 + 7 * k)) for k in range(12)]
    rows += [(40 + k, prose(200 + k, 20) + " " + shared + " " + prose(300 + k, 25)) for k in range(4)]
    rows += [(50 + k, prose(400 + k, k * 5) + " " + line) for k in range(4)]
    rows += [(60, rows[3][1]), (3, rows[5][1].replace(" ", "\n")), (61, line + " " + line + " " + line)]
    rows += [(70, None), (71, ""), (72, " \t\n"), (None, shared), (None, None), (73, "one two"), (74, " é ß x")]
    rows += [(80, prose(500, 50)), (80, prose(500, 50)), (80, prose(501, 50)), (81, prose(7, 30000))]
    return rows
