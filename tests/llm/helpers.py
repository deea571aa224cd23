"""Small documents that the tests build, and plain versions of what the operators compute."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Invented words, some with accents, parted by spaces and line breaks."""
    rng = random.Random(seed)
    parts = ["an", "re", "tion", "lo", "é", "ster", "ñu", "ble", "k", "ou"]
    return "".join("".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(["  ", " ", " ", " ", "\n"])
                   for _ in range(n))


def odd_documents(spark):
    """Copies, shared passages, repeated rows of text, empty, null and very long texts."""
    shared, long = prose(1, 60), prose(2, 5000)
    texts = [prose(10, 80), shared, prose(11, 30) + shared + prose(12, 20), None, "", " \n ", "word", prose(10, 80),
             prose(13, 40) + shared[7:300], long, long + "end", "a " * 400, "a " * 300, "x", "é" * 300, "日本語 " * 40,
             prose(10, 80) + "new", prose(14, 12), prose(14, 13), prose(14, 14) + " more"]
    return spark.createDataFrame([(3 * k + 1, t, None if k % 5 else "en", None if k % 7 == 3 else f"s{k % 3}", len(t or ""))
                                  for k, t in enumerate(texts)], DDL)


def texts_of(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.collect()}
