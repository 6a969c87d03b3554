"""Documents made up for the tests: copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, host string"


def made_up_documents(seed: int = 5) -> list[tuple]:
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefgéß") for _ in range(draw.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    passage, base = prose(70), prose(150)
    near = base.split()
    near[70] = "changed"
    texts = [None, "", " \n\t", "one", "One two", "one TWO", base, base, " ".join(near), "".join(c.upper() if c.isascii() else c for c in base), prose(40) + passage + prose(30),
             passage + " " + prose(80), prose(12) + "\n" + prose(6) + "\n" + passage, "ab " * 600, "ab " * 300, prose(6000),
             "x" * 450, "### *** $$$ " * 20, "line one\nline one\n\nline one", *[prose(draw.randint(3, 90)) for _ in range(40)]]
    rows = [(n, text, None if n % 7 == 0 else "en", "s", len(text or ""), "clash", None) for n, text in enumerate(texts)]
    return rows + [rows[6], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]
