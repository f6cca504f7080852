"""Documents made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at int, row string, n_lines int"


def made_up_rows():
    """Texts made up for the tests: copies, near copies, shared lines, odd white space, and missing values."""
    rng = random.Random(7)
    vocabulary = ["river", "Stone", "café", "the", "of", "and", "lamp", "über", "x1", "Blue"]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [None, "", " ", "\n", "word", "two words", "a\n\na", "İ ſ K É é", " \t lead\x0b and trail \r\n"]
    for _ in range(12):
        text = "\n".join(sentence(rng.randint(1, 40)) for _ in range(rng.randint(1, 6)))
        texts += [text, text, text.replace(" ", "  ").upper() if rng.random() < 0.5 else text + " more", text + "\nAll rights  reserved "]
    texts += [sentence(3000), "ha " * 500, "same line here\n" * 30, "all rights  reserved"]
    texts += ["one <|endoftext|> two<|endoftext|><|endoftext|>\n three <|endoftext", "<|endoftext|>"]
    return [(i * 3, t, "en", (None, "b", "a", "ä", "B")[i % 5], len(t or ""), i, "x", -1) for i, t in enumerate(texts)]
