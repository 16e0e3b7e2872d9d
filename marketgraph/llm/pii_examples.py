"""Generate training data for unlabelled corpora by injecting synthetic PII into real passages.

Hard negatives such as dates, prices and versions are also injected, without labels, so the tagger
does not learn to treat every number as PII.
"""

import random
import re
import string
from collections.abc import Sequence

from marketgraph.llm.tagger import Span

# Alphabets for template placeholders: {d4} expands to four random digits, {w} to a corpus word.
_ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}
FORMATS = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.{l2}",
        "{l1}{w}{d2}@{l5}.org",
        "{w}_{d3}@{w}-{w}.net",
        "{w}.{d2}@{w}{d1}.{w}.{l3}",
        "{w}[at]{w}[dot]com",
    ),
    "ip": (
        "1{d2}.1{d2}.{d1}.{n2}",
        "{n2}.{n2}.2{d2}.1{d2}",
        "10.{n2}.{n1}.{n1}",
        "{h4}:{h4}:{h3}:{h4}:{h4}:{h2}:{h4}:{h4}",
        "{h4}:{h3}::{h4}:{h4}",
    ),
    "card": (
        "{n1}{d15}",
        "{n1}{d3} {d4} {d4} {d4}",
        "{n1}{d3}-{d4}-{d4}-{d4}",
        "3{d3} {d6} {d5}",
    ),
    "phone": (
        "+{n1} ({d3}) {d3}-{d4}",
        "+{n2} {d1} {d2} {d2} {d2} {d2}",
        "+{n2} {d3} {d7}",
        "({d3}) {d3}-{d4}",
        "{d3}-{d3}-{d4}",
        "0{n1} {d2} {d2} {d2} {d2}",
    ),
    "secret": (
        "{h40}",
        "{h32}",
        "AKIA{k16}",
        "ghp_{a36}",
        "sk-{a32}",
        "password={a12}",
        "password={h16}",
        "api_key={a24}",
    ),
}
HARD_NEGATIVES = (
    "{n1}",
    "{n2}",
    "{n1}{d2}",
    "{n1}{d5}",
    "19{d2}",
    "(20{d2})",
    "19{d2}-20{d2}",
    "20{d2}-0{n1}-1{d1}",
    "1{d1}/0{n1}/20{d2}",
    "1{d1}:{d2}:{d2}",
    "{n1}.{d1}",
    "Version {n1}.{d1}",
    "v{n1}.{n2}.{d1}",
    "{u2} {u2}-{u2} {n1}.{d1}",
    "${n1},{d3}.{d2}",
    "{n2}%",
    "{u3}",
    "{w}{d1}",
    "{w}{w}{w}",
    "{w}-{w}",
    "{w}_{w}({w})",
    "{w} = {n2}",
    "www.{w}.com",
    "https://{w}.org/{w}?page={n1}",
)
_DELIMITER_PAIRS = (
    *[("", " ")] * 6,
    ("", ". "),
    ("", ", "),
    ("", "\n"),
    ('= "', '" '),
    ("<", "> "),
)


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` pairs by injecting PII and hard negatives into passage excerpts."""
    rng = random.Random(seed)
    filler = [
        "".join(rng.choices(_ALPHABETS["l"], k=rng.randint(2, 9))) for _ in range(200)
    ]
    word_lists = [words for passage in passages if (words := passage.split())] + [
        filler
    ]
    vocabulary = [
        w.lower()
        for words in word_lists
        for w in words
        if re.fullmatch("[A-Za-z]{3,12}", w)
    ]

    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "w":
            return rng.choice(vocabulary)
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    def generate_example() -> tuple[str, list[Span]]:
        words = rng.choice(word_lists)
        text = ""
        spans = []
        word_offset = rng.randrange(max(1, len(words) - 20))
        uppercase = rng.random() < 0.1
        for word in words[word_offset : word_offset + 20]:
            text += f"{word.upper() if uppercase else word} "
            if rng.random() < 0.2:
                kind = rng.choice([*FORMATS, "secret", None, None, None])
                template = rng.choice(FORMATS.get(kind, HARD_NEGATIVES))
                value = re.sub(r"\{(\w)(\d*)}", fill_placeholder, template)
                prefix, suffix = rng.choice(_DELIMITER_PAIRS)
                start = len(text + prefix)
                spans += [Span(kind, start, start + len(value))] if kind else []
                text += (
                    prefix
                    + (value.upper() if uppercase and not kind else value)
                    + suffix
                )
        return text.rstrip(), spans

    return [generate_example() for _ in range(num_examples)]
