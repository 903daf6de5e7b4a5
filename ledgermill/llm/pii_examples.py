"""Generate labelled training examples by injecting synthetic PII and hard negatives into plain text."""

from __future__ import annotations

import random
import re
import string

# Placeholders: # is a digit, N a number up to 255, H a hexadecimal digit, U an uppercase letter and W a word.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W.##@W#.W.com",
        "W_W#@W.co.uk",
        "W+W@W-W.net",
        "W@W.de",
        "W [at] W [dot] com",
        "W(at)W.org",
        "W.W[at]W.net",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N.N.N.N", "2###:HHH:HHHH:H:HH:HHHH:HHH:HHHH"),
    "card": (
        "################",
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "(##) #### ####",
    ),
    "id": ("###-##-####", "###-##-####", "UU####################"),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "####",
    "######",
    "#.#",
    "#.##.#",
    "v#.#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "####-##-## ##:##",
    "####-####",
    "$#,###.##",
    "##,###,###",
    "###,###,###,###",
    "## ### ###",
    "##%",
    "(####)",
    "#.##########",
    "## ## ### #",
    "####, ####, ####",
    "@W",
    "W @ W",
    "W at W",
    "W.com",
    "https://W.org/W/#####",
    "[W]",
    "(W)",
    'W = "' + "H" * 40 + '"',
    "H" * 32,
    "UUUU#UU##UUU#UUUU#UU",
)
_PLACEHOLDER_PATTERN = re.compile("[#NHUW]")
_DELIMITER_PAIRS = (("", ""),) * 8 + (
    ("", "."),
    ("", ","),
    ("", "!!"),
    ("<", ">"),
    ('"', '"'),
    ("", "\n"),
    ("", ";"),
)


def generate_labelled_text(passage: str, seed: int, n_values: int = 6) -> dict:
    """Return a ``text`` of words sampled from ``passage`` with synthetic values injected, and its PII ``spans``.

    Words containing a digit or an @ are excluded, since they may be unlabelled PII.
    """
    rng = random.Random(seed)
    words = [word for word in passage.split() if not re.search("[0-9@]", word)] or [
        _fill_placeholder("W", rng, [])
    ]
    vocabulary = re.findall("[a-z]{2,12}", passage.lower())
    text, spans = "", []
    for _ in range(n_values):
        kind = rng.choice([*PII_TEMPLATES, "email", None, None, None, None])
        value = _PLACEHOLDER_PATTERN.sub(
            lambda match: _fill_placeholder(match[0], rng, vocabulary),
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
        )
        prefix, suffix = rng.choice(
            [*_DELIMITER_PAIRS, ("", rng.choice("#$%&*") * rng.randint(1, 3))]
        )
        text += (
            " ".join(rng.choices(words, k=rng.choice([1, 1, 2, 3, 6]))) + " " + prefix
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += (value.upper() if rng.random() < 0.1 else value) + suffix + " "
    return {"text": text, "spans": spans}


def _fill_placeholder(
    placeholder: str, rng: random.Random, vocabulary: list[str]
) -> str:
    if placeholder == "N":
        return str(rng.randrange(256))
    if placeholder != "W":
        return rng.choice(
            {"#": string.digits, "H": "0123456789abcdef", "U": string.ascii_uppercase}[
                placeholder
            ]
        )
    if vocabulary and rng.random() < 0.6:
        return rng.choice(vocabulary)
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
