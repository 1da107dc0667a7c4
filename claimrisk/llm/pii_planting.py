"""Generate annotated examples for unlabelled corpora by injecting synthetic PII and hard negatives into real passages."""

import re
from random import Random
from string import ascii_lowercase, digits

from claimrisk.llm.pii_spans import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    PII_KINDS,
    Span,
    passes_luhn,
)

# Template placeholders: # = digit, N = digit 2-9, C = first digit of a card, L = Luhn check digit, O = octet (0-255),
# B = invalid octet (256-999), M = month, H = hex digit, W = word, T = top-level domain.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "W.W@W.T",
        "W##@W.W.T",
        "WöW@W.T",
        "W @ W.T",
        "W.W [at] W [dot] T",
        "W(at)W.T",
        "W# (at) W (dot) T",
        "W[at]W[.]T",
        "W at W dot T",
        "W dot W at W dot T",
        "W {at} W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "2001:HHH::HHHH",
        "fe80::HHH:HHHH:HHHH:HHHH",
        "2HHH:HHHH:HHH:HHHH:HH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "C##############L",
        "C### #### #### ###L",
        "C###-####-####-###L",
        "C###.####.####.###L",
        "37## ###### ####L",
    ),
    "phone": (
        "+1 (###) N##-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "+N# (0)## #######",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-8##-N##-####",
        "0# ## ## ## ##",
        "0#.##.##.##.##",
        "0## #### ####",
        "0###/#######",
        "(0##) #######",
    ),
}
# Formats that count as PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ("W at W.T",),
    "card": ("C###############", "C### #### #### ####"),
    "phone": ("N#########", "N##-####", "N## ### ###", "N## N## ####", "0### #######"),
}
NON_PII_TEMPLATES = (
    "20##-M-M",
    "M/M/19##",
    "M.M.20##",
    "20##-M-M M:M:M",
    "M:M:M",
    "19##-20##",
    "(19##) N##-N##",
    "978-#-####-####-#",
    "978##########",
    "N ### ###",
    "N.###.###",
    "N.###.###.###.###",
    "$N######.##",
    "#.#########",
    "N#.######",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "1############",
    "########",
    "N##########",
    "####################",
    "B.O.O.O",
    "O.O.B.O",
    "O.B.O.B",
    "O.O.O.B",
    "N# N# N# N# N# N# N# N#",
    "N## N# N### N N##",
    "HHHHHHHH#########HHHHHHHHHHHHHHH",
    "HHHHHHHH-####-####-####-############",
    "W########",
    "HH:HH:HH:HH:HH:HH",
    "W@2x.png",
    "W@#.#.#",
    "W @ N#.##",
    "+N ###",
    "+N# ### ##",
    "+N###.###",
    "#####-####",
    " ".join(["####"] * 16),
)

_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(digits),
    "N": lambda rng: rng.choice(digits[2:]),
    "C": lambda rng: rng.choice("3456"),
    "O": lambda rng: str(rng.randrange(256)),
    "B": lambda rng: str(rng.randrange(256, 1000)),
    "M": lambda rng: f"{rng.randint(1, 12):02d}",
    "H": lambda rng: f"{rng.randrange(16):x}",
    "W": lambda rng: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
    "T": lambda rng: rng.choice(("com", "org", "net", "de", "fr", "es", "info")),
}


def plant(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Inject one or two synthetic values into the passage, and return the text and its PII spans.

    Words containing a digit or @ are removed first, since they could be unlabelled PII.
    """
    rng = Random(seed)
    words = [word for word in passage.split() if not re.search("[0-9@]", word)]
    insert_index = rng.randint(0, len(words))
    text = "".join(f"{word} " for word in words[:insert_index])
    spans = []
    for _ in range(rng.choice((1, 1, 2))):
        kind, keyword, value = _generate_value(rng)
        text += keyword and keyword + rng.choice((" ", ": ", " is ", " no. "))
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ". ", ", ", "\n"))
    return text + " ".join(words[insert_index:]), spans


def _generate_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random (kind, preceding keyword, value). The kind is None for a hard negative, and the keyword may be empty."""
    negative_keyword = rng.choice((rng.choice(NEGATIVE_KEYWORDS), ""))
    draw = rng.random()
    if draw < 0.45:
        kind = rng.choice((*PII_KINDS, "phone"))
        return (
            kind,
            rng.choice((rng.choice(CONTEXT_KEYWORDS[kind]), "")),
            _fill_template(rng.choice(UNAMBIGUOUS_TEMPLATES[kind]), rng),
        )
    if draw < 0.65:
        kind = rng.choice(list(AMBIGUOUS_TEMPLATES))
        value = _fill_template(rng.choice(AMBIGUOUS_TEMPLATES[kind]), rng)
        return rng.choice(
            (
                (kind, rng.choice(CONTEXT_KEYWORDS[kind]), value),
                (None, negative_keyword, value),
            )
        )
    return None, negative_keyword, _fill_template(rng.choice(NON_PII_TEMPLATES), rng)


def _fill_template(template: str, rng: Random) -> str:
    value = "".join(
        _PLACEHOLDER_GENERATORS[char](rng) if char in _PLACEHOLDER_GENERATORS else char
        for char in template
    )
    candidates = (value.replace("L", digit) for digit in digits)
    return (
        next(card for card in candidates if passes_luhn(re.sub(r"\D", "", card)))
        if "L" in value
        else value
    )
