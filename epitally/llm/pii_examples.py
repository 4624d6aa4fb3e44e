"""Synthetic labelled sentences for training the PII model. All values are random, none is real."""

import random
import string
from collections.abc import Iterator

from epitally.llm.pii_patterns import Span, extract_digits, passes_luhn

# Template placeholders: # is a digit, ¹ an IPv4 octet, § a hex digit, ¤ an uppercase letter or
# digit, µ any letter or digit, ~ a word and ^ a capitalised word. Each entity kind maps to its
# value templates and the context prefixes that may precede the value.
_ENTITY_TEMPLATES = {
    "email": (
        (
            "~@~.com",
            "~.##@~#.~.com",
            "~.~@~.~",
            "~ at ~ dot com",
            "~ [at] ~ [dot] org",
            "~(at)~(dot)net",
            "~ (at) ~ (dot) ~",
            "~[at]~.com",
            "~.~ [at] ~ [dot] com",
            "~ @ ~.com",
        ),
        ("", "", "", "email: ", "contact "),
    ),
    "ip": (
        (
            "¹.¹.¹.¹",
            "¹.¹.¹.¹",
            ":".join(["§§§§"] * 8),
            "§§§§:§§§::§§§§:§§",
            "¹[.]¹[.]¹[.]¹",
        ),
        ("", "", "ip ", "from "),
    ),
    "card": (
        (
            "4" + "#" * 15,
            "5### #### #### ####",
            "4###-####-####-####",
            "4###.####.####.####",
            "3### ###### #####",
        ),
        ("", "", "card "),
    ),
    "phone": (
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
            "1-###-###-####",
        ),
        ("", "", "", "phone: ", "call ", "tel. "),
    ),
    "ssn": (("###-##-####",), ("", "ssn ", "SSN: ")),
    "name": (
        ("^ ^", "^ ^", "^", "^ ^-^"),
        ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Mr ", "Prof. ", "my name is "),
    ),
    "secret": (
        ("§" * 12, "§" * 18, "§" * 32, "§" * 40, "µ" * 10, "µ" * 24, "~##", "^####"),
        (
            "password=",
            "password: ",
            'password = "',
            'token = "',
            "token=",
            "secret: ",
            "api_key=",
            "Bearer ",
        ),
    ),
}
# API keys that are identifiable by their vendor prefix alone, without any context.
_API_KEY_TEMPLATES = (
    "AKIA" + "¤" * 16,
    "ghp_" + "µ" * 36,
    "sk-" + "µ" * 32,
    "AIza" + "µ" * 35,
)
_NON_PII_TEMPLATES = (
    "####",
    "##",
    "#.#",
    "#.#.",
    "version #.",
    "version #.#.##",
    "20##-0#-1#",
    "##/##/20##",
    "##:##",
    "$#,###.##",
    "##%",
    "#,###,###",
    "19##-20##",
    "page ###",
    "ISBN 978-#-###-#####-#",
    "order ########",
    "commit " + "§" * 40,
    "md5 " + "§" * 32,
    "¤¤-¤¤ #.#",
    "(c) 20##",
    "9##.3##.¹.¹",
    "1" + "#" * 11,
    "~#",
    "the password is ~ ~",
    "a token of ~",
    "the secret ~",
    "~ at ~ ~",
    "the dot ~",
    "@ ~",
    "https://~.com/~/####",
    "^ ^ ##",
    "### ###",
)
_FILLER_TEMPLATES = ("~", "~", "~", "~", "~,", "^", "~. ^")
_LETTERS = string.ascii_lowercase
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "§": "0123456789abcdef",
    "¤": string.ascii_uppercase + string.digits,
    "µ": string.ascii_letters + string.digits,
}


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "~^":
            word = "".join(rng.choices(_LETTERS, k=rng.randint(2, 11)))
            return word.capitalize() if char == "^" else word
        if char == "¹":
            return str(rng.randrange(256))
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _generate_entity(rng: random.Random) -> tuple[str, str, str]:
    """Generate a random entity as ``(kind, context prefix, value)``."""
    # Oversample emails and secrets because their formats vary the most.
    kind = rng.choice([*_ENTITY_TEMPLATES, "email", "email", "secret"])
    templates, prefixes = _ENTITY_TEMPLATES[kind]
    if kind == "secret" and rng.random() < 0.4:
        templates = _API_KEY_TEMPLATES
        prefixes = ("", "", "", "key=")
    value = _fill_template(rng.choice(templates), rng)
    if kind == "card":
        candidates = (value[:-1] + check_digit for check_digit in string.digits)
        value = next(card for card in candidates if passes_luhn(extract_digits(card)))
    return kind, rng.choice(prefixes), value


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts mixing filler words, entities and hard negatives, with the entity spans."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        return _fill_template(
            " ".join(rng.choices(_FILLER_TEMPLATES, k=rng.randint(0, 3))), rng
        )

    for _ in range(count):
        text, spans = generate_filler(), []
        for _ in range(rng.choice([1, 1, 1, 2])):
            text += rng.choice(" " * 5 + "\n") if text else ""
            if rng.random() < 0.35:
                text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
            else:
                kind, prefix, value = _generate_entity(rng)
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + '"' * prefix.endswith('"')
            text += rng.choice(
                ["", "", "", "", ".", ",", "!!", rng.choice("#$%&*;)") * 3]
            )
        yield f"{text} {generate_filler()}", spans
