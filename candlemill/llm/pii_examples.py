"""Synthetic annotated sentences for training the default PII model.

They are generated from templates with random values, so they describe no real person. A model
trained on annotations from the target corpus will recognize that corpus's formats better.
"""

import json
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline

# Placeholders: # is any digit, % a digit from 2 to 9, ~ a hexadecimal digit and * a word. A trailing
# ! is a valid Luhn check digit and a trailing ? an invalid one.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "*.*@*.com",
        "*##@*.*.org",
        "*é*@*.fr",
        "*@*ü*.de",
        "* @ *.net",
        "* [at] * [dot] com",
        "*(at)*.org",
        "*.* at * dot com",
        "* {at} * {dot} * {dot} edu",
        "*[at]*[.]io",
    ],
    "ip": [
        "1#.1##.#.##",
        "2001:db8:~~~~:~~~:~:~~~~:~~~:~~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
        "2~~~:~~~~::~",
        "2~~~:~~~:~~::~~~~",
        "1##[.]##[.]#[.]1##",
        "## (dot) # (dot) ## (dot) #",
    ],
    "card": [
        "4##############!",
        "5### #### #### ###!",
        "37## ###### ####!",
        "4###.####.####.###!",
        "5###/####/####/###!",
        "6###-####-####-###!",
        "5##############!",
    ],
    "phone": [
        "+1 (%##) %##-####",
        "+4# ### #######",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
        "(0%) #### ####",
        "0%#/#######",
    ],
}
# These formats count as PII only when preceded by a cue phrase.
_CONTEXT_DEPENDENT_FORMATS = {
    "card": [
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "4############",
    ],
    "phone": ["%#########", "0%########", "%## ### ###", "%## %## ####", "0%## ######"],
}
_NON_PII_FORMATS = [
    "###############?",
    "#############",
    "#################?",
    "#### #### #### ###?",
    "##########",
    "########",
    "978##########",
    "1#########",
    "## ### ###",
    "### ### ###",
    "####-####-####",
    "19## 19## 20## 20#?",
    "20##-0%-1#",
    "20##0%1#",
    "1#:0#:3#",
    "~~:~~:~~:~~:~~:~~",
    "#:#:#",
    "* @ #.##.#",
    "* @ ##.##",
    "* at *.*",
    "#.#.%###.###",
    "0.###############?",
    "######.####",
    "~~a##########f~~~~~~~~~~~~~~~~~~",
    "*_##############",
    "*/##########/*",
    "#####-####",
]
_CUE_PHRASES = {
    "email": [
        "email",
        "E-mail:",
        "write to",
        "contact",
        "reach me on",
        "courriel :",
        "correo",
    ],
    "ip": ["IP", "host", "the server is", "client address", "login from", "gateway:"],
    "card": [
        "card",
        "Visa",
        "credit card number",
        "Amex:",
        "Kreditkarte",
        "carte",
        "tarjeta",
    ],
    "phone": [
        "phone",
        "Tel.",
        "call me on",
        "mobile:",
        "fax",
        "Telefon",
        "téléphone :",
    ],
}
_NON_PII_PHRASES = [
    "order",
    "Invoice no.",
    "ISBN",
    "serial number",
    "tracking code",
    "ticket",
    "version",
    "build",
    "part",
    "SKU",
    "id:",
    "ref",
    "total",
]
_UNITS = ["USD", "euros", "km", "bytes", "ms", "people", "views"]
_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"


def generate_annotated_examples(
    spark: SparkSession, n_examples: int = 4000
) -> DataFrame:
    """Generate rows of ``text`` and ``spans``; half contain PII and half are hard negatives."""
    chance = random.Random(0)
    rows = [
        (_make_positive_example if i % 2 else _make_negative_example)(chance)
        for i in range(n_examples)
    ]
    # Use an inline table because a literal would be printed in full in every query plan description.
    json_df = spark.sql("VALUES (:rows) AS examples(json)", {"rows": json.dumps(rows)})
    return json_df.select(inline(from_json("json", _SCHEMA)))


def _make_positive_example(chance: random.Random) -> dict:
    kind = chance.choice(list(_UNAMBIGUOUS_FORMATS))
    formats, cue = _UNAMBIGUOUS_FORMATS[kind], "*"
    if chance.random() < 0.5:
        formats = formats + 2 * _CONTEXT_DEPENDENT_FORMATS.get(kind, [])
        cue = chance.choice(_CUE_PHRASES[kind])
    before = _fill_template(f"* * {cue} ", chance)
    value = _fill_template(chance.choice(formats), chance)
    after = _fill_template(
        chance.choice(["", ". *", ", * *", " * *", "\n*", " 0%/2# *"]), chance
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {"text": before + value + after, "spans": [span]}


def _make_negative_example(chance: random.Random) -> dict:
    formats = (
        _NON_PII_FORMATS
        + _CONTEXT_DEPENDENT_FORMATS["card"]
        + _CONTEXT_DEPENDENT_FORMATS["phone"]
    )
    cue = "*"
    if chance.random() < 0.4:
        formats, cue = formats + 3 * ["%##-%##-####"], chance.choice(_NON_PII_PHRASES)
    after = chance.choice(
        ["", ". *", ", * *", " * *", "\n*", " ## *", f" {chance.choice(_UNITS)}"]
    )
    parts = f"* * {cue} ", chance.choice(formats), after
    return {
        "text": "".join(_fill_template(part, chance) for part in parts),
        "spans": [],
    }


def _fill_template(template: str, chance: random.Random) -> str:
    alphabets = {"#": "0123456789", "%": "23456789", "~": "0123456789abcdef"}

    def fill_placeholder(placeholder: re.Match[str]) -> str:
        if placeholder[0] in alphabets:
            return chance.choice(alphabets[placeholder[0]])
        syllables = range(chance.randint(1, 4))
        return "".join(
            chance.choice("bdklmnprstv") + chance.choice("aeiou") for _ in syllables
        )

    text = re.sub("[#%~*]", fill_placeholder, template)
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    valid_digit = -luhn_sum % 10
    invalid_digit = (chance.randint(1, 9) - luhn_sum) % 10
    return text.replace("!", str(valid_digit)).replace("?", str(invalid_digit))
