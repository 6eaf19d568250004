"""A small synthetic dataset for training the PII tagger when no labelled data is available.

Each line mixes random filler words with phrases containing fake PII and with hard negatives that
only resemble PII. The tagger uses word shapes rather than words, so no real data is needed.
"""

from __future__ import annotations

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.staging import create_control_table

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# Template syntax: ‹kind …› marks a span and {a|b} a random choice. # is a digit, ^ an uppercase
# letter, ~ a lowercase word, § a capitalised word, ¤ a password and ¶ a long hex key.
PII_TEMPLATES = [
    "{Mr.|Mrs.|Ms|Dr.|Dr|Prof.|Madame} ‹name {§|§ §}›",
    "{my name is|Name:|named|Signed,|Regards,} ‹name {§ §|§ ^. §}›",
    "{at |}‹address {#|##|###|####} {§|§ §} {Street|St|Road|Avenue|Ave|Lane}›",
    "{password|Password|PASSWORD|pwd|secret|api_key|TOKEN}{=|=|: | = | is }‹secret {¤|¶}›",
    '{token|TOKEN|Token|api_key|password} = "‹secret {¤|¶|¶}›"',
    "{Phone: |tel. |call ||}‹phone {(###) ###-####|###-###-####|+# (###) ###-####}›",
    "{Phone:|Tel.|mobile} ‹phone {#### ######|## ## ## ## ##|###-####}›",
    "‹national_id ###-##-####›",
    "‹card {################|#### #### #### ####|####-####-####-####|#### ###### #####}›",
    "‹email {~|~.~|~.##|§.##}{@|@|[at]| [at] }{~|~#.~}.{com|org|net}›",
]
NON_PII_TEMPLATES = [
    "{§ §|§ § §|^^^ § § §|§, §|§: § §|is § §|at § §}",
    "{§|~}{|.|.} ^. {§|§.|§ ~}",
    "§ §, {Version|version} {#|#.#|#.##.#}",
    "^^ ^^-^^ #.#",
    "{####-##-##|##/##/####|##.##.####|##:##:##|####-####|(####)|###-###}",
    "{#|##|###|####|#####|########|$#,###.##|##%|#.###|### ### ###}",
    "{at |}{#|##|####} {§|§ §|§ § §}",
    '{~|^^^|§}{=| = |: | is }{~|##|§|"~"|"§ §"|¤}',
    "{the |}{key|token|secret|password|name|phone|call|signed|miss|dr|ms}{| is|,} ~",
    "{key|token|password|name|call|street|st|ms}{.|,|!!} {§|^^^^}",
    "{st|St|ST|§ st|§. St|§ road|^^^ ST|§ Street|St St St}",
    "https://{~.~.com|~.org}/~/{####|~?~=~}",
    "{@~|(~)|[#]|~_~|~-~|~'s|<~>|~.~()}",
]
# Word separators, one set per line: most imitate prose, and some imitate tables or noise.
_SEPARATORS = [[" "]] * 8 + [
    [" | ", " "],
    ["!! "],
    [f"{symbol * 3} " for symbol in "*$%#&@~-=?"],
]
_TRAILING_PUNCTUATION = [""] * 8 + [",", ".", "."]


def create_examples_df(
    spark: SparkSession, lines: int = 2500, seed: int = 0
) -> DataFrame:
    """Create a DataFrame of ``text`` and ``spans`` for :func:`tidemark.llm.pii.fit_tagger`."""
    return create_control_table(
        spark, generate_examples(lines, seed), f"text string, spans {SPANS_SCHEMA}"
    )


def generate_examples(
    lines: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate synthetic lines of text, each with its (kind, start, end) PII spans."""
    rng = random.Random(seed)
    return [_generate_line(rng) for _ in range(lines)]


def _generate_line(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    templates = ["~"] * rng.randint(0, 8) + [rng.choice(NON_PII_TEMPLATES)]
    templates += rng.sample(PII_TEMPLATES, rng.randint(0, 1))
    rng.shuffle(templates)
    text = ""
    spans = []
    separators = rng.choice(_SEPARATORS)
    all_caps = rng.random() < 0.1
    punctuation = "."
    for template in templates:
        if template == "~" and (all_caps or punctuation == "."):
            template = "^" * rng.randint(1, 14) if all_caps else "{§|§|§|^}"
        prefix, *span_parts = re.split(r"‹(\w+) (.*)›", _fill_template(template, rng))
        text += prefix
        if span_parts:
            kind, value, suffix = span_parts
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + suffix
        punctuation = rng.choice(_TRAILING_PUNCTUATION)
        text += punctuation + rng.choice(separators)
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    generators = {
        "#": lambda: random_string(digits, 1),
        "^": lambda: random_string(ascii_uppercase, 1),
        "~": lambda: random_string(
            ascii_lowercase, *range(1, 11), *range(2, 9), 14, 18, 24
        ),
        "§": lambda: random_string(ascii_lowercase, *range(2, 11), 14).capitalize(),
        "¤": lambda: random_string(ascii_letters + digits, *range(5, 14))
        + random_string(digits, 1),
        "¶": lambda: rng.choice([str.lower, str.upper])(
            random_string(hexdigits, 16, 20, 32, 40)
        ),
    }
    resolved = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return "".join(
        generators[char]() if char in generators else char for char in resolved
    )
