"""Generate PII training examples from an unlabelled corpus.

The strict regexes provide weak labels. Synthetic values in looser formats and hard negatives are
then inserted into corpus snippets, so that the tagger generalises beyond the regexes.
"""

import random
import re
from collections.abc import Sequence

from tillguard.llm.pii_patterns import find_pattern_spans
from tillguard.llm.span_tagger import Span

Example = tuple[str, list[Span]]

# Template placeholders: # = digit, B = 0-255, H = hex digit, W = word, T = top-level domain.
_PII_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W##@W.W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W[at]W[.]T",
    ],
    "ip": ["B.B.B.B", "B[.]B[.]B[.]B"],
    "card": ["################", "#### #### #### ####", "####-####-####-####"],
    "phone": ["+# (###) ###-####", "+## ### #######", "(###) ###-####", "###-###-####"],
}
_NON_PII_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "#.#",
        "#.##.#",
        "$##.##",
        "#,###,###",
        "##%",
        "(####)",
    ),
    *(
        "20##-0#-1#",
        "##/##/20##",
        "##:##:##",
        "19##-20##",
        "@W",
        "W.T",
        "[W]",
        "(W)",
        "H" * 24,
    ),
]
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "co.uk")
_FALLBACK_TEXT = (
    "Please write to the office, or call us at noon. We will answer quickly."
)
_INVENTED_EXAMPLES, _CONTEXT = 6000, 60


def build_training_examples(texts: Sequence[str], seed: int) -> list[Example]:
    """Label ``texts`` by regex, skipping the Luhn check for cards, and add synthetic examples."""
    examples = [(text, find_pattern_spans(text, check_cards=False)) for text in texts]
    clean_texts = [text for text, spans in examples if text and not spans] or [
        _FALLBACK_TEXT
    ]
    rng = random.Random(seed)
    return examples + [
        _generate_synthetic_example(rng.choice(clean_texts), rng)
        for _ in range(_INVENTED_EXAMPLES)
    ]


def _generate_synthetic_example(text: str, rng: random.Random) -> Example:
    insert_at = text.rfind(" ", 0, rng.randrange(len(text))) + 1
    before = text[max(insert_at - _CONTEXT, 0) : insert_at]
    after = text[insert_at : insert_at + _CONTEXT]
    kind = rng.choice([*_PII_TEMPLATES, None, None])
    words = re.findall("[A-Za-z]+", before + after)
    words += [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        for size in range(2, 10)
    ]
    generators = {
        "#": lambda: rng.choice("0123456789"),
        "B": lambda: str(rng.randrange(rng.choice([16, 256, 256]))),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    template = rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES))
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    suffix = rng.choice(
        [f" {after}", f" {after}", f", {after}", f". {after}", f"\n{after}", ""]
    )
    spans = [Span(kind, len(before), len(before) + len(value))] if kind else []
    return before + value + suffix, spans
