"""Generate weakly labelled PII training examples from an unannotated corpus.

Examples come from two sources. Rule matches in a sample of the corpus are extracted with their context. Random
synthetic values in formats the rules miss, along with hard negatives, are inserted into the sample's own prose. Text
near an unlabelled cue is never used, since it may or may not be PII.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.pii import ANNOTATIONS_TYPE
from spendloom.llm.pii_features import CONTEXT, CUE_PATTERN, TITLES
from spendloom.llm.pii_rules import Span, passes_luhn, ruled_spans
from spendloom.llm.samples import SampleSize, draw_sample

CORPUS_SAMPLE = SampleSize(rows=2000, text_bytes=4 << 20)
SYNTHETIC_EXAMPLES = 3000

# Template syntax: # is a digit, {a|b} a choice, and {name} a `_FakeValueGenerator` value. < and > delimit the PII span.
FORMATS = {
    "email": [
        "<{word}{.|_|}{word}{|#|.##}@{word}{|#|.example}.{com|org|de|fr|co.uk}>",
        "<{word}{|#|.##} {at|AT} {word} {dot|DOT} {com|org|net|de|fr}>",
        "<{word}{|#|.##}{[at]|(at)| [at] | (at) | @ }{word}{[dot]|(dot)| [dot] |.}{com|org|net|de|fr}>",
    ],
    "ip": [
        "<{byte}.{byte}.{byte}.{byte}>",
        "<{byte}[.]{byte}[.]{byte}[.]{byte}>",
        "<{2001|2a02|fe80}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}>",
        "<{2001|2a02|fe80}:{quad}::{quad}>",
    ],
    "card": ["<{card}>"],
    "phone": [
        "<{+1 (###) ###-####|+## ### #######|+## # ## ## ## ##|+###########}>",
        "<{(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##}>",
        "{Tel|tel|Phone|phone|Mobile|Fax|call}{.|:|} <{0### #######|0##########|### ### ###|###-####}>",
    ],
    "national_id": ["<###-##-####>", "{SSN|ssn|Passport|passport}{:|} <#########>"],
    "secret": [
        '{token|TOKEN|secret|password|api_key|API_KEY}{ = "|="|: |=| = }<{secret}>'
    ],
    "person": [
        f"<{{{TITLES}}}{{.|}} {names}>" for names in ("{Word}", "{Word} {Word}")
    ],
    "address": [
        "<{byte} {Word} {Street|Avenue|Road|Lane|Drive}>",
        "<{byte} {rue|avenue|boulevard} {Word} {Word}>",
        "<{Calle|Avenida|Plaza} {Word} {byte}>",
        "<{Word} {Straße|Weg|Platz} {byte}>",
    ],
}
HARD_NEGATIVE_FORMATS = [
    "{20##-0#-1#|1#/0#/20##|1#.0#.19##|1#:3#|0#:4#:2#|19##-20##|19##|20##|(20##)|[##]}",
    "{#|##|###|#####|#########|##########|#,###,###|#.###.###|### ###|#.##|$##.##|##%|#-#|#x#|#rd}",
    "{byte} {word} {word}",
    "{Word} {byte} {Word} {Word}",
    "{v|version |Apache-|GPL-|}{#.#|#.##.#|#.#.#.####|3##.##.4##.#}",
    "{ISBN 978-#-###-#####-#|order #######|No. ####-##|# ## # ### ##}",
    "{commit|checksum|id|sha}{ |: |=}{secret}",
    '{name|width|token|key}{ = "|=|: }{word}{|#}',
    "{word}{ dot | @| at 1# | @ #}{word}",
    "{mistyped_card}",
]


def build_weakly_labelled_examples(
    documents: DataFrame,
    sample: SampleSize = CORPUS_SAMPLE,
    planted: int = SYNTHETIC_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return short ``text, pii_spans`` examples: rule matches in a bounded ``sample``, plus ``planted`` synthetic ones.

    If the input is empty or has no prose, the synthetic examples use random words as context.
    """
    texts, _ = draw_sample(
        documents.select("text", F.lit(0).alias("label")),
        sample,
        F.lit(documents.count()),
    )
    texts = texts.to_pylist()
    examples = [
        *_rule_based_examples(texts),
        *_synthetic_examples(texts, planted, random.Random(seed)),
    ]
    return documents.sparkSession.createDataFrame(
        examples, f"text string, pii_spans {ANNOTATIONS_TYPE}"
    )


def _rule_based_examples(texts: Sequence[str]) -> Iterator[tuple[str, list[Span]]]:
    for text in texts:
        for kind, start, stop in ruled_spans(text):
            before = text[max(start - CONTEXT, 0) : start]
            after = text[stop : stop + CONTEXT]
            if not CUE_PATTERN.search(f"{before} {after}"):
                yield before + text[start:stop] + after, [
                    (kind, len(before), len(before) + stop - start)
                ]


def _synthetic_examples(
    texts: Sequence[str], count: int, rng: random.Random
) -> Iterator[tuple[str, list[Span]]]:
    words = [
        word
        for text in texts
        for word in re.findall(r"\S+\s?", text)
        if len(word) < 30 and not CUE_PATTERN.search(word)
    ]
    words += [
        "".join(rng.choices(string.ascii_lowercase, k=5)) + suffix
        for suffix in ["", ",", "", "."] * 50
    ]
    generator = _FakeValueGenerator(
        rng,
        [
            word.strip()
            for word in words[:: len(words) // 5000 + 1]
            if word.strip().isalpha()
        ],
    )

    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(
            word + " " * (not word[-1].isspace())
            for word in words[start : start + rng.randrange(6)]
        )

    for _ in range(count):
        text, spans = sample_context(), []
        for kind in rng.choices([*FORMATS, *[None] * 6], k=2):
            value = generator.fill(rng.choice(FORMATS.get(kind, HARD_NEGATIVE_FORMATS)))
            if kind:
                spans.append(
                    (
                        kind,
                        len(text) + value.index("<"),
                        len(text) + value.index(">") - 1,
                    )
                )
            # Follow the value with the trailing punctuation of a random corpus word.
            punctuation = re.search(r"\W*$", rng.choice(words).strip())[0]
            text += (
                re.sub("[<>]", "", value)
                + '"' * value.count('"')
                + punctuation
                + " "
                + sample_context()
            )
        yield text, spans


class _FakeValueGenerator:
    def __init__(self, rng: random.Random, words: Sequence[str]):
        self._chance = rng
        self._values = {
            "word": lambda: rng.choice(words or ["word"]).lower(),
            "Word": lambda: rng.choice(words or ["word"]).capitalize(),
            "byte": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
            "quad": lambda: f"{rng.getrandbits(rng.choice([8, 16, 16])):x}",
            "secret": self._secret,
            "card": lambda: self._card(is_valid=True),
            "mistyped_card": lambda: self._card(is_valid=False),
        }

    def fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return (
                self._values[match[1]]()
                if match[1] in self._values
                else self._chance.choice(match[1].split("|"))
            )

        return re.sub(
            "#",
            lambda _: self._chance.choice(string.digits),
            re.sub(r"\{(.*?)\}", expand_placeholder, template),
        )

    def _secret(self) -> str:
        alphabet = self._chance.choice(
            [
                string.hexdigits[:16],
                string.hexdigits[:16].upper(),
                string.printable[:62],
            ]
        )
        return "".join(
            self._chance.choices(alphabet, k=self._chance.choice([20, 32, 40, 64]))
        )

    def _card(self, is_valid: bool) -> str:
        while passes_luhn(digits := self.fill("#" * 16)) != is_valid:
            pass
        return self._chance.choice(["", "", " ", "-", "."]).join(
            re.findall("....", digits)
        )
