"""Synthetic training data for the PII tagger, made by inserting surrogate entities into real corpus text.

No real personal data is needed, and every label is known. Each synthetic person is introduced once
with a context cue and then mentioned without one, which provides the training signal for the skip
edges. Non-PII entities that look and repeat like people serve as hard negatives.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_uppercase, digits

from storepulse.llm.pii_patterns import Span

# English templates that introduce each kind of PII; "{}" is the placeholder for the value.
CUE_TEMPLATES = {
    "name": (
        "my name is {}|her name is {}|his name is {}|name: {}|Mr. {}|Mrs. {}|Ms. {}|Mx. {}|Dr. {}|Prof. {}|Mr {}|"
        "Mrs {}|Ms {}|Dr {}|dear {},|hello {},|hi {},|regards, {}|sincerely, {}|signed by {}|written by {}|"
        "posted by {}|author: {}|contact {}|ask for {}|patient {}|customer {}|my colleague {}|{} was born|{}, aged"
    ).split("|"),
    "handle": "username: {}|username {}|my username is {}|user {}|login: {}|logged in as {}|@{}".split(
        "|"
    ),
    "id": (
        "SSN {}|SSN: {}|social security number {}|passport {}|passport number {}|account number {}|"
        "account number is {}|customer ID {}|employee ID {}|tax ID: {}|licence number {}|IBAN {}"
    ).split("|"),
    "address": "lives at {}|I live at {}|address: {}|my address is {}|ship to {}|moved to {}|{}".split(
        "|"
    ),
}
# Templates that introduce capitalized words and numbers that are not PII.
NEGATIVE_TEMPLATES = (
    "{}|{}|{}|the {}|in {}|at {}|from {}|by {}|for {}|is {}|to {}|under the {} License|{} Inc.|the {} Foundation|"
    "made in {}|powered by {}|version {}|chapter {}|page {}|model {}|note: {}|title: {}|however, {}|{} was released"
).split("|")
GIVEN_NAMES = (
    "Ahmed Alice Amir Ana Andrew Anna Barbara Bob Carlos Carol Charles Daniel David Elena Elizabeth Emily Emma Fatima "
    "Hans Ivan James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Laura Linda Lisa Luis Maria Marie "
    "Mary Michael Mohammed Olga Omar Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia Susan Thomas William"
).split()
STREET_TYPES = "Avenue Ave Boulevard Drive Lane Rd Road Street".split()
# In these formats, 9 stands for a digit and A for an uppercase letter.
ID_FORMATS = (
    "999-99-9999",
    "A99999999",
    "999999999",
    "AA999999",
    "99-9999999",
    "AA99999999999999",
)
NUMBER_FORMATS = (
    "9",
    "99",
    "999",
    "9999",
    "9.9",
    "9.9.9",
    "9999-99-99",
    "99:99",
    "AAA",
    "AA-AA 9.9",
    "A99",
    "9,999",
)

_CUE_WORDS = {
    cue.replace("{}", "").strip(" ,:.")
    for cues in CUE_TEMPLATES.values()
    for cue in cues
} - {"", "@"}
_POSSIBLE_PII = re.compile(
    rf"@|\b(?:{'|'.join(map(re.escape, [*sorted(_CUE_WORDS), *GIVEN_NAMES]))})\b", re.I
)
_FILLER_WORDS = "the and of to a in is it that was for on with as this but we they then later said called again".split()

# A text segment and its PII kind, or None if it is unlabelled.
LabeledSegment = tuple[str, str | None]


def generate_annotated_texts(
    background_texts: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts with their PII spans, using one background text each until those run out.

    Background lines that may mention a real person are dropped because their labels are unknown.
    """
    generator = _SurrogateGenerator(seed)
    return [
        generator.text(background_texts[i] if i < len(background_texts) else "")
        for i in range(count)
    ]


class _SurrogateGenerator(Random):
    def text(self, background: str) -> tuple[str, list[Span]]:
        lines = [
            line for line in background.split("\n") if not _POSSIBLE_PII.search(line)
        ]
        lines += [self._sentences() for _ in range(self.randint(1, 3))]
        words = [
            [(word, None)] for word in re.findall(r"\S+\s*", "\n".join(lines) + "\n")
        ]
        sentence_starts = [
            i for i in range(len(words)) if words[i - 1][0][0].rstrip().endswith(".")
        ]
        # Negatives outnumber people so that ordinary phrases are not learned as cues by chance.
        for generate in self.choices(
            (self._person, self._detail, self._decoy), (2, 1, 4), k=self.randint(1, 6)
        ):
            for mention in generate():
                i = (
                    self.choice(sentence_starts)
                    if self.random() < 0.3
                    else self.randrange(len(words))
                )
                (next_word, _), *rest = (
                    words[i]
                    if len(words[i]) == 1
                    else [(self._word() + " ", None), *words[i]]
                )
                separator = self.choice(
                    (" ", " ", " ", " ", " ", ", ", "'s ", ". ", ".\n")
                )
                next_word = (
                    next_word.capitalize() if "." in separator else next_word.lower()
                )
                words[i] = [*mention, (separator + next_word, None), *rest]

        text, spans = "", []
        for segment, kind in (part for word in words for part in word):
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment)))
            text += segment
        return text, spans

    def _person(self) -> Iterator[list[LabeledSegment]]:
        is_common = self.random() < 0.5
        given = self.choice(GIVEN_NAMES) if is_common else self._invented().title()
        family = self._invented().title()
        full_name = f"{given} {family}"
        intro_draw = self.random()
        if intro_draw < 0.2:
            yield [
                (
                    f"{given}{self.choice('._')}{family}@{self._invented()}.example".lower(),
                    None,
                )
            ]
            yield [(self.choice((full_name, given, family)), "name")]
        elif is_common and intro_draw < 0.7:
            yield [(full_name, "name")]
        else:
            if self.random() < 0.3:
                full_name = given = family
            yield self._introduced(CUE_TEMPLATES["name"], full_name, "name")
        for _ in range(self._repeats()):
            yield [
                (self.choice((full_name, given, family, family, family + "s")), "name")
            ]
        if self.random() < 0.15 and len(family) >= 5:
            yield [(family.lower() + self._filled("99"), "handle")]

    def _detail(self) -> Iterator[list[LabeledSegment]]:
        kind = self.choice(("handle", "id", "address"))
        value = {
            "handle": self._invented()
            + self.choice((self._filled("99"), "_" + self._invented())),
            "id": self._filled(self.choice(ID_FORMATS)),
            "address": f"{self.randint(1, 10 ** self.randint(1, 4))} {self._title(2)} {self.choice(STREET_TYPES)}",
        }[kind]
        yield self._introduced(CUE_TEMPLATES[kind], value, kind)
        for _ in range(self.randrange(3)):
            yield [(value, kind)]

    def _decoy(self) -> Iterator[list[LabeledSegment]]:
        code = self._filled(self.choice(NUMBER_FORMATS + ID_FORMATS))
        identifier = self._invented() + self.choice(
            (self._filled("99"), "_" + self._invented())
        )
        value = self.choice(
            (self._title(1), self._title(2), self._title(3), code, code, identifier)
        )
        if self.random() < 0.1:
            value = self.choice((" ", ", ", ". ")).join(
                [self._title(1)] * self.randint(2, 12)
            )
        yield self._introduced(NEGATIVE_TEMPLATES, value, None)
        for _ in range(self._repeats()):
            yield [(self.choice((value, value.split()[-1])), None)]

    def _introduced(
        self, templates: Sequence[str], value: str, kind: str | None
    ) -> list[LabeledSegment]:
        prefix, suffix = self.choice(templates).split("{}")
        if self.random() < 0.5:
            prefix = prefix[:1].upper() + prefix[1:]
        return [(prefix, None), (value, kind), (suffix, None)]

    def _repeats(self) -> int:
        return self.choice((0, 0, 1, 1, 2, 3, 5, 12))

    def _sentences(self) -> str:
        lengths = (self.randint(1, 12) for _ in range(self.randint(1, 3)))
        return " ".join(
            " ".join(self._word() for _ in range(length)).capitalize() + "."
            for length in lengths
        )

    def _word(self) -> str:
        return self.choice(_FILLER_WORDS) if self.random() < 0.6 else self._invented()

    def _title(self, max_words: int) -> str:
        return " ".join(
            self._invented().title() for _ in range(self.randint(1, max_words))
        )

    def _invented(self) -> str:
        letters = (
            self.choice("aeiou" if i % 2 else "bcdfghklmnprstvwz")
            for i in range(self.randint(3, 10))
        )
        return "".join(letters)

    def _filled(self, pattern: str) -> str:
        return "".join(
            self.choice({"9": digits, "A": ascii_uppercase}.get(char, char))
            for char in pattern
        )
