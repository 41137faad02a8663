"""Synthetic annotated texts for training the tagger when real personal data cannot be used.

Every word, name and number is random, since the tagger only uses token shapes, cue words and
repetition. Each person has one mention with a cue or in a format that a pattern matches, and
further mentions without a cue. Hard negatives use cue words and capitalisation in non-PII contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

from lastro.llm.mentions import CUES, Span

_Phrase = list[str | tuple[str, str]]


def generate_synthetic_texts(
    count: int = 600, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Generate texts with labelled spans for names, handles and numbers."""
    generator = _PhraseGenerator(seed)
    return (generator.text() for _ in range(count))


class _PhraseGenerator:
    """Builds texts from random phrases: lists of plain strings and labelled (kind, text) pairs."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._one_of = self._random.choice

    def text(self) -> tuple[str, list[Span]]:
        common_words = [self._word() for _ in range(12)]
        phrases = [
            *self._person(common_words),
            *self._handle(),
            *self._number(),
            *self._decoys(common_words),
        ]
        self._random.shuffle(phrases)
        text, spans = "", []
        for phrase in phrases:
            prefix = " ".join(
                self._random.choices(common_words, k=self._one_of((0, 0, 1, 2, 4)))
            )
            suffix = " ".join(
                ["", *self._random.choices(common_words, k=self._one_of((0, 3)))]
            )
            for part in [prefix and f"{prefix.capitalize()} ", *phrase, suffix]:
                if isinstance(part, tuple):
                    kind, part = part
                    spans.append((kind, len(text), len(text) + len(part)))
                text += part
            text += self._one_of((". ", ". ", ".\n", "\n", "! ", ", "))
        return text, spans

    def _person(self, common_words: list[str]) -> list[_Phrase]:
        given_name = self._word().title()
        surname = (
            self._one_of(common_words) if self._random.random() < 0.02 else self._word()
        ).title()
        formats = (
            surname,
            f"{given_name} {surname}",
            f"{given_name[0]}. {surname}",
            f"{given_name} {surname.upper()}",
        )
        full_name = self._one_of(formats)
        title_prefix = self._one_of(CUES["title"]).title() + self._one_of((" ", ". "))
        variants = (
            surname,
            surname,
            full_name,
            surname.upper(),
            given_name if given_name in full_name else surname,
        )
        mentions = [
            [("name", self._one_of(variants))]
            for _ in range(self._one_of((0, 1, 2, 4, 12)))
        ]
        if surname.lower() not in common_words:
            mentions += [[("name", surname.lower())]] * self._one_of((0, 0, 1, 2))
        return [
            [self._one_of((title_prefix, self._cue("name"))), ("name", full_name)],
            *mentions,
        ]

    def _handle(self) -> list[_Phrase]:
        handle, cue = self._account(), self._cue("handle")
        if self._random.random() < 0.4:
            handle, cue = self._word(), self._one_of(("login: ", "Username: ", "user="))
        email = [("handle", f"{handle}@{self._word()}.example")]
        first_mention = self._one_of((email, [cue, ("handle", handle)]))
        return [
            first_mention,
            *([("handle", handle)] for _ in range(self._one_of((0, 1, 3)))),
        ]

    def _number(self) -> list[_Phrase]:
        area = self._digits(3)
        exchange = self._digits(3)
        line = self._digits(4)
        local = f"{exchange}-{line}"
        variants = local, f"{area}-{local}", f"({area}) {local}", area + exchange + line
        if self._random.random() < 0.25:
            groups = " ".join(self._digits(self._one_of((2, 3, 4))) for _ in range(3))
            return [
                [
                    self._one_of((self._cue("number"), "+")),
                    ("number", f"{groups} {line}"),
                ]
            ]
        cued_mention = [self._cue("number"), ("number", self._one_of(variants))]
        first_mention = self._one_of(
            (cued_mention, [("number", f"+1 ({area}) {local}")])
        )
        return [
            first_mention,
            *(
                [("number", self._one_of(variants))]
                for _ in range(self._one_of((0, 1, 3)))
            ),
        ]

    def _decoys(self, common_words: list[str]) -> list[_Phrase]:
        place_name = self._word().title()
        common_word = self._one_of(common_words)
        short_number = self._digits(self._one_of((1, 2, 4)))
        capitalised = self._one_of(
            (place_name, common_word.title(), common_word.upper(), "I")
        )
        random_cue = self._one_of(CUES[self._one_of(("name", "handle", "number"))])
        other_tokens = short_number, self._account(), self._digits(9)
        random_token = self._one_of((capitalised, capitalised, *other_tokens))
        filler_words = (self._one_of(common_words), self._word(), self._word())
        topic = self._word()
        return [
            [random_cue, self._one_of((". ", "! ", "\n")), random_token],
            [
                self._cue(self._one_of(list(CUES))).replace(":", ""),
                self._one_of(filler_words),
            ],
            [self._cue("number"), self._one_of(filler_words)],
            [random_cue, self._one_of((". ", "! ", "\n")), self._one_of(filler_words)],
            [self._cue(self._one_of(("handle", "number"))), capitalised],
            [self._cue(self._one_of(("name", "handle", "title"))), short_number],
            [
                self._cue("name"),
                self._one_of((common_word.title(), common_word.upper())),
            ],
            [("handle", f"{common_word}@{self._word()}.example"), f" {place_name}"],
            *([f"{self._word()} {common_word}"] for _ in range(6)),
            [("handle", f"{topic}@{self._word()}.example")],
            *([f"{self._word()} {topic}"] for _ in range(self._one_of((4, 5, 8)))),
            [("number", ".".join(str(self._random.randrange(256)) for _ in range(4)))],
            *([place_name] for _ in range(self._one_of((0, 1, 3)))),
        ]

    def _cue(self, kind: str) -> str:
        word = self._one_of(CUES[kind])
        link = self._one_of(CUES["link"])
        suffixes = " ", ": ", f" {link} ", f" {link}: "
        return self._one_of((word, word.title())) + self._one_of(suffixes)

    def _account(self) -> str:
        return self._word() + self._one_of(
            (f".{self._word()}", f"_{self._word()}", self._digits(2))
        )

    def _word(self) -> str:
        syllables = range(self._one_of((2, 3)))
        return "".join(
            self._one_of("bdfgklprstvz") + self._one_of("aeiou") for _ in syllables
        )

    def _digits(self, count: int) -> str:
        return "".join(self._random.choices("0123456789", k=count))
